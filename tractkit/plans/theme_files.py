"""Theme files as delivered (';'-separated text in UTF-8 or Latin-1) to typed silver cells and tables.

Decoding, splitting and typing are column expressions, so a file never leaves the JVM. A file is read by one
task; its lines are rows of their own from then on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.text import parse_number
from tractkit.sources.catalog import name_map
from tractkit.sources.sinks import with_partition_overwrite
from tractkit.sources.tables import path_exists, read_table

KEY_NAMES = ("CD_SETOR", "SETOR")
#: Columns that hold text although their names lack the CD_ or NM_ prefix.
TEXT_COLUMNS = ("SITUACAO",)
LINE_END = "\r?\n"
#: A separator and the cell behind it, made of plain and quoted stretches. Nothing is tried twice, however long the line.
CELL = ';((?:[^;"]++|"[^"]*+(?:"|$))*+)'


def decoded(content: str) -> Column:
    """Bytes as text: UTF-8 if all of them are valid UTF-8, else Latin-1."""
    text = F.col(content).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.decode(F.col(content), "ISO-8859-1"))


def split_cells(line: Column) -> Column:
    """Cells of a line without their quotes; a quoted cell may hold the separator, and a doubled quote stands for one."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(CELL), F.lit(1)), lambda c: F.replace(F.regexp_replace(c, '(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ";", -1))


def theme_lines(files: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """``(path, codes, column_names, cells)`` for every data line of ``files (path, content)``.

    Codes are the header in upper case. Their names are looked up once for each file; a code without one is its own
    name in lower case.
    """
    entries = [F.lit(x) for pair in (names or {"": ""}).items() for x in pair]
    named = F.transform("codes", lambda code: F.coalesce(F.try_element_at(F.create_map(*entries), code), F.lower(code)))
    lines = files.select("path", F.split(decoded("content"), LINE_END, -1).alias("lines"))
    headed = lines.withColumn("codes", header_codes(F.get("lines", F.lit(0)))).withColumn("column_names", named)
    data = headed.select("path", "codes", "column_names", F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")).where("line <> ''")
    return data.select("path", "codes", "column_names", split_cells(F.col("line")).alias("cells"))


def header_codes(line: Column) -> Column:
    return F.transform(split_cells(F.replace(line, F.lit("\ufeff"), F.lit(""))), lambda c: F.upper(F.trim(c)))


def is_text(code: Column, text_columns: tuple[str, ...]) -> Column:
    return code.startswith("CD_") | code.startswith("NM_") | code.isin(*text_columns)


def text_cell(cell: Column) -> Column:
    """The cell, NULL where it is empty or the missing marker."""
    return F.when(~cell.isin("", "."), cell)


def tract_key(codes: Column, cells: Column) -> Column:
    """The trimmed cell below the key column, whichever of its spellings the file uses."""
    return F.trim(F.coalesce(*(F.get(cells, F.array_position(codes, name).cast("int") - 1) for name in KEY_NAMES)))


def theme_cells(files: DataFrame, names: dict[str, str], text_columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """``(path, cd_setor, code, column_name, text, value)``, one row for each data line and column but the key.

    Text columns fill ``text``, all others are measures and fill ``value``; markers and junk are NULL.
    """
    lines = theme_lines(files, names).withColumn("cd_setor", tract_key(F.col("codes"), F.col("cells")))
    cell = lambda code, i: F.struct(code.alias("code"), F.get("column_names", i).alias("column_name"), F.get("cells", i).alias("cell"))
    cells = lines.select("path", "cd_setor", F.inline(F.transform("codes", cell))).where(~F.col("code").isin(*KEY_NAMES))
    text = is_text(F.col("code"), text_columns)
    return cells.select(
        "path", "cd_setor", "code", "column_name",
        F.when(text, text_cell(F.col("cell"))).alias("text"), F.when(~text, parse_number(F.col("cell"))).alias("value"),
    )


def delivered_theme_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of every delivered theme file, named from the variable catalog."""
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    return theme_cells(read_table(spark, data_dir, "theme_files", ["path", "content"]), names)


def write_theme_files(
    files: DataFrame, names: dict[str, str], out_dir: str, text_columns: tuple[str, ...] = TEXT_COLUMNS
) -> DataFrame:
    """Writes one typed wide table per file and returns the ledger ``(path, table)`` of finished files.

    Files with the same columns are written by one job, each into its own partition folder ``file=<digest of the
    path>``. The ledger row comes last: a restart skips the files it lists and replaces what others left behind.
    A file that has only a header is finished without a table of its own.
    """
    spark = files.sparkSession
    base = out_dir.rstrip("/")
    ledger = f"{base}/ledger"
    if path_exists(spark, ledger):
        files = files.join(spark.read.parquet(ledger).select("path"), "path", "left_anti")
    heads = files.select("path", F.array_sort(header_codes(F.get(F.split(decoded("content"), LINE_END, 2), F.lit(0)))).alias("codes"))
    for (codes,) in heads.select("codes").distinct().collect():
        table = f"{base}/{hashlib.sha256(';'.join(codes).encode()).hexdigest()[:16]}"
        cell = lambda code: F.get("cells", F.array_position("codes", code).cast("int") - 1)
        columns = [
            F.when(is_text(F.lit(code), text_columns), text_cell(cell(code))).alias(code)
            if code.startswith(("CD_", "NM_")) or code in text_columns
            else parse_number(cell(code)).alias(names.get(code, code.lower()))
            for code in codes if code not in KEY_NAMES
        ]
        rows = theme_lines(files).where(F.array_sort("codes") == F.array(*map(F.lit, codes))).select(
            tract_key(F.col("codes"), F.col("cells")).alias("cd_setor"), *columns, F.sha2("path", 256).alias("file")
        )
        with_partition_overwrite(spark, lambda: rows.write.mode("overwrite").partitionBy("file").parquet(table))
        same = heads.where(F.col("codes") == F.array(*map(F.lit, codes)))
        same.select("path", F.concat(F.lit(f"{table}/file="), F.sha2("path", 256)).alias("table")).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], "path string, table string")
