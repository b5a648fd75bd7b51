"""The street-surroundings theme delivered as zip archives, and the download manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import div_sql, parse_number_sql
from tractkit.sources.archives import unpack_archives
from tractkit.sources.catalog import name_map
from tractkit.sources.pages import page_links
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table

SURROUNDINGS_CODES = ["V0001"] + [f"V{c:05d}" for c in range(800, 808)]


def archive_status(unpacked: DataFrame) -> DataFrame:
    return unpacked.select(
        "path", "readable", "member", "encoding",
        F.when(F.col("readable"), F.size(F.col("lines"))).cast("bigint").alias("data_lines"),
    )


def surroundings_rows(unpacked: DataFrame) -> DataFrame:
    """Typed rows of readable archives: cd_setor, nm_mun, source_path and the parsed measures."""
    rows = unpacked.where("readable").select(
        F.col("path").alias("source_path"),
        F.explode(F.transform("lines", lambda cells: F.map_from_arrays(
            F.slice(F.col("header"), 1, F.size(cells)), F.slice(cells, 1, F.size(F.col("header")))
        ))).alias("cells"),
    )
    measures = [f"{parse_number_sql(f'cells[{chr(39)}{c}{chr(39)}]')} AS {c.lower()}" for c in SURROUNDINGS_CODES]
    return rows.selectExpr(
        "trim(cells['CD_setor']) AS cd_setor", "cells['NM_MUN'] AS nm_mun", "source_path", *measures
    )


def ingest_surroundings_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return surroundings_rows(unpack_archives(read_table(spark, data_dir, "surroundings_archives")))


def archive_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_status(unpack_archives(read_table(spark, data_dir, "surroundings_archives")))


def surroundings_share_cells(rows: DataFrame) -> DataFrame:
    codes = SURROUNDINGS_CODES[1:]
    cells = ", ".join(f"named_struct('code', '{c}', 'value', {c.lower()})" for c in codes)
    return rows.selectExpr("cd_setor", "v0001", f"inline(array({cells}))").selectExpr(
        "cd_setor", "code", f"coalesce({div_sql('value', 'v0001')}, 0D) AS share"
    )


def surroundings_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return surroundings_share_cells(ingest_surroundings_archives(spark, data_dir))


def write_surroundings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the typed theme (measures named by the catalog) and a rejects table of unreadable archives."""
    unpacked = unpack_archives(read_table(spark, data_dir, "surroundings_archives")).cache()
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    rows = surroundings_rows(unpacked)
    named = rows.select(
        "cd_setor", "nm_mun", "source_path",
        *[F.col(c.lower()).alias(names.get(c, c.lower())) for c in SURROUNDINGS_CODES],
    )
    base = out_dir.rstrip("/")
    out = {
        "surroundings": write_table(named, f"{base}/surroundings"),
        "rejects": write_table(unpacked.where(~F.col("readable")).select("path", "reason"), f"{base}/rejects"),
    }
    unpacked.unpersist()
    return out


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    links = page_links(read_table(spark, data_dir, "pages", ["page_id", "html"]))
    return links.where(F.col("href") != "../").select(
        "page_id", "position", "href",
        F.col("href").endswith("/").alias("is_folder"),
        F.lower(F.col("href")).endswith(".zip").alias("is_zip"),
    )
