"""Raw census themes to typed silver tables named from the variable catalog."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.sources.catalog import name_map
from tractkit.sources.delimited import read_delimited
from tractkit.sources.census import THEMES, measure_columns, raw_theme, text_columns, typed_theme
from tractkit.sources.sinks import is_finished, write_table
from tractkit.sources.tables import read_table


def silver_long(typed: DataFrame, theme: str, names: dict[str, str], measures: list[str]) -> DataFrame:
    """Typed theme as (theme, cd_setor, code, column_name, value) rows."""
    codes = [m.upper() for m in measures]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("code"),
                F.lit(names.get(c, c.lower())).alias("column_name"),
                F.col(c).alias("value"),
            )
            for c in codes
        ]
    )
    return typed.select(F.lit(theme).alias("theme"), "cd_setor", F.inline(cells))


def silver_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver cell of the seven themes in long form."""
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    parts = []
    for theme in THEMES:
        raw = raw_theme(spark, data_dir, theme)
        if raw is None:
            continue
        parts.append(silver_long(typed_theme(raw, theme), theme, names, measure_columns(raw, theme)))
    return reduce(DataFrame.unionByName, parts)


# Name fragments that make a variable part of a subject, and those that keep it out of all subjects.
SUBJECTS = {
    "saneamento": ["agua", "esgot", "lixo", "sanitari"],
    "alfabetizacao": ["alfabetizad"],
    "raca": ["branca", "preta", "parda", "amarela", "indigena"],
}
EXCLUDED = ["sexo_", "crianca"]


def extract_subject_variables(
    spark: SparkSession, data_dir: str, subjects: dict[str, list[str]] = SUBJECTS, excluded: list[str] = EXCLUDED
) -> DataFrame:
    """``(subject, cd_setor, code, column_name, value)`` of the variables whose readable names fit a subject.

    The names decide before any theme is read, so only the columns of chosen variables are scanned.
    """
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    parts = [spark.createDataFrame([], "subject string, cd_setor string, code string, column_name string, value double")]
    for theme in THEMES:
        raw = raw_theme(spark, data_dir, theme)
        named = {} if raw is None else {m.upper(): names.get(m.upper(), m.lower()) for m in measure_columns(raw, theme)}
        chosen = [
            F.struct(F.lit(subject).alias("subject"), F.lit(code).alias("code"), F.lit(name).alias("column_name"), F.col(code).alias("value"))
            for code, name in named.items() if not any(x in name for x in excluded)
            for subject, fragments in subjects.items() if any(x in name for x in fragments)
        ]
        if chosen:
            parts.append(typed_theme(raw, theme, set(named)).select("cd_setor", F.inline(F.array(*chosen))))
    return reduce(DataFrame.unionByName, parts)


def named_theme(raw: DataFrame, theme: str, names: dict[str, str]) -> DataFrame:
    """Wide silver table: cd_setor, CD_/NM_ text columns, measures renamed by the catalog."""
    typed = typed_theme(raw, theme)
    measures = [m.upper() for m in measure_columns(raw, theme)]
    target = [names.get(c, c.lower()) for c in measures]
    if len(set(target)) != len(target):
        raise ValueError(f"catalog names collide in theme {theme}")
    return typed.select(
        "cd_setor", *text_columns(raw, theme), *[F.col(c).alias(n) for c, n in zip(measures, target)]
    )


def silver_from_delimited(
    spark: SparkSession, theme: str, paths: list[str] | str, catalog: DataFrame, sep: str | None = None
) -> DataFrame:
    """A theme delivered as raw delimited files (UTF-8 or Latin-1) to its catalog-named silver table."""
    raw = read_delimited(spark, paths, sep).drop("source_file")
    return named_theme(raw, theme, name_map(catalog))


def convert_new_files(
    spark: SparkSession, theme: str, paths: list[str], catalog: DataFrame, out_dir: str, sep: str | None = None
) -> dict[str, str]:
    """Converts each raw file whose finished output does not exist yet; finished ones are skipped.

    An output is named after the file and a digest of its whole path, so equal names in two folders stay apart.
    """
    names = name_map(catalog)
    done = {}
    for path in paths:
        stem = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
        target = f"{out_dir.rstrip('/')}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if is_finished(spark, target):
            done[path] = "skipped"
            continue
        raw = read_delimited(spark, [path], sep).drop("source_file")
        write_table(named_theme(raw, theme, names), target)
        done[path] = "written"
    return done


def write_silver(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes one silver table per theme; themes whose finished output exists are skipped (restartable)."""
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    written = {}
    for theme in THEMES:
        path = f"{out_dir.rstrip('/')}/{theme}"
        if is_finished(spark, path):
            written[theme] = "skipped"
            continue
        raw = raw_theme(spark, data_dir, theme)
        if raw is None:
            continue
        write_table(named_theme(raw, theme, names), path)
        written[theme] = "written"
    return written
