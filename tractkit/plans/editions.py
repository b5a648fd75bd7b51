"""A newly delivered census edition beside the current one: its gold table and what changed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import ident
from tractkit.functions.text import parse_number
from tractkit.operators.indicators import EXPERT_COLUMNS
from tractkit.plans.gold import build_gold_table
from tractkit.plans.screens import POTENTIAL, frontier_and_neighbours
from tractkit.plans.theme_files import KEY_NAMES, LINE_END, TEXT_COLUMNS, decoded, header_codes, theme_lines, tract_key
from tractkit.session import checkpoint_dir
from tractkit.sources.census import is_text_column, THEME_KEYS
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table, table_path

#: Theme of a delivered file by its name.
FILE_THEMES = {
    "basico": "basic", "demografia": "demography", "alfabetizacao": "literacy", "domicilios": "households", "renda": "income",
    "obitos": "deaths", "parentesco": "kinship",
}


def agreed_cell(code: str) -> Column:
    """The cell of a tract's repeated lines; NULL where their parsed numbers differ, and a number and none differ too."""
    number = parse_number(F.col(ident(code)))
    return F.when((F.count(number) == F.count(F.lit(1))) & (F.min(number) == F.max(number)), F.min(ident(code)))


def delivered_theme(files: DataFrame, theme: str) -> DataFrame | None:
    """All ``files (path, content)`` of one theme as a raw theme table with one row per tract; None without files."""
    heads = files.select(F.explode(header_codes(F.get(F.split(decoded("content"), LINE_END, 2), F.lit(0)))).alias("code"))
    found = {row["code"] for row in heads.distinct().collect()}
    if not found:
        return None
    codes = sorted(found - {*KEY_NAMES, *TEXT_COLUMNS, ""})
    cell = lambda code: F.get("cells", F.array_position("codes", code).cast("int") - 1).alias(code)
    lines = theme_lines(files).select(tract_key(F.col("codes"), F.col("cells")).alias("_key"), *map(cell, codes)).where("_key <> ''")
    kept = [(F.max(ident(c)) if is_text_column(c) else agreed_cell(c)).alias(c) for c in codes]
    return lines.groupBy("_key").agg(F.count(F.lit(1)).alias("_lines"), *kept).drop("_lines").withColumnRenamed("_key", THEME_KEYS[theme])


def write_edition(files: DataFrame, out_dir: str) -> str:
    """Writes the theme tables of delivered files and, from them, the edition's gold table; returns the latter's path.

    How tracts are divided among files makes no difference. ``out_dir`` then works as a data folder of its own.
    """
    named = files.withColumn("_name", F.lower(F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1)))
    for name, theme in FILE_THEMES.items():
        table = delivered_theme(named.where(F.col("_name") == name), theme)
        if table is not None:
            write_table(table, table_path(out_dir, f"census_{theme}"))
    return write_table(build_gold_table(files.sparkSession, out_dir), f"{out_dir.rstrip('/')}/gold")


def gold_changes(before: DataFrame, after: DataFrame, indicators: list[str]) -> DataFrame:
    """One row per tract of either table and indicator, with both values and their difference."""
    side = lambda gold, name: gold.select("cd_setor", F.lit(True).alias(f"in_{name}"), F.struct(*indicators).alias(name))
    both = side(before, "before").join(side(after, "after"), "cd_setor", "full_outer")
    values = F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(f"before.{c}").alias("value_before"), F.col(f"after.{c}").alias("value_after")) for c in indicators
    ])
    present = [F.coalesce(f"in_{name}", F.lit(False)).alias(f"in_{name}") for name in ("before", "after")]
    return both.select("cd_setor", *present, F.inline(values)).select(
        "cd_setor", "indicator", "in_before", "in_after", "value_before", "value_after", (F.col("value_after") - F.col("value_before")).alias("change")
    )


def compare_gold_editions(spark: SparkSession, data_dir: str, out_dir: str | None = None, indicators: list[str] | None = None) -> DataFrame:
    """Gold indicators of the current tables against those of the delivered theme files, tract by tract.

    The new edition is written to ``out_dir``, by default a fresh folder under the checkpoint folder.
    """
    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/edition-{uuid.uuid4().hex}"
    after = spark.read.parquet(write_edition(read_table(spark, data_dir, "theme_files", ["path", "content"]), target))
    return gold_changes(build_gold_table(spark, data_dir), after, indicators or EXPERT_COLUMNS)


def lag_changes(frontier: DataFrame, edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Frontier tracts with the mean potential of their neighbours in both editions.

    Only neighbours that have a value in both count, so that a gap in one edition does not look like a change.
    """
    own = changes.select("cd_setor", F.col("value_before").alias("potential_before"), F.col("value_after").alias("potential_after"))
    near = edges.select(F.col("src").alias("cd_setor"), F.col("dst").alias("_dst")).join(frontier.select("cd_setor"), "cd_setor", "left_semi")
    known = changes.where("change IS NOT NULL").select(F.col("cd_setor").alias("_dst"), "value_before", "value_after")
    lags = near.join(known, "_dst").groupBy("cd_setor").agg(
        F.count(F.lit(1)).alias("n_neighbours"), F.avg("value_before").alias("lag_before"), F.avg("value_after").alias("lag_after")
    )
    return frontier.join(own, "cd_setor", "left").join(lags, "cd_setor", "left").select(
        "cd_setor", "quadrant", "potential_before", "potential_after", F.coalesce("n_neighbours", F.lit(0)).cast("bigint").alias("n_neighbours"),
        "lag_before", "lag_after", (F.col("lag_after") - F.col("lag_before")).alias("lag_change"),
    )


def frontier_lag_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the surroundings of frontier tracts gained or lost consumption potential between the editions."""
    edges, frontier = frontier_and_neighbours(spark, data_dir)
    return lag_changes(frontier, edges, compare_gold_editions(spark, data_dir, indicators=[POTENTIAL]))
