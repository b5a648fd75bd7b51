"""The gold layer: wide table plus fourteen expert indicators and three supporting counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import div_sql
from tractkit.operators.indicators import (
    EXPERT_COLUMNS,
    WIDE_COLUMNS,
    expert_child,
    expert_demography,
    expert_family,
    expert_health,
    expert_indicators,
    expert_literacy,
    codes_of,
    project,
    prototype_indicators,
    wide_indicators,
    with_columns,
)
from tractkit.plans.wide import codes_used, named_layer, require_unique_keys, tract_frame
from tractkit.sources.sinks import write_table

GOLD_THEMES = ("households", "income", "deaths", "kinship", "literacy")


def gold_frame(
    spark: SparkSession, data_dir: str, themes: tuple[str, ...] = GOLD_THEMES, codes: set[str] | None = None
) -> DataFrame:
    """Typed columns (all, or only ``codes``), the wide indicators and the expert indicators, one row per tract."""
    df = tract_frame(spark, data_dir, themes, codes)
    codes = codes_of(df)
    df = with_columns(df, wide_indicators(codes))
    return with_columns(df, expert_indicators(codes))


GOLD_CODES = codes_used(wide_indicators, expert_indicators)


def build_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_frame(spark, data_dir, codes=GOLD_CODES).select("cd_setor", *EXPERT_COLUMNS)


def _family(spark, data_dir, themes, fn) -> DataFrame:
    df = tract_frame(spark, data_dir, themes, codes_used(wide_indicators, fn))
    codes = codes_of(df)
    return project(with_columns(df, wide_indicators(codes)), ["cd_setor"], fn(codes))


def expert_demography_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, ("households", "income"), expert_demography)


def expert_health_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, ("deaths",), expert_health)


def expert_family_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, ("households", "kinship"), expert_family)


def child_vulnerability_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, ("households",), expert_child)


def literacy_rate_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, ("literacy",), expert_literacy)


def build_gold_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tract_frame(spark, data_dir, ("households", "income", "deaths", "kinship"),
                     codes_used(wide_indicators, prototype_indicators))
    codes = codes_of(df)
    return project(with_columns(df, wide_indicators(codes)), ["cd_setor"], prototype_indicators(codes))


def market_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage mass per square kilometre of tract area."""
    df = tract_frame(spark, data_dir, ("income",), codes_used(wide_indicators))
    codes = codes_of(df)
    return project(
        with_columns(df, wide_indicators(codes)),
        ["cd_setor"],
        {"expert_market_potential_score": div_sql("massa_salarial_total", codes("AREA_KM2"))},
    )


def write_gold(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Writes gold (every column of the written wide table and the expert indicators) and returns the row count, taken during the write."""
    require_unique_keys(spark, data_dir, ("basic", "demography", *GOLD_THEMES))
    gold = named_layer(spark, data_dir, gold_frame(spark, data_dir), [*WIDE_COLUMNS, *EXPERT_COLUMNS])
    written = Observation("gold rows")
    write_table(gold.observe(written, F.count(F.lit(1)).alias("n")), out_path)
    return written.get["n"]


def write_gold_prototype(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """The prototype variant goes to its own table, never over the canonical gold."""
    return write_table(build_gold_prototype(spark, data_dir), out_path)


__all__ = [
    "build_gold_prototype",
    "build_gold_table",
    "gold_frame",
    "market_potential",
    "write_gold",
    "write_gold_prototype",
]
