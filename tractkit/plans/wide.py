"""Silver themes joined into one row per tract, with the wide-table indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import CodeColumns, div_sql, ident
from tractkit.operators.indicators import (
    WIDE_COLUMNS,
    codes_of,
    demographic,
    household,
    income,
    project,
    wide_indicators,
    with_columns,
)
from tractkit.sources.catalog import name_map
from tractkit.sources.census import ALL_CODES, THEME_KEYS, load_typed_themes, raw_theme
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table

JOIN_ORDER = ["households", "income", "deaths", "kinship", "literacy"]


def codes_used(*families) -> set[str]:
    """Census codes the given indicator families read (recorded while building their expressions)."""
    probe = CodeColumns(ALL_CODES)
    for family in families:
        family(probe)
    return set(probe.used)


def tract_frame(
    spark: SparkSession, data_dir: str, themes: tuple[str, ...] = (), codes: set[str] | None = None
) -> DataFrame:
    """Basic inner-joined to demography, then the given themes left-joined, all on ``cd_setor``.

    Every typed theme is already hash-partitioned by key (deduplication groups by
    it), so the chain of key joins needs no further exchange of the inputs.
    """
    typed = load_typed_themes(spark, data_dir, ["basic", "demography", *themes], codes)
    df = typed["basic"].join(typed["demography"], "cd_setor", "inner")
    for theme in [t for t in JOIN_ORDER if t in themes]:
        df = df.join(typed[theme], "cd_setor", "left")
    return df


def demographic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tract_frame(spark, data_dir, codes=codes_used(demographic))
    return project(df, ["cd_setor"], demographic(codes_of(df)))


def household_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tract_frame(spark, data_dir, ("households",), codes=codes_used(household))
    return project(df, ["cd_setor"], household(codes_of(df)))


def income_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tract_frame(spark, data_dir, ("income",), codes=codes_used(income))
    return project(df, ["cd_setor"], income(codes_of(df)))


def wide_frame(
    spark: SparkSession, data_dir: str, themes: tuple[str, ...] = ("households", "income"), codes: set[str] | None = None
) -> DataFrame:
    """Typed columns of the joined themes (all, or only ``codes``) plus the wide indicators."""
    df = tract_frame(spark, data_dir, themes, codes)
    return with_columns(df, wide_indicators(codes_of(df)))


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_frame(spark, data_dir, codes=codes_used(wide_indicators)).select("cd_setor", *WIDE_COLUMNS)


def household_share_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cd_setor, code, share): each household count over occupied private households, 0 when undefined."""
    typed = load_typed_themes(spark, data_dir, ["households", "basic"])
    hh = typed["basic"].select("cd_setor", F.col("V0003").alias("_hh"))
    households = typed["households"]
    codes = [c for c in households.columns if c != "cd_setor"]
    joined = households.join(hh, "cd_setor", "left")
    cells = "array(" + ", ".join(f"named_struct('code', '{c}', 'value', {ident(c)})" for c in codes) + ")"
    return joined.selectExpr("cd_setor", "_hh", f"inline({cells})").selectExpr(
        "cd_setor", "code", f"coalesce({div_sql('value', '_hh')}, 0D) AS share"
    )


def household_shares_wide(codes: list[str]) -> dict[str, str]:
    """The shares as ``pct_<code>`` SQL of a frame that carries households and V0003."""
    return {f"pct_{c.lower()}": f"coalesce({div_sql(ident(c), 'V0003')}, 0D)" for c in codes}


def require_unique_keys(spark: SparkSession, data_dir: str, themes: tuple[str, ...]) -> None:
    """Raises if rows of one tract differ within a theme; exact copies are allowed."""
    for theme in themes:
        raw = raw_theme(spark, data_dir, theme)
        if raw is not None:
            key = F.trim(F.col(THEME_KEYS[theme]))
            if raw.select(key.alias("key"), F.xxhash64(*raw.columns).alias("row")).groupBy("key").agg(
                (F.min("row") < F.max("row")).alias("differs")
            ).where("differs").limit(1).count():
                raise ValueError(f"rows of one tract differ in theme {theme}")


def named_layer(spark: SparkSession, data_dir: str, df: DataFrame, indicators: list[str]) -> DataFrame:
    """A wide frame as it is written: measures named by the catalog, household shares added, indicators as they are."""
    household = load_typed_themes(spark, data_dir, ["households"])["households"].columns
    names = name_map(read_table(spark, data_dir, "variable_catalog"))
    keep = {"cd_setor", *indicators}
    renamed = [
        ident(c) if c in keep or c.startswith(("CD_", "NM_")) else f"{ident(c)} AS {ident(names.get(c.upper(), c.lower()))}"
        for c in df.columns
    ]
    shares = household_shares_wide([c for c in household if c != "cd_setor"])
    return df.selectExpr(*renamed, *[f"{e} AS {ident(n)}" for n, e in shares.items()])


def write_wide(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Writes the wide table: catalog-named silver columns, household shares in wide form, indicators."""
    require_unique_keys(spark, data_dir, ("basic", "demography", "households", "income"))
    return write_table(named_layer(spark, data_dir, wide_frame(spark, data_dir), WIDE_COLUMNS), out_path)


__all__ = [
    "build_wide_table",
    "demographic_indicators",
    "household_indicators",
    "household_share_cells",
    "income_indicators",
    "tract_frame",
    "wide_frame",
    "write_wide",
]
