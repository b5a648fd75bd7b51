"""Checks the project runs on its inputs and layers: counts, profiles, duplicates, rules, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractkit.functions.text import tract_key_from_double
from tractkit.operators.catalog_search import match_context, search_terms
from tractkit.operators.indicators import EXPERT_COLUMNS, age_bands, codes_of, with_columns
from tractkit.operators.quality import (
    cell_classes,
    column_stats,
    duplicate_keys,
    key_counts,
    null_profile,
    row_counts,
    union_all,
)
from tractkit.plans.gold import build_gold_table
from tractkit.plans.wide import build_wide_table, tract_frame
from tractkit.sources.catalog import catalog_variables, variable_names
from tractkit.sources.census import THEME_KEYS, THEMES, load_typed_themes, measure_columns, raw_theme
from tractkit.sources.tables import read_table

INPUT_TABLES = [f"census_{t}" for t in THEMES] + [
    "surroundings_archives", "tract_mesh", "address_records", "site_requests", "variable_catalog",
]


def raw_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for theme in THEMES:
        raw = raw_theme(spark, data_dir, theme)
        if raw is None:
            continue
        parts.append(cell_classes(raw.distinct(), measure_columns(raw, theme)).select(F.lit(theme).alias("theme"), "*"))
    return union_all(parts)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([row_counts(t, read_table(spark, data_dir, t)) for t in INPUT_TABLES])


def _theme_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    out = {}
    for theme in THEMES:
        raw = raw_theme(spark, data_dir, theme)
        if raw is not None:
            out[f"census_{theme}"] = raw.select(F.trim(F.col(THEME_KEYS[theme])).alias("k"))
    return out


def mesh_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tract_mesh", ["code_tract"]).select(tract_key_from_double("code_tract").alias("k"))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _theme_keys(spark, data_dir)
    keys["tract_mesh"] = mesh_keys(spark, data_dir)
    return union_all([key_counts(n, k) for n, k in keys.items()])


def duplicate_tract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for theme in THEMES:
        raw = raw_theme(spark, data_dir, theme)
        if raw is None:
            continue
        keyed = raw.select(F.trim(F.col(THEME_KEYS[theme])).alias("k"), *[F.col(c) for c in raw.columns])
        parts.append(duplicate_keys(f"census_{theme}", keyed))
    return union_all(parts)


def duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    defs = catalog_variables(read_table(spark, data_dir, "variable_catalog"))
    return (
        defs.groupBy("code_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct("sheet_no").cast("bigint").alias("n_sheets"))
        .where(F.col("n_rows") > 1)
    )


def null_profile_of_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(build_wide_table(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    expected = EXPERT_COLUMNS + ["taxa_alfabetizacao_15_mais"]
    return column_stats(build_gold_table(spark, data_dir), expected)


def reconcile_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tract_frame(spark, data_dir)
    df = with_columns(df, age_bands(codes_of(df)))
    return df.agg(
        F.sum("pop_total_calc").alias("total_age_bands"),
        F.sum(F.coalesce(F.col("V0001"), F.lit(0.0))).alias("total_people"),
    ).select(
        F.coalesce("total_age_bands", F.lit(0.0)).alias("total_age_bands"),
        F.coalesce("total_people", F.lit(0.0)).alias("total_people"),
        (F.coalesce("total_age_bands", F.lit(0.0)) - F.coalesce("total_people", F.lit(0.0))).alias("difference"),
    )


def literacy_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-group cells where the literate count does not exceed the group total, against the rest."""
    lit = tract_frame_theme(spark, data_dir, "literacy")
    passes = sum(
        F.when(
            F.col(f"V{644 + i:05d}").isNotNull() & F.col(f"V{748 + i:05d}").isNotNull()
            & (F.col(f"V{644 + i:05d}") >= F.col(f"V{748 + i:05d}")), 1
        ).otherwise(0)
        for i in range(13)
    )
    one = lit.agg(F.sum(passes).alias("ok"), F.count(F.lit(1)).alias("rows"))
    return one.select(
        F.inline(F.array(
            F.struct(F.lit(True).alias("passed"), F.coalesce("ok", F.lit(0)).cast("bigint").alias("n")),
            F.struct(F.lit(False).alias("passed"), (F.col("rows") * 13 - F.coalesce("ok", F.lit(0))).cast("bigint").alias("n")),
        ))
    ).where(F.col("n") > 0)


def tract_frame_theme(spark: SparkSession, data_dir: str, theme: str) -> DataFrame:
    return load_typed_themes(spark, data_dir, [theme])[theme]


def compared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(k, _f, _m)``: every tract key of the features or the mesh, and marks (else NULL) for where it occurs."""
    basic = raw_theme(spark, data_dir, "basic").select(F.trim("CD_SETOR").alias("k")).distinct()
    demog = raw_theme(spark, data_dir, "demography").select(F.trim("CD_setor").alias("k")).distinct()
    features = basic.join(demog, "k", "left_semi").withColumn("_f", F.lit(1))
    mesh = mesh_keys(spark, data_dir).distinct().withColumn("_m", F.lit(1))
    return features.join(mesh, "k", "full_outer")


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the feature key set, the repaired mesh key set and their overlaps, in one full outer join."""
    return compared_keys(spark, data_dir).agg(
        F.count_if(F.col("_f").isNotNull()).cast("bigint").alias("n_features"),
        F.count_if(F.col("_m").isNotNull()).cast("bigint").alias("n_mesh"),
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNotNull()).cast("bigint").alias("n_both"),
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNull()).cast("bigint").alias("n_features_only"),
        F.count_if(F.col("_f").isNull() & F.col("_m").isNotNull()).cast("bigint").alias("n_mesh_only"),
    )


def unmatched_keys(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``(side, k)``: the ``n`` smallest keys that only the features or only the mesh have, to see how they are written."""
    alone = compared_keys(spark, data_dir).where("_f IS NULL OR _m IS NULL").select(
        F.when(F.col("_f").isNull(), "mesh").otherwise("features").alias("side"), "k"
    )
    first = F.row_number().over(Window.partitionBy("side").orderBy("k"))
    return alone.withColumn("_n", first).where(F.col("_n") <= n).drop("_n")


SEARCH_TERMS = ["alfabetizadas", "banheiro", "ÓBITOS", "cor ou raça"]


def search_catalog_terms(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    return search_terms(read_table(spark, data_dir, "variable_catalog"), terms or SEARCH_TERMS)


def catalog_match_context(
    spark: SparkSession, data_dir: str, term: str = "banheiro", before: int = 2, after: int = 5
) -> DataFrame:
    return match_context(read_table(spark, data_dir, "variable_catalog"), term, before, after)


def preview_slice(spark: SparkSession, data_dir: str, offset: int = 10, n: int = 20) -> DataFrame:
    """A positional slice of the income theme in a stable text order; a top-k plan, not a full sort."""
    df = read_table(spark, data_dir, "census_income")
    order = [F.col(c).asc_nulls_first() for c in ["CD_SETOR", "V06001", "V06002", "V06003", "V06004", "V06005"]]
    return df.orderBy(*order).offset(offset).limit(n)


def distinct_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    mesh = read_table(spark, data_dir, "tract_mesh", ["name_district"])
    return mesh.groupBy("name_district").agg(F.count(F.lit(1)).cast("bigint").alias("n_tracts"))


def filter_area(mesh: DataFrame, municipality: str, districts: list[str]) -> DataFrame:
    """Tracts of a municipality (exact name) whose district name matches the list case-blind."""
    wanted = [d.upper() for d in districts]
    return mesh.where((F.col("name_muni") == F.lit(municipality)) & F.upper(F.col("name_district")).isin(wanted))


def filter_study_area(
    spark: SparkSession, data_dir: str, municipality: str | None = None, districts: list[str] | None = None
) -> DataFrame:
    """Tracts of a study area; by default the municipality and district of the tract with the smallest key."""
    mesh = read_table(spark, data_dir, "tract_mesh", ["code_tract", "name_muni", "name_district"])
    if municipality is None or districts is None:
        first = mesh.orderBy("code_tract").select("name_muni", "name_district").limit(1).collect()[0]
        municipality = first["name_muni"]
        districts = [first["name_district"].lower()]
    return filter_area(mesh, municipality, districts).select(
        tract_key_from_double("code_tract").alias("cd_setor"), "name_district"
    )


def variable_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return variable_names(read_table(spark, data_dir, "variable_catalog"))

