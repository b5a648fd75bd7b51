"""Which tracts reach which layer, and what the tracts say about the postcodes in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import parse_number_sql
from tractkit.functions.text import digits_only
from tractkit.operators.indicators import EXPERT_COLUMNS
from tractkit.operators.quality import union_all
from tractkit.plans.gold import GOLD_CODES, gold_frame
from tractkit.plans.quality import mesh_keys
from tractkit.sources.census import THEME_KEYS, raw_theme
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table

#: Sources a tract needs for the spatial layers.
DIAMOND_SOURCES = ("basic", "demography", "mesh")


def tract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts that some theme or the mesh lacks: the sources without them, their residents, and whether diamond has them."""
    themes = {theme: raw_theme(spark, data_dir, theme) for theme in THEME_KEYS}
    occurrences = [
        raw.selectExpr(
            f"trim({THEME_KEYS[theme]}) AS cd_setor", f"'{theme}' AS source",
            f"{parse_number_sql('V0001') if theme == 'basic' else 'CAST(NULL AS DOUBLE)'} AS people",
        )
        for theme, raw in themes.items() if raw is not None
    ]
    mesh = mesh_keys(spark, data_dir).selectExpr("k AS cd_setor", "'mesh' AS source", "CAST(NULL AS DOUBLE) AS people")
    found = union_all([*occurrences, mesh]).where("cd_setor IS NOT NULL").groupBy("cd_setor").agg(
        F.collect_set("source").alias("sources"), F.max("people").alias("pessoas")
    )
    every = F.array(*[F.lit(s) for s in sorted([*THEME_KEYS, "mesh"])])
    return found.select(
        "cd_setor", F.array_except(every, "sources").alias("missing_from"),
        F.forall(F.array(*map(F.lit, DIAMOND_SOURCES)), lambda s: F.array_contains("sources", s)).alias("in_diamond"), "pessoas",
    ).where(F.size("missing_from") > 0)


HOUSEHOLD = "1"
POSTCODE_INDICATORS = ["renda_per_capita_sm", *(c for c in EXPERT_COLUMNS if c.startswith("expert_"))]


def postcode_means(households: DataFrame, tracts: DataFrame, indicators: list[str]) -> DataFrame:
    """Indicators of postcodes as means over their household addresses ``(cep, cd_setor)``, each with its tract's value.

    Addresses are counted by postcode and tract before anything is joined, so a generic postcode that a tenth of all
    addresses share is a row per tract, not per address.
    """
    counted = households.groupBy("cep", "cd_setor").agg(F.count(F.lit(1)).alias("n")).join(tracts.withColumn("_known", F.lit(True)), "cd_setor", "left")
    known = F.col("_known").isNotNull()
    mean = lambda c: F.try_divide(F.sum(F.col(c) * F.col("n")), F.sum(F.when(F.col(c).isNotNull(), F.col("n")))).alias(c)
    most = F.min(F.when(known, F.struct((-F.col("n")).alias("rank"), "cd_setor")))
    return counted.groupBy("cep").agg(
        F.sum("n").alias("n_households"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_matched"),
        F.count_if(known).alias("n_tracts"), most["cd_setor"].alias("main_tract"), *map(mean, indicators),
    )


def build_postcode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract indicators carried over to postcodes, for customers known only by postcode."""
    addresses = read_table(spark, data_dir, "address_records", ["COD_UNICO_ENDERECO", "COD_ESPECIE", "NUM_CEP", "COD_SETOR"])
    households = addresses.where(F.trim("COD_ESPECIE") == HOUSEHOLD).select(
        "COD_UNICO_ENDERECO", digits_only("NUM_CEP").alias("cep"), F.trim("COD_SETOR").alias("cd_setor")
    ).where("cep <> ''").dropDuplicates(["COD_UNICO_ENDERECO"])
    tracts = gold_frame(spark, data_dir, codes=GOLD_CODES).select("cd_setor", *POSTCODE_INDICATORS)
    return postcode_means(households, tracts, POSTCODE_INDICATORS)


def write_postcode_features(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(build_postcode_features(spark, data_dir), out_path)
