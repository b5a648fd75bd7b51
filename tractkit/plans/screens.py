"""Screens over the spatial features: opportunity, social risk, frontier; and tract segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.operators.neighbourhood import drop_constant, global_moments, local_moran, long_values, neighbour_stats
from tractkit.operators.spatial_joins import knn_edges
from tractkit.operators.stats import exact_quantile
from tractkit.plans.spatial import projected_points, spatial_tracts


def _k5(tracts: DataFrame, targets: dict[str, str]):
    edges = knn_edges(projected_points(tracts), 5)
    values = drop_constant(long_values(tracts, targets))
    stats = neighbour_stats(edges, values, (5,))
    return edges, values, stats


def screen_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """High consumption potential (at least its 75th percentile) and wide spacing (mean distance to 5 nearest)."""
    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), 5)
    spacing = edges.groupBy(F.col("src").alias("cd_setor")).agg(F.avg("dist").alias("spacing"))
    df = tracts.select("cd_setor", F.col("expert_econ_consumption_potential_index").alias("potential")).join(
        spacing, "cd_setor", "left"
    )
    p75 = exact_quantile(df, "potential", 0.75)
    s75 = exact_quantile(df, "spacing", 0.75)
    if p75 is None or s75 is None:
        return df.limit(0)
    return df.where((F.col("potential") >= p75) & (F.col("spacing") >= s75)).select("cd_setor", "potential", "spacing")


def screen_social_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-high youth mortality clusters or income inequality at least its 90th percentile (k = 5)."""
    tracts = spatial_tracts(spark, data_dir)
    targets = {"mortality": "expert_health_youth_mortality_rate", "income": "renda_per_capita_sm"}
    _, values, stats = _k5(tracts, targets)
    moran = local_moran(stats.where(F.col("target") == "mortality"), global_moments(values))
    mort = moran.select("cd_setor", (F.col("quadrant") == 1).alias("mortality_hh"))
    ineq = stats.where(F.col("target") == "income").select("cd_setor", "inequality")
    p90 = exact_quantile(ineq, "inequality", 0.9)
    ineq = ineq.select("cd_setor", (F.col("inequality") >= F.lit(p90)).alias("high_inequality")) if p90 is not None \
        else ineq.select("cd_setor", F.lit(False).alias("high_inequality"))
    flags = tracts.select("cd_setor").join(mort, "cd_setor", "left").join(ineq, "cd_setor", "left").select(
        "cd_setor", F.coalesce("mortality_hh", F.lit(False)).alias("mortality_hh"),
        F.coalesce("high_inequality", F.lit(False)).alias("high_inequality"),
    )
    return flags.where(F.col("mortality_hh") | F.col("high_inequality"))


POTENTIAL = "expert_econ_consumption_potential_index"


def frontier_and_neighbours(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The five-neighbour graph, and the tracts whose consumption potential contrasts with it."""
    edges, values, stats = _k5(spatial_tracts(spark, data_dir), {"potential": POTENTIAL})
    moran = local_moran(stats, global_moments(values))
    return edges, moran.where(F.col("quadrant").isin(2, 4)).select("cd_setor", F.col("quadrant").cast("int"))


def screen_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption potential low among high (2) or high among low (4) on the five-neighbour graph."""
    return frontier_and_neighbours(spark, data_dir)[1]
