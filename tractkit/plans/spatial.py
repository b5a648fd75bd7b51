"""Spatial layers: centroids, neighbour graphs, neighbour statistics, local Moran, gravity, light and diamond tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import ident
from tractkit.operators.buffers import sums_within
from tractkit.operators.geometry import project_parts_sql, with_centroid
from tractkit.operators.indicators import EXPERT_COLUMNS
from tractkit.operators.joins import sorted_join
from tractkit.operators.neighbourhood import (
    constant_targets,
    drop_constant,
    global_moments,
    gravity,
    local_moran,
    long_values,
    neighbour_stats,
    permutation_test,
)
from tractkit.operators.spatial_joins import knn_edges, radius_pairs
from tractkit.plans.gold import GOLD_CODES, gold_frame
from tractkit.plans.wide import tract_frame
from tractkit.session import cut_lineage
from tractkit.sources.mesh import read_mesh
from tractkit.sources.sinks import write_table

KS = (5, 10, 15)
RADII = [1000.0, 2000.0, 5000.0]
HEAVY_PERMUTATIONS = 99
LIGHT_PERMUTATIONS = 999
SEED = 20220801

# Gold targets of the spatial statistics: the expert indicators plus wage mass, people and households.
TARGETS = {c: ident(c) for c in EXPERT_COLUMNS if c.startswith("expert_")}
TARGETS.update({"massa_salarial_total": "massa_salarial_total", "pessoas": "V0001", "domicilios": "V0003"})

GRAVITY_MASSES = {"massa_salarial_total": "massa_salarial_total", "pessoas": "V0001", "domicilios": "V0003"}


def tract_centroids_frame(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Centroid in degrees (lon_c, lat_c) and in polyconic metres (x_m, y_m), plus the named mesh columns."""
    mesh = read_mesh(spark, data_dir, columns)
    keep = [ident(c) for c in (columns or [])]
    staged = mesh.selectExpr("cd_setor", *keep, "parts", f"{project_parts_sql('parts')} AS _proj")
    staged = with_centroid(with_centroid(staged, "parts", "_cd"), "_proj", "_cm")
    return staged.selectExpr(
        "cd_setor", *keep, "_cd.x AS lon_c", "_cd.y AS lat_c", "_cm.x AS x_m", "_cm.y AS y_m"
    )


def tract_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_centroids_frame(spark, data_dir)


# Gold columns the spatial jobs read, besides the statistic targets.
SPATIAL_COLUMNS = [
    "renda_per_capita_sm", "rendimento_medio_responsavel_sm", "expert_econ_consumption_potential_index",
    "expert_social_racial_diversity_index", "expert_demog_aging_index", "massa_salarial_total",
    "V0001", "V0003", "V01034", "V01035", "V01036",
]
SPATIAL_CODES = GOLD_CODES | {c for c in SPATIAL_COLUMNS if c.startswith("V")}


def spatial_tracts(spark: SparkSession, data_dir: str, gold: DataFrame | None = None) -> DataFrame:
    """S: gold tracts that have a polygon, with both centroids.

    Only the columns the spatial jobs read are kept and the result is
    checkpointed, so the several passes of a spatial job (neighbour search,
    statistics, permutation draws) read a narrow written table instead of
    recomputing the gold joins. A job that has stored the gold layer passes it in.
    """
    if gold is None:
        gold = gold_frame(spark, data_dir, codes=SPATIAL_CODES)
    joined = sorted_join(gold, tract_centroids_frame(spark, data_dir), "cd_setor")
    wanted = ["cd_setor", "lon_c", "lat_c", "x_m", "y_m"]
    for c in [*(e.strip("`") for e in TARGETS.values()), *SPATIAL_COLUMNS]:
        if c not in wanted:
            wanted.append(c)
    return cut_lineage(joined.select(*wanted))


def projected_points(tracts: DataFrame) -> DataFrame:
    return tracts.select(F.col("cd_setor").alias("id"), F.col("x_m").alias("x"), F.col("y_m").alias("y"))


def tract_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected centroids of S; needs the keys of two themes and the mesh, no indicators."""
    keys = tract_frame(spark, data_dir, codes=set()).select("cd_setor")
    return projected_points(cut_lineage(sorted_join(keys, tract_centroids_frame(spark, data_dir), "cd_setor").select("cd_setor", "x_m", "y_m")))


def tract_knn_graph(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return knn_edges(tract_points(spark, data_dir), k)


def tract_radius_pairs(spark: SparkSession, data_dir: str, r: float = 5000.0) -> DataFrame:
    return radius_pairs(tract_points(spark, data_dir), r)


def target_values(tracts: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    return long_values(tracts, targets or TARGETS, fill_zero=True)


def constant_targets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_targets(target_values(spatial_tracts(spark, data_dir)))


def _stats(tracts: DataFrame, edges: DataFrame, targets: dict[str, str] | None = None, ks=KS) -> tuple[DataFrame, DataFrame]:
    values = drop_constant(target_values(tracts, targets))
    return neighbour_stats(edges, values, ks), values


def neighbour_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), max(KS))
    stats, _ = _stats(tracts, edges)
    return stats


def local_moran_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), max(KS))
    stats, values = _stats(tracts, edges)
    return local_moran(stats, global_moments(values)).select("cd_setor", "target", "k", "lisa_i", "quadrant")


def _significance(stats: DataFrame, values: DataFrame, permutations: int, seed: int = SEED) -> DataFrame:
    return permutation_test(local_moran(stats, global_moments(values)), values, KS, permutations, seed)


def local_moran_significance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Local Moran with a 99-permutation conditional test per tract, target and k."""
    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), max(KS))
    stats, values = _stats(tracts, edges)
    return _significance(stats, values, HEAVY_PERMUTATIONS, seed).select(
        "cd_setor", "target", "k", "lisa_i", "quadrant", "n_above", "p_value", "significant"
    )


def repeatable_moran_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same test with seed 0 and flags as numbers, so that anyone can repeat its draws and compare."""
    return local_moran_significance(spark, data_dir, seed=0).select(
        "cd_setor", "target", "k", F.col("n_above").alias("n_at_least"), "p_value", F.col("significant").cast("int").alias("lisa_sig")
    )


def gravity_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spatial_tracts(spark, data_dir)
    points = tracts.selectExpr(
        "cd_setor AS id", "x_m AS x", "y_m AS y", *[f"{e} AS {n}" for n, e in GRAVITY_MASSES.items()]
    )
    pairs = radius_pairs(points, max(RADII), payload=list(GRAVITY_MASSES))
    return gravity(pairs, list(GRAVITY_MASSES), RADII)


def buffer_sums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage mass, residents and people aged 15-29 within 1 and 2 km, no decay."""
    tracts = spatial_tracts(spark, data_dir)
    points = tracts.selectExpr(
        "cd_setor AS id", "x_m AS x", "y_m AS y", "massa_salarial_total AS wage_mass", "V0001 AS pop",
        "(coalesce(V01034, 0D) + coalesce(V01035, 0D) + coalesce(V01036, 0D)) AS youth_pop",
    )
    near = [
        sums_within(points, ["wage_mass", "pop", "youth_pop"], r).select(
            F.col("id").alias("cd_setor"), *[F.col(m).alias(f"expert_market_gravity_{m}_{label}") for m in ("wage_mass", "pop", "youth_pop")]
        )
        for label, r in (("1km", 1000.0), ("2km", 2000.0))
    ]
    return near[0].join(near[1], "cd_setor").select(
        "cd_setor",
        *[f"expert_market_gravity_{m}_{r}" for m in ("wage_mass", "pop", "youth_pop") for r in ("1km", "2km")],
    )


def neighbour_income_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), 5)
    values = long_values(tracts, {"income": "renda_per_capita_sm"})
    stats = neighbour_stats(edges, values, (5,))
    return stats.select("cd_setor", F.pow(F.col("hetero"), 2).alias("segregation_index"))


# --- light layer: five neighbours on unprojected centroids ---

LIGHT_TARGETS = {
    "income": "renda_per_capita_sm",
    "mortality": "expert_health_youth_mortality_rate",
    "literacy": "expert_edu_literacy_rate_15_plus",
    "sanitation": "expert_child_vuln_water_inadequate_pct",
    "poverty": "expert_family_single_parent_proxy",
}
LIGHT_CLUSTERS = ("income", "mortality")


def _light_stats(tracts: DataFrame, targets: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Values of the targets and their statistics over the five nearest centroids in degrees."""
    points = tracts.select(F.col("cd_setor").alias("id"), F.col("lon_c").alias("x"), F.col("lat_c").alias("y"))
    values = long_values(tracts, targets)
    return values, neighbour_stats(knn_edges(points, 5), values, (5,))


def lag_ratio() -> F.Column:
    return (F.col("v") + F.lit(0.001)) / (F.col("lag") + F.lit(0.001))


def light_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    values, stats = _light_stats(spatial_tracts(spark, data_dir), LIGHT_TARGETS)
    clustered = F.col("target").isin(*LIGHT_CLUSTERS)
    moran = local_moran(stats.where(clustered), global_moments(values))
    tested = permutation_test(moran, values.where(clustered), (5,), LIGHT_PERMUTATIONS, SEED + 1)
    clusters = tested.select(
        "cd_setor", "target",
        F.when(F.col("significant"), F.col("quadrant")).otherwise(F.lit(0)).cast("int").alias("cluster"),
    )
    smooth = stats.select(
        "cd_setor", "target", F.col("lag").alias("smooth"),
        lag_ratio().alias("ratio"),
    )
    wide = smooth.join(clusters, ["cd_setor", "target"], "left")
    aggs = []
    for name in LIGHT_TARGETS:
        aggs.append(F.max(F.when(F.col("target") == name, F.col("smooth"))).alias(f"spatial_smooth_{name}_k5"))
    for name in LIGHT_TARGETS:
        aggs.append(F.max(F.when(F.col("target") == name, F.col("ratio"))).alias(f"spatial_lag_{name}_ratio"))
    for name in LIGHT_CLUSTERS:
        aggs.append(F.max(F.when(F.col("target") == name, F.col("cluster"))).cast("int").alias(f"expert_spatial_cluster_{name}"))
    return wide.groupBy("cd_setor").agg(*aggs)


def build_spatial_light(spark: SparkSession, data_dir: str) -> DataFrame:
    return light_frame(spark, data_dir)


def write_spatial_light(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Writes the light layer, one row per tract."""
    return write_table(light_frame(spark, data_dir), out_path)


def lisa_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return light_frame(spark, data_dir).select(
        "cd_setor", "expert_spatial_cluster_income", "expert_spatial_cluster_mortality"
    )


def lag_ratio_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stats = _light_stats(spatial_tracts(spark, data_dir), {"income": LIGHT_TARGETS["income"]})
    ratio = stats.select("cd_setor", lag_ratio().alias("spatial_lag_income_ratio"))
    r = F.col("spatial_lag_income_ratio")
    return ratio.select(
        "cd_setor", r,
        F.when(r > 1.5, F.lit("wealth_island")).when(r < 0.8, F.lit("service_enclave")).alias("contrast_label"),
    )
