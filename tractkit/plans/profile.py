"""Location profiles: a tract's features against its district, for tracts and for requested places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.text import tract_key_from_double
from tractkit.operators.addresses import clean_addresses, geocode
from tractkit.operators.neighbourhood import drop_constant, long_values, neighbour_stats
from tractkit.operators.spatial_joins import knn_edges
from tractkit.plans.maps import locate
from tractkit.plans.spatial import projected_points, spatial_tracts
from tractkit.sources.sinks import write_table
from tractkit.sources.tables import read_table

PROFILE_FEATURES = [
    "rendimento_medio_responsavel_sm",
    "expert_econ_consumption_potential_index",
    "expert_social_racial_diversity_index",
    "expert_demog_aging_index",
]
NEIGHBOUR_FEATURE = "expert_econ_consumption_potential_index"


def relative_profile(values: DataFrame) -> DataFrame:
    """Values ``(cd_setor, feature, value, id_distrito, id_municipio)`` against district mean and municipality max.

    Means and maxima are grouped aggregates joined back by key, so a very large
    district is combined from partial aggregates rather than held in one window.
    """
    district = values.groupBy("id_distrito", "feature").agg(F.avg("value").alias("district_mean"))
    muni = values.groupBy("id_municipio", "feature").agg(F.max("value").alias("_mx"))
    joined = values.join(district, ["id_distrito", "feature"], "left").join(muni, ["id_municipio", "feature"], "left")
    mx = F.when(F.col("_mx").isNull() | (F.col("_mx") == 0), F.lit(1.0)).otherwise(F.col("_mx"))
    return joined.select(
        "cd_setor", "feature", "id_distrito", "value", "district_mean",
        (F.col("value") / mx).alias("value_scaled"), (F.col("district_mean") / mx).alias("district_scaled"),
    )


def district_relative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = spatial_tracts(spark, data_dir)
    mesh_ids = read_table(spark, data_dir, "tract_mesh", ["code_tract", "code_district", "code_muni"])
    ids = mesh_ids.select(tract_key_from_double("code_tract").alias("cd_setor"),
                          F.col("code_district").alias("id_distrito"), F.col("code_muni").alias("id_municipio"))
    plain = long_values(tracts, {f: f for f in PROFILE_FEATURES}, fill_zero=False).withColumnRenamed("target", "feature")
    edges = knn_edges(projected_points(tracts), 5)
    potential = drop_constant(long_values(tracts, {NEIGHBOUR_FEATURE: NEIGHBOUR_FEATURE}))
    stats = neighbour_stats(edges, potential, (5,))
    spatial = stats.select(
        "cd_setor",
        F.inline(F.array(
            F.struct(F.lit(f"{NEIGHBOUR_FEATURE}_isolation_k5").alias("feature"), F.col("isolation").alias("v")),
            F.struct(F.lit(f"{NEIGHBOUR_FEATURE}_inequality_k5").alias("feature"), F.col("inequality").alias("v")),
        )),
    )
    extra_names = [f"{NEIGHBOUR_FEATURE}_isolation_k5", f"{NEIGHBOUR_FEATURE}_inequality_k5"]
    # Every tract of S gets both neighbour features, NULL when the target was left out as constant.
    grid = tracts.select("cd_setor", F.explode(F.array(*[F.lit(n) for n in extra_names])).alias("feature"))
    spatial = grid.join(spatial, ["cd_setor", "feature"], "left").withColumnRenamed("v", "value")
    values = plain.withColumnRenamed("v", "value").unionByName(spatial).join(ids, "cd_setor", "inner")
    return relative_profile(values)


def profile_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each request, locate its tract, and attach that tract's district profile."""
    register = clean_addresses(read_table(spark, data_dir, "address_records"), keep_id=True)
    coded = geocode(read_table(spark, data_dir, "site_requests"), register)
    points = coded.select(F.col("request_id").alias("pid"), F.col("longitude").alias("px"), F.col("latitude").alias("py"))
    located = locate(points, spark, data_dir).select(F.col("pid").alias("request_id"), "cd_setor")
    profile = district_relative_profile(spark, data_dir)
    return located.join(profile, "cd_setor", "left").select(
        "request_id", "cd_setor", "feature", "id_distrito", "value", "district_mean", "value_scaled", "district_scaled"
    )


def write_profiles(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(profile_locations(spark, data_dir), out_path)
