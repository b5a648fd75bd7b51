"""The diamond layer (gold plus spatial columns) and socio-economic segments learnt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractkit.operators.joins import sorted_join
from tractkit.operators.neighbourhood import (
    constant_targets,
    drop_constant,
    gravity,
    long_values,
    neighbour_stats,
)
from tractkit.operators.spatial_joins import knn_edges, radius_pairs
from tractkit.plans.spatial import (
    GRAVITY_MASSES,
    HEAVY_PERMUTATIONS,
    KS,
    RADII,
    SEED,
    TARGETS,
    _significance,
    projected_points,
    spatial_tracts,
)
from tractkit.plans.gold import expert_demography_indicators, gold_frame
from tractkit.plans.quality import mesh_keys
from tractkit.session import cut_lineage, store_columns
from tractkit.sources.sinks import write_table

# Spatial statistics published per target and k, and the statistic each column name carries.
DIAMOND_STATS = {
    "lag": "lag", "hetero": "hetero", "inequality": "inequality", "isolation": "isolation",
    "rank": "zscore", "lisa_q": "quadrant", "lisa_sig": "significant",
}


def diamond_frame(spark: SparkSession, data_dir: str, seed: int = SEED, codes: set[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Gold columns of S plus, per non-constant target and k, the seven statistics; gravity; spacing.

    Also returns the names of the spatial columns. ``seed`` fixes the draws of the significance test. With ``codes``, the
    gold layer has only these census columns beside its indicators.

    The themes are joined once: the gold layer is stored, and both the statistics and the result read it there.
    """
    stored = store_columns(gold_frame(spark, data_dir, codes=codes), "gold")
    tracts = spatial_tracts(spark, data_dir, stored)
    edges = knn_edges(projected_points(tracts), max(KS))
    all_values = long_values(tracts, TARGETS)
    varying = [r["target"] for r in constant_targets(all_values).where(~F.col("is_constant")).collect()]
    values = drop_constant(all_values)
    stats = neighbour_stats(edges, values, KS)
    tested = _significance(stats, values, HEAVY_PERMUTATIONS, seed)
    # Every tract has the same cells. In the order of target and k they form one row, made where its statistics are.
    order = sorted((t, k) for t in varying for k in KS)
    cell = F.struct("target", "k", *[F.col(src).cast("double").alias(name) for name, src in DIAMOND_STATS.items()])
    rows = tested.groupBy("cd_setor").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    wide = rows.select(
        "cd_setor", *[F.get("cells", F.lit(order.index((t, k))))[s].alias(f"{t}_{s}_k{k}") for t in varying for s in DIAMOND_STATS for k in KS]
    )
    spacing = edges.groupBy(F.col("src").alias("cd_setor")).agg(
        *[F.avg(F.when(F.col("rank") <= k, F.col("dist"))).alias(f"geo_avg_dist_k{k}") for k in KS]
    )
    points = tracts.selectExpr("cd_setor AS id", "x_m AS x", "y_m AS y",
                               *[f"{e} AS {m}" for m, e in GRAVITY_MASSES.items()])
    grav = gravity(radius_pairs(points, max(RADII), payload=list(GRAVITY_MASSES)), list(GRAVITY_MASSES), RADII)
    base = sorted_join(stored, tracts.select("cd_setor"), "cd_setor", "left_semi")
    names = [c for part in (wide, grav, spacing) for c in part.columns if c != "cd_setor"]
    return base.join(wide, "cd_setor", "left").join(grav, "cd_setor", "left").join(spacing, "cd_setor", "left"), names


def build_diamond_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return diamond_frame(spark, data_dir)[0]


def write_diamond(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(diamond_frame(spark, data_dir)[0], out_path)


SEGMENT_FEATURES = [t for t in TARGETS if t.startswith("expert_")]


def tract_segments(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means segments over standardised gold indicators and their five-neighbour lags (NULL as 0).

    Spark ML's k-means runs distributed (k-means|| initialisation); only the k
    centres are shared with the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    tracts = spatial_tracts(spark, data_dir)
    edges = knn_edges(projected_points(tracts), 5)
    values = long_values(tracts, {t: TARGETS[t] for t in SEGMENT_FEATURES})
    lags = neighbour_stats(edges, values, (5,)).groupBy("cd_setor").pivot(
        "target", SEGMENT_FEATURES
    ).agg(F.first("lag"))
    lag_cols = [F.coalesce(F.col(t), F.lit(0.0)).alias(f"{t}_lag") for t in SEGMENT_FEATURES]
    own_cols = [F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in SEGMENT_FEATURES]
    feats = cut_lineage(sorted_join(tracts.select("cd_setor", *own_cols), lags.select("cd_setor", *lag_cols), "cd_setor", "left").na.fill(0.0))
    inputs = SEGMENT_FEATURES + [f"{t}_lag" for t in SEGMENT_FEATURES]
    vec = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("cd_setor", F.col("segment").cast("int").alias("segment"))


QUALITY_FEATURES = [
    "expert_demog_dependency_ratio", "expert_demog_aging_index", "expert_social_racial_diversity_index",
    "expert_econ_consumption_potential_index",
]


def segment_quality(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7, accept: float = 0.65) -> DataFrame:
    """How much variance k-means segments leave within them, measured on tracts that they were not learnt from.

    Tracts whose key ends in 0 or 5 are held out. The others give the features' means and deviations and the
    segments. One row per segment: its center, its tracts, its held-out sum of squares, and on every row the total
    and the share left within segments; the segmentation is accepted if that share is at most ``accept``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    found = expert_demography_indicators(spark, data_dir).join(mesh_keys(spark, data_dir).withColumnRenamed("k", "cd_setor"), "cd_setor", "left_semi")
    raw = cut_lineage(
        found.select(F.substring("cd_setor", -1, 1).isin("0", "5").alias("held_out"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in QUALITY_FEATURES])
    )
    moments = raw.where("NOT held_out").agg(
        F.array(*map(F.avg, QUALITY_FEATURES)).alias("mean"), F.array(*map(F.stddev_pop, QUALITY_FEATURES)).alias("spread")
    ).first()
    scaled = [
        (F.col(c) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
        for c, mean, spread in zip(QUALITY_FEATURES, moments["mean"], moments["spread"])
    ]
    points = cut_lineage(raw.select("held_out", F.array(*scaled).alias("z"))).withColumn("features", array_to_vector("z"))
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-6, initSteps=5, predictionCol="segment").fit(points.where("NOT held_out"))
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())], "segment int, center array<double>")
    squares = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    to_center = squares(F.zip_with("z", "center", lambda a, b: a - b))
    sums = model.transform(points).join(F.broadcast(centers), "segment").groupBy("segment").agg(
        F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_held_out"),
        F.sum(F.when(F.col("held_out"), to_center)).alias("within_ss"), F.sum(F.when(F.col("held_out"), squares(F.col("z")))).alias("own_ss"),
    )
    per_segment = centers.join(sums, "segment", "left").na.fill(0, ["n_train", "n_held_out", "within_ss", "own_ss"])
    every = Window.partitionBy()
    total = F.sum("own_ss").over(every)
    ratio = F.try_divide(F.sum("within_ss").over(every), total)
    return per_segment.select(
        "segment", "center", "n_train", "n_held_out", "within_ss", total.alias("total_ss"), ratio.alias("within_ratio"),
        F.coalesce(ratio <= accept, F.lit(False)).alias("accepted"),
    )
