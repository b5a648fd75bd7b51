"""Feature selection: the diamond layer without constant features and near copies of others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import ident
from tractkit.operators.indicators import EXPERT_COLUMNS
from tractkit.plans.diamond import diamond_frame
from tractkit.plans.spatial import SPATIAL_CODES
from tractkit.session import store_columns
from tractkit.sources.sinks import write_table

ALIKE = 0.95


def choose_features(table: DataFrame, names: list[str], alike: float = ALIKE) -> list[tuple[str, int, str, str | None, float | None]]:
    """``(feature, position, status, twin, correlation)`` for every named column, NULL counted as 0.

    A column without spread is 'constant'. Of the others, in the order given, a column is 'redundant' if its
    correlation with one kept before exceeds ``alike`` in absolute value; ``twin`` is the first such column. The rest
    is 'kept'. Spark makes the extremes and correlations in passes over all rows; only matrices with a row for each
    column reach the driver, whatever the number of rows.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation, Summarizer

    def vectors(columns: list[str]) -> DataFrame:
        return table.select(array_to_vector(F.array(*[F.coalesce(F.col(ident(c)).cast("double"), F.lit(0.0)) for c in columns])).alias("v"))

    varying = []
    if names and not table.isEmpty():
        ends = vectors(names).select(Summarizer.metrics("min", "max").summary(F.col("v")).alias("s")).select("s.min", "s.max").first()
        varying = [c for c, low, high in zip(names, ends["min"], ends["max"]) if low != high]
    found = Correlation.corr(vectors(varying), "v").first()[0].toArray() if varying else np.zeros((0, 0))
    place = {c: i for i, c in enumerate(varying)}
    kept: list[str] = []
    chosen = []
    for position, name in enumerate(names, 1):
        if name not in place:
            chosen.append((name, position, "constant", None, None))
            continue
        with_kept = ((other, float(found[place[name], place[other]])) for other in kept)
        twin = next(((other, r) for other, r in with_kept if abs(r) > alike), None)
        if twin is None:
            kept.append(name)
        chosen.append((name, position, "redundant" if twin else "kept", *(twin or (None, None))))
    return chosen


def model_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple]]:
    """The stored diamond features of all tracts, and what became of each: gold indicators first, then the spatial columns."""
    diamond, spatial = diamond_frame(spark, data_dir, seed=0, codes=SPATIAL_CODES)
    names = sorted(EXPERT_COLUMNS) + sorted(spatial)
    table = store_columns(diamond.select("cd_setor", *[ident(c) for c in names]), "features")
    return table, choose_features(table, names)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per diamond feature: whether it is kept for models and, if not, which kept feature it repeats."""
    return spark.createDataFrame(model_features(spark, data_dir)[1], "feature string, position int, status string, twin string, correlation double")


def write_model_features(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Writes the reduced table: ``cd_setor`` and the kept features."""
    table, chosen = model_features(spark, data_dir)
    return write_table(table.select("cd_setor", *[ident(name) for name, _, status, *_ in chosen if status == "kept"]), out_path)
