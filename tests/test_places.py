import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractkit.operators.spatial_joins import join_cells


def test_crowded_cells_are_joined_in_parts(spark):
    build = spark.range(300).select(F.col("id").alias("b"), F.when(F.col("id") < 100, 0).otherwise(F.col("id")).alias("c"))
    probe = spark.range(8).select(F.col("id").alias("p"), (F.col("id") % 2 * 150).alias("c"))
    joined = join_cells(probe, build, ["c"], cell_rows=10)
    assert joined.columns == ["c", "p", "b"]
    want = {(p, b) for p in range(8) for b in (range(100) if p % 2 == 0 else [150])}
    rows = [(r["p"], r["b"]) for r in joined.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert "_part" in joined._jdf.queryExecution().optimizedPlan().toString()
