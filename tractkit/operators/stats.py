"""Exact order statistics without gathering a column in one place."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_of_quantile(q: float, n: int) -> int:
    """1-based rank ceil(q * n), computed on the exact fraction q."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def exact_quantile(df: DataFrame, column: str, q: float, accuracy: int = 100000) -> float | None:
    """The value at rank ceil(q n) among the n non-NULL values, ascending.

    An approximate percentile brackets the rank. The bracket's values are counted, equal ones together, and the
    counts are added up until they reach the rank; about 6 n / accuracy values take part, however many are tied.
    A bracket that misses the rank is widened.
    """
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    rank = rank_of_quantile(q, n)
    width = 3.0 / accuracy
    while True:
        around = [max(0.0, q - width), min(1.0, q + width)]
        lo, hi = vals.agg(F.percentile_approx("v", around, accuracy)).first()[0] if width < 1 else vals.agg(F.array(F.min("v"), F.max("v"))).first()[0]
        below, upto = vals.agg(F.count_if(F.col("v") < lo), F.count_if(F.col("v") <= hi)).first()
        if below < rank <= upto:
            break
        width *= 16
    if lo == hi:
        return float(lo)
    counts = vals.where(F.col("v").between(lo, hi)).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    reached = counts.select("v", (F.sum("n").over(Window.orderBy("v")) + below).alias("upto")).where(F.col("upto") >= rank)
    return float(reached.agg(F.min("v")).first()[0])
