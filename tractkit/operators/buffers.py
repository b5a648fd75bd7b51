"""Sums over everything within a radius, from a pyramid of cell totals.

Adding up all pairs within a radius costs as many rows as there are pairs. Here a square cell that lies wholly within
the radius adds its total, the largest such cells first, and only points in cells on the rim are measured one by one.
The cells on the rim get smaller where points are dense, so the rows of a point grow with the root of the number of
points around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractkit.operators.spatial_joins import around, join_cells
from tractkit.session import cut_lineage

#: Cells are cut on a grid of whole units, of which the radius has 2^RADIUS_BITS. A cell of level j has 2^(RADIUS_BITS - j).
RADIUS_BITS = 16
DEEPEST = 10
RADIUS = 1 << RADIUS_BITS
#: Rounding to whole units moves a point by less than this.
SLACK = 2

_shift = lambda value, bits: F.call_function("shiftright", value, bits)


def _cells_of(level: Column) -> list[Column]:
    bits = F.lit(RADIUS_BITS) - level
    return [_shift(F.col("ux"), bits).alias("cx"), _shift(F.col("uy"), bits).alias("cy")]


def place_levels(points: DataFrame, masses: list[str], r: float) -> DataFrame:
    """``(x, y, ux, uy, level, masses...)``: every place once with its summed masses, its units and the level of its rim."""
    unit = lambda axis: F.floor(F.col(axis) / F.lit(r / RADIUS)).alias("u" + axis)
    located = points.where("x IS NOT NULL AND y IS NOT NULL")
    places = located.groupBy("x", "y").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in masses]).select("*", unit("x"), unit("y"))
    places = cut_lineage(places.select("*", *_cells_of(F.lit(0))))
    counted = places.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n")).select(F.col("cx").alias("ox"), F.col("cy").alias("oy"), "n")
    nearby = around(counted, F.col("ox"), F.col("oy")).groupBy("cx", "cy").agg(F.sum("n").alias("n"))
    level = F.least(F.lit(DEEPEST), F.greatest(F.lit(0), F.floor(F.log2(F.sqrt("n") / 4)))).cast("int")
    return places.join(nearby, ["cx", "cy"]).select("x", "y", "ux", "uy", level.alias("level"), *masses)


def _rows_within(column: Column, bits: Column) -> tuple[Column, Column]:
    """First and last row of the cells in a grid column that lie wholly within the radius; the last is less if none does."""
    side = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
    across = F.greatest(F.abs(column * side - F.col("ux")), F.abs((column + 1) * side - F.col("ux")))
    left = F.lit((RADIUS - SLACK) ** 2) - across * across
    up = F.floor(F.sqrt(F.greatest(left, F.lit(0))))
    low, high = _shift(F.col("uy") - up + side - 1, bits), _shift(F.col("uy") + up, bits) - 1
    return F.when(left >= 0, low).otherwise(0), F.when(left >= 0, high).otherwise(-1)


def _rows_touched(column: Column, bits: Column) -> tuple[Column, Column]:
    """First and last row of the cells in a grid column that reach into the radius."""
    side = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
    across = F.greatest(column * side - F.col("ux"), F.col("ux") - (column + 1) * side, F.lit(0))
    left = F.lit((RADIUS + SLACK) ** 2) - across * across
    up = F.ceil(F.sqrt(F.greatest(left, F.lit(0))))
    low, high = _shift(F.col("uy") - up, bits), _shift(F.col("uy") + up, bits)
    return F.when(left >= 0, low).otherwise(0), F.when(left >= 0, high).otherwise(-1)


def _without(rows: tuple[Column, Column], hole: tuple[Column, Column]) -> Column:
    """The row numbers of one range that another, which lies inside it, leaves."""
    run = lambda low, high: F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))
    (low, high), (first, last) = rows, hole
    return F.when(first <= last, F.concat(run(low, first - 1), run(last + 1, high))).otherwise(run(low, high))


def _grid_columns(places: DataFrame, level: Column) -> DataFrame:
    bits = F.lit(RADIUS_BITS) - F.col("j")
    reach = RADIUS + SLACK
    return places.select("x", "y", "ux", "uy", level.alias("j")).select(
        "*", F.explode(F.sequence(_shift(F.col("ux") - reach, bits), _shift(F.col("ux") + reach, bits))).alias("cx")
    )


def covered_cells(places: DataFrame) -> DataFrame:
    """``(x, y, j, cx, cy)``: the largest cells that lie wholly within the radius of each place; none overlap."""
    column, bits = F.col("cx"), F.lit(RADIUS_BITS) - F.col("j")
    above = _rows_within(_shift(column, F.lit(1)), bits + 1)
    hole = F.when(F.col("j") > 0, above[0] * 2).otherwise(0), F.when(F.col("j") > 0, above[1] * 2 + 1).otherwise(-1)
    columns = _grid_columns(places, F.explode(F.sequence(F.lit(0), F.col("level"))))
    return columns.select("x", "y", "j", "cx", F.explode(_without(_rows_within(column, bits), hole)).alias("cy"))


def rim_cells(places: DataFrame) -> DataFrame:
    """``(x, y, j, cx, cy)``: the cells of a place's own level that lie partly within its radius."""
    column, bits = F.col("cx"), F.lit(RADIUS_BITS) - F.col("j")
    rows = _without(_rows_touched(column, bits), _rows_within(column, bits))
    return _grid_columns(places, F.col("level")).select("x", "y", "j", "cx", F.explode(rows).alias("cy"))


def sums_within(points: DataFrame, masses: list[str], r: float) -> DataFrame:
    """``(id, masses...)``: each mass summed over all points within ``r`` of a point, itself and the boundary included.

    ``points`` has ``id``, ``x``, ``y`` and the masses; NULL masses count as 0. Points without coordinates get no row
    and add to no sum. Points at one place are added up first, so a pile of them costs as much as a single one.
    """
    own = [f"mass_{i}" for i in range(len(masses))]  # no column of the caller can clash with those made here
    points = points.select("id", "x", "y", *[F.col(m).cast("double").alias(name) for m, name in zip(masses, own)])
    places = cut_lineage(place_levels(points, own, r))
    levels = [row["level"] for row in places.select("level").distinct().collect()]
    every = places.select("x", "y", "ux", "uy", *own, F.explode(F.sequence(F.lit(0), F.lit(max(levels, default=0)))).alias("j"))
    every = every.select("j", *_cells_of(F.col("j")), F.col("x").alias("bx"), F.col("y").alias("by"), *own)
    totals = every.groupBy("j", "cx", "cy").agg(*[F.sum(m).alias(m) for m in own])
    inside = covered_cells(places).join(totals, ["j", "cx", "cy"]).select("x", "y", *own)
    d2 = F.pow(F.col("x") - F.col("bx"), 2) + F.pow(F.col("y") - F.col("by"), 2)
    near = join_cells(rim_cells(places), every.where(F.col("j").isin(levels)), ["j", "cx", "cy"]).where(d2 <= F.lit(r * r))
    sums = inside.unionByName(near.select("x", "y", *own)).groupBy("x", "y").agg(*[F.sum(m).alias(m) for m in own])
    return points.select("id", "x", "y").join(sums, ["x", "y"]).select("id", *[F.col(name).alias(m) for m, name in zip(masses, own)])
