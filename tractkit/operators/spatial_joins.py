"""Spatial joins expressed as equi-joins on grid cells.

Spark plans a bare distance predicate as a nested loop. Here every spatial
join first shares a grid cell key (an equi-join Spark can hash or sort-merge)
and then applies the exact test. ``join_cells`` cuts crowded cells into parts.

- ``knn_edges``: exact k nearest neighbours from quadtree cells that adapt to density.
- ``radius_pairs``: all pairs within r (cells of side r, 3 x 3 blocks).
- ``points_in_polygons``: polygons cut up by cells, exact interior test against the edges near a cell.
- ``contiguity_pairs``: boundaries that share corners and edges by key, the rest on a grid; queen and rook rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractkit.operators.geometry import bbox_sql, segments_sql, strictly_within_sql
from tractkit.operators.joins import sorted_join
from tractkit.session import cut_lineage

_OFFSETS = "array(" + ", ".join(f"named_struct('dx', {dx}, 'dy', {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1)) + ")"


#: Rows of one grid cell that a task joins at once; a cell with more of them is cut into parts.
CELL_ROWS = 20_000


def around(points: DataFrame, cell_x: Column, cell_y: Column, x: str = "cx", y: str = "cy") -> DataFrame:
    """Every row once for each of the 3 x 3 cells around its own; ``x`` and ``y`` name the cell."""
    spread = points.select("*", cell_x.alias("_x"), cell_y.alias("_y"), F.inline(F.expr(_OFFSETS)))
    return spread.select(*points.columns, (F.col("_x") + F.col("dx")).alias(x), (F.col("_y") + F.col("dy")).alias(y))


def join_cells(probe: DataFrame, build: DataFrame, keys: list[str], cell_rows: int = CELL_ROWS) -> DataFrame:
    """Equi-join on grid cells in which no task has to join all rows of a crowded cell.

    The work of a cell grows with the product of its rows on both sides. Where ``build`` has more than ``cell_rows``
    of them, they are dealt over parts by a hash, and the cell's probe rows go to every part.
    """
    crowded = build.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("_parts")).where("_parts > 1")
    if crowded.isEmpty():
        return sorted_join(probe, build, keys)
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = build.join(crowded, keys, "left").select(*build.columns, F.pmod(F.xxhash64(*build.columns), parts).cast("int").alias("_part"))
    sent = probe.join(crowded, keys, "left").select(*probe.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    return sorted_join(sent, dealt, [*keys, "_part"]).drop("_part")


#: Levels of the quadtree; a cell of level j has 1 / 2^j of the extent's side.
DEPTH = 24


def _morton_code(fx: str, fy: str) -> Column:
    """The bits of both numbers in turn, so that every cell is one range of codes (binary digits read to base 4 stand apart)."""
    spread = lambda v: F.conv(F.bin(v), 4, 10).cast("long")
    return spread(fx) + spread(fy) * 2


def start_levels(points: DataFrame, others: int) -> DataFrame:
    """``points`` with ``fx`` and ``fy`` (finest cells) and ``level``, that of the smallest cell with ``others`` more points.

    In the order of Morton codes the points of a cell stand together. So a cell holds a point and ``others`` more if
    the codes at both ends of a row of that length start with the same bits. Rows are looked at within partitions
    of that order; at the ends of a partition a level may come out too low, which only costs time.
    """
    around_point = Window.partitionBy("_part").orderBy("_z", "id")
    shared = F.lit(DEPTH) - F.ceil(F.log2((F.col("_z").bitwiseXOR(F.lead("_z", others).over(around_point)) + 1).cast("double")) / 2)
    return (
        points.withColumn("_z", _morton_code("fx", "fy")).repartitionByRange("_z", "id").withColumn("_part", F.spark_partition_id())
        .withColumn("_shared", shared)
        .withColumn("level", F.coalesce(F.max("_shared").over(around_point.rowsBetween(-others, 0)), F.lit(0)).cast("int"))
        .drop("_z", "_part", "_shared")
    )


def neighbour_candidates(probes: DataFrame, points: DataFrame) -> DataFrame:
    """``(src, dst, level, d2)``: for every probe, all other points in the 3 x 3 cells around it, at the probe's level."""
    cell = lambda axis: F.call_function("shiftright", axis, F.lit(DEPTH) - F.col("level")).alias("c" + axis[1])
    levels = sorted(row["level"] for row in probes.select("level").distinct().collect())
    build = points.select("*", F.explode(F.lit(levels)).alias("level")).select(
        "level", cell("fx"), cell("fy"), F.col("id").alias("dst"), F.col("x").alias("bx"), F.col("y").alias("by")
    )
    asked = around(probes.select("level", F.col("id").alias("src"), "x", "y", cell("fx").alias("px"), cell("fy").alias("py")), F.col("px"), F.col("py"))
    d2 = F.pow(F.col("x") - F.col("bx"), 2) + F.pow(F.col("y") - F.col("by"), 2)
    return sorted_join(asked, build, ["level", "cx", "cy"]).where("src <> dst").select("src", "dst", "level", d2.alias("d2"))


def knn_edges(points: DataFrame, k: int) -> DataFrame:
    """Exact k nearest other points of every point: ``(src, dst, rank, dist)``.

    ``points`` has ``id`` (string), ``x``, ``y``. Ranking is by distance, then ``dst`` ascending; a point never pairs
    with itself, even when another point coincides with it.

    Cells adapt to density: every point starts in the smallest cell of a quadtree that holds about k / 3 others and is
    joined with the 3 x 3 cells around it. It is done once its k-th candidate lies within one cell side, since every
    point outside the block is farther than that. The others retry with the cell above theirs, up to the whole
    extent. Of points at one place only the first k + 1 can be anyone's neighbours, so a pile of equal points adds no
    more candidates than that. Each round's result is checkpointed.
    """
    given = points.select("id", "x", "y").where("x IS NOT NULL AND y IS NOT NULL")
    extent = given.selectExpr("count(*) n", "min(x) x0", "min(y) y0", "greatest(max(x) - min(x), max(y) - min(y), 1e-9D) * (1 + 1e-9D) span").first()
    if extent["n"] == 0:
        return given.sparkSession.createDataFrame([], "src string, dst string, rank int, dist double")
    finest = lambda axis: f"CAST(floor(({axis} - {extent[axis + '0']!r}D) / {extent['span']!r}D * {1 << DEPTH}) AS BIGINT) AS f{axis}"
    pending = cut_lineage(start_levels(given.selectExpr("*", finest("x"), finest("y")), -(-k // 3)))
    same_place = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    reachable = cut_lineage(pending.drop("level").withColumn("_n", same_place).where(F.col("_n") <= k + 1).drop("_n"))
    side = F.lit(extent["span"] * (1 - 1e-6)) / F.pow(F.lit(2.0), F.col("level"))
    by_src = Window.partitionBy("src")
    done: list[DataFrame] = []
    while True:
        ranked = neighbour_candidates(pending, reachable).withColumn("rank", F.row_number().over(by_src.orderBy("d2", "dst"))).where(F.col("rank") <= k)
        near = F.count_if(F.col("d2") <= side * side).over(by_src) >= k
        found = cut_lineage(ranked.withColumn("resolved", (F.col("level") == 0) | near))
        done.append(found.where("resolved").select("src", "dst", F.col("rank").cast("int"), F.sqrt("d2").alias("dist")))
        resolved = found.where("resolved").select(F.col("src").alias("id")).distinct()
        pending = cut_lineage(sorted_join(pending.where("level > 0"), resolved, "id", "left_anti").withColumn("level", F.col("level") - 1))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, done)


def radius_pairs(points: DataFrame, r: float, payload: list[str] | None = None) -> DataFrame:
    """All ordered pairs within distance ``r`` (boundary included, self included): ``(src, dst, dist, payload...)``.

    Cells have side r, so a partner is always in the 3 x 3 block. Only ids,
    coordinates and the named payload columns of ``dst`` travel through the join.
    """
    payload = payload or []
    cell_x = F.floor(F.col("x") / F.lit(r))
    cell_y = F.floor(F.col("y") / F.lit(r))
    build = points.select(F.col("id").alias("dst"), F.col("x").alias("bx"), F.col("y").alias("by"),
                          cell_x.alias("cx"), cell_y.alias("cy"), *payload)
    probe = around(points.select(F.col("id").alias("src"), "x", "y"), cell_x, cell_y)
    d2 = F.pow(F.col("x") - F.col("bx"), 2) + F.pow(F.col("y") - F.col("by"), 2)
    return (
        join_cells(probe, build, ["cx", "cy"])
        .where(d2 <= F.lit(r * r))
        .select("src", "dst", F.sqrt(d2).alias("dist"), *payload)
    )


def polygon_cells(polygons: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Polygons ``(cd_setor, parts)`` cut up by grid cells: ``(cells, regions, side)``.

    Space falls into square regions of one side, about as long as the longest polygons. A region with n polygons has
    about 2 n cells, so cells are small in towns and wide elsewhere, and each point belongs to exactly one:
    ``regions (rx, ry, cut)`` tells how many cells a region's side has.

    ``cells (rx, ry, cx, cy, cd_setor, odd, near)`` has a row for every polygon that a cell may hold points of. Of its
    boundary only the edges are kept that a ray from the cell to the right may meet. Edges that every such ray
    crosses are counted instead, and ``odd`` tells whether their number is odd. A cell without edges is inside.
    """
    shapes = cut_lineage(polygons.select("cd_setor", F.expr(segments_sql("parts")).alias("edges"), F.expr(bbox_sql("parts")).alias("box")))
    longest = F.percentile_approx(F.greatest(F.expr("box.xmax - box.xmin"), F.expr("box.ymax - box.ymin")), 0.99)
    side = float(shapes.agg(longest).first()[0] or 0.0) or 1.0
    steps = lambda low, high: F.explode(F.expr(f"sequence(CAST(floor({low}) AS BIGINT), CAST(floor({high}) AS BIGINT))"))
    placed = (
        shapes.withColumn("rx", steps(f"box.xmin / {side!r}D", f"box.xmax / {side!r}D"))
        .withColumn("ry", steps(f"box.ymin / {side!r}D", f"box.ymax / {side!r}D"))
    )
    regions = cut_lineage(placed.groupBy("rx", "ry").agg(F.expr("CAST(power(2, ceil(log2(count(*)) / 2) + 1) AS BIGINT)").alias("cut")))
    within = lambda axis: (
        f"greatest(box.{axis}min / {side!r}D * cut, r{axis} * cut)", f"least(box.{axis}max / {side!r}D * cut, (r{axis} + 1) * cut - 1)"
    )
    scaled = "transform(edges, e -> named_struct(" + ", ".join(f"'{c}', e.{c} / {side!r}D * cut" for c in ("ax", "ay", "bx", "by")) + ", 'e', e))"
    # Coordinates in units of the cells; dividing keeps their order, so a point left of an edge stays left of it.
    numbered = placed.join(regions, ["rx", "ry"]).withColumn("scaled", F.expr(scaled)).withColumn("cx", steps(*within("x"))).withColumn("cy", steps(*within("y")))
    level_with = "greatest(s.ay, s.by) >= cy AND least(s.ay, s.by) <= cy + 1 AND greatest(s.ax, s.bx) >= cx"
    always_crossed = "least(s.ax, s.bx) >= cx + 2 AND least(s.ay, s.by) < cy AND greatest(s.ay, s.by) >= cy + 1"
    cells = numbered.selectExpr(
        "rx", "ry", "cx", "cy", "cd_setor", f"size(filter(scaled, s -> {always_crossed})) % 2 = 1 AS odd",
        f"transform(filter(scaled, s -> {level_with} AND NOT ({always_crossed})), s -> s.e) AS near",
    ).where("odd OR size(near) > 0")
    return cells, regions, side


def points_in_polygons(points: DataFrame, polygons: DataFrame, unique: bool = False) -> DataFrame:
    """Left join of points ``(pid, px, py)`` to the polygon ``(cd_setor, parts)`` whose interior holds them.

    Every point is looked up in its own cell of ``polygon_cells`` and compared with the few edges kept there. Points
    on a boundary, in a hole or outside stay unmatched; where polygons overlap, the smallest ``cd_setor`` counts.

    ``unique`` says that no ``pid`` comes twice. Points then keep their other columns in place of ``px`` and ``py``,
    and are moved between tasks only once, to their cells.
    """
    cells, regions, side = polygon_cells(polygons)
    keys = ["rx", "ry", "cx", "cy"]
    # With one row a cell, no point comes out twice. Spark splits a crowded cell only if the join reads no grouping, so it is stored.
    held = cut_lineage(cells.groupBy(*keys).agg(F.collect_list(F.struct("cd_setor", "odd", "near")).alias("held")))
    placed = F.col("pid").isNotNull() & F.col("px").isNotNull() & F.col("py").isNotNull() & ~F.isnan("px") & ~F.isnan("py")
    how = "left" if unique else "inner"
    region = lambda p: F.when(placed, F.floor(F.col(p) / side))
    cell = lambda p: F.floor(F.col(p) / side * F.col("cut"))
    given = points if unique else points.where(placed)
    keyed = given.select("*", region("px").alias("rx"), region("py").alias("ry")).join(regions, ["rx", "ry"], how)
    met = keyed.select(*points.columns, "rx", "ry", cell("px").alias("cx"), cell("py").alias("cy")).join(held, keys, how)
    holding = f"filter(held, t -> {strictly_within_sql('px', 'py', 't.near', 't.odd')})"
    found = met.select(*[c for c in points.columns if c not in ("px", "py")], F.expr(f"array_min(transform({holding}, t -> t.cd_setor))").alias("cd_setor"))
    if unique:
        return found
    hits = found.groupBy("pid").agg(F.min("cd_setor").alias("cd_setor"))
    return points.select("pid").join(hits, "pid", "left")


#: How far past its ends, in cells, an edge is placed, so that rounding never parts two edges that touch.
SLACK = 1e-6


def crossed_cells(edges: DataFrame, scale: str, x: str, y: str, within: tuple[str, str, str, str] | None = None) -> DataFrame:
    """Edges ``(p, q)``, ``p`` the left end, once for each cell ``(x, y)`` of side 1 / ``scale`` that they run through.

    ``within`` limits the cells to a first and last column and a first and last row. A long edge takes the cells along
    it, not those of its whole box.
    """
    def steps(low: str, high: str, first: str | None, last: str | None) -> Column:
        low, high = f"CAST(floor({low} - {SLACK}D) AS BIGINT)", f"CAST(floor({high} + {SLACK}D) AS BIGINT)"
        if first:
            low, high = f"greatest({low}, {first})", f"least({high}, {last})"
        return F.explode(F.expr(f"CASE WHEN {low} <= {high} THEN sequence({low}, {high}) END"))

    x0, x1, y0, y1 = within or (None,) * 4
    height = lambda at: f"CASE WHEN _bx - _ax > 1e-3D THEN _ay + ({at} - _ax) * (_by - _ay) / (_bx - _ax)"
    left, right = f"greatest(_ax, {x} - {SLACK}D)", f"least(_bx, {x} + 1 + {SLACK}D)"
    scaled = edges.selectExpr("*", *(f"{end}.{axis} * {scale} AS _{name}{axis}" for end, name in (("p", "a"), ("q", "b")) for axis in "xy"))
    placed = scaled.withColumn(x, steps("_ax", "_bx", x0, x1)).selectExpr("*", f"{height(left)} ELSE _ay END AS _from", f"{height(right)} ELSE _by END AS _to")
    return placed.withColumn(y, steps("least(_from, _to)", "greatest(_from, _to)", y0, y1)).select(*edges.columns, x, y)


def edge_contacts(edges: DataFrame) -> DataFrame:
    """``(l, r, rook)``: pairs of different edges ``(p, q)`` that meet elsewhere than in a common end only.

    Either an edge ends on or crosses the other, or both lie on one line and overlap (``rook``). Edges are compared
    within grid cells. Space falls into regions, and one with n edges has about n cells.
    """
    longest = F.percentile_approx(F.greatest(F.expr("q.x - p.x"), F.expr("abs(q.y - p.y)")), 0.99)
    side = 16 * float(edges.agg(longest).first()[0] or 0.0) or 1.0
    placed = crossed_cells(edges, f"1D / {side!r}D", "rx", "ry")
    regions = placed.groupBy("rx", "ry").agg(F.expr("CAST(ceil(sqrt(count(*))) AS BIGINT)").alias("cut"))
    bounds = ("rx * cut", "(rx + 1) * cut - 1", "ry * cut", "(ry + 1) * cut - 1")
    cells = cut_lineage(crossed_cells(sorted_join(placed, regions, ["rx", "ry"]), f"cut / {side!r}D", "cx", "cy", bounds))
    keys = ["rx", "ry", "cx", "cy"]
    left, right = (cells.select(*keys, F.struct("p", "q").alias(name)) for name in "lr")

    turn = lambda e, point: f"signum(({e}.q.x - {e}.p.x) * ({point}.y - {e}.p.y) - ({e}.q.y - {e}.p.y) * ({point}.x - {e}.p.x))"
    shared = {axis: (f"greatest(least(l.p.{axis}, l.q.{axis}), least(r.p.{axis}, r.q.{axis}))",
                     f"least(greatest(l.p.{axis}, l.q.{axis}), greatest(r.p.{axis}, r.q.{axis}))") for axis in "xy"}
    boxes_meet = " AND ".join(f"{low} <= {high}" for low, high in shared.values())
    touching = f"{boxes_meet} AND {turn('l', 'r.p')} * {turn('l', 'r.q')} <= 0 AND {turn('r', 'l.p')} * {turn('r', 'l.q')} <= 0"
    overlapping = f"{turn('l', 'r.p')} = 0 AND {turn('l', 'r.q')} = 0 AND (" + " OR ".join(f"{low} < {high}" for low, high in shared.values()) + ")"
    common_end = "l.p = r.p OR l.p = r.q OR l.q = r.p OR l.q = r.q"
    met = join_cells(left, right, keys).where(F.expr(f"l < r AND {touching} AND ({overlapping} OR NOT ({common_end}))"))
    return met.select("l", "r", F.expr(overlapping).alias("rook")).distinct()


def contiguity_pairs(polygons: DataFrame) -> DataFrame:
    """Queen and rook neighbours ``(src, dst, rule)`` of polygons ``(cd_setor, parts)``.

    Queen: the boundaries share at least one point. Rook: they share a piece of boundary of positive length, whatever
    the vertices along it. Equal corners and equal edges meet by key. Only what they leave, an edge that ends
    on, crosses or partly covers another, is searched for on a grid, where each edge stands once however many
    polygons have it. Pairs that do not touch are never shuffled.
    """
    ends = ("struct(e.ax AS x, e.ay AS y)", "struct(e.bx AS x, e.by AS y)")
    owners = cut_lineage(
        polygons.select("cd_setor", F.explode(F.expr(segments_sql("parts"))).alias("e"))
        .selectExpr("cd_setor", f"least({', '.join(ends)}) AS p", f"greatest({', '.join(ends)}) AS q").distinct()
    )
    corners = owners.select("cd_setor", F.explode(F.array("p", "q")).alias("p")).distinct()

    def sharing(table: DataFrame, keys: list[str], rook: bool) -> DataFrame:
        others = table.withColumnRenamed("cd_setor", "b")
        return sorted_join(table.withColumnRenamed("cd_setor", "a"), others, keys).where("a < b").select("a", "b", F.lit(rook).alias("rook"))

    owner_of = lambda edge, name: owners.select(F.struct("p", "q").alias(edge), F.col("cd_setor").alias(name))
    contacts = edge_contacts(owners.select("p", "q").distinct())
    met = sorted_join(sorted_join(contacts, owner_of("l", "a"), "l"), owner_of("r", "b"), "r").where("a <> b")
    found = sharing(corners, ["p"], False).unionByName(sharing(owners, ["p", "q"], True)).unionByName(met.select("a", "b", "rook"))
    pairs = found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.bool_or("rook").alias("rook"))
    both_ways = pairs.select("rook", F.inline(F.expr("array(struct(a AS src, b AS dst), struct(b AS src, a AS dst))")))
    rules = F.when(F.col("rook"), F.array(F.lit("queen"), F.lit("rook"))).otherwise(F.array(F.lit("queen")))
    return both_ways.select("src", "dst", F.explode(rules).alias("rule"))
