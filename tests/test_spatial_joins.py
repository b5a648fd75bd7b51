import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractkit.operators.geometry import segments_sql, strictly_within_sql, with_centroid
from tractkit.operators import neighbourhood
from tractkit.operators.joins import sorted_join
from tractkit.operators.neighbourhood import gravity, long_values, neighbour_stats
from tractkit.operators import spatial_joins
from tractkit.operators.spatial_joins import contiguity_pairs, knn_edges, points_in_polygons, radius_pairs
from tractkit.sources.mesh import PARTS


def _points(spark, pts):
    return spark.createDataFrame(pts, "id string, x double, y double")


def _brute_knn(pts, k):
    out = {}
    for pid, x, y in pts:
        cands = sorted(((x - bx) ** 2 + (y - by) ** 2, bid) for bid, bx, by in pts if bid != pid)
        out[pid] = [bid for _, bid in cands[:k]]
    return out


def test_knn_matches_brute_force_on_skewed_points(spark):
    rng = random.Random(3)
    pts = [(f"c{i:03d}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(120)]
    pts += [(f"r{i:03d}", rng.uniform(0, 1e5), rng.uniform(-1e5, 0)) for i in range(15)]
    pts += [("dup1", 50.0, 50.0), ("dup2", 50.0, 50.0), ("far", 1e6, 1e6)]
    got = knn_edges(_points(spark, pts), 4).collect()
    by_src = {}
    for r in sorted(got, key=lambda r: (r["src"], r["rank"])):
        by_src.setdefault(r["src"], []).append(r["dst"])
    assert by_src == _brute_knn(pts, 4)


def test_knn_with_fewer_points_than_k(spark):
    pts = [("a", 0.0, 0.0), ("b", 1.0, 0.0), ("c", 5.0, 5.0)]
    got = knn_edges(_points(spark, pts), 5).collect()
    assert len(got) == 6
    assert {r["src"] for r in got} == {"a", "b", "c"}


def test_radius_pairs_match_brute_force(spark):
    rng = random.Random(5)
    pts = [(f"p{i}", float(rng.randint(0, 3000)), float(rng.randint(0, 3000))) for i in range(200)]
    pts += [("e1", 0.0, 0.0), ("e2", 1000.0, 0.0)]
    got = {(r["src"], r["dst"]) for r in radius_pairs(_points(spark, pts), 1000.0).collect()}
    want = {(a, b) for a, ax, ay in pts for b, bx, by in pts if (ax - bx) ** 2 + (ay - by) ** 2 <= 1e6}
    assert got == want
    assert ("e1", "e2") in got


def _square(x0, y0, x1, y1, reverse=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    if reverse:
        ring = ring[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def test_centroid_subtracts_holes(spark):
    parts = [[_square(0, 0, 4, 4), _square(1, 1, 2, 2, reverse=True)]]
    df = spark.createDataFrame([("a", parts)], f"cd_setor string, parts {PARTS.simpleString()}")
    c = with_centroid(df, "parts", "c").select("c.x", "c.y").collect()[0]
    assert c["x"] == pytest.approx(30.5 / 15)
    assert c["y"] == pytest.approx(30.5 / 15)


def test_points_in_polygon_interior_only(spark):
    parts = [[_square(0, 0, 4, 4), _square(1, 1, 2, 2)]]
    polys = spark.createDataFrame([("sq", parts)], f"cd_setor string, parts {PARTS.simpleString()}")
    pts = spark.createDataFrame(
        [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, 9.0, 9.0), (5, None, 1.0), (6, 2.0, 1.5)],
        "pid long, px double, py double",
    )
    got = {r["pid"]: r["cd_setor"] for r in points_in_polygons(pts, polys).collect()}
    assert got == {1: "sq", 2: None, 3: None, 4: None, 5: None, 6: None}
    row = spark.createDataFrame([(parts,)], f"parts {PARTS.simpleString()}")
    assert row.selectExpr(f"{segments_sql()} AS edges").selectExpr(strictly_within_sql("3D", "0.5D", "edges")).collect()[0][0] is True


def test_located_points_keep_their_columns_and_repeated_ids_share_a_polygon(spark):
    shapes = {"b": [[_square(0, 0, 4, 4)]], "a": [[_square(2, 0, 6, 4)]], "far": [[_square(50, 50, 54, 54)]], "none": None}
    polygons = spark.createDataFrame([*shapes.items()], f"cd_setor string, parts {PARTS.simpleString()}")
    rows = [(1, 1.0, 1.0, "x"), (2, 3.0, 1.0, None), (3, 5.0, 1.0, "x"), (4, 4.0, 1.0, "y"), (5, 30.0, 1.0, "out"), (6, None, 1.0, "no place")]
    rows += [(7, float("nan"), 1.0, "no number"), (None, 1.0, 1.0, "no id"), (8, 51.0, 51.0, "z")]
    held = {1: "b", 2: "a", 3: "a", 4: "a", 5: None, 6: None, 7: None, None: None, 8: "far"}
    points = spark.createDataFrame(rows, "pid long, px double, py double, note string")
    kept = points_in_polygons(points, polygons, unique=True)
    assert kept.columns == ["pid", "note", "cd_setor"]
    assert {tuple(r) for r in kept.collect()} == {(r[0], r[3], held[r[0]]) for r in rows} and kept.count() == len(rows)
    again = spark.createDataFrame([(8, 1.0, 1.0, "z"), (None, 51.0, 51.0, "no id")], points.schema)
    found = points_in_polygons(points.union(again), polygons).collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in spark.createDataFrame(
        [(k, "b" if k == 8 else v) for k, v in [*held.items(), (8, None), (None, None)]], "pid long, cd_setor string").collect())
    assert points_in_polygons(points.where("false"), polygons, unique=True).count() == 0
    assert {r.cd_setor for r in points_in_polygons(points, polygons.where("false"), unique=True).collect()} == {None}


def test_contiguity_queen_and_rook(spark):
    polys = {
        "A": [[_square(0, 0, 2, 1)]],
        "B": [[_square(0, 1, 1, 2)]],
        "C": [[_square(1, 1, 2, 2, reverse=True)]],
        "D": [[_square(2, 0, 3, 1)]],
        "E": [[_square(5, 5, 6, 6)]],
    }
    df = spark.createDataFrame(list(polys.items()), f"cd_setor string, parts {PARTS.simpleString()}")
    got = {(r["src"], r["dst"], r["rule"]) for r in contiguity_pairs(df).collect()}
    rook = {("A", "B"), ("A", "C"), ("B", "C"), ("A", "D")}
    queen = rook | {("C", "D")}
    want = {(a, b, "rook") for a, b in rook} | {(a, b, "queen") for a, b in queen}
    want |= {(b, a, r) for a, b, r in want}
    assert got == want


def test_contiguity_by_partial_edges_crossings_and_corners(spark):
    polys = {
        "base": [[_square(0, 0, 100, 1)]],
        "half": [[_square(0, 1, 50.5, 2)]],
        "tip": [[[{"x": 70.25, "y": 1.0}, {"x": 71.0, "y": 3.0}, {"x": 70.0, "y": 3.0}, {"x": 70.25, "y": 1.0}]]],
        "cross": [[_square(90, -1, 91, 0.5)]],
        "inner": [[_square(200, 200, 201, 201)]],
        "ring": [[_square(190, 190, 210, 210), _square(200, 200, 201, 201, reverse=True)]],
        "copy": [[_square(200, 200, 201, 201, reverse=True)]],
        "apart": [[_square(0, 5, 100, 6)]],
        "empty": [],
    }
    df = spark.createDataFrame([*polys.items(), ("none", None)], f"cd_setor string, parts {PARTS.simpleString()}")
    got = {(r["src"], r["dst"], r["rule"]) for r in contiguity_pairs(df).collect()}
    rook = {("base", "half"), ("inner", "ring"), ("copy", "inner"), ("copy", "ring")}
    queen = rook | {("base", "tip"), ("base", "cross")}
    one_way = {(a, b, "rook") for a, b in rook} | {(a, b, "queen") for a, b in queen}
    assert got == one_way | {(b, a, rule) for a, b, rule in one_way}


def _copied_tables(df):
    """The keys of the tables that the plan gathers on the driver to copy them to every task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastExchange" in line]


def test_contiguity_copies_no_table_to_every_task(spark):
    corners = ", ".join(f"struct(double(id + {x}) AS x, double({y}) AS y)" for x, y in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0)))
    pairs = contiguity_pairs(spark.range(2).selectExpr("string(id) AS cd_setor", f"array(array(array({corners}))) AS parts"))
    assert _copied_tables(pairs) == []
    assert pairs.count() == 4


def test_contiguity_of_random_edges_equals_all_pairs(spark):
    rng = random.Random(11)
    triangles = {}
    for i in range(120):
        x, y, size = rng.randint(0, 60), rng.randint(0, 60), rng.choice([2, 3, 40 if i % 15 == 0 else 4])
        corners = [(x + rng.randint(0, size), y + rng.randint(0, size)) for _ in range(3)]
        triangles[f"t{i:03d}"] = [*corners, corners[0]]
    rows = [(k, [[[{"x": float(x), "y": float(y)} for x, y in ring]]]) for k, ring in triangles.items()]
    got = {(r["src"], r["dst"], r["rule"]) for r in contiguity_pairs(spark.createDataFrame(rows, f"cd_setor string, parts {PARTS.simpleString()}")).collect()}

    turn = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    edges = {k: [(a, b) for a, b in zip(ring, ring[1:]) if a != b] for k, ring in triangles.items()}
    want = set()
    for s, t in ((s, t) for s in edges for t in edges if s != t):
        for a, b in edges[s]:
            for c, d in edges[t]:
                low = [max(min(a[i], b[i]), min(c[i], d[i])) for i in (0, 1)]
                high = [min(max(a[i], b[i]), max(c[i], d[i])) for i in (0, 1)]
                if low[0] <= high[0] and low[1] <= high[1] and turn(a, b, c) * turn(a, b, d) <= 0 and turn(c, d, a) * turn(c, d, b) <= 0:
                    want.add((s, t, "queen"))
                    if turn(a, b, c) == turn(a, b, d) == 0 and low != high:
                        want.add((s, t, "rook"))
    assert got == want


def test_neighbour_stats_and_gravity_hand_case(spark):
    xs = {"A": 0.0, "B": 100.0, "C": 400.0, "D": 1000.0, "E": 2500.0, "F": 20000.0}
    vs = {"A": 10.0, "B": 20.0, "C": 30.0, "D": 40.0, "E": None, "F": 80.0}
    pts = _points(spark, [(k, x, 0.0) for k, x in xs.items()])
    edges = knn_edges(pts, 2)
    tracts = spark.createDataFrame([(k, v) for k, v in vs.items()], "cd_setor string, v double")
    stats = {r["cd_setor"]: r for r in neighbour_stats(edges, long_values(tracts, {"t": "v"}), (2,)).collect()}
    expect = {"A": (25, 5, 15, 250), "B": (20, 10, 0, 200), "C": (15, 5, 15, 350), "D": (25, 5, 15, 750),
              "E": (35, 5, 35, 1800), "F": (20, 20, 60, 18250)}
    for k, (lag, het, iso, dist) in expect.items():
        r = stats[k]
        assert (r["lag"], r["hetero"], r["isolation"], r["avg_dist"]) == pytest.approx((lag, het, iso, dist))
    massed = spark.createDataFrame([(k, x, 0.0, vs[k]) for k, x in xs.items()], "id string, x double, y double, m double")
    grav = {r["cd_setor"]: r for r in gravity(radius_pairs(massed, 2000.0, ["m"]), ["m"], [1000.0, 2000.0]).collect()}
    assert grav["A"]["gravity_m_1000m"] == pytest.approx(10.025015, abs=1e-6)
    assert grav["D"]["gravity_m_1000m"] == pytest.approx(40.003098, abs=1e-6)
    assert grav["D"]["gravity_m_2000m"] is None
    assert grav["F"]["gravity_m_2000m"] == pytest.approx(80.0)


def test_neighbour_stats_copy_no_table_to_every_task(spark):
    edges = spark.range(4).selectExpr("string(id) AS src", "string((id + 1) % 4) AS dst", "1 AS rank", "1D AS dist")
    values = long_values(spark.range(4).selectExpr("string(id) AS cd_setor", "double(id) AS m"), {"m": "m"})
    stats = neighbour_stats(edges, values, (1,))
    assert _copied_tables(stats) == []
    assert {(r["cd_setor"], r["lag"]) for r in stats.collect()} == {("0", 1.0), ("1", 2.0), ("2", 3.0), ("3", 0.0)}


def test_neighbour_stats_join_one_row_an_edge_for_all_targets(spark, monkeypatch):
    counts = []

    def counted(*args):
        joined = sorted_join(*args)
        counts.append(joined.count())
        return joined

    monkeypatch.setattr(neighbourhood, "sorted_join", counted)
    edges = spark.range(8).selectExpr("string(id % 4) AS src", "string((id % 4 + id div 4 + 1) % 4) AS dst", "int(id div 4 + 1) AS rank", "1D AS dist")
    values = long_values(spark.range(4).selectExpr("string(id) AS cd_setor", "double(id) AS m"), {"a": "m", "b": "10 * m", "c": "7D"})
    stats = {(r["cd_setor"], r["target"], r["k"]): (r["v"], r["lag"], r["hetero"]) for r in neighbour_stats(edges, values, (1, 2)).collect()}
    assert max(counts) == 8
    assert len(stats) == 24
    assert stats["0", "a", 1] == (0.0, 1.0, 0.0) and stats["0", "b", 2] == (0.0, 15.0, 5.0) and stats["3", "c", 2] == (7.0, 7.0, 0.0)


def test_joins_stay_exact_when_a_third_of_points_share_one_spot(spark):
    rng = random.Random(9)
    hot = [(f"h{i:03d}", 500.0 + rng.choice([0.0, 0.5]), 500.0) for i in range(150)]
    rest = [(f"s{i:03d}", rng.uniform(0, 5000), rng.uniform(0, 5000)) for i in range(300)]
    pts = hot + rest
    got = knn_edges(_points(spark, pts), 6).collect()
    by_src = {}
    for r in sorted(got, key=lambda r: (r["src"], r["rank"])):
        by_src.setdefault(r["src"], []).append(r["dst"])
    assert by_src == _brute_knn(pts, 6)
    pairs = {(r["src"], r["dst"]) for r in radius_pairs(_points(spark, pts), 300.0).collect()}
    want = {(a, b) for a, ax, ay in pts for b, bx, by in pts if (ax - bx) ** 2 + (ay - by) ** 2 <= 300.0 ** 2}
    assert pairs == want


def test_nearest_neighbour_candidates_stay_linear_when_a_third_of_points_fill_a_small_area(spark, monkeypatch):
    """A dense town amid sparse places, and a pile of equal points: exact, with few candidates for each neighbour found."""
    draw = np.random.default_rng(12)
    n, k = 30_000, 5
    xy = draw.uniform(0, 1e6, (n, 2))
    xy[: n // 3] = 4e5 + draw.uniform(0, 300, (n // 3, 2))
    xy[n // 3 : n // 3 + 3000] = 7e5
    frame = spark.createDataFrame([(f"p{i:05d}", float(x), float(y)) for i, (x, y) in enumerate(xy)], "id string, x double, y double").repartition(8)
    candidates = []
    plain = spatial_joins.neighbour_candidates

    def counted(*args):
        found = plain(*args)
        candidates.append(found.count())
        return found

    monkeypatch.setattr(spatial_joins, "neighbour_candidates", counted)
    got = knn_edges(frame, k).toPandas().sort_values(["src", "rank"])
    assert len(got) == n * k and sum(candidates) < 20 * n * k
    by_src = got.groupby("src")["dst"].apply(list)
    for i in draw.integers(0, n, 300):
        d2 = ((xy - xy[i]) ** 2).sum(axis=1)
        d2[i] = np.inf
        assert by_src[f"p{i:05d}"] == [f"p{j:05d}" for j in np.lexsort((np.arange(n), d2))[:k]]


def test_points_are_located_as_by_all_edges_of_every_polygon(spark):
    """A town of small tracts beside a wide ragged one with a hole and an island in it; points also on edges and corners."""
    draw = np.random.default_rng(2)
    shapes = {f"s{i}{j}": [[_square(i, j, i + 1, j + 1)]] for i in range(8) for j in range(8)}
    angles = np.linspace(0, 2 * np.pi, 60, endpoint=False)
    radius = draw.uniform(60, 100, 60)
    ragged = [{"x": float(120 + r * np.cos(a)), "y": float(r * np.sin(a))} for a, r in zip(angles, radius)]
    shapes["wide"] = [[[*ragged, ragged[0]], _square(100, -20, 140, 20)], [_square(110, -5, 120, 5, reverse=True)]]
    points = [*draw.uniform((-5, -110), (230, 110), (1500, 2)), *draw.integers(-2, 12, (300, 2)), *draw.uniform(0, 8, (500, 2))]
    points += [(v["x"], v["y"]) for v in ragged] + [(100.0, 0.0), (115.0, 5.0), (130.0, 0.0), (115.0, 0.0)]
    polygons = spark.createDataFrame(list(shapes.items()), f"cd_setor string, parts {PARTS.simpleString()}")
    frame = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "pid long, px double, py double")

    def holder(x, y):
        for name, parts in shapes.items():
            edges = [(a["x"], a["y"], b["x"], b["y"]) for part in parts for ring in part for a, b in zip(ring, ring[1:])]
            on = any((bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)
                     for ax, ay, bx, by in edges)
            if not on and sum((ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax for ax, ay, bx, by in edges) % 2:
                return name

    got = {r["pid"]: r["cd_setor"] for r in points_in_polygons(frame, polygons).collect()}
    assert got == {i: holder(float(x), float(y)) for i, (x, y) in enumerate(points)}
    cells = spatial_joins.polygon_cells(polygons)[0]
    whole, edges = cells.selectExpr("count_if(size(near) = 0)", "avg(size(near))").first()
    assert whole > 0 and edges < 12 and cells.count() < 40 * len(shapes)
