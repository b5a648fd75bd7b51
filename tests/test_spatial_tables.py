"""Spatial tables at sf0.01 against straightforward single-machine computations written here."""

import math
import struct

import numpy as np
import pytest

from tractkit.plans import maps, spatial


def _wkb_parts(buf):
    def geom(pos):
        order = "<" if buf[pos] == 1 else ">"
        kind = struct.unpack_from(order + "I", buf, pos + 1)[0] % 1000
        pos += 5
        if kind == 3:
            nr = struct.unpack_from(order + "I", buf, pos)[0]
            pos += 4
            rings = []
            for _ in range(nr):
                n = struct.unpack_from(order + "I", buf, pos)[0]
                pos += 4
                rings.append(np.array(struct.unpack_from(order + "d" * 2 * n, buf, pos)).reshape(n, 2))
                pos += 16 * n
            return [rings], pos
        n = struct.unpack_from(order + "I", buf, pos)[0]
        pos += 4
        parts = []
        for _ in range(n):
            p, pos = geom(pos)
            parts += p
        return parts, pos

    return geom(0)[0]


def _centroid(parts):
    a_sum = mx = my = 0.0
    for part in parts:
        for j, ring in enumerate(part):
            x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
            x2, y2 = np.roll(x, -1), np.roll(y, -1)
            cross = x * y2 - x2 * y
            s = cross.sum()
            if s == 0:
                continue
            area = abs(s) / 2 * (1 if j == 0 else -1)
            a_sum += area
            mx += area * (ring[0, 0] + ((x + x2) * cross).sum() / (3 * s))
            my += area * (ring[0, 1] + ((y + y2) * cross).sum() / (3 * s))
    return mx / a_sum, my / a_sum


def _poly(lon, lat):
    # Ellipsoidal polyconic, meridian distance by the series used in PROJ (terms up to e^8).
    a, f = 6378137.0, 1 / 298.257222101
    es = 2 * f - f * f
    c = [1, .25, .046875, .01953125, .01068115234375, .75, .46875, .01302083333333333333,
         .00712076822916666666, .36458333333333333333, .00569661458333333333, .3076171875]
    en0 = c[0] - es * (c[1] + es * (c[2] + es * (c[3] + es * c[4])))
    en1 = es * (c[5] - es * (c[2] + es * (c[3] + es * c[4])))
    t = es * es
    en2 = t * (c[6] - es * (c[7] + es * c[8]))
    t *= es
    en3 = t * (c[9] - es * c[10])
    en4 = t * es * c[11]
    phi, lam = math.radians(lat), math.radians(lon + 54.0)
    if phi == 0:
        return a * lam + 5e6, 1e7
    sp, cp = math.sin(phi), math.cos(phi)
    s2 = sp * sp
    ml = en0 * phi - cp * sp * (en1 + s2 * (en2 + s2 * (en3 + s2 * en4)))
    ms = cp / math.sqrt(1 - es * s2) / sp
    lam *= sp
    return a * ms * math.sin(lam) + 5e6, a * (ml + ms * (1 - math.cos(lam))) + 1e7


@pytest.fixture(scope="module")
def mesh_parts(duck):
    rows = duck.sql("SELECT CAST(CAST(code_tract AS DECIMAL(20,0)) AS VARCHAR), geometry FROM tract_mesh").fetchall()
    return {k: _wkb_parts(bytes(g)) for k, g in rows}


def test_centroids_and_projection(spark, sf001, mesh_parts):
    got = {r["cd_setor"]: r for r in spatial.tract_centroids(spark, sf001).collect()}
    assert set(got) == set(mesh_parts)
    for key, parts in list(mesh_parts.items())[:80]:
        lon, lat = _centroid(parts)
        assert got[key]["lon_c"] == pytest.approx(lon, abs=1e-9)
        assert got[key]["lat_c"] == pytest.approx(lat, abs=1e-9)
        proj = [[np.array([_poly(x, y) for x, y in ring]) for ring in part] for part in parts]
        xm, ym = _centroid(proj)
        assert got[key]["x_m"] == pytest.approx(xm, abs=0.05)
        assert got[key]["y_m"] == pytest.approx(ym, abs=0.05)


@pytest.fixture(scope="module")
def points(spark, sf001):
    rows = spatial.spatial_tracts(spark, sf001).select("cd_setor", "x_m", "y_m", "massa_salarial_total").collect()
    return rows


def test_knn_graph_is_exact(spark, sf001, points):
    ids = np.array([r["cd_setor"] for r in points])
    xy = np.array([[r["x_m"], r["y_m"]] for r in points])
    got = {}
    for r in spatial.tract_knn_graph(spark, sf001).collect():
        got.setdefault(r["src"], {})[r["rank"]] = (r["dst"], r["dist"])
    assert len(got) == len(ids)
    for i, src in enumerate(ids):
        d2 = ((xy - xy[i]) ** 2).sum(axis=1)
        order = sorted((d2[j], ids[j]) for j in range(len(ids)) if ids[j] != src)[:15]
        assert [got[src][r + 1][0] for r in range(15)] == [o[1] for o in order]
        assert got[src][15][1] == pytest.approx(math.sqrt(order[-1][0]))


def test_radius_pairs_and_gravity(spark, sf001, points):
    ids = [r["cd_setor"] for r in points]
    xy = np.array([[r["x_m"], r["y_m"]] for r in points])
    mass = [r["massa_salarial_total"] for r in points]
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    want = {(ids[i], ids[j]) for i, j in zip(*np.nonzero(d <= 5000.0))}
    got = {(r["src"], r["dst"]) for r in spatial.tract_radius_pairs(spark, sf001).collect()}
    assert got == want
    grav = {r["cd_setor"]: r for r in spatial.gravity_accessibility(spark, sf001).collect()}
    for i in range(0, len(ids), 7):
        for r in (1000, 2000, 5000):
            near = np.nonzero(d[i] <= r)[0]
            if any(mass[j] is None for j in near):
                expect = None
            else:
                expect = sum(mass[j] / max(d[i, j], 1.0) ** 1.5 for j in near)
            value = grav[ids[i]][f"gravity_massa_salarial_total_{r}m"]
            if expect is None:
                assert value is None
            else:
                assert value == pytest.approx(expect, rel=1e-9)


def _inside_ring(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _on_ring(px, py, ring):
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and min(ax, bx) <= px <= max(ax, bx) \
                and min(ay, by) <= py <= max(ay, by):
            return True
    return False


def _containing(mesh_parts, lon, lat):
    if lon is None or lat is None or math.isnan(lon) or math.isnan(lat):
        return None
    for key, parts in mesh_parts.items():
        if any(_on_ring(lon, lat, ring) for part in parts for ring in part):
            continue
        if any(_inside_ring(lon, lat, p[0]) and not any(_inside_ring(lon, lat, h) for h in p[1:]) for p in parts):
            return key
    return None


def test_locate_points(spark, sf001, duck, mesh_parts):
    reqs = duck.sql("SELECT request_id, longitude, latitude FROM site_requests").fetchall()
    got = {r["request_id"]: r["cd_setor"] for r in maps.locate_points(spark, sf001).collect()}
    for rid, lon, lat in reqs:
        assert got[rid] == _containing(mesh_parts, lon, lat), rid


def _segments(parts):
    out = []
    for part in parts:
        for ring in part:
            for i in range(len(ring)):
                a, b = ring[i], ring[(i + 1) % len(ring)]
                if a[0] != b[0] or a[1] != b[1]:
                    out.append((float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    return out


def _orient(ax, ay, bx, by, px, py):
    v = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return int(v > 0) - int(v < 0)


def _touch(s, t):
    o1, o2 = _orient(*s, t[0], t[1]), _orient(*s, t[2], t[3])
    o3, o4 = _orient(*t, s[0], s[1]), _orient(*t, s[2], s[3])
    box = max(min(s[0], s[2]), min(t[0], t[2])) <= min(max(s[0], s[2]), max(t[0], t[2])) and \
        max(min(s[1], s[3]), min(t[1], t[3])) <= min(max(s[1], s[3]), max(t[1], t[3]))
    touch = box and o1 * o2 <= 0 and o3 * o4 <= 0
    ox = min(max(s[0], s[2]), max(t[0], t[2])) - max(min(s[0], s[2]), min(t[0], t[2]))
    oy = min(max(s[1], s[3]), max(t[1], t[3])) - max(min(s[1], s[3]), min(t[1], t[3]))
    return touch, touch and o1 == 0 and o2 == 0 and (ox > 0 or oy > 0)


def test_contiguity_on_mesh_subset(spark, sf001, mesh_parts):
    from pyspark.sql import functions as F

    from tractkit.operators.spatial_joins import contiguity_pairs
    from tractkit.sources.mesh import read_mesh

    keys = sorted(mesh_parts)[:90]
    polys = read_mesh(spark, sf001).where(F.col("cd_setor").isin(keys)).select("cd_setor", "parts")
    got = {(r["src"], r["dst"], r["rule"]) for r in contiguity_pairs(polys).collect()}
    segs = {k: _segments(mesh_parts[k]) for k in keys}
    want = set()
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            queen = rook = False
            for s in segs[a]:
                for t in segs[b]:
                    q, r = _touch(s, t)
                    queen, rook = queen or q, rook or r
            for rule, flag in (("queen", queen), ("rook", rook)):
                if flag:
                    want |= {(a, b, rule), (b, a, rule)}
    assert got == want
    assert any(r == "rook" for _, _, r in got)


def _nearest(ids, xy, i, k):
    d2 = ((xy - xy[i]) ** 2).sum(axis=1)
    order = sorted((d2[j], ids[j], j) for j in range(len(ids)) if ids[j] != ids[i])[:k]
    return [o[2] for o in order], [math.sqrt(o[0]) for o in order]


def test_light_layer_against_numpy(spark, sf001):
    tracts = spatial.spatial_tracts(spark, sf001).toPandas()
    ids = tracts["cd_setor"].tolist()
    xy = tracts[["lon_c", "lat_c"]].to_numpy()
    got = {r["cd_setor"]: r for r in spatial.build_spatial_light(spark, sf001).collect()}
    assert set(got) == set(ids)
    for name, col in spatial.LIGHT_TARGETS.items():
        v = tracts[col].fillna(0.0).to_numpy()
        for i in range(0, len(ids), 9):
            nb, _ = _nearest(ids, xy, i, 5)
            smooth = v[nb].mean()
            row = got[ids[i]]
            assert row[f"spatial_smooth_{name}_k5"] == pytest.approx(smooth, rel=1e-9, abs=1e-12)
            assert row[f"spatial_lag_{name}_ratio"] == pytest.approx((v[i] + 0.001) / (smooth + 0.001), rel=1e-9)
    for name in spatial.LIGHT_CLUSTERS:
        assert {r[f"expert_spatial_cluster_{name}"] for r in got.values()} <= {0, 1, 2, 3, 4}


def test_neighbour_statistics_against_numpy(spark, sf001):
    tracts = spatial.spatial_tracts(spark, sf001).toPandas()
    ids = tracts["cd_setor"].tolist()
    xy = tracts[["x_m", "y_m"]].to_numpy()
    stats = spatial.neighbour_statistics(spark, sf001).toPandas().set_index(["cd_setor", "target", "k"])
    constants = {r["target"] for r in spatial.constant_targets_query(spark, sf001).collect() if r["is_constant"]}
    for target, expr in spatial.TARGETS.items():
        col = expr.strip("`")
        v = tracts[col].fillna(0.0).to_numpy()
        if target in constants:
            assert target not in set(stats.index.get_level_values("target"))
            continue
        for i in range(0, len(ids), 23):
            for k in (5, 10, 15):
                nb, dist = _nearest(ids, xy, i, k)
                lag, het = v[nb].mean(), v[nb].std()
                r = stats.loc[(ids[i], target, k)]
                assert r["lag"] == pytest.approx(lag, rel=1e-9, abs=1e-12)
                assert r["hetero"] == pytest.approx(het, rel=1e-6, abs=1e-9)
                assert r["isolation"] == pytest.approx(abs(v[i] - lag), rel=1e-9, abs=1e-12)
                assert r["zscore"] == pytest.approx((v[i] - lag) / (het + 1e-6), rel=1e-6, abs=1e-9)
                assert r["avg_dist"] == pytest.approx(np.mean(dist), rel=1e-9)
