import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractkit.operators.buffers import covered_cells, place_levels, rim_cells, sums_within
from tractkit.plans import spatial

SCHEMA = "id string, x double, y double, m double, n double"


def _brute(points, r):
    placed = [p for p in points if p[1] is not None and p[2] is not None]
    out = {}
    for i, x, y, *_ in placed:
        near = [p for p in placed if (p[1] - x) ** 2 + (p[2] - y) ** 2 <= r * r]
        out[i] = (sum(p[3] or 0.0 for p in near), sum(p[4] or 0.0 for p in near))
    return out


@pytest.mark.parametrize("r", [100.0, 1000.0, 4321.0])
def test_sums_equal_all_pairs(spark, r):
    rng = random.Random(11)
    place = lambda: (rng.gauss(0, 150), rng.gauss(0, 150)) if rng.random() < 0.7 else (rng.uniform(-9000, 9000), rng.uniform(-9000, 9000))
    points = [(f"p{i}", *place(), rng.choice([None, 1.0, 2.5, -3.0]), float(i)) for i in range(1500)]
    points += [(f"pile{i}", 50.0, 50.0, 1.0, 1.0) for i in range(300)]
    points += [("edge0", 20000.0, 0.0, 1.0, 1.0), ("edge1", 20000.0 + r, 0.0, 1.0, 1.0), ("edge2", 20000.0 + r + 0.001, 0.0, 1.0, 1.0)]
    points += [("no x", None, 0.0, 5.0, 5.0), ("no y", 0.0, None, 5.0, 5.0), ("alone", 1e6, -1e6, None, None)]
    got = {row["id"]: (row["m"], row["n"]) for row in sums_within(spark.createDataFrame(points, SCHEMA), ["m", "n"], r).collect()}
    want = _brute(points, r)
    assert set(got) == set(want)
    for i, sums in want.items():
        assert got[i] == pytest.approx(sums, abs=1e-6)
    assert got["edge0"] == (2.0, 2.0)


def test_no_points_give_no_sums(spark):
    assert sums_within(spark.createDataFrame([], SCHEMA), ["m", "n"], 1000.0).collect() == []


def test_rows_grow_with_the_root_of_the_points_around(spark):
    def rows_of_a_point(n):
        points = spark.range(n).select((F.rand(1) * 3000).alias("x"), (F.rand(2) * 3000).alias("y"), F.lit(1.0).alias("m"))
        places = place_levels(points.checkpoint(), ["m"], 1000.0).checkpoint()
        deepest = places.agg(F.max("level")).first()[0]
        members = places.select("ux", "uy", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("j")).selectExpr(
            "j", "shiftright(ux, 16 - j) AS cx", "shiftright(uy, 16 - j) AS cy"
        )
        return (rim_cells(places).join(members, ["j", "cx", "cy"]).count() + covered_cells(places).count()) / n

    assert rows_of_a_point(6400) < 2.6 * rows_of_a_point(1600)  # pairs of a point grow fourfold


def test_tract_sums_equal_all_pairs(spark, sf001):
    tracts = spatial.spatial_tracts(spark, sf001).toPandas()
    xy = tracts[["x_m", "y_m"]].to_numpy(float)
    near = np.hypot(*(xy[:, None] - xy[None]).transpose(2, 0, 1))
    young = tracts[["V01034", "V01035", "V01036"]].astype(float).fillna(0).sum(axis=1).to_numpy()
    masses = {"wage_mass": tracts["massa_salarial_total"].astype(float).fillna(0).to_numpy(), "pop": tracts["V0001"].astype(float).fillna(0).to_numpy(), "youth_pop": young}
    got = spatial.buffer_sums_query(spark, sf001).toPandas().set_index("cd_setor").loc[tracts["cd_setor"]]
    assert len(got) == len(tracts)
    for name, mass in masses.items():
        for label, r in (("1km", 1000.0), ("2km", 2000.0)):
            np.testing.assert_allclose(got[f"expert_market_gravity_{name}_{label}"].to_numpy(float), (near <= r) @ mass, rtol=1e-9, atol=1e-6)
