import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tractkit.operators.neighbourhood import (
    first_of_permutations,
    global_moments,
    local_moran,
    long_values,
    neighbour_moments,
    neighbour_stats,
    permutation_digests,
    permutation_draws,
    permutation_test,
)
from tractkit.operators.spatial_joins import knn_edges


def _grid(spark):
    rows = []
    for i in range(30):
        for j in range(30):
            hot = i < 6 and j < 6
            noise = ((i * 7919 + j * 104729) % 97) / 97.0
            rows.append((f"t{i:02d}{j:02d}", float(i), float(j), (10.0 if hot else 0.0) + noise))
    return spark.createDataFrame(rows, "id string, x double, y double, v double")


def _tested(spark, partitions):
    df = _grid(spark).repartition(partitions)
    edges = knn_edges(df.select("id", "x", "y"), 8)
    values = long_values(df.withColumnRenamed("id", "cd_setor"), {"t": "v"})
    moments = global_moments(values)
    moran = local_moran(neighbour_stats(edges, values, (8,)), moments)
    return permutation_test(moran, values, (8,), 99, 11)


def test_planted_hot_spot_is_high_high_and_significant(spark):
    rows = {r["cd_setor"]: r for r in _tested(spark, 3).collect()}
    core = [f"t{i:02d}{j:02d}" for i in range(1, 5) for j in range(1, 5)]
    assert all(rows[c]["quadrant"] == 1 for c in core)
    assert all(rows[c]["significant"] for c in core)
    far = [f"t{i:02d}{j:02d}" for i in range(15, 30) for j in range(15, 30)]
    assert np.mean([rows[c]["significant"] for c in far]) < 0.2


def test_flags_do_not_depend_on_partitioning(spark):
    a = {r["cd_setor"]: (r["n_above"], r["quadrant"]) for r in _tested(spark, 1).collect()}
    b = {r["cd_setor"]: (r["n_above"], r["quadrant"]) for r in _tested(spark, 7).collect()}
    assert a == b


def test_lisa_value_formula(spark):
    rows = _tested(spark, 2).where(F.col("cd_setor") == "t0000").collect()[0]
    n, m, ss = rows["n"], rows["m"], rows["ss"]
    assert rows["lisa_i"] == (n - 1) * (rows["v"] - m) * (rows["lag"] - m) / ss


def test_counts_match_draws_made_one_by_one(spark):
    rows = {r["cd_setor"]: r for r in _tested(spark, 4).collect()}
    value = {t: r["v"] for t, r in rows.items()}
    orders = [sorted(value, key=lambda t: hashlib.md5(f"11:{p}:{t}".encode()).hexdigest())[:9] for p in range(1, 100)]
    for tract in [*orders[0], *list(value)[:200]]:
        r = rows[tract]
        lags = [np.mean([value[t] for t in order if t != tract][:8]) for order in orders]
        permuted = [(r["n"] - 1) * (r["v"] - r["m"]) * (lag - r["m"]) / r["ss"] for lag in lags]
        assert r["n_above"] == sum(x >= r["lisa_i"] - 1e-9 for x in permuted)


def test_draws_come_from_the_whole_key_range(spark):
    values = spark.range(6000).selectExpr("lpad(id, 5, '0') as cd_setor", "'t' as target", "cast(id as double) as v")
    drawn = sorted(int(r["cd_setor"]) for r in permutation_draws(values, (5, 15), 99, 3)[1].collect())
    assert len(drawn) > 1000 and drawn[0] < 60 and drawn[-1] > 5940
    assert max(np.diff(drawn)) < 60


def test_first_tracts_of_permutations_do_not_depend_on_the_bound(spark):
    keys = [f"{i:05d}" for i in range(700)]
    tracts = spark.createDataFrame([(k,) for k in keys], "cd_setor string")
    want = {
        (k, p, place) for p in range(1, 41)
        for place, k in enumerate(sorted(keys, key=lambda k: hashlib.md5(f"5:{p}:{k}".encode()).hexdigest())[:6], 1)
    }
    for spare in (0.5, 4.0, 1000.0):  # the first bound leaves too few, the last one all
        assert {tuple(r) for r in first_of_permutations(tracts, 6, 40, 5, spare).collect()} == want
    assert first_of_permutations(tracts.limit(3), 6, 40, 5).count() == 120
    assert first_of_permutations(tracts.limit(0), 6, 40, 5).count() == 0


def test_draws_are_made_in_many_tasks(spark):
    tracts = spark.range(0, 20_000, 1, 1).selectExpr("cast(id as string) as cd_setor")
    digests = permutation_digests(tracts, 20_000, 99, 5)
    assert digests.rdd.getNumPartitions() >= 4
    assert digests.count() == 20_000 * 99
    row = digests.where("cd_setor = '17' and p = 3").collect()
    assert [r["digest"] for r in row] == [hashlib.md5(b"5:3:17").hexdigest()]


def test_neighbour_moments_leave_out_missing_values_and_far_neighbours():
    ranks = pa.array([[1, 2, 3], [1], []], pa.list_(pa.int32()))
    dists = pa.array([[1.0, 3.0, 8.0], [2.0], []], pa.list_(pa.float64()))
    others = pa.array([[4.0, None, 6.0, 1.0, 8.0, 3.0], [5.0, None], []], pa.list_(pa.float64()))
    one, two, none = neighbour_moments(ranks, dists, others, 2, (2, 3)).to_pylist()
    assert one == [
        {"k": 2, "avg_dist": 2.0, "lag": [5.0, 1.0], "hetero": [1.0, 0.0]},
        {"k": 3, "avg_dist": 4.0, "lag": [6.0, 2.0], "hetero": [(8 / 3) ** 0.5, 1.0]},
    ]
    assert two == [{"k": k, "avg_dist": 2.0, "lag": [5.0, None], "hetero": [0.0, None]} for k in (2, 3)]
    assert none == [{"k": k, "avg_dist": None, "lag": [None, None], "hetero": [None, None]} for k in (2, 3)]
