"""Jobs on the neighbour graphs against plain numpy computations over the same tracts."""

import hashlib
import math

import numpy as np
import pytest

from tractkit.plans import diamond, screens, spatial


def _graph(ids, xy, k):
    """Row numbers of the k nearest others of every tract, equal distances by key."""
    by_key = np.argsort(ids)
    out = np.empty((len(ids), k), int)
    for i in range(len(ids)):
        d2 = ((xy[by_key] - xy[i]) ** 2).sum(axis=1)
        out[i] = [j for j in by_key[np.argsort(d2, kind="stable")] if j != i][:k]
    return out


def _quadrant(v, lag):
    high, high_lag = v > v.mean(), lag > v.mean()
    return np.select([high & high_lag, ~high & high_lag, ~high & ~high_lag], [1, 2, 3], 4)


@pytest.fixture(scope="module")
def tracts(spark, sf001):
    return spatial.spatial_tracts(spark, sf001).toPandas().sort_values("cd_setor", ignore_index=True)


@pytest.fixture(scope="module")
def near(tracts):
    return _graph(tracts["cd_setor"].to_numpy(str), tracts[["x_m", "y_m"]].to_numpy(float), 15)


@pytest.fixture(scope="module")
def near_in_degrees(tracts):
    return _graph(tracts["cd_setor"].to_numpy(str), tracts[["lon_c", "lat_c"]].to_numpy(float), 5)


def _values(tracts, column):
    return tracts[column.strip("`")].astype(float).fillna(0.0).to_numpy()


def _by_tract(frame, tracts):
    found = frame.toPandas()
    assert sorted(found["cd_setor"]) == tracts["cd_setor"].tolist()
    return found.set_index("cd_setor").loc[tracts["cd_setor"]]


def test_quadrants_of_every_target(spark, sf001, tracts, near):
    found = spatial.local_moran_quadrants(spark, sf001).toPandas()
    assert set(found["quadrant"]) == {1, 2, 3, 4}
    for (target, k), rows in found.groupby(["target", "k"]):
        v = _values(tracts, spatial.TARGETS[target])
        lag = v[near[:, :k]].mean(axis=1)
        clear = np.minimum(abs(lag - v.mean()), abs(v - v.mean())) > 1e-9 * max(1.0, abs(v.mean()))
        got = rows.set_index("cd_setor").loc[tracts["cd_setor"], "quadrant"].to_numpy()
        assert (got == _quadrant(v, lag))[clear].all(), (target, k)


def test_income_variance_among_neighbours(spark, sf001, tracts, near):
    got = _by_tract(spatial.neighbour_income_variance(spark, sf001), tracts)["segregation_index"]
    want = _values(tracts, "renda_per_capita_sm")[near[:, :5]].var(axis=1)
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-9)


def test_income_contrast_labels(spark, sf001, tracts, near_in_degrees):
    got = _by_tract(spatial.lag_ratio_contrast(spark, sf001), tracts)
    v = _values(tracts, "renda_per_capita_sm")
    ratio = (v + 0.001) / (v[near_in_degrees].mean(axis=1) + 0.001)
    np.testing.assert_allclose(got["spatial_lag_income_ratio"], ratio, rtol=1e-9)
    want = ["wealth_island" if r > 1.5 else "service_enclave" if r < 0.8 else None for r in ratio]
    assert [x if isinstance(x, str) else None for x in got["contrast_label"]] == want


def test_clusters_are_significant_quadrants(spark, sf001, tracts, near_in_degrees):
    got = _by_tract(spatial.lisa_clusters(spark, sf001), tracts)
    ids, count = tracts["cd_setor"].tolist(), spatial.LIGHT_PERMUTATIONS
    digest = lambda p: np.argsort([hashlib.md5(f"{spatial.SEED + 1}:{p}:{i}".encode()).hexdigest() for i in ids])[:6]
    draws = np.array([digest(p) for p in range(1, count + 1)])
    for name in spatial.LIGHT_CLUSTERS:
        v = _values(tracts, spatial.LIGHT_TARGETS[name])
        lag = v[near_in_degrees].mean(axis=1)
        z, scale = v - v.mean(), (len(v) - 1) / ((v - v.mean()) ** 2).sum()
        want = np.zeros(len(v), int)
        for i in range(len(v)):
            others = [v[d[d != i][:5]].mean() for d in draws]
            reached = (scale * z[i] * (np.array(others) - v.mean()) >= scale * z[i] * (lag[i] - v.mean()) - 1e-9).sum()
            if (min(reached, count - reached) + 1) / (count + 1) < 0.05:
                want[i] = _quadrant(v, lag)[i]
        assert want.any()
        assert got[f"expert_spatial_cluster_{name}"].tolist() == want.tolist()


def test_social_risk_and_frontier_screens(spark, sf001, tracts, near):
    ids = tracts["cd_setor"].to_numpy(str)
    income, deaths, potential = (_values(tracts, c) for c in ("renda_per_capita_sm", "expert_health_youth_mortality_rate", screens.POTENTIAL))
    unequal = income[near[:, :5]].std(axis=1) / (income[near[:, :5]].mean(axis=1) + 1e-6)
    high = unequal >= np.sort(unequal)[math.ceil(0.9 * len(ids)) - 1] * (1 - 1e-12)
    deadly = _quadrant(deaths, deaths[near[:, :5]].mean(axis=1)) == 1
    got = {(r["cd_setor"], r["mortality_hh"], r["high_inequality"]) for r in screens.screen_social_risk(spark, sf001).collect()}
    assert got == {(i, bool(d), bool(h)) for i, d, h in zip(ids, deadly, high) if d or h}
    sides = _quadrant(potential, potential[near[:, :5]].mean(axis=1))
    assert {tuple(r) for r in screens.screen_frontier(spark, sf001).collect()} == {(i, q) for i, q in zip(ids, sides) if q in (2, 4)}


def test_diamond_holds_gold_and_spatial_columns(spark, sf001, tracts, near):
    frame = diamond.build_diamond_table(spark, sf001)
    got = _by_tract(frame, tracts)
    for target in ("expert_econ_consumption_potential_index", "pessoas"):
        v = _values(tracts, spatial.TARGETS[target])
        for k in spatial.KS:
            lag = v[near[:, :k]].mean(axis=1)
            np.testing.assert_allclose(got[f"{target}_lag_k{k}"], lag, rtol=1e-9, atol=1e-12)
            np.testing.assert_allclose(got[f"{target}_isolation_k{k}"], abs(v - lag), rtol=1e-6, atol=1e-9)
            assert set(got[f"{target}_lisa_sig_k{k}"]) <= {0.0, 1.0}
    xy = tracts[["x_m", "y_m"]].to_numpy(float)
    spacing = np.hypot(*(xy[near[:, :5]] - xy[:, None]).transpose(2, 0, 1)).mean(axis=1)
    np.testing.assert_allclose(got["geo_avg_dist_k5"], spacing, rtol=1e-9)
    np.testing.assert_allclose(got["V0001"].astype(float), tracts["V0001"].astype(float))
