"""Map products and profiles against plain Python/pandas computations over the same inputs."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tractkit.operators.stats import exact_quantile
from tractkit.plans import gold, maps, profile, screens, spatial
from tractkit.sources.mesh import decode_wkb


def test_geojson_round_trip(spark, sf001, duck):
    wkb = {str(int(k)): bytes(g) for k, g in duck.sql("SELECT code_tract, geometry FROM tract_mesh").fetchall()}
    potential = {r["cd_setor"]: r["expert_econ_consumption_potential_index"]
                 for r in gold.build_gold_table(spark, sf001).collect()}
    rows = maps.export_tract_geojson(spark, sf001).collect()
    assert len(rows) == len(set(wkb) & set(potential))
    for r in rows[:60]:
        feature = json.loads(r["feature"])
        assert feature["type"] == "Feature" and feature["geometry"]["type"] == "MultiPolygon"
        want = [[[[p["x"], p["y"]] for p in ring] for ring in part] for part in decode_wkb(wkb[r["id_setor"]])]
        assert feature["geometry"]["coordinates"] == want
        props = feature["properties"]
        assert props["id_setor"] == r["id_setor"]
        assert "expert_econ_consumption_potential_index" in props
        value = potential[r["id_setor"]]
        assert (props["expert_econ_consumption_potential_index"] is None) == (value is None)


def test_area_centers_are_means_of_centroids(spark, sf001, duck):
    cents = spatial.tract_centroids_frame(spark, sf001, ["code_muni", "code_district"]).toPandas()
    got = {(r["level"], r["area_code"]): r for r in maps.area_centers(spark, sf001).collect()}
    for level, col in (("municipality", "code_muni"), ("district", "code_district")):
        for code, grp in cents.groupby(col):
            r = got[(level, code)]
            assert r["n_tracts"] == len(grp)
            assert r["lon"] == pytest.approx(grp["lon_c"].mean())
            assert r["lat"] == pytest.approx(grp["lat_c"].mean())


def test_class_bins(spark, sf001):
    col = "expert_econ_consumption_potential_index"
    vals = {r["cd_setor"]: r[col] for r in gold.build_gold_table(spark, sf001).collect() if r[col] is not None}
    lo, hi = min(vals.values()), max(vals.values())
    got = {r["cd_setor"]: (r["bin"], r["bin_lo"]) for r in maps.map_class_bins(spark, sf001).collect()}
    assert set(got) == set(vals)
    for key, v in vals.items():
        b = 1 if hi == lo else min(int(math.floor((v - lo) / (hi - lo) * 6)) + 1, 6)
        assert got[key][0] == b
        assert got[key][1] == pytest.approx(lo + (b - 1) * (hi - lo) / 6)


def test_exact_quantile_of_tied_values(spark):
    df = spark.range(1000).selectExpr("CASE WHEN id < 900 THEN 5D ELSE id END AS v")
    assert [exact_quantile(df, "v", q) for q in (0.1, 0.9, 0.901, 1.0)] == [5.0, 5.0, 900.0, 999.0]


def test_exact_quantile_matches_rank_definition(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(size=5000), np.full(700, 1.25), [np.nan] * 0])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 30, "v double")
    ordered = np.sort(values)
    for q in (0.75, 0.9, 0.5, 0.01, 1.0):
        rank = math.ceil(round(q * len(values), 9))
        assert exact_quantile(df, "v", q) == ordered[rank - 1]


def test_district_relative_profile_against_pandas(spark, sf001, duck):
    prof = profile.district_relative_profile(spark, sf001).toPandas()
    mesh = duck.sql(
        "SELECT CAST(CAST(code_tract AS DECIMAL(20,0)) AS VARCHAR) AS cd_setor, code_district, code_muni FROM tract_mesh"
    ).df()
    df = prof.merge(mesh, on="cd_setor")
    assert (df["id_distrito"] == df["code_district"]).all()
    for feature, grp in df.groupby("feature"):
        means = grp.groupby("code_district")["value"].mean()
        mx = grp.groupby("code_muni")["value"].max().fillna(1.0).replace(0.0, 1.0)
        for _, r in grp.head(40).iterrows():
            want_mean = means[r["code_district"]]
            if pd.isna(want_mean):
                assert pd.isna(r["district_mean"])
            else:
                assert r["district_mean"] == pytest.approx(want_mean)
                assert r["district_scaled"] == pytest.approx(want_mean / mx[r["code_muni"]])
    assert set(df["feature"]) == {
        "rendimento_medio_responsavel_sm", "expert_econ_consumption_potential_index",
        "expert_social_racial_diversity_index", "expert_demog_aging_index",
        "expert_econ_consumption_potential_index_isolation_k5",
        "expert_econ_consumption_potential_index_inequality_k5",
    }


def test_screen_opportunity_thresholds(spark, sf001):
    tracts = spatial.spatial_tracts(spark, sf001).toPandas()
    edges = spatial.tract_knn_graph(spark, sf001, 5).toPandas()
    spacing = edges.groupby("src")["dist"].mean()
    pot = tracts.set_index("cd_setor")["expert_econ_consumption_potential_index"]

    def q(series, p):
        s = np.sort(series.dropna().to_numpy())
        return s[math.ceil(p * len(s)) - 1]

    p75, s75 = q(pot, 0.75), q(spacing, 0.75)
    want = {k for k in pot.index if pd.notna(pot[k]) and pot[k] >= p75 and spacing.get(k, -1) >= s75}
    got = {r["cd_setor"] for r in screens.screen_opportunity(spark, sf001).collect()}
    assert got == want
