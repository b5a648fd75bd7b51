import numpy as np
import pytest

from tractkit.plans.areas import rollup_area_indicators
from tractkit.plans.diamond import QUALITY_FEATURES, segment_quality
from tractkit.plans.gold import expert_demography_indicators
from tractkit.plans.quality import mesh_keys
from tractkit.plans.wide import tract_frame


def test_areas_derive_indicators_from_summed_counts(spark, sf001):
    tracts = tract_frame(spark, sf001, ("income", "literacy")).toPandas()
    tracts["area"] = tracts["CD_DIST"].str.strip()
    rows = {(r["level"], r["area_code"]): r for r in rollup_area_indicators(spark, sf001).collect()}
    assert {code for level, code in rows if level == "district"} == set(tracts["area"].dropna()) - {""}
    for area, part in tracts.groupby("area"):
        row, sums = rows["district", area], part.sum(numeric_only=True)
        total = lambda first, last: sum(sums[f"V{i:05d}"] for i in range(first, last + 1))
        assert (row["n_tracts"], row["pessoas"], row["domicilios"]) == pytest.approx((len(part), sums["V0001"], sums["V0003"]))
        assert row["expert_demog_dependency_ratio"] == pytest.approx((total(1031, 1034) + sums["V01041"]) / total(1035, 1040))
        assert row["expert_demog_aging_index"] == pytest.approx(sums["V01041"] / total(1031, 1034))
        assert row["expert_edu_literacy_rate_15_plus"] == pytest.approx(min(1, total(748, 760) / total(644, 656)))
        paid = part.assign(mass=part["V06001"] * part["V06004"]).dropna(subset=["mass", "V06002"])
        assert row["renda_per_capita_sm"] == pytest.approx(paid["mass"].sum() / paid["V06002"].sum() / 1212)


def test_segments_are_judged_on_held_out_tracts(spark, sf001):
    rows = sorted(segment_quality(spark, sf001).collect(), key=lambda r: r["segment"])
    keys = {r["k"] for r in mesh_keys(spark, sf001).collect()}
    tracts = expert_demography_indicators(spark, sf001).toPandas()
    tracts = tracts[tracts["cd_setor"].isin(keys)]
    held = tracts["cd_setor"].str[-1].isin(["0", "5"]).to_numpy()
    values = tracts[QUALITY_FEATURES].fillna(0).to_numpy()
    values = (values - values[~held].mean(0)) / values[~held].std(0)
    centers = np.array([r["center"] for r in rows])
    squares = ((values[:, None] - centers) ** 2).sum(2)
    nearest = squares.argmin(1)
    for i, row in enumerate(rows):
        assert (row["n_train"], row["n_held_out"]) == ((nearest[~held] == i).sum(), (nearest[held] == i).sum())
        assert row["center"] == pytest.approx(values[~held & (nearest == i)].mean(0), abs=0.05)
        assert row["within_ratio"] == pytest.approx(squares[held].min(1).sum() / (values[held] ** 2).sum())
        assert row["accepted"] == (row["within_ratio"] <= 0.65)
