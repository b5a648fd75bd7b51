import numpy as np
import pytest

from tractkit.plans import features
from tractkit.plans.features import choose_features, write_model_features
from tractkit.sources.census import ALL_CODES


def test_constant_and_repeated_features_are_dropped(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=200), rng.normal(size=200)
    columns = {"a": a, "like a": a + 0.01 * b, "flat": np.full(200, 3.0), "b": b, "less a": -5 * a + 1e6, "mixed": a + b, "like mixed": a + b + 0.02 * a}
    rows = [tuple(map(float, row)) for row in zip(*columns.values())]
    names = [*columns, "empty", "once"]
    rows = [(*row, None, 1.0 if i else None) for i, row in enumerate(rows)]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in names))
    found = {name: (position, status, twin, r) for name, position, status, twin, r in choose_features(table, names)}
    assert [found[c][0] for c in names] == list(range(1, 10))
    assert {c: s for c, (_, s, *_) in found.items()} == {
        "a": "kept", "like a": "redundant", "flat": "constant", "b": "kept", "less a": "redundant", "mixed": "kept", "like mixed": "redundant",
        "empty": "constant", "once": "kept",
    }
    assert found["less a"][2:] == ("a", pytest.approx(-1.0))
    assert found["like mixed"][2:] == ("mixed", pytest.approx(np.corrcoef(columns["mixed"], columns["like mixed"])[0, 1]))


def test_empty_table_has_only_constant_features(spark):
    assert choose_features(spark.createDataFrame([], "a double, b int"), ["a", "b"]) == [("a", 1, "constant", None, None), ("b", 2, "constant", None, None)]


def test_written_features_do_not_repeat_each_other(spark, sf001, tmp_path):
    table = spark.read.parquet(write_model_features(spark, sf001, str(tmp_path / "features"))).toPandas()
    assert table["cd_setor"].is_unique and len(table.columns) > 20
    values = table.drop(columns="cd_setor").astype(float).fillna(0.0).to_numpy()
    assert (np.ptp(values, axis=0) > 0).all()
    alike = np.abs(np.corrcoef(values.T))
    assert alike[~np.eye(len(alike), dtype=bool)].max() <= 0.95 + 1e-9


def test_features_load_only_the_census_columns_they_need(spark, monkeypatch):
    asked = {}

    def diamond(session, data_dir, **options):
        asked.update(options)
        return session.range(3).selectExpr("cast(id as string) as cd_setor", *[f"cast(id as double) as `{c}`" for c in features.EXPERT_COLUMNS]), []

    monkeypatch.setattr(features, "diamond_frame", diamond)
    assert features.select_model_features(spark, "").count() == len(features.EXPERT_COLUMNS)
    assert asked["codes"] and len(asked["codes"]) < len(ALL_CODES)
