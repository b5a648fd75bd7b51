from tractkit.operators.catalog_search import search_terms
from tractkit.plans.quality import unmatched_keys


def test_search_leaves_out_words_and_looks_in_chosen_columns(spark):
    catalog = spark.createDataFrame(
        [(1, 1, "V1", "Renda média", "x"), (1, 2, "V2", "Renda de IDOSOS", None), (1, 3, "renda", None, "y"), (1, 4, None, None, "RENDA")],
        "sheet_no int, row_no int, code string, description string, note string",
    )
    found = lambda **options: sorted(r["row_no"] for r in search_terms(catalog, ["renda"], **options).collect())
    assert found() == [1, 2, 3]
    assert found(without=("idosos",)) == [1, 3]
    assert found(columns=("note",)) == [4]


def test_unmatched_keys_show_how_each_side_writes_them(spark, tmp_path):
    # Made-up keys: the features lack a digit, so nothing meets.
    spark.createDataFrame([("11 ",), ("12",), ("13",)], "CD_SETOR string").write.parquet(str(tmp_path / "census_basic.parquet"))
    spark.createDataFrame([("11",), ("12",), ("13",)], "CD_setor string").write.parquet(str(tmp_path / "census_demography.parquet"))
    spark.createDataFrame([(110.0,), (120.0,)], "code_tract double").write.parquet(str(tmp_path / "tract_mesh.parquet"))
    assert sorted(map(tuple, unmatched_keys(spark, str(tmp_path), 2).collect())) == [("features", "11"), ("features", "12"), ("mesh", "110"), ("mesh", "120")]
