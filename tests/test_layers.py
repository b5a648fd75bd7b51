"""Written layers and streams: complete columns, key checks, folders of part files."""

import pytest
from pyspark.sql import functions as F

from tractkit.operators.quality import null_profile
from tractkit.plans import gold, maps, spatial, wide
from tractkit.plans.silver import convert_new_files
from tractkit.streaming.surroundings import incremental_surroundings_conversion


def test_gold_holds_every_column_of_the_wide_table(spark, sf001, tmp_path):
    wide.write_wide(spark, sf001, str(tmp_path / "wide"))
    gold.write_gold(spark, sf001, str(tmp_path / "gold"))
    written = spark.read.parquet(str(tmp_path / "gold"))
    missing = set(spark.read.parquet(str(tmp_path / "wide")).columns) - set(written.columns)
    assert not missing and set(gold.EXPERT_COLUMNS) <= set(written.columns)
    published = maps.publish_features(written).columns
    assert published[0] == "id_setor" and {"cd_sit", "cd_tipo"} <= set(published)
    assert not [c for c in published[1:] if c in maps.REGISTRY_COLUMNS or c.startswith(("cd_mun", "nm_", "cd_dist", "cd_uf", "cd_reg", "cd_sub"))]


def test_differing_rows_of_one_tract_stop_the_write(spark, tmp_path):
    rows = [("1 ", "5"), ("1", "5"), ("2", "7"), ("2", "8")]
    spark.createDataFrame(rows, "CD_SETOR string, V06001 string").write.parquet(str(tmp_path / "census_income.parquet"))
    with pytest.raises(ValueError, match="income"):
        wide.require_unique_keys(spark, str(tmp_path), ("income",))


def test_light_layer_is_written(spark, sf001, tmp_path):
    out = spark.read.parquet(spatial.write_spatial_light(spark, sf001, str(tmp_path / "light")))
    assert out.count() == out.select("cd_setor").distinct().count() > 0
    assert out.where("expert_spatial_cluster_income between 0 and 4").count() == out.count()


def test_archives_are_converted_from_a_file_and_from_a_folder(spark, sf001, tmp_path):
    archives = spark.read.parquet(f"{sf001}/surroundings_archives.parquet")
    archives.repartition(3).write.parquet(str(tmp_path / "data/surroundings_archives.parquet"))
    status = lambda folder, out: sorted(map(tuple, incremental_surroundings_conversion(spark, folder, str(tmp_path / out)).collect()))
    found = status(str(tmp_path / "data"), "from-folder")
    assert found == status(sf001, "from-file") and len(found) == archives.count()
    assert status(str(tmp_path / "data"), "from-folder") == found


def test_equal_file_names_of_two_folders_are_both_converted(spark, sf001, tmp_path):
    paths = []
    for folder, count in (("a", 3), ("b", 4)):
        (tmp_path / folder).mkdir()
        paths.append(str(tmp_path / folder / "renda.csv"))
        (tmp_path / folder / "renda.csv").write_text("CD_SETOR;V06001\n" + f"350000001000001;{count}\n")
    catalog = spark.read.parquet(f"{sf001}/variable_catalog.parquet")
    done = convert_new_files(spark, "income", paths, catalog, str(tmp_path / "out"))
    assert set(done.values()) == {"written"}
    written = spark.read.parquet(str(tmp_path / "out/*"))
    assert {r[1] for r in written.collect()} == {3.0, 4.0}


def test_null_profile_of_an_empty_table(spark):
    assert null_profile(spark.createDataFrame([], "a int, b string")).count() == 0


def test_null_profile_counts(spark):
    got = null_profile(spark.createDataFrame([(1, None), (2, "x"), (3, None), (4, None)], "a int, b string")).collect()
    assert [tuple(r) for r in got] == [("b", 3, 75.0)]


def test_points_of_the_graph_need_no_indicators(spark, sf001):
    full = spatial.spatial_tracts(spark, sf001).select("cd_setor", F.round("x_m", 3))
    lean = spatial.tract_points(spark, sf001).select(F.col("id").alias("cd_setor"), F.round("x", 3))
    assert full.exceptAll(lean).count() == lean.exceptAll(full).count() == 0
