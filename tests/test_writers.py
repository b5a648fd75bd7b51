import os
import tempfile

from pyspark.sql import functions as F

from tractkit.plans import gold, maps, silver, surroundings
from tractkit.sources.catalog import name_map


def _scratch():
    return tempfile.mkdtemp(prefix="tractkit-out-")


def test_silver_write_skips_finished_themes(spark, sf001):
    out = _scratch()
    first = silver.write_silver(spark, sf001, out)
    assert set(first.values()) == {"written"}
    second = silver.write_silver(spark, sf001, out)
    assert set(second.values()) == {"skipped"}
    basic = spark.read.parquet(os.path.join(out, "basic"))
    names = name_map(spark.read.parquet(os.path.join(sf001, "variable_catalog.parquet")))
    people = names["V0001"]
    assert people.endswith("_v0001")
    assert people in basic.columns and "NM_MUN" in basic.columns
    assert dict(basic.dtypes)[people] == "double"


def test_gold_write_reports_rows(spark, sf001):
    out = os.path.join(_scratch(), "gold")
    n = gold.write_gold(spark, sf001, out)
    assert n == gold.build_gold_table(spark, sf001).count()
    written = spark.read.parquet(out)
    assert "expert_edu_literacy_rate_15_plus" in written.columns and "massa_salarial_total" in written.columns


def test_published_layers(spark, sf001):
    out = _scratch()
    layers = {"gold": gold.gold_frame(spark, sf001)}
    paths = maps.write_published(spark, sf001, out, layers)
    mesh = spark.read.parquet(paths["mesh"])
    assert {"id_setor", "nm_municipio", "geometry", "srid"} <= set(mesh.columns)
    published = spark.read.parquet(paths["gold"])
    assert published.columns[0] == "id_setor"
    assert all(c == c.lower() for c in published.columns)


def test_surroundings_write_and_rejects(spark, sf001):
    out = _scratch()
    paths = surroundings.write_surroundings(spark, sf001, out)
    rejects = spark.read.parquet(paths["rejects"]).collect()
    statuses = surroundings.archive_encodings(spark, sf001).collect()
    assert len(rejects) == sum(1 for s in statuses if not s["readable"])
    assert all(r["reason"] for r in rejects)
