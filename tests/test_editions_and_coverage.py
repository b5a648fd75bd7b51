from pyspark.sql import functions as F

from tractkit.plans.coverage import build_postcode_features, postcode_means, tract_coverage_gaps
from tractkit.plans.editions import compare_gold_editions, delivered_theme, gold_changes, lag_changes


def test_repeated_lines_of_an_edition_must_agree(spark):
    # Made-up deliveries: the same tract in two files, in one with another spelling of a number.
    files = [("a/renda.csv", "CD_SETOR;V06001;V06002;NM_MUN\n1;1,50;7;X\n1;1,5;8;X\n2;.;5;Y\n"), ("b/renda.csv", "V06002;CD_setor\n5; 2 \n9;3\n")]
    df = spark.createDataFrame([(p, bytearray(c.encode())) for p, c in files], "path string, content binary")
    rows = {r["CD_SETOR"]: r for r in delivered_theme(df, "income").collect()}
    assert rows["1"]["V06001"] in ("1,5", "1,50") and rows["1"]["V06002"] is None and rows["1"]["NM_MUN"] == "X"
    assert rows["2"]["V06001"] is None and rows["2"]["V06002"] == "5" and rows["3"]["V06002"] == "9"
    assert delivered_theme(df.limit(0), "income") is None


def test_changes_between_editions(spark):
    schema = "cd_setor string, x double, y double"
    before = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 3.0)], schema)
    after = spark.createDataFrame([("a", 4.0, 5.0), ("c", 6.0, None)], schema)
    got = sorted((tuple(r) for r in gold_changes(before, after, ["x", "y"]).collect()), key=lambda r: r[:2])
    assert got == [
        ("a", "x", True, True, 1.0, 4.0, 3.0), ("a", "y", True, True, None, 5.0, None), ("b", "x", True, False, 2.0, None, None),
        ("b", "y", True, False, 3.0, None, None), ("c", "x", False, True, None, 6.0, None), ("c", "y", False, True, None, None, None),
    ]


def test_lag_counts_neighbours_known_in_both_editions(spark):
    frontier = spark.createDataFrame([("f", 4), ("g", 2)], "cd_setor string, quadrant int")
    edges = spark.createDataFrame([("f", "a"), ("f", "b"), ("f", "c"), ("g", "c"), ("a", "b")], "src string, dst string")
    known = [("a", 2.0, 3.0), ("b", 4.0, 6.0), ("c", None, 9.0), ("f", 8.0, 7.0)]
    changes = spark.createDataFrame(known, "cd_setor string, value_before double, value_after double").selectExpr("*", "value_after - value_before AS change")
    got = {r[0]: tuple(r)[1:] for r in lag_changes(frontier, edges, changes).collect()}
    assert got == {"f": (4, 8.0, 7.0, 2, 3.0, 4.5, 1.5), "g": (2, None, None, 0, None, None, None)}


def test_editions_of_the_given_tables(spark, sf001, tmp_path):
    changes = compare_gold_editions(spark, sf001, str(tmp_path)).cache()
    assert changes.groupBy("cd_setor", "indicator").count().where("count > 1").isEmpty()
    seen = changes.agg(F.count("change"), F.sum((F.col("change") != 0).cast("int")))
    compared, changed = seen.first()
    assert 0 < changed < compared
    assert spark.read.parquet(str(tmp_path / "gold")).count() == changes.where("in_after").select("cd_setor").distinct().count()


def test_postcode_means_by_hand(spark):
    homes = spark.createDataFrame([("1", "a")] * 3 + [("1", "b"), ("1", "z"), ("2", None), ("3", "b"), ("3", "a"), ("4", "c")], "cep string, cd_setor string")
    tracts = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", None)], "cd_setor string, v double")
    got = {r["cep"]: tuple(r)[1:] for r in postcode_means(homes, tracts, ["v"]).collect()}
    assert got == {"1": (5, 4, 2, "a", 2.5), "2": (1, 0, 0, None, None), "3": (2, 2, 2, "a", 3.0), "4": (1, 1, 1, "c", None)}


def test_postcodes_and_gaps_against_sql(spark, sf001, duck):
    homes = duck.execute(
        "SELECT regexp_replace(NUM_CEP, '[^0-9]', '', 'g') cep, count(DISTINCT COD_UNICO_ENDERECO) n FROM address_records "
        "WHERE trim(COD_ESPECIE) = '1' GROUP BY 1 HAVING cep <> ''"
    ).fetchall()
    assert sorted(map(tuple, build_postcode_features(spark, sf001).select("cep", "n_households").collect())) == sorted(homes)
    keys = {
        "basic": "trim(CD_SETOR)", "demography": "trim(CD_setor)", "literacy": "trim(CD_SETOR)", "households": "trim(setor)",
        "income": "trim(CD_SETOR)", "deaths": "trim(CD_SETOR)", "kinship": "trim(CD_SETOR)",
    }
    sets = {name: {r[0] for r in duck.execute(f"SELECT {key} FROM census_{name}").fetchall()} for name, key in keys.items()}
    sets["mesh"] = {str(int(r[0])) for r in duck.execute("SELECT code_tract FROM tract_mesh").fetchall()}
    want = {k: (missing, all(k in sets[s] for s in ("basic", "demography", "mesh")))
            for k in set().union(*sets.values()) if (missing := [s for s in sorted(sets) if k not in sets[s]])}
    got = tract_coverage_gaps(spark, sf001).collect()
    assert {r["cd_setor"]: (r["missing_from"], r["in_diamond"]) for r in got} == want and len(got) == len(want) > 0
