from pyspark.sql import functions as F

from tractkit.functions.text import parse_number, slug, tract_key_from_double


def test_parse_number_cells(spark):
    cells = ["12,5", "7", ".", "X", "1.234,5", "1d", " 12", "-3,25", "", None, "NaN", "2034.06"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [12.5, 7.0, None, None, None, None, 12.0, -3.25, None, None, None, 2034.06]


def test_slug_drops_accents_and_symbols(spark):
    df = spark.createDataFrame([("Área (km²) do Domicílio",), ("  Óbitos – 15 a 19 ",), (None,)], "d string")
    got = [r[0] for r in df.select(slug(F.col("d"))).collect()]
    assert got == ["area_km2_do_domicilio", "obitos_15_a_19", None]


def test_tract_key_from_float_and_text(spark):
    df = spark.createDataFrame([(355030801000001.0, "355030801000001.0")], "d double, s string")
    row = df.select(tract_key_from_double("d"), tract_key_from_double("s")).collect()[0]
    assert tuple(row) == ("355030801000001", "355030801000001")


def test_normalize_key_by_alias_and_by_digits(spark):
    from tractkit.sources.census import normalize_key

    by_alias = spark.createDataFrame([("x", " 350000001000001 ")], "a string, CD_setor string")
    assert normalize_key(by_alias).columns == ["cd_setor", "a"]
    assert normalize_key(by_alias).collect()[0]["cd_setor"] == "350000001000001"
    by_float = spark.createDataFrame([(355030801000001.0, 1)], "code_tract double, n int")
    assert normalize_key(by_float).collect()[0]["cd_setor"] == "355030801000001"
    by_digits = spark.createDataFrame([("350000001000001", 2)], "unnamed string, n int")
    assert normalize_key(by_digits).collect()[0]["cd_setor"] == "350000001000001"
