"""Values of census tables and reports against SQL over the raw tables or cases written out by hand."""

import pytest

from tractkit.plans import gold, quality, silver, surroundings
from tractkit.sources.catalog import variable_names


def test_last_definition_names_a_variable(spark):
    rows = [
        ("Básico", 1, 1, "Variável", "Descrição"), ("Básico", 1, 2, "V0001", "Total de pessoas"), ("Básico", 1, 3, " v0002 ", "Área (km²)"),
        ("Óbitos", 2, 1, "V0001", "Moradores"), ("Óbitos", 2, 2, "V0003", None), ("Óbitos", 2, 3, None, "Nota"),
        ("Básico", 1, 9, "V0003", "Antes"), ("Siglas", 3, 1, "V0001", "Sigla"),
    ]
    catalog = spark.createDataFrame(rows, "sheet string, sheet_no int, row_no int, code string, description string")
    assert {tuple(r) for r in variable_names(catalog).collect()} == {
        ("V0001", "moradores_v0001", "Óbitos", 2), ("V0002", "area_km2_v0002", "Básico", 1), ("V0003", "v0003", "Óbitos", 2),
    }


def test_silver_cells_hold_the_numbers_of_a_theme(spark, sf001, duck):
    codes = [f"V0600{i}" for i in range(1, 6)]
    number = "try_cast(replace(trim({0}), ',', '.') AS DOUBLE)"
    want = {}
    for code in codes:
        for tract, value in duck.sql(f"SELECT trim(CD_SETOR), max({number.format(code)}) FROM census_income GROUP BY 1").fetchall():
            want[tract, code] = value
    cells = silver.silver_cells(spark, sf001).where("theme = 'income'").collect()
    assert len(cells) == len(want)
    assert {(r["cd_setor"], r["code"]): r["value"] for r in cells} == want
    assert all(r["column_name"].endswith(r["code"].lower()) for r in cells)


def test_column_profile_of_gold(spark, sf001):
    table = gold.build_gold_table(spark, sf001).toPandas()
    found = {r["column_name"]: r for r in quality.column_profile(spark, sf001).collect()}
    assert not found.pop("taxa_alfabetizacao_15_mais")["present"]
    assert set(found) == set(table.columns) - {"cd_setor"}
    for name, r in found.items():
        values = table[name].astype(float).dropna()
        assert r["present"] and r["n_non_null"] == len(values)
        assert (r["min_v"], r["mean_v"], r["max_v"], r["total"]) == pytest.approx((values.min(), values.mean(), values.max(), values.sum()))


def test_study_area_matches_districts_in_any_case(spark, sf001, duck):
    town, district = duck.sql("SELECT name_muni, name_district FROM tract_mesh WHERE name_district IS NOT NULL ORDER BY code_tract DESC LIMIT 1").fetchall()[0]
    got = {r["cd_setor"] for r in quality.filter_study_area(spark, sf001, town, [district.lower(), "nowhere"]).collect()}
    want = duck.execute(
        "SELECT CAST(CAST(code_tract AS DECIMAL(20,0)) AS VARCHAR) FROM tract_mesh WHERE name_muni = ? AND upper(name_district) = upper(?)", [town, district]
    ).fetchall()
    assert got == {k for k, in want} and got
    assert quality.filter_study_area(spark, sf001, town.lower() + "?", [district]).count() == 0


def test_surroundings_shares_by_hand(spark):
    codes = surroundings.SURROUNDINGS_CODES
    row = lambda tract, households, first: (tract, households, first, *[None] * (len(codes) - 2))
    schema = "cd_setor string, " + ", ".join(f"{c.lower()} double" for c in codes)
    rows = spark.createDataFrame([row("a", 40.0, 10.0), row("b", 0.0, 5.0), row("c", None, 5.0)], schema)
    got = {(r["cd_setor"], r["code"]): r["share"] for r in surroundings.surroundings_share_cells(rows).collect()}
    assert len(got) == 3 * (len(codes) - 1)
    assert got.pop(("a", codes[1])) == 0.25
    assert set(got.values()) == {0.0}
