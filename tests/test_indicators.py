import pytest

from tractkit.functions.sql import CodeColumns
from tractkit.operators import indicators as ind


def _eval(spark, row: dict, family, extra: dict | None = None):
    cols = list(row)
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} double" for c in cols))
    codes = CodeColumns(df.columns)
    if extra:
        df = ind.with_columns(df, extra(codes))
    out = ind.project(df, [], family(codes)).collect()[0].asDict()
    return out


def test_sex_ratio_with_no_women(spark):
    out = _eval(spark, {"V01006": 5.0, "V01007": 0.0, "V0001": 10.0, "AREA_KM2": 0.0}, ind.demographic)
    assert out["razao_sexo"] == pytest.approx(5_000_000.0)
    assert out["densidade_demografica"] is None


def test_bathroom_index_and_sanitation(spark):
    row = {"V0003": 10.0, "V0001": 20.0, "AREA_KM2": 2.0, "V00232": 4.0, "V00233": 3.0, "V00234": 2.0,
           "V00235": 1.0, "V00111": 9.0, "V00309": None, "V00397": 3.0}
    out = _eval(spark, row, ind.household)
    assert out["media_banheiros_domicilio"] == pytest.approx(2.05)
    assert out["indice_saneamento_basico"] == pytest.approx(0.6)
    assert out["indicador_precariedade_sanitaria"] == 0


def test_sanitation_all_missing(spark):
    out = _eval(spark, {"V0003": 0.0, "V0001": 3.0}, ind.household)
    assert out["indice_saneamento_basico"] is None
    assert out["indicador_precariedade_sanitaria"] == 0


def test_income_example(spark):
    out = _eval(spark, {"V06001": 100.0, "V06002": 400.0, "V06004": 2424.0, "V06005": 4.0}, ind.income)
    assert out["massa_salarial_total"] == pytest.approx(242400.0)
    assert out["renda_per_capita_estimada"] == pytest.approx(606.0)
    assert out["rendimento_medio_responsavel_sm"] == pytest.approx(2.0)
    assert out["renda_per_capita_sm"] == pytest.approx(0.5)
    assert out["desvio_padrao_renda"] == pytest.approx(2.0)


def _with_wide(spark, row):
    return _eval(spark, row, ind.expert_indicators, extra=ind.wide_indicators)


def test_dependency_and_diversity(spark):
    row = {"V01031": 30.0, "V01035": 80.0, "V01041": 10.0, "V01317": 1.0, "V01318": 1.0, "V01319": 1.0,
           "V01320": 1.0, "V01321": 0.0}
    out = _with_wide(spark, row)
    assert out["expert_demog_dependency_ratio"] == pytest.approx(0.5)
    assert out["expert_social_racial_diversity_index"] == pytest.approx(0.75)


def test_dependency_null_without_adults(spark):
    out = _with_wide(spark, {"V01031": 30.0, "V01041": 10.0})
    assert out["expert_demog_dependency_ratio"] is None
    assert out["expert_social_racial_diversity_index"] is None


def test_mortality_rules(spark):
    out = _with_wide(spark, {"V01226": 2.0, "V01227": None, "V0001": 500.0})
    assert out["raw_health_total_deaths"] == 2.0
    assert out["expert_health_mortality_rate_1000"] == pytest.approx(4.0)
    out = _with_wide(spark, {"V01226": 2.0, "V0001": 0.0})
    assert out["expert_health_mortality_rate_1000"] == 0.0


def test_literacy_capped_and_null(spark):
    assert _with_wide(spark, {"V00644": 100.0, "V00748": 105.0})["expert_edu_literacy_rate_15_plus"] == 1.0
    assert _with_wide(spark, {"V00644": 0.0, "V00748": 0.0})["expert_edu_literacy_rate_15_plus"] is None


def test_prototype_diversity_all_missing_is_zero(spark):
    out = _eval(spark, {"V0001": 1.0}, ind.prototype_indicators, extra=ind.wide_indicators)
    assert out["indice_diversidade_racial"] == 0.0
    assert out["taxa_mortalidade_1000"] == 0.0
    assert out["taxa_conjugalidade"] is None
