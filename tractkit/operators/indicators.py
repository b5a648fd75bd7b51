"""Row-wise census indicators over a joined, code-named tract frame.

Each family is a mapping of output name to SQL expression text, added to a
frame in one ``selectExpr`` (no ``withColumn`` loops on wide tables). Codes are
looked up case-blind; an absent code reads as NULL. Divisions never yield
infinity or NaN: a zero or missing divisor gives NULL, or 0 where the
indicator defines it so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractkit.functions.sql import CodeColumns, div_sql, ident, rate_or_zero_sql, sum0_sql

MINIMUM_WAGE = 1212.0
EPS = "0.000001D"


def age_bands(c: CodeColumns) -> dict[str, str]:
    young = sum0_sql(c.range(1031, 1034))
    adult = sum0_sql(c.range(1035, 1040))
    old = sum0_sql([c("V01041")])
    return {
        "pop_0_19": young,
        "pop_20_69": adult,
        "pop_70_plus": old,
        "pop_total_calc": f"({young} + {adult} + {old})",
    }


def demographic(c: CodeColumns) -> dict[str, str]:
    out = age_bands(c)
    out["razao_sexo"] = div_sql(c("V01006"), f"({c('V01007')} + {EPS})")
    out["densidade_demografica"] = div_sql(c("V0001"), c("AREA_KM2"))
    race = "(" + " + ".join(c.range(1317, 1321)) + ")"
    out["pct_branca"] = div_sql(c("V01317"), race)
    out["pct_preta"] = div_sql(c("V01318"), race)
    out["pct_parda"] = div_sql(c("V01320"), race)
    return out


def household(c: CodeColumns) -> dict[str, str]:
    hh, pop, area = c("V0003"), c("V0001"), c("AREA_KM2")
    agua, esgoto, lixo = div_sql(c("V00111"), hh), div_sql(c("V00309"), hh), div_sql(c("V00397"), hh)
    residents = div_sql(pop, hh)
    weights = ["1D", "2D", "3D", "4.5D"]
    bath = "(" + " + ".join(
        f"coalesce({div_sql(c(f'V{232 + i:05d}'), hh)}, 0D) * {w}" for i, w in enumerate(weights)
    ) + ")"
    pcts = [agua, esgoto, lixo]
    present = " + ".join(f"CASE WHEN {p} IS NOT NULL THEN 1D ELSE 0D END" for p in pcts)
    index = div_sql(sum0_sql(pcts), f"({present})")
    return {
        "pct_agua_rede": agua,
        "pct_esgoto_rede": esgoto,
        "pct_lixo_coletado": lixo,
        "media_moradores_domicilio": residents,
        "densidade_domicilios_km2": div_sql(hh, area),
        "area_media_estimada_m2": div_sql(f"{area} * 1000000D", hh),
        "media_banheiros_domicilio": bath,
        "banheiros_por_pessoa": div_sql(bath, residents),
        "indice_saneamento_basico": index,
        "indicador_precariedade_sanitaria": f"CAST(CASE WHEN {index} < 0.5D THEN 1 ELSE 0 END AS INT)",
    }


def income(c: CodeColumns) -> dict[str, str]:
    heads, residents, mean_inc, var_inc = c("V06001"), c("V06002"), c("V06004"), c("V06005")
    mass = f"({mean_inc} * {heads})"
    per_capita = div_sql(mass, residents)
    sd = f"CASE WHEN {var_inc} >= 0 THEN sqrt({var_inc}) END"
    wage = f"{MINIMUM_WAGE!r}D"
    return {
        "massa_salarial_total": mass,
        "renda_per_capita_estimada": per_capita,
        "desvio_padrao_renda": sd,
        "cv_renda_desigualdade": div_sql(sd, mean_inc),
        "moradores_por_responsavel": div_sql(residents, heads),
        "rendimento_medio_responsavel_sm": f"{mean_inc} / {wage}",
        "renda_per_capita_sm": f"{per_capita} / {wage}",
        "massa_salarial_sm": f"{mass} / {wage}",
        "desvio_padrao_renda_sm": f"({sd}) / {wage}",
    }


WIDE_COLUMNS = [
    "pop_0_19", "pop_20_69", "pop_70_plus", "pop_total_calc", "razao_sexo", "densidade_demografica",
    "pct_branca", "pct_preta", "pct_parda", "pct_agua_rede", "pct_esgoto_rede", "pct_lixo_coletado",
    "media_moradores_domicilio", "densidade_domicilios_km2", "area_media_estimada_m2",
    "media_banheiros_domicilio", "banheiros_por_pessoa", "indice_saneamento_basico",
    "indicador_precariedade_sanitaria", "massa_salarial_total", "renda_per_capita_estimada",
    "desvio_padrao_renda", "cv_renda_desigualdade", "moradores_por_responsavel",
    "rendimento_medio_responsavel_sm", "renda_per_capita_sm", "massa_salarial_sm", "desvio_padrao_renda_sm",
]


def wide_indicators(c: CodeColumns) -> dict[str, str]:
    return {**demographic(c), **household(c), **income(c)}


# --- expert (gold) indicators; they read wide columns, so add them after wide_indicators ---


def expert_demography(c: CodeColumns) -> dict[str, str]:
    b, p, d = "pct_branca", "pct_preta", "pct_parda"
    other = f"greatest(0D, 1D - ({b} + {p} + {d}))"
    return {
        "expert_demog_dependency_ratio": div_sql("(coalesce(pop_0_19, 0D) + coalesce(pop_70_plus, 0D))", "pop_20_69"),
        "expert_demog_aging_index": div_sql("coalesce(pop_70_plus, 0D)", "pop_0_19"),
        "expert_social_racial_diversity_index": (
            f"CASE WHEN {b} IS NOT NULL AND {p} IS NOT NULL AND {d} IS NOT NULL "
            f"THEN 1D - ({b} * {b} + {p} * {p} + {d} * {d} + {other} * {other}) END"
        ),
        "expert_econ_consumption_potential_index": "renda_per_capita_sm * ln(1D + densidade_demografica)",
    }


def expert_health(c: CodeColumns) -> dict[str, str]:
    deaths = sum0_sql([c("V01226"), c("V01227")])
    youth_deaths = sum0_sql(c.range(1231, 1233))
    youth_pop = sum0_sql(c.range(1012, 1014))
    return {
        "raw_health_total_deaths": deaths,
        "expert_health_mortality_rate_1000": rate_or_zero_sql(deaths, c("V0001"), 1000.0),
        "raw_health_youth_male_deaths": youth_deaths,
        "raw_demog_youth_male_pop": youth_pop,
        "expert_health_youth_mortality_rate": rate_or_zero_sql(youth_deaths, youth_pop, 1000.0),
    }


def expert_family(c: CodeColumns) -> dict[str, str]:
    heads = c("V01042")
    return {
        "expert_family_conjugality_rate": rate_or_zero_sql(sum0_sql([c("V01043"), c("V01044")]), heads),
        "expert_family_single_parent_proxy": rate_or_zero_sql(sum0_sql([c("V01046")]), heads),
        "expert_family_multigenerational_rate": rate_or_zero_sql(sum0_sql([c("V01049"), c("V01051")]), heads),
        "expert_family_one_person_household_pct": rate_or_zero_sql(sum0_sql([c("V00017")]), c("V0003")),
    }


def expert_child(c: CodeColumns) -> dict[str, str]:
    def share(bad: tuple[int, int], all_: tuple[int, int]) -> str:
        return rate_or_zero_sql(sum0_sql(c.range(*bad)), sum0_sql(c.range(*all_)))

    return {
        "expert_child_vuln_water_inadequate_pct": share((518, 523), (516, 523)),
        "expert_child_vuln_sewage_inadequate_pct": share((591, 595), (588, 595)),
        "expert_child_vuln_garbage_inadequate_pct": share((620, 623), (618, 623)),
    }


def expert_literacy(c: CodeColumns) -> dict[str, str]:
    total = sum0_sql(c.range(644, 656))
    literate = sum0_sql(c.range(748, 760))
    return {"expert_edu_literacy_rate_15_plus": f"CASE WHEN {total} > 0 THEN least(1D, {literate} / {total}) END"}


EXPERT_COLUMNS = [
    "expert_demog_dependency_ratio", "expert_demog_aging_index", "expert_social_racial_diversity_index",
    "expert_econ_consumption_potential_index", "raw_health_total_deaths", "expert_health_mortality_rate_1000",
    "raw_health_youth_male_deaths", "raw_demog_youth_male_pop", "expert_health_youth_mortality_rate",
    "expert_family_conjugality_rate", "expert_family_single_parent_proxy", "expert_family_multigenerational_rate",
    "expert_family_one_person_household_pct", "expert_child_vuln_water_inadequate_pct",
    "expert_child_vuln_sewage_inadequate_pct", "expert_child_vuln_garbage_inadequate_pct",
    "expert_edu_literacy_rate_15_plus",
]


def expert_indicators(c: CodeColumns) -> dict[str, str]:
    return {**expert_demography(c), **expert_health(c), **expert_family(c), **expert_child(c), **expert_literacy(c)}


def prototype_indicators(c: CodeColumns) -> dict[str, str]:
    """The earlier gold variant: Portuguese names, epsilon divisors, NULL-propagating family ratios."""
    shares = ["pct_branca", "pct_preta", "pct_parda"]
    sq = sum0_sql([f"{s} * {s}" for s in shares])
    other = f"greatest(0D, 1D - {sum0_sql(shares)})"
    deaths = f"({c('V01226')} + {c('V01227')})"
    heads = c("V01042")
    return {
        "razao_dependencia": div_sql("(pop_0_19 + pop_70_plus)", f"(pop_20_69 + {EPS})"),
        "indice_envelhecimento": div_sql("pop_70_plus", f"(pop_0_19 + {EPS})"),
        "indice_diversidade_racial": f"1D - {sq} - {other} * {other}",
        "indice_potencial_consumo": "renda_per_capita_sm * ln(1D + densidade_demografica)",
        "total_obitos": deaths,
        "taxa_mortalidade_1000": f"coalesce({div_sql(deaths, c('V0001'))} * 1000D, 0D)",
        "taxa_conjugalidade": div_sql(f"({c('V01043')} + {c('V01044')})", heads),
        "taxa_monoparental_proxy": div_sql(c("V01046"), heads),
        "taxa_multigeracional": div_sql(f"({c('V01049')} + {c('V01051')})", heads),
        "pct_domicilios_unipessoais": div_sql(c("V00017"), c("V0003")),
    }


PROTOTYPE_COLUMNS = list(prototype_indicators(CodeColumns([])))


def codes_of(df: DataFrame) -> CodeColumns:
    return CodeColumns(df.columns)


def with_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Appends named SQL expressions in one projection."""
    return df.selectExpr("*", *[f"{e} AS {ident(n)}" for n, e in exprs.items()])


def project(df: DataFrame, keep: list[str], exprs: dict[str, str]) -> DataFrame:
    """Keeps some columns and adds named SQL expressions, in one projection."""
    return df.selectExpr(*[ident(k) for k in keep], *[f"{e} AS {ident(n)}" for n, e in exprs.items()])
