"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes the same rows as the Spark job of the same name from
the raw tables registered as views under their own names. They exist to check
the Spark plans against an independent formulation; the jobs never run them.
"""

from __future__ import annotations

NUMERAL = r"'-?[0-9]+(\.[0-9]+)?'"


def _num(cell: str) -> str:
    t = f"replace(trim({cell}), ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, {NUMERAL}) THEN CAST({t} AS DOUBLE) END"


def _codes(start: int, end: int) -> list[str]:
    return [f"V{i:05d}" for i in range(start, end + 1)]


def _sum0(cells: list[str]) -> str:
    return "(" + " + ".join(f"coalesce({c}, 0)" for c in cells) + ")"


def _typed(table: str, key: str, cols: list[str]) -> str:
    body = ", ".join(f"{_num(c)} AS {c.upper()}" for c in cols)
    return f"(SELECT DISTINCT trim({key}) AS cd_setor, {body} FROM (SELECT DISTINCT * FROM {table}))"


BASIC = _typed("census_basic", "CD_SETOR", ["AREA_KM2", "v0001", "v0003"])
DEMOG = _typed("census_demography", "CD_setor",
               ["V01006", "V01007"] + _codes(1031, 1041) + _codes(1012, 1014) + _codes(1317, 1321))
INCOME = _typed("census_income", "CD_SETOR", _codes(6001, 6005))
DEATHS = _typed("census_deaths", "CD_SETOR", ["V01226", "V01227", "V01231", "V01232", "V01233"])
LITERACY = _typed("census_literacy", "CD_SETOR", _codes(644, 656) + _codes(748, 760))
KINSHIP = _typed("census_kinship", "CD_SETOR", _codes(1042, 1051))
HOUSEHOLDS = _typed("census_households", "setor", ["V00017"] + _codes(516, 523) + _codes(588, 595) + _codes(618, 623))

DEMOGRAPHIC_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  {_sum0(_codes(1031, 1034))} AS pop_0_19,
  {_sum0(_codes(1035, 1040))} AS pop_20_69,
  coalesce(V01041, 0) AS pop_70_plus,
  {_sum0(_codes(1031, 1041))} AS pop_total_calc,
  V01006 / (V01007 + 0.000001) AS razao_sexo,
  CASE WHEN AREA_KM2 != 0 THEN V0001 / AREA_KM2 END AS densidade_demografica,
  CASE WHEN (V01317 + V01318 + V01319 + V01320 + V01321) != 0
       THEN V01317 / (V01317 + V01318 + V01319 + V01320 + V01321) END AS pct_branca,
  CASE WHEN (V01317 + V01318 + V01319 + V01320 + V01321) != 0
       THEN V01318 / (V01317 + V01318 + V01319 + V01320 + V01321) END AS pct_preta,
  CASE WHEN (V01317 + V01318 + V01319 + V01320 + V01321) != 0
       THEN V01320 / (V01317 + V01318 + V01319 + V01320 + V01321) END AS pct_parda
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor
"""

INCOME_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  V06004 * V06001 AS massa_salarial_total,
  CASE WHEN V06002 != 0 THEN V06004 * V06001 / V06002 END AS renda_per_capita_estimada,
  CASE WHEN V06005 >= 0 THEN sqrt(V06005) END AS desvio_padrao_renda,
  CASE WHEN V06004 != 0 AND V06005 >= 0 THEN sqrt(V06005) / V06004 END AS cv_renda_desigualdade,
  CASE WHEN V06001 != 0 THEN V06002 / V06001 END AS moradores_por_responsavel,
  V06004 / 1212 AS rendimento_medio_responsavel_sm,
  CASE WHEN V06002 != 0 THEN V06004 * V06001 / V06002 / 1212 END AS renda_per_capita_sm,
  V06004 * V06001 / 1212 AS massa_salarial_sm,
  CASE WHEN V06005 >= 0 THEN sqrt(V06005) / 1212 END AS desvio_padrao_renda_sm
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {INCOME} i ON b.cd_setor = i.cd_setor
"""

EXPERT_HEALTH_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  {_sum0(['V01226', 'V01227'])} AS raw_health_total_deaths,
  CASE WHEN V0001 > 0 THEN {_sum0(['V01226', 'V01227'])} / V0001 * 1000 ELSE 0 END AS expert_health_mortality_rate_1000,
  {_sum0(_codes(1231, 1233))} AS raw_health_youth_male_deaths,
  {_sum0(_codes(1012, 1014))} AS raw_demog_youth_male_pop,
  CASE WHEN {_sum0(_codes(1012, 1014))} > 0
       THEN {_sum0(_codes(1231, 1233))} / {_sum0(_codes(1012, 1014))} * 1000 ELSE 0 END
       AS expert_health_youth_mortality_rate
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {DEATHS} x ON b.cd_setor = x.cd_setor
"""

LITERACY_RATE_INDICATOR_SQL = f"""
SELECT b.cd_setor,
  CASE WHEN {_sum0(_codes(644, 656))} > 0
       THEN least(1, {_sum0(_codes(748, 760))} / {_sum0(_codes(644, 656))}) END AS expert_edu_literacy_rate_15_plus
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {LITERACY} l ON b.cd_setor = l.cd_setor
"""

EXPERT_FAMILY_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  CASE WHEN V01042 > 0 THEN {_sum0(['V01043', 'V01044'])} / V01042 ELSE 0 END AS expert_family_conjugality_rate,
  CASE WHEN V01042 > 0 THEN coalesce(V01046, 0) / V01042 ELSE 0 END AS expert_family_single_parent_proxy,
  CASE WHEN V01042 > 0 THEN {_sum0(['V01049', 'V01051'])} / V01042 ELSE 0 END AS expert_family_multigenerational_rate,
  CASE WHEN V0003 > 0 THEN coalesce(V00017, 0) / V0003 ELSE 0 END AS expert_family_one_person_household_pct
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor
LEFT JOIN {KINSHIP} k ON b.cd_setor = k.cd_setor LEFT JOIN {HOUSEHOLDS} h ON b.cd_setor = h.cd_setor
"""


def _share(bad: tuple[int, int], all_: tuple[int, int]) -> str:
    d = _sum0(_codes(*all_))
    return f"CASE WHEN {d} > 0 THEN {_sum0(_codes(*bad))} / {d} ELSE 0 END"


CHILD_VULNERABILITY_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  {_share((518, 523), (516, 523))} AS expert_child_vuln_water_inadequate_pct,
  {_share((591, 595), (588, 595))} AS expert_child_vuln_sewage_inadequate_pct,
  {_share((620, 623), (618, 623))} AS expert_child_vuln_garbage_inadequate_pct
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {HOUSEHOLDS} h ON b.cd_setor = h.cd_setor
"""

RECONCILE_AGE_TOTALS_SQL = f"""
SELECT sum({_sum0(_codes(1031, 1041))}) AS total_age_bands,
       sum(coalesce(V0001, 0)) AS total_people,
       sum({_sum0(_codes(1031, 1041))}) - sum(coalesce(V0001, 0)) AS difference
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor
"""

LITERACY_RULE_CHECK_SQL = f"""
WITH l AS {LITERACY},
pairs AS (
  SELECT unnest([{", ".join(f"V{644 + i:05d} IS NOT NULL AND V{748 + i:05d} IS NOT NULL AND V{644 + i:05d} >= V{748 + i:05d}" for i in range(13))}]) AS ok
  FROM l
)
SELECT coalesce(ok, false) AS passed, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY 1
"""

KEY_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT trim(CD_SETOR) AS k FROM census_basic
           INTERSECT SELECT DISTINCT trim(CD_setor) FROM census_demography),
m AS (SELECT DISTINCT CAST(CAST(code_tract AS DECIMAL(20, 0)) AS VARCHAR) AS k FROM tract_mesh)
SELECT (SELECT count(*) FROM f) AS n_features, (SELECT count(*) FROM m) AS n_mesh,
       (SELECT count(*) FROM f JOIN m USING (k)) AS n_both,
       (SELECT count(*) FROM f WHERE k NOT IN (SELECT k FROM m)) AS n_features_only,
       (SELECT count(*) FROM m WHERE k NOT IN (SELECT k FROM f)) AS n_mesh_only
"""

DUPLICATE_CODES_SQL = """
SELECT upper(trim(code)) AS code_key, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT sheet_no) AS BIGINT) AS n_sheets
FROM variable_catalog
WHERE sheet NOT LIKE '%Siglas%' AND code IS NOT NULL AND trim(code) != 'Variável'
GROUP BY 1 HAVING count(*) > 1
"""

SEARCH_CATALOG_TERMS_SQL = """
SELECT sheet_no, row_no, t.term, code, description
FROM variable_catalog, (VALUES ('alfabetizadas'), ('banheiro'), ('ÓBITOS'), ('cor ou raça')) t(term)
WHERE coalesce(contains(lower(code), lower(t.term)), false) OR coalesce(contains(lower(description), lower(t.term)), false)
"""

CATALOG_MATCH_CONTEXT_SQL = """
WITH a AS (SELECT sheet_no, min(row_no) AS anchor FROM variable_catalog
           WHERE contains(lower(description), 'banheiro') GROUP BY sheet_no)
SELECT c.sheet_no, c.row_no, CAST(c.row_no - a.anchor AS INT) AS "offset", c.code, c.description
FROM variable_catalog c JOIN a USING (sheet_no)
WHERE c.row_no BETWEEN a.anchor - 2 AND a.anchor + 5
"""

PREVIEW_SLICE_SQL = """
SELECT * FROM census_income
ORDER BY CD_SETOR NULLS FIRST, V06001 NULLS FIRST, V06002 NULLS FIRST, V06003 NULLS FIRST, V06004 NULLS FIRST,
         V06005 NULLS FIRST
LIMIT 20 OFFSET 10
"""

DISTINCT_DISTRICT_NAMES_SQL = """
SELECT name_district, CAST(count(*) AS BIGINT) AS n_tracts FROM tract_mesh GROUP BY name_district
"""

_PRESENT = "LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NUM_CEP IS NOT NULL"
_LAT_OK = f"regexp_full_match(replace(LATITUDE, ',', '.'), {NUMERAL})"
_LON_OK = f"regexp_full_match(replace(LONGITUDE, ',', '.'), {NUMERAL})"

ADDRESS_COORDINATE_REJECTS_SQL = f"""
SELECT COD_UNICO_ENDERECO, LATITUDE, LONGITUDE,
       CASE WHEN NOT {_LAT_OK} AND {_LON_OK} THEN 'latitude'
            WHEN {_LAT_OK} AND NOT {_LON_OK} THEN 'longitude' ELSE 'both' END AS reason
FROM address_records WHERE {_PRESENT} AND NOT ({_LAT_OK} AND {_LON_OK})
"""

_REGISTER = f"""(SELECT COD_UNICO_ENDERECO, COD_UF, trim(NUM_ENDERECO) AS numero,
    regexp_replace(NUM_CEP, '[^0-9]', '', 'g') AS cep,
    CAST(replace(LATITUDE, ',', '.') AS DOUBLE) AS latitude, CAST(replace(LONGITUDE, ',', '.') AS DOUBLE) AS longitude
  FROM address_records WHERE {_PRESENT} AND {_LAT_OK} AND {_LON_OK})"""

ADDRESS_POSTCODE_LOAD_SQL = f"""
SELECT COD_UF, cep, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT COD_UNICO_ENDERECO) AS BIGINT) AS n_addresses,
       CAST(count(DISTINCT numero) AS BIGINT) AS n_numbers
FROM {_REGISTER} GROUP BY COD_UF, cep
"""

GEOCODE_REQUESTS_SQL = f"""
WITH reg AS (SELECT DISTINCT COD_UNICO_ENDERECO, cep, numero, latitude, longitude FROM {_REGISTER} WHERE cep != ''),
pts AS (SELECT cep, numero, avg(latitude) AS lat, avg(longitude) AS lon, count(*) AS n FROM reg GROUP BY cep, numero),
req AS (SELECT request_id, regexp_replace(postcode, '[^0-9]', '', 'g') AS cep, trim(house_number) AS numero,
               CASE WHEN NOT isnan(latitude) THEN latitude END AS lat, CASE WHEN NOT isnan(longitude) THEN longitude END AS lon
        FROM site_requests)
SELECT request_id, p.n IS NOT NULL AS matched, CAST(coalesce(p.n, 0) AS BIGINT) AS n_addresses,
       CASE WHEN p.n IS NOT NULL THEN p.lat ELSE req.lat END AS latitude,
       CASE WHEN p.n IS NOT NULL THEN p.lon ELSE req.lon END AS longitude
FROM req LEFT JOIN pts p ON req.cep = p.cep AND req.numero = p.numero
"""

KEY_CARDINALITY_SQL = " UNION ALL ".join(
    [
        f"SELECT 'census_{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT trim({k})) AS BIGINT) AS n_keys FROM census_{t}"
        for t, k in [("basic", "CD_SETOR"), ("demography", "CD_setor"), ("literacy", "CD_SETOR"), ("households", "setor"),
                     ("income", "CD_SETOR"), ("deaths", "CD_SETOR"), ("kinship", "CD_SETOR")]
    ]
    + ["SELECT 'tract_mesh', CAST(count(*) AS BIGINT), CAST(count(DISTINCT code_tract) AS BIGINT) FROM tract_mesh"]
)

LAYER_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS row_count, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ["census_basic", "census_demography", "census_literacy", "census_households", "census_income",
              "census_deaths", "census_kinship", "surroundings_archives", "tract_mesh", "address_records",
              "site_requests", "variable_catalog"]
)

HOUSEHOLDS_ALL = _typed("census_households", "setor", ["V00111", "V00309", "V00397"] + _codes(232, 235))
BASIC_HH = _typed("census_basic", "CD_SETOR", ["AREA_KM2", "v0001", "v0003"])


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) != 0 THEN ({n}) / ({d}) END"


_BATH = " + ".join(f"coalesce({_ratio(f'V{232 + i:05d}', 'V0003')}, 0) * {w}" for i, w in enumerate(["1", "2", "3", "4.5"]))
_PCTS = [_ratio(c, "V0003") for c in ("V00111", "V00309", "V00397")]
_PRESENT = " + ".join(f"CASE WHEN {p} IS NOT NULL THEN 1 ELSE 0 END" for p in _PCTS)
_SANITATION = f"CASE WHEN ({_PRESENT}) > 0 THEN ({' + '.join(f'coalesce({p}, 0)' for p in _PCTS)}) / ({_PRESENT}) END"

HOUSEHOLD_INDICATORS_SQL = f"""
SELECT b.cd_setor,
  {_PCTS[0]} AS pct_agua_rede, {_PCTS[1]} AS pct_esgoto_rede, {_PCTS[2]} AS pct_lixo_coletado,
  {_ratio('V0001', 'V0003')} AS media_moradores_domicilio,
  {_ratio('V0003', 'AREA_KM2')} AS densidade_domicilios_km2,
  {_ratio('AREA_KM2 * 1000000', 'V0003')} AS area_media_estimada_m2,
  ({_BATH}) AS media_banheiros_domicilio,
  {_ratio(f'({_BATH})', _ratio('V0001', 'V0003'))} AS banheiros_por_pessoa,
  {_SANITATION} AS indice_saneamento_basico,
  CAST(CASE WHEN {_SANITATION} < 0.5 THEN 1 ELSE 0 END AS INTEGER) AS indicador_precariedade_sanitaria
FROM {BASIC_HH} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {HOUSEHOLDS_ALL} h ON b.cd_setor = h.cd_setor
"""

HOUSEHOLD_SHARES_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM census_households),
cells AS (UNPIVOT (SELECT trim(setor) AS cd_setor, * EXCLUDE (setor) FROM h) ON COLUMNS(* EXCLUDE (cd_setor))
          INTO NAME code VALUE cell),
b AS {BASIC_HH}
SELECT cells.cd_setor, upper(code) AS code, coalesce({_ratio(_num('cell'), 'b.V0003')}, 0) AS share
FROM cells LEFT JOIN b ON cells.cd_setor = b.cd_setor
"""

MARKET_POTENTIAL_SQL = f"""
SELECT b.cd_setor, {_ratio('V06004 * V06001', 'AREA_KM2')} AS expert_market_potential_score
FROM {BASIC} b JOIN {DEMOG} d ON b.cd_setor = d.cd_setor LEFT JOIN {INCOME} i ON b.cd_setor = i.cd_setor
"""


def _cell_quality(theme: str, key: str) -> str:
    # UNPIVOT drops NULL cells, so NULL and empty cells are counted as rows minus non-empty cells.
    return f"""
    SELECT '{theme}' AS theme, upper(code) AS code, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM census_{theme})) AS BIGINT) AS n_rows,
      CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM census_{theme})) - count_if(t != '') AS BIGINT) AS n_null,
      CAST(count_if(t = '.') AS BIGINT) AS n_dot,
      CAST(count_if(upper(t) = 'X') AS BIGINT) AS n_x,
      CAST(count_if(t != '' AND t != '.' AND upper(t) != 'X' AND regexp_full_match(replace(t, ',', '.'), {NUMERAL})) AS BIGINT) AS n_number,
      CAST(count_if(t != '' AND t != '.' AND upper(t) != 'X' AND NOT regexp_full_match(replace(t, ',', '.'), {NUMERAL})) AS BIGINT) AS n_junk
    FROM (SELECT code, trim(cell) AS t FROM (
      UNPIVOT (SELECT * EXCLUDE ({key}) FROM (SELECT DISTINCT * FROM census_{theme}))
      ON COLUMNS(lambda c: NOT (starts_with(c, 'CD_') OR starts_with(c, 'NM_'))) INTO NAME code VALUE cell))
    GROUP BY code"""


RAW_CELL_QUALITY_SQL = " UNION ALL ".join(
    _cell_quality(t, k) for t, k in [("basic", "CD_SETOR"), ("demography", "CD_setor"), ("literacy", "CD_SETOR"),
                                      ("households", "setor"), ("income", "CD_SETOR"), ("deaths", "CD_SETOR"),
                                      ("kinship", "CD_SETOR")]
)

_WIDE_DEMOG = f"SELECT * FROM ({DEMOGRAPHIC_INDICATORS_SQL})"
_WIDE_INCOME = f"SELECT * FROM ({INCOME_INDICATORS_SQL})"
KINSHIP_ALL = _typed("census_kinship", "CD_SETOR", ["V01042", "V01043", "V01044", "V01046", "V01049", "V01051"])
DEATHS_ALL = _typed("census_deaths", "CD_SETOR", ["V01226", "V01227"])
HOUSEHOLDS_ONE = _typed("census_households", "setor", ["V00017"])

EXPERT_DEMOGRAPHY_INDICATORS_SQL = f"""
WITH d AS ({_WIDE_DEMOG}), i AS ({_WIDE_INCOME}),
w AS (SELECT d.*, i.renda_per_capita_sm, greatest(0, 1 - (pct_branca + pct_preta + pct_parda)) AS o
      FROM d JOIN i USING (cd_setor))
SELECT cd_setor,
  {_ratio('pop_0_19 + pop_70_plus', 'pop_20_69')} AS expert_demog_dependency_ratio,
  {_ratio('pop_70_plus', 'pop_0_19')} AS expert_demog_aging_index,
  1 - (pct_branca * pct_branca + pct_preta * pct_preta + pct_parda * pct_parda + o * o) AS expert_social_racial_diversity_index,
  renda_per_capita_sm * ln(1 + densidade_demografica) AS expert_econ_consumption_potential_index
FROM w
"""

BUILD_GOLD_PROTOTYPE_SQL = f"""
WITH d AS ({_WIDE_DEMOG}), i AS ({_WIDE_INCOME}),
w AS (SELECT d.*, i.renda_per_capita_sm, b.V0001, b.V0003, k.*, x.V01226, x.V01227, h.V00017
      FROM d JOIN i USING (cd_setor) JOIN {BASIC_HH} b USING (cd_setor)
      LEFT JOIN {KINSHIP_ALL} k USING (cd_setor) LEFT JOIN {DEATHS_ALL} x USING (cd_setor)
      LEFT JOIN {HOUSEHOLDS_ONE} h USING (cd_setor)),
s AS (SELECT *, coalesce(pct_branca, 0) + coalesce(pct_preta, 0) + coalesce(pct_parda, 0) AS share_sum,
             coalesce(pct_branca * pct_branca, 0) + coalesce(pct_preta * pct_preta, 0) + coalesce(pct_parda * pct_parda, 0) AS sq
      FROM w)
SELECT cd_setor,
  {_ratio('pop_0_19 + pop_70_plus', 'pop_20_69 + 0.000001')} AS razao_dependencia,
  {_ratio('pop_70_plus', 'pop_0_19 + 0.000001')} AS indice_envelhecimento,
  1 - sq - greatest(0, 1 - share_sum) * greatest(0, 1 - share_sum) AS indice_diversidade_racial,
  renda_per_capita_sm * ln(1 + densidade_demografica) AS indice_potencial_consumo,
  V01226 + V01227 AS total_obitos,
  coalesce({_ratio('V01226 + V01227', 'V0001')} * 1000, 0) AS taxa_mortalidade_1000,
  {_ratio('V01043 + V01044', 'V01042')} AS taxa_conjugalidade,
  {_ratio('V01046', 'V01042')} AS taxa_monoparental_proxy,
  {_ratio('V01049 + V01051', 'V01042')} AS taxa_multigeracional,
  {_ratio('V00017', 'V0003')} AS pct_domicilios_unipessoais
FROM s
"""

DUPLICATE_TRACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT 'census_{t}' AS table_name, k AS cd_setor, CAST(n AS BIGINT) AS n_rows, CAST(nd AS BIGINT) AS n_distinct
    FROM (SELECT trim({key}) AS k, count(*) AS n FROM census_{t} GROUP BY 1 HAVING count(*) > 1)
    JOIN (SELECT trim({key}) AS k, count(*) AS nd FROM (SELECT DISTINCT * FROM census_{t}) GROUP BY 1) USING (k)"""
    for t, key in [("basic", "CD_SETOR"), ("demography", "CD_setor"), ("literacy", "CD_SETOR"), ("households", "setor"),
                   ("income", "CD_SETOR"), ("deaths", "CD_SETOR"), ("kinship", "CD_SETOR")]
)

REFERENCE_SQL = {
    "expert_demography_indicators": EXPERT_DEMOGRAPHY_INDICATORS_SQL,
    "build_gold_prototype": BUILD_GOLD_PROTOTYPE_SQL,
    "duplicate_tract_keys": DUPLICATE_TRACT_KEYS_SQL,
    "household_indicators": HOUSEHOLD_INDICATORS_SQL,
    "household_shares": HOUSEHOLD_SHARES_SQL,
    "market_potential": MARKET_POTENTIAL_SQL,
    "raw_cell_quality": RAW_CELL_QUALITY_SQL,
    "demographic_indicators": DEMOGRAPHIC_INDICATORS_SQL,
    "income_indicators": INCOME_INDICATORS_SQL,
    "expert_health_indicators": EXPERT_HEALTH_INDICATORS_SQL,
    "literacy_rate_indicator": LITERACY_RATE_INDICATOR_SQL,
    "expert_family_indicators": EXPERT_FAMILY_INDICATORS_SQL,
    "child_vulnerability_indicators": CHILD_VULNERABILITY_INDICATORS_SQL,
    "reconcile_age_totals": RECONCILE_AGE_TOTALS_SQL,
    "literacy_rule_check": LITERACY_RULE_CHECK_SQL,
    "key_overlap": KEY_OVERLAP_SQL,
    "duplicate_codes": DUPLICATE_CODES_SQL,
    "search_catalog_terms": SEARCH_CATALOG_TERMS_SQL,
    "catalog_match_context": CATALOG_MATCH_CONTEXT_SQL,
    "preview_slice": PREVIEW_SLICE_SQL,
    "distinct_district_names": DISTINCT_DISTRICT_NAMES_SQL,
    "key_cardinality": KEY_CARDINALITY_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
}
