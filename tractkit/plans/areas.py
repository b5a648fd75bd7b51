"""Tract counts rolled up to districts, municipalities and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.functions.sql import div_sql, ident
from tractkit.operators.indicators import (
    MINIMUM_WAGE,
    age_bands,
    codes_of,
    expert_demography,
    expert_literacy,
    income,
    with_columns,
)
from tractkit.plans.wide import codes_used, tract_frame

# Level name -> census column that holds its area code.
AREA_CODES = {"state": "CD_UF", "municipality": "CD_MUN", "district": "CD_DIST"}


def rollup_area_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents, households and the main indicators of every state, municipality and district.

    The indicators are derived from summed counts, never from averages of tract indicators. Income per head uses
    only tracts that have both a wage mass and residents. Tracts without an area code are left out of that level.
    """
    counts = sorted(codes_used(age_bands, expert_literacy) | {"V0001", "V0003", "AREA_KM2"})
    tracts = tract_frame(
        spark, data_dir, ("income", "literacy"), {*counts, "V06001", "V06002", "V06004", *AREA_CODES.values()}
    )
    mass = income(codes_of(tracts))["massa_salarial_total"]
    levels = ", ".join(f"named_struct('level', '{name}', 'area_code', trim({code}))" for name, code in AREA_CODES.items())
    rows = tracts.selectExpr(*map(ident, counts), f"{mass} AS mass", "V06002", f"inline(array({levels}))").where("area_code <> ''")
    both = F.col("mass").isNotNull() & F.col("V06002").isNotNull()
    sums = rows.groupBy("level", "area_code").agg(
        F.count(F.lit(1)).alias("n_tracts"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in counts],
        F.sum(F.when(both, F.col("mass"))).alias("wages"), F.sum(F.when(both, F.col("V06002"))).alias("earners"),
    )
    sums = with_columns(sums, age_bands(codes_of(sums)))
    derived = expert_demography(codes_of(sums)) | expert_literacy(codes_of(sums))
    kept = ["expert_demog_dependency_ratio", "expert_demog_aging_index", "expert_edu_literacy_rate_15_plus"]
    return sums.selectExpr(
        "level", "area_code", "n_tracts", "V0001 AS pessoas", "V0003 AS domicilios",
        f"{div_sql('V0001', 'AREA_KM2')} AS densidade_demografica",
        f"{div_sql('wages', 'earners')} / {MINIMUM_WAGE!r}D AS renda_per_capita_sm",
        *[f"{derived[name]} AS {name}" for name in kept],
    )
