"""The variable catalog workbook: code to readable column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractkit.functions.text import slug


def catalog_variables(catalog: DataFrame) -> DataFrame:
    """Rows that define a variable: no abbreviation sheets, no note rows, no header rows."""
    return (
        catalog.where(~F.col("sheet").contains("Siglas"))
        .where(F.col("code").isNotNull())
        .where(F.trim(F.col("code")) != F.lit("Variável"))
        .withColumn("code_key", F.upper(F.trim(F.col("code"))))
    )


def variable_names(catalog: DataFrame) -> DataFrame:
    """One row per code: the last definition by (sheet_no, row_no) wins; the name is slug + '_' + code."""
    winners = (
        catalog_variables(catalog)
        .groupBy("code_key")
        .agg(
            F.max_by(
                F.struct("sheet", "sheet_no", "description"),
                F.struct("sheet_no", "row_no"),
            ).alias("w")
        )
    )
    lower_code = F.lower(F.col("code_key"))
    return winners.select(
        "code_key",
        F.when(F.col("w.description").isNull(), lower_code)
        .otherwise(F.concat(slug(F.col("w.description")), F.lit("_"), lower_code))
        .alias("column_name"),
        F.col("w.sheet").alias("sheet"),
        F.col("w.sheet_no").alias("sheet_no"),
    )


def name_map(catalog: DataFrame) -> dict[str, str]:
    """Code to column name on the driver; the catalog is a fixed-size workbook, only names travel."""
    return {r["code_key"]: r["column_name"] for r in variable_names(catalog).select("code_key", "column_name").collect()}
