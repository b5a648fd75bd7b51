"""Looking variables up in the catalog: term search and the rows around a match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def search_terms(
    catalog: DataFrame, terms: list[str], columns: tuple[str, ...] = ("code", "description"), without: tuple[str, ...] = ()
) -> DataFrame:
    """Catalog rows with a term in any of ``columns``, whatever its case, one row per hit and term.

    A row with any of the words ``without`` in those columns is no hit. Each row is paired with the fixed term list by
    a generator, not a join, so the work stays a single narrow pass over the catalog.
    """
    def holds(term: Column) -> Column:
        return reduce(Column.__or__, (F.coalesce(F.lower(F.col(c)).contains(F.lower(term)), F.lit(False)) for c in columns))

    left_out = reduce(Column.__or__, (holds(F.lit(word)) for word in without), F.lit(False))
    return (
        catalog.where(~left_out).select("*", F.explode(F.array(*[F.lit(x) for x in terms])).alias("_term"))
        .where(holds(F.col("_term")))
        .select("sheet_no", "row_no", F.col("_term").alias("term"), "code", "description")
    )


def match_context(catalog: DataFrame, term: str, before: int, after: int) -> DataFrame:
    """Rows from ``before`` rows ahead of to ``after`` rows past the first description match of each sheet."""
    hit = F.coalesce(F.lower(F.col("description")).contains(term.lower()), F.lit(False))
    anchored = catalog.withColumn(
        "_anchor", F.min(F.when(hit, F.col("row_no"))).over(Window.partitionBy("sheet_no"))
    )
    return anchored.where(
        F.col("_anchor").isNotNull()
        & F.col("row_no").between(F.col("_anchor") - before, F.col("_anchor") + after)
    ).select("sheet_no", "row_no", (F.col("row_no") - F.col("_anchor")).cast("int").alias("offset"), "code", "description")
