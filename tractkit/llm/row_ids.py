"""Ids for rows that came without one, so that stages which join by doc_id treat them like all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GIVEN = "doc_id as given"


def fill_ids(documents: DataFrame) -> DataFrame:
    """Rows without a doc_id get one made from their text; ``given_columns`` takes it away again.

    Made ids are at least 2^62, so that ordinary ids come first. Equal texts without ids share one, which is right
    wherever a decision rests on the text alone.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return documents.withColumn(GIVEN, F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", made))


def given_columns(names: list[str]) -> list[Column]:
    """The columns ``names`` of rows that ``fill_ids`` made, with the ids they came with."""
    return [F.col(GIVEN).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in names]
