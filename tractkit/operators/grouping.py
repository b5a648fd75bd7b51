"""Grouping of rows of which most are a group of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups at once.
TASK_ROWS = 500_000


def dealt_by_key(rows: DataFrame, keys: list[str], count: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with equal ``keys`` in one partition, and about ``task_rows`` of the ``count`` rows in each.

    A grouping by these keys then needs no further exchange and no first pass over whole file splits, which would
    hold nearly every row in memory. More rows make more tasks, not larger ones.
    """
    return rows.repartition(count // task_rows + 1, *keys)
