"""Joins of tables that both grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sorted_join(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join that sorts both sides and never gathers one of them on the driver to copy it to every task.

    Spark guesses sizes from compressed files and does not count the rows that ``explode`` adds. It may so take a
    table of millions of rows for a small one.
    """
    return left.join(right.hint("merge"), keys, how)
