"""Connected components of a large edge table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractkit.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest of them. Every
    component so ends as a star around its smallest node, after a number of passes that grows with the logarithm
    of its size. A pass stores its edges in the shared checkpoint folder. No pass gathers a node's neighbours:
    they are only aggregated to a minimum, so large components spread over many tasks.
    """
    links = cut_lineage(_ordered(edges.select("a", "b")))
    previous = None
    while True:
        both = _pairs(links, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        links = links.join(least, "b")
        links = cut_lineage(_ordered(_pairs(links, ("b", "least"), ("a", "least"))))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == previous:
            break
        previous = state
    return _pairs(links, ("b", "a"), ("a", "a")).distinct().toDF("node", "component")


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """``(a, b)`` for each pair of columns of each row."""
    pairs = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns))
    return rows.select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the smaller one first."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
