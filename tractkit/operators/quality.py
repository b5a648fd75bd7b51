"""Data-quality operators: profiles, counts, duplicate and rule checks.

Profiles are computed as one aggregate pass over the table (partial
aggregation on every partition, one tiny final merge) and reshaped to long
form afterwards, never by looping over columns with separate jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractkit.functions.sql import NUMERIC_SQL_PATTERN, ident, sql_literal
from tractkit.operators.grouping import dealt_by_key


def long_from_one_row(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turns a one-row aggregate into one row per struct."""
    return row_df.select(F.inline(F.array(*structs)))


def column_stats(df: DataFrame, expected: list[str]) -> DataFrame:
    """min, mean, max, total and non-null count per expected column; absent columns are reported as such."""
    present = [c for c in expected if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.min(v).alias(f"mn{i}"), F.avg(v).alias(f"av{i}"),
            F.max(v).alias(f"mx{i}"), F.sum(v).alias(f"sm{i}"),
        ]
    one = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    structs = []
    for c in expected:
        if c in present:
            i = present.index(c)
            structs.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                F.col(f"n{i}").cast("bigint").alias("n_non_null"), F.col(f"mn{i}").alias("min_v"),
                F.col(f"av{i}").alias("mean_v"), F.col(f"mx{i}").alias("max_v"), F.col(f"sm{i}").alias("total"),
            ))
        else:
            null = F.lit(None).cast("double")
            structs.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(False).alias("present"), F.lit(0).cast("bigint").alias("n_non_null"),
                null.alias("min_v"), null.alias("mean_v"), null.alias("max_v"), null.alias("total"),
            ))
    return long_from_one_row(one, structs)


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL, their NULL count and percentage of rows."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").cast("bigint").alias("n_null"),
                 F.try_divide(F.lit(100.0) * F.col(f"z{i}"), F.col("_rows")).alias("null_pct"))
        for i, c in enumerate(cols)
    ]
    return long_from_one_row(one, structs).where(F.col("n_null") > 0)


def cell_classes(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: how many cells are NULL/empty, '.', 'X', plain numbers or junk (one pass)."""
    classes = []
    for i, c in enumerate(columns):
        t = f"trim({ident(c)})"
        cls = (
            f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'a' WHEN {t} = '.' THEN 'b' WHEN upper({t}) = 'X' THEN 'c' "
            f"WHEN replace({t}, ',', '.') RLIKE '{NUMERIC_SQL_PATTERN}' THEN 'd' ELSE 'e' END AS k{i}"
        )
        classes.append(cls)
    aggs = ["count(1) AS _rows"] + [
        f"count_if(k{i} = '{k}') AS {k}{i}" for i in range(len(columns)) for k in "abcde"
    ]
    one = raw.selectExpr(*classes).selectExpr(*aggs)
    structs = ", ".join(
        f"named_struct('code', {sql_literal(c.upper())}, 'n_rows', _rows, 'n_null', a{i}, 'n_dot', b{i}, "
        f"'n_x', c{i}, 'n_number', d{i}, 'n_junk', e{i})"
        for i, c in enumerate(columns)
    )
    return one.selectExpr(f"inline(array({structs}))")


def with_text_digest(df: DataFrame) -> DataFrame:
    """``df`` with one digest in place of its text and binary columns, for comparing whole rows with little to move.

    Each text goes into the digest behind its length, and NULL as a sign of its own, so rows that differ in any column
    never read the same. 128 bits of SHA-256 tell a trillion rows apart.
    """
    texts = [F.sha2(c, 256) if kind == "binary" else F.col(c) for c, kind in df.dtypes if kind in ("string", "binary")]
    if not texts:
        return df
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    digest = F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)
    return df.select(*[c for c, kind in df.dtypes if kind not in ("string", "binary")], digest.alias("_texts"))


def row_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows and distinct rows (all columns, NULLs equal, texts and binary by digest) of one table."""
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    narrow = with_text_digest(df)
    distinct = dealt_by_key(narrow, narrow.columns, df.count()).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return _one_row_pair(name, total, distinct)


def _one_row_pair(name: str, total: DataFrame, distinct: DataFrame) -> DataFrame:
    # Both sides are single-row aggregates; joining them on a constant keeps it an equi-join.
    t = total.withColumn("_one", F.lit(1))
    d = distinct.withColumn("_one", F.lit(1))
    return t.join(d, "_one").select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def key_counts(name: str, keys: DataFrame) -> DataFrame:
    """Rows and exact distinct keys of one key column ``k``."""
    return keys.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("k").cast("bigint").alias("n_keys"),
    )


def duplicate_keys(name: str, keyed: DataFrame) -> DataFrame:
    """Keys ``k`` carried by more than one row, with the number of distinct rows among them."""
    rows = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    distinct = keyed.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n_distinct"))
    return rows.join(distinct, "k").select(
        F.lit(name).alias("table_name"), F.col("k").alias("cd_setor"),
        F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
