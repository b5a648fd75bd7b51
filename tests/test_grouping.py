from tractkit.operators.grouping import dealt_by_key
from tractkit.operators.quality import row_counts, with_text_digest


def _dealt_before_grouping(df):
    """Whether every table is dealt out by key before its rows are first grouped."""
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_more_rows_make_more_tasks(spark):
    rows = spark.range(100).selectExpr("id % 50 AS k")
    assert dealt_by_key(rows, ["k"], 100, task_rows=30).rdd.getNumPartitions() == 4
    assert dealt_by_key(rows, ["k"], 100).rdd.getNumPartitions() == 1


def test_row_counts_with_copies_and_nulls(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, None), ("b", b"x"), ("b", b"x"), ("b", b"y")], "t string, b binary")
    counts = row_counts("rows", rows)
    assert _dealt_before_grouping(counts)
    assert counts.collect() == [("rows", 6, 4)]


def test_rows_are_compared_without_moving_their_texts(spark):
    texts = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", ""), ("", "abc"), ("1:a", "-"), ("-", "1:a"), (None, None), ("é", "a"), ("é", "a")]
    schema = "t string, u string, x double, b binary"
    rows = spark.createDataFrame([(*t, 0.5, b"a") for t in texts] + [("a", "bc", 1.5, b"a"), ("a", "bc", 0.5, None), ("a", "bc", 0.5, b"b")], schema)
    zeros = spark.createDataFrame([("z", "z", v, None) for v in (0.0, -0.0, float("nan"), float("nan"), None, None)], schema)
    given = rows.union(zeros)
    assert row_counts("rows", given).collect() == [("rows", 20, given.distinct().count())] == [("rows", 20, 16)]
    assert with_text_digest(given).dtypes == [("x", "double"), ("_texts", "binary")]
    assert with_text_digest(given.select("x")).columns == ["x"]
    assert row_counts("none", given.where("false")).collect() == [("none", 0, 0)]
