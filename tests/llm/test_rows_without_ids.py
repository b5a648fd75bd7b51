"""Stages that join by doc_id must not pass over rows that have none. All texts and credentials are made up."""

import random

from tractkit.llm import decontamination, secrets, simhash

SCHEMA = "doc_id long, text string, source string"


def _text(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def test_secrets_are_replaced(spark):
    rows = [(None, "password = abcdefghijklmnop1", "a"), (None, "nothing here", "b"), (None, None, "c"), (1, "token: qrstuvwxyz0123456", "d")]
    got = {r["source"]: r for r in secrets.redact_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[s]["doc_id"] for s in "abcd"] == [None, None, None, 1]
    assert "abcdefghijklmnop1" not in got["a"]["text"] and "qrstuvwxyz0123456" not in got["d"]["text"]
    assert (got["b"]["text"], got["c"]["text"]) == ("nothing here", None)


def test_benchmark_passages_are_dropped(spark):
    passage = _text(1, 20)
    rows = [(None, f"{_text(2)} {passage}", "leak"), (None, _text(3), "clean"), (None, None, "null"), (5, passage, "leak"), (6, _text(4), "clean")]
    benchmark = spark.createDataFrame([("i1", passage)], "item_id string, text string")
    left = decontamination.drop_contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((r["source"], r["doc_id"] or 0) for r in left) == [("clean", 0), ("clean", 6), ("null", 0)]


def test_one_copy_of_a_group_stays(spark):
    rows = [(None, _text(1), "copy"), (7, _text(1), "first"), (None, _text(2), "twin"), (None, _text(2), "twin"), (None, _text(3), "alone"), (9, _text(4), "alone")]
    left = simhash.keep_first_of_component(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "source"]
    assert sorted((r["source"], r["doc_id"] or 0) for r in left.collect()) == [("alone", 0), ("alone", 9), ("first", 7), ("twin", 0)]
