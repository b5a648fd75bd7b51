"""Source divergence against plain SQL, on made-up documents and on the small data set."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tractkit.llm import source_divergence
from tractkit.llm.source_divergence import SOURCE_DIVERGENCE_SQL, billionths, compare_columns, divergence, runs_of

# Made-up documents: missing languages, sources and texts, a source without terms, a language that keeps no term, repeats.
DOCUMENTS = [
    (1, "en", "a", "Stone river STONE été Été"), (2, "en", "a", "stone house river"), (2, "en", "b", "stone house river x1y"),
    (3, "en", "b", "river river river house"), (4, "en", "c", None), (5, "en", None, "house stone"), (None, None, None, "stone"),
    (6, None, "a", ""), (7, "fr", "a", "une fois"), (8, "fr", "b", "12 ..."), (9, "de", "a", "allein"), (1, "en", "a", "Stone river STONE été Été"),
    (10, "en", "b", " ".join(["long", "text", "é", "É"] * 9000)), (11, "en", "c", "long"), (12, "en", "a", "long É"), (13, "en", "a", "É"),
]


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_equals_plain_sql(spark):
    documents = spark.createDataFrame([(*d, "x", 1) for d in DOCUMENTS], "doc_id long, lang string, source string, text string, term string, n int")
    got = rows(source_divergence.source_divergence(documents.repartition(4)))
    with duckdb.connect() as con:
        con.register("documents", pd.DataFrame(DOCUMENTS, columns=["doc_id", "lang", "source", "text"]))
        assert got == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert ("fr", "a", "pair", "b", 0, 1) in got and {r[0] for r in got} == {"en", "fr", ""}
    assert source_divergence.source_divergence(documents.limit(0)).count() == 0


def test_equals_plain_sql_on_the_small_data_set(spark, sf001, duck):
    got = rows(source_divergence.divergence_report(spark, sf001))
    assert len(got) > 1000 and got == sorted(duck.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_runs_meet_where_either_column_changes():
    draw = np.random.default_rng(4)
    lengths = draw.integers(1, 9, 300)
    table = {name: draw.integers(1, 4, 300).astype(np.int64) for name in "abc"}
    coded = {name: runs_of(column, np.cumsum(lengths)) for name, column in table.items()}
    assert all(len(ends) < 300 for ends, _ in coded.values())
    found = {(one, two): value for one, two, value in compare_columns(coded)}
    assert len(found) == 6
    for (one, two), value in found.items():
        assert value == sum(int(n) * (int(p - q) ** 2 // int(q)) for n, p, q in zip(lengths, table[one], table[two]))


@pytest.mark.parametrize("count, size", [(0, 1), (0, 7), (12, 13), (10**12, 3 * 10**12 + 7), (8 * 10**15, 9 * 10**15)])
def test_probabilities_are_exact_for_large_counts(count, size):
    assert billionths(count, size, lambda a, b: a // b) == 1 + 10**9 * (count + 1) // size
    assert billionths(np.array([count]), size, np.floor_divide)[0] == 1 + 10**9 * (count + 1) // size
    assert divergence(10**9, 1, lambda a, b: a // b) == (10**9 - 1) ** 2
