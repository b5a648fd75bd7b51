"""Audits how far the word use of each source of a language departs from that of the others.

The vocabulary is a table with one column of counts per source. Terms with equal counts in all sources are first
merged into one entry with a length, and entries are ordered by their counts, so every column falls into long runs of
equal counts. A pair of sources is compared run by run: where the runs of both meet, the divergence is computed once
and multiplied by the number of terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractkit.llm.stored import store
from tractkit.sources.tables import read_table

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Probabilities are whole numbers of billionths.
SCALE = 10**9
#: Entries of the vocabulary that are compared at once.
BLOCK_ENTRIES = 20_000


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)``: occurrences of each term and documents that have it.

    Terms are runs of letters, with A-Z in lower case. Counts are added up within each batch of documents and again
    before the shuffle, so a source with a large share of the documents sends no more rows than its vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: dict[tuple[str, str], Counter] = {}
            n_docs: dict[tuple[str, str], Counter] = {}
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(TERM.findall(text.encode().lower().decode()))
                n.setdefault((lang, source), Counter()).update(found)
                n_docs.setdefault((lang, source), Counter()).update(found.keys())
            rows = [(*group, term, count, n_docs[group][term]) for group, counts in n.items() for term, count in counts.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "term", "n", "n_docs"])

    filled = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def kept_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, n, counts)`` of the terms that enough documents have, with ``counts`` by source in their order."""
    by_source = F.array_sort(F.collect_list(F.struct("source", "n")))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), by_source.alias("counts"))
    return terms.where(F.col("n_docs") >= least_documents).drop("n_docs")


class Group(NamedTuple):
    """Size of a source: occurrences of kept terms, and how many terms its language keeps."""

    total: int
    vocabulary: int


def billionths(count: Column | np.ndarray, size: Column | int, divide) -> Column | np.ndarray:
    """1 + floor(SCALE * (count + 1) / size), three digits at a time so that no product leaves 64 bits."""
    result, rest = 1, count + 1
    for unit in (10**6, 10**3, 1):
        quotient = divide(rest * 1000, size)
        result, rest = result + quotient * unit, rest * 1000 - quotient * size
    return result


def divergence(p: Column | np.ndarray, q: Column | np.ndarray, divide) -> Column | np.ndarray:
    """floor((p - q)^2 / q)"""
    return divide((p - q) * (p - q), q)


def _whole_quotient(a: Column, b: Column) -> Column:
    """Division of non-negative longs without a detour over floating numbers."""
    return F.call_function("div", a, b)


def runs_of(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column whose entries end at ``ends``: where each run of equal values ends, and its value."""
    last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
    return ends[last], column[last]


def compare_columns(columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, str, int]]:
    """``(source, other, sum)`` for both orders of every two run-length coded columns of probabilities."""
    for (one, (one_ends, one_p)), (two, (two_ends, two_p)) in combinations(columns.items(), 2):
        ends = np.union1d(one_ends, two_ends)
        lengths = np.diff(ends, prepend=0)
        p, q = one_p[np.searchsorted(one_ends, ends)], two_p[np.searchsorted(two_ends, ends)]
        yield one, two, int((divergence(p, q, np.floor_divide) * lengths).sum())
        yield two, one, int((divergence(q, p, np.floor_divide) * lengths).sum())


def pair_sums(terms: DataFrame, groups: dict[str, dict[str, Group]]) -> DataFrame:
    """``(lang, source, item, value)``: divergence of each source from every other one, summed over the kept terms."""

    def encode(lang: str, counts: list, lengths: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        table = {source: np.zeros(len(lengths), np.int64) for source in groups[lang]}
        for entry, cells in enumerate(counts):
            for cell in cells:
                table[cell["source"]][entry] = cell["n"]
        ends, coded = np.cumsum(lengths), {}
        for source, column in table.items():
            run_ends, values = runs_of(column, ends)
            total, vocabulary = groups[lang][source]
            coded[source] = run_ends, billionths(values, total + vocabulary, np.floor_divide)
        return coded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, BLOCK_ENTRIES):
                    part = batch.slice(at, min(BLOCK_ENTRIES, end - at))
                    lengths = part.column(2).to_numpy()
                    for one, two, value in compare_columns(encode(langs[at], part.column(1).to_pylist(), lengths)):
                        sums[langs[at], one, two] += value
        if sums:
            columns = [pa.array(c) for c in zip(*((*key, value) for key, value in sums.items()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    entries = terms.groupBy("lang", "counts").agg(F.count("*").alias("length"))
    ordered = entries.sortWithinPartitions("lang", "counts").select("lang", "counts", "length")
    partial = ordered.mapInArrow(run, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for documents with ``lang``, ``source`` and ``text``.

    Part ``pair`` has every other source of the language, part ``term`` the terms that a source uses more than its
    language as a whole, up to ``top_terms`` of them. Larger values rank first, ties by item. Missing languages, sources and
    texts count as empty strings; a source without terms is compared too. Each row is a document, repeated or not, and
    other columns are ignored. An empty table gives an empty result.

    The driver holds one pair of numbers for each source of a language; the result has the square of that many rows.
    """
    counts = store(term_counts(documents), "term-counts")
    terms = store(kept_terms(counts, least_documents), "kept-terms")
    named = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    cells = terms.select("lang", "term", F.col("n").alias("n_lang"), F.inline("counts"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("total_lang"))
    none = {"total": 0, "vocabulary": 0, "total_lang": 0}
    sizes = named.join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(none)
    known = sizes.collect()
    groups: dict[str, dict[str, Group]] = {}
    for row in sorted(known):
        groups.setdefault(row["lang"], {})[row["source"]] = Group(row["total"], row["vocabulary"])
    sizes = documents.sparkSession.createDataFrame(known, sizes.schema)

    every_pair = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = every_pair.join(pair_sums(terms, groups), ["lang", "source", "item"], "left").fillna({"value": 0})
    own = billionths(F.col("n"), F.col("total") + F.col("vocabulary"), _whole_quotient)
    whole = billionths(F.col("n_lang"), F.col("total_lang") + F.col("vocabulary"), _whole_quotient)
    used = cells.join(sizes, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q"))
    preferred = used.where("p > q").select("lang", "source", "item", divergence(F.col("p"), F.col("q"), _whole_quotient).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return pairs.select(*columns("pair")).union(preferred.select(*columns("term")).where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents of a data folder."""
    return source_divergence(read_table(spark, data_dir, "documents"))


#: The same result in plain SQL over the view ``documents``, for checks.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
  t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
  kept AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 3),
  sizes AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY ALL),
  groups AS (SELECT DISTINCT lang, source FROM d),
  counts AS (SELECT t.lang, source, t.term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
  totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
  p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
      1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (coalesce(total, 0) + v)::HUGEINT AS p,
      1 + 1000000000::HUGEINT * (k.n + 1) // (s.n + v)::HUGEINT AS q
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
      LEFT JOIN totals USING (lang, source) LEFT JOIN counts c USING (lang, source, term)),
  pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
  every AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM every QUALIFY part = 'pair' OR rank <= 200
"""
