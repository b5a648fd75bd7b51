"""Benchmark decontamination: winnowed fingerprints find shared passages, exact windows confirm and extend them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.expressions import bind, lower_ascii, sha256_of
from tractkit.llm.row_ids import fill_ids, given_columns
from tractkit.session import cut_lineage
from tractkit.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Tables of at most so many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and everything beyond ASCII. A null text has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def window_minima(words: Column, length: int) -> Column:
    """For each window of ``length`` words, the least hash of its runs of half as many words.

    Equal windows have equal minima, and neighbouring windows mostly share theirs, so the distinct minima of a
    text are a small sample of its runs in which every shared window leaves a common entry.
    """
    run = (length + 1) // 2
    numbered = lambda size, last, value: F.when(size > last, F.transform(F.sequence(F.lit(0), size - last - 1), value)).otherwise(F.array().cast("array<bigint>"))
    runs = lambda h: numbered(F.size(h), run - 1, lambda i: F.xxhash64(F.lit(length), *(F.get(h, i + j) for j in range(run))))
    minima = lambda g: numbered(F.size(g), length - run, lambda i: _least([F.get(g, i + j) for j in range(length - run + 1)]))
    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), runs), minima)


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def window_texts(words: Column, length: int) -> Column:
    """``array<struct<start, length, mark, window>>`` of all windows of ``length`` words, with their minima."""

    def build(parts: Column) -> Column:
        return F.transform(
            parts["marks"],
            lambda mark, i: F.struct(
                i.alias("start"), F.lit(length).alias("length"), mark.alias("mark"),
                F.concat_ws(" ", F.slice(parts["words"], i + 1, length)).alias("window"),
            ),
        )

    return bind(words, lambda w: bind(F.struct(w.alias("words"), window_minima(w, length).alias("marks")), build))


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``(length, mark, window, items)``: each distinct window and the items that have it; a short item is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    by_size = [F.when(F.size("words") == n, window_texts(F.col("words"), n)) for n in range(1, length)]
    return (
        items.select("item", F.explode(F.coalesce(*by_size, window_texts(F.col("words"), length))).alias("at"))
        .groupBy("at.length", "at.mark", "at.window").agg(F.collect_set("item").alias("items"))
    )


def bounded(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if a count shows that it is small enough."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every document.

    ``n_hit`` counts the words inside any window that a benchmark item has too, ``items`` are the ids of these
    items, sorted as strings. Items without an id mark words but are not listed. Rows that share a doc_id are
    judged together.
    """
    windows = cut_lineage(benchmark_windows(benchmark, length))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    own_words = words_of(F.col("text"))
    sizes = documents.select("doc_id", F.size(own_words).cast("long").alias("n_words"))
    if not lengths:
        return sizes.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    marks = bind(own_words, lambda w: F.array_distinct(F.flatten(F.array(*(window_minima(w, n) for n in lengths)))))
    shared = cut_lineage(
        documents.select("doc_id", F.explode(marks).alias("mark"))
        .join(bounded(windows.select("mark").distinct()), "mark", "left_semi")
        .groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    )
    suspects = documents.select("doc_id", "text").join(bounded(shared.select("doc_id")), "doc_id", "left_semi").join(shared, "doc_id")
    candidates = bind(own_words, lambda w: F.flatten(F.array(*(window_texts(w, n) for n in lengths))))
    hits = (
        suspects.select("doc_id", F.explode(F.filter(candidates, lambda at: F.array_contains("marks", at["mark"]))).alias("at"))
        .select("doc_id", "at.*")
        .join(bounded(windows.drop("mark")), ["length", "window"])
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    per_document = hits.select(
        "doc_id", F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )
    return sizes.join(per_document, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items found in each document of a data folder."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256_of(F.concat_ws(",", "items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns; rows without a doc_id are judged too."""
    filled = fill_ids(documents)
    found = contamination(filled, benchmark).where("n_hit > 0").select("doc_id")
    return filled.join(found, "doc_id", "left_anti").select(given_columns(documents.columns))
