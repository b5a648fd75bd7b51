"""Language-model scores: a smoothed word count model and a probabilistic suffix tree, learned from one part of a corpus."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.expressions import spaced_words
from tractkit.session import cut_lineage
from tractkit.sources.tables import read_table

#: Bytes of the longest contexts; with the byte after it, such a context fills a long.
DEPTH = 7
#: Contexts of so many bytes or more are dealt over tasks; shorter ones are known to all.
LOCAL = 3
#: A context is looked at only if so many bytes follow it.
LEAST_COUNT = 4
#: Bits by which a context must improve the coding of what follows it.
LEAST_GAIN = 8.0
#: Weight of the shorter context's distribution in that of a longer one.
PRIOR = 4.0
#: Texts that are scored together have about so many bytes.
BLOCK_BYTES = 16 << 20
#: Most words with their own entry in a broadcast table; the counts of all others are joined by a shuffle.
FREQUENT_WORDS = 400_000
SMOOTHING = 0.1
#: Odd number that spreads runs over hash tables.
FACTOR = 0x9E3779B97F4A7C15
STREAM_BYTES = 1 << 20
#: Makes letters lower-case and white space a space.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)


def is_held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by the checksum of their id; a missing id is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def text_tokens(text: Column) -> Column:
    """The lower-case words of a text, then its end."""
    return F.concat(spaced_words(text), F.array(F.lit("\n")))


def _least_frequent(counts: DataFrame) -> int:
    """The count from which on words are frequent, so that at most FREQUENT_WORDS are; found without sorting the words."""
    steps = counts.groupBy(F.floor(F.log2("c") * 8).alias("step")).agg(F.min("c").alias("c"), F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    least, words = 2**63 - 1, 0
    for row in steps:
        words += row["n"]
        if words > FREQUENT_WORDS:
            break
        least = row["c"]
    return least


def word_scores(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score)`` from the counts of all training words.

    Frequent words are looked up in a table of bounded size. Only the others travel to the tasks that hold their
    counts, so no task gets a word that stands in a large share of the documents.
    """
    tokens = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.explode(text_tokens(F.col("text"))).alias("word"))
    tokens = tokens.withColumn("word", F.xxhash64("word"))
    counts = cut_lineage(tokens.where("not held_out").groupBy("word").agg(F.count("*").alias("c")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("c") >= _least_frequent(counts)).withColumnRenamed("c", "often")
    log = lambda c: F.log10(F.coalesce(c, F.lit(0)) + SMOOTHING)
    frequent = frequent.withColumn("log", log(F.col("often")))
    looked_up = tokens.join(F.broadcast(frequent), "word", "left").select("doc_id", "word", "often", "log")
    sums = lambda c, logs: (F.count("*").alias("n"), F.count(c).alias("known"), F.sum(logs).alias("logs"))
    common = looked_up.where("often is not null").groupBy("doc_id").agg(*sums(F.col("often"), F.col("log")))
    rare = looked_up.where("often is null").select("doc_id", "word").join(counts, "word", "left").groupBy("doc_id").agg(*sums(F.col("c"), log(F.col("c"))))
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return common.union(rare).groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("logs") - F.sum("n") * scale).alias("base_score"),
    )


def _spaced(text: bytes) -> bytes:
    """Lower-case words with one space between them."""
    text = text.translate(PLAIN).strip(b" ")
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _streams(texts: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of texts joined by spaces and ended, as bytes: first text, stream, places that count, start of each text."""
    parts, size, first = [], 0, 0
    for i, text in enumerate(texts):
        parts.append(b"\n" * depth + _spaced((text.as_py() or "").encode("utf-8", "surrogatepass")) + b"\n")
        size += len(parts[-1])
        if size >= STREAM_BYTES or i == len(texts) - 1:
            stream = np.frombuffer(b"".join(parts), np.uint8)
            ends = np.cumsum([len(p) for p in parts])
            counted = np.ones(len(stream), bool)
            starts = np.concatenate([[0], ends[:-1]])
            for k in range(depth):
                counted[starts + k] = False
            yield first, stream, np.flatnonzero(counted), starts - depth * np.arange(len(parts))
            parts, size, first = [], 0, i + 1


def _runs(stream: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The byte at each place with the ``depth`` bytes before it, as one number whose lowest byte is the last one."""
    padded = np.concatenate([np.zeros(7, np.uint8), stream])
    eight = np.ndarray(len(stream), ">i8", padded, strides=(1,)).astype(np.int64)
    return _low_bytes(eight[at], depth + 1)


def distinct_runs(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of all texts in order, and how often each occurs. One array takes all runs and is sorted in place."""
    every, size = np.empty((pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts), np.int64), 0
    for _, stream, at, _ in _streams(texts, depth):
        every[size : size + len(at)] = _runs(stream, at, depth)
        size += len(at)
    every = every[:size]
    every.sort()
    starts = np.flatnonzero(np.concatenate([np.ones(min(size, 1), bool), every[1:] != every[:-1]]))
    return every[starts], np.diff(starts, append=size)


def _merge(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct numbers and the sums of their counts."""
    every, n = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[starts], np.add.reduceat(n[order], starts)


def _finder(values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells where in ``values`` numbers stand that all occur there, without sorting them.

    Places are kept by hash. Values whose hash another one has taken go into the next, smaller table.
    """
    def hashed(numbers: np.ndarray, turn: int, bits: int) -> np.ndarray:
        return (numbers.view(np.uint64) * np.uint64(FACTOR + 2 * turn) >> np.uint64(64 - bits)).view(np.int64)

    tables, left = [], np.arange(len(values), dtype=np.int32)
    while len(left):
        bits = len(left).bit_length() + 1
        at, table = hashed(values[left], len(tables), bits), np.zeros(1 << bits, np.int32)
        table[at] = left
        tables.append((bits, table))
        left = left[table[at] != left]

    def find(numbers: np.ndarray) -> np.ndarray:
        found, missing = np.zeros(len(numbers), np.int32), np.arange(len(numbers))
        for turn, (bits, table) in enumerate(tables):
            asked = numbers[missing]
            place = table[hashed(asked, turn, bits)]
            found[missing] = place
            missing = missing[values[place] != asked]
        return found

    return find


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of the same rank stand together, as those of high rank are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    """The packed arrays of a column, whose lengths are in the column ``size``."""
    width = np.dtype(kind).itemsize
    planes = (
        np.frombuffer(pa.decompress(data, width * size, codec="zstd", asbytes=True), np.uint8).reshape(width, -1)
        for data, size in zip(table.column(name).to_pylist(), table.column("size").to_pylist())
    )
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def _shelves(grams: np.ndarray, shelves: int) -> np.ndarray:
    """The shelf of each run, from the LOCAL bytes before its last one, so that all runs of a longer context share a shelf."""
    context = grams >> 8 & (1 << 8 * LOCAL) - 1
    return (context * 2654435761 % 2**32 % shelves).astype(np.min_scalar_type(shelves))


def _low_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & np.int64((1 << 8 * count) - 1) if count < 8 else grams


class Tree(NamedTuple):
    """Runs of one length in order, with the chance of their last byte and the one that is used for it."""

    grams: np.ndarray
    chance: np.ndarray
    used: np.ndarray


def grow_tree(
    grams: np.ndarray, counts: np.ndarray, depth: int, root: Tree | None = None, shortest: int = 0,
    least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN,
) -> Tree:
    """Chances of the last byte of each run after contexts of ``shortest`` to ``depth`` bytes, from short to long.

    ``grams`` are distinct runs in order, complete for each of these contexts; ``root`` has the next shorter ones. A context
    is looked at if ``least_count`` bytes follow it, and its distribution is used if coding them by it saves
    ``least_gain`` bits against that of its longest proper suffix. Both limits are the same for every size of corpus.
    """
    if not len(grams):
        return Tree(grams, np.zeros(0), np.zeros(0))
    # Sorted by their last byte, then by those before it from near to far, runs that end alike stand together at each
    # length. So do those with one context, if sorted without the last byte.
    ends = grams.astype(np.int64).byteswap().view(np.uint64)
    order = np.argsort(ends)
    ends, counts = ends[order], counts[order]
    contexts = ends << np.uint64(8)
    by_context = np.argsort(contexts)
    place = np.empty_like(by_context)
    place[by_context] = np.arange(len(place))
    contexts = contexts[by_context]
    fresh = lambda keys, size: np.concatenate([[True], (keys[1:] ^ keys[:-1]) >> np.uint64(8 * (8 - size)) != 0])
    chance = used = before = None
    for length in range(shortest, depth + 1):
        first = np.flatnonzero(fresh(ends, length + 1))
        n = np.add.reduceat(counts, first)
        if length == 0:
            chance = used = (n + 1 / 256) / (n.sum() + 1)
            before = first
            continue
        if before is None:
            above = np.searchsorted(root.grams, _low_bytes(grams[order[first]], length))
            chance, used = root.chance[above], root.used[above]
        else:
            above = np.searchsorted(before, first, side="right") - 1
            chance, used = chance[above], used[above]
        context = (np.cumsum(fresh(contexts, length)) - 1)[place[first]]
        every = np.bincount(context, n)
        gain = np.bincount(context, n * np.log2(n / chance + PRIOR)) - every * np.log2(every + PRIOR)
        own, frequent = (n + PRIOR * chance) / (every[context] + PRIOR), every >= least_count
        chance = np.where(frequent[context], own, chance)
        used, before = np.where((frequent & (gain >= least_gain))[context], own, used), first
    tree = Tree(grams, np.empty(len(grams)), np.empty(len(grams)))
    tree.chance[order], tree.used[order] = chance, used
    return tree


def short_contexts(documents: DataFrame, depth: int) -> Tree:
    """The part of the tree with contexts of fewer than LOCAL bytes, from ``documents (text, held_out)``.

    The driver gets one number for each run of LOCAL bytes, of which there are at most 256 to the power of LOCAL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for held_out in (False, True):
                for _, stream, at, _ in _streams(batch.filter(pc.equal(batch.column(1), held_out)).column(0), depth):
                    found, n = np.unique(_runs(stream, at, LOCAL - 1).astype(np.int32), return_counts=True)
                    grams, counts = map(list, zip(_merge([*grams, found], [*counts, n * (not held_out)])))
        yield pa.RecordBatch.from_arrays([pa.array(grams[0]), pa.array(counts[0])], ["gram", "n"])

    counted = documents.select("text", "held_out").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.orderBy("gram").toArrow()
    return grow_tree(table.column("gram").to_numpy(), table.column("n").to_numpy(), LOCAL - 1)


def block_runs(blocks: DataFrame, depth: int, shelves: int) -> DataFrame:
    """``(shelf, block, size, grams, counts)``: the distinct runs of each block of texts, dealt to shelves.

    Counted are only documents that are not held out; runs that only others have come with a count of zero.
    """

    def run(table: pa.Table) -> pa.Table:
        held_out = table.column("held_out")
        learned, n = distinct_runs(table.filter(pc.invert(held_out)).column("text"), depth)
        asked, _ = distinct_runs(table.filter(held_out).column("text"), depth)
        every, n = _merge([learned, asked], [n, np.zeros(len(asked), np.int64)])
        shelf = _shelves(every, shelves)
        order = np.argsort(shelf, kind="stable")
        cuts = np.searchsorted(shelf[order], np.arange(shelves + 1))
        parts = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table({
            "shelf": pa.array([i for i, _ in parts], pa.int64()), "block": pa.array([table.column("block")[0].as_py()] * len(parts), pa.int64()),
            "size": pa.array([len(own) for _, own in parts], pa.int64()),
            "grams": pa.array([_pack(np.diff(every[own], prepend=0)) for _, own in parts], pa.binary()),
            "counts": pa.array([_pack(n[own].astype(np.int32)) for _, own in parts], pa.binary()),
        })

    return blocks.groupBy("block").applyInArrow(run, "shelf long, block long, size long, grams binary, counts binary")


def block_chances(runs: DataFrame, short: Tree, depth: int) -> DataFrame:
    """``(block, shelf, size, chances)``: log10 probability of the last byte of each run of a block, in the order of its runs.

    A shelf holds all runs of its contexts, so the branches of the tree above ``short`` grow there on their own and
    only what the blocks ask for leaves it.
    """
    shared = runs.sparkSession.sparkContext.broadcast(tuple(short))

    def run(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(steps) for steps in _unpack(table, "grams", np.int64)]
        tree = grow_tree(*_merge(asked, _unpack(table, "counts", np.int32)), depth, Tree(*shared.value), LOCAL)
        logs = np.log10(tree.used).astype(np.float32)
        found = [_pack(logs[np.searchsorted(tree.grams, own)]) for own in asked]
        return table.select(["block", "shelf", "size"]).append_column("chances", pa.array(found, pa.binary()))

    return runs.groupBy("shelf").applyInArrow(run, "block long, shelf long, size long, chances binary")


def tree_scores(documents: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(doc_id, score)``: log10 probability of each whole text's words, the spaces between them and its end.

    Texts are scored in blocks. Each gets the chances of its own distinct runs, so neither the driver nor a task holds
    the whole tree, and runs are never stored.
    """

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        chance = np.concatenate(_unpack(table.sort_by("shelf"), "chances", np.float32))
        grams, _ = distinct_runs(texts.column("text"), depth)
        ordered = np.empty(len(grams), np.float32)
        ordered[np.argsort(_shelves(grams, shelves), kind="stable")] = chance
        find, sums = _finder(grams), []
        for _, stream, at, starts in _streams(texts.column("text"), depth):
            logs = ordered[find(_runs(stream, at, depth))].astype(np.float64)
            sums.append(np.add.reduceat(logs, starts))
        return pa.table({"doc_id": texts.column("doc_id"), "score": np.concatenate(sums)})

    spark = documents.sparkSession
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    shelves = 2 * count
    blocks = documents.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))
    answers = block_chances(block_runs(blocks, depth, shelves), short_contexts(blocks, depth), depth)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, "doc_id long, score double")


def score_documents(documents: DataFrame) -> DataFrame:
    """Both scores of every document; the models learn from the documents that are not held out.

    A null or empty text has one token, its end. Rows that share a doc_id are scored as one text by the word model
    and each by the tree; so are rows without one.
    """
    words = word_scores(documents).withColumnRenamed("doc_id", "same_id")
    return tree_scores(documents).join(words, F.col("doc_id").eqNullSafe(F.col("same_id"))).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents of a data folder."""
    return score_documents(read_table(spark, data_dir, "documents"))
