"""Removes long byte strings that stand in an earlier document already, by sorting sampled suffixes outside memory.

A suffix sort of every byte would move many times the corpus. Only suffixes that start at sampled places are
sorted: places where the hash of the next bytes is least among its neighbours, which equal strings share. Spark's
spilling sort brings the suffixes of one name together in order. The common prefixes of neighbours then give the
classes of equal strings that start at the sampled place, and those of strings that start further left are induced
from them, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.session import cut_lineage
from tractkit.sources.tables import read_table

#: Strings of this many bytes count as repeated.
LENGTH = 50
#: Bytes that name a suffix.
NAME = 20
REACH = LENGTH - NAME
CHUNK_ROWS = 100_000
#: Rows of ``suffix_names`` from which on the strings of a name are compared by digests, in many tasks.
CROWD = 5_000
#: A document has one row for each started so many suffixes of one name.
SUFFIXES_A_ROW = 64
#: Parts into which the places of one string are dealt.
SALTS = 16
FACTOR = 0x9E3779B97F4A7C15


def _names(stream: np.ndarray) -> np.ndarray:
    """Hashes of the NAME bytes that start at each place, built from runs of doubled length."""
    runs, size = {1: stream.astype(np.uint64) + np.uint64(1)}, 1
    while 2 * size <= NAME:
        power = np.uint64(pow(FACTOR, size, 2**64))
        runs[2 * size] = runs[size][:-size] * power + runs[size][size:]
        size *= 2
    out, done = runs[size], size
    while done < NAME:
        size = max(s for s in runs if s <= NAME - done)
        tail = runs[size][done:]
        out = out[: len(tail)] * np.uint64(pow(FACTOR, size, 2**64)) + tail
        done += size
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out >> np.uint64(24)  # five bytes tell names apart well enough, and what they confuse is compared later


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def sample_suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the sampled suffixes: every string of LENGTH bytes holds the name of one, and equal ones the same."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = _names(np.frombuffer(text, np.uint8))
    least = _extreme(names, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == names)
    return at, names[at].view(np.int64)


def reaches(at: np.ndarray, names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before each sampled place the strings start, at most and at least, of which its name is the least."""
    most, least = np.minimum(REACH, at), np.maximum(0, at + LENGTH - size)
    for shift in range(1, REACH + 1):
        near = np.flatnonzero(at[shift:] - at[:-shift] <= REACH)
        if not len(near):
            break
        smaller_before = near[names[near] < names[near + shift]]
        later = smaller_before + shift
        most[later] = np.minimum(most[later], at[later] - at[smaller_before] - 1)
        earlier = near[names[near + shift] < names[near]]
        least[earlier] = np.maximum(least[earlier], at[earlier] - at[earlier + shift] + REACH + 1)
    return most, least


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def suffix_names(documents: DataFrame) -> DataFrame:
    """``(doc_id, name)`` of all sampled suffixes, each name once for SUFFIXES_A_ROW suffixes of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names, size = [], [], 0
            for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                found, n = np.unique(sample_suffixes(_bytes(text))[1], return_counts=True)
                found = np.repeat(found, -(-n // SUFFIXES_A_ROW))
                ids.append(np.full(len(found), doc, np.int64))
                names.append(found)
                size += len(found)
                if size > CHUNK_ROWS or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(names))], ["doc_id", "name"])
                    ids, names, size = [], [], 0

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, name long")


def suffix_tuples(named: DataFrame) -> DataFrame:
    """``(name, ahead, behind, doc_id, place, most, least)`` of the suffixes in ``named (doc_id, text, names)``.

    The strings of LENGTH bytes that a suffix stands for start ``least`` to ``most`` bytes before its place. ``ahead``
    has their bytes from the place on, ``behind`` those before it, nearest first; zeros fill up both. The first NAME
    bytes of ``ahead`` are always there, so they can stand for the name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                body = _bytes(text)
                at, names = sample_suffixes(body)
                most, least = reaches(at, names, len(body))
                keep = np.isin(names, wanted.values.to_numpy(zero_copy_only=False))
                at, names, most, least = at[keep], names[keep], most[keep].astype(np.int32), least[keep].astype(np.int32)
                padded = np.frombuffer(b"\0" * REACH + body + b"\0" * LENGTH, np.uint8)
                for first in range(0, len(at), CHUNK_ROWS):
                    part = slice(first, first + CHUNK_ROWS)
                    place = at[part]
                    near = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[place]
                    ahead = near[:, REACH:] * (np.arange(LENGTH) < LENGTH - least[part, None])
                    behind = near[:, REACH - 1 :: -1] * (np.arange(REACH) < most[part, None])
                    cut = lambda letters: pa.FixedSizeBinaryArray.from_buffers(pa.binary(letters.shape[1]), len(letters), [None, pa.py_buffer(letters.tobytes())]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[part]), cut(ahead), cut(behind), pa.array(np.full(len(place), doc, np.int64)),
                         pa.array(place.astype(np.int32)), pa.array(most[part]), pa.array(least[part])],
                        ["name", "ahead", "behind", "doc_id", "place", "most", "least"],
                    )

    return named.mapInArrow(run, "name long, ahead binary, behind binary, doc_id long, place int, most int, least int")


def _with_first(rows: DataFrame, digest: Column, dealt_by: list[str]) -> DataFrame:
    """Adds ``first``, the smallest doc_id of all rows with the same digest, or null where only one document has it.

    It is found by partial minima, and the rows of one digest are dealt to SALTS tasks by the columns ``dealt_by``, so
    no task gets all of them.
    """
    rows = rows.withColumn("digest", digest).withColumn("salt", F.pmod(F.hash(*dealt_by), F.lit(SALTS)))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    dealt = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return rows.join(dealt, ["digest", "salt"], "left").drop("digest", "salt")


def crowded_ranges(tuples: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of the bytes that an earlier document has too, from tuples of very common names.

    Tuples that an earlier document has are settled whole; the strings of the others are compared one by one.
    """
    number = lambda *columns: F.encode(F.concat_ws(",", *columns), "utf-8")
    with_first = lambda rows, key: _with_first(rows, F.unhex(F.md5(key)), ["doc_id", "place"])
    found = with_first(tuples.where("most >= least").drop("name"), F.concat(number("most", "least"), "ahead", "behind"))
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    strings = found.where(~copied).select("doc_id", "place", "ahead", "behind", F.explode(F.sequence("least", "most")).alias("back"))
    string = F.concat(number("back"), F.expr("substring(behind, 1, back)"), F.expr(f"substring(ahead, 1, {LENGTH} - back)"))
    single = with_first(strings.select("doc_id", "place", "back", string.alias("string")), F.col("string")).where("doc_id > first")
    return found.where(copied).selectExpr("doc_id", "place - most", f"place - least + {LENGTH}").union(
        single.selectExpr("doc_id", "place - back", f"place - back + {LENGTH}")
    )


def repeated_ranges(tuples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, starts and ends of the bytes that an earlier document has too, from sorted tuples of whole names."""
    column = lambda name: tuples.column(name).to_numpy()
    letters = lambda name, width: np.frombuffer(b"".join(tuples.column(name).to_pylist()), np.uint8).reshape(-1, width)
    doc, place, most, least = map(column, ("doc_id", "place", "most", "least"))
    ahead, behind = letters("ahead", LENGTH), letters("behind", REACH)
    differs = ahead[1:] != ahead[:-1]
    common = np.where(differs.any(1), differs.argmax(1), LENGTH)
    fresh = (common < LENGTH) | (behind[1:] != behind[:-1]).any(1) | (most[1:] != most[:-1]) | (least[1:] != least[:-1])
    alike = np.concatenate([[0], np.cumsum(fresh)])
    first = doc[np.flatnonzero(np.concatenate([[True], fresh]))][alike]
    copied = doc > first
    low, high = np.where(copied, least, LENGTH), np.where(copied, most, -1)

    # Equal tuples of later documents are settled; the others are compared string by string.
    own = np.flatnonzero(~copied)
    bounds = np.minimum.reduceat(np.append(common, 0), own)[:-1] if len(own) else common[:0]
    name_left = np.zeros(len(own), np.uint64)
    for back in range(REACH + 1):
        if back:
            name_left = name_left * np.uint64(FACTOR) + behind[own, back - 1] + np.uint64(1)
        right = np.cumsum(np.append(0, bounds < LENGTH - back)).astype(np.uint64)[: len(own)]
        there = (least[own] <= back) & (back <= most[own])
        key = (name_left[there] ^ right[there] * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(FACTOR)
        order = np.argsort(key)
        if not len(order):
            continue
        starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        earliest = np.minimum.reduceat(doc[own[there]][order], starts)
        hit = own[there][order][doc[own[there]][order] > np.repeat(earliest, np.diff(np.append(starts, len(order))))]
        low[hit], high[hit] = np.minimum(low[hit], back), np.maximum(high[hit], back)
    found = high >= low
    return doc[found], (place - high)[found], (place - low + LENGTH)[found]


def earlier_ranges(sorted_tuples: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` from partitions that hold whole names in sorted order, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> pa.RecordBatch:
            doc, start, end = repeated_ranges(table)
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "start", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS and held[0].column(0)[0].as_py()[:NAME] != batch.column(0)[-1].as_py()[:NAME]:
                table = pa.Table.from_batches(held)
                names = pc.binary_slice(table.column(0), 0, NAME)
                cut = pc.sum(pc.not_equal(names, names[-1])).as_py()  # the last name's rows come last
                yield settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if sum(b.num_rows for b in held):
            yield settle(pa.Table.from_batches(held))

    return sorted_tuples.mapInArrow(run, "doc_id long, start int, end int")


def whole_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, copy)``: the documents whose whole text an earlier document has; ``copy`` is true."""
    digest = F.sha1(F.coalesce("text", F.lit("")).cast("binary"))
    found = _with_first(documents.where("doc_id is not null").select("doc_id", "text"), digest, ["doc_id"])
    return found.where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()


def repeated_spans(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: packed starts and ends of what earlier documents hold, for documents that are no whole copies."""
    names = suffix_names(texts.join(copies, "doc_id", "left").where("copy is null"))
    over = "over (partition by name)"
    shared = names.selectExpr("doc_id", "name", f"min(doc_id) {over} as first", f"max(doc_id) {over} as last", f"count(*) {over} > {CROWD} as many")
    wanted = shared.where("first < last").groupBy("doc_id").agg(
        F.collect_list(F.expr("if(many, null, name)")).alias("names"), F.collect_set(F.expr("if(many, name, null)")).alias("crowded")
    )
    named = texts.join(wanted, "doc_id")
    tuples = suffix_tuples(named.select("doc_id", "text", "names"))
    ordered = tuples.drop("name").repartition(F.substring("ahead", 1, NAME)).sortWithinPartitions("ahead", "behind", "most", "least", "doc_id")
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    found = earlier_ranges(ordered).union(crowded_ranges(suffix_tuples(named.where("size(crowded) > 0").select("doc_id", "text", "crowded"))))
    return found.groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    Removed is each byte covered by a string of LENGTH bytes that also starts in a document with a smaller doc_id;
    all strings are judged on the texts as given. ``kept`` has the other bytes. Null texts count as empty ones,
    and documents without an id keep everything. Rows that share a doc_id are not earlier than each other.

    Whole copies are settled by a digest. All joins use one exchange of the texts by doc_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, copy in zip(*(batch.column(i) for i in (1, 2, 3))):
                body = _bytes(text)
                packed = np.sort(spans.values.to_numpy(zero_copy_only=False)) if spans.is_valid else np.zeros(0, np.int64)
                if copy.is_valid and len(body) >= LENGTH:
                    packed = np.array([len(body)])
                kept, at, removed, count = [], 0, 0, 0
                if len(packed):
                    start, reach = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
                    opens = np.concatenate([[True], start[1:] > reach[:-1]])
                    ends = reach[np.append(np.flatnonzero(opens)[1:] - 1, len(reach) - 1)]
                    for one, end in zip(start[opens].tolist(), ends.tolist()):
                        kept.append(body[at:one])
                        at, removed, count = end, removed + end - one, count + 1
                rows.append((len(body), removed, count, b"".join([*kept, body[at:]])))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = documents.where("doc_id is not null").select("doc_id", "text").repartition("doc_id")
    copies = cut_lineage(whole_copies(documents))
    joined = texts.join(repeated_spans(texts, copies), "doc_id", "left").join(copies, "doc_id", "left").select("doc_id", "text", "spans", "copy")
    unnamed = documents.where("doc_id is null").selectExpr("doc_id", "text", "cast(null as array<bigint>) as spans", "cast(null as boolean) as copy")
    joined = joined.union(unnamed)
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document of a data folder, with a digest of what stays."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
