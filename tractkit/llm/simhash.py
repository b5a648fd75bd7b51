"""SimHash near-duplicates: 64-bit fingerprints linked within a bit distance through deletion variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.arrow import map_slices
from tractkit.llm.components import connected_components
from tractkit.llm.expressions import bind, spaced_words
from tractkit.llm.row_ids import fill_ids, given_columns
from tractkit.session import cut_lineage
from tractkit.sources.tables import read_table

SHINGLE_WORDS = 3
BIT_DISTANCE = 2
#: Fingerprints that one task compares among themselves at once.
BLOCK = 1024


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of every run of ``words`` words; a shorter text gives one hash, one without words none."""
    shingle = lambda w, i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + j) for j in range(words))))
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0)))
    return bind(spaced_words(text), lambda w: F.when(F.size(w) > 0, F.transform(starts(w), lambda i: shingle(w, i))).otherwise(F.array().cast("array<bigint>")))


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: a bit is set if it is set in over half of the shingle hashes; no words give 0."""
    hashes = documents.select("doc_id", shingle_hashes(F.col("text"), words).alias("hashes"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(batch.num_rows, np.int64)
            for row, values in enumerate(batch.column(1)):
                own = values.values.to_numpy(zero_copy_only=False)
                if len(own):
                    votes = sum(
                        np.unpackbits(own[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                        for i in range(0, len(own), 65536)
                    )
                    bits[row] = np.packbits(2 * votes > len(own)).view(np.int64)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return hashes.mapInArrow(vote, "doc_id long, bits long")


def deletion_variants(bits: Column, distance: int = BIT_DISTANCE) -> Column:
    """Keys that fingerprints within ``distance`` share: one segment with one bit blanked.

    Cut into ``distance // 2 + 1`` segments, two such fingerprints differ by at most one bit in one of them, so
    blanking that bit makes the segments equal. The key holds the segment's number and the blanked place too.
    """
    segments = distance // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [
        (((1 << to) - (1 << start)) & ~(1 << bit), bit)
        for start, to in zip(cuts, cuts[1:])
        for bit in range(start, to)
    ]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(*(F.struct(F.lit(bit).cast("tinyint").alias("blank"), bits.bitwiseAND(F.lit(signed(mask))).alias("part")) for mask, bit in masks))


def link_fingerprints(distinct: DataFrame, distance: int = BIT_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that join all fingerprints of ``distinct (bits)`` within ``distance`` bits, not every pair of them.

    Keys with two fingerprints are settled by their least and greatest one. Larger groups are cut into blocks by a
    hash; every pair of blocks is compared in one task that returns a forest of links, so no task holds a whole
    group and no group is expanded into its pairs.
    """
    keyed = distinct.select("bits", F.explode(deletion_variants(F.col("bits"), distance)).alias("key")).select("bits", "key.*")
    groups = cut_lineage(
        keyed.groupBy("blank", "part").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = groups.where("n = 2").where(near).select("a", "b")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = keyed.join(groups.where("n > 2").select("blank", "part", blocks.alias("blocks")), ["blank", "part"])
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("one"), F.greatest(own, other).alias("two")),
    )
    met = (
        members.select("bits", "blank", "part", F.explode(meetings).alias("at"))
        .groupBy("blank", "part", "at").agg(F.collect_list("bits").alias("members")).select("members")
    )
    forests = map_slices(met, "a long, b long", lambda groups: dict(zip("ab", _forests(groups, distance))), rows=512)
    return pairs.union(forests).distinct()


def _forests(groups: list[list[int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the distance in each group, at most one fewer than its members."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    for group in groups:
        left = np.array(group, np.int64)
        front = left[:1]
        left = left[1:]
        while len(left):
            if not len(front):
                front, left = left[:1], left[1:]
                continue
            one, front = front[0], front[1:]
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= distance
            if near.any():
                found.append((np.full(near.sum(), one), left[near]))
                front, left = np.concatenate([front, left[near]]), left[~near]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = BIT_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents are linked when their fingerprints differ by at most ``distance`` bits; a component is named by its
    smallest doc_id. Texts without words have fingerprint 0 and are linked like any other. A row without a doc_id
    keeps its fingerprint and joins the component that the other rows with near fingerprints form.
    """
    marked = cut_lineage(fingerprints(documents, words))
    first = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    labels = connected_components(link_fingerprints(first.select("bits"), distance))
    named = first.join(labels, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    component = named.join(smallest, "group").select("bits", "component_id")
    return marked.join(component, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents of a data folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_first_of_component(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every component, with all its columns.

    Rows without a doc_id come after all others; of those with equal texts one is looked at.
    """
    unnamed = documents.where("doc_id IS NULL").dropDuplicates(["text"])
    filled = fill_ids(documents.where("doc_id IS NOT NULL").unionByName(unnamed))
    found = near_duplicates(filled).where("doc_id <> component_id").select("doc_id")
    return filled.join(found, "doc_id", "left_anti").select(given_columns(documents.columns))
