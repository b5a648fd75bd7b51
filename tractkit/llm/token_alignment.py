"""Aligns the tokens that two tokenizers cut a text into, and counts which tokens correspond across a corpus.

``align_documents`` encodes every text twice and walks both rows of token ends along a diagonal: as long as they are
equal at the current shift between the two indexes, tokens stand one to one, and stretches of doubling length are
compared at once. Where they part, the short irregular group up to the next common end is resolved token by token and
gives the new shift. ``linked_pair_counts`` then counts in how many documents each pair of tokens is linked.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.expressions import sha256_of
from tractkit.llm.stored import store
from tractkit.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level vocabularies split a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded together until they have so many characters.
BATCH_CHARS = 1 << 20
#: At most so many pairs are looked up in a broadcast table; the counts of all others are joined by a shuffle.
FREQUENT_PAIRS = 100_000
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<struct<a: int, b: int, times: int>>"
)


class Vocabulary(NamedTuple):
    """A tokenizer ready for use: its encoder, the bytes of each token, their number and the ids as text."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]
    sizes: list[int]
    names: list[str]


def _vocabulary(encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, token_bytes, [len(b) for b in token_bytes], [str(i) for i in range(len(token_bytes))])


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in a byte-level vocabulary: printable Latin-1 letters for themselves, the rest from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(definition: str) -> Vocabulary:
    """Tokenizer from the JSON text of a byte-level BPE whose ids follow the order of its merges.

    It puts a space in front of each text. Strings of special tokens inside a text are plain text.
    """
    from tiktoken import Encoding

    letters = byte_letters()
    parts = json.loads(definition)
    special = {token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in entry): i for entry, i in parts["model"]["vocab"].items() if i not in special}
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        token_bytes[i] = entry
    tokenizer = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _vocabulary(lambda texts: [tokenizer.encode_ordinary(" " + text) for text in texts], token_bytes)


@lru_cache(maxsize=2)
def piece_level(model: bytes) -> Vocabulary:
    """Tokenizer from a SentencePiece model that puts the space in front itself."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    read = lambda i, piece: bytes([int(piece[3:5], 16)]) if tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
    token_bytes = [read(i, tokenizer.id_to_piece(i)) for i in range(tokenizer.get_piece_size())]
    return _vocabulary(lambda texts: tokenizer.encode(texts, num_threads=1), token_bytes)


def one_to_one(a: list[int], b: list[int], i: int, j: int) -> int:
    """Length of the stretch from a[i] and b[j] on in which both lists are equal, found by doubling and halving steps."""
    start, step, end = i, 1, len(a)
    while i < end and a[i] == b[j] and a[i : i + step] == b[j : j + step]:
        i, j, step = i + step, j + step, step * 2
    if i >= end:
        return end - start
    while step > 1:
        step //= 2
        if i + step <= end and a[i : i + step] == b[j : j + step]:
            i, j = i + step, j + step
    return i - start


def align(a_ids: list[int], b_ids: list[int], a: Vocabulary, b: Vocabulary) -> tuple[int, str, list[int], list[int]]:
    """Number of groups, the groups as text ``a1,a2|b1;a3|b2`` and the linked ids of both sides, link by link.

    Both lists of ids must stand for the same bytes.
    """
    a_ends, b_ends = (list(accumulate(map(v.sizes.__getitem__, ids))) for v, ids in ((a, a_ids), (b, b_ids)))
    a_names, b_names = (list(map(v.names.__getitem__, ids)) for v, ids in ((a, a_ids), (b, b_ids)))
    groups: list[str] = []
    a_linked: list[int] = []
    b_linked: list[int] = []
    i = j = 0
    end = len(a_ends)
    while i < end:
        run = one_to_one(a_ends, b_ends, i, j)
        if run:
            groups += map("|".join, zip(a_names[i : i + run], b_names[j : j + run]))
            a_linked += a_ids[i : i + run]
            b_linked += b_ids[j : j + run]
            i, j = i + run, j + run
            if i == end:
                break
        # An irregular group: overlapping tokens up to the next common end.
        first_i, first_j = i, j
        x, y = a_ends[i], b_ends[j]
        a_linked.append(a_ids[i])
        b_linked.append(b_ids[j])
        while x != y:
            if x < y:
                i += 1
                x = a_ends[i]
            else:
                j += 1
                y = b_ends[j]
            a_linked.append(a_ids[i])
            b_linked.append(b_ids[j])
        i, j = i + 1, j + 1
        groups.append(",".join(a_names[first_i:i]) + "|" + ",".join(b_names[first_j:j]))
    return len(groups), ";".join(groups), a_linked, b_linked


def count_pairs(a_linked: list[list[int]], b_linked: list[list[int]]) -> pa.Array:
    """For each text, the distinct pairs of its linked ids and how often each occurs."""
    sizes = np.fromiter(map(len, a_linked), np.int64, len(a_linked))
    a, b = (np.fromiter(chain.from_iterable(linked), np.int64, sizes.sum()) for linked in (a_linked, b_linked))
    width = int(b.max(initial=0)) + 1
    height = int(a.max(initial=0)) + 1
    keys, times = np.unique((np.repeat(np.arange(len(sizes)), sizes) * height + a) * width + b, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(sizes) + 1) * (height * width))
    fields = [keys // width % height, keys % width, times]
    flat = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)


def _batches(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists of about BATCH_CHARS characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def align_documents(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, pairs)`` of every document ``(doc_id, text)``.

    A is the byte-level tokenizer of ``byte_path``, which reads the text with a space in front; B is the SentencePiece
    model of ``piece_path``. Both files are read by Spark's driver and default to BYTE_FILE and PIECE_FILE in the
    folder TOKENIZER_DIR. ``groups`` lists the ids between places where tokens of both end, ``pairs`` the distinct
    linked ids and how often they overlap. Null and empty texts have no tokens, nor have texts that one of the two
    does not give back byte by byte. Other columns are ignored; repeated rows are aligned each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_path or os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_path or os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    schema = pa.schema([
        ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
        ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
    ])

    def rows(texts: list[str], a: Vocabulary, b: Vocabulary) -> Iterator[tuple]:
        for text, a_ids, b_ids in zip(texts, a.encode(texts), b.encode(texts)):
            whole = (" " + text).encode()
            if not text or any(b"".join(map(v.token_bytes.__getitem__, ids)) != whole for v, ids in ((a, a_ids), (b, b_ids))):
                a_ids = b_ids = []
            n_groups, groups, a_linked, b_linked = align(a_ids, b_ids, a, b)
            yield len(a_ids), len(b_ids), n_groups, len(a_linked), groups, a_linked, b_linked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(definition), piece_level(model)
        for batch in batches:
            at = 0
            for texts in _batches(batch.column(1).to_pylist()):
                *numbers, groups, a_linked, b_linked = zip(*rows(texts, a, b))
                ids = batch.column(0).slice(at, len(texts))
                columns = [ids, *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups), count_pairs(a_linked, b_linked)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
                at += len(texts)

    return documents.select("doc_id", "text").mapInArrow(run, ALIGNED)


def linked_pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)``: documents that hold each linked pair; ``best`` marks the highest number of its A id, ties included."""
    counts = store(aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("n_docs")), "linked-pairs")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(highest, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def alignment_support(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``(row_id, n_best, count_sum)`` from ``aligned (row_id, pairs)``: how well the corpus supports the links of each row.

    ``n_best`` counts the links whose pair is the most common one of its A id, ``count_sum`` adds up the numbers of
    documents that hold each link's pair. If all documents hold P distinct pairs together, at most ``frequent_pairs``
    pairs can stand in P / frequent_pairs documents or more. Those are broadcast. All others stand in fewer documents,
    so no task of the shuffle gets a pair that a large share of the documents hold.
    """
    counts = store(linked_pair_counts(aligned), "pair-support")
    total = counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    often = F.col("n_docs") > total / frequent_pairs
    pairs = aligned.select("row_id", F.inline("pairs"))
    looked_up = pairs.join(F.broadcast(counts.where(often)), ["a", "b"], "left")
    sums = (
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    frequent = looked_up.where("n_docs is not null").groupBy("row_id").agg(*sums)
    rare = looked_up.where("n_docs is null").select("row_id", "a", "b", "times").join(counts.where(~often), ["a", "b"]).groupBy("row_id").agg(*sums)
    return frequent.union(rare).groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links of all documents of a data folder, with a digest of the groups.

    Each row keeps a number of its own from the stored alignment on, so null and repeated ids do no harm.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(sha256_of(F.col("groups"))).alias("groups_sha256")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_documents(read_table(spark, data_dir, "documents"))
    stored = store(aligned.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", *numbers, digest, "pairs"), "aligned")
    support = alignment_support(stored.select("row_id", "pairs"))
    or_none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return stored.drop("pairs").join(support, "row_id", "left").select("doc_id", *numbers, or_none("n_best"), or_none("count_sum"), "groups_sha256")
