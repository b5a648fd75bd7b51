"""Token alignment against a plain comparison of byte ranges, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tractkit.llm import token_alignment
from tractkit.llm.token_alignment import one_to_one

# Made-up texts: odd letters, strings of special tokens, runs of spaces, repeats, an escaped space letter, a long one.
TEXTS = [
    (1, "The quiet harbour, über alles 😀 naïve"), (2, "The quiet harbour, über alles 😀 naïve"), (3, None), (4, ""), (5, " "),
    (6, "a<|endoftext|>b</s><s> <unk> <0x41>"), (7, "x▁y is lost by one of them"), (8, "  two  spaces\n\n\ttab   "), (None, "row without an id"),
    (9, " ".join(random.Random(3).choice(["house", "unhappiness", "tion", "Ærø", "12345", "日本語", "."]) for _ in range(6000))), (9, "the same id again"),
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, token_alignment.BYTE_FILE), encoding="utf-8") as file:
        a = token_alignment.byte_level(file.read())
    with open(os.path.join(folder, token_alignment.PIECE_FILE), "rb") as file:
        return a, token_alignment.piece_level(file.read())


def expected_rows(a, b):
    """Groups and links from the byte ranges of every two tokens of a text."""
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_FILE))
    plain.encode_special_tokens = True
    rows, holders = [], defaultdict(set)
    for number, (doc_id, text) in enumerate(TEXTS):
        cut = [[], []]
        encoded = [plain.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode([text or ""])[0]]
        for side, v in enumerate((a, b)):
            at = 0
            for token in encoded[side]:
                cut[side].append((at, at + len(v.token_bytes[token]), token))
                at = cut[side][-1][1]
        joined = [b"".join(v.token_bytes[t] for _, _, t in own) for v, own in zip((a, b), cut)]
        if not text or set(joined) != {(" " + text).encode()}:
            rows.append((doc_id, [], [], [], Counter()))
            continue
        ends = sorted({e for _, e, _ in cut[0]} & {e for _, e, _ in cut[1]})
        groups = []
        by_end = [{e: i for i, (_, e, _) in enumerate(own)} for own in cut]
        last = [0, 0]
        links = Counter()
        for end in ends:
            own = [cut[side][last[side] : by_end[side][end] + 1] for side in (0, 1)]
            last = [by_end[side][end] + 1 for side in (0, 1)]
            groups.append("|".join(",".join(str(t) for _, _, t in side) for side in own))
            links.update((x, y) for s, e, x in own[0] for p, q, y in own[1] if s < q and p < e)
        for pair in links:
            holders[pair].add(number)
        rows.append((doc_id, cut[0], cut[1], groups, links))
    count = {pair: len(found) for pair, found in holders.items()}
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [
        (doc_id, len(p), len(q), len(groups), links.total(), sum(n for pair, n in links.items() if count[pair] == most[pair[0]]),
         sum(n * count[pair] for pair, n in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, p, q, groups, links in rows
    ]


def test_report_equals_comparison_of_all_byte_ranges(spark, tmp_path, vocabularies):
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id long, text string, pairs string, n_a int").repartition(3)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    key = lambda row: (row[0] or 0, *row[1:])
    want = sorted(expected_rows(*vocabularies), key=key)
    assert [row[0] for row in want if row[1]] and sum(row[1] == 0 for row in want) == 3  # null, empty, the escaped space
    assert sorted(map(tuple, token_alignment.alignment_report(spark, str(tmp_path)).collect()), key=key) == want


def test_rare_and_frequent_pairs_give_the_same_support(spark):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string")
    aligned = token_alignment.align_documents(documents).selectExpr("hash(doc_id, n_a) AS row_id", "pairs")
    support = [sorted(map(tuple, token_alignment.alignment_support(aligned, most).collect())) for most in (1, 5, 100_000)]
    assert support[0] == support[1] == support[2] and len(support[0]) > 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.alignment_report(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 2, 3, 7, 8, 9, 100])
def test_length_of_equal_stretch(length):
    same = list(range(length))
    assert one_to_one([0, *same], same, 1, 0) == length
    assert one_to_one([*same, 500, 501], [*same, 501], 0, 0) == length
