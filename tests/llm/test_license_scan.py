"""Licence scan against a comparison of every block with every notice, on made-up texts."""

import random
import re

import pytest

from tractkit.llm import license_scan
from tractkit.llm.license_scan import NOTICES, PHRASES, NoticeIndex, find_licenses, words_of


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: whole, damaged and shuffled notices amid other words, phrases at both ends, odd rows."""
    draw = random.Random(8)
    other = ["stone", "the", "license", "under", "mit", "Öl", "of", "and", "2", "apache", "version"]
    some = lambda n: [draw.choice(other) for _ in range(n)]
    out = [None, "", "...", "Under the MIT-License", "cc BY nc by nc cc by NC", "apache license version 2 0", "version 2 apache license"]
    for notice in (*NOTICES, *NOTICES, *PHRASES):
        words = re.split(r"\s+", notice.text)
        for damage in range(5):
            kept = [w for w in words if draw.random() > damage * 0.08]
            draw.shuffle(kept) if damage == 2 else None
            out.append(" ".join(some(draw.randint(0, 50)) + kept + some(draw.randint(0, 40))))
    out.append(" ".join(some(30_000) + [NOTICES[0].text]))
    return out


def brute_force(text, containment=license_scan.CONTAINMENT):
    words, found = words_of(text), set()
    for phrase in PHRASES:
        own = words_of(phrase.text)
        found |= {(phrase.label, i, i + len(own), 1.0, True) for i in range(len(words)) if words[i : i + len(own)] == own}
    for notice in NOTICES:
        own = words_of(notice.text)
        for start in range(0, len(words), len(own)):
            block = words[start : start + 2 * len(own)]
            share = len(set(own) & set(block)) / len(set(own))
            if share >= containment and set(notice.telling) <= set(block):
                found.add((notice.label, start, start + len(block), share, False))
    return found


def test_join_finds_every_block_and_phrase(spark, texts):
    rows = [(i, t, "mit", 3) for i, t in enumerate(texts)] + [(None, texts[5], "", 0), (3, texts[3], "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, start int").repartition(3)
    got = find_licenses(documents).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[5 if row.doc_id is None else row.doc_id]
        assert row.n_words == len(words_of(text))
        assert {tuple(p) for p in row.places} == brute_force(text), text[:300]
    assert {p.label for row in got for p in row.places} == {n.label for n in NOTICES}
    assert find_licenses(documents.limit(0)).count() == 0


def test_result_does_not_depend_on_the_order_of_words(texts):
    draw = random.Random(1)
    for _ in range(3):
        counts = {w: draw.randint(0, 5) for n in (*NOTICES, *PHRASES) for w in words_of(n.text)}
        index = NoticeIndex(PHRASES, NOTICES, counts, 0.6)
        assert all(set(index.find(words_of(t))) == brute_force(t, 0.6) for t in texts)


def test_report(spark, tmp_path):
    given = [(1, "Hi. Under the MIT License, cc by nc; under the mit license"), (2, None), (3, NOTICES[5].text), (4, "the license")]
    spark.createDataFrame(given, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, license_scan.license_report(spark, str(tmp_path)).collect())) == [
        (1, 12, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0),
        (3, 12, 0, None, None, "", "gpl-3", 1.0), (4, 2, 0, None, None, "", "", 0.0),
    ]
