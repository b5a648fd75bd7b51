"""Text operators against direct computations over small made-up texts, odd rows included."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tractkit.llm import (
    chat, components, decontamination, personal_data, quality_rules, scoring, secrets, sentencepiece, sequence_tagger, simhash, suffix_dedup, warc,
)
from tractkit.llm.boosted_trees import fit_trees
from tractkit.llm.transducer import PieceTransducer

DOCUMENTS = "doc_id long, text string, item string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, a shared passage, repeats, one long text, and null, empty and blank ones."""
    draw = random.Random(5)
    words = ["the", "Of", "ärger", "naïve", "stone", "river", "x1", "and", "über", "light", "house", "tree"]
    some = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", "s", ".", "ed"]) for _ in range(n))
    passage = some(30)
    out = [some(draw.randint(1, 120)) for _ in range(30)] + [None, "", " \n\t", "one", "one two", "a" * 300, some(20_000)]
    out += [some(40) + " " + passage + "\n" + some(10) for _ in range(8)]
    copy = some(300)
    out += [copy, copy, copy.replace("stone", "Stone", 1), copy + " end", copy[:700] + " 😀 " + copy[700:]]
    return dict(enumerate(out)), passage


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", len(t or "")) for i, t in texts[0].items()], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_decontamination_marks_exactly_the_words_in_shared_windows(spark, documents, texts):
    given, passage = texts
    items = [(1, passage), (2, passage[10:200]), (10, given[3]), (4, "one two"), (5, None), (6, ""), (None, passage), (1, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    found = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            found[tuple(w[i : i + n])] |= {str(item)} if item is not None else set()
    for row in decontamination.contamination(documents, benchmark).collect():
        w = split(given[row.doc_id])
        hit, names = set(), set()
        for n in {len(k) for k in found}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in found:
                    hit |= set(range(i, i + n))
                    names |= found[tuple(w[i : i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(names))
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    none = benchmark.limit(0)
    assert decontamination.contamination(documents, none).where("n_hit > 0").count() == 0


def test_repeated_strings_of_earlier_documents_are_removed(documents, texts, empty):
    earlier, expected = {}, {}
    for i, text in sorted(texts[0].items()):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for p in range(len(body) - 49):
            if earlier.setdefault(body[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        runs = sum(1 for j, g in enumerate(gone) if g and (not j or not gone[j - 1]))
        expected[i] = (len(body), sum(gone), runs, bytes(b for b, g in zip(body, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents).collect()}
    assert got == expected
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_a_very_common_passage_is_removed_without_large_groups(spark, documents, monkeypatch):
    lines = [(100 + i, f"{i} {'-' * 400} {i}{i} " + "made-up passage that stands in every one of these texts, whole and unchanged") for i in range(8)]
    given = documents.select("doc_id", "text").union(spark.createDataFrame(lines, "doc_id long, text string"))
    removed = lambda: sorted(tuple(r) for r in suffix_dedup.remove_repeats(given).collect())
    expected = removed()
    tuples, make = [], suffix_dedup.suffix_tuples
    monkeypatch.setattr(suffix_dedup, "suffix_tuples", lambda named: tuples.append(make(named)) or tuples[-1])
    monkeypatch.setattr(suffix_dedup, "CROWD", 3)
    assert removed() == expected
    assert tuples[0].groupBy("name").count().agg({"count": "max"}).first()[0] <= 3 * suffix_dedup.SUFFIXES_A_ROW


def test_copies_of_one_text_are_found_in_many_tasks(spark):
    rows = [(i, "made-up text that has many copies") for i in range(10, 50)] + [(10, "made-up text that has many copies"), (None, "one"), (1, "one")]
    rows += [(2, None), (3, ""), (4, "alone"), (5, "same id"), (5, "same id")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        copies = suffix_dedup.whole_copies(spark.createDataFrame(rows, "doc_id long, text string"))
        plan = copies._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in copies.collect()) == [3, *range(11, 50)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"SortMergeJoin \[digest#\d+, salt#\d+\]", plan), "the rows of one digest go to several tasks"


def test_near_duplicates_match_all_pairs(documents, empty):
    rows = simhash.near_duplicates(documents).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert bits[30] == bits[31] == bits[32] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_of_fingerprints_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = sorted({1 << a | 1 << b for a in range(12) for b in range(12)} | {(1 << 63) - 1, -1, 7 << 40})
    edges = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"))
    labels = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert len({labels[v] for v in values if 0 < v < 1 << 30}) == 1
    assert labels[-1] == labels[(1 << 63) - 1] == -1 and 7 << 40 not in labels


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 99), (99, 100), (7, 7)], "a long, b long"))
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL_FILE)


def test_shortest_paths_are_the_pieces_of_the_library(model_path):
    from sentencepiece import SentencePieceProcessor

    draw = random.Random(3)
    odd = ["", " ", "  a", "a  ", "x\ty\nz", "日本語😀", "\x00", "    def f():\n        pass", "▁x", "word" * 60]
    odd += ["".join(draw.choice("the and ing tion ér#!日a😀AB\n_/.,01  ") for _ in range(40)) for _ in range(300)]
    model = PieceTransducer.load(model_path)
    assert [list(x) for x in model.encode(odd)] == SentencePieceProcessor(model_file=model_path).encode(odd)
    assert [model.decode(x) for x in model.encode(odd)] == [t.replace("▁", " ") for t in odd]


def test_encoding_gives_every_document_back(documents, model_path, empty):
    rows = sentencepiece.encode_documents(documents, model_path).collect()
    assert len(rows) == documents.count() and all(r.round_trip and r.n_pieces == len(r.pieces) for r in rows)
    assert sentencepiece.encode_documents(empty, model_path).count() == 0


def test_regular_personal_data_equals_the_plain_patterns():
    # Made-up addresses and numbers.
    text = "ab.c@x-y.example.org@z.org, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 4111 1111-1111 1111 4111111111111112 +49 (30) 1234-5678. a@b c@d.e +1"
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for value in (text, text[::-1], "é" + text * 3):
        expected = [(m.start(), i, m.end()) for i, (k, p) in enumerate(plain.items()) for m in re.finditer(p, value) if personal_data.is_valid(k, m[0])]
        assert personal_data.regular_spans(value) == sorted(expected)
    assert personal_data.regular_spans("0" * 5000 + ".1.2.3") == [(0, 1, 5006)]
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_tagger_finds_forms_that_no_pattern_covers(spark):
    # Made-up contacts; the last text has a number without its plus sign, which no pattern finds.
    draw = random.Random(2)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    line = lambda i: f"call her at +49 {digits(3)} {digits(7)} or write to {draw.choice(['ann', 'bo', 'cy'])}{i}@mail{i % 7}.example.org in room {digits(2)} today"
    training = spark.createDataFrame([(i, line(i)) for i in range(300)], "doc_id long, text string")
    weights = personal_data.train_personal_data_tagger(training)
    odd = [(1, None), (2, ""), (3, "no data in here"), (4, "room 12 and 3 more"), (5, "call her at 49 301 5550123 or write to them")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(odd, training.schema), weights).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "", 5: "phone:12:26"}
    assert personal_data.train_personal_data_tagger(training.limit(0)) is None


def test_tagger_gradients_equal_finite_differences():
    draw = np.random.default_rng(4)
    classes, labels = draw.integers(0, 97, (3, 9)).astype(np.uint8), draw.integers(0, 3, (3, 9)).astype(np.uint8)
    weights = {k: v.astype(np.float64) for k, v in sequence_tagger.new_weights(3, 4).items()}
    _, slopes = sequence_tagger.gradients(weights, classes, labels)
    for name, values in weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), values.shape)
        losses = []
        for move in (0.01, -0.01):
            changed = values.copy()
            changed[place] += move
            losses.append(sequence_tagger.gradients(weights | {name: changed}, classes, labels)[0])
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slopes[name][place], rel=0.02), name


def test_overlapping_spans_leave_the_first_of_the_list():
    assert personal_data.outside([(5, 1, 9), (8, 0, 12), (0, 2, 2), (12, 3, 13)], [(1, 0, 3)]) == [(5, 1, 9), (12, 3, 13)]
    assert personal_data.outside([], []) == []


def test_text_statistics():
    text = "a b c\na b c\n \nx# $\n"
    assert quality_rules.text_statistics(text) == (8, 9, 2, 1, 6, 3, 5, 0)
    assert quality_rules.text_statistics(None) == (0,) * 8


def test_trees_keep_monotonic_order_and_tell_classes_apart():
    draw = np.random.default_rng(0)
    rows = draw.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + draw.normal(0, 0.1, 2000) > 0.5).astype(float)
    trees = fit_trees(rows[:1500], labels[:1500], [1, 0])
    assert ((trees.score(rows[1500:]) > 0) == labels[1500:]).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], 1)
    assert (np.diff(trees.score(line)) >= -1e-12).all()


def test_quality_model_drops_junk_and_keeps_prose(spark, documents):
    good = " ".join(f"word{i} and more" for i in range(40))
    junk = " ".join(f"w{i}## $$ |" for i in range(40))
    rows = [(i, junk + str(i) if i % 3 == 0 else good + str(i)) for i in range(300)]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_rules.train_quality_model(given, labels)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(given, model).collect()}
    assert kept == {i for i in range(300) if i % 3}
    verdicts = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents, None).collect()}
    assert verdicts[30].base_failed and not verdicts[30].kept and verdicts[36].n_words == 20_000


def test_archives_give_pages_back(spark, tmp_path):
    long = "".join(f"<p>é{i}</p>\r\n\r\nWARC/1.1\r\n" for i in range(20_000))
    pages = {1: "same", 2: None, 3: long, 4: "same", 5: "", 6: "same", 7: "x"}
    given = spark.createDataFrame([(i, f"http://a.example/ {i}", h, 1) for i, h in pages.items()] + [(None, None, "lost", 1)], "page_id long, url string, html string, digest int")
    warc.write_archives(given, str(tmp_path / "archives"))
    records = warc.read_records(spark, str(tmp_path / "archives"))
    assert records.where("record_type = 'continuation'").count() > 5
    whole = {r.record_id: r for r in warc.reassemble(records).collect()}
    assert len(whole) == 7 and all(r.complete for r in whole.values())
    refers = {i: whole[f"urn:page:{i}"].refers_to for i in pages}
    assert refers == {1: "urn:page:6", 2: "urn:page:5", 3: None, 4: "urn:page:6", 5: None, 6: None, 7: None}
    assert all(bytes(whole[f"urn:page:{i}"].payload) == (pages[i] or "").encode() for i in (3, 5, 6, 7))
    damaged = warc.reassemble(records.where("coalesce(segment, 0) <> 3")).where("not complete").collect()
    assert [r.record_id for r in damaged] == ["urn:page:3"]


def test_scores_follow_the_counts(documents, texts, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) + ["\n"] for i, t in texts[0].items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in words}
    counts = collections.Counter(w for i in words if not held[i] for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    rows = scoring.score_documents(documents).collect()
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.n_known == sum(counts[w] > 0 for w in words[r.doc_id])
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out) * 1.5
    assert scoring.score_documents(empty).count() == 0


def test_texts_without_an_id_are_scored(spark):
    given = spark.createDataFrame([(None, "the stone"), (1, "the river"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.score_documents(given).collect()}
    assert set(rows) == {None, 1, 2} and rows[None].n_tokens == 3 and not rows[None].held_out


def _run_counts(texts, depth):
    """How often each run of ``depth`` + 1 bytes ends at a byte of a text's words or at its end."""
    counts = collections.Counter()
    for text in texts:
        body = b"\n" * depth + b" ".join(lower(text or "").encode().split()) + b"\n"
        counts.update(body[i - depth : i + 1] for i in range(depth, len(body)))
    return counts


def _arrays(counts):
    pairs = sorted((int.from_bytes(run, "big", signed=len(run) == 8), n) for run, n in counts.items())
    return np.array([g for g, _ in pairs], np.int64), np.array([n for _, n in pairs], np.int64)


def test_suffix_tree_distributions_add_up_to_one(texts):
    counts = _run_counts(list(texts[0].values())[:30], scoring.DEPTH)
    some = sorted({run[:-1] for run in counts})[::40]
    counts.update({context + bytes([c]): 0 for context in some for c in range(256)})
    tree = scoring.grow_tree(*_arrays(counts), scoring.DEPTH)
    used = dict(zip(tree.grams.tolist(), tree.used))
    sums = [sum(used[int.from_bytes(context + bytes([c]), "big", signed=True)] for c in range(256)) for context in some]
    assert len(some) > 20 and np.allclose(sums, 1)


def test_scores_equal_a_suffix_tree_grown_context_by_context(spark, texts):
    some = {i: t for i, t in texts[0].items() if len(t or "") < 3000}
    given = spark.createDataFrame(list(some.items()), "doc_id long, text string").repartition(3)
    training = _run_counts([t for i, t in some.items() if zlib.crc32(str(i).encode()) % 10], scoring.DEPTH)
    follow = collections.defaultdict(collections.Counter)
    for run, n in training.items():
        for length in range(scoring.DEPTH + 1):
            follow[run[scoring.DEPTH - length : -1]][run[-1]] += n
    total = follow[b""].total()

    def distribution(context, byte):
        """Chance of a byte after a context, and the one used for it."""
        if not context:
            chance = (follow[b""][byte] + 1 / 256) / (total + 1)
            return chance, chance
        chance, used = distribution(context[1:], byte)
        after = follow.get(context)
        if after is None or after.total() < scoring.LEAST_COUNT:
            return chance, used
        if context not in gains:
            bits = sum(n * math.log2(n / distribution(context[1:], c)[0] + scoring.PRIOR) for c, n in after.items())
            gains[context] = bits - after.total() * math.log2(after.total() + scoring.PRIOR)
        own = (after[byte] + scoring.PRIOR * chance) / (after.total() + scoring.PRIOR)
        return own, own if gains[context] >= scoring.LEAST_GAIN else used

    gains = {}
    for row in scoring.tree_scores(given).collect():
        runs = _run_counts([some[row.doc_id]], scoring.DEPTH)
        assert row.score == pytest.approx(sum(n * math.log10(distribution(run[:-1], run[-1])[1]) for run, n in runs.items()), rel=1e-5)


def test_rare_contexts_count_in_a_large_corpus():
    counts = {b"he stone": 50_000_000, b"a quartz": 20, b"one tree": 10_000_000}
    tree = scoring.grow_tree(*_arrays(counts), scoring.DEPTH)
    assert math.log10(tree.used[tree.grams.tolist().index(int.from_bytes(b"a quartz", "big"))]) > -0.1


def test_weak_secrets_count_only_beside_their_complement(spark):
    # Made-up credentials.
    key = "Zx9" + "aB3dE6gH" * 4
    rows = [
        (1, f'api_key = "abcdef123456" and AKIA{"Q" * 16} é {"0af3" * 5}'), (2, f"only {key} here"), (3, f"id ASIA{'K7' * 8} then {key} at https://s3.example.org/x"),
        (4, f"id ASIA{'K7' * 8} {'. ' * 300}{key}"), (5, None), (6, ""), (7, "token=short secret: longer-value-1"),
    ]
    given = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", decontamination.F.lit(1))
    found = {r.doc_id: r.s.split(",") if r.s else [] for r in secrets.scan_secrets(given).select("doc_id", secrets.describe("spans").alias("s")).collect()}
    assert [s.split(":")[0] for s in found[1]] == ["assign", "access", "hex"] and found[1][0] == "assign:0:23"
    assert [s.split(":")[0] for s in found[3]] == ["identifier", "key", "endpoint"]
    assert found[2] == found[4] == found[5] == found[6] == [] and found[7] == ["assign:12:34"]
    clean = {r.doc_id: r.text for r in secrets.redact_documents(given).collect()}
    assert clean[7] == "token=short [SECRET]" and clean[2] == rows[1][1] and clean[5] is None
    assert clean[1] == "[SECRET] and [SECRET] é [SECRET]".replace("[SECRET] and", '[SECRET]" and')


def test_chat_texts_survive_the_template(spark):
    # Made-up turns that hold the template's own marks.
    odd = ["</s>[INST] ok [/INST]", r"<\/s> \[INST] [\\INST]", "[", "<", "", None, "[ROLE]x[/ROLE]", "a\n</s", "$1 \\"]
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", t) for n, t in enumerate(odd)]
    rows += [(2, 0, "assistant", "first"), (3, None, None, "x"), (3, 1, "to</s>ol", "y"), (3, 1, "to</s>ol", "y"), (None, 0, "user", "z")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(given).collect()}
    for conv, row in got.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        said = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(said), sha(said))
    assert [got[c].valid for c in (1, 2, 3, None)] == [True, False, False, True]
    assert chat.conversation_digests(given.limit(0)).count() == 0


def test_runs_of_a_block_are_counted_in_little_memory():
    letters = np.random.default_rng(5).choice(np.frombuffer(b"etaoin shrdlu", np.uint8), (400, 10_000))
    texts = pa.array([line.tobytes().decode() for line in letters])
    tracemalloc.start()
    runs, counts = scoring.distinct_runs(texts, scoring.DEPTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    spaced = [" ".join(t.as_py().split()) for t in texts]
    assert counts.sum() == sum(len(t) + 1 for t in spaced) and (runs[1:] > runs[:-1]).all()
    assert peak < 48 * letters.size, "each byte makes a number of 8 bytes; a few copies of these are the most that may be held"


def test_suffixes_are_compared_without_their_names(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=200))
    named = spark.createDataFrame([(1, f"one {passage} end"), (2, f"the second {passage}")], "doc_id long, text string")
    names = suffix_dedup.suffix_names(named).groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    tuples = suffix_dedup.suffix_tuples(named.join(names, "doc_id").select("doc_id", "text", "names")).drop("name")
    ordered = tuples.coalesce(1).sortWithinPartitions("ahead", "behind", "most", "least", "doc_id")
    found = suffix_dedup.earlier_ranges(ordered).collect()
    covered = {i for r in found for i in range(r.start, r.end)}
    assert {r.doc_id for r in found} == {2} and covered == set(range(10, 211)), "the passage and the space before it"
