"""Personal data: patterns find the regular forms, a character tagger trained on them finds further ones."""

from __future__ import annotations

import re
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.arrow import map_slices
from tractkit.llm.sequence_tagger import Weights, best_labels, letter_classes, train_tagger
from tractkit.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Every kind needs one of these letters, so windows without them are not tagged.
TRIGGER = re.compile("[0-9@]")
WORD_REST = re.compile("[A-Za-z0-9]*")
#: What a tagged e-mail address, and a tagged number of any kind, must look like.
FORMS = [r"\S+@\S+\.\S+", r"\(?[0-9+][0-9 ().-]+[0-9]"]
WINDOW, STRIDE = 128, 64
#: Windows that are tagged in one go.
BLOCK = 512
TRAINING_WINDOWS = 4000
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """The rules that a match of each kind must pass."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def _emails(text: str) -> list[Span]:
    """Addresses found from their @, so long runs of letters without one cost nothing."""
    out, end = [], 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < domain.start():
            out.append((start, 0, domain.end()))
            end = domain.end()
    return out


def regular_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of what the patterns find, by start, then kind."""
    if not TRIGGER.search(text):
        return []
    out = _emails(text)
    for kind, pattern in PATTERNS.items():
        out += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(out)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and letter classes of the overlapping windows that hold a trigger; the last one is padded."""
    starts = sorted({s for m in TRIGGER.finditer(text) for s in (m.start() // STRIDE * STRIDE, m.start() // STRIDE * STRIDE - STRIDE) if s >= 0})
    if not starts:
        return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.uint8)
    padded = np.append(letter_classes(text), np.full(WINDOW, 95, np.uint8))
    return np.array(starts, np.int64), np.stack([padded[s : s + WINDOW] for s in starts])


def labelled_windows(text: str) -> list[tuple[bytes, bytes]]:
    """Windows with labels from the patterns: 0, or for each kind one label for the first letter and one for the rest."""
    labels = np.zeros(len(text) + WINDOW, np.uint8)
    for start, kind, end in reversed(regular_spans(text)):
        labels[start:end] = 2 * kind + 2
        labels[start] = 2 * kind + 1
    starts, classes = windows(text)
    return [(c.tobytes(), labels[s : s + WINDOW].tobytes()) for s, c in zip(starts, classes)]


def train_personal_data_tagger(documents: DataFrame, training_windows: int = TRAINING_WINDOWS) -> Weights | None:
    """Train on at most ``training_windows`` labelled windows, picked by hash; None if no personal data is among them.

    A count sets the share of windows that may be picked, so what reaches the driver does not grow with the corpus.
    Telephone numbers are shown a second time without their plus sign, a form that the patterns leave out.
    """
    found = map_slices(
        documents.where(F.col("text").rlike(TRIGGER.pattern)).select("doc_id", "text"),
        "doc_id long, windows array<struct<classes:binary,labels:binary>>",
        lambda ids, texts: {"doc_id": ids, "windows": [[{"classes": c, "labels": y} for c, y in labelled_windows(t)] for t in texts]},
    ).select("doc_id", F.posexplode("windows").alias("place", "w"))
    drawn = found.select("w.*", F.xxhash64("doc_id", "place", "w.classes").alias("draw"))
    share = 2 * training_windows / max(found.count(), 1)
    rows = (
        drawn.where(F.col("draw") / 2.0**64 + 0.5 <= share)
        .orderBy("draw", "classes", "labels").limit(training_windows).collect()
    )
    if not any(any(r.labels) for r in rows):
        return None
    classes = np.stack([np.frombuffer(r.classes, np.uint8) for r in rows])
    labels = np.stack([np.frombuffer(r.labels, np.uint8) for r in rows])
    phone = 2 * KINDS.index("phone") + 1
    shown = np.flatnonzero((labels == phone).any(1))
    bare, moved = classes[shown].copy(), labels[shown].copy()
    row, column = np.nonzero(moved[:, :-1] == phone)
    bare[row, column], moved[row, column], moved[row, column + 1] = 0, 0, phone
    return train_tagger(np.concatenate([classes, bare]), np.concatenate([labels, moved]), 2 * len(KINDS) + 1)


def tagged_spans(texts: list[str], weights: Weights) -> list[list[Span]]:
    """Spans that the tagger finds in each text. Windows of all texts are tagged together, in blocks."""
    pieces: list[list[Span]] = [[] for _ in texts]
    every = ((n, int(start), classes) for n, text in enumerate(texts) for start, classes in zip(*windows(text)))
    for block in batched(every, BLOCK):
        for (n, start, _), labels in zip(block, best_labels(weights, np.stack([classes for *_, classes in block]))):
            kinds = (labels + 1) // 2
            edges = np.flatnonzero(np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (labels[1:] % 2 == 1), [True]]))
            pieces[n] += [(start + int(a), int(kinds[a]) - 1, min(start + int(b), len(texts[n]))) for a, b in zip(edges, edges[1:]) if kinds[a]]
    return [reconciled(text, found) for text, found in zip(texts, pieces)]


def reconciled(text: str, pieces: list[Span]) -> list[Span]:
    """One set of spans for a whole text from those that its windows gave.

    What overlapping windows find of one kind is united, so a span that a window cuts off is completed by the
    next, and one that ends within a word takes in the rest of it. Of overlapping spans of different kinds the
    longest stays. A span must also pass its kind's rules.
    """
    whole: list[Span] = []
    for start, kind, end in sorted(pieces, key=lambda s: (s[1], s[0], -s[2])):
        end = WORD_REST.match(text, end).end() if text[end - 1 : end].isalnum() else end
        if whole and whole[-1][1] == kind and start < whole[-1][2]:
            whole[-1] = (whole[-1][0], kind, max(end, whole[-1][2]))
        elif start < end:
            whole.append((start, kind, end))
    valid = [s for s in whole if re.fullmatch(FORMS[s[1] > 0], text[s[0] : s[2]]) and is_valid(KINDS[s[1]], text[s[0] : s[2]])]
    return outside(sorted(valid, key=lambda s: (s[0] - s[2], s)), [])


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans, in order of place, that overlap neither ``taken`` nor a span before them in the list."""
    covered = bytearray(max((end for *_, end in spans + taken), default=0))
    for start, _, end in taken:
        covered[start:end] = b"\1" * (end - start)
    out = []
    for span in spans:
        start, _, end = span
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            out.append(span)
    return sorted(out)


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(documents: DataFrame, weights: Weights | None) -> DataFrame:
    """Spans of every document as text, those of the patterns alone and all, and counts of the former by kind.

    Tagged spans are added where no pattern has found anything. A null text counts as an empty one.
    """

    def scan(ids: list, texts: list) -> dict:
        out: dict[str, list] = {"doc_id": ids, "regular": [], "spans": []} | {f"n_{k}": [] for k in KINDS}
        texts = [text or "" for text in texts]
        for text, more in zip(texts, tagged_spans(texts, weights) if weights else [[]] * len(texts)):
            regular = regular_spans(text)
            out["regular"].append(describe(regular))
            out["spans"].append(describe(sorted(regular + outside(more, regular))))
            for i, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(k == i for _, k, _ in regular))
        return out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_slices(documents.select("doc_id", "text"), f"doc_id long, {counts}, regular string, spans string", scan)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document of a data folder."""
    documents = read_table(spark, data_dir, "documents")
    found = find_personal_data(documents, train_personal_data_tagger(documents))
    digest = F.sha2(F.col("regular").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), digest, "spans")
