"""Quality filter: fixed rules on document statistics, then boosted trees trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.arrow import filter_slices, map_slices
from tractkit.llm.boosted_trees import TreeEnsemble, fit_trees
from tractkit.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_digits"]
#: The trees' features and whether a higher value may only help (1), only harm (-1) or do either (0).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "repeated_lines": -1, "repeated_words": -1,
    "line_length": 0, "distinct_share": 0, "digit_share": 0,
}
TRAINING_ROWS = 20_000
#: How many undetected low-quality documents weigh as much as one good document lost.
LOSS_OF_GOOD = 5.0


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The numbers in STATISTICS of one whole text; words are runs without ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    repeated = 0
    if n > 3:
        base = len(numbers)
        window = (ids[:-2] * base + ids[1:-1]) * base + ids[2:] if base < 2_000_000 else _pair_numbers(ids)
        _, place, times = np.unique(window, return_inverse=True, return_counts=True)
        found = times[place] > 1
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : n - 2 + shift] |= found
        repeated = int(covered.sum())
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    without = lambda letters: len(raw) - len(raw.translate(None, letters))
    return n, len(text or "") - spaces, without(SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines), len(numbers), without(b"0123456789")


def _pair_numbers(ids: np.ndarray) -> np.ndarray:
    """Numbers of three-word windows of a text with so many distinct words that their product would overflow."""
    pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
    return pairs[:-1] * (ids.max() + 1) + ids[2:]


def features(statistics: np.ndarray) -> np.ndarray:
    """FEATURES from rows of STATISTICS."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, digits = statistics.astype(float).T
    some = np.maximum(words, 1)
    return np.stack(
        [np.log1p(words), chars / some, symbols / np.maximum(chars, 1), dup_lines / np.maximum(lines, 1),
         repeats / some, words / np.maximum(lines, 1), distinct / some**0.8, digits / np.maximum(chars, 1)], 1
    )


@dataclass
class QualityModel:
    """Trees and the log-odds below which a document is rejected."""

    trees: TreeEnsemble
    threshold: float


def fit_quality_model(statistics: np.ndarray, good: np.ndarray) -> QualityModel | None:
    """Fit on four of five rows and set the threshold on the fifth; None where there is nothing to tell apart."""
    held = np.arange(len(good)) % 5 == 4
    if len(np.unique(good[~held])) < 2 or not held.any():
        return None
    rows = features(statistics)
    trees = fit_trees(rows[~held], good[~held].astype(float), list(FEATURES.values()))
    score = trees.score(rows[held])
    order = np.argsort(score, kind="stable")
    score, is_good = score[order], good[held][order] > 0
    cost = np.concatenate([[0], np.cumsum(np.where(is_good, LOSS_OF_GOOD, -1.0))])
    cost[1:-1][score[1:] == score[:-1]] = np.inf
    cut = int(cost.argmin())
    if cut == 0:
        return QualityModel(trees, -np.inf)
    return QualityModel(trees, float(score[cut - 1] + score[min(cut, len(score) - 1)]) / 2)


def train_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Train on at most ``training_rows`` labelled documents, picked by a hash of their id."""
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = map_slices(
        labelled.select("doc_id", "text", "quality"),
        "doc_id long, quality int, statistics array<long>",
        lambda ids, texts, quality: {"doc_id": ids, "quality": quality, "statistics": [text_statistics(t) for t in texts]},
    ).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (hash((r.doc_id, 7)), r.statistics))
    return fit_quality_model(np.array([r.statistics for r in rows]), np.array([r.quality for r in rows]))


def verdicts(texts: list, model: QualityModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every text: its statistics, whether it fails the fixed rules, whether it is kept, and the trees' log-odds."""
    table = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
    n, repeats = table[:, 0], table[:, 4]
    failed = (n < LEAST_WORDS) | (100 * repeats > 50 * n)
    score = model.trees.score(features(table)) if model else np.zeros(len(n))
    return table, failed, ~failed & (score >= (model.threshold if model else -np.inf)), score


def apply_quality_rules(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows. ``kept``: the
    document passes these rules and the trees score it above the model's threshold (all pass without a model).
    An empty or null text has no words and fails.
    """

    def judge(ids: list, texts: list) -> dict:
        table, failed, kept, score = verdicts(texts, model)
        out = {name: table[:, i] for i, name in enumerate(STATISTICS)}
        return out | {"doc_id": ids, "base_failed": failed, "kept": kept, "score": score}

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_slices(documents.select("doc_id", "text"), schema + ", base_failed boolean, kept boolean, score double", judge)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of a data folder by rules and by trees trained on its ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, train_quality_model(documents, read_table(spark, data_dir, "labels")))


def keep_good_documents(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns and without a shuffle."""
    return filter_slices(documents, "text", lambda texts: verdicts(texts, model)[2])
