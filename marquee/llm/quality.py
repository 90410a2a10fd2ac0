"""Quality rules: gradient-boosted trees over statistics of a document.

The trees are grown on a bounded sample of labelled documents. On features where more can only mean
worse, such as the share of repeated lines, the score is forced to fall. A grown model is a few
numpy arrays of nodes, which score a whole batch level by level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of

#: Labelled documents used to grow the trees: those whose ids hash lowest.
SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

COUNTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint"}
#: Features and whether quality may only fall (-1) as they rise, or move freely (0).
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 0,
    "capital_share": -1,
    "digit_share": -1,
    "exclamations_per_word": -1,
}


def repeated_words(words: list[bytes], length: int = REPEAT_WORDS) -> int:
    """Words that lie in a run of ``length`` words which the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(length))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.fromiter((i for i, run in enumerate(runs) if counts[run] > 1), np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts named in ``COUNTS`` and the features named in ``FEATURES``."""
    words, plain = text.split(), text.decode("utf-8", "replace")
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(plain) - sum(map(plain.count, BLANKS))
    counts = (n, chars, sum(map(plain.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))
    raw = np.frombuffer(text, np.uint8)
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    features = (
        np.log1p(n),
        chars * per_word,
        counts[2] * per_word,
        counts[3] / max(len(lines), 1),
        counts[4] * per_word,
        len(set(words)) * per_word,
        int(((raw >= 65) & (raw <= 90)).sum()) * per_char,
        int(((raw >= 48) & (raw <= 57)).sum()) * per_char,
        plain.count("!") * per_word,
    )
    return counts, features


@dataclass
class Trees:
    """Complete binary trees: node ``i`` leads to ``2 i + 1`` and ``2 i + 2``; the last level holds values."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; infinite where a node wasn't split
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        inner = self.feature.shape[1]
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner] if node.size else 0
        return 1 / (1 + np.exp(-total))


def grow(
    rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 5.0
) -> Trees:
    """Boost ``trees`` trees on the logistic loss, with histograms of up to ``bins`` values a feature.

    ``direction`` forces the score to fall (-1) or rise (1) with a feature. A split must put its
    sides in that order, and what lies below each side stays on its side of their midpoint.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(rows), base), 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(rows), np.int64), {0: -np.inf}, {0: np.inf}
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best, middle = (1e-6,), 0.0
            g, h = slope[here], bend[here]
            for f, cuts in enumerate(edges):
                if not len(cuts) or len(here) < 20:
                    continue
                gl = np.cumsum(np.bincount(binned[here, f], g, len(cuts) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[here, f], h, len(cuts) + 1))[:-1]
                left = np.clip(gl / (hl + penalty), low[k], high[k])
                right = np.clip((g.sum() - gl) / (h.sum() - hl + penalty), low[k], high[k])
                gain = _gain(gl, hl + penalty, left) + _gain(g.sum() - gl, h.sum() - hl + penalty, right)
                gain -= _gain(g.sum(), h.sum() + penalty, np.clip(g.sum() / (h.sum() + penalty), low[k], high[k]))
                gain[direction[f] * (right - left) < 0] = -np.inf
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best, middle = (float(gain[at]), f, float(cuts[at])), (left[at] + right[at]) / 2
            a, b = 2 * k + 1, 2 * k + 2
            low[a], high[a], low[b], high[b] = low[k], high[k], low[k], high[k]
            if len(best) == 3:
                _, f, cut = best
                model.feature[t, k], model.threshold[t, k] = f, cut
                if direction[f] < 0:
                    low[a], high[b] = middle, middle
                elif direction[f] > 0:
                    high[a], low[b] = middle, middle
            node[here] = a + (rows[here, model.feature[t, k]] > model.threshold[t, k])
        for leaf in range(inner + 1):
            here = node == inner + leaf
            best_value = slope[here].sum() / (bend[here].sum() + penalty)
            model.value[t, leaf] = rate * np.clip(best_value, low[inner + leaf], high[inner + leaf])
        total += model.value[t, node - inner]
    return model


def _gain(slope, weight, value):
    """What a leaf of this value takes off the loss, to the second order."""
    return 2 * slope * value - weight * value**2


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Grow trees on up to ``sample_rows`` documents that ``labels`` (``doc_id, quality``) marks 0 or 1.

    The sample's ids are few enough to broadcast, and only features reach the driver. Returns None if
    no labelled document is found.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)

    def compute(batch: pa.RecordBatch) -> dict:
        return {"features": [np.array(statistics(text)[1]).tobytes() for text in texts_of(batch, "text")]}

    found = add_columns(sample, {"features": "binary"}, compute, drop=("text",)).collect()
    found.sort(key=lambda row: (row["doc_id"], row["features"]))
    if not found:
        return None
    rows = np.stack([np.frombuffer(row["features"]) for row in found])
    return grow(rows, np.array([row["quality"] for row in found]), np.array(list(FEATURES.values())))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text`` and label of up to ``rows`` labelled documents, those whose ids hash lowest."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def judge(docs: DataFrame, model: Trees | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed``, ``quality_score`` and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of them in repeated runs; it is then never kept. The model decides
    on the others: it keeps those it scores at ``threshold`` or more. Without a model the base rules
    alone decide, and the score is null. Null and empty texts have no words and fail.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        found = [statistics(text) for text in texts_of(batch, "text")]
        counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
        features = np.array([f for _, f in found], float).reshape(-1, len(FEATURES))
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        score = model.score(features) if model else None
        kept = ~failed if model is None else ~failed & (score >= threshold)
        out = dict(zip(COUNTS, counts.T))
        return out | {"base_failed": failed, "quality_score": [None] * len(found) if score is None else score, "kept": kept}

    return add_columns(docs, COUNTS | {"base_failed": "boolean", "quality_score": "double", "kept": "boolean"}, compute)
