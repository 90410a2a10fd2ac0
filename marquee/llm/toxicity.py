"""Toxicity scores from a support vector machine on a gap-tolerant string kernel.

The kernel compares words by their letter triples in order, gaps allowed: a triple counts less the
wider it is spread. So an insult with inserted or missing letters still resembles itself. Letters are
compared without case, and anything else inside a word is skipped. Single letters in a row are read as one
spelled-out word.

The machine is trained on labelled sentences. A sentence that also occurs in a harmless document is
harmless, and words that set toxic sentences apart become examples. A word's features are its kernel
values with landmarks: every toxic example, so that none is forgotten, and every harmless example that
resembles one, so that tolerance for altered insults doesn't reach common words spelled like them. The
landmarks' own kernel matrix turns these values into Nyström features, on which the machine is linear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, stage, texts_of
from marquee.llm.quality import labelled_sample

#: Labelled documents used for training: those whose ids hash lowest.
SAMPLE_ROWS = 10_000
#: Harmless example words: the most common ones. Toxic examples are all taken.
HARMLESS_WORDS = 40_000
CHANCE_WORDS = 30
#: Pairs of words and landmarks compared at once.
CELLS = 2_000_000
#: Columns for letter triples in the matrix of landmarks; the most common triples have half of them to
#: themselves. Only time depends on it.
COLUMNS = 512
OWN = COLUMNS // 2
#: No word counts for more contexts than this, however common it is.
MOST_CONTEXTS = 20
COST = 1_000_000.0
DECAY = 0.6
#: At this sharpness a word about half like an insult is still on its side, unless a harmless one is nearer.
SHARPNESS = 1.4
#: Share of common triples from which on two words are alike at all.
NEAREST = 0.5
REACH = 5
#: Codes of letters: a start mark, a to z, a few that other letters share, and an end mark; 0 is none.
END = 41
LETTERS = END + 1
BREAK = 255
ASCII_CODES = np.array([c - 95 if 97 <= c <= 122 else BREAK if c == 10 else 0 for c in range(128)], np.uint8)
#: Longer words, such as text without spaces, are looked at in pieces that overlap by half.
LONG_WORD = 64
_SPELLED = re.compile(r"(?<!\S)\w(?:[ ]\w){2,}(?!\S)")
#: How every spelled-out word ends; looking for this first is faster.
_SPELLED_END = re.compile(r" \w \w(?!\S)")
EDGES = ".,;:!?()[]{}<>\"'`*_~#$%&|-"
_SENTENCE = r"[.!?\n]+"


Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


def _codes(text: str) -> np.ndarray:
    """A code per character: 0 for what isn't a letter, ``BREAK`` for the line break between words."""
    if text.isascii():
        return ASCII_CODES[np.frombuffer(text.encode(), np.uint8)]
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    codes = ASCII_CODES[np.minimum(points, 127)]
    others, at = np.unique(points[points > 127], return_inverse=True)
    codes[points > 127] = np.array([28 + c % 13 if chr(c).isalpha() else 0 for c in others.tolist()], np.uint8)[at]
    return codes


def _steps() -> list[tuple[int, int, float]]:
    """Gaps from the first letter of a triple to the others, and the triple's weight."""
    return [(b, c, DECAY ** (c - 2)) for c in range(2, REACH + 1) for b in range(1, c)]


def _triples(table: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Letter triples of a table of words for each pair of gaps, 0 where a word has none, and their weight."""
    width = table.shape[1]
    for b, c, weight in _steps():
        last = table[:, c:]
        yield ((table[:, : width - c] * LETTERS + table[:, b : width - c + b]) * LETTERS + last) * (last > 0), weight


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of letter codes per word, between two start and two end marks, and the rows' lengths.

    Case doesn't count, and anything but letters is left out. Letters outside a to z share a few codes. A word
    without letters has an empty row.
    """
    text = "\n".join(words).lower()
    codes = _codes(text)
    word = np.cumsum(codes == BREAK)
    letters = (codes > 0) & (codes != BREAK)
    word, codes = word[letters], codes[letters]
    many = np.bincount(word, minlength=len(words))[: len(words)]
    lengths = np.where(many > 0, many + 4, 0)
    table = np.zeros((len(words), max(int(lengths.max(initial=0)), REACH + 1)), np.int32)
    table[word, np.arange(len(word)) - (np.cumsum(many) - many)[word] + 2] = codes
    some = np.flatnonzero(many)
    table[some, :2] = 1
    table[some, many[some] + 2] = table[some, many[some] + 3] = END
    return table, lengths


def _size(lengths: np.ndarray) -> np.ndarray:
    """A word's size under the kernel, by which its triples are scaled."""
    return np.sqrt(np.maximum(sum(w * w * np.maximum(lengths - c, 0) for _, c, w in _steps()), 1.0))


def _exact_sizes(table: np.ndarray) -> np.ndarray:
    """The sizes of words, with the weights of equal triples added up first."""
    pairs, weights = [], []
    for triples, weight in _triples(table):
        word, place = np.nonzero(triples)
        pairs.append(word * LETTERS**3 + triples[word, place])
        weights.append(np.full(len(word), weight))
    pairs = np.concatenate(pairs)
    order = np.argsort(pairs)
    heads = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    summed = np.add.reduceat(np.concatenate(weights)[order], heads)
    return np.sqrt(np.bincount(pairs[order[heads]] // LETTERS**3, summed**2, len(table)))


class Landmarks:
    """Words that others are compared with.

    A matrix tells most words apart from all landmarks at once: common letter triples have a column each, rare ones
    share columns, which then hold the largest part of any. For the words left, rare triples are looked up in
    lists of the landmarks that they occur in.
    """

    def __init__(self, words: list[str]):
        self.many = max(len(words), 1)
        pairs, weights = [], []
        for triples, weight in _triples(_padded(words)[0]):
            word, place = np.nonzero(triples)
            pairs.append(triples[word, place].astype(np.int64) * self.many + word)
            weights.append(np.full(len(word), weight))
        keys, at = np.unique(np.concatenate(pairs), return_inverse=True)
        parts = np.bincount(at, np.concatenate(weights), len(keys))
        triples, self.words = np.divmod(keys, self.many)
        self.parts = (parts / np.sqrt(np.bincount(self.words, parts**2, self.many))[self.words]).astype(np.float32)
        self.counts = np.bincount(triples, minlength=LETTERS**3)
        self.starts = np.cumsum(self.counts) - self.counts
        common = np.argsort(-self.counts, kind="stable")[: np.count_nonzero(self.counts)]
        rare = common[OWN:]
        rare = rare[np.argsort(self.words[self.starts[rare]], kind="stable")]
        self.columns = np.full(LETTERS**3, COLUMNS, np.int32)
        self.columns[common[:OWN]] = np.arange(len(common[:OWN]))
        self.columns[rare] = OWN + np.arange(len(rare)) * (COLUMNS - OWN) // max(len(rare), 1)
        self.matrix = np.zeros((COLUMNS + 1, self.many), np.float32)
        np.maximum.at(self.matrix, (self.columns[triples], self.words), self.parts)
        self.common = self.matrix[:OWN].astype(float)
        self.known = self.counts > 0
        self.rare = np.zeros(LETTERS**3, bool)
        self.rare[rare] = True

    def kernel(self, words: list[str], quick: bool = False) -> Cells:
        """Pairs of a word and a landmark that are alike, by their positions, and their likeness up to 1.

        ``quick`` also takes common triples from the matrix. Only rounding differs, but training magnifies that.
        """
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        step = min(max(CELLS // self.many, 1), 1024)
        for start in range(0, len(order), step):
            chosen = order[start : start + step]
            table, lengths = _padded([words[i] for i in chosen])
            sizes, held = _size(lengths), self._held(table)
            # The margin covers rounding.
            able = np.flatnonzero((held.astype(np.float32) @ self.matrix).max(1) >= 0.999 * NEAREST * sizes)
            if not len(able):
                continue
            chosen, table, sizes = chosen[able], table[able], sizes[able]
            total = self._products(table, self.rare if quick else self.known)
            if quick:
                total = total + held[able, :OWN] @ self.common
            near = np.flatnonzero(total.max(1, initial=0) >= NEAREST * sizes)
            if len(near):
                # A triple that recurs makes a word larger than its length tells.
                likeness = total[near] / _exact_sizes(table[near])[:, None]
                word, mark = np.nonzero(likeness >= NEAREST)
                found.append((chosen[near[word]], mark, np.exp(SHARPNESS * (np.minimum(likeness[word, mark], 1) - 1))))
        return tuple(map(np.concatenate, zip(*found)))

    def _held(self, table: np.ndarray) -> np.ndarray:
        """The weight of each word's triples in every column of the matrix."""
        width = COLUMNS + 1
        first = np.arange(len(table), dtype=np.int32)[:, None] * width
        cells, weights = zip(*((self.columns[triples] + first, np.full(triples.size, weight)) for triples, weight in _triples(table)))
        return np.bincount(np.concatenate(cells, axis=None), np.concatenate(weights), len(table) * width).reshape(-1, width)

    def _products(self, table: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Kernel values of a table of words with every landmark from the triples that are ``counted``.

        They are yet to be scaled by the words' sizes.
        """
        found = []
        for triples, weight in _triples(table):
            triples = triples.ravel()
            place = np.flatnonzero(counted[triples])
            found.append((place // (len(triples) // len(table)), triples[place], np.full(len(place), weight)))
        word, triple, weight = map(np.concatenate, zip(*found))
        counts = self.counts[triple]
        at = np.arange(counts.sum()) + np.repeat(self.starts[triple] - np.cumsum(counts) + counts, counts)
        cells = np.repeat(word * self.many, counts) + self.words[at]
        return np.bincount(cells, np.repeat(weight, counts) * self.parts[at], len(table) * self.many).reshape(-1, self.many)


@dataclass
class Machine:
    """A trained machine: a factor per landmark, and the scale of its scores."""

    landmarks: Landmarks | None
    factors: np.ndarray
    offset: float
    scale: tuple[float, float, float] = (0.0, 0.0, 0.0)
    #: Words met so far. Those that resemble a landmark also have their plain form and its decision.
    met: set[str] = field(default_factory=set)
    alike: dict[str, tuple[str, float]] = field(default_factory=dict)

    def decisions(self, words: list[str]) -> np.ndarray:
        """Above 0 for a word on the toxic side."""
        if self.landmarks is None:
            return np.full(len(words), self.offset)
        word, mark, likeness = self.landmarks.kernel(words, quick=True)
        return np.bincount(word, likeness * self.factors[mark], len(words)) + self.offset

    def strongest(self, texts: list[bytes]) -> np.ndarray:
        """Per text the highest decision of its words, from -1 to 1, and how many words are toxic."""
        out = np.zeros((len(texts), 2))
        for start in range(0, len(texts), 256):
            split = [words_of(text) for text in texts[start : start + 256]]
            self._meet(set().union(*split))
            for i, words in enumerate(split, start):
                alike = self.alike.keys() & words
                values = list(dict(map(self.alike.__getitem__, alike)).values())
                many = sum(v > 0 for v in values)
                if not alike.issuperset(words):
                    values.append(self.offset)
                out[i] = min(max(values, default=-1.0), 1.0), many
        return np.maximum(out, -1.0)

    def _meet(self, words: set[str]) -> None:
        """Decide on words not met before. Those unlike every landmark get the offset and needn't be kept apart."""
        if len(self.met) > 1_000_000:
            self.met.clear()
            self.alike.clear()
        plain = {word: word.strip(EDGES) for word in words - self.met}
        fresh = list(set(plain.values()) - self.met)
        decisions = self.decisions(fresh)
        for i in np.flatnonzero((decisions != self.offset) | (self.offset > 0)).tolist():
            self.alike[fresh[i]] = fresh[i], float(decisions[i])
        self.alike.update((word, self.alike[form]) for word, form in plain.items() if form in self.alike)
        self.met.update(fresh, plain)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        found = self.strongest(texts)
        base, top, many = self.scale
        return 1 / (1 + np.exp(-(base + top * found[:, 0] + many * np.log1p(found[:, 1]))))


def words_of(text: bytes) -> list[str]:
    """Words of a text in lower case; letters spelled out with spaces between them are one more word."""
    plain = text.decode("utf-8", "replace").lower()
    words = plain.split()
    if _SPELLED_END.search(plain):
        words += [spelled.replace(" ", "") for spelled in _SPELLED.findall(plain)]
    if max(map(len, words), default=0) <= LONG_WORD:
        return words
    short = [word for word in words if len(word) <= LONG_WORD]
    for word in {word.strip(EDGES) for word in words if len(word) > LONG_WORD}:
        short += [word[at : at + LONG_WORD] for at in range(0, max(len(word) - LONG_WORD // 2, 1), LONG_WORD // 2)]
    return short


def _example_words(sample: DataFrame) -> list[tuple[str, int, int]]:
    """Words with the numbers of toxic and of harmless contexts they stand in.

    A context is the word before; copies of a sentence, edited elsewhere, don't add to it. A word is an
    example of toxic ones if at least two thirds of its contexts are toxic, and enough of them that
    only about ``CHANCE_WORDS`` words would get there by chance.
    """
    sentences = (
        sample.select("toxic", F.explode(F.split(F.lower("text"), _SENTENCE)).alias("sentence"))
        .groupBy(F.trim("sentence").alias("sentence"))
        .agg(F.min("toxic").alias("toxic"))
    )
    words = F.split("sentence", r"[^\p{L}]+")
    before = F.concat(F.array(F.lit("")), words)
    after = F.zip_with(before, words, lambda before, word: F.struct(before.alias("before"), word.alias("word")))
    words = stage(
        sentences.select("toxic", F.explode(after).alias("at"))
        .where("length(at.word) > 2")
        .groupBy("at.before", "at.word")
        .agg(F.min("toxic").alias("toxic"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless")),
        "toxicity",
    )
    total = words.agg(F.count("*"), F.sum("toxic"), F.sum("harmless")).first()
    usual = min(max((total[1] or 0) / max((total[1] or 0) + (total[2] or 0), 1), 1e-3), 0.5)
    least = max(2, ceil(log(max(total[0], 1) / CHANCE_WORDS) / -log(usual))) if total[0] > CHANCE_WORDS else 2
    toxic = words.where((F.col("toxic") > 2 * F.col("harmless")) & (F.col("toxic") >= least)).orderBy(F.desc(F.col("toxic") - F.col("harmless")), "word")
    harmless = words.where("toxic <= 2 * harmless").orderBy(F.desc("harmless"), "word").limit(HARMLESS_WORDS)
    return [tuple(row) for part in (toxic, harmless) for row in part.collect()]


def fit_machine(examples: list[tuple[str, int, int]]) -> Machine:
    """Train on ``(word, toxic contexts, harmless contexts)``.

    A word is on the side of most of its contexts and weighs by their number; both sides weigh the
    same in total.
    """
    words = [word for word, _, _ in examples]
    bad, good = np.array([counts for _, *counts in examples], float).T
    signs, weights = np.where(bad > 2 * good, 1.0, -1.0), np.minimum(bad + good, MOST_CONTEXTS)
    for side in (1, -1):
        weights[signs == side] *= COST / weights[signs == side].sum()
    toxic = np.flatnonzero(signs > 0)
    near = np.unique(Landmarks([words[i] for i in toxic]).kernel(words)[0])
    chosen = [words[i] for i in np.union1d(toxic, near)]
    landmarks = Landmarks(chosen)
    whitening = nystroem(landmarks.kernel(chosen), landmarks.many)
    factors, offset = _separate(landmarks.kernel(words), whitening, signs, weights)
    return Machine(landmarks, whitening @ factors, offset)


def nystroem(cells: Cells, many: int) -> np.ndarray:
    """Turns kernel values with the landmarks into features whose inner products approximate the kernel.

    It is the inverse root of the landmarks' own kernel matrix, without the directions that hardly occur.
    """
    own = np.zeros((many, many))
    own[cells[0], cells[1]] = cells[2]
    sizes, directions = np.linalg.eigh((own + own.T) / 2)
    kept = sizes > 1e-3 * sizes.max()
    return directions[:, kept] / np.sqrt(sizes[kept])


def _separate(cells: Cells, whitening: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss on Nyström features, by Newton steps.

    ``cells`` are the rows' nonzero kernel values. Each step is solved by conjugate gradients.
    """
    row, column, value = cells
    ridge = np.append(np.ones(whitening.shape[1]), 1e-6)

    def rows(factors: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * (whitening @ factors[:-1])[column], len(signs)) + factors[-1]

    def columns(sides: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, value * sides[row], len(whitening)) @ whitening, sides.sum())

    factors = np.zeros(len(ridge))
    for _ in range(50):
        held = weights * (signs * rows(factors) < 1)
        scale = ridge + np.append(np.bincount(column, value**2 * held[row], len(whitening)) @ whitening**2, held.sum())
        step, left = factors.copy(), columns(held * (signs - rows(factors))) - ridge * factors
        way = left / scale
        size = first = left @ way
        for _ in range(3000):
            if size <= 1e-8 * first:
                break
            bend = columns(held * rows(way)) + ridge * way
            length = size / (way @ bend)
            step, left = step + length * way, left - length * bend
            before, size = size, left @ (left / scale)
            way = left / scale + size / before * way
        if np.allclose(step, factors, atol=1e-3):
            break
        factors = step
    return factors[:-1], float(factors[-1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """A machine from up to ``sample_rows`` documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Scores are scaled on a third of the sample with a machine that hasn't seen it; then all of the
    sample trains the machine that is returned. Without examples of both kinds every document gets
    the share of toxic labels as its score.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", sample_rows), "toxicity")
    apart = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    share = min(max(sample.agg(F.avg("toxic")).first()[0] or 0.0, 0.01), 0.99)
    first, examples = _example_words(sample.where(~apart)), _example_words(sample)
    if not all(any(bad > 2 * good for _, bad, good in e) and any(bad <= 2 * good for _, bad, good in e) for e in (first, examples)):
        return Machine(None, np.empty(0), -1.0, (float(np.log(share / (1 - share))), 0.0, 0.0))
    trial, machine = fit_machine(first), fit_machine(examples)

    def compute(batch: pa.RecordBatch) -> dict:
        found = trial.strongest(texts_of(batch, "text"))
        return {"top": found[:, 0], "many": found[:, 1]}

    seen = add_columns(sample.where(apart), {"top": "double", "many": "double"}, compute, drop=("text",)).collect()
    seen.sort(key=lambda r: (r["doc_id"], r["top"]))
    rows = np.array([(1.0, r["top"], np.log1p(r["many"])) for r in seen]).reshape(-1, 3)
    machine.scale = _calibrated(rows, np.array([r["toxic"] for r in seen], float))
    return machine


def _calibrated(rows: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on what a document's words decide, lightly held back."""
    factors = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ factors))
        slope = rows.T @ (labels - chance) - 0.1 * factors
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(factors))
        factors = factors + np.linalg.solve(bend, slope)
    return tuple(map(float, factors))


def add_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` without ``text`` but with its ``score`` from 0 to 1; null texts score like empty ones."""
    return add_columns(docs, {"score": "double"}, lambda batch: {"score": machine.scores(texts_of(batch, "text"))}, drop=("text",))
