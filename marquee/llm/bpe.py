"""Encode texts with a byte pair encoding vocabulary, and decode them, by speculation.

Merging a word exactly takes a step per merge. Instead, the longest vocabulary entry is taken
greedily from left to right, which is usually the right answer already. A sequence of tokens is the
exact encoding if, and only if, every two neighbours are what merging their joint text gives. These
pairs recur all the time, so a batch's pairs are checked together against the pairs judged before,
and only words that hold a failing pair are merged exactly, from the failing pair outwards.

Words recur too. Each is encoded once per Python worker and looked up after that; when memory is full,
those that haven't occurred for long are forgotten.
"""

from __future__ import annotations

import hashlib
import json
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from marquee.llm.batches import add_columns, texts_of

#: Entries a worker remembers before it starts afresh; bounds its memory, not what it can encode.
REMEMBERED_WORDS = 500_000
#: From so many letters on, merging keeps its order in a heap.
LONG_WORD = 100
_WORD_END = "</w>"
_SPACE = regex.compile(r"\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """A tokenizer file with byte letters, word ends, and white space dropped between pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _WORD_END or spec["decoder"] is not None:
            raise ValueError(f"{path} isn't a BPE vocabulary with word ends")
        self.ids: dict[str, int] = model["vocab"]
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._finder = ahocorasick.Automaton()
        for entry, token in self.ids.items():
            ends = entry.endswith(_WORD_END) and entry != _WORD_END
            self._finder.add_word(_closed(entry.removesuffix(_WORD_END)) if ends else entry, token)
        self._finder.make_automaton()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.names = {i: name for name, i in (self.ids | self.special).items()}
        self.size = max(self.names) + 1
        self._special = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or r"(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._piece = regex.compile(split["pattern"]["Regex"])
        self._letters = byte_letters()
        #: Whether a word of plain letters is always one piece.
        self._letters_join = self._piece.findall("plain") == ["plain"] and not any(map(str.isalpha, self.special))
        self._decimals = list(map(str, range(self.size)))
        self._pair_codes, self._pair_fits = np.empty(0, np.int64), np.empty(0, bool)
        self._joint: dict[int, list[int] | None] = {}

    def pieces(self, word: str) -> list[str | int]:
        """A word's pieces in byte letters, and special tokens as their ids."""
        if self._letters_join and word.isascii() and word.isalpha():
            return [word.lower()]
        if word.isascii() and word.isprintable() and not self._special.search(word):
            # Printable ASCII stands for itself.
            return self._piece.findall(word.lower())
        found: list[str | int] = []
        at = 0
        for special in [*self._special.finditer(word), None]:
            part = word[at : special.start() if special else len(word)]
            # Lower case letter by letter, as the vocabulary was made: no form for a final sigma.
            part = _SPACE.sub(" ", normalize("NFC", part))
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            found += ["".join(self._letters[b] for b in piece.encode()) for piece in self._piece.findall(part)]
            if special:
                found.append(self.special[special.group()])
                at = special.end()
        return found

    def longest_matches(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy tokens of all pieces in a row, and the piece that each belongs to."""
        text = "\0".join(map(_closed, pieces))
        found = np.array(list(self._finder.iter_long(text)), np.int64).reshape(-1, 2)
        starts = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        return found[:, 1], np.searchsorted(starts, found[:, 0], side="right")

    def merged(self, symbols: list[str]) -> list[str]:
        """Exact merging: join the neighbours whose merge comes first in the vocabulary, again and again."""
        if len(symbols) > LONG_WORD:
            return self._merged_by_heap(symbols)
        ranks, never = self.ranks, len(self.ranks)
        order = [ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
        while order and (first := min(order)) < never:
            at = order.index(first)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del order[at]
            if at:
                order[at - 1] = ranks.get((symbols[at - 1], symbols[at]), never)
            if at < len(order):
                order[at] = ranks.get((symbols[at], symbols[at + 1]), never)
        return symbols

    def _merged_by_heap(self, symbols: list[str | None]) -> list[str]:
        """The same, with waiting merges in a heap, so that the time hardly grows faster than the word."""
        ranks, end = self.ranks, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            _, at, left, right = heappop(heap)
            following = after[at]
            if symbols[at] != left or following == end or symbols[following] != right:
                continue  # one of both has been merged since
            symbols[at], symbols[following] = left + right, None
            after[at] = following = after[following]
            if following < end:
                before[following] = at
            for first, second in ((before[at], at), (at, following)):
                if first >= 0 and second < end and (pair := (symbols[first], symbols[second])) in ranks:
                    heappush(heap, (ranks[pair], first, *pair))
        return [symbol for symbol in symbols if symbol is not None]

    def exact(self, piece: str) -> list[int]:
        return [self.ids[s] for s in self.merged([*piece[:-1], piece[-1] + _WORD_END])]

    def fits(self, codes: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, coded ``left * size + right``, whether merging keeps them."""
        at = np.searchsorted(self._pair_codes, codes)
        known = at < len(self._pair_codes)
        known[known] = self._pair_codes[at[known]] == codes[known]
        if not known.all():
            fresh = np.unique(codes[~known])
            fits = np.fromiter((self.joint(int(c)) is None for c in fresh), bool, len(fresh))
            if len(self._pair_codes) > 4 * REMEMBERED_WORDS:
                self._pair_codes, self._pair_fits = fresh[:0], fits[:0]
                return self.fits(codes)
            order = np.argsort(merged := np.concatenate([self._pair_codes, fresh]), kind="stable")
            self._pair_codes, self._pair_fits = merged[order], np.concatenate([self._pair_fits, fits])[order]
            at = np.searchsorted(self._pair_codes, codes)
        return self._pair_fits[at]

    def joint(self, code: int) -> list[int] | None:
        """What merging makes of the joint text of two neighbours; None if it keeps them."""
        if code not in self._joint:
            if len(self._joint) > 4 * REMEMBERED_WORDS:
                self._joint.clear()
            left, right = divmod(code, self.size)
            a, b = self.names[left], self.names[right]
            ended = b.endswith(_WORD_END) and b != _WORD_END
            letters = [*a, *(b.removesuffix(_WORD_END) if ended else b)]
            if ended:
                letters[-1] += _WORD_END
            tokens = [self.ids[s] for s in self.merged(letters)]
            self._joint[code] = None if tokens == [left, right] else tokens
        return self._joint[code]

    def mended(self, piece: str, tokens: list[int]) -> list[int]:
        """The exact tokens of a piece of which some neighbours don't fit.

        Such neighbours are replaced by what merging makes of their joint text, until all fit. That is the exact
        encoding, as any sequence whose neighbours all fit. If it takes too long, the piece is merged whole.
        """
        known, size = self._joint, self.size
        done, rest = [tokens[0]], tokens[:0:-1]
        for _ in range(4 * len(tokens) + 16):
            if not rest:
                return done
            if done:
                code = done[-1] * size + rest[-1]
                better = known[code] if code in known else self.joint(code)
                if better is not None:
                    done.pop()
                    rest[-1:] = better[::-1]
                    continue
            done.append(rest.pop())
        return done if not rest else self.exact(piece)

    def encode_words(self, words: list[bytes]) -> list[str]:
        """Token ids of each word, as decimals joined by one space."""
        split = [self.pieces(word.decode("utf-8", "replace")) for word in words]
        pieces = list({piece for word in split for piece in word if isinstance(piece, str)})
        tokens, owner = self.longest_matches(pieces)
        wrong = np.zeros(len(pieces), bool)
        inner = owner[:-1] == owner[1:]
        wrong[owner[:-1][inner][~self.fits((tokens[:-1] * self.size + tokens[1:])[inner])]] = True
        bounds = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        tokens = tokens.tolist()
        decimal = self._decimals.__getitem__
        encoded: dict[str | int, str] = {i: str(i) for i in self.special.values()}
        for i, (piece, failed) in enumerate(zip(pieces, wrong.tolist())):
            own = tokens[bounds[i] : bounds[i + 1]]
            encoded[piece] = " ".join(map(decimal, self.mended(piece, own) if failed else own))
        return [encoded[word[0]] if len(word) == 1 else " ".join(map(encoded.__getitem__, word)) for word in split]


def _closed(entry: str) -> str:
    """A piece, or a vocabulary entry that ends one, with the word end folded into its last letter."""
    return entry[:-1] + chr(ord(entry[-1]) + 0x1000)


class Codec:
    """Texts to ids and back, with the words seen so far remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids: dict[bytes, str] = {}
        self.older: dict[bytes, str] = {}

    def encode(self, texts: list[bytes]) -> list[str]:
        """Decimal ids joined by one space, per text."""
        out = []
        for start in range(0, len(texts), 256):
            split = [text.split() for text in texts[start : start + 256]]
            if len(self.ids) > REMEMBERED_WORDS // 2:
                self.ids, self.older = {}, self.ids  # words that still occur come back from there
            missing = set().union(*split) - self.ids.keys()
            again = missing & self.older.keys()
            self.ids.update((word, self.older[word]) for word in again)
            fresh = list(missing - again)
            self.ids.update(zip(fresh, self.vocabulary.encode_words(fresh)))
            out += [" ".join(filter(None, map(self.ids.__getitem__, words))) for words in split]
        return out

    def decode(self, ids: list[str]) -> list[str]:
        """The vocabulary's text for ids joined by one space: its entries, joined likewise."""
        names = {str(i): name for i, name in self.vocabulary.names.items()}
        return [" ".join(map(names.__getitem__, text.split(" "))) if text else "" for text in ids]


_CODECS: dict[str, Codec] = {}


def _codec(path: str) -> Codec:
    if path not in _CODECS:
        _CODECS[path] = Codec(Vocabulary(path))
    return _CODECS[path]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``token_ids``, decimal ids joined by one space.

    ``vocabulary`` is a tokenizer file on the driver; Spark hands it to the executors. A null,
    empty or blank text has no tokens and an empty string.
    """
    name = _share(docs, vocabulary)
    return add_columns(
        docs, {"token_ids": "string"}, lambda batch: {"token_ids": _codec(SparkFiles.get(name)).encode(texts_of(batch, "text"))}, drop=("text",)
    )


def decode_tokens(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with the decoded ``text`` of ``token_ids``; null or empty ids give an empty text."""
    name = _share(tokens, vocabulary)

    def compute(batch: pa.RecordBatch) -> dict:
        ids = batch.column(batch.schema.get_field_index("token_ids")).to_pylist()
        return {"text": _codec(SparkFiles.get(name)).decode([x or "" for x in ids])}

    return add_columns(tokens, {"text": "string"}, compute)


def _share(df: DataFrame, path: str) -> str:
    """Send a file of the driver to every executor; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.replace("\\", "/").rsplit("/", 1)[-1]


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode in one pass, and keep counts and digests only.

    Returns ``docs`` without its text but with ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256`` (of the decoded text), both in lower-case hex.
    """
    name = _share(docs, vocabulary)
    kinds = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}

    def compute(batch: pa.RecordBatch) -> dict:
        codec = _codec(SparkFiles.get(name))
        texts, out = texts_of(batch, "text"), {name: [] for name in kinds}
        for start in range(0, len(texts), 256):
            ids = codec.encode(texts[start : start + 256])
            out["n_tokens"] += [text.count(" ") + 1 if text else 0 for text in ids]
            out["ids_sha256"] += [hashlib.sha256(text.encode()).hexdigest() for text in ids]
            out["decoded_sha256"] += [hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(ids)]
        return out

    return add_columns(docs, kinds, compute, drop=("text",))
