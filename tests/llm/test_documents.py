"""Document operators against plain restatements of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm import bpe, fingerprints, mixing, quality, simhash, substrings, toxicity
from tests.llm.rows import corpus, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            passage = tuple(words[start : start + 20])
            if passage in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(passage)
        kept = " ".join(word for word, cut in zip(words, gone) if not cut)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(removed for _, removed, _ in expected.values()) > 200
    assert {r[0]: tuple(r[1:]) for r in substrings.removal_digests(docs).collect()} == expected


def test_near_duplicates(docs, texts):
    prints = {}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    roots = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and roots[a] > roots[b]:
                    roots[a], changed = roots[b], True
    found = {r["doc_id"]: (r["simhash"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], roots[i]) for i in prints}


def test_one_row_stays_of_each_component(spark):
    """Ids repeat, with equal and with other texts, and some are null."""
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, a), (5, a), (5, b), (3, b), (7, a), (None, a), (None, c), (None, c), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("x")).repartition(3)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(5, a), (3, b), (0, c), (9, "")])


def test_mixed_rows_that_share_an_id(spark):
    rows = [(i % 7, f"s{i % 3}", prose(i, 20 + i)) for i in range(42)] + [(1, "s1", " "), (None, None, prose(50, 30)), (2, "s0", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    expected = Counter()
    for r in mixing.mix_sources(docs).collect():
        expected[r["doc_id"], r["source"]] += r["copies"]
    found = Counter((r["doc_id"], r["source"]) for r in mixing.mixed_documents(docs).collect())
    assert found == +expected and max(found.values()) > 1


def test_close_pairs_in_crowded_blocks(spark):
    """Fingerprints that agree in most bits, so that groups are split again and again."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 3)
    values = {int(b) ^ int(rng.integers(0, 2**10)) << int(rng.integers(0, 50)) for b in base for _ in range(150)}
    expected = {(min(a, b), max(a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    table = spark.createDataFrame([(v,) for v in values], "simhash long")
    assert expected and {tuple(r) for r in simhash.close_pairs(table, group_limit=4).collect()} == expected


def test_chains_of_links(spark):
    from marquee.llm.components import smallest_reachable

    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 if i < 50 else 100 for e in edges for i in e}


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == [(i, len(WORD.findall(t or ""))) for i, t in enumerate(texts)]
    taken, largest = Counter(), defaultdict(int)
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for r in rows:
        assert r["target"] <= 3 * r["source_size"] + 1e-6
        assert abs(taken[r["source"]] - r["target"]) <= largest[r["source"]]
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_targets_held_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and sum(found.values()) == pytest.approx(300)
    assert found["b"] == pytest.approx(2 * found["c"]) and found[None] == pytest.approx(5 * found["c"])


def test_quality_counts_and_monotone_trees(docs, texts):
    for r in quality.judge(docs, None).collect():
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if counts[run] > 1 for k in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["kept"] == (len(words) >= 10 and 100 * len(repeated) <= 20 * len(words))
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 2))
    model = quality.grow(rows, (rows[:, 0] + 0.3 * rng.random(3000) < 0.6).astype(float), np.array([-1, 0]))
    steps = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(model.score(steps)) <= 1e-12).all()
    assert ((model.score(rows) > 0.5) == (rows[:, 0] < 0.45)).mean() > 0.9


def test_fingerprints_follow_edits(docs, texts):
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    plain = [text or "" for text in texts]
    assert len(found) == len(plain)
    for i, text in enumerate(plain):
        edited = fingerprints.half_replaced(text, plain[(i + 1) % len(plain)])
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
    assert found[20]["fingerprint"] == found[21]["fingerprint"] and found[20]["near_next"] == 1
    # A shared stretch of gram + window - 1 code points always gives a common hash.
    shared = prose(7, 30)[: fingerprints.GRAM + fingerprints.WINDOW - 1]
    a, b = (fingerprints.fingerprint(prose(s, 50) + shared + prose(s + 1, 50))[0] for s in (20, 30))
    assert fingerprints.likeness(a, b) > 0


def test_tokens_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    tokens = bpe.encode_texts(docs, path)
    decoded = {r["doc_id"]: (r["token_ids"], r["text"]) for r in bpe.decode_tokens(tokens, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i] == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_toxicity_on_held_out_documents(spark):
    """Insults and their spread are made up for this test."""
    insults = ["grobnik", "snarkel", "wuzzpot"]
    texts = [prose(i, 60) + (f" you {insults[i % 3]} {prose(i + 500, 9)} {insults[(i + 1) % 3]}!" if i % 4 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.add_toxicity(docs, machine).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(160, 240)) and scores[240] == scores[241] < 0.5
    assert machine.decisions(["g-r-o-b-n-i-k"])[0] > 0 > machine.decisions(["kabaden"])[0]
    assert machine.decisions(["grobbnik"])[0] > machine.decisions(["kabaden"])[0]
    altered = ["grobbnik", "grobxnik", "groxbnxik", "gronik", "grobik", "snarrkel", "snaxrkxel", "snarkl", "wuzxzpot", "wuxzzpxot", "wuzpot", "wupot"]
    assert (machine.decisions(altered) > 0).all()


def test_every_toxic_example_is_recognised():
    """Made-up words: 600 toxic ones that share little with each other, and harmless ones."""
    letters = np.random.default_rng(5).integers(97, 123, (1200, 9), np.uint8)
    words = [bytes(row).decode() for row in letters]
    machine = toxicity.fit_machine([(w, 9, 0) for w in words[:600]] + [(w, 0, 9) for w in words[600:]])
    assert (machine.decisions(words[:600]) > 0).all() and (machine.decisions(words[600:]) < 0).all()


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert substrings.removal_digests(docs).count() == simhash.near_duplicates(docs).count() == 0
    assert mixing.mix_sources(docs).count() == fingerprints.compare_with_edits(docs).count() == 0
    assert quality.judge(docs, quality.train(docs, labels)).count() == 0
    assert toxicity.add_toxicity(docs, toxicity.train(docs, labels)).count() == 0


def test_long_words_are_encoded_exactly_in_little_time():
    """Random letters hold many neighbours that don't fit; the time limit is far above what linear work needs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, pick = tokenizers.Tokenizer.from_file(path), random.Random(5)
    library.no_truncation()
    vocabulary = bpe.Vocabulary(path)
    codec, started = bpe.Codec(vocabulary), time.monotonic()
    for letters, length in (("abcdefghijklmnopqrstuvwxyz", 200_000), ("ab", 20_000), ("thein", 500), ("éàñ漢字", 3000)):
        word = "".join(pick.choice(letters) for _ in range(length))
        expected = library.encode(word, add_special_tokens=False).ids
        assert codec.encode([word.encode()]) == [" ".join(map(str, expected))]
        if letters != "éàñ漢字":
            assert vocabulary.exact(word) == expected
    assert time.monotonic() - started < 60


def test_text_without_spaces_is_searched_in_pieces():
    """Made-up words; a million letters in a row must neither hide the insult nor need much memory."""
    machine = toxicity.fit_machine([("grobbnik", 9, 0), ("snurfel", 9, 0), ("table", 0, 9), ("window", 0, 9), ("market", 0, 9)])
    long = "漢字" * 500_000
    found = machine.strongest([long.encode(), b"a window, a market", "a gro-bbnik".encode(), b"grobxbnik", b""])
    assert list(found[:, 0] > 0) == [False, False, True, True, False]
    assert max(map(len, toxicity.words_of(long.encode()))) <= toxicity.LONG_WORD


def test_nystroem_features_reproduce_the_landmarks_kernel():
    words = ["grobbnik", "grobnik", "snurfel", "snurfels", "table"]
    landmarks = toxicity.Landmarks(words)
    row, column, value = landmarks.kernel(words)
    kernel = np.zeros((5, 5))
    kernel[row, column] = value
    features = kernel @ toxicity.nystroem((row, column, value), 5)
    assert np.allclose(np.diag(kernel), 1) and kernel[0, 1] > 0.5 > kernel[0, 4]
    assert np.allclose(features @ features.T, kernel, atol=0.01)


def test_words_unlike_all_landmarks_are_ruled_out_early_and_no_others(monkeypatch):
    """Made-up words; likeness is recomputed from its definition."""
    letters = np.random.default_rng(7).integers(97, 123, (400, 8), np.uint8)
    marks, words = [bytes(row).decode() for row in letters[:80]], [bytes(row).decode() for row in letters[80:]]
    words += [word[:at] + "x" * (at % 3) + word[at + 1 :] for at, word in enumerate(marks[:8])] + ["nanananana", ""]

    def triples(word):
        marked, found = f"^^{word}$$" if word else "", Counter()
        for b, c, weight in toxicity._steps():
            for i in range(len(marked) - c):
                found[marked[i], marked[i + b], marked[i + c]] += weight
        size = sum(part**2 for part in found.values()) ** 0.5
        return {triple: part / size for triple, part in found.items()}

    of_marks, expected = list(map(triples, marks)), {}
    for i, own in enumerate(map(triples, words)):
        for j, other in enumerate(of_marks):
            likeness = sum(part * other.get(triple, 0) for triple, part in own.items())
            if likeness >= toxicity.NEAREST:
                expected[i, j] = np.exp(toxicity.SHARPNESS * (likeness - 1))
    landmarks, compared = toxicity.Landmarks(marks), []
    in_full = landmarks._products
    monkeypatch.setattr(landmarks, "_products", lambda table, counted: compared.append(len(table)) or in_full(table, counted))
    for quick in (False, True):
        word, mark, value = landmarks.kernel(words, quick)
        assert dict(zip(zip(word.tolist(), mark.tolist()), value)) == pytest.approx(expected, abs=1e-5)
    assert len(expected) >= 8 and sum(compared) < len(words)
