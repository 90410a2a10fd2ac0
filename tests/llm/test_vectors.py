"""Exact vector search and hard negatives against plain loops over all pairs."""

import numpy as np
import pytest

from marquee.llm import hard_negatives, top_k
from marquee.llm.cover_tree import Best, CoverTree, bounds, descend
from marquee.llm.vectors import products, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def rows(many: int = 300, seed: int = 7) -> list[tuple]:
    """Close groups, many exact copies, and rows that take no part."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, 8))
    out = []
    for i in range(many):
        vector = centres[i % 6] + 0.1 * pick.normal(size=8) if i % 3 else np.round(centres[0], 1)
        out.append((i, vector.tolist(), i % 4, "a column of the same name", i))
    odd = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    out += [(1000 + 10 * i, vector, 1, None, None) for i, vector in enumerate(odd)]
    return out + [(None, [1.0] * 8, 1, None, None), (2000, [0.0] * 8, None, None, None)]


def usable(table: list[tuple]) -> list[tuple[int, np.ndarray, int | None]]:
    kept = [r for r in table if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(r[0], np.floor(256 * np.array([*r[1], *[0.0] * (8 - len(r[1]))])).astype(int), r[2]) for r in kept]


@pytest.mark.parametrize("few, at_once", [(16, 4096), (0, 7)])
def test_top_matches_equal_brute_force(spark, monkeypatch, few, at_once):
    monkeypatch.setattr(top_k, "FEW", few)
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", at_once)
    vectors = whole_vectors(spark.createDataFrame(rows(), SCHEMA).repartition(5))
    got = top_k.top_matches(vectors, vectors.where("vec_id % 10 = 0"), k=4).collect()
    table, expected = usable(rows()), []
    for query, asked, _ in (row for row in table if row[0] % 10 == 0):
        ranked = sorted((-int(asked @ vector), i) for i, vector, _ in table if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_matches_with_few_or_no_vectors(spark):
    few = whole_vectors(spark.createDataFrame(rows(3)[:3], SCHEMA))
    assert top_k.top_matches(few, few).count() == 6
    assert top_k.top_matches(few.limit(0), few).count() == 0
    assert top_k.top_matches(few, few.limit(0)).count() == 0


def test_repeated_query_is_asked_once_and_repeated_vectors_count_again(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "", 0)] * 2 + [(2, [2.0], 0, "", 0)] * 3, SCHEMA)
    vectors = whole_vectors(table)
    got = top_k.top_matches(vectors, vectors.where("vec_id = 1")).collect()
    assert sorted(map(tuple, got)) == [(1, rank, 2, 256 * 512) for rank in (1, 2, 3)]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 11)
    vectors = whole_vectors(spark.createDataFrame(rows(), SCHEMA).repartition(3))
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), positives=3, k=4).collect()
    table, expected = [row for row in usable(rows()) if row[2] is not None], []
    for anchor, asked, label in (row for row in table if row[0] % 10 == 0):
        ranked = sorted((-int(asked @ vector), i, other) for i, vector, other in table if i != anchor)
        for near, positive, _ in [row for row in ranked if row[2] == label][:3]:
            fits = [row for row in ranked if row[2] != label and 80 * -near <= 100 * -row[0] <= 100 * -near][:4]
            expected += [(anchor, positive, rank, i, -near, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_hard_negatives_of_an_empty_table(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0


def test_cover_tree_bounds_hold_and_halve():
    pick = np.random.default_rng(3)
    centres = pick.integers(-200, 200, (5, 12))
    vectors = centres[pick.integers(0, 5, 600)] + pick.integers(-9, 9, (600, 12))
    tree = CoverTree.build(np.arange(600), np.zeros(600, int), vectors)
    assert sorted(tree.ids) == list(range(600))
    query = pick.integers(-200, 200, 12)
    lowest, highest = bounds(tree, np.arange(len(tree.radius)), query, float(query @ query))
    for node, (first, last) in enumerate(tree.stretch):
        inside = tree.vectors[first:last] @ query
        assert lowest[node] <= inside.min() and inside.max() <= highest[node]
        for child in range(*tree.children[node]):
            assert tree.radius[child] <= tree.radius[node] / 2


def test_descent_leaves_out_nodes_outside_the_window():
    """Of two far groups only one can hold the window, so the other's vectors are never multiplied."""
    vectors = np.vstack([np.full((500, 2), 100) + np.arange(500)[:, None] % 7, np.full((500, 2), -100) - np.arange(500)[:, None] % 5])
    tree = CoverTree.build(np.arange(1000), np.zeros(1000, int), vectors)
    best = Best(np.array([20_000]), np.array([20_400]), 5)
    descend(tree, np.array([100, 100]), -1, 0, True, best)
    scores = vectors @ np.array([100, 100])
    fits = sorted((-s, i) for i, s in enumerate(scores) if 20_000 <= s <= 20_400)[:5]
    assert [(-s, i) for i, s in best.found[0].T] == fits


def test_products_stay_exact_beyond_floating_point():
    large = np.array([[2**30, 1]])
    assert products(large, large)[0, 0] == 2**60 + 1
