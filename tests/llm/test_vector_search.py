"""The multi-index search against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np

from entityflow.llm import vector_search
from entityflow.llm.vector_search import fit, pairs_in_order, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def direct_search(rows, queries, neighbours):
    """Every query's nearest vectors from all pairs."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for query in queries:
        scores = np.einsum("ij,j->i", vectors, vectors[np.flatnonzero(ids == query)[0]])
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query]
        found[query] = [(int(ids[k]), float(scores[k])) for k in order[:neighbours]]
    return found


def made_up_vectors(n, seed=0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, 9))
    return (centres[draw.integers(0, 12, n)] + 0.4 * draw.normal(size=(n, 9))).astype(np.float32).tolist()


def as_lists(found):
    lists = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(lists[r["query_id"]])
    return lists


def test_pairs_come_by_their_sum():
    draw = np.random.default_rng(3)
    first, second = draw.normal(size=7).round(1), draw.normal(size=5).round(1)
    pairs = list(pairs_in_order(first, second))
    assert sorted((i, j) for _, i, j in pairs) == [(i, j) for i in range(7) for j in range(5)]
    sums = [total for total, _, _ in pairs]
    assert sums == sorted(sums, reverse=True) and all(abs(first[i] + second[j] - total) < 1e-12 for total, i, j in pairs)


def test_small_tables_are_searched_whole_whatever_they_hold(spark):
    """Copies, ties, vectors that take no part, and ids that are missing."""
    good = list(enumerate(made_up_vectors(300)))
    good += [(1000 + i, good[7][1]) for i in range(60)] + [(2000, [2 * x for x in good[7][1]])]
    odd = [(5000, None), (5001, [0.0] * 9), (5002, [float("nan")] * 9), (5003, [None] * 9), (5004, [float("inf")] + [1.0] * 8)]
    odd += [(5005, [1.0]), (5006, []), (None, good[3][1])]
    vectors = spark.createDataFrame([(i, v, "own") for i, v in good + odd], SCHEMA).repartition(5)
    queries = vectors.where("vec_id % 5 = 0 or vec_id is null")
    asked = [i for i, _ in good if i % 5 == 0]
    found = as_lists(search(vectors, queries, fit(vectors)))
    assert found == direct_search(good, asked, 20)
    few = vectors.where("vec_id < 6")
    assert {k: len(v) for k, v in as_lists(search(few, few, fit(few))).items()} == dict.fromkeys(range(6), 5)


def test_most_neighbours_are_found_without_reading_all(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ENTRY_BLOCK", 500)
    rows = list(enumerate(made_up_vectors(6000, 1)))
    vectors = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    index = fit(vectors)
    assert index.share < 0.5
    wanted = direct_search(rows, range(0, 6000, 50), 20)
    found = as_lists(search(vectors, vectors.where("vec_id % 50 = 0"), index))
    hits = sum(len(set(found[q]) & {(i, s) for i, s in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 20 * len(wanted)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert search(none, none, fit(none)).count() == 0
