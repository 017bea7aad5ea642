"""Periodic runs against a direct search for every period, on made-up words."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from entityflow.llm.periodic_runs import describe_runs, find_runs, word_runs


def direct_runs(words, least_words, least_repeats):
    """All maximal runs, by comparing the words with themselves shifted by each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin < len(words) - period:
            end = begin
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - begin >= period:
                found.setdefault((begin, end - begin + period), period)
            begin = max(end, begin + 1)
    runs = ((start, length, period) for (start, length), period in found.items())
    return sorted((r for r in runs if r[1] >= least_words and r[1] >= least_repeats * r[2]), key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    """Made-up words with many repeated stretches, whole and cut off."""
    words, kinds = [], draw.choice([1, 2, 3, 5])
    while len(words) < draw.randint(0, 120):
        if draw.random() < 0.6:
            unit = [draw.randrange(kinds) for _ in range(draw.randint(1, 14))]
            words += unit * draw.randint(1, 5) + unit[: draw.randrange(len(unit) + 1)]
        else:
            words.append(draw.randrange(50))
    return words


def test_runs_match_a_direct_search():
    draw = random.Random(1)
    for _ in range(600):
        words = repetitive_words(draw)
        least = draw.choice([(24, 3), (24, 3), (10, 2), (12, 4), (2, 2), (7, 3)])
        found = word_runs(np.array(words, np.uint64), *least)
        assert [tuple(r) for r in found.tolist()] == direct_runs(words, *least)


def test_runs_of_texts(spark):
    draw = random.Random(2)
    texts = [" \n".join(f"w{x}" for x in repetitive_words(draw)) for _ in range(80)]
    texts += texts[:5] + [None, "", " \t\n", "é É " * 30, "Go go " * 12, "go " * 23, "go " * 24, "x " * 40_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(3, texts[3], "own"), (None, "a b " * 20, "own")]
    documents = spark.createDataFrame(rows, "key long, body string, runs string").repartition(3)
    found = find_runs(documents, "body", "key")
    seen = found.collect()
    assert len(seen) == len(rows)
    by_key = dict((k, t) for k, t, _ in rows)
    for r in seen:
        words = (by_key[r["doc_id"]] or "").split()
        runs = [(0, 40_000, 1)] if len(words) > 10_000 else direct_runs(words, 24, 3)
        assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)

    for r in describe_runs(found).collect():
        words = (by_key[r["doc_id"]] or "").split()
        runs = [(0, 40_000, 1)] if len(words) > 10_000 else direct_runs(words, 24, 3)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
