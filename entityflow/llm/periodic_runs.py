"""Runs of words that repeat periodically, found with an enhanced suffix array.

A run of period ``q`` ends in a *branching* square: two equal stretches of ``q``
words, followed by a word that breaks the period. The suffixes at the two
stretches share exactly ``q`` words, so they lie in one interval of the array of
common prefixes, on both sides of a boundary of depth ``q``. For each boundary,
the suffixes of its smaller side look up whether the one ``q`` words further on
or back lies on the other side; so every square is found without building a
tree. Rotating a square to the left while the words agree gives its run.

Suffixes are sorted by doubling: ranks of stretches of 1, 2, 4, ... words. The
ranks of all lengths are kept, since they tell how far two places agree to the
right or to the left. Documents are handled together in slices; the words of
each one have numbers of their own, so nothing is shared between documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.llm.shingles import CASED_BYTES, hash_powers, mix, text_slices, word_hashes

LEAST_WORDS = 24
LEAST_REPEATS = 3

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixRanks:
    """Suffixes in sorted order, and the ranks of all stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        n = self.n = len(words)
        self.order = np.argsort(words, kind="stable")
        found = words[self.order]
        slots, first = np.arange(n), np.ones(n, bool)
        np.not_equal(found[1:], found[:-1], out=first[1:])
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(first, slots, 0))
        self.levels = [rank]
        while True:
            # Only suffixes that are still equal to a neighbour are sorted on.
            tied = ~first
            tied[:-1] |= ~first[1:]
            slots = slots[tied]
            if not len(slots):
                break
            items, rank = self.order[slots], self.levels[-1]
            further = items + (1 << (len(self.levels) - 1))
            key = rank[items] * (n + 1) + np.where(further < n, rank[np.minimum(further, n - 1)] + 1, 0)
            sorting = np.argsort(key, kind="stable")
            self.order[slots], key = items[sorting], key[sorting]
            first = np.ones(len(slots), bool)
            np.not_equal(key[1:], key[:-1], out=first[1:])
            rank = rank.copy()
            rank[self.order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
            self.levels.append(rank)
        self.place = np.empty(n, np.int64)
        self.place[self.order] = np.arange(n)

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a + same, b + same
            inside = np.maximum(x, y) < self.n
            rank = self.levels[k]
            same += (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])) * (1 << k)
        return same

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a - same - (1 << k), b - same - (1 << k)
            inside = np.minimum(x, y) >= 0
            rank = self.levels[k]
            same += (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])) * (1 << k)
        return same


def _reach(depths: np.ndarray, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """How many entries next to ``at``, in the direction of ``step``, are all ``least`` or deeper."""
    tables = [depths]
    while len(tables[-1]) > (1 << (len(tables) - 1)):
        half = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    reach = np.zeros(len(at), np.int64)
    for k in range(len(tables) - 1, -1, -1):
        begin = at + reach + 1 if step > 0 else at - reach - (1 << k)
        inside = (begin >= 0) & (begin < len(tables[k]))
        reach += (inside & (tables[k][np.where(inside, begin, 0)] >= least)) * (1 << k)
    return reach


def _branching_squares(ranks: SuffixRanks, least_period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every branching square whose half has ``least_period`` words or more."""
    order, n = ranks.order, ranks.n
    # depths[x]: common words of the suffixes in places x - 1 and x.
    depths = np.zeros(n, np.int64)
    depths[1:] = ranks.agree_after(order[:-1], order[1:])
    bounds = np.flatnonzero(depths >= least_period)
    if not len(bounds):
        return bounds, bounds
    depth = depths[bounds]
    # Equal depths belong to the boundary on their left, so two suffixes part at one boundary only.
    left = _reach(depths, bounds, depth + 1, -1) + 1
    right = _reach(depths, bounds, depth, 1) + 1
    small = np.minimum(left, right)
    first = np.where(left <= right, bounds - left, bounds)
    which = np.repeat(np.arange(len(bounds)), small)
    inner = np.arange(len(which)) - np.repeat(np.cumsum(small) - small, small)
    suffix, period = order[first[which] + inner], depth[which]
    low = np.where(left <= right, bounds, bounds - left)[which]
    high = np.where(left <= right, bounds + right, bounds)[which]
    squares = []
    for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < n)
        place = ranks.place[np.where(inside, partner, 0)]
        found = inside & (place >= low) & (place < high)
        squares.append((start[found], period[found]))
    return tuple(np.concatenate(x) for x in zip(*squares, strict=True))


def word_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs, by start and period.

    A run has its smallest period, at least ``least_words`` words and ``least_repeats``
    periods. A run of a short period is a run of its multiples too. One of
    these always fits twice into the least length, so shorter squares, of which
    any text has many, need not be looked at.
    """
    least_period = max(1, (least_words // 2 + 2) // 2)
    if len(words) < max(least_words, 2):
        return np.zeros((0, 3), np.int64)
    ranks = SuffixRanks(words)
    start, period = _branching_squares(ranks, least_period)
    turned = ranks.agree_before(start, start + period)
    end = start + 2 * period
    start = start - turned
    by_run = np.lexsort((period, end, start))
    start, end, period = start[by_run], end[by_run], period[by_run]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    for shorter in range(least_period - 1, 0, -1):
        divides = np.flatnonzero(period % shorter == 0)
        a = start[divides]
        holds = ranks.agree_after(a, a + shorter) >= end[divides] - a - shorter
        period[divides[holds]] = shorter
    length = end - start
    kept = (length >= least_words) & (length >= least_repeats * period)
    runs = np.stack([start, length, period], axis=1)[kept]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _documents_with_repeats(words: np.ndarray, at: np.ndarray, stretch: int) -> np.ndarray:
    """The documents in which some stretch of so many words occurs twice; ``words`` differ between documents."""
    if len(words) <= stretch:
        return np.zeros(0, np.int64)
    powers, inverses = hash_powers(len(words))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[: len(words)]))
    windows = (sums[stretch:] - sums[:-stretch]) * inverses[: len(sums) - stretch]
    order = np.argsort(windows)
    again = order[1:][windows[order[1:]] == windows[order[:-1]]]
    return np.unique(np.searchsorted(at, again, "right") - 1)


def find_runs(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    least_words: int = LEAST_WORDS,
    least_repeats: int = LEAST_REPEATS,
) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    Columns: ``doc_id``; ``n_words``; ``runs``, an array of ``start, length,
    period`` in words, by start and period; and ``collapsed``, the words that stay,
    joined by one space. Words are separated by ASCII white space and differ in
    case. Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are documents of their own; other columns are ignored.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    # Within a run of L words and r periods, L - L/r words occur twice.
    stretch = max(1, least_words - least_words // least_repeats)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                hashes, at, _ = word_hashes(data, offsets, CASED_BYTES)
                own = np.repeat(mix(np.arange(1, len(at), dtype=np.uint64)), np.diff(at))
                words = mix(hashes ^ own)
                runs = [np.zeros((0, 3), np.int64)] * (len(at) - 1)
                repeating = _documents_with_repeats(words, at, stretch)
                if len(repeating):
                    sizes = np.diff(at)[repeating]
                    upto = np.cumsum(sizes)
                    chosen = np.repeat(at[repeating] - (upto - sizes), sizes) + np.arange(upto[-1])
                    found = word_runs(words[chosen], least_words, least_repeats)
                    cuts = np.searchsorted(found[:, 0], upto)
                    for doc, part, begin in zip(repeating, np.split(found, cuts[:-1]), upto - sizes, strict=True):
                        runs[doc] = part - [begin, 0, 0]
                collapsed = []
                for doc, own_runs in enumerate(runs):
                    kept = data[offsets[doc] : offsets[doc + 1]].tobytes().split()
                    if len(own_runs):
                        stays = np.ones(len(kept), bool)
                        for start, length, period in own_runs.tolist():
                            stays[start + period : start + length] = False
                        kept = [kept[i] for i in np.flatnonzero(stays)]
                    collapsed.append(b" ".join(kept).decode())
                rows = np.concatenate(runs)
                counts = np.append(0, np.cumsum([len(x) for x in runs]))
                structs = pa.StructArray.from_arrays([pa.array(x) for x in rows.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(runs)),
                        pa.array(np.diff(at)),
                        pa.ListArray.from_arrays(pa.array(counts, pa.int32()), structs),
                        pa.array(collapsed, pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, runs array<{RUN}>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """The result of :func:`find_runs` in numbers and digests, to compare or store without the texts.

    Columns: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length / period, rounded down) of the run that repeats most
    often, the first and then shortest period of equal ones; and SHA-256 of all runs, one ``start,length,period``
    a line, and of the collapsed text.
    """

    def order(a: Column, b: Column) -> Column:
        """More repeats first, compared as exact fractions; runs of equal ones are in order already."""
        more = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, more).otherwise(later)).cast("int")

    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        ((1000 * best["length"] - F.pmod(1000 * best["length"], best["period"])) / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
