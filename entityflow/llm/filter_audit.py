"""What each document filter removes alone, and what in combination with others.

The counts behind the filters come from a table-driven transducer over the bytes
of UTF-8 text. Its states say whether the last byte belonged to a word; a table
gives for each state and byte what to count: a word's begin, a capital, a code
point, a symbol. The next state follows from the byte alone, so the table is
looked up for all bytes of a slice at once. The word spans it marks go into a
hash table that compares the words themselves, so distinct words are counted
exactly.

The audit then needs only how many documents fail which set of filters; all
orders of applying them are worked out from these few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.llm.shingles import text_slices

OUTSIDE, INSIDE = 0, 1
WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"
CHUNK = 8


def transitions(symbols: bytes = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """The transducer: the next state after each byte, and the outputs for each state and byte."""
    byte = np.arange(256)
    following = np.where(np.isin(byte, list(SPACES)), OUTSIDE, INSIDE).astype(np.uint8)
    outputs = np.zeros((2, 256), np.uint8)
    outputs += ((byte >= ord("A")) & (byte <= ord("Z"))) * np.uint8(CAPITAL)
    outputs += ((byte & 0xC0) != 0x80) * np.uint8(CODE_POINT)
    outputs += np.isin(byte, list(symbols)) * np.uint8(SYMBOL)
    outputs[OUTSIDE] += (following == INSIDE) * np.uint8(WORD)
    return following, outputs


def _chunks(data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next up to eight bytes of each span as one number; ``data`` ends with eight spare bytes."""
    whole = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[at].view("<u8").ravel()
    return whole & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (CHUNK - np.minimum(left, CHUNK)).astype(np.uint64)))


def distinct_spans(data: np.ndarray, begin: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which spans are the first with their bytes among those of their owner.

    All spans are inserted into one hash table with open addressing, many at a
    time: of those that want the same free slot one gets it; the others compare
    themselves with it, byte by byte, and go on to the next slot if they differ.
    """
    data = np.append(data, np.zeros(CHUNK, np.uint8))
    bits = max(4, int(2 * len(begin)).bit_length())
    table = np.full(1 << bits, -1, np.int64)
    first = _chunks(data, begin, length)
    mixed = (first ^ (length.astype(np.uint64) << np.uint64(56)) ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    slot = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    new = np.zeros(len(begin), bool)
    waiting = np.arange(len(begin))
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        new[waiting[holder == waiting]] = True
        same = (first[holder] == first[waiting]) & (length[holder] == length[waiting]) & (owner[holder] == owner[waiting])
        longer = np.flatnonzero(same & (length[waiting] > CHUNK) & (holder != waiting))
        done = CHUNK
        while len(longer):
            a, b = begin[waiting[longer]] + done, begin[holder[longer]] + done
            left = length[waiting[longer]] - done
            equal = _chunks(data, a, left) == _chunks(data, b, left)
            same[longer[~equal]] = False
            longer = longer[equal & (left > CHUNK)]
            done += CHUNK
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & ((1 << bits) - 1)
    return new


def text_counts(documents: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), symbols: bytes = SYMBOLS) -> DataFrame:
    """Counts over every whole text, beside the columns to ``keep``.

    ``n_words`` (between ASCII white space), ``n_distinct`` (different words, case
    counts), ``n_capitals`` (A-Z), ``n_chars`` (code points), ``n_symbols``, and
    ``digest``, the text's SHA-256. A null text counts as an empty one.
    """
    names = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]
    following, outputs = transitions(symbols)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("_text")):
                states = np.empty(len(data) + 1, np.uint8)
                states[1:] = following[data]
                states[offsets] = OUTSIDE
                found = outputs.ravel()[states[:-1].astype(np.int16) * 256 + data]
                counts = [np.diff(np.append(0, np.cumsum((found & flag) != 0))[offsets]) for flag in (WORD, CAPITAL, CODE_POINT, SYMBOL)]
                begin = np.flatnonzero(found & WORD)
                # A word ends before the next space or document.
                stops = np.append(following[data] == OUTSIDE, True)
                stops[offsets] = True
                ends = np.flatnonzero(stops)
                length = ends[np.searchsorted(ends, begin + 1)] - begin
                owner = np.repeat(np.arange(len(offsets) - 1), counts[0])
                distinct = np.bincount(owner[distinct_spans(data, begin, length, owner)], minlength=len(offsets) - 1)
                digests = [hashlib.sha256(data[a:b].tobytes()).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [batch.column(f"_{i}").slice(first, len(digests)) for i in range(len(keep))]
                columns += [pa.array(x.astype(np.int64)) for x in (counts[0], distinct, *counts[1:])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary())], [*kept.names, *names, "digest"])

    kept = documents.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep))).schema
    rows = documents.select(F.col(text).alias("_text"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{n} long" for n in names), "digest binary"])
    return rows.mapInArrow(count, schema).withColumnsRenamed({f"_{i}": c for i, c in enumerate(keep)})


def failed_filters() -> F.Column:
    """The letters of the filters that a document fails, repeats apart.

    A: under 100 words. B: under 80% of the words differ. C: over 10% of the
    characters are capitals. D: it holds a symbol.
    """
    failures = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
    }
    return F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in failures.items()))


REPEATED = "E"
FILTERS = "ABCDE"


def audit_filters(counted: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """How five filters interact in every order: one row per part, order and step.

    ``counted`` holds the result of :func:`text_counts` with the id and part
    columns; ``labels`` marks some ids with ``quality`` and ``toxic``. The fifth
    filter, E, fails every text that a smaller id has too; a row without an id
    comes after all others. Columns: ``part`` (null: empty), ``filter_order``,
    ``step``, and numbers of documents: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the filter removes over all orders together.

    Equal texts fail the same filters. So documents are counted by text, part
    and labels first, and the smallest id is then found among these counts: a
    text with millions of copies is no hot task.
    """
    marks = labels.groupBy(doc_id).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    narrow = counted.select(doc_id, F.coalesce(part, F.lit("")).alias("part"), "digest", failed_filters().alias("failed"))
    marked = narrow.join(marks, doc_id, "left")
    kinds = ["part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    copies = marked.groupBy("digest", "failed", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min(doc_id).alias("first"))
    is_first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"))) == 1
    split = F.array(
        F.struct(F.col("failed"), F.when(F.col("is_first"), 1).otherwise(0).cast("long").alias("n")),
        F.struct(F.concat("failed", F.lit(REPEATED)).alias("failed"), (F.col("n") - F.col("is_first").cast("long")).alias("n")),
    )
    told = copies.withColumn("is_first", is_first).select("part", "good", "toxic", F.explode(split).alias("s"))
    sets = told.groupBy("part", "s.failed").agg(
        F.sum("s.n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("s.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("s.n")).otherwise(0)).alias("toxic"),
    )
    return _all_orders(sets)


def _all_orders(sets: DataFrame) -> DataFrame:
    """The audit from the number of documents that fail each set of filters (``part, failed, n, good, toxic``)."""
    orders = " ".join("".join(order) for order in permutations(FILTERS))
    rows = sets.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", letter)
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")

    def total(condition, value: str = "n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of all orders, the filter comes first among a document's k failed ones in one of k.
        F.sum(F.when(fails, F.col("n") * factorial(len(FILTERS)) / F.length("failed")).otherwise(0)).cast("long").alias("shapley"),
    )
