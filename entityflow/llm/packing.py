"""Packing of tokenised documents into sequences of fixed length, as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences and a rest.
Pieces are counted by length class, and a linear program finds how often to
use which pattern of classes. Patterns are generated as needed: the program's
prices turn the search for a better one into a knapsack problem. Rounded down,
the patterns give every piece its sequence from its rank within its class; the
few pieces left over are placed first-fit.

The plan depends on the histogram alone, so it is the same work for any number
of documents, and the pieces find their places on the cluster.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.llm.tables import Scratch, land
from entityflow.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
EXACT_TOKENS = 512
CLASS_TOKENS = 8
END_OF_DOCUMENT = 2
WORST_EXCESS = 0.002
MOST_PATTERNS = 4000
UNPACKED_TOGETHER = 500
PLACING_PASSES = 6
BUNDLED_PIECES = 64


def _best_pattern(prices: np.ndarray, classes: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The pattern of the highest total price, by dynamic programming over the capacity."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(classes, room, "right")
        value[room] = value[room - 1]
        if fits:
            gains = value[room - classes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = Counter(), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[int(choice[room])] += 1
            room -= int(classes[choice[room]])
    return float(value[capacity]), pattern


def length_class(tokens: int) -> int:
    """The room that a piece is planned with: its own length when short, else rounded up to ``CLASS_TOKENS``."""
    return tokens if tokens <= EXACT_TOKENS else -(-tokens // CLASS_TOKENS) * CLASS_TOKENS


def _greedy_patterns(
    wanted: np.ndarray, classes: np.ndarray, capacity: int
) -> tuple[list[Counter], np.ndarray, list[int]]:
    """A first solution: fill a sequence with the longest pieces that fit, and repeat it until a class is used up.

    Each pattern ends one class for good and no later pattern holds it, so the
    patterns are independent. A class that ends along with another gets an
    unused pattern of its own. Also returns the class that each pattern ends.
    """
    left, patterns, used, alone, ends = wanted.copy(), [], [], set(range(len(classes))), []
    while (left > 0).any():
        pattern, room = Counter(), capacity
        for i in np.flatnonzero(left)[::-1]:
            if classes[i] <= room:
                pattern[int(i)] = int(room // classes[i])
                room %= classes[i]
        ended = min(pattern, key=lambda i: left[i] / pattern[i])
        used.append(left[ended] / pattern[ended])
        for i, n in pattern.items():
            left[i] = max(0.0, left[i] - n * used[-1]) if i != ended else 0.0
        patterns.append(pattern)
        alone.remove(ended)
        ends.append(ended)
    patterns += [Counter({i: int(capacity // classes[i])}) for i in alone]
    return patterns, np.array(used + [0.0] * len(alone)), [*ends, *alone]


def _inverse(patterns: list[Counter], ends: list[int]) -> np.ndarray:
    """The inverse of the matrix of patterns (columns) by classes (rows).

    With rows in the order in which the classes end, the matrix is triangular
    and its inverse follows row by row.
    """
    place = {i: k for k, i in enumerate(ends)}
    rows = np.zeros((len(ends), len(ends)))
    for k, pattern in enumerate(patterns):
        for i, n in pattern.items():
            rows[place[i], k] = n
    inverse = np.zeros_like(rows)
    for k, row in enumerate(rows):
        inverse[k] = -np.einsum("i,ij->j", row[:k], inverse[:k]) / row[k]
        inverse[k, k] = 1 / row[k]
    return inverse[:, [place[i] for i in range(len(ends))]]


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each class in one sequence) and how many sequences follow each.

    ``demand`` is the number of pieces of each class; a class is the room that
    its pieces take of a sequence's ``capacity``. The patterns use up the demand
    exactly. New patterns are sought until the linear program is within
    ``WORST_EXCESS`` of a lower bound.
    """
    classes = np.array(sorted(c for c, n in demand.items() if n), np.int64)
    if not len(classes):
        return []
    wanted = np.array([demand[int(c)] for c in classes], float)
    patterns, used, ends = _greedy_patterns(wanted, classes, capacity)
    inverse = None
    least = float((classes * wanted).sum()) / capacity
    for _ in range(MOST_PATTERNS):
        if used.sum() <= (1 + WORST_EXCESS) * least:
            break
        inverse = _inverse(patterns, ends) if inverse is None else inverse
        prices = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = _best_pattern(prices, classes, capacity)
        least = max(least, float((prices * wanted).sum()) / worth)
        if worth <= 1 + 1e-9:
            break
        column = np.einsum("ij,j->i", inverse[:, list(pattern)], np.array(list(pattern.values()), float))
        ratios = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        leaves = int(ratios.argmin())
        row = inverse[leaves] / column[leaves]
        inverse -= np.outer(column, row)
        inverse[leaves] = row
        step = ratios[leaves]
        used = np.maximum(used - step * column, 0)
        used[leaves] = step
        patterns[leaves] = pattern
    plan, left = [], Counter({i: int(n) for i, n in enumerate(wanted)})
    for pattern, times in sorted(zip(patterns, used, strict=True), key=lambda x: -x[1]):
        whole = min([int(times + 1e-6), *(left[i] // n for i, n in pattern.items())])
        if whole:
            plan.append(({int(classes[i]): n for i, n in pattern.items()}, whole))
            left.subtract({i: n * whole for i, n in pattern.items()})
    bins: list[tuple[int, Counter]] = []
    for i in sorted(left.elements(), reverse=True):
        size = int(classes[i])
        at = next((k for k, (room, _) in enumerate(bins) if room >= size), None)
        if at is None:
            bins.append((capacity, Counter()))
            at = len(bins) - 1
        room, held = bins[at]
        held[size] += 1
        bins[at] = room - size, held
    return plan + [(dict(held), 1) for _, held in bins]


def tokenised_pieces(
    documents: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """The documents' tokens in pieces of at most a sequence.

    Each document ends with ``END_OF_DOCUMENT``. Columns: ``doc_id``, ``start``
    (tokens of the document before the piece), ``length``, ``ids_crc32`` (of the
    ids as unsigned 32-bit integers), ``doc_tokens``, the length class, the
    task, the piece's rank in both, and its ``number`` in a ``bundle`` of up to
    ``BUNDLED_PIECES`` neighbours. If asked for, ``packed_ids`` has the
    compressed ids of a whole bundle on its first piece, and is null on others.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, class long, task long, rank long"
    schema += ", bundle long, number long" + ", packed_ids array<binary>" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, bundles = TaskContext.get().partitionId(), Counter(), 0
        words = encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            packed: list[list[bytes]] = []
            for row, ids in enumerate(words.encode(batch.column("text"))):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), SEQUENCE_TOKENS):
                    piece = ids[start : start + SEQUENCE_TOKENS]
                    size = length_class(len(piece))
                    bundle, number = divmod(len(rows), BUNDLED_PIECES)
                    place = (size, task, seen[size], bundles + bundle, number)
                    rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), *place))
                    seen[size] += 1
                    if with_ids:
                        if number == 0:
                            packed.append([])
                        packed[-1].append(_pack_ids(piece))
            bundles += -(-len(rows) // BUNDLED_PIECES)
            numbers = np.array(rows, np.int64).reshape(-1, 10)
            columns = [batch.column("doc_id").take(pa.array(numbers[:, 0])), *(pa.array(x) for x in numbers[:, 1:].T)]
            if with_ids:
                on_first: list[list[bytes] | None] = [None] * len(rows)
                on_first[::BUNDLED_PIECES] = packed
                columns.append(pa.array(on_first, pa.list_(pa.binary())))
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, schema)


def _pack_ids(ids: np.ndarray) -> bytes:
    """The ids' low bytes, then their next ones and so on, compressed: alike bytes compress better together."""
    return pa.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack_ids(pieces: DataFrame) -> DataFrame:
    """``packed_ids`` replaced with the array ``ids``."""
    plain = [f for f in pieces.schema.fields if f.name != "packed_ids"]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, UNPACKED_TOGETHER) for whole in batches for i in range(0, len(whole), UNPACKED_TOGETHER)):
            sizes = batch.column("length").to_numpy()
            raw = [pa.decompress(x.as_buffer(), int(4 * n), "zstd") for x, n in zip(batch.column("packed_ids"), sizes, strict=True)]
            ids = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<i4").ravel() for x in raw]
            flat = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in plain), lists], [*(f.name for f in plain), "ids"])

    return pieces.mapInArrow(unpacked, T.StructType([*plain, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def pack_documents(
    documents: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document, with its place: ``sequence_id`` and ``offset`` in the sequence.

    Other columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens`` and, ``with_ids``, the token ``ids`` themselves. Pieces fill a
    sequence from offset 0 without gaps. A null or empty text is a document of
    one token, its end. Repeated rows are documents of their own. An empty table
    gives no sequences; other columns are ignored.

    Token ids are the bulk of the pieces. They meet their places one share at a
    time, and each share is removed once it is placed. Neighbours stay together
    on the way, so documents that a mix repeats compress to little more than one.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    share = F.pmod(F.col("task") + F.col("bundle"), F.lit(PLACING_PASSES)).cast("int")
    pieces = tokenised_pieces(documents, tokenizer, text, doc_id, with_ids).withColumn("share", share)
    pieces = scratch.land(pieces, "token_pieces", by="share" if with_ids else None)
    counts = pieces.groupBy("class", "task").agg(F.count("*").alias("n"))
    demand = {r["class"]: r["n"] for r in counts.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    segments, ranked, sequences = [], Counter(), 0
    for pattern, times in plan_patterns(demand, SEQUENCE_TOKENS):
        for size, each in pattern.items():
            segments.append((size, ranked[size], ranked[size] + each * times, each, sequences))
            ranked[size] += each * times
        sequences += times
    plan = documents.sparkSession.createDataFrame(segments, "class long, first long, last long, each long, sequence long")

    before = F.sum("n").over(Window.partitionBy("class").orderBy("task")) - F.col("n")
    # Places are found without the ids.
    narrow = pieces.drop("packed_ids").join(counts.select("class", "task", before.alias("before")), ["class", "task"])
    narrow = narrow.withColumn("in_class", F.col("rank") + F.col("before"))
    # The plan has a few rows per length class, whatever the number of documents.
    placed = narrow.join(F.broadcast(plan.withColumnRenamed("class", "_class")), F.expr("class = _class and in_class between first and last - 1"))
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.floor((F.col("in_class") - F.col("first")) / F.col("each")))
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "in_class").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("offset", F.sum("length").over(in_order) - F.col("length"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if not with_ids:
        placed = land(placed.select(columns), "placed_pieces")
        scratch.remove()
        return placed
    placed = scratch.land(placed.select("share", "task", "bundle", "number", *columns), "places")
    found = []
    for i in range(PLACING_PASSES):
        ids = pieces.where((F.col("share") == i) & F.col("packed_ids").isNotNull()).select("task", "bundle", "packed_ids")
        places = placed.where(F.col("share") == i).groupBy("task", "bundle")
        places = places.agg(F.sort_array(F.collect_list(F.struct("number", *columns))).alias("place"))
        some = ids.join(places, ["task", "bundle"]).select(F.inline(F.arrays_zip("place", "packed_ids")))
        found.append(land(some.select(*(f"place.{c}" for c in columns), "packed_ids"), "placed_pieces"))
        scratch.remove_part("token_pieces", f"share={i}")
    scratch.remove()
    return _unpack_ids(reduce(DataFrame.unionByName, found)).select(*columns, "ids")
