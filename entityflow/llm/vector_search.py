"""Nearest vectors by largest inner product, through an inverted multi-index.

Both halves of the vectors are quantised separately, each with its own
centroids; a pair of centroids names a cell. A query reads cells in order of the
summed inner products of its halves with the two centroids. As both lists of
centroids are sorted, a heap gives the next best pair without looking at all of
them. The entries of these cells are ranked by their exact inner product.

How much a query must read depends on the data: little if the vectors lie in
clusters, much if they fill the space evenly. The share is therefore measured
when the index is fitted, on a bounded sample with its true neighbours.

The work is dealt in blocks of entries that lie in neighbouring cells, so a
large cell is spread over many tasks and a query travels once to each block it
reads, with the lowest sum that it got to.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.llm.tables import Scratch, land

NEIGHBOURS = 20
RECALL = 0.95
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
CELL_ENTRIES = 50
FEWEST_CENTROIDS, MOST_CENTROIDS = 8, 256
KMEANS_STEPS = 12
LEAST_READ = 1000
ENTRY_BLOCK = 8192
QUERY_BLOCK = 8192
QUERIES_TOGETHER = 256
ROUNDING = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """The centroids of both halves, and the share of all entries that a query reads."""

    centroids: tuple[np.ndarray, np.ndarray]
    share: float

    @property
    def dimensions(self) -> int:
        return sum(c.shape[1] for c in self.centroids)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.centroids[0].shape[1]
        return vectors[:, :middle], vectors[:, middle:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroids' numbers as one."""
        first, second = (nearest_centroid(v, c) for v, c in zip(self.halves(vectors), self.centroids, strict=True))
        return first * len(self.centroids[1]) + second

    def sums(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each half with its centroids."""
        return tuple(v @ c.T for v, c in zip(self.halves(vectors), self.centroids, strict=True))


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - 0.5 * np.sum(centroids**2, axis=1), axis=1)


def _kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    draw = np.random.default_rng(0)
    centroids = vectors[draw.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(KMEANS_STEPS):
        near = nearest_centroid(vectors, centroids)
        counts = np.bincount(near, minlength=len(centroids))
        totals = np.zeros_like(centroids)
        np.add.at(totals, near, vectors)
        centroids = np.where(counts[:, None] > 0, totals / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def pairs_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Sum and places of all pairs of two lists of numbers, largest sum first."""
    up, down = np.argsort(-first).tolist(), np.argsort(-second).tolist()
    a, b = first[up].tolist(), second[down].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, up[i], down[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        # Each pair has one predecessor, so none enters twice.
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _needed_share(vectors: np.ndarray, index: MultiIndex, neighbours: int, recall: float) -> float:
    """The share of the sample that a query must read to find so many of its true neighbours."""
    queries = np.random.default_rng(1).choice(len(vectors), min(SAMPLE_QUERIES, len(vectors)), replace=False)
    cells = index.cells(vectors)
    counts = np.bincount(cells, minlength=len(index.centroids[0]) * len(index.centroids[1]))
    first, second = index.sums(vectors[queries])
    needed = []
    for row, query in enumerate(queries.tolist()):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        nearest = np.argpartition(-scores, min(neighbours, len(scores) - 1))[:neighbours]
        sums = (first[row][:, None] + second[row]).ravel()
        order = np.argsort(-sums)
        read = np.empty(len(sums), np.int64)
        read[order] = np.cumsum(counts[order])
        needed.extend(read[cells[nearest]])
    return float(np.quantile(needed, recall)) / len(vectors)


def usable(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, vector`` of the rows that take part: those with an id and a finite vector other than zero."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(
    vectors: DataFrame,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
) -> MultiIndex | None:
    """Centroids and reading share from about ``SAMPLE_ROWS`` random vectors; None if there are none.

    Vectors of another length than the most common one take no part.
    """
    rows = usable(vectors, vector, vec_id)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None:
        return None
    length, n = common
    k = int(np.clip(round((n / CELL_ENTRIES) ** 0.5), FEWEST_CENTROIDS, MOST_CENTROIDS))
    found = max(1, round(neighbours * min(1, SAMPLE_ROWS / n)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_matrix(b.column("vector")) for b in batches if len(b)]
        if parts:
            sample = np.concatenate(parts)
            middle = (length + 1) // 2
            centroids = tuple(_kmeans(half, k) for half in (sample[:, :middle], sample[:, middle:]))
            share = _needed_share(sample, MultiIndex(centroids, 1.0), found, recall)
            flat = [pa.array([c.ravel()], pa.list_(pa.float64())) for c in centroids]
            yield pa.RecordBatch.from_arrays([*flat, pa.array([share])], ["first", "second", "share"])

    chosen = rows.where((F.size("vector") == length) & (F.rand(7) < SAMPLE_ROWS / n)).select("vector")
    trained = chosen.repartition(1).mapInArrow(train, "first array<double>, second array<double>, share double").first()
    if trained is None:
        return None
    middle = (length + 1) // 2
    first, second = np.array(trained["first"]).reshape(-1, middle), np.array(trained["second"])
    return MultiIndex((first, second.reshape(len(first), length - middle)), trained["share"])


def _assign_cells(entries: DataFrame, index: MultiIndex) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], [*batch.schema.names, "cell"])

    kind = entries.schema["vec_id"].dataType.simpleString()
    return entries.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, vector array<double>, cell long")


def _reads(queries: DataFrame, index: MultiIndex, before: np.ndarray, counts: np.ndarray, budget: int) -> DataFrame:
    """One row per query and block it reads: ``vec_id, vector, lowest, block``.

    ``lowest`` is the sum of the last cell that the query gets to before it has read its budget.
    """

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second = len(index.centroids[1])
        size, begins = counts.tolist(), (before // ENTRY_BLOCK).tolist()
        ends = ((before + np.maximum(counts, 1) - 1) // ENTRY_BLOCK).tolist()
        for batch in (whole.slice(i, QUERIES_TOGETHER) for whole in batches for i in range(0, len(whole), QUERIES_TOGETHER)):
            rows, blocks, lowest = [], [], []
            for row, (a, b) in enumerate(zip(*index.sums(_matrix(batch.column("vector"))), strict=True)):
                read, touched = 0, set()
                for total, i, j in pairs_in_order(a, b):
                    cell = i * second + j
                    if size[cell]:
                        read += size[cell]
                        touched.update(range(begins[cell], ends[cell] + 1))
                        if read >= budget:
                            break
                rows += [row] * len(touched)
                blocks += touched
                lowest += [total] * len(touched)
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = [*taken.columns, pa.array(lowest, pa.float64()), pa.array(blocks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "lowest", "block"])

    kind = queries.schema["vec_id"].dataType.simpleString()
    return queries.select("vec_id", "vector").mapInArrow(traverse, f"vec_id {kind}, vector array<double>, lowest double, block long")


def _rank_block(index: MultiIndex, neighbours: int):
    """Ranks a block's entries for the queries that read it, cell by cell."""

    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        entries = entries.sort_by("cell")
        ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        found: list[tuple[np.ndarray, ...]] = []
        if len(entries) and len(queries):
            vectors, asked = _matrix(entries["vector"]), _matrix(queries["vector"])
            query_ids, lowest = queries["vec_id"].to_numpy(), queries["lowest"].to_numpy()
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(cells)], strict=True))
            for at in range(0, len(asked), QUERIES_TOGETHER):
                some = slice(at, at + QUERIES_TOGETHER)
                first, second = index.sums(asked[some])
                scores = np.full((len(first), len(ids)), -np.inf)
                for begin, end in spans:
                    i, j = divmod(int(cells[begin]), len(index.centroids[1]))
                    readers = np.flatnonzero(first[:, i] + second[:, j] >= lowest[some] - ROUNDING)
                    scores[readers, begin:end] = asked[some][readers] @ vectors[begin:end].T
                scores[query_ids[some][:, None] == ids] = -np.inf
                last = max(0, len(ids) - neighbours)
                least = np.partition(scores, last, axis=1)[:, last] - ROUNDING
                row, entry = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                # Products of matrices may round equal vectors differently; these don't.
                exact = np.einsum("ij,ij->i", asked[some][row], vectors[entry])
                order = np.lexsort((ids[entry], -exact, row))
                place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                order = order[place < neighbours]
                found.append((query_ids[some][row[order]], ids[entry[order]], exact[order]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return rank


def search(
    vectors: DataFrame,
    queries: DataFrame,
    index: MultiIndex | None,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """The nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns of ``vectors``; a vector is not its own neighbour,
    which its id tells. ``score`` is the inner product of the original vectors in
    double precision; of equal ones the smaller id comes first. Vectors that are
    null, zero, not finite or of another length than the index's take no part. A
    repeated query id is searched for once; repeated rows of ``vectors`` are found
    as often as they occur. Without vectors there are no rows. Ids are integers.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[vec_id].dataType.simpleString()
    if index is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    scratch = Scratch(spark, "vector_search")
    right_length = F.size("vector") == index.dimensions
    # Of equal vectors only the smallest ids can be among the nearest; each task drops the others before the shuffle.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = usable(vectors, vector, vec_id).where(right_length)
    entries = entries.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    entries = scratch.land(_assign_cells(entries, index), "entries")

    # One number per cell, and the index has a fixed number of cells.
    counts = np.zeros(len(index.centroids[0]) * len(index.centroids[1]), np.int64)
    for cell, n in entries.groupBy("cell").agg(F.count(F.lit(1))).collect():
        counts[cell] = n
    before = np.cumsum(counts) - counts
    budget = max(LEAST_READ, int(np.ceil(index.share * counts.sum())))
    asked = usable(queries, vector, vec_id).where(right_length).dropDuplicates(["vec_id"])
    reads = scratch.land(_reads(asked, index, before, counts, budget), "reads")

    # An entry's place among its cell's is drawn by hash, and places are cut into blocks.
    cells = spark.createDataFrame(
        [(int(c), int(before[c]), int(counts[c])) for c in np.flatnonzero(counts)], "cell long, before long, size long"
    )
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    placed = entries.join(F.broadcast(cells), "cell").withColumn("block", F.floor(place / ENTRY_BLOCK))
    parts = reads.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("parts"))
    dealt = placed.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    reading = reads.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    pairs = dealt.select("block", "part", "vec_id", "vector", "cell").groupBy("block", "part").cogroup(
        reading.select("block", "part", "vec_id", "vector", "lowest").groupBy("block", "part")
    )
    found = pairs.applyInArrow(_rank_block(index, neighbours), f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    result = land(ranked.select("query_id", "rank", "vec_id", "score"), "nearest_vectors")
    scratch.remove()
    return result
