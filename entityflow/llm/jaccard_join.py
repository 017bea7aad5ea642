"""Similarity self-join of documents on the Jaccard index of their word shingles.

Two sets that are similar enough share elements near the start of one global
order, rare shingles first. Small sets are matched on all subsets of a fixed
size from that start, which hardly ever meet by chance; large sets, which have
too many subsets, scan the inverted lists of single shingles. The boundary is
the set size at which both ways together cost least on the data at hand.

Every match is verified on the whole sets. The order and the boundary only
decide how many matches there are to verify; no link is lost by either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.llm.components import connected_components
from entityflow.llm.shingles import mix, shingle_sets
from entityflow.llm.tables import Scratch, land

SIMILAR_PERCENT = 75
SUBSET_SIZE = 2
LARGEST_BOUNDARY = 256
SKETCH_CELLS = 1 << 23
CHUNK_CELLS = 1 << 16
COUNTED_TOGETHER = 5_000_000
BITMAP_WORDS = 32
WORTHWHILE_PAIRS = 1000
MATCHING_PASSES = 4
COMPARING_PASSES = 4
LONG_LIST = 32


def _count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def repeats() -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        again = n > 1
        return pa.RecordBatch.from_arrays([pa.array(shingles[again].view(np.int64)), pa.array(n[again])], ["shingle", "n"])

    size = 0
    for batch in batches:
        for _, found in shingle_sets(batch.column("text")):
            held.append(found)
            size += len(found)
            if size >= COUNTED_TOGETHER:
                yield repeats()
                size = 0
    if held:
        yield repeats()


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (SKETCH_CELLS - 1)


def _collect_cells(cells: DataFrame) -> np.ndarray:
    """The largest ``value`` of each ``cell``, 0 for cells without one; the cluster packs them into bytes."""

    def packed(rows: pa.Table) -> pa.Table:
        cells = rows.column("cell").to_numpy()
        values = np.zeros(CHUNK_CELLS, np.uint8)
        values[cells % CHUNK_CELLS] = rows.column("value").to_numpy()
        return pa.table({"chunk": [int(cells[0]) // CHUNK_CELLS], "packed": [values.tobytes()]})

    largest = cells.groupBy("cell").agg(F.max("value").cast("int").alias("value"))
    chunks = largest.groupBy(F.floor(F.col("cell") / CHUNK_CELLS)).applyInArrow(packed, "chunk long, packed binary")
    table = np.zeros(SKETCH_CELLS, np.uint8)
    for row in chunks.toLocalIterator():
        table[row["chunk"] * CHUNK_CELLS :][:CHUNK_CELLS] = np.frombuffer(row["packed"], np.uint8)
    return table


def frequency_sketch(texts: DataFrame, scratch: Scratch) -> np.ndarray:
    """For each cell that shingles hash to, the power of two of the largest count among them.

    It has a fixed size. Only the most frequent shingles enter it, at most one
    for every four cells. They put the global order right where it matters, so
    it does no harm that others go uncounted or share a cell.
    """
    counts = scratch.land(
        texts.mapInArrow(_count_repeats, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.floor(F.log2(F.sum("n"))).cast("byte").alias("power")),
        "shingle_powers",
    )
    total, least = 0, None
    for row in counts.groupBy("power").count().orderBy(F.desc("power")).collect():
        total += row["count"]
        if total > SKETCH_CELLS // 4:
            break
        least = row["power"]
    cell = F.shiftright("shingle", 20).bitwiseAND(SKETCH_CELLS - 1)
    frequent = counts.where(F.col("power") >= F.lit(least))
    return _collect_cells(frequent.select(cell.alias("cell"), F.col("power").alias("value")))


def least_shared(size: int, percent: int) -> int:
    """Elements that a set of ``size`` shares with any similar set."""
    return -(-size * percent // 100)


def _set_id(found: np.ndarray) -> int:
    total = np.sum(found, dtype=np.uint64) + np.uint64(len(found))
    return int(mix(np.array([total ^ np.bitwise_xor.reduce(mix(found + np.uint64(1)))]))[0].view(np.int64)) if len(found) else 0


def _bitmap(found: np.ndarray) -> np.ndarray:
    """A bit for each place that elements hash to."""
    flags = np.zeros(64 * BITMAP_WORDS, np.uint8)
    flags[(found >> np.uint64(5)).astype(np.int64) & (len(flags) - 1)] = 1
    return np.packbits(flags).view(np.int64)


def set_starts(texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Per document: set size and id, the first elements in the global order, and the length of the lists they are in.

    A set that its task has met before has no elements here: copies of a document need no matching of their own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequency_sketch(texts.select("text"), scratch))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_id long, start array<long>, listed long, bits array<long>"

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, seen = shared.value, set()
        for batch in batches:
            sizes, ids, ends, listed, kept, bits = [], [], [0], [], [], []
            for _, found in shingle_sets(batch.column("text")):
                n = len(found)
                length = min(n, n - least_shared(n, percent) + SUBSET_SIZE) if n else 0
                power = sketch[_cell(found)]
                order = np.argsort(power, kind="stable")[:length]
                first = found[order]
                bits.append(_bitmap(found))
                sizes.append(n)
                ids.append(_set_id(found))
                kept.append(first[:0] if ids[-1] in seen else first)
                seen.add(ids[-1])
                ends.append(ends[-1] + len(kept[-1]))
                listed.append(int((1 << power[order].astype(np.int64)).sum()) - length)
            flat = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    pa.array(listed, pa.int64()),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "start", "listed", "bits"],
            )

    return texts.mapInArrow(starts, schema)


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The largest set size to match on subsets, by the number of rows that either way would read."""
    sizes = {
        r["n_shingles"]: (r["n"], r["listed"])
        for r in sets.where(F.col("n_shingles").between(1, LARGEST_BOUNDARY) & (F.size("start") > 0))
        .groupBy("n_shingles")
        .agg(F.count("*").alias("n"), F.sum("listed").alias("listed"))
        .collect()
    }

    def cost(boundary: int) -> int:
        total = 0
        for size, (n, listed) in sizes.items():
            start = min(size, size - least_shared(size, percent) + SUBSET_SIZE)
            if size <= boundary:
                total += n * start * (start - 1) // 2
            if 100 * size > percent * boundary:
                total += n * (start - 1) + listed
        return total

    return min(range(LARGEST_BOUNDARY + 1), key=cost)


def _keys(boundary: int, percent: int) -> Column:
    """What a set is matched on, each with its place in the set's order.

    Small sets have pairs from their start, and sets that may meet a large one have single elements.
    """
    pairs = F.flatten(
        F.transform(
            "start",
            lambda x, i: F.transform(
                F.slice("start", i + 2, F.size("start")), lambda y: F.struct(F.xxhash64(x, y).alias("key"), i.alias("at"))
            ),
        )
    )
    # One element less than for subsets of two is enough to share one.
    single = F.transform(
        F.slice("start", 1, F.greatest(F.size("start") - 1, F.lit(1))), lambda x, i: F.struct(x.alias("key"), i.alias("at"))
    )
    none = F.array().cast("array<struct<key: bigint, at: int>>")
    return F.concat(
        F.when(F.col("n_shingles") <= boundary, pairs).otherwise(none),
        F.when(100 * F.col("n_shingles") > percent * boundary, single).otherwise(none),
    )


def _largest_similar(percent: int) -> Column:
    """The largest size of a set that is similar to the one in a row of lists.

    If the key is the first element that two similar sets share, all they share
    stands at or after it.
    """
    return (F.col("size") - F.col("at")) * (100 + percent) / percent - F.col("size") + 1e-6


def _promising(lists: DataFrame, group: str, percent: int) -> DataFrame:
    """The rows of lists that may still link to another group in their list."""
    by_key = Window.partitionBy("key")
    spans = lists.withColumn("most", _largest_similar(percent)).withColumns(
        {
            "low": F.min(group).over(by_key),
            "high": F.max(group).over(by_key),
            "smallest": F.min("size").over(by_key),
            "widest": F.max("most").over(by_key),
        }
    )
    return spans.where("low < high and smallest <= most and size <= widest").drop("low", "high", "smallest", "widest", "most")


def _merged(lists: DataFrame) -> DataFrame:
    """The lists with those of the same sets made one, under a key of its own.

    Near copies share many keys, and each of these would bring up the same pairs
    again. Long lists become one if the sets with the smallest and the largest
    hash are the same in them, which is likely only if most others are too. No
    pair is lost, since sets that met before still meet. A set keeps its earliest
    place, which rules out the fewest others.
    """
    by_key = Window.partitionBy("key")
    name = F.xxhash64("set_id")
    ends = F.xxhash64(F.min(name).over(by_key), F.max(name).over(by_key))
    same = F.when(F.count("*").over(by_key) > LONG_LIST, ends).otherwise(F.xxhash64(F.count("*").over(by_key), F.bit_xor(name).over(by_key)))
    kept = [c for c in lists.columns if c not in ("key", "at")]
    return lists.withColumn("key", same).groupBy("key", *kept).agg(F.min("at").alias("at"))


def shared_lists(sets: DataFrame, boundary: int, percent: int, scratch: Scratch) -> DataFrame:
    """The lists of sets that share a key, each once: ``key``, ``set_id``, ``size``, ``listed``, ``at``.

    Most keys belong to one set only, and that shows when all rows of a key have
    met. Each pass takes its share of the keys, so the disks hold that share of
    them at a time.
    """
    listed = sets.where(F.size("start") > 0).select(
        "set_id", F.col("n_shingles").cast("int").alias("size"), "listed", F.inline(_keys(boundary, percent))
    )
    passes = (listed.where(F.pmod("key", F.lit(MATCHING_PASSES)) == i) for i in range(MATCHING_PASSES))
    found = [scratch.land(_merged(_promising(some, "set_id", percent).distinct()), "lists_of_pass") for some in passes]
    # Lists of the same sets have the same key in every pass.
    lists = reduce(DataFrame.unionByName, found).groupBy("key", "set_id", "size", "listed").agg(F.min("at").alias("at"))
    lists = scratch.land(lists, "shared_lists")
    scratch.remove_old("lists_of_pass")
    return lists


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` without those that cannot be similar, and the sizes of both sets.

    A bit that only one set has stands for an element that the other lacks. The
    elements left after those bound what the two can share.
    """
    first = sets.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("bits").alias("bits_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("bits").alias("bits_b"))

    def alone(mine: str, other: str) -> Column:
        bits = F.zip_with(mine, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(bits, F.lit(0), lambda total, n: total + n)

    most = F.least(F.col("size_a") - alone("bits_a", "bits_b"), F.col("size_b") - alone("bits_b", "bits_a"))
    joined = pairs.join(first, "a").join(second, "b")
    return joined.where(100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)).select("a", "b", "size_a", "size_b")


def _flag_texts(wanted: DataFrame) -> Broadcast[np.ndarray]:
    """A fixed number of flags, one for each cell that wanted texts (column ``text_key``) hash to.

    They spare most other texts the work.
    """
    cell = F.col("text_key").bitwiseAND(SKETCH_CELLS - 1)
    return wanted.sparkSession.sparkContext.broadcast(_collect_cells(wanted.select(cell.alias("cell"), F.lit(1).alias("value"))))


def _whole_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and all shingles of the wanted sets (columns ``set_id``, ``text_key``).

    The shingles are dealt by value over the columns ``part_0``, ``part_1`` and so on.
    """
    shared = _flag_texts(wanted)
    names = ["set_id", *(f"part_{i}" for i in range(COMPARING_PASSES))]
    bounds = np.array([(i << 64) // COMPARING_PASSES for i in range(1, COMPARING_PASSES)], np.uint64)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, seen = shared.value.astype(bool), set()
        for batch in batches:
            near = flags[batch.column("text_key").to_numpy() & (SKETCH_CELLS - 1)]
            for _, found in shingle_sets(batch.column("text").filter(pa.array(near))):
                name = _set_id(found)
                if name not in seen:
                    seen.add(name)
                    parts = np.split(found.view(np.int64), np.searchsorted(found, bounds))
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), *(pa.array([x], pa.list_(pa.int64())) for x in parts)], names)

    found = texts.select("text_key", "text").mapInArrow(whole, ", ".join(["set_id long", *(f"{x} array<long>" for x in names[1:])]))
    return found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _links(pairs: DataFrame, texts: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar.

    Each pass counts what the pairs share of one part of all shingles, so the
    disks hold that part of the sets twice and not all of it.
    """
    pairs = scratch.land(_possible(pairs, sets, percent), "possible_pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    whole = scratch.land(_whole_sets(texts, sets.join(ends, "set_id", "left_semi")), "whole_sets")
    counts = []
    for part in (f"part_{i}" for i in range(COMPARING_PASSES)):
        first = whole.select(F.col("set_id").alias("a"), F.col(part).alias("of_a"))
        second = whole.select(F.col("set_id").alias("b"), F.col(part).alias("of_b"))
        shared = F.size(F.array_intersect("of_a", "of_b")).alias("shared")
        counts.append(scratch.land(pairs.join(second, "b").join(first, "a").select("a", "b", "size_a", "size_b", shared), "shared_counts"))
    total = reduce(DataFrame.unionByName, counts).groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    links = scratch.land(total.where(100 * F.col("shared") >= percent * union).select("a", "b"), "links")
    for done in ("possible_pairs", "whole_sets", "shared_counts"):
        scratch.remove_old(done)
    return links


def similar_groups(documents: DataFrame, percent: int = SIMILAR_PERCENT, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Groups of documents connected by a Jaccard index of ``percent`` or more of their five-word shingles.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` reachable by links) and ``text_key``
    (a hash of the text, which with ``doc_id`` finds the row again).

    Texts of fewer than five words have their whole sequence as one shingle.
    Texts that are null or without words have none and link with nothing.
    Repeated rows are equal sets and so in one group. An empty table gives an
    empty result; other columns are ignored.

    Matched sets are first compared with one set of each list: the one with the
    most common start, which in a group of near copies is closest to all. That
    joins large groups without looking at all their pairs. It is repeated with
    other sets while it finds links and many pairs are open; then all pairs of
    a list that are still unconnected are compared.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(content).alias("text_key"), content.alias("text"))
    scratch = Scratch(documents.sparkSession, "similar_sets")
    rows = scratch.land(set_starts(texts, percent, scratch), "set_starts")
    boundary = cheapest_boundary(rows, percent)

    lists = shared_lists(rows, boundary, percent, scratch)
    matched = rows.join(lists.select("set_id").distinct(), "set_id", "left_semi")
    sets = scratch.land(
        matched.groupBy("set_id").agg(F.min(F.struct("text_key", "n_shingles", "bits")).alias("set")).select("set_id", "set.*"),
        "matched_sets",
    )
    rows = scratch.land(rows.select("doc_id", "text_key", "n_shingles", "set_id"), "set_names")
    scratch.remove_old("set_starts")

    by_key = Window.partitionBy("key")
    links = groups = None
    still_open, turn, last = lists.withColumn("group", F.col("set_id")), 0, False
    while True:
        if last:
            bounded = still_open.withColumn("most", _largest_similar(percent))
            other = bounded.select("key", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "group", "size", "most")])
            pairs = bounded.join(other, "key").where("group < group_b and size_b <= most and size <= most_b")
            pairs = pairs.select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b"))
        else:
            order = F.struct(*[-F.col("listed")] * (turn == 0), F.xxhash64("set_id", F.lit(turn)).alias("any"), "set_id", "group")
            centre = still_open.withColumn("centre", F.min(order).over(by_key))
            pairs = centre.where(F.col("group") != F.col("centre.group")).select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b"))
        found = _links(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, sets, percent, scratch)
        fruitless = found.isEmpty()
        if not fruitless or groups is None:
            links = found if links is None else links.unionByName(found)
            groups = connected_components(links, scratch)
        if last:
            break
        grouped = still_open.drop("group").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "key", "set_id", "listed", "size", "at", F.coalesce("component", "set_id").alias("group")
        )
        still_open = scratch.land(_merged(_promising(grouped, "group", percent)), "open_lists")
        scratch.remove_old("open_lists", keep=1)
        scratch.remove_old("shared_lists")
        members = still_open.groupBy("key", "group").agg(F.count("*").cast("double").alias("n"))
        members = members.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
        rows_left, pairs_left = members.agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()
        if not rows_left:
            break
        turn += 1
        last = fruitless or pairs_left <= WORTHWHILE_PAIRS * rows_left

    named = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    lowest = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = land(
        named.join(smallest, "component", "left").select("doc_id", "n_shingles", lowest.alias("component_id"), "text_key"), "similar_groups"
    )
    scratch.remove()
    return result


def keep_one_of_each(documents: DataFrame, percent: int = SIMILAR_PERCENT, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with one left of each group, all columns unchanged.

    Of a repeated row one is left too. Documents without words are in no group, and all different ones stay.
    """
    groups = similar_groups(documents, percent, text, doc_id)
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_key")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").drop("count")
    flags = _flag_texts(dropped.unionByName(repeated))
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))

    @F.arrow_udf("boolean")
    def flagged(keys: pa.Array) -> pa.Array:
        return pa.array(flags.value[keys.to_numpy() & (SKETCH_CELLS - 1)] > 0)

    def rows_of(keys: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        return rows.join(keys, F.col(doc_id).eqNullSafe(F.col("_id")) & (key == F.col("_key")), how)

    # Most documents are in no group and stay where they are; only the others meet the keys.
    alone, left = documents.where(~flagged(key)), rows_of(dropped, "left_anti", documents.where(flagged(key)))
    if not repeated.isEmpty():
        left = rows_of(repeated, "left_anti", left).unionByName(rows_of(repeated, "left_semi", left).dropDuplicates([doc_id, text]))
    return alone.unionByName(left)
