"""Entities that no other one outclasses in all of several attributes.

One point outclasses another if none of its values is lower and at least one is
higher. Read from the largest total down, a point can only be outclassed by an
earlier one, so a task holds nothing but the points it has kept so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.operators.analytics import SHEET_ATTRIBUTES, complete_entities, distinct_tag_pairs

# Points compared at a time: arriving ones, and kept ones.
ARRIVING, KEPT = 256, 8192


def _no_lower(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each point and other point, whether the other has no lower value."""
    found = np.ones((len(points), len(others)), bool)
    for axis in range(points.shape[1]):
        found &= others[:, axis] >= points[:, axis, None]
    return found


def _unbeaten_rows(points: np.ndarray, kept: list[np.ndarray]) -> np.ndarray:
    """Places of the points that neither a kept nor an earlier point outclasses; they are added to ``kept``.

    All points are distinct, so one that is nowhere lower is somewhere higher.
    """
    places = []
    for start in range(0, len(points), ARRIVING):
        left = np.arange(start, min(start + ARRIVING, len(points)))
        for block in kept:
            left = left[~_no_lower(points[left], block).any(axis=1)]
        within = _no_lower(points[left], points[left])
        np.fill_diagonal(within, False)
        left = left[~within.any(axis=1)]
        places.append(left)
        if kept and len(kept[-1]) + len(left) <= KEPT:
            kept[-1] = np.concatenate([kept[-1], points[left]])
        elif len(left):
            kept.append(points[left])
    return np.concatenate(places)


def unbeaten_points(points: DataFrame, group: str, values: Sequence[str]) -> DataFrame:
    """The distinct points (``group`` and integer ``values``, none null) that no other of their group outclasses.

    Every task first drops what it can from its own share, however a group is
    spread, so a group with most of the points is thinned out in all tasks. One
    task then reads what is left of a group, in order, and holds its result only.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept = None, []
        for batch in batches:
            names = batch.column(group).dictionary_encode()
            codes = names.indices.to_numpy()
            rows = np.column_stack([batch.column(v).to_numpy() for v in values])
            borders = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            places = []
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if start == end:
                    continue
                name = names.dictionary[int(codes[start])].as_py()
                if name != current:
                    current, kept = name, []
                places.append(start + _unbeaten_rows(rows[start:end], kept))
            if places:
                yield batch.take(pa.array(np.concatenate(places)))

    # As a double the total can't overflow; where it rounds, the values themselves decide.
    total = sum((F.col(v).cast("double") for v in values), F.lit(0.0))
    order = [F.col(group), total.desc(), *(F.col(v).desc() for v in values)]
    columns = points.select(group, *values).distinct()
    thinned = columns.sortWithinPartitions(*order).mapInArrow(keep, columns.schema)
    return thinned.repartition(group).sortWithinPartitions(*order).mapInArrow(keep, columns.schema)


def unbeaten_per_tag(entities: DataFrame, attributes: DataFrame, names: Sequence[str] = SHEET_ATTRIBUTES) -> DataFrame:
    """Per single tag, the entities that no other outclasses: ``tag, entity_id, name, total``.

    Only entities with a value for each of ``names`` take part. Entities with the
    same values don't outclass each other, so they stay or go together.
    """
    values = [f"v{i}" for i in range(len(names))]
    complete = complete_entities(entities, attributes, names, values)
    # Both the comparison and the join back to the entities read this table.
    carriers = distinct_tag_pairs(complete, "id", keep=["name", *values]).checkpoint()
    best = unbeaten_points(carriers, "tag", values)
    total = sum((F.col(v) for v in values[1:]), F.col(values[0]))
    return carriers.join(best, ["tag", *values], "left_semi").select("tag", F.col("id").alias("entity_id"), "name", total.alias("total"))
