"""Outclassed and similar entities against brute force over made-up rows."""

from __future__ import annotations

import random

from entityflow.operators.analytics import SHEET_ATTRIBUTES
from entityflow.operators.unbeaten import unbeaten_per_tag
from entityflow.plans.refresh import land
from entityflow.schemas import ATTRIBUTES, ENTITIES


def tables(spark, entities, values):
    """Stored tables of ``(id, name, tags)`` and the six values of each id."""
    rows = [(i, attr, v) for i, six in values.items() for attr, v in zip(SHEET_ATTRIBUTES, six, strict=True)]
    return spark.createDataFrame(entities, ENTITIES), spark.createDataFrame(rows, ATTRIBUTES).repartition(5)


def made_up(seed, n, top):
    draw = random.Random(seed)
    values = {i: tuple(draw.randrange(-3, top) for _ in SHEET_ATTRIBUTES) for i in range(n)}
    # A third of all entities have the same values.
    values |= {i: (2, 2, 2, 2, 2, 2) for i in range(0, n, 3)}
    # No row for one, a null for another, an attribute outside the six for a third.
    values[4] = (None, 90, 90, 90, 90, 90)
    tags = [draw.choice(["hot", "hot", "Hot/a", " a /b", "b/b/hot", None, "", "/"]) for _ in range(n)]
    return [(i, f"n{i}", t) for i, t in enumerate(tags) if i != 7], values


def taking_part(entities, values):
    return {i: values[i] for i, _, _ in entities if None not in values[i]}


def test_unbeaten_entities_match_all_comparisons(spark):
    entities, values = made_up(3, 900, 12)
    present = taking_part(entities, values)
    carriers = {}
    for i, _, tags in entities:
        for tag in {t.strip(" ").lower() for t in (tags or "").split("/")} - {""}:
            if i in present:
                carriers.setdefault(tag, []).append(i)

    def beaten(x, ids):
        return any(present[y] != present[x] and all(b >= a for a, b in zip(present[x], present[y], strict=True)) for y in ids)

    want = {(tag, i, f"n{i}", sum(present[i])) for tag, ids in carriers.items() for i in ids if not beaten(i, ids)}
    found = unbeaten_per_tag(*tables(spark, entities, values)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert {t for t, *_ in want} == {"hot", "a", "b"}


def test_entities_with_equal_values_stay_together(spark):
    same = (5, 5, 5, 5, 5, 5)
    entities, attributes = tables(spark, [(1, "x", "t"), (2, "y", "t"), (3, "z", "t/u")], {1: same, 2: same, 3: (5, 5, 5, 5, 5, 4)})
    found = unbeaten_per_tag(entities, attributes).collect()
    assert sorted(tuple(r) for r in found) == [("t", 1, "x", 30), ("t", 2, "y", 30), ("u", 3, "z", 29)]
