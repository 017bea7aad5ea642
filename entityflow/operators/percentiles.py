"""Exact percentiles by counting how often each value occurs.

A sort of all rows of a group would put a large group into one task. Here the
values are counted first, with partial counts in every task, and only distinct
values are accumulated: at most a day's milliseconds or a year's seconds,
however many rows there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    rows: DataFrame, groups: Sequence[str], value: str, percents: Mapping[str, int], total: str = "rows", counted: str = "valued"
) -> DataFrame:
    """Per group: all rows, rows with a value, ``min_value``, ``max_value`` and the percentiles.

    A percentile ``p`` is the smallest value that at least ``p`` percent of the
    values don't exceed. ``percents`` maps its column's name to ``p``. Null
    values count in ``total`` only; a group without values has nulls.
    """
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    has_value = F.col(value).isNotNull()
    upwards = Window.partitionBy(*groups).orderBy(F.asc_nulls_last(value))
    upto = F.sum(F.when(has_value, F.col("_n"))).over(upwards.rowsBetween(Window.unboundedPreceding, 0))
    everything = F.sum(F.when(has_value, F.col("_n"))).over(Window.partitionBy(*groups))
    placed = counts.select(*groups, value, "_n", upto.alias("_upto"), everything.alias("_all"))
    return placed.groupBy(*groups).agg(
        F.sum("_n").alias(total),
        F.coalesce(F.max("_all"), F.lit(0)).cast("bigint").alias(counted),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col(value))).alias(name) for name, p in percents.items()),
    )
