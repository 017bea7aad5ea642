"""The analytics report: six questions over the entity and attribute tables.

The report aggregates the attribute table once into a checkpointed
per-entity table, builds all six result DataFrames on it, then counts their
rows in one Spark job (a union of six global counts). If that job fails, the
queries are counted one by one in report order; the failing one is logged
and the rest are skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators import analytics

log = logging.getLogger(__name__)

# The report's queries, in the order they run. The second argument returns the
# shared per-entity table, built on first use, so the attribute table is
# aggregated once for the four queries that need it.
REPORT_QUERIES: dict[str, Callable[[DataFrame, Callable[[], DataFrame]], DataFrame]] = {
    "count_by_tags": lambda e, p: analytics.count_by_tags(e),
    "count_by_tag": lambda e, p: analytics.count_by_tag(e),
    "rank_by_tags": lambda e, p: analytics.rank_by_tags_of(p()),
    "rank_by_tag": lambda e, p: analytics.rank_by_tag_of(p()),
    "label_dominant": lambda e, p: analytics.label_dominant_of(p()),
    "top_dominant_groups": lambda e, p: analytics.top_dominant_groups_of(p()),
}


def report_results(entities: DataFrame, attributes: DataFrame) -> dict[str, DataFrame]:
    """The result DataFrames in report order; a query that fails to build is
    logged and the remaining ones are skipped."""
    shared: list[DataFrame] = []

    def per_entity() -> DataFrame:
        if not shared:
            shared.append(analytics.participants(entities, attributes).checkpoint())
        return shared[0]

    results: dict[str, DataFrame] = {}
    for name, build in REPORT_QUERIES.items():
        try:
            results[name] = build(entities, per_entity)
        except Exception:
            log.exception("query %s failed; skipping the remaining queries", name)
            break
    return results


def _counts_one_job(results: dict[str, DataFrame]) -> list[tuple[str, int]]:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("query"), "row_count") for n, df in results.items()]
    if not parts:
        return []
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["query"]: r["row_count"] for r in union.collect()}
    return [(n, got[n]) for n in results]


def _counts_in_turn(results: dict[str, DataFrame]) -> list[tuple[str, int]]:
    out = []
    for name, df in results.items():
        try:
            out.append((name, df.count()))
        except Exception:
            log.exception("query %s failed; skipping the remaining queries", name)
            break
    return out


def run_report(spark: SparkSession, entities: DataFrame, attributes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the report; returns ``(query, row_count)`` rows and the six results."""
    results = report_results(entities, attributes)
    try:
        counts = _counts_one_job(results)
    except Exception:
        log.exception("report job failed; counting the queries one by one")
        counts = _counts_in_turn(results)
    for name, n in counts:
        log.info("%s returned %d rows", name, n)
    if any(name == "top_dominant_groups" for name, _ in counts):
        for row in results["top_dominant_groups"].toLocalIterator():
            log.info("top dominant group: %s", row.asDict())
    summary = spark.createDataFrame(counts, "query string, row_count bigint")
    return summary, results
