"""How the API answered: latency, and throttling with the clients' back-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.functions.times import utc_date
from entityflow.operators.percentiles import exact_percentiles

TOO_MANY_REQUESTS = 429


def fetch_latency(fetch_log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Answer times per stage and UTC day: ``stage, day, attempts, timed, p50_ms, p95_ms, max_ms``.

    Attempts take the stage of the fetch they belong to; those of unknown
    fetches are left out. Unanswered attempts count in ``attempts`` only.
    """
    stages = fetch_log.select("fetch_id", "stage").distinct()
    rows = attempts.join(stages, "fetch_id").select("stage", utc_date("sent_at").alias("day"), "duration_ms")
    found = exact_percentiles(rows, ["stage", "day"], "duration_ms", {"p50_ms": 50, "p95_ms": 95}, "attempts", "timed")
    return found.select("stage", "day", "attempts", "timed", "p50_ms", "p95_ms", F.col("max_value").alias("max_ms"))


def retry_after_seconds(headers: Column) -> Column:
    """The wait that the first ``Retry-After`` header asks for; 0 without one or unless it is 1 to 6 digits."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    named = F.filter(headers, lambda h: F.translate(h["name"], capitals, capitals.lower()) == "retry-after")
    value = F.get(named, 0)["value"]
    return F.when(value.rlike(r"\A[0-9]{1,6}\z"), value.cast("bigint")).otherwise(0)


def rate_limit_backoff(attempts: DataFrame) -> DataFrame:
    """Throttled attempts per UTC day: ``day, limited, retried, early, recovered, longest_wait``.

    ``early`` ones were tried again before the wait that the API asked for had
    ended, counted from the end of its answer. ``recovered`` ones belong to
    fetches whose last attempt succeeded.
    """
    tries = Window.partitionBy("fetch_id").orderBy("attempt")
    last = F.last("status").over(tries.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    linked = attempts.select(
        "sent_at",
        "status",
        F.coalesce("duration_ms", F.lit(0)).alias("ms"),
        retry_after_seconds(F.col("headers")).alias("wait"),
        F.lead("sent_at").over(tries).alias("next_at"),
        last.alias("last_status"),
    )
    limited = linked.where(F.col("status") == TOO_MANY_REQUESTS)
    waited_until = F.unix_micros("sent_at") + F.col("ms") * 1000 + F.col("wait") * 1_000_000
    return limited.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("limited"),
        F.count("next_at").alias("retried"),
        F.count_if(F.unix_micros("next_at") < waited_until).alias("early"),
        F.count_if(F.col("last_status").between(200, 299)).alias("recovered"),
        F.max("wait").alias("longest_wait"),
    )
