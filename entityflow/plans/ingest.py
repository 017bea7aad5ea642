"""The ingest: crawl landed API responses, normalise records, publish tables.

Every crawl stage is written to the run folder before the next stage reads
it. Responses are not re-fetched by later stages, Spark never recomputes a
stage from the raw log, and a failed run can be inspected stage by stage.
Fetch failures and rejected detail documents are kept as rejects tables
next to the stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.functions.documents import FIELDS, DocumentFields
from entityflow.operators import crawl, sync
from entityflow.plans import refresh
from entityflow.plans.refresh import land, land_bucketed
from entityflow.plans.snapshots import SnapshotStore


@dataclass
class CrawlStages:
    """Landed outputs of one crawl run."""

    responses: DataFrame
    index_urls: DataFrame
    groups: DataFrame
    members: DataFrame
    resolved: DataFrame
    normalised: DataFrame
    records: DataFrame
    fetch_rejects: DataFrame
    rejected_details: DataFrame


def response_buckets(spark: SparkSession) -> int:
    """Buckets of the landed current-responses table: the session's shuffle
    partition count, which the cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def land_responses(fetch_log: DataFrame, work: str, buckets: int | None = None) -> DataFrame:
    """The current response of every url, landed bucketed by url.

    Each crawl stage looks documents up by url, and the buckets spare this
    table a shuffle in every lookup.
    """
    buckets = buckets or response_buckets(fetch_log.sparkSession)
    return land_bucketed(crawl.current_responses(fetch_log), f"{work}/responses", "url", buckets)


def run_crawl(
    fetch_log: DataFrame,
    work: str,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
    fields: DocumentFields = FIELDS,
) -> CrawlStages:
    """Crawl index -> groups -> members -> default variants -> details, landing each stage."""
    return crawl_responses(land_responses(fetch_log, work), work, allowed, fields)


def crawl_responses(
    responses: DataFrame,
    work: str,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
    fields: DocumentFields = FIELDS,
) -> CrawlStages:
    """The crawl over an already landed current-responses table."""
    return follow_links(crawl.index_urls(responses), lambda level, urls: responses, work, allowed, fields)


def follow_links(
    indexes: DataFrame,
    respond: Callable[[str, DataFrame], DataFrame],
    work: str,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
    fields: DocumentFields = FIELDS,
) -> CrawlStages:
    """Crawl from the index urls, landing each stage before the next one begins.

    ``respond`` is given a crawl level and the urls linked there (repeats
    included), and returns a responses table that holds at least the answers to
    them and to all earlier ones.
    """

    def urls(links: DataFrame, column: str) -> DataFrame:
        return links.where(F.col(column).isNotNull()).select(F.col(column).alias("url"))

    responses = respond("index", indexes)
    groups = land(crawl.list_groups(responses, allowed, fields), f"{work}/groups")
    responses = respond("group", urls(groups, "group_url"))
    members = land(crawl.expand_members(groups, responses, fields), f"{work}/members")
    responses = respond("member", urls(members, "member_url"))
    resolved = land(crawl.resolve_default_variants(members, responses, fields), f"{work}/variants")
    responses = respond("detail", urls(resolved, "detail_url"))
    docs = crawl.documents_for(responses, urls(resolved, "detail_url"))
    normalised = land(crawl.normalise_documents(docs, fields), f"{work}/details")
    records = land(crawl.crawl_records(resolved, normalised), f"{work}/records")
    failures = crawl.link_failures(_levels(indexes, groups, members, resolved), responses)
    fetch_rejects = land(failures, f"{work}/rejects/fetch")
    rejected_details = land(crawl.rejected(normalised), f"{work}/rejects/details")
    return CrawlStages(
        responses, indexes, groups, members, resolved, normalised, records, fetch_rejects, rejected_details
    )


CRAWL_LEVELS = ("index", "group", "member", "detail")


def _levels(indexes: DataFrame, groups: DataFrame, members: DataFrame, resolved: DataFrame) -> DataFrame:
    return crawl.level_links(
        {
            "index": (indexes, "url"),
            "group": (groups.where(F.col("group_url").isNotNull()), "group_url"),
            "member": (members, "member_url"),
            "detail": (resolved, "detail_url"),
        }
    )


def links_per_level(stages: CrawlStages) -> DataFrame:
    """``level, url`` of every link that the crawl followed, repeats kept."""
    return _levels(stages.index_urls, stages.groups, stages.members, stages.resolved)


def coverage(stages: CrawlStages) -> DataFrame:
    """Links, documents and records per crawl level."""
    return crawl.coverage(links_per_level(stages), stages.responses, stages.records, CRAWL_LEVELS)


def incoming_records(stages: CrawlStages) -> DataFrame:
    """One record per id: the one whose detail response is newest."""
    records = stages.records.select("id", "name", "tags", "attrs", "fetched_at", "fetch_id")
    return sync.latest_records(records, order=("fetched_at", "fetch_id"))


def ingest(
    spark: SparkSession,
    fetch_log: DataFrame,
    store: SnapshotStore,
    work: str,
    mode: str = "incremental",
    seed: tuple[DataFrame, DataFrame] | None = None,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
) -> int:
    """Crawl, then sync incrementally (default) or refresh fully; returns the snapshot."""
    return publish_crawl(spark, run_crawl(fetch_log, f"{work}/crawl", allowed), store, work, mode, seed)


def publish_crawl(
    spark: SparkSession,
    stages: CrawlStages,
    store: SnapshotStore,
    work: str,
    mode: str = "incremental",
    seed: tuple[DataFrame, DataFrame] | None = None,
) -> int:
    """Publish a crawl's records, synced into the newest snapshot or in place of it; returns the snapshot."""
    latest = incoming_records(stages)
    if mode == "incremental":
        return refresh.incremental_sync(spark, store, latest, seed=seed, work=work)
    if mode == "full":
        return refresh.full_refresh(spark, store, latest, work=work)
    raise ValueError(f"unknown ingest mode {mode!r}")
