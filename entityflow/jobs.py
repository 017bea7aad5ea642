"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads ``stored_entities``, ``stored_stats``, ``record_feed`` or
``fetch_log`` from ``<folder>/<name>.parquet`` with an explicit schema and
returns a DataFrame; nothing is collected to the driver. Jobs that publish
tables or land intermediate stages write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow import schemas
from entityflow.operators import analytics, crawl, fields, history, predict, quality, requests, similar, sync, unbeaten
from entityflow.plans import changes as plans_changes
from entityflow.plans import ingest, live, refresh, repair, report
from entityflow.plans.snapshots import SnapshotStore
from entityflow.session import run_folder
from entityflow.sources import http, tables
from entityflow.streaming import feed, fetches


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_entities(spark, folder), tables.read_attributes(spark, folder)


def _stored_or_empty(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored tables, or empty typed ones where a table does not exist yet."""
    return tables.read_or_empty(spark, folder, tables.STORED_ENTITIES, schemas.ENTITIES), tables.read_or_empty(
        spark, folder, tables.STORED_STATS, schemas.ATTRIBUTES
    )


# ---------------------------------------------------------------- analytics


def count_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per exact tag combination string."""
    return analytics.count_by_tags(tables.read_entities(spark, folder))


def count_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entities per normalised single tag."""
    return analytics.count_by_tag(tables.read_entities(spark, folder))


def count_by_tag_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entities per single tag, empty pieces tested before trimming."""
    return analytics.count_by_tag_lateral(tables.read_entities(spark, folder))


def approx_count_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct entities per single tag."""
    return analytics.approx_count_by_tag(tables.read_entities(spark, folder))


def top_tag_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Tag combination strings shared by the most entities."""
    return analytics.top_tag_combinations(tables.read_entities(spark, folder))


def split_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised single tags of every entity with their positions."""
    return analytics.split_tags(tables.read_entities(spark, folder))


def entity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute total of every entity that has attributes."""
    return analytics.entity_totals(*_stored(spark, folder))


def entity_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Top value and top focus value of every entity that has attributes."""
    return analytics.entity_top_values(*_stored(spark, folder))


def label_dominant(spark: SparkSession, folder: str) -> DataFrame:
    """Dominance label of every entity that has attributes."""
    return analytics.label_dominant(*_stored(spark, folder))


def rank_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by attribute total within each exact tag combination."""
    return analytics.rank_by_tags(*_stored(spark, folder))


def rank_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by attribute total within each single tag."""
    return analytics.rank_by_tag(*_stored(spark, folder))


def top_k_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-ranked entities of every single tag, ties kept."""
    return analytics.top_k_per_tag(*_stored(spark, folder), k=3)


def top_dominant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tag combinations with the most dominant entities."""
    return analytics.top_dominant_groups(*_stored(spark, folder))


def top_dominant_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Single tags with the most dominant entities."""
    return analytics.top_dominant_tags(*_stored(spark, folder))


def dominant_count_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Participating and dominant entities per single tag."""
    return analytics.dominant_count_per_tag(*_stored(spark, folder))


def approx_total_quantiles_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of entity totals per single tag."""
    return analytics.approx_total_quantiles_per_tag(*_stored(spark, folder))


def tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities that carry both tags, for every pair of single tags."""
    return analytics.tag_pair_counts(tables.read_entities(spark, folder))


def entity_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per stored entity, written as a table for reports and exports."""
    return refresh.land(analytics.entity_sheet(*_stored(spark, folder)), f"{run_folder(spark, 'entity_sheet')}/sheet")


def unbeaten_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Per single tag, the entities that no other outclasses in all six attributes."""
    return unbeaten.unbeaten_per_tag(*_stored(spark, folder))


def similar_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar others of every entity, by the differences of its six attributes."""
    return similar.similar_entities(*_stored(spark, folder), _land_in(run_folder(spark, "similar_entities")))


# ---------------------------------------------------------------- feed and sync


def _latest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed reduced to one record per id, checkpointed: most sync steps read it twice."""
    return sync.latest_records(tables.read_records(spark, folder)).checkpoint()


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The latest whole feed record of every entity id."""
    return _latest_feed(spark, folder)


def unpivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed record's attribute map as long rows."""
    return sync.unpivot_attributes(tables.read_records(spark, folder))


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The entity table after replacing fed entities' rows."""
    return sync.upsert_entities(tables.read_entities(spark, folder), _latest_feed(spark, folder))


def upsert_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute table after inserting or replacing fed values."""
    return sync.upsert_attributes(tables.read_attributes(spark, folder), _latest_feed(spark, folder))


def stale_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored attribute keys that fed entities no longer carry."""
    return sync.stale_attributes(tables.read_attributes(spark, folder), _latest_feed(spark, folder))


def delete_stale_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute table without the stale keys."""
    return sync.delete_stale_attributes(tables.read_attributes(spark, folder), _latest_feed(spark, folder))


def sync_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute table after the scoped sync of the feed."""
    return sync.sync_attributes(tables.read_attributes(spark, folder), _latest_feed(spark, folder))


def entity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Added, changed or unchanged, for every fed entity."""
    e, a = _stored(spark, folder)
    return sync.entity_changes(e, a, _latest_feed(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and id range of one incremental sync of the feed."""
    return sync.load_summary(tables.read_attributes(spark, folder), _latest_feed(spark, folder))


def sync_feed_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the incrementally synced tables and describe them per id."""
    work = run_folder(spark, "sync_feed_incremental")
    store = SnapshotStore(spark, f"{work}/tables")
    refresh.incremental_sync(spark, store, _latest_feed(spark, folder), seed=_stored_or_empty(spark, folder), work=work)
    return sync.table_state(*store.read())


def full_refresh_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish tables holding only the feed's latest records and describe them per id."""
    work = run_folder(spark, "full_refresh_from_feed")
    store = SnapshotStore(spark, f"{work}/tables")
    refresh.full_refresh(spark, store, _latest_feed(spark, folder), work=work)
    return sync.table_state(*store.read())


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six report queries on the stored tables."""
    summary, _ = report.run_report(spark, *_stored(spark, folder))
    return summary


def analytics_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six report queries on the incrementally synced tables."""
    work = run_folder(spark, "analytics_after_sync")
    store = SnapshotStore(spark, f"{work}/tables")
    refresh.incremental_sync(spark, store, _latest_feed(spark, folder), seed=_stored_or_empty(spark, folder), work=work)
    summary, _ = report.run_report(spark, *store.read())
    return summary


def dominant_changes_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose dominance label the incremental sync changes."""
    e, a = _stored(spark, folder)
    return plans_changes.dominant_changes(e, a, _latest_feed(spark, folder))


# ---------------------------------------------------------------- table quality


def key_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored entity id paired with every known attribute name."""
    return quality.key_grid(*_stored(spark, folder))


def orphan_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute rows without an entity row."""
    return quality.orphan_attributes(*_stored(spark, folder))


def entities_without_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Entity rows without any attribute row."""
    return quality.entities_without_attributes(*_stored(spark, folder))


def missing_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Expected attributes each entity lacks."""
    return quality.missing_attributes(*_stored(spark, folder))


def validate_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the six storage checks."""
    return quality.validate_stored_tables(*_stored(spark, folder))


# ---------------------------------------------------------------- crawl


def _fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_fetch_log(spark, folder)


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current response of every fetched url and whether it is a usable document."""
    return crawl.latest_responses(crawl.current_responses(_fetch_log(spark, folder)))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Urls without a document per stage and reason; the failed responses are landed as rejects."""
    work = run_folder(spark, "fetch_failures")
    responses = ingest.land_responses(_fetch_log(spark, folder), work)
    rejects = refresh.land(crawl.failed_responses(responses), f"{work}/rejects")
    return rejects.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("url_count"))


def list_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-listed groups named by the catalogue indexes."""
    log = _fetch_log(spark, folder)
    return crawl.list_groups(crawl.current_responses(log))


def expand_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member links of every allowed group."""
    log = _fetch_log(spark, folder)
    responses = ingest.land_responses(log, run_folder(spark, "expand_members"))
    return crawl.expand_members(crawl.list_groups(responses), responses)


def resolve_default_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Detail link of the first default variant of every member link."""
    log = _fetch_log(spark, folder)
    work = run_folder(spark, "resolve_default_variants")
    responses = ingest.land_responses(log, work)
    members = refresh.land(crawl.expand_members(crawl.list_groups(responses), responses), f"{work}/members")
    return crawl.resolve_default_variants(members, responses)


def _normalised_details(spark: SparkSession, folder: str, job: str) -> DataFrame:
    work = run_folder(spark, job)
    responses = ingest.land_responses(_fetch_log(spark, folder), work)
    normalised = refresh.land(crawl.normalise_documents(crawl.detail_documents(responses)), f"{work}/details")
    refresh.land(crawl.rejected(normalised), f"{work}/rejects")
    return normalised


def normalize_details(spark: SparkSession, folder: str) -> DataFrame:
    """Validated records of every fetched detail document."""
    return crawl.accepted(_normalised_details(spark, folder, "normalize_details"))


def rejected_details(spark: SparkSession, folder: str) -> DataFrame:
    """Detail documents that fail validation, with the first failed rule."""
    return crawl.rejected(_normalised_details(spark, folder, "rejected_details"))


def _crawl(spark: SparkSession, folder: str, job: str, allowed=crawl.DEFAULT_GROUPS) -> ingest.CrawlStages:
    return ingest.run_crawl(_fetch_log(spark, folder), run_folder(spark, job), allowed)


def crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records reached by crawling the allowed groups."""
    return _crawl(spark, folder, "crawl_records").records.select(*crawl.RECORD_COLUMNS)


def crawl_records_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records reached by crawling every group of every index."""
    return _crawl(spark, folder, "crawl_records_all_groups", allowed=None).records.select(*crawl.RECORD_COLUMNS)


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Links, documents and records per crawl level."""
    return ingest.coverage(_crawl(spark, folder, "crawl_coverage"))


def repeated_crawl_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids a crawl reaches more than once."""
    return crawl.repeated_ids(_crawl(spark, folder, "repeated_crawl_ids").records)


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every group named by any index with its member count."""
    log = _fetch_log(spark, folder)
    responses = ingest.land_responses(log, run_folder(spark, "group_sizes"))
    return crawl.group_sizes(responses)


def _ingest(spark: SparkSession, folder: str, job: str, mode: str) -> SnapshotStore:
    work = run_folder(spark, job)
    store = SnapshotStore(spark, f"{work}/tables")
    seed = _stored_or_empty(spark, folder) if mode == "incremental" else None
    ingest.ingest(spark, _fetch_log(spark, folder), store, work, mode=mode, seed=seed)
    return store


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl, sync incrementally into the stored tables, describe the result per id."""
    return sync.table_state(*_ingest(spark, folder, "ingest_incremental", "incremental").read())


def ingest_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl, replace both tables, describe the result per id."""
    return sync.table_state(*_ingest(spark, folder, "ingest_full_refresh", "full").read())


def ingest_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load summary of one incremental crawl ingest."""
    return _ingest(spark, folder, "ingest_load_summary", "incremental").read_summary()


def _land_in(work: str):
    return lambda df, name: refresh.land(df, f"{work}/{name}")


def ingest_live(spark: SparkSession, folder: str) -> DataFrame:
    """Request documents link by link from the index urls on, sync their records, describe the result per id.

    The landed responses answer in the network's place; the crawl is told only
    the index urls.
    """
    work = run_folder(spark, "ingest_live")
    log = _fetch_log(spark, folder)
    latest = refresh.land_bucketed(crawl.latest_bodies(log), f"{work}/api", "url", ingest.response_buckets(spark))
    store = SnapshotStore(spark, f"{work}/tables")
    index_urls = log.where(F.col("stage") == "index").select("url")
    live.ingest_live(index_urls, store, work, seed=_stored_or_empty(spark, folder), api=http.landed_api(latest))
    return sync.table_state(*store.read())


def load_summary_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Members, details, records and attribute rows that every listed group loads, failed groups included."""
    stages = _crawl(spark, folder, "load_summary_per_group", allowed=None)
    return crawl.group_loads(stages.groups, stages.members, stages.resolved, stages.records)


def group_strength(spark: SparkSession, folder: str) -> DataFrame:
    """All listed groups compared by the attribute totals and dominance of their entities."""
    stages = _crawl(spark, folder, "group_strength", allowed=None)
    return analytics.group_strength(stages.groups, stages.records, ingest.incoming_records(stages))


def urls_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Linked urls that gave the crawl no document, with the reason and the links lost."""
    stages = _crawl(spark, folder, "urls_to_retry")
    return crawl.urls_to_retry(ingest.links_per_level(stages), stages.responses, _fetch_log(spark, folder))


def crawl_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Ages of the responses that the crawl used, per crawl level."""
    stages = _crawl(spark, folder, "crawl_freshness")
    links = ingest.links_per_level(stages)
    return crawl.freshness(links, stages.responses, _fetch_log(spark, folder), ingest.CRAWL_LEVELS)


def unreached_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entities that a crawl of all groups no longer reaches, and when their page last answered."""
    work = run_folder(spark, "unreached_entities")
    stages = ingest.run_crawl(_fetch_log(spark, folder), work, allowed=None)
    checked = crawl.normalise_documents(crawl.detail_documents(stages.responses))
    current = crawl.accepted(refresh.land(checked, f"{work}/current_details"))
    seen = history.detail_records(_fetch_log(spark, folder), _land_in(work))
    return crawl.unreached_entities(tables.read_entities(spark, folder), stages.records, current, seen)


def repair_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the stored tables' gaps from landed detail documents, publish both, and describe them per id."""
    work = run_folder(spark, "repair_stored_tables")
    store = SnapshotStore(spark, f"{work}/tables")
    responses = ingest.land_responses(_fetch_log(spark, folder), work)
    checked = refresh.land(crawl.normalise_documents(crawl.detail_documents(responses)), f"{work}/details")
    repair.repair_tables(spark, store, checked.where("reason is null"), work, seed=_stored_or_empty(spark, folder))
    return sync.table_state(*store.read())


# ---------------------------------------------------------------- history and requests


def document_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the documents of each stage have held, with its types and when each was seen."""
    return fields.document_fields(_fetch_log(spark, folder), _land_in(run_folder(spark, "document_fields")))


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every detail record, with the time it held and the responses that showed it."""
    land = _land_in(run_folder(spark, "record_history"))
    return history.record_versions(history.detail_records(_fetch_log(spark, folder), land), land)


def compact_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The response log without fetches that brought nothing new, written as a table that crawls can read in its place."""
    land = _land_in(run_folder(spark, "compact_fetch_log"))
    return land(history.compact(_fetch_log(spark, folder), land), "fetch_log.parquet")


def report_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Entities and dominant entities per tag combination at the end of every month with a fetch."""
    land = _land_in(run_folder(spark, "report_by_month"))
    log = _fetch_log(spark, folder)
    records = history.records_by_month(land(history.monthly_responses(log), "responses"), land)
    return history.report_by_month(records, history.months_fetched(log), analytics.map_is_dominant(F.col("attrs")))


def fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 95th percentile and maximum of the API's answer times per stage and day."""
    return requests.fetch_latency(_fetch_log(spark, folder), tables.read_fetch_attempts(spark, folder))


def rate_limit_backoff(spark: SparkSession, folder: str) -> DataFrame:
    """Throttled requests per day, and whether clients waited as told and recovered."""
    return requests.rate_limit_backoff(tables.read_fetch_attempts(spark, folder))


# ---------------------------------------------------------------- streaming


def stream_dedup_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch landed once from the response stream."""
    work = run_folder(spark, "stream_dedup_fetches")
    return fetches.dedup_fetches(spark, folder, f"{work}/fetches", f"{work}/checkpoint")


def stream_fetch_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fetches per hour, stage and status from the response stream."""
    work = run_folder(spark, "stream_fetch_status_hourly")
    return fetches.fetch_status_hourly(spark, folder, f"{work}/counts", f"{work}/checkpoint")


def stream_crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl records kept current from the response stream."""
    work = run_folder(spark, "stream_crawl_records")
    return fetches.crawl_stream(spark, folder, f"{work}/crawl", f"{work}/checkpoint")


def stream_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per tag over the latest records of the feed stream."""
    work = run_folder(spark, "stream_tag_counts")
    current = feed.latest_changelog(spark, folder, f"{work}/changelog", f"{work}/checkpoint")
    return feed.tag_counts(current)


def stream_dominant_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Current dominance label of every fed id from the feed stream."""
    work = run_folder(spark, "stream_dominant_labels")
    current = feed.latest_changelog(spark, folder, f"{work}/changelog", f"{work}/checkpoint")
    return feed.dominant_labels(current)


def stream_sync_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tables after applying the feed stream batch by batch."""
    work = run_folder(spark, "stream_sync_feed")
    store = SnapshotStore(spark, f"{work}/tables")
    return feed.sync_stream(spark, folder, store, f"{work}/checkpoint", seed=_stored_or_empty(spark, folder))


# ---------------------------------------------------------------- prediction


def predict_primary_tag(spark: SparkSession, folder: str) -> DataFrame:
    """First-tag predictions for every entity with attributes, with the held-out split marked."""
    return predict.train_and_score(*_stored(spark, folder)).scored


def attribute_profile_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Per single tag and expected attribute: entities, mean, min and max value."""
    return analytics.attribute_profile_per_tag(*_stored(spark, folder))


def count_by_tag_set(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per normalised tag set, whatever the order, case or repeats of the tags."""
    return analytics.count_by_tag_set(tables.read_entities(spark, folder))
