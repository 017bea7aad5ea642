"""Crawling and ingesting an API by requests: each level's urls are known only from the level before.

A crawl starts from its index urls, requests them, reads the links in the
answers, requests those, and so on. The API is whatever answers a table of
urls: the network (:func:`entityflow.sources.http.http_api`) or responses that
were landed earlier (:func:`entityflow.sources.http.landed_api`). Every answer is
landed before it is read, so no url is requested twice, and a crawl over the
landed log of a live crawl gives the same records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow import schemas
from entityflow.functions.documents import FIELDS, DocumentFields
from entityflow.operators import crawl
from entityflow.plans.ingest import CrawlStages, follow_links, publish_crawl
from entityflow.plans.refresh import land
from entityflow.plans.snapshots import SnapshotStore
from entityflow.sources.http import Requester, http_api


def _request(urls: DataFrame, stage: str, path: str, api: Requester) -> DataFrame:
    """The answers to ``urls``, landed with the columns of a fetch log."""
    answers = api(urls).withColumns({"stage": F.lit(stage), "landed_at": F.current_timestamp()})
    return land(answers.select(*schemas.FETCH_LOG.names), path)


def fetch_urls_live(spark: SparkSession, urls: DataFrame, work: str, api: Requester | None = None) -> DataFrame:
    """Request the distinct ``urls`` and land the answers as a fetch log under ``work``."""
    return _request(urls.select("url").distinct(), "fetch", f"{work}/fetch_log/fetch", api or http_api())


def crawl_live(
    index_urls: DataFrame,
    work: str,
    api: Requester | None = None,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
    fields: DocumentFields = FIELDS,
) -> CrawlStages:
    """Index, groups, members, default variants and details, each requested, landed and read in turn.

    ``index_urls`` (column ``url``) is all that the crawl is told; it requests
    nothing but these and the urls that links reach, each once. A failed request
    drops only what hangs on it. The answers of each level are under
    ``<work>/fetch_log/<level>``, the links and rejects beside them.
    """
    api = api or http_api()
    answered: list[DataFrame] = []

    def respond(level: str, links: DataFrame) -> DataFrame:
        urls = links.select("url").distinct()
        for earlier in answered:
            urls = urls.join(earlier.select("url"), "url", "left_anti")
        log = _request(urls, level, f"{work}/fetch_log/{level}", api)
        answer = F.struct("stage", "status", "fetch_id", "fetched_at", "body", "error").alias("r")
        parsed = crawl.finish_responses(log.select("url", F.lit(level == "index").alias("listed_as_index"), answer))
        answered.append(land(parsed, f"{work}/responses/{level}"))
        return reduce(DataFrame.unionByName, answered)

    return follow_links(index_urls.select("url").distinct(), respond, work, allowed, fields)


@dataclass
class LiveIngest:
    """What one ingest did: the published snapshot, the crawl's landed stages and the rows loaded per group."""

    snapshot: int
    stages: CrawlStages
    loads: DataFrame


def ingest_live(
    index_urls: DataFrame,
    store: SnapshotStore,
    work: str,
    mode: str = "incremental",
    seed: tuple[DataFrame, DataFrame] | None = None,
    api: Requester | None = None,
    allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS,
    fields: DocumentFields = FIELDS,
) -> LiveIngest:
    """Crawl the API, normalise its records and publish both tables as one new snapshot."""
    stages = crawl_live(index_urls, f"{work}/crawl", api, allowed, fields)
    loads = land(crawl.group_loads(stages.groups, stages.members, stages.resolved, stages.records), f"{work}/loads")
    snapshot = publish_crawl(index_urls.sparkSession, stages, store, work, mode, seed)
    return LiveIngest(snapshot, stages, loads)
