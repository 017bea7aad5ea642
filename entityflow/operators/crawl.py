"""Following links through landed API responses: index -> group -> member -> detail.

The fetch log holds every HTTP response that was landed, with repeats and
re-fetches. :func:`current_responses` reduces it to one current response per
url and parses the body once into a VARIANT document; every crawl stage then
reads documents from that table by url.

Each stage works on the *distinct* urls it needs (a semi join against the
current responses), extracts a narrow result per url, and only then joins
back to the link rows, so a document is parsed once however often it is
linked, and repeated links stay repeated as the crawl semantics require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions.documents import (
    FIELDS,
    DocumentFields,
    array_at,
    attribute_map,
    entity_id,
    entity_name,
    field,
    is_json_true,
    joined_tags,
    parse_document,
    path,
    reject_reason,
    typed,
)
from entityflow.operators.percentiles import exact_percentiles
from entityflow.session import keep_repeated_keys

# The group names a default crawl follows: only the first group is loaded.
DEFAULT_GROUPS = ("group-i",)


# ---------------------------------------------------------------- responses


def current_responses(fetch_log: DataFrame) -> DataFrame:
    """One row per url: its latest response and its parsed document.

    Latest is by ``fetched_at`` then ``fetch_id``; landed copies share both
    and are identical, so they need no separate de-duplication. ``max_by``
    is partially aggregated, so a url fetched millions of times still sends
    one candidate per task through the shuffle.
    """
    latest = fetch_log.groupBy("url").agg(*response_aggregates())
    return finish_responses(latest)


def latest_bodies(fetch_log: DataFrame) -> DataFrame:
    """The latest response of every url as it was landed, its body unparsed."""
    return fetch_log.groupBy("url").agg(*response_aggregates()).select("url", "r.*")


def response_aggregates() -> list[F.Column]:
    """Per-url aggregates: the latest response, and whether any fetch was an index fetch."""
    return [
        F.max_by(
            F.struct("stage", "status", "fetch_id", "fetched_at", "body", "error"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("r"),
        F.bool_or(F.col("stage") == "index").alias("listed_as_index"),
    ]


def finish_responses(latest: DataFrame) -> DataFrame:
    """Flatten the per-url aggregates and parse the body of a 2xx response."""
    keep_repeated_keys(latest.sparkSession)
    ok = F.col("r.status").between(200, 299)
    doc = F.when(ok, parse_document(F.col("r.body")))
    return latest.select(
        "url",
        "listed_as_index",
        F.col("r.stage").alias("stage"),
        F.col("r.status").alias("status"),
        F.col("r.fetch_id").alias("fetch_id"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.error").alias("error"),
        doc.alias("doc"),
    ).withColumn("has_document", F.col("doc").isNotNull())


def latest_responses(responses: DataFrame) -> DataFrame:
    """The public view of :func:`current_responses`, without the document."""
    return responses.select("url", "stage", "status", "fetch_id", "fetched_at", "has_document")


def failure_reason() -> F.Column:
    status = F.col("status")
    return (
        F.when(status.isNull(), "no_response")
        .when(~status.between(200, 299), "http_error")
        .otherwise("bad_body")
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Rejects side of fetching: ``url, stage, status, error, reason``."""
    return responses.where(~F.col("has_document")).select(
        "url", "stage", "status", "error", failure_reason().alias("reason")
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Urls without a document per stage and failure reason."""
    return failed_responses(responses).groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("url_count"))


def documents_for(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """``url, doc, fetch_id, fetched_at`` of the given urls that give a document."""
    return (
        responses.where("has_document")
        .join(urls.select("url"), "url", "left_semi")
        .select("url", "doc", "fetch_id", "fetched_at")
    )


# ---------------------------------------------------------------- link stages


def index_urls(responses: DataFrame) -> DataFrame:
    """Distinct urls that were fetched as catalogue indexes."""
    return responses.where("listed_as_index").select("url")


def list_groups(
    responses: DataFrame, allowed: Sequence[str] | None = DEFAULT_GROUPS, fields: DocumentFields = FIELDS
) -> DataFrame:
    """``index_url, position, name, group_url`` per allowed group that an index lists."""
    docs = responses.where(F.col("listed_as_index") & F.col("has_document")).select("url", "doc")
    entries = docs.select(
        F.col("url").alias("index_url"), F.posexplode(array_at(F.col("doc"), path(fields.groups))).alias("position", "e")
    )
    rows = entries.select(
        "index_url",
        F.col("position").cast("int"),
        typed(F.col("e"), path(fields.group_name), "string").alias("name"),
        typed(F.col("e"), path(fields.group_url), "string").alias("group_url"),
    )
    return rows if allowed is None else rows.where(F.col("name").isin(*allowed))


def member_links(doc: F.Column, fields: DocumentFields = FIELDS) -> F.Column:
    """The member urls of a group document; null when it has no list or any member lacks a url."""
    members = array_at(doc, path(fields.members))
    urls = F.transform(members, lambda m: typed(m, path(fields.member_url), "string"))
    return F.when(members.isNotNull() & F.forall(urls, lambda u: u.isNotNull()), urls)


def group_members(responses: DataFrame, group_urls: DataFrame, fields: DocumentFields = FIELDS) -> DataFrame:
    """``url, member_urls`` per group document; null when any member lacks a url."""
    docs = documents_for(responses, group_urls)
    return docs.select("url", member_links(F.col("doc"), fields).alias("member_urls"))


def expand_members(groups: DataFrame, responses: DataFrame, fields: DocumentFields = FIELDS) -> DataFrame:
    """``group_url, position, member_url`` for every listed group; repeats kept."""
    links = groups.where(F.col("group_url").isNotNull()).select("group_url")
    members = group_members(responses, links.select(F.col("group_url").alias("url")), fields).where(
        F.col("member_urls").isNotNull()
    )
    joined = links.join(members.withColumnRenamed("url", "group_url"), "group_url", "inner")
    return joined.select("group_url", F.posexplode("member_urls").alias("position", "member_url")).select(
        "group_url", F.col("position").cast("int"), "member_url"
    )


def default_detail_link(doc: F.Column, fields: DocumentFields = FIELDS) -> F.Column:
    """The detail url of a member document's first default variant; null without one."""
    variants = array_at(doc, path(fields.variants))
    defaults = F.filter(variants, lambda v: is_json_true(field(v, path(fields.is_default))))
    return typed(F.get(defaults, 0), path(fields.variant_entity, fields.detail_url), "string")


def default_variant_urls(responses: DataFrame, member_urls: DataFrame, fields: DocumentFields = FIELDS) -> DataFrame:
    """``member_url, detail_url``: the entity link of each member's first default variant."""
    docs = documents_for(responses, member_urls)
    detail = default_detail_link(F.col("doc"), fields)
    return docs.select(F.col("url").alias("member_url"), detail.alias("detail_url")).where(
        F.col("detail_url").isNotNull()
    )


def resolve_default_variants(members: DataFrame, responses: DataFrame, fields: DocumentFields = FIELDS) -> DataFrame:
    """``group_url, position, member_url, detail_url`` for members with a default link."""
    resolved = default_variant_urls(responses, members.select(F.col("member_url").alias("url")), fields)
    return members.join(resolved, "member_url", "inner").select("group_url", "position", "member_url", "detail_url")


# ---------------------------------------------------------------- details


def normalise_documents(docs: DataFrame, fields: DocumentFields = FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Validate detail documents: ``url, fetch_id, fetched_at, reason, id, name, tags, attrs`` and the columns to ``keep``.

    ``reason`` is null for an accepted record; otherwise the record fields are
    meaningless and the row belongs to the quarantine side.
    """
    doc = F.col("doc")
    return docs.select(
        "url",
        "fetch_id",
        "fetched_at",
        reject_reason(doc, fields).alias("reason"),
        entity_id(doc, fields).alias("id"),
        entity_name(doc, fields).alias("name"),
        joined_tags(doc, fields=fields).alias("tags"),
        attribute_map(doc, fields).alias("attrs"),
        *keep,
    )


def detail_documents(responses: DataFrame) -> DataFrame:
    """Documents of every url whose current response is a detail."""
    return responses.where(F.col("has_document") & (F.col("stage") == "detail")).select(
        "url", "doc", "fetch_id", "fetched_at"
    )


def accepted(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reason").isNull()).select("url", "id", "name", "tags", "attrs")


def rejected(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reason").isNotNull()).select("url", "reason")


def crawl_records(resolved: DataFrame, normalised: DataFrame) -> DataFrame:
    """One record per resolved member link whose detail gives an accepted record.

    Carries the detail response's ``fetched_at`` and ``fetch_id`` so that a
    load can pick the newest record when one id is reached by several urls.
    """
    good = normalised.where(F.col("reason").isNull()).select(
        F.col("url").alias("detail_url"), "id", "name", "tags", "attrs", "fetched_at", "fetch_id"
    )
    return resolved.join(good, "detail_url", "inner").select(
        "group_url", "position", "member_url", "detail_url", "id", "name", "tags", "attrs", "fetched_at", "fetch_id"
    )


RECORD_COLUMNS = ("group_url", "position", "member_url", "detail_url", "id", "name", "tags", "attrs")


def repeated_ids(records: DataFrame) -> DataFrame:
    """Ids reached by more than one crawl row, with their distinct detail urls."""
    return (
        records.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("detail_url").alias("detail_urls"))
        .where(F.col("occurrences") > 1)
    )


def group_sizes(responses: DataFrame) -> DataFrame:
    """Every group named by any index with its member count (null when unusable)."""
    rows = list_groups(responses, allowed=None).where(F.col("group_url").isNotNull())
    firsts = rows.groupBy("index_url", "group_url").agg(F.min_by("name", "position").alias("name"))
    members = group_members(responses, firsts.select(F.col("group_url").alias("url")))
    counts = members.select(
        F.col("url").alias("group_url"),
        F.when(F.col("member_urls").isNotNull(), F.size("member_urls")).cast("bigint").alias("member_count"),
    )
    return firsts.join(counts, "group_url", "left").select("index_url", "name", "group_url", "member_count")


def group_loads(groups: DataFrame, members: DataFrame, resolved: DataFrame, records: DataFrame) -> DataFrame:
    """What each listed group loads: ``index_url, position, name, group_url, members, details, records, attribute_rows``.

    Takes the outputs of one crawl. Every listing of a group keeps its row, with
    zeros when its document gave nothing. The stages hold a group's links once
    per listing, so a group's counts are divided by its listings. They are
    summed before the join, and a group with most of the members is no hot task.
    """
    one, none = F.lit(1), F.lit(0)
    counts = ("members", "details", "records", "attribute_rows")

    def measured(rows: DataFrame, *values: F.Column) -> DataFrame:
        return rows.select("group_url", *(v.cast("bigint").alias(c) for v, c in zip(values, counts, strict=True)))

    steps = measured(members, one, none, none, none).unionByName(measured(resolved, none, one, none, none))
    steps = steps.unionByName(measured(records, none, none, one, F.size("attrs")))
    totals = steps.groupBy("group_url").agg(*(F.sum(c).alias(c) for c in counts))
    listings = groups.groupBy("group_url").agg(F.count(one).alias("_listings"))
    per_listing = totals.join(listings, "group_url").select(
        "group_url", *((F.expr(f"{c} div _listings")).alias(c) for c in counts)
    )
    return groups.join(per_listing, "group_url", "left").select(
        "index_url", "position", "name", "group_url", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts)
    )


def level_links(levels: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``level, url`` rows of every crawl level, repeats kept."""
    parts = [links.select(F.lit(level).alias("level"), F.col(col).alias("url")) for level, (links, col) in levels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def urls_to_retry(links: DataFrame, responses: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Linked urls without a document, as work for the next fetch: ``level, url, reason, links, fetches``.

    ``links`` counts the links that the failure costs, ``fetches`` how often the
    url was fetched so far. Links are counted before they meet the responses,
    and only the failed urls' fetches are counted.
    """
    wanted = links.groupBy("level", "url").agg(F.count(F.lit(1)).alias("links"))
    current = responses.select("url", "status", "has_document")
    lost = wanted.join(current, "url", "left").where(~F.coalesce("has_document", F.lit(False)))
    fetched = fetch_log.select("url", "fetch_id").join(lost.select("url"), "url", "left_semi").distinct()
    fetches = fetched.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    reason = F.when(F.col("has_document").isNull(), "never_fetched").otherwise(failure_reason())
    return lost.join(fetches, "url", "left").select(
        "level", "url", reason.alias("reason"), "links", F.coalesce("fetches", F.lit(0).cast("bigint")).alias("fetches")
    )


def freshness(links: DataFrame, responses: DataFrame, fetch_log: DataFrame, levels: Sequence[str]) -> DataFrame:
    """How old the responses behind a crawl are: ``level, urls, min_age, p50_age, p90_age, max_age``, in seconds.

    The age of a url is the time from its current response to the newest fetch
    of the whole log. Every level has a row, with nulls when it has no document.
    """
    used = links.distinct().join(responses.where("has_document").select("url", "fetched_at"), "url")
    newest = fetch_log.agg(F.max("fetched_at").alias("_newest"))
    every_level = links.sparkSession.createDataFrame([(level,) for level in levels], "level string")
    # Both small sides have a fixed number of rows: one, and one for each level.
    seconds = F.floor((F.unix_micros("_newest") - F.unix_micros("fetched_at")) / 1_000_000)
    ages = used.join(F.broadcast(newest), F.col("fetched_at") <= F.col("_newest")).select("level", seconds.alias("age"))
    found = exact_percentiles(ages, ["level"], "age", {"p50_age": 50, "p90_age": 90}, total="urls")
    return every_level.join(found, "level", "left").select(
        "level",
        F.coalesce("urls", F.lit(0).cast("bigint")).alias("urls"),
        F.col("min_value").alias("min_age"),
        "p50_age",
        "p90_age",
        F.col("max_value").alias("max_age"),
    )


def unreached_entities(entities: DataFrame, reached: DataFrame, answering: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored entities that no crawled record has: ``id, name, tags, answering, last_seen``.

    ``reached`` are the crawled records, ``answering`` the records of all current
    detail documents (linked or not), and ``seen`` those of all older ones too.
    """
    lost = entities.select("id", "name", "tags").join(reached.select("id"), "id", "left_anti")
    history = seen.groupBy("id").agg(F.max("fetched_at").alias("last_seen"))
    current = answering.select("id").distinct().withColumn("_answers", F.lit(True))
    joined = lost.join(history, "id", "left").join(current, "id", "left")
    return joined.select("id", "name", "tags", F.coalesce("_answers", F.lit(False)).alias("answering"), "last_seen")


def link_failures(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Links (``level, url``) whose url gives no document: the fetch rejects of a crawl.

    One join of all levels' links against the responses table.
    """
    r = responses.select("url", "stage", "status", "error", "has_document")
    j = links.join(r, "url", "left")
    reason = F.when(F.col("has_document").isNull(), "not_fetched").otherwise(failure_reason())
    return j.where(~F.coalesce(F.col("has_document"), F.lit(False))).select(
        "level", "url", "stage", "status", "error", reason.alias("reason")
    )


def coverage(
    links: DataFrame, responses: DataFrame, records: DataFrame, levels: Sequence[str], record_level: str = "detail"
) -> DataFrame:
    """One row per level: links, links that give a document, and (at ``record_level``) records.

    Levels come from a fixed literal list, so a level without links still
    reports zeros; the per-level counts and the record count are one-row-per-
    level aggregates, so the final joins are against tiny inputs.
    """
    spark = links.sparkSession
    r = responses.select("url", "has_document")
    per_level = links.join(r, "url", "left").groupBy("level").agg(
        F.count(F.lit(1)).alias("_links"),
        F.count_if(F.coalesce(F.col("has_document"), F.lit(False))).alias("_documents"),
    )
    n = records.agg(F.count(F.lit(1)).alias("_records")).select(F.lit(record_level).alias("level"), "_records")
    all_levels = spark.createDataFrame([(lv,) for lv in levels], "level string")
    joined = all_levels.join(per_level, "level", "left").join(n, "level", "left")
    return joined.select(
        "level",
        F.coalesce("_links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("_documents", F.lit(0)).cast("bigint").alias("documents"),
        F.when(F.col("level") == record_level, F.coalesce("_records", F.lit(0))).cast("bigint").alias("records"),
    )
