"""What the API said over time: versions of every record, and links with the time they held.

The fetch log keeps every response, so any past state can be told from it.
:func:`record_versions` finds the runs of equal records among each url's
responses. :func:`monthly_responses` keeps only the responses that were current
at the end of some month, with the months in which each held, and
:func:`records_by_month` follows links through them: a link and the document
behind it meet in the months they share. So a document is parsed once, however
many months it stayed current, and no month needs a crawl of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.functions.documents import FIELDS, DocumentFields, array_at, parse_document, path, typed
from entityflow.functions.times import utc_month
from entityflow.operators import crawl
from entityflow.session import keep_repeated_keys

Land = Callable[[DataFrame, str], DataFrame]


def detail_records(fetch_log: DataFrame, land: Land, fields: DocumentFields = FIELDS) -> DataFrame:
    """``url, fetch_id, fetched_at, id, name, tags, attrs`` of every detail response that makes a record.

    Older responses count like current ones; landed copies are kept. The checked
    documents are landed before the accepted ones are picked: Spark would
    otherwise parse a body anew for every rule it is checked by.
    """
    keep_repeated_keys(fetch_log.sparkSession)
    answered = fetch_log.where((F.col("stage") == "detail") & F.col("status").between(200, 299))
    docs = answered.select("url", "fetch_id", "fetched_at", parse_document(F.col("body")).alias("doc"))
    checked = land(crawl.normalise_documents(docs, fields), "checked_details")
    return checked.where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------- versions


def record_versions(records: DataFrame, land: Land) -> DataFrame:
    """Runs of equal records per url: ``url, version, id, name, tags, attrs, valid_from, valid_to, fetches``.

    Takes the rows of :func:`detail_records`. A url's rows are dealt by time
    over the tasks, so a url with a large share of all responses is not sorted in
    one of them. Each task finds the changes within its slice. What is left to
    settle is one row per url and slice: whether the record changed between two
    slices, and how many versions and responses came before. ``land`` writes a
    table and reads it back; the slices must not be dealt anew.
    """
    spark = records.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = F.struct("id", "name", "tags", F.array_sort(F.map_entries("attrs")).alias("entries"))
    dealt = land(
        records.select("url", "fetched_at", "fetch_id", state.alias("state"))
        .repartitionByRange(slices, "url", "fetched_at", "fetch_id")
        .withColumn("slice", F.spark_partition_id()),
        "slices",
    )
    in_slice = Window.partitionBy("url", "slice").orderBy("fetched_at", "fetch_id")
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Copies of one response lie side by side.
    copy = F.col("fetch_id").eqNullSafe(F.lag("fetch_id").over(in_slice))
    rows = dealt.withColumn("copy", copy).where(~F.col("copy")).drop("copy")
    rows = rows.withColumns(
        {
            "place": F.row_number().over(in_slice),
            "before": F.lag("state").over(in_slice),
            "in_slice": F.count(F.lit(1)).over(whole_slice),
        }
    )
    # A slice's first row stays whether it changes anything or not; the others are changes.
    changes = land(rows.where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before"))).drop("before"), "changes")

    first, later = F.col("place") == 1, F.col("place") > 1
    edges = changes.groupBy("url", "slice").agg(
        F.max(F.when(first, F.col("state"))).alias("opening"),
        F.max_by("state", "place").alias("closing"),
        F.max(F.when(first, F.col("fetched_at"))).alias("opened_at"),
        F.min(F.when(later, F.struct("place", "fetched_at"))).alias("change"),
        F.count_if(later).alias("changes"),
        F.max("in_slice").alias("in_slice"),
    )
    by_slice = Window.partitionBy("url").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    opens = ~F.col("opening").eqNullSafe(F.lag("closing").over(by_slice))
    edges = edges.withColumns({"opens": opens, "rows_before": F.coalesce(F.sum("in_slice").over(earlier), F.lit(0))})
    start = F.when(F.col("opens"), F.struct(F.lit(1).alias("place"), F.col("opened_at").alias("fetched_at"))).otherwise(F.col("change"))
    edges = edges.withColumn("start", F.when(start.isNotNull(), F.struct((F.col("rows_before") + start["place"]).alias("place"), start["fetched_at"].alias("at"))))
    following = by_slice.rowsBetween(1, Window.unboundedFollowing)
    everything = by_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = edges.select(
        "url",
        "slice",
        "opens",
        "rows_before",
        F.coalesce(F.sum(F.col("changes") + F.col("opens").cast("int")).over(earlier), F.lit(0)).alias("versions_before"),
        F.first("start", ignorenulls=True).over(following).alias("next_start"),
        F.sum("in_slice").over(everything).alias("responses"),
    )

    starts = changes.join(edges, ["url", "slice"]).where(later | F.col("opens"))
    starts = starts.withColumns(
        {
            "position": F.col("rows_before") + F.col("place"),
            "version": F.col("versions_before") + F.row_number().over(in_slice),
            "next_place": F.col("rows_before") + F.lead("place").over(in_slice),
            "next_at": F.lead("fetched_at").over(in_slice),
        }
    )
    until = F.coalesce("next_place", "next_start.place", F.col("responses") + 1)
    return starts.select(
        "url",
        F.col("version").cast("bigint").alias("version"),
        "state.id",
        "state.name",
        "state.tags",
        F.map_from_entries("state.entries").alias("attrs"),
        F.col("fetched_at").alias("valid_from"),
        F.coalesce("next_at", "next_start.at").alias("valid_to"),
        (until - F.col("position")).cast("bigint").alias("fetches"),
    )


# ---------------------------------------------------------------- compaction


def compact(fetch_log: DataFrame, land: Land) -> DataFrame:
    """The log without fetches that brought nothing new: of each url's equal consecutive answers the first and last stay.

    Answers are equal if stage, status, body and error are. Landed copies count
    once. Queries on current and past records give the same on the result. As in
    :func:`record_versions`, a url's fetches are dealt by time over the tasks. Only
    digests of the answers are compared, and the answers move once, at the end.
    """
    slices = int(fetch_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A null field is left out of the text, so it differs from any value.
    state = F.sha2(F.to_json(F.struct("stage", "status", "body", "error")), 256)
    dealt = land(
        fetch_log.select("url", "fetched_at", "fetch_id", state.alias("state"))
        .repartitionByRange(slices, "url", "fetched_at", "fetch_id")
        .withColumn("slice", F.spark_partition_id())
        .dropDuplicates(["url", "slice", "fetched_at", "fetch_id"]),
        "answers",
    )
    place = F.struct("fetched_at", "fetch_id")
    ends = dealt.groupBy("url", "slice").agg(F.min_by("state", place).alias("opening"), F.max_by("state", place).alias("closing"))
    by_slice = Window.partitionBy("url").orderBy("slice")
    ends = ends.select(
        "url", "slice", F.lag("closing").over(by_slice).alias("earlier"), F.lead("opening").over(by_slice).alias("later")
    )
    in_slice = Window.partitionBy("url", "slice").orderBy("fetched_at", "fetch_id")
    rows = dealt.withColumns({"before": F.lag("state").over(in_slice), "after": F.lead("state").over(in_slice)})
    joined = rows.join(ends, ["url", "slice"])
    repeated = F.col("state").eqNullSafe(F.coalesce("before", "earlier")) & F.col("state").eqNullSafe(F.coalesce("after", "later"))
    stay = joined.where(~repeated).select("fetch_id")
    return fetch_log.join(stay, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- state by month


def _month_number(at: Column | str) -> Column:
    month = utc_month(at)
    return F.year(month) * 12 + F.month(month) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))


def months_fetched(fetch_log: DataFrame) -> DataFrame:
    """``month``: numbers of the UTC calendar months with a fetch."""
    return fetch_log.select(_month_number("fetched_at").alias("month")).distinct()


def monthly_responses(fetch_log: DataFrame) -> DataFrame:
    """Responses that were current at the end of a month: ``url, since, until, index_since, ..., doc``.

    ``since`` and ``until`` (exclusive, null: still current) number the months in
    which the response held. A url of the index stage has in ``index_since`` the
    month in which it was first asked for as one. There is at most one row per
    url and month, so the window over a url's months is small.
    """
    keep_repeated_keys(fetch_log.sparkSession)
    last = fetch_log.groupBy("url", _month_number("fetched_at").alias("since")).agg(*crawl.response_aggregates())
    months = Window.partitionBy("url").orderBy("since")
    whole = months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = F.min(F.when(F.col("listed_as_index"), F.col("since"))).over(whole)
    doc = F.when(F.col("r.status").between(200, 299), parse_document(F.col("r.body")))
    held = last.select(
        "url", "since", F.lead("since").over(months).alias("until"), listed.alias("index_since"), "r.fetch_id", "r.fetched_at", doc.alias("doc")
    )
    return held.where(F.col("doc").isNotNull())


def _meet(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Linked documents, each with the months that it shares with a link to it."""
    links = links.select("url", F.col("since").alias("_since"), F.col("until").alias("_until")).distinct()
    met = documents.join(links, "url").withColumns(
        {"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}
    )
    return met.where(F.col("until").isNull() | (F.col("since") < F.col("until"))).drop("_since", "_until")


def records_by_month(
    responses: DataFrame, land: Land, allowed: Sequence[str] | None = crawl.DEFAULT_GROUPS, fields: DocumentFields = FIELDS
) -> DataFrame:
    """Records that a crawl at the end of each month reaches: ``since, until, id, tags, attrs, fetched_at, fetch_id``.

    Takes landed :func:`monthly_responses`. A record reached by several links can
    have several rows for one month.
    """
    doc = F.col("doc")
    indexes = responses.where(F.col("index_since").isNotNull()).withColumn("since", F.greatest("since", "index_since"))
    indexes = indexes.where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    entries = indexes.select("since", "until", F.explode(array_at(doc, path(fields.groups))).alias("entry"))
    named = typed(F.col("entry"), path(fields.group_name), "string")
    groups = entries if allowed is None else entries.where(named.isin(*allowed))
    group_urls = groups.select("since", "until", typed(F.col("entry"), path(fields.group_url), "string").alias("url"))

    met = _meet(land(group_urls, "groups"), responses)
    members = land(met.select("since", "until", F.explode(crawl.member_links(doc, fields)).alias("url")), "members")
    met = _meet(members, responses)
    details = land(met.select("since", "until", crawl.default_detail_link(doc, fields).alias("url")), "variants")
    held = responses.join(details.select("url").distinct(), "url", "left_semi")
    records = crawl.normalise_documents(held, fields, keep=("since", "until")).where(F.col("reason").isNull())
    return _meet(details, land(records.drop("reason", "name"), "records"))


def report_by_month(records: DataFrame, months: DataFrame, is_dominant: Column) -> DataFrame:
    """Entities and dominant ones per month and exact tags string: ``month, tags, entity_count, dominant_count``.

    Takes :func:`records_by_month` and the numbers of the months to report. An
    id reached with several records counts once a month, with its newest one.
    """
    narrow = records.select("id", "tags", is_dominant.alias("dominant"), "fetched_at", "fetch_id", "since", "until")
    # There are only as many rows here as calendar months.
    monthly = narrow.join(F.broadcast(months), F.expr("month >= since and (until is null or month < until)"))
    latest = monthly.groupBy("month", "id").agg(
        F.max_by(F.struct("tags", "dominant"), F.struct("fetched_at", "fetch_id")).alias("r")
    )
    counts = latest.groupBy("month", "r.tags").agg(
        F.count(F.lit(1)).alias("entity_count"), F.count_if("r.dominant").alias("dominant_count")
    )
    return counts.withColumn("month", _first_day(F.col("month")))
