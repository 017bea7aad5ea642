"""Exact de-duplication by merging runs of text digests up a tree.

Every input partition reduces its texts to a run: one row per digest with the
best identifier and the number of rows behind it. Groups of ``fan_in`` runs
then merge, level by level, until one run covers the table. A text copied
into a third of all rows therefore shrinks to one row per run before its
copies meet, and each level spreads over the whole cluster. Only digests and
identifiers move; texts never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.llm.tables import land

FAN_IN = 16


def digest_rows(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``n_bytes``, the input partition ``run`` and a row number ``row_id``."""
    content = F.coalesce(F.col(text), F.lit(""))
    return documents.select(
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def merge_runs(rows: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per text: ``digest``, ``n_bytes``, ``best`` (the row that stays) and ``group_size``.

    A group is matched on digest and byte length, so that a row only joins texts that both confirm.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    last = F.col("doc_id").isNull() if keep == "smallest" else F.lit(False)
    runs = rows.select(
        "digest",
        "n_bytes",
        "run",
        F.struct(last.alias("last"), "doc_id", "row_id").alias("best"),
        F.lit(1).cast("long").alias("group_size"),
    )
    left = rows.agg(F.max("run")).first()[0] or 0
    while True:
        runs = runs.groupBy("digest", "n_bytes", "run").agg(pick("best").alias("best"), F.sum("group_size").alias("group_size"))
        if left == 0:
            return runs.drop("run")
        left //= fan_in
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))


def exact_groups(documents: DataFrame, keep: str = "smallest", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document, dropped ones too.

    Columns: ``doc_id``, ``keep_id`` (the row of the same text that stays),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty.
    Of rows that repeat text and identifier alike, one stays; a row without an
    identifier stays only if its whole group has none. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = land(digest_rows(documents, text, doc_id), "text_digests")
    groups = merge_runs(rows, keep)
    return rows.join(groups, ["digest", "n_bytes"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame, keep: str = "smallest", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with one row left of each text, all columns unchanged."""
    groups = exact_groups(documents, keep, text, doc_id)
    rows = groups.groupBy(F.col("doc_id").alias("_seen_id"), F.unhex("text_sha256").alias("_seen_digest")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")
    )
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    same = F.col(doc_id).eqNullSafe(F.col("_seen_id")) & (digest == F.col("_seen_digest"))
    once = documents.join(rows.where("not _kept or _rows > 1"), same, "left_anti")
    repeated = documents.join(rows.where("_kept and _rows > 1"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates([doc_id, text]))
