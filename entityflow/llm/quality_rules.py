"""Rules on a document's own text, and on lines that many documents of a host repeat.

Everything here is built-in column functions: words, symbols and repeated
windows are counted inside each row, and only line hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.llm.tables import land

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_DOCUMENTS_PER_HOST = 20
LEAST_PERCENT_LEFT = 10
END_LETTERS = 16
MISTAKEN_PERCENT = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _same_window(windows: str, i: Column, j: Column) -> Column:
    return F.coalesce(F.get(windows, i)["hash"] == F.get(windows, j)["hash"], F.lit(False))


def _text_statistics(rows: DataFrame) -> DataFrame:
    """Adds the counts of each row's ``_text``.

    Arrays that a later lambda indexes are columns of their own, so that they are built once per row.
    """
    n = WINDOW_WORDS
    rows = rows.withColumns(
        {
            "_words": F.array_remove(F.split("_text", f"{SPACE}+"), ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    rows = rows.withColumn(
        "_windows",
        F.when(
            F.size("_words") >= n,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - n),
                lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(n)]),
            ),
        ),
    )
    rows = rows.withColumn(
        "_by_hash",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    repeated = F.transform(
        "_by_hash",
        lambda x, i: F.when(_same_window("_by_hash", i, i - 1) | _same_window("_by_hash", i, i + 1), x["at"]),
    )
    # In text order, each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        F.array_sort(F.filter(repeated, lambda at: at.isNotNull())),
        F.struct(F.lit(-n).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(n), at - seen["last"])).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.col("_by_hash").isNull(), 0).otherwise(covered).cast("long"),
        }
    )


def _line_hashes(lines: str | Column) -> Column:
    """Per line: the hash of its letters in lower case, its number of words, and hashes of its start and end.

    A line in which a word was changed mostly keeps one of the ends. Lines
    without letters are compared as they are, so that rows of numbers stay different.
    """
    letters = F.transform(
        lines, lambda line: F.struct(line.alias("line"), F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}\d]+", " ")).alias("letters"))
    )
    return F.transform(
        letters,
        lambda x: F.struct(
            F.xxhash64(F.when(x["letters"] == "", F.trim(x["line"])).otherwise(x["letters"])).alias("hash"),
            F.regexp_count(x["line"], F.lit(f"{WORD}+")).alias("words"),
            F.xxhash64(F.substring(x["letters"], 1, END_LETTERS)).alias("start"),
            F.xxhash64(F.substring(x["letters"], -END_LETTERS, END_LETTERS)).alias("end"),
        ),
    )


def common_lines(rows: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_HOST) -> DataFrame:
    """``host`` and ``hash`` of lines that more than ``most_documents`` different documents of a host hold.

    Copies are merged first: documents of a host with the same lines count once.

    Pages of one template share most lines and have others of their own; they
    are different documents. Near copies of one document also share most lines,
    but must not make each other look like boilerplate: the rest of their lines
    are edited versions of shared ones. So a document is known by the smallest
    hash of its own lines, or, if a quarter or more of the lines that are not
    shared start or end like shared ones, by its rarest shared start.

    A line's documents are these distinct identities. Of many near copies a few
    can be taken for documents of their own, so ``MISTAKEN_PERCENT`` of the largest
    identity's texts are taken off.
    """
    texts = rows.groupBy("host", F.xxhash64("lines").alias("text_id")).agg(F.first("lines").alias("lines"))
    held = texts.select("text_id", "host", F.inline(F.array_distinct(F.transform("lines", lambda x: x.dropFields("words")))))
    frequent = land(
        held.groupBy("host", "hash")
        .agg(F.min("start").alias("start"), F.min("end").alias("end"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > most_documents),
        "frequent_lines",
    )
    lines = (
        held.join(frequent.select("host", "hash", F.lit(True).alias("shared")), ["host", "hash"], "left")
        .join(frequent.groupBy("host", "start").agg(F.min("n").alias("n")), ["host", "start"], "left")
        .join(frequent.select("host", "end", F.lit(True).alias("same_end")).distinct(), ["host", "end"], "left")
    )
    like_shared = F.col("n").isNotNull() | F.col("same_end").isNotNull()
    edited = F.col("shared").isNull() & like_shared
    own_key = F.struct(F.lit(0).cast("long").alias("n"), F.min(F.when(~like_shared, F.col("hash"))).alias("key"))
    shared_key = F.min(F.when(F.col("n").isNotNull(), F.struct("n", F.col("start").alias("key"))))
    documents = (
        lines.groupBy("text_id", "host")
        .agg(
            F.collect_list(F.when(F.col("shared"), F.col("hash"))).alias("hashes"),
            F.when(F.count_if(~like_shared) > 3 * F.count_if(edited), own_key).otherwise(shared_key).alias("document"),
        )
        .select("host", "document", F.explode("hashes").alias("hash"))
    )
    sizes = documents.groupBy("host", "hash", "document").agg(F.count(F.lit(1)).alias("n"))
    different = 100 * F.count(F.lit(1)) - MISTAKEN_PERCENT * F.max("n")
    return sizes.groupBy("host", "hash").agg(different.alias("documents")).where(F.col("documents") > 100 * most_documents).drop("documents")


def _without_lines(text: Column, common: Column) -> Column:
    """The text without the lines whose hashes ``common`` holds; unchanged if that is null."""
    lines = F.split(text, "\n")
    left = F.filter(F.arrays_zip(lines.alias("line"), _line_hashes(lines)["hash"].alias("hash")), lambda x: ~F.array_contains(common, x["hash"]))
    return F.when(common.isNull(), text).otherwise(F.array_join(left["line"], "\n"))


def _judged(
    documents: DataFrame, carried: list[str], text: str, host: str, most_documents: int, least_percent_left: int
) -> DataFrame:
    """Each document's ``carried`` columns as a struct ``document``, its counts, the verdict and its common lines' hashes."""
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    rows = land(
        _text_statistics(rows).select(
            F.monotonically_increasing_id().alias("row_id"), "document", "host", *COUNTS, _line_hashes("_lines").alias("lines")
        ),
        "text_statistics",
    )
    lines = rows.select("row_id", "host", F.inline("lines")).drop("start", "end")
    # Landed, so that Spark knows its size: if it is small, the documents are not shuffled for it.
    lost = land(
        lines.join(common_lines(rows, most_documents), ["host", "hash"])
        .groupBy("row_id")
        .agg(F.sum("words").cast("long").alias("n_common_words"), F.collect_set("hash").alias("common")),
        "lost_lines",
    )
    left = F.col("n_words") - F.col("n_common_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    depleted = (left < LEAST_WORDS) | (100 * left < least_percent_left * F.col("n_words"))
    return (
        rows.drop("lines", "host")
        .join(lost, "row_id", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0).cast("long")))
        .select("document", *COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_common_words", "common")
    )


def apply_rules(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    host: str = "source",
    most_documents: int = MOST_DOCUMENTS_PER_HOST,
    least_percent_left: int = LEAST_PERCENT_LEFT,
) -> DataFrame:
    """One row per document with its counts and the verdict; :func:`keep_good_documents` gives the texts.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``n_common_words`` (words in lines that the host repeats). The other counts are of the whole text.

    ``base_failed``: under ten words, or over 20% of them in repeated windows.
    A document that passes is dropped when, without its common lines, under
    ten words or under ``least_percent_left`` percent of its words are left.
    A null text has no words and fails; rows without a host form one host;
    repeated rows get the same verdict; an empty table gives an empty result.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(host).alias("host"))
    judged = _judged(documents, ["doc_id"], "text", "host", most_documents, least_percent_left).drop("common")
    return judged.select("document.doc_id", *judged.columns[1:])


def keep_good_documents(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    most_documents: int = MOST_DOCUMENTS_PER_HOST,
    least_percent_left: int = LEAST_PERCENT_LEFT,
    doc_id: str = "doc_id",
) -> DataFrame:
    """The documents that pass every rule, their text without the lines that the host repeats, other columns unchanged.

    Repeated rows share a verdict and all stay or go. Texts are read again for the result and not landed in between.
    """
    key = {
        "doc_id": F.col(doc_id),
        "host": F.coalesce(F.col(host).cast("string"), F.lit("")),
        "text_key": F.xxhash64(F.coalesce(F.col(text), F.lit(""))),
    }
    keyed = documents.select(*[column.alias(name) for name, column in key.items()], F.col(text).alias("text"))
    judged = _judged(keyed, list(key), "text", "host", most_documents, least_percent_left)
    changes = land(
        judged.where(~F.col("kept") | F.col("common").isNotNull())
        .select("document.*", "kept", "common")
        .dropDuplicates(list(key)),
        "changed_documents",
    ).alias("changed")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.struct(*[c.alias(name) for name, c in key.items()]).alias("key")
    )
    same = [F.col(f"key.{name}").eqNullSafe(F.col(f"changed.{name}")) for name in key]
    kept = rows.join(changes, same, "left").where(F.coalesce("changed.kept", F.lit(True)))
    left = _without_lines(F.col("document")[text], F.col("changed.common"))
    return kept.select(*[(left if c == text else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
