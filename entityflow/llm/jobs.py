"""Runnable jobs over the text tables: each takes a session and the folder holding them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.llm import (
    exact_dedup,
    filter_audit,
    html_text,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    packing,
    quality_ranker,
    quality_rules,
    vector_search,
)
from entityflow.llm.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of each document, for keeping some out of training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    found = language_id.predict(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mix that evens out the sources."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"))


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    ranker = quality_ranker.fit(documents, labels)
    found = quality_ranker.rank(documents, ranker)
    score = F.col("quality_score")
    return found.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= quality_ranker.THRESHOLD).cast("int").alias("predicted")
    )


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the largest id of each stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"), keep="largest")


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents")).drop("text_key")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages, html_text.fit(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), with_ids=False)


def score_by_language_models(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(read_table(spark, folder, "documents"), good, tokenizer_file())


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each language, for every order of applying them."""
    counted = filter_audit.text_counts(read_table(spark, folder, "documents"), keep=("doc_id", "lang"))
    return filter_audit.audit_filters(counted, read_table(spark, folder, "labels"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), vector_search.fit(vectors))
