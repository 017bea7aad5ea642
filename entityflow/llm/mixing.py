"""Mixing of sources: tempered weights, realised as whole passes over shuffled blocks.

A source's weight is its share of all tokens raised to an exponent: 0 makes all
sources alike, 1 leaves them as they are, more favours the large ones. Bisection finds the exponent for a
target entropy, or the flattest mix in which no source repeats too often.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.llm.tables import land

BLOCK_TOKENS = 1_000_000
MOST_REPEATS = 2.0
MOST_EXPONENT = 8.0


def tempered(shares: list[float], exponent: float) -> list[float]:
    """The shares raised to ``exponent`` and normalised."""
    raised = [share**exponent for share in shares]
    return [x / sum(raised) for x in raised]


def entropy(weights: list[float]) -> float:
    """Shannon entropy in nats."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def repeats(shares: list[float], weights: list[float]) -> float:
    """Passes over the most repeated source when the least repeated one is read once."""
    rates = [w / s for w, s in zip(weights, shares, strict=True)]
    return max(rates) / min(rates)


def find_exponent(shares: list[float], most_repeats: float | None = MOST_REPEATS, target_entropy: float | None = None) -> float:
    """The least exponent within the repetition limit and, if given, not above the target entropy.

    Up to 1, entropy and repetition both fall as the exponent grows, so each bound is met by bisection. A target
    entropy below that of the sources as they are takes an exponent above 1, which favours large sources and repeats
    them. A ValueError says when no exponent up to MOST_EXPONENT gives that entropy, or none within the limit.
    """

    def repeats_fit(exponent: float) -> bool:
        return most_repeats is None or repeats(shares, tempered(shares, exponent)) <= most_repeats + 1e-9

    def least(fits: Callable[[float], bool], high: float) -> float:
        low = 0.0
        if fits(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        return high

    exponent = least(repeats_fit, 1.0)
    if target_entropy is None:
        return exponent
    lowest = entropy(tempered(shares, MOST_EXPONENT))
    if lowest > target_entropy + 1e-9:
        raise ValueError(f"no mix of these sources has an entropy of {target_entropy}; the lowest is {lowest:.4f}")
    exponent = max(exponent, least(lambda e: entropy(tempered(shares, e)) <= target_entropy, MOST_EXPONENT))
    if not repeats_fit(exponent):
        raise ValueError(f"an entropy of {target_entropy} repeats a source more than {most_repeats} times as often as another")
    return exponent


def mix_sources(
    documents: DataFrame,
    most_repeats: float | None = MOST_REPEATS,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    with_document: bool = False,
) -> DataFrame:
    """One row for each time a document is used in the mix.

    Columns: ``doc_id``, ``source``, ``n_tokens`` (white-space words),
    ``epoch`` (0 for the first use), ``block``, and the ``weight`` and
    ``token_budget`` of the source; ``with_document`` adds the input row as the
    struct ``document``.

    Each source reads whole passes over its documents, then a part of one more.
    A pass is a permutation of blocks and of the documents in each, so the part
    is a random one; it ends with the document that reaches the source's
    budget. ``budget_tokens`` is the size of the whole mix. By default it is
    the least size at which every document is used at least once.

    Rows without a source form a source of their own. A text without words has
    no tokens: it is used once in each whole pass. Repeated rows are documents
    of their own; an empty table gives an empty mix.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    uses = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.regexp_count(content, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
        F.xxhash64(F.col(doc_id), content).alias("key"),
        *([F.struct("*").alias("document")] if with_document else []),
    )
    rows = land(uses.select("source", "n_tokens", "key"), "mix_tokens")
    totals = [(r["source"], r["tokens"]) for r in rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).collect()]
    full = [(name, tokens) for name, tokens in totals if tokens]
    everything = sum(tokens for _, tokens in full)
    shares = [tokens / everything for _, tokens in full]
    weights = tempered(shares, find_exponent(shares, most_repeats, target_entropy)) if full else []
    budget = budget_tokens or max((tokens / w for (_, tokens), w in zip(full, weights, strict=True)), default=0)
    plan = [
        (name, w, float(w * budget), tokens, int(w * budget / tokens + 1e-9), max(1, -(-tokens // BLOCK_TOKENS)))
        for (name, tokens), w in zip(full, weights, strict=True)
    ] + [(name, 0.0, 0.0, 0, 1, 1) for name, tokens in totals if not tokens]
    plan = documents.sparkSession.createDataFrame(
        plan, "source string, weight double, token_budget double, tokens long, passes int, blocks long"
    )

    def planned(frame: DataFrame, plan: DataFrame) -> DataFrame:
        """``frame`` with the plan of its source, which has one row for each source, and the place in the last pass."""
        named = frame.withColumnRenamed("source", "_source")
        joined = named.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        block = F.pmod(F.xxhash64("key", "passes", F.lit(seed)), F.col("blocks"))
        return joined.withColumns(
            {"turn": F.struct(F.xxhash64(block, "passes", F.lit(seed)).alias("turn"), block.alias("block")), "place": F.xxhash64("key", F.lit(seed))}
        )

    rest = F.col("token_budget") - F.col("passes") * F.col("tokens")
    last = planned(rows, plan).where(rest >= 0.5).withColumn("rest", rest)
    in_turn, by_place = Window.partitionBy("source").orderBy("turn"), Window.partitionBy("source").orderBy("place")
    blocks = last.groupBy("source", "turn", "rest").agg(F.sum("n_tokens").alias("n")).withColumn("upto", F.sum("n").over(in_turn))
    # The block in which a source's budget ends, then the document in it.
    ends = blocks.where("upto >= rest").groupBy("source", "rest").agg(F.min(F.struct("turn", F.expr("upto - n").alias("before"))).alias("end"))
    ends = ends.select(F.col("source").alias("_source"), F.col("end.turn").alias("_turn"), "end.before")
    within = last.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_source")) & (F.col("turn") == F.col("_turn")))
    within = within.withColumn("upto", F.col("before") + F.sum("n_tokens").over(by_place))
    ends = within.where("upto >= rest").groupBy("source").agg(F.min(F.struct("turn", "place")).alias("end"))
    plan = plan.join(F.broadcast(ends.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    once_more = F.coalesce(F.struct("turn", "place") <= F.col("end"), F.lit(False)).cast("int")
    return (
        planned(uses, plan)
        .withColumn("uses", F.col("passes") + once_more)
        .where("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
        .withColumn("block", F.pmod(F.xxhash64("key", "epoch", F.lit(seed)), F.col("blocks")))
        .select("doc_id", "source", "n_tokens", "epoch", "block", "weight", "token_budget", *["document"] * with_document)
    )


def mixed_documents(documents: DataFrame, **settings: object) -> DataFrame:
    """The documents as often as the mix uses them, all columns unchanged."""
    return mix_sources(documents, with_document=True, **settings).select("document.*")
