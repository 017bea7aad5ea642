"""Cross-entropy difference of documents between a target and a background language model.

Both models are bigram models over one vocabulary, with the same smoothing:
the background model counts all documents, the target model those marked as
such. A document's score is its mean loss per token under the first minus that
under the second; the lower it is, the more the document is like the target.

Documents are tokenised once, into blocks. A block only needs the losses of
the bigrams that occur in it, so it is sent those and never a whole model,
which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.llm.tables import land
from entityflow.llm.tokens import encoder

BLOCK_TOKENS = 4_000_000
SMOOTHING = 100.0
MOST_WORDS = 1 << 16


def token_blocks(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Blocks of documents (columns ``doc_id``, ``text``), their tokens in one compressed run.

    A boundary token stands before, between and after the documents of a block.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        if words.size >= MOST_WORDS:
            raise ValueError(f"the vocabulary must have fewer than {MOST_WORDS} entries")
        boundary = np.array([words.size], "<u2")
        number = TaskContext.get().partitionId() << 32

        def block(held: list[np.ndarray], ids: pa.Array) -> pa.RecordBatch:
            nonlocal number
            number += 1
            run = np.concatenate([boundary, *[x for ids_ in held for x in (ids_, boundary)]])
            sizes = pa.array([len(x) + 1 for x in held], pa.int32())
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            packed = pa.compress(run.tobytes(), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), one(ids), one(sizes), pa.array([packed], pa.binary()), pa.array([len(run)])],
                ["block", "doc_ids", "sizes", "tokens", "n_tokens"],
            )

        for batch in batches:
            held, size, first = [], 0, 0
            for row, ids in enumerate(words.encode(batch.column("text"))):
                held.append(ids.astype("<u2"))
                size += len(ids) + 1
                if size >= BLOCK_TOKENS or row == len(batch) - 1:
                    yield block(held, batch.column("doc_id")[first : row + 1])
                    held, size, first = [], 0, row + 1

    schema = f"block long, doc_ids array<{kind}>, sizes array<int>, tokens binary, n_tokens long"
    return documents.select("doc_id", "text").mapInArrow(blocks, schema)


def mark_targets(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``block`` and ``target``, which says for each of its documents whether ``target_ids`` (column ``doc_id``) names it."""
    marked = target_ids.select("doc_id", F.lit(True).alias("named")).where("doc_id is not null").distinct()
    held = blocks.select("block", F.posexplode("doc_ids").alias("at", "doc_id")).join(marked, "doc_id", "left")
    named = F.struct("at", F.coalesce("named", F.lit(False)).alias("target"))
    return held.groupBy("block").agg(F.array_sort(F.collect_list(named))["target"].alias("target"))


def _pairs(tokens: pa.Scalar, n_tokens: pa.Scalar) -> np.ndarray:
    """Codes of all neighbouring tokens: the first in the upper half, the second in the lower."""
    run = np.frombuffer(pa.decompress(tokens.as_buffer(), 2 * n_tokens.as_py(), "zstd"), "<u2").astype(np.uint32)
    return run[:-1] << np.uint32(16) | run[1:]


def count_pairs(blocks: DataFrame) -> DataFrame:
    """How often each bigram occurs in each block, and how often in its target documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                codes = _pairs(batch.column("tokens")[i], batch.column("n_tokens")[i])
                sizes, target = (batch.column(x)[i].values.to_numpy(zero_copy_only=False) for x in ("sizes", "target"))
                pairs, n = np.unique(codes, return_counts=True)
                of_target, n_target = np.unique(codes[np.repeat(target.astype(bool), sizes)], return_counts=True)
                targets = np.zeros(len(pairs), np.int64)
                targets[np.searchsorted(pairs, of_target)] = n_target
                block = np.full(len(pairs), batch.column("block")[i].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (block, pairs.astype(np.int64), n.astype(np.int64), targets)], ["block", "pair", "n", "n_target"]
                )

    return blocks.select("block", "sizes", "target", "tokens", "n_tokens").mapInArrow(counted, "block long, pair long, n long, n_target long")


def pair_losses(counts: DataFrame) -> DataFrame:
    """``pair`` with its loss under both models, each smoothed towards its own single-word model."""
    counts = land(counts.groupBy("pair").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "pair_counts")
    word, context = F.col("pair").bitwiseAND(MOST_WORDS - 1), F.shiftright("pair", 16)
    sums = {}
    for name, key in (("word", word), ("context", context)):
        sums[name] = counts.groupBy(key.alias(name)).agg(F.sum("n").alias(f"{name}_n"), F.sum("n_target").alias(f"{name}_n_target"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).first()

    def loss(n: str) -> Column:
        alone = (F.col(f"word_{n}") + 1) / F.lit(float((total[n] or 0) + MOST_WORDS))
        return -F.log((F.col(n) + SMOOTHING * alone) / (F.col(f"context_{n}") + SMOOTHING))

    # Both tables have at most one row per vocabulary entry.
    joined = counts.withColumns({"word": word, "context": context})
    joined = joined.join(F.broadcast(sums["word"]), "word").join(F.broadcast(sums["context"]), "context")
    return joined.select("pair", loss("n_target").cast("float").alias("target_loss"), loss("n").cast("float").alias("background_loss"))


def cross_entropy_difference(
    documents: DataFrame, target_ids: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and their ``difference``.

    ``target_ids`` (column ``doc_id``) names the target documents. Losses are in
    nats per token; the end of a document counts as a token, so a null or empty
    text has a score too. Repeated rows are scored alike. Without any target
    document the target model is uniform. An empty table gives an empty result;
    other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = land(token_blocks(texts, tokenizer), "token_blocks")
    # Documents are marked within their blocks, so that no text is shuffled for it.
    counts = land(count_pairs(blocks.join(mark_targets(blocks, target_ids), "block")), "block_pairs")
    losses = counts.select("block", "pair").join(pair_losses(counts), "pair")
    tables = losses.groupBy("block").agg(F.collect_list(F.struct("pair", "target_loss", "background_loss")).alias("losses"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                table = batch.column("losses")[i].values
                pairs = table.field("pair").to_numpy().astype(np.uint32)
                order = np.argsort(pairs)
                at = order[np.searchsorted(pairs[order], _pairs(batch.column("tokens")[i], batch.column("n_tokens")[i]))]
                sizes = batch.column("sizes")[i].values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                target, background = (
                    np.add.reduceat(table.field(x).to_numpy()[at].astype(np.float64), starts) / sizes
                    for x in ("target_loss", "background_loss")
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, *map(pa.array, (sizes.astype(np.int64), target, background, target - background))],
                    ["doc_id", "n_tokens", "target_loss", "background_loss", "difference"],
                )

    return blocks.join(tables, "block").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, difference double"
    )
