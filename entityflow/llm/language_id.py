"""Language identification: known words first, then shorter and shorter letter n-grams.

A word seen in training scores by its log frequency in each language. An
unseen word is cut into its letter n-grams of the greatest length of which the
model knows any; only then do shorter ones count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 5
SAMPLE_CHARS = 6_000_000
UNKNOWN = "und"
CACHED_WORDS = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, and of signs like ², in lower case; none if the text has no letter."""
    words = _LETTERS.findall((text or "").lower())
    return words if any(map(str.isalpha, chain.from_iterable(words))) else []


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word, with its two ends marked."""
    marked = f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log probabilities of words and n-grams; one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def score(self, word: str) -> np.ndarray:
        """Log probability of a word in each language, 0 for all if nothing of it is known."""
        at = self.words.get(word)
        if at is not None:
            return self.word_scores[at]
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [i for i in map(self.grams.get, grams(word, size)) if i is not None]
            if found:
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _log_table(counts: list[Counter], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequencies, per language, of all keys seen ``least`` times in total."""
    total = Counter()
    for c in counts:
        total.update(c)
    keys = [k for k, n in total.items() if n >= least]
    table = np.empty((len(keys), len(counts)), np.float32)
    for column, c in enumerate(counts):
        size = sum(c.values())
        table[:, column] = [math.log((c[k] + 0.1) / (size + 0.1 * (len(total) + 1))) for k in keys]
    return {k: i for i, k in enumerate(keys)}, table


def train(labelled: Iterable[tuple[str | None, str]]) -> LanguageModel:
    """Counts the words of each language, and the n-grams of its distinct words; both must occur twice."""
    words: dict[str, Counter] = {}
    for text, language in labelled:
        words.setdefault(language, Counter()).update(words_of(text))
    languages = sorted(words)
    parts = [Counter() for _ in languages]
    for counts, language in zip(parts, languages, strict=True):
        for word in words[language]:
            for size in range(1, LONGEST_GRAM + 1):
                counts.update(grams(word, size))
    return LanguageModel(languages, *_log_table([words[x] for x in languages], 2), *_log_table(parts, 2))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from rows that have a language.

    The driver trains on a random sample of about ``sample_chars`` characters,
    split evenly between the languages so that rare ones are learned too.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(language).alias("lang")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()
    shares = {r["lang"]: min(1.0, sample_chars / len(sizes) / max(1, r["chars"])) for r in sizes}
    sample = rows.sampleBy("lang", shares, seed=1) if shares else rows
    return train((r["text"], r["lang"]) for r in sample.toLocalIterator())


class _Rows(dict):
    """Row of each word in a growing table of scores; a word is scored when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.empty((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[at] = self.model.score(word)
        self[word] = at
        return at


def identify(texts: Iterable[str | None], model: LanguageModel, rows: _Rows | None = None) -> list[tuple[str, float]]:
    """Language and its probability for each text."""
    rows = _Rows(model) if rows is None else rows
    found = []
    for text in texts:
        words = words_of(text)
        if not words or not model.languages:
            found.append((UNKNOWN, 0.0))
            continue
        if len(rows) > CACHED_WORDS:
            rows.clear()
        at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
        total = rows.table[at].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
    return found


def predict(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (its probability, 0 to 1) to the documents.

    Every whole text is read. A text that is null or has no letter is ``und``
    with score 0, as is any text if the model has no language. Equal scores go
    to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _Rows(shared.value)
        for batch in batches:
            yield pd.DataFrame(identify(batch, shared.value, rows), columns=["lang_pred", "lang_score"])

    return documents.withColumn("_language", scored(F.col(text))).select(
        *[documents[c] for c in documents.columns if c not in ("lang_pred", "lang_score")], "_language.*"
    )
