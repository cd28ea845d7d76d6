"""Toxicity of documents, scored on text whose disguised words are restored.

Words and word beginnings that are much commoner in toxic than in clean labelled
documents form a weighted lexicon. Two numbers describe a document, its strongest
word and the sum over all its words, and a logistic model turns them into a
probability. The character model behind the decoder counts the whole corpus; only the
lexicon and the logistic model are fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edital.llm.deobfuscation import Restorer, count_trigrams
from edital.llm.words import small_batches

#: Letters of a word's beginning that count as a feature of its own.
STEM = 5


def _character_counts(texts: DataFrame) -> np.ndarray:
    """Trigram counts over all texts: one row per symbol triple reaches the driver, however many texts there are."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count_trigrams(b" ".join(b["text"].to_pylist())) for b in small_batches(batches)), np.zeros(28**3, np.int64))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    rows = texts.select("text").mapInArrow(counted, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    out = np.zeros(28**3, np.int64)
    for row in rows.collect():
        out[row["triple"]] = row["n"]
    return out


def _features(word: str) -> set[str]:
    return {word, word[:STEM] + "*"} if len(word) >= STEM else {word} if len(word) > 2 else set()


class ToxicityModel:
    """Weights of words and the logistic model on a document's summary."""

    def __init__(self, trigrams: np.ndarray):
        self.restorer = Restorer(trigrams)
        self.weights: dict[str, float] = {}
        self.logistic = np.zeros(4)
        self.cache: dict[bytes, float] = {}

    def words(self, text: str) -> set[str]:
        return {self.restorer.word(t) for t in set(text.split())} | set(self.restorer.spaced_words(text))

    def _text_features(self, text: str) -> set[str]:
        return set().union(*map(_features, self.words(text)))

    def fit(self, texts: list[str], toxic: list[int]) -> None:
        found: dict[str, int] = {}
        for text, label in zip(texts, toxic):  # copies count once
            found.setdefault(text, label)
        # Only features of toxic texts can get a weight, so clean texts count no others.
        seen = Counter(f for text, label in found.items() if label for f in self._text_features(text))
        common = {feature: n for feature, n in seen.items() if n >= 4}
        plain = Counter(f for text, label in found.items() if not label for f in self._text_features(text) & common.keys())
        bad = max(1, sum(found.values()))
        clean = max(1, len(found) - sum(found.values()))
        for feature, n in common.items():
            weight = np.log((n + 0.5) / (bad + 1)) - np.log((plain[feature] + 0.5) / (clean + 1))
            if weight >= 2:
                self.weights[feature] = float(weight)
        x = np.array([self.summary(text) for text in found]).reshape(-1, 4)
        y = np.array(list(found.values()), float)
        for _ in range(30):  # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-x @ self.logistic))
            slope = x.T @ (y - p) - 0.1 * self.logistic
            self.logistic += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)

    def _weight(self, word: str) -> float:
        return max((self.weights.get(f, 0.0) for f in _features(word)), default=0.0)

    def summary(self, text: str) -> tuple[float, float, float, float]:
        total, most = 0.0, 0.0
        for token in text.encode().split():
            weight = self.cache.get(token)
            if weight is None:
                if len(self.cache) > 300_000:
                    self.cache.clear()
                weight = self.cache[token] = self._weight(self.restorer.word(token.decode()))
            if weight:
                total += weight
                most = max(most, weight)
        for word in self.restorer.spaced_words(text):
            total += self._weight(word)
            most = max(most, self._weight(word))
        return 1.0, most / 5, np.log1p(total) / 3, np.log1p(len(text)) / 10

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.summary(text), self.logistic))))


def _held_out(column: str, folds: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == 0


def score_toxicity(
    documents: DataFrame, labels: DataFrame, folds: int = 5, most_labels: int = 6000, id_col: str = "doc_id"
) -> DataFrame:
    """Probability that each document is toxic, learned from ``labels`` (id, toxic).

    The sample is the ``most_labels`` labelled rows with the lowest hash, of those whose
    crc32(id as text) mod ``folds`` isn't 0. Returns, for each row of ``documents``:
    ``id_col``, held_out (that remainder is 0), score and predicted (1 from 0.5 on). A
    NULL text counts as empty; empty texts get the score of a text without toxic words.
    Without labels of both kinds every score is 0. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1) & ~_held_out(id_col, folds))
        .select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .distinct()
        .orderBy(F.xxhash64("id"), "toxic")
        .limit(most_labels)
    )
    rows = texts.join(F.broadcast(sample), "id").orderBy("id").collect()  # at most most_labels rows on both ways
    usable = len({r["toxic"] for r in rows}) == 2
    model = ToxicityModel(_character_counts(texts))
    if usable:
        model.fit([bytes(r["text"]).decode() for r in rows], [r["toxic"] for r in rows])
        model.cache.clear()

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [model.score(bytes(t).decode()) if usable else 0.0 for t in batch["text"]]})

    kind = dict(texts.dtypes)["id"]
    return texts.mapInPandas(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_col),
        F.coalesce(_held_out("id", folds), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


