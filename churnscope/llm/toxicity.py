"""Toxicity scores: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Features are the words, word pairs and pairs that skip one word of a text, each
counted once. Every weight has its own learning rate, and the L1 term leaves
only weights with steady evidence, so the fitted model is a short list that
travels with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import hashed_words, id_remainder, load_table

#: Labelled rows that the model is fitted on at most, about; more labels are thinned evenly by a hash of the id.
MAX_TRAINING_ROWS = 16_000
FEATURE_BITS = 20
ALPHA, BETA, L2, EPOCHS = 0.3, 1.0, 1.0, 2
#: L1 strength per square root of the training rows: chance sums of gradients grow like this root.
L1_PER_ROOT_ROW = 0.2
CUTOFF = 0.3

_LETTERS = np.zeros(256, bool)
_LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_LETTERS[128:] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FEATURE_BITS)


def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word, word pair and skip pair of ``texts``, repeats included.

    A word is a run of letters and digits, lower-cased; pairs never cross texts.
    """
    rows, words = hashed_words([(t or "").lower().encode() for t in texts], _LETTERS)
    out_rows, out = [rows], [_mixed(words)]
    for gap, salt in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = rows[gap:] == rows[:-gap]
        out_rows.append(rows[gap:][same])
        out.append(_mixed(words[:-gap][same] * np.uint64(salt) + words[gap:][same]))
    return np.concatenate(out_rows), np.concatenate(out).astype(np.int64)


class Ftrl:
    """FTRL-proximal logistic regression on sets of hashed features."""

    def __init__(self, l1: float):
        self.l1 = l1
        self.z, self.n = np.zeros(2**FEATURE_BITS + 1), np.zeros(2**FEATURE_BITS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == 2**FEATURE_BITS, 0.0, self.l1)  # the last place is the intercept
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, 2**FEATURE_BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + g * g


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> pd.DataFrame:
    """The non-zero weights (feature, weight) learned from the labelled texts; the last feature is the intercept.

    One task fits the model, on the bounded number of rows that it is given.
    Without rows there are no weights, and no text scores above 0.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples: list[tuple[np.ndarray, int]] = []
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                rows, features = hashed_ngrams(part[text_col].tolist())
                both = np.unique((rows << FEATURE_BITS) | features)
                cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(part)))
                sets = np.split((both & (2**FEATURE_BITS - 1)).astype(np.int32), cuts)
                examples += zip(sets, part[label_col].tolist(), strict=True)
        if not examples:
            return
        model = Ftrl(L1_PER_ROOT_ROW * len(examples) ** 0.5)
        order = np.random.default_rng(3)
        for _ in range(EPOCHS):
            for i in order.permutation(len(examples)):
                model.learn(*examples[i])
        weights = model.weights(np.arange(2**FEATURE_BITS + 1))
        at = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": at, "weight": weights[at]})

    rows = labelled.select(F.col(text_col), F.col(label_col).cast("int"))
    return rows.repartition(1).mapInPandas(train, "feature long, weight double").toPandas()


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """Texts with their labels; over ``max_rows`` labels are thinned evenly by a hash of the id."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_label_id"), F.col(label_col).alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("_label_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About max_rows ids, however many labels there are.
    return docs.select(id_col, "text").join(F.broadcast(picked), F.col(id_col) == F.col("_label_id")).select("text", "label")


def toxicity_score(text, weights: pd.DataFrame):
    """A column with the probability, 0 to 1, that ``text`` is toxic; null counts as empty. It is 0 where nothing was learned."""
    if weights.empty:
        return F.lit(0.0)
    table = np.zeros(2**FEATURE_BITS + 1)
    intercept = float(weights.loc[weights["feature"] == 2**FEATURE_BITS, "weight"].sum())
    at, values = weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(float)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table[at] = values
        table[2**FEATURE_BITS] = 0.0
        for texts in batches:
            out = np.empty(len(texts))
            for start in range(0, len(texts), 256):
                part = texts.iloc[start : start + 256].tolist()
                rows, features = hashed_ngrams(part)
                known = np.flatnonzero(table[features])
                both = np.unique((rows[known] << FEATURE_BITS) | features[known])
                sums = np.bincount(both >> FEATURE_BITS, table[both & (2**FEATURE_BITS - 1)], minlength=len(part))
                out[start : start + len(part)] = 1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30)))
            yield pd.Series(out)

    return score(text)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without a quarter of the ids that is held out."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    weights = fit(training_rows(docs, labels.filter(id_remainder(F.col("doc_id"), 4) != 2)))
    return docs.select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity_score(F.col("text"), weights).alias("score")
    ).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def drop_toxic(docs: DataFrame, weights: pd.DataFrame, cutoff: float = CUTOFF, text_col: str = "text") -> DataFrame:
    """``docs`` whose score is below ``cutoff``; null and empty texts stay unless the labels make them toxic, and without labels all do."""
    return docs.filter(toxicity_score(F.col(text_col), weights) < cutoff)
