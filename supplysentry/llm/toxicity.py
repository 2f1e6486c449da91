"""Toxicity scores from confirmed toxic examples and unlabelled text (non-negative PU learning)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Letter sequences of this many bytes are the features, hashed into 2**BUCKET_BITS buckets.
GRAM = 5
BUCKET_BITS = 22
# Bytes hashed at a time, so that a very long text needs no more memory than a short one.
BYTES_AT_ONCE = 1 << 20


def _buckets(text: str | None) -> Iterator[np.ndarray]:
    """The bucket of every byte sequence of length :data:`GRAM` in the text, A-Z lower-cased, part by part."""
    data = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8)
    for start in range(0, len(data) - GRAM + 1, BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + GRAM - 1].astype(np.uint64)
        n = len(part) - GRAM + 1
        key = part[:n].copy()
        for k in range(1, GRAM):
            key <<= np.uint64(8)
            key |= part[k : k + n]
        # Multiplicative hashing: the upper bits of the product spread best.
        key *= np.uint64(0x9E3779B97F4A7C15)
        yield (key >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def gram_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text in ascending order."""
    found = [np.unique(part) for part in _buckets(text)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


@dataclass
class ToxicityModel:
    """Weights of the buckets that matter, in ascending bucket order, and a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _places(self) -> np.ndarray:
        """For every bucket its place among the model's, counted from 1, or 0."""
        places = np.zeros(1 << BUCKET_BITS, np.int16)
        places[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return places

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic, from which of the model's sequences occur in it."""
        places = (self._places[part] for part in _buckets(text))
        known = {place for found in places for place in found[found > 0].tolist()}
        total = self.bias + float(self.weights[np.array(sorted(known), np.int64) - 1].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _document_counts(docs: list[np.ndarray]) -> np.ndarray:
    """In how many documents each bucket occurs, counted one by one to need no joint copy of them all."""
    counts = np.zeros(1 << BUCKET_BITS, np.int32)
    for found in docs:
        counts[found] += 1
    return counts


def _choose_buckets(positive: list[np.ndarray], unlabelled: list[np.ndarray], features: int) -> np.ndarray:
    """The buckets whose document frequency in toxic text exceeds that in unlabelled text most significantly."""
    p, u = _document_counts(positive), _document_counts(unlabelled)
    candidates = np.flatnonzero(p >= 3)
    p, u = p[candidates], u[candidates]
    pooled = (p + u) / (len(positive) + len(unlabelled))
    spread = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / len(positive) + 1 / len(unlabelled)))
    z = (p / len(positive) - u / len(unlabelled)) / spread
    best = np.argsort(-z, kind="stable")[:features]
    return np.sort(candidates[best[z[best] > 3]]).astype(np.int32)


def _presence(docs: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
    x = np.zeros((len(docs), len(buckets)), np.float32)
    for row, found in zip(x, docs):
        row[np.isin(buckets, found, assume_unique=True)] = 1
    return x


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 1000, steps: int = 400, decay: float = 1e-4) -> ToxicityModel:
    """Fit a logistic classifier from toxic and unlabelled documents, given as :func:`gram_buckets`.

    With class prior ``prior``, the risk on negatives is estimated as the unlabelled
    risk less ``prior`` times the positives' share of it.  Where that estimate falls
    below zero, the step goes against overfitting instead: it ascends that term.
    Without toxic examples every text scores 0.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), -30.0)
    buckets = _choose_buckets(positive, unlabelled, features)
    xp, xu = _presence(positive, buckets), _presence(unlabelled, buckets)
    prior = min(max(prior, 1e-3), 0.999)
    w = np.zeros(len(buckets) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        w32 = w[:-1].astype(np.float32)
        gp, gu = (xp @ w32).astype(np.float64) + w[-1], (xu @ w32).astype(np.float64) + w[-1]
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        slope = lambda x, s: np.append(s.astype(np.float32) @ x, s.sum()) / len(s)
        as_positive = prior * slope(xp, sp - 1)
        as_negative = slope(xu, su) - prior * slope(xp, sp)
        negative_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        gradient = as_positive + as_negative if negative_risk >= 0 else -as_negative
        gradient[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(buckets, w[:-1].astype(np.float32), float(w[-1]))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of documents that never teaches a label (CRC-32 of the id, modulo 3, is 1)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 8000) -> ToxicityModel:
    """Train on the documents that ``labels`` (``doc_id, toxic``) confirms as toxic, and on unlabelled text.

    At most ``positives`` toxic and ``unlabelled`` other documents are learnt from, in
    hash order of their ids; of those only the features reach the driver.  The class
    prior is the share of toxic documents among the labelled ones.  Held-out documents
    take no part.  Null labels are no labels.
    """

    @pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(gram_buckets)

    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    texts = docs.where(~held_out()).select("doc_id", "text")
    ids = texts.select("doc_id")
    toxic = ids.join(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", "left_semi")

    def some(ids: DataFrame, count: int) -> list[np.ndarray]:
        # The sample is chosen from ids alone; its few ids then pick their texts where these lie.
        chosen = ids.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(count).select("doc_id").distinct()
        found = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", features("text").alias("f"))
        table = found.toArrow()
        rows = [np.asarray(x.values) for x in table.column("f")]
        return [rows[i] for i in pc.sort_indices(table, [("doc_id", "ascending")]).to_pylist()[:count]]

    return train(some(toxic, positives), some(ids, unlabelled), prior)


def toxicity_column(model: ToxicityModel, text: str = "text") -> Column:
    """The model's score of a text column as a double from 0 to 1; null counts as an empty text."""

    @pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    A text that is null or empty gets the score of a text without any known sequence.
    Repeated rows get equal scores.  Other columns are not read.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_column(fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, unchanged."""
    return docs.where(toxicity_column(fit(docs, labels)) < threshold)
