"""Text quality by pairwise ranking: a Bradley-Terry model over document features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

_PUNCTUATION = [c for c in range(33, 127) if not chr(c).isalnum()]
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)


def features(text: str | None) -> np.ndarray:
    """What a text looks like, in shares: letters by case, digits, each ASCII mark, repetition, word lengths."""
    data = (text or "").encode("utf-8")
    words = data.split()
    n = max(1, len(words))
    count = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = max(1, count[_UPPER].sum() + count[_LOWER].sum() + count[128:].sum())
    # Over 1,000 words a text repeats its small words anyway, so repetition is measured on pairs.
    pairs = len(set(zip(words, words[1:]))) if len(words) > 1 else n
    same = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([
        not words, 1 / n, np.log1p(n) / 10, pairs / n, same / n, len(data) / n / 10, max(map(len, words), default=0) > 60,
        count[_UPPER].sum() / letters, count[_DIGIT].sum() / max(1, len(data)) * 10, count[10] / n * 10,
        *np.minimum(1, count[_PUNCTUATION] / n),
    ], dtype=np.float64)


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float32) for t in texts])

    return of(text)


@dataclass(frozen=True)
class QualityRanker:
    """Weights of the features and the raw score at which texts are accepted."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def raw(self, values: Column) -> Column:
        weights = F.array(*[F.lit(w) for w in self.weights])
        return F.aggregate(F.zip_with(values, weights, lambda x, w: x.cast("double") * w), F.lit(0.0), lambda a, b: a + b)

    def score(self, values: Column) -> Column:
        """From 0 to 1; 0.5 at the threshold."""
        return 1 / (1 + F.exp(self.threshold - self.raw(values)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, partners: int = 16, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Bradley-Terry weights: the logistic loss of feature differences, by Newton's method.

    Each document is paired with ``partners`` of the other class, spread evenly,
    so every one of them is used.
    """
    n = max(len(good), len(bad))
    at = np.arange(n * partners)
    step = max(1, len(bad) // partners)
    differences = good[at % len(good)] - bad[(at + at // n * step) % len(bad)]
    weights = np.zeros(good.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))  # of the wrong order
        slope = differences.T @ chance / len(at) - ridge * weights
        curve = (differences * (chance * (1 - chance))[:, None]).T @ differences / len(at) + ridge * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def fit_ranker(measured: DataFrame, labels: DataFrame, sample: int = 2000) -> QualityRanker:
    """Learn from labelled documents.

    ``measured`` has ``doc_id`` and ``features``, ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad). The weights come from at most ``sample``
    documents of each class, those with the smallest hash of their id. The
    threshold sees all labelled documents: it lies halfway between the score that 99 % of
    the bad ones stay below and the one that 99 % of the good ones exceed.
    Without labels of both classes nothing can be learned and every text gets 0.5.
    """
    marked = written(measured.join(labels.select("doc_id", "quality").filter("quality in (0, 1)"), "doc_id"), "labelled")
    rows = {q: [r[0] for r in marked.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "features").limit(sample).select("features").collect()] for q in (0, 1)}
    if not rows[0] or not rows[1]:
        return QualityRanker((0.0,) * len(features("")))
    ranker = QualityRanker(tuple(fit_pairs(np.array(rows[1]), np.array(rows[0])).tolist()))
    low = marked.select(ranker.raw(F.col("features")).alias("raw"), "quality").agg(
        F.percentile_approx(F.when(F.col("quality") == 0, F.col("raw")), 0.99, 10000),
        F.percentile_approx(F.when(F.col("quality") == 1, F.col("raw")), 0.01, 10000)).first()
    return QualityRanker(ranker.weights, (low[0] + low[1]) / 2)


def measure(documents: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of whole texts, written once."""
    return written(documents.select("doc_id", _feature_column(F.col("text")).alias("features")), "features")


def rank_quality(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int = 2000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    Labels of documents for which ``held_out`` is true are not used. Null
    and empty texts are scored like others; ids only join labels to texts.
    """
    measured = measure(documents)
    ranker = fit_ranker(measured, labels.filter(~held_out), sample)
    rows = measured.select("doc_id", held_out.alias("held_out"), ranker.score(F.col("features")).alias("score"))
    return rows.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, sample: int = 2000) -> DataFrame:
    """``documents`` without those that the ranker, fitted on all ``labels``, scores below 0.5.

    Texts are measured twice, to fit and to filter: that costs less disk than a
    second copy of the corpus. Rows that repeat an id or have none are kept or dropped by their own text.
    """
    ranker = fit_ranker(measure(documents), labels, sample)
    return documents.filter(ranker.score(_feature_column(F.col("text"))) >= 0.5)
