"""A quality classifier that fits one Gaussian per label to document statistics, with covariance shrinkage.

Implements Friedman's "Regularized Discriminant Analysis" (1989). Good prose forms one tight cluster and low-quality
text deviates from it in many directions, so the decision boundary must be quadratic rather than linear. Spark sums the
moments of all labelled documents, so the fit is exact at any scale and the driver collects only two small matrices.
"""

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.execution import map_rows, map_slices
from meterlake.llm.texts import clean_quality_labels, text_bytes, row_struct

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "stutter",
    "repeated_phrases",
)
ACCEPTANCE_THRESHOLD = 0.5

# Smoothing terms added to the denominators, so that one address in a short text does not inflate its ratios.
_DAMPING_BYTES, _DAMPING_WORDS = 60, 10

# Uppercase letters, digits, periods and commas, and symbols that are rare in prose.
_COUNTED_CHARACTERS = (string.ascii_uppercase, string.digits, ".,", "!#$%&*<>^`{|}~\\")
_BYTE_CLASSES = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _COUNTED_CHARACTERS],
    np.int64,
)


def document_statistics(text: bytes) -> list[float]:
    """Compute the features in :data:`STATISTICS`: two log lengths, followed by log-scaled ratios."""
    words = text.split()
    n_bytes = len(text) + _DAMPING_BYTES
    n_words = len(words) + _DAMPING_WORDS
    char_class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *(count / n_bytes for count in char_class_counts.tolist()),
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
    ]
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        *(math.log1p(10 * ratio) for ratio in ratios),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. ``whitening`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build the density, factorizing the covariance once for reuse across documents."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each feature vector's prior-weighted log density, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the text."""

    bad: ClassDensity
    good: ClassDensity
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.3,
        shrinkage: float = 0.1,
    ) -> "QualityClassifier":
        """Fit on every document with a ``quality`` of 0 or 1 in ``labels``. Duplicate rows count once.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards the diagonal
        covariance of all labelled documents by ``shrinkage``, which keeps it invertible. If either class is missing,
        every document scores the smoothed fraction of good labels, which is 0.5 when there are no labels.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        moments = _compute_moments(docs, labels)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            fallback_densities = (
                ClassDensity.of(
                    np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), prior
                )
                for prior in priors
            )
            return cls(*fallback_densities, priors[1])

        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
        # A constant feature gets the same large variance in both classes, so it does not affect the score.
        target = np.diag(np.where(variances > 1e-9, variances, 1.0))
        regularized = (
            (1 - shrinkage) * ((1 - pooling) * c + pooling * pooled)
            + shrinkage * target
            for c in covariances
        )
        return cls(*map(ClassDensity.of, means, regularized, priors), priors[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` (1 if score >= 0.5).

        Null text is treated as empty, and text without words scores the prior probability of label 1. Duplicate rows
        get the same score, other columns are ignored, and empty input returns no rows. Does not shuffle.
        """
        return self._scored(docs, "doc_id").withColumn(
            "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`score` predicts to be good, preserving all columns."""
        return (
            self._scored(docs, row_struct())
            .where(F.col("score") >= ACCEPTANCE_THRESHOLD)
            .select("row.*")
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        features = np.array([document_statistics(text) for text in texts])
        posteriors = np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )
        return np.where(
            [not text or text.isspace() for text in texts], self.prior, posteriors
        )

    def _scored(self, docs: DataFrame, passthrough_col: Column | str) -> DataFrame:
        return map_slices(
            docs,
            lambda texts: zip(self.probabilities(texts)),
            [text_bytes()],
            "score double",
            [passthrough_col],
        )


def _compute_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Compute each label's Gram matrix of ``[1, *features]``, which holds the count, sums and cross products."""
    output_schema = ", ".join(f"{name} double" for name in STATISTICS)
    statistics = map_rows(
        docs, document_statistics, [text_bytes()], output_schema, keep=["doc_id"]
    )
    labelled = statistics.distinct().join(clean_quality_labels(labels), "doc_id")
    terms = [F.lit(1.0), *map(F.col, STATISTICS)]
    sums = F.array(
        *(
            F.sum(left * right)
            for left, right in combinations_with_replacement(terms, 2)
        )
    )
    moments = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.triu_indices(len(terms))
    for label, values in labelled.groupBy("quality").agg(sums).collect():
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
