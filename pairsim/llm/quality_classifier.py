"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.arrays import from_matrix
from pairsim.llm.texts import (
    MARK,
    CharacterClassifier,
    to_code_points,
    letter_class,
    text_udf,
)
from pairsim.operators.side_table import MaterializedTable

# Punctuation expected in ordinary prose. Any other mark counts as a symbol.
PROSE_PUNCTUATION = ".,;:'\"()-?¿‘’“”«»–—…、。，"
SYMBOL = MARK + 1

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "prose_marks",
    "symbols",
    "stutter",
    "repeated_pairs",
    "duplicate_lines",
)

# Smoothing terms added to ratio denominators, so one unusual word does not make a short text an outlier.
PADDING_WORDS = 20
PADDING_CHARACTERS = 100
PADDING_LINES = 5

# Standard deviation floor for regularising features that are nearly constant in the labelled data.
MIN_DEVIATION = 0.05


def _character_class(character: str) -> int:
    char_class = letter_class(character)
    return (
        SYMBOL
        if char_class == MARK and character not in PROSE_PUNCTUATION
        else char_class
    )


CHARACTER_CLASSIFIER = CharacterClassifier(_character_class)


def _word_counts(text: str) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    n_dup_bigrams = max(len(words) - 1, 0) - len(set(pairwise(words)))
    return (
        len(words),
        sum(map(eq, words, words[1:])),
        n_dup_bigrams,
        len(lines),
        len(lines) - len(set(lines)),
    )


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Compute a row of `STATISTICS` per text, using log sizes and arcsine-square-root ratios to stabilise variance."""
    code_points, offsets = to_code_points(texts)
    classes = CHARACTER_CLASSIFIER(code_points)
    counts = np.array(
        [
            np.bincount(classes[start:stop], minlength=SYMBOL + 1)
            for start, stop in pairwise(offsets)
        ]
    )
    _, n_lower, *other_counts = counts.T
    n_words, n_adjacent_dups, n_dup_bigrams, n_lines, n_dup_lines = np.array(
        [*map(_word_counts, texts.to_pylist())]
    ).T
    smoothed_chars = n_lower + sum(other_counts) + PADDING_CHARACTERS
    smoothed_words = n_words + PADDING_WORDS
    ratios = [
        *(count / smoothed_chars for count in other_counts),
        n_adjacent_dups / smoothed_words,
        n_dup_bigrams / smoothed_words,
        n_dup_lines / (n_lines + PADDING_LINES),
    ]
    return np.column_stack(
        [
            np.log(smoothed_words),
            np.log(smoothed_chars / smoothed_words),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean, the lower Cholesky factor of its covariance, and the class prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return (
            np.log(self.prior)
            - np.log(self.cholesky.diagonal()).sum()
            - (whitened**2).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted Gaussians keyed by label. Labels with no training examples are omitted."""

    classes: dict[int, Gaussian]

    def probability_good(self, features: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(features), 0.0 if 0 in self.classes else 1.0)
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _class_moments(
    docs: DataFrame, labels: DataFrame
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Compute the count, feature mean and feature covariance of each class over all labelled documents."""
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    label_table = MaterializedTable(valid_labels, "labels")
    features = text_udf(
        lambda texts: from_matrix(text_statistics(texts)), "ARRAY<DOUBLE>"
    )("text").alias("x")
    # Broadcast a small label table to filter the documents first. Otherwise join after feature extraction,
    # to avoid shuffling the text.
    if label_table.is_small:
        labelled = label_table.join_to(
            docs.select("doc_id", "text"), ["doc_id"]
        ).select("quality", features)
    else:
        labelled = label_table.join_to(docs.select("doc_id", features), ["doc_id"])
    x = [F.col("x")[index] for index in range(len(STATISTICS))]
    moments = labelled.groupBy("quality").agg(
        F.count("*"),
        F.array(*map(F.avg, x)),
        F.array(*[F.array(*[F.avg(a * b) for b in x]) for a in x]),
    )
    return {
        int(label): (n, np.array(mean), np.array(second_moments) - np.outer(mean, mean))
        for label, n, mean, second_moments in moments.collect()
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, ridge: float = 0.03
) -> QualityModel:
    """Fit one Gaussian per class (good, bad) to `docs` (`doc_id`, `text`) using `labels` (`doc_id`, `quality`).

    To handle constant or collinear features, each class covariance is shrunk by `pooling` towards the pooled
    covariance, then by `ridge` towards the variances of all labelled documents. Only aggregates are collected.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Labels are deduplicated, with
    conflicts resolved as good; documents are not deduplicated. Other columns are ignored. With no bad examples the
    model scores every document 1, and with only bad examples it scores every document 0.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError(
            f"pooling must be in [0, 1] and ridge in (0, 1], not {pooling} and {ridge}"
        )
    moments = _class_moments(docs, labels)
    if not moments:
        return QualityModel({})
    counts, means, covariances = map(np.array, zip(*moments.values()))
    priors = counts / counts.sum()
    pooled = np.tensordot(priors, covariances, 1)
    variances = np.maximum(
        pooled.diagonal() + priors @ (means - priors @ means) ** 2, MIN_DEVIATION**2
    )
    shrunk = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * np.diag(variances)
    return QualityModel(
        dict(zip(moments, map(Gaussian, means, np.linalg.cholesky(shrunk), priors)))
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is good. The score depends only on the text and needs no shuffle.

    Null text is scored as empty text, and identical texts get identical scores. All rows and other columns are
    preserved; an existing `output_col` is overwritten.
    """
    score_udf = text_udf(
        lambda texts: pa.array(model.probability_good(text_statistics(texts))), "DOUBLE"
    )
    return docs.withColumn(output_col, score_udf("text"))
