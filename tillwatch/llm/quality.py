"""Document quality classification using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed statistics of the full text. Spark aggregates the moments
of the labelled rows. Class covariances are shrunk towards the pooled covariance and the diagonal (Friedman,
1989) and factorised once. The score is the sigmoid of the difference between the two log densities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.draws import DEFAULT_SEED, random_fraction
from tillwatch.llm.frames import with_struct_fields, lookup_join
from tillwatch.llm.texts import iter_utf8_bytes, text_blocks, text_or_empty
from tillwatch.operators.columns import named
from tillwatch.runtime import ship_package
from tillwatch.sources.scratch import materialize

# Repetition is counted within blocks of this size, so it is comparable across text lengths.
BLOCK_BYTES = 4096
# Minimum feature variance, so a feature that was constant in training cannot dominate the score.
VARIANCE_FLOOR = 1e-3

# Character classes; all other bytes are lower-case letters or parts of non-ASCII characters.
_PUNCTUATION = ".,;:'\"()-"
_CHAR_CLASSES = {
    "space": string.whitespace,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "punctuation": _PUNCTUATION,
    "symbol": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
}
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES.values()],
    np.int64,
)
_COUNT_NAMES = [
    *_CHAR_CLASSES,
    "byte",
    "word",
    "short_word",
    "repeated_word",
    "doubled_word",
    "line",
    "repeated_line",
]
_RATIO_PAIRS = [
    *((char_class, "byte") for char_class in _CHAR_CLASSES),
    ("short_word", "word"),
    ("repeated_word", "word"),
    ("doubled_word", "word"),
    ("line", "word"),
    ("repeated_line", "line"),
]
STATISTICS = [
    "log_words",
    *(f"{numerator}s_per_{denominator}" for numerator, denominator in _RATIO_PAIRS),
]


@dataclass(frozen=True)
class _Gaussian:
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one Gaussian per label seen in training."""

    classes: dict[int, _Gaussian]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. A single-class model returns its label; an empty model returns 0.5."""
        if len(self.classes) < 2:
            return np.full(len(features), next(iter(self.classes), 0.5), float)
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
    sample_rows: int = 400_000,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on documents whose id is labelled 0 or 1 in ``labels``.

    If there are more than ``sample_rows`` labels, about that many are sampled by a hash of the id. The labels
    are broadcast to avoid shuffling the texts, and features are computed only for labelled documents.

    ``pooling`` blends each class covariance with the pooled covariance, and ``shrinkage`` shrinks it towards its
    diagonal. Null ids and other label values are ignored. Labels are deduplicated, but documents are not.
    """
    ship_package(docs.sparkSession)
    label = named(label_col).try_cast("double")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        named(id_col).alias("id"), label.cast("int").alias("label")
    )
    valid_labels = valid_labels.distinct()
    sample = materialize(
        valid_labels.filter(
            random_fraction(F.col("id"), "quality", seed) * valid_labels.count()
            < sample_rows
        )
    )
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    moment_rows = (
        lookup_join(texts, sample, "id", spread=F.col("text"), how="inner")
        .mapInArrow(_compute_moments, "label int, cell long, total double")
        .groupBy("label", "cell")
        .sum("total")
        .collect()
    )
    moments = {
        label: np.zeros((len(STATISTICS) + 1,) * 2) for label, _, _ in moment_rows
    }
    for label, cell, total in moment_rows:
        moments[label].flat[cell] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null texts are scored as empty texts, whose features are all 0. Duplicate rows are preserved, output columns
    overwrite existing columns of the same name, and empty input returns an empty DataFrame.
    """
    score = _score_column(docs, model, text_col)
    return with_struct_fields(
        docs,
        F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, without adding columns."""
    return docs.filter(_score_column(docs, model, text_col) >= threshold)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios use the variance-stabilising arcsine square root transform."""
    totals = np.zeros((len(texts), len(_COUNT_NAMES)))
    for row, text in enumerate(iter_utf8_bytes(texts)):
        for block in text_blocks(text, BLOCK_BYTES):
            totals[row] += _count_block_features(block)
    counts = dict(zip(_COUNT_NAMES, totals.T))
    ratios = [
        counts[numerator] / (counts[denominator] + 1)
        for numerator, denominator in _RATIO_PAIRS
    ]
    return np.column_stack([np.log1p(counts["word"]), *np.arcsin(np.sqrt(ratios))])


def _count_block_features(block: bytes) -> list[int]:
    words = block.split()
    lines = list(filter(bytes.strip, block.splitlines()))
    lengths = list(map(len, words))
    return [
        *_CHAR_CLASS_MASKS @ np.bincount(np.frombuffer(block, np.uint8), minlength=256),
        len(block),
        len(words),
        lengths.count(1) + lengths.count(2),
        len(words) - len(set(words)),
        sum(map(eq, words, words[1:])),
        len(lines),
        len(lines) - len(set(lines)),
    ]


def _score_column(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_statistics(texts)))

    return quality_score(text_or_empty(text_col))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of (1, features) per batch and label: the count, sums and second moments."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = np.insert(text_statistics(batch["text"]), 0, 1, axis=1)
        for label in np.unique(labels):
            sums = (features[labels == label].T @ features[labels == label]).ravel()
            yield pa.record_batch(
                {
                    "label": np.full(sums.size, label),
                    "cell": np.arange(sums.size),
                    "total": sums,
                }
            )


def _fit_discriminant(
    moments: dict[int, np.ndarray], pooling: float, shrinkage: float
) -> QualityModel:
    counts = {label: sums[0, 0] for label, sums in moments.items()}
    means = {label: sums[0, 1:] / counts[label] for label, sums in moments.items()}
    scatters = {
        label: sums[1:, 1:] - np.outer(sums[0, 1:], means[label])
        for label, sums in moments.items()
    }
    classes, total = {}, sum(counts.values())
    for label, scatter in scatters.items():
        blended_cov = (1 - pooling) * scatter / counts[label] + pooling * sum(
            scatters.values()
        ) / total
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * blended_cov.diagonal() + VARIANCE_FLOOR
        )
        classes[label] = _Gaussian.of(means[label], shrunk_cov, counts[label] / total)
    return QualityModel(classes)
