"""Score text quality by comparing compression under two Zstandard dictionaries.

One dictionary is trained on texts labeled good and one on texts labeled bad. A text's margin is
its compressed size with the bad dictionary minus that with the good one, per input byte. Logistic
regression calibrates the margin to a probability. The compression ratio is also a feature, because
highly repetitive text compresses to almost nothing with both dictionaries and so has no margin.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from chartmill.llm.batches import python_values, sliced_udf
from chartmill.llm.corpus import read_table, text_bytes
from chartmill.operators.joins import size_aware_lookup

# Training limits: the number of labeled documents sampled, and the characters read from each.
SAMPLE_SIZE = 4_000
EXCERPT_CHARS = 4_096
SCORE_THRESHOLD = 0.7

# Compress in windows so the dictionary has the same influence throughout a long text.
_WINDOW_BYTES = 2_048
_DICTIONARY_BYTES = 16_384
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_L2_PENALTY = 0.05


class CompressionClassifier(NamedTuple):
    """The two dictionaries and the logistic weights for intercept, margin and compression ratio."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the untruncated text is good. Null is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _compute_features(python_values(texts), self.good, self.bad)
            return pa.array(_sigmoid((features * self.weights).sum(axis=1)))

        return sliced_udf(score_batch, pa.float64())(text_bytes(text))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    excerpt_chars: int = EXCERPT_CHARS,
    seed: int = 0,
) -> CompressionClassifier:
    """Train on a seeded sample of the documents whose ``doc_id`` has a ``quality`` of 1 or 0.

    Calibration is fitted on out-of-fold features. Null labels, null ids and ids with conflicting
    labels are ignored, and duplicate ids count once. If either class is missing, every text gets
    the same score: the smoothed fraction of good labels.
    """
    rows = _sample_excerpts(
        documents, labels, sample_size, excerpt_chars, seed
    ).collect()
    rows.sort(key=lambda row: row.draw)
    texts = np.array([bytes(row.excerpt) for row in rows], object)
    is_good = np.array([row.quality == 1 for row in rows], bool)
    if is_good.all() or not is_good.any():
        odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return CompressionClassifier(b"", b"", (float(np.log(odds)), 0.0, 0.0))

    def train_dictionaries(mask: np.ndarray | bool) -> tuple[bytes, bytes]:
        return _train_dictionary(texts[mask & is_good]), _train_dictionary(
            texts[mask & ~is_good]
        )

    features = np.empty((len(texts), 3))
    folds = np.arange(len(texts)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        features[folds == fold] = _compute_features(
            texts[folds == fold], *train_dictionaries(folds != fold)
        )
    return CompressionClassifier(
        *train_dictionaries(True), _fit_calibration(features, is_good)
    )


def classify(
    documents: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0."""
    scored = documents.withColumn("score", classifier.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_excerpts(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int,
    excerpt_chars: int,
    seed: int,
) -> DataFrame:
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    start = pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    excerpt = text_bytes(substring("text", start.cast("int"), excerpt_chars))
    return (
        size_aware_lookup(
            documents.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
        )
        .groupBy("draw", "quality")
        .agg(F.max(excerpt).alias("excerpt"))
    )


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, or use the raw texts as one if there is too little data."""
    windows = [window for text in texts for window in _split_windows(text)]
    if sum(map(len, windows)) <= _DICTIONARY_BYTES:
        return b" " + b"".join(windows)
    trained = zstandard.train_dictionary(
        _DICTIONARY_BYTES, windows, k=200, d=6, level=_COMPRESSION_LEVEL
    )
    return trained.as_bytes()


def _compute_features(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return one row per text: intercept, margin and compression ratio with ``good_dict``.

    The margin and ratio are 0 for empty text.
    """

    def compute_ratios(dictionary: bytes) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        sizes = [
            sum(len(compress(window)) for window in _split_windows(text))
            for text in texts
        ]
        return np.divide(sizes, [len(text) or 1 for text in texts])

    good_ratios = compute_ratios(good_dict)
    margin = compute_ratios(bad_dict) - good_ratios
    return np.column_stack([np.ones(len(texts)), margin, np.minimum(good_ratios, 1)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_calibration(
    features: np.ndarray, is_good: np.ndarray
) -> tuple[float, float, float]:
    """Fit ridge logistic regression on standardized features using bounded Newton steps."""
    mean = features.mean(axis=0)
    stddev = features.std(axis=0)
    mean[0], stddev[stddev < 1e-12] = 0, 1
    scaled = (features - mean) / stddev
    weights = np.zeros(3)
    for _ in range(100):
        probs = _sigmoid(scaled @ weights)
        hessian = (scaled.T * probs * (1 - probs)) @ scaled + _L2_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, scaled.T @ (is_good - probs) - _L2_PENALTY * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    weights /= stddev
    weights[0] -= weights @ mean
    return tuple(weights.tolist())


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set reserved for testing."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labels outside the holdout set."""
    documents, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    scored = classify(documents, fit(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
