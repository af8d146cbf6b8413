"""Compression-based quality scoring: good text compresses better with a dictionary of good text.

One zstandard dictionary is trained on documents labelled good and one on those labelled bad. Each
text is compressed with both, and the size difference per input byte is calibrated to a probability
by isotonic regression. The regression is fitted on out-of-fold differences because, at inference
time, the dictionaries will not have seen the text either.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm.workers import apply_in_batches, share

# Compress in windows: a dictionary stops helping once a text can match its own earlier content.
_WINDOW_BYTES = 512
# Short texts give noisy estimates, so smooth each score with this many bytes of typical good text.
_SMOOTHING_BYTES = 32
_TIE_BREAK_SLOPE = 1e-6
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4


@dataclass(frozen=True)
class FitSettings:
    """Training settings. The seeded sample holds at most ``sample_rows`` whole texts and
    ``sample_bytes`` per label. Bad text is less varied, so its dictionary is smaller to keep
    ordinary words out of it."""

    sample_rows: int = 2000
    sample_bytes: int = 8 << 20
    good_dictionary_bytes: int = 256 << 10
    bad_dictionary_bytes: int = 64 << 10
    seed: int = 0


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split the whole text into windows of nearly equal length."""
    n_windows = -(-len(text) // _WINDOW_BYTES)
    return [
        text[len(text) * i // n_windows : len(text) * (i + 1) // n_windows]
        for i in range(n_windows)
    ]


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    samples = [window for text in texts for window in _split_into_windows(text)]
    if sum(map(len, samples)) > size / 4:
        with suppress(zstandard.ZstdError):
            return zstandard.train_dictionary(
                size, samples, k=256, d=6, level=_COMPRESSION_LEVEL
            ).as_bytes()
    # With too little text to train on, fall back to using the raw samples as the dictionary.
    return b"\n".join([b"", *samples])[:size]


@dataclass(frozen=True)
class Dictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def build(
        cls, good_texts: list[bytes], bad_texts: list[bytes], settings: FitSettings
    ) -> "Dictionaries":
        return cls(
            _build_dictionary(good_texts, settings.good_dictionary_bytes),
            _build_dictionary(bad_texts, settings.bad_dictionary_bytes),
        )

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(map(len, map(compressor.compress, _split_into_windows(text))))
                    for text in texts
                ]
            )
            for compressor in self._compressors
        )
        return bad_sizes - good_sizes

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        ]

    def __reduce__(self):
        return type(self), (self.good, self.bad)


def _smoothed_savings_per_byte(
    savings: np.ndarray, texts: Sequence[bytes], prior_rate: float
) -> np.ndarray:
    return (savings + prior_rate * _SMOOTHING_BYTES) / (
        np.array(list(map(len, texts))) + _SMOOTHING_BYTES
    )


def _fit_isotonic_regression(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the knots of the best non-decreasing fit, using pool adjacent violators (PAVA)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    sums = np.bincount(inverse, targets * weights), np.bincount(inverse, weights)
    pools = []
    for high, total, weight in zip(unique_values, *sums):
        low = high
        while pools and pools[-1][2] * weight >= total * pools[-1][3]:
            low, _, prev_total, prev_weight = pools.pop()
            total, weight = total + prev_total, weight + prev_weight
        pools.append((low, high, total, weight))
    return np.array(
        [
            (bound, total / weight)
            for *bounds, total, weight in pools
            for bound in bounds
        ]
    )


@dataclass(frozen=True, eq=False)
class CompressionClassifier:
    """A fitted quality classifier. ``typical`` is the median savings per byte of good text, and
    ``curve`` holds the knots of the calibration curve from savings per byte to score.
    """

    dictionaries: Dictionaries
    typical: float
    curve: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
    ) -> "CompressionClassifier":
        """Train on the texts whose ``labels.quality`` is 1 (good) or 0 (bad).

        Null and conflicting labels, null ids and empty texts are ignored, and duplicate texts count
        once. If either class is missing, every score is the smoothed fraction of good texts, which
        is 0.5 with no training data.
        """
        consistent_labels = _get_consistent_labels(labels)
        good, bad = _sample_training_texts(docs, consistent_labels, settings)
        if not good or not bad:
            prior = (len(good) + 1) / (len(good) + len(bad) + 2)
            return cls(Dictionaries(b"", b""), 0.0, np.array([(0.0, prior)]))
        held_out_savings = np.zeros(len(good)), np.zeros(len(bad))
        for fold in range(_NUM_FOLDS):
            train_texts = (
                [t for i, t in enumerate(texts) if i % _NUM_FOLDS != fold]
                for texts in (good, bad)
            )
            fold_dictionaries = Dictionaries.build(*train_texts, settings)
            for savings, texts in zip(held_out_savings, (good, bad)):
                savings[fold::_NUM_FOLDS] = fold_dictionaries.savings(
                    texts[fold::_NUM_FOLDS]
                )
        median_rate = float(np.median(held_out_savings[0] / list(map(len, good))))

        # Reweight because the sample is more balanced than the labels, and smooth the targets
        # because it is too small to justify probabilities of exactly 0 or 1.
        label_counts = dict(consistent_labels.groupBy("quality").count().collect())
        sample_sizes = [len(good), len(bad)]
        weights = np.repeat(
            [label_counts[1] / len(good), label_counts[0] / len(bad)], sample_sizes
        )
        targets = np.repeat([1 - 1 / (len(good) + 2), 1 / (len(bad) + 2)], sample_sizes)
        savings_per_byte = _smoothed_savings_per_byte(
            np.concatenate(held_out_savings), good + bad, median_rate
        )
        curve = _fit_isotonic_regression(savings_per_byte, targets, weights)
        return cls(Dictionaries.build(good, bad, settings), median_rate, curve)

    def scores(self, batch: pa.Array) -> pa.Array:
        texts = [text or b"" for text in batch.to_pylist()]
        savings_per_byte = _smoothed_savings_per_byte(
            self.dictionaries.savings(texts), texts, self.typical
        )
        # Add a small increasing term to preserve the ranking on flat segments of the curve.
        tie_breaker = (1 + np.tanh(savings_per_byte)) / 2
        return pa.array(
            (1 - _TIE_BREAK_SLOPE) * np.interp(savings_per_byte, *self.curve.T)
            + _TIE_BREAK_SLOPE * tie_breaker
        )

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is good, without a shuffle.

        The score depends only on the text, so duplicate rows score the same. A null or empty text
        provides no evidence and scores as typical good text; length checks are left to the quality
        rules. An existing ``score`` column is replaced. Empty input produces empty output.
        """
        model = share(docs.sparkSession, self)
        text_bytes = F.col("text").cast("binary")
        return docs.withColumn(
            "score",
            apply_in_batches(
                lambda texts: model.value.scores(texts), "double", text_bytes
            ),
        )


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: FitSettings
) -> tuple[list[bytes], list[bytes]]:
    good_labels, bad_labels = (
        labels.filter(F.col("quality") == label)
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.sample_rows)
        for label in (1, 0)
    )
    text_size = F.octet_length("text")
    sample_hash = F.xxhash64(F.lit(settings.seed), "text")
    rows = (
        docs.select("doc_id", F.col("text").cast("binary"))
        .join(F.broadcast(good_labels.unionByName(bad_labels)), "doc_id")
        .filter(text_size.between(1, settings.sample_bytes))
        .select("quality", "text", sample_hash.alias("draw"))
        .distinct()
        .withColumn(
            "bytes",
            F.sum(text_size).over(Window.partitionBy("quality").orderBy("draw")),
        )
        .filter(F.col("bytes") <= settings.sample_bytes)
        .collect()
    )
    rows.sort(key=lambda row: row["draw"])
    return tuple(
        [bytes(row["text"]) for row in rows if row["quality"] == label]
        for label in (1, 0)
    )
