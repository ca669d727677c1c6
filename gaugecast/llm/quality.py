"""Quality classifier: good text compresses better with a Zstandard dictionary trained on good text than on bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.blocks import (
    ArrayFunction,
    apply_blockwise_udf,
    flatten,
    segment_positions,
    to_binary_array,
)
from gaugecast.llm.learning import Calibration, Sample, sample_labelled_texts

# Texts are compressed in short windows. In a long window the compressor would find matches within
# the text itself, and the dictionary would have little effect.
WINDOW_BYTES = 256
DICTIONARY_BYTES = 128 * 2**10
FRAME_HEADER_BYTES = 5
MIN_TRAINING_WINDOWS = 16
DECISIVE_COMPRESSION_GAIN = 0.04
CALIBRATION_FOLDS = 4


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text evenly into windows, and return their bytes, lengths and source text indices."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    window_offsets = np.append(
        offsets[text_indices]
        + lengths[text_indices]
        * segment_positions(n_windows)
        // n_windows[text_indices],
        len(data),
    )
    return (
        to_binary_array(data, window_offsets).to_numpy(False),
        np.diff(window_offsets),
        text_indices,
    )


def _train_dictionary(texts: pa.Array) -> bytes:
    """Train a dictionary on `texts`, or use the raw text as the dictionary if there is too little to train on."""
    windows, lengths, _ = _split_into_windows(texts)
    if lengths.sum() < MIN_TRAINING_WINDOWS * WINDOW_BYTES:
        return b" ".join(windows)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, list(windows), k=64, d=6, split_point=1.0
    ).as_bytes()


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters.from_level(
        3,
        source_size=WINDOW_BYTES,
        dict_size=DICTIONARY_BYTES,
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=3,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=params
    )
    return (
        np.fromiter(map(len, map(compressor.compress, windows)), np.int64, len(windows))
        - FRAME_HEADER_BYTES
    )


@dataclass(frozen=True)
class Dictionaries:
    """A pair of Zstandard dictionaries, one trained on good text and one on bad."""

    good: bytes
    bad: bytes

    @classmethod
    def train(cls, sample: Sample) -> "Dictionaries":
        """Train the good dictionary on texts with label 1 and the bad dictionary on texts with label 0."""
        return cls(
            _train_dictionary(sample.where(sample.labels).texts),
            _train_dictionary(sample.where(~sample.labels).texts),
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Compute three features for each text, all normalized by its byte length.

        The first is the compression gain of the good dictionary over the bad. The second bounds each
        window's contribution to that gain, so it reflects how much of the text looks good. The third is
        the compressed size, which detects repetitive text that compresses equally well with both.
        """
        windows, lengths, text_indices = _split_into_windows(texts)
        good_sizes = _compressed_sizes(windows, self.good)
        bad_sizes = _compressed_sizes(windows, self.bad)
        bounded_gains = lengths * np.tanh(
            (bad_sizes - good_sizes) / lengths / DECISIVE_COMPRESSION_GAIN
        )
        window_stats = (bad_sizes - good_sizes, bounded_gains, good_sizes, lengths)
        *totals, n_bytes = (
            np.bincount(text_indices, stat, len(texts)) for stat in window_stats
        )
        return np.column_stack(totals) / np.maximum(n_bytes, 1)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, and the calibration that maps their compression features to a probability."""

    dictionaries: Dictionaries
    calibration: Calibration

    def scorer(self) -> ArrayFunction:
        """Return a function that scores an array of texts."""

        def score(texts: pa.Array) -> pa.Array:
            has_text = np.diff(flatten(texts)[1]) > 0
            return pa.array(
                self.calibration(self.dictionaries.measure(texts)) * has_text
            )

        return score

    def transform(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each document's full text is good.

        Reads only `text` and requires no shuffle. Null or empty text scores 0, and duplicate rows
        are preserved with identical scores.
        """
        return docs.withColumn(
            output_col, apply_blockwise_udf(F.col("text"), "double", self.scorer)
        )


def train_quality(sample: Sample) -> QualityModel:
    """Train the dictionaries, and fit the calibration on out-of-fold features."""
    sample = sample.without_near_copies()
    folds = sample.folds(CALIBRATION_FOLDS)
    features = np.zeros((len(sample.labels), 3))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = folds == fold
        features[is_held_out] = Dictionaries.train(sample.where(~is_held_out)).measure(
            sample.where(is_held_out).texts
        )
    return QualityModel(
        Dictionaries.train(sample),
        Calibration.fit(features, sample, slope_penalty=0.002),
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 6 * 2**20
) -> QualityModel:
    """Fit a quality model on the `docs` that `labels` marks as good (1) or bad (0).

    Training uses at most `max_rows` texts and `max_bytes` bytes per label (see `sample_labelled_texts`).
    If either class is missing, all texts get the same score, which is 0.5 if both are missing.
    """
    return train_quality(sample_labelled_texts(docs, labels, max_rows, max_bytes))
