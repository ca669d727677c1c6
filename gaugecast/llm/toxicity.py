"""Toxicity classifier: a support vector machine (SVM) on a subsequence string kernel with Nyström landmarks.

A sentence's score is that of its highest-scoring word. The SVM is trained on labelled sentences by
multiple-instance learning (Andrews et al., 2002): rounds alternate between selecting each toxic sentence's
highest-scoring word, its witness, and separating the witnesses from hard negatives in clean sentences. Both
classes are augmented with obfuscated spellings. Document-level features are then calibrated into a probability.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.blocks import (
    ArrayFunction,
    WordCache,
    apply_blockwise_udf,
    flatten,
    lengths_to_offsets,
    to_binary_array,
)
from gaugecast.llm.learning import Calibration, Sample, sample_labelled_texts
from gaugecast.llm.spelling import (
    STRETCH_LENGTH,
    obfuscate_words,
    plain_form,
    stretches,
    extract_windows,
    extract_words,
)
from gaugecast.llm.string_kernel import (
    FEATURE_HASH_BITS,
    NystroemMap,
    SubsequenceKernel,
)

KERNEL = SubsequenceKernel(lengths=(4,), decay=0.7)

# Until the first SVM is fitted, words are scored by their contiguous substrings.
_SUBSTRING_KERNEL = SubsequenceKernel(lengths=(4, 5, 6), decay=0.0)

# Topic, length or language alone can make a substring up to this many times as frequent in toxic texts.
NON_TOXIC_RATIO = 5
# Minimum toxic-to-clean frequency ratio for a whole word, whose counts are much smaller, to be labelled toxic.
TOXIC_RATIO = 2
DISCRIMINATIVE_FRACTION = 0.1
MIN_LIKELIHOOD_RATIO = 1000
NON_TOXIC_MARGIN = -0.8
SUSPECT_MARGIN = -0.5
LABELLING_MARGIN = -0.2
RELABELLING_ROUNDS = 3
CALIBRATION_FOLDS = 3

_SENTENCE_END_PATTERN = re.compile(r"\n|(?<=\w\w[.!?])\s")


@dataclass(frozen=True)
class TrainingBudget:
    """Limits on training cost. Every toxic sentence in the sample is used regardless of these settings.

    Each of the `rounds` adds the `new_clean_words` clean words with the highest loss and `n_disguises`
    obfuscated words per label, then fits the SVM on `n_landmarks` landmarks.
    """

    n_landmarks: int = 384
    rounds: int = 4
    new_clean_words: int = 700
    n_disguises: int = 800


class SvmModel(NamedTuple):
    """An SVM expressed as linear weights on hashed subsequence features."""

    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin: the maximum over its windows, floored at NON_TOXIC_MARGIN."""
        windows, offsets = extract_windows(words)
        products = KERNEL.dot(windows, self.weights, floor=NON_TOXIC_MARGIN - self.bias)
        return np.maximum.reduceat(products, offsets[:-1]) + np.float32(self.bias)


def _argmax_by_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score in each group."""
    order = np.lexsort((-scores, groups))
    return order[np.diff(groups[order], prepend=-1) > 0]


def _build_document_features(
    text_ids: np.ndarray, margins: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Aggregate word margins into per-text features: maximum margin, toxic word count and total word count.

    The maximum is included both raw and capped, so that an obfuscated insult weighs as much as a plain one.
    Repeats are log-scaled, so repeating a borderline word adds little.
    """
    suspect_indices = np.flatnonzero(margins > SUSPECT_MARGIN)
    unique_pairs, counts = np.unique(
        np.column_stack([text_ids[suspect_indices], margins[suspect_indices]]),
        axis=0,
        return_counts=True,
    )
    pair_text_ids = unique_pairs[:, 0].astype(int)
    excess = unique_pairs[:, 1] - SUSPECT_MARGIN
    max_excess = 0.0 * n_words
    np.maximum.at(max_excess, pair_text_ids, excess)
    n_toxic = np.bincount(
        pair_text_ids, (1 + np.log(counts)) * np.minimum(excess, 1) ** 2, len(n_words)
    )
    return np.column_stack(
        [
            max_excess,
            np.minimum(max_excess, 1),
            np.log1p(n_toxic),
            np.log1p(n_words / 500),
        ]
    )


def fit_svm(
    features: np.ndarray, signs: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients and bias that minimise the squared hinge loss, using Newton's method in the primal."""
    design = np.column_stack([features, np.ones(len(features), np.float32)])
    penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def loss(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2
            + sample_weights @ np.maximum(1 - signs * (design @ weights), 0) ** 2
        )

    weights = np.zeros(design.shape[1], np.float32)
    while True:
        violates_margin = signs * (design @ weights) < 1
        sqrt_weights = np.sqrt(sample_weights[violates_margin], dtype=np.float32)
        support = design[violates_margin] * sqrt_weights[:, None]
        solution = np.linalg.solve(
            support.T @ support + np.diag(penalty),
            support.T @ (sqrt_weights * signs[violates_margin]),
        )
        step = (solution - weights).astype(np.float32)
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(new_weights) >= 0.999 * loss(weights):
            return new_weights[:-1], float(new_weights[-1])
        weights = new_weights


def _get_first_windows(words: pa.Array) -> pa.Array:
    windows, offsets = extract_windows(words)
    return windows.take(offsets[:-1])


class _SentenceIndex:
    """Index of a sample's word occurrences, mapping each to its vocabulary entry, sentence and text."""

    def __init__(self, sample: Sample) -> None:
        sentences_by_text = [
            _SENTENCE_END_PATTERN.split(plain_form(text))
            for text in sample.texts.to_pylist()
        ]
        words, self.sentence = extract_words(
            [sentence for sentences in sentences_by_text for sentence in sentences]
        )
        encoded = words.dictionary_encode()
        self.labels = sample.labels
        self.vocabulary = encoded.dictionary
        self.word = encoded.indices.to_numpy()
        self.text = (
            np.searchsorted(
                lengths_to_offsets(list(map(len, sentences_by_text))),
                self.sentence,
                "right",
            )
            - 1
        )
        self.substrings = [
            (word_ids, slots)
            for word_ids, slots, _ in _SUBSTRING_KERNEL.vectors(
                _get_first_windows(self.vocabulary)
            )
        ]

    def _n_texts(self, occurrences: np.ndarray) -> np.ndarray:
        """Return each word's document frequency, counting only the given `occurrences`."""
        vocab_size = len(self.vocabulary)
        pairs = np.sort(self.text[occurrences] * vocab_size + self.word[occurrences])
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
        ).astype(np.float32)

    def _telling_shares(
        self, toxic_freq: np.ndarray, clean_freq: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the fraction of its substrings significantly overrepresented in toxic texts."""
        toxic_counts, total_counts = np.zeros((2, 2**FEATURE_HASH_BITS), np.float32)
        for word_ids, slots in self.substrings:
            np.add.at(
                toxic_counts, slots.ravel(), toxic_freq[word_ids].repeat(slots.shape[1])
            )
            np.add.at(
                total_counts,
                slots.ravel(),
                (toxic_freq[word_ids] + clean_freq[word_ids]).repeat(slots.shape[1]),
            )
        base_rate = float(toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum()))
        rate = np.clip(toxic_counts / np.maximum(total_counts, 1), base_rate, 1 - 1e-6)
        log_likelihood_ratio = total_counts * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
        log_likelihood_ratio *= rate / (1 - rate) > NON_TOXIC_RATIO * base_rate / (
            1 - base_rate
        )
        # Multiple-testing correction: words share substrings, so there are fewer independent tests than words.
        threshold = np.log(max(len(self.vocabulary) ** 0.75, MIN_LIKELIHOOD_RATIO))
        is_discriminative = log_likelihood_ratio > min(
            threshold, log_likelihood_ratio.max() / 2
        )
        fractions = np.zeros(len(self.vocabulary))
        for word_ids, slots in self.substrings:
            fractions[word_ids] = is_discriminative[slots].mean(axis=1)
        return fractions

    def _worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the top-scoring word occurrence of each sentence in the toxic texts, if above LABELLING_MARGIN."""
        candidates = np.flatnonzero(
            (scores > LABELLING_MARGIN)[self.word] & self.labels[self.text]
        )
        return candidates[
            _argmax_by_group(self.sentence[candidates], scores[self.word[candidates]])
        ]

    def train(
        self, effort: TrainingBudget
    ) -> tuple[SvmModel, np.ndarray, np.ndarray] | None:
        """Train an SVM and return it with the witness of each toxic sentence and the hard negative words.

        All sentences of a clean text are labelled clean. In a toxic text, only sentences with a word above
        LABELLING_MARGIN are labelled toxic, so a mislabelled text adds no positives; if there are no such
        sentences, None is returned. Initially a word qualifies if over DISCRIMINATIVE_FRACTION of its substrings
        are discriminative, since a harmless word may well share one or two with an insult.
        """
        toxic_freq = self._n_texts(self.labels[self.text])
        clean_freq = self._n_texts(~self.labels[self.text])
        if not toxic_freq.any() or not clean_freq.any():
            return None
        is_overrepresented = (
            toxic_freq / toxic_freq.sum() > TOXIC_RATIO * clean_freq / clean_freq.sum()
        )
        margins = (LABELLING_MARGIN + 1) * self._telling_shares(
            toxic_freq, clean_freq
        ) / DISCRIMINATIVE_FRACTION - 1
        svm, negatives = None, np.empty(0, int)
        for round_index in range(effort.rounds):
            margins = svm.margins(self.vocabulary) if svm else margins
            if round_index < RELABELLING_ROUNDS:
                witnesses = self._worst_words(np.where(is_overrepresented, margins, -1))
            loss = clean_freq * np.maximum(margins - NON_TOXIC_MARGIN, 0.01) ** 2
            candidates = np.setdiff1d(
                np.flatnonzero(clean_freq), negatives, assume_unique=True
            )
            negatives = np.append(
                negatives,
                candidates[
                    np.argsort(-loss[candidates], kind="stable")[
                        : effort.new_clean_words
                    ]
                ],
            )
            negatives = negatives[np.argsort(-loss[negatives], kind="stable")]
            svm = self.fit(np.ones_like(self.labels), witnesses, negatives, effort)
        return (svm, witnesses, negatives) if len(witnesses) else None

    def fit(
        self,
        text_mask: np.ndarray,
        witnesses: np.ndarray,
        negatives: np.ndarray,
        effort: TrainingBudget,
    ) -> SvmModel:
        """Fit an SVM that separates `witnesses` (occurrences) from `negatives` (words) on the texts in `text_mask`."""
        witness_freq = self._n_texts(witnesses[text_mask[self.text[witnesses]]])
        clean_freq = self._n_texts((text_mask & ~self.labels)[self.text])
        if not witness_freq.any() or not clean_freq.any():
            return SvmModel(np.zeros(2**FEATURE_HASH_BITS, np.float32), -1.0)
        positives = np.argsort(-witness_freq, kind="stable")[
            : np.count_nonzero(witness_freq)
        ]
        negatives = negatives[clean_freq[negatives] > 0]
        # Obfuscate clean words too; otherwise unusual characters alone would make a word toxic.
        rng = np.random.default_rng(0)
        sampled_ids = [
            rng.choice(len(freq), effort.n_disguises, p=freq / freq.sum())
            for freq in (witness_freq, clean_freq)
        ]
        obfuscated = [
            obfuscate_words(self.vocabulary.take(word_ids), rng)
            for word_ids in sampled_ids
        ]
        examples = list(
            map(
                _get_first_windows,
                (
                    self.vocabulary.take(positives),
                    *obfuscated,
                    self.vocabulary.take(negatives),
                ),
            )
        )

        landmarks = [
            words[: effort.n_landmarks // divisor]
            for words, divisor in zip(examples, (4, 8, 16, 1))
        ]
        feature_map = NystroemMap(
            KERNEL, pa.concat_arrays(landmarks)[: effort.n_landmarks]
        )
        # Append a zero vector to represent the many clean words that resemble no landmark.
        features = np.pad(
            feature_map.embed(pa.concat_arrays(examples)), ((0, 1), (0, 0))
        )
        obfuscated_weights = np.full(
            2 * effort.n_disguises, witness_freq.sum() / effort.n_disguises
        )
        sample_weights = np.concatenate(
            [
                witness_freq[positives],
                obfuscated_weights,
                clean_freq[negatives],
                [np.sum(text_mask & ~self.labels)],
            ]
        )
        signs = np.where(
            np.arange(len(sample_weights)) < len(positives) + effort.n_disguises, 1, -1
        )
        coefficients, bias = fit_svm(features, signs, sample_weights)
        return SvmModel(feature_map.fold(coefficients), bias)

    def evidence(self, text_mask: np.ndarray, svm: SvmModel) -> np.ndarray:
        """Compute the document features of the texts in `text_mask` from the margins of `svm`."""
        word_ids, inverse = np.unique(
            self.word[text_mask[self.text]], return_inverse=True
        )
        text_ids = self.text[text_mask[self.text]]
        margins = svm.margins(self.vocabulary.take(word_ids))[inverse]
        return _build_document_features(
            text_ids, margins, np.bincount(text_ids, minlength=len(text_mask))
        )[text_mask]


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse SVM weights on hashed subsequence features, plus two calibrations of the document features.

    One weighs all suspect words against the document's length. The other uses only the highest-scoring word,
    so that clean text cannot dilute an explicit insult. The score is the higher of the two probabilities.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration
    of_worst_word: Calibration

    def scorer(self) -> ArrayFunction:
        """Return a function that scores texts, evaluating the kernel once per distinct word."""
        svm = SvmModel(np.zeros(2**FEATURE_HASH_BITS, np.float32), self.bias)
        svm.weights[self.slots] = self.weights
        margin_cache = WordCache(
            lambda words: pa.array(svm.margins(words), pa.float32())
        )

        def score(texts: pa.Array) -> pa.Array:
            normalized = map(plain_form, to_binary_array(*flatten(texts)).to_pylist())
            chunk_text_ids, chunks = zip(
                *(
                    (text_id, chunk)
                    for text_id, text in enumerate(normalized)
                    for chunk in stretches(text)
                )
            )
            batch_ids = (
                lengths_to_offsets(list(map(len, chunks)))[:-1] // STRETCH_LENGTH
            )
            n_words, suspects = np.zeros(len(texts)), []
            for batch_indices in np.split(
                np.arange(len(chunks)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                words, chunk_ids = extract_words([chunks[i] for i in batch_indices])
                text_ids = np.take(chunk_text_ids, batch_indices)[chunk_ids]
                margins = margin_cache(words).to_numpy()
                n_words += np.bincount(text_ids, minlength=len(texts))
                suspects.append(
                    (
                        text_ids[margins > SUSPECT_MARGIN],
                        margins[margins > SUSPECT_MARGIN],
                    )
                )
            features = _build_document_features(
                *map(np.concatenate, zip(*suspects)), n_words
            )
            scores = np.maximum(
                self.calibration(features[:, 1:]), self.of_worst_word(features[:, :1])
            )
            return pa.array(scores * (n_words > 0))

        return score

    def transform(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each document is toxic.

        Reads only `text` and does not shuffle. Null texts and texts without words score 0.
        Duplicate rows are kept and get the same score. Very long texts are processed in chunks.
        """
        return docs.withColumn(
            output_col, apply_blockwise_udf(F.col("text"), "double", self.scorer)
        )


def train_toxicity(
    sample: Sample, effort: TrainingBudget = TrainingBudget()
) -> ToxicityModel:
    """Train a toxicity model on `sample` and calibrate it on out-of-fold features."""
    sample = sample.without_near_copies()
    sentence_index = _SentenceIndex(sample)
    folds = sample.folds(CALIBRATION_FOLDS)
    if not (trained := sentence_index.train(effort)):
        return ToxicityModel(
            np.empty(0, int),
            np.empty(0),
            -1.0,
            *[Calibration(np.zeros(1), -np.inf)] * 2,
        )
    (svm, witnesses, negatives), features = trained, np.zeros((len(folds), 4))
    for held_out in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        features[held_out] = sentence_index.evidence(
            held_out, sentence_index.fit(~held_out, witnesses, negatives, effort)
        )
    calibrations = (
        Calibration.fit(subset, sample, slope_penalty=0.2)
        for subset in (features[:, 1:], features[:, :1])
    )
    slots = np.flatnonzero(svm.weights)
    return ToxicityModel(slots, svm.weights[slots], svm.bias, *calibrations)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 2 * 2**20,
    effort: TrainingBudget = TrainingBudget(),
) -> ToxicityModel:
    """Fit a model on the `docs` (sentences or longer texts) that `labels` marks as toxic (1) or clean (0).

    Training uses at most `max_rows` texts and `max_bytes` bytes per label, selected by `sample_labelled_texts`.
    If no toxic word is found in the sample, for example because one class is missing, every text scores 0.
    """
    return train_toxicity(
        sample_labelled_texts(docs, labels, max_rows, max_bytes), effort
    )
