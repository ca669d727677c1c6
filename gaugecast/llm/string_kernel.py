"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystroem approximation.

Two strings are similar if they share subsequences. An occurrence's weight is multiplied by `decay` for
each skipped letter, so insertions weaken a match without breaking it. String boundaries count as letters,
and the kernel is normalised so that identical strings score 1. Strings are binary-encoded LETTER_DTYPE values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from gaugecast.llm.blocks import flatten, lengths_to_offsets, segment_positions

LETTER_DTYPE = np.dtype(np.uint16)
FEATURE_HASH_BITS = 20

# Subsequence occurrences processed per chunk, sized to fit in the CPU cache.
CHUNK_SIZE = 2**16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _enumerate_subsequences(
    length: int, decay: float, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weights of all nonzero-weight subsequences of `length` in a string of `size` letters."""
    contiguous = (range(start, start + length) for start in range(size - length + 1))
    positions = np.array(
        list(combinations(range(size), length) if decay else contiguous), np.intp
    ).reshape(-1, length)
    return positions.T, (
        decay ** (positions[:, -1] - positions[:, 0] + 1.0 - length)
    ).astype(np.float32)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity over hashed subsequences of the given `lengths`, allowing gaps of any size."""

    lengths: tuple[int, ...]
    decay: float

    def subsequences(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (string indices, one row of feature IDs per string, column weights) for chunks of equal-length strings."""
        letters, offsets = flatten(strings, LETTER_DTYPE)
        sizes = np.diff(offsets)
        for n_letters in np.flatnonzero(np.bincount(sizes)):
            padded_size, string_idx = max(
                n_letters + 2, min(self.lengths)
            ), np.flatnonzero(sizes == n_letters)
            positions_by_length, weights = zip(
                *(
                    _enumerate_subsequences(length, self.decay, padded_size)
                    for length in self.lengths
                )
            )
            weights = np.concatenate(weights)
            for chunk_idx in np.array_split(
                string_idx,
                min(len(string_idx) * len(weights) // CHUNK_SIZE + 1, len(string_idx)),
            ):
                padded = np.full((padded_size, len(chunk_idx)), ord(" "), np.uint32)
                padded[1 : n_letters + 1] = letters[
                    offsets[chunk_idx] + np.arange(n_letters)[:, None]
                ]
                yield chunk_idx, np.concatenate(
                    [_slots(padded, positions) for positions in positions_by_length]
                ).T, weights

    def vectors(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the chunks from `subsequences` with each string's weights L2-normalised."""
        for chunk_idx, feature_ids, weights in self.subsequences(strings):
            yield chunk_idx, feature_ids, weights / _row_norms(feature_ids, weights)[
                :, None
            ]

    def dot(
        self, strings: pa.Array, coefficients: np.ndarray, floor: float = -np.inf
    ) -> np.ndarray:
        """Return each string's dot product with a dense vector over all hashed features, clipped below at `floor`.

        Computing norms dominates the runtime. Repeated subsequences can only increase a norm, so it is
        skipped for strings that would not exceed the floor even without repeats.
        """
        products = np.full(len(strings), floor)
        for chunk_idx, feature_ids, weights in self.subsequences(strings):
            raw_products = weights.astype(np.float64) @ coefficients.take(feature_ids.T)
            if (
                may_exceed_floor := np.maximum(raw_products, 0)
                > floor * np.linalg.norm(weights)
            ).any():
                products[chunk_idx[may_exceed_floor]] = raw_products[
                    may_exceed_floor
                ] / _row_norms(feature_ids[may_exceed_floor], weights)
        return np.maximum(products, floor).astype(np.float32)


def _slots(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash subsequences to feature IDs. Each column of `padded` is a string, and each of `positions` a subsequence."""
    letter_hashes = padded + np.uint32(len(positions) << 16)
    hashes = 0
    for letter_idx in positions:
        letter_hashes = letter_hashes * _HASH_MULTIPLIER
        letter_hashes = (letter_hashes ^ letter_hashes >> 15) * _HASH_MULTIPLIER
        hashes += letter_hashes[letter_idx]
    return hashes >> (32 - FEATURE_HASH_BITS)


def _row_norms(feature_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row after summing the weights of duplicate feature IDs."""
    unique_weights, weight_idx = np.unique(weights, return_inverse=True)
    sorted_keys = np.sort(
        np.ascontiguousarray(feature_ids << 8 | weight_idx.astype(np.uint32)), axis=1
    ).ravel()
    values = unique_weights.take(sorted_keys & 255)
    is_run_start = np.ones(sorted_keys.size, bool)
    is_run_start[1:] = sorted_keys[1:] ^ sorted_keys[:-1] > 255
    is_run_start[:: len(weights)] = True
    run_starts = np.flatnonzero(is_run_start)
    row_starts = np.searchsorted(
        run_starts, np.arange(0, sorted_keys.size, len(weights))
    )
    return np.sqrt(
        np.add.reduceat(np.add.reduceat(values, run_starts) ** 2, row_starts)
    )


class NystroemMap:
    """Nystroem feature map that projects strings onto the span of the landmark strings."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: pa.Array) -> None:
        self._kernel, self._count = kernel, len(landmarks)
        vectors = kernel.vectors(landmarks)
        chunks = [
            (feature_ids * np.int64(len(landmarks)) + chunk_idx[:, None], values)
            for chunk_idx, feature_ids, values in vectors
        ]
        keys, values = (np.concatenate(parts, axis=None) for parts in zip(*chunks))
        keys, key_idx = np.unique(keys, return_inverse=True)
        (self._slots, self._owners), self._values = np.divmod(
            keys, len(landmarks)
        ), np.bincount(key_idx, values)
        self._firsts = lengths_to_offsets(
            np.bincount(self._slots, minlength=2**FEATURE_HASH_BITS)
        ).astype(np.int32)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(landmarks).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def similarities(self, strings: pa.Array) -> np.ndarray:
        """Return the kernel matrix between `strings` and the landmarks."""
        matrix = np.zeros((len(strings), self._count), np.float32)
        for chunk_idx, feature_ids, values in self._kernel.vectors(strings):
            match_starts = self._firsts.take(feature_ids).ravel()
            n_matches = self._firsts.take(feature_ids + 1).ravel() - match_starts
            shared_idx = np.flatnonzero(n_matches)
            entry_idx = np.repeat(shared_idx, n_matches[shared_idx])
            match_idx = match_starts[entry_idx] + segment_positions(
                n_matches[shared_idx]
            )
            flat_idx = (
                entry_idx // feature_ids.shape[1] * self._count
                + self._owners[match_idx]
            )
            products = values.take(entry_idx) * self._values[match_idx]
            matrix[chunk_idx] = np.bincount(
                flat_idx, products, len(chunk_idx) * self._count
            ).reshape(len(chunk_idx), self._count)
        return matrix

    def embed(self, strings: pa.Array) -> np.ndarray:
        """Return embeddings whose dot products approximate the kernel and are exact for the landmarks."""
        return self.similarities(strings) @ self._whitening

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert embedding-space coefficients to hashed-feature weights, so scoring needs no landmarks.

        Passing the result to `SubsequenceKernel.dot` is equivalent to `embed(strings) @ coefficients`.
        """
        weighted_values = (self._whitening @ coefficients)[self._owners] * self._values
        return np.bincount(self._slots, weighted_values, 2**FEATURE_HASH_BITS).astype(
            np.float32
        )
