"""Word tokenization that is robust to obfuscation by spacing, punctuation, case and repeated letters."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from gaugecast.llm.blocks import (
    flatten,
    lengths_to_offsets,
    segment_positions,
    find_run_bounds,
    to_binary_array,
)
from gaugecast.llm.string_kernel import LETTER_DTYPE

# Words longer than WINDOW_SIZE are split into overlapping sliding windows, WINDOW_STRIDE letters apart.
WINDOW_SIZE = 24
WINDOW_STRIDE = 8

# Long texts are processed in chunks of roughly this many characters, split at boundaries no word can span.
STRETCH_LENGTH = 2**22
_SAFE_BOUNDARY_PATTERN = re.compile(r"[^\W_]{2}\s")


@cache
def _build_char_class_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build alphanumeric and whitespace lookup tables indexed by code point."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters), np.strings.isspace(characters)


def plain_form(text: bytes) -> str:
    """Decode UTF-8 text, normalise full-width, stylised and combining characters with NFKC, and lowercase it."""
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).lower()


def stretches(text: str) -> Iterator[str]:
    """Yield `text` in chunks without splitting any word."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + STRETCH_LENGTH):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def extract_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the words in `texts` as binary strings of LETTER_DTYPE values, and the index of each word's text.

    A word is a run of letters and digits. Runs not separated by whitespace ("mo-ron") and consecutive
    single letters ("m o r o n") are also emitted as one merged word, with no limit on the number of runs.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(list(map(len, texts)))
    is_alnum, is_space = (
        table.take(code_points) for table in _build_char_class_tables()
    )
    starts, ends = find_run_bounds(is_alnum, offsets)
    letters = code_points[is_alnum].astype(LETTER_DTYPE)
    lengths = ends - starts
    first_word_idx = np.searchsorted(starts, offsets)
    word_offsets = lengths_to_offsets(lengths)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(first_word_idx))

    spaces_before = np.cumsum(is_space, dtype=np.int32)[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (spaces_before[1:] > spaces_before[:-1]) & (
        lengths[1:] + lengths[:-1] > 2
    )
    is_boundary[first_word_idx] = True
    group_offsets = np.flatnonzero(is_boundary)
    merged_idx = np.flatnonzero(np.diff(group_offsets) > 1)
    words = pa.concat_arrays(
        [
            to_binary_array(letters, word_offsets),
            to_binary_array(letters, word_offsets[group_offsets]).take(merged_idx),
        ]
    )
    return words, np.concatenate([text_idx, text_idx[group_offsets[merged_idx]]])


def _drop_letters(
    drop_mask: np.ndarray, letters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return letters[~drop_mask], offsets - lengths_to_offsets(drop_mask)[offsets]


def _repeat_mask(letters: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return a mask of the letters that equal the letter `lag` positions earlier in the same word."""
    return (letters == np.roll(letters, lag)) & (
        segment_positions(np.diff(offsets)) >= lag
    )


def extract_windows(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalise `words` and split them into sliding windows. Return the windows and each word's offsets into them.

    Normalisation removes filler letters that occur at every other position three or more times, as in
    "mxoxrxoxn", and collapses consecutive repeated letters.
    """
    letters, offsets = flatten(words, LETTER_DTYPE)
    is_third_filler = (
        _repeat_mask(letters, offsets, 2)
        & _repeat_mask(letters, offsets, 4)
        & ~_repeat_mask(letters, offsets, 1)
    )
    letters, offsets = _drop_letters(
        is_third_filler | np.roll(is_third_filler, -2) | np.roll(is_third_filler, -4),
        letters,
        offsets,
    )
    letters, offsets = _drop_letters(
        _repeat_mask(letters, offsets, 1), letters, offsets
    )

    overflow = np.maximum(np.diff(offsets) - WINDOW_SIZE, 0)
    n_windows = 1 - overflow // -WINDOW_STRIDE
    word_idx = np.repeat(np.arange(len(words)), n_windows)
    starts = offsets[word_idx] + np.minimum(
        WINDOW_STRIDE * segment_positions(n_windows), overflow[word_idx]
    )
    sizes = (np.diff(offsets) - overflow)[word_idx]
    return to_binary_array(
        letters[np.repeat(starts, sizes) + segment_positions(sizes)],
        lengths_to_offsets(sizes),
    ), lengths_to_offsets(n_windows)


def obfuscate_words(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert one to three random letters or digits into each word."""
    letters, offsets = flatten(words, LETTER_DTYPE)
    n_insertions = rng.integers(1, 4, len(words))
    word_idx = np.repeat(np.arange(len(words)), n_insertions)
    positions = offsets[word_idx] + rng.integers(
        1, np.maximum(np.diff(offsets), 2)[word_idx]
    )
    fillers = rng.choice(list(b"abcdefghijklmnopqrstuvwxyz0123456789"), len(word_idx))
    return to_binary_array(
        np.insert(letters, positions, fillers),
        offsets + lengths_to_offsets(n_insertions),
    )
