"""Tokenization with the `tokenizers` library, cached so that each task encodes a distinct word only once."""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugecast.llm.blocks import ArrayFunction, WordCache, flatten, to_binary_array

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_BYTE_VALUES = np.arange(256)
_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_ASCII_OTHER = (_BYTE_VALUES < 0x80) & ~_ASCII_ALPHANUMERIC
# All non-ASCII whitespace starts with one of these four bytes in UTF-8.
_NEVER_STARTS_SPACE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)

# Latin or Cyrillic letters with an optional leading space: always a single match of the pre-tokenizer regex.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# A byte-level vocabulary maps the bytes that are non-printable in Latin-1 to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the vocabulary file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(directory, name))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that byte-level BPE encodes independently; return them and each text's word offset.

    Texts are split only where the byte-level pre-tokenizer regex always splits: before a space that
    is followed by non-whitespace, and between an ASCII letter or digit and a non-alphanumeric
    ASCII character. A word may still contain several matches of the regex.
    """
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ASCII_ALPHANUMERIC.take(data[:-1]) & _ASCII_OTHER.take(
        data[1:]
    )
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_NEVER_STARTS_SPACE[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_by_words(
    texts: pa.Array, encode_words: ArrayFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word; return the concatenated token ids and each text's offset."""
    words, first_word_indices = split_words(texts)
    token_ids, word_offsets = flatten(encode_words(words), TOKEN_DTYPE)
    return token_ids, word_offsets[first_word_indices]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file for use by `TextEncoder`. Its size is bounded by the vocabulary."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    supports_word_cache = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    return spark.sparkContext.broadcast((tokenizer_json, supports_word_cache))


def _encode_batch(ids_of: Callable[[bytes], list[int]], texts: pa.Array) -> pa.Array:
    encoded = pa.array(
        map(ids_of, to_binary_array(*flatten(texts)).to_numpy(False)),
        pa.list_(pa.uint32()),
    )
    return to_binary_array(
        encoded.values.to_numpy().astype(TOKEN_DTYPE, copy=False), encoded.offsets
    )


class TextEncoder:
    """Per-task tokenizer. Special token strings inside a text are encoded as ordinary text."""

    def __init__(self, tokenizer_broadcast: Broadcast, end_id: int) -> None:
        tokenizer_json, supports_word_cache = tokenizer_broadcast.value
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._memo = (
            WordCache(partial(_encode_batch, self._word_ids))
            if supports_word_cache
            else None
        )

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode one word. Plain words skip pre-tokenization and call the model directly, which is 3x as fast."""
        if _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace")):
            return [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._text_ids(word)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and each text's offset."""
        if self._memo:
            token_ids, offsets = encode_by_words(texts, self._memo)
        else:
            token_ids, offsets = flatten(
                _encode_batch(self._text_ids, texts), TOKEN_DTYPE
            )
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )
