"""Directly addressable codes (DACs; Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value, and each subsequent level stores the next bits of
the values that need them. Each level has a continuation bitmap. A value's rank in that bitmap (the
number of set bits before it) is its index in the next level, and a rank directory reduces the rank
query to one short read.

Layout (little-endian): one u32 count per level, then for each level its packed chunks, its bitmap
padded to a multiple of 512 bits, and one u32 per 512-bit block with the number of preceding set bits.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LEVEL_BIT_WIDTHS = (8, 4, 4, 8, 8)
RANK_BLOCK_BITS = 512
_COUNT_DTYPE = np.dtype("<u4")


class _LevelLayout(NamedTuple):
    """A level's chunk width, bit shift and chunk count, and the byte offsets of its three sections."""

    bits: int
    shift: int
    size: int
    chunks: int
    bitmap: int
    ranks: int


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits == 8:
        return chunks
    padded = np.pad(chunks, (0, len(chunks) % 2))
    return padded[0::2] | padded[1::2] << 4


def _unpack_chunks(packed: np.ndarray, bits: int, size: int) -> np.ndarray:
    return (
        packed
        if bits == 8
        else np.stack([packed & 15, packed >> 4], axis=1).ravel()[:size]
    )


def encode(values: np.ndarray) -> bytes:
    """Encode `values` as directly addressable codes."""
    sizes, parts, remaining = [], [], values.astype(np.uint32, copy=False)
    for bits in LEVEL_BIT_WIDTHS:
        high_bits = remaining >> bits
        has_more_bits = high_bits > 0
        bitmap = np.packbits(
            np.pad(has_more_bits, (0, -len(remaining) % RANK_BLOCK_BITS)),
            bitorder="little",
        )
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, RANK_BLOCK_BITS // 8).sum(axis=1)
        )
        sizes.append(len(remaining))
        parts += [
            _pack_chunks((remaining & (2**bits - 1)).astype(np.uint8), bits),
            bitmap,
            (popcounts.cumsum() - popcounts).astype(_COUNT_DTYPE),
        ]
        remaining = high_bits.compress(has_more_bits)
    return b"".join(part.tobytes() for part in [np.array(sizes, _COUNT_DTYPE), *parts])


class DacReader:
    """Random-access reader over a `read(offset, n_bytes)` callable, which may be backed by remote storage."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read, self._levels = read, []
        shift = 0
        chunks_offset = len(LEVEL_BIT_WIDTHS) * _COUNT_DTYPE.itemsize
        for bits, size in zip(
            LEVEL_BIT_WIDTHS,
            np.frombuffer(read(0, chunks_offset), _COUNT_DTYPE).tolist(),
        ):
            n_ranks = -(-size // RANK_BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-size * bits // 8)
            ranks_offset = bitmap_offset + n_ranks * RANK_BLOCK_BITS // 8
            self._levels.append(
                _LevelLayout(
                    bits, shift, size, chunks_offset, bitmap_offset, ranks_offset
                )
            )
            shift = shift + bits
            chunks_offset = ranks_offset + n_ranks * _COUNT_DTYPE.itemsize

    def _integer(self, offset: int, n_bytes: int) -> int:
        return int.from_bytes(self._read(offset, n_bytes), "little")

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, index: int) -> int:
        """Decode only the value at `index`, reading at most 69 bytes per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = 0
        for level in self._levels:
            byte, bit = divmod(index * level.bits, 8)
            value |= (
                self._integer(level.chunks + byte, 1) >> bit & (2**level.bits - 1)
            ) << level.shift
            block_index, bit = divmod(index, RANK_BLOCK_BITS)
            bitmap_block = self._integer(
                level.bitmap + block_index * RANK_BLOCK_BITS // 8, RANK_BLOCK_BITS // 8
            )
            if not bitmap_block >> bit & 1:
                break
            block_rank = self._integer(
                level.ranks + block_index * _COUNT_DTYPE.itemsize, _COUNT_DTYPE.itemsize
            )
            index = block_rank + (bitmap_block & (2**bit - 1)).bit_count()
        return value

    def decode(self) -> np.ndarray:
        """Decode all values."""
        high_bits = np.empty(0, np.uint32)
        for level in reversed([level for level in self._levels if level.size]):
            level_bytes = np.frombuffer(
                self._read(level.chunks, level.ranks - level.chunks), np.uint8
            )
            chunks, bitmap = np.split(level_bytes, [level.bitmap - level.chunks])
            values = _unpack_chunks(chunks, level.bits, level.size).astype(np.uint32)
            values[
                np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
            ] |= (high_bits << level.bits)
            high_bits = values
        return high_bits
