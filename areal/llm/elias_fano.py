"""Elias-Fano encoding of a non-decreasing sequence, with a select index for random access.

Encoding n values up to u takes about 2 + log2(u / n) bits per value. The low bits are stored
verbatim. The high part of value i is the position of the i-th set bit in a bitmap, minus i.
"""

import struct

import numpy as np

from areal.llm.arrays import lengths_to_offsets, ranges

# The header holds the value count, low bits per value and bitmap size in bytes. It is followed by
# the position of every 256th set bit as a uint32, the bitmap and the low bits, all little-endian.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    count = len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0)
    positions = (values >> low_width) + np.arange(count)
    high_bits = np.zeros(positions[-1] + 1, bool)
    high_bits[positions] = True
    bitmap = np.packbits(high_bits, bitorder="little")
    low_bits = np.packbits(
        (values[:, None] >> np.arange(low_width)) & 1, bitorder="little"
    )
    sections = (positions[::_SAMPLE_STEP].astype("<u4"), bitmap, low_bits)
    return struct.pack(_HEADER_FORMAT, count, low_width, len(bitmap)) + b"".join(
        sections
    )


class EliasFano:
    """Random-access reader for an encoded sequence that decodes only the requested values."""

    def __init__(self, code: bytes):
        self._count, self._width, bitmap_size = struct.unpack_from(_HEADER_FORMAT, code)
        self._samples = np.frombuffer(
            code, "<u4", -(-self._count // _SAMPLE_STEP), _HEADER_BYTES
        )
        payload = np.frombuffer(
            code, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._bitmap = payload[:bitmap_size]
        self._low = payload[bitmap_size:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_positions = indices[:, None] * self._width + np.arange(self._width)
        low_bits = (
            (self._low[bit_positions >> 3] >> (bit_positions & 7) & 1)
            << np.arange(self._width)
        ).sum(axis=1)
        return (self._select(indices) - indices) << self._width | low_bits

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each index, scanning only the blocks needed."""
        blocks, block_indices = np.unique(indices // _SAMPLE_STEP, return_inverse=True)
        start_bits = self._samples[blocks].astype(np.int64)
        next_start_bytes = (
            self._samples.take(blocks + 1, mode="clip").astype(np.int64) >> 3
        )
        end_bytes = np.where(
            blocks + 1 < len(self._samples), next_start_bytes, len(self._bitmap) - 1
        )
        block_sizes = end_bytes - (start_bits >> 3) + 1
        bits = np.unpackbits(
            self._bitmap[ranges(start_bits >> 3, block_sizes)], bitorder="little"
        )
        set_bits = np.flatnonzero(bits)
        skipped_bits = 8 * ((start_bits >> 3) - lengths_to_offsets(block_sizes)[:-1])
        sample_ranks = np.searchsorted(set_bits, start_bits - skipped_bits)
        return (
            set_bits[sample_ranks[block_indices] + indices % _SAMPLE_STEP]
            + skipped_bits[block_indices]
        )
