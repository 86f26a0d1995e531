"""Elias-Fano encoding of a non-decreasing sequence, using 2 + log2(max / n) bits per value."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STRIDE = 128

_HEADER = struct.Struct("<IIII")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of up to 2**30 unsigned 64-bit values with random access.

    `lows` packs the `low_bits` lowest bits of each value. Value i sets bit `i + (value >>
    low_bits)` of `highs`, so its upper bits can be recovered from the position of the i-th set bit.
    `samples` stores that position as a 32-bit integer for every `SELECT_STRIDE`-th value.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        if count > 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected at most 2**30 values in non-decreasing order")
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        highs = np.zeros(positions.max(initial=0) + 1, np.uint8)
        highs[positions] = 1
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        samples = positions[::SELECT_STRIDE].astype("<u4")
        return cls(
            count, low_bits, _pack_bits(lows.ravel()), _pack_bits(highs), samples
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low_words, high_words = _HEADER.unpack_from(data)
        words = np.frombuffer(data, "<u8", low_words + high_words, _HEADER.size)
        samples = np.frombuffer(data, "<u4", offset=_HEADER.size + words.nbytes)
        return cls(count, low_bits, words[:low_words], words[low_words:], samples)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            self.count, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def get(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at `indexes`."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        word_idx, shift = np.divmod(indexes * self.low_bits, 64)
        shift = shift.astype(np.uint64)
        next_bits = (
            self.lows.take(word_idx + 1, mode="clip") << _ONE << (np.uint64(63) - shift)
        )
        low = ((self.lows[word_idx] >> shift) | next_bits) & np.uint64(
            2**self.low_bits - 1
        )
        high = (self._select(indexes) - indexes).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits of `highs` with the given ranks, scanning forward from a sample."""
        sample_idx, remaining = np.divmod(ranks, SELECT_STRIDE)
        word_idx, bit_offset = np.divmod(self.samples[sample_idx].astype(np.int64), 64)
        bits = (
            self.highs[word_idx]
            >> bit_offset.astype(np.uint64)
            << bit_offset.astype(np.uint64)
        )
        pending = np.flatnonzero(np.bitwise_count(bits) <= remaining)
        while len(pending):
            remaining[pending] -= np.bitwise_count(bits[pending])
            word_idx[pending] += 1
            bits[pending] = self.highs[word_idx[pending]]
            pending = pending[np.bitwise_count(bits[pending]) <= remaining[pending]]
        positions = 64 * word_idx
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64(2**width - 1))
            in_upper_half = lower_popcount <= remaining
            remaining -= lower_popcount * in_upper_half
            positions += width * in_upper_half
            bits[in_upper_half] >>= np.uint64(width)
        return positions


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into one or more little-endian 64-bit words."""
    padded = np.pad(bits, (0, 64 - len(bits) % 64))
    return np.packbits(padded, bitorder="little").view("<u8")
