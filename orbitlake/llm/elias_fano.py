"""Elias-Fano encoding: store `n` sorted integers up to `u` in about `n * (2.5 + log2(u / n))` bits.

Each value's offset from the first is split into low and high bits. The low bits are stored
verbatim. The high part `h` of the i-th value sets bit `h + i` of a bit vector, so it can be
recovered from the position of the i-th set bit. The position of every 64th set bit is sampled, so
this *select* query only scans a few machine words.

Serialised layout (little-endian): the first value (int64), the count (uint32), the low-bit width
(uint8), the samples (uint32 each), the packed low bits, and the bit vector.
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<qIB"
_ONES_PER_SAMPLE = 64


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-empty, non-decreasing sequence of 64-bit integers."""

    first: int
    count: int
    low_width: int
    samples: np.ndarray
    low_bits: np.ndarray
    high_bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sequence."""
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "an Elias-Fano code needs a non-empty, non-decreasing sequence"
            )
        offsets = values.astype(np.uint64) - values[:1].astype(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        low = offsets[:, None] >> np.arange(low_width, dtype=np.uint64) & 1
        positions = (offsets >> low_width).astype(np.int64) + np.arange(len(values))
        packed = (
            np.packbits(bits > 0, bitorder="little")
            for bits in (low, np.bincount(positions))
        )
        samples = positions[::_ONES_PER_SAMPLE].astype("<u4")
        return cls(int(values[0]), len(values), low_width, samples, *packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise an encoded sequence without decoding its values."""
        first, count, low_width = struct.unpack_from(_HEADER_FORMAT, data)
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        samples = np.frombuffer(body, "<u4", -(-count // _ONES_PER_SAMPLE))
        bits = np.frombuffer(body[samples.nbytes :], np.uint8)
        return cls(
            first,
            count,
            low_width,
            samples,
            *np.split(bits, [-(-count * low_width // 8)]),
        )

    def to_bytes(self) -> bytes:
        """Serialise the encoded sequence."""
        header = struct.pack(_HEADER_FORMAT, self.first, self.count, self.low_width)
        return b"".join([header, self.samples, self.low_bits, self.high_bits])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} numbers")
        high = (self._position_of_one(indices) - indices).astype(np.uint64)
        bit_positions = indices[:, None] * self.low_width + np.arange(self.low_width)
        bits = (self.low_bits[bit_positions >> 3] >> (bit_positions & 7) & 1).astype(
            np.uint64
        )
        low = (bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (high << self.low_width | low).view(np.int64) + self.first

    def _position_of_one(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each index i.

        Start at the preceding sample, skip whole words by popcount, then scan the target word.
        """
        words = np.pad(self.high_bits, (0, -len(self.high_bits) % 8)).view("<u8")
        sample_index, ones_to_skip = np.divmod(indices, _ONES_PER_SAMPLE)
        word_index, bit_offset = np.divmod(
            self.samples[sample_index].astype(np.uint64), 64
        )
        word = words[word_index] >> bit_offset << bit_offset
        while len(active := np.flatnonzero(np.bitwise_count(word) <= ones_to_skip)):
            ones_to_skip[active] -= np.bitwise_count(word[active])
            word_index[active] += 1
            word[active] = words[word_index[active]]
        bits = np.unpackbits(
            word.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return 64 * word_index.astype(np.int64) + (
            bits.cumsum(axis=1) <= ones_to_skip[:, None]
        ).sum(axis=1)
