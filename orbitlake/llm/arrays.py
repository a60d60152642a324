"""NumPy helpers for the kernels: ragged arrays, run-length encoding, hashing and Arrow conversion.

Ragged arrays are stored as flat values plus offsets. Row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split(
    starts: np.ndarray, counts: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each range into chunks no longer than its limit.

    Returns the start, length and source range index of each chunk.
    """
    num_chunks = -(-counts // limits)
    source = row_indices(num_chunks)
    offsets = concat_ranges(np.zeros_like(num_chunks), num_chunks) * limits[source]
    return (
        starts[source] + offsets,
        np.minimum(counts[source] - offsets, limits[source]),
        source,
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and row index of every sliding window of `width` values within a row."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), row_indices(window_counts)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive entries equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any window `[start, start + width)`."""
    mask = np.zeros(size, bool)
    mask[starts] = True
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        mask[step:] |= mask[:-step].copy()
        covered_width += step
    return mask


def join_sorted(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join `sorted_keys` with `probe_keys`, returning each match's index in both arrays."""
    match_starts = np.searchsorted(sorted_keys, probe_keys)
    match_counts = np.searchsorted(sorted_keys, probe_keys, "right") - match_starts
    return concat_ranges(match_starts, match_counts), row_indices(match_counts)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values, or matrix rows, as dense integer codes in order of first appearance."""
    if values.ndim == 2:
        row_type = pa.binary(values.shape[1] * values.itemsize)
        buffer = pa.py_buffer(np.ascontiguousarray(values).ravel())
        arrow_array = pa.Array.from_buffers(row_type, len(values), [None, buffer])
    else:
        arrow_array = pa.array(values)
    return arrow_array.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by `factorize`."""
    return runs(np.maximum.accumulate(codes))[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every sliding window of `width` symbols."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    hashes = symbol_hashes = symbols.astype(np.uint64, copy=False)
    length = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(int(GOLDEN_GAMMA), length, 2**64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + symbol_hashes[length:]
            length += 1
    return hashes


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
