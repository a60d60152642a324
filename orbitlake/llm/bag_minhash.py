"""Word shingle multisets, BagMinHash signatures (Ertl, 2018), and exact Jaccard similarity.

Each shingle has one Poisson process per unit of weight, and each point is assigned to a random
signature slot. A bag (multiset) uses the processes up to its shingles' weights, and each slot
stores the minimum arrival time. The probability that two bags collide in a slot is then exactly
their weighted Jaccard similarity.

The processes are hierarchical, so the cost is logarithmic in the weight. One process represents a
range of weight levels and is split only if its next point is early enough to affect the signature.
The top-level ranges are (0, 1], (1, 2], (2, 4] and so on, because nearly all weights are 1.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orbitlake.llm import arrays
from orbitlake.llm.texts import Words

_PROCESS_DTYPE = np.dtype(
    [
        ("state", "u8"),
        *((name, "i8") for name in ("bag", "weight", "low", "high", "time")),
    ]
)
# Use fixed-point times so that cumulative sums do not depend on how rows are batched.
_TIME_BITS = 40
_SLOT_BITS = 24
_INFINITE_TIME = np.iinfo(np.int64).max
_BAGS_PER_BATCH = 64
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Bags:
    """A ragged array of distinct shingle hashes and their counts, with one row per text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Shingle each text. Empty texts and those under `width` words produce one shingle."""
        words = Words.of(texts)
        lengths = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], lengths)] = words.hashes()
        starts, rows = arrays.window_starts(offsets, width)
        shingles = arrays.mix64(
            arrays.window_hashes(padded, width)[starts] + arrays.GOLDEN_GAMMA
        )
        shingle_offsets = offsets - (width - 1) * np.arange(len(offsets))
        for start, end in zip(
            shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()
        ):
            shingles[start:end].sort()
        run_starts, weights = arrays.runs(rows, shingles)
        return cls(
            shingles[run_starts], weights, np.searchsorted(run_starts, shingle_offsets)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return arrays.row_sums(self.weights, self.offsets)

    def take(self, rows: np.ndarray) -> "Bags":
        """Return the bags at the given row indices."""
        sizes = np.diff(self.offsets)[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return Bags(
            self.shingles[indices],
            self.weights[indices],
            arrays.lengths_to_offsets(sizes),
        )

    def paired_similarity(self, other: "Bags") -> np.ndarray:
        """Compute the row-wise weighted Jaccard similarity between these bags and `other`."""
        codes = arrays.factorize(np.concatenate([self.shingles, other.shingles]))
        rows = np.concatenate(
            [arrays.row_indices(np.diff(bags.offsets)) for bags in (self, other)]
        )
        pair_codes = arrays.factorize(codes * len(self) + rows)[len(self.shingles) :]
        matched_weights = np.append(self.weights, 0)[
            np.minimum(pair_codes, len(self.shingles))
        ]
        intersection = arrays.row_sums(
            np.minimum(matched_weights, other.weights), other.offsets
        )
        return intersection / (self.totals() + other.totals() - intersection)

    def similarity_matrix(self, rows: np.ndarray) -> np.ndarray:
        """Compute the weighted Jaccard similarity between the bags at `rows` and all bags.

        Treating the n-th occurrence of a shingle as a distinct element turns the intersection
        sizes into a matrix product.
        """
        occurrences = arrays.concat_ranges(np.zeros_like(self.weights), self.weights)
        shingles = np.repeat(arrays.factorize(self.shingles), self.weights)
        elements = arrays.factorize(occurrences * len(self.shingles) + shingles)
        bag_indices = arrays.row_indices(self.totals())
        is_shared = np.bincount(elements)[elements] > 1
        bag_indices = bag_indices[is_shared]
        elements = arrays.factorize(elements[is_shared])

        intersection = np.zeros((len(rows), len(self)))
        block_size = max(_MATRIX_CELLS // len(self), 1)
        num_elements = elements.max(initial=-1) + 1
        for start in range(0, num_elements, block_size):
            in_block = (start <= elements) & (elements < start + block_size)
            matrix = np.zeros(
                (len(self), min(block_size, num_elements - start)), np.float32
            )
            matrix[bag_indices[in_block], elements[in_block] - start] = 1
            intersection += matrix[rows] @ matrix.T
        intersection[np.arange(len(rows)), rows] = self.totals()[rows]
        return intersection / (self.totals()[rows, None] + self.totals() - intersection)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute each bag's signature: the minimum arrival time in each of `num_slots` slots.

    Points are only generated up to a time horizon. The initial horizon lets most bags fill every
    slot and is doubled for the rest, so the result matches that of the untruncated processes.
    """
    signatures = np.full((len(bags), num_slots), _INFINITE_TIME)
    horizons = (
        int(num_slots * (math.log(num_slots) + 2) * 2**_TIME_BITS) // bags.totals()
    )
    while len(unfilled := np.flatnonzero((signatures == _INFINITE_TIME).any(axis=1))):
        for rows in np.array_split(
            unfilled, math.ceil(len(unfilled) / _BAGS_PER_BATCH)
        ):
            signatures[rows] = _earliest_points(
                bags.take(rows), horizons[rows], num_slots
            )
        horizons[unfilled] *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding the hash with the band index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = arrays.mix64(keys + column)
    return keys.view(np.int64)


def _earliest_points(bags: Bags, horizons: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the minimum arrival time per bag and slot, up to each bag's horizon.

    Each iteration advances every single-level process by its estimated number of remaining points.
    """
    min_times = np.full(len(bags) * num_slots, _INFINITE_TIME)

    def update_slots(rows: np.ndarray, draws: np.ndarray, times: np.ndarray) -> None:
        slots = (draws & (1 << _SLOT_BITS) - 1).view(np.int64) * num_slots >> _SLOT_BITS
        np.minimum.at(min_times, rows * num_slots + slots, times)

    upper_levels = _upper_level_processes(bags, horizons)
    rows = np.concatenate(
        [upper_levels["bag"], arrays.row_indices(np.diff(bags.offsets))]
    )
    states = np.concatenate([upper_levels["state"], bags.shingles])
    times = np.concatenate(
        [upper_levels["time"], np.zeros(len(bags.shingles), np.int64)]
    )
    update_slots(
        upper_levels["bag"],
        arrays.mix64(upper_levels["state"]),
        times[: len(upper_levels)],
    )
    while len(rows):
        counts = (horizons[rows] - times >> _TIME_BITS) + 1
        process_ids = arrays.row_indices(counts)
        offsets = arrays.lengths_to_offsets(counts)
        steps = arrays.concat_ranges(np.ones_like(counts), counts).view(np.uint64)
        draws = arrays.mix64(states[process_ids] + steps * arrays.GOLDEN_GAMMA)
        elapsed = arrays.lengths_to_offsets(_exponential_wait_times(draws))
        update_slots(
            rows[process_ids],
            draws,
            elapsed[1:] + (times - elapsed[offsets[:-1]])[process_ids],
        )

        states = states + counts.view(np.uint64) * arrays.GOLDEN_GAMMA
        times = times + np.diff(elapsed[offsets])
        active = np.flatnonzero(times < horizons[rows])
        rows, states, times = rows[active], states[active], times[active]
    min_times = min_times.reshape(-1, num_slots)
    return np.where(min_times < horizons[:, None], min_times, _INFINITE_TIME)


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert random draws to exponentially distributed waiting times with rate 1."""
    uniform = ((draws >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (64 - _SLOT_BITS)
    return (np.log(uniform) * -(2.0**_TIME_BITS)).astype(np.int64)


def _upper_level_processes(bags: Bags, horizons: np.ndarray) -> np.ndarray:
    """Return the processes for weight levels above 1, each advanced to its first point.

    Levels with no point before the horizon are dropped.
    """

    def advance(processes: np.ndarray) -> np.ndarray:
        processes["state"] += arrays.GOLDEN_GAMMA
        rates = processes["high"] - processes["low"]
        processes["time"] += (
            _exponential_wait_times(arrays.mix64(processes["state"])) // rates
        )
        return processes[processes["time"] < horizons[processes["bag"]]]

    processes, leaves = advance(_init_range_processes(bags)), [
        np.empty(0, _PROCESS_DTYPE)
    ]
    while len(processes):
        is_leaf = processes["high"] - processes["low"] == 1
        leaves.append(processes[is_leaf])
        with_point, without_point = _split_processes(processes[~is_leaf])
        processes = np.concatenate([with_point, advance(without_point)])
        processes = processes[processes["low"] < processes["weight"]]
    return np.concatenate(leaves)


def _init_range_processes(bags: Bags) -> np.ndarray:
    """Create a process for each range (1, 2], (2, 4], ... that starts below a shingle's weight."""
    repeated = np.flatnonzero(bags.weights > 1)
    counts = np.frexp(bags.weights[repeated] - 1)[1].astype(np.int64)
    indices = np.repeat(repeated, counts)
    exponents = arrays.concat_ranges(np.zeros_like(counts), counts)
    processes = np.zeros(len(indices), _PROCESS_DTYPE)
    processes["bag"] = np.searchsorted(bags.offsets, indices, "right") - 1
    processes["weight"] = bags.weights[indices]
    processes["low"], processes["high"] = 1 << exponents, 2 << exponents
    processes["state"] = arrays.mix64(
        bags.shingles[indices] + exponents.view(np.uint64)
    )
    return processes


def _split_processes(processes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each process's weight range in half.

    The first half returned is chosen uniformly at random and inherits the current point. The
    second must be advanced to draw a new point.
    """
    midpoint = (processes["low"] + processes["high"]) >> 1
    with_point = processes.copy()
    without_point = processes.copy()
    with_point["state"] = arrays.mix64(processes["state"] + 1)
    without_point["state"] = arrays.mix64(processes["state"] + 2)
    point_in_upper = arrays.mix64(processes["state"] + 3) >> 63 > 0
    for half, is_upper in (
        (with_point, point_in_upper),
        (without_point, ~point_in_upper),
    ):
        half["low"] = np.where(is_upper, midpoint, processes["low"])
        half["high"] = np.where(is_upper, processes["high"], midpoint)
    return with_point, without_point
