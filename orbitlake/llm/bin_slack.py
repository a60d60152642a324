"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths.

Each window takes the longest remaining item, then the multiset of remaining lengths that minimises
its slack. The pattern is repeated while enough items remain, which leaves one of its lengths with
at most half its count and too few items for another window. The number of patterns and the running
time therefore depend only on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Pattern:
    """A packing pattern: item counts by length, and the number of windows that use it."""

    counts: dict[int, int]
    windows: int

    @property
    def filled(self) -> int:
        """The total length of the items in one window."""
        return sum(length * count for length, count in self.counts.items())


def minimum_bin_slack(histogram: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Yield patterns that together pack exactly `histogram[length]` items of each length."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    remaining = {
        length: n for length, n in sorted(histogram.items(), reverse=True) if n
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        counts = Counter({longest: 1}) + max_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        num_windows = min(
            remaining[length] // count for length, count in counts.items()
        )
        for length, count in counts.items():
            remaining[length] -= num_windows * count
            if not remaining[length]:
                del remaining[length]
        yield Pattern(dict(counts), num_windows)


def dissolve_underfilled_patterns(
    patterns: Iterable[Pattern], capacity: int, max_slack_ratio: float
) -> tuple[list[Pattern], Counter[int]]:
    """Unpack the least-filled patterns until slack is within `max_slack_ratio` of the total length.

    Returns the retained patterns and a length histogram of the unpacked items. Nothing is unpacked
    unless concatenating those items would need fewer windows.
    """
    patterns = list(patterns)
    total_length = sum(pattern.filled * pattern.windows for pattern in patterns)
    slack = capacity * sum(pattern.windows for pattern in patterns) - total_length
    retained = sorted(patterns, key=lambda pattern: -pattern.filled)
    unpacked = Counter()
    freed_slack = 0
    while slack - freed_slack > max_slack_ratio * total_length:
        pattern = retained.pop()
        unpacked.update(
            {length: n * pattern.windows for length, n in pattern.counts.items()}
        )
        freed_slack += (capacity - pattern.filled) * pattern.windows
    return (retained, unpacked) if freed_slack >= capacity else (patterns, Counter())


def max_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset with the largest sum up to `capacity`, preferring lengths listed first.

    Bit `s` of the `reachable` bitset is set if some multiset sums to `s`. Items of each length are
    added in groups of 1, 2, 4 and so on (binary splitting). Backtracking selects a group if the
    sum was unreachable without it.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
