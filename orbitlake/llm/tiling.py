"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile pairs a token sequence in an item with an equal sequence in a document. Each step turns the
longest match among the unmarked tokens into a tile, so reordered sequences still match.
"""

from typing import NamedTuple

import numpy as np

from orbitlake.llm import arrays

_INITIAL_SEARCH_LENGTH = 20

# Sentinels for marked tokens and for padding at both ends. They never match the other sequence.
_ITEM_MARK, _DOCUMENT_MARK = 0, 1


class Tile(NamedTuple):
    """A match of `length` tokens at `item_start` in the item and `start` in the document."""

    item_start: int
    start: int
    length: int


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int) -> list[Tile]:
    """Return all tiles of at least `min_length` tokens, breaking length ties by earliest position.

    Long matches are found first, using long hash windows that produce few hits. A match that
    overlaps a new tile triggers a rescan. When a scan is exhausted, the search length is halved.
    """
    codes = np.split(
        arrays.factorize(np.concatenate([item, document])) + 2, [len(item)]
    )
    item = np.pad(codes[0], 1, constant_values=_ITEM_MARK)
    document = np.pad(codes[1], 1, constant_values=_DOCUMENT_MARK)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while (item != _ITEM_MARK).sum() >= min_length:
        prev_tile_count = len(tiles)
        for a, b, length in map(
            np.ndarray.tolist, _maximal_matches(item, document, search_length)
        ):
            if np.array_equal(item[a : a + length], document[b : b + length]):
                item[a : a + length], document[b : b + length] = (
                    _ITEM_MARK,
                    _DOCUMENT_MARK,
                )
                tiles.append(Tile(a - 1, b - 1, length))
            elif len(tiles) > prev_tile_count:
                break
        else:
            if search_length == min_length:
                break
            search_length = max(search_length // 2, min_length)
    return tiles


def _maximal_matches(
    item: np.ndarray, document: np.ndarray, search_length: int
) -> np.ndarray:
    """Return maximal matches of at least `search_length` tokens, longest first.

    Each row is (item start, document start, length). Only the first and last hash hit of a match
    are enumerated, which keeps repetitive text cheap. First and last hits alternate along each
    diagonal.
    """
    seqs = (item, document)
    token_hashes = (arrays.mix64(seq[1:-1].view(np.uint64)) for seq in seqs)
    hashes = [arrays.window_hashes(tokens, search_length) for tokens in token_hashes]
    windows = np.split(arrays.factorize(np.concatenate(hashes)) << 32, [len(hashes[0])])
    a, b = _find_match_boundaries(
        windows, [seq[: len(keys)] for seq, keys in zip(seqs, windows)]
    )
    last_hits, _ = _find_match_boundaries(
        windows, [seq[search_length + 1 :] for seq in seqs]
    )
    lengths = last_hits - a + search_length
    return np.column_stack([a + 1, b + 1, lengths])[np.lexsort((b, a, -lengths))]


def _find_match_boundaries(
    windows: list[np.ndarray], neighbors: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return index pairs of equal windows whose adjacent tokens differ, sorted by diagonal."""
    item_keys, doc_keys = (window | token for window, token in zip(windows, neighbors))
    order = np.argsort(item_keys)
    bounds = (windows[1], doc_keys, doc_keys + 1, windows[1] + (1 << 32))
    start, eq_start, eq_end, end = (
        np.searchsorted(item_keys[order], bound) for bound in bounds
    )
    counts = np.concatenate([eq_start - start, end - eq_end])
    a = order[arrays.concat_ranges(np.concatenate([start, eq_end]), counts)]
    b = np.repeat(np.tile(np.arange(len(doc_keys)), 2), counts)
    by_diagonal = np.lexsort((a, b - a))
    return a[by_diagonal], b[by_diagonal]
