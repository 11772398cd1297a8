"""Anchors (minimizers) used to route identical windows from different texts to the same shard.

A window's anchor is the minimum hash of its k-grams (Schleimer et al., "Winnowing", 2003). It
depends only on the window's bytes, and consecutive windows usually share it, so a text splits into
a small number of *pieces*: spans whose windows all have the same anchor.
"""

from typing import NamedTuple

import numpy as np

from cartpath.llm.support.arrays import (
    mix64,
    run_start_mask,
    sorted_distinct,
    window_hashes,
)
from cartpath.llm.support.texts import Texts

_MIN_ANCHOR_LENGTH = 64

# Stop lengthening periodic anchors this close to the window size, to avoid one piece per window.
_PERIODIC_MARGIN = 8

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)

# The anchor never changes in periodic text, so split it at this byte interval into similar pieces.
_PERIODIC_PIECE_SIZE = 256


class Pieces(NamedTuple):
    """Byte spans ``[start, stop)`` of text ``row``, each with its anchor and occurrence count."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray

    def where(self, mask: np.ndarray) -> "Pieces":
        """Select pieces by boolean mask or index array."""
        return Pieces(*(field[mask] for field in self))

    def bytes_in(self, texts: Texts) -> Texts:
        """Extract each piece's bytes from ``texts``."""
        return texts.cut(self.row, self.start, self.stop)


def split_by_anchor(texts: Texts, window: int, crowded: np.ndarray) -> Pieces:
    """Split texts into pieces that cover every window exactly once.

    Windows with a hot anchor (one listed in ``crowded``) are assigned a longer anchor.
    """
    rows = np.arange(len(texts))
    base_offsets = np.zeros(len(texts), int)
    results = []
    lengths = _anchor_lengths(window)
    for length in lengths:
        pieces = _pieces(texts, window, length)
        needs_resplit = np.isin(pieces.anchor, crowded) & (length < lengths[-1])
        offset = base_offsets[pieces.row]
        rebased = pieces._replace(
            row=rows[pieces.row], start=pieces.start + offset, stop=pieces.stop + offset
        )
        results.append(rebased.where(~needs_resplit))
        if not needs_resplit.any():
            break
        texts = pieces.where(needs_resplit).bytes_in(texts)
        rows = rebased.row[needs_resplit]
        base_offsets = rebased.start[needs_resplit]
    return Pieces(*map(np.concatenate, zip(*results)))


def find_hot_anchors(sample: Texts, window: int, limit: int) -> np.ndarray:
    """Return the anchors shared by more than ``limit`` distinct pieces in the sample.

    Hot anchors arise when a common passage appears in many different contexts. Identical pieces
    count only once because they are deduplicated before sorting.
    """
    hot_by_length = []
    for length in _anchor_lengths(window):
        pieces = _pieces(sample, window, length)
        pieces = pieces.where(
            np.isin(pieces.anchor, _find_frequent_values(pieces.anchor, limit))
        )
        content_ids = (
            pieces.bytes_in(sample).to_arrow().dictionary_encode().indices.to_numpy()
        )
        _, distinct_indices = np.unique(content_ids, return_index=True)
        hot_anchors = _find_frequent_values(pieces.anchor[distinct_indices], limit)
        if window - length <= _PERIODIC_MARGIN:
            hot_anchors = np.setdiff1d(hot_anchors, _find_periodic_anchors(pieces))
        hot_by_length.append(hot_anchors)
        sample = pieces.where(np.isin(pieces.anchor, hot_by_length[-1])).bytes_in(
            sample
        )
    return np.concatenate(hot_by_length)


def _find_periodic_anchors(pieces: Pieces) -> np.ndarray:
    """Return the anchors that occur more than once within a single text."""
    by_anchor = pieces.where(np.lexsort([pieces.row, pieces.anchor]))
    is_repeated = ~run_start_mask(by_anchor.anchor, by_anchor.row) | (
        by_anchor.occurrences > 1
    )
    return by_anchor.anchor[is_repeated]


def _find_frequent_values(values: np.ndarray, limit: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts > limit]


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, each halving the remaining gap to the window size."""
    lengths = [min(_MIN_ANCHOR_LENGTH, (window + 1) // 2)]
    while lengths[-1] < window:
        lengths.append((lengths[-1] + window + 1) // 2)
    return lengths


def _pieces(texts: Texts, window: int, length: int) -> Pieces:
    changes, anchors = _anchor_changes(texts.data, window, length)
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    bounds = sorted_distinct(np.concatenate([changes, texts.offsets, start_limits]))
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < start_limits[rows]
    rows = rows[within_text]
    starts = bounds[:-1][within_text]
    ends = bounds[1:][within_text]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    starts = starts - texts.offsets[rows]
    stops = ends + window - 1 - texts.offsets[rows]

    is_run_start = run_start_mask(rows, anchors, starts // _PERIODIC_PIECE_SIZE)
    firsts = np.flatnonzero(is_run_start)
    lasts = np.flatnonzero(np.roll(is_run_start, -1))
    return Pieces(
        rows[firsts], starts[firsts], stops[lasts], anchors[firsts], lasts - firsts + 1
    )


def _anchor_changes(
    data: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = window_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], length
        )
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(packed, window - length + 1)
        changes = np.flatnonzero(run_start_mask(minima))
        positions = (minima[changes] & _POSITION_MASK).astype(int)
        results.append((offset + changes, offset + positions, hashes[positions]))
    changes, positions, hashes = map(np.concatenate, zip(*results))
    is_new_position = run_start_mask(positions)
    return changes[is_new_position], mix64(hashes[is_new_position] + length).view(
        np.int64
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
