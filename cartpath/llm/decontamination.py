"""Detect benchmark contamination using suffix arrays over the training corpus.

Each partition is split into shards of whole documents, without a shuffle. A word-level suffix array
is built for each shard and binary-searched for every suffix of every benchmark item. This gives the
suffix's longest exact match and, if a full window matches, all occurrences of that window.
The benchmark is streamed in batches for each shard, so it does not have to fit in memory.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.support.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
)
from cartpath.llm.support.files import SideTable
from cartpath.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    unique_column_name,
    with_computed_columns,
)
from cartpath.llm.support.texts import WordSplitter

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

_ITEMS_PER_BATCH = 4096
_WORD_SPLITTER = WordSplitter(
    bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
)

# Word ids start at 1. The two sentinels differ, so a match cannot extend past the end of a text.
_END_OF_DOCUMENT, _NOT_IN_SHARD = 0, -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the spans of each ``text`` that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window`` must match in full,
    and an item with no words matches nothing. Adds or replaces ``n_words``, ``n_hit``,
    ``hit_spans`` (end-exclusive word offsets) and ``item_ids`` (distinct sorted strings, with a
    null id as an empty string). Null texts have no words. Each row is checked independently and
    without truncation, regardless of its id or length. An empty corpus returns no rows, and an
    empty benchmark produces no hits.
    """
    return with_computed_columns(
        docs,
        partial(_find_hits, items=_store_benchmark_items(benchmark), window=window),
        ["text"],
        "n_words long, n_hit long, hit_spans array<struct<start: long, stop: long>>,"
        " item_ids array<string>",
        shard_bytes,
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that :func:`find_contamination` would flag, preserving the input columns."""
    items = _store_benchmark_items(benchmark)
    hits_col = unique_column_name(docs, "hits")

    def count_hits(texts: pa.Array) -> Columns:
        return {hits_col: _find_hits(texts, items, window)["n_hit"]}

    with_counts = with_computed_columns(
        docs, count_hits, ["text"], f"{hits_col} long", SHARD_BYTES
    )
    return with_counts.where(F.col(hits_col) == 0).drop(hits_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the longest corpus match starting at each word of each benchmark item.

    Returns ``item_id``, ``item_word``, ``n_words``, and the location of one occurrence as
    ``doc_id`` and ``doc_word``. Words that do not appear in the corpus produce no row.
    """
    items = _store_benchmark_items(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_batch in slice_batches(batches, shard_bytes):
            shard = _ShardIndex(doc_batch["text"])
            for item_batch in items.blocks(_ITEMS_PER_BATCH):
                probes = shard.suffixes_of(item_batch["text"])
                lengths, positions = shard.longest_matches(probes)
                has_match = lengths > 0
                doc_indices = shard.rows_at(positions[has_match])
                yield {
                    "item_id": item_batch["item_id"].take(probes.items[has_match]),
                    "item_word": probes.offsets[has_match],
                    "n_words": lengths[has_match],
                    "doc_id": doc_batch["doc_id"].take(doc_indices),
                    "doc_word": positions[has_match] - shard.starts[doc_indices],
                }

    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    return (
        map_partitions(docs.select("doc_id", "text"), search_partition, schema)
        .groupBy("item_id", "item_word")
        .agg(F.max(F.struct("n_words", "doc_id", "doc_word")).alias("longest"))
        .select("item_id", "item_word", "longest.*")
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each suffix ends at the next 0 sentinel, and ties are broken by position.
    """
    count = len(symbols)
    suffix_array = np.arange(count)
    ranks = np.empty(count, np.int64)
    keys = np.where(symbols == _END_OF_DOCUMENT, suffix_array - count, symbols)
    tied_indices, prefix_length = np.arange(count), 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = positions = suffix_array[tied_indices][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[positions] = np.maximum.accumulate(
            np.where(is_run_start, tied_indices, 0)
        )
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_indices = tied_indices[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * count + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


class _Probes(NamedTuple):
    """Search patterns stored as slices of ``symbols``, defined by ``starts`` and ``lengths``.

    ``items`` holds each pattern's benchmark row index, and ``offsets`` its word offset in that row.
    """

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> "_Probes":
        return _Probes(self.symbols, *(field[mask] for field in self[1:]))


class _ShardIndex:
    """Suffix array index over the concatenated word ids of a shard's documents."""

    def __init__(self, texts: pa.Array):
        words, offsets = _WORD_SPLITTER.split(texts)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._symbols = np.insert(
            encoded.indices.to_numpy() + 1, offsets[1:], _END_OF_DOCUMENT
        )
        self.starts = offsets + np.arange(len(offsets))
        self.suffixes = build_suffix_array(self._symbols)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def suffixes_of(self, items: pa.Array) -> _Probes:
        """Return every suffix of every item, encoded with this shard's word ids."""
        words, offsets = _WORD_SPLITTER.split(items)
        word_ids = pc.add(pc.index_in(words, self._vocabulary), 1).fill_null(
            _NOT_IN_SHARD
        )
        symbols = np.insert(word_ids.to_numpy(), offsets[1:], _NOT_IN_SHARD)
        rows = offsets_to_row_indices(offsets)
        positions = np.arange(len(words))
        lengths = offsets[rows + 1] - positions
        return _Probes(
            symbols, positions + rows, lengths, rows, positions - offsets[rows]
        )

    def longest_matches(self, probes: _Probes) -> tuple[np.ndarray, np.ndarray]:
        """Return the length in words and one position of each probe's longest prefix match."""
        insertion_points, left_lcp, right_lcp = self._bisect(probes, past_equals=False)
        best_indices = insertion_points - (left_lcp >= right_lcp)
        return np.maximum(left_lcp, right_lcp), self.suffixes[best_indices]

    def slots_of(self, probes: _Probes) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array bounds of the suffixes that start with each probe."""
        return (
            self._bisect(probes, past_equals=False)[0],
            self._bisect(probes, past_equals=True)[0],
        )

    def _bisect(self, probes: _Probes, past_equals: bool) -> tuple[np.ndarray, ...]:
        """Binary-search the suffix array for each probe's insertion point.

        Also returns the longest common prefix (LCP) lengths with the suffixes on either side.
        """
        low, left_lcp, right_lcp = np.zeros((3, len(probes.starts)), np.int64)
        high = np.full(len(low), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix_pos = self.suffixes[mid]
            probe_pos = probes.starts[active]
            lengths = probes.lengths[active]
            lcp = np.minimum(left_lcp[active], right_lcp[active])
            pending = np.flatnonzero(lcp < lengths)
            while len(pending):
                offset = lcp[pending]
                pending = pending[
                    self._symbols[suffix_pos[pending] + offset]
                    == probes.symbols[probe_pos[pending] + offset]
                ]
                lcp[pending] += 1
                pending = pending[lcp[pending] < lengths[pending]]
            is_smaller = (
                self._symbols[suffix_pos + lcp] < probes.symbols[probe_pos + lcp]
            )
            go_right = np.where(lcp == lengths, past_equals, is_smaller)
            low[active[go_right]], left_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], right_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, left_lcp, right_lcp


def _store_benchmark_items(benchmark: DataFrame) -> SideTable:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return SideTable.store(benchmark.select(item_id.alias("item_id"), "text"))


def _find_hits(texts: pa.Array, items: SideTable, window: int) -> Columns:
    shard = _ShardIndex(texts)
    item_ids = [set() for _ in range(len(texts))]
    starts = stops = np.zeros(0, np.int64)
    for batch in items.blocks(_ITEMS_PER_BATCH):
        for positions, length, (doc_rows, item_rows) in _find_window_occurrences(
            shard, batch["text"], window
        ):
            starts = np.append(starts, positions)
            stops = np.append(stops, positions + length)
            for row, item_id in zip(
                doc_rows.tolist(), batch["item_id"].take(item_rows).to_pylist()
            ):
                item_ids[row].add(item_id)
        starts, stops = merge_spans(starts, stops)

    rows = shard.rows_at(starts)
    bounds = [starts - shard.starts[rows], stops - shard.starts[rows]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return {
        "n_words": np.diff(shard.starts) - 1,
        "n_hit": np.bincount(rows, stops - starts, len(texts)).astype(np.int64),
        "hit_spans": list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), spans
        ),
        "item_ids": [sorted(ids) for ids in item_ids],
    }


def _find_window_occurrences(
    shard: _ShardIndex, items: pa.Array, window: int
) -> Iterator[tuple[np.ndarray, int, tuple[np.ndarray, np.ndarray]]]:
    """For each window length, yield match positions, the length and (document, item) row pairs."""
    suffixes = shard.suffixes_of(items)
    match_len, _ = shard.longest_matches(suffixes)
    min_len = np.minimum(suffixes.offsets + suffixes.lengths, window)
    for length in sorted_distinct(min_len[match_len >= min_len]).tolist():
        windows = suffixes._replace(lengths=min_len).where(
            (match_len >= min_len) & (min_len == length)
        )
        lows, highs = shard.slots_of(windows)
        # Identical windows share a suffix array range, so deduplicate to scan each range only once.
        unique_lows, first_indices = np.unique(lows, return_index=True)
        sizes = highs[first_indices] - unique_lows
        positions = shard.suffixes[concat_ranges(unique_lows, sizes)]
        doc_keys, doc_rows = _distinct_pairs(
            np.repeat(unique_lows, sizes), shard.rows_at(positions)
        )
        item_keys, item_rows = _distinct_pairs(lows, windows.items)
        starts = np.searchsorted(doc_keys, item_keys)
        counts = np.searchsorted(doc_keys, item_keys, "right") - starts
        pairs = _distinct_pairs(
            doc_rows[concat_ranges(starts, counts)], np.repeat(item_rows, counts)
        )
        yield positions, length, pairs


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(left << 32 | right), 1 << 32)
