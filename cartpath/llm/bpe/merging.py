"""Byte-pair merging using a priority queue of ranks backed by a hierarchical bitmap.

All pre-tokens in a batch share one linked list and one queue, so each merge is applied at all its
positions at once. The cost per byte is independent of pre-token length.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from cartpath.llm.support.arrays import list_array, run_start_mask, sorted_distinct
from cartpath.llm.support.texts import Texts

# Initial pair ranks are computed in batches to bound the size of temporary arrays.
_PAIRS_PER_BATCH = 1 << 16


class RankBitmap:
    """Hierarchical bitmap of ranks in 64-bit words; each parent bit marks a nonzero child word."""

    def __init__(self, size: int):
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def add(self, rank: int) -> None:
        """Set the rank's bit and its ancestor bits."""
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit

    def pop_lowest(self) -> int:
        """Remove and return the lowest rank, following the lowest set bit down from the root."""
        lowest = 0
        for words in reversed(self._levels):
            word = words[lowest]
            lowest = 64 * lowest + (word & -word).bit_length() - 1
        index = lowest
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return lowest


class RankQueue:
    """Bucket queue of positions keyed by merge rank. Stale entries stay queued until drained."""

    def __init__(self, size: int):
        self._size = size
        self._occupied = RankBitmap(size)
        self._buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue positions by rank, skipping those with the no-merge sentinel rank ``size``."""
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks < self._size]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._occupied.add(rank)
            self._buckets[rank].append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its positions until the queue is empty."""
        while self._occupied:
            rank = self._occupied.pop_lowest()
            yield rank, np.concatenate(self._buckets.pop(rank), dtype=np.intp)


class MergeTable:
    """Lookup table from token pairs to merged tokens; a token's ID is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[np.iinfo(np.int64).max] = self.size
        self._pairs, self._ranks = np.array(sorted(merges.items())).T.copy()

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair cannot be merged."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], self.size)


def merge_pre_tokens(pre_tokens: Texts, table: MergeTable) -> pa.ListArray:
    """Return each pre-token's token IDs, merging the lowest rank first and the leftmost on ties."""
    linked_list = _TokenLinkedList(pre_tokens, table)
    queue = RankQueue(table.size)
    for start in range(0, len(linked_list.pair_ranks), _PAIRS_PER_BATCH):
        positions = np.arange(
            start, min(start + _PAIRS_PER_BATCH, len(linked_list.pair_ranks))
        )
        queue.push(linked_list.rank_byte_pairs(positions), positions)
    for rank, entries in queue.drain():
        valid_positions = sorted_distinct(
            entries[linked_list.pair_ranks[entries] == rank]
        )
        if len(valid_positions):
            requeue_positions = linked_list.merge(rank, valid_positions)
            queue.push(linked_list.pair_ranks[requeue_positions], requeue_positions)
    return linked_list.token_lists()


class _TokenLinkedList:
    """A doubly linked list of tokens, with unmergeable sentinels delimiting each pre-token."""

    _ABSORBED = -1

    def __init__(self, pre_tokens: Texts, table: MergeTable):
        self._table = table
        self._tokens = np.insert(
            table.byte_tokens[pre_tokens.data], pre_tokens.offsets, table.size
        )
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self.pair_ranks = np.empty(len(self._tokens) - 1, np.int32)

    def rank_byte_pairs(self, positions: np.ndarray) -> np.ndarray:
        """Store and return the rank of the pair starting at each position. Call before merging."""
        pairs = self._tokens[positions], self._tokens[positions + 1]
        self.pair_ranks[positions] = ranks = self._table.rank_of(*pairs)
        return ranks

    def merge(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Merge the pairs at the given ascending positions and return the positions to requeue."""
        heads = self._without_overlaps(positions)
        tails = self._after[heads]
        prev_nodes = self._before[heads]
        next_nodes = self._after[tails]
        left_tokens = self._tokens[prev_nodes]
        adjacent_merges = np.flatnonzero(next_nodes[:-1] == heads[1:]) + 1
        prev_nodes[adjacent_merges], left_tokens[adjacent_merges] = (
            heads[adjacent_merges - 1],
            rank,
        )
        left_ranks = self._table.rank_of(left_tokens, rank)
        right_ranks = self._table.rank_of(rank, self._tokens[next_nodes])

        # If a merge creates a lower-rank pair, that pair takes priority, so defer the later merges.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        to_apply = slice(preempting[0] + 1 if len(preempting) else None)
        heads = heads[to_apply]
        tails = tails[to_apply]
        prev_nodes = prev_nodes[to_apply]
        next_nodes = next_nodes[to_apply]

        self._tokens[heads], self._tokens[tails] = rank, self._ABSORBED
        self._after[heads], self._before[next_nodes] = next_nodes, heads
        self.pair_ranks[tails] = self._table.size
        self.pair_ranks[heads] = right_ranks[to_apply]
        self.pair_ranks[prev_nodes] = left_ranks[to_apply]
        return np.concatenate([prev_nodes, heads, positions[positions > heads[-1]]])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in runs like ``aaaa``."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def token_lists(self) -> pa.ListArray:
        """Return the remaining token IDs between sentinels, one list per pre-token."""
        tokens = self._tokens[self._tokens != self._ABSORBED]
        sentinels = np.flatnonzero(tokens == self._table.size)
        return list_array(
            sentinels - np.arange(len(sentinels)), np.delete(tokens, sentinels)
        )
