"""External-memory induced suffix sorting (SA-IS) with longest common prefix (LCP) lengths.

Follows Nong, Zhang and Chan (2009) and the external-memory variant by Bingmann, Fischer and
Osipov (2013). A leftmost S-type (LMS) suffix, or *valley*, is smaller than both its neighbours in
the text. Once the LMS suffixes are sorted, an ascending pass induces the order of the L-type
suffixes (those larger than their right neighbour), and a descending pass induces the S-type
suffixes. LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text.

At each level, a pass pops (key, position, LCP) tuples from a disk-backed queue and pushes tuples
for their left neighbours. The suffix array is streamed in blocks and never fully materialized.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from cartpath.llm.repeats.external import (
    RadixQueue,
    Spool,
    Workspace,
    sorted_by_key,
    stable_argsort,
)
from cartpath.llm.support.arrays import dense_ranks, run_start_mask

Blocks = Iterable[np.ndarray]

_UNKNOWN = -1
_MAX_COMPARISON_WIDTH = 32


def sorted_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffixes in descending order as blocks of positions and LCP lengths.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    Suffixes are compared by their first ``depth`` symbols. Each LCP is relative to the previous
    suffix in the output.
    """
    if len(text) == 1:
        yield np.zeros(1, int), np.zeros(1, int)
        return
    level = _RecursionLevel(text, alphabet_size, depth, workspace)
    lms = level.find_valleys()
    ranks, n_ranks = level.name_stretches(lms)
    # LMS positions are at least two symbols apart, so the reduced text needs only half the depth.
    reduced_suffixes = sorted_suffixes(ranks, n_ranks, max(depth // 2, 1), workspace)
    seeds = _reverse_blocks(level.valley_tuples(lms, reduced_suffixes), workspace)
    for _, positions, lcp in level.induce(seeds):
        yield positions, lcp


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one position, inserting ``fill_value`` at the start."""
    return np.concatenate([np.array([fill_value], values.dtype), values[:-1]])


def _reverse_blocks(blocks: Blocks, workspace: Workspace) -> Blocks:
    """Reverse the tuple stream, realigning each LCP to the tuple's new predecessor."""
    stack = Spool(workspace)
    for block in blocks:
        stack.append(block)
    carry_lcp = 0
    while stack:
        block = stack.pop_last()[:, ::-1].copy()
        block[2], carry_lcp = _shift_right(block[2], carry_lcp), block[2, -1]
        yield block


class _RunningMinima:
    """Streaming range minimum queries for ranges that end in the latest block.

    Earlier blocks are reduced to a monotonic stack of the values smaller than all later ones.
    A value's time is its 1-based position in the stream.
    """

    def __init__(self, max_value: int):
        self.clock = 0
        self._times = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.min_scalar_type(max_value + 1))

    def advance(
        self, block: np.ndarray, after: np.ndarray, until: np.ndarray
    ) -> np.ndarray:
        """Consume a block and return the minimum of each range ``after < time <= until``."""
        values = np.concatenate([self._values, block.astype(self._values.dtype)])
        offset = len(self._values) - self.clock
        starts, stops = after + offset, until + offset
        cross_block = np.flatnonzero(after < self.clock)
        starts[cross_block] = np.searchsorted(self._times, after[cross_block], "right")

        powers = np.frexp(stops - starts)[1].astype(np.int64) - 1
        table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
        table[0] = values
        for power in range(1, len(table)):
            half = 1 << (power - 1)
            np.minimum(
                table[power - 1, :-half],
                table[power - 1, half:],
                out=table[power, :-half],
            )
        rows = powers * len(values)
        minima = np.minimum(
            table.take(rows + starts), table.take(rows + stops - (1 << powers))
        )

        times = np.concatenate([self._times, self.clock + 1 + np.arange(len(block))])
        stack = np.flatnonzero(
            run_start_mask(np.minimum.accumulate(values[::-1]))[::-1]
        )
        self._times, self._values, self.clock = (
            times[stack],
            values[stack],
            self.clock + len(block),
        )
        return minima


class _RecursionLevel:
    """A single level of the SA-IS recursion.

    A tuple's key is twice the rank of its first symbol in the direction of the pass. Seeds add one
    to the key so that they sort after induced suffixes starting with the same symbol.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
    ):
        self._text = text
        self._alphabet = alphabet_size
        self._depth = depth
        self._workspace = workspace
        self._index_type = (
            np.int32 if max(len(text), alphabet_size) < 1 << 30 else np.int64
        )

    def find_valleys(self) -> np.ndarray:
        """Return the LMS positions (local minima of the symbol sequence) in text order."""
        lms = self._workspace.array(len(self._text) // 2 + 1, self._index_type)
        count = 0
        changes = np.zeros(1, int)
        is_descent = np.zeros(1, bool)
        for chunk in self._workspace.steps(len(self._text) - 1):
            left = self._text[:-1][chunk]
            right = self._text[1:][chunk]
            mismatches = np.flatnonzero(left != right)
            changes = np.concatenate([changes[-1:], chunk.start + 1 + mismatches])
            is_descent = np.concatenate([is_descent[-1:], (left > right)[mismatches]])
            chunk_lms = changes[np.flatnonzero(is_descent[:-1] & ~is_descent[1:])]
            lms[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        lms[count] = len(self._text) - 1
        return lms[: count + 1]

    def name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        workspace, text = self._workspace, self._text
        lms_lookup = workspace.array(len(text) // 2 + 1, self._index_type)
        for chunk in workspace.steps(len(lms)):
            lms_lookup[lms[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        unsorted_seeds = (
            self._tuples(lms[chunk], 1) for chunk in workspace.steps(len(lms))
        )

        ranks = workspace.array(len(lms), self._index_type)
        minima = _RunningMinima(self._depth)
        n_ranks = 0
        last_time = 0
        last_length = 0
        for keys, positions, lcp in self.induce(map(sorted_by_key, unsorted_seeds)):
            is_descent = text.take(positions - 1) > text.take(positions)
            lms_offsets = np.flatnonzero(is_descent & (keys & 1 == 0))
            times = np.concatenate([[last_time], minima.clock + 1 + lms_offsets])
            lms_lcp = minima.advance(lcp, times[:-1], times[1:])
            lms_indices = lms_lookup.take(positions[lms_offsets] // 2)
            lengths = np.append(
                last_length, lms.take(lms_indices + 1) - lms.take(lms_indices) + 1
            )
            is_new = (lms_lcp < lengths[1:]) | (lengths[1:] != lengths[:-1])
            ranks[lms_indices] = n_ranks + np.cumsum(is_new)
            n_ranks = n_ranks + int(is_new.sum())
            last_time = times[-1]
            last_length = lengths[-1]
        # Ranks were assigned in descending order, so invert them. The sentinel keeps rank 0.
        for chunk in workspace.steps(len(ranks) - 1):
            ranks[chunk] = n_ranks + 1 - ranks[chunk]
        return ranks, n_ranks + 1

    def valley_tuples(
        self, lms: np.ndarray, reduced_suffixes: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Blocks:
        """Map the reduced text's sorted suffixes and LCP lengths back to this level's text."""
        last_position = 0
        for lms_indices, reduced_lcp in reduced_suffixes:
            positions = lms.take(lms_indices)
            min_lcp = lms.take(lms_indices + reduced_lcp) - positions
            yield self._tuples(
                positions,
                self._extend(
                    positions, _shift_right(positions, last_position), min_lcp
                ),
            )
            last_position = positions[-1]

    def induce(self, lms_blocks: Blocks) -> Blocks:
        """Induce all suffixes in descending order from LMS suffixes in ascending order."""
        sentinel_position = len(self._text) - 1
        induced = (
            block.compress(
                (block[0] & 1 == 0) | (block[1] == sentinel_position), axis=1
            )
            for block in self._sweep(lms_blocks, falling=False)
        )
        return self._sweep(_reverse_blocks(induced, self._workspace), falling=True)

    def _tuples(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        block = np.empty((3, len(positions)), self._index_type)
        block[0], block[1], block[2] = self._text.take(positions), positions, lcp
        return block

    def _keys(self, positions: np.ndarray, falling: bool) -> np.ndarray:
        """Return the sort keys of induced suffixes, or -1 for positions before the text."""
        symbols = self._text.take(positions).astype(self._index_type)
        keys = 2 * (self._alphabet - 1 - symbols if falling else symbols)
        keys[positions < 0] = -1
        return keys

    def _sweep(self, seeds: Blocks, falling: bool) -> Blocks:
        """Run one induction pass, yielding the seeds and all induced suffixes in order."""
        queue = RadixQueue(self._workspace, 2 * self._alphabet)
        for block in seeds:
            block[0] = self._keys(block[1], falling) + 1
            queue.push(block)

        minima = _RunningMinima(self._depth)
        last_pushed_at = self._workspace.array(self._alphabet, self._index_type)
        last_key, last_position = -1, 0
        for popped in queue.drain():
            block = self._with_chains(popped, queue.floor, falling)
            self._complete_prefixes(block, last_key, last_position)
            keys, positions, lcp = block
            last_key, last_position = keys[-1], positions[-1]

            left_keys = self._keys(positions - 1, falling)
            sources = np.flatnonzero(left_keys >= np.maximum(keys, queue.floor))
            sources = sources[stable_argsort(left_keys[sources])]
            new_keys = left_keys[sources]
            times = minima.clock + 1 + sources
            # The LCP of adjacent suffixes in a bucket is one plus the LCP of their source suffixes.
            is_run_start = run_start_mask(new_keys)
            firsts = np.flatnonzero(is_run_start)
            lasts = np.flatnonzero(np.roll(is_run_start, -1))
            previous_times = np.roll(times, 1)
            previous_times[firsts] = last_pushed_at[new_keys[firsts] // 2]
            last_pushed_at[new_keys[lasts] // 2] = times[lasts]
            new_lcp = np.minimum(
                minima.advance(lcp, previous_times, times) + 1, self._depth
            )
            queue.push(
                np.array([new_keys, positions[sources] - 1, new_lcp], self._index_type)
            )
            yield block

    def _with_chains(self, block: np.ndarray, floor: int, falling: bool) -> np.ndarray:
        """Insert the induced suffixes whose keys are in the block's own range, below ``floor``.

        Each sorts after queued suffixes with the same key, with ties broken by its source's rank.
        Sources may themselves be newly induced, so ranks are resolved by pointer doubling.
        """
        generations = [block]
        sources = [np.arange(block.shape[1])]
        offset = 0
        while True:
            keys, positions, _ = generations[-1]
            left_keys = self._keys(positions - 1, falling)
            in_range = np.flatnonzero((left_keys >= keys) & (left_keys < floor))
            if not len(in_range):
                break
            fields = [
                left_keys[in_range],
                positions[in_range] - 1,
                np.full(len(in_range), _UNKNOWN),
            ]
            generations.append(np.array(fields, self._index_type))
            sources.append(offset + in_range)
            offset += len(keys)
        if len(generations) == 1:
            return block

        tuples = np.concatenate(generations, axis=1)
        ancestors = np.concatenate(sources)
        count = np.int64(len(ancestors))
        order, ranks = dense_ranks(
            tuples[0] * count + np.minimum(np.arange(count), block.shape[1])
        )
        while ranks[order[-1]] < count - 1:
            order, ranks = dense_ranks(ranks * count + ranks[ancestors])
            ancestors = ancestors[ancestors]
        return tuples.take(order, axis=1)

    def _complete_prefixes(
        self, block: np.ndarray, last_key: int, last_position: int
    ) -> None:
        """Fill in missing LCP lengths in place, at key boundaries and in induced chains."""
        keys, positions, lcp = block
        previous_keys = _shift_right(keys, last_key)
        missing = np.flatnonzero((keys != previous_keys) | (lcp == _UNKNOWN))
        lcp[missing] = 0
        missing = missing[keys[missing] >> 1 == previous_keys[missing] >> 1]
        predecessors = _shift_right(positions, last_position)[missing]
        lcp[missing] = self._extend(
            positions[missing], predecessors, np.ones(len(missing), int)
        )

    def _extend(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Extend each suffix pair's LCP from the lower bound ``min_lcp``, up to the sort depth."""
        lcp, width = min_lcp.astype(np.int64), 4
        pending = np.flatnonzero(lcp < self._depth)
        while len(pending):
            offsets = lcp[pending] + np.arange(width)[:, None]
            left_symbols = self._text.take(left[pending] + offsets, mode="clip")
            equal = left_symbols == self._text.take(
                right[pending] + offsets, mode="clip"
            )
            for row in range(1, width):
                equal[row] &= equal[row - 1]
            lcp[pending] += equal.sum(axis=0)
            pending = pending[equal[-1] & (lcp[pending] < self._depth)]
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
        return np.minimum(lcp, self._depth)
