"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

Match = tuple[int, int]


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Return the position pairs of matching items, in increasing order on both sides.

    Common prefixes and suffixes are matched first. The longest increasing subsequence of items
    unique on both sides then splits the rest into gaps, which are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if not left_range or not right_range:
            continue
        left_unique, right_unique = _unique_positions(
            left, left_range
        ), _unique_positions(right, right_range)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def add_moved_matches(
    left: Mapping[int, Hashable],
    right: Mapping[int, Hashable],
    aligned: Sequence[Match],
) -> list[Match]:
    """Extend an alignment with blocks that were moved or are repeated on the left.

    Both sides map ascending positions to items, and every left item must occur on the right.
    Aligned blocks are extended as far as possible. Each unmatched item, rarest first, then starts a
    block at its first position on the right. Returns one match per left position, in order.
    """
    left_to_right = dict(aligned)
    counts = Counter(right.values())
    first_positions = {item: position for position, item in reversed(right.items())}

    def extend_match(left_anchor: int, right_anchor: int) -> None:
        left_to_right[left_anchor] = right_anchor
        for step in (1, -1):
            left_pos = left_anchor + step
            right_pos = right_anchor + step
            while (
                left_pos in left
                and left_pos not in left_to_right
                and right.get(right_pos) == left[left_pos]
            ):
                left_to_right[left_pos] = right_pos
                left_pos = left_pos + step
                right_pos = right_pos + step

    for match in aligned:
        extend_match(*match)
    for unmatched_pos in sorted(
        left.keys() - left_to_right.keys(), key=lambda pos: (counts[left[pos]], pos)
    ):
        if unmatched_pos not in left_to_right:
            extend_match(unmatched_pos, first_positions[left[unmatched_pos]])
    return sorted(left_to_right.items())


def _unique_positions(
    items: Sequence[Hashable], index_range: range
) -> dict[Hashable, int]:
    positions = {}
    for position in index_range:
        positions[items[position]] = None if items[position] in positions else position
    return {
        item: position for item, position in positions.items() if position is not None
    }


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    tail_values, tail_pairs, predecessors = [], [], {}
    for pair in pairs:
        idx = bisect_left(tail_values, pair[1])
        predecessors[pair] = tail_pairs[idx - 1] if idx else None
        tail_values[idx : idx + 1], tail_pairs[idx : idx + 1] = [pair[1]], [pair]
    subsequence = []
    current = tail_pairs[-1] if tail_pairs else None
    while current:
        subsequence.append(current)
        current = predecessors[current]
    return subsequence[::-1]
