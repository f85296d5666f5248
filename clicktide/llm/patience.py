"""Patience diff: anchor two sequences on their unique items, then align the gaps in between."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items in ``old`` and ``new``, increasing in both indices."""
    matches, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        i, old_end, j, new_end = gaps.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if i == old_end or j == new_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_candidate_matches(
                index_positions(old, i, old_end), index_positions(new, j, new_end)
            )
        )
        matches += anchors
        for old_pos, new_pos in [*anchors, (old_end, new_end)] if anchors else ():
            gaps.append((i, old_pos, j, new_pos))
            i, j = old_pos + 1, new_pos + 1
    return sorted(matches)


def index_positions(
    items: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    """Map each item to its positions within ``[start, stop)``."""
    positions = defaultdict(list)
    for pos in range(start, stop):
        positions[items[pos]].append(pos)
    return positions


def _find_candidate_matches(
    old_index: dict[Hashable, list[int]], new_index: dict[Hashable, list[int]]
) -> list[Match]:
    """Pair items unique on both sides, or if there are none, all common items in order."""
    common = [
        (old_index[item], positions)
        for item, positions in new_index.items()
        if item in old_index
    ]
    unique = [(old, new) for old, new in common if len(old) == len(new) == 1]
    return sorted(pair for old, new in unique or common for pair in zip(old, new))


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Find the longest subsequence whose second index also increases, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
