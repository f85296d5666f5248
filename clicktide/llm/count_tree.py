"""Set similarity join over a bounded number of sets, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. The same sum against the upper
corner of a bounding box bounds the overlap with every set inside it (Zhang, Li, Wang, Zhang, Xing
and Yuan, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clicktide.llm.support.arrays import lengths_to_bounds

_FAN_OUT = 8
_MAX_GROUPS = 4096


@dataclass(frozen=True)
class _TreeNode:
    """An R-tree node. Pruning needs only the minimum set size, so the lower corner is omitted."""

    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list[_TreeNode]


class CountTreeJoin:
    """Merges the clusters of any two sets with Jaccard similarity of at least ``threshold_pct``.

    Each set is a non-empty, sorted array of distinct hashes. Sets already in the same cluster are
    never compared, so a group of near-duplicates costs about one comparison per member.

    Attributes:
        classes: Cluster ID of each set: the minimum of the input IDs it has been merged with.
        verified: Number of candidate pairs that passed the bound and were compared token by token.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], cluster_ids: np.ndarray, threshold_pct: int
    ) -> None:
        self.classes = cluster_ids.copy()
        self.verified = 0
        self._sets, self._percent = sets, threshold_pct
        self._sizes = np.array([len(tokens) for tokens in sets])
        # With about one token per bucket, the count vectors of unrelated sets differ widely.
        num_buckets = min(int(self._sizes.mean()) + 16, _MAX_GROUPS)
        self._points = np.empty((len(sets), num_buckets), np.int32)
        for point, tokens in zip(self._points, sets):
            point[:] = np.bincount(
                (tokens % num_buckets).view(np.int64), minlength=num_buckets
            )

    def join(self, probes: np.ndarray, indexed: np.ndarray) -> None:
        """Build a tree over the ``indexed`` sets and query it with all ``probes`` in one batch."""
        if len(probes) and len(indexed):
            self._descend(self._bulk_load(indexed), probes)

    def _bulk_load(self, members: np.ndarray) -> _TreeNode:
        """Build top-down, splitting by set size while it can prune, then by the widest dimension."""
        sizes = self._sizes[members]
        if len(members) == 1:
            return _TreeNode(members, self._points[members[0]], sizes[0], [])
        points = self._points[members]
        upper_corner = points.max(axis=0)
        split_by_size = 100 * sizes.min() < self._percent * sizes.max()
        sort_key = (
            sizes
            if split_by_size
            else points[:, (upper_corner - points.min(axis=0)).argmax()]
        )
        parts = np.array_split(members[sort_key.argsort()], min(_FAN_OUT, len(members)))
        return _TreeNode(
            members,
            upper_corner,
            sizes.min(),
            [self._bulk_load(part) for part in parts],
        )

    def _descend(self, node: _TreeNode, probes: np.ndarray) -> None:
        member_clusters = self.classes[node.members]
        if (member_clusters == member_clusters[0]).all():
            probes = probes[self.classes[probes] != member_clusters[0]]
        if len(probes):
            max_overlap = np.minimum(self._points[probes], node.upper_corner).sum(
                axis=1
            )
            best_case_size = np.maximum(max_overlap, node.least_size)
            probes = probes[
                self._suffices(max_overlap, self._sizes[probes], best_case_size)
            ]
        if not len(probes):
            return
        for child in node.children:
            self._descend(child, probes)
        if not node.children:
            self._verify(node.members[0], probes)

    def _verify(self, member: int, probes: np.ndarray) -> None:
        self.verified += len(probes)
        tokens = self._sets[member]
        sizes = self._sizes[probes]
        probe_tokens = np.concatenate([self._sets[probe] for probe in probes])
        is_shared = (
            tokens.take(np.searchsorted(tokens, probe_tokens), mode="clip")
            == probe_tokens
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        ids_to_merge = self.classes[
            np.append(probes[self._suffices(overlap, sizes, len(tokens))], member)
        ]
        if len(ids_to_merge) > 1:
            self.classes[np.isin(self.classes, ids_to_merge)] = ids_to_merge.min()

    def _suffices(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray | int
    ):
        return 100 * overlap >= self._percent * (sizes + other_sizes - overlap)
