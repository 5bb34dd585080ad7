"""Similarity join for the lowest levels of the signature trees, where a subtree fits in one task.

Each token maps to its own bit here, so the overlap bound for two leaves is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from chartmill.llm.batches import flatten_with_offsets
from chartmill.llm.jaccard.shingles import Similarity

# Approximate token budget per subtree. A fixed overhead per set also limits the number of sets.
SUBTREE_WEIGHT = 1 << 18
_SET_WEIGHT = 512

_LINK_COLUMNS = ("a", "b", "overlap", "sizes", "root")


def weight() -> Column:
    """Return a row's weight in a subtree: its number of ``tokens`` plus the per-set overhead."""
    return F.size("tokens") + _SET_WEIGHT


def subtree_count(total_weight: Column) -> Column:
    """Return the number of subtrees needed for sets with this total weight."""
    return ceil(total_weight / SUBTREE_WEIGHT)


def join_subtrees(
    token_sets: DataFrame, by: list[str], similarity: Similarity
) -> DataFrame:
    """Return edges between the ``component`` labels (``a``, ``b``) of similar sets in each group.

    Each group is self-joined, except that ``guest`` sets are compared only with non-guest sets.
    Edges between already connected labels are skipped. ``root`` is the smallest connected label.
    """

    def find_edges(group: pa.Table) -> pa.Table:
        traversal = _Traversal(similarity)
        leaves = _leaves(group)
        host_tree, guest_tree = (
            _build_tree([leaf for is_guest, leaf in leaves if is_guest == flag])
            for flag in (False, True)
        )
        if host_tree:
            traversal.within(host_tree)
        if host_tree and guest_tree:
            traversal.between(host_tree, guest_tree)
        edges = [(*edge, traversal.root(edge[0])) for edge in traversal.links]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 5).T), _LINK_COLUMNS)

    return (
        token_sets.select(*by, "component", "guest", "size", "tokens")
        .groupBy(*by)
        .applyInArrow(find_edges, ", ".join(f"{name} long" for name in _LINK_COLUMNS))
    )


class _Node:
    """Signature tree node holding its leaves' ORed bitmaps, size range and common label, if any."""

    __slots__ = ("bits", "most_bits", "min_size", "max_size", "label", "children")

    @classmethod
    def leaf(cls, bits: int, size: int, label: int) -> _Node:
        node = cls()
        node.bits, node.most_bits, node.min_size, node.max_size = (
            bits,
            bits.bit_count(),
            size,
            size,
        )
        node.label, node.children = label, ()
        return node

    @classmethod
    def above(cls, x: _Node, y: _Node) -> _Node:
        node = cls()
        node.bits, node.most_bits = x.bits | y.bits, max(x.most_bits, y.most_bits)
        node.min_size, node.max_size = min(x.min_size, y.min_size), max(
            x.max_size, y.max_size
        )
        node.label, node.children = x.label if x.label == y.label else None, (x, y)
        return node


def _leaves(group: pa.Table) -> list[tuple[bool, _Node]]:
    """Return ``(is_guest, leaf)`` for each set, sorted by minimum token to cluster similar sets."""
    tokens, offsets = flatten_with_offsets(group["tokens"].combine_chunks())
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    rows = zip(
        *(group[name].to_numpy().tolist() for name in ("guest", "size", "component"))
    )
    leaves = []
    for (is_guest, size, label), start, end in zip(rows, offsets, offsets[1:]):
        bit_indices = token_indices[start:end]
        bitmap = np.zeros(len(token_counts), bool)
        bitmap[bit_indices] = token_counts[bit_indices] > 1
        bits = int.from_bytes(np.packbits(bitmap).tobytes(), "big")
        leaves.append(
            ((bit_indices.min(), label, size), is_guest, _Node.leaf(bits, size, label))
        )
    return [
        (is_guest, leaf)
        for _, is_guest, leaf in sorted(leaves, key=lambda entry: entry[0])
    ]


def _build_tree(leaves: list[_Node]) -> _Node | None:
    if len(leaves) < 2:
        return leaves[0] if leaves else None
    return _Node.above(
        _build_tree(leaves[: len(leaves) // 2]), _build_tree(leaves[len(leaves) // 2 :])
    )


class _Traversal:
    """Traverse node pairs, pruning those that are already connected or cannot be similar enough."""

    def __init__(self, similarity: Similarity) -> None:
        self.links: list[tuple[int, int, int, int]] = []
        self._similarity = similarity
        self._parents: dict[int, int] = {}

    def root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label

    def within(self, node: _Node) -> None:
        if node.label is None:
            x, y = node.children
            self.within(x)
            self.within(y)
            self.between(x, y)
            node.label = x.label if self._connected(x, y) else None

    def between(self, x: _Node, y: _Node) -> None:
        size_lower = max(x.min_size, y.min_size)
        size_upper = min(x.max_size, y.max_size)
        if size_upper * 100 < size_lower * self._similarity.percent or self._connected(
            x, y
        ):
            return
        max_overlap = min(x.most_bits, y.most_bits, (x.bits & y.bits).bit_count())
        if not self._similarity.is_reached(
            max_overlap, total_size := x.min_size + y.min_size
        ):
            return
        if x.children or y.children:
            for x_child in x.children or (x,):
                for y_child in y.children or (y,):
                    self.between(x_child, y_child)
        else:
            self.links.append((x.label, y.label, max_overlap, total_size))
            min_root, max_root = sorted((self.root(x.label), self.root(y.label)))
            self._parents[max_root] = min_root

    def _connected(self, x: _Node, y: _Node) -> bool:
        return None not in (x.label, y.label) and self.root(x.label) == self.root(
            y.label
        )
