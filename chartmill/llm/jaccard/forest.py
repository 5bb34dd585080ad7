"""Build the upper levels of the signature trees with aggregations and traverse them with joins.

Similar sets must share one of their rarest tokens (prefix filtering). Each prefix token has a tree
over the components that contain it. A node stores the bitwise OR of its sets' hashed bitmaps and
their size range. Node pairs are expanded level by level and pruned when the upper bound on their
overlap is too low. A task never holds more of a tree than the children of two nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from chartmill.llm.batches import flatten_with_offsets, to_list_array, sliced_udf
from chartmill.llm.intermediate import Intermediate
from chartmill.llm.jaccard.shingles import Similarity
from chartmill.operators.joins import lookup, salted_lookup
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_sum

FAN_OUT = 8
_BITMAP_WORDS = 32

_BITMAP_TYPE = pa.struct({"bits": pa.list_(pa.int64()), "collisions": pa.int64()})
_SIGNATURE_COLUMNS = ("bits", "collisions", "reach", "min_size", "max_size")


def generate_candidate_pairs(
    token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the component pairs (``a`` < ``b``) whose sets could meet the similarity threshold."""
    nodes = Intermediate(_leaves(token_sets, similarity)).rows
    max_leaves = nodes.agg(F.max("members")).first()[0] or 0
    levels, leaves_per_node = [], 1
    while leaves_per_node < max_leaves or not levels:
        levels.append(
            nodes := Intermediate(
                _parents(nodes.where(col("members") > leaves_per_node))
            ).rows
        )
        leaves_per_node *= FAN_OUT

    pairs = None
    for level in reversed(levels):
        children = level.select("tree", "node", "children")
        comparisons = level.selectExpr(
            "tree", "children AS xs", "children AS ys", "true AS same"
        )
        if pairs is not None:
            pairs = lookup(
                pairs, children.toDF("tree", "x", "xs"), ["tree", "x"], "inner"
            )
            pairs = lookup(
                pairs, children.toDF("tree", "y", "ys"), ["tree", "y"], "inner"
            )
            comparisons = comparisons.union(
                pairs.select("tree", "xs", "ys", lit(False))
            )
        pairs = comparisons.select("tree", inline(_candidate_child_pairs(similarity)))
    return pairs.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _leaves(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build each tree's leaf nodes, one per component, ordered by set size.

    Tokens that occur in the same components share a tree. A set's ``reach`` counts its tokens from
    the tree's token onward, which bounds its overlap with any set that shares no rarer token.
    """
    prefix_tokens = F.slice(
        "tokens", 1, size("tokens") - similarity.least_overlap(col("size")) + 1
    )
    postings = token_sets.select(
        "component", "size", size("tokens").alias("shared"), posexplode(prefix_tokens)
    ).selectExpr(
        "col AS token",
        "component",
        "shared - pos AS reach",
        "size AS min_size",
        "size AS max_size",
    )
    with Intermediate(
        postings.groupBy("token", "component").agg(*_ranges())
    ) as inverted_index:
        trees = inverted_index.groupBy("token").agg(
            bit_xor(xxhash64("component")).alias("tree"), count("*").alias("members")
        )
        leaves = Intermediate(
            salted_lookup(
                inverted_index, trees.where(col("members") > 1), ["token"], "inner"
            )
            .groupBy("tree", "members", "component")
            .agg(*_ranges())
        ).rows
    bitmaps = (
        lookup(token_sets, leaves.select("component").distinct(), ["component"], "semi")
        .select(
            "component",
            sliced_udf(_build_hashed_bitmaps, _BITMAP_TYPE)(col("tokens")).alias(
                "bitmap"
            ),
        )
        .select("component", "bitmap.*")
        .groupBy("component")
        .agg(*_merge_bitmaps())
    )
    ordered = OrderedGroups.of(leaves, ["tree"], ["min_size", "component"])
    indexed_leaves = ordered.scan(place=running_sum(lit(1), WindowFrame.BEFORE)).rows
    return lookup(indexed_leaves, bitmaps, ["component"], "inner").withColumnRenamed(
        "component", "node"
    )


def _build_hashed_bitmaps(token_lists: pa.Array) -> pa.Array:
    """Return each set's bitmap and collision count (tokens hashed to a bit that is already set)."""
    tokens, offsets = flatten_with_offsets(token_lists)
    row_indices = np.repeat(np.arange(len(token_lists)), np.diff(offsets))
    bits = np.zeros((len(token_lists), _BITMAP_WORDS), np.int64)
    np.bitwise_or.at(
        bits.ravel(),
        row_indices * _BITMAP_WORDS + (tokens >> 6) % _BITMAP_WORDS,
        1 << (tokens & 63),
    )
    collisions = np.diff(offsets) - np.bitwise_count(bits.view(np.uint64)).sum(
        1, dtype=np.int64
    )
    bitmaps = to_list_array(bits.ravel(), np.arange(len(bits) + 1) * _BITMAP_WORDS)
    return pa.StructArray.from_arrays([bitmaps, collisions], fields=list(_BITMAP_TYPE))


def _ranges() -> list[Column]:
    return [
        F.max("reach").alias("reach"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
    ]


def _merge_bitmaps() -> list[Column]:
    word_exprs = ", ".join(f"bit_or(bits[{n}])" for n in range(_BITMAP_WORDS))
    return [
        expr(f"array({word_exprs}) AS bits"),
        F.max("collisions").alias("collisions"),
    ]


def _parents(nodes: DataFrame) -> DataFrame:
    children = collect_list(struct("node", *_SIGNATURE_COLUMNS)).alias("children")
    return (
        nodes.groupBy("tree", "members", expr(f"place div {FAN_OUT} AS place"))
        .agg(*_merge_bitmaps(), *_ranges(), children)
        .withColumn("node", col("place"))
    )


def _candidate_child_pairs(similarity: Similarity) -> Column:
    """Return the node pairs in the cross product of ``xs`` and ``ys`` that cannot be pruned."""

    def pairs_for_node(x: Column) -> Column:
        candidates = F.filter(
            "ys",
            lambda y: (~col("same") | (x.node < y.node))
            & _could_link(x, y, similarity),
        )
        return transform(
            candidates, lambda y: struct(x.node.alias("x"), y.node.alias("y"))
        )

    return flatten(transform("xs", pairs_for_node))


def _could_link(x: Column, y: Column, similarity: Similarity) -> Column:
    """Check whether sets under nodes ``x`` and ``y`` could meet the similarity threshold.

    Their overlap is at most the number of common bits plus the smaller collision count.
    """
    common_bit_counts = zip_with(
        x.bits, y.bits, lambda a, b: bit_count(a.bitwiseAND(b))
    )
    max_overlap = aggregate(
        common_bit_counts, least(x.collisions, y.collisions), lambda acc, n: acc + n
    )
    lower_size = greatest(x.min_size, y.min_size)
    upper_size = least(x.max_size, y.max_size)
    return (
        (upper_size * 100 >= lower_size * similarity.percent)
        & similarity.is_reached(
            least(x.reach, y.reach).cast("long"), x.min_size + y.min_size
        )
        & similarity.is_reached(max_overlap, x.min_size + y.min_size)
    )
