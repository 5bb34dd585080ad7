"""Connected components and PageRank over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from chartmill.operators.joins import with_join_hint, lookup, salted_lookup
from chartmill.sources.scratch import (
    checkpoint,
    checkpoint_and_measure,
    spill_to_parquet,
)

_BYTES_PER_SCORE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. Roots themselves get no row. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    the edge count never grows, and the number of iterations is logarithmic in a path's length.
    """
    oriented_edges = spill_to_parquet(_orient_edges(edges.toDF("a", "b")).distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = spill_to_parquet(
            _small_star(checkpoint(_large_star(oriented_edges)))
        )
    return oriented_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger ``node`` to the smaller ``root``."""
    return edges.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return salted_lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        salted_lookup(edges, min_roots, ["node"])
        .select(new_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_node").alias("roots"), count("*").alias("links")
    )
    return degrees.where((col("roots") > 0) & (col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` by power iteration from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. A node
    distributes its score in proportion to the weights, or uniformly if it is a dangling node.
    """
    node_ids = spill_to_parquet(
        nodes.select("node", monotonically_increasing_id().alias("id"))
    )
    node_count = max(node_ids.count(), 1)
    transitions = spill_to_parquet(_transition_weights(edges, node_ids))
    damped_sum = F.sum(col("score") * col("share")) * damping
    scores = node_ids.select("id", lit(1 / node_count).alias("score"))
    for _ in range(iterations):
        joined = lookup(
            transitions, with_join_hint(scores, node_count * _BYTES_PER_SCORE), ["id"]
        )
        contributions, total_contribution = checkpoint_and_measure(
            joined.groupBy(col("target_id").alias("id")).agg(
                damped_sum.alias("received")
            ),
            F.sum("received"),
        )
        # Scores sum to 1, so distribute the remaining teleport and dangling-node mass uniformly.
        base_score = (1 - total_contribution) / node_count
        scores = contributions.select(
            "id", (col("received") + base_score).alias("score")
        )
    return node_ids.join(scores, "id").drop("id")


def _transition_weights(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Compute the transition probability from each node ``id`` to each ``target_id``.

    Every node also gets a zero-weight self-loop, so nodes without in-edges stay in the result.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    sources = out_weights.join(node_ids.toDF("source", "id"), "source")
    with_source = salted_lookup(edges, sources, ["source"])
    indexed = salted_lookup(
        with_source, node_ids.toDF("target", "target_id"), ["target"], keys=edges
    )
    transitions = indexed.select(
        "id", "target_id", (col("weight") / col("outflow")).alias("share")
    )
    return transitions.union(node_ids.select("id", "id", lit(0.0)))
