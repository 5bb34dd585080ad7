"""Find near-duplicate documents, group them into connected components and deduplicate them.

Each text is represented by its distinct five-word shingles, with A-Z lowercased. A shorter text is
a single shingle. Two texts are linked if their Jaccard similarity is at or above the threshold.
Null texts and texts without words have no shingles and are never linked. Texts are not truncated.
The only approximation is that shingles are compared by their 64-bit hashes.

Exact duplicates are merged first. Subtrees of likely matches are then self-joined, which connects
even a very large cluster of near duplicates in linear time. Finally, the full trees are searched,
but only for links between the components found so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartmill.errors import ConfigurationError
from chartmill.llm.corpus import (
    WORD_PATTERN,
    wrap_in_struct,
    deduplicate_texts,
    read_table,
    text_digest,
    unwrap_struct,
)
from chartmill.llm.intermediate import Intermediate
from chartmill.llm.jaccard.forest import generate_candidate_pairs
from chartmill.llm.jaccard.shingles import (
    Similarity,
    count_shingles,
    build_shared_token_sets,
)
from chartmill.llm.jaccard.subtrees import join_subtrees, subtree_count, weight
from chartmill.operators.graph import connected_components
from chartmill.operators.joins import lookup, salted_lookup, size_aware_lookup
from chartmill.operators.ranking import first_rows

NEAR_DUPLICATE_SIMILARITY = Similarity(words=5, percent=75)


def group_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Linked rows form a connected component, identified by its minimum non-null ``doc_id``, or by
    null if all of its ids are null. Repeated rows count as duplicates of each other.
    """
    with_digests = _materialize_ids_and_digests(documents)
    is_empty = col("n_shingles") == 0
    return salted_lookup(
        with_digests, _assign_components(documents, similarity), ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
        when(is_empty, 1).otherwise(col("component_size")).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per component, with the minimum ``doc_id``. The schema is unchanged."""
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    wrapped_rows = wrap_in_struct(
        documents.where(has_words), digest=text_digest(), doc_id=col("doc_id")
    )
    duplicate_digests = (
        _assign_components(documents, similarity).where(~col("leads")).select("digest")
    )
    distinct_rows = first_rows(wrapped_rows, ["digest"], [asc_nulls_last("doc_id")])
    return unwrap_struct(distinct_rows.join(duplicate_digests, "digest", "anti")).union(
        documents.where(~has_words)
    )


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return every linked pair of distinct texts with its ``jaccard`` similarity.

    Each text is identified by its minimum ``doc_id``. A cluster of n near duplicates produces about
    n^2/2 pairs; ``group_near_duplicates`` avoids enumerating them.
    """
    texts, links = _build_texts_and_links(documents, similarity)
    for side in "ab":
        links = lookup(
            links, texts.select("text_id", "doc_id").toDF(side, f"id_{side}"), [side]
        )
    ids = sort_array(array("id_a", "id_b"))
    jaccard = col("overlap") / (col("sizes") - col("overlap"))
    return links.select(ids[0], ids[1], jaccard).toDF("doc_id_a", "doc_id_b", "jaccard")


def count_links(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it is linked to.

    Exact duplicates are counted without enumerating their pairs. Finding links between distinct
    texts costs the same as in ``find_similar_pairs``.
    """
    texts, links = _build_texts_and_links(documents, similarity)
    symmetric_links = links.selectExpr("stack(2, a, b, b, a) AS (text_id, partner)")
    copy_counts = texts.selectExpr("text_id AS partner", "copies")
    near_duplicate_counts = (
        lookup(symmetric_links, copy_counts, ["partner"])
        .groupBy("text_id")
        .sum("copies")
    )
    n_links = when(col("size") > 0, col("copies") - 1 + zeroifnull("near")).otherwise(0)
    link_counts = texts.join(
        near_duplicate_counts.toDF("text_id", "near"), "text_id", "left"
    ).select("digest", n_links.alias("n_links"))
    return salted_lookup(
        _materialize_ids_and_digests(documents), link_counts, ["digest"]
    ).drop("digest")


def _materialize_ids_and_digests(documents: DataFrame) -> DataFrame:
    return Intermediate(documents.select("doc_id", text_digest().alias("digest"))).rows


def _build_texts_and_links(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    texts, materialized_sets = _build_texts_and_sets(documents, similarity)
    token_sets = materialized_sets.rows.withColumn("component", col("text_id"))
    return texts, _find_links_between_components(token_sets, similarity)


def _build_texts_and_sets(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, Intermediate]:
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ConfigurationError(
            "Shingles need a word, and the threshold is 1 to 100 percent."
        )
    distinct_texts = deduplicate_texts(documents, F.min("doc_id").alias("doc_id"))
    with Intermediate(
        distinct_texts.withColumn("size", count_shingles(col("bytes"), similarity))
    ) as texts:
        return Intermediate(texts.drop("bytes")).rows, build_shared_token_sets(
            texts, similarity
        )


def _assign_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each text ``digest`` to its component, flagging the representative text in ``leads``."""
    texts, materialized_sets = _build_texts_and_sets(documents, similarity)
    with materialized_sets as token_sets:
        token_sets = token_sets.withColumn("component", col("text_id"))
        preclustered_sets = Intermediate(
            _merged(token_sets, _find_links_by_min_max_token(token_sets, similarity))
        )
    with preclustered_sets as token_sets:
        links = _find_links_between_components(token_sets, similarity)
        labels = _merged(token_sets.select("text_id", "component"), links)
        members = Intermediate(
            texts.join(labels, "text_id", "left").withColumn(
                "component", coalesce("component", "text_id")
            )
        ).rows
    components = members.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
        F.sum("copies").alias("component_size"),
    )
    return salted_lookup(members, components, ["component"]).select(
        "digest",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "component_size",
        (col("leader.digest") == col("digest")).alias("leads"),
    )


def _merged(df: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel ``component`` so that all components connected by ``links`` share one label."""
    with Intermediate(links.select(explode(array("a", "b")), "root")) as edges:
        roots = connected_components(edges).toDF("component", "root")
    relabelled = salted_lookup(df, roots, ["component"])
    return relabelled.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _find_links_by_min_max_token(
    token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Self-join subtrees of sets, using each set's minimum and maximum token as blocking keys.

    A large cluster is partitioned differently under each key, which connects its subtrees.
    """
    blocking_keys = array(array_min("tokens"), array_max("tokens"))
    keyed_sets = token_sets.withColumn("family", explode(blocking_keys))
    subtree_counts = keyed_sets.groupBy("family").agg(
        subtree_count(F.sum(weight())).alias("subtrees")
    )
    subtree_id = pmod(xxhash64("family", "text_id"), coalesce("subtrees", lit(1)))
    with_counts = size_aware_lookup(
        keyed_sets, subtree_counts.where(col("subtrees") > 1), ["family"]
    )
    members = with_counts.withColumns({"subtree": subtree_id, "guest": lit(False)})
    return join_subtrees(members, ["family", "subtree"], similarity)


def _find_links_between_components(
    token_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify the candidate component pairs from the upper tree levels by comparing their sets.

    The lower-weight component (``guest``) is shuffled to the higher-weight one (``host``), so a
    large component is not replicated for every candidate pair.
    """
    pairs = generate_candidate_pairs(token_sets, similarity)
    weights = token_sets.groupBy("component").agg(
        struct(F.sum(weight()).alias("weight"), "component")
    )
    for endpoint in "ab":
        pairs = lookup(pairs, weights.toDF(endpoint, f"weighed_{endpoint}"), [endpoint])
    endpoints = greatest("weighed_a", "weighed_b"), least("weighed_a", "weighed_b")
    ordered_pairs = Intermediate(pairs.select(*endpoints).toDF("heavy", "light")).rows
    subtree_counts = ordered_pairs.groupBy(col("heavy.component").alias("host")).agg(
        subtree_count(F.max("heavy.weight")).alias("host_subtrees"),
        subtree_count(F.sum("light.weight")).alias("guest_subtrees"),
    )
    small_side = ordered_pairs.selectExpr("heavy.component AS host", "light.component")
    large_side = subtree_counts.withColumn("component", col("host"))
    assignments = lookup(small_side, subtree_counts, ["host"]).unionByName(large_side)

    members = lookup(token_sets, assignments, ["component"], "inner")
    is_small_side = col("component") != col("host")
    for side, is_on_side in (("host", ~is_small_side), ("guest", is_small_side)):
        num_subtrees = col(f"{side}_subtrees")
        assigned_subtree = array(pmod(xxhash64("text_id"), num_subtrees))
        subtree_ids = when(is_on_side, assigned_subtree).otherwise(
            sequence(lit(0), num_subtrees - 1)
        )
        members = members.withColumn(f"{side}_subtree", explode(subtree_ids))
    group_keys = ["host", "host_subtree", "guest_subtree"]
    return join_subtrees(
        members.withColumn("guest", is_small_side), group_keys, similarity
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the ``documents`` table to its group of exact and near duplicates."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
