"""Count frequently co-occurring item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    size,
    when,
)

from chartmill.operators.joins import lookup, size_aware_lookup, tiled_join
from chartmill.sources.scratch import checkpoint


def frequent_pairs(holder_items: DataFrame, min_support: int) -> DataFrame:
    """Return exact counts for every item pair shared by at least ``min_support`` holders.

    ``holder_items`` has one row per ``holder`` and ``item`` and should be materialized, as it is
    read several times. Returns ``item_a`` and ``item_b`` (``item_a < item_b``), with ``holders_a``,
    ``holders_b`` and ``holders_both``.

    Infrequent items are pruned first. The ``min_support - 1`` holders with the most items, such as
    a shared placeholder record, are excluded from the self-join: they cannot make a pair frequent
    on their own, so it is enough to add their counts to the pairs that the other holders produce.
    """
    top_holders = (
        holder_items.groupBy("holder")
        .count()
        .orderBy(desc("count"), "holder")
        .limit(min_support - 1)
        .select("holder", lit(True).alias("is_wide"))
    )
    flagged = size_aware_lookup(holder_items, top_holders, ["holder"])
    frequent_items = checkpoint(
        flagged.groupBy("item")
        .agg(
            count("*").alias("holders"),
            collect_list(when(col("is_wide"), col("holder"))).alias("wide"),
        )
        .where(col("holders") >= min_support)
    )
    other_holder_items = flagged.where(isnull("is_wide")).select("holder", "item")
    pruned = checkpoint(
        size_aware_lookup(other_holder_items, frequent_items, ["item"], "semi")
    )
    pairs = (
        tiled_join(
            pruned.toDF("holder", "item_a"), pruned.toDF("holder", "item_b"), ["holder"]
        )
        .where(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )
    for side in "ab":
        item_stats = frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        pairs = lookup(pairs, item_stats, [f"item_{side}"])
    pair_support = col("count") + size(array_intersect("wide_a", "wide_b"))
    return pairs.select(
        "item_a", "item_b", "holders_a", "holders_b", pair_support.alias("holders_both")
    ).where(col("holders_both") >= min_support)
