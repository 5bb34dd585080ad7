"""Skew-tolerant joins.

The three lookups join ``rows``, which may be skewed, to a ``table`` with few rows per key. They
return the same result and differ in the statistics they collect first:

* ``lookup`` collects none. It is lazy and leaves hot keys to adaptive query execution (AQE).
* ``salted_lookup`` detects and salts hot keys. Use it for tables that grow with ``rows``.
* ``size_aware_lookup`` measures the table, then broadcasts it if small and salts otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    split,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from chartmill.functions.codegen import constraint_propagation_barrier
from chartmill.functions.text import named
from chartmill.operators.tables import partial_sketches
from chartmill.session import task_slots
from chartmill.sources.scratch import checkpoint_and_measure

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_TILE = 256

# Maximum filter size for ``split_by_bloom_filter`` in 64-bit words, regardless of the hash count.
SIEVE_WORDS = 1 << 20

# Rows are divided into quantile buckets, one per task slot within these bounds. A key is hot if it
# fills whole buckets that together hold at least ``HOT_KEY_MIN_ROWS`` rows.
HOT_KEY_SLICES, MAX_SLICES = 500, 16_000
HOT_KEY_MIN_ROWS = 1_000
_MIN_SALTS = 64
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a ``left``, ``inner``, ``semi`` or ``anti`` join, null-safe if ``match_nulls``.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle. A table
    that was just aggregated by the join key does not, so the key's hash is added to the join
    condition to force a separate shuffle of the table.
    """
    aliases = {key: f"_table_{key}" for key in on}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    hash_condition = col("_row_hash") == col("_table_hash")
    hashed_table = table.withColumn("_table_hash", F.hash(*on)).withColumnsRenamed(
        aliases
    )
    return (
        rows.withColumn("_row_hash", F.hash(*on))
        .join(hashed_table, [hash_condition, *key_conditions], how)
        .drop("_row_hash", "_table_hash", *aliases.values())
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` with hot keys salted across all tasks and their table rows replicated.

    Hot keys are detected by scanning ``rows``. If that is expensive to compute, pass ``keys``
    with a similar skew to scan instead.
    """
    hot_hashes = hot_key_hashes(rows if keys is None else keys, on)
    if not hot_hashes:
        return lookup(rows, table, on, how, match_nulls=match_nulls)
    salt_factor = max(task_slots(rows.sparkSession), _MIN_SALTS)
    num_salts = when(F.hash(*on).isin(hot_hashes), salt_factor).otherwise(1)
    # The partition id spreads duplicate rows and, unlike a random salt, is stable across retries.
    hashable = [
        named(name) for name, dtype in rows.dtypes if not _UNHASHABLE.search(dtype)
    ]
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(
        salted, replicated, [*on, "_salt"], how, match_nulls=match_nulls
    ).drop("_salt")


def size_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Checkpoint and measure the table, then use a broadcast lookup if small, else a salted one.

    The planner estimates an aggregate to be as large as its input, and would shuffle all of
    ``rows`` before discovering that the table could have been broadcast.
    """
    checkpointed, size_bytes = _checkpoint_with_size(table)
    join_fn = lookup if size_bytes <= BROADCAST_LIMIT_BYTES else salted_lookup
    return join_fn(
        rows, with_join_hint(checkpointed, size_bytes), on, how, match_nulls=match_nulls
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` against ``keys`` on all columns of ``keys``. Nulls never match.

    If ``keys`` is too large to broadcast, a Bloom filter limits the shuffle to candidate matches.
    """
    on = keys.columns
    checkpointed, size_bytes = _checkpoint_with_size(keys)
    hinted = with_join_hint(checkpointed, size_bytes)
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return lookup(rows, hinted, on, "anti")
    unmatched, candidates = split_by_bloom_filter(
        rows, xxhash64(*on), checkpointed.select(xxhash64(*on))
    )
    return unmatched.unionByName(salted_lookup(candidates, hinted, on, "anti"))


def split_by_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose 64-bit ``row_hash`` is definitely not in ``hashes`` and the rest.

    ``rows`` is not shuffled: each output scans it against a broadcast Bloom filter of bounded size.
    False positives go to the second output, and their rate grows with the number of hashes.
    """
    word_index = pmod("_sieve_hash", lit(SIEVE_WORDS))
    bit_positions = (
        f"int(shiftright(_sieve_hash, {shift}) & 63)" for shift in (46, 52, 58)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        hashes.toDF("_sieve_hash")
        .groupBy(word_index.alias("_sieve_word"))
        .agg(bit_or(bit_mask).alias("_sieve_bits"))
    )
    hashed = rows.withColumn("_sieve_hash", constraint_propagation_barrier(row_hash))
    joined = hashed.join(
        broadcast(bloom_filter), word_index == col("_sieve_word"), "left"
    )
    might_match = zeroifnull("_sieve_bits").bitwiseAND(bit_mask) == bit_mask
    temp_cols = ["_sieve_hash", *bloom_filter.columns]
    return joined.where(~might_match).drop(*temp_cols), joined.where(might_match).drop(
        *temp_cols
    )


def with_join_hint(table: DataFrame, size_bytes: float) -> DataFrame:
    """Hint a broadcast join if the table is within the size limit, otherwise a sort-merge join."""
    return table.hint("broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge")


def _checkpoint_with_size(table: DataFrame) -> tuple[DataFrame, float]:
    return checkpoint_and_measure(table, F.sum(octet_length(to_json(struct("*")))))


def hot_key_hashes(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of heavily skewed keys, at most one per quantile bucket."""
    num_buckets = min(max(HOT_KEY_SLICES, task_slots(rows.sparkSession)), MAX_SLICES)
    row_count, (bucket_counts,) = estimate_hash_skew(rows, [F.hash(*on)], num_buckets)
    return [
        key
        for key, n in bucket_counts.items()
        if n * row_count / num_buckets >= HOT_KEY_MIN_ROWS
    ]


def estimate_hash_skew(
    rows: DataFrame, hashes: Sequence[Column], num_buckets: int
) -> tuple[int, list[dict[int, int]]]:
    """Return the row count and, per hash column, how many whole quantile buckets each value fills.

    A frequent value appears at several evenly spaced quantiles, which KLL sketches estimate in one
    scan without shuffling any rows.
    """
    names = [f"hash_{n}" for n in range(len(hashes))]
    accuracy = 4 * num_buckets
    sketches = partial_sketches(
        rows.select(*hashes).toDF(*names),
        count("*").alias("size"),
        *(kll_sketch_agg_bigint(name, accuracy).alias(name) for name in names),
    )
    ranks = split(
        lit(" ".join(str(n / num_buckets) for n in range(num_buckets + 1))), " "
    )
    merged = (kll_merge_agg_bigint(name, accuracy) for name in names)
    quantiles = (
        kll_sketch_get_quantile_bigint(m, ranks.cast("array<double>")) for m in merged
    )
    total = zeroifnull(F.sum("size"))
    row_count, *boundaries = sketches.agg(
        total, *(when(total > 0, q) for q in quantiles)
    ).first()
    return row_count, [
        {key: n - 1 for key, n in Counter(values).items() if n > 1}
        for values in boundaries
    ]


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join where the fan-out is intended.

    The left rows of each key are hashed into tiles of about ``ROWS_PER_TILE`` rows and the right
    rows are replicated to every tile, so the output for a large key is produced by many tasks.
    """
    tile_counts = left.groupBy(*on).agg(
        ceil(count("*") / ROWS_PER_TILE).alias("_tiles")
    )
    large_keys, large_keys_bytes = _checkpoint_with_size(
        tile_counts.where(col("_tiles") > 1)
    )
    large_keys = with_join_hint(large_keys, large_keys_bytes)
    num_tiles = coalesce("_tiles", lit(1))
    tiled = lookup(left, large_keys, on).select(
        *left.columns, pmod(xxhash64(*left.columns), num_tiles).alias("_tile")
    )
    replicated = lookup(right, large_keys, on).select(
        *right.columns, explode(sequence(lit(0), num_tiles - 1)).alias("_tile")
    )
    if large_keys_bytes:
        # Tiles are small but expensive to join, so AQE must not coalesce their partitions.
        num_tasks = task_slots(left.sparkSession)
        tiled, replicated = (
            df.repartition(num_tasks, *on, "_tile") for df in (tiled, replicated)
        )
    return tiled.join(replicated.hint("merge"), [*on, "_tile"]).drop("_tile")
