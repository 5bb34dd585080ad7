"""Skew-safe operators match brute-force results and distribute hot keys across partitions."""

import random
import statistics
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, least, lit, sort_array, spark_partition_id, when

from chartmill.operators import joins, matching, similarity
from chartmill.operators.cooccurrence import frequent_pairs
from chartmill.operators.graph import connected_components, page_rank
from chartmill.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    as_of,
    running_max,
    running_min,
    running_sum,
)
from chartmill.operators.statistics import (
    exact_percentiles,
    is_outlier,
    with_group_statistics,
)
from chartmill.sources.extracts import Extracts
from tests.support import get_executed_plan, sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")

REACH_PREDICATES = {
    WindowFrame.BEFORE: lambda fact_time, row_time: fact_time < row_time,
    WindowFrame.THROUGH: lambda fact_time, row_time: fact_time <= row_time,
    WindowFrame.AFTER: lambda fact_time, row_time: fact_time > row_time,
}


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(9)}"]) for _ in range(count)
    ]


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("reach", WindowFrame)
def test_as_of_matches_brute_force(spark, reach):
    rng = random.Random(1)
    rows = [(key, rng.randrange(30)) for key in generate_skewed_keys(rng, 300)]
    values = [None, *range(9)]
    facts = [
        (key, rng.randrange(30), rng.choice(values))
        for key in generate_skewed_keys(rng, 200)
    ]
    result_df = as_of(
        spark.createDataFrame(rows, "key string, at int"),
        spark.createDataFrame(facts, "key string, dated int, value int"),
        by=["key"],
        row_time="at",
        fact_time="dated",
        total=running_sum("value", reach),
        high=running_max("value", reach),
        low=running_min("value", reach),
    )

    def expected_row(key, row_time):
        in_frame = [
            v
            for k, t, v in facts
            if k == key and REACH_PREDICATES[reach](t, row_time) and v is not None
        ]
        return (
            key,
            row_time,
            sum(in_frame),
            max(in_frame, default=None),
            min(in_frame, default=None),
        )

    assert collect_sorted(result_df) == sort_rows(expected_row(*row) for row in rows)


def test_scan_distributes_rows_with_identical_key_and_time(spark):
    df = spark.range(4_000).withColumns({"key": lit("hot"), "at": lit(0)})
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["at"])
        .scan(n=running_sum(lit(1), WindowFrame.THROUGH))
        .rows
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4_001))
    assert largest_task_share(numbered_df) < 0.5


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() % 2 and task.attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_failures(input_df):
        return input_df.mapInArrow(fail_first_attempt, input_df.schema)

    df = inject_failures(
        spark.range(2_000, numPartitions=4).withColumn("key", least("id", lit(5)))
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .scan(n=running_sum(lit(1), WindowFrame.BEFORE))
        .rows
    )
    joined_df = joins.salted_lookup(
        inject_failures(numbered_df), spark.range(9).toDF("key"), ["key"], "inner"
    )
    stored_df = warehouse.replace("numbered", inject_failures(joined_df))
    assert collect_sorted(stored_df) == [
        (n, min(n, 5), max(n - 5, 0)) for n in range(2_000)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 1_000)
    df = spark.createDataFrame(
        [(k,) for k in generate_skewed_keys(random.Random(2), 6_000)], "key string"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], ["key", "value"]
    )
    assert len(joins.hot_key_hashes(df, ["key"])) == 2
    salted_df = joins.salted_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_salted_lookup_distributes_identical_rows(spark):
    df = spark.range(8_000, numPartitions=32).select((col("id") * 0).alias("key"))
    lookup_df = spark.range(100).select(
        col("id").alias("key"), col("id").alias("value")
    )
    assert largest_task_share(joins.salted_lookup(df, lookup_df, ["key"])) < 0.35


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, settings):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(20_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in get_executed_plan(
        joins.lookup(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_size_aware_lookup_broadcasts_only_small_tables(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    assert join in get_executed_plan(
        joins.size_aware_lookup(spark.range(1_000), spark.range(100), ["id"])
    )


def test_tiled_join_distributes_hot_key_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 8)
    left_df = spark.range(200).select(
        least("id", lit(3)).alias("key"), col("id").alias("a")
    )
    right_df = left_df.toDF("key", "b")
    tiled_df = joins.tiled_join(left_df, right_df, ["key"])
    assert collect_sorted(tiled_df) == collect_sorted(left_df.join(right_df, "key"))
    assert largest_task_share(tiled_df) < 0.4


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(key, rng.randrange(60)) for key in generate_skewed_keys(rng, 500)] + [
        ("single", 4)
    ]
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.9, "top": 1.0}
    df = spark.createDataFrame(rows, "key string, value int")
    for key, *actual in exact_percentiles(df, ["key"], "value", quantiles).collect():
        values = [value for k, value in rows if k == key]
        assert actual == pytest.approx(np.quantile(values, list(quantiles.values())))


def test_constant_and_boundary_values_are_not_outliers(spark):
    groups = {
        "equal": [0.1] * 1_000,
        "limit": [0.3] * 7 + [0.1, 0.5],
        "beyond": [1.0] * 5 + [7.0],
    }
    df = spark.createDataFrame(
        [(k, v) for k, vs in groups.items() for v in vs], ["key", "value"]
    )
    stats_df = with_group_statistics(df, ["key"], "value")
    assert collect_sorted(stats_df.where(is_outlier("value", 2))) == [
        ("beyond", 7.0, 2.0, pytest.approx(statistics.stdev(groups["beyond"])))
    ]
    assert tuple(stats_df.where("key = 'equal'").first()) == ("equal", 0.1, 0.1, 0.0)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    star = [(99, leaf) for leaf in range(10, 99)]
    cycle = [(1, 2), (2, 3), (3, 1), (3, 1), (5, 5)]
    edges_df = spark.createDataFrame([*zip(chain, chain[1:]), *star, *cycle])
    components = [range(1, 4), range(10, 100), range(100, 400)]
    expected = [(node, root) for root, *nodes in components for node in nodes]
    assert collect_sorted(connected_components(edges_df)) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_page_rank_matches_transition_matrix_power(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    edges_df = spark.createDataFrame(
        [(0, 1, 3), (0, 2, 1), (1, 0, 5)], ["source", "target", "weight"]
    )
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [1, 0, 0, 0], [0.25] * 4, [0.25] * 4]
    )
    expected = np.full(4, 0.25) @ np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / 4, 7
    )
    actual = collect_sorted(
        page_rank(spark.range(4).toDF("node"), edges_df, iterations=7, damping=0.85)
    )
    assert [score for _, score in actual] == pytest.approx(expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("segments", "crowd"), [(3, 100), (5, 100), (8, 100), (3, 12), (5, 3)]
)
def test_find_similar_texts_matches_brute_force(spark, monkeypatch, segments, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "SEGMENTS_BY_BLOCK_SIZE", {2: segments})
    rng, letters = random.Random(5), "abé😀"
    texts = [
        "",
        *("".join(rng.choices(letters, k=length)) for length in (1, 2, 4, 7, 12, 40)),
    ]
    for _ in range(200):
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        texts.append(
            text[:position]
            + rng.choice(["", *letters])
            + text[position + rng.randrange(2) :]
        )
    pairs = combinations(sorted(set(texts)), 2)
    expected = [
        (a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]
    df = spark.createDataFrame(
        [*product([1], texts), (2, "a"), (None, "a")], ["block", "name"]
    )
    actual = similarity.find_similar_texts(df, ["block"], "name").collect()
    assert (
        sorted((*sorted([r.text_a, r.text_b]), r.distance) for r in actual) == expected
    )


def test_long_common_prefix_avoids_all_pairs_comparison(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [
        (f"unidentified {''.join(rng.choices(letters, k=7))}",) for _ in range(12_000)
    ]
    texts_df = spark.createDataFrame(names, ["text"]).selectExpr(
        "text", "text AS rest", "0L AS signature", "5 AS segments"
    )
    assert sum(
        pairs_df.count() for pairs_df in similarity._candidate_pairs(texts_df, [])
    ) < 100 * len(names)


@pytest.mark.parametrize("min_holders", [1, 2, 5])
def test_frequent_pairs_match_brute_force(spark, min_holders):
    rng = random.Random(6)
    baskets = [
        range(30),
        range(25),
        *(sorted(rng.sample(range(20), 4)) for _ in range(90)),
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_pairs(
        spark.createDataFrame(basket_items, ["holder", "item"]), min_holders
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_holders
    )
    assert (
        collect_sorted(result_df.select("item_a", "item_b", "holders_both")) == expected
    )


def test_rule_matches_are_unchanged_above_inline_limit(spark, awkward_dir, monkeypatch):
    extracts = Extracts(spark, awkward_dir)
    df = extracts.raw("observations").select("code", "description")

    def collect_matches():
        rules_df = extracts.raw("concept_rules")
        matched_df = matching.with_matches(
            df, rules_df, "code", "description", ["concept"]
        )
        return collect_sorted(
            matched_df.withColumn("matches", sort_array("matches.concept"))
        )

    inline_matches = collect_matches()
    monkeypatch.setattr(matching, "INLINE_RULE_LIMIT", 2)
    assert collect_matches() == inline_matches


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_anti_join_keys_is_exact_regardless_of_bloom_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    rows = [(key, 1) for key in [None, None, *[3] * 50, *range(300)]]
    excluded_keys = [(key,) for key in [None, 3, *range(0, 400, 3)]]
    unmatched_df = joins.anti_join_keys(
        spark.createDataFrame(rows, "key int, value int"),
        spark.createDataFrame(excluded_keys, "key int"),
    )
    assert collect_sorted(unmatched_df) == sort_rows(
        row for row in rows if row[0] is None or row[0] % 3
    )
