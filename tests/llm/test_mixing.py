"""Source mixing meets the per-source targets computed by the water-filling algorithm."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from chartmill.llm.mixing import cycling_weights, plan_mix, explode_epochs, source_mix
from tests.llm.corpora import (
    make_documents_df,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted


def reference_water_filling(sizes, weights):
    """Cap each source's target at three epochs and redistribute the excess, using exact fractions."""
    targets, uncapped = {}, set(sizes)
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(targets.values()))
        allocations = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        if not (over_cap := {s for s in uncapped if allocations[s] > 3 * sizes[s]}):
            return targets | allocations
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def assert_meets_targets(rows, weights):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_water_filling(sizes, weights).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert max(copies) <= min(3, min(copies) + 1)


@pytest.fixture(scope="module")
def skewed(spark):
    counts = {"hot": 900, "mid": 150, "small": 60, "tiny": 3, None: 40}
    rows = [
        {"source": source, "text": prose((source, n), 1 + n * 7 % 40)}
        for source, count in counts.items()
        for n in range(count)
    ]
    blank_rows = [{"source": "blank", "text": text} for text in (None, "", " \n")]
    return make_documents_df(
        spark, [*rows, *blank_rows, {"source": "hot", "doc_id": None, "text": "a b"}]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, skewed, many_tasks
):
    weights = {
        "hot": 1.0,
        "mid": 2.0,
        "small": 1.5,
        "tiny": 9.0,
        None: 0.25,
        "blank": 3.0,
    }
    plan_df = plan_mix(skewed, make_weights_df(spark, weights))
    assert_meets_targets(
        plan_df.collect(), {s: Fraction(w) for s, w in weights.items()}
    )
    assert "Python" not in get_executed_plan(plan_df)
    copies = Counter(row.doc_id for row in explode_epochs(plan_df).collect())
    assert copies == {row.doc_id: row.copies for row in plan_df.collect() if row.copies}


def test_sampling_depends_on_seed_but_not_partitioning(spark, skewed):
    def collect_sample(df, seed):
        weights_df = make_weights_df(spark, {"hot": 1.0, "mid": 0.0, "small": None})
        mixed_df = explode_epochs(plan_mix(df, weights_df, share=0.3, seed=seed))
        return collect_sorted(mixed_df.select("source", "doc_id"))

    baseline = collect_sample(skewed, 1)
    assert {source for source, _ in baseline} == {"hot"}
    assert (
        baseline
        == collect_sample(skewed.repartition(5), 1)
        != collect_sample(skewed, 2)
    )


def test_handles_duplicate_rows_long_texts_and_conflicting_columns(spark):
    rows = [{"doc_id": 1, "text": "a b c"}] * 4 + [
        {"source": "long", "text": prose(1, 300_000)}
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "draw", "epochs", "copies"
    )
    plan_rows = plan_mix(
        input_df, make_weights_df(spark, {"web": 1.0, "long": 1.0})
    ).collect()
    assert sorted((row.size, row.copies) for row in plan_rows) == [(3, 3)] * 4 + [
        (300_000, 1)
    ]
    assert plan_rows[0].draw == plan_rows[0].epochs == {"own": 1}


def test_empty_input_produces_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, cycling_weights(empty_df)).collect() == []


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "é", "\uffff", "😀", None]
    weights_df = cycling_weights(
        make_documents_df(spark, [{"source": s, "text": ""} for s in sources * 2])
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3]))


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    input_rows = sample_rows(sample_dir)
    rows = source_mix(spark, sample_dir).collect()
    sources = sorted({row["source"] for row in input_rows})
    assert_meets_targets(rows, {source: n % 3 + 1 for n, source in enumerate(sources)})
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in input_rows}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
