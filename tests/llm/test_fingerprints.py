"""Tests for content-defined chunking and fingerprint containment scores."""

from itertools import pairwise

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from chartmill.llm.fingerprints import containment, find_chunk_boundaries, fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def reference_chunk_boundaries(data, target_size):
    boundaries, rolling_hash = [0], 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (
            2 * rolling_hash + xxhash.xxh32_intdigest(bytes([byte]))
        ) % 2**32
        size = end - boundaries[-1]
        divisor = target_size * 2 if size < target_size else target_size // 2
        at_boundary = size >= target_size // 2 and rolling_hash < 2**32 // divisor
        if at_boundary or size == target_size * 8 or end == len(data):
            boundaries.append(end)
    return boundaries


def containment_scores(spark, pairs):
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [row[0] for row in fingerprints_df.select(containment("a", "b")).collect()]


@given(st.binary(max_size=200), st.integers(1, 9), st.sampled_from([8, 16, 64]))
def test_chunk_boundaries_match_sequential_reference(part, repeats, target_size):
    assert list(
        find_chunk_boundaries(part * repeats, target_size)
    ) == reference_chunk_boundaries(part * repeats, target_size)


def test_chunk_sizes_stay_close_to_target():
    sizes = [
        end - start
        for start, end in pairwise(find_chunk_boundaries(prose(1, 20_000).encode(), 64))
    ]
    assert min(sizes[:-1]) >= 32
    assert sum(size <= 160 for size in sizes) > 0.93 * len(sizes)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    a = prose("a", 2_000)
    b = prose("b", 4_000)
    long_text = prose("long", 400_000)
    pairs = [(a, a), (a, f"x{a}"), (a, f"{b} {a} {b}"), (f"{a} {b}", b), (a, b)]
    scores = containment_scores(spark, [*pairs, (long_text + a, long_text + b)])
    assert scores == pytest.approx([1, 1, 1, 2 / 3, 0, 1], abs=0.04)
    assert scores[0] == 1 > scores[-1]


def test_empty_and_null_texts_match_only_each_other(spark):
    assert containment_scores(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_fingerprint_depends_only_on_text(spark):
    input_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]), "fingerprint"
    )
    distinct_rows = {
        tuple(row) for row in input_df.select("text", fingerprint("text")).collect()
    }
    assert len(distinct_rows) == len(EDGE_CASE_TEXTS)
    assert {
        text for text, text_fingerprint in distinct_rows if not text_fingerprint
    } == {None, ""}
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
