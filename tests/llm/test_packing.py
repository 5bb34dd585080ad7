"""Sequence packing uses best-fit decreasing and preserves every token."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartmill.llm import packing
from chartmill.llm.bpe import tokenize
from chartmill.llm.corpus import read_table
from chartmill.llm.packing import (
    SequenceLayout,
    as_matrix,
    best_fit_decreasing,
    pack,
    packed_sequences,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted

TOKENIZED_SCHEMA = "doc_id long, ids array<int>"


def unpack_segments(table, layout):
    """Validate position IDs and padding, and return each segment as (doc_id, offset, token IDs)."""
    ids, positions = (
        as_matrix(table, name, layout) for name in ("input_ids", "position_ids")
    )
    segments = []
    for row_index, row in enumerate(table.to_pylist()):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert np.all(ids[row_index, bounds[-1] :] == layout.end_of_text)
        assert not positions[row_index, bounds[-1] :].any()
        segment_spans = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(bounds), strict=True
        )
        for doc_id, offset, (start, end) in segment_spans:
            assert positions[row_index, start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, tuple(ids[row_index, start:end].tolist())))
    return segments


def expected_segments(rows, layout):
    return Counter(
        (
            doc_id,
            offset,
            tuple([*ids, layout.end_of_text][offset : offset + layout.length]),
        )
        for doc_id, ids in rows
        if ids
        for offset in range(0, len(ids) + 1, layout.length)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )


@pytest.mark.parametrize(
    "layout", [SequenceLayout(999, 16), SequenceLayout(100_000, 7)]
)
def test_every_token_is_packed_once(spark, layout, monkeypatch, settings):
    monkeypatch.setattr(packing, "_LOT_BYTES", 2_000)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(1)
    lengths = [*range(40), 3_000]
    rows = [
        (n, rng.choices(range(layout.end_of_text), k=k)) for n, k in enumerate(lengths)
    ]
    rows += [(None, [1, 2]), (50, None), *[(51, [3, 4, 5])] * 300]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, TOKENIZED_SCHEMA), "shard", "offset"
    )
    table = pack(input_df, layout, shards=3).toArrow()
    assert Counter(unpack_segments(table, layout)) == expected_segments(rows, layout)
    sequence_keys = list(zip(table["shard"].to_pylist(), table["sequence"].to_pylist()))
    assert len(set(sequence_keys)) == len(sequence_keys)
    assert len({row["shard"] for row in table.to_pylist() if 51 in row["doc_ids"]}) == 3


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    input_df = spark.createDataFrame(
        [(n, [n] * (n % 9 + 1)) for n in range(200)], TOKENIZED_SCHEMA
    )
    packed = [
        collect_sorted(
            pack(input_df.repartition(num_partitions), SequenceLayout(999, 16), 3)
        )
        for num_partitions in (1, 5)
    ]
    assert packed[0] == packed[1]
    assert pack(input_df.limit(0), SequenceLayout(999), 1).collect() == []


def test_rejects_out_of_vocabulary_token_id(spark):
    with pytest.raises(Exception, match="between 0 and 9"):
        pack(
            spark.createDataFrame([(1, [70_000])], TOKENIZED_SCHEMA),
            SequenceLayout(9),
            1,
        ).collect()


def test_sample_corpus_packs_densely_and_round_trips(spark, sample_dir, bpe, tmp_path):
    packed_sequences(spark, sample_dir, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    layout = SequenceLayout(bpe.end_of_text)
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(unpack_segments(table, layout)):
        ids_by_doc[doc_id] += ids
    tokenized_rows = tokenize(read_table(spark, sample_dir, "documents"), bpe).collect()
    assert ids_by_doc == {
        row.doc_id: [*row.ids, bpe.end_of_text] for row in tokenized_rows
    }
    assert sum(table["n_tokens"].to_pylist()) > 0.99 * table.num_rows * layout.length
