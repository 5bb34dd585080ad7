"""Distributed suffix sorting and repeated-substring removal match brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartmill.llm.intermediate import Intermediate
from chartmill.llm.repeats import excerpts, keys, ranking
from chartmill.llm.repeats.difference_cover import sort_suffixes, stored_text
from chartmill.llm.repeats.parcels import Parcel, from_record_batch, to_record_batch
from chartmill.llm.repeats.removal import remove_repeats, repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import index_rows_by_key


def brute_force_removal(texts, min_length):
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + min_length] for t in encoded for i in range(len(t) - min_length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def run_removal(df, min_length, **options):
    rows = remove_repeats(df, min_length, **options).orderBy("doc_id").collect()
    return [(list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**20, 2**63, 2**64 - 1])] * 4), max_size=60
    )
)
def test_composite_keys_sort_lexicographically(rows):
    sort_result = keys.sort(np.array(rows, np.uint64).reshape(-1, 4).T)
    assert [rows[row_index] for row_index in sort_result.origins] == sorted(rows)
    assert list(map(tuple, sort_result.keys.T[sort_result.is_new].tolist())) == sorted(
        set(rows)
    )


@pytest.mark.parametrize(
    ("depth", "ways", "samples"), [(40, 1024, 64), (21, 3, 64), (8, 4, 0)]
)
def test_suffixes_are_ranked_in_order_across_blocks(
    spark, monkeypatch, depth, ways, samples
):
    monkeypatch.setattr(ranking, "MAX_WAYS", ways)
    monkeypatch.setattr(ranking, "_SAMPLES_PER_RANGE", samples)
    rng = random.Random(depth)
    words = [b"\0", b"a", b"\xff", b"ab" * 9, b"abc" * 11, b"a" * 30]
    texts = [b"".join(rng.choices(words, k=n * 7)) for n in range(11) if n != 4]
    parcels = [
        Parcel(
            n,
            [np.frombuffer(text, np.uint8), np.arange(len(text)) <= len(text) - depth],
        )
        for n, text in enumerate(texts)
    ]
    intermediate = Intermediate(
        spark.createDataFrame(pa.table(to_record_batch(parcels)))
    )
    blocks = ranking.Blocks(intermediate, len(texts) + 1, max(map(len, texts)))
    ranked = sort_suffixes(blocks, stored_text, depth, lambda _, ranks: [ranks])
    ranked_prefixes = sorted(
        (rank, texts[block_id][i : i + depth])
        for batch in ranked.saved.rows.toArrow().to_batches()
        for block_id, (ranks,), _ in from_record_batch(batch)
        for i, rank in enumerate(ranks.tolist())
    )
    prefixes = [
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    ]
    assert [prefix for _, prefix in ranked_prefixes] == sorted(prefixes)
    assert all((a == b) == (x == y) for (a, x), (b, y) in pairwise(ranked_prefixes))
    prefix_counts = Counter(prefixes)
    assert all(
        rank % 2 == (prefix_counts[prefix] > 1) for rank, prefix in ranked_prefixes
    )


def test_removal_matches_brute_force(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(excerpts, "PIECE_WINDOWS", 700)
    passage = prose("passage", 90)
    base_text = prose("base", 600, 999)
    long_text = prose("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{prose(n, 40)} {passage} {prose(-n, 40)}" for n in range(1, 30)),
        *(replace_words(base_text, n, 5) for n in range(8)),
        *(f"<{prose(n, 60)[:n]}>" for n in (197, 198, 199, 200, 201)),
        *(f"[{prose(n, 60)[:n]}]" for n in (199, 200, 201)),
        *("a" * 200, "b" * 201, "c" * 5_000, "漢" * 68, "é" * 100),
        *[prose("copy", 50)] * 3,
        prose("cut", 70)[:150],
        prose("cut", 70)[150:],
        prose("cut", 70),
        f"é{prose('twice', 50)}é è{prose('twice', 50)}è",
        prose("left", 40) + prose("right", 40),
        prose("left", 40) + "|" + prose("right", 40),
        long_text + passage,
    ]
    assert run_removal(
        make_documents_df(spark, texts), 200, block_bytes=8_000
    ) == brute_force_removal(texts, 200)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = ["sixteen bytes ab"] * 2 + ["fifteen bytes a"] * 2
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip((None, None, 1, 1), texts)
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "kept", "bytes", "text_id"
    )
    assert (
        run_removal(input_df, 16)
        == [([(0, 16)], b"")] * 2 + [([], b"fifteen bytes a")] * 2
    )


def test_handles_empty_input(spark):
    assert run_removal(make_documents_df(spark, []), 30) == []


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    input_rows = sample_rows(data_dir)
    rows_by_id = index_rows_by_key(repeated_passages(spark, data_dir), "doc_id")
    for row, (spans, kept_bytes) in zip(
        input_rows, brute_force_removal([row["text"] for row in input_rows], 200)
    ):
        size = len(row["text"].encode())
        expected = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert tuple(rows_by_id[row["doc_id"]])[1:] == expected
