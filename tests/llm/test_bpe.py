"""Byte-level BPE matches tiktoken and tokenizers, and round-trips every text."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from chartmill.llm.bpe import DEFAULT_RANKS, END_OF_TEXT, token_round_trip, tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import index_rows_by_key

# Pre-tokenization regex for the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encode():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def edge_case_texts(count: int) -> list[str]:
    parts = [
        *" \n\t\r\v\f.,;!?'=-aAs1é漢😀\u00a0\u2003\u3000\x85\x1c©",
        "  ",
        "'ll",
        "the",
        "aaa",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe, encode):
    long_texts = [prose(1, 800_000), "a" * 30_000, "=" * 5_001]
    texts = [
        *EDGE_CASE_TEXTS,
        END_OF_TEXT,
        "same",
        "same",
        *long_texts,
        *edge_case_texts(20_000),
    ]
    tokenized_df = tokenize(make_documents_df(spark, texts), bpe).withColumn(
        "back", bpe.decode("ids")
    )
    rows = tokenized_df.select("text", "ids", "n_tokens", "back").toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == encode(row["text"] or ""), repr(row["text"][:40])
        assert (row["n_tokens"], row["back"]) == (len(row["ids"]), row["text"] or "")


def test_cache_eviction_does_not_change_token_ids(
    spark, bpe, encode, settings, monkeypatch
):
    monkeypatch.setattr("chartmill.llm.bpe._REMEMBERED_BYTES", 300)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = [*[None] * 20, *(prose(n % 40, 30) for n in range(200))]
    for row in tokenize(make_documents_df(spark, texts), bpe).collect():
        assert row.ids == encode(row.text or "")


def test_offsets_match_tokenizers_library_on_full_texts(spark, bpe):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    for row in tokenize(
        make_documents_df(spark, EDGE_CASE_TEXTS + edge_case_texts(300)), bpe, True
    ).collect():
        expected = reference_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, bpe, encode
):
    ids = encode("a😀")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], [ids[0], None, -1, 10**6], [bpe.end_of_text], [], None]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in id_lists], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(bpe.decode("ids")).collect()]
    assert decoded == ["a😀", "a�", "a���", END_OF_TEXT, "", ""]


def test_preserves_other_columns_and_handles_empty_input(spark, bpe):
    input_df = with_conflicting_columns(
        make_documents_df(spark, ["a b"]), "ids", "n_tokens"
    )
    for with_offsets in (False, True):
        (row,) = tokenize(input_df, bpe, with_offsets).collect()
        assert (row.n_tokens, row.row, row["a.b"]) == (2, {"own": 1}, {"own": 1})
    assert tokenize(make_documents_df(spark, []), bpe).collect() == []


def test_sample_corpus_digests_match_reference(spark, sample_dir, encode):
    rows_by_id = index_rows_by_key(token_round_trip(spark, sample_dir), "doc_id")
    for row in sample_rows(sample_dir):
        ids = encode(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert list(rows_by_id[row["doc_id"]])[1:] == [len(ids), *digests]
