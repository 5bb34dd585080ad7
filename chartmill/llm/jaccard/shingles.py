"""Build word shingle sets for texts, keeping only shingles that occur in more than one text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    zeroifnull,
)

from chartmill.llm.batches import python_values, slice_batches, sliced_udf
from chartmill.llm.intermediate import Intermediate
from chartmill.operators.joins import salted_lookup, size_aware_lookup

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Prefilter sample size, as a multiple of the most unshared shingles a matching text can have.
_PROBE_FACTOR = 1.3


class Similarity(NamedTuple):
    """Match criteria: a Jaccard similarity of at least ``percent`` on ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def is_reached(
        self, overlap: int | Column, total_size: int | Column
    ) -> bool | Column:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return overlap * (100 + self.percent) >= total_size * self.percent

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return ceil(size * self.percent / 100)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text shorter than a shingle yields one."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingle_hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 29
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    ordered = np.sort(shingle_hashes.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def count_shingles(text: Column, similarity: Similarity) -> Column:
    """Count the distinct shingles in each value of a binary text column."""

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = [
            len(shingle_set(text, similarity.words)) for text in python_values(texts)
        ]
        return pa.array(counts, pa.int64())

    return sliced_udf(count_batch, pa.int64())(text)


def _build_postings(
    texts: DataFrame, similarity: Similarity, fraction: float = 1
) -> DataFrame:
    """Return one row per text and shingle, sampling the lowest ``fraction`` of the hash range."""
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            sets = [
                shingle_set(text, similarity.words)
                for text in python_values(batch["bytes"])
            ]
            tokens = np.concatenate(sets)
            rows = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
            mask = tokens <= max_hash
            yield batch.drop_columns("bytes").take(rows[mask]).append_column(
                "token", tokens[mask]
            )

    return texts.select("text_id", "size", "bytes").mapInArrow(
        explode_shingles, "text_id long, size long, token long"
    )


def build_shared_token_sets(texts: DataFrame, similarity: Similarity) -> Intermediate:
    """Return ``text_id``, ``size`` and shared ``tokens`` (rarest first) for each candidate text.

    A text is dropped only if it provably has too many unshared shingles to meet the threshold.
    """
    candidates = size_aware_lookup(
        texts, _prefilter_texts(texts, similarity), ["text_id"], "semi"
    )
    with Intermediate(_build_postings(candidates, similarity)) as postings:
        shared_tokens = postings.groupBy("token").count().where(col("count") > 1)
        tokens_by_frequency = sort_array(collect_list(struct("count", "token"))).token
        return Intermediate(
            salted_lookup(postings, shared_tokens, ["token"], "inner")
            .groupBy("text_id", "size")
            .agg(tokens_by_frequency.alias("tokens"))
            .where(F.size("tokens") >= similarity.least_overlap(col("size")))
        )


def _prefilter_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate text IDs using only low-hash shingles, which suffice to prune most texts."""
    sample_fraction = (100 - similarity.percent) / 100 * _PROBE_FACTOR
    unshared_counts = (
        _build_postings(texts, similarity, sample_fraction)
        .groupBy("token")
        .agg(F.min("text_id").alias("text_id"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("text_id")
        .count()
    )
    max_overlap = col("size") - zeroifnull("count")
    return Intermediate(
        texts.select("text_id", "size")
        .join(unshared_counts, "text_id", "left")
        .where(max_overlap >= similarity.least_overlap(col("size")))
        .select("text_id")
    ).rows
