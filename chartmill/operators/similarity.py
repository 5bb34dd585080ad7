"""Find all pairs of texts within edit distance 2, without comparing every pair.

Each text is split into segments. Two edits affect at most two segments, so a similar text contains
all the others, shifted by at most two positions. Each text is therefore indexed under one signature
per pair of omitted segments, and only texts that share a signature are compared. There are no false
negatives. The approach follows Li et al., "Pass-Join" (2011).

Texts with a long common substring, such as a placeholder name plus a serial code, produce a hot
signature. They can differ only in its two omitted segments, so only those are split again. If a
signature is still hot with two characters left, all its texts match and are paired by a tiled join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    isnull,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from chartmill.operators.joins import size_aware_lookup, tiled_join
from chartmill.operators.tables import union_all
from chartmill.sources.scratch import checkpoint

MAX_EDITS = 2

# A signature shared by more texts than this is treated as a hot key.
CROWD = 100

# Maps minimum block size to segment count. More segments produce more signatures per text, but
# the signatures are longer, so fewer unrelated texts share them.
SEGMENTS_BY_BLOCK_SIZE = {2: 3, 500: 5, 200_000: 8}


def find_similar_texts(df: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Find the unique pairs of distinct texts in the same block within edit distance 2.

    Returns the ``block`` columns, ``text_a``, ``text_b`` and ``distance``. An edit inserts, deletes
    or replaces one code point. Rows with a null text or blocking key never match.
    """
    texts = checkpoint(df.select(*block, col(text).alias("text")).dropna().distinct())
    num_segments = lit(None)
    for min_block_size, count in SEGMENTS_BY_BLOCK_SIZE.items():
        num_segments = when(F.count("*") >= min_block_size, count).otherwise(
            num_segments
        )
    blocks = texts.groupBy(*block).agg(num_segments.alias("segments")).dropna()
    texts = size_aware_lookup(texts, blocks, block, "inner").withColumns(
        {"signature": xxhash64(*block), "rest": col("text")}
    )
    is_ordered = (F.length("text_a") < F.length("text_b")) | (
        col("text_a") < col("text_b")
    )
    distance = levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        union_all(_candidate_pairs(texts, block))
        .where(is_ordered & (distance > 0))
        .select(*block, "text_a", "text_b", distance.alias("distance"))
        .distinct()
    )


def _candidate_pairs(texts: DataFrame, block: Sequence[str]) -> Iterator[DataFrame]:
    """Yield DataFrames of text pairs that share a signature, iteratively refining hot signatures."""
    join_keys, sides = ["signature", *block], (texts, texts)

    def select_join_inputs(condition: Column) -> list[DataFrame]:
        return [
            side.where(condition).select(*join_keys, col("text").alias(name))
            for side, name in zip(sides, ("text_a", "text_b"))
        ]

    while True:
        sides = [
            _refine_signatures(side, probing=probing)
            for side, probing in zip(sides, (False, True))
        ]
        grouped = sides[0].groupBy(
            "signature", (F.length("rest") > MAX_EDITS).alias("divisible")
        )
        hot_signatures = checkpoint(
            grouped.count().where(col("count") > CROWD).drop("count")
        )
        if hot_signatures.isEmpty():
            index_df, probe_df = select_join_inputs(lit(True))
            yield probe_df.join(index_df.hint("merge"), join_keys)
            return
        sides = [
            size_aware_lookup(side, hot_signatures, ["signature"]) for side in sides
        ]
        index_df, probe_df = select_join_inputs(isnull("divisible"))
        yield probe_df.join(index_df.hint("merge"), join_keys)
        if not hot_signatures.where("NOT divisible").isEmpty():
            yield tiled_join(*select_join_inputs(~col("divisible")), join_keys)
        sides = [
            checkpoint(side.where("divisible").drop("divisible").distinct())
            for side in sides
        ]


def _refine_signatures(texts: DataFrame, *, probing: bool) -> DataFrame:
    """Derive more selective signatures from ``rest``, which is replaced by the two omitted segments.

    Generates each text's own signatures or, when probing, those of similar texts of equal or
    shorter length.
    """
    layouts = {n: _edit_layouts(n, probing) for n in SEGMENTS_BY_BLOCK_SIZE.values()}
    layout_map = from_json(
        lit(json.dumps(layouts)),
        "map<string, array<struct<first: int, second: int, growth: int, shift: int>>>",
    )
    text = col("rest")
    growth = col("growth")
    shift = col("shift")
    length = col("characters") - growth

    def get_offset(segment: Column) -> Column:
        return (segment * length / col("segments")).cast("int")

    first, second = col("first"), col("second")
    prefix = substr(text, lit(1), get_offset(first))
    middle = substr(
        text,
        get_offset(first + 1) + shift + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = substr(text, get_offset(second + 1) + growth + 1)
    omitted_segments = [
        substr(
            text,
            get_offset(i) + start_delta + 1,
            get_offset(i + 1) - get_offset(i) + length_delta,
        )
        for i, start_delta, length_delta in (
            (first, 0, shift),
            (second, shift, growth - shift),
        )
    ]
    signature = xxhash64("signature", length, first, second, prefix, middle, suffix)
    return (
        texts.withColumn("characters", F.length(text))
        .select("*", inline(layout_map[col("segments").cast("string")]))
        .where(length >= 0)
        .withColumns({"signature": signature, "rest": concat(*omitted_segments)})
        .select(*texts.columns)
    )


def _edit_layouts(num_segments: int, probing: bool) -> list[dict[str, int]]:
    """Enumerate every pair of edited segments with its possible length changes.

    ``growth`` is the total length change, and ``shift`` is that of the first edited segment.
    """
    max_edits = MAX_EDITS if probing else 0
    return [
        {"first": first, "second": second, "growth": growth, "shift": shift}
        for first, second in combinations(range(num_segments), 2)
        for growth in range(max_edits + 1)
        for shift in range(-max_edits, max_edits + 1)
        if abs(shift) + abs(growth - shift) <= max_edits
        and (shift == 0 or second > first + 1)
    ]
