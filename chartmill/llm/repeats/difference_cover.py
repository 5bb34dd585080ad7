"""Fully distributed suffix sorting with the DC3 difference-cover algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006). The sample
consists of the positions that are not multiples of 3:

1. Sort the symbol triples at the sample positions and use their ranks as lexicographic names.
2. Recurse on the string of names to sort the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes both reach sample positions after a shift of
   0, 1 or 2, so a few symbols and one rank determine their order.

Suffixes are sorted by their first ``depth`` symbols only. This limits the recursion to log3(depth)
levels, and adjacent sorted suffixes share that prefix if and only if their keys are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql.functions import concat

from chartmill.llm.repeats.keys import BY_ALL_FIELDS, Comparison
from chartmill.llm.repeats.ranking import Arrays, Blocks, rank_keys

# Prefixes of at most this many symbols are sorted directly, without recursion.
_MAX_DIRECT_SORT_DEPTH = 7

# The shift that moves two positions into the sample, indexed by their remainders modulo 3.
_STEPS_TO_SAMPLE = ((1, 1, 2), (1, 0, 0), (2, 0, 0))

# A block's symbols, and a mask selecting the suffixes to sort.
Text = tuple[np.ndarray, np.ndarray]
# A key field: its type (symbol or sample suffix rank) and its offset from the suffix start.
Field = tuple[str, int]


def sampling_period(depth: int) -> int:
    """Return the period at which identical substrings get equal keys at every recursion level."""
    return (
        1
        if depth <= _MAX_DIRECT_SORT_DEPTH
        else 3 * sampling_period(_recursion_depth(depth))
    )


def sort_suffixes(
    blocks: Blocks,
    get_text: Callable[[Arrays], Text],
    depth: int,
    finish: Callable[[Arrays, np.ndarray], Arrays] = lambda _, rank_codes: [
        rank_codes >> 1
    ],
    of_bytes: bool = True,
) -> Blocks:
    """Rank the suffixes selected by each block's mask.

    The returned blocks hold the result of applying ``finish`` to the rank codes (by default, the
    ranks). Every selected suffix must have at least ``depth`` symbols in its block.
    """
    if depth <= _MAX_DIRECT_SORT_DEPTH:

        def extract_prefixes(arrays: Arrays) -> Arrays:
            symbols, mask = get_text(arrays)
            return [_extract_substrings(symbols, np.flatnonzero(mask), depth)]

        return rank_keys(
            blocks,
            extract_prefixes,
            BY_ALL_FIELDS,
            lambda arrays, codes: finish(arrays, codes[0]),
        )

    with _sort_sample_suffixes(
        blocks, get_text, _recursion_depth(depth), of_bytes
    ).saved as sample_df:
        ranks_df = sample_df.selectExpr("block", "arrays AS ranks").hint("merge")
        columns = ("block", "sender", concat("arrays", "ranks").alias("arrays"))
        blocks_with_ranks = blocks.holding(
            blocks.saved.rows.join(ranks_df, "block").select(*columns)
        )
    with blocks_with_ranks.saved:
        return _merged(blocks_with_ranks, get_text, depth, finish)


def _sort_sample_suffixes(
    blocks: Blocks, get_text: Callable[[Arrays], Text], depth: int, of_bytes: bool
) -> Blocks:
    """Map sample triples to lexicographic names, then suffix-sort the names up to ``depth``."""

    def extract_triples(arrays: Arrays) -> Arrays:
        symbols = get_text(arrays)[0]
        return [np.stack([_sample_at_offset(symbols, offset) for offset in range(3)])]

    def build_reduced_text(arrays: Arrays, names: np.ndarray) -> Text:
        return names, _sample_at_offset(_required_positions(get_text(arrays)[1]))

    def pack_byte_triples(arrays: Arrays) -> Text:
        first, second, third = extract_triples(arrays)[0].astype(np.uint32)
        return build_reduced_text(arrays, first << 16 | second << 8 | third)

    if of_bytes:
        # Packing three bytes into an integer preserves their order, so no ranking pass is needed.
        return sort_suffixes(blocks, pack_byte_triples, depth, of_bytes=False)
    reduced_blocks = rank_keys(
        blocks,
        extract_triples,
        BY_ALL_FIELDS,
        lambda arrays, codes: build_reduced_text(arrays, codes[0] >> 1),
    )
    with reduced_blocks.saved:
        return sort_suffixes(reduced_blocks, stored_text, depth, of_bytes=False)


def stored_text(arrays: Arrays) -> Text:
    """Return the symbols and mask stored in a block's first two arrays."""
    return arrays[0], arrays[1].view(bool)


def _merged(
    blocks: Blocks,
    get_text: Callable[[Arrays], Text],
    depth: int,
    finish: Callable[[Arrays, np.ndarray], Arrays],
) -> Blocks:
    """Rank all selected suffixes, given blocks whose last array holds the sample ranks."""
    layouts, comparison = _key_layouts(depth)

    def build_keys(arrays: Arrays) -> Arrays:
        symbols, mask = get_text(arrays)
        ranks = np.zeros((2, _triple_count(mask)), arrays[-1].dtype)
        ranks.ravel()[_sample_at_offset(_required_positions(mask))] = arrays[-1]
        sources = {"symbol": [symbols[i::3] for i in range(3)], "rank": [None, *ranks]}
        keys_by_kind = []
        for remainder, layout in enumerate(layouts):
            triple_indices = np.flatnonzero(mask[remainder::3])
            locations = (
                (name, *divmod(remainder + offset, 3)) for name, offset in layout
            )
            keys_by_kind.append(
                np.stack(
                    [
                        sources[name][i][skip:][triple_indices]
                        for name, skip, i in locations
                    ]
                )
            )
        return keys_by_kind

    def restore_text_order(arrays: Arrays, codes_by_kind: Arrays) -> Arrays:
        mask = get_text(arrays)[1]
        rank_codes = np.zeros(len(mask), codes_by_kind[0].dtype)
        for remainder, codes in enumerate(codes_by_kind):
            rank_codes[remainder::3][mask[remainder::3]] = codes
        return finish(arrays[:-1], rank_codes[mask])

    return rank_keys(blocks, build_keys, comparison, restore_text_order)


def _key_layouts(depth: int) -> tuple[list[list[Field]], Comparison]:
    """Return the key layout for each remainder modulo 3, and the fields to compare for each pair."""

    def fields_for_shift(shift: int) -> list[Field]:
        trailing_offsets = range(shift + 3 * _recursion_depth(depth), depth)
        leading_fields = [("symbol", offset) for offset in range(shift)]
        return [
            *leading_fields,
            ("rank", shift),
            *(("symbol", offset) for offset in trailing_offsets),
        ]

    layouts = [
        list(
            dict.fromkeys(
                field for shift in sorted(shifts) for field in fields_for_shift(shift)
            )
        )
        for shifts in _STEPS_TO_SAMPLE
    ]
    comparison = [
        [[layout.index(field) for field in fields_for_shift(shift)] for shift in shifts]
        for layout, shifts in zip(layouts, _STEPS_TO_SAMPLE)
    ]
    return layouts, comparison


def _recursion_depth(depth: int) -> int:
    """Return the number of complete triples that fit in a prefix after a shift of up to two."""
    return (depth - 2) // 3


def _triple_count(values: np.ndarray) -> int:
    return -(-len(values) // 3)


def _sample_at_offset(values: np.ndarray, offset: int = 0) -> np.ndarray:
    """Return the values at ``offset`` from positions 1, 4, 7, ... then 2, 5, 8, ..., zero-padded."""
    padded = np.pad(values, (0, 4))
    return np.concatenate(
        [padded[start + offset :: 3][: _triple_count(values)] for start in (1, 2)]
    )


def _required_positions(mask: np.ndarray) -> np.ndarray:
    """Extend the mask to include the two positions after each selected position."""
    return mask | np.roll(mask, 1) | np.roll(mask, 2)


def _extract_substrings(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return np.stack([symbols[offset:].take(starts) for offset in range(length)])
