"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values stay joinable across documents,
tables and runs without a shuffle or lookup table. Distinct values of the same format never collide.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size

from chartmill.errors import ConfigurationError
from chartmill.llm.batches import sliced_udf
from chartmill.llm.corpus import (
    wrap_in_struct,
    read_table,
    unwrap_struct,
    sanitize_text,
)
from chartmill.llm.feistel import Permutation
from chartmill.llm.identifiers import PII_KINDS, PiiKind

# Spark redacts config values from its logs when the config name contains "secret".
KEY_SETTING = "spark.chartmill.pseudonyms.secret"
TRIAL_KEY = "public key for trials only"

# Prefilter: every supported PII value fits on one line and contains a match for this pattern.
_PII_HINT_PATTERN = "[0-9@]|A[KS]IA|[A-Fa-f]:[:A-Fa-f]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize ``text`` and add ``pii_spans``, one ``(kind, start, end)`` per replacement.

    Offsets are in code points of the output text. Numbers that fail validation, such as a card's
    Luhn check, are not treated as PII and are left unchanged. Null and empty texts pass through
    with no spans. Texts are scanned in full, and duplicate rows produce identical results.

    Setting ``inverse`` with the same key restores the original values, with two caveats. Dates with
    slashes or dashes and an ambiguous day/month order are parsed as MM/DD/YYYY or DD-MM-YYYY, so
    the opposite order may not round-trip. A pseudonym that happens to form another valid value with
    adjacent digits may not round-trip either.
    """
    if not key:
        raise ConfigurationError("Pseudonyms need a key.")
    rewriter = _Rewriter(key, kinds, inverse)
    rewrite_udf = sliced_udf(rewriter.rewrite, _RESULT_TYPE)
    results = wrap_in_struct(documents, result=rewrite_udf(sanitize_text())).select(
        "row",
        coalesce("result.text", "row.text").alias("text"),
        col("result.spans").alias("pii_spans"),
    )
    updated = results.withColumn("row", col("row").withField("text", col("text")))
    return unwrap_struct(updated, "pii_spans")


class _Rewriter:
    """Detect and replace PII in one slice of an Arrow batch at a time."""

    def __init__(self, key: str, kinds: Sequence[PiiKind], inverse: bool) -> None:
        self._searches = [
            (
                kind,
                re.compile(kind.pattern),
                Permutation(key.encode(), kind.name, inverse),
            )
            for kind in kinds
        ]

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Return rewritten texts and spans. Unchanged texts are null to avoid serializing them."""
        results = [{"text": None, "spans": []}] * len(texts)
        for idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PII_HINT_PATTERN)
        ).to_pylist():
            results[idx] = self._rewritten(texts[idx].as_py())
        return pa.array(results, _RESULT_TYPE)

    def _rewritten(self, text: str) -> dict:
        parts, spans, cursor, offset_delta = [], [], 0, 0
        for start, end, kind, pseudonym in sorted(self._replacements(text)):
            parts += [text[cursor:start], pseudonym]
            spans.append(
                (kind, start + offset_delta, start + offset_delta + len(pseudonym))
            )
            cursor = end
            offset_delta = offset_delta + len(pseudonym) - (end - start)
        return {
            "text": "".join([*parts, text[cursor:]]) if spans else None,
            "spans": spans,
        }

    def _replacements(self, text: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield replacements for valid PII. On overlap, the earlier kind or earlier match wins."""
        replaced = bytearray(len(text))
        for line_span in _iter_candidate_lines(text):
            for kind, pattern, permutation in self._searches:
                group = "value" if "value" in pattern.groupindex else 0
                for match in _iter_candidate_matches(pattern, text, *line_span):
                    start, end = match.span(group)
                    if 1 not in replaced[start:end] and (
                        pseudonym := kind.replace(match, permutation)
                    ):
                        replaced[start:end] = b"\1" * (end - start)
                        yield start, end, kind.name, pseudonym


def _iter_candidate_matches(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[re.Match]:
    """Yield all matches, including overlaps, each followed by matching prefixes ending at a space.

    A value written in space-separated groups may follow a year or precede a currency. The first
    match then fails validation and must not prevent the actual value from being detected.
    """
    while match := pattern.search(text, start, end):
        start = match.start() + 1
        while match:
            yield match
            last_space = text.rfind(" ", *match.span())
            match = (
                pattern.fullmatch(text, match.start(), last_space)
                if last_space > 0
                else None
            )


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(f"(?:{_PII_HINT_PATTERN}).*", text):
        yield text.rfind("\n", 0, match.start()) + 1, match.end()


def get_session_key(spark: SparkSession) -> str:
    """Return the key from ``KEY_SETTING``, or warn and fall back to the public ``TRIAL_KEY``."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms.", KEY_SETTING
        )
    return key or TRIAL_KEY


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and PII spans."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), get_session_key(spark)
    )
    replacement_count = size("pii_spans").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", replacement_count, "pii_spans")
