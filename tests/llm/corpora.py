"""Small synthetic corpora and helpers for checking results against brute-force implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two  words\n",
    "no\u00a0break\u2003em\x1cseparator \x85 next",
    "Ünïcödé 😀😀 漢字 \x00 nul",
]

_SYLLABLES = "th an er on re in ed nd ha at en es or nt ea ti".split()


def prose(seed: object, words: int, per_line: int = 15) -> str:
    """Generate text from random pseudo-words, making repeated passages very unlikely."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, words, per_line)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def document_table(rows: Iterable[str | None | dict]) -> pa.Table:
    """Build an Arrow table of documents from texts or row dicts. Ids default to the row index."""
    records = []
    for index, row in enumerate(rows):
        overrides = row if isinstance(row, dict) else {"text": row}
        defaults = {"doc_id": index, "lang": "en", "source": "web"}
        records.append(
            {**defaults, "n_chars": len(overrides["text"] or ""), **overrides}
        )
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | dict]
) -> DataFrame:
    """Create a DataFrame from ``document_table(rows)``."""
    return spark.createDataFrame(document_table(rows))


def write_data_folder(output_dir: Path, **tables: pa.Table) -> str:
    """Write each table as ``<name>.parquet``."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add unhashable map columns whose names collide with internal column names."""
    default_names = (
        "row",
        "fields",
        "digest",
        "count",
        "_salt",
        "_row_hash",
        "_table_hash",
        "a.b",
    )
    return df.withColumns(
        {name: expr("map('own', 1)") for name in (*default_names, *extra_names)}
    )


def sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
