"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from chartmill.llm.bpe import ByteLevelBpe, tokenize
from chartmill.llm.corpus import wrap_in_struct, read_table, unwrap_struct
from chartmill.llm.intermediate import Intermediate
from chartmill.llm.jaccard.join import drop_near_duplicates
from chartmill.llm.mixing import cycling_weights, plan_mix, explode_epochs
from chartmill.llm.pseudonyms import pseudonymize, get_session_key
from chartmill.llm.quality_rules import drop_rejected
from chartmill.session import build_session


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and wrap the full row in a struct to avoid name collisions."""
    return wrap_in_struct(docs, **{name: col(name) for name in columns})


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` using the session key and recompute ``n_chars`` if present."""
    pseudonymized = pseudonymize(
        _select_operator_inputs(docs, "text"), get_session_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unwrap_struct(pseudonymized.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each 0 to 3 times with its original id."""
    mix_plan = plan_mix(
        _select_operator_inputs(docs, "doc_id", "text", "source"), cycling_weights(docs)
    )
    return unwrap_struct(explode_epochs(mix_plan))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    return tokenize(docs, ByteLevelBpe(spark)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = Intermediate(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
