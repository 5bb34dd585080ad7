"""End-to-end tests that each pipeline stage's output feeds the next. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    make_documents_df,
    replace_words,
    prose,
    with_conflicting_columns,
)

EMAIL_ADDRESS = "jane.doe@example.com"
ROWS = [
    *({"text": prose(n, 100, 999), "source": "large"} for n in range(40)),
    {"text": f"{prose('mail', 100)} {EMAIL_ADDRESS}", "source": None, "lang": None},
    {"text": prose("long", 100_000), "source": "long"},
    {"text": prose("unnamed", 100), "source": None, "doc_id": None},
    {"text": prose(0, 100, 999), "source": "large", "doc_id": 0},
    {"text": replace_words(prose(1, 100, 999), 1, 1)},
    {"text": prose("junk", 100).replace(" ", "### ")},
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "kept", "size", "copies", "pii_spans"
    )
    rows_by_stage = {}
    columns = docs_df.columns
    output_dir = tmp_path_factory.mktemp("stages")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        rows_by_stage[name] = docs_df.collect()
        assert all(
            row.kept == row.size == row.row == {"own": 1} for row in rows_by_stage[name]
        )
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_drops_low_quality_documents_and_near_duplicates(outputs):
    assert ids(outputs["quality_rules"]) == Counter([*range(42), None, 0, 44])
    assert ids(outputs["near_duplicates"]) == Counter([*range(42), None])


def test_pseudonymization_changes_only_documents_with_pii(outputs):
    original_texts = {row.doc_id: row.text for row in outputs["near_duplicates"]}
    assert [
        row.doc_id
        for row in outputs["pseudonyms"]
        if row.text != original_texts[row.doc_id]
    ] == [40]
    assert not any(EMAIL_ADDRESS in row.text for row in outputs["source_mix"])


def test_upsamples_small_sources_and_tokenizes_every_copy(outputs):
    assert ids(outputs["source_mix"]) == Counter([*range(41), None] * 3 + [41])
    assert ids(outputs["byte_level_bpe"]) == ids(outputs["source_mix"])


def test_pipeline_output_decodes_to_mixed_texts(spark, bpe, outputs, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=document_table(ROWS))
    )
    decoded = Counter(row[0] for row in result_df.select(bpe.decode("ids")).collect())
    assert decoded == Counter(row.text for row in outputs["source_mix"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents=document_table([]))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
