"""The compression classifier is accurate on held-out labels and does not train on them."""

import zlib

import pyarrow as pa
import pytest

from chartmill.llm.compression_classifier import classify, fit, quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    document_table,
    make_documents_df,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import index_rows_by_key, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", "$$$ ")


TEXTS = [(prose if n % 3 else junk)(n, 30 + n) for n in range(150)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = index_rows_by_key(quality_scores(spark, data_dir), "doc_id")
    for row in rows_by_id.values():
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.7,
        )
    labels = [
        label
        for label in sample_rows(data_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert sum(row.predicted == quality for row in class_rows) > 0.95 * len(
            class_rows
        )
    squared_errors = [
        (rows_by_id[label["doc_id"]].score - label["quality"]) ** 2 for label in labels
    ]
    assert sum(squared_errors) < 0.02 * len(squared_errors)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    results = []
    for flip in (False, True):
        quality = [
            int((n % 3 > 0) != (flip and is_held_out(n))) for n in range(len(TEXTS))
        ]
        labels = pa.table({"doc_id": range(len(TEXTS)), "quality": quality})
        data_dir = write_data_folder(
            tmp_path, documents=document_table(TEXTS), labels=labels
        )
        results.append(collect_sorted(quality_scores(spark, data_dir)))
    assert results[0] == results[1]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(len(TEXTS))]
    noisy_labels_df = spark.createDataFrame(
        [*labels * 2, (None, 0), (1, None), (2, 0), (999, 1)], LABEL_SCHEMA
    )
    classifier = fit(
        with_conflicting_columns(make_documents_df(spark, TEXTS), "quality", "draw"),
        noisy_labels_df,
        120,
    )
    texts = [
        prose("x", 200_000),
        prose("x", 2_000) + junk("x", 200_000),
        *EDGE_CASE_TEXTS,
        "one",
    ]
    rows = classify(
        with_conflicting_columns(make_documents_df(spark, texts), "score"), classifier
    ).collect()
    assert [row.predicted for row in rows[:2]] == [1, 0]
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(texts) - 2


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [None, "a", "b"])
    classifier = fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        row.score for row in classify(docs_df, classifier).collect()
    ] == pytest.approx([score] * 3)
    assert classify(make_documents_df(spark, []), classifier).collect() == []


def test_fits_on_minimal_training_set(spark):
    docs_df = make_documents_df(spark, [None, "a"])
    classifier = fit(docs_df, spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA))
    assert all(0 <= row.score <= 1 for row in classify(docs_df, classifier).collect())
