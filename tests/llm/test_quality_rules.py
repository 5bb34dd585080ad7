"""Quality metrics match brute force, and thresholds are computed per group."""

import random
import re
from collections import Counter

from chartmill.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    add_quality_metrics,
    quality_verdicts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import index_rows_by_key, get_executed_plan


def counted(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def with_symbols(text):
    return text.replace(" ", "# ")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "A", "é", "#", "<", " ", " ", "\n", "\r\n", "\t"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(300)
    ]
    at_threshold, above_threshold = (
        f"{prose(1, 25)} {prose(2, gap_words)} {prose(1, 25)}" for gap_words in (50, 49)
    )
    boundary_cases = [
        "a a a",
        "a a a a",
        prose(3, 49),
        prose(3, 50),
        at_threshold,
        above_threshold,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_cases,
        f"{prose(4, 100_000)}\n" * 2,
        "x " * 100_000,
    ]
    metrics_df = add_quality_metrics(make_documents_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    rows_by_id = index_rows_by_key(metrics_df, "doc_id")
    assert [tuple(rows_by_id[n])[1:] for n in range(len(texts))] == list(
        map(counted, texts)
    )
    assert [counted(text)[-1] for text in boundary_cases[2:]] == [
        True,
        False,
        False,
        True,
    ]


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, many_tasks):
    def make_group(lang, source, count, transform=str):
        return [
            {
                "lang": lang,
                "source": source,
                "text": transform(prose((lang, source, n), 80)),
            }
            for n in range(count)
        ]

    baseline_rows = [
        *make_group("en", "web", 600),
        *make_group("code", None, 120, with_symbols),
    ]
    expected_kept = {
        ("en", "web"): False,
        ("en", "rare"): False,
        ("code", None): True,
        ("code", "rare"): True,
        (None, "rare"): False,
    }
    symbol_heavy_rows = [
        {**make_group(*key, 1, with_symbols)[0], "doc_id": -1} for key in expected_kept
    ]
    result_df = apply_quality_rules(
        add_quality_metrics(
            make_documents_df(spark, baseline_rows + symbol_heavy_rows).repartition(5)
        )
    )
    rows = result_df.collect()
    assert all(row.kept for row in rows if row.doc_id >= 0)
    assert {
        (row.lang, row.source): row.kept for row in rows if row.doc_id < 0
    } == expected_kept
    assert {tuple(row.unusual) for row in rows if not row.kept} == {("symbols",)}
    assert "Python" not in get_executed_plan(result_df)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [{"doc_id": None, "text": prose(1, 60)}] * 3 + EDGE_CASE_TEXTS
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "words", "values", "limits", "kept", "n_words"
    )
    result_rows = apply_quality_rules(add_quality_metrics(input_df)).collect()
    assert Counter((row.base_failed, row.kept) for row in result_rows) == {
        (False, True): 3,
        (True, False): len(EDGE_CASE_TEXTS),
    }
    assert result_rows[0].words == result_rows[0].limits == {"own": 1}


def test_handles_input_with_no_passing_documents(spark):
    assert (
        apply_quality_rules(add_quality_metrics(make_documents_df(spark, []))).collect()
        == []
    )
    assert [
        row.kept
        for row in apply_quality_rules(
            add_quality_metrics(make_documents_df(spark, [None]))
        ).collect()
    ] == [False]


def test_sample_corpus_filtering_matches_quality_labels(spark, sample_dir):
    rows_by_id = index_rows_by_key(quality_verdicts(spark, sample_dir), "doc_id")
    for row in sample_rows(sample_dir):
        assert tuple(rows_by_id[row["doc_id"]])[1:7] == counted(row["text"])
    for label in sample_rows(sample_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
