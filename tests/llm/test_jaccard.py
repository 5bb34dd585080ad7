"""The signature-tree join finds the same similar pairs and connected components as brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest

from chartmill.llm.jaccard import forest, subtrees
from chartmill.llm.jaccard.join import (
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from chartmill.llm.jaccard.shingles import Similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_pairs(texts, similarity=Similarity()):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= similarity.percent * len(x | y)
    }


def brute_force_groups(texts):
    labels = list(range(len(texts)))
    for a, b in brute_force_pairs(texts):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    sizes = Counter(labels)
    return [
        (n, len(shingles(t)), labels[n], sizes[labels[n]]) for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_text = prose("base", 200, 999)
    long_text = prose("long", 30_000, 10**6)
    words = prose("chain", 900).split()
    lines = [prose(("line", n), 25) for n in range(7)]
    near_duplicates = [
        replace_words(base_text, n, rng.randint(1, 7)) for n in range(90)
    ]
    sliding_windows = [" ".join(words[i : i + 104]) for i in range(0, 780, 13)]
    line_samples = [" ".join(rng.sample(lines, rng.randint(3, 6))) for _ in range(90)]
    threshold_words = prose("exact", 104).split()
    at_threshold = [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    normalization_cases = ["A b C", "a\tb  c\n", "a b", "É b c", "é b c"]
    corpus = [
        *near_duplicates,
        *sliding_windows,
        *line_samples,
        *at_threshold,
        *normalization_cases,
        *EDGE_CASE_TEXTS * 2,
    ]
    corpus += [
        *[near_duplicates[0]] * 40,
        long_text,
        replace_words(long_text, 1, 500),
        replace_words(long_text, 2, 1_300),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture
def small_trees(monkeypatch, many_tasks):
    monkeypatch.setattr(subtrees, "SUBTREE_WEIGHT", 6_000)
    monkeypatch.setattr(forest, "FAN_OUT", 4)


def test_components_match_brute_force(spark, texts, small_trees):
    assert collect_sorted(
        group_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_groups(texts)


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=40)])
def test_pairs_match_brute_force(spark, texts, small_trees, similarity):
    distinct_texts = list(dict.fromkeys(texts))
    expected = sorted(
        (*pair, jaccard)
        for pair, jaccard in brute_force_pairs(distinct_texts, similarity).items()
    )
    assert 0.75 in {jaccard for _, _, jaccard in expected} or similarity.words == 2
    assert (
        collect_sorted(
            find_similar_pairs(make_documents_df(spark, distinct_texts), similarity)
        )
        == expected
    )


def test_link_counts_match_brute_force(spark, texts):
    degrees = Counter(doc_id for pair in brute_force_pairs(texts) for doc_id in pair)
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_links", "copies"
    )
    assert collect_sorted(count_links(input_df)) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_large_cluster_emits_one_link_per_non_root_member(spark):
    tokens = list(range(100))
    rows = [
        (0, n, False, 100, tokens[: n % 90] + tokens[n % 90 + 5 :]) for n in range(400)
    ]
    schema = "tree int, component long, guest boolean, size long, tokens array<long>"
    links_df = subtrees.join_subtrees(
        spark.createDataFrame(rows, schema), ["tree"], Similarity()
    )
    assert [row.root for row in links_df.collect()] == [0] * 399


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    a, b = prose("a", 100, 999), prose("b", 100)
    rows = [
        (None, a),
        (7, replace_words(a, 1, 1)),
        (8, a),
        (3, b),
        (3, b),
        (3, "own"),
        (None, "lone"),
    ]
    rows += [(1, ""), (2, None)]
    input_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    input_df = with_conflicting_columns(
        input_df, "component", "size", "bytes", "n_shingles"
    )
    grouped_df = group_near_duplicates(input_df).select(
        "doc_id", "component_id", "component_size"
    )
    assert collect_sorted(grouped_df) == sort_rows(
        [
            (None, 7, 3),
            (7, 7, 3),
            (8, 7, 3),
            (3, 3, 2),
            (3, 3, 2),
            (3, 3, 1),
            (None, None, 1),
        ]
        + [(1, 1, 1), (2, 2, 1)]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_group_near_duplicates_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_count_links_handles_empty_input(spark):
    assert count_links(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    input_rows = sorted(sample_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = brute_force_groups([row["text"] for row in input_rows])
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == expected
