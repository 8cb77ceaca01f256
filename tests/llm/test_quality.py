"""Tests for document statistics against a brute-force reference, and for boosted trees on held-out rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm.boosting import BoostingConfig, fit_boosted_trees, sigmoid
from cartloom.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    score_quality,
    compute_text_counts,
    train_quality_model,
)
from cartloom.llm.queries import read_corpus_table
from tests.helpers import frame
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    make_document_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    words,
)


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_handles_edge_case_rows_and_conflicting_columns_without_usable_labels(spark):
    phrase = "a b c d e f g h i j k l m n o"
    boundary_texts = [
        f"{phrase} {prose(1, 70)} {phrase}",
        f"{phrase} {prose(1, 69)} {phrase}",
        prose(2, 19),
        prose(2, 20),
        "a " * 9,
    ]
    rows = EDGE_CASE_DOCUMENTS + make_document_rows(
        [*boundary_texts, "a b c d", "e f g h", "a b c d", "e f g h", phrase, phrase]
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    model = train_quality_model(
        docs_df, frame(spark, LABELS_SCHEMA, [(None, 0), (20, None), (12345, 0)])
    )
    scored_df = score_quality(docs_df, model)
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    assert_preserves_input_columns(scored_df, "n_words", "kept")
    scored_rows = scored_df.collect()
    assert Counter(row[:4] for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_statistics(
            row.text
        )
        assert (
            row.base_failed
            == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
            != row.kept
        )
    filtered_rows = drop_low_quality(docs_df, model).collect()
    assert Counter(row[:4] for row in filtered_rows) == Counter(
        row[:4] for row in scored_rows if row.kept
    )


def test_held_out_accuracy_on_documents_that_pass_the_base_rules(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir("0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    held_out = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).collect()
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in held_out if not row.base_failed
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_keeps_clean_documents_regardless_of_length(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir("0.1"), name)
        for name in ("documents", "labels")
    )
    # Synthetic documents: clean text, and repetitive text of the same length after a clean prefix.
    repetitive_text = " ".join(
        word for word in words(prose(2, 50_000)) for _ in range(4)
    )
    synthetic_df = make_documents_df(
        spark,
        make_document_rows([prose(1, 200_000), f"{prose(3, 500)} {repetitive_text}"]),
    )
    long_docs_df = (
        docs_df.filter("doc_id = 634").select(synthetic_df.columns).union(synthetic_df)
    )
    filtered_df = drop_low_quality(
        long_docs_df, train_quality_model(docs_df, labels_df)
    )
    assert sorted(doc_id for (doc_id,) in filtered_df.select("doc_id").collect()) == [
        0,
        634,
    ]


def test_counts_distinct_words_per_block():
    texts = [
        "",
        "echo " * 250,
        "echo",
        prose(1, 100),
        " ",
        prose(1, 101),
        prose(2, 1234),
    ]
    expected = [
        sum(len(set(tokens[n : n + 100])) for n in range(0, len(tokens), 100))
        for tokens in map(words, texts)
    ]
    assert compute_text_counts(pa.array(texts))["n_distinct_words"].tolist() == expected


def test_training_respects_max_rows(spark):
    docs_df = make_documents_df(
        spark, make_document_rows(prose(n, 30) for n in range(400)) * 2
    )
    model = train_quality_model(
        docs_df,
        frame(spark, LABELS_SCHEMA, [(n, 1) for n in range(400)] * 2),
        max_rows=25,
    )
    assert model.prior == pytest.approx(np.log(26))


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    logits = (
        3 * features[:, 0]
        - 3 * features[:, 1]
        + 1.5 * np.sin(12 * features).sum(axis=1)
    )
    return features, (rng.random(3000) < sigmoid(logits)).astype(float)


def test_enforces_monotonic_constraints_on_non_monotonic_labels(noisy):
    model = fit_boosted_trees(*noisy, np.array([1, -1, 0]), BoostingConfig(depth=4))
    deltas = []
    for feature in range(3):
        sweeps = np.repeat(noisy[0][:100, None], 50, axis=1)
        sweeps[:, :, feature] = np.linspace(0, 1, 50)
        deltas.append(
            np.diff(model.probability(sweeps.reshape(-1, 3)).reshape(100, 50))
        )
    assert [(delta.min() < -1e-12, delta.max() > 1e-12) for delta in deltas] == [
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_vectorised_scoring_matches_tree_traversal(noisy):
    model = fit_boosted_trees(*noisy, np.zeros(3, int))

    def get_leaf_value(node, row):
        while model.left[node] != node:
            node = (
                model.left[node]
                if row[model.feature[node]] <= model.threshold[node]
                else model.right[node]
            )
        return model.value[node]

    expected = [
        sigmoid(model.prior + sum(get_leaf_value(root, row) for root in model.roots))
        for row in noisy[0][:50]
    ]
    assert model.probability(noisy[0][:50]) == pytest.approx(expected)
    assert ((model.probability(noisy[0]) > 0.5) == noisy[1]).mean() > 0.75
