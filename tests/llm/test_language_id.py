"""Check character n-gram models against a reference, and language ID on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import kneser_ney, plans
from rowtide.llm.kneser_ney import KneserNey, cross_entropies, iter_ngram_batches
from rowtide.llm.language_id import train_identifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows

TRAINING_TEXT = "the cat sat on the mat and then the rat ate that hat"


def train_model(text):
    ngrams = np.concatenate(
        [batch for _, batch in iter_ngram_batches(pa.array([text]))]
    )
    return KneserNey(*np.unique(ngrams, return_counts=True))


def reference_probability(counts, ngram):
    """Recursively compute the interpolated Kneser-Ney probability of a string n-gram."""
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def extract_ngrams(text):
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


@pytest.mark.parametrize("slice_bytes", [kneser_ney.SLICE_BYTES, 3])
def test_cross_entropy_matches_reference(monkeypatch, slice_bytes):
    monkeypatch.setattr(kneser_ney, "SLICE_BYTES", slice_bytes)
    symbol_counts, entropies = cross_entropies(
        [train_model(TRAINING_TEXT)], pa.array(["1. The CAT, ate!", None, "zq ta"])
    )
    counts = Counter(extract_ngrams(TRAINING_TEXT))
    neg_log_probs = [
        [
            -math.log2(reference_probability(counts, ngram))
            for ngram in extract_ngrams(text)
        ]
        for text in ("the cat ate", "zq ta")
    ]
    assert symbol_counts.tolist() == [12, 0, 6]
    assert entropies[:, 0] == pytest.approx(
        [np.mean(neg_log_probs[0]), 0, np.mean(neg_log_probs[1])], rel=1e-5
    )


@pytest.mark.parametrize("context", [" th", "zth", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    encoded_context = np.uint64(int.from_bytes(context.encode("utf-16-le"), "little"))
    ngrams = encoded_context + (np.arange(2**16, dtype=np.uint64) << np.uint64(48))
    assert train_model(TRAINING_TEXT).probabilities(ngrams).sum() == pytest.approx(
        1, rel=1e-5
    )


def test_identifies_language_of_held_out_documents(spark, busy_shop):
    true_labels = dict(read_table_rows(busy_shop, "documents", "doc_id", "lang"))
    report_df = plans.document_languages(spark, busy_shop)
    assert "Exchange" not in get_physical_plan(report_df)
    rows = report_df.collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.01
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.fixture(scope="module")
def identifier(spark, sample_shop):
    return train_identifier(plans.table(spark, sample_shop, "documents"))


def test_gibberish_and_unseen_languages_get_prediction_but_are_rejected(
    spark, identifier
):
    out_of_distribution_rows = [(1, "qxz jkw vvbq zzkx " * 20), (2, "это текст " * 20)]
    for row in identifier.predict(
        documents(spark, out_of_distribution_rows), "doc_id"
    ).collect():
        assert row.rejected and row.lang_pred in identifier.models


def test_long_text_is_scored_without_truncation(spark, identifier, sample_shop):
    longest_by_lang = dict(
        sorted(
            read_table_rows(sample_shop, "documents", "lang", "text"),
            key=lambda r: len(r[1]),
        )
    )
    text = (longest_by_lang["de"] * 1000)[:2_000_000] + (longest_by_lang["fr"] * 1000)[
        :4_000_000
    ]
    assert (
        identifier.predict(documents(spark, [(1, text)]), "doc_id").first().lang_pred
        == "fr"
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    input_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, "12 \U0001f600 \u0301"), (2, TRAINING_TEXT)]
        )
    )
    rows = identifier.predict(input_df, "text").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert has_letter or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0,
            True,
        )
        assert has_letter == (row.lang_pred in identifier.models)
    accepted_df = identifier.keep_recognised(input_df)
    assert accepted_df.columns == input_df.columns
    assert accepted_df.count() == sum(not row.rejected for row in rows)


def test_ties_break_alphabetically_and_training_ignores_invalid_rows(spark):
    training_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, TRAINING_TEXT, "b"),
            (2, TRAINING_TEXT, "a"),
            (3, "42", "c"),
        ],
    )
    trained_identifier = train_identifier(with_conflicting_columns(training_df))
    assert list(trained_identifier.models) == ["a", "b"]
    assert collect_sorted_rows(
        trained_identifier.predict(training_df.where("doc_id = 1"), "doc_id"),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_accuracy_remains_high_with_small_ngram_limit(spark, sample_shop):
    corpus_df = plans.table(spark, sample_shop, "documents")
    predictions_df = train_identifier(corpus_df, max_grams=1200).predict(
        corpus_df, "lang"
    )
    assert predictions_df.where("lang = lang_pred").count() > 0.95 * corpus_df.count()


def test_handles_empty_training_set_or_input(spark, identifier):
    untrained_identifier = train_identifier(documents(spark, []))
    predictions_df = untrained_identifier.predict(
        documents(spark, [(1, TRAINING_TEXT)]), "doc_id"
    )
    assert collect_sorted_rows(predictions_df) == [(1, "und", 0.0, None, True)]
    assert identifier.keep_recognised(documents(spark, [])).isEmpty()
