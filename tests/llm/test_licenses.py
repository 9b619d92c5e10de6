"""Tests for the license classifier on synthetic notices with wording not seen in training."""

import pytest

from rowtide.llm import plans
from rowtide.llm.licenses import NgramVectorizer, train_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows

HELD_OUT_NOTICES = {
    "This library is distributed under the MIT licence, see COPYING.": "mit",
    "Our code is available under the Apache License, Version 2.0, January 2004.": "apache",
    "The tool is released under the GNU General Public License, version 2.": "gpl",
    "// under the terms of the GNU Lesser General Public\n// License as published by the Free\n"
    "// Software Foundation; you can redistribute it.": "lgpl",
    "Server released under the GNU Affero General Public License.": "agpl",
    "Photos are licensed under CC BY-SA 3.0.": "cc-by-sa",
    "The article is available under CC BY 4.0, with attribution.": "cc-by",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 "
    "International License": "cc-by-nc",
    "(c) 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "These notes are released into the public domain. "
    "This is free and unencumbered.": "public-domain",
}
TEXTS_WITHOUT_NOTICE = [
    "He lost his fishing license last summer.",
    "A professor from MIT spoke to the general public.",
    "The tables were all reserved, and we knew our rights.",
    "Licensed under the Imaginary Software License, Version 9.",
]
CORPUS_FAMILIES = {
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "General Public": "gpl",
    "MIT License": "mit",
    "rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark, sample_shop):
    return train_classifier(plans.table(spark, sample_shop, "documents"))


def get_confirmed_families(classifier, text):
    (notices,) = classifier.notices([text])
    return [family for _, _, family, _, _, is_confirmed in notices if is_confirmed]


def test_classifies_held_out_notices_by_license_family(classifier):
    predicted = {
        text: get_confirmed_families(classifier, text) for text in HELD_OUT_NOTICES
    }
    assert all(
        predicted[text] in ([], [family]) for text, family in HELD_OUT_NOTICES.items()
    )
    assert sum(map(bool, predicted.values())) >= 0.8 * len(HELD_OUT_NOTICES)


@pytest.mark.parametrize("text", TEXTS_WITHOUT_NOTICE)
def test_hard_negatives_and_unknown_licenses_are_not_confirmed(classifier, text):
    assert get_confirmed_families(classifier, text) == []


def test_features_are_in_vocabulary_unigrams_and_bigrams():
    vectorizer = NgramVectorizer(["a b c"])
    feature_counts = [
        len(features)
        for features in vectorizer.feature_lists(["A, b a b", "c x b", "", "a", "b"])
    ]
    assert feature_counts == [3, 2, 0, 1, 1]


def test_every_document_is_scanned_without_truncation(spark, classifier):
    notice = "All rights reserved."
    long_text = f"\U0001f600 {generate_random_text(300_000, 1)}.\n{notice}"
    scanned_df = classifier.scan(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (1, long_text)]))
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    actual = [
        (row.doc_id, [long_text[n.start : n.end] for n in row.notices])
        for row in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(1, [notice]), *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_classifier_trains_without_usable_corpus_text(spark, rows):
    input_df = with_conflicting_columns(documents(spark, rows))
    trained_classifier = train_classifier(input_df)
    assert get_confirmed_families(
        trained_classifier, "Licensed under the ISC License."
    ) == ["isc"]
    assert trained_classifier.scan(input_df).count() == len(rows)


def test_document_licenses_has_high_recall_and_no_false_positives(spark, busy_shop):
    predicted = dict(
        collect_sorted_rows(
            plans.document_licenses(spark, busy_shop), "doc_id", "families"
        )
    )
    expected = {}
    for doc_id, text in read_table_rows(busy_shop, "documents", "doc_id", "text"):
        normalized_text = " ".join(
            "".join(c for c in text.lower() if c.isalnum() or c in " \n-").split()
        )
        expected[doc_id] = ",".join(
            family
            for keyword, family in CORPUS_FAMILIES.items()
            if keyword.lower() in normalized_text
        )
    ids_with_notice = [doc_id for doc_id, families in expected.items() if families]
    assert all(
        predicted[doc_id] in ("", families) for doc_id, families in expected.items()
    )
    assert (
        sum(bool(predicted[doc_id]) for doc_id in ids_with_notice)
        >= 0.95 * len(ids_with_notice)
        > 0
    )
