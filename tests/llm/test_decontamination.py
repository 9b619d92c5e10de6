"""Check phrase search and contamination detection against brute-force implementations."""

import re

import pytest
from pyspark.sql.functions import col

from rowtide.llm import joins, plans, plans_sql
from rowtide.llm.decontamination import measure_contamination, decontaminate
from rowtide.llm.phrase_index import PhraseIndex, phrase_key, phrase_terms
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_random_text,
    query_sorted_rows,
    with_conflicting_columns,
    words,
)
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = words(20, "item")
BENCHMARK = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[3:16])),
    (3, "Same ROW"),
    (4, "été"),
    (5, "la " * 30),
    (None, "without an id"),
    (6, "that other"),
    (7, None),
    (8, "?!"),
]
CORPUS = [
    *EDGE_CASE_ROWS,
    (1, ", ".join(PASSAGE).upper()),
    (2, " ".join(PASSAGE[:12])),
    (3, " ".join([*PASSAGE[:7], "inserted", *PASSAGE[7:13]])),
    (4, " ".join(words(247, 4) + PASSAGE[:13])),
    (5, " ".join(words(248, 5) + PASSAGE[:13])),
    (6, "la " * 500),
    (7, f"{generate_random_text(100_000, 7)} {' '.join(PASSAGE[7:])}"),
]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text):
    doc_words = split(text)
    matched_positions = set()
    matched_items = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in BENCHMARK
    ):
        n = min(13, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(doc_words) - n + 1 if item_words else 0):
            if tuple(doc_words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_items.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_words
    )
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(matched_items - {None}),
        is_contaminated,
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("phrases") / "index"
    return PhraseIndex(spark, str(index_dir)).build(
        with_conflicting_columns(documents(spark, CORPUS))
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_contamination_matches_brute_force(spark, index, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    report = measure_contamination(
        index, with_conflicting_columns(frame(spark, BENCHMARK_SCHEMA, *BENCHMARK))
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in report
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(*row) for row in CORPUS
    )
    by_id = {row.doc_id: row for row in report}
    assert (by_id[4].contaminated, by_id[5].contaminated) == (True, False)
    assert (by_id[3]["items"], by_id[3].near_items) == ([], [10])
    assert [tuple(span) for span in by_id[4].spans] == [(247, 260)]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_finds_all_matches_within_slop(spark, tmp_path, slop):
    texts = [(i, generate_random_text(60, i, vocabulary=4)) for i in range(8)]
    phrases = {
        generate_random_text(1 + i % 5, f"p{i}", vocabulary=5) for i in range(30)
    }
    expected = []
    for doc_id, text in texts:
        for phrase in phrases:
            doc_words, phrase_words = text.split(), phrase.split()
            for start in (
                i for i, word in enumerate(doc_words) if word == phrase_words[0]
            ):
                searchable_words = doc_words[: start + len(phrase_words) + slop]
                end = start
                for word in phrase_words:
                    end = (
                        searchable_words.index(word, end) + 1
                        if word in searchable_words[end:]
                        else len(doc_words) + 1
                    )
                if end <= len(doc_words):
                    expected.append(
                        (phrase, doc_id, start, end, end - start - len(phrase_words))
                    )
    terms_df = frame(spark, "phrase string", *zip(phrases)).withColumn(
        "terms", phrase_terms(col("phrase"))
    )
    matches_df = (
        PhraseIndex(spark, str(tmp_path / "i"))
        .build(documents(spark, texts))
        .search(terms_df, slop)
    )
    result_df = matches_df.join(terms_df.select("phrase", phrase_key()), "phrase_key")
    assert collect_sorted_rows(
        result_df, "phrase", "doc_id", "start", "end", "gaps"
    ) == sort_rows(expected)


def test_only_contaminated_rows_are_removed(spark):
    input_df = with_conflicting_columns(documents(spark, CORPUS[:-1]))
    clean_df = decontaminate(input_df, frame(spark, BENCHMARK_SCHEMA, *BENCHMARK))
    assert clean_df.columns == input_df.columns
    expected = [row for row in CORPUS[:-1] if not brute_force_contamination(*row)[-1]]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)


def test_handles_empty_benchmark_or_corpus(spark, index):
    assert collect_sorted_rows(
        measure_contamination(index, frame(spark, BENCHMARK_SCHEMA)), "n_hit"
    ) == [(0,)] * len(CORPUS)
    assert decontaminate(
        documents(spark, []), frame(spark, BENCHMARK_SCHEMA, *BENCHMARK)
    ).isEmpty()


def test_benchmark_overlap_matches_sql_and_uses_no_python_udfs(
    spark, sample_shop, written_plans
):
    report_df = plans.benchmark_overlap(spark, sample_shop).drop("n_near_items")
    assert collect_sorted_rows(report_df) == query_sorted_rows(
        plans_sql.BENCHMARK_OVERLAP_SQL, sample_shop
    )
    assert not report_df.where("contaminated").isEmpty()
    assert "Exchange" not in written_plans[0]
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(report_df)])
    )
