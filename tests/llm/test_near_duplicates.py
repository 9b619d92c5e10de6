"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowtide.llm import joins, near_duplicates, plans
from rowtide.llm.components import connected_components
from rowtide.llm.minmax_hash import JaccardSimilarity
from rowtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return sort_rows(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def make_edge_case_corpus():
    """Build similarity chains, near-threshold variants, shared boilerplate, duplicates and short texts."""
    rng, texts = random.Random(3), []
    chain_words = words(400, "chain")
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    for _ in range(120):
        variant = words(120, "crowd")
        for _ in range(rng.randrange(1, 9)):
            variant[rng.randrange(120)] = f"edit{rng.randrange(3)}"
        texts.append(variant)
    texts += [words(40, "footer") + words(rng.randrange(1, 30), n) for n in range(80)]
    texts += [words(30, "copy")] * 40
    texts += [words(rng.randrange(9), n, vocabulary=3) for n in range(80)]
    rng.shuffle(texts)
    return [(i - 50, " ".join(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(near_duplicates, "SLICE_MEMBERS", 16)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    rows = make_edge_case_corpus()
    groups_df = near_duplicate_groups(documents(spark, rows), JaccardSimilarity(width))
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(rows, width)


def test_finds_edges_between_non_center_documents(spark, monkeypatch):
    original_confirm = near_duplicates._confirmed
    calls = []

    def reject_center_pairs(pairs, *args):
        calls.append(pairs)
        return original_confirm(pairs.where(lit(len(calls) == 3)), *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", reject_center_pairs)
    monkeypatch.setattr(
        near_duplicates, "_in_open_buckets", lambda _, labels: labels.select("id")
    )
    monkeypatch.setattr(near_duplicates, "SLICE_MEMBERS", 16)
    rows = make_edge_case_corpus()
    groups_df = near_duplicate_groups(documents(spark, rows), JaccardSimilarity(2))
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(rows, 2)


def test_comparison_count_is_linear_for_large_group(spark, monkeypatch):
    original_confirm = near_duplicates._confirmed
    pair_counts = []

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.select("a", "b").distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    rng, rows = random.Random(6), []
    for i in range(1000):
        variant = words(150, "original")
        for position in rng.sample(range(150), i % 12):
            variant[position] = f"edit{i}"
        rows.append((-i, " ".join(variant)))
    groups_df = near_duplicate_groups(documents(spark, rows), JaccardSimilarity(2))
    assert (
        groups_df.groupBy("component_id").count().agg(F.max("count")).first()[0] > 700
    )
    # Each document is compared with at most one center per band and, on average, fewer than one other.
    assert pair_counts[0] <= JaccardSimilarity().bands * len(rows)
    assert sum(pair_counts[1:]) < len(rows)


def test_plan_matches_brute_force(spark, sample_shop):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_shop, "documents", "doc_id", "text"), 2
    )
    assert collect_sorted_rows(plans.duplicate_groups(spark, sample_shop)) == expected


def test_groups_edge_case_rows(spark):
    long_text = generate_random_text(100_000, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "AND that\tother one too"),
        (4, "a b c d e"),
    ]
    rows += [
        (5, "a b c d e f"),
        (6, "a b c d"),
        (7, "Word"),
        (8, "word"),
        (9, "a text without an id"),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), JaccardSimilarity(2)
    )
    duplicate_of = {2: 1, 904: 3, 5: 4, 8: 7}
    expected = [(n, duplicate_of.get(n, n), n not in duplicate_of) for n, _ in rows]
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id", "kept"
    ) == sort_rows(expected)


def test_keeps_one_row_per_group(spark):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (2, "A copy"), (1, "a copy")])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    expected = {*EDGE_CASE_ROWS, (1, "a copy")} - {(904, "one id has this text")}
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    similarity, matches = JaccardSimilarity(1), []
    for seed in range(200):
        tokens = words(40, seed)
        shingles = similarity.shingle_sets(
            pa.array([" ".join(tokens[:30]), " ".join(tokens[10:])])
        )
        first, second = map(similarity.signature, shingles)
        matches.append(first == second)
    min_matches, max_matches = np.split(np.array(matches), 2, axis=1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    independent_variance = 0.25 / (2 * min_matches.shape[1])
    assert np.mean(matches, axis=1).var() < 1.25 * independent_variance


def test_connected_components_handles_long_paths_and_large_stars(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame(spark, "a bigint, b bigint", *edges))
    assert collect_sorted_rows(components_df) == sort_rows(expected.items())
