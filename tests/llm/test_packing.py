"""Tests that each token is packed exactly once and window selection matches naive best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from rowtide.llm import plans
from rowtide.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows


def expected_chunks(rows, token_ids, window):
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 1], "<u4")
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)


def sequence_lengths(chunks_df):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        chunks_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_window(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(1000)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        window_index, offset = packer.place(length)
        free_space += [capacity] * (window_index == len(free_space))
        assert (free_space[window_index], offset) == (best_fit, capacity - best_fit)
        free_space[window_index] -= length


def test_plan_packs_all_tokens_with_low_padding_overhead(spark, busy_shop, token_ids):
    chunks_df = plans.packed_pieces(spark, busy_shop)
    expected = expected_chunks(
        read_table_rows(busy_shop, "documents", "doc_id", "text"), token_ids, 2048
    )
    assert collect_sorted_rows(chunks_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_packs_edge_case_rows_independently_of_partitioning(spark, token_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_random_text(20_000, 1)),
        *((n, " a" * n) for n in (14, 15, 16, 31)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    baseline_df, repartitioned_df = (
        pack_documents(
            df, plans.tokenizer_file(), end_id=1, window=16, pool_documents=5
        )
        for df in (input_df, input_df.repartition(3))
    )
    chunks_df = baseline_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids)", "doc_tokens"
    )
    assert collect_sorted_rows(chunks_df) == sort_rows(
        expected_chunks(rows, token_ids, 16)
    )
    assert max(sequence_lengths(baseline_df)) == 16
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_sequences_contain_ordered_chunks_followed_by_padding(spark, token_ids):
    input_df = documents(spark, [(1, "a"), (2, "b c")])
    chunks_df = pack_documents(input_df, plans.tokenizer_file(), end_id=1, window=8)
    (sequence,) = assemble_sequences(chunks_df, pad_id=9, window=8).collect()
    expected_ids = [*token_ids("b c"), 1, *token_ids("a"), 1, 9, 9, 9]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected_ids
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [3, 2])


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(
        documents(spark, []), plans.tokenizer_file(), end_id=1
    ).isEmpty()
