"""Tests for token file round trips, ordering and zero-copy reads."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from rowtide.llm import plans
from rowtide.llm.token_files import BATCH_SEQUENCES, TokenFiles, TokenShard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows


def test_plan_reads_each_document_at_expected_offset(spark, sample_shop, token_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_shop, "documents", "doc_id", "text")
    ):
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(plans.stored_tokens(spark, sample_shop)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, tmp_path, token_ids, end_id
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_random_text(20_000, 1)),
        (2, "# is itself id 2"),
    ]
    files = TokenFiles(spark, str(tmp_path))
    input_df = with_conflicting_columns(documents(spark, rows))
    files.write(
        input_df, plans.tokenizer_file(), end_id=end_id, sequence_length=8, shards=4
    )
    (tmp_path / "shards" / "left-by-a-lost-executor.arrow").write_bytes(b"half a file")
    stored_rows = files.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert files.manifest().count() == 4
    assert sort_rows(actual) == sort_rows(
        (n, [*token_ids(text), end_id]) for n, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]


@pytest.mark.parametrize("tokens", [4 * BATCH_SEQUENCES, 8 * BATCH_SEQUENCES + 1])
def test_sequence_reads_are_zero_copy(spark, tmp_path, token_ids, tokens):
    text = "".join(f" {'abcdefg'[n % 7]}" for n in range(tokens - 1))
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        documents(spark, [(1, text)]),
        plans.tokenizer_file(),
        end_id=2,
        sequence_length=4,
    )
    with TokenShard(files.manifest().first().uri) as shard:
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[i] for i in range(len(shard))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert {
            (len(ids), len(mask), ids.flags.owndata) for ids, mask in sequences
        } == {(4, 4, False)}
        unpadded_ids = [
            id_ for ids, mask in sequences for id_ in ids[mask.to_pylist()].tolist()
        ]
    assert unpadded_ids == [*token_ids(text), 2]


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), plans.tokenizer_file(), end_id=2)
    assert files.documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents(spark, [(1, "a")]), plans.tokenizer_file(), end_id=2)
