"""The CLI commands write outputs that downstream programs can read."""

import pytest

from rowtide.llm import plans
from rowtide.llm.__main__ import main
from rowtide.llm.token_files import TokenFiles
from rowtide.llm.warc import WebArchive
from tests.llm.corpus import sort_rows, read_table_rows
from tests.support.results import collect_sorted_rows


@pytest.fixture
def output_of(spark, sample_shop, tmp_path):
    def run_command(command):
        main([command, "--data", sample_shop, "--output", str(tmp_path / "an output")])
        return str(tmp_path / "an output")

    return run_command


def test_report_is_written_as_parquet(spark, sample_shop, output_of):
    report_df = spark.read.parquet(output_of("url-verdicts"))
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        plans.url_verdicts(spark, sample_shop)
    )


def test_archive_can_be_read_back(spark, sample_shop, output_of):
    archive = WebArchive(spark, output_of("write-archive"))
    pages_df = archive.read(archive.captures()).selectExpr("page_id", "string(payload)")
    assert collect_sorted_rows(pages_df) == sort_rows(
        read_table_rows(sample_shop, "pages", "page_id", "html")
    )


def test_token_files_can_be_read_back(spark, sample_shop, output_of):
    documents_df = TokenFiles(spark, output_of("write-tokens")).documents()
    assert collect_sorted_rows(documents_df, "doc_id") == sort_rows(
        read_table_rows(sample_shop, "documents", "doc_id")
    )
