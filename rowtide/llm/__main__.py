"""Run one corpus operator over a folder of tables and keep its output."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.llm import plans
from rowtide.llm.token_files import TokenFiles
from rowtide.llm.warc import WebArchive
from rowtide.runtime.session import build_session

REPORTS = (
    plans.url_verdicts,
    plans.document_languages,
    plans.duplicate_groups,
    plans.benchmark_overlap,
    plans.document_secrets,
    plans.document_licenses,
    plans.nearest_vectors,
    plans.packed_pieces,
)


def write_archive(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the pages as WARC files with a capture index."""
    WebArchive(spark, output).write(plans.table(spark, data_dir, "pages"))


def write_tokens(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents as Arrow files of 2048-token sequences."""
    documents = plans.table(spark, data_dir, "documents")
    TokenFiles(spark, output).write(documents, plans.tokenizer_file(), end_id=2)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser("python -m rowtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for action in (*REPORTS, write_archive, write_tokens):
        help_text = inspect.getdoc(action).replace("%", "%%")
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=help_text
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="new folder to write"
        )
        subparser.set_defaults(action=action)
    args = parser.parse_args(argv)
    spark = build_session(f"rowtide {args.command}")
    if args.action in REPORTS:
        args.action(spark, args.data).write.parquet(args.output)
    else:
        args.action(spark, args.data, args.output)


if __name__ == "__main__":
    main()
