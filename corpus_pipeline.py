"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
consumes the previous stage's output. All stages but the last preserve the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from rowtide.llm.decontamination import decontaminate
from rowtide.llm.language_id import train_identifier
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.llm.packing import pack_documents
from rowtide.llm.plans import table, tokenizer_file
from rowtide.llm.secret_scan import MASK, redact_secrets
from rowtide.runtime.scratch import materialize
from rowtide.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop those it does not recognise."""
    return train_identifier(docs).keep_recognised(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except common example values, and update ``n_chars`` for redacted rows."""
    updated_n_chars = when(col("text").contains(MASK), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", updated_n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with token ids and a position in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_file(), end_id=1).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="new folder to write"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
