"""Dead-letter datasets that store rejected input unchanged, partitioned by reason, for replay."""

from pyspark.sql import SparkSession

from rowtide.schemas import LOG_SCHEMA, MESSAGE_SCHEMA
from rowtide.sources.datasets import AppendOnlyDataset, Dataset


def open_rejected_messages(spark: SparkSession, path: str) -> Dataset:
    """Open the dataset of topic messages rejected by the job writing to ``path``."""
    return AppendOnlyDataset(
        spark, f"{path}/set_aside", f"{MESSAGE_SCHEMA}, reason string", by=["reason"]
    )


def open_rejected_log_rows(spark: SparkSession, path: str) -> Dataset:
    """Open the dataset of change log rows rejected by the job writing to ``path``."""
    return AppendOnlyDataset(
        spark, f"{path}/set_aside", f"{LOG_SCHEMA}, reason string", by=["reason"]
    )
