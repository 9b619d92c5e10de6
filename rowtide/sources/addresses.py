"""Open topics and change logs by address.

``kafka://host:9092,other:9092/NAME`` is a Kafka topic. Anything else is a path to Parquet files on
a file system that Spark can access.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from rowtide.schemas import LOG_SCHEMA
from rowtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    messages_to_log,
    stream_files,
)


def open_topic(
    address: str,
    group_id: str | None = None,
    options: Mapping[str, str] | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Return the Kafka or file-based topic at an address.

    ``options`` apply to either Spark source; ``kafka_options`` apply only to the Kafka source.
    """
    url = urlsplit(address)
    topic_name = url.path.rstrip("/").rpartition("/")[2]
    if url.scheme != "kafka":
        return FolderTopic(address, topic_name, options or {})
    if not url.netloc or not topic_name:
        raise ValueError(f"Expected kafka://SERVERS/TOPIC, not {address!r}")
    return KafkaTopic(
        url.netloc, topic_name, group_id, {**(kafka_options or {}), **(options or {})}
    )


def read_log(spark: SparkSession, source: Topic) -> DataFrame:
    """Batch-read a change log from ``LOG_SCHEMA`` files or a CDC connector's Kafka topic."""
    if isinstance(source, KafkaTopic):
        return messages_to_log(source.read(spark))
    return spark.read.schema(LOG_SCHEMA).options(**source.options).parquet(source.path)


def stream_log(spark: SparkSession, source: Topic) -> DataFrame:
    """Read a change log as a streaming DataFrame."""
    if isinstance(source, KafkaTopic):
        return messages_to_log(source.stream(spark))
    return stream_files(spark, source.path, LOG_SCHEMA, source.options)
