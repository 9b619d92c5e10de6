"""Topics backed by Kafka or emulated with a directory of Parquet files.

Both are read as ``MESSAGE_SCHEMA`` and accept the output of ``build_records``. Each record carries
its *origin*, the position and timestamp of its source row, so that consumers can deduplicate and
restore ordering. Its *lane* is either "live" or a rejection reason that routes it to a dead-letter
topic in the same write. Its *output position* is its partition and offset in this topic.

Kafka requires Spark's ``spark-sql-kafka`` connector on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    get,
    lit,
    nullif,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.times import to_utc_ntz
from rowtide.operators.keyed import aggregate
from rowtide.runtime.files import HadoopFolder
from rowtide.runtime.scratch import cached
from rowtide.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)

LIVE_LANE = "live"
ORIGIN_COLUMNS = (*POSITION_COLUMNS, "seq")
OUTPUT_POSITION_COLUMNS = ("out_partition", "out_offset")

_RECORD_SCHEMA = f"{MESSAGE_SCHEMA}, seq int, out_partition bigint, out_offset bigint, topic string, lane string"
_OFFSET_BITS = 48


def build_records(
    df: DataFrame, value: Column, *extra_columns: str, reason: Column | None = None
) -> DataFrame:
    """Build output records from rows with a position and optional time, ``msg_key`` and ``seq``."""
    now = to_utc_ntz(current_timestamp())
    defaults = {"msg_time": now, "msg_key": lit(None), "seq": lit(0)}
    missing_columns = {
        name: default for name, default in defaults.items() if name not in df.columns
    }
    lane = lit(LIVE_LANE) if reason is None else coalesce(reason, lit(LIVE_LANE))
    return df.withColumns(
        {**missing_columns, "msg_value": value, "lane": lane}
    ).selectExpr(
        "bigint(msg_partition) AS msg_partition",
        "bigint(msg_offset) AS msg_offset",
        "msg_time",
        "binary(msg_key) AS msg_key",
        "binary(msg_value) AS msg_value",
        "seq",
        *extra_columns,
        "lane",
    )


def deduplicate_records(messages_df: DataFrame) -> DataFrame:
    """Drop duplicate records caused by at-least-once delivery."""
    return messages_df.dropDuplicates([*ORIGIN_COLUMNS, "msg_key"])


def split_superseded_and_latest(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cached records into those superseded by a later one with the same key, and the rest."""
    sort_key = struct(*ARRIVAL_ORDER, "seq")
    max_per_key_df = aggregate(records_df, ["msg_key"], F.max(sort_key).alias("last"))
    flagged_df = records_df.join(max_per_key_df, "msg_key").withColumn(
        "last", sort_key == col("last")
    )
    latest_df = (
        flagged_df.where("last")
        .drop("last")
        .unionByName(records_df.where("msg_key IS NULL"))
    )
    return flagged_df.where("NOT last").drop("last"), latest_df


def with_log_positions(log_df: DataFrame) -> DataFrame:
    """Add the topic partition and offset encoded in each change log row's ``event_no``."""
    event_no = col("event_no")
    return log_df.withColumns(
        {
            "msg_partition": shiftrightunsigned(event_no, _OFFSET_BITS),
            "msg_offset": event_no.bitwiseAND(2**_OFFSET_BITS - 1),
        }
    )


def messages_to_log(messages_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert messages to a change log. ``event_no`` is unique and increases within a partition."""
    event_no = shiftleft("msg_partition", _OFFSET_BITS).bitwiseOR(col("msg_offset"))
    envelope = col("msg_value").cast("string")
    return messages_df.select(
        event_no.alias("event_no"), envelope.alias("envelope"), *extra_columns
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive."""
    if HadoopFolder(spark, path).is_file():
        # The file source rejects a plain file path but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic stored as Parquet files. Consumers order its records by origin."""

    path: str
    name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory so that it can be read before anything is published."""
        HadoopFolder(spark, self.path).make()

    def read(self, spark: SparkSession, lane: str = LIVE_LANE) -> DataFrame:
        """Read the messages published to ``lane`` so far."""
        return _filter_by_lane(
            spark.read.schema(_RECORD_SCHEMA).parquet(self.path), lane
        )

    def read_placed(self, spark: SparkSession) -> DataFrame:
        """Read the live messages with their ``OUTPUT_POSITION_COLUMNS``, if set by the producer."""
        return _filter_by_lane(
            spark.read.schema(_RECORD_SCHEMA).parquet(self.path),
            LIVE_LANE,
            *OUTPUT_POSITION_COLUMNS,
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the live messages as a stream."""
        return _filter_by_lane(
            stream_files(spark, self.path, _RECORD_SCHEMA, self.options), LIVE_LANE
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes records exactly once."""
        self.create(records_df.sparkSession)
        writer = self._named(records_df).writeStream.format("parquet")
        return writer.partitionBy("lane").option("path", self.path)

    def send(self, records_df: DataFrame) -> None:
        """Publish a batch of records with at-least-once delivery."""
        self._named(records_df).write.mode("append").partitionBy("lane").parquet(
            self.path
        )

    # Files are unordered, so there is no write order to preserve.
    keyed_writer = writer
    send_placed = send

    def _named(self, records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("topic", lit(self.name).cast("string"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Origins are stored in the record headers.

    Tasks publish in parallel, so only origins preserve the input order. Messages therefore use
    their origin's position and timestamp unless ``by_origin`` is False, which is required to match
    committed offsets. ``options``, including security settings, are passed to the connector
    unchanged. ``start`` sets a new stream's starting offsets. Each stream joins its own consumer
    group, prefixed with ``group``.
    """

    servers: str
    name: str
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    by_origin: bool = True
    start: str = "earliest"

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are created by the broker or its administrator."""

    def read(self, spark: SparkSession, lane: str = LIVE_LANE) -> DataFrame:
        """Read the messages published to ``lane`` so far."""
        return self.decode(
            self._stored(
                spark, self.name if lane == LIVE_LANE else f"{self.name}.{lane}"
            )
        )

    def read_placed(self, spark: SparkSession) -> DataFrame:
        """Read the live messages with their ``OUTPUT_POSITION_COLUMNS``."""
        position_columns = expr("bigint(partition) AS out_partition"), expr(
            "offset AS out_offset"
        )
        return self.decode(self._stored(spark, self.name), *position_columns)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the live messages as a stream."""
        return self.decode(
            spark.readStream.format("kafka").options(**self.stream_options()).load()
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes records."""
        return (
            self.encode(records_df)
            .writeStream.format("kafka")
            .options(**self.client_options())
        )

    def keyed_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a keyed changelog writer that delivers each key's latest value last.

        A key's last record in a batch is sent only after its earlier records are acknowledged.
        Those may arrive out of order, which avoids sending a hot key from a single task.
        """

        def send_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for subset_df in split_superseded_and_latest(batch_df):
                    self.send(subset_df)

        return records_df.writeStream.foreachBatch(send_batch)

    def send(self, records_df: DataFrame) -> None:
        """Publish a batch of records."""
        self.produce(self.encode(records_df))

    def send_placed(self, records_df: DataFrame) -> None:
        """Publish records to their ``out_partition`` in ``out_offset`` order.

        Kafka only guarantees ordering per producer, so each partition is sent by a single task.
        """
        partition_key = coalesce("out_partition", xxhash64(*ORIGIN_COLUMNS))
        sorted_df = records_df.repartition(partition_key).sortWithinPartitions(
            *OUTPUT_POSITION_COLUMNS
        )
        self.produce(self.encode(sorted_df, expr("int(out_partition) AS partition")))

    def produce(self, encoded_df: DataFrame) -> None:
        """Write encoded rows through the Kafka connector."""
        encoded_df.write.format("kafka").options(**self.client_options()).save()

    def client_options(self) -> dict[str, str]:
        """Return the connector options shared by all reads and writes."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream_options(self) -> dict[str, str]:
        """Return the connector options for streaming reads."""
        group_options = {"groupIdPrefix": self.group} if self.group else {}
        read_options = {
            "subscribe": self.name,
            "startingOffsets": self.start,
            "includeHeaders": "true",
        }
        return {**read_options, **group_options, **self.client_options()}

    def encode(self, records_df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Convert records to the Kafka sink schema."""
        topic_suffix = nullif(col("lane"), lit(LIVE_LANE))
        headers = [
            struct(
                lit(f"origin.{name}").alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in (*ORIGIN_COLUMNS, "msg_time")
        ]
        return records_df.select(
            concat_ws(".", lit(self.name), topic_suffix).alias("topic"),
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(*headers).alias("headers"),
            *extra_columns,
        )

    def decode(self, kafka_df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Convert Kafka rows to messages. Rows without origin headers keep their topic position."""

        def get_origin_column(name: str, data_type: str, fallback: Column) -> Column:
            header = get(
                F.filter("headers", lambda entry: entry.key == f"origin.{name}"), 0
            )
            header_value = header["value"].cast("string").try_cast(data_type)
            value = coalesce(header_value, fallback) if self.by_origin else fallback
            return value.cast(data_type).alias(name)

        return kafka_df.select(
            get_origin_column("msg_partition", "long", col("partition")),
            get_origin_column("msg_offset", "long", col("offset")),
            get_origin_column("msg_time", "timestamp_ntz", to_utc_ntz("timestamp")),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            get_origin_column("seq", "int", lit(0)),
            "topic",
            *extra_columns,
        )

    def _stored(self, spark: SparkSession, topic: str) -> DataFrame:
        options = {
            **self.client_options(),
            "subscribe": topic,
            "includeHeaders": "true",
        }
        return spark.read.format("kafka").options(**options).load()


Topic = FolderTopic | KafkaTopic


def _filter_by_lane(records_df: DataFrame, lane: str, *extra_columns: str) -> DataFrame:
    """Select the messages in ``lane``. Externally written files have no lane and count as live."""
    filtered_df = records_df.where(coalesce(col("lane"), lit(LIVE_LANE)) == lane)
    return filtered_df.selectExpr(
        *MESSAGE_COLUMNS, "zeroifnull(seq) AS seq", "topic", *extra_columns
    )
