"""Tests for topic address resolution and record encoding and decoding for Spark's Kafka connector.

No broker is used, and the server names are placeholders.
"""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, when

from rowtide.operators.changelogs import Changelog, get_latest_updates, get_live_rows
from rowtide.sources import topics
from rowtide.sources.addresses import open_topic
from tests.support.builders import frame, messages
from tests.support.results import collect_sorted_rows
from tests.support.streams import to_batch_df


def test_address_resolves_to_kafka_or_folder_topic():
    folder_topic = open_topic(
        "/topics/raw/", kafka_options={"kafka.security.protocol": "SSL"}
    )
    assert folder_topic == topics.FolderTopic("/topics/raw/", "raw")
    kafka_topic = open_topic(
        "kafka://a.invalid:1,b.invalid:2/RAW", "g", {"startingOffsets": "latest"}
    )
    assert kafka_topic.stream_options() == {
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:2",
        "groupIdPrefix": "g",
        "subscribe": "RAW",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    with pytest.raises(ValueError, match="kafka://SERVERS/TOPIC"):
        open_topic("kafka://a.invalid:1")


def test_deduplicates_redelivered_kafka_records(spark):
    topic = topics.KafkaTopic("a.invalid:1", "OUT")
    input_df = spark.createDataFrame(
        messages("same", "same", ("key", None), first_offset=5)
    )
    reason = when(isnull("msg_value"), "empty")
    encoded_df = topic.encode(
        topics.build_records(input_df, col("msg_value"), reason=reason)
    )
    received_df = encoded_df.union(encoded_df).selectExpr(
        "*",
        "3 AS partition",
        "monotonically_increasing_id() AS offset",
        "timestamp_seconds(60) AS timestamp",
    )
    deduplicated_df = topics.deduplicate_records(topic.decode(received_df))
    assert collect_sorted_rows(
        deduplicated_df, "topic", "msg_partition", "msg_offset", "msg_value"
    ) == [
        ("OUT", 0, 5, b"same"),
        ("OUT", 0, 6, b"same"),
        ("OUT.empty", 0, 7, None),
    ]
    assert (
        collect_sorted_rows(
            replace(topic, by_origin=False).decode(received_df), "msg_partition"
        )
        == [(3,)] * 6
    )
    headerless_record = topic.decode(
        received_df.withColumn("headers", F.slice("headers", 1, 0))
    ).first()
    assert (headerless_record.msg_partition, headerless_record.msg_time) == (
        3,
        datetime(1970, 1, 1, 0, 1),
    )


def test_changelog_resolves_to_latest_value_despite_out_of_order_delivery(spark):
    topic = topics.KafkaTopic("a.invalid:1", "OUT")
    changelog = Changelog("id int, v string", ("id",))
    input_df = to_batch_df(
        spark, messages(*(('{"id":1}', f'{{"v":"{v}"}}') for v in ("old", "new")))
    )
    old, new = topic.encode(topics.build_records(input_df, col("msg_value"))).collect()
    delivered_records = [
        (*record, 0, offset, datetime(2025, 4, 1, offset))
        for offset, record in enumerate([new, new, old, old])
    ]
    headers_type = "array<struct<key:string,value:binary>>"
    record_schema = f"topic string, key binary, value binary, headers {headers_type}"
    received_df = spark.createDataFrame(
        delivered_records,
        f"{record_schema}, partition int, offset long, timestamp timestamp",
    )
    deduplicated_df = topics.deduplicate_records(topic.decode(received_df))
    assert collect_sorted_rows(
        deduplicated_df, *input_df.columns
    ) == collect_sorted_rows(input_df)
    assert collect_sorted_rows(
        get_live_rows(get_latest_updates(deduplicated_df, changelog), changelog)
    ) == [(1, "new")]


def test_each_assigned_kafka_partition_is_written_in_order_by_one_task(
    spark, monkeypatch
):
    produced = []

    def fake_produce(_, df):
        produced.extend(df.select("partition", "value", spark_partition_id()).collect())

    monkeypatch.setattr(topics.KafkaTopic, "produce", fake_produce)
    position_exprs = "id % 3 AS out_partition", "99 - id AS out_offset"
    input_df = spark.range(0, 30, 1, 4).selectExpr(
        "0 AS msg_partition", "id AS msg_offset", *position_exprs
    )
    records_df = topics.build_records(
        input_df, col("out_offset").cast("string"), *topics.OUTPUT_POSITION_COLUMNS
    )
    topics.KafkaTopic("a.invalid:1", "OUT").send_placed(records_df)
    for target_partition in range(3):
        offsets, task_ids = zip(
            *(
                (int(value), task_id)
                for partition, value, task_id in produced
                if partition == target_partition
            )
        )
        assert (
            offsets == tuple(range(72 - target_partition, 100, 3))
            and len(set(task_ids)) == 1
        )


def test_topic_round_trip_preserves_log_event_numbers(spark, tmp_path):
    rows = [(event_no, "x") for event_no in (-(2**63), -1, 0, 2**48, 2**63 - 1)]
    log_df = frame(spark, "event_no bigint, envelope string", *rows)
    topic = topics.FolderTopic(str(tmp_path))
    topic.send(topics.build_records(topics.with_log_positions(log_df), col("envelope")))
    assert (
        sorted(collect_sorted_rows(topics.messages_to_log(topic.read(spark)))) == rows
    )
