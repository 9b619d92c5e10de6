"""Tests for log capture console output and starting offsets. Malformed payloads are synthetic."""

from rowtide.cli import main
from rowtide.sources.addresses import stream_log
from rowtide.sources.topics import FolderTopic, KafkaTopic, messages_to_log
from rowtide.streaming.capture import LogCapture
from rowtide.streaming.copies import EventReader
from tests.support.builders import write_file_atomically, event, log, messages
from tests.support.results import collect_sorted_rows
from tests.support.streams import make_drain_options, remove_last_commit

EVENT = event("brand", "c", after={"id": 1})


def test_prints_all_published_events_from_single_source_read(spark, tmp_path, capsys):
    events = [event("brand", "c", after={"id": brand_id}) for brand_id in range(300)]
    source = FolderTopic(
        write_file_atomically(tmp_path / "log", log(*events, event("brand", "r"), "{"))
    )
    capture = LogCapture("shop_app", FolderTopic(str(tmp_path / "raw")), console=True)
    capture.run(stream_log(spark, source), make_drain_options(tmp_path))
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines == [
        f"{event_no}\t{envelope}" for event_no, envelope in enumerate(events, 1)
    ]
    assert len(list(tmp_path.glob("checkpoint/*/sources/*"))) == 1


def test_capture_from_latest_skips_backlog_once_and_reader_deduplicates(
    spark, tmp_path
):
    def run_command(command, *options):
        path_args = f"--topic={tmp_path / 'raw'}", f"--checkpoint={tmp_path / command}"
        main([command, *path_args, "--drain", *options])

    def capture_and_read():
        run_command(
            "capture",
            f"--source={tmp_path / 'log'}",
            "--database=shop_app",
            "--start=latest",
        )
        run_command("read-events", f"--output={tmp_path}")

    write_file_atomically(tmp_path / "log", log(EVENT, first_number=5))
    capture_and_read()
    write_file_atomically(tmp_path / "log", log(EVENT, first_number=2))
    capture_and_read()
    remove_last_commit(tmp_path / "capture")
    remove_last_commit(tmp_path / "read-events")
    write_file_atomically(tmp_path / "log", log(EVENT, EVENT, first_number=2))
    capture_and_read()
    published_df = messages_to_log(FolderTopic(str(tmp_path / "raw")).read(spark))
    assert collect_sorted_rows(published_df, "event_no") == [(2,), (2,), (2,), (3,)]
    assert collect_sorted_rows(EventReader(spark, str(tmp_path)).events.read()) == [
        (2, EVENT),
        (3, EVENT),
    ]


def test_kafka_capture_defaults_to_latest_offsets(spark, tmp_path, monkeypatch):
    starting_offsets = []
    stub_topic = FolderTopic(write_file_atomically(tmp_path / "log", messages(EVENT)))

    def fake_stream(topic, session):
        starting_offsets.append(topic.stream_options()["startingOffsets"])
        return stub_topic.stream(session)

    monkeypatch.setattr(KafkaTopic, "stream", fake_stream)
    path_args = [f"--{name}={tmp_path / name}" for name in ("topic", "checkpoint")]
    for start_args in ([], ["--start=earliest"]):
        main(
            [
                "capture",
                "--source=kafka://a.invalid:1/LOG",
                "--database=d",
                "--drain",
                *path_args,
                *start_args,
            ]
        )
    assert starting_offsets == ["latest", "earliest"]
