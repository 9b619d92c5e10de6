"""Tests for record counts and ordering across micro-batches.

Malformed payloads and server names are synthetic.
"""

import json

import pytest

from rowtide.cli import main
from rowtide.operators.changelogs import Changelog
from rowtide.sources.topics import FolderTopic, KafkaTopic
from rowtide.streaming.changelogs import RetractionGenerator
from tests.support.builders import change, write_file_atomically, messages
from tests.support.results import collect_sorted_rows

COUNTER_CHANGELOG = Changelog("id bigint, n bigint", ("id",))


def test_command_deduplicates_redelivered_kafka_records(spark, tmp_path, monkeypatch):
    first, second = (
        messages(('{"id":1}', f'{{"n":{n}}}'), first_offset=n) for n in (1, 2)
    )
    for rows in (first, first, second, second, first):
        folder = write_file_atomically(tmp_path / "topic", rows)
    stub_topic = FolderTopic(folder, options={"maxFilesPerTrigger": "3"})
    monkeypatch.setattr(
        KafkaTopic, "stream", lambda _, session: stub_topic.stream(session)
    )
    cli_args = [f"--{name}={tmp_path / name}" for name in ("output", "checkpoint")]
    cli_args += [
        "--topic=kafka://a.invalid:1/IN",
        f"--columns={COUNTER_CHANGELOG.columns}",
        "--keys=id",
    ]
    main(["retractions", "--drain", *cli_args])
    output_df = RetractionGenerator(
        spark, str(tmp_path / "output"), COUNTER_CHANGELOG
    ).output.read()
    assert collect_sorted_rows(output_df, "kind", "n") == [
        ("+I", 1),
        ("+U", 2),
        ("-U", 1),
    ]
