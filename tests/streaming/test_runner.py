"""Tests for query restarts, idempotency tokens and micro-batch Spark configuration."""

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.sources.topics import FolderTopic
from rowtide.streaming.runner import MicroBatchJob, RunOptions
from tests.support.builders import write_file_atomically, messages
from tests.support.streams import make_drain_options


class FlakyStage(MicroBatchJob):
    """Job that fails its first ``failures`` attempts and records tokens and the AQE setting."""

    name = "flaky"

    def __init__(self, failures=0):
        self.failures = failures
        self.tokens = []
        self.adaptive = None

    def process(self, batch_df, token):
        self.tokens.append(token)
        self.adaptive = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        if len(self.tokens) <= self.failures:
            raise OSError("the store is away")


@pytest.fixture
def stream(spark, tmp_path):
    return FolderTopic(write_file_atomically(tmp_path / "topic", messages("a"))).stream(
        spark
    )


def test_default_trigger_interval_and_restart_policy():
    options = RunOptions("checkpoint")
    assert (options.interval, options.restarts, options.restart_seconds) == (
        "5 minutes",
        3,
        5,
    )


def test_failed_batch_is_retried_with_same_token(stream, tmp_path):
    job = FlakyStage(failures=3)
    job.run(stream, make_drain_options(tmp_path))
    assert len(job.tokens) == 4
    assert len(set(job.tokens)) == 1


def test_raises_when_restarts_are_exhausted(spark, stream, tmp_path):
    job = FlakyStage(failures=5)
    with pytest.raises(StreamingQueryException, match="the store is away"):
        job.run(stream, make_drain_options(tmp_path, restarts=1))
    assert len(job.tokens) == 2
    assert not spark.streams.active


def test_tokens_are_unique_per_checkpoint(stream, tmp_path):
    job = FlakyStage()
    for folder in ("one", "one", "other"):
        job.run(stream, make_drain_options(tmp_path / folder))
    assert len(job.tokens) == len(set(job.tokens)) == 2


def test_batches_run_with_adaptive_execution_to_handle_skew(stream, tmp_path):
    job = FlakyStage()
    job.run(stream, make_drain_options(tmp_path))
    assert job.adaptive == "true"
