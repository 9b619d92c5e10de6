"""Start streaming queries, restart them on failure, and dispatch micro-batches to jobs."""

import logging
import time
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.runtime.session import COALESCE_CACHED_PLANS

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass(frozen=True)
class RunOptions:
    """Checkpoint, trigger and restart settings for a job.

    A batch is triggered and checkpointed every ``interval``. With ``drain``, the job instead
    processes all available data and stops. A failed stage restarts from its checkpoint up to
    ``restarts`` times.
    """

    checkpoint: str
    interval: str = "5 minutes"
    drain: bool = False
    restarts: int = 3
    restart_seconds: float = 5.0


def start(name: str, writer: DataStreamWriter, options: RunOptions) -> StreamingQuery:
    """Start a stage with its own checkpoint subdirectory and return without blocking."""
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    writer = writer.option("checkpointLocation", f"{options.checkpoint}/{name}")
    return writer.trigger(**trigger).start()


def run(
    stages: Mapping[str, DataStreamWriter], options: RunOptions
) -> dict[str, StreamingQuery]:
    """Run stages concurrently until all terminate, restarting failed stages independently."""
    queries: dict[str, StreamingQuery] = {}
    failures: Counter[str] = Counter()
    try:
        for name, writer in stages.items():
            queries[name] = start(name, writer, options)
        running = list(stages)
        while running:
            for name in list(running):
                try:
                    if queries[name].awaitTermination(_POLL_SECONDS):
                        running.remove(name)
                except StreamingQueryException:
                    failures[name] += 1
                    if failures[name] > options.restarts:
                        raise
                    log.exception(
                        "Stage %s failed; restart %d follows", name, failures[name]
                    )
                    time.sleep(options.restart_seconds)
                    queries[name] = start(name, stages[name], options)
    finally:
        for query in queries.values():
            query.stop()
    return queries


def run_chained(stages: Mapping[str, DataStreamWriter], options: RunOptions) -> None:
    """Run stages that each read the previous stage's output. Drain mode runs them sequentially."""
    if not options.drain:
        run(stages, options)
        return
    for name, writer in stages.items():
        run({name: writer}, options)


def get_run_id(token: str) -> str:
    """Extract the query ID from a batch token. All batches of a checkpoint share this ID."""
    return token.partition(".")[0]


class MicroBatchJob(ABC):
    """A job that processes each micro-batch with batch operators and idempotent writes."""

    name: str

    @abstractmethod
    def process(self, batch_df: DataFrame, token: str) -> None:
        """Process one micro-batch. A failed batch is replayed with the same rows and ``token``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's ``foreachBatch`` writer, for use as a stage in ``run`` or ``start``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable for the lifetime of a checkpoint. Including it in the token
            # stops batch 0 of a new checkpoint from being treated as a replay of an earlier run.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # The stream uses a cloned session, so this does not affect the caller's configuration.
            batch_df.sparkSession.conf.set(COALESCE_CACHED_PLANS, "true")
            self.process(batch_df, f"{query_id}.{batch_id}")

        return stream_df.writeStream.foreachBatch(process_batch)

    def run(self, stream_df: DataFrame, options: RunOptions) -> None:
        """Run the job as a standalone streaming query."""
        run({self.name: self.writer(stream_df)}, options)
