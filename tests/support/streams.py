"""Helpers for running streaming jobs batch by batch and simulating failures."""

from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.streaming.runner import RunOptions


def to_batch_df(spark, arrow_table):
    """Convert an Arrow table to the micro-batch DataFrame that a source would produce."""
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def process_batches(spark, job, *batches):
    """Process Arrow tables as the first micro-batches of a job run."""
    for batch_id, batch in enumerate(batches):
        job.process(to_batch_df(spark, batch), f"run.{batch_id}")


def make_drain_options(base_dir, **options):
    """Build run options that process all available input and checkpoint under ``base_dir``."""
    return RunOptions(
        str(base_dir / "checkpoint"), drain=True, restart_seconds=0, **options
    )


def split_into_batches(arrow_table, order, num_batches):
    """Sort an Arrow table by the ``order`` columns and split it into consecutive batches."""
    sorted_table = arrow_table.sort_by([(column, "ascending") for column in order])
    batch_size = -(-len(arrow_table) // num_batches)
    return [sorted_table.slice(i * batch_size, batch_size) for i in range(num_batches)]


def remove_last_commit(checkpoint_dir):
    """Delete each stage's last commit to simulate a crash between batch write and commit."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
