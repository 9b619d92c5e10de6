"""Spark sessions with defaults tuned for the jobs. The library itself works in any session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Jobs cache a result and write several outputs from it. Without this setting each output would
# have one file per shuffle partition, regardless of the row count.
COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    COALESCE_CACHED_PLANS: "true",
    # Streaming jobs rebuild their plans for every batch, and recording the Python call site of
    # each expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``DEFAULTS``, unless overridden by ``spark-submit`` or ``settings``."""
    requested_conf = (
        SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    )
    active_conf = SparkContext.getOrCreate(requested_conf).getConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def build_small_state_session(
    spark: SparkSession, shuffle_partitions: int = 4
) -> SparkSession:
    """Build a separate session with few shuffle partitions, for streams with small state.

    Spark keeps a state store per shuffle partition and writes every one of them in each batch.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session
