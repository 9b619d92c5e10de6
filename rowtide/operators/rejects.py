"""Keep rejected and accepted rows in one DataFrame, so that a single parse feeds both outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, struct, when

REJECTED = "rejected"


def build_rejected_column(reason: Column, input_columns: Sequence[str]) -> Column:
    """Build the ``rejected`` struct of input columns and reason, or null if the reason is null.

    Used as an extra grouping key, it lets rejected rows pass through an aggregation unchanged.
    """
    return when(
        isnotnull(reason), struct(*input_columns, reason.alias("reason"))
    ).alias(REJECTED)


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the accepted rows, without the ``rejected`` column."""
    return rows.where(f"{REJECTED} IS NULL").drop(REJECTED)


def rejected(rows: DataFrame) -> DataFrame:
    """Return the original input columns and the rejection reason for each rejected row."""
    return rows.where(f"{REJECTED} IS NOT NULL").select(f"{REJECTED}.*")
