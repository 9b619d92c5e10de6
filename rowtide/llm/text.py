"""Text and span utilities shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count_if,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

# Composite key that identifies a document row even when doc_id is null or not unique.
ROW_KEY = ("doc_id", "text_key")


def text_key(text: Column | str = "text") -> Column:
    """Return a content hash that distinguishes texts with the same ``doc_id``."""
    return xxhash64(text).alias("text_key")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster built-in ``lower`` for pure ASCII text."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans (``start``, exclusive ``end``) for each ``ROW_KEY``."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            *ROW_KEY, "start", "end", (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("run", count_if("after_gap").over(span_window))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
