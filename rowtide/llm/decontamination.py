"""Find and remove training documents that contain passages of a benchmark."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, coalesce, col, expr, zeroifnull

from rowtide.llm.joins import broadcast_if_small, join_null_safe
from rowtide.llm.phrase_index import PhraseIndex, phrase_key, phrase_terms
from rowtide.llm.text import ROW_KEY, merge_spans, text_key
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import (
    create_scratch_folder,
    materialize,
    materialize_with_cleanup,
)


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for flagging a document as contaminated.

    A *window* is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document's word is a *hit* if it is part of an exact match of a window. A document is
    contaminated if it has any hits and they make up at least ``min_hit_percent`` of its words.
    Matches with up to ``slop`` inserted words are also reported, but do not affect the flag.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    slop: int = 1


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``contaminated``, the hit ``spans``
    (word positions, end exclusive), and the sorted ids of the ``items`` that match exactly and of
    the ``near_items`` that match only with inserted words.

    Null and empty texts have no words in either input. Each indexed row is scored on its own text,
    even if it is a duplicate or its id is null or not unique. Duplicate items count once; an item
    with a null id produces hits but is not listed. With an empty benchmark every document is clean.
    """
    windows = materialize(_build_benchmark_windows(benchmark, rule.window_words))
    matches = materialize(index.search(windows, rule.slop))
    overlaps = join_null_safe(
        _collect_matched_items(matches, windows),
        _collect_hit_spans(matches),
        ROW_KEY,
        "left",
    )
    contaminated_expr = f"n_hit > 0 AND 100 * n_hit >= {rule.min_hit_percent} * n_words"
    return (
        join_null_safe(index.lengths(), overlaps, ROW_KEY, "left")
        .withColumn("n_hit", zeroifnull("n_hit"))
        .select(
            *ROW_KEY,
            "n_words",
            "n_hit",
            expr(contaminated_expr).alias("contaminated"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("spans", "items", "near_items")
            ),
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule(slop=0)
) -> DataFrame:
    """Drop the ``documents`` flagged by ``measure_contamination``, preserving all columns."""
    spark = documents.sparkSession

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex(spark, f"{create_scratch_folder(spark)}/index").build(
            documents
        )
        return (
            measure_contamination(index, benchmark, rule)
            .where("contaminated")
            .select(*ROW_KEY)
        )

    contaminated_keys = materialize_with_cleanup(spark, find_contaminated_keys)
    join_condition = [
        documents["doc_id"].eqNullSafe(contaminated_keys["doc_id"]),
        text_key(documents["text"]) == contaminated_keys["text_key"],
    ]
    return documents.join(
        broadcast_if_small(contaminated_keys), join_condition, "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    starts_expr = f"sequence(1, greatest(1, size(terms) - {window_words - 1}))"
    return (
        benchmark.select("item_id", phrase_terms(col("text")).alias("terms"))
        .selectExpr(
            "item_id",
            f"explode(transform({starts_expr}, at -> slice(terms, at, {window_words}))) AS terms",
        )
        .select("item_id", "terms", phrase_key())
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    item_lookup = SmallSide(windows.select("phrase_key", "item_id").distinct()).frame
    return (
        matches.groupBy(*ROW_KEY, "phrase_key")
        .agg(F.min("gaps").alias("gaps"))
        .join(item_lookup, "phrase_key")
        .groupBy(*ROW_KEY)
        .agg(
            expr("array_sort(collect_set(item_id) FILTER (WHERE gaps = 0)) AS items"),
            expr("array_sort(collect_set(item_id)) AS near_items"),
        )
        .withColumn("near_items", array_except("near_items", "items"))
    )


def _collect_hit_spans(matches: DataFrame) -> DataFrame:
    return (
        merge_spans(matches.where("gaps = 0"))
        .groupBy(*ROW_KEY)
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("array_sort(collect_list(struct(start, end))) AS spans"),
        )
    )
