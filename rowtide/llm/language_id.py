"""Identify the language of texts with one Kneser-Ney character model per language.

A text is assigned the language whose model gives the lowest cross-entropy per symbol. It is
*rejected* if that value is still far above the language's baseline, as happens for gibberish or a
language not seen in training. The rejection threshold and prediction confidence are calibrated on
held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    element_at,
    expr,
    get,
    greatest,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from rowtide.llm.kneser_ney import KneserNey, cross_entropies, iter_ngram_batches
from rowtide.llm.workers import prepare_workers, release_free_memory
from rowtide.runtime.scratch import materialize

UNDETERMINED = "und"

# One fold is held out for calibration. Folds are assigned by text hash to keep duplicates together.
CALIBRATION_FOLDS = 10
TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 13.0)
# Below roughly this length, sampling noise affects cross-entropy more than the topic does.
_SHORT_TEXT_SYMBOLS = 100
_SCORE_SCHEMA = "has_letter boolean, symbols long, bits array<double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language models and their calibration parameters; see ``train_identifier``."""

    models: dict[str, KneserNey]
    usual_bits: dict[str, float]
    max_excess: float
    temperature: float

    def predict(
        self, documents: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Predict the language of each row, using only its full ``text``.

        Returns ``passthrough_cols`` plus ``lang_pred``, its probability ``score``,
        ``cross_entropy`` in bits per symbol and ``rejected``. Ties go to the language whose name
        sorts first. Texts that are null or have no letters are rejected as ``und`` with score 0,
        as are all texts if no models were trained. Duplicate rows get identical results.
        """
        if not self.models:
            return documents.select(
                *passthrough_cols,
                lit(UNDETERMINED).alias("lang_pred"),
                lit(0.0).alias("score"),
                lit(None).cast("double").alias("cross_entropy"),
                lit(True).alias("rejected"),
            )
        scores = _make_scorer(documents.sparkSession, self.models)("text")
        scored_df = documents.select(
            struct(*passthrough_cols).alias("carried"), scores.alias("scores")
        )
        min_bits = array_min("bits")
        has_letter = col("has_letter")
        best_position = array_position("bits", min_bits).cast("int")
        baseline_bits = element_at(
            lit([self.usual_bits[lang] for lang in self.models]), best_position
        )
        return scored_df.select("carried", "scores.*").select(
            "carried.*",
            when(has_letter, element_at(lit(list(self.models)), best_position))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(has_letter, _posterior(min_bits, self.temperature))
            .otherwise(0.0)
            .alias("score"),
            when(has_letter, min_bits).alias("cross_entropy"),
            (
                ~has_letter
                | (_excess_entropy(min_bits, baseline_bits) > self.max_excess)
            ).alias("rejected"),
        )

    def keep_recognised(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected rows from ``documents``, preserving all columns."""
        predictions = self.predict(documents, struct("*").alias("row"))
        return predictions.where("NOT rejected").select("row.*")


def train_identifier(
    labelled_df: DataFrame,
    *,
    max_grams: int = 2_000_000,
    false_reject_rate: float = 0.001,
    min_excess_bits: float = 1.5,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row of ``labelled_df`` that has a ``lang``.

    N-grams are counted over all rows. Each language keeps its most frequent ones, up to
    ``max_grams`` across all models, which bounds the data that is collected and broadcast.

    Calibration texts are scored by models trained without them. This gives each language's baseline
    cross-entropy, the excess threshold that only ``false_reject_rate`` of them exceed (at least
    ``min_excess_bits``, so a small sample cannot make it too strict), and the softmax temperature
    that minimizes log loss. Without calibration texts, no text containing a letter is rejected.

    Rows with a null ``lang`` or without letters are ignored; duplicate rows count each time.
    """
    training_df = (
        labelled_df.select("lang", "text")
        .where("lang IS NOT NULL")
        .withColumn("calibrates", pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0)
    )
    counts = _select_top_ngrams(
        materialize(_count_ngrams(training_df)), max_grams
    ).toArrow()
    models = _build_models(counts, "count")
    calibration_models = _build_models(counts, "trial_count")
    del counts
    release_free_memory()
    median_bits, excess_threshold, temperature = _calibrate(
        training_df.where("calibrates"), calibration_models, false_reject_rate
    )
    fallback = max(median_bits.values(), default=float("inf"))
    baseline_bits = {lang: median_bits.get(lang, fallback) for lang in models}
    return LanguageIdentifier(
        models, baseline_bits, max(excess_threshold, min_excess_bits), temperature
    )


def _count_ngrams(df: DataFrame) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``; ``trial_count`` excludes the calibration texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            groups = indexed_table.group_by(["lang", "calibrates"], use_threads=False)
            for group in groups.aggregate([("row", "list")]).to_pylist():
                for _, ngrams in iter_ngram_batches(
                    batch["text"].take(group.pop("row_list"))
                ):
                    counts = pc.value_counts(ngrams.view(np.int64))
                    keys = {
                        name: pa.repeat(value, len(counts))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {**keys, "gram": counts.field(0), "count": counts.field(1)}
                    )

    prepare_workers(df.sparkSession)
    return (
        df.mapInArrow(
            count_batches, "lang string, calibrates boolean, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            expr("sum(if(calibrates, 0, count)) AS trial_count"),
        )
    )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, splitting ``max_grams`` evenly between languages.

    Cutoffs come from a histogram to avoid sorting all n-grams.
    """
    max_per_lang = max_grams // max(1, counts.select("lang").distinct().count())
    ranked_df = counts.withColumn(
        "level", expr("count * 256 + pmod(xxhash64(gram), 256)")
    )
    cumulative_window = Window.partitionBy("lang").orderBy(desc("level"))
    cutoffs = (
        ranked_df.groupBy("lang", "level")
        .agg(count("*").alias("grams"))
        .withColumn("grams", F.sum("grams").over(cumulative_window))
        .where(col("grams") <= max_per_lang)
        .groupBy("lang")
        .agg(F.min("level").alias("cutoff"))
    )
    # The broadcast has at most max_grams rows: each language with a cutoff keeps an n-gram.
    top_ngrams = ranked_df.join(broadcast(cutoffs), "lang").where("level >= cutoff")
    return top_ngrams.select(*counts.columns)


def _build_models(counts: pa.Table, count_col: str) -> dict[str, KneserNey]:
    nonzero_counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(nonzero_counts["lang"].unique().to_pylist()):
        lang_counts = nonzero_counts.filter(pc.field("lang") == lang)
        models[lang] = KneserNey(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_col].to_numpy(),
        )
    return models


def _calibrate(
    df: DataFrame, models: dict[str, KneserNey], false_reject_rate: float
) -> tuple[dict[str, float], float, float]:
    """Return each language's median cross-entropy, the excess threshold and the temperature."""
    if not models:
        return {}, 0.0, TEMPERATURES[0]
    label_bits_expr = get(
        "bits", array_position(lit(list(models)), col("lang")).cast("int") - 1
    )
    scored_df = materialize(
        df.select("lang", _make_scorer(df.sparkSession, models)("text").alias("scores"))
        .select("lang", "scores.*")
        .withColumn("own_bits", label_bits_expr)
    ).where("has_letter AND own_bits IS NOT NULL")
    median_bits = dict(
        scored_df.groupBy("lang").agg(percentile_approx("own_bits", 0.5)).collect()
    )
    if not median_bits:
        return {}, 0.0, TEMPERATURES[0]
    baseline_bits = map_from_arrays(
        lit(list(median_bits)), lit(list(median_bits.values()))
    )[col("lang")]
    label_bits = col("own_bits")
    excess_threshold, *losses = scored_df.agg(
        percentile_approx(
            _excess_entropy(label_bits, baseline_bits), 1 - false_reject_rate
        ),
        *(
            avg(-log(_posterior(label_bits, temperature) + 1e-9))
            for temperature in TEMPERATURES
        ),
    ).first()
    return median_bits, excess_threshold, TEMPERATURES[int(np.argmin(losses))]


def _make_scorer(spark: SparkSession, models: dict[str, KneserNey]):
    """Build a UDF mapping a text to a ``_SCORE_SCHEMA`` struct with ``bits`` for each model."""
    prepare_workers(spark)
    broadcast_models = spark.sparkContext.broadcast(list(models.values()))

    @arrow_udf(_SCORE_SCHEMA)
    def language_scores(texts: pa.Array) -> pa.Array:
        symbols, bits = cross_entropies(broadcast_models.value, texts)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        bits_by_model = pa.FixedSizeListArray.from_arrays(bits.ravel(), bits.shape[1])
        return pa.StructArray.from_arrays(
            [has_letter, pa.array(symbols), bits_by_model.cast(pa.list_(pa.float64()))],
            ["has_letter", "symbols", "bits"],
        )

    return language_scores


def _excess_entropy(bits: Column, baseline_bits: Column) -> Column:
    """Return bits per symbol above the baseline, scaled down for short, high-variance texts."""
    return (bits - baseline_bits) / sqrt(
        1 + _SHORT_TEXT_SYMBOLS / greatest("symbols", lit(1))
    )


def _posterior(bits: Column, temperature: float) -> Column:
    """Return the softmax probability, over all models, of the model with cross-entropy ``bits``."""

    def odds(entropy: Column) -> Column:
        return F.pow(2.0, (array_min("bits") - entropy) * col("symbols") / temperature)

    return odds(bits) / aggregate("bits", lit(0.0), lambda acc, x: acc + odds(x))
