"""A positional inverted index over a corpus, with exact phrase and proximity search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term is a
word's 64-bit hash. The index is a Parquet table of postings (``term``, document, ``position``).
As in a search engine, it is partitioned by document: each input split becomes one segment, sorted
by term. Building it requires no shuffle, and frequent words do not cause partition skew.

Only DataFrame functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftright,
    transform,
    xxhash64,
    zeroifnull,
)

from rowtide.llm.joins import broadcast_if_small, join_null_safe
from rowtide.llm.text import ROW_KEY, lower_ascii, text_key
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import materialize
from rowtide.sources.key_ranges import build_range_filter

_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
# Words are never empty, so "" can mark the end of a document; its position is the word count.
_END_SENTINEL = ""
_POSTING_SCHEMA = "term long, doc_id long, text_key long, position int"
_CANDIDATE_KEY = ("phrase_key", *ROW_KEY, "start")
# Candidates are joined to their document's remaining postings in buckets of 2^5 word positions.
_POSITION_BUCKET_BITS = 5


def phrase_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of index terms. Null text yields an empty array."""
    return transform(_words(text), _hash_term)


def phrase_key(terms: Column | str = "terms") -> Column:
    """Return the hash key that identifies a phrase in search results."""
    return xxhash64(terms).alias("phrase_key")


class PhraseIndex:
    """An inverted index stored in a directory, built once and reused across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def build(self, documents: DataFrame) -> "PhraseIndex":
        """Write one posting per word of ``documents`` (``doc_id``, ``text``) to a new directory."""
        words = concat(_words(col("text")), array(lit(_END_SENTINEL)))
        (
            documents.select(col("doc_id").cast("long"), text_key(), "text")
            .select(*ROW_KEY, posexplode(words).alias("position", "word"))
            .select(_hash_term(col("word")).alias("term"), *ROW_KEY, "position")
            .sortWithinPartitions("term")
            .write.parquet(self._path)
        )
        return self

    def lengths(self) -> DataFrame:
        """Return ``doc_id``, ``text_key`` and ``n_words`` for every indexed row."""
        sentinels = self._postings().where(
            col("term") == _hash_term(lit(_END_SENTINEL))
        )
        return sentinels.select(*ROW_KEY, col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find in-order occurrences of each phrase's ``terms`` with up to ``slop`` extra words.

        ``slop`` limits the total number of intervening words in a match, so 0 requires an exact
        phrase. Each match has ``phrase_key``, ``doc_id``, ``text_key``, ``start`` and ``end``
        (zero-based word positions, end exclusive and as early as possible) and ``gaps``, the
        number of intervening words.

        Phrases are deduplicated, and null or empty phrases never match. Duplicate indexed rows do
        not produce duplicate matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = materialize(
            phrases.select("terms").distinct().select(phrase_key(), "terms")
        )
        terms = materialize(phrases.select(explode("terms").alias("term")).distinct())
        postings = self._lists_of(terms)
        rarest_terms = materialize(
            _select_rarest_terms(phrases, materialize(postings.groupBy("term").count()))
        )
        candidates = materialize(
            _find_candidates(
                self._lists_of(rarest_terms.select("term")), rarest_terms, slop
            )
        )
        return _verify_candidates(candidates, postings, phrases, slop)

    def _postings(self) -> DataFrame:
        return self._spark.read.schema(_POSTING_SCHEMA).parquet(self._path)

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        """Read postings for materialized ``terms``, skipping Parquet pages outside their ranges."""
        pruned_postings = self._postings().where(build_range_filter(terms, "term"))
        return pruned_postings.join(broadcast_if_small(terms), "term", "left_semi")


def _select_rarest_terms(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return the two rarest terms and their offsets for each phrase whose terms are all indexed."""
    rarity_window = Window.partitionBy("phrase_key").orderBy(
        zeroifnull("count"), "offset"
    )
    return (
        phrases.selectExpr(
            "phrase_key", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        .join(broadcast_if_small(term_counts), "term", "left")
        .withColumn("rarity", row_number().over(rarity_window))
        .withColumn("lowest_count", first("count").over(rarity_window))
        .where("rarity <= 2 AND lowest_count > 0")
        .select("phrase_key", "length", "offset", "term")
    )


def _find_candidates(
    postings: DataFrame, rarest_terms: DataFrame, slop: int
) -> DataFrame:
    """Find candidate start positions by intersecting the rarest terms' offset-adjusted postings."""
    min_start_sql = f"position - offset - if(offset = 0, 0, {slop})"
    return (
        # Repartition first so each posting is shuffled once, before the join fans it out by phrase.
        postings.repartition(*ROW_KEY)
        .join(broadcast_if_small(rarest_terms), "term")
        .withColumn(
            "start", expr(f"explode(sequence({min_start_sql}, position - offset))")
        )
        .where("start >= 0")
        .groupBy(*_CANDIDATE_KEY, "length")
        .agg(expr("min(offset) < max(offset) AS in_both"))
        .where("in_both OR length = 1")
        .drop("in_both")
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    """Verify candidates against the postings of all terms, filtered to candidate documents."""
    candidate_text_keys = broadcast_if_small(
        materialize(candidates.select("text_key").distinct())
    )
    bucketed_postings = (
        postings.join(candidate_text_keys, "text_key", "left_semi")
        .groupBy(
            *ROW_KEY, shiftright("position", _POSITION_BUCKET_BITS).alias("stretch")
        )
        .agg(expr("collect_set(struct(position, term)) AS near"))
    )
    max_position_sql = f"start + length + {slop} - 1"
    buckets_sql = f"sequence(shiftright(start, {_POSITION_BUCKET_BITS}), shiftright({max_position_sql}, {_POSITION_BUCKET_BITS}))"
    bucketed_candidates = candidates.withColumn("stretch", explode(expr(buckets_sql)))
    postings_in_range_sql = f"filter(near, posting -> posting.position >= start AND posting.position <= {max_position_sql})"
    # Anchor the first term at `start`, then greedily match each later term at its next occurrence.
    match_sql = """aggregate(near, named_struct('found', 0, 'end', start), (so_far, next) -> if(
        next.term = get(terms, so_far.found) AND (so_far.found > 0 OR next.position = start),
        named_struct('found', so_far.found + 1, 'end', next.position + 1),
        so_far))"""
    return (
        join_null_safe(
            bucketed_candidates, bucketed_postings, (*ROW_KEY, "stretch"), "inner"
        )
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            expr(f"sort_array(flatten(collect_list({postings_in_range_sql}))) AS near")
        )
        .join(SmallSide(phrases).frame, "phrase_key")
        .selectExpr(
            *_CANDIDATE_KEY, "size(terms) AS length", f"inline(array({match_sql}))"
        )
        .where("found = length")
        .selectExpr(*_CANDIDATE_KEY, "end", "end - start - length AS gaps")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return xxhash64(lower_ascii(word))
