"""Group near-duplicate documents with min-max hash LSH, avoiding all-pairs bucket comparisons.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures match on a band share a bucket. Each is compared only with the
   bucket's most central member, which connects a large group of near-duplicates in linear time.
3. A bucket is *open* if that does not connect all its other members. For the members of open
   buckets, prefix filtering finds exactly the pairs that could still add an edge: two similar sets
   must share one of their rarest shingles. Texts that only share boilerplate are pruned here.
4. Documents containing such a shingle are again first compared with one representative, the one
   with the smallest fraction of rare shingles. Only those still in different groups afterwards are
   compared pairwise.

Every edge is verified on the full shingle sets, and groups are the connected components of the
graph. The cost is quadratic only when many texts are all just below the similarity threshold with
one another.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from rowtide.llm.components import connected_components
from rowtide.llm.joins import broadcast_if_small, skew_join
from rowtide.llm.minmax_hash import JaccardSimilarity
from rowtide.llm.workers import map_batches
from rowtide.runtime.scratch import materialize, materialize_with_cleanup

# A rare shingle's posting list is split into slices of about this size to spread it across tasks.
SLICE_MEMBERS = 256

_POSTING_COLUMNS = ("id", "label", "size", "remaining")


def near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component
    of similar texts) and ``kept`` (whether ``component_id`` equals ``doc_id``).

    Null texts and texts without words never match, not even each other. Rows that share an id each
    get a result but count as one document, which matches if any of its texts does. A row with a
    null id never matches, has a null group and is kept. Empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    signatures = materialize(_compute_signatures(texts, similarity))
    valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        valid_signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    exact_match_edges = skew_join(
        valid_signatures.select("fingerprint", "doc_id"),
        representatives.where("copies > 1").drop("buckets"),
        "fingerprint",
        "copies",
    ).selectExpr("id AS a", "doc_id AS b")
    members = materialize(_get_bucket_members(representatives))
    sets = materialize(_build_shingle_sets(texts, members, similarity))
    star_edges, prefixes = _find_star_edges(members, sets, similarity)
    components = connected_components(exact_match_edges.unionByName(star_edges))
    # Only cross-group pairs remain to be checked; each verified pair merges its two groups.
    cross_group_pairs = _find_cross_group_pairs(
        materialize(_with_component_label(prefixes, "id", components)), similarity
    )
    cross_group_edges = _confirmed(cross_group_pairs, sets, similarity).select(
        "groups.*"
    )
    merged_components = broadcast_if_small(connected_components(cross_group_edges))
    labelled_df = _with_component_label(
        signatures.where("doc_id IS NOT NULL"), "doc_id", components
    )
    return (
        _with_component_label(labelled_df, "label", merged_components)
        .unionByName(signatures.where("doc_id IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_id", "n_shingles", "label AS component_id", "label <=> doc_id AS kept"
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    spark = documents.sparkSession
    groups = materialize_with_cleanup(
        spark, lambda: near_duplicate_groups(documents, similarity)
    )
    # Ids that have multiple rows or are dropped as near-duplicates.
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    unique_df = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    deduplicated_df = (
        rows.join(
            broadcast_if_small(duplicate_ids.where("kept").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")


def _compute_signatures(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = similarity.shingle_sets(batch["text"])
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets):
                fingerprint = xxhash.xxh3_128_digest(shingles)
                yield doc_id, len(shingles), fingerprint, similarity.buckets(shingles)

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_batches(texts, hash_batches, schema)


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, its ``size``, ``id`` and ``centrality`` for members of shared buckets."""
    entries = representatives.select("id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    # The text that a group's near-duplicates derive from is in the largest bucket of every band.
    centrality = F.sum("size").over(Window.partitionBy("id"))
    return skew_join(entries, shared_buckets, "bucket", "size").withColumn(
        "centrality", centrality
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build full shingle sets for ``members`` only, since the sets are larger than the texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = similarity.shingle_sets(batch["text"])
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets):
                yield doc_id, shingles.view("int64")

    member_ids = materialize(members.selectExpr("id AS doc_id").distinct())
    member_texts = texts.join(broadcast_if_small(member_ids), "doc_id", "left_semi")
    return map_batches(
        member_texts.distinct(), shingle_batches, "id long, shingles array<long>"
    )


def _find_star_edges(
    members: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return edges (``a``, ``b``) found in linear time and the prefixes of open-bucket members."""
    rank = struct("centrality", "id")
    centres = materialize(
        members.groupBy("bucket", "size").agg(F.max(rank).alias("centre"))
    )
    members_with_centres = materialize(
        skew_join(members.drop("size"), centres, "bucket", "size")
    )
    centre_pairs = members_with_centres.selectExpr(
        "centre.id AS a", "id AS b", "centre"
    ).where("a != b")
    centre_edges = materialize(_confirmed(centre_pairs, sets, similarity))
    # Label each text with its most central match, or itself. Texts with equal labels are connected.
    candidate_labels = members.select("id", rank.alias("centre")).union(
        centre_edges.select("b", "centre")
    )
    labels = materialize(
        candidate_labels.groupBy("id").agg(F.max("centre").alias("label"))
    )
    open_sets = sets.join(_in_open_buckets(members_with_centres, labels), "id")
    prefixes = materialize(_build_prefixes(open_sets, similarity).join(labels, "id"))
    prefix_edges = _confirmed(
        _pair_with_representatives(prefixes, similarity), sets, similarity
    )
    return centre_edges.drop("centre").unionByName(prefix_edges), prefixes.drop("label")


def _with_component_label(
    rows: DataFrame, node: str, components: DataFrame
) -> DataFrame:
    """Set ``label`` to the component of the ``node`` column, defaulting to the node's own id."""
    joined_df = rows.join(components, col(node) == col("node"), "left")
    return joined_df.withColumn("label", coalesce("component", node)).drop(
        "node", "component"
    )


def _in_open_buckets(members_with_centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids that share a bucket with a differently labelled text, ignoring centres."""
    non_centres = members_with_centres.where("id != centre.id AND size > 2").select(
        "bucket", "id"
    )
    non_centres = materialize(non_centres.join(labels, "id"))
    open_buckets = materialize(
        non_centres.groupBy("bucket")
        .agg(count("*").alias("size"), expr("min(label) < max(label) AS mixed"))
        .where("mixed")
    )
    return (
        skew_join(non_centres, open_buckets, "bucket", "size").select("id").distinct()
    )


def _pair_with_representatives(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair the documents (``b``) in each shingle's posting list with a representative (``a``).

    The representative has the largest fraction of its set remaining from that shingle onwards.
    """
    postings = prefixes.select("shingle", struct(*_POSTING_COLUMNS).alias("b"))
    rank = expr("struct(b.remaining / b.size, b.label, b.id)")
    representatives = materialize(
        postings.groupBy("shingle").agg(
            max_by("b", rank).alias("a"), expr("count(*) AS n")
        )
    )
    return (
        skew_join(postings, representatives, "shingle", "n")
        .where(expr("a.label != b.label") & _passes_positional_filter(similarity))
        .selectExpr("a.id AS a", "b.id AS b")
    )


def _find_cross_group_pairs(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find pairs (``a``, ``b``) across two ``groups`` that pass the prefix and positional filters.

    Pairs within a posting list's largest group are never generated, and each list is split into
    slices to limit skew.
    """
    cross_group_shingles = materialize(
        prefixes.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            F.max(struct("count", "label"))["label"].alias("main_label"),
            count("*").alias("labels"),
        )
        .where("labels > 1")
        .withColumn("slices", ceil(col("holders") / SLICE_MEMBERS))
    )
    postings = skew_join(prefixes, cross_group_shingles, "shingle", "holders")
    posting_struct = struct(*_POSTING_COLUMNS)
    salted_postings = postings.select(
        "shingle",
        pmod(xxhash64("id"), "slices").alias("slice"),
        posting_struct.alias("a"),
        "main_label",
    )
    minority_postings = postings.where("label != main_label").select(
        "shingle",
        expr("explode(sequence(0L, slices - 1)) AS slice"),
        posting_struct.alias("b"),
    )
    is_canonical_pair = expr("a.label = main_label OR a.label < b.label")
    pairs = salted_postings.join(minority_postings, ["shingle", "slice"]).where(
        is_canonical_pair & _passes_positional_filter(similarity)
    )
    # Swap sides: the minority-group document may be in many pairs, so it becomes the skewed key a.
    return pairs.selectExpr(
        "b.id AS a", "a.id AS b", "struct(b.label a, a.label b) AS groups"
    )


def _build_prefixes(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's rarest shared shingles for prefix filtering.

    ``remaining`` counts the shingles from the current one onwards, in rarest-first order.
    """
    entries = sets.selectExpr(
        "id", "hash(shingles) AS version", "bigint(size(shingles)) AS size", "shingles"
    ).select("id", "version", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialize(entries.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("id", "version").orderBy(
        desc("count"), "shingle"
    )
    return (
        skew_join(entries, shared_shingles, "shingle", "count")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .where(f"100 * remaining >= {similarity.min_percent} * size")
        .select("shingle", "id", "size", "remaining")
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct ``pairs`` (``a``, ``b``) whose shingle sets meet the Jaccard threshold.

    One ``a`` may have many ``b``, so the join is salted by a hash of ``b``. The set of ``a`` is
    replicated once per salt value that needs it.
    """
    num_salts = pairs.sparkSession.sparkContext.defaultParallelism * 16
    pairs = materialize(
        pairs.distinct().withColumn("share", pmod(xxhash64("b"), lit(num_salts)))
    )

    def lookup_sets(id_col: str, set_col: str) -> DataFrame:
        return sets.toDF(id_col, set_col).join(
            broadcast_if_small(pairs.select(id_col)), id_col, "left_semi"
        )

    replicated_sets = (
        pairs.select("a", "share").distinct().join(lookup_sets("a", "first"), "a")
    )
    overlap = size(array_intersect("first", "second")).cast("long")
    total_size = size("first").cast("long") + size("second")
    return (
        pairs.join(lookup_sets("b", "second"), "b")
        .join(replicated_sets, ["a", "share"])
        .where(_meets_jaccard_threshold(overlap, total_size, similarity))
        .drop("share", "first", "second")
    )


def _passes_positional_filter(similarity: JaccardSimilarity) -> Column:
    """Check whether a pair can still meet the Jaccard threshold.

    If this is their rarest shared shingle, the smaller ``remaining`` count bounds their overlap.
    """
    return _meets_jaccard_threshold(
        least("a.remaining", "b.remaining"), expr("a.size + b.size"), similarity
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: JaccardSimilarity
) -> Column:
    """Check whether two sets are similar, given their intersection size and summed sizes."""
    return (
        100 + similarity.min_percent
    ) * overlap >= similarity.min_percent * total_size
