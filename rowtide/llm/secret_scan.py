"""Detect credentials in a corpus and distinguish likely live secrets from widely copied examples.

Pattern matching alone is not enough, because a key from a vendor's tutorial has the same format as
a leaked key. However, a tutorial key appears under many owners and a leaked key under only one.
Distinct repositories and owners are therefore counted for each candidate's hash across the corpus,
and those counts determine its ``verdict``:

- ``example``: widely copied;
- ``shared``: found under multiple owners, but below the example thresholds;
- ``live``: found under one owner and random enough to be a real credential;
- ``weak``: found under one owner, but repetitive or an obvious placeholder.

Only DataFrame functions are used. Secrets are hashed on extraction and never stored.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    inline,
    isnull,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from rowtide.llm.joins import skew_join, join_null_safe
from rowtide.llm.text import ROW_KEY, merge_spans, text_key
from rowtide.runtime.scratch import materialize

EXAMPLE = "example"
SHARED = "shared"
LIVE = "live"
WEAK = "weak"
MASK = "<REDACTED>"


@dataclass(frozen=True)
class Detector:
    """A regex that captures a secret in ``group``. Secrets shorter than ``min_length`` are dropped.

    Matches from a ``base`` detector are always reported; others only if classified as ``live``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = True


# Base detectors match assignments, cloud access key IDs and long hex strings. The rest match
# vendor-prefixed tokens, JWTs, passwords in URLs and opaque random strings.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{16,}",
        base=False,
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", base=False),
    Detector("url", r"://[^\s/:@]++:([^\s/@]{8,}+)@", group=1, base=False),
    Detector(
        "opaque", r"(?<!\w)(?=\w{32})(?=\w*\d)(?=\w*[A-Z])(?=\w*[a-z])\w+", base=False
    ),
)

# Substrings that indicate a placeholder rather than a real credential.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}"
)
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a secret as an example.

    Repositories are counted per owner. Null counts as one distinct owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding in ``documents`` (``doc_id``, ``text`` and the ownership columns).

    The output has ``doc_id``, ``text_key``, ``kind``, ``base``, the match's ``start`` and ``end``
    (zero-based code point offsets, end exclusive), the enclosed secret's ``secret_start`` and
    ``secret_end``, ``secret_hash``, ``n_owners``, ``n_repositories`` and ``verdict``. Matches are
    leftmost and non-overlapping within a kind; matches of different kinds may overlap.

    Null and empty texts have no findings. Duplicate rows are reported once. Different texts that
    share an ID, including a null ID, are reported separately.
    """
    candidates = materialize(_find_candidates(documents, ownership))
    secret_counts = materialize(
        candidates.groupBy("secret_hash", "owner", "repository")
        .count()
        .groupBy("secret_hash", "owner")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("repositories"))
        .groupBy("secret_hash")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    is_example = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("n_owners") > 1, SHARED)
        .when(col("looks_random"), LIVE)
        .otherwise(WEAK)
    )
    return (
        skew_join(candidates, secret_counts, "secret_hash", "occurrences")
        .withColumn("verdict", verdict)
        .where(col("base") | (col("verdict") == LIVE))
        .drop("owner", "repository", "looks_random", "occurrences")
        .distinct()
    )


def secrets_by_document(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start, then detector order."""
    detector_order = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    )
    finding = struct(
        "start", detector_order.alias("detector"), "end", "kind", "base", "verdict"
    )
    findings_by_document = (
        find_secrets(documents, ownership)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    document_keys = documents.select("doc_id", text_key())
    return join_null_safe(document_keys, findings_by_document, ROW_KEY, "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = MASK,
) -> DataFrame:
    """Mask all non-example secrets in ``text``, preserving every row and column of ``documents``.

    Overlapping secrets share one mask. Null texts and texts without secrets are left unchanged.
    """
    secret_spans = (
        find_secrets(documents, ownership)
        .where(col("verdict") != EXAMPLE)
        .selectExpr(*ROW_KEY, "secret_start AS start", "secret_end AS end")
    )
    merged_spans = materialize(
        merge_spans(secret_spans)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("cuts"))
    )
    keyed_documents = documents.select("doc_id", text_key(), struct("*").alias("row"))
    text = col("row.text")
    masked_text = when(isnull("cuts"), text).otherwise(
        _mask_spans(text, col("cuts"), mask)
    )
    return (
        join_null_safe(
            keyed_documents, merged_spans.hint("shuffle_hash"), ROW_KEY, "left"
        )
        .select(col("row").withField("text", masked_text).alias("row"))
        .select("row.*")
    )


def _find_candidates(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Find all detector matches, computing offsets from a running sum of gap and match lengths."""
    key_columns = (*ROW_KEY, "owner", "repository")
    match_window = Window.partitionBy(*key_columns, "kind").orderBy("number")
    return (
        documents.select(
            "doc_id",
            text_key(),
            col(ownership.owner).alias("owner"),
            col(ownership.repository).alias("repository"),
            "text",
        )
        .select(
            *key_columns,
            inline(concat(*(_extract_matches(col("text"), d) for d in DETECTORS))),
        )
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .where("long_enough")
        .selectExpr(
            *key_columns,
            "kind",
            "base",
            "end - length AS start",
            "end",
            "end - after_secret - secret_length AS secret_start",
            "end - after_secret AS secret_end",
            "secret_hash",
            "looks_random",
        )
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return an array of metadata for each match and its preceding gap, omitting the raw text."""

    def build_match_metadata(pair: Column, index: Column) -> Column:
        match = pair["match"]
        secret = regexp_extract(match, detector.pattern, detector.group)
        num_distinct_chars = size(array_distinct(split(secret, "")))
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.base).alias("base"),
            index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(match).alias("length"),
            length(secret).alias("secret_length"),
            (position(reverse(secret), reverse(match)) - 1).alias("after_secret"),
            (length(secret) >= detector.min_length).alias("long_enough"),
            sha2(secret, 256).alias("secret_hash"),
            (
                (num_distinct_chars >= _MIN_DISTINCT_CHARACTERS)
                & ~secret.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_random"),
        )

    pairs = zip_with(
        split(text, detector.pattern),
        regexp_extract_all(text, lit(detector.pattern), 0),
        lambda gap, match: struct(gap.alias("gap"), match.alias("match")),
    )
    match_metadata = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_metadata
    )
    return when(text.rlike(detector.pattern), match_metadata).otherwise(array())


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask sorted, disjoint spans. Fixed-width UTF-32 allows slicing without scanning the text."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    byte_order_mark = lit(BOM_UTF32_BE)

    def extract_unmasked_segments(utf32_text: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment_bytes = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(byte_order_mark, segment_bytes), "UTF-32")

        return zip_with(starts, ends, decode_segment)

    return array_join(
        transform(array(encode(text, "UTF-32")), extract_unmasked_segments)[0], mask
    )
