"""Plans that run each operator on a data directory and summarize the result for validation.

The directory contains ``<name>.parquet`` for the tables ``documents`` (doc_id, text, lang, source),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html). Plans write their files to the session's scratch space.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from rowtide.llm.decontamination import measure_contamination
from rowtide.llm.language_id import train_identifier
from rowtide.llm.licenses import train_classifier
from rowtide.llm.minmax_hash import JaccardSimilarity
from rowtide.llm.near_duplicates import near_duplicate_groups
from rowtide.llm.packing import pack_documents
from rowtide.llm.phrase_index import PhraseIndex
from rowtide.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, secrets_by_document
from rowtide.llm.token_files import TokenFiles
from rowtide.llm.top_k import top_k
from rowtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    PATTERN,
    SITE,
    BLOCKLIST_PATTERNS,
    classify_urls,
    build_rule_table,
)
from rowtide.llm.warc import WebArchive
from rowtide.runtime.scratch import create_scratch_folder

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 13-grams per document and summarize matching items."""
    index = PhraseIndex(spark, f"{create_scratch_folder(spark)}/index")
    index.build(table(spark, data_dir, "documents"))
    return measure_contamination(index, table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 25% ``held_out`` split from training."""
    documents = table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    identifier = train_identifier(documents.where(~held_out))
    return identifier.predict(documents, "doc_id", held_out.alias("held_out"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, using ``source`` as the owner."""

    def count_findings(name: str, condition: str) -> Column:
        return expr(f"bigint(size(filter(findings, f -> {condition})))").alias(
            f"n_{name}"
        )

    def format_findings(condition: str) -> Column:
        return expr(_format_spans_sql(f"filter(findings, f -> {condition})", "kind"))

    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    return secrets_by_document(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(kind, f"f.kind = '{kind}'") for kind in base_kinds),
        sha2(format_findings("f.base"), 256).alias("base_sha256"),
        format_findings("true").alias("spans"),
        *(
            count_findings(verdict, f"f.verdict = '{verdict}'")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th vector, using integer-quantized embeddings."""
    quantize_sql = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    vectors = table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_sql} AS embedding"
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report each chunk's sequence and offset."""
    chunks = pack_documents(
        table(spark, data_dir, "documents"), tokenizer_file(), end_id=1
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed license families and all notices as ``family:start:end``."""
    documents = table(spark, data_dir, "documents")
    scan_results = train_classifier(documents).scan(documents)
    return scan_results.withColumn(
        "sure", expr("filter(notices, n -> n.confirmed)")
    ).selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(sure.family)), ',') AS families",
        "bigint(size(sure)) AS n_confirmed",
        "bigint(size(notices) - size(sure)) AS n_unconfirmed",
        "array_max(notices.probability) AS top_probability",
        f"{_format_spans_sql('notices', 'family')} AS spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then fetch every page's record through the capture index."""
    pages = table(spark, data_dir, "pages")
    archive = WebArchive(spark, create_scratch_folder(spark))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a word-bigram Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), JaccardSimilarity(shingle_words=2)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    token_files = TokenFiles(spark, create_scratch_folder(spark))
    token_files.write(table(spark, data_dir, "documents"), tokenizer_file(), end_id=2)
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by site ``rule``, then by blocklist ``pattern``, defaulting to allow."""
    rules = build_rule_table(
        spark, SITE_RULES, dict.fromkeys(BLOCKLIST_PATTERNS, BLOCK)
    )
    return classify_urls(table(spark, data_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        f"if(kind = '{SITE}', rule, NULL) AS rule",
        "verdict",
        f"if(kind = '{PATTERN}', rule, NULL) AS pattern",
    )


def _format_spans_sql(spans_sql: str, label_field: str) -> str:
    """Build SQL that formats an array of spans as comma-separated ``label:start:end`` entries."""
    return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.{label_field}, s.start, s.end)), ',')"
