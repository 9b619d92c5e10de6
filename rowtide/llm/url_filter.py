"""Allow or block URLs using rules indexed by their rarest literal token.

A token is a lowercased run of ASCII letters and digits. Each rule is indexed by one token that any
matching URL must contain: the one that occurs in the fewest URLs of the corpus. Joining on a URL's
tokens selects a few candidate rules, and only their regular expressions are evaluated.

Rules are a table (``kind``, ``rule``, ``verdict``) of any size, with two kinds:

- ``site``, e.g. ``example.net/en/``, matches that host and its subdomains if the URL's path starts
  with the rule's path. Hosts are ASCII case-insensitive; paths are case-sensitive.
- ``pattern``, e.g. ``^casino^`` or ``/ads/*.gif``, matches anywhere in the URL, ignoring ASCII
  case. ``*`` matches any text, and ``^`` matches either end of the URL or a non-token character.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from rowtide.llm.joins import join_null_safe
from rowtide.llm.text import lower_ascii
from rowtide.operators.small_side import SmallSide

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# URL patterns for pages that are unsuitable as training data: spam, adult content, gambling,
# advertising, login and checkout forms, and downloads.
BLOCKLIST_PATTERNS = (
    "^spam^",
    "^link-farm^",
    "^cheap-pills^",
    "^viagra^",
    "^payday-loan*",
    "^porn^",
    "^xxx^",
    "^casino^",
    "^free-spins^",
    "://ads.",
    "/adserver/",
    "/banner/*.gif^",
    "/wp-login.php",
    "/wp-admin/",
    "/checkout/",
    "^add-to-cart=",
    ".exe^",
    ".torrent^",
)

# Rules without a complete literal token are indexed by this token, which is added to every URL.
_WILDCARD_TOKEN = ""
_PAGE_KEY = ("page_id", "url")


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Build a rule table from rule-to-verdict mappings."""
    rules = {
        "kind": [SITE] * len(sites) + [PATTERN] * len(patterns),
        "rule": [*sites, *patterns],
        "verdict": [*sites.values(), *patterns.values()],
    }
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.string()) for k, v in rules.items()})
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, the best matching ``rule``, its ``kind``, and
    the ``verdict``, which is ``default`` if no rule matches. Site rules take precedence over
    patterns, then longer rules, then block rules, then the later rule in code point order.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and the path from there
    to ``?``, ``#`` or the end. Both are empty without ``://``, and a null URL is treated as empty.
    Every row is returned, including duplicates and rows with a null id. Rules that are empty,
    contain a null or have an unknown kind or verdict are ignored. Either table may be empty.
    """
    urls = _parse_urls(pages)
    tokens = array_union(
        _extract_tokens(col("lowered"), "[a-z0-9]+"), array(lit(_WILDCARD_TOKEN))
    )
    url_tokens = urls.withColumn("token", explode(tokens))
    match_text = when(col("kind") == SITE, concat("host", "path")).otherwise(
        col("lowered")
    )
    priority = struct(
        (col("kind") == SITE).alias("is_site"),
        length("rule").alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "rule",
        "kind",
        "verdict",
    )
    best_matches = (
        url_tokens.join(SmallSide(index_rules(rules, url_tokens)).frame, "token")
        .where(regexp_like(match_text, "regex"))
        .groupBy(*_PAGE_KEY)
        .agg(F.max(priority).alias("winner"))
    )
    return join_null_safe(urls, best_matches, _PAGE_KEY, "left").select(
        *_PAGE_KEY,
        "host",
        "path",
        "winner.rule",
        "winner.kind",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = (
        _compile_rules(rules).withColumn("token", explode("tokens")).drop("tokens")
    )
    distinct_tokens = SmallSide(rule_tokens.select("token").distinct()).frame
    frequencies = (
        url_tokens.select("token")
        .join(distinct_tokens, "token")
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("kind", "rule", "verdict", "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.select(
        *_PAGE_KEY,
        lower_ascii(host).alias("host"),
        path.alias("path"),
        lower_ascii(url).alias("lowered"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and the complete ``tokens`` a match requires."""
    rule = col("rule")
    is_site = col("kind") == SITE
    host = lower_ascii(substring_index(rule, "/", 1))
    path = substr(rule, length(host) + 1)
    site_regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit("(?![^/])"),
        _escape_regex(path),
    )
    pattern_regex = replace(
        replace(
            _escape_regex(lower_ascii(rule)), lit(r"\^"), lit(r"(?:\A|\z|[^a-z0-9])")
        ),
        lit(r"\*"),
        lit("(?s:.*)"),
    )
    # A token next to a wildcard or an unanchored end may be part of a longer token in the URL.
    delimited = when(is_site, concat(lit("."), host, lit("/"), path)).otherwise(rule)
    tokens = _extract_tokens(
        lower_ascii(delimited), "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    )
    return (
        rules.select("kind", "rule", "verdict")
        .where((rule != "") & col("kind").isin(SITE, PATTERN))
        .where(col("verdict").isin(ALLOW, BLOCK))
        .withColumn("regex", when(is_site, site_regex).otherwise(pattern_regex))
        .withColumn(
            "tokens",
            when(size(tokens) > 0, tokens).otherwise(array(lit(_WILDCARD_TOKEN))),
        )
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _escape_regex(literal: Column) -> Column:
    """Escape punctuation so that the text matches literally in a regular expression."""
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")
