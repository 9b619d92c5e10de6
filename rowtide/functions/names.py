"""Validate and sanitize table and column names from input data before use in SQL or paths."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    sha2,
    substring,
    translate,
    trim,
)


def is_safe_name(name: Column) -> Column:
    """Check whether a name is safe to use as an unquoted SQL identifier."""
    return name.rlike(r"\A[A-Za-z][A-Za-z0-9_]*\z")


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, to match names differing only in case or padding."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def to_storage_name(name: Column | str) -> Column:
    """Convert a name to one that is valid in any file system or catalog.

    Simple lowercase names are unchanged. Others are sanitized and given a hash suffix, so that
    "Brand", "brand" and "../brand" never share a directory.
    """
    valid_name = regexp_substr(name, lit(r"\A[a-z0-9][a-z0-9_]{0,63}\z"))
    sanitized = substring(
        regexp_replace(normalize_name(name), "[^a-z0-9_]", "_"), 1, 40
    )
    return coalesce(
        valid_name, concat(sanitized, lit("_"), substring(sha2(name, 256), 1, 16))
    )


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a Spark SQL literal, escaping "$" to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
