"""Filter out irrelevant messages before JSON parsing, the most expensive step of most jobs.

Producers start each envelope with its database, table, type and timestamp. A message is skipped
only if its raw text proves that it cannot match. Messages in any other format are parsed in full,
and the exact filters are applied after parsing.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract, rpad

_ANY_STRING_PATTERN = r'[^"\\]*+'


def of_kinds(
    messages: DataFrame, types: Collection[str], tables: Collection[str] | None = None
) -> DataFrame:
    """Keep messages that may match one of ``types`` and, if given, one of ``tables``."""
    include_pattern = _table_and_type_pattern(
        _ANY_STRING_PATTERN if tables is None else _alternation_pattern(tables),
        _alternation_pattern(types),
    )
    return messages.where(
        ~_value_as_string().rlike(_header_pattern(f"(?!{include_pattern})"))
    )


def not_of_tables(messages: DataFrame, tables: Collection[str]) -> DataFrame:
    """Keep messages that may come from a table outside ``tables``."""
    return messages.where(
        ~_value_as_string().rlike(
            _header_pattern(f'(?={_alternation_pattern(tables)}")')
        )
    )


def made_since(messages: DataFrame, ts: int) -> DataFrame:
    """Keep messages whose event time may be at or after ``ts``, in epoch seconds."""
    event_ts = regexp_extract(
        _value_as_string(), _header_pattern() + r',"ts":(\d{10}),', 1
    )
    # Ten-digit timestamps compare as strings. A non-match is "", padded to the maximum so it passes.
    return messages.where(rpad(event_ts, 10, "9") >= f"{min(ts, 10**10 - 1):010d}")


def replacing(messages: DataFrame, member: str) -> DataFrame:
    """Keep messages whose ``old`` may contain the field ``member``.

    A message qualifies if the field name appears after "old" or if it contains Unicode escapes.
    """
    has_field_after_old = _value_as_string().rlike(
        rf"(?s)\A(?>.*?old).*?{re.escape(member)}"
    )
    return messages.where(has_field_after_old | _value_as_string().contains(r"\u"))


def _value_as_string() -> Column:
    return expr("string(msg_value)")


def _header_pattern(table_lookahead: str = "") -> str:
    return rf'\A\{{"database":"{_ANY_STRING_PATTERN}","table":"{table_lookahead}{_table_and_type_pattern(_ANY_STRING_PATTERN, _ANY_STRING_PATTERN)}'


def _table_and_type_pattern(table_pattern: str, type_pattern: str) -> str:
    return f'{table_pattern}","type":"{type_pattern}"'


def _alternation_pattern(literals: Collection[str]) -> str:
    return "(?:" + "|".join(map(re.escape, literals)) + ")" if literals else "(?!)"
