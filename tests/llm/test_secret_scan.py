"""Tests for secret detection against a brute-force regex scan.

All credentials in this module are fake.
"""

import hashlib
import random
import re

from rowtide.llm import plans
from rowtide.llm.secret_scan import MASK, OwnershipConfig, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
BASE_COLUMNS = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
HEX_DIGITS = "0123456789abcdef"
VENDOR_TOKEN = "glpat-" + "madeUp4TestsOnly0123"


def brute_force_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[3] == kind for span in spans) for kind, *_ in SECRET_PATTERNS]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        HEX_DIGITS,
        HEX_DIGITS[1:],
        "AKIA",
        "ABCDEFG",
        "Token",
        "API_KEY",
        "password",
        "toKen",
        "=",
        ": ",
    ]
    fragments += ['"', " ", "\n", "\U0001f600", "é", "short", "x" * 11]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, f"{HEX_DIGITS} é " * 20_000),
        (501, "token=password: abcdefghijklmnop"),
    ]
    rows += [
        (502, HEX_DIGITS),
        (502, HEX_DIGITS),
        (502, f" {HEX_DIGITS}"),
        (None, f"  {HEX_DIGITS}"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = plans.document_secrets(spark, str(tmp_path))
    assert collect_sorted_rows(report_df, *BASE_COLUMNS) == sort_rows(
        brute_force_secret_scan(*row) for row in rows
    )


def test_verdict_depends_on_owner_and_repository_counts(spark):
    rows = [(n, "secret=tutorial-key-123", None, f"owner{n % 5}") for n in range(10)]
    rows += [(n, "secret=only-mine-456789", None, "owner0") for n in range(10, 60)]
    rows += [
        (n, "secret=two-owners-01234", None, owner)
        for n, owner in ((60, "a"), (61, None))
    ]
    rows += [(62, "secret=aaaabbbbcccc"), (63, "secret=your_key_goes_here")]
    secrets_df = find_secrets(documents(spark, rows))
    assert set(
        collect_sorted_rows(secrets_df, "verdict", "n_owners", "n_repositories")
    ) == {
        ("example", 5, 10),
        ("live", 1, 50),
        ("shared", 2, 2),
        ("weak", 1, 1),
    }


def test_extended_patterns_require_single_owner(spark, tmp_path):
    rows = [
        (1, f"see {VENDOR_TOKEN}a {HEX_DIGITS}", None, "a"),
        (2, "db://me:made-up-4-test@host", None, "a"),
    ]
    rows += [(3, VENDOR_TOKEN, None, "a"), (4, VENDOR_TOKEN, None, "b")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        plans.document_secrets(spark, str(tmp_path)), "doc_id", "spans"
    ) == [
        (1, "vendor:4:31,hex:32:48"),
        (2, "url:2:23"),
        (3, ""),
        (4, ""),
    ]


def test_redaction_masks_secrets_and_preserves_examples_and_other_text(spark):
    cases = [
        (
            f'\U0001f600 token = "{HEX_DIGITS}00"\ufeff, {HEX_DIGITS}',
            f'\U0001f600 token = "{MASK}"\ufeff, {MASK}',
        ),
        ("db://me:made-up-4-test@host", f"db://me:{MASK}@host"),
        (f"{HEX_DIGITS}11 é " * 20_000, f"{MASK} é " * 20_000),
    ]
    examples = [
        (10 + n, "secret=tutorial-key-123", None, f"owner{n}") for n in range(2)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *examples,
        *((n, text) for n, (text, _) in enumerate(cases)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(
        input_df, OwnershipConfig(example_owners=2, example_repositories=2)
    )
    expected = [*EDGE_CASE_ROWS, *(row[:2] for row in examples)]
    expected += [(n, text) for n, (_, text) in enumerate(cases)]
    assert redacted_df.columns == input_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_redaction_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_plan_matches_brute_force_without_python_udfs(spark, busy_shop, written_plans):
    report_df = plans.document_secrets(spark, busy_shop)
    rows = read_table_rows(busy_shop, "documents", "doc_id", "text")
    assert collect_sorted_rows(report_df, *BASE_COLUMNS) == sort_rows(
        brute_force_secret_scan(*row) for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(report_df)])
    )
