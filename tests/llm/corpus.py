"""Helpers for small test corpora. All texts built here are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.builders import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Null, empty and blank texts, a duplicate row, an id with two texts, null ids, unusual characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id has this text"),
    (904, "and that other one too"),
    (None, "a text without an id"),
    (None, None),
    (-5, "ÉTÉ İ \U0001d49c\U0001f600 中文\u00a0 \u2003 x\x00y"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start end row count term position word kind rule verdict score scores bits pool ids token "
    "host text_key cuts component_id kept node id a b label content payload rank rejected carried"
).split()


def documents(spark, rows):
    """Build a documents DataFrame from tuples whose trailing fields may be omitted."""
    return frame(spark, DOCUMENT_SCHEMA, *rows)


def with_conflicting_columns(df):
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def words(count, seed, vocabulary=10**6):
    """Generate a seeded list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_random_text(count, seed, vocabulary=10**6):
    """Generate a seeded string of space-separated random words."""
    return " ".join(words(count, seed, vocabulary))


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_sorted_rows(sql, data_dir):
    """Query a directory's tables with DuckDB and sort the rows like ``collect_sorted_rows``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return sort_rows(connection.sql(sql).fetchall())


def sort_rows(rows):
    """Sort tuples in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=repr)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
