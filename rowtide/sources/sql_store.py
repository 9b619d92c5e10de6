"""Write to an external SQL store that supports ``upsert into``, using any DB-API driver."""

import logging
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, isnull, when

from rowtide.operators.rules import (
    build_create_statement,
    normalize_rules,
    is_creatable,
)
from rowtide.schemas import EVENT_ORDER
from rowtide.sources.datasets import Dataset

log = logging.getLogger(__name__)

_STATEMENT_SCHEMA = "changed_ms bigint, event_no bigint, source_table string, sink_table string, ddl string"
_STATEMENT_ORDER = (*EVENT_ORDER, "source_table")


@dataclass(frozen=True)
class SqlStore:
    """Client for an external SQL store.

    ``connect`` opens a connection and is called on the executors, so it must be picklable.
    ``connections`` limits the number of concurrent upsert connections.
    """

    connect: Callable[[], Any] = field(repr=False)
    connections: int = 16

    def create_tables(self, statements_df: DataFrame) -> None:
        """Execute each row's ``ddl`` once, on the driver."""
        with closing(self.connect()) as connection:
            for row in statements_df.toLocalIterator():
                connection.cursor().execute(row.ddl)
            connection.commit()

    def send(self, upserts_df: DataFrame) -> None:
        """Execute each ``statement`` with its ``arguments``.

        There is one upsert per row key, so task retries are idempotent.
        """
        connect = self.connect

        # Nested so that it is pickled by value and the executors do not need this package.
        def send_batches(batches):
            with closing(connect()) as connection:
                for batch in batches:
                    for statement, rows in groupby(
                        batch.to_pylist(), itemgetter("statement")
                    ):
                        arguments = [row["arguments"] for row in rows]
                        connection.cursor().executemany(statement, arguments)
                    connection.commit()
                    yield batch.slice(0, 0)

        statements_df = upserts_df.select("statement", "arguments").repartition(
            self.connections, "arguments"
        )
        result_df = statements_df.sortWithinPartitions("statement").mapInArrow(
            send_batches, statements_df.schema
        )
        result_df.write.format("noop").mode("append").save()


class ExternalTables:
    """Creates each rule's table in an external store and saves the DDL to a directory.

    Without a ``store``, the statements are only saved, in execution order. A rule that is unusable,
    does not list its key column or has an unsafe name is rejected and produces no DDL.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, store: SqlStore | None = None
    ):
        self._statements = Dataset(
            spark, f"{path}/statements", _STATEMENT_SCHEMA, file_format="json"
        )
        self._schema, self._store = schema, store

    def create(self, rules: DataFrame, token: str) -> None:
        """Process rules in ``seen`` order. Repeating a statement leaves its table unchanged."""
        ddl = when(is_creatable(), build_create_statement(self._schema)).alias("ddl")
        statements_df = (
            normalize_rules(rules).select("seen.*", "sink_table", ddl).distinct()
        )
        if statements_df.isEmpty():
            return
        self._statements.append(statements_df.orderBy(*_STATEMENT_ORDER), token)
        written_df = self._statements.written(token)
        for rule in written_df.where("ddl IS NULL").toLocalIterator():
            log.warning(
                "Refused the rule of %r in event %s", rule.source_table, rule.event_no
            )
        if self._store is not None:
            self._store.create_tables(
                written_df.dropna(subset="ddl").orderBy(*_STATEMENT_ORDER)
            )

    def report(self) -> DataFrame:
        """Return each processed rule with its ``ddl`` and ``outcome`` (refused, first or later)."""
        table_window = Window.partitionBy("sink_table").orderBy(*_STATEMENT_ORDER)
        outcome = (
            when(isnull("ddl"), "refused")
            .when(count("ddl").over(table_window) == 1, "first")
            .otherwise("later")
        )
        statements_df = self._statements.read().distinct()
        return statements_df.select(
            "source_table", "event_no", "sink_table", outcome.alias("outcome"), "ddl"
        )
