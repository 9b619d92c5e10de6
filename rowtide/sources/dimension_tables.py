"""Sink table registry and two ways to expose sink tables with string columns."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    elt,
    find_in_set,
    lit,
    map_from_arrays,
    map_keys,
    nullifzero,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from rowtide.functions.json_text import string_schema
from rowtide.functions.names import literal, quoted, to_storage_name
from rowtide.operators.keyed import earliest
from rowtide.operators.rules import (
    includes_key_column,
    get_table_options,
    get_usable_rules,
)
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.files import HadoopFolder
from rowtide.schemas import RULE_COLUMNS, RULE_SCHEMA
from rowtide.sources.datasets import Dataset, create_empty_df

log = logging.getLogger(__name__)

# Maximum number of distinct columns across tables that are combined into one write.
COLUMNS_PER_WRITE = 96

_LAYOUT_SCHEMA = (
    "sink_table string, listed array<string>, key_column string, sink_extend string"
)
# Internal columns stored in a table's files alongside the columns listed in its rule.
_SINK = "_sink_table"
_MEMBERS = "_members"
_FURTHER = "_further"
_RESERVED_COLUMNS = (_SINK, f"by_{_SINK}", _MEMBERS, _FURTHER)


class TableRegistry:
    """Registry of a store's sink tables and their columns, key and options.

    If the store uses one schema for all tables, registering a table is enough to create it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.definitions = Dataset(spark, f"{path}/definitions", _LAYOUT_SCHEMA)
        self.refused = Dataset(spark, f"{path}/refused_rules", RULE_SCHEMA)

    def create_missing(self, rules: DataFrame) -> None:
        """Create an empty table for each missing sink table referenced by a usable rule.

        The first rule by ``seen`` defines the table, or the first by source table if that column
        is absent. Existing tables are never altered. A rule that does not list its key column is
        rejected: it is reported and creates no table.
        """
        order_columns = ["seen" if "seen" in rules.columns else "source_table"]
        usable_df = get_usable_rules(rules)
        rule = struct(*RULE_COLUMNS)
        earliest_df = earliest(
            usable_df.where(includes_key_column()), ["sink_table"], order_columns
        )
        new_df = earliest_df.join(self.definitions.read(), "sink_table", "left_anti")
        reported_df = self.refused.read().select(rule.alias("rule"))
        unreported_df = usable_df.where(~includes_key_column()).join(
            reported_df, rule == col("rule"), "left_anti"
        )
        # New and rejected rules are both rare, so check for them in a single query.
        pending_df = SmallSide(new_df.unionByName(unreported_df)).rows
        self._define(
            pending_df.where(includes_key_column()).withColumn(
                "sink_extend", get_table_options()
            )
        )
        self._refuse(pending_df.where(~includes_key_column()))

    def definition(self, sink_table: str) -> Row:
        """Return a table's ``listed`` columns, ``key_column``, options and storage name."""
        matches = _collect_layouts(
            self.definitions.read().where(col("sink_table") == sink_table)
        )
        if not matches:
            raise KeyError(f"There is no dimension table {sink_table!r}")
        return matches[0]

    def columns(self) -> DataFrame:
        """Return one row per table and column, named exactly as in the table's defining rule."""
        exploded_df = self.definitions.read().select(
            "*", posexplode("listed").alias("place", "name")
        )
        return exploded_df.select(
            "sink_table",
            col("name").alias("column_name"),
            (col("place") + 1).alias("ordinal"),
            lit("string").alias("data_type"),
            (col("name") == col("key_column")).alias("is_key"),
            "sink_extend",
        )

    def refresh(self) -> None:
        """Make the latest write visible to readers. A no-op when they read the files directly."""

    def _define(self, layouts: DataFrame) -> None:
        if tables := _collect_layouts(layouts):
            self._create(tables)
            self.definitions.append(layouts.coalesce(1))
            log.info(
                "New sink tables: %s", sorted(layout.sink_table for layout in tables)
            )

    def _refuse(self, rules: DataFrame) -> None:
        if source_tables := sorted(
            {rule.source_table for rule in _collect_layouts(rules)}
        ):
            log.warning(
                "No table for the rules of %s: the key column is not listed",
                source_tables,
            )
            self.refused.append(rules.coalesce(1).select(*RULE_COLUMNS).distinct())

    def _create(self, layouts: Sequence[Row]) -> None:
        """Prepare new tables just before they are registered. Called again after a failure."""


class DimensionTables(TableRegistry):
    """Sink tables overwritten by batch jobs, each a Parquet directory with string columns.

    Multiple tables are written in one pass, so a table's files also contain the other tables'
    columns as nulls. If ``database`` is set, each table is registered in the Spark catalog with
    only its own columns.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        super().__init__(spark, path)
        self.spark = spark
        self._path = path
        self._catalog = database and _Catalog(spark, database, path)

    def replace(self, layouts: DataFrame, rows: DataFrame) -> DataFrame:
        """Overwrite only the tables in ``layouts``, using their listed columns.

        ``rows`` must have ``sink_table`` and a ``data`` map of string values, and should be cached
        or materialized. Returns the rows read back from the tables, including any extra columns.
        """
        layouts_df = SmallSide(layouts).rows
        tables = _collect_layouts(layouts_df)
        written_dfs = [
            self._write(rows, *group) for group in _group_by_compatible_schema(tables)
        ]
        self._register(tables, again=True)
        unchanged_df = self.definitions.read().join(
            layouts_df, "sink_table", "left_anti"
        )
        self.definitions.replace(unchanged_df.unionByName(layouts_df).coalesce(1))
        return reduce(
            DataFrame.unionByName, written_dfs, create_empty_df(self.spark, rows.schema)
        )

    def read(self, sink_table: str) -> DataFrame:
        """Read a single sink table."""
        layout = self.definition(sink_table)
        return self._files(_build_string_schema(layout)).read(
            parts=[get_table_partition(layout, _SINK)]
        )

    def _files(self, schema: StructType | str = f"{_SINK} string") -> Dataset:
        return Dataset(
            self.spark, f"{self._path}/tables", schema, by=[_SINK], gather=False
        )

    def _write(
        self, rows: DataFrame, tables: list[Row], columns: Mapping[str, str]
    ) -> DataFrame:
        extra_columns = [
            quoted(name) for name in rows.columns if name not in ("sink_table", "data")
        ]
        wide_df = rows.where(
            col("sink_table").isin([table.sink_table for table in tables])
        ).select(
            col("sink_table").alias(_SINK),
            map_keys("data").alias(_MEMBERS),
            struct(*extra_columns).alias(_FURTHER),
            *(
                F.expr(f"data[{literal(name)}]").alias(stored_name)
                for name, stored_name in columns.items()
            ),
        )
        dataset = self._files(wide_df.schema)
        partitions = [get_table_partition(table, _SINK) for table in tables]
        dataset.replace_parts(wide_df, also=partitions)

        def get_column_value(column_name: Column) -> Column:
            position = nullifzero(find_in_set(column_name, lit(",".join(columns))))
            return elt(position, *map(quoted, columns.values()))

        data = map_from_arrays(_MEMBERS, transform(_MEMBERS, get_column_value)).alias(
            "data"
        )
        return dataset.read(parts=partitions).select(
            col(_SINK).alias("sink_table"), f"{_FURTHER}.*", data
        )

    def _create(self, layouts: Sequence[Row]) -> None:
        dataset = self._files()
        missing_partitions = {
            get_table_partition(layout, _SINK) for layout in layouts
        } - dataset.parts().keys()
        dataset.replace_parts(
            create_empty_df(self.spark, dataset.schema), also=missing_partitions
        )
        self._register(layouts, again=False)

    def _register(self, layouts: Sequence[Row], again: bool) -> None:
        """Point external catalog tables at the current files."""
        if not self._catalog:
            return
        dataset = self._files()
        partition_commits = dataset.parts()
        for layout in layouts:
            name = self._catalog.name(layout.stored_as)
            partition = get_table_partition(layout, _SINK)
            if self._catalog.has(name):
                if not again:
                    continue
                self.spark.sql(f"DROP TABLE {name}")
            location = HadoopFolder(
                self.spark, dataset.location(partition_commits[partition][0], partition)
            ).full_path()
            self.spark.sql(
                f"CREATE TABLE {name} ({_build_string_schema(layout).toDDL()}) USING parquet "
                f"LOCATION {literal(location)} {self._catalog.properties(layout)}"
            )


class ServingViews(TableRegistry):
    """Sink tables exposed as Spark catalog views that stay current during streaming upserts.

    Each view is created once and merges rows from one partitioned table, ``<database>._upserts``,
    whose partitions are the directories of ``upserts``. A batch is therefore visible as soon as
    ``refresh`` adds its partitions, with no rewrite. ``latest_value_sql`` takes a column name as a
    SQL literal and returns the aggregate expression that computes its string value from a row's
    upserts. The key column exposes the row key, and filters on it are pushed down to the files.
    """

    def __init__(
        self,
        path: str,
        database: str,
        upserts: Dataset,
        latest_value_sql: Callable[[str], str],
    ):
        super().__init__(upserts.spark, path)
        self._spark = upserts.spark
        self._upserts = upserts
        self._latest_text = latest_value_sql
        self._catalog = _Catalog(self._spark, database, path)
        self._stored = self._catalog.name("_upserts")
        if not self._catalog.has(self._stored):
            root = HadoopFolder(self._spark, f"{path}/catalog")
            root.make()
            self._spark.sql(
                f"CREATE TABLE {self._stored} ({upserts.schema.toDDL()}, stored_as string, "
                "commit_number bigint) USING parquet PARTITIONED BY (stored_as, commit_number) "
                f"LOCATION {literal(root.full_path())} {self._catalog.properties()}"
            )
        self._create(_collect_layouts(self.definitions.read()))
        self.refresh()

    def refresh(self) -> None:
        locations = {
            (partition.partition("=")[2], commit.number): self._upserts.location(
                commit, partition
            )
            for partition, commits in self._upserts.parts().items()
            for commit in commits
        }
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._stored}").collect()
        partition_values = (
            [segment.partition("=")[2] for segment in name.split("/")]
            for (name,) in partition_rows
        )
        registered = {
            (table, int(commit_number)) for table, commit_number in partition_values
        }
        format_spec = "PARTITION (stored_as = '{}', commit_number = {})".format
        # Add compacted partitions before dropping the ones they replace; merging both is harmless.
        if added := locations.keys() - registered:
            paths = {
                key: HadoopFolder(self._spark, locations[key]).full_path()
                for key in added
            }
            clauses = " ".join(
                f"{format_spec(*key)} LOCATION {literal(paths[key])}" for key in added
            )
            self._spark.sql(f"ALTER TABLE {self._stored} ADD {clauses}")
        if removed := registered - locations.keys():
            self._spark.sql(
                f"ALTER TABLE {self._stored} DROP {', '.join(format_spec(*k) for k in removed)}"
            )

    def rows(self) -> DataFrame:
        """Read all views from the catalog as ``sink_table``, ``row_key`` and a ``data`` map."""
        schema = "sink_table string, row_key string, data map<string,string>"
        table_dfs = [create_empty_df(self._spark, schema)]
        for layout in _collect_layouts(self.definitions.read()):
            columns = dict(
                zip(
                    layout.listed, map(quoted, disambiguate_column_names(layout.listed))
                )
            )
            table_dfs.append(
                self._spark.table(self._catalog.name(layout.stored_as)).select(
                    lit(layout.sink_table),
                    columns[layout.key_column],
                    map_from_arrays(lit(layout.listed), array(*columns.values())),
                )
            )
        return reduce(DataFrame.union, table_dfs)

    def _create(self, layouts: Sequence[Row]) -> None:
        for layout in layouts:
            name = self._catalog.name(layout.stored_as)
            if self._catalog.has(name):
                continue
            select_exprs = (
                (
                    "row_key"
                    if column == layout.key_column
                    else self._latest_text(literal(column))
                )
                for column in layout.listed
            )
            columns = ", ".join(map(quoted, disambiguate_column_names(layout.listed)))
            self._spark.sql(
                f"CREATE VIEW {name} ({columns}) {self._catalog.properties(layout)} "
                f"AS SELECT {', '.join(f'{expr} AS _{i}' for i, expr in enumerate(select_exprs))} "
                f"FROM {self._stored} WHERE stored_as = '{layout.stored_as}' GROUP BY row_key"
            )


class _Catalog:
    """The tables a store owns in a Spark catalog database. Other tables are never modified."""

    def __init__(self, spark: SparkSession, database: str, store: str):
        self._spark = spark
        self._database = quoted(database)
        self._store = store
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")

    def name(self, table: str) -> str:
        return f"{self._database}.{quoted(table)}"

    def has(self, name: str) -> bool:
        if not self._spark.catalog.tableExists(name):
            return False
        if (
            self._spark.sql(f"SHOW TBLPROPERTIES {name} ('store')").first().value
            != self._store
        ):
            raise ValueError(
                f"The table {name} exists and is not part of {self._store}"
            )
        return True

    def properties(self, layout: Row | None = None) -> str:
        properties = {"store": self._store}
        if layout is not None:
            properties |= {
                "key_column": layout.key_column,
                "sink_extend": layout.sink_extend,
            }
        properties_sql = ", ".join(
            f"'{key}' = {literal(value)}" for key, value in properties.items()
        )
        return f"TBLPROPERTIES ({properties_sql})"


def get_table_partition(layout: Row, column: str = "sink_table") -> str:
    """Return a table's partition name in a dataset partitioned by sink table."""
    return f"by_{column}={layout.stored_as}"


def extract_string_columns(layout: Row) -> list[Column]:
    """Return expressions that extract a table's columns from the ``data`` map."""
    name_pairs = zip(
        layout.listed, disambiguate_column_names(layout.listed), strict=True
    )
    return [col("data")[name].alias(stored_name) for name, stored_name in name_pairs]


def disambiguate_column_names(listed: Sequence[str]) -> list[str]:
    """Append underscores to make column names case-insensitively unique, as Spark requires."""
    unique_names: list[str] = []
    for name in listed:
        while name.lower() in (
            existing.lower() for existing in (*unique_names, *_RESERVED_COLUMNS)
        ):
            name += "_"
        unique_names.append(name)
    return unique_names


def _build_string_schema(layout: Row) -> StructType:
    return string_schema(*disambiguate_column_names(layout.listed))


def _group_by_compatible_schema(
    layouts: Sequence[Row],
) -> list[tuple[list[Row], dict[str, str]]]:
    """Group tables that can share a schema, mapping each group's columns to their stored names."""
    groups: list[tuple[list[Row], dict[str, str]]] = []
    for layout in layouts:
        table_columns = dict(
            zip(layout.listed, disambiguate_column_names(layout.listed), strict=True)
        )
        for tables, group_columns in groups:
            merged_columns = group_columns | table_columns
            distinct_count = len(
                {stored_name.lower() for stored_name in merged_columns.values()}
            )
            if (
                distinct_count
                == len(group_columns.items() | table_columns.items())
                <= COLUMNS_PER_WRITE
            ):
                tables.append(layout)
                group_columns.update(table_columns)
                break
        else:
            groups.append(([layout], table_columns))
    return groups


def _collect_layouts(layouts: DataFrame) -> list[Row]:
    """Collect table layouts and their storage names to the driver, one small row per table."""
    return layouts.withColumn("stored_as", to_storage_name(col("sink_table"))).collect()
