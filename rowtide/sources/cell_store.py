"""The dimension store: cells that jobs upsert, and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.cells import ORDERED_CELL_SCHEMA, migrate_rows, with_change_order
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import cached
from rowtide.schemas import CELL_KEY, CELL_COLUMNS, CHANGE_ORDER
from rowtide.sources.dimension_tables import (
    DimensionTables,
    ServingViews,
    TableRegistry,
    get_table_partition,
    extract_string_columns,
)
from rowtide.sources.keyed_tables import KeyedTable

_LATEST_CELL_VALUE = f"max_by(cell_value, if(column_name = {{}}, struct({', '.join(CHANGE_ORDER)}), NULL))"


class CellStore:
    """A cell store under one folder, partitioned by sink table. Supports one writer at a time.

    If ``database`` is set, its tables are exposed there as views that reflect writes immediately.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = path
        self.cells = KeyedTable(
            spark,
            f"{path}/cells",
            ORDERED_CELL_SCHEMA,
            CELL_KEY,
            order=CHANGE_ORDER,
            by=["sink_table"],
        )
        self.tables = (
            ServingViews(path, database, self.cells.dataset, _LATEST_CELL_VALUE.format)
            if database
            else TableRegistry(spark, path)
        )

    def seed(self, cells: DataFrame) -> None:
        """Initialize the store with an earlier store's cells, unless it is already in use."""
        self.cells.seed(with_change_order(cells))
        self.tables.refresh()

    def upsert(self, ordered_cells: DataFrame, token: str) -> None:
        """Idempotently upsert a batch of cells that include the change order columns."""
        self.cells.upsert(ordered_cells, token)
        self.tables.refresh()

    def replace(self, cells: DataFrame) -> None:
        """Atomically replace all cells; readers see the previous ones until the write succeeds."""
        self.cells.dataset.replace(with_change_order(cells))
        self.tables.refresh()

    def read(self) -> DataFrame:
        """Read the current cells."""
        return self.cells.read().select(*CELL_COLUMNS)

    def table(self, sink_table: str) -> DataFrame:
        """Read a table's current rows, with a string column for each column it was created with."""
        layout = self.tables.definition(sink_table)
        cells = self.cells.read([get_table_partition(layout)])
        layouts = self.tables.definitions.read()
        return migrate_rows(cells, SmallSide(layouts)).select(
            *extract_string_columns(layout)
        )


def publish_tables(
    cells: DataFrame, layouts: DataFrame, tables: DimensionTables
) -> DataFrame:
    """Write cells as tables with exactly the listed columns, and return the rows written."""
    layout_lookup = SmallSide(layouts)
    with cached(migrate_rows(cells, layout_lookup)) as rows:
        return tables.replace(layout_lookup.rows, rows)
