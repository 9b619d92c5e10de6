"""Streaming jobs over keyed changelogs, where each update retracts the key's previous value."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rowtide.operators.changelogs import (
    Changelog,
    decode_updates,
    encode_table_diff,
    to_retract_stream,
)
from rowtide.operators.keyed import latest
from rowtide.operators.rejects import filter_accepted
from rowtide.operators.wide_tables import (
    PART_KEY,
    PART_OWNER_SCHEMA,
    PURCHASE_PART_SCHEMA,
    WIDE_LINE_SCHEMA,
    assign_parts_to_purchases,
    extract_purchase_parts,
    build_wide_lines,
)
from rowtide.runtime.scratch import cached
from rowtide.schemas import ARRIVAL_ORDER, CHANGE_ORDER, POSITION_SCHEMA
from rowtide.sources.datasets import AppendOnlyDataset
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.sources.topics import Topic, build_records
from rowtide.streaming.runner import MicroBatchJob

CART_LINE_CHANGELOG = Changelog(
    "member_id bigint, product_id bigint, quantity bigint, unit_price decimal(12,2), note string",
    keys=("member_id", "product_id"),
)
WIDE_LINE_CHANGELOG = Changelog(WIDE_LINE_SCHEMA, keys=("line_id",))

# Origin partition count for joined lines; an offset's high bits hold the batch revision.
ORIGIN_PARTITIONS, BATCH_OFFSET_BITS = 64, 32

_TOTALS_SCHEMA = (
    "product_id bigint, cart_lines bigint, quantity decimal(38,0), amount decimal(38,2)"
)


class RetractionGenerator(MicroBatchJob):
    """Expands a keyed changelog into inserts, before and after images, and deletes.

    A retraction always matches the last emitted row, even if batches overlap in arrival time.
    """

    name = "retractions"

    def __init__(self, spark: SparkSession, path: str, changelog: Changelog):
        output_schema = f"{POSITION_SCHEMA}, kind string, {changelog.columns}"
        self.output = AppendOnlyDataset(spark, f"{path}/rows", output_schema)
        self._changelog = changelog
        self._held = KeyedTable(
            spark,
            f"{path}/held",
            f"{changelog.update_schema}, revision bigint",
            changelog.keys,
            order=["revision", *ARRIVAL_ORDER],
            ranged_by=changelog.keys[0],
            expired="row IS NULL",
        )

    def process(self, batch: DataFrame, token: str) -> None:
        with cached(filter_accepted(decode_updates(batch, self._changelog))) as updates:
            previous_state = self._held.lookup(updates, without=token).drop("revision")
            with cached(previous_state):
                self.output.append(
                    to_retract_stream(updates, previous_state, self._changelog), token
                )
            revision = lit(self._held.dataset.revision(token)).cast("long")
            self._held.upsert(updates.withColumn("revision", revision), token)


class CartTotals(MicroBatchJob):
    """Maintains line count, quantity and amount per product from the shopping cart changelog.

    Totals are updated incrementally from each batch's deltas, so the cost does not depend on how
    many other cart lines the affected products have.
    """

    name = "totals"

    def __init__(self, spark: SparkSession, path: str):
        self._lines = KeyedTable(
            spark,
            f"{path}/lines",
            CART_LINE_CHANGELOG.update_schema,
            CART_LINE_CHANGELOG.keys,
            order=ARRIVAL_ORDER,
            ranged_by="member_id",
        )
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            _TOTALS_SCHEMA,
            ["product_id"],
            merge=_sum_deltas_by_product,
        )

    def process(self, batch: DataFrame, token: str) -> None:
        self._lines.upsert(
            filter_accepted(decode_updates(batch, CART_LINE_CHANGELOG)), token
        )
        with self._lines.transition(token) as (before, after):
            self._totals.upsert(
                _compute_cart_deltas(after, 1).unionByName(
                    _compute_cart_deltas(before, -1)
                ),
                token,
            )

    def read(self) -> DataFrame:
        """Return totals for products that are in at least one cart."""
        return self._totals.read().withColumn(
            "quantity", col("quantity").try_cast("long")
        )


class PurchaseJoin(MicroBatchJob):
    """Incrementally joins purchases, lines and payments, and publishes the changed rows.

    Only purchases affected by a batch are read and rejoined. Each record has a unique origin
    (partition and offset), which increases across batches for its key and is identical on replay.
    """

    name = "purchases"

    def __init__(self, spark: SparkSession, path: str, database: str, target: Topic):
        self._database = database
        self._target = target
        make_table = partial(KeyedTable, spark, order=CHANGE_ORDER)
        self._owners = make_table(
            f"{path}/owners", PART_OWNER_SCHEMA, PART_KEY, ranged_by="row_id"
        )
        self._parts = make_table(
            f"{path}/parts",
            PURCHASE_PART_SCHEMA,
            ["purchase_id", *PART_KEY],
            ranged_by="purchase_id",
        )

    def process(self, batch: DataFrame, token: str) -> None:
        with cached(
            latest(
                extract_purchase_parts(batch, self._database), PART_KEY, CHANGE_ORDER
            )
        ) as incoming_parts:
            assigned_parts = assign_parts_to_purchases(
                incoming_parts, self._owners.lookup(incoming_parts, without=token)
            )
            self._parts.put(assigned_parts, token)
            self._owners.put(incoming_parts, token)
        revision = self._parts.dataset.revision(token)
        with self._parts.transition(token, ["purchase_id"]) as (before, after):
            messages = encode_table_diff(
                build_wide_lines(before), build_wide_lines(after), WIDE_LINE_CHANGELOG
            )
            self._target.send(
                build_records(_with_origins(messages, revision), col("msg_value"))
            )


def _with_origins(messages: DataFrame, revision: int) -> DataFrame:
    """Add origin partitions and offsets. Expects one message per key, so hashing avoids skew."""
    row_number = F.row_number().over(
        Window.partitionBy("msg_partition").orderBy("msg_key")
    )
    partition = pmod(xxhash64("msg_key"), lit(ORIGIN_PARTITIONS))
    partitioned_messages = messages.withColumn("msg_partition", partition)
    return partitioned_messages.withColumn(
        "msg_offset", lit(revision << BATCH_OFFSET_BITS) + row_number
    )


def _compute_cart_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted line's contribution to product totals, negated if ``sign`` is -1."""
    sign_prefix = "-" if sign < 0 else ""
    quantity_expr = f"{sign_prefix}cast(row.quantity AS decimal(19,0))"
    return lines.where("row IS NOT NULL").selectExpr(
        "product_id",
        f"bigint({sign}) AS cart_lines",
        f"cast(zeroifnull({quantity_expr}) AS decimal(38,0)) AS quantity",
        f"cast(zeroifnull({quantity_expr} * row.unit_price) AS decimal(38,2)) AS amount",
    )


def _sum_deltas_by_product(terms: DataFrame) -> DataFrame:
    """Sum deltas per product, dropping products whose measures all sum to zero."""
    measures = ("cart_lines", "quantity", "amount")
    totals = terms.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.where(" or ".join(f"{name} != 0" for name in measures))
