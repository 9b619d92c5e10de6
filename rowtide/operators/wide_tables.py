"""The shop's denormalised tables: products with their brand and category, and purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.types import DecimalType

from rowtide.functions.json_text import string_schema
from rowtide.functions.values import parse_boolean, parse_long, strict_cast
from rowtide.operators.dimensions import get_latest_rows
from rowtide.operators.envelopes import filter_keyed_changes, read_changes
from rowtide.operators.keyed import aggregate
from rowtide.operators.routing import route_changes
from rowtide.runtime.scratch import materialize
from rowtide.schemas import CHANGE_ORDER, CHANGE_ORDER_SCHEMA, DIMENSION_ROW_KEY

MONEY_TYPE = DecimalType(12, 2)

# The *parts* of a purchase are its header row, line items and payments.
PART_KEY = ("source_table", "row_id")
PART_OWNER_SCHEMA = (
    f"source_table string, row_id string, purchase_id string, {CHANGE_ORDER_SCHEMA}"
)
PURCHASE_PART_SCHEMA = (
    f"{PART_OWNER_SCHEMA}, live boolean, product_id string, quantity bigint, "
    "unit_price decimal(12,2), member_id string, status string, amount decimal(12,2)"
)
WIDE_LINE_SCHEMA = (
    "line_id string, purchase_id string, product_id string, quantity bigint, "
    "unit_price decimal(12,2), member_id string, status string, payments bigint, paid decimal(38,2)"
)


def build_wide_products(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join typed products to brand and category names; ``broken`` flags unmatched foreign keys."""
    dimension_rules = rules.where(
        "sink_table IN ('dim_product', 'dim_brand', 'dim_category')"
    )
    latest_rows = materialize(
        get_latest_rows(route_changes(messages, dimension_rules)).select(
            *DIMENSION_ROW_KEY,
            "data.title",
            "data.name",
            "data.brand_id",
            "data.category_id",
            strict_cast("data.price", MONEY_TYPE).alias("price"),
            parse_boolean("data.on_sale").alias("on_sale"),
        )
    )

    def build_name_lookup(dimension: str) -> DataFrame:
        dimension_rows = latest_rows.where(f"sink_table = 'dim_{dimension}'")
        return dimension_rows.selectExpr(
            f"row_key AS {dimension}_key", f"name AS {dimension}_name"
        )

    has_unmatched_key = "brand_id IS DISTINCT FROM brand_key OR category_id IS DISTINCT FROM category_key"
    return (
        latest_rows.where("sink_table = 'dim_product'")
        .join(build_name_lookup("brand"), expr("brand_id = brand_key"), "left")
        .join(build_name_lookup("category"), expr("category_id = category_key"), "left")
        .selectExpr(
            "row_key AS product_id",
            "title",
            "price",
            "on_sale",
            "brand_id",
            "brand_name",
            "category_id",
            "category_name",
            f"{has_unmatched_key} AS broken",
        )
    )


def extract_purchase_parts(messages: DataFrame, database: str) -> DataFrame:
    """Extract purchase, line and payment changes into a common schema with a ``purchase_id``."""
    payload_schema = string_schema(
        "id",
        "purchase_id",
        "product_id",
        "quantity",
        "unit_price",
        "member_id",
        "status",
        "amount",
    )
    tables = ("purchase", "purchase_line", "payment")
    changes = read_changes(
        messages, database=database, tables=tables, data=payload_schema
    )
    return filter_keyed_changes(changes).select(
        "source_table",
        "row_id",
        expr("if(source_table = 'purchase', row_id, data.purchase_id) AS purchase_id"),
        expr("change_type != 'delete' AS live"),
        "data.product_id",
        parse_long("data.quantity").alias("quantity"),
        strict_cast("data.unit_price", MONEY_TYPE).alias("unit_price"),
        "data.member_id",
        "data.status",
        strict_cast("data.amount", MONEY_TYPE).alias("amount"),
        *CHANGE_ORDER,
    )


def assign_parts_to_purchases(
    incoming_parts: DataFrame, owners: DataFrame
) -> DataFrame:
    """Assign incoming parts to purchases, skipping any not newer than their entry in ``owners``.

    A part whose ``purchase_id`` changed also emits a tombstone for its previous purchase.
    """
    change_order = struct(*CHANGE_ORDER)
    previous_owners = owners.select(
        *PART_KEY, expr("purchase_id AS former_id"), change_order.alias("known_at")
    )
    assignments_expr = """stack(2,
        purchase_id, live,
        nullif(former_id, purchase_id), false) AS (purchase_id, live)"""
    return (
        incoming_parts.join(previous_owners, list(PART_KEY), "left")
        .where(isnull("known_at") | (change_order > col("known_at")))
        .selectExpr(
            *incoming_parts.drop("purchase_id", "live").columns, assignments_expr
        )
        .where("purchase_id IS NOT NULL")
    )


def build_wide_lines(parts: DataFrame) -> DataFrame:
    """Join each current line to its purchase and payment totals, excluding deleted parts."""
    active_parts = parts.where("live")
    total_paid_expr = (
        "sum(cast(amount AS decimal(28,2))) FILTER (WHERE source_table = 'payment')"
    )
    purchases = aggregate(
        active_parts.where("source_table != 'purchase_line'"),
        ["purchase_id"],
        expr(
            "max(if(source_table = 'purchase', struct(member_id, status), NULL)) AS purchase"
        ),
        expr("count_if(source_table = 'payment') AS payments"),
        expr(f"zeroifnull({total_paid_expr}) AS paid"),
    )
    return (
        active_parts.where("source_table = 'purchase_line'")
        .join(purchases.where("purchase IS NOT NULL"), "purchase_id")
        .selectExpr(
            "row_id AS line_id",
            "purchase_id",
            "product_id",
            "quantity",
            "unit_price",
            "purchase.*",
            "payments",
            "paid",
        )
    )
