"""Staging, intermediate and fact models for the order mart, using exact decimal arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
)

from martlet.functions.labels import first_matching_label
from martlet.functions.numbers import negative_discount_amount, money
from martlet.functions.text import surrogate_key

ORDER_COLUMNS = (
    "order_key",
    "customer_key",
    "status_code",
    "total_price",
    "order_date",
)
AMOUNT_COLUMNS = ("gross_item_sales_amount", "item_discount_amount")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Stage orders with business column names."""
    return orders.select(
        col("o_orderkey").alias("order_key"),
        col("o_custkey").alias("customer_key"),
        col("o_orderstatus").alias("status_code"),
        money(col("o_totalprice")).alias("total_price"),
        col("o_orderdate").cast("date").alias("order_date"),
    )


def stg_line_items(lineitem: DataFrame) -> DataFrame:
    """Stage line items with business column names. Duplicates are kept and share a surrogate key."""
    return lineitem.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        col("l_orderkey").alias("order_key"),
        col("l_partkey").alias("part_key"),
        col("l_linenumber").alias("line_number"),
        money(col("l_quantity")).alias("quantity"),
        money(col("l_extendedprice")).alias("extended_price"),
        money(col("l_discount")).alias("discount_percentage"),
        money(col("l_tax")).alias("tax_rate"),
    )


def order_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join staged line items to orders, adding customer, order date and discount amount."""
    discount = negative_discount_amount(
        col("extended_price"), col("discount_percentage")
    )
    return lines.join(orders, "order_key").select(
        "order_item_key",
        "part_key",
        "line_number",
        "extended_price",
        "order_key",
        "customer_key",
        "order_date",
        discount.alias("item_discount_amount"),
    )


def order_items_summary(items: DataFrame) -> DataFrame:
    """Sum line item prices and discounts per order. Both are already rounded to cents."""
    return items.groupBy("order_key").agg(
        F.sum("extended_price").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").alias("item_discount_amount"),
    )


def fct_orders(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Build the order fact table: staged orders that have line items, with their amount totals."""
    return orders.join(summary, "order_key").select(*ORDER_COLUMNS, *AMOUNT_COLUMNS)


def fct_orders_from_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build ``fct_orders`` without ``order_items`` by aggregating lines before a single join."""
    discount = negative_discount_amount(
        col("extended_price"), col("discount_percentage")
    )
    summary = order_items_summary(lines.withColumn("item_discount_amount", discount))
    return fct_orders(orders, summary)


def build_batch_fact(orders: DataFrame, lines: DataFrame, batch_id: str) -> DataFrame:
    """Build the fact rows for one batch of line items, recording its amounts in ``batches``."""
    contribution = struct(lit(batch_id).alias("batch"), *AMOUNT_COLUMNS)
    return fct_orders_from_lines(orders, lines).withColumn(
        "batches", array(contribution)
    )


def merge_batch_fact(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the orders in ``new``, merged with other batches' contributions from ``stored``.

    ``new`` is the output of ``build_batch_fact``. The merge is idempotent: a replayed batch replaces
    its own contribution. Decimal sums are exact, so the result matches a full rebuild.
    """
    stored_batches = stored.select("order_key", col("batches").alias("earlier"))
    other_batches = F.filter(
        "earlier", lambda entry: entry["batch"] != col("batches")[0]["batch"]
    )
    merged = new.join(stored_batches, "order_key", "left").withColumn(
        "batches", concat(coalesce(other_batches, array()), "batches")
    )

    def sum_across_batches(name: str) -> Column:
        data_type = new.schema[name].dataType
        return aggregate(
            col("batches")[name],
            lit(None).cast(data_type),
            lambda acc, amount: coalesce(acc + amount, acc, amount).cast(data_type),
        )

    return merged.withColumns(
        {name: sum_across_batches(name) for name in AMOUNT_COLUMNS}
    ).drop("earlier")


def merge_action(initial_batch_id: str) -> Column:
    """Label each order as inserted, updated or unchanged relative to the initial batch."""
    batch_ids = col("batches.batch")
    actions = {
        "inserted": ~array_contains(batch_ids, initial_batch_id),
        "unchanged": size(batch_ids) == 1,
    }
    return first_matching_label(actions, "updated")
