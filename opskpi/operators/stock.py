"""Stock on hand per company and the quantity shipped since the month start.

Both are sides of inventory turnover. Stock is summed per item first and per
company after the ownership join, so the join sees one row per item. Line
quantities are a conditional `max` per line and snapshot; the month-to-date
shipment is the difference of that cumulative counter between two snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.operators.skew import hot_keys, salted_join


def item_stock(item: DataFrame) -> DataFrame:
    """(date, item_id, stock): every item row adds, null or NaN adding 0."""
    return item.groupBy("date", "item_id").agg(
        F.sum(F.coalesce(F.col("item_quantity"), F.lit(0.0))).alias("stock")
    )


def company_stock(item: DataFrame, ownership: DataFrame) -> DataFrame:
    """(date, company_id, stock, item_count) over the items each company owns."""
    owners = ownership.filter(F.col("company_id").isNotNull()).select("date", "item_id", "company_id")
    return (
        item_stock(item)
        .hint("merge")  # never gathered in the driver, like the joins behind `ownership`
        .join(owners, ["date", "item_id"], "inner")
        .groupBy("date", "company_id")
        .agg(F.sum("stock").alias("stock"), F.count("*").alias("item_count"))
    )


def line_quantities(logistics_item: DataFrame, ownership: DataFrame, hot_items: list | None = None) -> DataFrame:
    """(date, company_id, logistics_item_id, quantity) for lines whose item has an owner.

    quantity is the largest cumulative count among the line's rows that day
    (null as 0). Lines are attributed to their item's owner; the join on
    item_id is salted because one item can sit on a large share of lines.
    The result is dealt by company and line, so that dates can be compared without another shuffle.
    """
    per_line = logistics_item.select("date", "logistics_item_id", "item_id", F.col("logistics_processed_quantity").alias("quantity"))
    owners = ownership.filter(F.col("company_id").isNotNull()).select("date", "item_id", "company_id")
    if hot_items is None:
        hot_items = hot_keys(logistics_item, "item_id")
    joined = salted_join(
        per_line, owners, ["date", "item_id"], "inner", hot_on="item_id", spread_by="logistics_item_id", hot=hot_items
    )
    dealt = joined.select("date", "company_id", "logistics_item_id", "quantity").repartition("company_id", "logistics_item_id")
    return dealt.groupBy("date", "company_id", "logistics_item_id").agg(
        F.coalesce(F.max("quantity"), F.lit(0.0)).alias("quantity")
    )


def line_shipped_quantity(lines: DataFrame) -> DataFrame:
    """Shipped since the month start per line at T: max(0, quantity at T - quantity at M0).

    `lines` carries target_date, role (T or M0), company_id, logistics_item_id and quantity.
    """
    def at(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("quantity")))

    return (
        lines.groupBy("target_date", "company_id", "logistics_item_id")
        .agg(at("T").alias("quantity_t"), F.coalesce(at("M0"), F.lit(0.0)).alias("quantity_m0"))
        .filter(F.col("quantity_t").isNotNull())
        .withColumn("shipped", F.greatest(F.col("quantity_t") - F.col("quantity_m0"), F.lit(0.0)))
    )
