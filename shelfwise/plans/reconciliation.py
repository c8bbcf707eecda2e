"""Explain changes in stock by sales and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_movement_reconciliation(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """Stock on hand against the previous report's stock plus what was delivered since.

    One row per report that has an earlier one of the same store and product. Deliveries are summed per day first; each
    day then belongs to the next report on or after it, so every shipment counts once and a NaN quantity spoils one row.
    """
    reports = inventory.select("store_id", "product_id", F.col("event_date").alias("day"), F.struct(
        "inventory_on_hand", "available_stock").alias("report"), F.lit(None).cast("double").alias("received"))
    deliveries = shipments.where("received_date IS NOT NULL").groupBy("store_id", "product_id", F.col("received_date").alias("day")).agg(
        F.sum("quantity_received").alias("received"))
    both = reports.unionByName(deliveries, allowMissingColumns=True)

    stock = Window.partitionBy("store_id", "product_id")
    from_here = stock.orderBy(F.unix_date("day")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_report = F.min(F.when(F.col("report").isNotNull(), F.col("day"))).over(from_here)
    periods = both.withColumn("event_date", next_report).where("event_date IS NOT NULL").groupBy("store_id", "product_id", "event_date").agg(
        F.first("report", ignorenulls=True).alias("report"), F.coalesce(F.sum("received"), F.lit(0.0)).alias("received_units"))

    in_order = stock.orderBy("event_date")
    chained = periods.withColumns({
        "previous_event_date": F.lag("event_date").over(in_order),
        "previous_available_stock": F.lag("report.available_stock").over(in_order)}).where("previous_event_date IS NOT NULL")
    expected = F.col("previous_available_stock") + F.col("received_units")
    return chained.select(
        "event_date", "store_id", "product_id", "previous_event_date", "previous_available_stock", "received_units",
        F.col("report.inventory_on_hand").alias("inventory_on_hand"), expected.alias("expected_on_hand"),
        (F.col("report.inventory_on_hand") - expected).alias("unexplained_units"))
