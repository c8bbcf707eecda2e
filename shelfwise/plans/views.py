"""Business views over curated facts.

Every view is a function from DataFrames to a DataFrame; the catalog module publishes them by name for ad hoc
SQL. Grouped views aggregate before any join (partial aggregation on the map side), and dimension joins
reduce the dimension to the distinct columns they need, so a fact row is never multiplied by a repeated
dimension row unless the view's definition says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_number, safe_ratio


def _stockout_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("stockout_flag")).alias("stockout_records"),
    ).select(*keys, "total_records", "stockout_records",
             safe_ratio(F.col("stockout_records"), F.col("total_records")).alias("stockout_rate"))


def inventory_health(inventory: DataFrame) -> DataFrame:
    """Every curated day with its stock state and estimated inventory value (on hand times price)."""
    return inventory.select(
        "event_date", "store_id", "product_id", "category", "region", "inventory_on_hand", "units_sold",
        "available_stock", "stockout_flag", "price",
        (F.col("inventory_on_hand") * F.col("price")).alias("estimated_inventory_value"),
    )


def stockout_rate_by_store(inventory: DataFrame) -> DataFrame:
    return _stockout_counts(inventory, "store_id")


def stockout_rate_by_category(inventory: DataFrame) -> DataFrame:
    """Per category text as reported on the row (case and trailing spaces make separate groups)."""
    return _stockout_counts(inventory, "category")


def reorder_settings(products: DataFrame) -> DataFrame:
    """Distinct (product, reorder level, reorder quantity) with the text read as numbers."""
    return products.select(
        "product_id",
        parse_number("reorder_level").alias("reorder_level"),
        parse_number("reorder_quantity").alias("reorder_quantity"),
    ).distinct()


def products_below_reorder_threshold(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Days with on hand at or below the product's reorder level, with the shortfall."""
    settings = reorder_settings(products)
    joined = inventory.select("event_date", "store_id", "product_id", "category", "inventory_on_hand").join(
        settings, "product_id", "inner")
    low = joined.where(F.col("inventory_on_hand") <= F.col("reorder_level"))
    return low.select(
        "event_date", "store_id", "product_id", "category", "inventory_on_hand", "reorder_level",
        "reorder_quantity",
        (F.col("reorder_level") - F.col("inventory_on_hand")).alias("units_below_threshold"),
    )


def sales_velocity(inventory: DataFrame) -> DataFrame:
    """Per product and reported category; one row is one store-day, so 'per day' is per store-day."""
    return inventory.groupBy("product_id", "category").agg(
        F.avg("units_sold").alias("avg_units_sold_per_day"),
        F.sum("units_sold").alias("total_units_sold"),
        F.count_distinct("event_date").alias("active_days"),
    )


def inventory_coverage_days(inventory: DataFrame) -> DataFrame:
    """Peak on hand over mean daily sales per store and product."""
    agg = inventory.groupBy("store_id", "product_id").agg(
        F.max("inventory_on_hand").alias("inventory_on_hand"),
        F.avg("units_sold").alias("avg_units_sold_per_day"),
    )
    return agg.withColumn("coverage_days", safe_ratio(F.col("inventory_on_hand"), F.col("avg_units_sold_per_day")))


def revenue_at_risk(inventory: DataFrame) -> DataFrame:
    """Stockout days times mean daily sales times mean price; means cover all days of the group."""
    agg = inventory.groupBy("store_id", "product_id", "category").agg(
        F.count_if(F.col("stockout_flag")).alias("stockout_days"),
        F.avg("units_sold").alias("avg_units_sold_per_day"),
        F.avg("price").alias("avg_price"),
    )
    return agg.withColumn(
        "estimated_revenue_at_risk",
        F.col("stockout_days") * F.col("avg_units_sold_per_day") * F.col("avg_price"),
    )


def supplier_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", "supplier_name").distinct()


def supplier_delay_rate(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier and name: shipments, late ones (stored delay above 0), mean delay and delay rate.

    Shipments are aggregated per supplier first; only the small aggregate meets the supplier dimension.
    """
    per_supplier = shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("delay_days") > 0).alias("delayed_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
    )
    named = per_supplier.join(supplier_names(suppliers), "supplier_id", "left")
    return named.select(
        "supplier_id", "supplier_name", "total_shipments", "delayed_shipments", "avg_delay_days",
        safe_ratio(F.col("delayed_shipments"), F.col("total_shipments")).alias("delay_rate"),
    )
