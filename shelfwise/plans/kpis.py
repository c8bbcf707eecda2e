"""Headline dashboard measures, each one small aggregate over a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import safe_ratio


def total_stockout_records(inventory: DataFrame) -> DataFrame:
    return inventory.agg(F.count_if(F.col("stockout_flag")).cast("long").alias("stockout_records"))


def average_supplier_delay(delay_rates: DataFrame) -> DataFrame:
    """Mean across supplier rows (each weighing the same) of delay rate and mean delay days."""
    agg = delay_rates.agg(F.avg("delay_rate").alias("avg_delay_rate"),
                          F.avg("avg_delay_days").alias("avg_delay_days"))
    return agg.select("avg_delay_rate", (F.col("avg_delay_rate") * 100).alias("avg_delay_rate_pct"),
                      "avg_delay_days")


def products_requiring_replenishment(below_threshold: DataFrame) -> DataFrame:
    return below_threshold.agg(F.count_distinct("product_id").cast("long").alias("product_count"))


def average_stockout_rate(inventory: DataFrame) -> DataFrame:
    """Stockout rows over all rows (a ratio of sums); NULL without rows."""
    agg = inventory.agg(F.count_if(F.col("stockout_flag")).alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(safe_ratio(F.col("s"), F.col("n")).alias("stockout_rate"))


def priority_order() -> list:
    return [
        F.col("units_below_threshold").desc(), F.col("event_date").desc(), F.col("store_id").asc(),
        F.col("product_id").asc(), F.col("reorder_level").asc(), F.col("reorder_quantity").asc(),
    ]


def replenishment_priority(below_threshold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest shortfalls, newest day next; a top-k (each task keeps its best n) plus a rank."""
    top = below_threshold.orderBy(*priority_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*priority_order())).cast("int"))
    return ranked.select("rank", "event_date", "store_id", "product_id", "category", "inventory_on_hand",
                         "reorder_level", "reorder_quantity", "units_below_threshold")


def failed_rows_by_severity(failed_by_table: DataFrame) -> DataFrame:
    return failed_by_table.groupBy("severity").agg(
        F.sum("failed_rule_count").cast("long").alias("failed_rule_count"),
        F.sum("total_failed_rows").cast("long").alias("total_failed_rows"),
    )


def latest_rule_status(results: DataFrame) -> DataFrame:
    """Newest status of every (table, rule); at a tie in time FAIL wins and the largest count is kept."""
    latest = results.groupBy("table_name", "rule_name").agg(
        F.max(F.struct("checked_at", (F.col("status") == "FAIL").alias("is_fail"), "failed_row_count",
                       "status")).alias("s"))
    return latest.select(
        "table_name", "rule_name",
        F.col("s.checked_at").alias("latest_checked_at"),
        F.when(F.col("s.is_fail"), "FAIL").otherwise(F.col("s.status")).alias("status"),
        F.col("s.failed_row_count").cast("long").alias("failed_row_count"),
    )


def quarantine_by_failure_type(summary: DataFrame) -> DataFrame:
    return summary.groupBy("failure_reason").agg(F.sum("quarantined_rows").cast("long").alias("quarantined_rows"))


def rules_checked(latest_status: DataFrame) -> DataFrame:
    return latest_status.agg(F.coalesce(F.sum("total_rules"), F.lit(0)).cast("long").alias("rules_checked"))
