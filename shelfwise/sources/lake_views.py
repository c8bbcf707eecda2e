"""The lake's 15 views as stored SQL over its declared tables, for dashboards and later sessions.

Temporary views end with the session that made them. These are kept by the catalog, so any session that shares it can
query them by name without declaring anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import NUMBER_TEXT
from shelfwise.sources.catalog import DQ_DB, LAKE_DB, recover_partitions, register_tables
from shelfwise.sources.lake import LakeZones

STOCKOUTS = """
    SELECT {key}, count(*) AS total_records, count_if(stockout_flag) AS stockout_records,
           count_if(stockout_flag) / count(*) AS stockout_rate
    FROM {lake}.inventory_daily GROUP BY {key}"""

VIEWS = {
    "inventory_health": """
    SELECT event_date, store_id, product_id, category, region, inventory_on_hand, units_sold, available_stock, stockout_flag,
           price, inventory_on_hand * price AS estimated_inventory_value
    FROM {lake}.inventory_daily""",
    "stockout_rate_by_store": STOCKOUTS.replace("{key}", "store_id"),
    "stockout_rate_by_category": STOCKOUTS.replace("{key}", "category"),
    "products_below_reorder_threshold": r"""
    WITH settings AS (
      SELECT DISTINCT product_id, CASE WHEN reorder_level RLIKE r'{number}' THEN try_cast(reorder_level AS DOUBLE) END AS reorder_level,
             CASE WHEN reorder_quantity RLIKE r'{number}' THEN try_cast(reorder_quantity AS DOUBLE) END AS reorder_quantity
      FROM {lake}.products)
    SELECT event_date, store_id, product_id, category, inventory_on_hand, reorder_level, reorder_quantity,
           reorder_level - inventory_on_hand AS units_below_threshold
    FROM {lake}.inventory_daily JOIN settings USING (product_id) WHERE inventory_on_hand <= reorder_level""",
    "sales_velocity": """
    SELECT product_id, category, avg(units_sold) AS avg_units_sold_per_day, sum(units_sold) AS total_units_sold,
           count(DISTINCT event_date) AS active_days
    FROM {lake}.inventory_daily GROUP BY product_id, category""",
    "inventory_coverage_days": """
    SELECT store_id, product_id, max(inventory_on_hand) AS inventory_on_hand, avg(units_sold) AS avg_units_sold_per_day,
           try_divide(max(inventory_on_hand), avg(units_sold)) AS coverage_days
    FROM {lake}.inventory_daily GROUP BY store_id, product_id""",
    "revenue_at_risk": """
    SELECT store_id, product_id, category, count_if(stockout_flag) AS stockout_days, avg(units_sold) AS avg_units_sold_per_day,
           avg(price) AS avg_price, count_if(stockout_flag) * avg(units_sold) * avg(price) AS estimated_revenue_at_risk
    FROM {lake}.inventory_daily GROUP BY store_id, product_id, category""",
    "supplier_delay_rate": """
    WITH delays AS (
      SELECT supplier_id, count(*) AS total_shipments, count_if(delay_days > 0) AS delayed_shipments, avg(delay_days) AS avg_delay_days
      FROM {lake}.shipments GROUP BY supplier_id)
    SELECT supplier_id, supplier_name, total_shipments, delayed_shipments, avg_delay_days,
           delayed_shipments / total_shipments AS delay_rate
    FROM delays LEFT JOIN (SELECT DISTINCT supplier_id, supplier_name FROM {lake}.suppliers) USING (supplier_id)""",
    "latest_dq_status": """
    WITH checks AS (
      SELECT table_name, checked_at, count(*) AS total_rules, count_if(status = 'PASS') AS passed_rules, count_if(status = 'FAIL') AS failed_rules
      FROM {dq}.dq_rule_results GROUP BY table_name, checked_at)
    SELECT table_name, checked_at AS latest_checked_at, total_rules, passed_rules, failed_rules, passed_rules / total_rules AS quality_score
    FROM checks JOIN (SELECT table_name, max(checked_at) AS checked_at FROM checks GROUP BY table_name) USING (table_name, checked_at)""",
    "failed_rules_by_severity": """
    SELECT table_name, severity, count(*) AS failed_rule_count, sum(failed_row_count) AS total_failed_rows
    FROM {dq}.dq_rule_results WHERE status = 'FAIL' GROUP BY table_name, severity""",
    "quarantine_summary": """
    SELECT table_name, failure_reason, count(*) AS quarantined_rows FROM (
      SELECT table_name, failure_reason FROM {dq}.quarantine_inventory_daily
      UNION ALL SELECT table_name, failure_reason FROM {dq}.quarantine_purchase_orders
      UNION ALL SELECT table_name, failure_reason FROM {dq}.quarantine_shipments)
    GROUP BY table_name, failure_reason""",
    "quality_score_trend": """
    SELECT ingest_run_id, table_name, max(checked_at) AS checked_at, count_if(status = 'PASS') / count(*) AS quality_score,
           count_if(status = 'PASS') AS passed_rules, count_if(status = 'FAIL') AS failed_rules
    FROM {dq}.dq_rule_results GROUP BY ingest_run_id, table_name""",
    "dataset_freshness_status": """
    SELECT table_name, latest_event_date, current_date() AS as_of_date, datediff(current_date(), latest_event_date) AS days_since_latest_data,
           CASE WHEN datediff(current_date(), latest_event_date) <= 2 THEN 'Fresh' ELSE 'Stale' END AS freshness_status
    FROM (SELECT 'inventory_daily' AS table_name, max(event_date) AS latest_event_date FROM {lake}.inventory_daily HAVING count(*) > 0)""",
    "row_count_anomaly": """
    WITH daily AS (SELECT event_date, count(*) AS row_count FROM {lake}.inventory_daily GROUP BY event_date),
         compared AS (SELECT event_date, row_count, (SELECT avg(row_count) FROM daily) AS avg_daily_row_count FROM daily)
    SELECT event_date, row_count, avg_daily_row_count, row_count / avg_daily_row_count AS row_count_ratio,
           CASE WHEN row_count / avg_daily_row_count BETWEEN 0.7 AND 1.3 THEN 'Normal' ELSE 'Possible Anomaly' END AS anomaly_status
    FROM compared""",
    "row_level_quality_summary": """
    SELECT 'inventory_daily' AS table_name, curated_rows, quarantined_rows, curated_rows + quarantined_rows AS total_input_rows,
           try_divide(curated_rows, curated_rows + quarantined_rows) AS row_pass_rate
    FROM (SELECT (SELECT count(*) FROM {lake}.inventory_daily) AS curated_rows,
                 (SELECT count(*) FROM {dq}.quarantine_inventory_daily) AS quarantined_rows)""",
}


def publish_lake_views(spark: SparkSession, zones: LakeZones, lake_db: str = LAKE_DB, dq_db: str = DQ_DB, view_db: str = "default") -> list[str]:
    """Declare the lake's tables and store every view as ``vw_<name>`` in ``view_db``; returns the names.

    A view that exists is replaced, so publishing again after a run only makes new months visible.
    """
    register_tables(spark, zones, lake_db, dq_db)
    recover_partitions(spark, lake_db, dq_db)
    for name, query in VIEWS.items():
        body = query.replace("{lake}", lake_db).replace("{dq}", dq_db).replace("{number}", NUMBER_TEXT)
        spark.sql(f"CREATE OR REPLACE VIEW {view_db}.vw_{name} AS {body}")
    return [f"vw_{name}" for name in VIEWS]


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """view_name and row_count of every view, as this session sees it."""
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count") for name in names])
