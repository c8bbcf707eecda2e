"""Named jobs: each takes a session and the folder holding the raw tables and returns a DataFrame.

Jobs wire raw tables into the operators with the default run parameters below. Jobs that publish zones write
into a fresh folder below the session's shared work root (see ``shelfwise.session``) and return what they
read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audits, derive, faults, feed
from shelfwise.operators.prepare import iso_seconds, prepare_inventory, prepare_purchase_orders
from shelfwise.operators.quality import split_rows, table_scores
from shelfwise.operators.rulesets import declared_inventory_rules, declared_order_rules, declared_product_rules
from shelfwise.plans import csv_batch, forecast, insights, kpis, monitoring, reconciliation, star_schema, views
from shelfwise.plans.pipeline import (
    curated_orders_of, full_etl_run, ingest_inventory_run, ingest_purchase_orders_run,
    ingest_shipments_run, load_batch, load_feed, load_table, quarantine_of, run_rule_results, stored_rule_results,
    stored_table_scores, table_path, tag_batch, tag_inventory_failures, tag_purchase_order_failures, tag_shipment_failures,
)
from shelfwise.plans.release import repair_quarantined_inventory
from shelfwise.schemas import FACTS, INVENTORY, PURCHASE_ORDERS, SHIPMENTS
from shelfwise.session import fresh_folder, materialize
from shelfwise.sources import catalog, lake_views, profile
from shelfwise.sources.lake import LakeZones, export_csv, export_json, write_dq_results

# Default run parameters of the named jobs.
RUN_ID = "run-20260101-0001"
RUN_TIME = datetime(2026, 1, 1, 6, 0, 0, tzinfo=timezone.utc)
AS_OF = date(2026, 1, 1)
SEED = 42
FAULT_RATE = 0.02
FORECAST_FROM = date(2025, 10, 1)


def _zones(spark: SparkSession, job: str) -> LakeZones:
    return LakeZones(fresh_folder(spark, job))


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load_table(spark, base, name)


# --- typing and tagging ----------------------------------------------------------------------------------

def prepare_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare_inventory(_table(spark, base, "inventory_daily"), RUN_ID, RUN_TIME)


def tag_inventory_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return tag_inventory_failures(_table(spark, base, "inventory_daily"), _table(spark, base, "stores"),
                                  _table(spark, base, "products"), RUN_ID, RUN_TIME)


def tag_purchase_order_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return tag_purchase_order_failures(_table(spark, base, "purchase_orders"), _table(spark, base, "stores"),
                                       _table(spark, base, "products"), _table(spark, base, "suppliers"),
                                       RUN_ID, RUN_TIME)


def tag_shipment_failures_job(spark: SparkSession, base: str) -> DataFrame:
    """Shipments checked against the orders this run curates (orders are tagged first)."""
    orders = curated_orders_of(tag_purchase_order_failures_job(spark, base))
    return tag_shipment_failures(_table(spark, base, "shipments"), orders, _table(spark, base, "stores"),
                                 _table(spark, base, "products"), _table(spark, base, "suppliers"),
                                 RUN_ID, RUN_TIME)


# --- curated facts computed in place (no writes), for the views --------------------------------------------

def curated_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Rows that the inventory run curates, computed without publishing."""
    return split_rows(tag_inventory_failures_job(spark, base))[0]


def curated_orders(spark: SparkSession, base: str) -> DataFrame:
    return curated_orders_of(tag_purchase_order_failures_job(spark, base))


def curated_shipments(spark: SparkSession, base: str) -> DataFrame:
    return split_rows(tag_shipment_failures_job(spark, base))[0]


# --- ingestion runs (publish zones, return what was stored) ------------------------------------------------

def ingest_inventory_run_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_inventory_run(spark, _table(spark, base, "inventory_daily"), _table(spark, base, "stores"),
                                _table(spark, base, "products"), _zones(spark, "ingest_inventory"),
                                RUN_ID, RUN_TIME)


def ingest_purchase_orders_run_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_purchase_orders_run(spark, _table(spark, base, "purchase_orders"), _table(spark, base, "stores"),
                                      _table(spark, base, "products"), _table(spark, base, "suppliers"),
                                      _zones(spark, "ingest_orders"), RUN_ID, RUN_TIME)


def ingest_shipments_run_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_shipments_run(spark, _table(spark, base, "shipments"), _table(spark, base, "purchase_orders"),
                                _table(spark, base, "stores"), _table(spark, base, "products"),
                                _table(spark, base, "suppliers"), _zones(spark, "ingest_shipments"),
                                RUN_ID, RUN_TIME)


def full_etl_run_job(spark: SparkSession, base: str) -> DataFrame:
    return full_etl_run(spark, load_batch(spark, base), _zones(spark, "full_etl"), RUN_ID, RUN_TIME)


def dq_rule_results_job(spark: SparkSession, base: str) -> DataFrame:
    """The 24 rule results of one run, stored per run id and read back."""
    zones = _zones(spark, "dq_results")
    tagged = tag_batch(load_batch(spark, base), RUN_ID, RUN_TIME)
    results = materialize(run_rule_results(tagged, RUN_ID, iso_seconds(RUN_TIME)), "rule-results")
    write_dq_results(results, table_scores(results), zones)
    return stored_rule_results(spark, zones, RUN_ID)


def dq_table_scores_job(spark: SparkSession, base: str) -> DataFrame:
    zones = _zones(spark, "dq_scores")
    tagged = tag_batch(load_batch(spark, base), RUN_ID, RUN_TIME)
    results = materialize(run_rule_results(tagged, RUN_ID, iso_seconds(RUN_TIME)), "rule-results")
    write_dq_results(results, table_scores(results), zones)
    return stored_table_scores(spark, zones, RUN_ID)


# --- business views ---------------------------------------------------------------------------------------

def inventory_health_job(spark: SparkSession, base: str) -> DataFrame:
    return views.inventory_health(curated_inventory(spark, base))


def stockout_rate_by_store_job(spark: SparkSession, base: str) -> DataFrame:
    return views.stockout_rate_by_store(curated_inventory(spark, base))


def stockout_rate_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return views.stockout_rate_by_category(curated_inventory(spark, base))


def products_below_reorder_threshold_job(spark: SparkSession, base: str) -> DataFrame:
    return views.products_below_reorder_threshold(curated_inventory(spark, base), _table(spark, base, "products"))


def sales_velocity_job(spark: SparkSession, base: str) -> DataFrame:
    return views.sales_velocity(curated_inventory(spark, base))


def inventory_coverage_days_job(spark: SparkSession, base: str) -> DataFrame:
    return views.inventory_coverage_days(curated_inventory(spark, base))


def revenue_at_risk_job(spark: SparkSession, base: str) -> DataFrame:
    return views.revenue_at_risk(curated_inventory(spark, base))


def supplier_delay_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return views.supplier_delay_rate(curated_shipments(spark, base), _table(spark, base, "suppliers"))


# --- headline measures ------------------------------------------------------------------------------------

def total_stockout_records_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.total_stockout_records(curated_inventory(spark, base))


def average_supplier_delay_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.average_supplier_delay(supplier_delay_rate_job(spark, base))


def products_requiring_replenishment_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.products_requiring_replenishment(products_below_reorder_threshold_job(spark, base))


def average_stockout_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.average_stockout_rate(curated_inventory(spark, base))


def replenishment_priority_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.replenishment_priority(products_below_reorder_threshold_job(spark, base), 20)


def _log(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rule_results_log")


def failed_rules_by_severity_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.failed_rules_by_severity(_log(spark, base))


def failed_rows_by_severity_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.failed_rows_by_severity(failed_rules_by_severity_job(spark, base))


def latest_rule_status_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.latest_rule_status(_log(spark, base))


def latest_dq_status_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.latest_dq_status(_log(spark, base))


def rules_checked_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rules_checked(latest_dq_status_job(spark, base))


def quality_score_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quality_score_trend(_log(spark, base))


def quality_score_change_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quality_score_change(quality_score_trend_job(spark, base))


def _run_quarantines(spark: SparkSession, base: str) -> list[DataFrame]:
    zones = _zones(spark, "quarantine_run")
    full_etl_run(spark, load_batch(spark, base), zones, RUN_ID, RUN_TIME)
    return [quarantine_of(spark, zones, spec) for spec in (INVENTORY, PURCHASE_ORDERS, SHIPMENTS)]


def quarantine_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quarantine_summary(_run_quarantines(spark, base))


def quarantine_by_failure_type_job(spark: SparkSession, base: str) -> DataFrame:
    return kpis.quarantine_by_failure_type(quarantine_summary_job(spark, base))


def dataset_freshness_status_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.dataset_freshness_status(curated_inventory(spark, base), AS_OF)


def row_count_anomaly_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.row_count_anomaly(curated_inventory(spark, base), 0.7, 1.3)


def row_level_quality_summary_job(spark: SparkSession, base: str) -> DataFrame:
    zones = _zones(spark, "row_quality")
    curated = ingest_inventory_run(spark, _table(spark, base, "inventory_daily"), _table(spark, base, "stores"),
                                   _table(spark, base, "products"), zones, RUN_ID, RUN_TIME)
    return monitoring.row_level_quality_summary(curated, quarantine_of(spark, zones, INVENTORY))



# --- further analytics ------------------------------------------------------------------------------------

def stockout_rate_by_store_attributes_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.stockout_rate_by_store_attributes(curated_inventory(spark, base), _table(spark, base, "stores"))


def purchase_order_fill_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.purchase_order_fill(curated_orders(spark, base), curated_shipments(spark, base))


def supplier_scorecard_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.supplier_scorecard(curated_orders(spark, base), curated_shipments(spark, base))


def low_stock_without_open_order_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.low_stock_without_open_order(products_below_reorder_threshold_job(spark, base),
                                                 curated_orders(spark, base))


def forecast_accuracy_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.forecast_accuracy_by_category(curated_inventory(spark, base))


def monthly_store_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.monthly_store_summary(curated_inventory(spark, base))


def revenue_at_risk_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.revenue_at_risk_rollup(revenue_at_risk_job(spark, base), _table(spark, base, "stores"))


def supplier_lead_time_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.supplier_lead_time_drift(_table(spark, base, "suppliers"), curated_orders(spark, base),
                                             curated_shipments(spark, base))


def promotion_lift_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.promotion_lift(curated_inventory(spark, base))


def current_stock_position_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.current_stock_position(curated_inventory(spark, base))


def stockout_episodes_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.stockout_episodes(curated_inventory(spark, base))


def approx_active_products_by_store_month_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.approx_active_products_by_store_month(curated_inventory(spark, base))


def approx_delay_percentiles_by_supplier_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.approx_delay_percentiles_by_supplier(curated_shipments(spark, base))


def approx_price_median_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.approx_price_median_by_product(curated_inventory(spark, base))


# --- declared checks and audits ----------------------------------------------------------------------------

def declared_inventory_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return audits.declared_checks(prepare_inventory_job(spark, base), declared_inventory_rules())


def declared_product_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return audits.declared_checks(_table(spark, base, "products"), declared_product_rules())


def declared_order_checks_job(spark: SparkSession, base: str) -> DataFrame:
    typed = prepare_purchase_orders(_table(spark, base, "purchase_orders"), RUN_ID, RUN_TIME)
    return audits.declared_checks(typed, declared_order_rules())


def product_supplier_check_job(spark: SparkSession, base: str) -> DataFrame:
    return audits.product_supplier_check(_table(spark, base, "products"), _table(spark, base, "suppliers"))


def _raw_six(spark: SparkSession, base: str) -> list[DataFrame]:
    return [_table(spark, base, name) for name in
            ("inventory_daily", "stores", "products", "suppliers", "purchase_orders", "shipments")]


def dataset_integrity_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return audits.dataset_integrity_audit(*_raw_six(spark, base))


def dataset_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the batch's tables and write their profile as a JSON document beside them; return what was written."""
    tables, folder = _raw_six(spark, base), fresh_folder(spark, "batch_profile")
    summary = audits.dataset_summary(*tables)
    export_csv(dict(zip(("inventory_daily", "stores", "products", "suppliers", "purchase_orders", "shipments"), tables)), folder)
    path = f"{folder}/dataset_summary.json"
    export_json(summary, path)
    return spark.read.schema(summary.schema).json(path)


def recompute_delivery_delay_job(spark: SparkSession, base: str) -> DataFrame:
    return derive.recompute_delivery_delay(_table(spark, base, "shipments"), _table(spark, base, "purchase_orders"))


# --- the upstream feed ---------------------------------------------------------------------------------------

def _feed(spark: SparkSession, base: str) -> DataFrame:
    return feed.conform_source_feed(load_feed(spark, base))


def conform_source_feed_job(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base)


def derive_stores_job(spark: SparkSession, base: str) -> DataFrame:
    return derive.derive_stores(_feed(spark, base))


def derive_products_job(spark: SparkSession, base: str) -> DataFrame:
    return derive.derive_products(_feed(spark, base))


def plan_purchase_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return derive.plan_purchase_orders(_feed(spark, base), _table(spark, base, "products"),
                                       _table(spark, base, "suppliers"), SEED, 0.35)


def inject_inventory_faults_job(spark: SparkSession, base: str) -> DataFrame:
    """Corrupt the conformed feed; write clean and corrupted copies side by side and the counts as a summary."""
    out = fresh_folder(spark, "fault_injection")
    clean = _feed(spark, base)
    corrupted, counts = faults.inject_faults(clean, FAULT_RATE, SEED, AS_OF)
    export_csv({"inventory_daily_clean": clean, "inventory_daily_with_bad_records": corrupted}, out)
    export_json(counts.agg(F.map_from_entries(F.collect_list(F.struct("fault_name", "affected_rows")))
                           .alias("fault_counts")), f"{out}/fault_summary.json")
    return counts


# --- star schema and catalog --------------------------------------------------------------------------------

def build_star_schema_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_folder(spark, "star_schema")
    return star_schema.build_star_schema(spark, load_feed(spark, base), _table(spark, base, "products"),
                                         _table(spark, base, "suppliers"), out, SEED, FAULT_RATE, AS_OF)


def register_lake_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the nightly batch into a fresh lake, declare its tables, discover partitions and publish views."""
    zones = _zones(spark, "catalog_lake")
    full_etl_run(spark, load_batch(spark, base), zones, RUN_ID, RUN_TIME)
    tables = catalog.register_tables(spark, zones)
    catalog.recover_partitions(spark)
    published = catalog.register_views(spark, as_of=AS_OF)
    return catalog.catalog_listing(spark, tables, published)


# --- further monitoring and analytics ------------------------------------------------------------------------

def inventory_turnover_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.inventory_turnover_by_category(curated_inventory(spark, base))


def supplier_monthly_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.supplier_monthly_performance(curated_shipments(spark, base))


def supplier_fill_rate_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.supplier_fill_rate_trend(curated_orders(spark, base), curated_shipments(spark, base))


def quarantine_rate_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    tagged = tag_batch(load_batch(spark, base), RUN_ID, RUN_TIME)
    return monitoring.quarantine_rate_by_month(tagged, {name: FACTS[name].partition_columns for name in tagged})


def quarantine_rate_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quarantine_rate_trend(_table(spark, base, "run_counts_log"))


def dq_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.dq_alerts(_log(spark, base), _table(spark, base, "run_counts_log"))


def stock_movement_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return reconciliation.stock_movement_reconciliation(curated_inventory(spark, base), curated_shipments(spark, base))


def forecast_daily_demand_job(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_daily_demand(curated_inventory(spark, base), FORECAST_FROM)


# --- publishing and loading ----------------------------------------------------------------------------------

def publish_lake_views_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the nightly batch into a fresh lake, store its views in the catalog and count them from a later session."""
    zones = _zones(spark, "published_lake")
    full_etl_run(spark, load_batch(spark, base), zones, RUN_ID, RUN_TIME)
    names = lake_views.publish_lake_views(spark, zones)
    return lake_views.view_row_counts(spark.newSession(), names)


def csv_batch_etl_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the batch as CSV files, then load it with the corrupted and with the clean inventory."""
    folder = fresh_folder(spark, "csv_exports")
    csv_batch.export_csv_batch(load_batch(spark, base), folder, RUN_ID, RUN_TIME)
    bad, clean = (csv_batch.csv_batch_etl(spark, folder, flag, _zones(spark, "csv_etl"), RUN_ID, RUN_TIME) for flag in (True, False))
    return bad.unionByName(clean)


def crawl_raw_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Register the raw tables as they are stored and profile all their columns."""
    paths = {name: table_path(spark, base, name) for name in
             ("inventory_daily", "source_feed", "stores", "products", "suppliers", "purchase_orders", "shipments")}
    tables = profile.register_raw_tables(spark, paths)
    return profile.profile_columns({name: spark.table(table) for name, table in tables.items()})


def repair_quarantined_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the inventory, then mend and release what can be mended."""
    zones, dims = _zones(spark, "repair"), [_table(spark, base, "stores"), _table(spark, base, "products")]
    ingest_inventory_run(spark, _table(spark, base, "inventory_daily"), *dims, zones, RUN_ID, RUN_TIME)
    return repair_quarantined_inventory(spark, zones, *dims, RUN_ID, RUN_TIME)


def product_abc_classes_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.product_abc_classes(curated_inventory(spark, base))


def stockout_causes_job(spark: SparkSession, base: str) -> DataFrame:
    return insights.stockout_causes(stockout_episodes_job(spark, base), curated_orders(spark, base), curated_shipments(spark, base))
