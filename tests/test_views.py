"""Views and measures on hand-computed inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import insights, kpis, monitoring, views

ITEM = [  # one store-product on three days: (day, on hand, sold, price, stockout)
    (date(2024, 1, 1), 10.0, 4.0, 2.0, False),
    (date(2024, 1, 2), 4.0, 4.0, 3.0, True),
    (date(2024, 1, 3), 6.0, 1.0, 4.0, False),
]


@pytest.fixture()
def inventory(spark):
    rows = [(d, "S1", "P1", "Toys", "West", oh, sold, oh - sold, so, price, d.year, d.month)
            for d, oh, sold, price, so in ITEM]
    return spark.createDataFrame(rows, "event_date date, store_id string, product_id string, category string, "
                                       "region string, inventory_on_hand double, units_sold double, "
                                       "available_stock double, stockout_flag boolean, price double, "
                                       "year int, month int")


def test_stockout_rate_and_velocity(inventory):
    rate = views.stockout_rate_by_store(inventory).first()
    assert (rate.total_records, rate.stockout_records) == (3, 1)
    assert rate.stockout_rate == pytest.approx(1 / 3)
    vel = views.sales_velocity(inventory).first()
    assert (vel.avg_units_sold_per_day, vel.total_units_sold, vel.active_days) == (3.0, 9.0, 3)


def test_coverage_and_revenue_at_risk(inventory):
    cov = views.inventory_coverage_days(inventory).first()
    assert cov.coverage_days == pytest.approx(10 / 3)
    rar = views.revenue_at_risk(inventory).first()
    assert rar.estimated_revenue_at_risk == pytest.approx(1 * 3.0 * 3.0)


def test_below_threshold_counts_repeated_product_rows_once(spark, inventory):
    products = spark.createDataFrame([("P1", "6", "12"), ("P1", "6", "12"), ("P2", "1", "1")],
                                     "product_id string, reorder_level string, reorder_quantity string")
    low = views.products_below_reorder_threshold(inventory, products).orderBy("event_date").collect()
    assert [r.units_below_threshold for r in low] == [2.0, 0.0]


def test_supplier_delay_rate(spark):
    shipments = spark.createDataFrame([("SUP1", 0.0), ("SUP1", 2.0), ("SUP1", None), ("SUP1", 4.0)],
                                      "supplier_id string, delay_days double")
    suppliers = spark.createDataFrame([("SUP1", "Acme")], "supplier_id string, supplier_name string")
    r = views.supplier_delay_rate(shipments, suppliers).first()
    assert (r.total_shipments, r.delayed_shipments, r.avg_delay_days, r.delay_rate) == (4, 2, 2.0, 0.5)


@pytest.mark.parametrize("latest,status", [(date(2026, 2, 15), "Fresh"), (date(2025, 12, 30), "Fresh"),
                                           (date(2025, 12, 29), "Stale")])
def test_freshness(spark, latest, status):
    df = spark.createDataFrame([(latest,)], "event_date date")
    assert monitoring.dataset_freshness_status(df, date(2026, 1, 1)).first().freshness_status == status


def test_freshness_of_empty_table_has_no_row(spark):
    df = spark.createDataFrame([], "event_date date")
    assert monitoring.dataset_freshness_status(df, date(2026, 1, 1)).count() == 0


@pytest.mark.parametrize("counts,flags", [((7, 10, 13), ["Normal"] * 3),
                                          ((6, 10, 14), ["Possible Anomaly", "Normal", "Possible Anomaly"])])
def test_row_count_anomaly(spark, counts, flags):
    rows = [(date(2024, 1, i + 1),) for i, n in enumerate(counts) for _ in range(n)]
    out = monitoring.row_count_anomaly(spark.createDataFrame(rows, "event_date date")).orderBy("event_date")
    assert [r.anomaly_status for r in out.collect()] == flags


def test_latest_rule_status_prefers_fail_on_ties(spark):
    log = spark.createDataFrame([
        ("r1", "inventory_daily", "price_positive", "PASS", 0, "2024-01-01T00:00:00Z"),
        ("r2", "inventory_daily", "price_positive", "FAIL", 3, "2024-01-02T00:00:00Z"),
        ("r3", "inventory_daily", "price_positive", "PASS", 0, "2024-01-02T00:00:00Z"),
    ], "ingest_run_id string, table_name string, rule_name string, status string, failed_row_count long, "
       "checked_at string")
    r = kpis.latest_rule_status(log).first()
    assert (r.latest_checked_at, r.status, r.failed_row_count) == ("2024-01-02T00:00:00Z", "FAIL", 3)


def test_latest_dq_status_merges_runs_of_one_second(spark):
    log = spark.createDataFrame([
        ("a", "shipments", "x", "PASS", "2024-01-02T00:00:00Z"),
        ("b", "shipments", "y", "FAIL", "2024-01-02T00:00:00Z"),
        ("c", "shipments", "z", "FAIL", "2024-01-01T00:00:00Z"),
    ], "ingest_run_id string, table_name string, rule_name string, status string, checked_at string")
    r = monitoring.latest_dq_status(log).first()
    assert (r.total_rules, r.passed_rules, r.failed_rules, r.quality_score) == (2, 1, 1, 0.5)


def test_stockout_episodes_break_on_gaps(spark):
    days = [1, 2, 3, 5, 6, 9]
    rows = [(date(2024, 1, d), "S1", "P1", True, float(d)) for d in days]
    df = spark.createDataFrame(rows, "event_date date, store_id string, product_id string, "
                                     "stockout_flag boolean, units_sold double")
    out = insights.stockout_episodes(df).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.stockout_days) for r in out] == [(1, 3, 3), (5, 6, 2), (9, 9, 1)]
    assert out[0].lost_units_estimate == 6.0


def test_low_stock_without_open_order_matches_brute_force(spark):
    below = spark.createDataFrame(
        [(date(2024, 1, d), "S1", "P1", "Toys", 1.0, 5.0, 9.0, 4.0) for d in range(1, 21)],
        "event_date date, store_id string, product_id string, category string, inventory_on_hand double, "
        "reorder_level double, reorder_quantity double, units_below_threshold double")
    orders = spark.createDataFrame([
        (date(2024, 1, 3), date(2024, 1, 6), "Open"),
        (date(2024, 1, 4), date(2024, 1, 5), "Open"),
        (date(2024, 1, 10), date(2024, 1, 14), "Cancelled"),
        (date(2024, 1, 12), date(2024, 1, 12), "Received"),
        (date(2024, 1, 12), date(2024, 1, 15), "Cancelled"),
    ], "order_date date, expected_delivery_date date, status string").withColumns(
        {"store_id": F.lit("S1"), "product_id": F.lit("P1")})
    got = {r.event_date.day: r.days_since_last_order
           for r in insights.low_stock_without_open_order(below, orders).collect()}
    expected = {}
    order_rows = orders.collect()
    for d in range(1, 21):
        day = date(2024, 1, d)
        covered = any(o.status != "Cancelled" and o.order_date <= day <= o.expected_delivery_date
                      for o in order_rows)
        if not covered:
            prior = [o.order_date for o in order_rows if o.order_date <= day]
            expected[d] = (day - max(prior)).days if prior else None
    assert got == expected


def test_rollup_levels(spark):
    rar = spark.createDataFrame([("S1", "P1", "Toys", 2, 10.0), ("S1", "P2", None, 1, None),
                                 ("S2", "P1", "Toys", 1, 5.0)],
                                "store_id string, product_id string, category string, stockout_days long, "
                                "estimated_revenue_at_risk double")
    stores = spark.createDataFrame([("S1", "West"), ("S1", "West"), ("S2", None)], "store_id string, region string")
    out = {(r.grouping_level, r.region, r.category): (r.items, r.revenue_at_risk)
           for r in insights.revenue_at_risk_rollup(rar, stores).collect()}
    assert out[(2, None, None)] == (3, 15.0)
    assert out[(1, "West", None)] == (2, 10.0)
    assert out[(0, "West", None)] == (1, None)
    assert out[(1, None, None)] == (1, 5.0)
