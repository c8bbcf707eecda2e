"""Laws that hold whatever the data: lossless routing, counts equal reasons, partitioning independence, and
plans without Python row functions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from duck_compare import normalize
from shelfwise import jobs
from shelfwise.operators.quality import split_rows


def test_rule_counts_equal_reason_occurrences(spark, sf0001):
    tagged = jobs.tag_inventory_failures_job(spark, sf0001)
    names = Counter(n for r in tagged.where("failure_reason != ''").collect() for n in r.failure_reason.split("; "))
    results = {r.rule_name: r.failed_row_count for r in jobs.dq_rule_results_job(spark, sf0001).collect()
               if r.table_name == "inventory_daily"}
    assert len(results) == 11
    assert {k: v for k, v in results.items() if v} == dict(names)


def test_routing_is_lossless(spark, sf0001):
    tagged = jobs.tag_shipment_failures_job(spark, sf0001)
    passed, failed = split_rows(tagged)
    assert passed.count() + failed.count() == tagged.count() == jobs._table(spark, sf0001, "shipments").count()


@pytest.mark.parametrize("name", ["stockout_rate_by_store", "sales_velocity", "supplier_scorecard",
                                  "stockout_episodes", "plan_purchase_orders"])
def test_results_do_not_depend_on_partition_counts(spark, sf0001, name):
    fn = getattr(jobs, f"{name}_job")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    first = normalize(fn(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    second = normalize(fn(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


@pytest.mark.parametrize("name", ["tag_inventory_failures", "low_stock_without_open_order", "derive_products",
                                  "supplier_scorecard", "current_stock_position"])
def test_plans_have_no_python_row_functions(spark, sf0001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approximate_answers_stay_within_their_bounds(spark, sf0001):
    inventory = jobs.curated_inventory(spark, sf0001)
    exact = {(r.store_id, r.year, r.month): r.n for r in inventory.groupBy("store_id", "year", "month").agg(
        F.count_distinct("product_id").alias("n")).collect()}
    approx = {(r.store_id, r.year, r.month): r.active_products
              for r in jobs.approx_active_products_by_store_month_job(spark, sf0001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())

    prices = {}
    for r in inventory.where("price IS NOT NULL AND NOT isnan(price)").select("product_id", "price").collect():
        prices.setdefault(r.product_id, []).append(r.price)
    for r in jobs.approx_price_median_by_product_job(spark, sf0001).collect():
        values = sorted(prices[r.product_id])
        assert r.price_rows == len(values)
        target = -(-len(values) // 2)
        slack = max(1, int(0.01 * len(values)))
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median_price]
        assert any(abs(p - target) <= slack for p in positions)


def test_distinct_first_reference_checks_agree_with_joins(spark, odd):
    from shelfwise.operators.prepare import prepare_inventory, prepare_shipments
    from shelfwise.operators.rulesets import tag_inventory, tag_shipments
    stores, products, suppliers = (jobs._table(spark, odd, n) for n in ("stores", "products", "suppliers"))
    typed = prepare_inventory(jobs._table(spark, odd, "inventory_daily"), "r", jobs.RUN_TIME)
    assert normalize(tag_inventory(typed, stores, products).collect()) == normalize(
        tag_inventory(typed, stores, products, distinct_first=True).collect())
    orders = jobs.curated_orders(spark, odd)
    ships = prepare_shipments(jobs._table(spark, odd, "shipments"), "r", jobs.RUN_TIME)
    assert normalize(tag_shipments(ships, orders, stores, products, suppliers).collect()) == normalize(
        tag_shipments(ships, orders, stores, products, suppliers, distinct_first=True).collect())
