"""Conforming the upstream feed, dimension derivation, order planning and fault injection."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import derive, faults, feed
from shelfwise.operators.sequence import assign_sequence_ids


def test_header_normalising_and_aliases(spark):
    df = spark.createDataFrame([("2024-01-01", " S1\t", "P1", "toys", " West", "5", "2", "1", "2", "1.5", "0", "Yes",
                                 "sunny")],
                               "`Date` string, `Store ID` string, `Product-ID` string, Category string, "
                               "Region string, `Inventory Level` string, `Units Sold` string, "
                               "`Units Ordered` string, `Demand Forecast` string, Price string, Discount string, "
                               "`Holiday/Promotion` string, Weather string")
    out = feed.conform_source_feed(df)
    assert out.columns == ["event_date", "store_id", "product_id", "category", "region", "inventory_on_hand",
                           "units_sold", "units_ordered", "demand_forecast", "price", "discount",
                           "promotion_flag", "available_stock", "stockout_flag"]
    row = out.first()
    assert (row.event_date, row.store_id, row.region, row.promotion_flag) == (date(2024, 1, 1), "S1", "West", True)
    assert (row.available_stock, row.stockout_flag) == (3.0, False)


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("2024-01-01", "S1")], "date string, store_id string")
    with pytest.raises(feed.FeedSchemaError, match="missing=.*product_id"):
        feed.conform_source_feed(df)


def test_feeds_merge_by_their_own_headers(spark):
    values = ("2024-01-01", "S1", "P1", "toys", "West", "5", "2", "1", "2", "1.5", "0", "yes")
    one = spark.createDataFrame([values], list(feed.REQUIRED_FEED_COLUMNS))
    two = one.withColumnsRenamed({"event_date": "Date", "inventory_on_hand": "INVENTORY level", "promotion_flag": "Promo"})
    two = two.select(*reversed(two.columns), F.lit("x").alias("note"))
    rows = feed.merge_source_feeds([one, two]).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].inventory_on_hand == 5.0
    with pytest.raises(feed.FeedSchemaError, match="feed 1: .*required=.*available=.*missing=.*price"):
        feed.merge_source_feeds([one, two.drop("price")])


def test_feed_without_parseable_dates_is_rejected(spark):
    cols = ", ".join(f"{c} string" for c in feed.REQUIRED_FEED_COLUMNS)
    df = spark.createDataFrame([tuple(["not a date"] + ["1"] * 11)], cols)
    with pytest.raises(feed.FeedSchemaError):
        feed.conform_source_feed(df)


def test_mode_region_ties_go_alphabetical(spark):
    df = spark.createDataFrame([("S1", r) for r in ("West", "East", "West", "East")] + [("S2", None)],
                               "store_id string, region string")
    out = {r.store_id: r.region for r in derive.derive_stores(df).collect()}
    assert out == {"S1": "East", "S2": None}


@pytest.mark.parametrize("sales,level,quantity", [([0.0], 10, 15), ([1.5], 11, 21), ([None], 10, 15)])
def test_reorder_policy(spark, sales, level, quantity):
    rows = [(date(2024, 1, 1), "S1", "P1", "Toys", 1.0, s) for s in sales]
    df = spark.createDataFrame(rows, "event_date date, store_id string, product_id string, category string, "
                                     "price double, units_sold double")
    r = derive.derive_products(df).first()
    assert (r.reorder_level, r.reorder_quantity) == (level, quantity)


def test_median_price_rounds_half_to_even(spark):
    rows = [(date(2024, 1, d), "S1", "P1", "Toys", p, 1.0) for d, p in ((1, 1.015), (2, 1.015), (3, float("nan")))]
    df = spark.createDataFrame(rows, "event_date date, store_id string, product_id string, category string, "
                                     "price double, units_sold double")
    assert derive.derive_products(df).first().unit_price == 1.01


def test_sequence_ids_are_gap_free_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    for parts in (1, 3, 17):
        out = assign_sequence_ids(df, ["k"], "seq", partitions=parts).orderBy("k").collect()
        assert [r.seq for r in out] == list(range(1, 5001))


def test_plan_orders_takes_exact_share_deterministically(spark):
    feed_rows = [(date(2024, 1, 1 + d % 28), f"S{d % 7}", "P1", 1.0) for d in range(200)]
    conformed = spark.createDataFrame(feed_rows, "event_date date, store_id string, product_id string, "
                                                 "inventory_on_hand double")
    products = spark.createDataFrame([("P1", "5", "9", "SUP1")],
                                     "product_id string, reorder_level string, reorder_quantity string, "
                                     "supplier_id string")
    suppliers = spark.createDataFrame([("SUP1", " 7 ")], "supplier_id string, lead_time_days string")
    candidates = conformed.select("event_date", "store_id", "product_id").distinct().count()
    first = derive.plan_purchase_orders(conformed, products, suppliers, seed=7).orderBy("po_id").collect()
    second = derive.plan_purchase_orders(conformed.repartition(5), products, suppliers, seed=7).orderBy(
        "po_id").collect()
    assert len(first) == round(0.35 * candidates)
    assert first == second
    assert [r.po_id for r in first] == [f"PO{i:08d}" for i in range(1, len(first) + 1)]
    assert all((r.expected_delivery_date - r.order_date).days == 7 and r.order_qty == 9 for r in first)
    keys = [(r.order_date, r.store_id, r.product_id) for r in first]
    assert keys == sorted(keys)


def test_fault_injection_counts(spark):
    rows = [(date(2024, 1, 1 + i % 28), f"S{i % 13}", f"P{i}", "Toys", "West", float(i % 9), 1.0, 1.0, 1.0,
             2.0, 0.0, False, float(i % 9) - 1, False) for i in range(1000)]
    from shelfwise.schemas import CANONICAL_FEED_SCHEMA
    clean = spark.createDataFrame(rows, CANONICAL_FEED_SCHEMA)
    corrupted, counts = faults.inject_faults(clean, 0.02, 42, date(2026, 1, 1))
    got = {r.fault_name: r.affected_rows for r in counts.collect()}
    assert got == {name: 3 for name in faults.FAULTS} | {faults.DUPLICATE_FAULT: 2}
    assert corrupted.count() == 1002
    assert corrupted.where(F.col("product_id").isNull()).count() == 3
    assert corrupted.where(F.col("event_date") == date(2026, 2, 15)).count() in (3, 4, 5)
    with pytest.raises(ValueError):
        faults.inject_faults(clean, 0.6, 42, date(2026, 1, 1))
    untouched, zero = faults.inject_faults(clean, 0.0, 42, date(2026, 1, 1))
    assert untouched.count() == 1000 and {r.affected_rows for r in zero.collect()} == {0}


def test_dedupe_by_key_keeps_first_by_order(spark):
    df = spark.createDataFrame([("k1", 3, "c"), ("k1", 1, "b"), ("k1", 1, "a"), ("k2", 5, "z")],
                               "k string, o int, v string")
    out = sorted(tuple(r) for r in derive.dedupe_by_key(df, ["k"], ["o"]).collect())
    assert out == [("k1", 1, "a"), ("k2", 5, "z")]


def test_star_schema_batch_exports_tables_and_summary(spark, sf0001):
    from shelfwise import jobs
    exported = {r.table_name: (r.path, r.rows) for r in jobs.build_star_schema_job(spark, sf0001).collect()}
    assert set(exported) == {"stores", "products", "suppliers", "purchase_orders", "inventory_daily_clean",
                             "inventory_daily_with_bad_records"}
    clean_rows = exported["inventory_daily_clean"][1]
    assert clean_rows == jobs.conform_source_feed_job(spark, sf0001).count()
    folder = exported["stores"][0].rsplit("/", 1)[0]
    summary = spark.read.json(f"{folder}/generation_summary.json").first()
    faults_total = sum(summary.fault_counts.asDict().values())
    assert summary.fault_counts["duplicate_logical_key_row"] >= 1 and faults_total > 0
    assert exported["inventory_daily_with_bad_records"][1] == clean_rows + summary.fault_counts[
        "duplicate_logical_key_row"]
    assert summary.audit["surplus_store_ids"] == 0


def test_star_schema_batch_works_out_each_feed_row_once(spark, sf0001, tmp_path):
    from shelfwise.plans.pipeline import load_feed, load_table
    from shelfwise.plans.star_schema import build_star_schema
    seen = spark.sparkContext.accumulator(0)

    def note(region):
        seen.add(1)
        return region

    rows = load_feed(spark, sf0001).limit(40).coalesce(1).localCheckpoint()
    noted = rows.withColumn("region", F.udf(note).asNondeterministic()("region"))
    build_star_schema(spark, noted, load_table(spark, sf0001, "products"), load_table(spark, sf0001, "suppliers"),
                      f"file://{tmp_path}/star", fault_rate=0.1, as_of=date(2026, 1, 1))
    assert seen.value == 40
