"""Jobs around the lake: CSV exports, releases from the quarantine, stored views, column profiles and forecasts."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from duck_compare import normalize
from rows import dims, inventory_row, raw
from shelfwise import jobs
from shelfwise.plans.forecast import forecast_daily_demand
from shelfwise.plans.pipeline import ingest_inventory_run, ingest_purchase_orders_run, ingest_shipments_run, quarantine_of
from shelfwise.plans.reconciliation import stock_movement_reconciliation
from shelfwise.plans.release import release_quarantined_shipments, repair_quarantined_inventory
from shelfwise.schemas import INVENTORY, RAW_COLUMNS, SHIPMENTS
from shelfwise.session import fresh_folder
from shelfwise.sources.lake import LakeZones, export_csv, read_curated, read_raw, stored_files
from shelfwise.sources.profile import profile_columns

RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_text_survives_a_csv_export(spark, tmp_path):
    # Made-up text with all that can break a CSV record.
    texts = ['two\nlines', 'dos\r\nlines', 'a "quoted" word', '"', 'back\\slash\\', '\\"', "comma, and 'quote'", "  edges\t", "é 漢字 𝒳", "#no comment", '",\n"']
    rows = [(f"S{i}", t, None, "", "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS["stores"]))
    export_csv({"stores": df}, str(tmp_path))
    got = read_raw(spark, f"file://{tmp_path}/stores.csv", RAW_COLUMNS["stores"]).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, None, None, e) for a, b, _, _, e in rows)


def order(n, **changes):
    return {"po_id": f"PO{n}", "product_id": "P0001", "store_id": "S001", "supplier_id": "SUP001", "order_qty": "5",
            "order_date": "2024-01-01", "expected_delivery_date": "2024-01-04", "status": "Open"} | changes


def shipment(n, po, **changes):
    return {"shipment_id": f"SH{n}", "po_id": f"PO{po}", "product_id": "P0001", "store_id": "S001", "supplier_id": "SUP001",
            "shipped_date": "2024-01-02", "received_date": "2024-02-03", "quantity_received": "5"} | changes


def test_releases_join_their_month_once(spark, monkeypatch):
    stores, products, suppliers = dims(spark)
    zones = LakeZones(fresh_folder(spark, "test-release"))
    shipments = [shipment(1, 1), shipment(2, 2), shipment(2, 2), shipment(3, 2, quantity_received="-1"), shipment(4, 2, received_date=None),
                 shipment(5, 3), shipment(6, 1, received_date="2024-03-01")]
    ingest_shipments_run(spark, raw(spark, "shipments", shipments), raw(spark, "purchase_orders", [order(1)]), stores, products, suppliers,
                         zones, "first", RUN_TIME)
    ingest_purchase_orders_run(spark, raw(spark, "purchase_orders", [order(2, order_date="2024-02-01", expected_delivery_date="2024-02-02")]),
                               stores, products, suppliers, zones, "second", RUN_TIME)

    def stored():
        return (Counter((r.shipment_id, r.ingest_run_id, r.received_month) for r in read_curated(spark, zones.curated_table("shipments"), SHIPMENTS).collect()),
                Counter((r.shipment_id, r.failure_reason) for r in quarantine_of(spark, zones, SHIPMENTS).collect()))

    release = lambda: release_quarantined_shipments(spark, zones, stores, products, suppliers, "second", RUN_TIME)
    # A release that stops after it has written the months is finished by the next one.
    from shelfwise.plans import release as module
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(module, "record_results", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        release()
    expected = (Counter({("SH1", "first", 2): 1, ("SH6", "first", 3): 1, ("SH2", "second", 2): 2, ("SH4", "second", None): 1}),
                Counter({("SH3", "quantity_received_non_negative"): 1, ("SH5", "po_id_exists_in_purchase_orders"): 1}))
    for _ in range(2):
        release()
        assert stored() == expected


def test_published_views_answer_like_the_jobs_in_a_later_session(spark, sf0001):
    jobs.publish_lake_views_job(spark, sf0001)
    later = spark.newSession()
    for name in ("products_below_reorder_threshold", "supplier_delay_rate", "row_count_anomaly", "revenue_at_risk", "quarantine_summary"):
        expected = getattr(jobs, f"{name}_job")(spark, sf0001)
        assert normalize(later.table(f"vw_{name}").select(expected.columns).collect()) == normalize(expected.collect())


def test_columns_are_profiled(spark):
    rows = [("1", " ", "2024-01-01", "Yes", RUN_TIME), ("1 ", None, "2024-02-30", "no", RUN_TIME), ("NaN", "é", None, "YES ", None), ("NaN", "", "2024-01-02", "1", RUN_TIME)]
    df = spark.createDataFrame(rows, "`Units Sold` string, b string, c string, d string, received_at timestamp")
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in profile_columns({"t": df, "none": df.limit(0)}).collect()}
    assert got["t", "Units Sold"] == (4, 0, 0, 3, 4, 0, 1, 3, "double")
    assert got["t", "b"] == (4, 1, 2, 3, 0, 0, 0, 1, "string")
    assert got["t", "c"][:8] == (4, 1, 0, 3, 0, 2, 10, 10)
    assert got["t", "d"] == (4, 0, 0, 4, 1, 0, 1, 4, "boolean")
    assert got["t", "received_at"] == (4, 1, 0, 1, 0, 0, None, None, "timestamp")
    assert got["none", "b"] == (0, 0, 0, 0, 0, 0, None, None, "string") and len(got) == 10


def test_crawled_tables_are_in_the_catalog(spark, sf0001):
    spark = spark.newSession()  # other tests' temporary views would be listed with the tables
    profiled = jobs.crawl_raw_tables_job(spark, sf0001)
    assert profiled.count() == sum(len(spark.table(f"inventory_raw.{t.name}").columns) for t in spark.catalog.listTables("inventory_raw"))


def test_forecast_beats_the_mean_and_uses_nothing_later(spark, sf001):
    inventory, cutoff = jobs.curated_inventory(spark, sf001).cache(), date(2025, 10, 1)
    got = forecast_daily_demand(inventory, cutoff).cache()
    assert got.where("predicted_units IS NULL OR isnan(predicted_units) OR predicted_units < 0").isEmpty()
    assert got.count() == inventory.where("event_date >= '2025-10-01' AND NOT isnan(units_sold) AND units_sold IS NOT NULL").count()
    mean = inventory.where("event_date < '2025-10-01' AND NOT isnan(units_sold)").agg(F.avg("units_sold")).first()[0]
    errors = got.agg(F.sum(F.abs(F.col("units_sold") - F.col("predicted_units"))), F.sum(F.abs(F.col("units_sold") - mean))).first()
    assert errors[0] < 0.8 * errors[1]
    # Other sales from the cutoff on change no prediction; unknown ids and missing values get one too.
    later = F.col("event_date") >= F.lit(cutoff)
    changed = inventory.withColumns({"units_sold": F.when(later, 99.0).otherwise(F.col("units_sold")), "demand_forecast": F.lit(1.0)})
    key = ["event_date", "store_id", "product_id", "predicted_units"]
    assert normalize(forecast_daily_demand(changed, cutoff).select(key).collect()) == normalize(got.select(key).collect())
    unknown = inventory.where(later).limit(5).withColumns({c: F.lit("new") for c in ("store_id", "product_id")} | {
        "price": F.lit(float("nan")), "discount": F.lit(None).cast("double"), "category": F.lit(None).cast("string"), "promotion_flag": F.lit(None).cast("boolean")})
    assert forecast_daily_demand(inventory.where(~later).union(unknown), cutoff).where("predicted_units >= 0 AND NOT isnan(predicted_units)").count() == 5
    with pytest.raises(ValueError):
        forecast_daily_demand(inventory.where(later), cutoff)


def test_a_delivery_belongs_to_the_next_report(spark):
    day = lambda d: date(2024, 1, d)
    reports = spark.createDataFrame([(day(d), s, "P", on_hand, left) for d, s, on_hand, left in [
        (1, "S", 9.0, 5.0), (4, "S", 8.0, 2.0), (5, "S", None, 1.0), (9, "S", 4.0, None), (12, "S", 3.0, 3.0), (3, "T", 1.0, 1.0)]],
        "event_date date, store_id string, product_id string, inventory_on_hand double, available_stock double")
    shipments = spark.createDataFrame([(day(d), "S", "P", q) for d, q in [(1, 70.0), (2, 1.0), (4, 2.0), (4, 2.0), (5, None), (6, float("nan")), (20, 50.0)]] + [
        (None, "S", "P", 9.0)], "received_date date, store_id string, product_id string, quantity_received double")
    got = sorted(normalize(tuple(r)[0:1] + tuple(r)[3:] for r in stock_movement_reconciliation(reports, shipments).collect()), key=lambda r: r[0])
    assert got == [(day(4), day(1), 5.0, 5.0, 8.0, 10.0, -2.0), (day(5), day(4), 2.0, 0.0, None, 2.0, None),
                   (day(9), day(5), 1.0, "NaN", 4.0, "NaN", "NaN"), (day(12), day(9), None, 0.0, 3.0, None, None)]


def test_mended_inventory_is_released_once(spark):
    stores, products, _ = dims(spark)
    zones, at = LakeZones(fresh_folder(spark, "test-repair")), lambda h: datetime(2024, 1, 9, h)
    rows = [inventory_row(1), inventory_row(1, available_stock="99", store_id="s001 "),  # the second has the key of a curated row once mended
            inventory_row(2, store_id=" s001\t", available_stock="1"),  # mended in both ways
            inventory_row(3, price="0"),  # stays
            inventory_row(4, received_at=at(1)), inventory_row(4, units_sold="5", received_at=at(2)),  # the later one wins
            inventory_row(5, product_id="p0001"), inventory_row(5, product_id="p0001 "),  # equal once mended
            inventory_row(6, units_sold="1"), inventory_row(6, units_sold="2")]  # different ones tie
    ingest_inventory_run(spark, raw(spark, "inventory_daily", rows), stores, products, zones, "run", RUN_TIME)
    repair = lambda: sorted((r.event_date.day, r.store_id, r.product_id, r.units_sold, r.available_stock, r.failure_reason)
                            for r in repair_quarantined_inventory(spark, zones, stores, products, "run", RUN_TIME).collect())
    assert repair() == [(2, "S001", "P0001", 4.0, 6.0, ""), (4, "S001", "P0001", 5.0, 5.0, ""), (5, "S001", "P0001", 4.0, 6.0, "")]
    for _ in range(2):
        assert sorted(r.event_date.day for r in read_curated(spark, zones.curated_table("inventory_daily"), INVENTORY).collect()) == [1, 2, 4, 5]
        assert sorted(r.event_date.day for r in quarantine_of(spark, zones, INVENTORY).collect()) == [1, 3, 4, 6, 6]
        assert repair() == []


def test_released_inventory_leaves_stored_files_alone(spark):
    stores, products, _ = dims(spark)
    zones = LakeZones(fresh_folder(spark, "test-repair-files"))
    rows = [inventory_row(1), inventory_row(2, store_id="s001 ")]
    ingest_inventory_run(spark, raw(spark, "inventory_daily", rows), stores, products, zones, "run", RUN_TIME)
    files = lambda: stored_files(spark, zones.curated_table("inventory_daily"), INVENTORY)
    before = files()
    assert repair_quarantined_inventory(spark, zones, stores, products, "run", RUN_TIME).count() == 1
    assert before < files()
    assert read_curated(spark, zones.curated_table("inventory_daily"), INVENTORY).count() == 2
