"""Publishing: month replacement on rerun, NULL partitions, quarantine overwrite and per-run results."""

from datetime import datetime, timezone

from duck_compare import normalize
from rows import dims, inventory_row, raw
from shelfwise.plans.pipeline import RawBatch, full_etl_run, ingest_inventory_run, load_batch, stored_rule_results
from shelfwise.schemas import INVENTORY, RAW_COLUMNS, SHIPMENTS
from shelfwise.session import fresh_folder
from shelfwise.sources.lake import LakeZones, export_csv, months_of_files, read_curated, read_quarantine, stored_files

RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_rerun_replaces_only_its_months(spark):
    stores, products, _ = dims(spark)
    zones = LakeZones(fresh_folder(spark, "test-lake"))
    january = [inventory_row(d) for d in (1, 2, 3)]
    february = [inventory_row(1, event_date="2024-02-01"), inventory_row(2, event_date="2024-02-02")]
    ingest_inventory_run(spark, raw(spark, "inventory_daily", january + february), stores, products, zones,
                         "first", RUN_TIME)
    again = [inventory_row(1, event_date="2024-02-01", units_sold="3", available_stock="7"),
             inventory_row(5, event_date="2024-02-05", price="0")]
    ingest_inventory_run(spark, raw(spark, "inventory_daily", again), stores, products, zones, "second", RUN_TIME)
    stored = read_curated(spark, zones.curated_table(INVENTORY.name), INVENTORY)
    by_month = {(r.month, r.ingest_run_id) for r in stored.collect()}
    assert by_month == {(1, "first"), (2, "second")}
    assert stored.count() == 4
    quarantine = read_quarantine(spark, zones.quarantine_table(INVENTORY.name), INVENTORY)
    assert [r.failure_reason for r in quarantine.collect()] == ["price_positive"]


def test_new_files_tell_the_months_of_a_run(spark):
    stores, products, _ = dims(spark)
    zones = LakeZones(fresh_folder(spark, "test-months"))
    path = zones.curated_table(INVENTORY.name)
    assert stored_files(spark, path, INVENTORY) == set()
    for run, month in (("first", 1), ("second", 2)):
        before = stored_files(spark, path, INVENTORY)
        rows = raw(spark, "inventory_daily", [inventory_row(1, event_date=f"2024-{month:02d}-01")])
        ingested = ingest_inventory_run(spark, rows, stores, products, zones, run, RUN_TIME)
        assert months_of_files(stored_files(spark, path, INVENTORY) - before) == [(2024, month)]
        assert [r.ingest_run_id for r in ingested.collect()] == [run]
    assert months_of_files(["file:/lake/_year=__HIVE_DEFAULT_PARTITION__/_month=__HIVE_DEFAULT_PARTITION__/a"]) == [(None, None)]


def test_rerun_with_only_failing_orders_counts_none_of_the_old_ones(spark):
    stores, products, suppliers = dims(spark)
    zones = LakeZones(fresh_folder(spark, "test-failing-rerun"))
    order = {"po_id": "PO1", "product_id": "P0001", "store_id": "S001", "supplier_id": "SUP001", "order_qty": "5",
             "order_date": "2024-01-01", "expected_delivery_date": "2024-01-04", "status": "Open"}
    shipment = {"shipment_id": "SH1", "po_id": "PO1", "product_id": "P0001", "store_id": "S001", "supplier_id": "SUP001",
                "shipped_date": "2024-01-02", "received_date": "2024-01-03", "quantity_received": "5"}

    def counts(orders):
        batch = RawBatch(raw(spark, "inventory_daily", [inventory_row(1)]), raw(spark, "purchase_orders", orders),
                         raw(spark, "shipments", [shipment]), stores, products, suppliers)
        run = full_etl_run(spark, batch, zones, "same", RUN_TIME).collect()
        return {r.table_name: (r.input_rows, r.curated_rows, r.quarantined_rows) for r in run}

    assert set(counts([order]).values()) == {(1, 1, 0)}
    assert counts([order | {"order_qty": "0"}]) == {
        "inventory_daily": (1, 1, 0), "purchase_orders": (1, 0, 1), "shipments": (1, 0, 1)}
    reasons = read_quarantine(spark, zones.quarantine_table(SHIPMENTS.name), SHIPMENTS).collect()
    assert [r.failure_reason for r in reasons] == ["po_id_exists_in_purchase_orders"]


def test_same_batch_twice_leaves_same_rows_and_one_result_set(spark, sf0001):
    zones = LakeZones(fresh_folder(spark, "test-twice"))
    batch = load_batch(spark, sf0001)
    first = full_etl_run(spark, batch, zones, "run-1", RUN_TIME).collect()
    before = read_curated(spark, zones.curated_table(INVENTORY.name), INVENTORY).collect()
    second = full_etl_run(spark, batch, zones, "run-1", RUN_TIME).collect()
    after = read_curated(spark, zones.curated_table(INVENTORY.name), INVENTORY).collect()
    assert normalize(first) == normalize(second)
    assert normalize(before) == normalize(after)
    assert stored_rule_results(spark, zones, "run-1").count() == 24
    for row in first:
        assert row.input_rows == row.curated_rows + row.quarantined_rows


def test_results_of_two_runs_are_kept_apart(spark, sf0001):
    zones = LakeZones(fresh_folder(spark, "test-runs"))
    batch = load_batch(spark, sf0001)
    full_etl_run(spark, batch, zones, "001", RUN_TIME)
    full_etl_run(spark, batch, zones, "002", RUN_TIME)
    runs = {r.ingest_run_id for r in stored_rule_results(spark, zones).collect()}
    assert runs == {"001", "002"}


def test_shipments_without_received_date_land_in_the_null_partition(spark, sf0001):
    from shelfwise.plans.pipeline import curated_of_run
    zones = LakeZones(fresh_folder(spark, "test-null-part"))
    full_etl_run(spark, load_batch(spark, sf0001), zones, "run-n", RUN_TIME)
    shipped = curated_of_run(spark, zones, SHIPMENTS, "run-n")
    nulls = shipped.where("received_date IS NULL")
    assert nulls.count() == nulls.where("received_year IS NULL AND received_month IS NULL").count()


def test_csv_exports_bind_columns_by_header_name(spark, tmp_path):
    from shelfwise.sources.lake import read_raw
    path = tmp_path / "stores.csv"
    # Columns in a different order than the layout, plus one extra: binding is by name.
    path.write_text("region,extra,store_id,store_name,store_type,opened_date\nWest,x,S001,One,Metro,\n")
    df = read_raw(spark, str(path), ["store_id", "store_name", "region", "store_type", "opened_date"])
    row = df.first()
    assert (row.store_id, row.region, row.opened_date) == ("S001", "West", None)
    assert dict(df.dtypes) == {c: "string" for c in df.columns}


def test_strict_audit_raises_on_a_violation(spark, sf0001):
    import pytest
    from shelfwise.operators.audits import AuditFailure, audit_unique_keys
    from shelfwise.plans.pipeline import load_table
    tables = [load_table(spark, sf0001, n) for n in ("stores", "products", "suppliers", "purchase_orders",
                                                     "shipments")]
    with pytest.raises(AuditFailure):
        audit_unique_keys(*tables, strict=True)


def test_catalog_views_answer_like_the_jobs(spark, sf0001):
    from shelfwise import jobs
    listing = {r.object_name: r.row_count for r in jobs.register_lake_catalog_job(spark, sf0001).collect()}
    assert len([n for n in listing if n.startswith("vw_")]) == 15
    assert len([n for n in listing if not n.startswith("vw_")]) == 11
    assert normalize(spark.table("vw_stockout_rate_by_store").collect()) == normalize(
        jobs.stockout_rate_by_store_job(spark, sf0001).collect())
    assert normalize(spark.table("vw_supplier_delay_rate").collect()) == normalize(
        jobs.supplier_delay_rate_job(spark, sf0001).collect())
    assert listing["inventory_lake.inventory_daily"] == jobs.curated_inventory(spark, sf0001).count()


def test_feed_with_its_own_headers_and_csv_exports_load_by_uri(spark, tmp_path):
    from shelfwise.operators.feed import conform_source_feed
    from shelfwise.plans.pipeline import load_feed, load_table

    headers = ["Date", "Store ID", "Product ID", "Category", "Region", "Inventory Level", "Units Sold", "Units Ordered",
               "Demand Forecast", "Price", "Discount", "Holiday/Promotion"]
    row = ("2024-01-01", "S1", "P1", "Toys", "West", "5", "5", "0", "4", "2.5", "0", "1")
    spark.createDataFrame([row], headers).write.option("header", True).csv(f"{tmp_path}/source_feed.csv")
    conformed = conform_source_feed(load_feed(spark, f"file://{tmp_path}")).first()
    assert (conformed["store_id"], conformed["available_stock"], conformed["stockout_flag"]) == ("S1", 0, True)

    export_csv({"suppliers": spark.createDataFrame([("SUP1", "A", " 7 ", "0.8", "West")], RAW_COLUMNS["suppliers"])}, str(tmp_path))
    assert load_table(spark, f"file://{tmp_path}", "suppliers").first()["lead_time_days"] == " 7 "


def test_numbers_are_decimal_text_only(spark):
    from shelfwise.functions.parsing import parse_number

    texts = ["12d", "0x1p3", "inf", "-Infinity", "1e999", "abc", "", " 1.5 ", "-2", ".5", "3e2"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in got] == [None] * 7 + [1.5, -2.0, 0.5, 300.0]
