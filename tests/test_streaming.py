"""Streaming jobs on small hand-made landing folders."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rows import BASE_INVENTORY
from shelfwise.schemas import INVENTORY, RAW_COLUMNS
from shelfwise.session import fresh_folder, materialize
from shelfwise.sources.lake import LakeZones
from shelfwise.streaming import inventory, shipments
from shelfwise.streaming.landing import append_to_day_log, read_landing, replace_months

RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _land(folder, table, batches):
    """Write each batch of row dicts as its own Parquet file, in arrival order."""
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(batches):
        cols = RAW_COLUMNS[table]
        data = {c: [r.get(c) for r in rows] for c in cols}
        fields = [pa.field(c, pa.timestamp("us", tz="UTC") if c == "received_at" else pa.string()) for c in cols]
        pq.write_table(pa.table(data, schema=pa.schema(fields)), folder / f"part-{i:04d}.parquet")
    return str(folder)


def _inv(day, store="S001", product="P0001", received=None, **changes):
    row = dict(BASE_INVENTORY, event_date=day, store_id=store, product_id=product)
    row["received_at"] = received or datetime.fromisoformat(day).replace(tzinfo=timezone.utc) + timedelta(hours=20)
    row.update(changes)
    return row


def test_daily_stockouts_count_late_reports_apart(spark, tmp_path):
    day = "2024-03-01"
    deadline = datetime(2024, 3, 9, tzinfo=timezone.utc)
    first = [_inv(day, stockout_flag="true"), _inv(day, stockout_flag="true"),  # exact repeat counts once
             _inv(day, product="P0002", stockout_flag="false"), _inv(day, store=None)]
    second = [_inv(day, product="P0003", received=deadline - timedelta(seconds=1)),
              _inv(day, product="P0004", received=deadline, stockout_flag="true")]
    landing = read_landing(spark, _land(tmp_path / "land", "inventory_daily", [first, second]), "inventory_daily")
    out_dir = fresh_folder(spark, "test-stockouts")
    got = inventory.stream_daily_stockouts(spark, landing, f"{out_dir}/out", f"{out_dir}/ckpt").collect()
    assert [(r.event_date, r.store_id, r.report_rows, r.stockout_rows, r.late_rows) for r in got] == [
        (date(2024, 3, 1), "S001", 3, 1, 1)]


def test_store_freshness(spark, tmp_path):
    batches = [[_inv("2025-12-30"), _inv("2025-12-20", store="S002")], [_inv("2026-02-15", store="S002")]]
    landing = read_landing(spark, _land(tmp_path / "land", "inventory_daily", batches), "inventory_daily")
    out_dir = fresh_folder(spark, "test-fresh")
    got = {r.store_id: (r.days_since_latest, r.freshness_status)
           for r in inventory.stream_store_freshness(spark, landing, f"{out_dir}/out", f"{out_dir}/ckpt",
                                                     date(2026, 1, 1)).collect()}
    assert got == {"S001": (2, "Fresh"), "S002": (-45, "Fresh")}


def test_latest_report_wins_and_ties_drop_the_key(spark, tmp_path):
    t0 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    batches = [
        [_inv("2024-01-01", received=t0), _inv("2024-01-01", product="P0002", received=t0)],
        [_inv("2024-01-01", received=t0 + timedelta(days=3), units_sold="3", available_stock="7"),
         # Two different reports for one key landing at the same instant: the key is left out.
         _inv("2024-01-01", product="P0002", received=t0 + timedelta(days=1), units_sold="1", available_stock="9"),
         _inv("2024-01-01", product="P0002", received=t0 + timedelta(days=1), units_sold="2", available_stock="8"),
         _inv("2024-01-05", price="0")],
    ]
    landing = read_landing(spark, _land(tmp_path / "land", "inventory_daily", batches), "inventory_daily")
    zones = LakeZones(fresh_folder(spark, "test-upsert"))
    got = inventory.stream_latest_inventory_upsert(spark, landing, _dims(spark, "stores", "store_id", "S001"),
                                                   _dims(spark, "products", "product_id", "P0001", "P0002"),
                                                   zones, f"{zones.root}/ckpt", "r", RUN_TIME).collect()
    assert [(r.product_id, r.units_sold) for r in got] == [("P0001", 3.0)]


def _dims(spark, table, key, *values):
    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(v if c == key else None for c in cols) for v in values],
                                 ", ".join(f"{c} string" for c in cols))


def test_weekly_delay_uses_monday_weeks_and_counts_repeats_once(spark, tmp_path):
    def ship(sid, received, delay):
        return {"shipment_id": sid, "po_id": "PO1", "supplier_id": "SUP1", "store_id": "S001",
                "product_id": "P0001", "shipped_date": "2024-01-01", "received_date": received,
                "quantity_received": "1", "delivery_status": "On Time", "delay_days": delay}
    # 2024-01-07 is a Sunday (week of Monday 2024-01-01); 2024-01-08 is the next Monday.
    batches = [[ship("A", "2024-01-07", "2"), ship("A", "2024-01-07", "2")],
               [ship("B", "2024-01-08", "0"), ship("C", None, "5"), ship("A", "2024-01-07", "2")]]
    landing = read_landing(spark, _land(tmp_path / "land", "shipments", batches), "shipments")
    zones = LakeZones(fresh_folder(spark, "test-weekly"))
    got = sorted((r.week_start, r.shipments, r.delayed_shipments) for r in
                 shipments.stream_shipment_delay_monitor(spark, landing, zones, f"{zones.root}/ckpt").collect())
    assert got == [(date(2024, 1, 1), 1, 1), (date(2024, 1, 8), 1, 0)]


def test_latest_reports_are_dealt_out_once(spark):
    rows = spark.createDataFrame([], INVENTORY.typed_schema(with_reason=False))
    # A plan over stored rows: Spark drops the steps of one that it knows to be empty.
    plan = inventory.latest_valid_reports(materialize(rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_repeated_rows_are_dealt_out_before_they_are_dropped(spark):
    rows = spark.createDataFrame([("2024-01-01", "S001", "P0001")] * 2, "event_date string, store_id string, product_id string")
    found = inventory.distinct_reports(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert found.count() == 1


def test_only_untouched_days_of_a_month_are_staged(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(inventory, "materialize", lambda df, name="stage": staged.append(df.count()) or materialize(df, name))
    schema, path = "event_date date, units int, year int, month int", f"{fresh_folder(spark, 'test-months')}/out"
    write = lambda rows, days, months: inventory._rebuild_months(
        spark, spark.createDataFrame([(day, n, day.year, day.month) for day, n in rows], schema), path, spark.createDataFrame([], schema).schema, days, months)
    first, second, february = date(2024, 1, 1), date(2024, 1, 2), date(2024, 2, 1)
    write([(first, 1), (second, 2), (second, 3), (february, 4)], [first, second, february], [(2024, 1), (2024, 2)])
    assert staged == []
    write([(second, 5)], [second, february], [(2024, 1), (2024, 2)])  # February is left without rows
    assert staged == [1]
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("event_date", "units").collect()) == [(first, 1), (second, 5)]


def test_stored_rows_are_dealt_out_by_day_or_month_before_they_are_sorted(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).select("id", F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 2 * 40).cast("int")).alias("day"))
    append_to_day_log(rows, f"file://{tmp_path}/log", F.col("day"), 0)
    months = rows.select("id", F.year("day").alias("year"), F.month("day").alias("month"))
    replace_months(months, f"file://{tmp_path}/months", [(2024, 1), (2024, 2)], "year", "month")
    for folder in ("log", "months"):
        assert len(list((tmp_path / folder).rglob("*.parquet"))) == 2
        assert spark.read.parquet(f"file://{tmp_path}/{folder}").count() == 800
