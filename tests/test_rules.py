"""Row routing for hand-built inventory, order and shipment rows."""

from datetime import datetime, timezone

import pytest

from rows import dims, inventory_row, raw
from shelfwise.functions.rules import positive, rule
from shelfwise.operators import quality
from shelfwise.operators.prepare import prepare_inventory
from shelfwise.operators.quality import split_rows
from shelfwise.plans.insights import approx_active_products_by_store_month
from shelfwise.plans.pipeline import tag_inventory_failures, tag_purchase_order_failures, tag_shipment_failures

RUN = ("run-t", datetime(2026, 1, 1, tzinfo=timezone.utc))

CASES = [
    ({}, ""),
    ({"inventory_on_hand": "4", "available_stock": "0", "stockout_flag": " YES "}, ""),
    ({"inventory_on_hand": "3", "units_sold": "5", "available_stock": "-2", "stockout_flag": "true"}, ""),
    ({"price": "abc"}, ""),
    ({"price": "NaN"}, ""),
    ({"stockout_flag": None}, ""),
    ({"event_date": "2099-01-01"}, ""),
    # Both unparseable dates become NULL, and NULL key parts match: the two rows also share a key.
    ({"event_date": "oops"}, "event_date_not_null; duplicate_logical_key"),
    ({"event_date": "2024-02-30"}, "event_date_not_null; duplicate_logical_key"),
    ({"product_id": None}, "product_id_not_null; product_id_exists_in_products"),
    ({"store_id": " "}, "store_id_not_null; store_id_exists_in_stores"),
    ({"product_id": "P0001 "}, "product_id_exists_in_products"),
    ({"inventory_on_hand": "-10"},
     "inventory_on_hand_non_negative; available_stock_matches_formula; stockout_flag_matches_formula"),
    ({"units_sold": "-4"}, "units_sold_non_negative; available_stock_matches_formula"),
    ({"price": "0"}, "price_positive"),
    ({"available_stock": "0", "stockout_flag": "true"},
     "available_stock_matches_formula; stockout_flag_matches_formula"),
    ({"inventory_on_hand": "0.3", "units_sold": "0.1", "available_stock": "0.2", "stockout_flag": "false"},
     "available_stock_matches_formula"),
    ({"inventory_on_hand": "NaN", "available_stock": "NaN"}, ""),
    ({"price": " 12.50 "}, ""),
]


def test_inventory_routing(spark):
    stores, products, _ = dims(spark)
    rows = [inventory_row(i + 1, **changes) for i, (changes, _) in enumerate(CASES)]
    # Two reports for one key: both copies fail, with no survivor.
    rows += [inventory_row(28), inventory_row(28, units_sold="3", available_stock="7")]
    tagged = tag_inventory_failures(raw(spark, "inventory_daily", rows), stores, products, *RUN)
    got = [r["failure_reason"] for r in tagged.collect()]
    expected = [reason for _, reason in CASES] + ["duplicate_logical_key", "duplicate_logical_key"]
    assert sorted(got) == sorted(expected)
    by_day = {r["event_date"]: r["failure_reason"] for r in tagged.collect() if r["event_date"] is not None}
    assert by_day[datetime(2024, 1, 1).date()] == ""


def test_null_key_parts_group_together(spark):
    stores, products, _ = dims(spark)
    rows = [inventory_row(1, event_date="junk"), inventory_row(2, event_date="")]
    tagged = tag_inventory_failures(raw(spark, "inventory_daily", rows), stores, products, *RUN)
    reasons = {r["failure_reason"] for r in tagged.collect()}
    assert reasons == {"event_date_not_null; duplicate_logical_key"}


def test_split_is_lossless_and_disjoint(spark):
    stores, products, _ = dims(spark)
    rows = [inventory_row(i + 1, **changes) for i, (changes, _) in enumerate(CASES)]
    tagged = tag_inventory_failures(raw(spark, "inventory_daily", rows), stores, products, *RUN)
    passed, failed = split_rows(tagged)
    assert passed.count() + failed.count() == len(rows)
    assert passed.where("failure_reason != ''").count() == 0


def _order(po, **changes):
    row = {"po_id": po, "product_id": "P0001", "supplier_id": "SUP001", "store_id": "S001", "order_qty": "10",
           "order_date": "2024-01-01", "expected_delivery_date": "2024-01-05", "status": "Open"}
    row.update(changes)
    return row


def _shipment(sid, po, **changes):
    row = {"shipment_id": sid, "po_id": po, "supplier_id": "SUP001", "store_id": "S001", "product_id": "P0001",
           "shipped_date": "2024-01-02", "received_date": "2024-01-05", "quantity_received": "10",
           "delivery_status": "On Time", "delay_days": "0"}
    row.update(changes)
    return row


def test_quarantined_order_takes_its_shipment(spark):
    stores, products, suppliers = dims(spark)
    orders = raw(spark, "purchase_orders", [
        _order("PO1", order_qty="0"), _order("PO2"), _order("PO2"),
        _order("PO3", expected_delivery_date="2024-01-01"),
        _order(" ", supplier_id="SUP999")])
    tagged_orders = tag_purchase_order_failures(orders, stores, products, suppliers, *RUN)
    reasons = sorted(r["failure_reason"] for r in tagged_orders.collect())
    assert reasons == ["", "", "", "order_qty_positive",
                       "po_id_not_null; supplier_id_exists_in_suppliers"]
    curated = split_rows(tagged_orders)[0]
    shipments = raw(spark, "shipments", [
        _shipment("SH1", "PO1"), _shipment("SH2", "PO2"), _shipment("SH3", "PO3", received_date="2024-01-02",
                                                                    quantity_received="0"),
        _shipment("SH4", "PO3", received_date="2024-01-01"), _shipment(None, None, quantity_received="-1")])
    tagged = tag_shipment_failures(shipments, curated, stores, products, suppliers, *RUN)
    got = {r["shipment_id"]: r["failure_reason"] for r in tagged.collect()}
    assert tagged.count() == 5  # a repeated po_id does not multiply shipments
    assert got["SH1"] == "po_id_exists_in_purchase_orders"
    assert got["SH2"] == "" and got["SH3"] == ""
    assert got["SH4"] == "received_date_not_before_shipped_date"
    assert got[None] == ("shipment_id_not_null; po_id_exists_in_purchase_orders; quantity_received_non_negative")


@pytest.mark.parametrize("text,expected", [("1", True), ("true", True), (" YES ", True), ("y", True),
                                           ("t", False), ("No", False), ("", False), (None, None)])
def test_flag_tokens(spark, text, expected):
    from shelfwise.functions.parsing import parse_flag
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_flag("s").alias("f")).first()["f"] is expected


def test_keys_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(quality, "materialize", lambda df, name: df)
    summary = quality.KeyIndex(spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string"), ["a", "b"]).summary
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert [tuple(r) for r in summary.select("a", "b", "_n").collect()] == [(1, None, 2)]


def test_product_sketches_are_made_after_rows_are_dealt_out(spark):
    rows = spark.createDataFrame([("S1", 2024, 1, "P1"), ("S1", 2024, 1, "P2")], "store_id string, year int, month int, product_id string")
    found = approx_active_products_by_store_month(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert [tuple(r) for r in found.collect()] == [("S1", 2024, 1, 2)]


def test_rows_are_typed_and_tagged_in_compiled_steps(spark, tmp_path):
    raw(spark, "inventory_daily", [inventory_row(1)]).write.parquet(str(tmp_path / "rows"))
    typed = prepare_inventory(spark.read.parquet(str(tmp_path / "rows")), *RUN)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(typed).count("RLIKE(event_date") == 1
    tagged = quality.tag_failures(typed, [rule("price_positive", positive("price"))])
    steps = [line.lstrip(" :+-") for line in plan(split_rows(tagged)[0]).splitlines()]
    assert any(step.startswith("*(1) Filter") for step in steps)
    assert not any(step.startswith(("Filter", "Project")) for step in steps)


def test_the_reason_of_passing_rows_is_worked_out_once(spark):
    typed = prepare_inventory(raw(spark, "inventory_daily", [inventory_row(1), inventory_row(2, price="0")]), *RUN)
    passed, failed = split_rows(quality.tag_failures(typed, [rule("price_positive", positive("price"))]))
    assert passed._jdf.queryExecution().optimizedPlan().toString().count("concat_ws") == 1
    assert [r.failure_reason for r in passed.collect()] == [""]
    assert [r.failure_reason for r in failed.collect()] == ["price_positive"]
