"""Small hand-made raw tables (every column text, as exported) for edge-case tests."""

from datetime import datetime

from pyspark.sql import types as T

from shelfwise.schemas import RAW_COLUMNS

RECEIVED = datetime(2024, 1, 2, 8, 0, 0)


def raw(spark, table, rows):
    cols = RAW_COLUMNS[table]
    fields = [T.StructField(c, T.TimestampType() if c == "received_at" else T.StringType()) for c in cols]
    full = [tuple(r.get(c, RECEIVED if c == "received_at" else None) for c in cols) for r in rows]
    return spark.createDataFrame(full, T.StructType(fields))


BASE_INVENTORY = {
    "event_date": "2024-01-01", "store_id": "S001", "product_id": "P0001", "category": "Toys", "region": "West",
    "inventory_on_hand": "10", "units_sold": "4", "units_ordered": "5", "demand_forecast": "4",
    "price": "2.5", "discount": "0", "promotion_flag": "false", "available_stock": "6", "stockout_flag": "false",
}


def inventory_row(day: int, **changes):
    row = dict(BASE_INVENTORY)
    row["event_date"] = f"2024-01-{day:02d}"
    row.update(changes)
    return row


def dims(spark):
    stores = raw(spark, "stores", [{"store_id": "S001", "store_name": "One", "region": "West", "store_type": "Metro"}])
    products = raw(spark, "products", [{"product_id": "P0001", "reorder_level": "6", "reorder_quantity": "12",
                                        "supplier_id": "SUP001"}])
    suppliers = raw(spark, "suppliers", [{"supplier_id": "SUP001", "supplier_name": "Acme", "lead_time_days": "3"}])
    return stores, products, suppliers
