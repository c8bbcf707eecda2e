"""Table layouts of the inventory data lake.

Raw feeds arrive as text: every business column is a string exactly as exported, so typing and validation are
the jobs' work. The typed layouts below are what the curated zone stores; one ``TableSpec`` per fact drives
typing, partitioning, the quarantine layout and the catalog declarations, so the four never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Tokens that read as TRUE in a free-text flag after trimming and lower-casing; every other text is FALSE.
TRUE_TOKENS = ("1", "true", "yes", "y")

# ISO layout of checked_at / failed_at texts: whole seconds, UTC, Z suffix.
ISO_SECONDS = "%Y-%m-%dT%H:%M:%SZ"

ENGINE = "PySpark"


@dataclass(frozen=True)
class TableSpec:
    """How one fact table is typed and stored."""

    name: str
    raw_columns: tuple[str, ...]
    dates: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    passthrough: tuple[str, ...] = ()
    partition_date: str = ""
    partition_prefix: str = ""
    key: tuple[str, ...] = ()
    typed_order: tuple[str, ...] = field(default=())

    @property
    def partition_columns(self) -> tuple[str, str]:
        return (f"{self.partition_prefix}year", f"{self.partition_prefix}month")

    def type_of(self, column: str) -> T.DataType:
        if column in self.dates:
            return T.DateType()
        if column in self.numbers:
            return T.DoubleType()
        if column in self.flags:
            return T.BooleanType()
        if column in self.passthrough and column.endswith("_at"):
            return T.TimestampType()
        return T.StringType()

    def typed_schema(self, with_reason: bool = True) -> T.StructType:
        """Schema of the typed (and tagged) rows, partition columns last."""
        fields = [T.StructField(c, self.type_of(c)) for c in self.typed_order]
        fields += [
            T.StructField("ingest_run_id", T.StringType()),
            T.StructField("processed_at", T.TimestampType()),
        ]
        if with_reason:
            fields.append(T.StructField("failure_reason", T.StringType()))
        fields += [T.StructField(c, T.IntegerType()) for c in self.partition_columns]
        return T.StructType(fields)

    def quarantine_schema(self) -> T.StructType:
        base = self.typed_schema(with_reason=True)
        return T.StructType(
            list(base.fields)
            + [T.StructField("table_name", T.StringType()), T.StructField("failed_at", T.StringType())]
        )


INVENTORY = TableSpec(
    name="inventory_daily",
    raw_columns=(
        "event_date", "store_id", "product_id", "category", "region", "inventory_on_hand", "units_sold",
        "units_ordered", "demand_forecast", "price", "discount", "promotion_flag", "available_stock",
        "stockout_flag",
    ),
    dates=("event_date",),
    numbers=(
        "inventory_on_hand", "units_sold", "units_ordered", "demand_forecast", "price", "discount",
        "available_stock",
    ),
    flags=("promotion_flag", "stockout_flag"),
    passthrough=("received_at",),
    partition_date="event_date",
    partition_prefix="",
    key=("event_date", "store_id", "product_id"),
    typed_order=(
        "event_date", "store_id", "product_id", "category", "region", "inventory_on_hand", "units_sold",
        "units_ordered", "demand_forecast", "price", "discount", "promotion_flag", "available_stock",
        "stockout_flag", "received_at",
    ),
)

PURCHASE_ORDERS = TableSpec(
    name="purchase_orders",
    raw_columns=(
        "po_id", "product_id", "supplier_id", "store_id", "order_qty", "order_date", "expected_delivery_date",
        "status",
    ),
    dates=("order_date", "expected_delivery_date"),
    numbers=("order_qty",),
    partition_date="order_date",
    partition_prefix="order_",
    key=("po_id",),
    typed_order=(
        "po_id", "product_id", "supplier_id", "store_id", "order_qty", "order_date", "expected_delivery_date",
        "status",
    ),
)

SHIPMENTS = TableSpec(
    name="shipments",
    raw_columns=(
        "shipment_id", "po_id", "supplier_id", "store_id", "product_id", "shipped_date", "received_date",
        "quantity_received", "delivery_status", "delay_days",
    ),
    dates=("shipped_date", "received_date"),
    numbers=("quantity_received", "delay_days"),
    partition_date="received_date",
    partition_prefix="received_",
    key=("shipment_id",),
    typed_order=(
        "shipment_id", "po_id", "supplier_id", "store_id", "product_id", "shipped_date", "received_date",
        "quantity_received", "delivery_status", "delay_days",
    ),
)

FACTS = {spec.name: spec for spec in (INVENTORY, PURCHASE_ORDERS, SHIPMENTS)}

# Dimensions stay text end to end; views read their numbers with try-casts.
DIMENSION_COLUMNS = {
    "stores": ("store_id", "store_name", "region", "store_type", "opened_date"),
    "products": (
        "product_id", "product_name", "category", "unit_price", "reorder_level", "reorder_quantity",
        "supplier_id", "status",
    ),
    "suppliers": ("supplier_id", "supplier_name", "lead_time_days", "reliability_score", "region"),
}

RAW_COLUMNS = {
    **{name: spec.raw_columns + spec.passthrough for name, spec in FACTS.items()},
    **DIMENSION_COLUMNS,
    "source_feed": (
        "event_date", "store_id", "product_id", "category", "region", "inventory_level", "units_sold",
        "units_ordered", "demand_forecast", "price", "discount", "weather", "holiday_promotion", "competitor_price",
    ),
    "rule_results_log": (
        "ingest_run_id", "table_name", "rule_name", "engine", "severity", "status", "failed_row_count", "checked_at",
    ),
    "run_counts_log": ("ingest_run_id", "table_name", "input_rows", "curated_rows", "quarantined_rows", "finished_at"),
    "shipment_updates": SHIPMENTS.raw_columns + ("received_at",),
}

# Raw columns that arrive typed; every other raw column is read as text.
RAW_TYPES = {"received_at": "timestamp", "failed_row_count": "bigint", "input_rows": "bigint", "curated_rows": "bigint",
             "quarantined_rows": "bigint"}

RULE_RESULTS_SCHEMA = T.StructType([
    T.StructField("ingest_run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_row_count", T.LongType()),
    T.StructField("checked_at", T.StringType()),
])

TABLE_SCORES_SCHEMA = T.StructType([
    T.StructField("ingest_run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("total_rules", T.LongType()),
    T.StructField("passed_rules", T.LongType()),
    T.StructField("failed_rules", T.LongType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("checked_at", T.StringType()),
])

# Canonical inventory layout produced from the upstream feed.
CANONICAL_FEED_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("inventory_on_hand", T.DoubleType()),
    T.StructField("units_sold", T.DoubleType()),
    T.StructField("units_ordered", T.DoubleType()),
    T.StructField("demand_forecast", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("promotion_flag", T.BooleanType()),
    T.StructField("available_stock", T.DoubleType()),
    T.StructField("stockout_flag", T.BooleanType()),
])
