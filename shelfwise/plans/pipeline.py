"""Batch ingestion: type, validate, route and publish the three facts, then record the run's rule results.

Order of writes inside a run: dimension snapshots, curated months and quarantines first, rule results and
table scores last. Results for a run id therefore mark a finished run, and a rerun of the same batch and run
id converges to the same stored rows (months replaced, quarantine overwritten, the run's results replaced).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.prepare import (
    iso_seconds, prepare_inventory, prepare_purchase_orders, prepare_shipments,
)
from shelfwise.operators.quality import rule_counts_from_reasons, rule_results, split_rows, table_scores
from shelfwise.operators.rulesets import (
    RULES_BY_TABLE, tag_inventory, tag_purchase_orders, tag_shipments,
)
from shelfwise.schemas import FACTS, INVENTORY, PURCHASE_ORDERS, RAW_COLUMNS, SHIPMENTS, TableSpec
from shelfwise.session import materialize, path_exists
from shelfwise.sources.lake import (
    LakeZones, months_of_files, read_as_text, read_curated, read_quarantine, read_raw, read_rule_results, read_table_scores,
    stored_files, write_curated, write_dq_results, write_quarantine, write_snapshot,
)

@dataclass
class RawBatch:
    """The six raw input tables of one nightly batch, all text columns bound by name."""

    inventory_daily: DataFrame
    purchase_orders: DataFrame
    shipments: DataFrame
    stores: DataFrame
    products: DataFrame
    suppliers: DataFrame


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Where a raw table is stored below ``base``: as ``<name>.parquet``, ``<name>.csv`` or the plain folder ``<name>``."""
    for suffix in (".parquet", ".csv", ""):
        candidate = f"{base.rstrip('/')}/{name}{suffix}"
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no {name} table under {base}")


def load_table(spark: SparkSession, base: str, name: str, source: str | None = None) -> DataFrame:
    """One raw table from ``base`` (``<name>.parquet`` or ``<name>.csv``), columns read as text by name."""
    return read_raw(spark, table_path(spark, base, source or name), RAW_COLUMNS[name], optional=["received_at"])


def load_feed(spark: SparkSession, base: str, name: str = "source_feed") -> DataFrame:
    """An upstream feed with whatever headers it has, all columns as text, to be conformed."""
    return read_as_text(spark, table_path(spark, base, name))


def load_batch(spark: SparkSession, base: str, inventory_file: str = "inventory_daily") -> RawBatch:
    """Load the six inputs; ``inventory_file`` picks which inventory export (clean or corrupted) to use."""
    return RawBatch(
        inventory_daily=load_table(spark, base, "inventory_daily", inventory_file),
        purchase_orders=load_table(spark, base, "purchase_orders"),
        shipments=load_table(spark, base, "shipments"),
        stores=load_table(spark, base, "stores"),
        products=load_table(spark, base, "products"),
        suppliers=load_table(spark, base, "suppliers"),
    )


# --- tagging (typed rows plus failure_reason), no writes -------------------------------------------------

def tag_inventory_failures(raw_inventory: DataFrame, stores: DataFrame, products: DataFrame, run_id: str,
                           run_time: datetime) -> DataFrame:
    return tag_inventory(prepare_inventory(raw_inventory, run_id, run_time), stores, products)


def tag_purchase_order_failures(raw_orders: DataFrame, stores: DataFrame, products: DataFrame,
                                suppliers: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    return tag_purchase_orders(prepare_purchase_orders(raw_orders, run_id, run_time), stores, products, suppliers)


def curated_orders_of(tagged_orders: DataFrame) -> DataFrame:
    return split_rows(tagged_orders)[0]


def tag_shipment_failures(raw_shipments: DataFrame, curated_orders: DataFrame, stores: DataFrame,
                          products: DataFrame, suppliers: DataFrame, run_id: str,
                          run_time: datetime) -> DataFrame:
    typed = prepare_shipments(raw_shipments, run_id, run_time)
    return tag_shipments(typed, curated_orders, stores, products, suppliers)


def tag_batch(batch: RawBatch, run_id: str, run_time: datetime) -> dict[str, DataFrame]:
    """Tagged rows of all three facts; shipments are checked against the curated orders of the same batch."""
    inventory = tag_inventory_failures(batch.inventory_daily, batch.stores, batch.products, run_id, run_time)
    orders = tag_purchase_order_failures(batch.purchase_orders, batch.stores, batch.products, batch.suppliers,
                                         run_id, run_time)
    shipments = tag_shipment_failures(batch.shipments, curated_orders_of(orders), batch.stores, batch.products,
                                      batch.suppliers, run_id, run_time)
    return {INVENTORY.name: inventory, PURCHASE_ORDERS.name: orders, SHIPMENTS.name: shipments}


def run_rule_results(tagged: dict[str, DataFrame], run_id: str, checked_at: str) -> DataFrame:
    """Rule results (one row per table and rule) counted from the failure reasons of tagged rows."""
    parts = [
        rule_results(rule_counts_from_reasons(df, name, RULES_BY_TABLE[name]()), run_id, checked_at)
        for name, df in tagged.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- publishing ------------------------------------------------------------------------------------------

def _publish_fact(spec: TableSpec, tagged: DataFrame, zones: LakeZones, run_time: datetime) -> DataFrame:
    """Write the passing and the failing rows and return the curated ones as stored.

    Each write tags the fact once: that is a pass without a shuffle, while keeping a whole fact would fill the executors'
    disks. A month without a passing row keeps what an earlier run stored, maybe under the same run id, so only the
    months written here, which the new files tell, are read back.
    """
    spark, path = tagged.sparkSession, zones.curated_table(spec.name)
    passed, failed = split_rows(tagged)
    before = stored_files(spark, path, spec)
    write_curated(passed, path, spec)
    months = months_of_files(stored_files(spark, path, spec) - before)
    write_quarantine(failed, zones.quarantine_table(spec.name), spec, iso_seconds(run_time))
    written = spark.createDataFrame(months, "_year int, _month int")
    same_month = [F.col(c).eqNullSafe(F.col(w)) for c, w in zip(spec.partition_columns, written.columns)]
    return read_curated(spark, path, spec).join(written, same_month, "left_semi")


def curated_of_run(spark: SparkSession, zones: LakeZones, spec: TableSpec, run_id: str) -> DataFrame:
    """Stored rows under a run id, with those that a rerun of it left in months it no longer fills."""
    return read_curated(spark, zones.curated_table(spec.name), spec).where(F.col("ingest_run_id") == run_id)


def quarantine_of(spark: SparkSession, zones: LakeZones, spec: TableSpec) -> DataFrame:
    return read_quarantine(spark, zones.quarantine_table(spec.name), spec)


def record_results(spark: SparkSession, zones: LakeZones, names: list[str], run_id: str,
                   run_time: datetime) -> None:
    """Store the tables' rule results and scores under the run id, from what their quarantines hold."""
    # Counting the stored quarantines is exact (only failed rows carry reasons) and avoids another fact pass.
    checked_at = iso_seconds(run_time)
    quarantines = {name: quarantine_of(spark, zones, FACTS[name]) for name in names}
    results = materialize(run_rule_results(quarantines, run_id, checked_at), "rule-results")
    write_dq_results(results, table_scores(results), zones)


def ingest_inventory_run(spark: SparkSession, raw_inventory: DataFrame, stores: DataFrame, products: DataFrame,
                         zones: LakeZones, run_id: str, run_time: datetime,
                         publish_dimensions: bool = True) -> DataFrame:
    """Daily inventory batch; returns this run's curated rows as stored."""
    if publish_dimensions:
        write_snapshot(stores, f"{zones.curated}/stores")
        write_snapshot(products, f"{zones.curated}/products")
    tagged = tag_inventory_failures(raw_inventory, stores, products, run_id, run_time)
    curated = _publish_fact(INVENTORY, tagged, zones, run_time)
    record_results(spark, zones, [INVENTORY.name], run_id, run_time)
    return curated


def ingest_purchase_orders_run(spark: SparkSession, raw_orders: DataFrame, stores: DataFrame,
                               products: DataFrame, suppliers: DataFrame, zones: LakeZones, run_id: str,
                               run_time: datetime) -> DataFrame:
    tagged = tag_purchase_order_failures(raw_orders, stores, products, suppliers, run_id, run_time)
    curated = _publish_fact(PURCHASE_ORDERS, tagged, zones, run_time)
    record_results(spark, zones, [PURCHASE_ORDERS.name], run_id, run_time)
    return curated


def ingest_shipments_run(spark: SparkSession, raw_shipments: DataFrame, raw_orders: DataFrame,
                         stores: DataFrame, products: DataFrame, suppliers: DataFrame, zones: LakeZones,
                         run_id: str, run_time: datetime) -> DataFrame:
    """Validates (and publishes) the orders first, then checks shipments against the curated ones."""
    curated_orders = ingest_purchase_orders_run(spark, raw_orders, stores, products, suppliers, zones, run_id,
                                                run_time)
    tagged = tag_shipment_failures(raw_shipments, curated_orders, stores, products, suppliers, run_id, run_time)
    curated = _publish_fact(SHIPMENTS, tagged, zones, run_time)
    record_results(spark, zones, [SHIPMENTS.name], run_id, run_time)
    return curated


RUN_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("curated_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
])


def full_etl_run(spark: SparkSession, batch: RawBatch, zones: LakeZones, run_id: str,
                 run_time: datetime) -> DataFrame:
    """The nightly run over six raw tables; returns input, curated and quarantined rows per fact."""
    write_snapshot(batch.stores, f"{zones.curated}/stores")
    write_snapshot(batch.products, f"{zones.curated}/products")
    write_snapshot(batch.suppliers, f"{zones.curated}/suppliers")

    inventory = tag_inventory_failures(batch.inventory_daily, batch.stores, batch.products, run_id, run_time)
    curated = {INVENTORY.name: _publish_fact(INVENTORY, inventory, zones, run_time)}
    orders = tag_purchase_order_failures(batch.purchase_orders, batch.stores, batch.products, batch.suppliers,
                                         run_id, run_time)
    curated[PURCHASE_ORDERS.name] = _publish_fact(PURCHASE_ORDERS, orders, zones, run_time)
    shipments = tag_shipment_failures(batch.shipments, curated[PURCHASE_ORDERS.name], batch.stores, batch.products,
                                      batch.suppliers, run_id, run_time)
    curated[SHIPMENTS.name] = _publish_fact(SHIPMENTS, shipments, zones, run_time)
    record_results(spark, zones, [INVENTORY.name, PURCHASE_ORDERS.name, SHIPMENTS.name], run_id, run_time)
    return run_counts(spark, batch, zones, curated)


def run_counts(spark: SparkSession, batch: RawBatch, zones: LakeZones, curated: dict[str, DataFrame]) -> DataFrame:
    """Input, curated and quarantined row totals per fact of a finished run (one small job per count).

    ``curated`` holds the run's curated rows by fact name.
    """
    raw = {INVENTORY.name: batch.inventory_daily, PURCHASE_ORDERS.name: batch.purchase_orders,
           SHIPMENTS.name: batch.shipments}
    rows = []
    for name, spec in FACTS.items():
        rows.append((
            name,
            raw[name].count(),
            curated[name].count(),
            quarantine_of(spark, zones, spec).count(),
        ))
    return spark.createDataFrame(rows, RUN_COUNTS_SCHEMA)


def stored_rule_results(spark: SparkSession, zones: LakeZones, run_id: str | None = None) -> DataFrame:
    df = read_rule_results(spark, zones)
    return df if run_id is None else df.where(F.col("ingest_run_id") == run_id)


def stored_table_scores(spark: SparkSession, zones: LakeZones, run_id: str | None = None) -> DataFrame:
    df = read_table_scores(spark, zones)
    return df if run_id is None else df.where(F.col("ingest_run_id") == run_id)
