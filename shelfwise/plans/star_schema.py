"""The batch that turns the upstream feed into a star schema.

Steps: conform the feed; derive the store and product dimensions; take each product's supplier from the
product master; plan replenishment orders; audit the result; optionally corrupt a copy of the inventory at a
fault rate; export every table as header CSV and the batch profile as a JSON document beside them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.audits import dataset_integrity_audit, dataset_summary
from shelfwise.operators.derive import derive_products, derive_stores, plan_purchase_orders, product_settings
from shelfwise.operators.faults import inject_faults
from shelfwise.operators.feed import conform_source_feed
from shelfwise.schemas import RAW_COLUMNS
from shelfwise.session import materialize
from shelfwise.sources.lake import export_csv, export_json, read_as_text

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _empty_shipments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType())
                                                   for c in RAW_COLUMNS["shipments"]]))


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def build_star_schema(spark: SparkSession, feed: DataFrame, product_master: DataFrame, suppliers: DataFrame,
                      out_folder: str, seed: int = 42, fault_rate: float = 0.0,
                      as_of: date | None = None, strict: bool = False) -> DataFrame:
    """Write the star schema CSVs and summary under ``out_folder``; return one row per exported table.

    The audit comes first: with ``strict``, a violated check raises AuditFailure and nothing is exported.
    """
    as_of = as_of or date.today()
    # The audit, the exports and the summary all read these tables, so each one is worked out once.
    conformed = materialize(conform_source_feed(feed), "conformed")
    stores = derive_stores(conformed).withColumns({
        "store_type": F.lit(None).cast("string"), "opened_date": F.lit(None).cast("string")})
    supplier_of = product_settings(product_master).select("product_id", "supplier_id")
    products = materialize(derive_products(conformed).join(supplier_of, "product_id", "left").withColumn(
        "status", F.lit("Active")), "products")
    orders = materialize(plan_purchase_orders(conformed, _as_text(products), suppliers, seed=seed), "orders")

    tables = {
        "stores": materialize(stores.select(*RAW_COLUMNS["stores"]), "stores"),
        "products": products.select("product_id", "product_name", "category", F.col("unit_price"),
                                    "reorder_level", "reorder_quantity", "supplier_id", "status"),
        "suppliers": suppliers,
        "purchase_orders": orders,
        "inventory_daily_clean": conformed,
    }
    faulted, fault_counts = inject_faults(conformed, fault_rate, seed, as_of)
    if fault_rate > 0:
        tables["inventory_daily_with_bad_records"] = faulted
    audit_inputs = [_as_text(conformed), _as_text(tables["stores"]), _as_text(tables["products"]),
                    suppliers, _as_text(orders), _empty_shipments(spark)]
    audit = materialize(dataset_integrity_audit(*audit_inputs, strict=strict), "audit")
    paths = export_csv(tables, out_folder)
    summary = dataset_summary(*audit_inputs)
    faults_map = fault_counts.agg(F.map_from_entries(F.collect_list(F.struct("fault_name", "affected_rows")))
                                  .alias("fault_counts"))
    audit_map = audit.agg(F.map_from_entries(F.collect_list(F.struct("check_name", "violation_count")))
                          .alias("audit"))
    document = summary.crossJoin(faults_map).crossJoin(audit_map).select(
        "*", F.lit(float(fault_rate)).alias("fault_rate"), F.lit(seed).alias("seed"),
        F.lit(as_of).alias("as_of"))
    export_json(document, f"{out_folder}/generation_summary.json")

    rows = [(name, path, read_as_text(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
