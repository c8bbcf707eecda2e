"""Catalog publishing: external tables over the lake folders, partition discovery and the named views.

Tables are unmanaged (``USING parquet LOCATION``), so dropping or re-pointing one never touches data. Views
are the library's view functions over the catalog tables, published as temporary views for ad hoc SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans import monitoring, views
from shelfwise.schemas import (
    DIMENSION_COLUMNS, FACTS, INVENTORY, PURCHASE_ORDERS, RULE_RESULTS_SCHEMA, SHIPMENTS, TABLE_SCORES_SCHEMA,
    TableSpec,
)
from shelfwise.sources.lake import LakeZones

LAKE_DB = "inventory_lake"
DQ_DB = "inventory_dq"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _declare(spark: SparkSession, name: str, schema: T.StructType, location: str,
             partitions: tuple[str, ...] = ()) -> None:
    """Create the external table, or re-point it when it already names another folder."""
    exists = spark.catalog.tableExists(name)
    if exists:
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
        if current and current[0]["data_type"].rstrip("/").endswith(location.split("://")[-1].rstrip("/")):
            return
        spark.sql(f"DROP TABLE {name}")
    part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl_columns(schema)}) USING parquet{part} LOCATION '{location}'")


def register_tables(spark: SparkSession, zones: LakeZones, lake_db: str = LAKE_DB,
                    dq_db: str = DQ_DB) -> list[str]:
    """Declare 11 tables: three curated facts, three dimensions, three quarantines and the two DQ tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake_db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dq_db}")
    names = []
    for spec in FACTS.values():
        name = f"{lake_db}.{spec.name}"
        _declare(spark, name, spec.typed_schema(), zones.curated_table(spec.name), spec.partition_columns)
        names.append(name)
    for dim, cols in DIMENSION_COLUMNS.items():
        name = f"{lake_db}.{dim}"
        _declare(spark, name, T.StructType([T.StructField(c, T.StringType()) for c in cols]),
                 f"{zones.curated}/{dim}")
        names.append(name)
    for spec in FACTS.values():
        name = f"{dq_db}.quarantine_{spec.name}"
        _declare(spark, name, spec.quarantine_schema(), zones.quarantine_table(spec.name))
        names.append(name)
    for table, schema, path in (("dq_rule_results", RULE_RESULTS_SCHEMA, zones.rule_results),
                                ("dq_table_scores", TABLE_SCORES_SCHEMA, zones.table_scores)):
        name = f"{dq_db}.{table}"
        ordered = T.StructType([f for f in schema.fields if f.name not in ("ingest_run_id", "table_name")]
                               + [schema["ingest_run_id"], schema["table_name"]])
        _declare(spark, name, ordered, path, ("ingest_run_id", "table_name"))
        names.append(name)
    return names


def recover_partitions(spark: SparkSession, lake_db: str = LAKE_DB, dq_db: str = DQ_DB) -> None:
    """Make newly written partition folders visible to the catalog tables."""
    for spec in FACTS.values():
        spark.catalog.recoverPartitions(f"{lake_db}.{spec.name}")
    for table in ("dq_rule_results", "dq_table_scores"):
        spark.catalog.recoverPartitions(f"{dq_db}.{table}")


def _fact(spark: SparkSession, db: str, spec: TableSpec) -> DataFrame:
    return spark.table(f"{db}.{spec.name}").select(*spec.typed_schema().fieldNames())


def register_views(spark: SparkSession, lake_db: str = LAKE_DB, dq_db: str = DQ_DB,
                   as_of=None) -> list[str]:
    """Publish the eight business and seven monitoring views as ``vw_<name>`` temporary views."""
    inventory = _fact(spark, lake_db, INVENTORY)
    shipments = _fact(spark, lake_db, SHIPMENTS)
    products = spark.table(f"{lake_db}.products")
    suppliers = spark.table(f"{lake_db}.suppliers")
    results = spark.table(f"{dq_db}.dq_rule_results").select(*RULE_RESULTS_SCHEMA.fieldNames())
    scores = spark.table(f"{dq_db}.dq_table_scores").select(*TABLE_SCORES_SCHEMA.fieldNames())
    quarantines = [spark.table(f"{dq_db}.quarantine_{s.name}") for s in (INVENTORY, PURCHASE_ORDERS, SHIPMENTS)]
    inventory_quarantine = quarantines[0]
    published = {
        "vw_inventory_health": views.inventory_health(inventory),
        "vw_stockout_rate_by_store": views.stockout_rate_by_store(inventory),
        "vw_stockout_rate_by_category": views.stockout_rate_by_category(inventory),
        "vw_products_below_reorder_threshold": views.products_below_reorder_threshold(inventory, products),
        "vw_sales_velocity": views.sales_velocity(inventory),
        "vw_inventory_coverage_days": views.inventory_coverage_days(inventory),
        "vw_revenue_at_risk": views.revenue_at_risk(inventory),
        "vw_supplier_delay_rate": views.supplier_delay_rate(shipments, suppliers),
        "vw_latest_dq_status": monitoring.latest_dq_status(results),
        "vw_failed_rules_by_severity": monitoring.failed_rules_by_severity(results),
        "vw_quarantine_summary": monitoring.quarantine_summary(quarantines),
        "vw_quality_score_trend": scores.select("ingest_run_id", "table_name", "checked_at", "quality_score",
                                                "passed_rules", "failed_rules"),
        "vw_dataset_freshness_status": monitoring.dataset_freshness_status(
            inventory, as_of if as_of is not None else F.current_date()),
        "vw_row_count_anomaly": monitoring.row_count_anomaly(inventory),
        "vw_row_level_quality_summary": monitoring.row_level_quality_summary(inventory, inventory_quarantine),
    }
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return list(published)


def catalog_listing(spark: SparkSession, tables: list[str], view_names: list[str]) -> DataFrame:
    """One row per published table or view with its row count."""
    rows = [(name, "table", spark.table(name).count()) for name in tables]
    rows += [(name, "view", spark.table(name).count()) for name in view_names]
    schema = T.StructType([
        T.StructField("object_name", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)

