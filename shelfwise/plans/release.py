"""A second chance for quarantined rows, once what they refer to has arrived.

Rows that now pass join the curated months where they belong, beside the rows already there; the others stay in the
quarantine with the reasons of the new check. Both outcomes are first stored below the lake's ``_release`` folder, so a
release that stops part way is finished by the next one under the same run id, which adds only the rows still missing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.prepare import iso_seconds, stamp_lineage
from shelfwise.operators.quality import split_rows
from shelfwise.operators.repair import repair_inventory
from shelfwise.operators.rulesets import tag_shipments
from shelfwise.plans.pipeline import quarantine_of, record_results
from shelfwise.schemas import INVENTORY, PURCHASE_ORDERS, SHIPMENTS, TableSpec
from shelfwise.session import materialize, path_exists
from shelfwise.sources.lake import LakeZones, add_to_curated, read_curated, read_quarantine, write_quarantine


def _unfinished_attempt(spark: SparkSession, folder: str) -> str:
    attempt = 0
    while path_exists(spark, f"{folder}/{attempt}/done/_SUCCESS"):
        attempt += 1
    return f"{folder}/{attempt}"


def _decide(spark: SparkSession, zones: LakeZones, spec: TableSpec, tag: Callable[[DataFrame], DataFrame],
            run_id: str, run_time: datetime, folder: str) -> None:
    """Check the quarantine again and store all its rows with their new reasons, then the rows that stay behind."""
    typed = quarantine_of(spark, zones, spec).drop("table_name", "failed_at", "ingest_run_id", "processed_at")
    checked = f"{folder}/checked"
    tag(stamp_lineage(typed, run_id, run_time)).write.mode("overwrite").parquet(checked)
    write_quarantine(split_rows(spark.read.parquet(checked))[1], f"{folder}/kept", spec, iso_seconds(run_time))


def _not_yet_stored(released: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """The released rows without those that a stopped release has already added; repeated rows count each."""
    months = released.select(*[F.col(c).alias(f"_{c}") for c in spec.partition_columns]).distinct()
    same_month = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spec.partition_columns]
    return released.exceptAll(stored.join(months, same_month, "left_semi"))


def release_quarantined(spark: SparkSession, zones: LakeZones, spec: TableSpec, tag: Callable[[DataFrame], DataFrame],
                        run_id: str, run_time: datetime) -> DataFrame:
    """Check a fact's quarantined rows again with ``tag`` and return the released ones.

    ``tag`` gets the rows with their old reasons and returns them with new ones. Released rows carry ``run_id``. Without
    newly passing rows the curated store stays as it is.
    """
    attempt = _unfinished_attempt(spark, f"{zones.root}/_release/{spec.name}/{run_id}")
    stopped_before = path_exists(spark, f"{attempt}/kept/_SUCCESS")
    if not stopped_before:
        _decide(spark, zones, spec, tag, run_id, run_time, attempt)
    released = split_rows(spark.read.parquet(f"{attempt}/checked").select(*spec.typed_schema().fieldNames()))[0]
    curated = zones.curated_table(spec.name)
    # The missing rows are stored first, as a write can't read the months it adds to.
    missing = materialize(_not_yet_stored(released, read_curated(spark, curated, spec), spec), "released") if stopped_before else released
    if not missing.isEmpty():
        add_to_curated(missing, curated, spec)
    kept = read_quarantine(spark, f"{attempt}/kept", spec).drop("table_name", "failed_at")
    write_quarantine(kept, zones.quarantine_table(spec.name), spec, iso_seconds(run_time))
    record_results(spark, zones, [spec.name], run_id, run_time)
    spark.range(0).write.mode("overwrite").parquet(f"{attempt}/done")
    return released


def release_quarantined_shipments(spark: SparkSession, zones: LakeZones, stores: DataFrame, products: DataFrame,
                                  suppliers: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Release the shipments that pass against all purchase orders curated so far; returns the curated shipments."""
    orders = read_curated(spark, zones.curated_table(PURCHASE_ORDERS.name), PURCHASE_ORDERS)
    release_quarantined(spark, zones, SHIPMENTS, lambda rows: tag_shipments(rows, orders, stores, products, suppliers),
                        run_id, run_time)
    return read_curated(spark, zones.curated_table(SHIPMENTS.name), SHIPMENTS)


def repair_quarantined_inventory(spark: SparkSession, zones: LakeZones, stores: DataFrame, products: DataFrame,
                                 run_id: str, run_time: datetime) -> DataFrame:
    """Release the quarantined inventory rows whose faults can be mended; returns them as they are stored now."""
    curated = read_curated(spark, zones.curated_table(INVENTORY.name), INVENTORY)
    return release_quarantined(spark, zones, INVENTORY, lambda rows: repair_inventory(rows, curated, stores, products), run_id, run_time)
