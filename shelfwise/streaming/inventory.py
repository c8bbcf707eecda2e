"""Streaming jobs over inventory rows landing in the raw zone.

* ``stream_inventory_ingest``: continuous version of the inventory run. Every copy of a repeated key fails
  ``duplicate_logical_key``, so a row curated early must move to the quarantine when a later row repeats its
  key. A key's copies share one event date: the landing log is partitioned by day, each micro-batch re-tags
  only the days it touched, and each touched month of the curated and quarantine stores is rebuilt from its
  stored rows of other days plus the re-tagged days (Parquet reads and writes; no re-typing or joins of the
  rest of the month). The result after catching up equals the batch run whatever the batch boundaries.
* ``stream_latest_inventory_upsert``: merge late and corrected reports into one row per key, newest
  ``received_at`` winning, with the same day-scoped recompute.
* ``stream_daily_stockouts`` and ``stream_store_freshness``: built-in streaming aggregations. Exact repeated
  rows are dropped with a watermark on ``received_at`` (copies of a row share it), so de-duplication state is
  bounded; aggregate state is one row per day and store, or per store.

All jobs checkpoint progress under ``checkpoint``; a restart resumes from the last committed micro-batch, and
the month-scoped writes make a replayed micro-batch harmless.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_flag
from shelfwise.operators.prepare import iso_seconds, prepare_inventory
from shelfwise.operators.quality import split_rows
from shelfwise.operators.rulesets import tag_inventory
from shelfwise.schemas import INVENTORY
from shelfwise.session import materialize, path_exists
from shelfwise.sources.lake import LakeZones, quarantine_rows, read_curated, read_quarantine
from shelfwise.streaming.landing import (
    append_to_day_log, day_filter, days_in, month_filter, months_of_days, read_log_days, replace_months,
)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_inventory_ingest(spark: SparkSession, landing: DataFrame, stores: DataFrame, products: DataFrame,
                            zones: LakeZones, checkpoint: str, run_id: str, run_time: datetime) -> DataFrame:
    """Consume the landing stream; return the curated store once caught up."""
    log_path = f"{zones.root}/landing_log/{INVENTORY.name}"
    curated_path = zones.curated_table(INVENTORY.name)
    quarantine_path = f"{zones.quarantine}/{INVENTORY.name}_by_month"
    failed_at = iso_seconds(run_time)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = days_in(batch, parse_date("event_date"))
        if not days:
            return
        append_to_day_log(batch, log_path, parse_date("event_date"), batch_id)
        rows = read_log_days(spark, log_path, INVENTORY.name, days)
        tagged = materialize(tag_inventory(prepare_inventory(rows, run_id, run_time), stores, products))
        passed, failed = split_rows(tagged)
        months = months_of_days(days)
        _rebuild_months(spark, passed, curated_path, INVENTORY.typed_schema(), days, months)
        _rebuild_months(spark, quarantine_rows(failed, INVENTORY, failed_at), quarantine_path,
                        INVENTORY.quarantine_schema(), days, months)

    run_until_caught_up(landing, handle, checkpoint)
    return read_curated(spark, curated_path, INVENTORY)


def _rebuild_months(spark: SparkSession, fresh: DataFrame, path: str, schema, days: list, months: list) -> None:
    """Touched months become: their stored rows of untouched days plus the freshly computed touched days.

    Only the stored rows are staged, as a write can't read what it replaces; ``fresh`` goes straight to its months.
    """
    names = schema.fieldNames()
    rebuilt = fresh.select(*names)
    if path_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).where(month_filter(months, "year", "month"))
        rebuilt = materialize(stored.where(~day_filter("event_date", days)).select(*names), "untouched_days").unionByName(rebuilt)
    replace_months(rebuilt, path, months, "year", "month")


def streamed_quarantine(spark: SparkSession, zones: LakeZones) -> DataFrame:
    return read_quarantine(spark, f"{zones.quarantine}/{INVENTORY.name}_by_month", INVENTORY)


def distinct_reports(rows: DataFrame) -> DataFrame:
    """Inventory rows without exact repeats.

    Few rows repeat, so a task that reads a large file would hold nearly all its rows: they are dealt out by key first.
    """
    return rows.repartition(*INVENTORY.key).distinct()


def latest_valid_reports(typed_passing: DataFrame) -> DataFrame:
    """One row per key: the newest received report; keys whose newest reports disagree are left out.

    Two aggregations, no self-join: distinct reports per (key, arrival time), then the newest of those per key. All of
    them work on rows dealt out once, by key.
    """
    key = list(INVENTORY.key)
    cols = typed_passing.columns
    per_time = distinct_reports(typed_passing).groupBy(*key, "received_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*cols)).alias("r"))
    newest = per_time.groupBy(*key).agg(F.max(F.struct("received_at", "_n", "r")).alias("s"))
    return newest.where(F.col("s._n") == 1).select("s.r.*")


def stream_latest_inventory_upsert(spark: SparkSession, landing: DataFrame, stores: DataFrame,
                                   products: DataFrame, zones: LakeZones, checkpoint: str, run_id: str,
                                   run_time: datetime) -> DataFrame:
    """Upsert passing rows by logical key, newest ``received_at`` winning; failing rows go to quarantine."""
    log_path = f"{zones.root}/landing_log/{INVENTORY.name}_upsert"
    merged_path = f"{zones.curated}/{INVENTORY.name}_latest"
    quarantine_path = f"{zones.quarantine}/{INVENTORY.name}_upsert"
    failed_at = iso_seconds(run_time)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = days_in(batch, parse_date("event_date"))
        if not days:
            return
        append_to_day_log(batch, log_path, parse_date("event_date"), batch_id)
        typed = prepare_inventory(read_log_days(spark, log_path, INVENTORY.name, days), run_id, run_time)
        tagged = materialize(tag_inventory(typed, stores, products, check_duplicates=False))
        passed, failed = split_rows(tagged)
        merged = latest_valid_reports(passed.drop("failure_reason"))
        months = months_of_days(days)
        _rebuild_months(spark, merged, merged_path, INVENTORY.typed_schema(with_reason=False), days, months)
        _rebuild_months(spark, quarantine_rows(failed, INVENTORY, failed_at), quarantine_path,
                        INVENTORY.quarantine_schema(), days, months)

    run_until_caught_up(landing, handle, checkpoint)
    schema = INVENTORY.typed_schema(with_reason=False)
    return spark.read.schema(schema).parquet(merged_path).select(*schema.fieldNames())


def stream_daily_stockouts(spark: SparkSession, landing: DataFrame, out_path: str, checkpoint: str,
                           late_after_days: int = 8) -> DataFrame:
    """Running per-day, per-store counts of on-time reports and stockouts, with late reports counted apart.

    A report is on time when it lands before 00:00 UTC of event day plus ``late_after_days``. Exact repeats count
    once. The days that a micro-batch touches are counted anew from the log of all landed rows, so rows count
    however late or out of order they land, and no state grows in memory.
    """
    log_path, day = f"{out_path}_log", parse_date("event_date")
    deadline = (F.unix_date("event_date").cast("long") + late_after_days) * 86400
    on_time = F.unix_seconds("received_at") < deadline
    names = ["event_date", "store_id", "report_rows", "stockout_rows", "late_rows"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(day.isNotNull() & F.col("store_id").isNotNull())
        days = days_in(batch, day)
        if not days:
            return
        append_to_day_log(batch, log_path, day, batch_id)
        rows = distinct_reports(read_log_days(spark, log_path, INVENTORY.name, days)).select(
            day.alias("event_date"), "store_id", "received_at", parse_flag("stockout_flag").alias("stockout_flag"))
        counts = rows.groupBy("event_date", "store_id").agg(
            F.count_if(on_time).alias("report_rows"),
            F.count_if(on_time & F.col("stockout_flag")).alias("stockout_rows"),
            F.count_if(~on_time).alias("late_rows"))
        upsert_by_month(spark, counts, out_path, ["event_date", "store_id"], "event_date")

    run_until_caught_up(landing, handle, checkpoint)
    return spark.read.parquet(out_path).select(*names)


def stream_store_freshness(spark: SparkSession, landing: DataFrame, out_path: str, checkpoint: str,
                           as_of: date, fresh_days: int = 2) -> DataFrame:
    """Per store the newest reported day and arrival time, and whether the store is fresh on ``as_of``."""
    rows = landing.select(parse_date("event_date").alias("event_date"), "store_id", "received_at").where(
        F.col("event_date").isNotNull() & F.col("store_id").isNotNull())
    latest = rows.groupBy("store_id").agg(F.max("event_date").alias("latest_event_date"),
                                          F.max("received_at").alias("latest_received_at"))

    def handle(updates: DataFrame, batch_id: int) -> None:
        upsert_by_bucket(spark, updates, out_path, ["store_id"])

    run_until_caught_up(latest, handle, checkpoint, "update")
    stored = read_upserted(spark, out_path, latest.schema)
    age = F.datediff(F.lit(as_of), F.col("latest_event_date"))
    return stored.select("store_id", "latest_event_date", "latest_received_at", age.cast("int").alias("days_since_latest"),
                         F.when(age <= fresh_days, "Fresh").otherwise("Stale").alias("freshness_status"))


# --- merging streaming updates into a stored result ---------------------------------------------------------

def upsert_by_month(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], date_col: str) -> None:
    """Replace the updated keys' rows; only the months holding updates are rewritten."""
    with_part = updates.withColumns({"_y": F.year(date_col), "_m": F.month(date_col)})
    merge_partitions(spark, with_part, path, keys, ["_y", "_m"])


def upsert_by_bucket(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                     buckets: int = 16) -> None:
    """Replace the updated keys' rows in a table hashed into ``buckets`` folders."""
    with_part = updates.withColumn("_b", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    merge_partitions(spark, with_part, path, keys, ["_b"])


def merge_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                     part_cols: list[str]) -> None:
    """Upsert ``updates`` by ``keys`` into a partitioned table, rewriting only the partitions they touch.

    The merged partitions are checkpointed before the write, so the table is never read and overwritten by
    the same job.
    """
    updates = materialize(updates)
    touched = [tuple(r) for r in updates.select(*part_cols).distinct().collect()]
    if not touched:
        return
    data_cols = [c for c in updates.columns if c not in part_cols]
    merged = updates.select(*data_cols, *part_cols)
    if path_exists(spark, path):
        cond = F.lit(False)
        for values in touched:
            match = F.lit(True)
            for col, v in zip(part_cols, values):
                match = match & (F.col(col).isNull() if v is None else (F.col(col) == v))
            cond = cond | match
        current = spark.read.schema(updates.schema).parquet(path).where(cond)
        kept = current.join(updates.select(*keys), [current[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
        merged = kept.select(*data_cols, *part_cols).unionByName(merged)
    merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*part_cols).parquet(path))


def read_upserted(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path).select(*schema.fieldNames())
