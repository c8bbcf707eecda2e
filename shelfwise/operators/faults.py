"""Seeded fault injection: corrupt a clean conformed inventory table to measure what the rules catch.

Rows get a reproducible position from a seeded hash of their values (identical rows are interchangeable, so
ties among them do not change the result). Six disjoint position ranges receive one fault each, then a second
seeded order picks rows of the corrupted table to append again as duplicates. Derived stock and flags are left
as they were, just as a broken upstream system would leave them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.sequence import assign_sequence_ids, first_by_hash, hash_prefix, locate_position, seeded_hash
from shelfwise.session import materialize

# Fault names in the order their row slices are taken.
FAULTS = (
    "null_product_id", "null_store_id", "negative_inventory_on_hand", "negative_units_sold",
    "non_positive_price", "future_event_date",
)
DUPLICATE_FAULT = "duplicate_logical_key_row"
FUTURE_DAYS = 45

FAULT_COUNTS_SCHEMA = T.StructType([
    T.StructField("fault_name", T.StringType()),
    T.StructField("affected_rows", T.LongType()),
])


def fault_plan(n: int, rate: float) -> tuple[list[int], int]:
    """Rows per fault slice and the number of duplicates for ``n`` clean rows at ``rate``."""
    if rate > 0.5:
        raise ValueError("fault rate above 0.5")
    if rate <= 0 or n == 0:
        return [0] * len(FAULTS), 0
    n_bad = max(1, int(n * rate))
    per = max(1, n_bad // 6)
    sizes, taken = [], 0
    for _ in FAULTS:
        size = min(per, n - taken)
        sizes.append(size)
        taken += size
    duplicates = min(n, max(1, n_bad - taken))
    return sizes, duplicates


def _negated(c: str):
    return F.when(F.col(c).isNull(), F.lit(-1.0)).otherwise(-F.abs(F.col(c)))


def inject_faults(clean: DataFrame, rate: float, seed: int, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Return the corrupted table and one row per fault with the rows it affected."""
    spark: SparkSession = clean.sparkSession
    columns = clean.columns
    clean = materialize(clean)
    n = clean.count()
    sizes, duplicates = fault_plan(n, rate)
    counts = spark.createDataFrame(
        [(name, size) for name, size in zip(FAULTS, sizes)] + [(DUPLICATE_FAULT, duplicates)], FAULT_COUNTS_SCHEMA)
    if sum(sizes) == 0 and duplicates == 0:
        return clean, counts

    hashed = clean.withColumn("_h", seeded_hash(seed, columns))
    last, _ = locate_position(hashed, "_h", sum(sizes))  # rows beyond this prefix keep their values and need no place
    ranked = assign_sequence_ids(hashed.where(hash_prefix("_h") <= last), ["_h", *columns], "_pos")
    bounds, start = {}, 0
    for name, size in zip(FAULTS, sizes):
        bounds[name] = (start, start + size)
        start += size

    def hit(name: str):
        lo, hi = bounds[name]
        return (F.col("_pos") > lo) & (F.col("_pos") <= hi)

    future = as_of + timedelta(days=FUTURE_DAYS)
    corrupted = ranked.select(
        F.when(hit("future_event_date"), F.lit(future)).otherwise(F.col("event_date")).alias("event_date"),
        F.when(hit("null_store_id"), F.lit(None).cast("string")).otherwise(F.col("store_id")).alias("store_id"),
        F.when(hit("null_product_id"), F.lit(None).cast("string")).otherwise(F.col("product_id")).alias("product_id"),
        "category", "region",
        F.when(hit("negative_inventory_on_hand"), _negated("inventory_on_hand"))
         .otherwise(F.col("inventory_on_hand")).alias("inventory_on_hand"),
        F.when(hit("negative_units_sold"), _negated("units_sold")).otherwise(F.col("units_sold")).alias("units_sold"),
        "units_ordered", "demand_forecast",
        F.when(hit("non_positive_price"), _negated("price")).otherwise(F.col("price")).alias("price"),
        "discount", "promotion_flag", "available_stock", "stockout_flag",
    ).select(*columns)
    corrupted = materialize(corrupted.unionByName(hashed.where(hash_prefix("_h") > last).select(*columns)))
    return corrupted.unionByName(first_by_hash(corrupted, seed + 1, columns, duplicates)), counts
