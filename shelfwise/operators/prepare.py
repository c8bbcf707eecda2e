"""Typing of raw fact extracts (text in, typed columns out) with run lineage and month partition values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_flag, parse_number
from shelfwise.schemas import INVENTORY, ISO_SECONDS, PURCHASE_ORDERS, SHIPMENTS, TableSpec


def as_utc(moment: datetime) -> datetime:
    """Treat a naive run time as UTC so literals do not depend on the session time zone."""
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)


def iso_seconds(moment: datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a run time, computed once on the driver."""
    return as_utc(moment).strftime(ISO_SECONDS)


def typed_column(spec: TableSpec, column: str) -> Column:
    if column in spec.dates:
        return parse_date(column).alias(column)
    if column in spec.numbers:
        return parse_number(column).alias(column)
    if column in spec.flags:
        return parse_flag(column).alias(column)
    if column in spec.passthrough:
        return F.col(column).cast("timestamp").alias(column)
    return F.col(column).cast("string").alias(column)


def lineage_columns(run_id: str, run_time: datetime) -> list[Column]:
    return [
        F.lit(run_id).cast("string").alias("ingest_run_id"),
        F.lit(as_utc(run_time)).cast("timestamp").alias("processed_at"),
    ]


def prepare_fact(raw: DataFrame, spec: TableSpec, run_id: str, run_time: datetime) -> DataFrame:
    """Typed columns in table order, lineage, then int year and month of the partition date, whose text is parsed once."""
    typed = raw.select(*[typed_column(spec, c) for c in spec.typed_order], *lineage_columns(run_id, run_time))
    return add_month_partition(typed, spec.partition_date, spec.partition_prefix)


def prepare_inventory(raw: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    return prepare_fact(raw, INVENTORY, run_id, run_time)


def prepare_purchase_orders(raw: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    return prepare_fact(raw, PURCHASE_ORDERS, run_id, run_time)


def prepare_shipments(raw: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    return prepare_fact(raw, SHIPMENTS, run_id, run_time)


def stamp_lineage(df: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Add ``ingest_run_id`` and ``processed_at`` (one run time for every row)."""
    return df.select("*", *lineage_columns(run_id, run_time))


def add_month_partition(df: DataFrame, date_column: str, prefix: str = "") -> DataFrame:
    """Add int ``<prefix>year`` and ``<prefix>month`` of a date column (NULL for a NULL date)."""
    return df.withColumns({f"{prefix}year": F.year(date_column).cast("int"),
                           f"{prefix}month": F.month(date_column).cast("int")})
