"""Crawl raw tables: register them in the catalog and profile every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.parsing import parse_date, parse_number, strip_edges

RAW_DB = "inventory_raw"
#: Texts that a flag may hold, in lower case and trimmed.
FLAG_TEXTS = ("true", "false", "yes", "no", "y", "n", "t", "f", "1", "0")
#: Share of a column's filled values that must agree on a type.
AGREEMENT = 0.9


def register_raw_tables(spark: SparkSession, paths: dict[str, str], db: str = RAW_DB) -> dict[str, str]:
    """Declare a table over each stored Parquet folder or file, with its columns; returns the tables' full names.

    A table of that name is declared anew if it only points at files, and an error if it owns them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    names = {}
    for name, path in paths.items():
        names[name] = f"{db}.{name}"
        if spark.catalog.tableExists(names[name]):
            if spark.catalog.getTable(names[name]).tableType == "MANAGED":
                raise ValueError(f"{names[name]} holds data of its own")
            spark.sql(f"DROP TABLE {names[name]}")
        spark.catalog.createTable(names[name], path=path, source="parquet", schema=spark.read.parquet(path).schema)
    return names


def _values(table: str, df: DataFrame) -> DataFrame:
    """One row per value: the table, the column's number and the value as text; a timestamp as its microseconds."""
    as_text = [F.unix_micros(F.col(f"`{f.name}`")).cast("string") if isinstance(f.dataType, T.TimestampType)
               else F.col(f"`{f.name}`").cast("string") for f in df.schema]
    return df.select(F.lit(table).alias("table_name"), F.posexplode(F.array(*as_text)).alias("position", "value"))


def _suggested(native: Column) -> Column:
    filled = F.col("row_count") - F.col("null_count") - F.col("blank_count")
    agree = lambda n: (filled > 0) & (F.col(n) >= AGREEMENT * filled)
    return (F.when(native != "string", F.when(native == "timestamp", "timestamp").when(native == "date", "date")
                   .when(native == "boolean", "boolean").otherwise("double"))
            .when(agree("date_count"), "date").when(agree("number_count"), "double").when(agree("flag_count"), "boolean").otherwise("string"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column with counts, lengths and a suggested type.

    All columns of all tables go through one grouping by value: each distinct value is then read as a number or date only
    once, and counts of distinct values are exact.
    """
    spark = next(iter(tables.values())).sparkSession
    listed = [(name, i, f.name, f.dataType.simpleString()) for name, df in tables.items() for i, f in enumerate(df.schema)]
    columns = spark.createDataFrame(listed, "table_name string, position int, column_name string, native string")
    values = None
    for name, df in tables.items():
        values = _values(name, df) if values is None else values.unionByName(_values(name, df))
    distinct = values.groupBy("table_name", "position", "value").agg(F.count("*").alias("n")).join(F.broadcast(columns), ["table_name", "position"])
    text = F.when(F.col("native") == "string", F.col("value"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    found = distinct.groupBy("table_name", "position").agg(
        F.sum("n").alias("row_count"), total(F.col("value").isNull()).alias("null_count"), total(strip_edges(text) == "").alias("blank_count"),
        F.count("value").alias("distinct_count"), total(parse_number(text).isNotNull()).alias("number_count"),
        total(parse_date(text).isNotNull()).alias("date_count"), total(F.lower(F.trim(text)).isin(*FLAG_TEXTS)).alias("flag_count"),
        F.min(F.length(text)).alias("min_length"), F.max(F.length(text)).alias("max_length"))
    counts = ["row_count", "null_count", "blank_count", "distinct_count", "number_count", "date_count", "flag_count"]
    whole = columns.join(found, ["table_name", "position"], "left").fillna(0, counts)
    return whole.select("table_name", "column_name", *counts[:-1], "min_length", "max_length",
                        _suggested(F.col("native")).alias("suggested_type"))
