"""Streaming sources and month-scoped storage shared by the streaming jobs.

Landing: raw exports arrive as Parquet (or CSV) files in a landing folder; the file source replays them in
arrival order, ``files_per_trigger`` files per micro-batch.

Landing log: every micro-batch appends its raw rows to a log partitioned by (day or month, batch). The batch
id is part of the partition, and writing uses dynamic partition overwrite, so a micro-batch that is replayed
after a failure rewrites exactly its own files instead of adding a second copy. Jobs then recompute only the
days (or months) a batch touched, reading just those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import RAW_COLUMNS, RAW_TYPES
from shelfwise.session import path_exists


def raw_schema(table: str) -> T.StructType:
    types = {"timestamp": T.TimestampType(), "bigint": T.LongType()}
    return T.StructType([T.StructField(c, types.get(RAW_TYPES.get(c, ""), T.StringType()))
                         for c in RAW_COLUMNS[table]])


def read_landing(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """Stream of raw rows landing in ``folder``; text columns bound by name, as in batch reads."""
    reader = spark.readStream.schema(raw_schema(table)).option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(folder)


def append_to_log(batch: DataFrame, log_path: str, month_of: tuple[Column, Column], batch_id: int) -> None:
    """Idempotently append one micro-batch to the landing log, partitioned by (year, month, batch)."""
    year, month = month_of
    (batch.select("*", year.cast("int").alias("_year"), month.cast("int").alias("_month"),
                  F.lit(batch_id).cast("long").alias("_batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_year", "_month", "_batch").parquet(log_path))


def months_in(batch: DataFrame, month_of: tuple[Column, Column]) -> list[tuple]:
    """Distinct (year, month) values of a micro-batch: a calendar-bounded list, small by construction."""
    year, month = month_of
    return [tuple(r) for r in batch.select(year.cast("int").alias("y"), month.cast("int").alias("m"))
            .distinct().collect()]


def month_filter(months: Sequence[tuple], year_col: str, month_col: str) -> Column:
    cond = F.lit(False)
    for y, m in months:
        y_cond = F.col(year_col).isNull() if y is None else F.col(year_col) == y
        m_cond = F.col(month_col).isNull() if m is None else F.col(month_col) == m
        cond = cond | (y_cond & m_cond)
    return cond


def read_log_months(spark: SparkSession, log_path: str, table: str, months: Sequence[tuple]) -> DataFrame:
    """Raw rows of the given months from the log (partition pruning on year and month)."""
    schema = T.StructType(list(raw_schema(table).fields) + [
        T.StructField("_year", T.IntegerType()), T.StructField("_month", T.IntegerType()),
        T.StructField("_batch", T.LongType())])
    log = spark.read.schema(schema).parquet(log_path)
    return log.where(month_filter(months, "_year", "_month")).select(*RAW_COLUMNS[table])


def append_to_day_log(batch: DataFrame, log_path: str, day: Column, batch_id: int) -> None:
    """Idempotently append one micro-batch to a landing log partitioned by (day, batch).

    A task sorts its rows by day to write them, so they are dealt out by day first: else it would hold all rows that it reads.
    """
    (batch.select("*", day.cast("date").alias("_day"), F.lit(batch_id).cast("long").alias("_batch"))
     .hint("rebalance", "_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_day", "_batch").parquet(log_path))


def days_in(batch: DataFrame, day: Column) -> list:
    """Distinct days (None for rows without one) of a micro-batch: bounded by the calendar."""
    return [r[0] for r in batch.select(day.cast("date").alias("d")).distinct().collect()]


def day_filter(column: str, days: Sequence) -> Column:
    """Rows whose ``column`` is one of ``days``; None selects rows without a day."""
    known = [d for d in days if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(column).isNull()
    return cond


def read_log_days(spark: SparkSession, log_path: str, table: str, days: Sequence) -> DataFrame:
    """Raw rows of the given days from a day-partitioned log (partition pruning on the day)."""
    schema = T.StructType(list(raw_schema(table).fields) + [
        T.StructField("_day", T.DateType()), T.StructField("_batch", T.LongType())])
    log = spark.read.schema(schema).parquet(log_path)
    return log.where(day_filter("_day", days)).select(*RAW_COLUMNS[table])


def months_of_days(days: Sequence) -> list[tuple]:
    return sorted({(None, None) if d is None else (d.year, d.month) for d in days}, key=str)


def replace_months(df: DataFrame, path: str, months: Sequence[tuple], year_col: str, month_col: str) -> None:
    """Make the stored months equal ``df``'s rows of those months, including months that are now empty.

    Months with rows are replaced by one dynamic-overwrite write; a month left without rows is overwritten
    with an empty file set, since dynamic overwrite only touches partitions that receive rows. The new files tell which
    months had rows, so ``df`` is worked out once. Rows are dealt out by month, as a task sorts all that it writes.
    """
    spark = df.sparkSession
    stored_files = lambda: set(spark.read.schema(df.schema).parquet(path).inputFiles())
    before = stored_files() if path_exists(spark, path) else set()
    padded = df.hint("rebalance", year_col, month_col).withColumns({
        year_col: F.when(F.col(year_col).isNotNull(), F.format_string("%04d", F.col(year_col))),
        month_col: F.when(F.col(month_col).isNotNull(), F.format_string("%02d", F.col(month_col))),
    })
    (padded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(year_col, month_col).parquet(path))
    folders = {file.rsplit("/", 1)[0] for file in stored_files() - before}
    empty_schema = T.StructType([f for f in df.schema.fields if f.name not in (year_col, month_col)])
    for y, m in months:
        folder_y = "__HIVE_DEFAULT_PARTITION__" if y is None else f"{y:04d}"
        folder_m = "__HIVE_DEFAULT_PARTITION__" if m is None else f"{m:02d}"
        month = f"/{year_col}={folder_y}/{month_col}={folder_m}"
        if not any(folder.endswith(month) for folder in folders):
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(path + month)
