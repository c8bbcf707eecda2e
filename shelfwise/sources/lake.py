"""Lake zones and their readers and writers.

* Raw inputs bind columns by header name and read them as text (CSV exports, or the same exports as Parquet).
* Curated facts are Snappy Parquet in ``<prefix>year=yyyy/<prefix>month=MM`` folders. Reruns use Spark's
  dynamic partition overwrite: only months present in the new rows are replaced, atomically per month at job
  commit, so a stopped run leaves no visible half-written month and a restart simply writes again.
* Quarantine folders are overwritten on every run, also when empty.
* Rule results and table scores are partitioned by ``ingest_run_id``; a rerun replaces only its own run.
* Dimensions are full-overwrite snapshots.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import RAW_TYPES, RULE_RESULTS_SCHEMA, TABLE_SCORES_SCHEMA, TableSpec
from shelfwise.session import path_exists


@dataclass(frozen=True)
class LakeZones:
    """Base folders of the four zones; every table has one folder below its zone."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def dq(self) -> str:
        return f"{self.root}/dq_results"

    def curated_table(self, name: str) -> str:
        return f"{self.curated}/{name}"

    def quarantine_table(self, name: str) -> str:
        return f"{self.quarantine}/{name}"

    @property
    def rule_results(self) -> str:
        return f"{self.dq}/rule_results"

    @property
    def table_scores(self) -> str:
        return f"{self.dq}/table_scores"


# Quotes inside quoted text are doubled, and a quoted text may hold commas and line breaks.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}


def _open_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A table as stored. Records of a CSV file may span lines, so one task reads a whole file: keep exports in many."""
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False).csv(path)
    return spark.read.parquet(path)


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw export with all its columns, whatever their headers, as text."""
    df = _open_raw(spark, path)
    return df.select(*[df[f"`{c}`"].cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, path: str, columns: Sequence[str], fmt: str | None = None,
             optional: Sequence[str] = ()) -> DataFrame:
    """Read a raw export, binding the named columns by header and keeping them as text.

    ``fmt`` is ``csv`` or ``parquet``; by default it follows the path's extension. The few columns that arrive
    typed (arrival timestamps, stored counts) keep their type. An absent ``optional`` column is NULL.
    """
    df = _open_raw(spark, path, fmt)
    df = df.withColumns({c: F.lit(None) for c in optional if c in columns and c not in df.columns})
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}; available {df.columns}")
    return df.select(*[F.col(c).cast(RAW_TYPES.get(c, "string")).alias(c) for c in columns])


def write_snapshot(df: DataFrame, path: str) -> None:
    """Full overwrite of an unpartitioned table (dimensions)."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_columns: Sequence[str],
                       max_records_per_file: int = 5_000_000, balance_files: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay byte-for-byte as they were.

    One shuffle by partition lets AQE split a huge month over several files and coalesce small ones, so the
    number of files follows the data. Without ``balance_files`` each task writes the months its rows fall in.
    """
    if balance_files:
        df = df.hint("rebalance", *partition_columns)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_columns)
       .parquet(path))


def _with_month_folders(df: DataFrame, spec: TableSpec, balance_files: bool = True) -> DataFrame:
    """Name months as their folders do. Rows are dealt out by the plain numbers, so these texts are made afterwards."""
    year_col, month_col = spec.partition_columns
    if balance_files:
        df = df.hint("rebalance", year_col, month_col)
    return df.withColumns({
        year_col: F.when(F.col(year_col).isNotNull(), F.format_string("%04d", F.col(year_col))),
        month_col: F.when(F.col(month_col).isNotNull(), F.format_string("%02d", F.col(month_col))),
    })


def write_curated(df: DataFrame, path: str, spec: TableSpec, balance_files: bool = True) -> None:
    """Curated fact by month: folders carry a four-digit year and a two-digit month (``month=03``)."""
    replace_partitions(_with_month_folders(df, spec, balance_files), path, spec.partition_columns, balance_files=False)


def add_to_curated(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Add rows to the months they fall in; the files already there stay. A stopped write may leave some of the rows."""
    _with_month_folders(df, spec).write.mode("append").partitionBy(*spec.partition_columns).parquet(path)


def read_curated(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Curated fact read back with its declared schema (int partition columns, never inferred)."""
    schema = spec.typed_schema(with_reason=True)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_files(spark: SparkSession, path: str, spec: TableSpec) -> set[str]:
    """The files of a curated fact; none if nothing was ever stored."""
    return set(read_curated(spark, path, spec).inputFiles()) if path_exists(spark, path) else set()


def months_of_files(files: Iterable[str]) -> list[tuple[int | None, int | None]]:
    """The (year, month) folders that hold the files, None for rows without a date."""
    folders = {tuple(part.partition("=")[2] for part in file.split("/")[-3:-1]) for file in files}
    return [tuple(int(value) if value.isdigit() else None for value in folder) for folder in folders]


def quarantine_rows(failed: DataFrame, spec: TableSpec, failed_at: str) -> DataFrame:
    return failed.select(
        *[F.col(c) for c in failed.columns],
        F.lit(spec.name).alias("table_name"),
        F.lit(failed_at).alias("failed_at"),
    )


def write_quarantine(failed: DataFrame, path: str, spec: TableSpec, failed_at: str) -> None:
    """Overwrite the table's quarantine folder with this run's failed rows, even when there are none."""
    quarantine_rows(failed, spec, failed_at).write.mode("overwrite").parquet(path)


def read_quarantine(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    schema = spec.quarantine_schema()
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _replace_run(df: DataFrame, path: str) -> None:
    (df.coalesce(1).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("ingest_run_id", "table_name")
       .parquet(path))


def write_dq_results(results: DataFrame, scores: DataFrame, zones: LakeZones) -> None:
    """Store rule results and scores per run and table, replacing only that run's earlier rows of the tables."""
    _replace_run(results, zones.rule_results)
    _replace_run(scores, zones.table_scores)


def _read_by_run(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The run id is a partition column; an explicit schema keeps it text (``001`` must not become 1).
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_rule_results(spark: SparkSession, zones: LakeZones) -> DataFrame:
    return _read_by_run(spark, zones.rule_results, RULE_RESULTS_SCHEMA)


def read_table_scores(spark: SparkSession, zones: LakeZones) -> DataFrame:
    return _read_by_run(spark, zones.table_scores, TABLE_SCORES_SCHEMA)


def export_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Header CSV export per table (ISO dates), one folder per table; returns the written paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}.csv"
        df.write.mode("overwrite").options(**CSV_OPTIONS, dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False,
                                           ignoreTrailingWhiteSpace=False).csv(path)
        paths[name] = path
    return paths


def export_json(df: DataFrame, path: str) -> None:
    """Persist a (one-row) summary frame as a JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)

