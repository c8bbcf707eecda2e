"""Monitoring views over rule results, quarantines and curated facts.

Rule-result views never window over ``table_name`` (three values, so one task would hold a third of the
log): they aggregate per (table, check time) first and pick the latest group with an ordered aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import safe_ratio
from shelfwise.operators.sequence import assign_sequence_ids


def latest_dq_status(results: DataFrame) -> DataFrame:
    """Per table, the results at its greatest ``checked_at`` (ISO text, so text order is time order)."""
    per_time = results.groupBy("table_name", "checked_at").agg(
        F.count(F.lit(1)).alias("total_rules"),
        F.count_if(F.col("status") == "PASS").alias("passed_rules"),
        F.count_if(F.col("status") == "FAIL").alias("failed_rules"),
    )
    latest = per_time.groupBy("table_name").agg(
        F.max(F.struct("checked_at", "total_rules", "passed_rules", "failed_rules")).alias("s"))
    return latest.select(
        "table_name",
        F.col("s.checked_at").alias("latest_checked_at"),
        F.col("s.total_rules").cast("long").alias("total_rules"),
        F.col("s.passed_rules").cast("long").alias("passed_rules"),
        F.col("s.failed_rules").cast("long").alias("failed_rules"),
        safe_ratio(F.col("s.passed_rules"), F.col("s.total_rules")).alias("quality_score"),
    )


def failed_rules_by_severity(results: DataFrame) -> DataFrame:
    """FAIL results of every stored run per table and severity; sums count violations, not distinct rows."""
    return results.where(F.col("status") == "FAIL").groupBy("table_name", "severity").agg(
        F.count(F.lit(1)).alias("failed_rule_count"),
        F.sum("failed_row_count").cast("long").alias("total_failed_rows"),
    )


def quarantine_summary(quarantines: list[DataFrame]) -> DataFrame:
    """Quarantined rows per table and exact failure-reason text (a combination is its own group)."""
    parts = [q.select("table_name", "failure_reason") for q in quarantines]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name", "failure_reason").agg(F.count(F.lit(1)).alias("quarantined_rows"))


def quality_score_trend(results: DataFrame) -> DataFrame:
    """Score of every stored run and table; exact repeated result rows count once."""
    distinct = results.distinct()
    agg = distinct.groupBy("ingest_run_id", "table_name").agg(
        F.max("checked_at").alias("checked_at"),
        F.count_if(F.col("status") == "PASS").alias("passed_rules"),
        F.count_if(F.col("status") == "FAIL").alias("failed_rules"),
    )
    return agg.select(
        "ingest_run_id", "table_name", "checked_at",
        F.coalesce(safe_ratio(F.col("passed_rules"), F.col("passed_rules") + F.col("failed_rules")),
                   F.lit(0.0)).alias("quality_score"),
        F.col("passed_rules").cast("long"),
        F.col("failed_rules").cast("long"),
    )


def quality_score_change(trend: DataFrame) -> DataFrame:
    """Run-over-run change per table, runs ordered by check time then run id.

    There are only three tables, so a window per table would give one task a third of the run log. Instead
    every run gets a gap-free position in (table, check time, run id) order from balanced range partitions; its
    index within the table is that position minus the table's first position, and the preceding run is the
    row at the position before, found with an equi-join on a unique key.
    """
    order = ["table_name", "checked_at", "ingest_run_id"]
    numbered = assign_sequence_ids(trend.select(*order, "quality_score"), order, "_seq")
    first = numbered.groupBy("table_name").agg(F.min("_seq").alias("_first"))
    previous = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col("table_name").alias("_prev_table"),
                               F.col("quality_score").alias("_prev_score"))
    joined = numbered.join(F.broadcast(first), "table_name").join(previous, "_seq", "left")
    prev_score = F.when(F.col("_prev_table") == F.col("table_name"), F.col("_prev_score"))
    return joined.select(
        "ingest_run_id", "table_name", "checked_at",
        (F.col("_seq") - F.col("_first") + 1).cast("int").alias("run_index"),
        "quality_score",
        prev_score.alias("previous_quality_score"),
        (F.col("quality_score") - prev_score).alias("score_change"),
    )


def dataset_freshness_status(df: DataFrame, as_of: date, table_name: str = "inventory_daily",
                             date_column: str = "event_date", fresh_days: int = 2) -> DataFrame:
    """Age of the newest day against ``as_of``; empty input gives no row, future dates read as Fresh."""
    latest = df.groupBy(F.lit(table_name).alias("table_name")).agg(F.max(date_column).alias("latest_event_date"))
    age = F.datediff(F.lit(as_of), F.col("latest_event_date"))
    return latest.select(
        "table_name", "latest_event_date",
        F.lit(as_of).cast("date").alias("as_of_date"),
        age.cast("int").alias("days_since_latest_data"),
        F.when(age <= fresh_days, "Fresh").otherwise("Stale").alias("freshness_status"),
    )


def row_count_anomaly(df: DataFrame, low: float = 0.7, high: float = 1.3,
                      date_column: str = "event_date") -> DataFrame:
    """Per day, row count against the mean daily count; days without rows are absent from both."""
    daily = df.groupBy(date_column).agg(F.count(F.lit(1)).alias("row_count"))
    mean = daily.agg(F.avg("row_count").alias("avg_daily_row_count"))
    joined = daily.crossJoin(F.broadcast(mean))
    ratio = safe_ratio(F.col("row_count"), F.col("avg_daily_row_count"))
    return joined.select(
        F.col(date_column).alias("event_date"), "row_count", "avg_daily_row_count",
        ratio.alias("row_count_ratio"),
        F.when((ratio < low) | (ratio > high), "Possible Anomaly").otherwise("Normal").alias("anomaly_status"),
    )


def row_level_quality_summary(curated: DataFrame, quarantined: DataFrame,
                              table_name: str = "inventory_daily") -> DataFrame:
    """One row: curated, quarantined and total rows and the row pass rate (NULL when both are empty)."""
    c = curated.agg(F.count(F.lit(1)).alias("curated_rows"))
    q = quarantined.agg(F.count(F.lit(1)).alias("quarantined_rows"))
    both = c.crossJoin(q)
    total = F.col("curated_rows") + F.col("quarantined_rows")
    return both.select(
        F.lit(table_name).alias("table_name"),
        F.col("curated_rows").cast("long"),
        F.col("quarantined_rows").cast("long"),
        total.cast("long").alias("total_input_rows"),
        safe_ratio(F.col("curated_rows"), total).alias("row_pass_rate"),
    )


def quarantine_rate_by_month(tagged: dict[str, DataFrame], partition_columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Per fact table and partition month (NULL month a group): input rows, quarantined rows and their share."""
    parts = []
    for table, df in tagged.items():
        year_col, month_col = partition_columns[table]
        parts.append(df.groupBy(F.col(year_col).alias("year"), F.col(month_col).alias("month")).agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("failure_reason") != "").alias("quarantined_rows"),
        ).withColumn("table_name", F.lit(table)))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.select("table_name", "year", "month", F.col("input_rows").cast("long"),
                        F.col("quarantined_rows").cast("long"),
                        safe_ratio(F.col("quarantined_rows"), F.col("input_rows")).alias("quarantine_rate"))


def quarantine_rate_trend(run_counts: DataFrame) -> DataFrame:
    """Share of input rows quarantined per run and table; of several rows of a run, the last finished one counts."""
    last = run_counts.groupBy("ingest_run_id", "table_name").agg(
        F.max(F.struct("finished_at", "input_rows", "quarantined_rows")).alias("last")).select("ingest_run_id", "table_name", "last.*")
    return last.withColumn("quarantine_rate", safe_ratio(F.col("quarantined_rows"), F.col("input_rows")))


def rule_failure_alerts(results: DataFrame) -> DataFrame:
    """Results with which a rule starts to fail: (ingest_run_id, table_name, rule_name, raised_at, value).

    A rule that keeps failing alerts once. There are only a few rules, so results aren't ordered within each of them:
    they are numbered together, and each one meets the one before it by number.
    """
    each = results.groupBy("ingest_run_id", "table_name", "rule_name").agg(
        F.max("checked_at").alias("raised_at"), F.max(F.col("status") == "FAIL").alias("failed"),
        F.max("failed_row_count").cast("double").alias("value"))
    numbered = assign_sequence_ids(each, ["table_name", "rule_name", "raised_at", "ingest_run_id"], "_seq")
    before = numbered.where("failed").select((F.col("_seq") + 1).alias("_seq"), "table_name", "rule_name")
    return numbered.where("failed").join(before, ["_seq", "table_name", "rule_name"], "left_anti").select(
        "ingest_run_id", "table_name", "rule_name", "raised_at", "value")


def dq_alerts(results: DataFrame, run_counts: DataFrame, high: float = 1.3) -> DataFrame:
    """Alerts for rules that start to fail, and for runs that quarantine more than ``high`` times the table's mean share."""
    trend = quarantine_rate_trend(run_counts)
    usual = trend.groupBy("table_name").agg(F.avg("quarantine_rate").alias("mean"))
    spikes = trend.join(usual, "table_name").where(F.col("quarantine_rate") > high * F.col("mean")).select(
        "ingest_run_id", "table_name", F.lit(None).cast("string").alias("rule_name"), F.col("finished_at").alias("raised_at"),
        F.col("quarantine_rate").alias("value"))
    return rule_failure_alerts(results).select(F.lit("rule_failure").alias("alert_type"), "*").unionByName(
        spikes.select(F.lit("quarantine_spike").alias("alert_type"), "*"))
