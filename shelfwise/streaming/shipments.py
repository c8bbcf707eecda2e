"""Weekly delivery delay per supplier, maintained from the shipment stream.

Exact repeated raw rows must count once over the whole stream, and shipments carry no arrival time to bound
de-duplication state by. Each micro-batch therefore appends its countable rows (supplier and received date
present) to a landing log partitioned by the month of their week, and recomputes only the weeks of the months
it touched from the log: exact, independent of batch boundaries, and bounded by one month of shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_number, safe_ratio
from shelfwise.schemas import RAW_COLUMNS
from shelfwise.session import materialize
from shelfwise.sources.lake import LakeZones
from shelfwise.streaming.inventory import run_until_caught_up
from shelfwise.streaming.landing import append_to_log, months_in, read_log_months, replace_months


def week_start(d) -> "F.Column":
    """Monday on or before the date (``dayofweek`` counts Sunday as 1)."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def _week_month():
    ws = week_start(parse_date("received_date"))
    return F.year(ws), F.month(ws)


def weekly_delay(rows: DataFrame) -> DataFrame:
    """Per supplier and week: shipments, late ones, delay rate and mean delay over distinct raw rows."""
    typed = rows.distinct().select(
        "supplier_id", week_start(parse_date("received_date")).alias("week_start"),
        parse_number("delay_days").alias("delay_days"))
    agg = typed.groupBy("supplier_id", "week_start").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delay_days") > 0).alias("delayed_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
    )
    return agg.select("supplier_id", "week_start", F.col("shipments").cast("long"),
                      F.col("delayed_shipments").cast("long"),
                      safe_ratio(F.col("delayed_shipments"), F.col("shipments")).alias("delay_rate"),
                      "avg_delay_days")


def stream_shipment_delay_monitor(spark: SparkSession, landing: DataFrame, zones: LakeZones,
                                  checkpoint: str) -> DataFrame:
    log_path = f"{zones.root}/landing_log/shipments_weekly"
    out_path = f"{zones.curated}/supplier_weekly_delay"
    countable = landing.where(F.col("supplier_id").isNotNull() & parse_date("received_date").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = months_in(batch, _week_month())
        if not months:
            return
        append_to_log(batch, log_path, _week_month(), batch_id)
        rows = read_log_months(spark, log_path, "shipments", months).select(*RAW_COLUMNS["shipments"])
        weekly = materialize(weekly_delay(rows).withColumns({
            "_y": F.year("week_start"), "_m": F.month("week_start")}))
        replace_months(weekly, out_path, months, "_y", "_m")

    run_until_caught_up(countable, handle, checkpoint)
    cols = ["supplier_id", "week_start", "shipments", "delayed_shipments", "delay_rate", "avg_delay_days"]
    return spark.read.parquet(out_path).select(*cols)
