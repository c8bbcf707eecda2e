"""Status history of shipments, kept from the stream of their messages.

Only the greatest status of a shipment at one moment counts, and a maximum does not change when a message comes again.
Each micro-batch therefore stores one row per shipment and moment, under its batch id, and remembers nothing else: neither
a repeated message nor one moment split over two batches needs any state. Periods are worked out from the stored moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.parsing import is_blank
from shelfwise.session import path_exists
from shelfwise.sources.lake import LakeZones
from shelfwise.streaming.inventory import run_until_caught_up

MOMENTS = T.StructType([T.StructField("shipment_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
                        T.StructField("delivery_status", T.StringType())])


def _moments(messages: DataFrame) -> DataFrame:
    return messages.groupBy("shipment_id", "received_at").agg(F.max("delivery_status").alias("delivery_status"))


def status_periods(messages: DataFrame) -> DataFrame:
    """Periods of equal status per shipment: shipment_id, delivery_status, valid_from, valid_to and is_current.

    NULL is a status of its own. The last period is current and has no end.
    """
    in_order = Window.partitionBy("shipment_id").orderBy("received_at")
    # The status before the first message is no status at all, not even NULL.
    before = F.lag(F.struct("delivery_status")).over(in_order)
    changes = _moments(messages).withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("delivery_status").eqNullSafe(F.col("before.delivery_status")))
    until = F.lead("received_at").over(in_order)
    return changes.select("shipment_id", "delivery_status", F.col("received_at").alias("valid_from"), until.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def stream_shipment_status_history(spark: SparkSession, landing: DataFrame, zones: LakeZones, checkpoint: str) -> DataFrame:
    """Follow the landing stream until it is caught up and return the history of all messages so far.

    Messages without a shipment_id are ignored. A replayed micro-batch writes over its own rows.
    """
    path = f"{zones.root}/landing_log/shipment_moments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _moments(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_until_caught_up(landing.where(~is_blank("shipment_id")), handle, checkpoint)
    stored = spark.read.schema(MOMENTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MOMENTS)
    return status_periods(stored)
