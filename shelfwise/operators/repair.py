"""Mend inventory rows that failed the rules: misspelt ids, and stock figures that disagree with their formula."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import strip_edges
from shelfwise.operators.quality import split_rows
from shelfwise.operators.rulesets import tag_inventory
from shelfwise.schemas import INVENTORY


def mend_ids(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Replace ids that the parent lacks by its only id that is the same but for case and edge white space."""
    folded = lambda c: F.lower(strip_edges(c))
    known = parent.select(column).where(F.col(column).isNotNull()).distinct()
    single = known.groupBy(folded(column).alias("folded")).agg(F.count("*").alias("n"), F.min(column).alias("mended")).where("n = 1")
    unknown = df.select(column).distinct().join(known, column, "left_anti").withColumn("folded", folded(column))
    mended = unknown.join(single, "folded").select(column, "mended")
    return df.join(mended, column, "left").withColumn(column, F.coalesce("mended", column)).select(df.columns)


def mend_stock(df: DataFrame) -> DataFrame:
    """Work out available stock and the stockout flag anew where stock on hand and sales are known."""
    left = F.col("inventory_on_hand") - F.col("units_sold")
    return df.withColumns({"available_stock": F.when(left.isNotNull(), left).otherwise(F.col("available_stock")),
                           "stockout_flag": F.when(left.isNotNull(), left <= 0).otherwise(F.col("stockout_flag"))})


def _digest(columns: tuple[str, ...]) -> Column:
    return F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])).cast("binary"))


def repair_inventory(failed: DataFrame, curated: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Mended rows that may join the curated ones, without a failure reason, and all others as they were.

    Per day, store and product the passing row that arrived last is taken, unless different ones arrived together or the
    curated rows have that key. Rows that are equal once mended count as one.
    """
    data, key = INVENTORY.typed_order, list(INVENTORY.key)
    mended = mend_stock(mend_ids(mend_ids(failed.withColumn("_given", F.struct(*failed.columns)), "store_id", stores), "product_id", products))
    passing = split_rows(tag_inventory(mended.drop("_given").dropDuplicates(list(data)), stores, products, check_duplicates=False))[0]
    last = passing.groupBy(key).agg(F.max("received_at").alias("_last"))
    newest = passing.join(last, key).where(F.col("received_at").eqNullSafe(F.col("_last")))
    alone = newest.groupBy(key).count().where("count = 1").select(key)
    taken = newest.drop("_last").join(alone, key, "left_semi").join(curated.select(key), key, "left_anti").select(passing.columns)
    others = mended.withColumn("_id", _digest(data)).join(taken.select(_digest(data).alias("_id")), "_id", "left_anti").select("_given.*")
    return taken.unionByName(others)
