"""Daily demand learned from past sales.

A linear regression over a handful of measures: how the product and the store usually sell, price, discount, promotion and
the day of the week. All that it learns are sums and means that Spark adds up, so it reads any number of rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: A product or store with this many earlier rows stands half for itself and half for its category or for all stores.
PRIOR_ROWS = 5.0
MEASURES = ["usual", "store_factor", "usual_in_store", "price_factor", "discount", "promoted", "usual_promoted", "weekend"]


def _number(c: str, low: float, high: float, default: float) -> Column:
    """The column within bounds; NULL and NaN read as ``default``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(default))))


def forecast_daily_demand(inventory: DataFrame, cutoff: date) -> DataFrame:
    """Predicted units sold of every report from ``cutoff`` on, learned from all earlier ones.

    Reports without a number of units sold are left out. A prediction uses no value of later reports but the report's own
    date, ids, category, price, discount and promotion. Unknown products count as usual for their category, unknown
    stores as the average one. Raises ValueError without earlier reports.
    """
    columns = ["event_date", "store_id", "product_id", "units_sold", "demand_forecast"]
    rows = materialize(inventory.where("units_sold IS NOT NULL AND NOT isnan(units_sold)").select(
        *columns, F.lower(F.trim("category")).alias("kind"), _number("price", 0.0, 1e6, 0.0).alias("price"),
        _number("discount", 0.0, 100.0, 0.0).alias("discount"), F.coalesce("promotion_flag", F.lit(False)).cast("double").alias("promoted"),
        F.coalesce(F.col("event_date") < F.lit(cutoff), F.lit(False)).alias("past")), "demand")
    past = rows.where("past")
    mean = past.agg(F.avg("units_sold")).first()[0]
    if mean is None:
        raise ValueError(f"no units sold before {cutoff}")

    kinds = past.groupBy("kind").agg(F.avg("units_sold").alias("kind_mean"))
    products = past.groupBy("product_id").agg(F.sum("units_sold").alias("product_sum"), F.count("*").alias("product_rows"),
                                              F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("usual_price"))
    stores = past.groupBy("store_id").agg(
        ((F.sum("units_sold") + PRIOR_ROWS * mean) / (F.count("*") + PRIOR_ROWS)).alias("store_mean"))
    known = rows.join(kinds, "kind", "left").join(products, "product_id", "left").join(stores, "store_id", "left")
    # A past report is left out of its own product's mean, as a later one is.
    own, one = F.when(F.col("past"), F.col("units_sold")).otherwise(0.0), F.col("past").cast("int")
    usual = (F.coalesce("product_sum", F.lit(0.0)) - own + PRIOR_ROWS * F.coalesce("kind_mean", F.lit(mean))) / (
        F.coalesce("product_rows", F.lit(0)) - one + PRIOR_ROWS)
    measured = known.withColumns({
        "usual": F.greatest(usual, F.lit(0.0)), "store_factor": F.coalesce(F.try_divide("store_mean", F.lit(mean)), F.lit(1.0)),
        "price_factor": F.least(F.lit(3.0), F.coalesce(F.when(F.col("price") > 0, F.col("price") / F.col("usual_price")), F.lit(1.0))),
        "weekend": F.coalesce(F.dayofweek("event_date").isin(1, 7), F.lit(False)).cast("double")})
    measured = measured.withColumns({"usual_in_store": F.col("usual") * F.col("store_factor"), "usual_promoted": F.col("usual") * F.col("promoted")})
    featured = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(measured)
    model = LinearRegression(featuresCol="features", labelCol="units_sold", solver="normal", regParam=1e-3).fit(featured.where("past"))
    features = vector_to_array("features")
    predicted = sum((F.lit(float(w)) * features[i] for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    return featured.where(F.col("event_date") >= F.lit(cutoff)).select(*columns, F.greatest(predicted, F.lit(0.0)).alias("predicted_units"))
