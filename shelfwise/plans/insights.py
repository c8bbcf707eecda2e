"""Further analytics over curated facts: store attributes, order fill, supplier performance, replenishment
gaps, forecast quality, monthly activity, rollups, stock position, stockout episodes and sketches.

Design rules used throughout:

* aggregate each fact to its grouping keys before joining it to anything else;
* time-ordered questions (latest order before a day, consecutive stockout days) use windows partitioned by
  store and product over rows that are unique per day, so a window partition is bounded by the calendar,
  never by how many rows a hot store or product carries;
* no join emits all pairs of a group: "is there an order in flight on this day" is a running maximum over a
  date-ordered union, not a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_whole_number, safe_ratio
from shelfwise.operators.sequence import assign_sequence_ids


def _is_number(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def stockout_rate_by_store_attributes(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Stockout rate per store region and type from the store dimension."""
    per_store = inventory.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stockout_flag")).alias("s"))
    attrs = stores.select("store_id", "region", "store_type").distinct()
    joined = per_store.join(attrs, "store_id", "inner")
    agg = joined.groupBy("region", "store_type").agg(
        F.count_distinct("store_id").alias("store_count"),
        F.sum("n").alias("total_records"),
        F.sum("s").alias("stockout_records"),
    )
    return agg.select(
        "region", "store_type", F.col("store_count").cast("long"), F.col("total_records").cast("long"),
        F.col("stockout_records").cast("long"),
        safe_ratio(F.col("stockout_records"), F.col("total_records")).alias("stockout_rate"),
    )


def purchase_order_fill(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per curated order id: ordered quantity against the quantity its curated shipments delivered."""
    ordered = orders.groupBy("po_id").agg(F.max("order_qty").alias("order_qty"))
    received = shipments.groupBy("po_id").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.sum("quantity_received").alias("quantity_received"))
    joined = ordered.join(received, "po_id", "left")
    qty = F.coalesce(F.col("quantity_received"), F.lit(0.0))
    return joined.select(
        "po_id", "order_qty",
        F.coalesce(F.col("shipment_count"), F.lit(0)).cast("long").alias("shipment_count"),
        qty.alias("quantity_received"),
        F.try_divide(qty, F.col("order_qty")).alias("fill_ratio"),
        (qty >= F.col("order_qty")).alias("fully_received"),
    )


def supplier_scorecard(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per supplier: orders, units ordered and received, fill rate, shipments and delay rate."""
    fill = purchase_order_fill(orders, shipments)
    po_supplier = orders.select("po_id", "supplier_id").distinct()
    order_side = fill.join(po_supplier, "po_id", "inner").groupBy("supplier_id").agg(
        F.count_distinct("po_id").alias("orders"),
        F.sum("order_qty").alias("ordered_units"),
        F.sum("quantity_received").alias("received_units"),
    )
    ship_side = shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("delay_days") > 0).alias("delayed_shipments"),
    )
    joined = order_side.join(ship_side, "supplier_id", "full")
    ordered = F.coalesce(F.col("ordered_units"), F.lit(0.0))
    received = F.coalesce(F.col("received_units"), F.lit(0.0))
    total = F.coalesce(F.col("total_shipments"), F.lit(0))
    delayed = F.coalesce(F.col("delayed_shipments"), F.lit(0))
    return joined.select(
        "supplier_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        ordered.alias("ordered_units"),
        received.alias("received_units"),
        F.when(F.col("ordered_units").isNotNull(), F.try_divide(received, ordered)).alias("fill_rate"),
        total.cast("long").alias("total_shipments"),
        delayed.cast("long").alias("delayed_shipments"),
        F.when(F.col("total_shipments").isNotNull(), safe_ratio(delayed, total)).alias("delay_rate"),
    )


def low_stock_without_open_order(below: DataFrame, orders: DataFrame) -> DataFrame:
    """Low-stock days with no order in flight (order date <= day <= expected date, not Cancelled).

    Orders are reduced to one row per store, product and order date (the latest expected date of its
    non-cancelled orders). Unioned with the low-stock days and ordered by date, a running maximum of those
    expected dates tells whether any earlier order still covers the day, and a running maximum of order dates
    gives the latest order on or before it.
    """
    keyed = orders.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("order_date").isNotNull())
    daily_orders = keyed.groupBy("store_id", "product_id", F.col("order_date").alias("day")).agg(
        F.max(F.when(~F.col("status").eqNullSafe("Cancelled"), F.col("expected_delivery_date"))).alias("cover_until"))
    cols = below.columns
    days = below.select(
        *cols, F.col("event_date").alias("day"), F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias("cover_until"), F.lit(None).cast("date").alias("order_day"))
    order_rows = daily_orders.select(
        *[F.lit(None).cast(below.schema[c].dataType).alias(c) for c in cols if c not in ("store_id", "product_id")],
        "store_id", "product_id", "day", F.lit(0).alias("_kind"), "cover_until", F.col("day").alias("order_day"))
    events = days.unionByName(order_rows)
    w = (Window.partitionBy("store_id", "product_id").orderBy("day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = events.select(
        "*",
        F.max("cover_until").over(w).alias("_covered_until"),
        F.max("order_day").over(w).alias("_last_order"),
    ).where(F.col("_kind") == 1)
    open_gap = scanned.where(F.col("_covered_until").isNull() | (F.col("_covered_until") < F.col("event_date")))
    return open_gap.select(
        *cols, F.datediff(F.col("event_date"), F.col("_last_order")).cast("int").alias("days_since_last_order"))


def forecast_accuracy_by_category(inventory: DataFrame) -> DataFrame:
    rows = inventory.where(_is_number("units_sold") & _is_number("demand_forecast"))
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("demand_forecast").alias("total_forecast"),
        F.sum(F.abs(F.col("demand_forecast") - F.col("units_sold"))).alias("abs_error"),
    )
    return agg.select(
        "category", F.col("rows").cast("long"), "total_units_sold", "total_forecast", "abs_error",
        safe_ratio(F.col("abs_error"), F.col("total_units_sold")).alias("wape"),
        safe_ratio(F.col("total_forecast") - F.col("total_units_sold"), F.col("total_units_sold")).alias("bias"),
    )


def monthly_store_summary(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("store_id", "year", "month").agg(
        F.count_distinct("event_date").alias("days_reported"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("stockout_flag")).alias("stockout_records"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum(F.col("inventory_on_hand") * F.col("price")).alias("inventory_value"),
        F.avg("price").alias("avg_price"),
    ).select("store_id", "year", "month", F.col("days_reported").cast("long"), F.col("row_count").cast("long"),
             F.col("stockout_records").cast("long"), "total_units_sold", "inventory_value", "avg_price")


def revenue_at_risk_rollup(revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue at risk by store region and category with region subtotals and a grand total."""
    regions = stores.select("store_id", "region").distinct()
    joined = revenue.join(regions, "store_id", "left")
    agg = joined.rollup("region", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("items"),
        F.sum("stockout_days").alias("stockout_days"),
        F.sum("estimated_revenue_at_risk").alias("revenue_at_risk"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("grouping_level"), "region", "category",
                      F.col("items").cast("long"), F.col("stockout_days").cast("long"), "revenue_at_risk")


def supplier_lead_time_drift(suppliers: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Declared lead time against planned (order to expected) and actual (order to receipt) days."""
    declared = suppliers.groupBy("supplier_id").agg(
        F.max(parse_whole_number("lead_time_days")).alias("declared_lead_time_days"))
    planned = orders.groupBy("supplier_id").agg(
        F.avg(F.datediff("expected_delivery_date", "order_date")).alias("planned_lead_days"))
    order_dates = orders.where(F.col("order_date").isNotNull()).groupBy("po_id").agg(
        F.count_distinct("order_date").alias("_n"), F.min("order_date").alias("_order_date"))
    single = order_dates.where(F.col("_n") == 1).select("po_id", "_order_date")
    actual = (shipments.where(F.col("received_date").isNotNull()).select("po_id", "supplier_id", "received_date")
              .join(single, "po_id", "inner")
              .groupBy("supplier_id").agg(
                  F.avg(F.datediff("received_date", "_order_date")).alias("actual_lead_days")))
    out = declared.join(planned, "supplier_id", "left").join(actual, "supplier_id", "left")
    return out.select(
        "supplier_id", F.col("declared_lead_time_days").cast("int"), "planned_lead_days", "actual_lead_days",
        (F.col("actual_lead_days") - F.col("declared_lead_time_days")).alias("drift_days"),
    )


def promotion_lift(inventory: DataFrame) -> DataFrame:
    rows = inventory.where(F.col("promotion_flag").isNotNull() & _is_number("units_sold"))
    promo = F.col("promotion_flag")
    agg = rows.groupBy("category").agg(
        F.count_if(promo).alias("promo_rows"),
        F.avg(F.when(promo, F.col("units_sold"))).alias("promo_avg_units"),
        F.count_if(~promo).alias("base_rows"),
        F.avg(F.when(~promo, F.col("units_sold"))).alias("base_avg_units"),
    )
    return agg.select(
        "category", F.col("promo_rows").cast("long"), "promo_avg_units", F.col("base_rows").cast("long"),
        "base_avg_units",
        (F.try_divide(F.col("promo_avg_units"), F.col("base_avg_units")) - 1).alias("lift"),
    )


def current_stock_position(inventory: DataFrame) -> DataFrame:
    """Stock from each store-product's latest day, with days of cover at its mean daily sales."""
    agg = inventory.groupBy("store_id", "product_id").agg(
        F.max("event_date").alias("latest_event_date"),
        F.max_by(F.struct("inventory_on_hand", "available_stock", "stockout_flag"), "event_date").alias("s"),
        F.avg("units_sold").alias("avg_units_sold_per_day"),
    )
    return agg.select(
        "store_id", "product_id", "latest_event_date",
        F.col("s.inventory_on_hand").alias("inventory_on_hand"),
        F.col("s.available_stock").alias("available_stock"),
        F.col("s.stockout_flag").alias("stockout_flag"),
        "avg_units_sold_per_day",
        safe_ratio(F.col("s.inventory_on_hand"), F.col("avg_units_sold_per_day")).alias("days_of_cover"),
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Runs of consecutive stockout days per store and product (gaps and islands over unique days)."""
    out = inventory.where(F.col("stockout_flag")).select("store_id", "product_id", "event_date", "units_sold")
    w = Window.partitionBy("store_id", "product_id").orderBy("event_date")
    island = F.date_sub(F.col("event_date"), F.row_number().over(w).cast("int"))
    grouped = out.withColumn("_island", island).groupBy("store_id", "product_id", "_island").agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        F.sum("units_sold").alias("_lost"),
    )
    return grouped.select(
        "store_id", "product_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("stockout_days"),
        F.coalesce(F.col("_lost"), F.lit(0.0)).alias("lost_units_estimate"),
    )


def approx_active_products_by_store_month(inventory: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per store and month.

    A sketch takes 13 KB, so rows are dealt out by store and month first: each task then holds the sketches of its own groups.
    """
    groups = ["store_id", "year", "month"]
    agg = inventory.select(*groups, "product_id").repartition(*groups).groupBy(*groups).agg(
        F.approx_count_distinct("product_id", relative_sd).alias("active_products"))
    return agg.select("store_id", "year", "month",
                      F.greatest(F.col("active_products"), F.lit(1)).cast("long").alias("active_products"))


def approx_delay_percentiles_by_supplier(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile-sketch median, 90th and 99th percentile delay per supplier."""
    rows = shipments.where(_is_number("delay_days"))
    agg = rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("supplier_id", F.col("shipments").cast("long"),
                      F.col("q")[0].alias("p50_delay_days"), F.col("q")[1].alias("p90_delay_days"),
                      F.col("q")[2].alias("p99_delay_days"))


def approx_price_median_by_product(inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = inventory.where(_is_number("price"))
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
    )
    return agg.select("product_id", F.col("price_rows").cast("long"), "approx_median_price")


def inventory_turnover_by_category(inventory: DataFrame) -> DataFrame:
    """Monthly turnover per reported category: units sold over the mean of each day's whole stock (NULL when it is 0)."""
    rows = inventory.where(_is_number("units_sold") & _is_number("inventory_on_hand"))
    days = rows.groupBy("category", "year", "month", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("units_sold").alias("units_sold"),
        F.sum("inventory_on_hand").alias("stock"))
    agg = days.groupBy("category", "year", "month").agg(
        F.sum("rows").alias("rows"), F.sum("units_sold").alias("units_sold"),
        F.avg("stock").alias("avg_inventory_on_hand"))
    return agg.select("category", "year", "month", F.col("rows").cast("long"), "units_sold",
                      "avg_inventory_on_hand",
                      safe_ratio(F.col("units_sold"), F.col("avg_inventory_on_hand")).alias("turnover"))


def supplier_monthly_performance(shipments: DataFrame) -> DataFrame:
    """Per supplier and receipt month of curated shipments: volume, late share and mean delay."""
    agg = shipments.groupBy("supplier_id", "received_year", "received_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delay_days") > 0).alias("delayed_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.sum("quantity_received").alias("quantity_received"),
    )
    return agg.select("supplier_id", "received_year", "received_month", F.col("shipments").cast("long"),
                      F.col("delayed_shipments").cast("long"),
                      safe_ratio(F.col("delayed_shipments"), F.col("shipments")).alias("delay_rate"),
                      "avg_delay_days", "quantity_received")


def supplier_fill_rate_trend(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per supplier and month: what orders of that month asked for and got, and how many shipments received then were late.

    An order counts in the month of its order date with all goods it ever got, a shipment in the month it arrived. Rows
    without a date have the month NULL. Both sides are summed before they meet, so no row of one meets rows of the other.
    """
    month = lambda c: F.trunc(F.col(c), "month").alias("month")
    placed = orders.select("po_id", "supplier_id", month("order_date")).distinct()
    ordered = placed.join(purchase_order_fill(orders, shipments), "po_id").groupBy("supplier_id", "month").agg(
        F.count("*").alias("orders"), F.sum("order_qty").alias("ordered_units"), F.sum("quantity_received").alias("received_units"))
    arrived = shipments.groupBy("supplier_id", month("received_date")).agg(
        F.count("*").alias("shipments"), F.count_if(F.col("delay_days") > 0).alias("late_shipments"))
    sums = ordered.unionByName(arrived, allowMissingColumns=True).groupBy("supplier_id", "month").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "ordered_units", "received_units", "shipments", "late_shipments")])
    return sums.select("supplier_id", "month", "orders", "ordered_units", "received_units",
                       F.try_divide("received_units", "ordered_units").alias("fill_rate"), "shipments", "late_shipments",
                       F.try_divide("late_shipments", "shipments").alias("late_rate"))


def product_abc_classes(inventory: DataFrame) -> DataFrame:
    """Products by revenue, with their rank, the share that they and all better ones earn, and the class A, B or C.

    Class A are the products before which less than 80 % is earned, B those before which less than 95 % is. Revenues are
    added up in blocks of ranks, so no task holds all products.
    """
    earned = F.nanvl(F.col("units_sold") * F.col("price"), F.lit(None).cast("double"))
    products = inventory.groupBy("product_id").agg(F.coalesce(F.sum(earned), F.lit(0.0)).alias("revenue"))
    ranked = assign_sequence_ids(products.withColumn("_falling", -F.col("revenue")), ["_falling", "product_id"], "revenue_rank")
    ranked = ranked.withColumn("_block", F.floor(F.col("revenue_rank") / 10_000))
    blocks = ranked.groupBy("_block").agg(F.sum("revenue").alias("_sum"))
    everything = Window.partitionBy(F.lit(0))
    blocks = blocks.select("_block", F.sum("_sum").over(everything).alias("_total"),
                           (F.sum("_sum").over(everything.orderBy("_block")) - F.col("_sum")).alias("_before"))
    so_far = F.col("_before") + F.sum("revenue").over(Window.partitionBy("_block").orderBy("revenue_rank"))
    shares = ranked.join(blocks, "_block").withColumns({
        "cumulative_share": F.when(F.col("_total") > 0, so_far / F.col("_total")),
        "_earlier": F.when(F.col("_total") > 0, F.when(F.col("revenue_rank") == 1, 0.0).otherwise((so_far - F.col("revenue")) / F.col("_total")))})
    return shares.select("product_id", "revenue", "revenue_rank", "cumulative_share",
                         F.when(F.col("_earlier") < 0.8, "A").when(F.col("_earlier") < 0.95, "B").otherwise("C").alias("abc_class"))


def stockout_causes(episodes: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """The last order before each stockout episode and why it did not prevent it.

    ``no_order`` if nothing was ordered, ``not_reordered`` if the goods came before the stockout, ``late_delivery`` if they
    were due before it, else ``ordered_late``. Episodes and orders of a store and product are read in order of time, so no
    episode is paired with every earlier order.
    """
    placed = orders.where(~F.col("status").eqNullSafe("Cancelled") & F.col("order_date").isNotNull()).groupBy(
        "store_id", "product_id", F.col("order_date").alias("day")).agg(
        F.max(F.struct("order_date", "expected_delivery_date", "po_id", "supplier_id")).alias("last_order"))
    both = episodes.select("store_id", "product_id", F.col("start_date").alias("day"), "stockout_days").unionByName(placed, allowMissingColumns=True)
    until = Window.partitionBy("store_id", "product_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    traced = both.withColumn("last_order", F.max("last_order").over(until)).where("stockout_days IS NOT NULL").select(
        "store_id", "product_id", F.col("day").alias("start_date"), "stockout_days", "last_order.*")
    arrived = shipments.where("quantity_received > 0").groupBy("po_id").agg(F.min("received_date").alias("first_received_date"))
    cause = (F.when(F.col("order_date").isNull(), "no_order").when(F.col("first_received_date") <= F.col("start_date"), "not_reordered")
             .when(F.col("expected_delivery_date") < F.col("start_date"), "late_delivery").otherwise("ordered_late"))
    return traced.join(arrived, "po_id", "left").select(
        "store_id", "product_id", "start_date", "stockout_days", "po_id", "supplier_id", "order_date", "expected_delivery_date",
        "first_received_date", cause.alias("cause"))
