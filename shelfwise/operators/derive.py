"""Dimension derivation and replenishment planning from the conformed feed.

All of it is grouped aggregation with mergeable partial buffers (mode counts per value, exact median over the
distinct prices of a product, ordered maxima), so a product or store with a large share of the rows is
combined on the map side rather than collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_number, parse_whole_number
from shelfwise.operators.sequence import assign_sequence_ids, first_by_hash, format_sequence_id
from shelfwise.session import materialize

DEFAULT_LEAD_TIME_DAYS = 5
CANDIDATE_KEY = ("event_date", "store_id", "product_id")


def derive_stores(conformed: DataFrame) -> DataFrame:
    """One row per store id: its most frequent non-NULL region (ties to the alphabetically first)."""
    agg = conformed.groupBy("store_id").agg(F.mode("region", True).alias("region"))
    return agg.select("store_id", F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"), "region")


def _missing_as_null(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def reorder_policy(mean_sales):
    """Reorder level max(ceil(7 * mean), 10); quantity max(ceil(14 * mean), level + 5); NULL mean gives 10, 15."""
    level = F.greatest(F.ceil(mean_sales * 7), F.lit(10)).try_cast("int")
    quantity = F.greatest(F.ceil(mean_sales * 14), level.cast("long") + 5).try_cast("int")
    return level, quantity


def derive_products(conformed: DataFrame) -> DataFrame:
    """Per product: latest category, median price (half to even at cents), mean sales and reorder policy."""
    latest = F.max(F.when(F.col("category").isNotNull(), F.struct("event_date", "store_id", "category")))
    agg = conformed.groupBy("product_id").agg(
        latest.alias("_latest"),
        F.median(_missing_as_null("price")).alias("_median"),
        F.avg(_missing_as_null("units_sold")).alias("avg_units_sold"),
    )
    level, quantity = reorder_policy(F.col("avg_units_sold"))
    return agg.select(
        "product_id",
        F.concat(F.lit("Product "), F.col("product_id")).alias("product_name"),
        F.coalesce(F.col("_latest.category"), F.lit("Unknown")).alias("category"),
        F.coalesce(F.rint(F.col("_median") * 100) / 100, F.lit(0.0)).alias("unit_price"),
        "avg_units_sold",
        level.alias("reorder_level"),
        quantity.alias("reorder_quantity"),
    )


def product_settings(products: DataFrame) -> DataFrame:
    """One settings row per product: the first by (reorder level, reorder quantity, supplier), NULLs last."""
    level = parse_number("reorder_level")
    quantity = parse_number("reorder_quantity")
    first = F.min(F.struct(
        level.isNull().alias("_l0"), level.alias("reorder_level"),
        quantity.isNull().alias("_q0"), quantity.alias("reorder_quantity"),
        F.col("supplier_id").isNull().alias("_s0"), F.col("supplier_id").alias("supplier_id"),
    ))
    agg = products.groupBy("product_id").agg(first.alias("s"))
    return agg.select("product_id", "s.reorder_level", "s.reorder_quantity", "s.supplier_id")


def supplier_lead_times(suppliers: DataFrame) -> DataFrame:
    return suppliers.groupBy("supplier_id").agg(F.max(parse_whole_number("lead_time_days")).alias("lead_time_days"))


def low_stock_candidates(conformed: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct store-product days whose stock is at or below the product's reorder level."""
    joined = conformed.select(*CANDIDATE_KEY, "inventory_on_hand").join(settings, "product_id", "inner")
    return joined.where(F.col("inventory_on_hand") <= F.col("reorder_level")).select(*CANDIDATE_KEY).distinct()


def sample_exact(df: DataFrame, key: list[str], fraction: float, seed: int) -> DataFrame:
    """Exactly round(fraction * n) rows (half to even), chosen by a seeded hash of the key, ties by key."""
    df = materialize(df)
    n = df.count()
    take = round(fraction * n)
    if take == 0:
        return df.limit(0)
    return first_by_hash(df, seed, key, take)


def plan_purchase_orders(conformed: DataFrame, products: DataFrame, suppliers: DataFrame, seed: int = 42,
                         fraction: float = 0.35) -> DataFrame:
    """One replenishment order for each sampled low-stock day, numbered PO00000001... in key order."""
    settings = product_settings(products)
    candidates = low_stock_candidates(conformed, settings)
    chosen = sample_exact(candidates, list(CANDIDATE_KEY), fraction, seed)
    with_settings = chosen.join(settings, "product_id", "inner").join(
        supplier_lead_times(suppliers), "supplier_id", "left")
    lead = F.coalesce(F.col("lead_time_days"), F.lit(DEFAULT_LEAD_TIME_DAYS))
    orders = with_settings.select(
        "product_id", "supplier_id", "store_id",
        F.when(~F.isnan("reorder_quantity"), F.col("reorder_quantity")).try_cast("long").alias("order_qty"),
        F.col("event_date").alias("order_date"),
        F.date_add(F.col("event_date"), lead).alias("expected_delivery_date"),
        F.lit("Open").alias("status"),
    )
    numbered = assign_sequence_ids(orders, ["order_date", "store_id", "product_id"], "_seq")
    return numbered.select(
        format_sequence_id(F.col("_seq"), "PO", 8).alias("po_id"),
        "product_id", "supplier_id", "store_id", "order_qty", "order_date", "expected_delivery_date", "status",
    )


def recompute_delivery_delay(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Delay of each shipment against its order's single expected date, and whether the stored delay is stale."""
    expected = (orders.select("po_id", parse_date("expected_delivery_date").alias("_exp"))
                .where(F.col("_exp").isNotNull() & F.col("po_id").isNotNull())
                .groupBy("po_id").agg(F.count_distinct("_exp").alias("_n"), F.min("_exp").alias("_exp"))
                .select("po_id", F.when(F.col("_n") == 1, F.col("_exp")).alias("expected_delivery_date")))
    rows = shipments.select("shipment_id", "po_id", parse_date("received_date").alias("received_date"),
                            parse_number("delay_days").alias("stored_delay_days"))
    joined = rows.join(expected, "po_id", "left")
    delay = F.datediff("received_date", "expected_delivery_date")
    return joined.select(
        "shipment_id", "po_id", "received_date", "expected_delivery_date",
        delay.cast("int").alias("delay_days"),
        "stored_delay_days",
        (F.col("stored_delay_days") != delay.cast("double")).alias("is_stale"),
    )


def dedupe_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (ties broken by the remaining columns).

    An ordered minimum over a struct is a mergeable aggregate, so even a key holding a large share of the
    rows is reduced on the map side instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    picked = df.groupBy(*key).agg(first)
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*df.columns)
