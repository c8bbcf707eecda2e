"""Dataset integrity audits and batch profiles of a raw star schema, as named counts.

Each audit returns ``(check_name, violation_count)`` rows; ``dataset_integrity_audit`` unions the five.
Within an audit each table is scanned once (its checks are conditional counts in one aggregate), and reference
checks first reduce both sides to distinct keys. With ``strict=True`` an audit raises on the first violated
check instead of returning the counts. Ids compare as exact text and NULL ids are ignored everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_number
from shelfwise.functions.rules import Rule
from shelfwise.operators.quality import rule_failure_counts


class AuditFailure(AssertionError):
    pass


def _unknown_rows(df: DataFrame, col: str, parent: DataFrame, name: str) -> DataFrame:
    """One row with the number of rows whose id is in no row of the parent: ids are counted, rows never joined."""
    per_id = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.join(parent.select(col), col, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name))


def _surplus(key: str):
    return F.count(F.col(key)) - F.count_distinct(F.col(key))


def _long_form(wide: DataFrame) -> DataFrame:
    return wide.unpivot([], wide.columns, "check_name", "violation_count").select(
        "check_name", F.col("violation_count").cast("long"))


def _strict(result: DataFrame, strict: bool) -> DataFrame:
    if strict:
        bad = result.where(F.col("violation_count") > 0).limit(1).collect()
        if bad:
            raise AuditFailure(f"{bad[0]['check_name']}: {bad[0]['violation_count']} violations")
    return result


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def audit_dimension_keys(inventory: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                         strict: bool = False) -> DataFrame:
    """Dimension ids that no inventory row uses, and product rows whose supplier is unknown."""
    unused_stores = _ids(stores, "store_id").join(_ids(inventory, "store_id"), "store_id", "left_anti")
    unused_products = _ids(products, "product_id").join(_ids(inventory, "product_id"), "product_id", "left_anti")
    wide = (unused_stores.agg(F.count(F.lit(1)).alias("stores_missing_from_inventory"))
            .crossJoin(unused_products.agg(F.count(F.lit(1)).alias("products_missing_from_inventory")))
            .crossJoin(_unknown_rows(products, "supplier_id", suppliers, "products_with_unknown_supplier")))
    return _strict(_long_form(wide), strict)


def audit_quantities(products: DataFrame, orders: DataFrame, shipments: DataFrame,
                     strict: bool = False) -> DataFrame:
    """Impossible reorder settings, order quantities and received quantities (unparseable text passes)."""
    wide = (products.agg(
                F.count_if(parse_number("reorder_level") < 0).alias("negative_reorder_level"),
                F.count_if(parse_number("reorder_quantity") <= 0).alias("non_positive_reorder_quantity"))
            .crossJoin(orders.agg(F.count_if(parse_number("order_qty") <= 0).alias("non_positive_order_qty")))
            .crossJoin(shipments.agg(
                F.count_if(parse_number("quantity_received") < 0).alias("negative_quantity_received"))))
    return _strict(_long_form(wide), strict)


def audit_order_references(orders: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                           strict: bool = False) -> DataFrame:
    """Order rows naming a store, product or supplier that does not exist."""
    wide = (_unknown_rows(orders, "store_id", stores, "orders_with_unknown_store")
            .crossJoin(_unknown_rows(orders, "product_id", products, "orders_with_unknown_product"))
            .crossJoin(_unknown_rows(orders, "supplier_id", suppliers, "orders_with_unknown_supplier")))
    return _strict(_long_form(wide), strict)


def audit_shipment_references(shipments: DataFrame, orders: DataFrame, strict: bool = False) -> DataFrame:
    """Shipment rows whose order id is in no purchase-order row."""
    return _strict(_long_form(_unknown_rows(shipments, "po_id", orders, "shipments_with_unknown_order")), strict)


def audit_unique_keys(stores: DataFrame, products: DataFrame, suppliers: DataFrame, orders: DataFrame,
                      shipments: DataFrame, strict: bool = False) -> DataFrame:
    """Surplus copies of each primary key: rows with a non-NULL key minus distinct keys."""
    wide = (stores.agg(_surplus("store_id").alias("surplus_store_ids"))
            .crossJoin(products.agg(_surplus("product_id").alias("surplus_product_ids")))
            .crossJoin(suppliers.agg(_surplus("supplier_id").alias("surplus_supplier_ids")))
            .crossJoin(orders.agg(_surplus("po_id").alias("surplus_po_ids")))
            .crossJoin(shipments.agg(_surplus("shipment_id").alias("surplus_shipment_ids"))))
    return _strict(_long_form(wide), strict)


def dataset_integrity_audit(inventory: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                            orders: DataFrame, shipments: DataFrame, strict: bool = False) -> DataFrame:
    """All sixteen named violation counts of the five audits."""
    parts = [
        audit_dimension_keys(inventory, stores, products, suppliers),
        audit_quantities(products, orders, shipments),
        audit_order_references(orders, stores, products, suppliers),
        audit_shipment_references(shipments, orders),
        audit_unique_keys(stores, products, suppliers, orders, shipments),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return _strict(result, strict)


def dataset_summary(inventory: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                    orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One-row profile: row counts, distinct ids used by inventory, and surplus copies of keys."""
    keys = inventory.groupBy("event_date", "store_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    inv = inventory.agg(
        F.count(F.lit(1)).alias("inventory_rows"),
        F.count_distinct("store_id").alias("inventory_stores"),
        F.count_distinct("product_id").alias("inventory_products"),
    )
    dup = keys.agg((F.sum("_n") - F.count(F.lit(1))).alias("duplicate_inventory_keys"))
    st = stores.agg(F.count(F.lit(1)).alias("store_rows"), _surplus("store_id").alias("duplicate_store_ids"))
    pr = products.agg(F.count(F.lit(1)).alias("product_rows"), _surplus("product_id").alias("duplicate_product_ids"))
    su = suppliers.agg(F.count(F.lit(1)).alias("supplier_rows"))
    po = orders.agg(F.count(F.lit(1)).alias("purchase_order_rows"))
    sh = shipments.agg(F.count(F.lit(1)).alias("shipment_rows"))
    row = inv.crossJoin(dup).crossJoin(st).crossJoin(pr).crossJoin(su).crossJoin(po).crossJoin(sh)
    cols = ["inventory_rows", "store_rows", "product_rows", "supplier_rows", "purchase_order_rows", "shipment_rows",
            "inventory_stores", "inventory_products", "duplicate_inventory_keys", "duplicate_store_ids",
            "duplicate_product_ids"]
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def declared_checks(df: DataFrame, rules: list[Rule], table: str = "") -> DataFrame:
    """Report-only checks: pass or fail with violating row counts; NULL predicates pass."""
    counts = rule_failure_counts(df, table, rules)
    return counts.select(
        "rule_name",
        F.when(F.col("failed_row_count") > 0, "FAIL").otherwise("PASS").alias("status"),
        "failed_row_count",
    )


def product_supplier_check(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct (product, supplier) pairs whose non-NULL supplier is not in the supplier dimension."""
    pairs = products.select("product_id", "supplier_id").where(F.col("supplier_id").isNotNull()).distinct()
    known = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull()).distinct()
    return pairs.join(known, "supplier_id", "left_anti").select("product_id", "supplier_id")
