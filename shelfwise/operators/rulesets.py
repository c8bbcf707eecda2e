"""The 24 enforced rules of the three facts, the report-only declared checks, and the validators.

Rule order inside a table fixes the order of names in ``failure_reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_number
from shelfwise.functions.rules import (
    Rule, flag_matches, flagged, matches_formula, non_negative, not_before, not_blank, not_null, positive, rule,
)
from shelfwise.operators.quality import KeyIndex, reference_flag, tag_failures
from shelfwise.schemas import INVENTORY, PURCHASE_ORDERS, SHIPMENTS

_DUP = "_duplicate_key"
_NO_PRODUCT = "_missing_product"
_NO_STORE = "_missing_store"
_NO_SUPPLIER = "_missing_supplier"
_NO_ORDER = "_missing_order"


def inventory_rules() -> list[Rule]:
    recomputed = F.col("inventory_on_hand") - F.col("units_sold")
    return [
        rule("event_date_not_null", not_null("event_date")),
        rule("product_id_not_null", not_blank("product_id")),
        rule("store_id_not_null", not_blank("store_id")),
        rule("inventory_on_hand_non_negative", non_negative("inventory_on_hand")),
        rule("units_sold_non_negative", non_negative("units_sold")),
        rule("price_positive", positive("price")),
        rule("duplicate_logical_key", flagged(_DUP)),
        rule("available_stock_matches_formula", matches_formula("available_stock", recomputed)),
        rule("stockout_flag_matches_formula", flag_matches("stockout_flag", recomputed <= 0)),
        rule("product_id_exists_in_products", flagged(_NO_PRODUCT)),
        rule("store_id_exists_in_stores", flagged(_NO_STORE)),
    ]


def purchase_order_rules() -> list[Rule]:
    return [
        rule("po_id_not_null", not_blank("po_id")),
        rule("product_id_exists_in_products", flagged(_NO_PRODUCT)),
        rule("store_id_exists_in_stores", flagged(_NO_STORE)),
        rule("supplier_id_exists_in_suppliers", flagged(_NO_SUPPLIER)),
        rule("expected_delivery_not_before_order_date", not_before("expected_delivery_date", "order_date")),
        rule("order_qty_positive", positive("order_qty")),
    ]


def shipment_rules() -> list[Rule]:
    return [
        rule("shipment_id_not_null", not_blank("shipment_id")),
        rule("po_id_exists_in_purchase_orders", flagged(_NO_ORDER)),
        rule("supplier_id_exists_in_suppliers", flagged(_NO_SUPPLIER)),
        rule("product_id_exists_in_products", flagged(_NO_PRODUCT)),
        rule("store_id_exists_in_stores", flagged(_NO_STORE)),
        rule("received_date_not_before_shipped_date", not_before("received_date", "shipped_date")),
        rule("quantity_received_non_negative", non_negative("quantity_received")),
    ]


RULES_BY_TABLE = {
    INVENTORY.name: inventory_rules,
    PURCHASE_ORDERS.name: purchase_order_rules,
    SHIPMENTS.name: shipment_rules,
}


def _tagged_columns(spec) -> list[str]:
    names = list(spec.typed_schema(with_reason=True).fieldNames())
    return names


def _references(typed: DataFrame, unique_key, checks, distinct_first: bool):
    """Attach one flag per (column, parent, parent column, flag) reference check.

    By default each check is a left join against the parent's distinct keys, planned by Catalyst. With
    ``distinct_first`` one grouping pass first reduces the fact to its distinct ids (and repeated keys), so
    only the usually tiny set of unknown ids meets the fact: the choice for parents too large to broadcast.
    Returns the flagged frame and the key index when one was built.
    """
    index = None
    if distinct_first or unique_key:
        index = KeyIndex(typed, unique_key, [c[0] for c in checks] if distinct_first else [])
    df = typed
    for column, parent, parent_col, flag in checks:
        if distinct_first:
            df = index.missing_flag(df, column, parent, parent_col, flag)
        else:
            df = reference_flag(df, column, parent, parent_col, flag)
    return df, index


def tag_inventory(typed: DataFrame, stores: DataFrame, products: DataFrame,
                  check_duplicates: bool = True, distinct_first: bool = False) -> DataFrame:
    """Typed inventory plus ``failure_reason`` over the 11 inventory rules (or 10 without the key check)."""
    checks = [("product_id", products, "product_id", _NO_PRODUCT), ("store_id", stores, "store_id", _NO_STORE)]
    df, index = _references(typed, INVENTORY.key if check_duplicates else (), checks, distinct_first)
    rules = inventory_rules()
    if check_duplicates:
        df = index.duplicate_flag(df, _DUP)
    else:
        df = df.withColumn(_DUP, F.lit(False))
        rules = [r for r in rules if r.name != "duplicate_logical_key"]
    return tag_failures(df, rules, _tagged_columns(INVENTORY))


def tag_purchase_orders(typed: DataFrame, stores: DataFrame, products: DataFrame,
                        suppliers: DataFrame, distinct_first: bool = False) -> DataFrame:
    checks = [("product_id", products, "product_id", _NO_PRODUCT), ("store_id", stores, "store_id", _NO_STORE),
              ("supplier_id", suppliers, "supplier_id", _NO_SUPPLIER)]
    df, _ = _references(typed, (), checks, distinct_first)
    return tag_failures(df, purchase_order_rules(), _tagged_columns(PURCHASE_ORDERS))


def tag_shipments(typed: DataFrame, curated_orders: DataFrame, stores: DataFrame, products: DataFrame,
                  suppliers: DataFrame, distinct_first: bool = False) -> DataFrame:
    """Shipments are checked against *curated* orders: a quarantined order takes its shipments with it."""
    checks = [("po_id", curated_orders, "po_id", _NO_ORDER), ("supplier_id", suppliers, "supplier_id", _NO_SUPPLIER),
              ("product_id", products, "product_id", _NO_PRODUCT), ("store_id", stores, "store_id", _NO_STORE)]
    df, _ = _references(typed, (), checks, distinct_first)
    return tag_failures(df, shipment_rules(), _tagged_columns(SHIPMENTS))


# Report-only checks declared for the batch. They never route rows.
def declared_inventory_rules() -> list[Rule]:
    return [
        Rule("product_id_complete", not_null("product_id")),
        Rule("store_id_complete", not_null("store_id")),
        Rule("event_date_complete", not_null("event_date")),
        Rule("inventory_on_hand_non_negative", non_negative("inventory_on_hand")),
        Rule("units_sold_non_negative", non_negative("units_sold")),
        Rule("units_ordered_non_negative", non_negative("units_ordered")),
        Rule("price_positive", positive("price")),
    ]


def declared_product_rules() -> list[Rule]:
    return [
        Rule("product_id_complete", not_null("product_id")),
        Rule("supplier_id_complete", not_null("supplier_id")),
        Rule("reorder_level_non_negative", parse_number("reorder_level") < 0),
        Rule("reorder_quantity_positive", parse_number("reorder_quantity") <= 0),
    ]


def declared_order_rules() -> list[Rule]:
    return [
        Rule("po_id_complete", not_null("po_id")),
        Rule("supplier_id_complete", not_null("supplier_id")),
        Rule("order_date_complete", not_null("order_date")),
        Rule("order_qty_positive", positive("order_qty")),
    ]
