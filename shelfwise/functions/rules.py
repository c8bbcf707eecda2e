"""Row-level data-quality rules.

A rule is a name, a severity and a boolean Column that is TRUE when a row *violates* it. Only TRUE counts: a
NULL comparison passes, which matches the three-valued logic of SQL (a price that failed to parse is not a
non-positive price). Callers that want strictness add a ``not_null`` rule.

Rules that need another table (uniqueness, references) read helper flag columns that
``shelfwise.operators.quality`` attaches with joins over distinct keys; the builders here only name them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.parsing import is_blank

# Severity of every enforced rule name; a name missing here is Medium.
SEVERITY = {
    "event_date_not_null": "Critical",
    "product_id_not_null": "Critical",
    "store_id_not_null": "Critical",
    "inventory_on_hand_non_negative": "Critical",
    "units_sold_non_negative": "Medium",
    "price_positive": "Critical",
    "duplicate_logical_key": "High",
    "available_stock_matches_formula": "High",
    "stockout_flag_matches_formula": "High",
    "product_id_exists_in_products": "Critical",
    "store_id_exists_in_stores": "Critical",
    "po_id_not_null": "Critical",
    "supplier_id_exists_in_suppliers": "Critical",
    "expected_delivery_not_before_order_date": "High",
    "order_qty_positive": "Medium",
    "shipment_id_not_null": "Critical",
    "po_id_exists_in_purchase_orders": "Critical",
    "received_date_not_before_shipped_date": "High",
    "quantity_received_non_negative": "Medium",
}
DEFAULT_SEVERITY = "Medium"


@dataclass(frozen=True)
class Rule:
    name: str
    violation: Column
    severity: str = DEFAULT_SEVERITY


def rule(name: str, violation: Column) -> Rule:
    return Rule(name, violation, SEVERITY.get(name, DEFAULT_SEVERITY))


def not_null(column: str) -> Column:
    return F.col(column).isNull()


def not_blank(column: str) -> Column:
    return is_blank(column)


def non_negative(column: str) -> Column:
    return F.col(column) < 0


def positive(column: str) -> Column:
    return F.col(column) <= 0


def matches_formula(column: str, expected: Column, tolerance: float = 0.0) -> Column:
    """Stored number differs from its recomputed value; exact double equality unless a tolerance is given."""
    if tolerance:
        return F.abs(F.col(column) - expected) > F.lit(tolerance)
    return F.col(column) != expected


def flag_matches(column: str, expected: Column) -> Column:
    return F.col(column) != expected


def not_before(later: str, earlier: str) -> Column:
    """Dates in reverse order; equal dates pass."""
    return F.col(later) < F.col(earlier)


def flagged(helper: str) -> Column:
    """Violation read from a helper flag attached by a join (duplicates, missing references)."""
    return F.col(helper)
