"""Tagging agrees with a plain-Python statement of the inventory rules on random small batches."""

import math
from datetime import date, datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import raw
from shelfwise.plans.pipeline import tag_inventory_failures

STORES = ["S1", "S2"]
PRODUCTS = ["P1", "P2"]
TRUE_TOKENS = {"1", "true", "yes", "y"}

dates = st.sampled_from(["2024-01-01", "2024-01-02", "2024-02-30", "oops", "", None])
ids = st.sampled_from(["S1", "S2", "S9", " ", "s1", None])
pids = st.sampled_from(["P1", "P2", "P9", "P1 ", None])
numbers = st.sampled_from(["0", "3", "-2", "2.5", " 4 ", "abc", "NaN", "", None])
flags = st.sampled_from(["true", "false", " YES ", "t", "0", None])
row = st.fixed_dictionaries({
    "event_date": dates, "store_id": ids, "product_id": pids, "inventory_on_hand": numbers,
    "units_sold": numbers, "price": numbers, "available_stock": numbers, "stockout_flag": flags,
})


def _num(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def _date(text):
    if text is None or len(text) != 10:
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def _flag(text):
    return None if text is None else text.strip(" ").lower() in TRUE_TOKENS


def _lt(a, b):
    if a is None or b is None:
        return None
    if math.isnan(a):
        return False
    if math.isnan(b):
        return True
    return a < b


def _le(a, b):
    if a is None or b is None:
        return None
    return _lt(a, b) or (a == b) or (math.isnan(a) and math.isnan(b))


def _ne(a, b):
    if a is None or b is None:
        return None
    if isinstance(a, float) and math.isnan(a) and math.isnan(b):
        return False
    return a != b


def expected_reasons(rows):
    typed = []
    for r in rows:
        typed.append({"d": _date(r["event_date"]), "s": r["store_id"], "p": r["product_id"],
                      "oh": _num(r["inventory_on_hand"]), "sold": _num(r["units_sold"]),
                      "price": _num(r["price"]), "avail": _num(r["available_stock"]),
                      "flag": _flag(r["stockout_flag"])})
    keys = [(t["d"], t["s"], t["p"]) for t in typed]
    out = []
    for t, k in zip(typed, keys):
        recomputed = None if t["oh"] is None or t["sold"] is None else t["oh"] - t["sold"]
        checks = [
            ("event_date_not_null", t["d"] is None),
            ("product_id_not_null", t["p"] is None or t["p"].strip(" ") == ""),
            ("store_id_not_null", t["s"] is None or t["s"].strip(" ") == ""),
            ("inventory_on_hand_non_negative", _lt(t["oh"], 0.0)),
            ("units_sold_non_negative", _lt(t["sold"], 0.0)),
            ("price_positive", _le(t["price"], 0.0)),
            ("duplicate_logical_key", keys.count(k) > 1),
            ("available_stock_matches_formula", _ne(t["avail"], recomputed)),
            ("stockout_flag_matches_formula",
             None if t["flag"] is None or recomputed is None else t["flag"] != bool(_le(recomputed, 0.0))),
            ("product_id_exists_in_products", t["p"] not in PRODUCTS),
            ("store_id_exists_in_stores", t["s"] not in STORES),
        ]
        out.append("; ".join(name for name, hit in checks if hit is True))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_tagging_matches_plain_python(spark, rows):
    stores = raw(spark, "stores", [{"store_id": s} for s in STORES])
    products = raw(spark, "products", [{"product_id": p} for p in PRODUCTS])
    tagged = tag_inventory_failures(raw(spark, "inventory_daily", rows), stores, products, "r",
                                    datetime(2026, 1, 1, tzinfo=timezone.utc))
    assert sorted(r.failure_reason for r in tagged.collect()) == expected_reasons(rows)
