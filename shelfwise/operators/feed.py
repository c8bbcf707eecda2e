"""Conforming the upstream daily feed into the canonical 14-column inventory table.

Feeds come with their own header spellings. Headers are normalised and aliased once on the driver (metadata
only); all row work is one projection and one filter.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import blank_to_null, parse_date, parse_flag_or_false, parse_number, strip_edges

# Columns every feed must provide after normalising and aliasing its headers.
REQUIRED_FEED_COLUMNS = (
    "event_date", "store_id", "product_id", "category", "region", "inventory_on_hand", "units_sold",
    "units_ordered", "demand_forecast", "price", "discount", "promotion_flag",
)
# Header aliases and, in order of preference, the columns that can stand in for a missing promotion flag.
FEED_ALIASES = {"date": "event_date", "inventory_level": "inventory_on_hand"}
PROMOTION_CANDIDATES = ("promotion", "holiday_promotion", "holiday_or_promotion", "holiday", "promo")

FEED_NUMBERS = ("inventory_on_hand", "units_sold", "units_ordered", "demand_forecast", "price", "discount")
FEED_TEXT = ("store_id", "product_id", "category", "region")


class FeedSchemaError(ValueError):
    pass


def normalize_header(name: str) -> str:
    """Lower-case; each run of characters outside a-z and 0-9 becomes one underscore; edge underscores go."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    names = [normalize_header(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise FeedSchemaError(f"headers collide after normalising: {clashes}")
    return df.toDF(*names)


def resolve_aliases(df: DataFrame) -> DataFrame:
    renames = {old: new for old, new in FEED_ALIASES.items() if old in df.columns and new not in df.columns}
    if "promotion_flag" not in df.columns:
        for candidate in PROMOTION_CANDIDATES:
            if candidate in df.columns:
                renames[candidate] = "promotion_flag"
                break
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FEED_COLUMNS) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise FeedSchemaError(
            f"feed is missing required columns; required={list(required)} available={df.columns} "
            f"missing={missing}")
    return df.select(*required)


def canonical_columns(df: DataFrame) -> DataFrame:
    """Typed, trimmed canonical columns with the derived stock state (before dropping incomplete keys)."""
    text = {c: blank_to_null(strip_edges(F.col(c).cast("string"))) for c in FEED_TEXT}
    numbers = {c: parse_number(F.col(c).cast("string")) for c in FEED_NUMBERS}
    available = numbers["inventory_on_hand"] - numbers["units_sold"]
    return df.select(
        parse_date(F.col("event_date").cast("string")).alias("event_date"),
        *[text[c].alias(c) for c in FEED_TEXT],
        *[numbers[c].alias(c) for c in FEED_NUMBERS],
        parse_flag_or_false(F.col("promotion_flag").cast("string")).alias("promotion_flag"),
        available.alias("available_stock"),
        F.coalesce(available <= 0, F.lit(False)).alias("stockout_flag"),
    )


def drop_incomplete_keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_date").isNotNull() & F.col("store_id").isNotNull()
                    & F.col("product_id").isNotNull())


def conform_source_feed(feed: DataFrame, check_dates: bool = True) -> DataFrame:
    """Normalise headers, alias, require, type, trim, derive stock state and drop rows without a full key.

    With ``check_dates`` a feed in which no date parses is rejected (one small job that stops at the first
    parseable row).
    """
    df = require_columns(resolve_aliases(normalize_headers(feed)))
    typed = canonical_columns(df)
    if check_dates and typed.where(F.col("event_date").isNotNull()).limit(1).count() == 0:
        raise FeedSchemaError("no event_date value parses as yyyy-MM-dd")
    return drop_incomplete_keys(typed)


def merge_source_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """The conformed rows of several feeds, each read by its own headers; repeats stay.

    A feed that lacks a required column stops the load, with its place in ``feeds``.
    """
    conformed = []
    for i, source in enumerate(feeds):
        try:
            conformed.append(conform_source_feed(source))
        except FeedSchemaError as error:
            raise FeedSchemaError(f"feed {i}: {error}") from error
    return reduce(DataFrame.unionByName, conformed)


# DataFrame-level helpers for callers that type their own extracts column by column.

def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns to doubles; malformed text becomes NULL."""
    return df.withColumns({c: parse_number(F.col(c).cast("string")) for c in columns})


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_date(F.col(c).cast("string")) for c in columns})


def trim_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip edge white space (tabs included) and turn empty text into NULL."""
    return df.withColumns({c: blank_to_null(strip_edges(F.col(c))) for c in columns})


def derive_stock_state(df: DataFrame) -> DataFrame:
    """available_stock = on hand minus sold; stockout_flag = available stock at most 0 (FALSE when unknown)."""
    available = F.col("inventory_on_hand") - F.col("units_sold")
    return df.withColumns({"available_stock": available,
                           "stockout_flag": F.coalesce(available <= 0, F.lit(False))})
