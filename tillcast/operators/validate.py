"""Row checks on the raw feed, replay removal and the valid-row view the other jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.dates import parse_day_month_year
from tillcast.sources.tables import SALES_COLUMNS

# Rejection reasons, in the order they are tested; a row gets the first that applies.
REASONS = ("bad_date", "unreadable", "null_shop", "null_item")


def rejection_reason(day: str = "ds", shop: str = "shop_id", item: str = "item_id", unreadable: str | None = None) -> Column:
    """Why a raw row is rejected, or null when it is valid; ``day`` is the parsed date.

    ``unreadable`` names a column that is not null where a value could not be read.
    """
    reason = F.when(F.col(day).isNull(), F.lit("bad_date"))
    if unreadable:
        reason = reason.when(F.col(unreadable).isNotNull(), F.lit("unreadable"))
    return reason.when(F.col(shop).isNull(), F.lit("null_shop")).when(F.col(item).isNull(), F.lit("null_item"))


def feed_columns(sales: DataFrame) -> list[str]:
    """The feed's columns that ``sales`` has; exports lack price and arrival time."""
    return [c for c in [*SALES_COLUMNS, "unreadable"] if c in sales.columns]


def classify_sales(sales: DataFrame) -> DataFrame:
    """The raw rows with ``ds`` (the parsed day) and ``reason`` (null for valid rows).

    The day is parsed once and the reason read from it; the optimizer keeps the two
    projections apart rather than repeat the parse.
    """
    columns = feed_columns(sales)
    parsed = sales.select(*columns, parse_day_month_year("date").alias("ds"))
    reason = rejection_reason(unreadable="unreadable" if "unreadable" in columns else None)
    return parsed.select(*columns, "ds", reason.alias("reason"))


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Every rejected raw row, repeats kept, with its seven columns and the reason."""
    return classify_sales(sales).where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason")


def valid_sales(sales: DataFrame, with_day: bool = True) -> DataFrame:
    """The valid raw rows, repeats kept; with ``ds`` the parsed day unless ``with_day`` is off.

    Null, NaN, zero or negative units, odd prices, unknown items and a month number that
    disagrees with the date are all valid here; other jobs decide what they mean.
    """
    ds = parse_day_month_year("date")
    valid = (sales.where(ds.isNotNull() & F.col("shop_id").isNotNull() & F.col("item_id").isNotNull()))
    return valid.select(*SALES_COLUMNS, ds.alias("ds")) if with_day else valid.select(*SALES_COLUMNS)


def _hash_safe(df: DataFrame, columns) -> list[str]:
    """The columns whose equal values always hash alike (floating point aside: NaN, -0.0)."""
    return [c for c in columns if not isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))]


def drop_replays(rows: DataFrame) -> DataFrame:
    """One copy of rows equal in all seven feed columns (nulls equal, NaN equal).

    Nearly every feed line is distinct, so a map-side partial aggregate would only build
    (and spill) a hash map of the whole split. Instead the rows are hash-partitioned on
    the non-floating-point feed columns, which equal rows share, and the aggregate on all
    seven runs after that one shuffle. The shuffle spreads evenly because ``received_at``
    varies per line even within a hot shop or item.
    """
    keyed = rows.repartition(*_hash_safe(rows, SALES_COLUMNS))
    extra = [c for c in rows.columns if c not in SALES_COLUMNS]
    if not extra:
        return keyed.distinct()
    # Extra columns are functions of the feed columns (such as the parsed day).
    return keyed.groupBy(*SALES_COLUMNS).agg(*[F.first(c).alias(c) for c in extra]).select(*rows.columns)


def count_copies(sales: DataFrame) -> DataFrame:
    """Each distinct raw row once with ``copies``, the number of times it occurs."""
    return sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_valid_sales(sales: DataFrame) -> DataFrame:
    """Valid rows with replays collapsed, with the parsed day ``ds``.

    Without arrival times a replay can't be told from a second receipt, so every valid row stays.
    Rows that already have ``ds`` come from a checked feed and are not checked again.
    """
    checked = "ds" in sales.columns
    if "received_at" not in sales.columns:
        return sales if checked else classify_sales(sales).where("reason is null").drop("reason", "unreadable")
    return drop_replays(sales if checked else valid_sales(sales, with_day=True))
