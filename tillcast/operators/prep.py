"""Preparation: from raw sales rows to a dense, zero-filled daily panel of complete series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.dates import parse_day_month_year
from tillcast.functions.measures import units_or_zero
from tillcast.operators.validate import distinct_valid_sales, drop_replays
from tillcast.session import materialize

SERIES_KEYS = ("shop_id", "item_id")
ROOT_LABEL = "Total"


def parse_dates(sales: DataFrame, date_col: str = "date", day_col: str = "ds") -> DataFrame:
    """Replace the day.month.year text column by a typed day column (null if not a real day)."""
    return sales.select(*[c for c in sales.columns if c != date_col],
                        parse_day_month_year(date_col).alias(day_col))


def select_target(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "ds",
                  measure: str = "item_cnt_day") -> DataFrame:
    """Keep any number of key columns, the day and the measure, renamed to ``y`` unchanged."""
    return df.select(*keys, time_col, F.col(measure).alias("y"))


def add_total(df: DataFrame, label: str = ROOT_LABEL, column: str = "total") -> DataFrame:
    """Add the constant root column that places every series under one total node."""
    return df.withColumn(column, F.lit(label))


def month_set(period: str = "date_block_num") -> tuple[Column, Column]:
    """A month number as ``span``, which 64 months it lies in, and its bit among them.

    The months of any rows are the bitwise or of their bits per span: sets of months from several
    days, loads or stream batches merge by the same aggregate, and repeated rows change nothing.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(period).bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftright(F.col(period), 6).alias("span"), bit


def month_sets(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, period: str = "date_block_num") -> DataFrame:
    """The months with any record, per series and span."""
    span, bit = month_set(period)
    return rows.select(*keys, span, bit.alias("months")).groupBy(*keys, "span").agg(F.bit_or("months").alias("months"))


def count_months(sets: DataFrame, keys: Sequence[str] = SERIES_KEYS, with_days: bool = False) -> DataFrame:
    """Distinct months (``periods``) per series over any number of month sets.

    ``with_days`` adds the series' first_ds and last_ds from the day ``ds`` of each set.
    """
    days = [F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")] if with_days else []
    merged = sets.groupBy(*keys, "span").agg(F.bit_or("months").alias("months"), *days)
    days = [F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds")] if with_days else []
    return merged.groupBy(*keys).agg(F.coalesce(F.sum(F.bit_count("months")), F.lit(0)).cast("long").alias("periods"), *days)


def count_periods(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  period: str = "date_block_num") -> DataFrame:
    """Distinct periods with any record, per series (exact)."""
    return count_months(month_sets(rows.where(F.col(period).isNotNull()), keys, period), keys)


def _period_rule(periods, n_periods: int, mode: str):
    if mode == "exact":
        return periods == F.lit(n_periods)
    if mode == "at_least":
        return periods >= F.lit(n_periods)
    raise ValueError(f"mode must be 'exact' or 'at_least', not {mode!r}")


def complete_series(rows: DataFrame, n_periods: int = 34, mode: str = "exact",
                    keys: Sequence[str] = SERIES_KEYS, period: str = "date_block_num",
                    with_counts: bool = False) -> DataFrame:
    """Series whose count of distinct periods equals (or, with ``mode='at_least'``, reaches) n.

    Every record counts whatever its measure; rows with a null key form no series.
    """
    keyed = rows
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    counted = count_periods(keyed, keys, period).where(_period_rule(F.col("periods"), n_periods, mode))
    return counted if with_counts else counted.select(*keys)


def keep_series(rows: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows whose series is in ``series``; a semi join, so repeated keys change nothing."""
    return rows.join(series.select(*keys), list(keys), "left_semi").select(*rows.columns)


def on_every_day(daily: DataFrame, bounds: tuple[dt.date, dt.date], keys: Sequence[str] = SERIES_KEYS,
                 value_col: str = "y", out_col: str = "y") -> DataFrame:
    """One row per series and day from the first to the last of ``bounds``, 0 where ``daily`` has no row.

    Every recorded day looks ahead to the series' next one and fills the gap up to it, so no
    calendar is joined. Several rows of one day are summed. With ``daily`` partitioned by series
    nothing is shuffled.
    """
    lo, hi = bounds
    by_day = (daily.select(*keys, "ds", F.col(value_col).alias("_value"))
              .groupBy(*keys, "ds").agg(F.sum("_value").alias("_value")))
    days = Window.partitionBy(*keys).orderBy("ds")
    start = F.when(F.lag("ds").over(days).isNull(), F.lit(lo)).otherwise(F.col("ds"))
    following = F.coalesce(F.lead("ds").over(days), F.lit(hi + dt.timedelta(days=1)))
    filled = by_day.select(*keys, F.col("ds").alias("_recorded"), "_value", start.alias("_start"), following.alias("_following"))
    return (filled.select(*keys, "_recorded", "_value", F.explode(F.sequence("_start", F.date_sub("_following", 1))).alias("ds"))
            .select(*keys, "ds", F.when(F.col("ds") == F.col("_recorded"), F.col("_value")).otherwise(F.lit(0.0)).alias(out_col)))


def daily_units(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, measure: str = "item_cnt_day",
                period: str = "date_block_num") -> DataFrame:
    """Units per series and day (null and NaN as 0), with the set of months recorded that day.

    A hash aggregate with a partial step before the shuffle, so a hot shop or item sends
    one partial row per split and day rather than all its lines. A day whose month numbers
    lie in different spans has a row for each.
    """
    span, bit = month_set(period)
    return (rows.select(*keys, "ds", span, bit.alias("months"), units_or_zero(measure).alias("y"))
            .groupBy(*keys, "ds", "span").agg(F.sum("y").alias("y"), F.bit_or("months").alias("months")))


def merge_daily(parts: list[DataFrame], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Fold several daily-unit tables (of disjoint rows) into one: units summed, month sets joined."""
    return (reduce(DataFrame.unionByName, parts).groupBy(*keys, "ds", "span")
            .agg(F.sum("y").alias("y"), F.bit_or("months").alias("months")))


def _empty(rows: DataFrame, keys: Sequence[str], out_col: str) -> DataFrame:
    return rows.sparkSession.createDataFrame([], T.StructType(
        [rows.schema[k] for k in keys] + [T.StructField("ds", T.DateType()), T.StructField(out_col, T.DoubleType())]))


def fill_gaps(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, measure: str = "item_cnt_day") -> DataFrame:
    """Give every observed series one row per calendar day, 0 where it has no record.

    ``rows`` are sales rows with ``ds``; replays (rows equal in all columns) count once.
    The calendar runs from the earliest to the latest day of ``rows``, shared by all
    series; only observed series appear.
    """
    daily = materialize(daily_units(drop_replays(rows.where(F.col("ds").isNotNull())), keys, measure), "daily-units")
    bounds = daily.agg(F.min("ds"), F.max("ds")).first()
    return on_every_day(daily.repartition(*keys), tuple(bounds), keys, "y", measure) if bounds[0] else _empty(daily, keys, measure)


def panel_from_daily(daily: DataFrame, n_periods: int = 34, mode: str = "exact",
                     keys: Sequence[str] = SERIES_KEYS, root_label: str = ROOT_LABEL) -> DataFrame:
    """The dense panel of complete series from daily units with their month sets.

    The complete series and their first and last days come from a small aggregate of ``daily``
    that is stored, since both the calendar and the panel need it.
    """
    counted = count_months(daily, keys, with_days=True)
    series = materialize(counted.where(_period_rule(F.col("periods"), n_periods, mode)), "complete-series")
    bounds = series.agg(F.min("first_ds"), F.max("last_ds")).first()
    if bounds[0] is None:
        return add_total(_empty(daily, keys, "y"), root_label)
    return add_total(on_every_day(keep_series(daily.repartition(*keys), series, keys), tuple(bounds), keys), root_label)


def prepare_panel(sales: DataFrame, n_periods: int = 34, mode: str = "exact",
                  keys: Sequence[str] = SERIES_KEYS, root_label: str = ROOT_LABEL,
                  same_shops: DataFrame | None = None) -> DataFrame:
    """Raw sales to the dense daily panel of complete series: keys, ds, y, total.

    Valid rows only, replays once. A series is complete when its distinct stored month
    numbers number ``n_periods`` (or at least that many). The calendar runs from the
    earliest to the latest day of the complete series' rows. ``same_shops`` (shop_id,
    main_shop_id) merges the histories of shops with several ids; receipts that become
    alike only then all count.

    Plan: one shuffle to drop replays (on all feed columns, even under skew), one
    partially aggregated shuffle to daily units per series, then one by series for that
    small table. The daily table is stored because the month counts and the panel both
    read it; the raw feed is scanned once.
    """
    rows = distinct_valid_sales(sales)
    if same_shops is not None:
        rows = (rows.join(same_shops.select("shop_id", "main_shop_id"), "shop_id", "left")
                .withColumn("shop_id", F.coalesce("main_shop_id", "shop_id")).drop("main_shop_id"))
    daily = materialize(daily_units(rows, keys), "daily-units")
    return panel_from_daily(daily, n_periods, mode, keys, root_label)


def whole_chain_panel(sales: DataFrame, n_periods: int = 34, mode: str = "exact", root_label: str = ROOT_LABEL) -> DataFrame:
    """The dense daily panel of everything sold: shop_id, part, ds, y, total.

    A shop's ``part`` is the item of a complete series, or 'rest' for all its other sales
    together. A shop without complete series is one series with a null part. The calendar
    runs over all valid rows, and the panel holds every unit of them.
    """
    daily = materialize(daily_units(distinct_valid_sales(sales)), "daily-units")
    complete = materialize(count_months(daily).where(_period_rule(F.col("periods"), n_periods, mode))
                           .select(*SERIES_KEYS, F.col("item_id").cast("string").alias("part")), "complete-series")
    keys, shops = ("shop_id", "part"), complete.select("shop_id", F.lit("rest").alias("_rest")).distinct()
    parts = (daily.join(complete, list(SERIES_KEYS), "left").join(shops, "shop_id", "left")
             .withColumn("part", F.coalesce("part", "_rest")).groupBy(*keys, "ds").agg(F.sum("y").alias("y")))
    bounds = daily.agg(F.min("ds"), F.max("ds")).first()
    if bounds[0] is None:
        return add_total(_empty(parts, keys, "y"), root_label)
    return add_total(on_every_day(parts.repartition(*keys), tuple(bounds), keys), root_label)


def per_month(panel: DataFrame) -> DataFrame:
    """A daily panel summed per calendar month; ``ds`` is the first day of the month."""
    keys = [c for c in panel.columns if c not in ("ds", "y")]
    months = panel.withColumn("ds", F.trunc("ds", "month")).groupBy(*keys, "ds").agg(F.sum("y").alias("y"))
    return months.select(*panel.columns)
