"""Profiles of the raw feed: data-quality findings and per-series, per-month summaries.

All are hash aggregates or joins over valid rows (replays once unless stated), so each
needs one shuffle of the feed at most, partially aggregated before it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.dates import month_number
from tillcast.functions.measures import units_or_zero
from tillcast.sources.tables import SALES_COLUMNS


def block_date_mismatch(valid: DataFrame, first_year: int = 2013) -> DataFrame:
    """Valid rows whose stored month number differs from the month of their day."""
    expected = month_number("ds", first_year)
    return (valid.select(*SALES_COLUMNS, expected.alias("expected_block"))
            .where(F.col("date_block_num") != F.col("expected_block")))


def duplicate_day_keys(valid: DataFrame) -> DataFrame:
    """Shop/item days with more than one row: rows, distinct rows, replays, units of distinct rows.

    One aggregate over (row, copies) pairs: replays are first counted per distinct row,
    then summed per day, so no row is shuffled twice by day.
    """
    copies = valid.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), F.first("ds").alias("ds"))
    per_day = copies.groupBy("shop_id", "item_id", "ds").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(units_or_zero("item_cnt_day")).alias("units"))
    return (per_day.where(F.col("rows") > 1)
            .select("shop_id", "item_id", "ds", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("replays"), "units"))


def orphan_items(distinct_valid: DataFrame, items: DataFrame) -> DataFrame:
    """Items sold but missing from the catalog, with lines, units, shops and first/last day."""
    orphans = distinct_valid.join(items.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(units_or_zero("item_cnt_day")).alias("units"),
        F.count_distinct("shop_id").alias("shops"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))


def returns_by_shop_month(distinct_valid: DataFrame) -> DataFrame:
    """Per shop and stored month: lines, return lines and units, sold units."""
    cnt = F.col("item_cnt_day")
    real = cnt.isNotNull() & ~F.isnan(cnt)
    return distinct_valid.groupBy("shop_id", "date_block_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(real & (cnt < 0), 1)).cast("bigint").alias("return_lines"),
        F.coalesce(F.sum(F.when(real & (cnt < 0), cnt)), F.lit(0.0)).alias("return_units"),
        F.coalesce(F.sum(F.when(real & (cnt > 0), cnt)), F.lit(0.0)).alias("sold_units"))


def late_arrivals(distinct_valid: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per sale month: lines, lines received ``late_after_days`` or more days late, the
    largest lag, and lines received after the latest sale day of the feed."""
    last_day = distinct_valid.agg(F.max("ds")).first()[0]
    lag = F.datediff(F.to_date("received_at"), F.col("ds"))
    after = F.to_date("received_at") > F.lit(last_day) if last_day is not None else F.lit(False)
    return (distinct_valid.withColumn("_lag", lag)
            .groupBy(F.trunc("ds", "month").alias("month")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("_lag") >= late_after_days, 1)).cast("bigint").alias("late_lines"),
                F.max("_lag").cast("bigint").alias("max_lag_days"),
                F.count(F.when(after, 1)).cast("bigint").alias("after_last_day")))


def series_coverage(distinct_valid: DataFrame) -> DataFrame:
    """Per shop/item series: first and last day, months and days with records, lines,
    units and returned units."""
    cnt = F.col("item_cnt_day")
    return distinct_valid.groupBy("shop_id", "item_id").agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.count_distinct("date_block_num").alias("periods"),
        F.count_distinct("ds").alias("record_days"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(units_or_zero(cnt)).alias("units"),
        F.coalesce(F.sum(F.when(cnt < 0, cnt)), F.lit(0.0)).alias("return_units"))


def period_histogram(coverage: DataFrame) -> DataFrame:
    """Series and lines per number of periods, with the count of series having at least that many.

    The running count is a window over the histogram, which has at most one row per
    possible period count, so the single ordered partition stays tiny.
    """
    hist = coverage.groupBy("periods").agg(F.count(F.lit(1)).alias("series"), F.sum("lines").alias("lines"))
    at_least = Window.orderBy(F.desc("periods")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("periods", "series", "lines", F.sum("series").over(at_least).alias("series_at_least"))


def monthly_item_counts(distinct_valid: DataFrame) -> DataFrame:
    """Per shop, item and stored month: units, distinct record days and lines."""
    return distinct_valid.groupBy("shop_id", "item_id", "date_block_num").agg(
        F.sum(units_or_zero("item_cnt_day")).alias("units"),
        F.count_distinct("ds").alias("record_days"),
        F.count(F.lit(1)).alias("lines"))


def kept_units_share(distinct_valid: DataFrame, complete: DataFrame) -> DataFrame:
    """Per stored month: units and series of all rows and of the complete series' rows."""
    flagged = distinct_valid.join(complete.select("shop_id", "item_id").withColumn("_kept", F.lit(True)),
                                  ["shop_id", "item_id"], "left")
    kept = F.col("_kept").isNotNull()
    return flagged.groupBy("date_block_num").agg(
        F.sum(units_or_zero("item_cnt_day")).alias("all_units"),
        F.coalesce(F.sum(F.when(kept, units_or_zero("item_cnt_day"))), F.lit(0.0)).alias("kept_units"),
        F.count_distinct("shop_id", "item_id").alias("all_series"),
        F.count_distinct(F.when(kept, F.col("shop_id")), F.when(kept, F.col("item_id"))).alias("kept_series"))


def normal_name(name: str | None) -> str | None:
    """A shop name's normal form: NFKC, case-folded, trimmed, inner white space as one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@F.pandas_udf(T.StringType())
def _normal_names(names: pd.Series) -> pd.Series:
    return names.map(normal_name)


def shop_alias_groups(shops: DataFrame) -> DataFrame:
    """Normal forms shared by two or more shop ids, with the ids in ascending order.

    Unicode normalisation has no built-in Spark function, so names go through a
    vectorised pandas UDF; grouping and sorting stay in Spark.
    """
    # Ship this module's code with the task, so workers need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    normed = shops.select("shop_id", _normal_names("shop_name").alias("norm_name"))
    groups = normed.groupBy("norm_name").agg(F.array_sort(F.collect_set("shop_id")).alias("shop_ids"))
    return (groups.select("norm_name", "shop_ids", F.size("shop_ids").cast("bigint").alias("shops"))
            .where(F.col("shops") >= 2))


def main_shop_ids(shops: DataFrame) -> DataFrame:
    """(shop_id, main_shop_id) of shops listed under several ids; the smallest id is the main one.

    Blank names say nothing about the shop and match no other.
    """
    groups = shop_alias_groups(shops).where(F.col("norm_name") != "")
    return groups.select(F.explode("shop_ids").alias("shop_id"), F.array_min("shop_ids").alias("main_shop_id"))
