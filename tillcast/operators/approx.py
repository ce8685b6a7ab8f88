"""Cheap, bounded-memory summaries of the feed and the node series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so 5% is five deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_items(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per shop and stored month, a HyperLogLog++ estimate of the distinct items.

    Sketches are merged across splits, so a hot shop never holds its items in one place
    and repeated rows cannot change the estimate.
    """
    return (valid.groupBy("shop_id", "date_block_num")
            .agg(F.approx_count_distinct("item_id", rsd).cast("double").alias("items_approx")))


def approx_daily_quantiles(shop_series: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per shop, approximate 0.5, 0.9 and 0.99 quantiles of its daily units (values of the data)."""
    q = F.percentile_approx("y", [0.5, 0.9, 0.99], accuracy)
    return (shop_series.groupBy("shop_id").agg(q.alias("_q"))
            .select("shop_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_items(distinct_valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all positive units, with their share.

    A partial-then-final hash aggregate per item (spillable, so executor memory stays
    bounded whatever the number of items) and one global sum; only items over the
    threshold survive, at most 1 / ``min_share`` of them. The shares are exact, which
    is within any allowed error.
    """
    positive = distinct_valid.where(F.col("item_cnt_day") > 0).where(~F.isnan("item_cnt_day"))
    per_item = positive.groupBy("item_id").agg(F.sum("item_cnt_day").alias("units"))
    total = positive.agg(F.sum("item_cnt_day")).first()[0]
    if not total:
        return per_item.select("item_id", F.lit(0.0).alias("share_approx")).limit(0)
    return (per_item.select("item_id", (F.col("units") / F.lit(float(total))).alias("share_approx"))
            .where(F.col("share_approx") >= F.lit(min_share)))
