"""Approximate summaries: distinct items, daily quantiles and heavy items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import node_series
from tillcast.jobs.sql_common import DISTINCT_VALID_SQL, VALID_ROWS_SQL
from tillcast.operators import approx, validate
from tillcast.sources.tables import read_sales


def approx_distinct_items_per_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items per shop and stored month (within a few percent)."""
    return approx.approx_distinct_items(validate.valid_sales(read_sales(spark, tables_dir), with_day=False))


# The exact counts, which the estimates approach.
EXACT_DISTINCT_ITEMS_SQL = f"""
SELECT shop_id, date_block_num, CAST(count(DISTINCT item_id) AS DOUBLE) AS items_approx
FROM ({VALID_ROWS_SQL}) GROUP BY shop_id, date_block_num
"""


def approx_shop_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each shop's daily units."""
    shops = node_series(spark, tables_dir).where(F.col("depth") == 1)
    return approx.approx_daily_quantiles(shops)


def approx_heavy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items holding at least one percent of all positive units sold."""
    return approx.heavy_items(validate.distinct_valid_sales(read_sales(spark, tables_dir)))


HEAVY_ITEMS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_VALID_SQL}) WHERE item_cnt_day > 0 AND NOT isnan(item_cnt_day)),
t AS (SELECT sum(item_cnt_day) AS total FROM p)
SELECT item_id, sum(item_cnt_day) / (SELECT total FROM t) AS share_approx FROM p GROUP BY item_id
HAVING sum(item_cnt_day) / (SELECT total FROM t) >= 0.01
"""
