"""Jobs that profile the raw feed before it is prepared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.panel import COMPLETE_MONTHS, COMPLETE_SERIES_SQL
from tillcast.jobs.sql_common import DISTINCT_VALID_SQL, UNITS_SQL, VALID_ROWS_SQL
from tillcast.operators import prep, profile, validate
from tillcast.sources.tables import read_sales, read_table


def _distinct_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.distinct_valid_sales(read_sales(spark, tables_dir))


def block_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose stored month number disagrees with the month of their date."""
    return profile.block_date_mismatch(validate.valid_sales(read_sales(spark, tables_dir)))


BLOCK_MISMATCH_SQL = f"""
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at,
       (year(ds) - 2013) * 12 + month(ds) - 1 AS expected_block
FROM ({VALID_ROWS_SQL}) WHERE date_block_num <> (year(ds) - 2013) * 12 + month(ds) - 1
"""


def duplicate_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop/item days with several rows, split into distinct receipts and replays."""
    return profile.duplicate_day_keys(validate.valid_sales(read_sales(spark, tables_dir)))


DUPLICATE_DAYS_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
d AS (SELECT shop_id, item_id, ds, count(*) AS rows FROM v GROUP BY ALL),
u AS (SELECT shop_id, item_id, ds, count(*) AS distinct_rows, sum({UNITS_SQL}) AS units
      FROM (SELECT DISTINCT * FROM v) GROUP BY ALL)
SELECT d.shop_id, d.item_id, d.ds, d.rows, u.distinct_rows, d.rows - u.distinct_rows AS replays, u.units
FROM d JOIN u USING (shop_id, item_id, ds) WHERE d.rows > 1
"""


def orphan_sales_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold in the feed but missing from the catalog, with their volume."""
    return profile.orphan_items(_distinct_valid(spark, tables_dir), read_table(spark, tables_dir, "item_catalog"))


ORPHAN_ITEMS_SQL = f"""
SELECT item_id, count(*) AS lines, sum({UNITS_SQL}) AS units, count(DISTINCT shop_id) AS shops,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM ({DISTINCT_VALID_SQL}) d ANTI JOIN item_catalog USING (item_id) GROUP BY item_id
"""


def shop_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop ids whose names agree after Unicode, case and white-space normalisation."""
    return profile.shop_alias_groups(read_table(spark, tables_dir, "shop_directory"))


def returns_by_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned and sold units per shop and stored month."""
    return profile.returns_by_shop_month(_distinct_valid(spark, tables_dir))


RETURNS_SQL = f"""
SELECT shop_id, date_block_num, count(*) AS lines,
       count(*) FILTER (WHERE item_cnt_day < 0) AS return_lines,
       CAST(coalesce(sum(item_cnt_day) FILTER (WHERE item_cnt_day < 0), 0) AS DOUBLE) AS return_units,
       CAST(coalesce(sum(item_cnt_day) FILTER (WHERE item_cnt_day > 0 AND NOT isnan(item_cnt_day)), 0) AS DOUBLE)
         AS sold_units
FROM ({DISTINCT_VALID_SQL}) GROUP BY shop_id, date_block_num
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows reach the feed after their sale day, per sale month."""
    return profile.late_arrivals(_distinct_valid(spark, tables_dir))


LATE_ARRIVALS_SQL = f"""
WITH d AS ({DISTINCT_VALID_SQL}), last AS (SELECT max(ds) AS m FROM d)
SELECT CAST(date_trunc('month', ds) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - ds >= 2) AS late_lines,
       max(CAST(received_at AS DATE) - ds) AS max_lag_days,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > (SELECT m FROM last)) AS after_last_day
FROM d GROUP BY 1
"""


def kept_units_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of units and series that the complete series keep."""
    sales = read_sales(spark, tables_dir)
    complete = prep.complete_series(validate.valid_sales(sales, with_day=False), COMPLETE_MONTHS, "exact")
    return profile.kept_units_share(validate.distinct_valid_sales(sales), complete)


KEPT_SHARE_SQL = f"""
WITH d AS ({DISTINCT_VALID_SQL}),
c AS ({COMPLETE_SERIES_SQL}),
f AS (SELECT d.*, c.shop_id IS NOT NULL AS kept FROM d LEFT JOIN c USING (shop_id, item_id))
SELECT date_block_num, sum({UNITS_SQL}) AS all_units,
       CAST(coalesce(sum({UNITS_SQL}) FILTER (WHERE kept), 0) AS DOUBLE) AS kept_units,
       count(DISTINCT (shop_id, item_id)) AS all_series,
       count(DISTINCT (shop_id, item_id)) FILTER (WHERE kept) AS kept_series
FROM f GROUP BY date_block_num
"""


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, months and days with records, lines, units and returns of every series."""
    return profile.series_coverage(_distinct_valid(spark, tables_dir))


COVERAGE_SQL = f"""
SELECT shop_id, item_id, min(ds) AS first_ds, max(ds) AS last_ds,
       count(DISTINCT date_block_num) AS periods, count(DISTINCT ds) AS record_days, count(*) AS lines,
       sum({UNITS_SQL}) AS units,
       CAST(coalesce(sum(item_cnt_day) FILTER (WHERE item_cnt_day < 0), 0) AS DOUBLE) AS return_units
FROM ({DISTINCT_VALID_SQL}) GROUP BY shop_id, item_id
"""


def period_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many series have records in each number of distinct months."""
    return profile.period_histogram(series_coverage(spark, tables_dir))


PERIOD_HISTOGRAM_SQL = f"""
WITH h AS (SELECT periods, count(*) AS series, sum(lines) AS lines FROM ({COVERAGE_SQL}) GROUP BY periods)
SELECT periods, series, CAST(lines AS BIGINT) AS lines,
       CAST(sum(series) OVER (ORDER BY periods DESC) AS BIGINT) AS series_at_least FROM h
"""


def monthly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, record days and lines per shop, item and stored month."""
    return profile.monthly_item_counts(_distinct_valid(spark, tables_dir))


MONTHLY_COUNTS_SQL = f"""
SELECT shop_id, item_id, date_block_num, sum({UNITS_SQL}) AS units, count(DISTINCT ds) AS record_days,
       count(*) AS lines
FROM ({DISTINCT_VALID_SQL}) GROUP BY shop_id, item_id, date_block_num
"""
