"""Jobs of the preparation stage: checking the feed and building the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.sql_common import DISTINCT_VALID_SQL, PANEL_SQL, VALID_ROWS_SQL
from tillcast.operators import prep, profile, validate
from tillcast.plans.prepare import prepare, read_quarantine, write_checked_feed
from tillcast.session import fresh_folder
from tillcast.sources.tables import SALES_COLUMNS, read_sales, read_table

COMPLETE_MONTHS = 34


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows with the first reason that applies (bad_date, null_shop, null_item).

    Stores the checked feed, clean rows and quarantine apart, and returns the quarantine.
    """
    path = fresh_folder(spark, "checked-feed")
    write_checked_feed(read_sales(spark, tables_dir), path)
    return read_quarantine(spark, path)


REJECTED_ROWS_SQL = r"""
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at,
       CASE WHEN NOT regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 OR try_strptime(date, '%d.%m.%Y') IS NULL THEN 'bad_date'
            WHEN shop_id IS NULL THEN 'null_shop'
            ELSE 'null_item' END AS reason
FROM daily_sales
WHERE NOT regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
   OR try_strptime(date, '%d.%m.%Y') IS NULL OR shop_id IS NULL OR item_id IS NULL
"""


def dedupe_sales_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed row once with the number of times it was delivered."""
    return validate.count_copies(read_sales(spark, tables_dir))


ROW_COPIES_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at, count(*) AS copies
FROM daily_sales GROUP BY ALL
"""


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its day.month.year text replaced by the typed day ``ds``."""
    return prep.parse_dates(read_sales(spark, tables_dir))


PARSED_DAYS_SQL = r"""
SELECT date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at,
       CASE WHEN regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS ds
FROM daily_sales
"""


def select_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows reduced to the series keys, the day and the measure as ``y``."""
    return prep.select_target(validate.valid_sales(read_sales(spark, tables_dir)))


TARGET_SQL = f"SELECT shop_id, item_id, ds, item_cnt_day AS y FROM ({VALID_ROWS_SQL})"


def add_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with its root column rebuilt by the root-labelling step."""
    panel = prep.prepare_panel(read_sales(spark, tables_dir), COMPLETE_MONTHS).drop("total")
    return prep.add_total(panel)


def complete_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series (shop, item) with records in exactly 34 distinct stored months."""
    return prep.complete_series(validate.valid_sales(read_sales(spark, tables_dir), with_day=False),
                                COMPLETE_MONTHS, "exact")


COMPLETE_SERIES_SQL = f"""
SELECT shop_id, item_id FROM ({VALID_ROWS_SQL}) GROUP BY shop_id, item_id
HAVING count(DISTINCT date_block_num) = {COMPLETE_MONTHS}
"""


def complete_series_at_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with records in at least 24 distinct months, with their month counts."""
    return prep.complete_series(validate.valid_sales(read_sales(spark, tables_dir), with_day=False),
                                24, "at_least", with_counts=True)


SERIES_AT_LEAST_24_SQL = f"""
SELECT shop_id, item_id, count(DISTINCT date_block_num) AS periods FROM ({VALID_ROWS_SQL})
GROUP BY shop_id, item_id HAVING count(DISTINCT date_block_num) >= 24
"""


def _valid_and_complete(spark: SparkSession, tables_dir: str):
    valid = validate.valid_sales(read_sales(spark, tables_dir))
    keys = prep.complete_series(valid, COMPLETE_MONTHS, "exact")
    return valid, keys


def keep_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the complete series, all seven columns, repeats kept."""
    valid, keys = _valid_and_complete(spark, tables_dir)
    return prep.keep_series(valid.select(*SALES_COLUMNS), keys)


KEPT_ROWS_SQL = f"""
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at
FROM ({VALID_ROWS_SQL}) v SEMI JOIN ({COMPLETE_SERIES_SQL}) c USING (shop_id, item_id)
"""


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows densified: every kept series on every calendar day, 0 where it has no record."""
    valid, keys = _valid_and_complete(spark, tables_dir)
    return prep.fill_gaps(prep.keep_series(valid, keys))


FILLED_SQL = PANEL_SQL.replace("CAST(coalesce(daily.y, 0.0) AS DOUBLE) AS y, 'Total' AS total",
                               "CAST(coalesce(daily.y, 0.0) AS DOUBLE) AS item_cnt_day")


def prepare_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense daily panel of series with records in exactly 34 distinct months.

    Runs the whole stage: the checked feed and the panel are stored and the panel is read back.
    """
    return prepare(read_sales(spark, tables_dir), fresh_folder(spark, "prepare"), COMPLETE_MONTHS, "exact")


def merge_shop_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with one history for each shop, however many ids the directory lists it under."""
    shops = profile.main_shop_ids(read_table(spark, tables_dir, "shop_directory"))
    return prepare(read_sales(spark, tables_dir), fresh_folder(spark, "prepare"), COMPLETE_MONTHS, "exact", shops)


# Shops whose names agree in composed Unicode, lower case and single spaces take the smallest id.
MERGED_PANEL_SQL = f"""
WITH named AS (SELECT shop_id, trim(regexp_replace(lower(nfc_normalize(shop_name)), '\\s+', ' ', 'g')) AS name
               FROM shop_directory),
main AS (SELECT shop_id, min(shop_id) OVER (PARTITION BY name) AS main_shop_id FROM named WHERE name <> ''),
{PANEL_SQL.strip().removeprefix("WITH").replace(DISTINCT_VALID_SQL,
    f"SELECT f.* REPLACE (coalesce(main_shop_id, f.shop_id) AS shop_id) FROM ({DISTINCT_VALID_SQL}) f LEFT JOIN main USING (shop_id)")}
"""


