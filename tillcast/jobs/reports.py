"""Reports on the published leaf forecasts of the fixed run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import shop_cities
from tillcast.jobs.pipeline import FIXED_RUN_SQL, forecast_end_to_end_fixed
from tillcast.sources.tables import read_table

TOP_ITEMS = 5
TIE_TOLERANCE = 1e-9


def forecast_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published forecasts summed per city and forecast day, with the number of shops."""
    rows = forecast_end_to_end_fixed(spark, tables_dir)
    cities = shop_cities(read_table(spark, tables_dir, "shop_directory"))
    tagged = rows.join(cities, "shop_id", "left").withColumn("city", F.coalesce("city", F.lit("")))
    return tagged.groupBy("city", "ds").agg(F.sum("y_hat").alias("y_hat"), F.sum("y_rec").alias("y_rec"),
                                            F.count_distinct("shop_id").alias("shops"))


CITY_FORECAST_SQL = f"""
SELECT coalesce(s.city, '') AS city, r.ds, sum(r.y_hat) AS y_hat, sum(r.y_rec) AS y_rec,
       count(DISTINCT r.shop_id) AS shops
FROM ({FIXED_RUN_SQL}) r LEFT JOIN shop_directory s USING (shop_id)
GROUP BY coalesce(s.city, ''), r.ds
"""


def forecast_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published forecasts with shop, item and category names attached as stored."""
    rows = forecast_end_to_end_fixed(spark, tables_dir)
    shops = read_table(spark, tables_dir, "shop_directory").select("shop_id", "shop_name")
    items = read_table(spark, tables_dir, "item_catalog").select("item_id", "item_name", "item_category_id")
    cats = read_table(spark, tables_dir, "item_categories").select("item_category_id", "category_name")
    named = (rows.join(shops, "shop_id", "left").join(items, "item_id", "left")
             .join(cats, "item_category_id", "left"))
    return named.select("shop_id", "item_id", "ds", "y_hat", "y_rec", "shop_name", "item_name",
                        "item_category_id", "category_name")


NAMED_FORECAST_SQL = f"""
SELECT r.shop_id, r.item_id, r.ds, r.y_hat, r.y_rec, s.shop_name, i.item_name, i.item_category_id,
       c.category_name
FROM ({FIXED_RUN_SQL}) r LEFT JOIN shop_directory s USING (shop_id)
LEFT JOIN item_catalog i USING (item_id) LEFT JOIN item_categories c USING (item_category_id)
"""


def item_totals(rows: DataFrame) -> DataFrame:
    """Per shop and item: base and reconciled units over the forecast days, first and last day."""
    return rows.groupBy("shop_id", "item_id").agg(
        F.sum("y_hat").alias("units_base"), F.sum("y_rec").alias("units_rec"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))


def next_month_item_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled units expected per shop and item over the 30 forecast days."""
    return item_totals(forecast_end_to_end_fixed(spark, tables_dir))


ITEM_TOTALS_SQL = f"""
SELECT shop_id, item_id, sum(y_hat) AS units_base, sum(y_rec) AS units_rec, min(ds) AS first_ds,
       max(ds) AS last_ds
FROM ({FIXED_RUN_SQL}) GROUP BY shop_id, item_id
"""


def top_items(totals: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """The k items of each shop with the most reconciled units; near-equal totals go to
    the smaller item id.

    Totals are rounded to the tie tolerance for ranking, so values within it compare
    equal and the item id decides. A ranking window per shop keeps only a shop's series
    in one task, one row per series.
    """
    key = F.round(F.col("units_rec") / F.lit(TIE_TOLERANCE)).cast("decimal(38,0)")
    w = Window.partitionBy("shop_id").orderBy(key.desc(), F.col("item_id").asc())
    ranked = totals.select("shop_id", "item_id", "units_rec", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("shop_id", F.col("rank").cast("int").alias("rank"),
                                                   "item_id", "units_rec")


def top_forecast_items_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items each shop is expected to sell most of over the forecast days."""
    return top_items(item_totals(forecast_end_to_end_fixed(spark, tables_dir)))


# Totals within the tie tolerance rank by the smaller item id.
TOP_ITEMS_SQL = f"""
SELECT shop_id, CAST(rank AS INTEGER) AS rank, item_id, units_rec FROM (
  SELECT shop_id, item_id, units_rec,
         row_number() OVER (PARTITION BY shop_id ORDER BY round(units_rec / {TIE_TOLERANCE}) DESC, item_id) AS rank
  FROM ({ITEM_TOTALS_SQL}))
WHERE rank <= {TOP_ITEMS}
"""
