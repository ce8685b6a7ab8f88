"""Jobs that build and check the hierarchy over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.jobs.panel import COMPLETE_MONTHS
from tillcast.jobs.sql_common import NODE_SERIES_SQL, PANEL_SQL, escaped
from tillcast.operators import hierarchy, prep, validate
from tillcast.session import fresh_folder
from tillcast.sources.tables import read_sales, read_table

LEVELS = ["total", "shop_id", "item_id"]
CITY_LEVELS = ["total", "city", "shop_id", "item_id"]


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.prepare_panel(read_sales(spark, tables_dir), COMPLETE_MONTHS, "exact")


def _leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaves of the tree, from the month counts of the feed alone."""
    valid = validate.valid_sales(read_sales(spark, tables_dir), with_day=False)
    return prep.add_total(prep.complete_series(valid, COMPLETE_MONTHS, "exact"))


def node_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily node series of Total -> shop -> item over the panel of complete series."""
    return hierarchy.aggregate_hierarchy(_panel(spark, tables_dir), LEVELS, leaves_unique=True)


def aggregate_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily node series of Total -> shop -> item, written as a table partitioned by depth
    and returned as read back (queries on one level then prune the other partitions)."""
    series = node_series(spark, tables_dir)
    path = fresh_folder(spark, "node-series")
    series.write.partitionBy("depth").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("unique_id", F.col("depth").cast("int").alias("depth"), "total", "shop_id",
                         "item_id", "ds", "y")


def aggregate_hierarchy_shop_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per shop and in total, over the complete series (levels total, shop)."""
    return hierarchy.aggregate_hierarchy(_panel(spark, tables_dir), ["total", "shop_id"])


SHOP_LEVEL_SQL = f"""
SELECT unique_id, depth, total, shop_id, ds, y FROM ({NODE_SERIES_SQL}) WHERE depth < 2
"""


def shop_cities(shops: DataFrame) -> DataFrame:
    """Each shop's city as stored; null becomes '' so that web stores form one node."""
    return shops.select("shop_id", F.coalesce(F.col("city"), F.lit("")).alias("city"))


def _with_city(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = shop_cities(read_table(spark, tables_dir, "shop_directory"))
    return rows.join(cities, "shop_id", "left").withColumn("city", F.coalesce("city", F.lit("")))


def aggregate_hierarchy_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums up Total -> city -> shop -> item, the city taken from the shop directory."""
    return hierarchy.aggregate_hierarchy(_with_city(_panel(spark, tables_dir), spark, tables_dir), CITY_LEVELS, leaves_unique=True)


CITY_SERIES_SQL = f"""
WITH panel AS ({PANEL_SQL}),
p AS (SELECT panel.*, coalesce(s.city, '') AS city FROM panel LEFT JOIN shop_directory s USING (shop_id))
SELECT 'Total/' || {escaped('city')} || '/' || {escaped('shop_id')} || '/' || {escaped('item_id')} AS unique_id,
       3 AS depth, total, city, shop_id, item_id, ds, y FROM p
UNION ALL
SELECT 'Total/' || {escaped('city')} || '/' || {escaped('shop_id')}, 2, 'Total', city, shop_id, NULL, ds, sum(y)
FROM p GROUP BY city, shop_id, ds
UNION ALL
SELECT 'Total/' || {escaped('city')}, 1, 'Total', city, NULL, NULL, ds, sum(y) FROM p GROUP BY city, ds
UNION ALL
SELECT 'Total', 0, 'Total', NULL, NULL, NULL, ds, sum(y) FROM p GROUP BY ds
"""


def item_categories_of(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Each catalog item's category id and group; unknown categories become -1 and ''."""
    return (items.select("item_id", "item_category_id")
            .join(categories.select("item_category_id", "category_group"), "item_category_id", "left"))


def aggregate_hierarchy_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums over shops up Total -> category group -> category -> item."""
    panel = _panel(spark, tables_dir)
    cats = item_categories_of(read_table(spark, tables_dir, "item_catalog"),
                              read_table(spark, tables_dir, "item_categories"))
    tagged = (panel.join(cats, "item_id", "left")
              .select("total",
                      F.when(F.col("item_category_id").isNull(), F.lit(""))
                      .otherwise(F.coalesce("category_group", F.lit(""))).alias("category_group"),
                      F.coalesce("item_category_id", F.lit(-1).cast("bigint")).alias("item_category_id"),
                      "item_id", "ds", "y"))
    return hierarchy.aggregate_hierarchy(tagged, ["total", "category_group", "item_category_id", "item_id"])


CATEGORY_SERIES_SQL = f"""
WITH panel AS ({PANEL_SQL}),
c AS (SELECT i.item_id, i.item_category_id, g.category_group FROM item_catalog i
      LEFT JOIN item_categories g USING (item_category_id)),
p AS (SELECT panel.total, panel.ds, panel.y, panel.item_id,
             CASE WHEN c.item_category_id IS NULL THEN '' ELSE coalesce(c.category_group, '') END AS category_group,
             coalesce(c.item_category_id, -1) AS item_category_id
      FROM panel LEFT JOIN c USING (item_id))
SELECT 'Total/' || {escaped('category_group')} || '/' || {escaped('item_category_id')} || '/' || {escaped('item_id')}
       AS unique_id, 3 AS depth, 'Total' AS total, category_group, item_category_id, item_id, ds, sum(y) AS y
FROM p GROUP BY ALL
UNION ALL
SELECT 'Total/' || {escaped('category_group')} || '/' || {escaped('item_category_id')}, 2, 'Total',
       category_group, item_category_id, NULL, ds, sum(y) FROM p GROUP BY category_group, item_category_id, ds
UNION ALL
SELECT 'Total/' || {escaped('category_group')}, 1, 'Total', category_group, NULL, NULL, ds, sum(y)
FROM p GROUP BY category_group, ds
UNION ALL
SELECT 'Total', 0, 'Total', NULL, NULL, NULL, ds, sum(y) FROM p GROUP BY ds
"""


def hierarchy_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of Total -> shop -> item once with level, depth, parent and keys."""
    return hierarchy.hierarchy_nodes(_leaves(spark, tables_dir), LEVELS)


NODES_SQL = f"""
WITH leaves AS (SELECT DISTINCT shop_id, item_id FROM ({PANEL_SQL}))
SELECT 'total/shop_id/item_id' AS level, 2 AS depth,
       'Total/' || {escaped('shop_id')} || '/' || {escaped('item_id')} AS unique_id,
       'Total/' || {escaped('shop_id')} AS parent_id, 'Total' AS total, shop_id, item_id FROM leaves
UNION ALL
SELECT DISTINCT 'total/shop_id', 1, 'Total/' || {escaped('shop_id')}, 'Total', 'Total', shop_id, NULL FROM leaves
UNION ALL
SELECT 'total', 0, 'Total', NULL, 'Total', NULL, NULL FROM (SELECT count(*) AS n FROM leaves) WHERE n > 0
"""


def summing_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse summing matrix: (node, leaf) for every leaf below or equal to each node."""
    return hierarchy.summing_matrix(_leaves(spark, tables_dir), LEVELS)


MEMBERSHIP_SQL = f"""
WITH leaves AS (SELECT DISTINCT shop_id, item_id,
                'Total/' || {escaped('shop_id')} || '/' || {escaped('item_id')} AS leaf_id FROM ({PANEL_SQL}))
SELECT leaf_id AS unique_id, leaf_id FROM leaves
UNION ALL SELECT 'Total/' || {escaped('shop_id')}, leaf_id FROM leaves
UNION ALL SELECT 'Total', leaf_id FROM leaves
"""


def split_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node ids of the city hierarchy split back into typed total, city, shop and item columns."""
    leaves = _with_city(_leaves(spark, tables_dir), spark, tables_dir)
    ids = hierarchy.hierarchy_nodes(leaves, CITY_LEVELS).select("unique_id")
    return hierarchy.split_ids(ids, CITY_LEVELS,
                               {"shop_id": T.LongType(), "item_id": T.LongType()})


SPLIT_CITY_IDS_SQL = f"""
SELECT DISTINCT total, CASE WHEN depth >= 1 THEN city END AS city, shop_id, item_id
FROM ({CITY_SERIES_SQL})
"""


def hierarchy_coherence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-leaf node's daily value against the sum of its children's, from stored tables."""
    from tillcast.plans.train import load_bundle, train_bundle_tables

    panel = _panel(spark, tables_dir)
    path = fresh_folder(spark, "bundle")
    train_bundle_tables(panel, path, LEVELS, fit="level")
    bundle = load_bundle(spark, path)
    return hierarchy.coherence_check(bundle.series, bundle.nodes)


COHERENCE_SQL = f"""
WITH s AS ({NODE_SERIES_SQL}),
kids AS (SELECT CASE WHEN depth = 2 THEN 'Total/' || {escaped('shop_id')} ELSE 'Total' END AS parent_id,
                ds, sum(y) AS children_y, count(*) AS children FROM s WHERE depth > 0 GROUP BY ALL)
SELECT s.unique_id, s.ds, s.y, kids.children_y, kids.children, s.y - kids.children_y AS gap
FROM s JOIN kids ON kids.parent_id = s.unique_id AND kids.ds = s.ds WHERE s.depth < 2
"""
