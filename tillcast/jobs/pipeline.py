"""Jobs of the train and predict stages and of the end-to-end run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import LEVELS, _panel
from tillcast.jobs.panel import COMPLETE_MONTHS
from tillcast.jobs.reconciliation import RECONCILED_NONNEG_SQL, TREE_SQL
from tillcast.jobs.sql_common import NODE_SERIES_SQL, PANEL_SQL
from tillcast.operators.hierarchy import leaf_nodes
from tillcast.plans import end_to_end
from tillcast.plans.predict import node_forecasts, predict
from tillcast.plans.prepare import panel_schema, prepare
from tillcast.plans.train import train_bundle_tables
from tillcast.session import fresh_folder
from tillcast.sources.bundle import load_bundle, save_bundle
from tillcast.sources.forecast_sink import write_forecast as publish
from tillcast.sources.storage import join_path
from tillcast.sources.tables import read_headed_csv, read_sales, write_headed_csv

SEASON_LENGTH = 30
HORIZON = 30
FIXED_STAMP = "20240101_000000"
PUBLISHED_COLUMNS = ["ds", "y_hat", "y_rec", "total", "shop_id", "item_id"]


def panel_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel written as headed CSV files into a new folder and read back with its types."""
    panel = _panel(spark, tables_dir)
    path = fresh_folder(spark, "panel-csv")
    write_headed_csv(panel, path)
    types = {k: panel.schema[k].dataType for k in ("shop_id", "item_id")}
    return read_headed_csv(spark, path, panel_schema(types))


def profile_panel(panel: DataFrame) -> DataFrame:
    """One row: series, shops, calendar ends and length, rows, units and zero rows of a panel."""
    return panel.agg(
        F.count_distinct("shop_id", "item_id").alias("series"),
        F.count_distinct("shop_id").alias("shops"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.count_distinct("ds").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("units"),
        F.count(F.when(F.col("y") == 0.0, 1)).cast("bigint").alias("zero_rows"))


def panel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the prepared panel, to check a preparation run."""
    return profile_panel(_panel(spark, tables_dir))


PANEL_PROFILE_SQL = f"""
SELECT count(DISTINCT (shop_id, item_id)) AS series, count(DISTINCT shop_id) AS shops,
       min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS days, count(*) AS rows,
       CAST(coalesce(sum(y), 0) AS DOUBLE) AS units, count(*) FILTER (WHERE y = 0) AS zero_rows
FROM ({PANEL_SQL})
"""


def _trained(spark: SparkSession, tables_dir: str, fit: str = "auto"):
    panel = prepare(read_sales(spark, tables_dir), fresh_folder(spark, "prepare"), COMPLETE_MONTHS)
    path = fresh_folder(spark, "bundle")
    bundle = train_bundle_tables(panel, path, LEVELS, SEASON_LENGTH, fit)
    return path, bundle


def train_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table of a freshly built bundle: one automatically selected model per node."""
    _, bundle = _trained(spark, tables_dir)
    return bundle.models.select("unique_id", "depth", "model", "alpha", "beta", "gamma", "phi",
                                "n_obs", "last_ds")


def bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trained bundle stored again in a new folder and loaded back; returns its node series."""
    _, bundle = _trained(spark, tables_dir)
    copy = fresh_folder(spark, "bundle-copy")
    save_bundle(bundle, copy)
    loaded = load_bundle(spark, copy)
    return loaded.series.select("unique_id", "depth", "total", "shop_id", "item_id", "ds", "y")


def predict_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled 30-day leaf forecasts published from a stored, automatically fitted bundle."""
    path, _ = _trained(spark, tables_dir)
    _, rows = predict(spark, path, fresh_folder(spark, "forecasts"), HORIZON)
    return rows.select(*PUBLISHED_COLUMNS)


def _run(spark: SparkSession, tables_dir: str, fit: str) -> DataFrame:
    _, rows = end_to_end.run(read_sales(spark, tables_dir), fresh_folder(spark, "run"),
                             season_length=SEASON_LENGTH, h=HORIZON, fit=fit)
    return rows.select(*PUBLISHED_COLUMNS)


def _run_nodes(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    work = fresh_folder(spark, "run")
    path, _ = end_to_end.run(read_sales(spark, tables_dir), work, **{"season_length": SEASON_LENGTH, "h": HORIZON} | options)
    return (node_forecasts(spark, path, load_bundle(spark, join_path(work, "bundle")))
            .select("unique_id", "depth", "shop_id", "item_id", "ds", "y_hat", "y_rec"))


def forecast_months_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 12 months of every node, by a season of a year that the daily run can't see."""
    rows = _run_nodes(spark, tables_dir, grain="month", season_length=12, h=12, fit="season")
    return rows.withColumnRenamed("ds", "month").select("unique_id", "depth", "shop_id", "item_id", "month", "y_hat", "y_rec")


def forecast_backtest_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end run with the fixed model that forecast each node's own last 90 days best."""
    work = fresh_folder(spark, "run")
    path, _ = end_to_end.run(read_sales(spark, tables_dir), work, season_length=SEASON_LENGTH, h=HORIZON, fit="backtest")
    bundle = load_bundle(spark, join_path(work, "bundle"))
    return node_forecasts(spark, path, bundle).join(bundle.models.select("unique_id", "model", "backtest_mae"), "unique_id").select(
        "unique_id", "depth", "model", "backtest_mae", "ds", "y_hat", "y_rec")


def forecast_whole_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed run over everything the chain sells, complete series singly and the rest by shop."""
    work = fresh_folder(spark, "run")
    path, _ = end_to_end.run(read_sales(spark, tables_dir), work, season_length=SEASON_LENGTH, h=HORIZON, fit="level", keep_rest=True)
    bundle = load_bundle(spark, join_path(work, "bundle"))
    leaves = leaf_nodes(bundle.nodes).select("unique_id", F.lit(True).alias("leaf"))
    return node_forecasts(spark, path, bundle).join(leaves, "unique_id", "left").select(
        "unique_id", "depth", F.coalesce("leaf", F.lit(False)).alias("leaf"), "shop_id",
        F.col("part").try_cast("bigint").alias("item_id"), "ds", "y_hat", "y_rec")


def forecast_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales through prepare, train (automatic fit) and predict to published leaf forecasts."""
    return _run(spark, tables_dir, "auto")


def forecast_end_to_end_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end run with the fixed level-only model per depth (0.1, 0.2, 0.3)."""
    return _run(spark, tables_dir, "level")


def forecast_end_to_end_at_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end run for series with sales in at least 24 months; returns all nodes."""
    return _run_nodes(spark, tables_dir, n_periods=24, mode="at_least")


def forecast_item_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end run on the levels total, item, shop: each item's shops add up to it; returns all nodes."""
    return _run_nodes(spark, tables_dir, levels=["total", "item_id", "shop_id"])


# Leaf rows of the non-negative reconciliation of the fixed level-only forecasts.
FIXED_RUN_SQL = f"""
SELECT r.ds, r.y_hat, r.y_rec, 'Total' AS total, t.shop_id, t.item_id
FROM ({RECONCILED_NONNEG_SQL}) r JOIN ({TREE_SQL}) t USING (unique_id) WHERE t.depth = 2
"""


def write_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fixed run's leaf forecasts under a given run stamp; report folder and rows."""
    rows = forecast_end_to_end_fixed(spark, tables_dir)
    out_dir = fresh_folder(spark, "published")
    path = publish(rows, out_dir, FIXED_STAMP)
    written = spark.read.option("header", True).csv(path).count()
    return spark.createDataFrame([(path.rstrip("/").split("/")[-1], written)], "file_name string, rows bigint")


WRITE_FORECAST_SQL = f"""
SELECT 'predictions_{FIXED_STAMP}' AS file_name, count(*) * 30 AS rows
FROM (SELECT DISTINCT shop_id, item_id FROM ({PANEL_SQL}))
"""




# A stored and reloaded bundle holds the same node series as the hierarchy job.
BUNDLE_SERIES_SQL = NODE_SERIES_SQL
