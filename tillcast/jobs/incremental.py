"""Incremental jobs: refresh the panel and retrain the bundle after more sales arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import LEVELS
from tillcast.jobs.panel import COMPLETE_MONTHS
from tillcast.jobs.sql_common import PANEL_SQL
from tillcast.plans import incremental
from tillcast.plans.train import train_bundle_tables
from tillcast.session import fresh_folder
from tillcast.sources.storage import join_path
from tillcast.sources.tables import read_sales

# Within the last of the 34 months, so that the first panel can already hold complete series.
PANEL_CUTOFF = dt.datetime(2015, 10, 16)
# After the last sale day: late rows change some series and leave the others alone.
MODEL_CUTOFF = dt.datetime(2015, 11, 1)
SEASON_LENGTH = 30


def _loads(spark: SparkSession, tables_dir: str, received_before: dt.datetime):
    sales = read_sales(spark, tables_dir)
    cutoff = F.lit(received_before).cast("timestamp_ntz")
    return sales.where(F.col("received_at") < cutoff), sales.where(F.col("received_at") >= cutoff)


def refresh_panel_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel built from rows received before the cutoff, then refreshed with the rest."""
    before, after = _loads(spark, tables_dir, PANEL_CUTOFF)
    store = fresh_folder(spark, "panel-store")
    incremental.build_panel_store(before, store, COMPLETE_MONTHS)
    incremental.refresh_panel_store(after, store, COMPLETE_MONTHS)
    return incremental.read_current_panel(spark, store).select("shop_id", "item_id", "ds", "y", "total")


# The refreshed panel equals the panel built from all rows.
REFRESHED_PANEL_SQL = PANEL_SQL


def retrain_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table after retraining on the refreshed panel, refitting changed nodes only."""
    before, after = _loads(spark, tables_dir, MODEL_CUTOFF)
    run = fresh_folder(spark, "retrain")
    store = join_path(run, "panel-store")
    old_panel = incremental.build_panel_store(before, store, COMPLETE_MONTHS)
    train_bundle_tables(old_panel, join_path(run, "bundle-0"), LEVELS, SEASON_LENGTH, "auto")
    new_panel = incremental.refresh_panel_store(after, store, COMPLETE_MONTHS)
    bundle = incremental.retrain_bundle(new_panel, join_path(run, "bundle-0"), join_path(run, "bundle-1"),
                                        LEVELS, SEASON_LENGTH, "auto")
    return bundle.models.select("unique_id", "depth", "model", "alpha", "beta", "gamma", "phi", "n_obs", "last_ds")
