"""Incremental refresh of the panel and of the bundle as more sales arrive.

The panel store keeps, per version, the daily units of every series seen (with the set
of month numbers each day recorded) and the dense panel built from them. New rows are
reduced to daily units of their own and folded into the stored ones, which equals
building from all rows: a replay carries the same ``received_at`` as its original, so
copies never straddle two loads, and daily sums and month sets are associative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import ets_auto, prep
from tillcast.operators.validate import distinct_valid_sales
from tillcast.plans.train import DEFAULT_LEVELS, train_bundle_tables
from tillcast.sources.bundle import Bundle
from tillcast.sources.storage import content_identity, is_complete, join_path, write_table
from tillcast.sources.versions import current_version, load_of, next_version


def _write_version(daily: DataFrame, store: str, version: str, n_periods: int, mode: str) -> DataFrame:
    spark = daily.sparkSession
    daily_path = join_path(store, "daily", version)
    if not is_complete(spark, daily_path):
        write_table(daily, daily_path)
    stored_daily = spark.read.parquet(daily_path)
    panel_path = join_path(store, "panel", version)
    if not is_complete(spark, panel_path):
        write_table(prep.panel_from_daily(stored_daily, n_periods, mode), panel_path)
    return spark.read.parquet(panel_path)


def build_panel_store(sales: DataFrame, store: str, n_periods: int = 34, mode: str = "exact") -> DataFrame:
    """Version 0 of a panel store from an initial load of raw sales; returns the panel."""
    if current_version(sales.sparkSession, join_path(store, "panel")) is not None:
        raise FileExistsError(f"{store} already holds a panel; refresh it instead")
    return _write_version(prep.daily_units(distinct_valid_sales(sales)), store,
                          next_version(None, content_identity(sales)), n_periods, mode)


def read_current_panel(spark: SparkSession, store: str) -> DataFrame:
    version = current_version(spark, join_path(store, "panel"))
    if version is None:
        raise FileNotFoundError(f"no committed panel in {store}")
    return spark.read.parquet(join_path(store, "panel", version))


def refresh_panel_store(new_sales: DataFrame, store: str, n_periods: int = 34, mode: str = "exact") -> DataFrame:
    """Fold newly arrived raw rows into the store as the next version; returns the new panel.

    The previous version stays readable until the new panel has committed. Series may
    become complete, the calendar may widen at either end and late rows change earlier
    days, exactly as a build from scratch over all rows would. A version belongs to its
    load: after a stop, repeat the same call, and no other load takes its place. Repeating
    the latest load adds no rows again.
    """
    spark = new_sales.sparkSession
    current = current_version(spark, join_path(store, "panel"))
    if current is None:
        return build_panel_store(new_sales, store, n_periods, mode)
    load = content_identity(new_sales)
    daily = spark.read.parquet(join_path(store, "daily", current))
    if load != load_of(current):
        daily = prep.merge_daily([daily, prep.daily_units(distinct_valid_sales(new_sales))])
    return _write_version(daily, store, next_version(current, load), n_periods, mode)


def retrain_bundle(panel: DataFrame, old_bundle_path: str, path: str, levels: Sequence[str] = DEFAULT_LEVELS,
                   season_length: int = 30, fit: str = "auto", forms: Sequence[str] = ets_auto.ALL_FORMS) -> Bundle:
    """Rebuild a bundle for a refreshed panel, refitting only nodes whose series changed.

    Models of unchanged nodes are copied as they are; nodes that no longer exist lose
    their models.
    """
    return train_bundle_tables(panel, path, levels, season_length, fit, forms, old_bundle_path=old_bundle_path)
