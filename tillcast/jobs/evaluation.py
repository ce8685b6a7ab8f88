"""Hold-out accuracy and rolling-origin back-tests of the fixed level-only model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import LEVELS, _panel
from tillcast.jobs.models import SEASON_LENGTH, level_forecast_sql
from tillcast.jobs.reconciliation import reconciled_sql
from tillcast.jobs.sql_common import NODE_SERIES_SQL
from tillcast.operators import hierarchy
from tillcast.operators.evaluate import forecast_errors, origin_forecasts, selection_gain
from tillcast.plans.train import FIXED_LEVEL_ALPHAS
from tillcast.session import materialize

HORIZON = 30


def _series_and_nodes(spark: SparkSession, tables_dir: str):
    panel = _panel(spark, tables_dir)
    series = materialize(hierarchy.aggregate_hierarchy(panel, LEVELS, leaves_unique=True), "eval-series")
    nodes = hierarchy.hierarchy_nodes(hierarchy.leaf_keys(panel, LEVELS), LEVELS)
    last = series.agg(F.max("ds")).first()[0]
    return series, nodes, last


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, base and reconciled errors over the last 30 calendar days held out."""
    series, nodes, last = _series_and_nodes(spark, tables_dir)
    if last is None:
        return spark.createDataFrame([], "unique_id string, depth int, mae_base double, mae_rec double, "
                                         "rmse_base double, rmse_rec double")
    fc = origin_forecasts(series, nodes, [last - dt.timedelta(days=HORIZON)], HORIZON, FIXED_LEVEL_ALPHAS)
    errors = forecast_errors(fc, series, ("origin",))
    return errors.select("unique_id", "depth", "mae_base", "mae_rec", "rmse_base", "rmse_rec")


def holdout_accuracy_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depth, what automatic model selection gains over the last 30 calendar days held out."""
    series, nodes, last = _series_and_nodes(spark, tables_dir)
    if last is None:
        return spark.createDataFrame([], "depth int, nodes bigint, mae_fixed double, mae_auto double, "
                                         "mae_rec_fixed double, mae_rec_auto double, auto_wins bigint")
    return selection_gain(series, nodes, last - dt.timedelta(days=HORIZON), HORIZON, SEASON_LENGTH, FIXED_LEVEL_ALPHAS)


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and origin (30, 60 and 90 days before the end), base and reconciled errors."""
    series, nodes, last = _series_and_nodes(spark, tables_dir)
    if last is None:
        return spark.createDataFrame([], "unique_id string, origin date, depth int, mae_base double, "
                                         "mae_rec double")
    origins = [last - dt.timedelta(days=HORIZON * k) for k in (1, 2, 3)]
    fc = origin_forecasts(series, nodes, origins, HORIZON, FIXED_LEVEL_ALPHAS)
    errors = forecast_errors(fc, series, ("origin",))
    return errors.select("unique_id", "origin", "depth", "mae_base", "mae_rec")


def _origin_forecasts_sql(days_back: tuple[int, ...]) -> str:
    """Fixed level-only forecasts from origins the given days before the last calendar day."""
    parts = []
    for back in days_back:
        cut = f"(SELECT max(ds) - {back} FROM ({NODE_SERIES_SQL}))"
        train = f"SELECT * FROM ({NODE_SERIES_SQL}) WHERE ds <= {cut}"
        parts.append(f"SELECT unique_id, CAST({cut} AS DATE) AS origin, ds, y_hat "
                     f"FROM ({level_forecast_sql(train)})")
    return " UNION ALL ".join(parts)


def _errors_sql(days_back: tuple[int, ...]) -> str:
    rec = reconciled_sql(_origin_forecasts_sql(days_back), nonnegative=True, by=("origin", "ds"))
    return f"""
SELECT r.unique_id, r.origin, any_value(s.depth) AS depth,
       avg(abs(s.y - r.y_hat)) AS mae_base, avg(abs(s.y - r.y_rec)) AS mae_rec,
       sqrt(avg((s.y - r.y_hat) * (s.y - r.y_hat))) AS rmse_base,
       sqrt(avg((s.y - r.y_rec) * (s.y - r.y_rec))) AS rmse_rec
FROM ({rec}) r JOIN ({NODE_SERIES_SQL}) s USING (unique_id, ds)
GROUP BY r.unique_id, r.origin
"""


HOLDOUT_SQL = f"""
SELECT unique_id, CAST(depth AS INTEGER) AS depth, mae_base, mae_rec, rmse_base, rmse_rec
FROM ({_errors_sql((HORIZON,))})
"""

BACKTEST_SQL = f"""
SELECT unique_id, origin, CAST(depth AS INTEGER) AS depth, mae_base, mae_rec
FROM ({_errors_sql((HORIZON, 2 * HORIZON, 3 * HORIZON))})
"""
