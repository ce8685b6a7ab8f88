"""Jobs that fit smoothing models to the node series and forecast from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import node_series
from tillcast.jobs.sql_common import NODE_SERIES_SQL
from tillcast.operators import ets, ets_auto
from tillcast.plans.train import FIXED_LEVEL_ALPHAS

HORIZON = 30
SEASON_LENGTH = 30
# The cheaper automatic fit chooses among level-only, damped trend and additive season.
RESTRICTED_FORMS = ("A,N,N", "A,Ad,N", "A,N,A")


def _alpha_sql(depth: str = "depth") -> str:
    return f"CASE {depth} WHEN 0 THEN 0.1 WHEN 1 THEN 0.2 ELSE 0.3 END"


def fit_ets_level_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-only model per node, weight 0.1 / 0.2 / 0.3 at depth 0 / 1 / 2."""
    models = ets.fit_level(node_series(spark, tables_dir), FIXED_LEVEL_ALPHAS)
    return models.select("unique_id", "depth", "model", "alpha", "last_level", "n_obs", "last_ds")


def level_fixed_sql(series: str = NODE_SERIES_SQL) -> str:
    """The fixed level-only model of every node of a node-series statement."""
    return f"""
SELECT unique_id, depth, 'A,N,N' AS model, CAST({_alpha_sql()} AS DOUBLE) AS alpha,
       list_reduce(list(y ORDER BY ds), lambda acc, x: acc + CAST({_alpha_sql()} AS DOUBLE) * (x - acc)) AS last_level,
       CAST(count(*) AS INTEGER) AS n_obs, max(ds) AS last_ds
FROM ({series}) GROUP BY unique_id, depth
"""


LEVEL_FIXED_SQL = level_fixed_sql()


def fit_ets_damped_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped-trend model per node with alpha 0.2, beta 0.05, phi 0.9."""
    models = ets.fit_damped(node_series(spark, tables_dir), 0.2, 0.05, 0.9)
    return models.select("unique_id", "model", "alpha", "beta", "phi", "last_level", "last_slope",
                         "n_obs", "last_ds")


DAMPED_FIXED_SQL = f"""
WITH f AS (
  SELECT unique_id, list_reduce(list(y ORDER BY ds),
           lambda s, y: {{'l': (s.l + 0.9 * s.b) + 0.2 * (y - (s.l + 0.9 * s.b)),
                          'b': 0.9 * s.b + 0.05 * (y - (s.l + 0.9 * s.b))}},
           {{'l': CAST(first(y ORDER BY ds) AS DOUBLE), 'b': CAST(0.0 AS DOUBLE)}}) AS st,
         CAST(count(*) AS INTEGER) AS n_obs, max(ds) AS last_ds
  FROM ({NODE_SERIES_SQL}) GROUP BY unique_id)
SELECT unique_id, 'A,Ad,N' AS model, CAST(0.2 AS DOUBLE) AS alpha, CAST(0.05 AS DOUBLE) AS beta,
       CAST(0.9 AS DOUBLE) AS phi,
       CAST(st.l AS DOUBLE) AS last_level, CAST(st.b AS DOUBLE) AS last_slope, n_obs, last_ds FROM f
"""


def fit_ets_seasonal_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive 30-day seasonal model per node with alpha 0.1, gamma 0.05."""
    models = ets.fit_seasonal(node_series(spark, tables_dir), 0.1, 0.05, SEASON_LENGTH)
    return models.select("unique_id", "model", "last_level", "season", "n_obs", "last_ds")


SEASONAL_FIXED_SQL = f"""
WITH g AS (SELECT unique_id, list(CAST(y AS DOUBLE) ORDER BY ds) AS ys, max(ds) AS last_ds
           FROM ({NODE_SERIES_SQL}) GROUP BY unique_id),
h AS (SELECT *, list_avg(ys[1:30]) AS mu FROM g),
f AS (SELECT unique_id, last_ds, len(ys) AS n,
        list_reduce(ys, lambda st, y: {{'l': st.l + 0.1 * (y - (st.l + st.s[1])),
                                        's': list_concat(st.s[2:], [st.s[1] + 0.05 * (y - (st.l + st.s[1]))])}},
                    {{'l': mu, 's': list_transform(ys[1:30], lambda v: v - mu)}}) AS st FROM h)
SELECT unique_id, 'A,N,A' AS model, st.l AS last_level, st.s AS season, CAST(n AS INTEGER) AS n_obs, last_ds FROM f
"""


def forecast_level_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base forecasts of the fixed level-only model for the 30 days after the last day."""
    return ets.forecast(ets.fit_level(node_series(spark, tables_dir), FIXED_LEVEL_ALPHAS), HORIZON)


def level_forecast_sql(series: str = NODE_SERIES_SQL) -> str:
    """The fixed level-only model's forecasts for the 30 days after each node's last day."""
    return f"""
SELECT unique_id, CAST(last_ds + CAST(k AS INTEGER) AS DATE) AS ds, last_level AS y_hat
FROM ({level_fixed_sql(series)}) CROSS JOIN range(1, {HORIZON + 1}) r(k)
"""


LEVEL_FORECAST_SQL = level_forecast_sql()


def naive_last_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's last daily value repeated for the next 30 days."""
    return ets.naive_forecast(node_series(spark, tables_dir), HORIZON)


NAIVE_FORECAST_SQL = f"""
WITH s AS ({NODE_SERIES_SQL}),
last AS (SELECT unique_id, max(ds) AS last_ds, arg_max(y, ds) AS y FROM s GROUP BY unique_id)
SELECT unique_id, CAST(last_ds + CAST(k AS INTEGER) AS DATE) AS ds, y AS y_hat FROM last CROSS JOIN range(1, {HORIZON + 1}) r(k)
"""


def fit_ets_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatically selected smoothing model per node (15 forms, season length 30, AICc)."""
    return ets_auto.fit_auto(node_series(spark, tables_dir), SEASON_LENGTH)


def fit_ets_restricted_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The automatic fit restricted to level-only, damped-trend and additive-season forms."""
    return ets_auto.fit_auto(node_series(spark, tables_dir), SEASON_LENGTH, RESTRICTED_FORMS)


def model_selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes of each depth chose each form, with the mean AICc and weights."""
    models = fit_ets_auto(spark, tables_dir)
    return (models.groupBy("depth", "model")
            .agg(F.count(F.lit(1)).alias("nodes"), F.avg("aicc").alias("mean_aicc"),
                 F.avg("alpha").alias("mean_alpha"))
            .orderBy("depth", F.desc("nodes"), "model"))


def forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day point forecasts of every node from the automatically selected models."""
    return ets.forecast(fit_ets_auto(spark, tables_dir), HORIZON)
