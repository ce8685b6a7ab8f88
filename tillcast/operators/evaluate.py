"""Hold-out evaluation of base and reconciled forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import ets, ets_auto
from tillcast.operators.reconcile import reconcile


def origin_forecasts(series: DataFrame, nodes: DataFrame, origins: list, horizon: int,
                     alphas: Mapping[int, float] | float) -> DataFrame:
    """Fixed level-only forecasts from each origin, reconciled per origin and day.

    Each origin's training cut is a filter of the same node series; all origins go
    through one reconciliation keyed by (origin, day). Returns unique_id, origin, ds,
    y_hat and y_rec.
    """
    parts = []
    for origin in origins:
        train = series.where(F.col("ds") <= F.lit(origin))
        fc = ets.forecast(ets.fit_level(train, alphas), horizon)
        parts.append(fc.withColumn("origin", F.lit(origin)))
    base = parts[0]
    for p in parts[1:]:
        base = base.unionByName(p)
    return reconcile(base, nodes, nonnegative=True, by=("origin", "ds"))


def forecast_errors(forecasts: DataFrame, series: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Mean absolute and root mean squared errors of base and reconciled forecasts.

    A merge join, since stored forecasts take far more memory than their files suggest.
    """
    actual = series.select("unique_id", "depth", "ds", "y")
    joined = forecasts.join(actual.hint("merge"), ["unique_id", "ds"])
    e_base = F.col("y") - F.col("y_hat")
    e_rec = F.col("y") - F.col("y_rec")
    return joined.groupBy("unique_id", *by).agg(
        F.first("depth").alias("depth"),
        F.avg(F.abs(e_base)).alias("mae_base"), F.avg(F.abs(e_rec)).alias("mae_rec"),
        F.sqrt(F.avg(e_base * e_base)).alias("rmse_base"), F.sqrt(F.avg(e_rec * e_rec)).alias("rmse_rec"))


def selection_gain(series: DataFrame, nodes: DataFrame, origin, horizon: int, season_length: int,
                   alphas: Mapping[int, float] | float) -> DataFrame:
    """Per depth, held-out errors of the automatically selected models beside the fixed ones.

    Both are fitted on the days up to ``origin``. Columns: depth, nodes, mae_fixed, mae_auto,
    mae_rec_fixed, mae_rec_auto and auto_wins (nodes with a lower error after selection).
    """
    train = series.where(F.col("ds") <= F.lit(origin))
    errors = {}
    for kind, models in (("fixed", ets.fit_level(train, alphas)), ("auto", ets_auto.fit_auto(train, season_length))):
        found = forecast_errors(reconcile(ets.forecast(models, horizon), nodes), series, ())
        errors[kind] = found.select("unique_id", "depth", F.col("mae_base").alias(f"mae_{kind}"),
                                    F.col("mae_rec").alias(f"mae_rec_{kind}"))
    return (errors["fixed"].join(errors["auto"].drop("depth"), "unique_id").groupBy("depth")
            .agg(F.count(F.lit(1)).alias("nodes"),
                 *[F.avg(c).alias(c) for c in ("mae_fixed", "mae_auto", "mae_rec_fixed", "mae_rec_auto")],
                 F.count_if(F.col("mae_auto") < F.col("mae_fixed")).alias("auto_wins")))


# Fixed-parameter forms that a back-test chooses from; the first of equally good ones wins.
CANDIDATES = {
    "A,N,N": lambda nodes, alphas, m: ets.fit_level(nodes, alphas),
    "A,Ad,N": lambda nodes, alphas, m: ets.fit_damped(nodes, 0.2, 0.05, 0.9),
    "A,N,A": lambda nodes, alphas, m: ets.fit_seasonal(nodes, 0.1, 0.05, m),
}
SAME_ERROR = 1e-9


def fit_by_backtest(series: DataFrame, alphas: Mapping[int, float] | float, season_length: int = 30, horizon: int = 30,
                    origins: int = 3) -> DataFrame:
    """Give every node the candidate that forecast its own last days best; returns the model table.

    Each candidate forecasts ``horizon`` values from each of the last ``origins`` cuts, a horizon
    apart. ``backtest_mae`` is the mean absolute error over all of them. Fails on series that
    leave less than a horizon to learn from.
    """
    nodes = ets.ordered_values(series)
    enough = F.col("n_obs") >= (origins + 1) * horizon
    nodes = nodes.withColumn("ys", F.when(enough, F.col("ys")).otherwise(F.raise_error(F.lit("a series is too short to back-test"))))
    errors = []
    for place, (form, fit) in enumerate(CANDIDATES.items()):
        for back in range(horizon, (origins + 1) * horizon, horizon):
            cut = F.col("n_obs") - back
            actual = nodes.select("unique_id", F.date_sub("last_ds", back).alias("_cut"), F.posexplode(F.slice("ys", cut + 1, horizon)).alias("_k", "y"))
            actual = actual.select("unique_id", F.date_add("_cut", F.col("_k") + 1).alias("ds"), "y")
            past = nodes.withColumns({"ys": F.slice("ys", F.lit(1), cut), "n_obs": cut, "last_ds": F.date_sub("last_ds", back)})
            errors.append(ets.forecast(fit(past, alphas, season_length), horizon).join(actual, ["unique_id", "ds"])
                          .select("unique_id", F.lit(place).alias("place"), F.lit(form).alias("model"), F.abs(F.col("y") - F.col("y_hat")).alias("error")))
    tested = reduce(DataFrame.unionByName, errors).groupBy("unique_id", "place", "model").agg(F.avg("error").alias("mae"))
    ranked = tested.groupBy("unique_id").agg(F.array_sort(F.collect_list(F.struct("place", "model", "mae"))).alias("all"))
    chosen = (ranked.withColumn("best", F.array_min("all.mae"))
              .select("unique_id", F.filter("all", lambda c: c["mae"] <= F.col("best") + SAME_ERROR)[0].alias("c"))
              .select("unique_id", "c.model", F.col("c.mae").alias("backtest_mae")))
    models = reduce(DataFrame.unionByName, [fit(nodes, alphas, season_length) for fit in CANDIDATES.values()])
    return models.drop("backtest_mae").join(chosen, ["unique_id", "model"]).select(*ets.MODEL_COLUMNS)
