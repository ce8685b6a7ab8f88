"""Smoothing fits: worked recursions, forecasts, oracles and the automatic selection."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.oracle import assert_same
from tillcast.jobs import models as jobs
from tillcast.operators import ets, ets_auto

D0 = dt.date(2020, 1, 1)


def _series(spark, values, uid="n", depth=0):
    return spark.createDataFrame([(uid, depth, D0 + dt.timedelta(days=k), float(v)) for k, v in enumerate(values)],
                                 "unique_id string, depth int, ds date, y double")


def test_level_recursion_and_constant_series(spark):
    m = ets.fit_level(_series(spark, [10, 12, 8, 14]), 0.5).first()
    # From level 10 (the first value): 10, 11, 9.5, 11.75.
    assert m.last_level == pytest.approx(11.75) and m.model == "A,N,N" and m.n_obs == 4
    assert ets.fit_level(_series(spark, [3, 3, 3]), {0: 0.3}).first().last_level == 3.0


def test_level_fit_ignores_row_order(spark):
    s = _series(spark, [5, 1, 7, 2, 9])
    a = ets.fit_level(s, 0.2).first().last_level
    b = ets.fit_level(s.orderBy("y").repartition(3), 0.2).first().last_level
    assert a == b


def test_damped_worked_step(spark):
    # One step from level 10, slope 2 on y = 13 with alpha 0.5, beta 0.25, phi 0.9.
    models = spark.createDataFrame([("n", "A,Ad,N", 10.0, 2.0, 0.9, D0)],
                                   "unique_id string, model string, last_level double, last_slope double, "
                                   "phi double, last_ds date")
    q = 10 + 0.9 * 2
    level, slope = q + 0.5 * (13 - q), 0.9 * 2 + 0.25 * (13 - q)
    assert (level, slope) == pytest.approx((12.4, 2.1))
    fc = ets.forecast(models.withColumn("last_level", models.last_level * 0 + level)
                      .withColumn("last_slope", models.last_slope * 0 + slope), 2).orderBy("ds").collect()
    assert [r.y_hat for r in fc] == pytest.approx([14.29, 15.991])


def test_seasonal_worked_example(spark):
    # Level 15 and states -5, 5 (m = 2) on 10, 20, 12, 22 with alpha 0.5, gamma 0.25; the
    # fit starts from the mean of the first season, so check the recursion through forecast.
    m = ets.fit_seasonal(_series(spark, [10, 20, 12, 22]), 0.5, 0.25, m=2).first()
    assert m.last_level == pytest.approx(16.5)
    assert m.season == pytest.approx([-4.5, 5.25])
    fc = ets.forecast(spark.createDataFrame([(m.unique_id, m.model, m.last_level, m.season, D0)],
                                            "unique_id string, model string, last_level double, "
                                            "season array<double>, last_ds date"), 2).orderBy("ds").collect()
    assert [r.y_hat for r in fc] == pytest.approx([12.0, 21.75])


def test_multiplicative_season_forecast(spark):
    models = spark.createDataFrame([("n", "M,N,M", 11.0, [1.5, 0.525], D0)],
                                   "unique_id string, model string, last_level double, season array<double>, "
                                   "last_ds date")
    assert [r.y_hat for r in ets.forecast(models, 2).orderBy("ds").collect()] == pytest.approx([16.5, 5.775])


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError):
        ets.forecast(spark.createDataFrame([("n", 1.0, D0)], "unique_id string, last_level double, last_ds date"), 0)


@pytest.mark.parametrize("job,sql", [
    (jobs.fit_ets_level_fixed, jobs.LEVEL_FIXED_SQL), (jobs.fit_ets_damped_fixed, jobs.DAMPED_FIXED_SQL),
    (jobs.fit_ets_seasonal_fixed, jobs.SEASONAL_FIXED_SQL), (jobs.forecast_level_fixed, jobs.LEVEL_FORECAST_SQL),
    (jobs.naive_last_value_forecast, jobs.NAIVE_FORECAST_SQL)], ids=lambda c: getattr(c, "__name__", "sql"))
def test_fixed_fits_match_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


def _auto(spark, rows, **options):
    """Automatic models of several series, given as lists of values, by position."""
    series = spark.createDataFrame([(f"n{i}", 1, D0 + dt.timedelta(days=k), float(v)) for i, row in enumerate(rows) for k, v in enumerate(row)],
                                   "unique_id string, depth int, ds date, y double").repartition(5)
    models = {r.unique_id: r for r in ets_auto.fit_auto(series, **options).collect()}
    return [models[f"n{i}"] for i in range(len(rows))]


def test_auto_selection_recovers_trend_and_season(spark):
    rng = np.random.default_rng(7)
    t = np.arange(600)
    season = np.sin(2 * np.pi * t / 30)
    seasonal, flat, growing = _auto(spark, [80 + 0.1 * t + 12 * season + rng.normal(0, 1, t.size), 50 + rng.normal(0, 1, t.size),
                                            (100 + 0.5 * t) * (1 + 0.4 * season) * (1 + rng.normal(0, 0.01, t.size))])
    assert seasonal.model.split(",")[2] in ("A", "M") and seasonal.model.split(",")[1] in ("A", "Ad")
    assert flat.model.split(",")[1:] == ["N", "N"]
    assert growing.model.split(",")[::2] == ["M", "M"]
    fc = seasonal.last_level + seasonal.last_slope + seasonal.season[0]
    assert abs(fc - (80 + 0.1 * 600)) < 5
    assert len(seasonal.season) == 30


def test_auto_selection_bounds_and_positivity(spark):
    rng = np.random.default_rng(3)
    rows = [rng.poisson(3, 200).astype(float), np.full(200, 4.0), 5 + rng.random(200), np.cumsum(rng.normal(0, 1, 200)),
            [1.0], [1.0, 2.0], rng.random(45), np.r_[np.zeros(150), rng.random(50)]]
    out = _auto(spark, rows)
    assert out[1].model == "A,N,N" and out[1].last_level == 4.0 and out[4].last_level == 1.0 and out[5].last_level == 2.0
    for model, row in zip(out, rows):
        e, t, s = model.model.split(",")
        if (np.asarray(row) <= 0).any():
            assert e == "A" and s != "M"
        assert not (e == "A" and s == "M") and (s == "N" or len(row) >= 60)
        assert 0 < model.alpha < 1 and math.isfinite(model.last_level)
        assert (model.beta is None) == (t == "N") and (model.gamma is None) == (s == "N") and (model.phi is None) == (t != "Ad")
        if model.beta is not None:
            assert 0 < model.beta < model.alpha
        if model.gamma is not None:
            assert 0 < model.gamma < 1 - model.alpha
        if model.phi is not None:
            assert 0.8 <= model.phi <= 0.98
        assert model.n_obs == len(row) and model.last_ds == D0 + dt.timedelta(days=len(row) - 1)


def _recursion(y, model, start):
    """The level-only recursion and its AICc in plain Python."""
    level, squares, relative, logs = start, 0.0, 0.0, 0.0
    for v in y:
        e = v - level
        squares, relative, logs = squares + e * e, relative + (e / level) ** 2, logs + math.log(abs(level))
        level += model.alpha * e
    n, size = len(y), 3
    fit = n * math.log(squares) if model.model[0] == "A" else n * math.log(relative) + 2 * logs
    return level, fit + 2 * size + 2 * size * (size + 1) / (n - size - 1)


@pytest.mark.parametrize("form", ["A,N,N", "M,N,N"])
def test_auto_fit_equals_its_recursion_and_beats_the_grid(spark, form):
    rng = np.random.default_rng(11)
    y = 20 + np.cumsum(rng.normal(0, 0.3, 120))
    model = _auto(spark, [y], forms=(form,))[0]
    start = y[:ets_auto.HEAD].mean()
    level, aicc = _recursion(y, model, start)
    assert model.model == form and model.last_level == pytest.approx(level) and model.aicc == pytest.approx(aicc)
    for alpha in ets_auto.GRID["N"][0]:
        assert model.aicc <= _recursion(y, type("Model", (), {"model": form, "alpha": alpha}), start)[1] + 1e-9


def test_auto_fit_runs_over_batches_of_series(spark):
    rng = np.random.default_rng(5)
    rows = [20 + 3 * np.sin(2 * np.pi * np.arange(n) / 30) + rng.random(n) for n in (61, 300, 12, 95)]
    together, alone = _auto(spark, rows), [_auto(spark, [row])[0] for row in rows]
    assert [m.asDict() | {"unique_id": ""} for m in together] == [m.asDict() | {"unique_id": ""} for m in alone]
    series = spark.createDataFrame([("n", 0, D0, 1.0)], "unique_id string, depth int, ds date, y double")
    assert "ArrowEvalPython" in ets_auto.fit_auto(series)._jdf.queryExecution().executedPlan().toString()


def test_auto_fit_gives_a_task_many_nodes(spark):
    series = _series(spark, [1, 2, 4, 3]).selectExpr("explode(sequence(1, 40)) AS i", "*").selectExpr(
        "concat(unique_id, i) AS unique_id", "depth", "ds", "y")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        assert ets_auto.fit_auto(series).rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ets_auto.task_count(400_000, 12) == 800


def test_auto_fit_chooses_among_the_named_forms(spark, sf0001):
    models = jobs.fit_ets_restricted_search(spark, sf0001).collect()
    assert models and {m.model for m in models} <= set(jobs.RESTRICTED_FORMS)
    summary = jobs.model_selection_summary(spark, sf0001).collect()
    assert sum(r.nodes for r in summary) == len(models)
    with pytest.raises(ValueError, match="unstable"):
        ets_auto.fit_auto(_series(spark, [1, 2]), 30, ("A,N,M",))
