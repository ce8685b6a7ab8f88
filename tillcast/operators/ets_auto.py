"""Automatic exponential-smoothing selection for every node's series.

A form is error {A, M} x trend {N, A, Ad} x season {N, A, M}; additive error with a
multiplicative season is left out as unstable, which leaves 15 forms. Multiplicative
parts are tried only on strictly positive series and seasonal forms only when the
series spans two full seasons. The choice takes two steps:

* every form runs over the series once for each point of a fixed grid of smoothing weights,
  seasonal forms with the average season of the whole history taken out beforehand, and the
  lowest corrected information criterion (AICc) decides the form;
* the weights of that form are refined around the best point, now with a season that learns.

Ties go to fewer parameters, then to the form name, so a fit never depends on chance.

A node is one row with its values as an array, so nodes spread over the cluster and only series are
shuffled. Spark builds a row's candidates and compares them; the smoothing recursion between the two
runs over Arrow batches, one day at a time for all candidates of all nodes in a batch.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.ets import MODEL_SCHEMA, ordered_values
from tillcast.session import materialize

ERRORS = ("A", "M")
TRENDS = ("N", "A", "Ad")
SEASONS = ("N", "A", "M")
ALL_FORMS = tuple(f"{e},{t},{s}" for e in ERRORS for t in TRENDS for s in SEASONS
                  if not (e == "A" and s == "M"))

# The search grid per trend: level weights, slope weights as shares of their upper bound (beta < alpha)
# and damping factors. Season weights are shares of 1 - alpha.
GRID = {
    "N": ((0.02, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9), (0.0,), (1.0,)),
    "A": ((0.05, 0.2, 0.6), (0.05, 0.3), (1.0,)),
    "Ad": ((0.05, 0.2, 0.6), (0.05, 0.3), (0.9,)),
}
GAMMA_SHARES = (0.02, 0.1, 0.3)
PHI_BOUNDS = (0.8, 0.98)
SSE_FLOOR = 1e-10
# The number of first values whose mean starts the level.
HEAD = 10
# Every task walks through all days whatever its number of nodes, so it gets many of them; this many fit into its memory.
NODES_PER_TASK = 500

_STATE = "array<struct<l:double,b:double,sse:double,rel:double,logs:double,s:array<double>>>"


def _parse(form: str) -> tuple[str, str, str]:
    if form not in ALL_FORMS:
        raise ValueError(f"unknown or unstable form {form!r}")
    return tuple(form.split(","))


def _point(trend, alpha, beta_share="0D", gamma_share="0D", phi="1D") -> str:
    return (f"named_struct('trend', '{trend}', 'alpha', {alpha}, 'beta', ({alpha}) * {beta_share}, "
            f"'gamma', (1 - ({alpha})) * {gamma_share}, 'phi', {phi})")


def _grid(trend: str) -> list[str]:
    return [_point(trend, f"{a}D", f"{b}D", phi=f"{p}D") for a, b, p in itertools.product(*GRID[trend])]


def _around_best(trend: str, season: str) -> list[str]:
    """The best point again and points near it, within the bounds of every weight."""
    a, phi = "best.alpha", "best.phi"
    share = "best.beta / best.alpha"
    alphas = [a, f"{a} * 0.6", f"{a} + 0.12 * (1 - {a})"]
    if season != "N":
        return [_point(trend, x, f"({share})", f"{g}D", phi) for x in alphas for g in GAMMA_SHARES]
    points = [_point(trend, x, f"({share})", phi=phi) for x in [*alphas, f"{a} * 0.8", f"{a} + 0.25 * (1 - {a})"]]
    if trend != "N":
        points += [_point(trend, a, f"({share} * 0.4)", phi=phi),
                   _point(trend, a, f"({share} + 0.25 * (1 - {share}))", phi=phi)]
    if trend == "Ad":
        points += [_point(trend, a, f"({share})", phi=f"{p}D") for p in (PHI_BOUNDS[0], 0.85, 0.95, PHI_BOUNDS[1])]
    return points


def _smoother(season: str):
    """An Arrow function that runs the recursion of every point over its row's values.

    It takes values, points with the ``level``, ``slope`` and ``logs`` to start from, and the season's
    first states, and returns the points' last states with the sums that both kinds of error are
    judged by. With ``season`` 'N' there is no season that learns. A division by zero makes NaN.
    """
    @F.arrow_udf(_STATE)
    def smooth(values: pa.Array, points: pa.Array, first: pa.Array) -> pa.Array:
        def sizes(lists):
            return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)

        def numbers(array):
            return array.to_numpy(zero_copy_only=False).astype(float)

        def nonzero(x):
            return np.where(x == 0, np.nan, x)

        counts, length = sizes(points), sizes(values)
        row = np.repeat(np.arange(len(counts)), counts)
        # Longest series first, so that those which still go on are always the first ones.
        order = np.argsort(-length[row], kind="stable")
        row, ys, given = row[order], numbers(values.flatten()), points.flatten()
        begin, length = (np.cumsum(length) - length)[row], length[row]
        alpha, beta, gamma, phi, level, slope, logs = (
            numbers(given.field(c))[order] for c in ("alpha", "beta", "gamma", "phi", "level", "slope", "logs"))
        sse, rel = np.zeros(len(row)), np.zeros(len(row))
        m = int(sizes(first).max(initial=0)) if season != "N" else 0
        if m:
            ring = numbers(first.flatten()).reshape(-1, m)[(np.cumsum(sizes(first) > 0) - 1)[row]].T.copy()
        days = int(length.max(initial=0))
        for t, k in enumerate(np.searchsorted(-length, -np.arange(days))):
            y, base = ys[begin[:k] + t], level[:k] + phi[:k] * slope[:k]
            s = ring[t % m, :k] if m else None
            expected = base if not m else base + s if season == "A" else base * s
            miss, some = y - expected, nonzero(expected)
            scaled = miss / nonzero(s) if season == "M" else miss
            if m:
                ring[t % m, :k] = s + gamma[:k] * (miss / nonzero(base) if season == "M" else miss)
            level[:k], slope[:k] = base + alpha[:k] * scaled, phi[:k] * slope[:k] + beta[:k] * scaled
            sse[:k] += miss * miss
            rel[:k] += (miss / some) ** 2
            logs[:k] += np.log(np.abs(some))
        back = np.argsort(order)
        # The ring's head belongs to the day after the last one.
        ahead = ring[(length + np.arange(m)[:, None]) % m, np.arange(len(row))].T[back] if m else np.empty((len(row), 0))
        rings = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1) * m, pa.int32()), pa.array(ahead.ravel(), pa.float64()))
        states = pa.StructArray.from_arrays([*(pa.array(x[back]) for x in (level, slope, sse, rel, logs)), rings],
                                            ["l", "b", "sse", "rel", "logs", "s"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), states)

    return smooth


def _started(points: str, level: str, logs: str = "0D") -> str:
    """``points`` with the state that they start from."""
    # The mean of the first values lies in their middle; the slope leads back to the day before them.
    return (f"transform({points}, p -> named_struct('trend', p.trend, 'alpha', p.alpha, 'beta', p.beta, 'gamma', p.gamma, 'phi', p.phi, "
            f"'level', CASE WHEN p.trend = 'N' THEN {level} ELSE {level} - slope * (least(n_obs, {HEAD}) + 1) / 2 END, "
            f"'slope', CASE WHEN p.trend = 'N' THEN 0D ELSE slope END, 'logs', {logs}))")


def _judged(season: str, forms: Sequence[str], m: int, learning: bool) -> str:
    """SQL for the candidates of one season, each point once per kind of error, with their AICc."""
    judged = []
    for error in ERRORS:
        form = f"concat('{error},', p.trend, ',{season}')"
        known = f"{form} IN ({', '.join(map(repr, forms))})" + (" AND positive" if error == "M" else "")
        fit = f"n_obs * ln(greatest(st.{'sse' if error == 'A' else 'rel'}, {SSE_FLOOR}D))" + ("" if error == "A" else " + 2 * st.logs")
        size = f"({3 + (season != 'N') * (1 + m)} + CASE p.trend WHEN 'N' THEN 0 WHEN 'A' THEN 2 ELSE 3 END)"
        judged.append(f"""named_struct(
            'aicc', CASE WHEN {known} AND n_obs > {size} + 1
                THEN coalesce({fit} + 2 * {size} + 2 * {size} * ({size} + 1) / double(n_obs - {size} - 1), double('inf'))
                ELSE double('inf') END,
            'size', {size}, 'form', {form}, 'alpha', p.alpha, 'beta', p.beta, 'gamma', p.gamma, 'phi', p.phi,
            'level', st.l, 'slope', st.b, 'season', {'st.s' if learning and season != 'N' else 'cast(null AS array<double>)'})""")
    return f"flatten(zip_with(points_{season}, states_{season}, (p, st) -> array({', '.join(judged)})))"


def _with_best(nodes: DataFrame, forms: Sequence[str], m: int, refine: bool) -> DataFrame:
    """Add ``best``, the candidate with the lowest AICc, of all forms or near the one chosen before."""
    points, values, states = {}, {}, {}
    seasons = [s for s in SEASONS if any(f.endswith(s) for f in forms)]
    for season in seasons:
        level, logs = {"N": "level", "A": "level_added", "M": "level_factors"}[season], "0D"
        if refine:
            near = [f"WHEN best.form LIKE '_,{t},{season}' THEN array({', '.join(_around_best(t, season))})" for t in TRENDS]
            # A lambda names the candidate once; the optimizer would copy its whole expression to every place that names it.
            found = f"transform(array(best), best -> CASE WHEN best.aicc < double('inf') THEN CASE {' '.join(near)} END END)[0]"
            values[season] = "ys"
        else:
            trends = [t for t in TRENDS if any(f.endswith(f",{t},{season}") for f in forms)]
            fits = "NOT constant" + ("" if season == "N" else f" AND n_obs >= {2 * m}") + (" AND positive" if season == "M" else "")
            found = f"CASE WHEN {fits} THEN array({', '.join(p for t in trends for p in _grid(t))}) END"
            values[season] = {"N": "ys", "A": "without_added", "M": "without_factors"}[season]
            logs = "log_factors" if season == "M" else "0D"
        points[season] = F.expr(_started(found, level, logs))
        states[season] = {"N": "cast(null AS array<double>)", "A": "added", "M": "factors"}[season]
    ready = nodes.withColumns({f"points_{s}": points[s] for s in seasons})
    ready = ready.withColumns({f"states_{s}": _smoother(s if refine else "N")(
        F.col(values[s]), F.col(f"points_{s}"), F.expr(states[s])) for s in seasons})
    found = ", ".join(f"coalesce({_judged(s, forms, m, refine)}, array())" for s in seasons)
    return ready.withColumn("best", F.expr(f"array_min(concat({found}))")).drop(*[f"{c}_{s}" for c in ("points", "states") for s in seasons])


def _with_start(nodes: DataFrame, m: int) -> DataFrame:
    """Add the start of level and slope, and the average season as differences and as factors."""
    def first_mean(values):
        return f"aggregate(slice({values}, 1, {HEAD}), 0D, (t, y) -> t + y) / least(n_obs, {HEAD})"

    full = f"slice(ys, 1, {m} * cast(floor(n_obs / {m}) AS int))"
    whole = nodes.selectExpr(
        "*", "forall(ys, y -> y > 0) AS positive", "forall(ys, y -> y = ys[0]) AS constant",
        f"{first_mean('ys')} AS level",
        f"coalesce(try_divide(aggregate(slice(ys, greatest(1, n_obs - {m - 1}), {m}), 0D, (t, y) -> t + y) "
        f"- aggregate(slice(ys, 1, {m}), 0D, (t, y) -> t + y), {m}D * (n_obs - {m})), 0D) AS slope",
        f"aggregate({full}, 0D, (t, y) -> t + y) AS total", f"floor(n_obs / {m}) AS seasons")
    averages = whole.selectExpr("*", f"""CASE WHEN seasons >= 2 THEN transform(sequence(0, {m - 1}), j ->
        aggregate(sequence(0, cast(seasons AS int) - 1), 0D, (t, k) -> t + ys[k * {m} + j]) / seasons
        - slope * (j - {(m - 1) / 2}D)) END AS averages""")
    states = averages.selectExpr("*", f"transform(averages, a -> a - total / (seasons * {m})) AS added",
                                 f"CASE WHEN positive THEN transform(averages, a -> try_divide(a, total / (seasons * {m}))) END AS factors")
    flat = states.selectExpr("*", f"transform(ys, (y, i) -> y - added[i % {m}]) AS without_added",
                             f"transform(ys, (y, i) -> try_divide(y, factors[i % {m}])) AS without_factors")
    return flat.selectExpr("*", f"{first_mean('without_added')} AS level_added", f"{first_mean('without_factors')} AS level_factors",
                           f"aggregate(ys, named_struct('i', 0, 't', 0D), (s, y) -> named_struct('i', (s.i + 1) % {m}, "
                           "'t', s.t + ln(abs(factors[s.i]))), s -> s.t) AS log_factors")


def task_count(nodes: int, cores: int) -> int:
    """In how many tasks to fit ``nodes`` models: two for each core, or more so that none has too many nodes."""
    return max(2 * cores, math.ceil(nodes / NODES_PER_TASK))


def fit_auto(series: DataFrame, season_length: int = 30, forms: Sequence[str] = ALL_FORMS) -> DataFrame:
    """Select and fit a smoothing model for every node of ``series`` (unique_id, depth, ds, y).

    Returns the model table (``MODEL_SCHEMA``). A constant series, and one too short for any
    form, gets a level-only model that forecasts its last value. The node values are stored
    first, unless ``series`` has them already, and dealt out evenly over :func:`task_count` tasks.
    """
    for f in forms:
        _parse(f)
    session, m = series.sparkSession, int(season_length)
    nodes = series if "ys" in series.columns else materialize(ordered_values(series), "node-values")
    started = _with_start(nodes.repartition(task_count(nodes.count(), session.sparkContext.defaultParallelism)), m)
    fine = _with_best(_with_best(started, forms, m, refine=False), forms, m, refine=True)
    # A refined season can fit worse than any bound allows; such a node keeps its last value.
    found = "best.aicc < double('inf')"
    values = {
        "model": f"CASE WHEN {found} THEN best.form ELSE 'A,N,N' END",
        "alpha": f"CASE WHEN {found} THEN best.alpha ELSE 0.5D END",
        "beta": f"CASE WHEN {found} AND best.form NOT LIKE '_,N,%' THEN best.beta END",
        "gamma": f"CASE WHEN {found} AND best.form NOT LIKE '%,N' THEN best.gamma END",
        "phi": f"CASE WHEN {found} AND best.form LIKE '%,Ad,%' THEN best.phi END",
        "last_level": f"CASE WHEN {found} THEN best.level ELSE element_at(ys, -1) END",
        "last_slope": f"CASE WHEN {found} AND best.form NOT LIKE '_,N,%' THEN best.slope END",
        "season": f"CASE WHEN {found} THEN best.season END",
        "aicc": f"CASE WHEN {found} THEN best.aicc END",
        "backtest_mae": "null",
    }
    return fine.select(*[F.expr(values.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in MODEL_SCHEMA.fields])
