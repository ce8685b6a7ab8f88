"""Reconciliation on trees: worked fractions, brute force on random trees, laws and failures."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators.evaluate import forecast_errors
from tillcast.operators.reconcile import ReconciliationError, count_sweeps, reconcile, solve

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
IDS = ["T", "T/1", "T/2", "T/1/10", "T/1/20", "T/2/10"]
PARENTS = {"T": None, "T/1": "T", "T/2": "T", "T/1/10": "T/1", "T/1/20": "T/1", "T/2/10": "T/2"}


def _nodes(spark, parents):
    depth = {u: u.count("/") for u in parents}
    return spark.createDataFrame([(u, depth[u], p) for u, p in parents.items()],
                                 "unique_id string, depth int, parent_id string")


def _base(spark, values):
    return spark.createDataFrame([(u, d, float(v)) for d, vs in values.items() for u, v in zip(IDS, vs)],
                                 "unique_id string, ds date, y_hat double")


def _solve(spark, values, nonnegative):
    out = reconcile(_base(spark, values), _nodes(spark, PARENTS), nonnegative=nonnegative).collect()
    return {(r.unique_id, r.ds): r.y_rec for r in out}


def test_worked_fractions(spark):
    values = {D1: [20, 12, 5, 6, 4, 7], D2: [10, 2, 9, 5, -4, 7], D3: [-3, -1, -2, -1, -1, -1]}
    ols = _solve(spark, values, False)
    nn = _solve(spark, values, True)
    assert [ols[(u, D1)] for u in IDS] == pytest.approx([x / 13 for x in (244, 158, 86, 92, 66, 86)])
    assert [nn[(u, D1)] for u in IDS] == pytest.approx([x / 13 for x in (244, 158, 86, 92, 66, 86)])
    assert [ols[(u, D2)] for u in IDS] == pytest.approx([x / 13 for x in (128, 23, 105, 70, -47, 105)])
    assert [nn[(u, D2)] for u in IDS] == pytest.approx([43 / 4, 25 / 8, 61 / 8, 25 / 8, 0, 61 / 8])
    assert [nn[(u, D3)] for u in IDS] == pytest.approx([0] * 6)


def _random_tree(rng):
    parents = {"r": None}
    frontier = ["r"]
    for depth in range(int(rng.integers(1, 4))):
        nxt = []
        for p in frontier:
            for c in range(int(rng.integers(1, 4))):
                child = f"{p}/{c}"
                parents[child] = p
                nxt.append(child)
        frontier = nxt
    return parents, frontier


def _summing(parents, leaves):
    ids = list(parents)
    s = np.array([[1.0 if (leaf == u or leaf.startswith(u + "/")) else 0.0 for leaf in leaves] for u in ids])
    return ids, s


def _nnls_brute_force(s, y):
    best, best_x = None, None
    m = s.shape[1]
    for pinned in itertools.product([False, True], repeat=m):
        free = [j for j in range(m) if not pinned[j]]
        x = np.zeros(m)
        if free:
            sol, *_ = np.linalg.lstsq(s[:, free], y, rcond=None)
            if (sol < -1e-12).any():
                continue
            x[free] = sol
        obj = float(((y - s @ x) ** 2).sum())
        if best is None or obj < best - 1e-12:
            best, best_x = obj, x
    return s @ best_x


def test_matches_dense_least_squares_on_random_trees(spark):
    rng = np.random.default_rng(11)
    for trial in range(6):
        parents, leaves = _random_tree(rng)
        if len(leaves) > 9:
            continue
        ids, s = _summing(parents, leaves)
        days = [D1 + dt.timedelta(days=k) for k in range(3)]
        y = {d: rng.normal(0, 3, len(ids)) for d in days}
        base = spark.createDataFrame([(u, d, float(v)) for d in days for u, v in zip(ids, y[d])],
                                     "unique_id string, ds date, y_hat double")
        depth = {u: u.count("/") for u in ids}
        nodes = spark.createDataFrame([(u, depth[u], parents[u]) for u in ids],
                                      "unique_id string, depth int, parent_id string")
        for nonneg in (False, True):
            got = {(r.unique_id, r.ds): r.y_rec for r in reconcile(base, nodes, nonnegative=nonneg).collect()}
            for d in days:
                if nonneg:
                    want = _nnls_brute_force(s, y[d])
                else:
                    x, *_ = np.linalg.lstsq(s, y[d], rcond=None)
                    want = s @ x
                assert [got[(u, d)] for u in ids] == pytest.approx(list(want), abs=1e-9), (trial, nonneg)


def test_coherent_nonnegative_input_is_unchanged(spark):
    values = {D1: [10, 6, 4, 2, 4, 4]}
    got = _solve(spark, values, True)
    assert [got[(u, D1)] for u in IDS] == pytest.approx([10, 6, 4, 2, 4, 4])


def test_missing_node_day_fails(spark):
    base = _base(spark, {D1: [1, 1, 1, 1, 1, 1], D2: [1, 1, 1, 1, 1, 1]}).where(
        ~((F.col("unique_id") == "T/2") & (F.col("ds") == D2)))
    with pytest.raises(ReconciliationError):
        reconcile(base, _nodes(spark, PARENTS)).collect()


def test_a_repeated_row_does_not_hide_a_missing_one(spark):
    base = _base(spark, {D1: [1, 1, 1, 1, 1, 1], D2: [1, 1, 1, 1, 1, 1]})
    at = lambda node: (F.col("unique_id") == node) & (F.col("ds") == D2)
    with pytest.raises(ReconciliationError):
        reconcile(base.where(~at("T/2")).unionByName(base.where(at("T/1"))), _nodes(spark, PARENTS)).collect()


def test_non_finite_forecast_fails(spark):
    with pytest.raises(ReconciliationError):
        reconcile(_base(spark, {D1: [float("nan"), 1, 1, 1, 1, 1]}), _nodes(spark, PARENTS)).collect()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_least_squares_job_matches_sql(spark, request, tables):
    from tests.oracle import assert_same
    from tillcast.jobs.reconciliation import RECONCILED_OLS_SQL, reconcile_ols

    folder = request.getfixturevalue(tables)
    assert_same(reconcile_ols(spark, folder), folder, RECONCILED_OLS_SQL)


def _tree_forecasts(spark, values, day=D1):
    """Nodes and forecasts from {node id: forecast}, the parent being the id's path."""
    parents = {u: u.rpartition("/")[0] or None for u in values}
    base = spark.createDataFrame([(u, day, float(v)) for u, v in values.items()], "unique_id string, ds date, y_hat double")
    return base, _nodes(spark, parents)


def test_uneven_trees_keep_their_short_branches(spark):
    values = {"T": 20, "T/5": 5, "T/12": 12, "T/12/a": 6, "T/12/b": 4}
    got = {r.unique_id: r.y_rec for r in reconcile(*_tree_forecasts(spark, values)).collect()}
    assert got == pytest.approx({"T": 149 / 8, "T/5": 51 / 8, "T/12": 49 / 4, "T/12/a": 57 / 8, "T/12/b": 41 / 8})
    base, nodes = _tree_forecasts(spark, values)
    with pytest.raises(ReconciliationError, match="parent"):
        reconcile(base.where("unique_id != 'T/12'"), nodes.where("unique_id != 'T/12'")).collect()


def test_days_leave_the_loop_when_they_are_solved(spark):
    hard = {"T": 1, "T/1": 2, "T/2": 7, "T/1/a": 11, "T/1/b": -9, "T/2/a": -6}
    base, nodes = _tree_forecasts(spark, hard)
    easy, _ = _tree_forecasts(spark, {"T": 19, "T/1": 12, "T/2": 7, "T/1/a": 11, "T/1/b": 1, "T/2/a": 7}, D2)
    solved = solve(base.unionByName(easy), nodes)
    assert sorted(map(tuple, count_sweeps(solved).collect())) == [(D1, 3, 2, 3), (D2, 1, 0, 3)]
    assert solved.count() == 12 and solved.where("y_rec < 0").count() == 0


def test_forecasts_are_not_broadcast(spark):
    # Few different values make the stored forecasts look small; the driver must not collect them for a join all the same.
    forecasts = _base(spark, {D1: [20, 12, 5, 6, 4, 7], D2: [10, 2, 9, 5, 4, 7]})
    solved = solve(forecasts, _nodes(spark, PARENTS), nonnegative=False)
    errors = forecast_errors(solved.select("unique_id", "ds", "y_hat", "y_rec"), solved.select("unique_id", "depth", "ds", F.col("y_hat").alias("y")), ())
    assert "BroadcastHashJoin" not in errors._jdf.queryExecution().executedPlan().toString()
    assert errors.count() == len(IDS)
