"""Forecast reconciliation on a tree: equal-weight least squares, optionally non-negative.

For each forecast day alone, find leaf values ``x`` minimising the sum over all nodes of
``(y_hat - sum of x under the node)^2`` and give every node the sum of its leaves.

On a tree the unconstrained minimiser needs no matrix: one upward and one downward pass
over the levels are exact. Bottom-up, each node gets ``z`` (its best estimate from its
subtree and its own forecast) and ``v`` (how much that estimate depends on free leaves):

* free leaf: ``z = y_hat``, ``v = 1``; pinned leaf: ``z = 0``, ``v = 0``;
* inner node with children sums ``Z = sum z`` and ``V = sum v``:
  ``z = (V * y_hat + Z) / (V + 1)``, ``v = V / (V + 1)``.

Top-down, the root keeps ``x = z`` and a child takes ``x = z + (v / V) * (x_parent - Z)``
with its parent's ``V`` and ``Z`` (0 when ``V`` is 0).

For the non-negative answer, leaves that come out below zero are pinned to zero and the day is
swept again; pinning only lowers the other leaves, so pins are never released and a day needs at
most one sweep more than it has leaves. Days are solved apart: a day whose sweep pins nothing is
done and leaves the loop. Every pass is a DataFrame aggregate or equi-join keyed by (node or
parent, day), so days and subtrees spread over the cluster; the Spark driver only sees counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import materialize

NEGATIVE_TOLERANCE = 1e-12


class ReconciliationError(RuntimeError):
    """Raised for incomplete or non-finite input."""


def _input(forecasts: DataFrame, nodes: DataFrame, by: list[str]) -> tuple[DataFrame, int]:
    """Every node's forecasts with its place in the tree, and the depth of the deepest leaves.

    Fails on incomplete or non-finite input and on trees with missing or misplaced parents.
    """
    tree = nodes.select("unique_id", "depth", "parent_id")
    above = tree.select(F.col("unique_id").alias("parent_id"), (F.col("depth") + 1).alias("_below"))
    inner = tree.where("parent_id is not null").select(F.col("parent_id").alias("unique_id")).distinct()
    tree = materialize(tree.join(above, "parent_id", "left").join(inner.withColumn("_inner", F.lit(True)), "unique_id", "left")
                       .select("unique_id", "depth", "parent_id", F.col("_inner").isNull().alias("leaf"),
                               (F.coalesce("_below", F.lit(0)) == F.col("depth")).alias("_placed")), "reconcile-tree")
    base = materialize(forecasts.select("unique_id", *by, "y_hat").join(tree, "unique_id", "left"), "reconcile-input")
    stats = base.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct(*by).alias("days"),
                     F.count_distinct("unique_id").alias("ids"),
                     F.count_if(F.col("y_hat").isNull() | F.isnan("y_hat") | (F.abs("y_hat") == float("inf"))).alias("bad"),
                     F.count_if(F.col("depth").isNull()).alias("unknown")).first()
    size = tree.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth"), F.count_if(~F.col("_placed")).alias("lost")).first()
    if size["lost"]:
        raise ReconciliationError(f"{size['lost']} nodes don't have their parent on the level above")
    if stats["bad"]:
        raise ReconciliationError(f"{stats['bad']} base forecasts are null or not finite")
    if stats["unknown"]:
        raise ReconciliationError(f"{stats['unknown']} forecast rows belong to no node of the tree")
    if stats["rows"] != size["n"] * stats["days"] or (stats["days"] and stats["ids"] != size["n"]):
        raise ReconciliationError(
            f"forecasts must cover every node on every day: {stats['rows']} rows for "
            f"{size['n']} nodes and {stats['days']} days")
    # With the right number of rows, a missing node-day always comes with a repeated one.
    if repeated := base.groupBy("unique_id", *by).count().where("count > 1").first():
        raise ReconciliationError(f"more than one forecast for {repeated['unique_id']} on one day")
    return base.drop("_placed"), size["depth"] or 0


def _sweep(state: DataFrame, depth_max: int, by: list[str]) -> DataFrame:
    """One exact pass up and down: the rows of ``state`` with ``x``, the reconciled value.

    Leaves may lie at any depth; pinned ones are held at 0. The joins are merge joins: repeated
    ids and forecasts compress so well in a stored table that Spark would take it for small and
    collect all its rows in the driver for a broadcast.
    """
    kept = ["unique_id", "parent_id", "depth", *by, "y_hat", "leaf", "pinned"]
    free = F.when(F.col("pinned"), 0.0)
    up: list[DataFrame] = [None] * (depth_max + 1)
    for d in range(depth_max, -1, -1):
        level = state.where(F.col("depth") == d)
        if d == depth_max:
            up[d] = level.select(*kept, free.otherwise(F.col("y_hat")).alias("z"), free.otherwise(1.0).alias("v"),
                                 F.lit(0.0).alias("zsum"), F.lit(0.0).alias("vsum"))
            continue
        sums = (up[d + 1].groupBy(F.col("parent_id").alias("unique_id"), *by)
                .agg(F.sum("z").alias("zsum"), F.sum("v").alias("vsum")))
        inner_z = (F.col("vsum") * F.col("y_hat") + F.col("zsum")) / (F.col("vsum") + 1.0)
        up[d] = level.join(sums.hint("merge"), ["unique_id", *by], "left").select(
            *kept, F.when(F.col("leaf"), free.otherwise(F.col("y_hat"))).otherwise(inner_z).alias("z"),
            F.when(F.col("leaf"), free.otherwise(1.0)).otherwise(F.col("vsum") / (F.col("vsum") + 1.0)).alias("v"), "zsum", "vsum")
    down = [up[0].withColumn("x", F.col("z"))]
    for d in range(1, depth_max + 1):
        parent = down[-1].select(F.col("unique_id").alias("parent_id"), *by,
                                 F.col("x").alias("px"), F.col("zsum").alias("pzsum"), F.col("vsum").alias("pvsum"))
        x = F.when(F.col("pvsum") == 0.0, F.lit(0.0)).otherwise(
            F.col("z") + F.col("v") / F.col("pvsum") * (F.col("px") - F.col("pzsum")))
        down.append(up[d].join(parent.hint("merge"), ["parent_id", *by]).withColumn("x", x))
    return reduce(DataFrame.unionByName, [level.select(*kept, "x") for level in down])


def solve(forecasts: DataFrame, nodes: DataFrame, nonnegative: bool = True, by: tuple[str, ...] = ("ds",)) -> DataFrame:
    """The rows of :func:`reconcile` with ``leaf``, ``pinned`` and ``sweeps``, how many its day took."""
    by = list(by)
    state, depth_max = _input(forecasts, nodes, by)
    state = state.withColumn("pinned", F.lit(False))
    solved, sweeps = [], 0
    while True:
        sweeps += 1
        swept = _sweep(state, depth_max, by).withColumn("sweeps", F.lit(sweeps))
        if not nonnegative:
            return swept.withColumnRenamed("x", "y_rec")
        swept = materialize(swept, "reconcile-sweep")
        negative = F.col("leaf") & ~F.col("pinned") & (F.col("x") < -NEGATIVE_TOLERANCE)
        unsolved = materialize(swept.where(negative).select(*by).distinct(), "reconcile-days")
        if unsolved.isEmpty():
            solved.append(swept)
            break
        solved.append(swept.join(unsolved, by, "left_anti"))
        state = swept.join(unsolved, by, "left_semi").withColumn("pinned", F.col("pinned") | negative).drop("x", "sweeps")
    # Pinned leaves are exactly zero; clear the sub-tolerance noise of free leaves too.
    return reduce(DataFrame.unionByName, solved).withColumn("y_rec", F.greatest("x", F.lit(0.0))).drop("x")


def reconcile(forecasts: DataFrame, nodes: DataFrame, nonnegative: bool = True,
              by: tuple[str, ...] = ("ds",)) -> DataFrame:
    """Reconciled forecasts: unique_id, the ``by`` columns, y_hat and y_rec for every node and day.

    ``forecasts`` holds (unique_id, *by, y_hat) for every node of ``nodes`` (unique_id,
    depth, parent_id) on every value of ``by`` (the forecast day by default; a back-test
    adds its origin); anything less, or a non-finite forecast, fails. Branches may have
    different lengths.
    """
    return solve(forecasts, nodes, nonnegative, by).select("unique_id", *by, "y_hat", "y_rec")


def count_sweeps(solved: DataFrame, by: tuple[str, ...] = ("ds",)) -> DataFrame:
    """Per day of a solution: its sweeps, the leaves pinned to zero and all leaves."""
    return solved.where("leaf").groupBy(*by).agg(F.max("sweeps").alias("sweeps"), F.count_if("pinned").alias("pinned_leaves"),
                                                 F.count(F.lit(1)).alias("leaves"))
