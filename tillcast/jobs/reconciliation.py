"""Jobs that reconcile the fixed level-only base forecasts over the shop/item tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.hierarchy import LEVELS, _leaves, _panel
from tillcast.jobs.models import LEVEL_FORECAST_SQL
from tillcast.jobs.sql_common import NODE_SERIES_SQL
from tillcast.operators import ets, hierarchy
from tillcast.operators.reconcile import NEGATIVE_TOLERANCE, count_sweeps, reconcile as reconcile_tree, solve
from tillcast.plans.train import FIXED_LEVEL_ALPHAS
from tillcast.session import materialize

HORIZON = 30


def level_fixed_inputs(spark: SparkSession, tables_dir: str):
    """Base forecasts of the fixed level-only model and the node list of the panel's tree."""
    series = hierarchy.aggregate_hierarchy(_panel(spark, tables_dir), LEVELS, leaves_unique=True)
    base = materialize(ets.forecast(ets.fit_level(series, FIXED_LEVEL_ALPHAS), HORIZON), "base-forecasts")
    return base, materialize(hierarchy.hierarchy_nodes(_leaves(spark, tables_dir), LEVELS), "nodes")


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative equal-weight least-squares reconciliation of every node and forecast day."""
    base, nodes = level_fixed_inputs(spark, tables_dir)
    return reconcile_tree(base, nodes, nonnegative=True)


def reconcile_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight least-squares reconciliation, negatives allowed."""
    base, nodes = level_fixed_inputs(spark, tables_dir)
    return reconcile_tree(base, nodes, nonnegative=False)


def _on(left: str, right: str, by) -> str:
    return " AND ".join(f"{left}.{c} = {right}.{c}" for c in by)


def _tree_pass_sql(leaves: str, by) -> str:
    """CTE steps solving the least squares of each ``by`` group on the Total -> shop -> item tree.

    Upward, a shop whose free leaves number V and sum to Z estimates z = (V y_hat + Z) / (V + 1)
    with weight v = V / (V + 1); the root takes x = (V y_hat + Z) / (V + 1) over its shops'
    sums of v and z. Downward, a shop takes x = z + v / V_root (x_root - Z_root) and each
    free leaf y_hat + (x_shop - Z) / V. ``leaves`` names a relation (unique_id, shop_id,
    *by, y_hat, pinned); pinned leaves are held at 0. The steps end in ``root``, ``shop_x``
    and ``leaf_x``, each with ``x``.
    """
    s_by = ", ".join(f"s.{c}" for c in by)
    r_by = ", ".join(f"r.{c}" for c in by)
    return f"""
shop_up AS (
  SELECT s.unique_id, s.shop_id, {s_by}, s.y_hat,
         sum(CASE WHEN l.pinned THEN 0.0 ELSE 1.0 END) AS vsum,
         sum(CASE WHEN l.pinned THEN 0.0 ELSE l.y_hat END) AS zsum
  FROM f s JOIN {leaves} l ON s.depth = 1 AND l.shop_id = s.shop_id AND {_on("l", "s", by)}
  GROUP BY s.unique_id, s.shop_id, {s_by}, s.y_hat),
shop_z AS (SELECT *, (vsum * y_hat + zsum) / (vsum + 1) AS z, vsum / (vsum + 1) AS v FROM shop_up),
root AS (
  SELECT r.unique_id, {r_by}, r.y_hat, sum(u.v) AS root_vsum, sum(u.z) AS root_zsum,
         (sum(u.v) * r.y_hat + sum(u.z)) / (sum(u.v) + 1) AS x
  FROM f r JOIN shop_z u ON r.depth = 0 AND {_on("u", "r", by)} GROUP BY r.unique_id, {r_by}, r.y_hat),
shop_x AS (
  SELECT u.*, CASE WHEN root.root_vsum = 0 THEN 0.0
                   ELSE u.z + u.v / root.root_vsum * (root.x - root.root_zsum) END AS x
  FROM shop_z u JOIN root ON {_on("root", "u", by)}),
leaf_x AS (
  SELECT l.*, CASE WHEN l.pinned OR s.vsum = 0 THEN 0.0 ELSE l.y_hat + (s.x - s.zsum) / s.vsum END AS x
  FROM {leaves} l JOIN shop_x s ON s.shop_id = l.shop_id AND {_on("s", "l", by)})"""


def reconciled_sql(base: str, nonnegative: bool = True, by=("ds",)) -> str:
    """Equal-weight least-squares reconciliation of a base-forecast statement, per ``by`` group.

    ``base`` returns (unique_id, *by, y_hat) for the nodes of the Total -> shop -> item tree.
    Without the constraint one pass is the answer. With it, every leaf that comes out
    below -1e-12 is pinned to 0 and the pass repeats while a group's pinned set grows (at
    most 200 rounds); sub-tolerance negatives are then cleared.
    """
    by = list(by)
    keys = ", ".join(by)
    head = f"""WITH RECURSIVE base AS ({base}),
tree AS (SELECT DISTINCT unique_id, depth, shop_id FROM ({NODE_SERIES_SQL})),
f AS (SELECT base.*, tree.depth, tree.shop_id FROM base JOIN tree USING (unique_id)),"""
    if nonnegative:
        leaves = f"""
pins(step, unique_id, shop_id, {keys}, y_hat, pinned) AS (
  SELECT 0, unique_id, shop_id, {keys}, y_hat, false FROM f WHERE depth = 2
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM pins), {_tree_pass_sql("cur", by)},
    grown AS (SELECT step, unique_id, shop_id, {keys}, y_hat, pinned AS was,
                     pinned OR x < -1e-12 AS pinned FROM leaf_x),
    changed AS (SELECT {keys} FROM grown GROUP BY {keys} HAVING bool_or(pinned AND NOT was))
    SELECT step + 1, unique_id, shop_id, {keys}, y_hat, pinned FROM grown SEMI JOIN changed USING ({keys})
    WHERE step < 200)),
final AS (SELECT * FROM pins QUALIFY step = max(step) OVER (PARTITION BY {keys})),"""
        x = "CAST(greatest(x, 0.0) AS DOUBLE)"
    else:
        leaves = f"""
final AS (SELECT unique_id, shop_id, {keys}, y_hat, false AS pinned FROM f WHERE depth = 2),"""
        x = "CAST(x AS DOUBLE)"
    out = " UNION ALL ".join(f"SELECT unique_id, {keys}, y_hat, {x} AS y_rec FROM {t}"
                             for t in ("root", "shop_x", "leaf_x"))
    return f"{head}{leaves}{_tree_pass_sql('final', by)}\n{out}\n"


RECONCILED_OLS_SQL = reconciled_sql(LEVEL_FORECAST_SQL, nonnegative=False)
RECONCILED_NONNEG_SQL = reconciled_sql(LEVEL_FORECAST_SQL, nonnegative=True)

# Node ids with their depth and level keys, for picking and labelling levels.
TREE_SQL = f"SELECT DISTINCT unique_id, depth, shop_id, item_id FROM ({NODE_SERIES_SQL})"

LEAF_RECONCILED_SQL = f"""
SELECT r.unique_id, r.ds, r.y_hat, r.y_rec
FROM ({RECONCILED_NONNEG_SQL}) r JOIN ({TREE_SQL}) t USING (unique_id) WHERE t.depth = 2
"""

DIAGNOSTICS_SQL = f"""
SELECT o.ds,
       max(CASE WHEN t.depth = 0 THEN o.y_hat END) AS root_base,
       max(CASE WHEN t.depth = 0 THEN o.y_rec END) AS root_ols,
       max(CASE WHEN t.depth = 0 THEN n.y_rec END) AS root_nonneg,
       count(CASE WHEN t.depth = 2 AND o.y_rec < -1e-12 THEN 1 END) AS negative_leaves,
       count(CASE WHEN t.depth = 2 AND abs(n.y_rec) <= 1e-12 THEN 1 END) AS zero_leaves
FROM ({RECONCILED_OLS_SQL}) o JOIN ({RECONCILED_NONNEG_SQL}) n USING (unique_id, ds)
JOIN ({TREE_SQL}) t USING (unique_id)
GROUP BY o.ds
"""


def diagnostics(ols: DataFrame, nonneg: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per day: the root before and after each reconciliation, negative and zero leaf counts."""
    depth = nodes.select("unique_id", "depth")
    leaf_depth = depth.agg(F.max("depth")).first()[0]
    both = (ols.select("unique_id", "ds", "y_hat", F.col("y_rec").alias("ols"))
            .join(nonneg.select("unique_id", "ds", F.col("y_rec").alias("nn")), ["unique_id", "ds"])
            .join(depth, "unique_id"))
    return both.groupBy("ds").agg(
        F.max(F.when(F.col("depth") == 0, F.col("y_hat"))).alias("root_base"),
        F.max(F.when(F.col("depth") == 0, F.col("ols"))).alias("root_ols"),
        F.max(F.when(F.col("depth") == 0, F.col("nn"))).alias("root_nonneg"),
        F.count(F.when((F.col("depth") == leaf_depth) & (F.col("ols") < -NEGATIVE_TOLERANCE), 1))
        .cast("bigint").alias("negative_leaves"),
        F.count(F.when((F.col("depth") == leaf_depth) & (F.abs("nn") <= NEGATIVE_TOLERANCE), 1))
        .cast("bigint").alias("zero_leaves"))


def reconcile_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far reconciliation moves the total per day and how many leaves it pushes to zero."""
    base, nodes = level_fixed_inputs(spark, tables_dir)
    return diagnostics(reconcile_tree(base, nodes, nonnegative=False),
                       reconcile_tree(base, nodes, nonnegative=True), nodes)


def select_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciled forecast rows of the shop/item leaf level."""
    base, nodes = level_fixed_inputs(spark, tables_dir)
    return hierarchy.select_level(reconcile_tree(base, nodes, nonnegative=True), nodes,
                                  hierarchy.level_name(LEVELS, len(LEVELS) - 1))


def reconcile_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast day, the sweeps of the non-negative reconciliation and the leaves it pins to zero."""
    return count_sweeps(solve(*level_fixed_inputs(spark, tables_dir)))
