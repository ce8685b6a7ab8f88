"""Plan shapes that matter at scale, and the approximate and profiling jobs' error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tillcast.jobs import approx, feed_profile, hierarchy, panel
from tillcast.operators import prep
from tillcast.operators.profile import normal_name
from tillcast.sources.tables import read_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_prunes_and_avoids_nested_loops(spark, sf0001):
    plan = _plan(prep.prepare_panel(read_sales(spark, sf0001)))
    # The only join keeps the complete series: gaps are filled without a calendar.
    assert plan.count("Join") == plan.count("LeftSemi") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(panel.complete_series(spark, sf0001))
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(shop_id)" in pushed and "IsNotNull(item_id)" in pushed
    read_schema = scan.split("ReadSchema:")[1].split("\n")[0]
    assert "item_price" not in read_schema and "received_at" not in read_schema


def test_hierarchy_plan_is_python_free(spark, sf0001):
    plan = _plan(hierarchy.node_series(spark, sf0001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_distinct_items_within_five_percent(spark, odd):
    got = {(r.shop_id, r.date_block_num): r.items_approx
           for r in approx.approx_distinct_items_per_shop_month(spark, odd).collect()}
    want = dict(((s, b), n) for s, b, n in duck(odd).execute(approx.EXACT_DISTINCT_ITEMS_SQL).fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_daily_quantiles_within_rank_error(spark, sf0001):
    shops = {r.shop_id: r for r in approx.approx_shop_daily_quantiles(spark, sf0001).collect()}
    series = hierarchy.node_series(spark, sf0001).where(F.col("depth") == 1)
    for shop, row in shops.items():
        values = sorted(r.y for r in series.where(F.col("shop_id") == shop).collect())
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = max(1, int((q - 0.01) * n) // 1)
            hi = min(n, -(-int((q + 0.01) * n * 1e9) // int(1e9)))
            assert got in values[lo - 1:hi], (shop, q)


def test_heavy_items_match_sql(spark, odd):
    from tests.oracle import assert_same
    assert_same(approx.approx_heavy_items(spark, odd), odd, approx.HEAVY_ITEMS_SQL)


@pytest.mark.parametrize("a,b", [("Shop  One ", "shop one"), ("CAFÉ", "café"), ("Ｔｅｓｔ", "test")])
def test_shop_name_normal_form(a, b):
    assert normal_name(a) == normal_name(b)


def test_alias_groups(spark, odd):
    groups = feed_profile.shop_alias_groups(spark, odd).collect()
    shops = {r.shop_id: r.shop_name for r in spark.read.parquet(f"{odd}/shop_directory.parquet").collect()}
    by_form = {}
    for sid, name in shops.items():
        by_form.setdefault(normal_name(name), []).append(sid)
    want = {k: sorted(v) for k, v in by_form.items() if len(v) > 1}
    assert {r.norm_name: list(r.shop_ids) for r in groups} == want
