"""The reconciled forecast jobs (fixed level-only model) against their SQL statements."""

import pytest

from tests.oracle import assert_same
from tillcast.jobs import evaluation, pipeline, reconciliation, reports

JOBS = {
    "reconcile": (reconciliation.reconcile, reconciliation.RECONCILED_NONNEG_SQL),
    "diagnostics": (reconciliation.reconcile_diagnostics, reconciliation.DIAGNOSTICS_SQL),
    "leaf level": (reconciliation.select_level, reconciliation.LEAF_RECONCILED_SQL),
    "fixed run": (pipeline.forecast_end_to_end_fixed, pipeline.FIXED_RUN_SQL),
    "by city": (reports.forecast_by_city, reports.CITY_FORECAST_SQL),
    "with names": (reports.forecast_with_names, reports.NAMED_FORECAST_SQL),
    "item totals": (reports.next_month_item_forecast, reports.ITEM_TOTALS_SQL),
    "top items": (reports.top_forecast_items_per_shop, reports.TOP_ITEMS_SQL),
    "hold-out": (evaluation.holdout_accuracy, evaluation.HOLDOUT_SQL),
    "back-test": (evaluation.rolling_origin_backtest, evaluation.BACKTEST_SQL),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_job_matches_sql_on_small_tables(spark, sf0001, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ["reconcile", "fixed run", "with names", "back-test"])
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd), odd, sql)


def test_nonnegative_loop_pins_leaves_on_small_tables(spark, sf001):
    rows = reconciliation.reconcile_diagnostics(spark, sf001).collect()
    assert rows and all(r.negative_leaves >= 1 and r.zero_leaves >= 1 for r in rows)
