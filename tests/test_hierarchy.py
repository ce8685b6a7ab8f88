"""Hierarchy: node series, nodes, membership and id round trips."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same
from tillcast.jobs import hierarchy as jobs
from tillcast.operators import hierarchy

SQL_CASES = [
    (jobs.node_series, jobs.NODE_SERIES_SQL),
    (jobs.aggregate_hierarchy_shop_level, jobs.SHOP_LEVEL_SQL),
    (jobs.aggregate_hierarchy_city, jobs.CITY_SERIES_SQL),
    (jobs.aggregate_hierarchy_category, jobs.CATEGORY_SERIES_SQL),
    (jobs.hierarchy_nodes, jobs.NODES_SQL),
    (jobs.summing_matrix, jobs.MEMBERSHIP_SQL),
    (jobs.split_ids, jobs.SPLIT_CITY_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_jobs_match_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


def _panel(spark, rows):
    return spark.createDataFrame(rows, "total string, city string, shop_id bigint, item_id bigint, ds date, y double")


D1, D2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
LEVELS = ["total", "city", "shop_id", "item_id"]


def test_keys_with_slash_and_percent_round_trip(spark):
    rows = [("Total", "A/B", 1, 10, D1, 1.0), ("Total", "A/B", 1, 10, D2, 2.0),
            ("Total", "100%", 2, 10, D1, 3.0), ("Total", "100%", 2, 10, D2, 4.0),
            ("Total", "", 3, 11, D1, 5.0), ("Total", "", 3, 11, D2, 6.0),
            ("Total", "%2F", 4, 12, D1, 7.0), ("Total", "%2F", 4, 12, D2, 8.0)]
    series = hierarchy.aggregate_hierarchy(_panel(spark, rows), LEVELS)
    ids = {r.unique_id for r in series.select("unique_id").distinct().collect()}
    assert {"Total/A%2FB", "Total/100%25", "Total/", "Total/%252F/4/12"} <= ids
    split = hierarchy.split_ids(series.select("unique_id", "depth").distinct(), LEVELS,
                                {"shop_id": T.LongType(), "item_id": T.LongType()}, keep=("unique_id", "depth"))
    for r in split.collect():
        keys = [r.total, r.city, r.shop_id, r.item_id][: r.depth + 1]
        assert all(k is not None for k in keys)
        rebuilt = "/".join(str(k).replace("%", "%25").replace("/", "%2F") for k in keys)
        assert rebuilt == r.unique_id


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(-5, 20)), min_size=1, max_size=12))
def test_parents_equal_the_sum_of_their_children(spark, cells):
    rows = {}
    for shop, item, y in cells:
        for d in (D1, D2):
            rows[(shop, item, d)] = float(y + (d == D2))
    panel = spark.createDataFrame([("Total", s, i, d, y) for (s, i, d), y in rows.items()],
                                  "total string, shop_id bigint, item_id bigint, ds date, y double")
    levels = ["total", "shop_id", "item_id"]
    series = hierarchy.aggregate_hierarchy(panel, levels, leaves_unique=True)
    nodes = hierarchy.hierarchy_nodes(panel, levels)
    check = hierarchy.coherence_check(series, nodes)
    assert check.where(F.abs("gap") > 1e-9).count() == 0
    n_nodes = nodes.count()
    assert series.count() == n_nodes * 2
    leaves = len({(s, i) for s, i, _ in rows})
    assert n_nodes == 1 + len({s for s, _, _ in rows}) + leaves
    assert hierarchy.summing_matrix(panel, levels).count() == leaves * 3


def test_a_null_key_fails_rather_than_collides(spark):
    rows = [("Total", None, 1, 10, D1, 1.0)]
    with pytest.raises(Exception, match="null"):
        hierarchy.aggregate_hierarchy(_panel(spark, rows), LEVELS).collect()


def test_select_level_keeps_one_level(spark):
    rows = [("Total", "c", 1, 10, D1, 1.0), ("Total", "c", 1, 11, D1, 2.0)]
    panel = _panel(spark, rows)
    nodes = hierarchy.hierarchy_nodes(panel, LEVELS)
    fc = hierarchy.aggregate_hierarchy(panel, LEVELS).select("unique_id", "ds", F.col("y").alias("y_hat"))
    assert hierarchy.select_level(fc, nodes, "total/city/shop_id/item_id").count() == 2
    assert [r.unique_id for r in hierarchy.select_level(fc, nodes, "total").collect()] == ["Total"]
