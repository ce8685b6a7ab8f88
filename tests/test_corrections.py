"""Redelivered months: only changed parts are made again. All sales here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tillcast.plans import corrections, end_to_end, train
from tillcast.sources.parts import part_digests, read_parts, replace_parts
from tillcast.sources.tables import SALES_SCHEMA


def _feed(spark, months, units):
    rows = []
    for m in months:
        for shop, item in ((1, 10), (1, 20), (2, 10)):
            for day in (3, 17):
                when = dt.date(2013, 1 + m, day)
                rows.append((when.strftime("%d.%m.%Y"), m, shop, item, 5.0, float(units(m, shop, item)), dt.datetime.combine(when, dt.time(9))))
    if 0 in months:
        rows.append(("31.02.2013", 0, 1, 10, 5.0, 1.0, dt.datetime(2013, 3, 1)))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_a_delivery_replaces_months_and_refits_changed_nodes(spark, tmp_path, monkeypatch):
    store, fitted, fit_models = str(tmp_path / "store"), [], train.fit_models
    monkeypatch.setattr(train, "fit_models", lambda nodes, **rules: fitted.append({r.unique_id for r in nodes.collect()}) or fit_models(nodes, **rules))
    old = lambda m, shop, item: m + shop + item / 10
    new = lambda m, shop, item: old(m, shop, item) + (5 if (m, shop, item) == (2, 1, 20) else 0)
    options = {"n_periods": 4, "h": 3, "fit": "level"}
    corrections.refresh_forecasts(_feed(spark, range(4), old), store, **options, stamp="20240101_000000")
    assert fitted == [{"Total", "Total/1", "Total/2", "Total/1/10", "Total/1/20", "Total/2/10"}]
    fitted.clear()
    # The same month once more, in another order, changes nothing.
    assert not corrections.take_delivery(_feed(spark, [1], old).orderBy(F.desc("item_id")), store)
    _, rows = corrections.refresh_forecasts(_feed(spark, [2, 3], new), store, **options, stamp="20240102_000000")
    assert fitted == [{"Total", "Total/1", "Total/1/20"}]
    loads = {f.name for f in (tmp_path / "store" / "series" / "rows").iterdir() if f.name.startswith("load=")}
    assert len(loads) == 2
    changed = spark.read.parquet(str(tmp_path / "store" / "series" / "rows")).groupBy("load").agg(F.count_distinct("part").alias("n"))
    assert sorted(r.n for r in changed.collect()) == [1, 4]
    _, scratch = end_to_end.run(_feed(spark, range(4), new), str(tmp_path / "scratch"), **options)
    assert spark_rows(rows) == spark_rows(scratch)
    assert read_parts(spark, f"{store}/quarantine").count() == 1


def test_parts_that_vanish_or_empty_leave_the_table(spark, tmp_path):
    store = str(tmp_path / "parts")

    def keep(rows, whole):
        df = spark.createDataFrame(rows, "part string, v int")
        return replace_parts(store, part_digests(df, F.col("part")), lambda changed: df.join(changed, "part", "left_semi").where("v > 0"), whole)

    read = lambda: sorted(r.v for r in read_parts(spark, store).collect())
    assert keep([("a", 1), ("a", 2), ("b", 3)], True) and read() == [1, 2, 3]
    assert keep([("a", -1)], False) and read() == [3]
    assert not keep([("b", 3)], False) and keep([("b", 3)], True) and read() == [3]
    assert keep([("b", 3), ("a", 1), ("a", 2)], True) and read() == [1, 2, 3]
