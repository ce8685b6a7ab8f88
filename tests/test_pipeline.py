"""Stages and the end-to-end run: storage round trips, restarts and published forecasts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tillcast import __main__ as cli
from tillcast.jobs import pipeline, sql_common
from tillcast.jobs.panel import COMPLETE_MONTHS
from tillcast.operators import hierarchy, prep, validate
from tillcast.plans import end_to_end, incremental, train
from tillcast.plans.predict import predict
from tillcast.plans.prepare import prepare, read_quarantine
from tillcast.plans.train import train_bundle_tables
from tillcast.sources.bundle import load_bundle, save_bundle
from tillcast.sources.forecast_sink import write_forecast
from tillcast.sources.tables import read_sales


def _work():
    return tempfile.mkdtemp(prefix="tillcast-test-run-")


def test_panel_roundtrip_and_profile(spark, sf0001):
    assert_same(pipeline.panel_roundtrip(spark, sf0001), sf0001, sql_common.PANEL_SQL)
    assert_same(pipeline.panel_profile(spark, sf0001), sf0001, pipeline.PANEL_PROFILE_SQL)


def test_prepare_stage_quarantines_and_resumes(spark, sf0001):
    work = _work()
    sales = read_sales(spark, sf0001)
    first = spark_rows(prepare(sales, work, COMPLETE_MONTHS))
    again = spark_rows(prepare(sales, work, COMPLETE_MONTHS))  # finished steps are skipped
    assert first == again
    assert read_quarantine(spark, os.path.join(work, "checked")).count() > 0


def test_bundle_roundtrip_keeps_every_table(spark, sf0001):
    panel = prepare(read_sales(spark, sf0001), _work(), COMPLETE_MONTHS)
    path = _work()
    bundle = train_bundle_tables(panel, path, fit="level")
    copy = _work()
    save_bundle(bundle, copy)
    loaded = load_bundle(spark, copy)
    for name in ("models", "series", "membership", "nodes", "config"):
        assert spark_rows(getattr(loaded, name)) == spark_rows(getattr(bundle, name)), name
    assert loaded.levels() == ["total", "shop_id", "item_id"] and loaded.season_length() == 30
    assert_same(loaded.series.select("unique_id", "depth", "total", "shop_id", "item_id", "ds", "y"),
                sf0001, sql_common.NODE_SERIES_SQL)


def test_fixed_run_laws_and_stored_equals_memory(spark, sf0001):
    sales = read_sales(spark, sf0001)
    work = _work()
    path, rows = end_to_end.run(sales, work, fit="level", stamp="20240101_000000")
    got = spark_rows(rows.select(*pipeline.PUBLISHED_COLUMNS))
    # Rerunning on the same folder resumes every stage and returns the same rows.
    _, again = end_to_end.run(sales, work, fit="level", stamp="20240101_000000")
    assert spark_rows(again.select(*pipeline.PUBLISHED_COLUMNS)) == got
    assert os.path.basename(path) == "predictions_20240101_000000"
    # In memory: the same stages without reading stored outputs.
    from tillcast.jobs.hierarchy import LEVELS
    from tillcast.operators import ets, hierarchy, prep
    from tillcast.operators.reconcile import reconcile
    panel = prep.prepare_panel(sales, COMPLETE_MONTHS)
    series = hierarchy.aggregate_hierarchy(panel, LEVELS)
    nodes = hierarchy.hierarchy_nodes(panel, LEVELS)
    rec = reconcile(ets.forecast(ets.fit_level(series, {0: 0.1, 1: 0.2, 2: 0.3}), 30), nodes)
    leaves = hierarchy.split_ids(hierarchy.select_level(rec, nodes, "total/shop_id/item_id"), LEVELS,
                                 {"shop_id": panel.schema["shop_id"].dataType,
                                  "item_id": panel.schema["item_id"].dataType}, keep=("ds", "y_hat", "y_rec"))
    assert spark_rows(leaves.select(*pipeline.PUBLISHED_COLUMNS)) == got
    assert rows.where(F.col("y_rec") < 0).count() == 0
    per_leaf = rows.groupBy("shop_id", "item_id").agg(F.count_distinct("y_hat").alias("v"), F.count("*").alias("n"))
    assert per_leaf.where((F.col("v") != 1) | (F.col("n") != 30)).count() == 0


def test_auto_run_publishes_every_series(spark, sf0001):
    rows = pipeline.forecast_end_to_end(spark, sf0001)
    assert_same(rows.select("shop_id", "item_id").distinct(), sf0001,
                f"SELECT DISTINCT shop_id, item_id FROM ({sql_common.PANEL_SQL})")
    assert rows.count() == 30 * rows.select("shop_id", "item_id").distinct().count()
    assert rows.where(F.col("y_rec") < -1e-12).count() == 0


def test_write_forecast_refuses_a_used_stamp(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0)], "ds date, y double")
    out = _work()
    write_forecast(df, out, "20240101_000000")
    with pytest.raises(FileExistsError):
        write_forecast(df, out, "20240101_000000")


def test_train_models_have_valid_forms(spark, sf0001):
    models = pipeline.train_bundle(spark, sf0001).collect()
    for m in models:
        e, t, s = m.model.split(",")
        assert not (e == "A" and s == "M")
        assert 0 < m.alpha < 1
        assert (m.beta is None) == (t == "N") and (m.gamma is None) == (s == "N") and (m.phi is None) == (t != "Ad")


def test_incremental_refresh_equals_full_build(spark, odd):
    from tillcast.jobs.incremental import REFRESHED_PANEL_SQL, refresh_panel_incremental
    assert_same(refresh_panel_incremental(spark, odd), odd, REFRESHED_PANEL_SQL)


def test_retrain_keeps_unchanged_models(spark, sf0001):
    sales = read_sales(spark, sf0001)
    store = _work()
    panel = incremental.build_panel_store(sales, store, 24, "at_least")
    first = _work()
    train_bundle_tables(panel, first, fit="level")
    # No new rows: every node is unchanged and keeps its stored model.
    same = incremental.refresh_panel_store(sales.limit(0), store, 24, "at_least")
    second = incremental.retrain_bundle(same, first, _work(), fit="level")
    assert spark_rows(second.models) == spark_rows(load_bundle(spark, first).models)


def test_predict_reads_levels_from_config(spark, sf0001):
    panel = prepare(read_sales(spark, sf0001), _work(), 24, "at_least").withColumnRenamed("total", "root")
    panel = panel.withColumn("root", F.lit("All"))
    path = _work()
    train_bundle_tables(panel, path, levels=["root", "shop_id", "item_id"], fit="level")
    _, rows = predict(spark, path, _work(), 5)
    assert rows.columns == ["ds", "y_hat", "y_rec", "root", "shop_id", "item_id"]
    assert rows.count() == 5 * panel.select("shop_id", "item_id").distinct().count()


def test_a_stopped_write_does_not_block_the_next_run(spark, sf0001):
    work = _work()
    sales = read_sales(spark, sf0001)
    # Folders as a stopped run leaves them: some output, no marker of success.
    for part in ("prepare/checked", "prepare/panel", "bundle/series", "bundle/models/batch=0",
                 "forecasts/predictions_20240101_000000"):
        os.makedirs(os.path.join(work, part, "_temporary"))
    _, rows = end_to_end.run(sales, work, fit="level", stamp="20240101_000000")
    _, clean = end_to_end.run(sales, _work(), fit="level", stamp="20240101_000000")
    assert spark_rows(rows) == spark_rows(clean)
    # Other parameters in the same folder fail instead of returning the old results.
    with pytest.raises(ValueError, match="another folder"):
        end_to_end.run(sales, work, fit="level", season_length=7, stamp="20240101_000000")
    with pytest.raises(ValueError, match="another folder"):
        prepare(sales, os.path.join(work, "prepare"), 12, "at_least")


def test_a_stopped_refresh_loses_no_load(spark, sf0001, monkeypatch):
    sales = read_sales(spark, sf0001)
    loads = [sales.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == k) for k in range(3)]
    store = _work()
    incremental.build_panel_store(loads[0], store, 3, "at_least")
    with monkeypatch.context() as stopped:
        # The run ends after the daily table and before the panel.
        stopped.setattr(incremental.prep, "panel_from_daily", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_panel_store(loads[1], store, 3, "at_least")
    incremental.refresh_panel_store(loads[2], store, 3, "at_least")
    incremental.refresh_panel_store(loads[1], store, 3, "at_least")
    again = incremental.refresh_panel_store(loads[1], store, 3, "at_least")
    assert spark_rows(again) == spark_rows(incremental.build_panel_store(sales, _work(), 3, "at_least"))


def test_stages_never_take_old_results_for_new_input(spark, sf0001, tmp_path):
    sales = read_sales(spark, sf0001)
    feed = str(tmp_path / "daily_sales.parquet")
    sales.where("shop_id = 1").coalesce(1).write.parquet(feed)
    work = _work()
    first = prepare(read_sales(spark, str(tmp_path)), work, 3, "at_least").count()
    assert prepare(read_sales(spark, str(tmp_path)), work, 3, "at_least").count() == first
    with pytest.raises(ValueError, match="another folder"):
        prepare(read_sales(spark, str(tmp_path)).where("item_id > 5"), work, 3, "at_least")
    # The same name with other content.
    sales.coalesce(1).write.mode("overwrite").parquet(feed)
    spark.catalog.refreshByPath(feed)
    with pytest.raises(ValueError, match="another folder"):
        prepare(read_sales(spark, str(tmp_path)), work, 3, "at_least")


def test_a_large_tree_is_fitted_in_few_batches():
    assert train.batch_count(1000, cores=8) == 1
    assert train.batch_count(10_000, cores=12) == 5
    assert train.batch_count(400_000, cores=12) == train.batch_count(4_000_000, cores=12) == train.MOST_BATCHES
    assert train.batch_count(10, cores=8, batch_nodes=3) == 4


def test_a_stopped_fit_goes_on_and_new_data_refits_changed_nodes_only(spark, sf0001, monkeypatch):
    panel = prepare(read_sales(spark, sf0001), _work(), COMPLETE_MONTHS)
    fitted, fit_models = [], train.fit_models

    def counted(nodes, **rules):
        if len(fitted) == 2:
            raise KeyboardInterrupt
        fitted.append([r.unique_id for r in nodes.select("unique_id").collect()])
        return fit_models(nodes, **rules)

    path = _work()
    monkeypatch.setattr(train, "fit_models", counted)
    with pytest.raises(KeyboardInterrupt):
        train_bundle_tables(panel, path, fit="level", batch_nodes=3)
    done = {n for part in fitted for n in part}
    fitted.clear()
    monkeypatch.setattr(train, "fit_models", lambda nodes, **rules: fitted.append(nodes) or fit_models(nodes, **rules))
    bundle = train_bundle_tables(panel, path, fit="level", batch_nodes=1000)
    ids = [r.unique_id for r in bundle.models.collect()]
    assert done and len(ids) == len(set(ids)) == bundle.nodes.count()
    assert len(fitted) == 1
    # One changed day of one leaf: its own model, its shop's and the total's are fitted again.
    leaf = panel.orderBy("shop_id", "item_id", "ds").first()
    changed = F.when((F.col("shop_id") == leaf.shop_id) & (F.col("item_id") == leaf.item_id) & (F.col("ds") == leaf.ds), 50.0)
    later = panel.withColumn("y", F.coalesce(changed, "y"))
    new = incremental.retrain_bundle(later, path, _work(), fit="level")
    old = {r.unique_id: r for r in bundle.models.collect()}
    refitted = {r.unique_id for r in new.models.collect() if r != old[r.unique_id]}
    assert refitted == {"Total", f"Total/{leaf.shop_id}", f"Total/{leaf.shop_id}/{leaf.item_id}"}
    assert spark_rows(new.models) == spark_rows(train_bundle_tables(later, _work(), fit="level").models)
    # Models of other rules are not taken over.
    other = incremental.retrain_bundle(panel, path, _work(), fit="auto")
    assert other.models.where("aicc is not null").count() > 0


def test_items_first_add_up_over_their_shops(spark, sf0001):
    rows = pipeline.forecast_item_first(spark, sf0001).persist()
    leaves = rows.where("depth = 2")
    sums = leaves.groupBy("item_id", "ds").agg(F.sum("y_rec").alias("below"))
    gaps = rows.where("depth = 1").join(sums, ["item_id", "ds"])
    assert gaps.count() == rows.where("depth = 1").count() > 0
    assert gaps.where(F.abs(F.col("y_rec") - F.col("below")) > 1e-9).isEmpty()
    assert leaves.where(~F.col("unique_id").eqNullSafe(F.concat_ws("/", F.lit("Total"), "item_id", "shop_id"))).isEmpty()


def test_the_command_line_runs_on_exports(spark, sf0001, tmp_path, monkeypatch, capsys):
    read_sales(spark, sf0001).select("item_id", "shop_id", "date", "item_cnt_day", "date_block_num").write.option(
        "header", True).csv(str(tmp_path / "exports"))
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    cli.main(["run", "--csv", str(tmp_path / "exports"), "--work", str(tmp_path / "run"), "--fit", "level", "--months", "30",
              "--at-least", "--levels", "total,item_id,shop_id", "--horizon", "2", "--stamp", "20240101_000000"])
    assert "forecast rows published" in capsys.readouterr().out
    assert load_bundle(spark, str(tmp_path / "run" / "bundle")).levels() == ["total", "item_id", "shop_id"]


def test_the_whole_chain_covers_every_unit(spark, sf0001):
    rows = pipeline.forecast_whole_chain(spark, sf0001).persist()
    valid = validate.distinct_valid_sales(read_sales(spark, sf0001))
    panel = prep.whole_chain_panel(read_sales(spark, sf0001))
    units = valid.agg(F.sum(F.nanvl(F.coalesce("item_cnt_day", F.lit(0.0)), F.lit(0.0)))).first()[0]
    assert panel.agg(F.sum("y")).first()[0] == pytest.approx(units)
    got = {(r.unique_id, r.ds): r for r in rows.collect()}
    days = {d for _, d in got}
    assert len(days) == 30 and min(days) == valid.agg(F.max("ds")).first()[0] + dt.timedelta(days=1)
    shops = {r.shop_id for r in valid.select("shop_id").distinct().collect()}
    assert {r.shop_id for r in got.values() if r.depth == 1} == shops
    assert {r.leaf for r in got.values() if r.depth == 1} <= {True, False}
    for (node, day), row in got.items():
        below = [r.y_rec for (u, d), r in got.items() if d == day and u.rpartition("/")[0] == node]
        assert row.leaf == (not below) and row.y_rec >= 0
        assert row.leaf or row.y_rec == pytest.approx(sum(below), abs=1e-9)
        assert (row.item_id is None) == (row.depth < 2 or node.endswith("/rest"))


def test_months_ahead_follow_last_years_season(spark, sf0001):
    rows = pipeline.forecast_months_ahead(spark, sf0001).collect()
    series = hierarchy.aggregate_hierarchy(prep.per_month(prep.prepare_panel(read_sales(spark, sf0001), COMPLETE_MONTHS)))
    history = {}
    for r in series.orderBy("ds").collect():
        history.setdefault((r.unique_id, r.depth), []).append(r.y)
    last = series.agg(F.max("ds")).first()[0]
    want = {}
    for (node, depth), ys in history.items():
        level = sum(ys[:12]) / 12
        season = [y - level for y in ys[:12]]
        for t, y in enumerate(ys):
            e = y - level - season[t % 12]
            level, season[t % 12] = level + (0.1, 0.2, 0.3)[depth] * e, season[t % 12] + 0.05 * e
        for k in range(12):
            month = last.month + k
            want[node, dt.date(last.year + month // 12, month % 12 + 1, 1)] = level + season[(len(ys) + k) % 12]
    assert {(r.unique_id, r.month): r.y_hat for r in rows} == pytest.approx(want) and len(rows) == len(want)
    assert all(r.y_rec >= 0 for r in rows)


def test_backtest_gives_each_node_its_best_model(spark):
    # Made up for the test: a level, a season of 30 days, and a series that is the same under every model.
    values = {"flat": [10 + k % 2 for k in range(150)], "season": [50 * (k % 30 == 7) for k in range(150)], "zero": [0] * 150}
    rows = [(n, 2, dt.date(2020, 1, 1) + dt.timedelta(days=k), float(v)) for n, ys in values.items() for k, v in enumerate(ys)]
    series = spark.createDataFrame(rows, "unique_id string, depth int, ds date, y double")
    models = {r.unique_id: r for r in train.fit_models(series, "backtest").collect()}
    assert models["season"].model == "A,N,A" and models["zero"].model == "A,N,N" and models["zero"].backtest_mae == 0
    errors = []
    for back in (30, 60, 90):
        level = 10.0
        for y in values["flat"][:150 - back]:
            level += 0.3 * (y - level)
        errors += [abs(y - level) for y in values["flat"][150 - back:180 - back]]
    assert models["flat"].backtest_mae <= sum(errors) / 90 + 1e-9
    with pytest.raises(Exception, match="too short"):
        train.fit_models(series.where("ds < '2020-04-20'"), "backtest").collect()


def test_nodes_and_membership_read_stored_leaves(spark, monkeypatch):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=k) for k in range(3)]
    panel = spark.createDataFrame([("Total", s, i, d, 1.0) for s in (1, 2) for i in (7, 8) for d in days],
                                  "total string, shop_id bigint, item_id bigint, ds date, y double")
    read = []
    for name in ("hierarchy_nodes", "summing_matrix"):
        def watched(leaves, *args, _build=getattr(hierarchy, name)):
            read.extend(leaves.inputFiles())
            return _build(leaves, *args)
        monkeypatch.setattr(hierarchy, name, watched)
    bundle = train_bundle_tables(panel, _work(), fit="level")
    assert read and all("/leaves-" in file for file in read)
    assert (bundle.nodes.count(), bundle.membership.count()) == (7, 12)
