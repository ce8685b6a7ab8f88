"""Feed checks and panel preparation, against DuckDB statements and small hand-made cases."""

import datetime as dt
import gzip
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tillcast.jobs import feed_profile, panel
from tillcast.operators import prep, profile, validate
from tillcast.sources.tables import SALES_CSV_SCHEMA, SALES_SCHEMA, SHOP_SCHEMA, read_headed_csv, read_sales_csv

SQL_CASES = [
    (panel.validate_sales, panel.REJECTED_ROWS_SQL),
    (panel.dedupe_sales_replays, panel.ROW_COPIES_SQL),
    (panel.parse_dates, panel.PARSED_DAYS_SQL),
    (panel.select_target, panel.TARGET_SQL),
    (panel.complete_series, panel.COMPLETE_SERIES_SQL),
    (panel.complete_series_at_least, panel.SERIES_AT_LEAST_24_SQL),
    (panel.keep_series, panel.KEPT_ROWS_SQL),
    (panel.fill_gaps, panel.FILLED_SQL),
    (panel.prepare_panel, panel.PANEL_SQL),
    (feed_profile.block_date_mismatch, feed_profile.BLOCK_MISMATCH_SQL),
    (feed_profile.duplicate_day_keys, feed_profile.DUPLICATE_DAYS_SQL),
    (feed_profile.orphan_sales_items, feed_profile.ORPHAN_ITEMS_SQL),
    (feed_profile.returns_by_shop_month, feed_profile.RETURNS_SQL),
    (feed_profile.late_arrivals, feed_profile.LATE_ARRIVALS_SQL),
    (feed_profile.kept_units_share, feed_profile.KEPT_SHARE_SQL),
    (feed_profile.series_coverage, feed_profile.COVERAGE_SQL),
    (feed_profile.period_count_histogram, feed_profile.PERIOD_HISTOGRAM_SQL),
    (feed_profile.monthly_item_counts, feed_profile.MONTHLY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_jobs_match_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


T0 = dt.datetime(2013, 2, 3, 10, 0, 0)


def _row(date, block, shop, item, cnt, price=10.0, at=T0):
    return (date, block, shop, item, price, cnt, at)


def test_rejection_reasons_and_first_reason_wins(spark):
    rows = [_row("05.03.2014", 14, 1, 1, 1.0), _row("5.3.2014", 14, 1, 1, 1.0),
            _row("31.02.2014", 13, 1, 1, 1.0), _row("2014-03-05", 14, None, 1, 1.0),
            _row("", 14, 1, 1, 1.0), _row("01.01.13", 0, 1, 1, 1.0), _row(" 1.1.2013", 0, 1, 1, 1.0),
            _row("01.01.2013", 0, None, None, 1.0), _row("01.01.2013", 0, 2, None, float("nan"))]
    got = sorted((r.date, r.reason) for r in validate.rejected_sales(_sales(spark, rows)).collect())
    assert got == sorted([("31.02.2014", "bad_date"), ("2014-03-05", "bad_date"), ("", "bad_date"),
                          ("01.01.13", "bad_date"), (" 1.1.2013", "bad_date"),
                          ("01.01.2013", "null_shop"), ("01.01.2013", "null_item")])


def test_replays_collapse_but_receipts_stay(spark):
    rows = [_row("01.01.2013", 0, 1, 1, 1.0), _row("01.01.2013", 0, 1, 1, 1.0),
            _row("01.01.2013", 0, 1, 1, 1.0, price=12.0), _row("1.1.2013", 0, 1, 1, 1.0),
            _row("01.01.2013", 0, 1, 1, float("nan")), _row("01.01.2013", 0, 1, 1, float("nan"))]
    copies = sorted((r.date, r.item_price, str(r.item_cnt_day), r.copies)
                    for r in validate.count_copies(_sales(spark, rows)).collect())
    assert copies == [("01.01.2013", 10.0, "1.0", 2), ("01.01.2013", 10.0, "nan", 2),
                      ("01.01.2013", 12.0, "1.0", 1), ("1.1.2013", 10.0, "1.0", 1)]


# The small case: series (2, 20) has one month and must not widen the calendar or come back.
SMALL = [("29.01.2013", 0, 2, 20, 9.0), ("30.01.2013", 0, 1, 10, 2.0), ("02.02.2013", 1, 1, 10, 1.0),
         ("31.01.2013", 0, 1, 20, 3.0), ("01.02.2013", 1, 1, 20, -1.0), ("31.01.2013", 0, 2, 10, 4.0),
         ("2.2.2013", 1, 2, 10, 0.0)]


def _small(spark, extra=()):
    rows = [_row(d, b, s, i, c, at=T0 + dt.timedelta(minutes=k)) for k, (d, b, s, i, c) in enumerate(SMALL)]
    return _sales(spark, rows + list(extra))


def test_small_panel_with_two_periods(spark):
    got = {(r.shop_id, r.item_id, r.ds): r.y for r in prep.prepare_panel(_small(spark), 2).collect()}
    days = [dt.date(2013, 1, 30) + dt.timedelta(days=k) for k in range(4)]
    want = {(1, 10): [2, 0, 0, 1], (1, 20): [0, 3, -1, 0], (2, 10): [0, 4, 0, 0]}
    assert got == {(s, i, d): float(v) for (s, i), vs in want.items() for d, v in zip(days, vs)}


def test_panel_ignores_bad_rows_and_counts_replays_once(spark):
    extra = [_row("30.01.2013", 0, 1, 10, 2.0, at=T0 + dt.timedelta(minutes=1)),  # a replay of (1, 10)
             _row("30.01.2013", 0, 1, 10, 5.0, at=T0 + dt.timedelta(hours=5)),   # a second receipt
             _row("31.02.2013", 1, 1, 10, 7.0), _row("31.01.2013", 0, None, 10, 7.0),
             _row("31.01.2013", 0, 1, 10, float("nan"), at=T0 + dt.timedelta(hours=6)),
             _row("31.01.2013", 0, 1, 10, None, at=T0 + dt.timedelta(hours=7))]
    base = _small(spark)
    replayed = base.unionByName(spark.createDataFrame([tuple(r) for r in base.where("shop_id = 1").collect()],
                                                      SALES_SCHEMA))
    sales = replayed.unionByName(_sales(spark, extra))
    got = {(r.shop_id, r.item_id, r.ds): r.y for r in prep.prepare_panel(sales, 2).collect()}
    assert got[(1, 10, dt.date(2013, 1, 30))] == 7.0
    assert got[(1, 10, dt.date(2013, 1, 31))] == 0.0
    assert got[(1, 20, dt.date(2013, 1, 31))] == 3.0
    assert len(got) == 12


def test_exact_and_at_least_modes(spark):
    extra = [_row("01.03.2013", 2, 1, 10, 1.0)]
    rows = prep.complete_series(validate.valid_sales(_small(spark, extra)), 2, "exact").collect()
    assert sorted((r.shop_id, r.item_id) for r in rows) == [(1, 20), (2, 10)]
    rows = prep.complete_series(validate.valid_sales(_small(spark, extra)), 2, "at_least", with_counts=True)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 10, 3), (1, 20, 2), (2, 10, 2)]


def test_no_complete_series_gives_an_empty_panel(spark):
    panel_df = prep.prepare_panel(_small(spark), 5)
    assert panel_df.count() == 0
    assert panel_df.columns == ["shop_id", "item_id", "ds", "y", "total"]


def test_panel_law_rows_and_units(spark, sf0001):
    p = panel.prepare_panel(spark, sf0001)
    stats = p.agg(F.count_distinct("shop_id", "item_id").alias("s"), F.count_distinct("ds").alias("d"),
                  F.count(F.lit(1)).alias("n"), F.sum("y").alias("u")).first()
    assert stats["n"] == stats["s"] * stats["d"]
    kept = panel.keep_series(spark, sf0001)
    units = validate.drop_replays(kept).agg(
        F.sum(F.when(F.isnan("item_cnt_day") | F.col("item_cnt_day").isNull(), 0.0)
              .otherwise(F.col("item_cnt_day")))).first()[0]
    assert math.isclose(stats["u"], units, rel_tol=1e-12, abs_tol=1e-9)


def test_select_target_accepts_any_number_of_keys(spark):
    df = validate.valid_sales(_small(spark)).withColumn("region", F.lit("north"))
    out = prep.select_target(df, keys=("region", "shop_id", "item_id"))
    assert out.columns == ["region", "shop_id", "item_id", "ds", "y"]
    assert out.count() == len(SMALL)
    assert spark_rows(prep.select_target(df, keys=("shop_id",))) == spark_rows(
        df.select("shop_id", "ds", F.col("item_cnt_day").alias("y")))


def test_a_csv_table_with_mixed_headers_or_bad_numbers_fails(spark, tmp_path):
    good = "date,date_block_num,shop_id,item_id,item_cnt_day\n01.01.2013,0,5,7,1\n"
    for name, second in (("order", "item_id,shop_id,date,date_block_num,item_cnt_day\n7,5,02.01.2013,0,1\n"),
                         ("number", "date,date_block_num,shop_id,item_id,item_cnt_day\n02.01.2013,0,5x,7,1\n")):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "a.csv").write_text(good)
        assert read_headed_csv(spark, str(folder), SALES_CSV_SCHEMA).collect()[0]["shop_id"] == 5
        (folder / "b.csv").write_text(second)
        with pytest.raises(Exception, match="header|not bigint"):
            read_headed_csv(spark, str(folder), SALES_CSV_SCHEMA).collect()


def test_sales_exports_bind_each_file_by_its_own_header(spark, tmp_path):
    # Made up for the test, with values and lines damaged on purpose.
    (tmp_path / "a.csv").write_text("date,date_block_num,shop_id,item_id,item_cnt_day\n01.01.2013,0,5,7,1\n01.01.2013,0,5,7,1\n")
    (tmp_path / "b.csv").write_text('\ufeffitem_id,note,Shop_ID,"date",item_cnt_day,date_block_num\n8,"a, b",5,02.01.2013,NaN,0\n'
                                    "8,,5x,03.01.2013,2,0\n8,,5\n9,,,2013-01-04,y,0\n8,,5,\"\",,\n")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as packed:
        packed.write("shop_id,item_id,date,date_block_num,item_cnt_day\n6,7,05.01.2013,0,-1\n")
    (tmp_path / "d.csv").write_text("")
    rows = read_sales_csv(spark, str(tmp_path))
    got = spark_rows(rows.select("date", "shop_id", "item_id", "item_cnt_day", "unreadable"))
    assert sorted(map(str, got)) == sorted(map(str, [
        ("01.01.2013", 5, 7, 1.0, None), ("01.01.2013", 5, 7, 1.0, None), ("02.01.2013", 5, 8, "NaN", None), ("05.01.2013", 6, 7, -1.0, None),
        ("03.01.2013", None, 8, 2.0, "shop_id: 5x"), (None, 5, 8, None, "line: 8,,5"),
        ("2013-01-04", None, 9, None, "item_cnt_day: y"), ("", 5, 8, None, None)]))
    reasons = sorted((r.item_id, r.reason) for r in validate.classify_sales(rows).where("reason is not null").collect())
    assert reasons == [(8, "bad_date"), (8, "bad_date"), (8, "unreadable"), (9, "bad_date")]
    # Without arrival times equal lines are separate receipts.
    assert validate.distinct_valid_sales(rows).where("shop_id = 5 and item_id = 7").count() == 2
    (tmp_path / "e.csv").write_text("shop_id,item_id,date\n1,2,01.01.2013\n")
    with pytest.raises(ValueError, match="e.csv lacks.*item_cnt_day"):
        read_sales_csv(spark, str(tmp_path))


def test_month_numbers_of_any_size_count_exactly(spark):
    months = [-70, -1, -1, 0, 63, 64, 64, 1000, None]
    rows = [_row("01.01.2013", m, 1, 10, 1.0, at=T0 + dt.timedelta(hours=k)) for k, m in enumerate(months)]
    assert prep.complete_series(_sales(spark, rows), 6, with_counts=True).first().periods == 6
    panel_df = prep.prepare_panel(_sales(spark, rows), 6)
    assert [tuple(r) for r in panel_df.collect()] == [(1, 10, dt.date(2013, 1, 1), 9.0, "Total")]


def test_shops_with_several_ids_share_one_history(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(panel.merge_shop_histories(spark, folder), folder, panel.MERGED_PANEL_SQL)
    names = [(1, " "), (2, ""), (3, "A  b"), (4, "a B "), (5, "c")]
    shops = spark.createDataFrame([(i, n, None, None) for i, n in names], SHOP_SCHEMA)
    assert sorted(map(tuple, profile.main_shop_ids(shops).collect())) == [(3, 3), (4, 3)]


def test_a_checked_feed_is_not_parsed_again(spark):
    checked = spark.createDataFrame([], validate.classify_sales(spark.createDataFrame([], SALES_SCHEMA)).drop("reason").schema)
    plan = validate.distinct_valid_sales(checked)._jdf.queryExecution().analyzed().toString()
    assert "RLIKE" not in plan and "ds" in plan


def test_days_are_those_of_the_calendar(spark):
    texts = spark.sql("""SELECT concat_ws('.', d, m, y) AS date FROM (SELECT explode(sequence(0, 32)) AS d), (SELECT explode(sequence(0, 13)) AS m),
                         (SELECT explode(array('1582', '1900', '2000', '2014', '2016')) AS y)""")
    for text, day in [tuple(r) for r in texts.select("date", prep.parse_day_month_year("date")).collect()]:
        d, m, y = map(int, text.split("."))
        try:
            assert day == dt.date(y, m, d), text
        except ValueError:
            assert day is None, text
