"""Laws of the selection report and of the run over shorter histories, and days that do not exist."""

from pyspark.sql import functions as F

from tillcast.functions.dates import parse_day_month_year
from tillcast.jobs import evaluation, pipeline


def test_selection_report_agrees_with_the_fixed_holdout(spark, sf001):
    fixed = {r.depth: r for r in evaluation.holdout_accuracy(spark, sf001).groupBy("depth").agg(
        F.count(F.lit(1)).alias("nodes"), F.avg("mae_base").alias("base"), F.avg("mae_rec").alias("rec")).collect()}
    report = evaluation.holdout_accuracy_auto(spark, sf001).collect()
    assert {r.depth for r in report} == set(fixed)
    for r in report:
        assert (r.nodes, round(r.mae_fixed, 6), round(r.mae_rec_fixed, 6)) == (
            fixed[r.depth].nodes, round(fixed[r.depth].base, 6), round(fixed[r.depth].rec, 6))
        assert 0 <= r.auto_wins <= r.nodes and r.mae_auto >= 0 and r.mae_rec_auto >= 0


def test_shorter_histories_are_forecast_for_every_node(spark, sf0001):
    rows = pipeline.forecast_end_to_end_at_least(spark, sf0001).cache()
    totals = {r.ds: r.y for r in rows.where("depth = 0").select("ds", F.col("y_rec").alias("y")).collect()}
    leaves = {r.ds: r.y for r in rows.where("depth = 2").groupBy("ds").agg(F.sum("y_rec").alias("y")).collect()}
    assert len(totals) == 30 and all(abs(totals[d] - leaves[d]) < 1e-6 for d in totals)
    assert rows.where("y_rec < 0").count() == 0 and rows.count() == 30 * rows.select("unique_id").distinct().count()


def test_the_year_zero_is_no_day(spark):
    days = spark.createDataFrame([("05.03.0000",), ("5.3.2014",)], "t string").select(parse_day_month_year("t").alias("d")).collect()
    assert days[0].d is None and days[1].d.year == 2014
