"""Forecasts that follow a feed whose past months are delivered again with corrections.

Everything is kept in parts, and a part is made again only when the content behind it has changed:
daily units per delivered month, node series per calendar month, and models per node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import hierarchy, prep
from tillcast.operators.validate import classify_sales, distinct_valid_sales
from tillcast.plans.predict import predict
from tillcast.plans.prepare import read_panel
from tillcast.plans.train import DEFAULT_LEVELS, FIXED_LEVEL_ALPHAS, train_bundle_tables
from tillcast.session import temporary_tables
from tillcast.sources.parts import part_digests, read_parts, replace_parts
from tillcast.sources.storage import is_complete, join_path, write_table
from tillcast.sources.versions import current_version


def take_delivery(sales: DataFrame, store: str) -> bool:
    """Store the months that ``sales`` delivers, replacing all earlier rows of those months.

    Months are compared by content, so a corrected file is noticed under its old name and the
    same rows delivered again change nothing. Keeps the quarantine and the daily units of every
    month; returns whether anything changed.
    """
    month = F.col("date_block_num")

    def rows_of(changed: DataFrame) -> DataFrame:
        return sales.join(changed, month.cast("string").eqNullSafe(changed["part"]), "left_semi")

    digests = part_digests(sales, month)
    replace_parts(join_path(store, "quarantine"), digests,
                  lambda changed: classify_sales(rows_of(changed)).where("reason is not null").withColumn("part", month.cast("string")))

    def units_of(changed: DataFrame) -> DataFrame:
        # A replay has the month number of its original, so copies never lie in different parts.
        units = prep.daily_units(distinct_valid_sales(rows_of(changed)), ("date_block_num", *prep.SERIES_KEYS))
        return units.withColumn("part", month.cast("string")).drop("date_block_num")

    return replace_parts(join_path(store, "daily"), digests, units_of)


def refresh_forecasts(sales: DataFrame, store: str, n_periods: int = 34, mode: str = "exact", h: int = 30,
                      levels: Sequence[str] = DEFAULT_LEVELS, season_length: int = 30, fit: str = "auto",
                      alphas: Mapping[int, float] | float = FIXED_LEVEL_ALPHAS, stamp: str | None = None) -> tuple[str, DataFrame]:
    """Take a delivery of whole months and publish the forecasts that follow from all months.

    The result equals a run from scratch on the corrected feed. Only changed calendar months of
    the node series are summed again, and only nodes whose series changed are fitted again.
    Returns the published folder and its rows.
    """
    spark = sales.sparkSession
    with temporary_tables(spark):
        take_delivery(sales, store)
        version = current_version(spark, join_path(store, "daily", "manifest"))
        panel_path = join_path(store, "panel", version)
        if not is_complete(spark, panel_path):
            write_table(prep.panel_from_daily(read_parts(spark, join_path(store, "daily")), n_periods, mode), panel_path)
        panel, month = read_panel(spark, panel_path), F.trunc("ds", "month").cast("string")

        def series_of(changed: DataFrame) -> DataFrame:
            days = panel.join(changed, month == changed["part"], "left_semi")
            return hierarchy.aggregate_hierarchy(days, levels, leaves_unique=True).withColumn("part", month)

        replace_parts(join_path(store, "series"), part_digests(panel, month), series_of, whole=True)
    bundles = join_path(store, "bundles")
    earlier = current_version(spark, join_path(store, "trained"))
    bundle_path = join_path(bundles, version)
    train_bundle_tables(panel, bundle_path, levels, season_length, fit, alphas=alphas,
                        old_bundle_path=join_path(bundles, earlier) if earlier and earlier != version else None,
                        series=read_parts(spark, join_path(store, "series")))
    if earlier != version:
        write_table(spark.range(1), join_path(store, "trained", version))
    return predict(spark, bundle_path, join_path(store, "forecasts"), h, stamp)
