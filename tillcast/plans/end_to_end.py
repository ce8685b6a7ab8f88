"""The whole run: raw feed -> checked feed and panel -> bundle -> published forecasts.

Every stage writes its outputs under one work folder and a rerun with the same folder
continues from the last completed stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillcast.operators import ets_auto
from tillcast.operators.prep import per_month
from tillcast.plans.predict import predict
from tillcast.plans.prepare import prepare
from tillcast.plans.train import DEFAULT_LEVELS, FIXED_LEVEL_ALPHAS, train_bundle_tables
from tillcast.sources.storage import join_path, match_parameters, path_exists

# A shop's parts are its complete series and the rest of its sales.
WHOLE_CHAIN_LEVELS = ("total", "shop_id", "part")


def run(sales: DataFrame, work_dir: str, n_periods: int = 34, mode: str = "exact",
        levels: Sequence[str] = DEFAULT_LEVELS, season_length: int = 30, h: int = 30,
        fit: str = "auto", forms: Sequence[str] = ets_auto.ALL_FORMS,
        alphas: Mapping[int, float] | float = FIXED_LEVEL_ALPHAS, stamp: str | None = None,
        same_shops: DataFrame | None = None,
        keep_rest: bool = False, grain: str = "day") -> tuple[str, DataFrame]:
    """Run prepare, train and predict under ``work_dir``; returns the published folder and rows.

    ``keep_rest`` forecasts everything sold: beside its complete series, a shop's other sales
    are one more series, so the total covers every unit.
    With the ``grain`` 'month', daily units are summed per calendar month first, and
    ``season_length`` and ``h`` count months.
    """
    spark = sales.sparkSession
    panel = prepare(sales, join_path(work_dir, "prepare"), n_periods, mode, same_shops, keep_rest)
    levels = WHOLE_CHAIN_LEVELS if keep_rest else levels
    if grain == "month":
        panel = per_month(panel)
    bundle_path = join_path(work_dir, "bundle")
    train_bundle_tables(panel, bundle_path, levels, season_length, fit, forms, alphas, uneven=keep_rest, grain=grain)
    out_dir = join_path(work_dir, "forecasts")
    if stamp is not None:
        match_parameters(spark, join_path(work_dir, "runs", stamp), h=h)
    if stamp is not None and path_exists(spark, join_path(out_dir, f"predictions_{stamp}", "_SUCCESS")):
        from tillcast.plans.predict import published_schema
        from tillcast.sources.bundle import load_bundle
        from tillcast.sources.tables import read_headed_csv

        path = join_path(out_dir, f"predictions_{stamp}")
        return path, read_headed_csv(spark, path, published_schema(load_bundle(spark, bundle_path)))
    return predict(spark, bundle_path, out_dir, h, stamp)
