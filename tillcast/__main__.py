"""Command line for the stages, for use with spark-submit or plain python.

    python -m tillcast run --csv PATH --work DIR [--fit auto|level] [--stamp yyyyMMdd_HHmmss]
    python -m tillcast prepare --tables DIR --work DIR
    python -m tillcast train --work DIR [--fit auto|level]
    python -m tillcast predict --work DIR [--horizon 30]

``--csv`` names raw sales exports (a headed file, a folder of them or a pattern), ``--tables`` a
folder holding ``daily_sales.parquet`` instead; ``--work`` is the run folder
(on shared storage for a cluster). Every stage skips what a previous call under the same
work folder already finished.
"""

from __future__ import annotations

import argparse

from tillcast.plans import end_to_end
from tillcast.plans.predict import predict
from tillcast.plans.prepare import prepare, read_panel
from tillcast.plans.train import DEFAULT_LEVELS, train_bundle_tables
from tillcast.session import build_session
from tillcast.sources.storage import join_path
from tillcast.sources.tables import read_sales, read_sales_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__.split("\n\n")[0])
    parser.add_argument("stage", choices=["run", "prepare", "train", "predict"])
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--csv", help="raw sales exports with their own headers")
    source.add_argument("--tables", help="folder with daily_sales.parquet")
    parser.add_argument("--work", required=True, help="run folder for all stage outputs")
    parser.add_argument("--fit", choices=["auto", "level"], default="auto")
    parser.add_argument("--months", type=int, default=34, help="distinct months a complete series needs")
    parser.add_argument("--at-least", action="store_true", help="keep series with at least --months months")
    parser.add_argument("--levels", type=lambda text: text.split(","), default=list(DEFAULT_LEVELS),
                        help="the hierarchy from the root down, such as total,item_id,shop_id")
    parser.add_argument("--season", type=int, default=30)
    parser.add_argument("--horizon", type=int, default=30)
    parser.add_argument("--stamp", default=None, help="run stamp of the published folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    mode = "at_least" if args.at_least else "exact"
    if args.stage in ("run", "prepare"):
        if not (args.csv or args.tables):
            parser.error("--csv or --tables is required for this stage")
        sales = read_sales_csv(spark, args.csv) if args.csv else read_sales(spark, args.tables)
    if args.stage == "run":
        path, rows = end_to_end.run(sales, args.work, args.months, mode, args.levels,
                                    season_length=args.season, h=args.horizon, fit=args.fit, stamp=args.stamp)
        print(f"{rows.count()} forecast rows published to {path}")
    elif args.stage == "prepare":
        panel = prepare(sales, join_path(args.work, "prepare"), args.months, mode)
        print(f"panel of {panel.count()} rows in {join_path(args.work, 'prepare', 'panel')}")
    elif args.stage == "train":
        panel = read_panel(spark, join_path(args.work, "prepare", "panel"))
        bundle = train_bundle_tables(panel, join_path(args.work, "bundle"), args.levels, season_length=args.season, fit=args.fit)
        print(f"{bundle.models.count()} models in {join_path(args.work, 'bundle')}")
    else:
        path, rows = predict(spark, join_path(args.work, "bundle"), join_path(args.work, "forecasts"),
                             args.horizon, args.stamp)
        print(f"{rows.count()} forecast rows published to {path}")
    spark.stop()


if __name__ == "__main__":
    main()
