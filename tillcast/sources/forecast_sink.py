"""Publishing forecasts as a run-stamped folder of headed CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tillcast.sources.storage import is_complete, join_path, write_whole


def run_stamp(now: dt.datetime | None = None) -> str:
    """The run stamp, local time as yyyyMMdd_HHmmss; take it once per run."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def write_forecast(df: DataFrame, out_dir: str, stamp: str | None = None) -> str:
    """Write ``df`` with a header into ``<out_dir>/predictions_<stamp>`` and return that path.

    Writing twice with the same stamp fails instead of mixing two runs in one folder.
    """
    stamp = stamp or run_stamp()
    path = join_path(out_dir, f"predictions_{stamp}")
    if is_complete(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists; a run stamp names one run only")
    write_whole(df.sparkSession, path, df.write.option("header", True).csv)
    return path
