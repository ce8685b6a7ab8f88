"""Versioned folders: a new version becomes visible only once its write has committed.

A store keeps ``v=<number>-<load>`` sub-folders, named after the load of rows that each added;
readers take the highest committed one, so the old version stays readable while the next is being
written, and a stopped write is ignored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillcast.sources.storage import _fs_path, is_complete, join_path


def number_of(version: str) -> int:
    return int(version[2:].partition("-")[0])


def load_of(version: str) -> str:
    return version.partition("-")[2]


def current_version(spark: SparkSession, store: str) -> str | None:
    """The name of the highest committed version, or None."""
    fs, hpath = _fs_path(spark, store)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return max((name for name in names if name.startswith("v=") and is_complete(spark, join_path(store, name))),
               key=number_of, default=None)


def next_version(current: str | None, load: str) -> str:
    return f"v={0 if current is None else number_of(current) + 1}-{load}"
