"""Prepare stage: check the feed once, then build and store the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators import prep
from tillcast.operators.validate import classify_sales
from tillcast.session import temporary_tables
from tillcast.sources.storage import input_identity, is_complete, join_path, match_parameters, write_table

VALID = "valid"


def write_checked_feed(sales: DataFrame, path: str) -> None:
    """One pass over the feed into a table partitioned by ``verdict``.

    ``verdict=valid`` holds the clean rows with their parsed day; every other partition
    is a quarantine named by its rejection reason. Readers prune to the partition they
    need, so the feed is scanned and written once for both.
    """
    checked = classify_sales(sales)
    write_table(checked.select(*[c for c in checked.columns if c != "reason"],
                               F.coalesce("reason", F.lit(VALID)).alias("verdict")), path, "verdict")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a checked feed table (one partition read)."""
    return spark.read.parquet(path).where(F.col("verdict") == F.lit(VALID)).drop("verdict", "unreadable")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows of a checked feed table, with ``reason``."""
    bad = spark.read.parquet(path).where(F.col("verdict") != F.lit(VALID))
    return bad.select(*[c for c in bad.columns if c not in ("ds", "verdict")], F.col("verdict").alias("reason"))


def panel_schema(key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(k, t) for k, t in key_types.items()]
                        + [T.StructField("ds", T.DateType()), T.StructField("y", T.DoubleType()),
                           T.StructField("total", T.StringType())])


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """A stored panel with its types (day as a date, y as a double)."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in df.columns if c not in ("ds", "y", "total")],
                     F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"),
                     F.col("total").cast("string").alias("total"))


def prepare(sales: DataFrame, work_dir: str, n_periods: int = 34, mode: str = "exact",
            same_shops: DataFrame | None = None, keep_rest: bool = False) -> DataFrame:
    """Check the feed and build the panel under ``work_dir``; finished steps are not redone.

    ``keep_rest`` builds the panel of everything sold instead of the complete series alone.

    Writes ``checked`` (clean rows and quarantine) and ``panel``; returns the panel as
    read back from storage. Fails if ``work_dir`` holds the results of other files, of files
    changed since, of other filters or of another month rule.
    """
    spark = sales.sparkSession
    if keep_rest and same_shops is not None:
        raise ValueError("the panel of the whole chain can't merge shops")
    merged = {} if same_shops is None else {"same_shops": input_identity(same_shops)}
    if keep_rest:
        merged["keep_rest"] = True
    match_parameters(spark, join_path(work_dir, "parameters"), n_periods=n_periods, mode=mode,
                     sales=input_identity(sales), **merged)
    checked = join_path(work_dir, "checked")
    panel_path = join_path(work_dir, "panel")
    if not is_complete(spark, checked):
        write_checked_feed(sales, checked)
    if not is_complete(spark, panel_path):
        with temporary_tables(spark):
            clean = read_clean(spark, checked)
            write_table(prep.whole_chain_panel(clean, n_periods, mode) if keep_rest
                        else prep.prepare_panel(clean, n_periods, mode, same_shops=same_shops), panel_path)
    return read_panel(spark, panel_path)
