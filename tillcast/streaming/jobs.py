"""Streaming jobs: clean-table ingestion, validation counts, complete-series tracking,
watermarked daily shop totals and the upserted daily totals table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.measures import units_or_zero
from tillcast.operators import prep
from tillcast.sources.storage import join_path
from tillcast.sources.tables import SALES_COLUMNS
from tillcast.streaming.feed import (CLEAN_SCHEMA, batch_folder, classified_stream, read_batches, read_feed_stream,
                                     run_until_caught_up, write_batch, write_unique)

COMPLETE_MONTHS = 34
# A day closes one week after it ends: rows received at or after ds + 8 days are too late.
CLOSE_AFTER_DAYS = 8


def ingest_feed(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                files_per_trigger: int | None = 1) -> None:
    """Process all files that have landed: quarantine invalid rows, append clean unique rows.

    Two queries share the source: rejected rows (every copy, with its reason) go to
    ``quarantine`` and valid rows, replays removed, with their day to ``clean``. Each has its
    own commit log, so a restart neither loses nor doubles rows.
    """
    stream = read_feed_stream(spark, landing_dir, files_per_trigger)
    rejected = classified_stream(stream).where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason")
    run_until_caught_up(lambda: (
        rejected.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", join_path(checkpoint_dir, "quarantine"))
        .trigger(availableNow=True).start(join_path(out_dir, "quarantine"))))
    write_unique(spark, landing_dir, join_path(out_dir, "clean"), join_path(checkpoint_dir, "clean"), files_per_trigger)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "clean") -> DataFrame:
    """The clean (or quarantine) table written by ``ingest_feed``."""
    if table == "clean":
        return read_batches(spark, join_path(out_dir, table), CLEAN_SCHEMA).select(*SALES_COLUMNS, "ds")
    return spark.read.parquet(join_path(out_dir, table))


def track_validation(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_trigger: int | None = 1) -> None:
    """Per micro-batch: write rejected rows to the quarantine and count rows per arrival day.

    Counts are per batch and summed on read, so no aggregation state is kept.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason"),
                        join_path(out_dir, "quarantine"), batch_id)
            day = F.to_date("received_at").alias("arrival_day")
            totals = batch.groupBy(day).agg(F.count(F.lit(1)).alias("total"))
            rejected = (batch.where(F.col("reason").isNotNull())
                        .groupBy(day, "reason").agg(F.count(F.lit(1)).alias("rejected")))
            write_batch(rejected.join(totals, "arrival_day", "left"), join_path(out_dir, "counts"), batch_id)
            write_batch(totals, join_path(out_dir, "arrivals"), batch_id)
        finally:
            batch.unpersist()

    stream = classified_stream(read_feed_stream(spark, landing_dir, files_per_trigger))
    run_until_caught_up(lambda: stream.writeStream.foreachBatch(per_batch)
                        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def validation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected rows per arrival day and reason, with all rows that arrived that day."""
    counts = read_batches(spark, join_path(out_dir, "counts"),
                          "arrival_day date, reason string, rejected bigint, total bigint")
    arrivals = read_batches(spark, join_path(out_dir, "arrivals"), "arrival_day date, total bigint")
    per_day = arrivals.groupBy("arrival_day").agg(F.sum("total").alias("total"))
    rejected = counts.groupBy("arrival_day", "reason").agg(F.sum("rejected").alias("rejected"))
    return rejected.join(per_day, "arrival_day").select("arrival_day", "reason", "rejected", "total")


def track_complete_series(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = 1) -> None:
    """Append the month sets of every batch's valid rows.

    Sets merge when they are read, so late rows and replays never count a month twice and the
    stream keeps no keys in memory.
    """
    valid = classified_stream(read_feed_stream(spark, landing_dir, files_per_trigger)).where(
        F.col("reason").isNull())
    run_until_caught_up(lambda: valid.writeStream.foreachBatch(
        lambda b, i: write_batch(prep.month_sets(b), join_path(out_dir, "months"), i))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def complete_series_status(spark: SparkSession, out_dir: str, n_periods: int = COMPLETE_MONTHS) -> DataFrame:
    """Per series seen: its distinct months so far, and whether it has all ``n_periods``."""
    sets = read_batches(spark, join_path(out_dir, "months"), "shop_id bigint, item_id bigint, span bigint, months bigint")
    return prep.count_months(sets).withColumn("complete", F.col("periods") == F.lit(n_periods))


PARTIALS_SCHEMA = ("shop_id bigint, units double, lines bigint, late_lines bigint, "
                   "max_received timestamp_ntz, ds date")


def track_daily_shop_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_trigger: int | None = 1) -> None:
    """Daily units per shop from unique valid rows, closing each day a week after it ends.

    Each batch appends its partial sums per (shop, day), partitioned by day: on-time units
    and lines, and too-late lines (received at or after day + 8 days), which never count as
    units. The feed's horizon (latest arrival so far) is logged per batch. A day closes
    once the horizon reaches day + 8 days; each batch writes the (shop, day) totals that
    closed since the previous horizon to ``closed``, and again those that it changed after they
    closed. It reads only the partials and emitted rows of those days, so a batch's work
    does not grow with the length of the stream.
    """
    partials_dir = join_path(out_dir, "partials")
    progress_dir = join_path(out_dir, "progress")
    closed_dir = join_path(out_dir, "closed")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late = F.col("received_at") >= F.to_timestamp(F.date_add("ds", CLOSE_AFTER_DAYS))
        partial = batch.groupBy("shop_id", "ds").agg(
            F.sum(F.when(~late, units_or_zero("item_cnt_day")).otherwise(0.0)).alias("units"),
            F.count(F.when(~late, 1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            F.max("received_at").alias("max_received"))
        write_batch(partial, partials_dir, batch_id, partition_by=("ds",))
        session = batch.sparkSession
        this = session.read.schema(PARTIALS_SCHEMA).parquet(batch_folder(partials_dir, batch_id))
        seen = this.agg(F.max("max_received")).first()[0]
        previous = read_batches(session, progress_dir, "horizon timestamp_ntz", before=batch_id).agg(
            F.max("horizon")).first()[0]
        known = [h for h in (seen, previous) if h is not None]
        if not known:
            return
        horizon = max(known)
        # Days that close now, and days this batch touched whose closing time has passed.
        closes = F.to_timestamp(F.date_add("ds", CLOSE_AFTER_DAYS))
        newly = closes <= F.lit(horizon)
        if previous is not None:
            newly = newly & (closes > F.lit(previous))
        touched = [r["ds"] for r in this.where(closes <= F.lit(horizon)).select("ds").distinct().collect()]
        wanted = newly | F.col("ds").isin(touched) if touched else newly
        partials = read_batches(session, partials_dir, PARTIALS_SCHEMA, before=batch_id + 1).where(wanted)
        emitted = _latest_closed(session, closed_dir, before=batch_id).where(wanted)
        totals = partials.groupBy("shop_id", "ds").agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
        fresh = totals.join(emitted, ["shop_id", "ds", "units", "lines"], "left_anti")
        write_batch(fresh.select("shop_id", "units", "lines", "ds"), closed_dir, batch_id, partition_by=("ds",))
        # Logged last: a batch that fails before this point is redone from its start.
        write_batch(session.createDataFrame([(horizon,)], "horizon timestamp_ntz"), progress_dir, batch_id)

    write_unique(spark, landing_dir, join_path(out_dir, "clean"), checkpoint_dir, files_per_trigger, per_batch)


def _latest_closed(spark: SparkSession, closed_dir: str, before: int | None = None) -> DataFrame:
    """The closed days as last emitted: a file that lands after its day has closed corrects it."""
    rows = read_batches(spark, closed_dir, "shop_id bigint, units double, lines bigint, ds date, batch_id int", before, keep_id=True)
    return (rows.groupBy("shop_id", "ds").agg(F.max_by(F.struct("units", "lines"), "batch_id").alias("last"))
            .select("shop_id", "ds", "last.units", "last.lines"))


def daily_shop_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Units, on-time lines and too-late lines per shop and day over everything streamed."""
    partials = read_batches(spark, join_path(out_dir, "partials"), PARTIALS_SCHEMA)
    return partials.groupBy("shop_id", "ds").agg(
        F.sum("units").alias("units"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"))


def closed_daily_shop_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days emitted so far as closed, with their final units and lines."""
    return _latest_closed(spark, join_path(out_dir, "closed"))


TOTALS_KEYS = ["shop_id", "item_id", "ds"]
TOTALS_SCHEMA = ("shop_id bigint, item_id bigint, ds date, units double, lines bigint, last_received_at timestamp_ntz, "
                 "month string, batch_id int")


def _current_months(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The rows of every month as the latest batch that touched it left them."""
    rows = read_batches(spark, join_path(table_dir, "totals"), TOTALS_SCHEMA, before, keep_id=True)
    latest = rows.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["month", "batch_id"], "left_semi")


def upsert_daily_totals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = 1) -> None:
    """Merge each batch of unique valid rows into a totals table with one row per (shop, item, day).

    A batch rewrites the months that its rows belong to: it merges their current rows with its
    own and stores them under its number. A late row therefore updates its key's row, a batch
    that runs again replaces what it wrote, and readers see every month as a whole.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.groupBy(*TOTALS_KEYS).agg(
            F.sum(units_or_zero("item_cnt_day")).alias("units"), F.count(F.lit(1)).alias("lines"),
            F.max("received_at").alias("last_received_at")).withColumn("month", F.date_format("ds", "yyyy-MM"))
        current = _current_months(session, table_dir, before=batch_id).drop("batch_id").join(new.select("month").distinct(), "month", "left_semi")
        merged = current.unionByName(new).groupBy(*TOTALS_KEYS, "month").agg(
            F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.max("last_received_at").alias("last_received_at"))
        write_batch(merged, join_path(table_dir, "totals"), batch_id)

    write_unique(spark, landing_dir, join_path(table_dir, "clean"), checkpoint_dir, files_per_trigger, per_batch)


def daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals table: one row per (shop, item, day)."""
    return _current_months(spark, table_dir).select(*TOTALS_KEYS, "units", "lines", "last_received_at")
