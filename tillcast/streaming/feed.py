"""The feed as a stream, and stream-side replay removal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.validate import classify_sales
from tillcast.sources.storage import join_path
from tillcast.sources.tables import SALES_COLUMNS, SALES_SCHEMA

CLEAN_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("ds", T.DateType()), T.StructField("arrival_day", T.DateType())])


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's Parquet files as a stream with the declared feed schema."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def classified_stream(stream: DataFrame) -> DataFrame:
    """Each streamed row with its parsed day and rejection reason (null when valid)."""
    return classify_sales(stream)


def batch_folder(out_dir: str, batch_id: int) -> str:
    return join_path(out_dir, f"batch_id={batch_id}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own folder, replacing a half-done earlier try."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(out_dir, batch_id))


def run_until_caught_up(query_builder: Callable[[], object]) -> None:
    """Start a query with an available-now trigger and wait until it has read everything."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, out_dir: str, schema: str | T.StructType, before: int | None = None,
                 keep_id: bool = False) -> DataFrame:
    """All micro-batch folders of a foreachBatch sink as one table (empty when none yet).

    With ``before``, only the batches numbered below it: a batch that is run again after a
    failure must not see its own half-written output. ``keep_id`` keeps the batch number.
    """
    try:
        rows = spark.read.parquet(out_dir)
    except Exception as err:  # no batch has committed yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before))
    return rows if keep_id else rows.drop("batch_id")


def write_unique(spark: SparkSession, landing_dir: str, clean_dir: str, checkpoint_dir: str, files_per_trigger: int | None,
                 then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append all valid rows that have landed to ``clean_dir``, each replay once, however late it lands.

    A replay carries the arrival time of its original, so a batch is compared with the stored
    rows of its own arrival days only, and no state is kept in memory. A batch that runs again
    replaces its earlier attempt. ``then`` receives the batch's new rows, read from the table.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = (batch.where(F.col("reason").isNull())
                 .select(*SALES_COLUMNS, "ds", F.to_date("received_at").alias("arrival_day")).distinct())
        days = [r[0] for r in batch.select(F.to_date("received_at")).distinct().collect()]
        stored = (read_batches(session, clean_dir, CLEAN_SCHEMA, before=batch_id)
                  .where(F.col("arrival_day").isin([d for d in days if d]) | F.col("arrival_day").isNull()))
        same = [valid[c].eqNullSafe(stored[c]) for c in SALES_COLUMNS]
        # A plain column: a folder for each day would hold tiny files, and file statistics prune as well.
        write_batch(valid.join(stored, same, "left_anti"), clean_dir, batch_id)
        if then:
            then(session.read.schema(CLEAN_SCHEMA).parquet(batch_folder(clean_dir, batch_id)).drop("arrival_day"), batch_id)

    stream = classified_stream(read_feed_stream(spark, landing_dir, files_per_trigger))
    run_until_caught_up(lambda: stream.writeStream.foreachBatch(per_batch)
                        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
