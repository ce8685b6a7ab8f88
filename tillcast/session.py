"""Session helpers: building a session and finding shared folders for checkpoints and runs."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tillcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts at run time and splits skewed
    join partitions; partitioned writes with few partition values (such as the checked
    feed's verdicts) keep one open file per value instead of sorting the rows first; the
    UI server stays off. On a cluster, pass the master and let the
    cluster's own configuration (including ``spark.checkpoint.dir``) apply.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``. Only a local session that names none
    gets a private folder; on a cluster that would hide tables from the executors, so it fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the Spark driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tillcast-checkpoints-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; report the folder actually used.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared checkpoint folder, for one run's outputs."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{root}/{name}" if "://" in root else os.path.join(root, name)


_temporary: list[list[str]] = []


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes in this block when it ends.

    For steps that store their results elsewhere; nothing may read the tables afterwards.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextlib.contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in this block as soon as the query ends.

    Otherwise they stay until the JVM of the Spark driver happens to collect the query's plan, so a
    job of many steps would hold the shuffles of all its steps on disk at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage in one job (a reliable RDD checkpoint would recompute the plan
    in a second job to write it), survives the loss of executors, lets later plans read
    only the columns they need, and gives the optimizer the table's real size.
    """
    path = fresh_folder(df.sparkSession, purpose)
    for paths in _temporary[-1:]:
        paths.append(path)
    with shuffle_files_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
