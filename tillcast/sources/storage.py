"""Storage steps that survive a stopped run, through the Hadoop file system API of the session."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def write_whole(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path`` and rename it to ``path`` when it is complete.

    A stopped write leaves only a folder whose name starts with an underscore, which readers
    skip. An incomplete folder already at ``path`` is set aside under such a name, not deleted.
    """
    if is_complete(spark, path):
        raise FileExistsError(f"{path} is already complete")
    parent, attempt = path.rstrip("/").rpartition("/")[0], uuid.uuid4().hex[:12]
    new = join_path(parent, f"_writing-{attempt}")
    write(new)
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        fs.rename(target, _fs_path(spark, join_path(parent, f"_stopped-{attempt}"))[1])
    if not fs.rename(_fs_path(spark, new)[1], target):
        raise OSError(f"cannot rename {new} to {path}")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a Parquet table that appears at ``path`` only as a whole."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    write_whole(df.sparkSession, path, writer.parquet)


def _plan_text(df: DataFrame) -> str:
    """The logical plan of ``df`` without the ids that Spark numbers anew in every session."""
    spark = df.sparkSession
    conf, shown = "spark.sql.debug.maxToStringFields", 1 << 20
    before = spark.conf.get(conf)
    spark.conf.set(conf, shown)
    try:
        text = df._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set(conf, before)
    return re.sub(r"#\d+L?", "", text)


def content_identity(df: DataFrame) -> str:
    """The number of rows and a sum of row hashes, whatever their order."""
    rows, hashes = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{rows}-{int(hashes or 0) % (1 << 64):016x}"


def input_identity(df: DataFrame) -> str:
    """A digest of what ``df`` reads: its steps and filters, and every file's name, size and time.

    Rows that come from no file, such as those made in a program, are hashed themselves.
    """
    files = [unquote(name) for name in df.inputFiles()]
    if files:
        # The binary source lists files without opening them unless their content is selected.
        listed = df.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
        read = content_identity(listed)
    else:
        read = content_identity(df)
    return hashlib.sha256(json.dumps([read, _plan_text(df)]).encode()).hexdigest()


def stored_parameters(spark: SparkSession, path: str) -> dict:
    """The parameters that a stage recorded at ``path``."""
    return json.loads(spark.read.text(path).first()["value"])


def match_parameters(spark: SparkSession, path: str, **parameters) -> None:
    """Record a stage's parameters at ``path``, or fail if other ones are recorded there.

    A rerun thus never takes the results of other parameters or inputs for its own.
    """
    text = json.dumps(parameters, sort_keys=True)
    if not is_complete(spark, path):
        write_whole(spark, path, spark.range(1).select(F.lit(text).alias("value")).write.text)
    stored = stored_parameters(spark, path)
    if stored != json.loads(text):
        changed = {k: stored.get(k) for k in {*stored, *parameters} if stored.get(k) != json.loads(text).get(k)}
        raise ValueError(f"{path} belongs to a run with {changed}; use another folder")
