"""Tables kept in parts, such as months, of which only changed ones are written again.

``manifest`` versions list every part with a digest of what it was made from and the load that
holds its rows. A new version appears as a whole once all its rows are stored, so readers see the
old table until then, and a stopped update is repeated from where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import materialize
from tillcast.sources.storage import content_identity, is_complete, join_path, write_table
from tillcast.sources.versions import current_version, next_version

MANIFEST = "part string, digest string, load string"


def part_digests(rows: DataFrame, part: Column) -> DataFrame:
    """(part, digest) of the content of every part, whatever the order of its rows."""
    hashed = rows.select(part.cast("string").alias("part"), F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("hash"))
    return hashed.groupBy("part").agg(F.concat_ws("-", F.count(F.lit(1)), F.sum("hash")).alias("digest"))


def _manifest(spark: SparkSession, store: str) -> DataFrame:
    version = current_version(spark, join_path(store, "manifest"))
    return spark.read.schema(MANIFEST).parquet(join_path(store, "manifest", version)) if version else spark.createDataFrame([], MANIFEST)


def replace_parts(store: str, digests: DataFrame, rows_of: Callable[[DataFrame], DataFrame], whole: bool = False) -> bool:
    """Store the parts in ``digests`` (part, digest) that are new or changed; True if there were any.

    ``rows_of`` gets the changed parts and returns their rows with the column ``part``. Other
    parts stay, or go if ``digests`` describes the ``whole`` table.
    """
    spark = digests.sparkSession
    known, digests = _manifest(spark, store), materialize(digests, "part-digests")
    changed = digests.join(known, (digests["part"].eqNullSafe(known["part"])) & (digests["digest"] == known["digest"]), "left_anti")
    stale = known.join(digests, known["part"].eqNullSafe(digests["part"]), "left_anti") if whole else known.limit(0)
    if changed.isEmpty() and stale.isEmpty():
        return False
    load = content_identity(changed)
    if not changed.isEmpty() and not is_complete(spark, join_path(store, "rows", f"load={load}")):
        write_table(rows_of(changed.select("part")), join_path(store, "rows", f"load={load}"))
    gone = changed.select("part").unionByName(stale.select("part"))
    kept = known.join(gone, known["part"].eqNullSafe(gone["part"]), "left_anti")
    version = next_version(current_version(spark, join_path(store, "manifest")), load)
    write_table(kept.unionByName(changed.withColumn("load", F.lit(load))).coalesce(1), join_path(store, "manifest", version))
    return True


def read_parts(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of all parts."""
    manifest = _manifest(spark, store).select(F.col("part").alias("_part"), F.col("load").alias("_load"))
    rows = spark.read.parquet(join_path(store, "rows"))
    return rows.join(manifest, rows["part"].eqNullSafe(manifest["_part"]) & (rows["load"] == manifest["_load"]), "left_semi").drop("part", "load")
