"""Predict stage: forecast every node, reconcile, keep the leaves and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillcast.operators import ets, hierarchy
from tillcast.operators.reconcile import reconcile
from tillcast.session import temporary_tables
from tillcast.sources.bundle import Bundle, load_bundle
from tillcast.sources.forecast_sink import run_stamp, write_forecast
from tillcast.sources.storage import is_complete, join_path, write_table
from tillcast.sources.tables import read_headed_csv


def reconciled_forecasts(bundle: Bundle, h: int = 30, nonnegative: bool = True) -> DataFrame:
    """Base and reconciled forecasts of every node for h days after its last day."""
    return reconcile(ets.forecast(bundle.models, h, bundle.grain()), bundle.nodes, nonnegative=nonnegative)


def leaf_forecasts(bundle: Bundle, reconciled: DataFrame) -> DataFrame:
    """Leaf rows with the node id turned back into typed level columns."""
    leaves = reconciled.join(hierarchy.leaf_nodes(bundle.nodes), "unique_id", "left_semi")
    return hierarchy.split_ids(leaves, bundle.levels(), bundle.level_types(), keep=("ds", "y_hat", "y_rec"))


def published_schema(bundle: Bundle) -> T.StructType:
    """Columns of the published forecasts: ds, y_hat, y_rec and the typed level columns."""
    types = bundle.level_types()
    return T.StructType([T.StructField("ds", T.DateType()), T.StructField("y_hat", T.DoubleType()),
                         T.StructField("y_rec", T.DoubleType())]
                        + [T.StructField(lv, types[lv]) for lv in bundle.levels()])


def predict(spark: SparkSession, bundle_path: str, out_dir: str, h: int = 30,
            stamp: str | None = None) -> tuple[str, DataFrame]:
    """Load the bundle, publish reconciled leaf forecasts under ``out_dir``.

    All nodes' forecasts are stored beside them, see :func:`node_forecasts`. Returns the
    written folder and its rows read back with their types.
    """
    bundle, stamp = load_bundle(spark, bundle_path), stamp or run_stamp()
    stored = join_path(out_dir, f"nodes_{stamp}")
    if not is_complete(spark, stored):
        with temporary_tables(spark):
            write_table(reconciled_forecasts(bundle, h), stored)
    path = write_forecast(leaf_forecasts(bundle, spark.read.parquet(stored)), out_dir, stamp)
    return path, read_headed_csv(spark, path, published_schema(bundle))


def node_forecasts(spark: SparkSession, published: str, bundle: Bundle) -> DataFrame:
    """Every node's forecasts of the run published in the folder ``published``, with depth and keys."""
    folder, _, name = published.rpartition("/")
    stored = spark.read.parquet(join_path(folder, name.replace("predictions_", "nodes_", 1)))
    return stored.join(bundle.nodes.select("unique_id", "depth", *bundle.levels()), "unique_id")
