"""The model bundle as five Parquet tables: models, series, membership, nodes and config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.ets import MODEL_COLUMNS, MODEL_SCHEMA
from tillcast.sources.storage import is_complete, join_path, path_exists, write_table

BUNDLE_TABLES = ("models", "series", "membership", "nodes", "config")

CONFIG_SCHEMA = T.StructType([
    T.StructField("levels", T.ArrayType(T.StringType())),
    T.StructField("level_types", T.ArrayType(T.StringType())),
    T.StructField("season_length", T.IntegerType()),
    T.StructField("grain", T.StringType()),
])


@dataclass
class Bundle:
    models: DataFrame
    series: DataFrame | None
    membership: DataFrame
    nodes: DataFrame
    config: DataFrame

    def levels(self) -> list[str]:
        return list(self.config.first()["levels"])

    def level_types(self) -> dict[str, T.DataType]:
        row = self.config.first()
        return {lv: T._parse_datatype_string(tp) for lv, tp in zip(row["levels"], row["level_types"])}

    def season_length(self) -> int:
        return int(self.config.first()["season_length"])

    def grain(self) -> str:
        """What one step of the series is: a day or a month."""
        return self.config.first()["grain"] or "day"


def config_frame(spark: SparkSession, levels: list[str], types: dict[str, T.DataType],
                 season_length: int, grain: str = "day") -> DataFrame:
    return spark.createDataFrame(
        [(list(levels), [types[lv].simpleString() for lv in levels], int(season_length), grain)], CONFIG_SCHEMA)


def save_bundle(bundle: Bundle, path: str) -> None:
    """Write the five tables under ``path``; the node series are partitioned by depth.

    A table whose write already committed is left alone, so an interrupted save resumes.
    """
    spark = bundle.models.sparkSession
    for name in BUNDLE_TABLES:
        target = join_path(path, name)
        if not is_complete(spark, target):
            write_table(getattr(bundle, name), target, "depth" if name == "series" else None)


def series_schema(levels: list[str], types: dict[str, T.DataType]) -> T.StructType:
    """Schema of the stored node series, ``depth`` being its partition column."""
    return T.StructType([T.StructField("unique_id", T.StringType())]
                        + [T.StructField(lv, types[lv]) for lv in levels]
                        + [T.StructField("ds", T.DateType()), T.StructField("y", T.DoubleType()),
                           T.StructField("depth", T.IntegerType())])


def nodes_schema(levels: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField("level", T.StringType()), T.StructField("depth", T.IntegerType()),
                         T.StructField("unique_id", T.StringType()), T.StructField("parent_id", T.StringType())]
                        + [T.StructField(lv, types[lv]) for lv in levels])


MEMBERSHIP_SCHEMA = T.StructType([T.StructField("unique_id", T.StringType()),
                                  T.StructField("leaf_id", T.StringType())])


def read_series(spark: SparkSession, path: str, levels: list[str], types: dict[str, T.DataType]) -> DataFrame:
    """Stored node series with their declared types; an empty table reads as empty."""
    return spark.read.schema(series_schema(levels, types)).parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Stored model rows (any number of batch folders), with the model schema."""
    schema = T.StructType(MODEL_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    raw = spark.read.schema(schema).parquet(path)
    return raw.select(*[F.col(f.name) for f in MODEL_SCHEMA.fields])


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read the five tables back with their types; levels and key types come from config.

    ``series`` is None in a bundle whose node series are stored elsewhere.
    """
    config = spark.read.schema(CONFIG_SCHEMA).parquet(join_path(path, "config"))
    row = config.first()
    levels = list(row["levels"])
    types = {lv: T._parse_datatype_string(tp) for lv, tp in zip(levels, row["level_types"])}
    series = None
    if path_exists(spark, join_path(path, "series")):
        series = read_series(spark, join_path(path, "series"), levels, types).select("unique_id", "depth", *levels, "ds", "y")
    nodes = spark.read.schema(nodes_schema(levels, types)).parquet(join_path(path, "nodes"))
    return Bundle(models=load_models(spark, join_path(path, "models")).select(*MODEL_COLUMNS),
                  series=series,
                  membership=spark.read.schema(MEMBERSHIP_SCHEMA).parquet(join_path(path, "membership")),
                  nodes=nodes, config=config)
