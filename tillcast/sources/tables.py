"""Typed reads of Parquet tables and of headed CSV folders bound by column name."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

SHOP_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])
ITEM_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category_id", T.LongType()),
])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("item_category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_group", T.StringType()),
])
SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "shop_directory": SHOP_SCHEMA,
    "item_catalog": ITEM_SCHEMA,
    "item_categories": CATEGORY_SCHEMA,
}


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, dropping the rest.

    Fails when a declared column is missing, whatever the column order of the source, and
    when a value cannot be read as its declared type.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{source} lacks required columns {missing}; it has {df.columns}")
    cols = []
    for f in schema.fields:
        src = F.col(f"`{present[f.name.lower()]}`")
        if df.schema[present[f.name.lower()]].dataType != f.dataType:
            value = src.try_cast(f.dataType)
            unreadable = F.concat(F.lit(f"{source}: {f.name} is not {f.dataType.simpleString()}: "), src.cast("string"))
            src = F.when(src.isNotNull() & value.isNull(), F.raise_error(unreadable)).otherwise(value)
        cols.append(src.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a table folder, bound to its declared schema by column name."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return bind_by_name(df, schema, name) if schema is not None else df


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The raw till feed of a table folder, all seven columns."""
    return read_table(spark, folder, "daily_sales")


UNUSED_NULL_MARKER = "\u0001"


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of headed CSV files, columns bound by header name and cast to ``schema``.

    Spark's own CSV schema binds by position; here every field is read as text and then
    bound by name, so files with reordered or extra columns read the same. All files of one
    folder must have the same header; reading fails at a file with another one. Empty fields are null, an explicitly quoted empty text stays empty, and the text NaN is NaN.
    """
    # With a null marker that never occurs, an unquoted empty field still reads as null
    # while a quoted empty text ("") keeps its value.
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("nullValue", UNUSED_NULL_MARKER).option("mode", "FAILFAST"))
    raw = reader.option("enforceSchema", False).schema(reader.csv(path).schema).csv(path)
    return bind_by_name(raw, schema, path)


def write_headed_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed CSV files into a folder, failing if the folder already exists."""
    df.write.mode(mode).option("header", True).csv(path)


SALES_CSV_SCHEMA = T.StructType([f for f in SALES_SCHEMA.fields
                                 if f.name in ("date", "date_block_num", "shop_id", "item_id", "item_cnt_day")])


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a file, which may be compressed; none if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hadoop_path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(name.strip().lower() for name in next(csv.reader([line.lstrip("\ufeff")]), ())) if line else ()


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales exports: a headed CSV file, a folder of them or a pattern.

    Every file is bound by its own header, so their column orders may differ; other columns are
    dropped, and a file that lacks a needed one fails the read. Returns date (unparsed text), month
    number, keys and units, and ``unreadable``: null, or the values that are no numbers (null in
    their own column) and lines with too few or too many fields, for the feed check to set aside.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    parts = []
    for header in sorted(set(headers) - {()}):
        own = [file for file, h in zip(files, headers) if h == header]
        if missing := [f.name for f in SALES_CSV_SCHEMA.fields if f.name not in header]:
            raise ValueError(f"{own[0]} lacks required columns {missing}; it has {list(header)}")
        texts = T.StructType([T.StructField(f"field_{i}", T.StringType()) for i in range(len(header))]
                             + [T.StructField("broken_line", T.StringType())])
        raw = (spark.read.schema(texts).option("header", True).option("nullValue", UNUSED_NULL_MARKER)
               # Unselected columns must be parsed too, or lines with missing fields pass as whole.
               .option("columnPruning", False).option("columnNameOfCorruptRecord", "broken_line").csv(own))
        columns, faults = [], [F.when(F.col("broken_line").isNotNull(), F.concat(F.lit("line: "), "broken_line"))]
        for f in SALES_CSV_SCHEMA.fields:
            text = F.col(f"field_{header.index(f.name)}")
            value = text.try_cast(f.dataType)
            columns.append(value.alias(f.name))
            faults.append(F.when(text.isNotNull() & value.isNull(), F.concat(F.lit(f"{f.name}: "), text)))
        parts.append(raw.select(*columns, F.nullif(F.concat_ws("; ", *faults), F.lit("")).alias("unreadable")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*SALES_CSV_SCHEMA.fields, T.StructField("unreadable", T.StringType())]))
    return reduce(DataFrame.unionByName, parts)
