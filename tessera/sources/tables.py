"""Table scans with declared schemas.

Every raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading
with a declared schema means a file whose columns do not fit fails the job
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the raw tables, as the jobs receive them.
SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()), T.StructField("ts", T.TimestampType())]),
    "movies": T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.ArrayType(T.StringType()))]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()), T.StructField("friends", T.IntegerType())]),
    "weather": T.StructType([
        T.StructField("station", T.StringType()), T.StructField("day", T.IntegerType()),
        T.StructField("measure", T.StringType()), T.StructField("value", T.IntegerType()),
        T.StructField("qflag", T.StringType()), T.StructField("sflag", T.StringType())]),
    "purchases": T.StructType([
        T.StructField("cust_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.DoubleType())]),
    "weblog": T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("lang", T.StringType()), T.StructField("text", T.StringType())]),
    "hero_links": T.StructType([T.StructField("line", T.StringType())]),
    "hero_names": T.StructType([T.StructField("line", T.StringType())]),
    "physio_a": T.StructType([
        T.StructField("rec_day", T.LongType()), T.StructField("t", T.IntegerType()),
        T.StructField("v", T.ArrayType(T.DoubleType()))]),
    "physio_b": T.StructType([
        T.StructField("rec_day", T.LongType()), T.StructField("channel", T.StringType()),
        T.StructField("t", T.IntegerType()), T.StructField("value", T.DoubleType())]),
    "day_marks": T.StructType([
        T.StructField("rec_day", T.LongType()), T.StructField("k", T.IntegerType()),
        T.StructField("t", T.IntegerType())]),
}
SCHEMAS["panel_ratings"] = SCHEMAS["ratings"]
SCHEMAS["physio_days"] = SCHEMAS["physio_a"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table; a declared schema is applied when the table is known."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read ``path`` with a declared schema.

    For text formats (csv, json) rows that do not fit the schema are dropped
    (``mode=DROPMALFORMED``); Parquet enforces the schema per file and fails on
    a column of another type.
    """
    reader = spark.read.schema(schema)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "DROPMALFORMED")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column in order: position, name, type name and nullability."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    out = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, out).withColumn("type", F.lower("type"))
