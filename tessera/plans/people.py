"""Social-profile jobs: typed loads, projections, predicates, SQL, averages and a regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import output_dir
from tessera.sources.sinks import write_csv_report, write_table
from tessera.sources.tables import SCHEMAS, describe_schema, read_table, read_typed, table_path
from tessera.sources.text import parse_fields, read_csv_inferred


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def people_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people with a declared schema and report each column's position, name, type and nullability.

    The file must have the declared columns, in order and of the declared types; otherwise
    the load fails with ``ValueError``. All rows are read, so damaged data fails here as well.
    """
    path, declared = table_path(data_dir, "people"), SCHEMAS["people"]
    own = [(f.name, f.dataType) for f in spark.read.parquet(path).schema.fields]
    if own != [(f.name, f.dataType) for f in declared.fields]:
        raise ValueError(f"people has columns {own}, not the declared ones")
    loaded = read_typed(spark, path, declared)
    loaded.agg(F.max(F.xxhash64(*loaded.columns))).collect()
    return describe_schema(loaded)


def people_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """People from CSV files with a header, their column types found from all values.

    The found schema is written to the table ``people_csv_schema``. Whole numbers then get the widths
    of the people table; a column without any value is null.
    """
    found = read_csv_inferred(spark, path)
    write_table(describe_schema(found), output_dir(spark, "people_csv_schema"))
    widths = {f.name: f.dataType for f in SCHEMAS["people"].fields}
    return found.select(*[F.col(n).cast(widths[n]) if n in widths else F.col(n) for n in found.columns])


def people_from_lines(lines: DataFrame) -> DataFrame:
    """People from a column ``value`` of comma-separated lines; lines that don't fit go to the table ``people_rejected``."""
    rows, rejected = parse_fields(lines, SCHEMAS["people"])
    write_table(rejected, output_dir(lines.sparkSession, "people_rejected"))
    return rows


def people_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names unchanged with ages ten years on."""
    p = _people(spark, data_dir)
    return p.select("person_id", "name", (F.col("age") + F.lit(10)).alias("age_plus_10"))


PEOPLE_PROJECTION_SQL = "SELECT person_id, name, age + 10 AS age_plus_10 FROM people"


def teen_people_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 inclusive, selected with SQL over a named view."""
    _people(spark, data_dir).createOrReplaceTempView("people_view")
    return spark.sql("SELECT person_id, name, age, friends FROM people_view WHERE age BETWEEN 13 AND 19")


TEEN_PEOPLE_SQL = "SELECT person_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"


def young_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People younger than 21 (null ages excluded)."""
    return _people(spark, data_dir).filter(F.col("age") < 21)


YOUNG_PEOPLE_SQL = "SELECT person_id, name, age, friends FROM people WHERE age < 21"


def people_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people per age (a row for null age too), in age order with null last."""
    counts = _people(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("age").asc_nulls_last())


PEOPLE_PER_AGE_SQL = "SELECT age, COUNT(*) AS n FROM people GROUP BY age ORDER BY age NULLS LAST"


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average friends per age: exact, rounded to 2 places and truncated in integer arithmetic."""
    p = _people(spark, data_dir).filter(F.col("age").isNotNull())
    return relational.average_by_key(p, "age", "friends")


FRIENDS_BY_AGE_SQL = """
SELECT age, avg, CASE WHEN avg IS NULL THEN NULL ELSE round(avg, 2) END AS avg_2dp, avg_int, n FROM (
  SELECT age, SUM(friends) / NULLIF(COUNT(friends), 0) AS avg,
         CAST(floor(SUM(friends) / NULLIF(COUNT(friends), 0)) AS BIGINT) AS avg_int,
         COUNT(friends) AS n
  FROM people WHERE age IS NOT NULL GROUP BY age)
"""


def friends_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friends-by-age table written as CSV with a header, and read back."""
    return write_csv_report(friends_by_age(spark, data_dir), output_dir(spark, "friends_report_csv"))


FRIENDS_REPORT_CSV_SQL = FRIENDS_BY_AGE_SQL


def linear_regression(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Elastic-net regression of friends on age (reg 0.3, mixing 0.8) with held-out predictions.

    Rows are split half and half by a seeded hash of person_id, so the split
    does not depend on partitioning or row order.
    """
    from tessera.operators import ml

    p = _people(spark, data_dir).filter(F.col("age").isNotNull() & F.col("friends").isNotNull())
    split = ml.hash_split(p, ["person_id"], seed, 0.5)
    data = split.select("person_id", "split", F.col("friends").cast("double").alias("label"),
                        F.col("age").cast("double").alias("age"))
    return ml.elastic_net_predictions(data, ["age"], reg=0.3, l1=0.8, max_iter=100, tol=1e-6,
                                      keep=["person_id"])
