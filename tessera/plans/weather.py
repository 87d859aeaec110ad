"""Daily station observation jobs: temperature extremes, report lines, dedupe and code names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import map_lookup, to_fahrenheit
from tessera.session import output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

# Names of the weather measure codes.
MEASURE_NAMES = {"TMIN": "minimum temperature", "TMAX": "maximum temperature", "PRCP": "precipitation"}


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def _usable(weather: DataFrame, measure: str) -> DataFrame:
    """Rows of one measure with a value that passed its quality check (qflag null)."""
    return weather.filter((F.col("measure") == measure) & F.col("value").isNotNull() & F.col("qflag").isNull())


def min_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station in °F (repeated rows cannot change a minimum)."""
    w = _usable(_weather(spark, data_dir), "TMIN")
    return w.groupBy("station").agg(to_fahrenheit(F.min("value")).alias("temp_f"))


MIN_TEMPERATURES_SQL = """
SELECT station, round(MIN(value) * 0.1 * 9 / 5 + 32, 2) AS temp_f FROM weather
WHERE measure = 'TMIN' AND value IS NOT NULL AND qflag IS NULL GROUP BY station
"""


def max_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX per station in °F."""
    w = _usable(_weather(spark, data_dir), "TMAX")
    return w.groupBy("station").agg(to_fahrenheit(F.max("value")).alias("temp_f"))


MAX_TEMPERATURES_SQL = """
SELECT station, round(MAX(value) * 0.1 * 9 / 5 + 32, 2) AS temp_f FROM weather
WHERE measure = 'TMAX' AND value IS NOT NULL AND qflag IS NULL GROUP BY station
"""


def temperature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per station: its minimum temperature with two decimals and ' F'."""
    mins = min_temperatures(spark, data_dir)
    return mins.select("station", F.format_string("%s %.2f F", F.col("station"), F.col("temp_f")).alias("line"))


TEMPERATURE_REPORT_SQL = f"""
SELECT station, printf('%s %.2f F', station, temp_f) AS line FROM ({MIN_TEMPERATURES_SQL})
"""


def dedupe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observation rows (nulls equal nulls), written as a table and reloaded."""
    distinct = _weather(spark, data_dir).distinct()
    return write_table(distinct, output_dir(spark, "dedupe_weather"))


DEDUPE_WEATHER_SQL = "SELECT DISTINCT station, day, measure, value, qflag, sflag FROM weather"


def measure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with a readable name for its measure code ('other' when unknown)."""
    w = _weather(spark, data_dir)
    return w.select("station", "day", "measure", map_lookup("measure", MEASURE_NAMES, "other").alias("measure_name"))


MEASURE_NAMES_SQL = """
SELECT station, day, measure,
       CASE measure WHEN 'TMIN' THEN 'minimum temperature' WHEN 'TMAX' THEN 'maximum temperature'
                    WHEN 'PRCP' THEN 'precipitation' ELSE 'other' END AS measure_name
FROM weather
"""
