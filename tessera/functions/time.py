"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(spark: SparkSession, ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col.cast("timestamp_ntz"))


def utc_text(spark: SparkSession, ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant in UTC (seconds truncated by the pattern)."""
    return F.date_format(utc_wall_clock(spark, ts), fmt)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC (floor)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(1_000_000)).cast("long")


def stamp_time(df, time_col: str | None = None, fmt: str = "yyyy-MM-dd HH:mm:ss"):
    """Adds (event_time, text): the row's own time, or the processing clock when ``time_col`` is None."""
    spark = df.sparkSession
    event = F.col(time_col) if time_col else F.current_timestamp()
    return df.withColumn("event_time", event).withColumn("text", utc_text(spark, F.col("event_time"), fmt))
