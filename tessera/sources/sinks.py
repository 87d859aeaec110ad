"""Sinks: persist a result and hand back the persisted rows.

Each writer overwrites its target (re-running a job never appends) and returns
a fresh scan of what was written, so callers continue from durable files rather
than from the lineage that produced them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.text import escape_field


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet (optionally partitioned) and return the reloaded table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reloaded = df.sparkSession.read.parquet(path)
    # Partition columns come back last; restore the caller's column order.
    return reloaded.select(*df.columns)


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header row and read it back with the frame's own schema."""
    df.write.mode("overwrite").option("header", "true").csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", "true").csv(path)


def write_sorted_text(df: DataFrame, order: Sequence[str], line: str, path: str) -> DataFrame:
    """Write one text line per row, files and lines in key order.

    ``orderBy`` range-partitions on the keys, so part files follow each other in
    key order and each is sorted; no single task sees all rows.
    """
    df.orderBy(*order).select(F.col(line).alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", line)


def write_delimited(df: DataFrame, path: str, sep: str, charset: str = "UTF-8") -> None:
    """Write each row as a line of fields between ``sep`` (colons or tabs), nulls as empty fields.

    Text fields are escaped, so they may hold the separator and line breaks. Characters that
    ``charset`` lacks become '?'.
    """
    fields = [escape_field(F.col(n)) if t == "string" else F.col(n).cast("string") for n, t in df.dtypes]
    line = F.concat_ws(sep, *[F.coalesce(f, F.lit("")) for f in fields])
    (df.select(line).write.mode("overwrite").option("sep", "\u0001").option("quote", "\u0000").option("escape", "\u0000")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("encoding", charset).csv(path))
