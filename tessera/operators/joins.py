"""Join helpers: size-checked broadcasts and bucketed range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows and bytes a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    A side whose size grows with the data is broadcast only while it is proven
    small; beyond ``max_rows`` or ``max_bytes`` it is returned unmarked and Spark
    plans a shuffle join (with AQE free to convert it later from real sizes).
    """
    sizes = df.select(sum((_bytes(f) for f in df.schema.fields), F.lit(0)).alias("_bytes"))
    rows, size = sizes.limit(max_rows + 1).agg(F.count("*"), F.sum("_bytes")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def _bytes(field: T.StructField) -> Column:
    """About the bytes of a value: 8, and what text, binary data and lists hold beyond that."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        held = F.octet_length(value)
    elif isinstance(kind, T.ArrayType) and not isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType, T.MapType)):
        held = 8 * F.size(value)
    elif isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        held = F.octet_length(value.cast("string"))
    else:
        return F.lit(8)
    return 8 + F.greatest(F.coalesce(held, F.lit(0)), F.lit(0)).cast("long")


def range_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str,
               lo: str, hi: str, bucket: int = 4096) -> DataFrame:
    """Rows of ``points`` joined to every interval of the same keys with ``lo <= point < hi``.

    Both sides are cut into buckets of ``bucket`` point units: an interval is
    repeated once per bucket it touches and a point lies in exactly one bucket,
    so the join is an equi-join on (keys, bucket) plus a filter. A long series
    is therefore spread over many tasks instead of landing on one key.
    """
    b = F.lit(bucket)
    iv = intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / b), F.floor((F.col(hi) - 1) / b))),
    ).filter(F.col(lo) < F.col(hi))
    pt = points.withColumn("_bucket", F.floor(F.col(point) / b))
    joined = pt.join(iv, [*keys, "_bucket"], "inner").filter((F.col(point) >= F.col(lo)) & (F.col(point) < F.col(hi)))
    return joined.drop("_bucket")
