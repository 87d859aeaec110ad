"""Extension points for caller-supplied Python code, run on Arrow batches.

``apply_table_function`` turns each row into zero or more rows and
``apply_group_function`` reduces each group with pandas. Both run inside
executors on Arrow batches (``mapInPandas`` / ``applyInPandas``), never on the
driver; groups are formed by a shuffle on their keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import ship_package


def apply_table_function(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """Each input row (as a dict of ``columns``) becomes the rows ``fn`` yields."""
    ship_package(df.sparkSession)
    cols = list(columns) if columns else df.columns
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch[cols].to_dict("records"):
                rows.extend(fn(rec))
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.select(*cols).mapInPandas(run, out_schema)


def apply_group_function(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                         schema: T.StructType | str) -> DataFrame:
    """``fn`` receives all rows of one group as a pandas frame and returns its output rows."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def apply_scalar_udf(df: DataFrame, fn: Callable, return_type: T.DataType | str, inputs: Sequence[str],
                     out: str) -> DataFrame:
    """Adds ``out`` = fn(*inputs) per row, run on Arrow batches (``useArrow=True``)."""
    from pyspark.sql.functions import udf

    ship_package(df.sparkSession)
    return df.withColumn(out, udf(fn, return_type, useArrow=True)(*inputs))


def apply_struct_udf(df: DataFrame, fn: Callable, schema: T.StructType | str, inputs: Sequence[str],
                     out: str) -> DataFrame:
    """Adds a struct column ``out`` from a function returning a tuple matching ``schema``."""
    return apply_scalar_udf(df, fn, schema, inputs, out)
