"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_class(scores: Column | str) -> Column:
    """0-based index of the first maximum of a score array (null for an empty array)."""
    col = F.col(scores) if isinstance(scores, str) else scores
    pos = F.array_position(col, F.array_max(col))
    return F.when(pos > 0, (pos - 1).cast("int"))
