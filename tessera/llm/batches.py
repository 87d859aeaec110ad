"""Arrow batches cut small enough for a Python worker, however long their texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_AT_ONCE = 1_000
TEXT_AT_ONCE = 1 << 21  # bytes; words and features take many times their space, and a longer text is a batch of its own


def small_batches(batches: Iterator[pa.RecordBatch], at: int, size: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text in column ``at``, unless one text alone is longer."""
    for whole in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(whole.column(at)).fill_null(0), np.int64))
        start = 0
        while start < whole.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, min(start + ROWS_AT_ONCE, int(np.searchsorted(sizes, done + size, "right"))))
            yield whole.slice(start, stop - start)
            start = stop
