"""Compare a Spark result with DuckDB running oracle SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "people", "weather", "purchases", "weblog", "posts", "hero_links",
          "hero_names", "physio_a", "physio_b", "day_marks", "panel_ratings", "physio_days"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.tz_convert("UTC").value // 1000)
    if isinstance(v, datetime.date):
        return _norm_value(pd.Timestamp(v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-6) -> None:
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).fetchdf()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got = sorted(rows_of(got_pdf), key=_key)
    want = sorted(rows_of(want_pdf), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
