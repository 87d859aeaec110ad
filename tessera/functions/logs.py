"""Web-server access-log parsing as column expressions.

A line parses when it matches: a host without spaces, two more fields, a
bracketed time ``dd/Mon/yyyy:HH:mm:ss +hhmm`` (either sign), a quoted request
``METHOD path`` optionally followed by a protocol, a three-digit status and a
size of digits or ``-``. Anything may follow. The time is converted to UTC with
its own offset; casts never throw, so a bad field only makes the line fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCESS_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = ["host", "ts", "method", "endpoint", "protocol", "status", "content_size"]


N_GROUPS = 7
_SEP = "\u0001"
_MARK = "\u0002"


def _group(line: Column, idx: int) -> Column:
    return F.regexp_extract(line, ACCESS_LOG_PATTERN, idx)


def _all_groups(line: Column) -> Column:
    """All capture groups from one regex evaluation: the match is rewritten to
    MARK g1 SEP g2 ... SEP g7 (consuming the rest of the line) and split.

    Lines that do not match stay unchanged and have no MARK in front. Lines
    whose own text holds MARK or SEP (binary junk) take the slower path that
    tests and extracts each group separately.
    """
    template = _MARK + _SEP.join(f"${i}" for i in range(1, N_GROUPS + 1))
    rewritten = F.regexp_replace(line, ACCESS_LOG_PATTERN + "(?s:.*)", template)
    parts = F.split(F.substring(rewritten, 2, 1 << 30), _SEP)
    fallback = F.array(*[_group(line, i) for i in range(1, N_GROUPS + 1)])
    risky = line.contains(_MARK) | line.contains(_SEP)
    matched = F.when(risky, line.rlike(ACCESS_LOG_PATTERN)).otherwise(rewritten.startswith(_MARK))
    return F.when(matched, F.when(risky, fallback).otherwise(parts))


def parse_fields(line: Column) -> dict[str, Column]:
    """Typed columns of an access-log line; all null when the line does not match."""
    g = _all_groups(line)

    def part(i: int) -> Column:
        return g[i - 1]

    proto = part(5)
    size = part(7)
    return {
        "host": part(1),
        "ts": F.try_to_timestamp(part(2), F.lit(LOG_TIME_FORMAT)),
        "method": part(3),
        "endpoint": part(4),
        "protocol": F.when(proto != "", proto),
        "status": part(6).try_cast("int"),
        "content_size": F.when(size != "-", size.try_cast("bigint")),
    }


def with_parsed_log(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the parsed columns and ``parsed`` (true when the line is a valid log line)."""
    fields = parse_fields(F.col(line_col))
    out = df.withColumns(fields)
    return out.withColumn("parsed", F.col("ts").isNotNull() & F.col("status").isNotNull())


def split_parsed(df: DataFrame, keep: list[str], line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(parsed rows with ``keep`` + parsed columns, rejected rows with ``keep`` + line + reason)."""
    parsed = with_parsed_log(df, line_col)
    good = parsed.filter("parsed").select(*keep, *PARSED_COLUMNS)
    bad = (parsed.filter(~F.col("parsed"))
           .select(*keep, F.col(line_col),
                   F.when(F.col("host").isNull(), F.lit("no match"))
                   .otherwise(F.lit("bad time or status")).alias("reason")))
    return good, bad
