"""Access-log jobs: parsing with a quarantine table, and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logs import PARSED_COLUMNS, split_parsed, with_parsed_log
from tessera.operators.ordered import visits
from tessera.session import output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log lines (time in UTC, null protocol or size when absent).

    Lines are parsed once and written to one table; its partition ``parsed=false`` is the
    quarantine, which keeps the line itself.
    """
    lines = with_parsed_log(read_table(spark, data_dir, "weblog"))
    rejected = F.when(~F.col("parsed"), F.col("line")).alias("line")
    written = write_table(lines.select("parsed", "file_name", *PARSED_COLUMNS, rejected), output_dir(spark, "parse_access_log"), ["parsed"])
    return written.filter("parsed = 'true'").select("file_name", *PARSED_COLUMNS)


PARSE_ACCESS_LOG_SQL = """
WITH m AS (
  SELECT file_name, regexp_extract(line,
    '^(\\S+) \\S+ \\S+ \\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-]\\d{4})\\] "(\\S+) (\\S+)(?: (\\S+))?" (\\d{3}) (\\d+|-)',
    ['host', 'ts', 'method', 'endpoint', 'protocol', 'status', 'size']) AS g
  FROM weblog)
SELECT file_name, g.host, try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method, g.endpoint,
       NULLIF(g.protocol, '') AS protocol, CAST(g.status AS INTEGER) AS status,
       TRY_CAST(NULLIF(g.size, '-') AS BIGINT) AS content_size
FROM m WHERE g.host <> '' AND try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each host: requests at most 30 minutes apart, with their number, errors and bytes."""
    parsed, _ = split_parsed(read_table(spark, data_dir, "weblog"), ["file_name"])
    totals = {"n": F.lit(1), "n_errors": (F.col("status") >= 400).cast("int"), "bytes": F.coalesce("content_size", F.lit(0))}
    return visits(parsed, "host", "ts", totals)


VISIT_SESSIONS_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL}),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM p),
v AS (SELECT *, SUM(begins) OVER (PARTITION BY host ORDER BY ts) AS visit FROM g)
SELECT host, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS n, COUNT(*) FILTER (WHERE status >= 400) AS n_errors,
       CAST(SUM(COALESCE(content_size, 0)) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
