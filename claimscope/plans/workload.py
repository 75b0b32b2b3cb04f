"""Runnable database-workload reports over the statement log and session snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import workload as ops
from claimscope.sources.tables import read_table


def statement_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.statement_stats(read_table(spark, tables_dir, "query_log"))


def slowest_statements(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.slowest_statements(statement_stats(spark, tables_dir), n)


def costliest_statements(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.costliest_statements(statement_stats(spark, tables_dir), n)


def n_plus_one_statements(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.n_plus_one_statements(statement_stats(spark, tables_dir), n)


def sessions_by_state(spark: SparkSession, tables_dir: str, datname: str = "claims") -> DataFrame:
    return ops.sessions_by_state(read_table(spark, tables_dir, "db_sessions"), datname)


def idle_transactions(spark: SparkSession, tables_dir: str, datname: str = "claims") -> DataFrame:
    return ops.idle_transactions(read_table(spark, tables_dir, "db_sessions"), datname)


def connection_saturation(spark: SparkSession, tables_dir: str, max_connections: int = 50) -> DataFrame:
    return ops.connection_saturation(read_table(spark, tables_dir, "db_sessions"), max_connections)


# ---------------------------------------------------------------------------
# Reference SQL

_SHAPE = (r"lower(trim(regexp_replace(regexp_replace(regexp_replace(query, '''(?:[^'']|'''')*''', '?', 'g'), "
          r"'\b[0-9]+(?:\.[0-9]+)?\b', '?', 'g'), '\s+', ' ', 'g')))")

STATEMENT_STATS_SQL = f"""
SELECT {_SHAPE} AS query, count(*) AS calls, sum(rows) AS rows, sum(exec_ms) AS total_ms,
       sum(exec_ms) / count(*) AS mean_ms, min(exec_ms) AS min_ms, max(exec_ms) AS max_ms,
       stddev_pop(exec_ms) AS stddev_ms
FROM query_log GROUP BY 1
"""


def _r(expr: str, places: int = 2, precision: int = 20) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {places}) AS DECIMAL({precision},{places}))"


SLOWEST_STATEMENTS_SQL = f"""
WITH s AS ({STATEMENT_STATS_SQL}),
kept AS (SELECT * FROM s WHERE query NOT LIKE '%pg_stat_statements%'),
tot AS (SELECT sum(total_ms) AS total_all FROM kept)
SELECT query, left(query, 80) AS query_snippet, calls, {_r('mean_ms')} AS mean_ms, {_r('total_ms')} AS total_ms,
       {_r('total_ms / total_all * 100', 2, 8)} AS pct_total_time, {_r('stddev_ms')} AS stddev_ms,
       rows // calls AS avg_rows
FROM kept, tot ORDER BY mean_ms DESC, query LIMIT 10
"""

COSTLIEST_STATEMENTS_SQL = f"""
SELECT query, left(query, 100) AS query_snippet, calls, {_r('total_ms / 1000')} AS total_seconds,
       {_r('mean_ms')} AS mean_ms, {_r('min_ms')} AS min_ms, {_r('max_ms')} AS max_ms
FROM ({STATEMENT_STATS_SQL}) ORDER BY total_ms DESC, query LIMIT 10
"""

N_PLUS_ONE_STATEMENTS_SQL = f"""
SELECT query, left(query, 100) AS query_snippet, calls, rows // calls AS avg_rows_per_call, {_r('mean_ms')} AS mean_ms
FROM ({STATEMENT_STATS_SQL}) WHERE rows // calls <= 1 AND calls > 1000
ORDER BY calls DESC, query LIMIT 10
"""

SESSIONS_BY_STATE_SQL = """
SELECT snapshot_ts, state, count(*) AS connections,
       CAST(round(max((epoch_us(snapshot_ts) - epoch_us(state_change)) / 1e6)) AS INTEGER) AS max_age_seconds
FROM db_sessions WHERE datname = 'claims' GROUP BY snapshot_ts, state
"""

IDLE_TRANSACTIONS_SQL = """
SELECT snapshot_ts, pid, usename, application_name, client_addr,
       CAST(round((epoch_us(snapshot_ts) - epoch_us(state_change)) / 1e6) AS INTEGER) AS idle_seconds,
       left(query, 80) AS last_query
FROM db_sessions WHERE state = 'idle in transaction' AND datname = 'claims'
"""

CONNECTION_SATURATION_SQL = f"""
SELECT snapshot_ts, 50 AS max_connections, count(*) AS current_connections,
       {_r('count(*) / 50.0 * 100', 1, 6)} AS pct_used
FROM db_sessions GROUP BY snapshot_ts
"""
