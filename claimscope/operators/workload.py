"""Database workload reports built from the statement log and session snapshots.

Statement statistics are aggregated from one row per execution, so they can
be recomputed for any period and merged across servers; the shape of a
statement replaces its literals so executions differing only in values group
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statement shape: single-quoted strings (with doubled quotes inside), then
# numbers that stand alone as words, each become '?'.
# Unrolled with possessive loops so long literals do not recurse per character.
STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
NUMERIC_LITERAL = r"\b[0-9]+(?:\.[0-9]+)?\b"
MONITORING_MARKER = "pg_stat_statements"


def statement_shape(query: Column) -> Column:
    masked = F.regexp_replace(F.regexp_replace(query, STRING_LITERAL, "?"), NUMERIC_LITERAL, "?")
    return F.lower(F.trim(F.regexp_replace(masked, r"\s+", " ")))


def round_half_up(col: Column, places: int, precision: int = 20) -> Column:
    """Decimal rounding, halves away from zero, of a double column."""
    return F.round(col.cast("decimal(38,9)"), places).cast(f"decimal({precision},{places})")


def statement_stats(query_log: DataFrame) -> DataFrame:
    """Calls, rows and execution-time statistics per statement shape."""
    return (query_log.withColumn("shape", statement_shape(F.col("query")))
            .groupBy("shape").agg(
                F.count(F.lit(1)).alias("calls"),
                F.sum("rows").alias("rows"),
                F.sum("exec_ms").alias("total_ms"),
                F.min("exec_ms").alias("min_ms"),
                F.max("exec_ms").alias("max_ms"),
                F.stddev_pop("exec_ms").alias("stddev_ms"))
            .select(F.col("shape").alias("query"), "calls", "rows", "total_ms",
                    (F.col("total_ms") / F.col("calls")).alias("mean_ms"),
                    "min_ms", "max_ms", "stddev_ms"))


def slowest_statements(stats: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` shapes by mean time, with their share of all time.

    The share's denominator is a one-row global aggregate joined back by
    broadcast, so no window collects every shape into one partition.
    """
    kept = stats.where(~F.col("query").contains(MONITORING_MARKER))
    total = kept.agg(F.sum("total_ms").alias("total_all"))
    top = kept.orderBy(F.col("mean_ms").desc(), "query").limit(n)
    return top.crossJoin(F.broadcast(total)).select(
        "query",
        F.substring("query", 1, 80).alias("query_snippet"),
        "calls",
        round_half_up(F.col("mean_ms"), 2).alias("mean_ms"),
        round_half_up(F.col("total_ms"), 2).alias("total_ms"),
        round_half_up(F.col("total_ms") / F.col("total_all") * 100, 2, 8).alias("pct_total_time"),
        round_half_up(F.col("stddev_ms"), 2).alias("stddev_ms"),
        F.expr("rows div calls").alias("avg_rows"),
    )


def costliest_statements(stats: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` shapes by total execution time."""
    return (stats.orderBy(F.col("total_ms").desc(), "query").limit(n).select(
        "query",
        F.substring("query", 1, 100).alias("query_snippet"),
        "calls",
        round_half_up(F.col("total_ms") / 1000, 2).alias("total_seconds"),
        round_half_up(F.col("mean_ms"), 2).alias("mean_ms"),
        round_half_up(F.col("min_ms"), 2).alias("min_ms"),
        round_half_up(F.col("max_ms"), 2).alias("max_ms")))


def n_plus_one_statements(stats: DataFrame, n: int = 10, min_calls: int = 1000) -> DataFrame:
    """Shapes called more than ``min_calls`` times for at most one row each
    (integer rows per call, so 1.9 counts as 1)."""
    per_call = F.expr("rows div nullif(calls, 0)")
    return (stats.withColumn("avg_rows_per_call", per_call)
            .where((F.col("avg_rows_per_call") <= 1) & (F.col("calls") > min_calls))
            .orderBy(F.col("calls").desc(), "query").limit(n)
            .select("query", F.substring("query", 1, 100).alias("query_snippet"), "calls",
                    "avg_rows_per_call", round_half_up(F.col("mean_ms"), 2).alias("mean_ms")))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def sessions_by_state(sessions: DataFrame, datname: str = "claims") -> DataFrame:
    """Connections and oldest state age (whole seconds) per snapshot and state."""
    return (sessions.where(F.col("datname") == datname)
            .groupBy("snapshot_ts", "state")
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.max(_seconds_between(F.col("snapshot_ts"), F.col("state_change"))).alias("_age"))
            .select("snapshot_ts", "state", "connections",
                    F.round(F.col("_age"), 0).cast("int").alias("max_age_seconds")))


def idle_transactions(sessions: DataFrame, datname: str = "claims") -> DataFrame:
    """Sessions idle inside an open transaction, longest idle first."""
    idle = _seconds_between(F.col("snapshot_ts"), F.col("state_change"))
    return (sessions.where((F.col("state") == "idle in transaction") & (F.col("datname") == datname))
            .select("snapshot_ts", "pid", "usename", "application_name", "client_addr",
                    F.round(idle, 0).cast("int").alias("idle_seconds"),
                    F.substring("query", 1, 80).alias("last_query"))
            .orderBy(F.col("idle_seconds").desc_nulls_last(), "snapshot_ts", "pid"))


def connection_saturation(sessions: DataFrame, max_connections: int = 50) -> DataFrame:
    """Connections per snapshot against the server's connection limit."""
    return (sessions.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("current_connections"))
            .select("snapshot_ts", F.lit(max_connections).cast("int").alias("max_connections"),
                    "current_connections",
                    round_half_up(F.col("current_connections") / F.lit(float(max_connections)) * 100, 1, 6)
                    .alias("pct_used")))
