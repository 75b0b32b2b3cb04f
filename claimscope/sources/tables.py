"""Reading the platform's raw tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reads stay lazy so that filters and column selections of the jobs
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.session import ensure_utc

PLATFORM_TABLES = (
    "raw_claims", "policies", "claim_triage", "model_replies", "samples", "log_lines",
    "runtime_events", "audit_log", "cluster_objects", "billing_export", "query_log", "db_sessions",
)


#: Schemas of the tables that also arrive as streams, so that a stream can start on an empty folder.
STREAMED = {
    "raw_claims": "id long, member_id string, amount decimal(10,2), description string, status string, created_at timestamp, claim_type string",
    "samples": "metric string, labels string, ts timestamp, value double",
    "log_lines": "ts timestamp, labels string, line string",
    "runtime_events": "uuid string, ts timestamp, evt_type string, namespace string, pod string, app string, container string, container_id string, "
                      "user string, proc_name string, proc_path string, parent string, cmdline string, fd_name string, fd_type string, open_flags string, "
                      "remote_ip string, server_port int, syscall_nr int",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy read of one table of the tables folder."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
