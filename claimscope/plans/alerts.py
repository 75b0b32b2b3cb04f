"""Runnable alert evaluations over the collected metric samples.

One job per rule of the platform's rule pack, the whole pack, and routing
of firing alerts to receivers. Evaluation times default to the collected
day at one-minute steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import alerts as ops
from claimscope.operators.series import Grid, series_tasks, stored_by_series
from claimscope.plans.metrics import (
    GRID_END, GRID_START, GRID_STEP, grid_sql, counter_rates_sql, default_grid, instant_values_sql, label_sql,
    value_changes_sql,
)
from claimscope.session import new_work_dir
from claimscope.sources.tables import read_table


#: Every rule reads all buckets of the stored samples, so there are no more than their size asks for.
BUCKET_SAMPLES, LEAST_BUCKETS, MOST_BUCKETS = 2_000_000, 4, 20_000


def _rule(spark: SparkSession, tables_dir: str, name: str, start, end, step) -> DataFrame:
    samples = read_table(spark, tables_dir, "samples")
    return ops.evaluate_rule(samples, default_grid(start, end, step), ops.RULES_BY_NAME[name])


def pod_crash_looping_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                             step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "PodCrashLooping", start, end, step)


def high_memory_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                       step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "HighMemoryUsage", start, end, step)


def backend_down_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                        step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "BackendDown", start, end, step)


def vault_down_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                      step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "VaultDown", start, end, step)


def replication_lag_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                           step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "PostgreSQLReplicationLagHigh", start, end, step)


def dag_failed_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                      step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "AirflowDAGFailed", start, end, step)


def backup_failed_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                         step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "PostgresBackupFailed", start, end, step)


def policy_violation_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                            step=GRID_STEP) -> DataFrame:
    return _rule(spark, tables_dir, "KyvernoViolationsIncreasing", start, end, step)


ROUTED_RULES = ("PodCrashLooping", "HighMemoryUsage", "BackendDown", "VaultDown", "PostgreSQLReplicationLagHigh",
                "AirflowDAGFailed", "PostgresBackupFailed", "KyvernoViolationsIncreasing")


def alerts_by_rule(spark: SparkSession, tables_dir: str, grid: Grid, rules=ops.RULES) -> DataFrame:
    """Alert rows of several rules. The samples are first stored by series, so that they are shuffled once and not for every rule."""
    samples = read_table(spark, tables_dir, "samples").where(F.col("ts") <= grid.t_col(F.lit(grid.last_k).cast("long")))
    rows = samples.count()
    buckets = min(max(LEAST_BUCKETS, min(rows // BUCKET_SAMPLES, series_tasks(rows))), MOST_BUCKETS)
    return ops.evaluate_alerts(stored_by_series(samples, new_work_dir(spark, "series"), buckets, rows), grid, rules)


def evaluate_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                    step=GRID_STEP) -> DataFrame:
    """All sixteen rules of the pack with state and severity."""
    return alerts_by_rule(spark, tables_dir, default_grid(start, end, step))


def incident_history(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """Every alert episode with its start, first firing, end and receiver, to see which rules page, for how long, and which are noise."""
    grid = default_grid(start, end, step)
    return ops.incident_history(alerts_by_rule(spark, tables_dir, grid), grid)


def route_alerts(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP,
                 rules=ROUTED_RULES) -> DataFrame:
    """Receivers for the firing alerts of the given rules."""
    pack = [ops.RULES_BY_NAME[r] for r in rules]
    return ops.route_alerts(alerts_by_rule(spark, tables_dir, default_grid(start, end, step), pack))


# ---------------------------------------------------------------------------
# Reference SQL: active rows per rule, then runs of consecutive evaluations.

def _ieee_ratio(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} <> 0 THEN {num} / {den} "
            f"WHEN isnan({num}) OR isnan({den}) OR {num} = 0 THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {num} > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('-Infinity' AS DOUBLE) END")


def _states_sql(active_sql: str, alert: str, for_s: int, severity: str) -> str:
    step_us = GRID_STEP * 1_000_000
    return f"""
WITH act AS ({active_sql}),
k AS (SELECT *, (epoch_us(t) - epoch_us(TIMESTAMPTZ '{GRID_START}')) // {step_us} AS k FROM act),
r AS (SELECT *, k - row_number() OVER (PARTITION BY labels ORDER BY k) AS run FROM k),
s AS (SELECT *, min(k) OVER (PARTITION BY labels, run) AS k0 FROM r)
SELECT '{alert}' AS alert, labels, t, CAST(value AS DOUBLE) AS value,
       CASE WHEN (k - k0) * {step_us} >= {for_s * 1_000_000} THEN 'firing' ELSE 'pending' END AS state,
       '{severity}' AS severity
FROM s"""


_DEFAULT_NS = f"{label_sql('namespace')} = 'default'"

POD_CRASH_LOOPING_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, rate * 60 AS value
FROM ({counter_rates_sql('kube_pod_container_status_restarts_total', 300, _DEFAULT_NS)})
WHERE NOT isnan(rate * 60) AND rate * 60 > 0""", "PodCrashLooping", 300, "critical")

_NAMED = f"{_DEFAULT_NS} AND {label_sql('container')} <> ''"
HIGH_MEMORY_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, ratio AS value FROM (
  SELECT u.labels, u.t, {_ieee_ratio('u.value', 'l.value')} AS ratio
  FROM ({instant_values_sql('container_memory_working_set_bytes', _NAMED)}) u
  JOIN ({instant_values_sql('container_spec_memory_limit_bytes', _NAMED)}) l ON l.labels = u.labels AND l.t = u.t)
WHERE NOT isnan(ratio) AND ratio > 0.8""", "HighMemoryUsage", 300, "warning")

BACKEND_DOWN_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, 0.0 AS value
FROM ({instant_values_sql('kube_deployment_status_replicas_available',
                          _DEFAULT_NS + " AND contains(" + label_sql('deployment') + ", 'backend')")})
WHERE value = 0""", "BackendDown", 60, "critical")

VAULT_DOWN_ALERTS_SQL = _states_sql(f"""
SELECT '{{}}' AS labels, g.t, 1.0 AS value FROM ({grid_sql()}) g
WHERE NOT EXISTS (SELECT 1 FROM ({instant_values_sql('vault_core_unsealed')}) v WHERE v.t = g.t)""",
                                    "VaultDown", 120, "critical")

REPLICATION_LAG_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, value FROM ({instant_values_sql('pg_replication_lag_seconds')})
WHERE NOT isnan(value) AND value > 5""", "PostgreSQLReplicationLagHigh", 120, "warning")

DAG_FAILED_ALERTS_SQL = _states_sql(f"""
SELECT s.labels, s.t, 0.0 AS value FROM ({instant_values_sql('airflow_dag_run_duration_success')}) s
WHERE s.value = 0 AND EXISTS (
  SELECT 1 FROM ({value_changes_sql('airflow_dag_run_duration_failed', 600)}) c
  WHERE c.changes > 0 AND c.t = s.t
    AND json_extract_string(c.labels, '$."dag_id"') = json_extract_string(s.labels, '$."dag_id"'))""",
                                    "AirflowDAGFailed", 60, "critical")

BACKUP_FAILED_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, value
FROM ({instant_values_sql('kube_job_status_failed', label_sql('namespace') + " = 'claims-app' AND "
                          "regexp_full_match(" + label_sql('job_name') + ", 'pg-backup-.*')")})
WHERE NOT isnan(value) AND value > 0""", "PostgresBackupFailed", 300, "critical")

POLICY_VIOLATION_ALERTS_SQL = _states_sql(f"""
SELECT labels, t, increase AS value
FROM ({counter_rates_sql('kyverno_policy_results_total', 600, label_sql('policy_result') + " = 'fail'")})
WHERE NOT isnan(increase) AND increase > 0""", "KyvernoViolationsIncreasing", 300, "warning")

ROUTE_ALERTS_SQL = "\nUNION ALL\n".join(
    f"SELECT alert, labels, t, severity, CASE WHEN severity = 'critical' THEN 'pagerduty-oncall' "
    f"ELSE 'slack-warnings' END AS receiver FROM ({sql}) WHERE state = 'firing'"
    for sql in (POD_CRASH_LOOPING_ALERTS_SQL, HIGH_MEMORY_ALERTS_SQL, BACKEND_DOWN_ALERTS_SQL, VAULT_DOWN_ALERTS_SQL,
                REPLICATION_LAG_ALERTS_SQL, DAG_FAILED_ALERTS_SQL, BACKUP_FAILED_ALERTS_SQL,
                POLICY_VIOLATION_ALERTS_SQL))


def _sum_instant_sql(metric: str) -> str:
    return f"SELECT t, sum(value) AS value FROM ({instant_values_sql(metric)}) GROUP BY t"


_PACK_ONLY = {
    "VaultSealed": _states_sql(f"""
SELECT labels, t, value FROM ({instant_values_sql('vault_core_unsealed')}) WHERE value = 0""",
                               "VaultSealed", 60, "critical"),
    "VaultHighErrorRate": _states_sql(f"""
SELECT '{{}}' AS labels, t, {_ieee_ratio('err', 'total')} AS value FROM (
  SELECT t, sum(CASE WHEN {label_sql('status')} = 'error' THEN rate END) AS err, sum(rate) AS total
  FROM ({counter_rates_sql('vault_core_handle_request_count', 300)}) GROUP BY t)
WHERE err IS NOT NULL AND NOT isnan({_ieee_ratio('err', 'total')}) AND {_ieee_ratio('err', 'total')} > 0.05""",
                                      "VaultHighErrorRate", 300, "warning"),
    "VaultLeaseCountHigh": _states_sql(f"""
SELECT labels, t, value FROM ({instant_values_sql('vault_expire_num_leases')}) WHERE NOT isnan(value) AND value > 10000""",
                                       "VaultLeaseCountHigh", 600, "warning"),
    "VaultRaftNoLeader": _states_sql(f"""
SELECT labels, t, value FROM ({instant_values_sql('vault_raft_leader_lastContact_mean')})
WHERE NOT isnan(value) AND value > 1000""", "VaultRaftNoLeader", 120, "critical"),
    "AirflowSchedulerNotRunning": _states_sql(f"""
SELECT labels, t, value FROM ({instant_values_sql('airflow_scheduler_heartbeat')}) WHERE NOT isnan(value) AND value < 1""",
                                              "AirflowSchedulerNotRunning", 300, "critical"),
    "LLMDailyCostHigh": _states_sql(f"""
SELECT '{{}}' AS labels, t, value FROM ({_sum_instant_sql('llm_cost_usd')}) WHERE NOT isnan(value) AND value > 50""",
                                    "LLMDailyCostHigh", 300, "warning"),
    "LLMHighRejectionRate": _states_sql(f"""
SELECT '{{}}' AS labels, t, {_ieee_ratio('rej', 'total')} AS value FROM (
  SELECT t, sum(CASE WHEN {label_sql('decision')} = 'reject' THEN increase ELSE 0 END) AS rej, sum(increase) AS total
  FROM ({counter_rates_sql('llm_cost_usd', 3600)}) GROUP BY t)
WHERE NOT isnan({_ieee_ratio('rej', 'total')}) AND {_ieee_ratio('rej', 'total')} > 0.3""",
                                        "LLMHighRejectionRate", 600, "warning"),
    "LLMCircuitBreakerTripped": _states_sql(f"""
SELECT '{{}}' AS labels, t, value FROM ({_sum_instant_sql('llm_circuit_breaker_total')})
WHERE NOT isnan(value) AND value > 0""", "LLMCircuitBreakerTripped", 60, "critical"),
}

EVALUATE_ALERTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sql})" for sql in (
        POD_CRASH_LOOPING_ALERTS_SQL, HIGH_MEMORY_ALERTS_SQL, BACKEND_DOWN_ALERTS_SQL, _PACK_ONLY["VaultSealed"],
        VAULT_DOWN_ALERTS_SQL, _PACK_ONLY["VaultHighErrorRate"], _PACK_ONLY["VaultLeaseCountHigh"],
        _PACK_ONLY["VaultRaftNoLeader"], DAG_FAILED_ALERTS_SQL, _PACK_ONLY["AirflowSchedulerNotRunning"],
        REPLICATION_LAG_ALERTS_SQL, BACKUP_FAILED_ALERTS_SQL, POLICY_VIOLATION_ALERTS_SQL,
        _PACK_ONLY["LLMDailyCostHigh"], _PACK_ONLY["LLMHighRejectionRate"], _PACK_ONLY["LLMCircuitBreakerTripped"]))

INCIDENT_HISTORY_SQL = f"""
WITH k AS (SELECT *, (epoch_us(t) - epoch_us(TIMESTAMPTZ '{GRID_START}')) // {GRID_STEP * 1_000_000} AS k FROM ({EVALUATE_ALERTS_SQL})),
r AS (SELECT *, k - row_number() OVER (PARTITION BY alert, labels ORDER BY k) AS run FROM k)
SELECT alert, labels, min(t) AS active_from, min(t) FILTER (WHERE state = 'firing') AS fired_at,
       CASE WHEN max(t) < TIMESTAMPTZ '{GRID_END}' THEN max(t) + INTERVAL {GRID_STEP} SECOND END AS resolved_at, max(severity) AS severity,
       CASE WHEN count(*) FILTER (WHERE state = 'firing') = 0 THEN NULL WHEN max(severity) = 'critical' THEN 'pagerduty-oncall' ELSE 'slack-warnings' END AS receiver
FROM r GROUP BY alert, labels, run
"""
