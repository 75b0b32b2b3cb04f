"""Alert rules evaluated over metric samples.

Each rule is a function from samples and an evaluation grid to its *active*
rows ``(labels, t, value)``; :func:`evaluate_rule` adds the pending/firing
state, alert name and severity. The rule pack is plain Python data, so
adding a rule means adding one entry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.series import (
    Grid, alert_states, counter_rates, ieee_divide, ieee_greater, instant_values, label, label_or_empty,
    pair_series, select_series, value_changes,
)

ALERT_COLUMNS = ("alert", "labels", "t", "value", "state", "severity")


@dataclass(frozen=True)
class AlertRule:
    name: str
    for_seconds: int
    severity: str
    active: Callable[[DataFrame, Grid], DataFrame]


def evaluate_rule(samples: DataFrame, grid: Grid, rule: AlertRule) -> DataFrame:
    active = rule.active(samples, grid).select("labels", "t", F.col("value").cast("double").alias("value"))
    return (alert_states(active, grid, rule.for_seconds)
            .select(F.lit(rule.name).alias("alert"), "labels", "t", "value", "state",
                    F.lit(rule.severity).alias("severity")))


def _iv(samples: DataFrame, grid: Grid, metric: str, **matchers) -> DataFrame:
    return instant_values(select_series(samples, metric, **matchers), grid)


def _sum_by(df: DataFrame, col: str, by_label: str | None) -> DataFrame:
    keys = [F.col("t")]
    labels_json = F.lit("{}")
    if by_label is not None:
        keys.append(label_or_empty(by_label).alias(by_label))
        labels_json = F.to_json(F.struct(F.col(by_label)))
    agg = df.groupBy(*keys).agg(F.sum(col).alias("value"))
    return agg.withColumn("labels", labels_json)


# --- the rules -------------------------------------------------------------

def pod_crash_looping(samples: DataFrame, grid: Grid) -> DataFrame:
    """Restart counter grew over 5 minutes in namespace ``default``."""
    s = select_series(samples, "kube_pod_container_status_restarts_total", equal={"namespace": "default"})
    r = counter_rates(s, grid, 300).withColumn("value", F.col("rate") * 60)
    return r.where(ieee_greater(F.col("value"), 0)).select("labels", "t", "value")


def high_memory_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """Working set above 80% of the limit for named containers in ``default``."""
    m = dict(equal={"namespace": "default"})
    used = _iv(samples, grid, "container_memory_working_set_bytes", **m).where(label_or_empty("container") != "")
    limit = _iv(samples, grid, "container_spec_memory_limit_bytes", **m).where(label_or_empty("container") != "")
    ratio = pair_series(used, limit).withColumn("value", ieee_divide(F.col("lhs"), F.col("rhs")))
    return ratio.where(ieee_greater(F.col("value"), 0.8)).select("labels", "t", "value")


def backend_down(samples: DataFrame, grid: Grid) -> DataFrame:
    """No available replica of a backend deployment in ``default``."""
    v = _iv(samples, grid, "kube_deployment_status_replicas_available",
            equal={"namespace": "default"}, regex={"deployment": ".*backend.*"})
    return v.where(F.col("value") == 0).select("labels", "t", F.lit(0.0).alias("value"))


def vault_sealed(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "vault_core_unsealed")
    return v.where(F.col("value") == 0).select("labels", "t", "value")


def vault_down(samples: DataFrame, grid: Grid) -> DataFrame:
    """No seal-status series reports at t (an absent-series rule)."""
    present = _iv(samples, grid, "vault_core_unsealed").select(
        ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long").alias("k")).distinct()
    spark = samples.sparkSession
    steps = spark.range(0, grid.last_k + 1).withColumnRenamed("id", "k")
    absent = steps.join(present, "k", "left_anti")
    return absent.select(F.lit("{}").alias("labels"), grid.t_col(F.col("k")).alias("t"), F.lit(1.0).alias("value"))


def vault_high_error_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    s = select_series(samples, "vault_core_handle_request_count")
    r = counter_rates(s, grid, 300)
    err = F.when(label_or_empty("status") == "error", F.col("rate"))
    agg = r.groupBy("t").agg(F.sum(err).alias("err"), F.sum("rate").alias("total"))
    v = agg.where(F.col("err").isNotNull()).withColumn("value", ieee_divide(F.col("err"), F.col("total")))
    return v.where(ieee_greater(F.col("value"), 0.05)).select(F.lit("{}").alias("labels"), "t", "value")


def vault_lease_count_high(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "vault_expire_num_leases")
    return v.where(ieee_greater(F.col("value"), 10000)).select("labels", "t", "value")


def vault_raft_no_leader(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "vault_raft_leader_lastContact_mean")
    return v.where(ieee_greater(F.col("value"), 1000)).select("labels", "t", "value")


def airflow_dag_failed(samples: DataFrame, grid: Grid) -> DataFrame:
    """Success gauge at 0 while a failure gauge of the same DAG changed in 10m."""
    ok = _iv(samples, grid, "airflow_dag_run_duration_success").where(F.col("value") == 0)
    changed = (value_changes(select_series(samples, "airflow_dag_run_duration_failed"), grid, 600)
               .where(F.col("changes") > 0)
               .select(label("dag_id").alias("dag_id"), "t").distinct())
    return (ok.withColumn("dag_id", label("dag_id"))
            .join(changed, ["dag_id", "t"], "left_semi")
            .select("labels", "t", F.lit(0.0).alias("value")))


def airflow_scheduler_not_running(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "airflow_scheduler_heartbeat")
    return v.where(~F.isnan("value") & (F.col("value") < 1)).select("labels", "t", "value")


def replication_lag_high(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "pg_replication_lag_seconds")
    return v.where(ieee_greater(F.col("value"), 5)).select("labels", "t", "value")


def backup_failed(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _iv(samples, grid, "kube_job_status_failed", equal={"namespace": "claims-app"},
            regex={"job_name": "pg-backup-.*"})
    return v.where(ieee_greater(F.col("value"), 0)).select("labels", "t", "value")


def policy_violations_increasing(samples: DataFrame, grid: Grid) -> DataFrame:
    s = select_series(samples, "kyverno_policy_results_total", equal={"policy_result": "fail"})
    r = counter_rates(s, grid, 600).withColumn("value", F.col("increase"))
    return r.where(ieee_greater(F.col("value"), 0)).select("labels", "t", "value")


def llm_daily_cost_high(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _sum_by(_iv(samples, grid, "llm_cost_usd"), "value", None)
    return v.where(ieee_greater(F.col("value"), 50)).select("labels", "t", "value")


def llm_high_rejection_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    """Share of rejected decisions in the last hour's growth of triage cost, the only series that names decisions."""
    r = counter_rates(select_series(samples, "llm_cost_usd"), grid, 3600).withColumn(
        "reject", F.when(label_or_empty("decision") == "reject", F.col("increase")).otherwise(0.0))
    agg = r.groupBy("t").agg(F.sum("reject").alias("rej"), F.sum("increase").alias("all"))
    v = agg.withColumn("value", ieee_divide(F.col("rej"), F.col("all")))
    return v.where(ieee_greater(F.col("value"), 0.3)).select(F.lit("{}").alias("labels"), "t", "value")


def llm_circuit_breaker_tripped(samples: DataFrame, grid: Grid) -> DataFrame:
    v = _sum_by(_iv(samples, grid, "llm_circuit_breaker_total"), "value", None)
    return v.where(ieee_greater(F.col("value"), 0)).select("labels", "t", "value")


RULES = (
    AlertRule("PodCrashLooping", 300, "critical", pod_crash_looping),
    AlertRule("HighMemoryUsage", 300, "warning", high_memory_usage),
    AlertRule("BackendDown", 60, "critical", backend_down),
    AlertRule("VaultSealed", 60, "critical", vault_sealed),
    AlertRule("VaultDown", 120, "critical", vault_down),
    AlertRule("VaultHighErrorRate", 300, "warning", vault_high_error_rate),
    AlertRule("VaultLeaseCountHigh", 600, "warning", vault_lease_count_high),
    AlertRule("VaultRaftNoLeader", 120, "critical", vault_raft_no_leader),
    AlertRule("AirflowDAGFailed", 60, "critical", airflow_dag_failed),
    AlertRule("AirflowSchedulerNotRunning", 300, "critical", airflow_scheduler_not_running),
    AlertRule("PostgreSQLReplicationLagHigh", 120, "warning", replication_lag_high),
    AlertRule("PostgresBackupFailed", 300, "critical", backup_failed),
    AlertRule("KyvernoViolationsIncreasing", 300, "warning", policy_violations_increasing),
    AlertRule("LLMDailyCostHigh", 300, "warning", llm_daily_cost_high),
    AlertRule("LLMHighRejectionRate", 600, "warning", llm_high_rejection_rate),
    AlertRule("LLMCircuitBreakerTripped", 60, "critical", llm_circuit_breaker_tripped),
)
RULES_BY_NAME = {r.name: r for r in RULES}


def evaluate_alerts(samples: DataFrame, grid: Grid, rules=RULES) -> DataFrame:
    """All rules into one alert table.

    Every rule reads the samples through its own metric filter, which reaches
    the Parquet scan. Over samples that are stored by series (:func:`claimscope.operators.series.stored_by_series`) no rule
    shuffles its samples. The rules' active rows are unioned and the pending/firing state is computed
    in a single window keyed by rule and series, with each rule's hold time
    as a column.
    """
    active = None
    for rule in rules:
        df = rule.active(samples, grid).select(
            F.lit(rule.name).alias("alert"), "labels", "t", F.col("value").cast("double").alias("value"),
            F.lit(rule.for_seconds * 1_000_000).cast("long").alias("_for_us"),
            F.lit(rule.severity).alias("severity"))
        active = df if active is None else active.unionByName(df)
    return (alert_states(active, grid, key=("alert", "labels"), for_col="_for_us")
            .select(*ALERT_COLUMNS))


# Routing: the first matching route picks the receiver.
PAGING_RECEIVER = "pagerduty-oncall"
DEFAULT_RECEIVER = "slack-warnings"


def _receiver() -> Column:
    return F.when(F.col("severity") == "critical", PAGING_RECEIVER).otherwise(DEFAULT_RECEIVER)


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Firing alerts with their receiver: critical pages, the rest goes to chat."""
    return (alerts.where(F.col("state") == "firing")
            .select("alert", "labels", "t", "severity", _receiver().alias("receiver")))


def incident_history(alerts: DataFrame, grid: Grid) -> DataFrame:
    """One row per episode, an unbroken run of evaluations at which an alert and label set has a row in ``alerts``: when it
    began, first fired and was over, and whom it reached. Episodes that last to the end of the grid aren't resolved."""
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long")
    run = F.col("k") - F.row_number().over(Window.partitionBy("alert", "labels").orderBy("k"))
    episodes = (alerts.withColumn("k", k).withColumn("run", run).groupBy("alert", "labels", "run")
                .agg(F.min("t").alias("active_from"), F.min(F.when(F.col("state") == "firing", F.col("t"))).alias("fired_at"), F.max("k").alias("last"), F.max("severity").alias("severity")))
    return episodes.select("alert", "labels", "active_from", "fired_at", F.when(F.col("last") < grid.last_k, grid.t_col(F.col("last") + 1)).alias("resolved_at"), "severity",
                           F.when(F.col("fired_at").isNotNull(), _receiver()).alias("receiver"))
