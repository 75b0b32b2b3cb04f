"""Runnable cost reports over the billing export and cluster resource requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import cost as ops
from claimscope.operators.series import distinct_samples
from claimscope.sources.tables import read_table

# Default report date: the day after the last billed day.
AS_OF_DATE = "2026-07-01"
# Default unit prices (USD): one vCPU-hour and one GiB-hour of an on-demand node.
CPU_PRICE = 0.031611
MEMORY_PRICE = 0.004237


def scan_billing_export(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE, days: int = 30) -> DataFrame:
    return ops.scan_billing_export(read_table(spark, tables_dir, "billing_export"), as_of, days)


def cost_by_label(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE,
                  key: str = "k8s-namespace") -> DataFrame:
    return ops.cost_by_label(scan_billing_export(spark, tables_dir, as_of), key)


def cost_by_team_month(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    return ops.cost_by_team_month(scan_billing_export(spark, tables_dir, as_of))


def budget_crossings(spark: SparkSession, tables_dir: str, budget: float = 200.0,
                     thresholds: tuple = (0.8, 1.0)) -> DataFrame:
    return ops.budget_crossings(read_table(spark, tables_dir, "billing_export"), budget, thresholds)


def allocate_cost(spark: SparkSession, tables_dir: str, cpu_price: float = CPU_PRICE,
                  memory_price: float = MEMORY_PRICE, key: str = "namespace") -> DataFrame:
    samples = read_table(spark, tables_dir, "samples").where("metric = 'kube_pod_container_resource_requests'")
    return ops.allocate_cost(distinct_samples(samples), cpu_price, memory_price, key)


def chargeback_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge each month's whole bill to teams: their own cost and a proportional share of what nobody labelled."""
    return ops.chargeback_statement(read_table(spark, tables_dir, "billing_export"))


# ---------------------------------------------------------------------------
# Reference SQL

SCAN_BILLING_EXPORT_SQL = f"""
SELECT * FROM billing_export WHERE partition_date >= CAST(DATE '{AS_OF_DATE}' - INTERVAL 30 DAY AS DATE)
"""

_LABELS = "unnest(from_json(labels, '[{\"key\":\"VARCHAR\",\"value\":\"VARCHAR\"}]')) AS l"

COST_BY_LABEL_SQL = f"""
WITH e AS (SELECT cost, {_LABELS} FROM ({SCAN_BILLING_EXPORT_SQL}))
SELECT l.value AS value, sum(cost) AS total_cost FROM e WHERE l.key = 'k8s-namespace' GROUP BY 1
"""

COST_BY_TEAM_MONTH_SQL = f"""
WITH e AS (SELECT cost, invoice_month, {_LABELS} FROM ({SCAN_BILLING_EXPORT_SQL}))
SELECT l.value AS team, invoice_month, sum(cost) AS total_cost FROM e WHERE l.key = 'team' GROUP BY 1, 2
"""

BUDGET_CROSSINGS_SQL = """
WITH daily AS (
  SELECT project_id, CAST(timezone('UTC', usage_start_time) AS DATE) AS day, sum(cost) AS spend
  FROM billing_export GROUP BY 1, 2),
run AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         sum(spend) OVER (PARTITION BY project_id, strftime(day, '%Y-%m') ORDER BY day) AS spend_to_date
  FROM daily),
th AS (SELECT unnest([0.8, 1.0]) AS threshold)
SELECT project_id, month, threshold, min(day) AS crossed_on,
       CAST(arg_min(spend_to_date, day) AS DECIMAL(28,6)) AS spend_to_date
FROM run, th WHERE spend_to_date >= threshold * 200 GROUP BY 1, 2, 3
"""

ALLOCATE_COST_SQL = f"""
WITH s AS (SELECT DISTINCT ON (labels, ts) labels, ts, value FROM samples
           WHERE metric = 'kube_pod_container_resource_requests'),
e AS (SELECT coalesce(nullif(json_extract_string(labels, '$."namespace"'), ''), 'unallocated') AS allocation,
             json_extract_string(labels, '$."resource"') AS resource, value FROM s)
SELECT allocation,
       sum(CASE WHEN resource = 'cpu' THEN value * 15 / 3600.0 ELSE 0 END) AS cpu_core_hours,
       sum(CASE WHEN resource = 'memory' THEN value / 1073741824.0 * 15 / 3600.0 ELSE 0 END) AS memory_gib_hours,
       sum(CASE WHEN resource = 'cpu' THEN value * 15 / 3600.0 ELSE 0 END) * {CPU_PRICE}
       + sum(CASE WHEN resource = 'memory' THEN value / 1073741824.0 * 15 / 3600.0 ELSE 0 END) * {MEMORY_PRICE} AS cost
FROM e WHERE resource IN ('cpu', 'memory') GROUP BY 1
"""

CHARGEBACK_STATEMENT_SQL = """
WITH b AS (SELECT currency, invoice_month, cost,
                  nullif(list_filter(from_json(labels, '[{"key":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.key = 'team')[1].value, '') AS team FROM billing_export),
t AS (SELECT currency, invoice_month, team, sum(cost) AS direct FROM b WHERE team IS NOT NULL GROUP BY ALL),
m AS (SELECT currency, invoice_month, coalesce(sum(cost) FILTER (WHERE team IS NOT NULL), 0) AS direct,
             coalesce(sum(cost) FILTER (WHERE team IS NULL), 0) AS shared, count(*) FILTER (WHERE team IS NULL) AS n FROM b GROUP BY ALL),
s AS (SELECT t.*, CASE WHEN m.direct = 0 THEN 0 ELSE CAST(m.shared AS DOUBLE) * CAST(t.direct AS DOUBLE) / CAST(m.direct AS DOUBLE) END AS shared
      FROM t JOIN m ON m.currency IS NOT DISTINCT FROM t.currency AND m.invoice_month IS NOT DISTINCT FROM t.invoice_month
      UNION ALL SELECT currency, invoice_month, NULL, 0, CAST(shared AS DOUBLE) FROM m WHERE direct = 0 AND n > 0)
SELECT currency, invoice_month, team, direct AS direct_cost, shared AS shared_cost, CAST(direct AS DOUBLE) + shared AS total_cost FROM s
"""
