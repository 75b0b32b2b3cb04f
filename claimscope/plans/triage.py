"""Runnable triage jobs over claims, policies, stored decisions and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import triage as ops
from claimscope.plans.claims import claims_clean_sql, cleaned_claims
from claimscope.session import new_work_dir
from claimscope.sources.commits import append_new
from claimscope.sources.tables import read_table

# Default report time: the end of the last triaged day.
AS_OF_TS = "2026-07-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def sanitise_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sanitise_descriptions(_t(spark, tables_dir, "raw_claims"))


def lookup_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk lookup of every claim id that has a stored decision."""
    return ops.lookup_claims(_t(spark, tables_dir, "raw_claims"), _t(spark, tables_dir, "claim_triage"))


def claims_with_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.claims_with_policy(_t(spark, tables_dir, "raw_claims"), _t(spark, tables_dir, "policies"))


def claims_with_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.claims_with_decision(_t(spark, tables_dir, "raw_claims"), _t(spark, tables_dir, "claim_triage"))


def triage_context(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.triage_context(_t(spark, tables_dir, "raw_claims"), _t(spark, tables_dir, "policies"), n)


def rule_triage(spark: SparkSession, tables_dir: str, high_amount: float = 5000.0) -> DataFrame:
    return ops.rule_triage(triage_context(spark, tables_dir), high_amount).select("claim_id", "decision")


def parse_triage_replies(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate and gate all triage replies; append valid decisions to the audit table and the others, with their error, to a quarantine table, once per reply."""
    target = out or new_work_dir(spark, "triage-replies")
    run = new_work_dir(spark, "parsed-replies")
    ops.parse_triage_replies(_t(spark, tables_dir, "model_replies")).write.parquet(f"{run}/rows")
    parsed = spark.read.parquet(f"{run}/rows")
    rounded = F.round(F.col("confidence").cast("decimal(20,10)"), 3).cast("decimal(4,3)").alias("confidence")
    append_new(parsed.where("valid").select("reply_id", "claim_id", "decision", rounded, "reason", "model", "input_tokens", "output_tokens", "latency_ms", "created_at"),
               f"{target}/claim_triage", "reply_id")
    append_new(parsed.where("not valid").select("reply_id", "claim_id", "error", "created_at"), f"{target}/quarantine", "reply_id")
    return parsed.select("reply_id", "claim_id", "valid", "decision", "confidence", "reason", "error")


def parse_oncall_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_oncall_hypotheses(_t(spark, tables_dir, "model_replies"))


def low_confidence_audit(spark: SparkSession, tables_dir: str, threshold: float = 0.75) -> DataFrame:
    return ops.low_confidence_audit(_t(spark, tables_dir, "claim_triage"), threshold)


def triage_orphan_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.triage_orphan_claims(_t(spark, tables_dir, "claim_triage"), _t(spark, tables_dir, "raw_claims"))


def decision_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decision_metrics(_t(spark, tables_dir, "claim_triage"))


def triage_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.triage_dashboard(_t(spark, tables_dir, "claim_triage"))


def weekly_triage_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    return ops.weekly_triage_report(_t(spark, tables_dir, "claim_triage"), as_of)


def decision_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decision_drift(_t(spark, tables_dir, "claim_triage"))


def triage_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How claims were settled after the model's decisions on them, by confidence."""
    return ops.triage_calibration(_t(spark, tables_dir, "claim_triage"), cleaned_claims(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL

_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"
_SANITISED = (f"regexp_replace(regexp_replace(substring(coalesce(description, ''), 1, 500), "
              f"'(?i)(ignore|forget|disregard).{{0,30}}(instruction|prompt|above)', '', 'g'), "
              f"'^{_WS}+|{_WS}+$', '', 'g')")

SANITISE_DESCRIPTIONS_SQL = f"SELECT id, {_SANITISED} AS description FROM raw_claims"

LOOKUP_CLAIMS_SQL = f"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                   status DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST) AS rn
                 FROM raw_claims WHERE id IS NOT NULL) WHERE rn = 1),
ids AS (SELECT DISTINCT claim_id FROM claim_triage WHERE claim_id IS NOT NULL)
SELECT ids.claim_id, one.member_id, CAST(timezone('UTC', one.created_at) AS DATE) AS claim_date, one.claim_type,
       one.amount, CASE WHEN one.id IS NOT NULL THEN {_SANITISED} END AS description, one.status,
       CASE WHEN one.id IS NULL THEN 'No claim found with id=' || ids.claim_id END AS error
FROM ids LEFT JOIN one ON one.id = ids.claim_id
"""

CLAIMS_WITH_POLICY_SQL = """
SELECT c.id AS claim_id, c.member_id, c.claim_type, c.amount, p.plan_type
FROM raw_claims c JOIN policies p ON p.member_id = c.member_id WHERE c.status = 'pending'
"""

CLAIMS_WITH_DECISION_SQL = """
SELECT c.id AS claim_id, c.claim_type, c.amount, t.decision, t.confidence, t.reason, t.created_at AS triaged_at
FROM raw_claims c JOIN claim_triage t ON t.claim_id = c.id
"""

LOW_CONFIDENCE_AUDIT_SQL = """
SELECT triage_id, claim_id, decision, confidence, reason, created_at FROM claim_triage WHERE confidence < 0.75
"""

TRIAGE_ORPHAN_CLAIMS_SQL = """
SELECT triage_id, claim_id FROM claim_triage t
WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_claims c WHERE c.id = t.claim_id)
"""

DECISION_METRICS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS LAST,
                                              triage_id DESC) AS rn
                 FROM claim_triage WHERE claim_id IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT claim_id, decision, 'llm_input_tokens_total' AS metric, CAST(input_tokens AS DOUBLE) AS value FROM latest
  UNION ALL SELECT claim_id, decision, 'llm_output_tokens_total', CAST(output_tokens AS DOUBLE) FROM latest
  UNION ALL SELECT claim_id, decision, 'llm_latency_ms', CAST(latency_ms AS DOUBLE) FROM latest
  UNION ALL SELECT claim_id, decision, 'llm_cost_usd',
                   input_tokens * 3 / 1000000.0 + output_tokens * 15 / 1000000.0 FROM latest)
SELECT * FROM m WHERE value IS NOT NULL
"""

TRIAGE_DASHBOARD_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, decision, count(*) AS claims,
       coalesce(sum(input_tokens), 0) AS input_tokens, coalesce(sum(output_tokens), 0) AS output_tokens,
       coalesce(sum(input_tokens), 0) * 3 / 1000000.0 + coalesce(sum(output_tokens), 0) * 15 / 1000000.0 AS cost_usd,
       avg(latency_ms) AS mean_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       count(*) FILTER (WHERE reason = 'circuit breaker trip — routed to manual review') AS breaker_trips
FROM claim_triage GROUP BY 1, 2
"""

WEEKLY_TRIAGE_REPORT_SQL = f"""
WITH w AS (
  SELECT *, created_at >= TIMESTAMPTZ '{AS_OF_TS}+00' - INTERVAL 7 DAY AS this,
         coalesce(input_tokens, 0) * 3 / 1000000.0 + coalesce(output_tokens, 0) * 15 / 1000000.0 AS cost
  FROM claim_triage
  WHERE created_at >= TIMESTAMPTZ '{AS_OF_TS}+00' - INTERVAL 14 DAY AND created_at < TIMESTAMPTZ '{AS_OF_TS}+00'),
tot AS (SELECT count(*) FILTER (WHERE this) AS n FROM w)
SELECT decision, count(*) FILTER (WHERE this) AS claims,
       CASE WHEN max(tot.n) > 0 THEN count(*) FILTER (WHERE this) / max(tot.n) END AS share,
       avg(CAST(confidence AS DOUBLE)) FILTER (WHERE this) AS avg_confidence,
       coalesce(sum(cost) FILTER (WHERE this), 0) AS cost_usd,
       coalesce(sum(cost) FILTER (WHERE NOT this), 0) AS prev_cost_usd,
       count(*) FILTER (WHERE this AND latency_ms > 5000) AS slow_claims,
       count(*) FILTER (WHERE this AND reason = 'circuit breaker trip — routed to manual review') AS breaker_trips
FROM w, tot GROUP BY decision
"""

DECISION_DRIFT_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS decisions,
       count(*) FILTER (WHERE decision = 'reject') / count(*) AS reject_share,
       count(*) FILTER (WHERE decision = 'review') / count(*) AS review_share,
       count(*) FILTER (WHERE decision = 'reject') / count(*) > 0.3 AS high_reject,
       count(*) FILTER (WHERE decision = 'review') / count(*) > 0.25 AS high_review
FROM claim_triage WHERE created_at IS NOT NULL GROUP BY 1
"""

RULE_TRIAGE_SQL = """
WITH pend AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                   amount DESC NULLS LAST, member_id DESC NULLS LAST, claim_type DESC NULLS LAST,
                   description DESC NULLS LAST) AS rn
                 FROM raw_claims WHERE status = 'pending' AND id IS NOT NULL) WHERE rn = 1),
hist AS (
  SELECT * FROM (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS d,
                        row_number() OVER (PARTITION BY member_id ORDER BY CAST(timezone('UTC', created_at) AS DATE)
                          DESC NULLS FIRST, created_at DESC NULLS FIRST, id DESC NULLS LAST, status DESC NULLS LAST,
                          amount DESC NULLS LAST) AS pos
                 FROM raw_claims WHERE member_id IS NOT NULL) WHERE pos <= 10),
dup AS (
  SELECT DISTINCT p.id FROM pend p JOIN hist h ON h.member_id = p.member_id
  WHERE h.id <> p.id AND h.d = CAST(timezone('UTC', p.created_at) AS DATE)
    AND h.claim_type = p.claim_type AND h.amount = p.amount)
SELECT p.id AS claim_id,
       CASE WHEN pol.member_id IS NULL THEN 'review'
            WHEN NOT coalesce(list_contains(coalesce(pol.covered_services, []), p.claim_type), false) THEN 'reject'
            WHEN p.amount IS NULL THEN 'review'
            WHEN p.amount > pol.annual_limit_eur THEN 'review'
            WHEN p.amount > 5000 THEN 'review'
            WHEN p.id IN (SELECT id FROM dup) THEN 'review'
            ELSE 'approve' END AS decision
FROM pend p LEFT JOIN policies pol ON pol.member_id = p.member_id
"""

def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_T = _strip("text")
_INNER = _strip(f"regexp_replace(split_part(substr({_T}, 4), '```', 1), '^json', '')")
_UNFENCED = f"CASE WHEN starts_with({_T}, '```') THEN {_INNER} ELSE {_T} END"

PARSE_TRIAGE_REPLIES_SQL = f"""
WITH u AS (SELECT reply_id, claim_id, text, {_UNFENCED} AS x FROM model_replies WHERE agent = 'triage'),
c AS (SELECT *, CASE WHEN starts_with(x, '{{') THEN x
                     WHEN regexp_matches(x, '\\{{[^{{}}]*\\}}') THEN regexp_extract(x, '\\{{[^{{}}]*\\}}')
                     ELSE x END AS j0 FROM u),
v AS (SELECT *, CASE WHEN starts_with(j0, '{{') AND json_valid(j0) THEN j0 END AS j FROM c),
f AS (SELECT *,
        CASE WHEN json_type(j, '$.decision') = 'VARCHAR' THEN json_extract_string(j, '$.decision') END AS d,
        CASE WHEN json_type(j, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN CAST(json_extract_string(j, '$.confidence') AS DOUBLE)
             WHEN json_type(j, '$.confidence') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.confidence') AS DOUBLE)
        END AS c,
        CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS r
      FROM v),
e AS (SELECT *, CASE WHEN text IS NULL OR trim(text) = '' THEN 'empty response'
                     WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'response is not a single JSON object'
                     WHEN d IS NULL OR d NOT IN ('approve', 'review', 'reject')
                       THEN 'decision must be approve, review or reject'
                     WHEN c IS NULL OR isnan(c) OR c < 0 OR c > 1 THEN 'confidence must be a number in [0, 1]'
                     WHEN r IS NULL THEN 'reason must be a string' END AS error FROM f)
SELECT reply_id, claim_id, error IS NULL AS valid,
       CASE WHEN error IS NULL THEN CASE WHEN c < 0.75 AND d <> 'review' THEN 'review' ELSE d END END AS decision,
       CASE WHEN error IS NULL THEN c END AS confidence,
       CASE WHEN error IS NULL THEN CASE WHEN c < 0.75 AND d <> 'review'
                                         THEN '[confidence gate] original=' || d || ' — ' || r ELSE r END END AS reason,
       error
FROM e
"""


def _str_list(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(j, {path}) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
            f"CAST(json_extract(j, {path}) AS JSON[]), lambda e: json_type(e) = 'VARCHAR')), true) "
            f"THEN CAST(from_json(json_extract(j, {path}), '[\"VARCHAR\"]') AS VARCHAR[]) END")


def _str(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


PARSE_ONCALL_HYPOTHESES_SQL = f"""
WITH u AS (SELECT reply_id, alert_name, text, {_UNFENCED} AS x FROM model_replies WHERE agent = 'oncall'),
c AS (SELECT *, CASE WHEN starts_with(x, '{{') THEN x
                     WHEN regexp_matches(x, '(?s)\\{{.*\\}}') THEN regexp_extract(x, '(?s)\\{{.*\\}}')
                     ELSE x END AS t FROM u),
v AS (SELECT *, CASE WHEN starts_with(t, '{{') AND json_valid(t) THEN t END AS j FROM c)
SELECT reply_id, alert_name,
       coalesce(text IS NOT NULL AND j IS NOT NULL, false) AS parsed,
       CASE WHEN text IS NULL THEN 'No text in response' WHEN j IS NOT NULL THEN {_str('summary')}
            WHEN t = '' THEN 'No structured response' ELSE substr(t, 1, 200) END AS summary,
       CASE WHEN text IS NULL THEN 'unknown' WHEN j IS NOT NULL THEN {_str('likely_cause')}
            ELSE 'See summary — model returned unstructured output' END AS likely_cause,
       CASE WHEN text IS NULL THEN [] WHEN j IS NOT NULL THEN {_str_list('evidence')} ELSE [] END AS evidence,
       CASE WHEN text IS NULL THEN [] WHEN j IS NOT NULL THEN {_str_list('recommended_actions')}
            ELSE ['Review raw model output', 'Investigate manually'] END AS recommended_actions,
       CASE WHEN text IS NULL THEN 'medium' WHEN j IS NOT NULL THEN {_str('severity')} ELSE 'medium' END AS severity
FROM v
"""

TRIAGE_CALIBRATION_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY model, claim_id ORDER BY created_at DESC NULLS LAST, triage_id DESC NULLS LAST) AS rn
           FROM claim_triage WHERE claim_id IS NOT NULL AND reason IS DISTINCT FROM 'circuit breaker trip — routed to manual review'),
d AS (SELECT model, claim_id, confidence, CASE WHEN starts_with(reason, '[confidence gate] original=')
             THEN split_part(substr(reason, 28), ' — ', 1) ELSE decision END AS decision FROM t WHERE rn = 1)
SELECT model, decision, CAST(floor(confidence * 10) / 10 AS DECIMAL(3,1)) AS confidence_from, count(*) FILTER (WHERE status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'rejected') AS rejected, count(*) FILTER (WHERE status = 'approved') / count(*) AS approved_share
FROM d JOIN ({claims_clean_sql()}) c USING (claim_id) WHERE status IN ('approved', 'rejected') GROUP BY 1, 2, 3
"""
