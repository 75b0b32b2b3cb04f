"""Runnable claims jobs: each reads the raw tables of a folder and applies the
warehouse models with the run's parameters.

Reference SQL (DuckDB dialect, over views named after the tables) states what
each job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import claims as ops
from claimscope.sources.tables import read_table

# Default run date: the day after the last full day of claims.
AS_OF_DATE = "2026-07-01"
AS_OF_TS = "2026-07-01 00:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_claims")


def staged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stg_claims(_raw(spark, tables_dir))


def cleaned_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.claims_clean(staged_claims(spark, tables_dir))


def stg_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model of the raw claims."""
    return staged_claims(spark, tables_dir)


def claims_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest staged row per claim, with its amount tier."""
    return cleaned_claims(spark, tables_dir)


def fraud_signals(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE, days: int = 30) -> DataFrame:
    """Per-member 30-day fraud signals with the suspicion flag.

    Only raw rows from the window's first day on are read (an exact
    pre-filter, see :func:`claimscope.operators.claims.recent_raw_claims`).
    """
    recent = ops.recent_raw_claims(_raw(spark, tables_dir), as_of, days)
    return ops.fraud_signals(ops.claims_clean(ops.stg_claims(recent)), as_of, days)


def flagged_members(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DATE, n: int = 10) -> DataFrame:
    """Spot check of up to ``n`` flagged members."""
    return ops.flagged_members(fraud_signals(spark, tables_dir, as_of), n)


def claims_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.claims_totals(cleaned_claims(spark, tables_dir))


def daily_claim_counts(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return ops.daily_claim_counts(cleaned_claims(spark, tables_dir), n)


def status_summary(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, days: int = 90) -> DataFrame:
    return ops.status_summary(_raw(spark, tables_dir), as_of, days)


def latest_claims(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ops.latest_claims(_raw(spark, tables_dir), n)


def member_recent_claims(spark: SparkSession, tables_dir: str, n: int = 100, status: str | None = None) -> DataFrame:
    return ops.member_recent_claims(_raw(spark, tables_dir), n, status)


def top_active_members(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, n: int = 1000) -> DataFrame:
    return ops.top_active_members(_raw(spark, tables_dir), as_of, n)


def pending_worklist(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    return ops.pending_worklist(_raw(spark, tables_dir), start, end)


def member_claims_json(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ops.member_claims_json(_raw(spark, tables_dir), n)


def annual_limit_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its policy's annual limit each member has used, and when approved claims went past it."""
    return ops.annual_limit_use(cleaned_claims(spark, tables_dir), read_table(spark, tables_dir, "policies"))


# ---------------------------------------------------------------------------
# Reference SQL

_RAW_TIE_BREAK = "id DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST"

_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"

def stg_claims_sql(source: str = "raw_claims") -> str:
    return f"""
SELECT id AS claim_id, member_id, amount AS claim_amount,
       regexp_replace(lower(description), '^{_WS}+|{_WS}+$', '', 'g') AS description,
       lower(status) AS status,
       CAST(timezone('UTC', created_at) AS DATE) AS claim_date,
       created_at AS created_at_ts
FROM {source}
WHERE id IS NOT NULL AND amount > 0
"""


def claims_clean_sql(source: str = "raw_claims") -> str:
    return f"""
WITH stg AS ({stg_claims_sql(source)}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY claim_id
      ORDER BY created_at_ts DESC NULLS LAST, status DESC NULLS LAST, claim_amount DESC NULLS LAST,
               description DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM stg)
SELECT claim_id, member_id, claim_amount, description, status, claim_date, created_at_ts,
       CASE WHEN claim_amount > 5000 THEN 'high' WHEN claim_amount > 1000 THEN 'medium' ELSE 'low' END AS amount_tier
FROM ranked WHERE rn = 1
"""


def fraud_signals_sql(source: str = "raw_claims", as_of: str = AS_OF_DATE) -> str:
    return f"""
WITH clean AS ({claims_clean_sql(source)})
SELECT member_id,
       count(*) AS total_claims_30d,
       sum(claim_amount) AS total_amount_30d,
       avg(CAST(claim_amount AS DOUBLE)) AS avg_amount_30d,
       count(*) FILTER (WHERE status = 'pending') AS pending_count,
       (count(*) > 10 OR sum(claim_amount) > 20000 OR count(*) FILTER (WHERE status = 'pending') > 5) AS is_flagged
FROM clean
WHERE claim_date >= CAST(DATE '{as_of}' - INTERVAL 30 DAY AS DATE)
GROUP BY member_id
"""


STG_CLAIMS_SQL = stg_claims_sql()
CLAIMS_CLEAN_SQL = claims_clean_sql()
FRAUD_SIGNALS_SQL = fraud_signals_sql()

FLAGGED_MEMBERS_SQL = f"""
SELECT member_id, total_claims_30d, is_flagged FROM ({FRAUD_SIGNALS_SQL})
WHERE is_flagged ORDER BY member_id NULLS FIRST LIMIT 10
"""

CLAIMS_TOTALS_SQL = f"""
SELECT count(*) AS total, sum(claim_amount) AS total_amount FROM ({CLAIMS_CLEAN_SQL})
"""

DAILY_CLAIM_COUNTS_SQL = f"""
SELECT claim_date, count(*) AS claims FROM ({CLAIMS_CLEAN_SQL})
GROUP BY claim_date ORDER BY claim_date DESC NULLS LAST LIMIT 7
"""

STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS count, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM raw_claims
WHERE created_at > TIMESTAMPTZ '{AS_OF_TS}+00' - INTERVAL 90 DAY
GROUP BY status
"""

LATEST_CLAIMS_SQL = """
SELECT id, member_id, amount, description, status, created_at FROM raw_claims
ORDER BY created_at DESC NULLS FIRST, id DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
         description DESC NULLS LAST LIMIT 50
"""

MEMBER_RECENT_CLAIMS_SQL = f"""
SELECT member_id, position, id, amount, description, status, created_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY member_id
                                    ORDER BY created_at DESC NULLS FIRST, {_RAW_TIE_BREAK}) AS INTEGER) AS position
  FROM raw_claims WHERE member_id IS NOT NULL)
WHERE position <= 100
"""

TOP_ACTIVE_MEMBERS_SQL = f"""
SELECT member_id, count(*) AS claim_count FROM raw_claims
WHERE created_at > TIMESTAMPTZ '{AS_OF_TS}+00' - INTERVAL 30 DAY
GROUP BY member_id ORDER BY claim_count DESC, member_id NULLS FIRST LIMIT 1000
"""

PENDING_WORKLIST_SQL = """
SELECT id, member_id, claim_type, amount, created_at FROM raw_claims
WHERE status = 'pending' AND id IS NOT NULL
"""

ANNUAL_LIMIT_USE_SQL = f"""
WITH d AS (SELECT member_id, year(claim_date) AS year, claim_date, sum(claim_amount) AS spent FROM ({claims_clean_sql()})
           WHERE status = 'approved' AND claim_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(spent) OVER (PARTITION BY member_id, year ORDER BY claim_date) AS running FROM d),
p AS (SELECT member_id, max(annual_limit_eur) AS annual_limit_eur FROM policies GROUP BY 1)
SELECT member_id, year, sum(spent) AS approved_eur, annual_limit_eur, annual_limit_eur - sum(spent) AS left_eur,
       min(claim_date) FILTER (WHERE running > annual_limit_eur) AS exceeded_on
FROM r JOIN p USING (member_id) GROUP BY member_id, year, annual_limit_eur
"""
