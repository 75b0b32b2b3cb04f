"""Claims warehouse models and the portal's claim reads.

Operators take and return DataFrames. Times and thresholds are explicit
arguments so every run is reproducible. The warehouse models follow the
layered shape raw -> staging -> analytics:

* ``stg_claims``: valid rows, normalised text.
* ``claims_clean``: the latest staged row per claim, with an amount tier.
* ``fraud_signals``: per-member 30-day activity and a suspicion flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.text import strip_unicode

VALID_STATUSES = ("pending", "approved", "rejected", "under_review")
RAW_COLUMNS = ("id", "member_id", "amount", "description", "status", "created_at")

# Rows tied on time are ordered by their own values, so reruns agree.
def _row_tie_break():
    return [F.col(c).desc_nulls_last() for c in ("id", "status", "amount", "description")]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.datetime,)):
        value = value.date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def stg_claims(raw: DataFrame) -> DataFrame:
    """Keep rows with an id and a positive amount; normalise text.

    The description is lower-cased and stripped of Unicode white space at
    both ends; the status is lower-cased but not trimmed.
    """
    return raw.where(F.col("id").isNotNull() & (F.col("amount") > 0)).select(
        F.col("id").alias("claim_id"),
        "member_id",
        F.col("amount").alias("claim_amount"),
        strip_unicode(F.lower("description")).alias("description"),
        F.lower("status").alias("status"),
        F.to_date("created_at").alias("claim_date"),
        F.col("created_at").alias("created_at_ts"),
    )


def amount_tier(df: DataFrame, amount_col: str = "claim_amount", high: int = 5000, medium: int = 1000) -> DataFrame:
    """``high`` above 5000, ``medium`` above 1000, otherwise ``low``."""
    amount = F.col(amount_col)
    return df.withColumn(
        "amount_tier",
        F.when(amount > high, "high").when(amount > medium, "medium").otherwise("low"),
    )


def latest_per_claim(staged: DataFrame) -> DataFrame:
    """One row per claim_id: the latest by ``created_at_ts``.

    Ties are broken on status, amount, description and member (descending,
    NULLs last) so that reruns keep the same row. The filter on the row number
    lets Spark limit each group before the shuffle.
    """
    w = Window.partitionBy("claim_id").orderBy(
        F.col("created_at_ts").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("claim_amount").desc_nulls_last(),
        F.col("description").desc_nulls_last(),
        F.col("member_id").desc_nulls_last(),
    )
    return staged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def claims_clean(staged: DataFrame) -> DataFrame:
    """Latest staged row per claim id plus its amount tier."""
    return amount_tier(latest_per_claim(staged))


def fraud_signals(clean: DataFrame, as_of, days: int = 30, max_claims: int = 10,
                  max_total: int = 20000, max_pending: int = 5) -> DataFrame:
    """Per-member activity since ``as_of - days`` (dates, no upper bound).

    The group-by runs as a partial plus final aggregate, so a member holding a
    large share of all claims is combined on the map side before the shuffle.
    """
    recent = clean.where(F.col("claim_date") >= F.date_sub(_date(as_of), days))
    agg = recent.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_claims_30d"),
        F.sum("claim_amount").alias("total_amount_30d"),
        F.avg(F.col("claim_amount").cast("double")).alias("avg_amount_30d"),
        F.count_if(F.col("status") == "pending").alias("pending_count"),
    )
    return agg.withColumn(
        "is_flagged",
        (F.col("total_claims_30d") > max_claims)
        | (F.col("total_amount_30d") > max_total)
        | (F.col("pending_count") > max_pending),
    )


def recent_raw_claims(raw: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Raw rows that can still matter for :func:`fraud_signals`.

    De-duplication keeps the latest row of a claim, so a row created before
    the window's first UTC day can never be the kept row of a claim dated
    inside the window (a NULL time loses to any time). Filtering on the raw
    timestamp first is therefore exact, and the range reaches the Parquet
    scan, shrinking the de-duplication shuffle to the window's rows.
    """
    start = F.to_timestamp(F.date_sub(_date(as_of), days))
    return raw.where(F.col("created_at") >= start)


def flagged_members(signals: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` flagged members, in member order."""
    return (signals.where("is_flagged")
            .select("member_id", "total_claims_30d", "is_flagged")
            .orderBy(F.col("member_id").asc_nulls_first())
            .limit(n))


def claims_totals(clean: DataFrame) -> DataFrame:
    """Global count and total amount of cleaned claims."""
    return clean.agg(F.count(F.lit(1)).alias("total"), F.sum("claim_amount").alias("total_amount"))


def daily_claim_counts(clean: DataFrame, n: int = 7) -> DataFrame:
    """Counts for the ``n`` latest claim dates (a NULL date sorts last)."""
    return (clean.groupBy("claim_date").agg(F.count(F.lit(1)).alias("claims"))
            .orderBy(F.col("claim_date").desc_nulls_last())
            .limit(n))


def status_summary(claims: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Count and amount per status for ``created_at > as_of - days``."""
    recent = claims.where(F.col("created_at") > _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))
    return recent.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_amount"),
    )


def latest_claims(claims: DataFrame, n: int = 50) -> DataFrame:
    """Newest ``n`` claims; NULL times first, as the operational database sorts."""
    return (claims.select(*RAW_COLUMNS)
            .orderBy(F.col("created_at").desc_nulls_first(), *_row_tie_break())
            .limit(n))


def member_recent_claims(claims: DataFrame, n: int = 100, status: str | None = None) -> DataFrame:
    """Latest ``n`` claims of every member, numbered from 1.

    ``row_number() <= n`` over a member window is planned with a partial
    per-partition group limit before the shuffle, so a member with millions of
    claims ships at most ``n`` rows per input partition.
    """
    rows = claims.where(F.col("member_id").isNotNull())
    if status is not None:
        rows = rows.where(F.col("status") == status)
    w = Window.partitionBy("member_id").orderBy(F.col("created_at").desc_nulls_first(), *_row_tie_break())
    return (rows.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("member_id", "position", "id", "amount", "description", "status", "created_at"))


def latest_member_rows(claims: DataFrame, n: int = 100) -> DataFrame:
    """Whole rows of the latest ``n`` claims of every member."""
    w = Window.partitionBy("member_id").orderBy(F.col("created_at").desc_nulls_first(), *_row_tie_break())
    return claims.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def top_active_members(claims: DataFrame, as_of, n: int = 1000, days: int = 30) -> DataFrame:
    """Members with the most claims where ``created_at > as_of - days``."""
    recent = claims.where(F.col("created_at") > _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))
    return (recent.groupBy("member_id").agg(F.count(F.lit(1)).alias("claim_count"))
            .orderBy(F.col("claim_count").desc(), F.col("member_id").asc_nulls_first())
            .limit(n))


def pending_worklist(claims: DataFrame, start=None, end=None) -> DataFrame:
    """Pending claims with an id, optionally with ``created_at`` in [start, end).

    A half-open range on the raw timestamp reaches the Parquet scan as pushed
    filters, and prunes quarter partitions when the table is laid out by
    :func:`claimscope.sources.claims_io.repartition_by_quarter`.
    """
    cond = (F.col("status") == "pending") & F.col("id").isNotNull()
    if start is not None:
        cond = cond & (F.col("created_at") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("created_at") < _ts(end))
    return claims.where(cond).select("id", "member_id", "claim_type", "amount", "created_at")


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def member_claims_json(claims: DataFrame, n: int = 100) -> DataFrame:
    """One JSON array per member of its latest ``n`` claims, newest first.

    Each member contributes at most ``n`` rows to the final collect, so the
    per-member list is bounded whatever the member's activity.
    """
    recent = member_recent_claims(claims, n)
    item = F.struct("position", F.struct("id", "member_id", "amount", "description", "status", "created_at").alias("c"))
    grouped = recent.groupBy("member_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return grouped.select(
        "member_id",
        F.to_json(F.transform("items", lambda x: x["c"]), JSON_OPTIONS).alias("claims_json"),
    )


def annual_limit_use(clean: DataFrame, policies: DataFrame) -> DataFrame:
    """Per insured member and calendar year with approved claims: their sum, what is left of the
    policy's annual limit, and the day on which they went past it.

    Claims are summed per day first, so the running total sees at most one row per day of a year.
    """
    daily = (clean.where((F.col("status") == "approved") & F.col("claim_date").isNotNull())
             .groupBy("member_id", "claim_date").agg(F.sum("claim_amount").alias("spent")).withColumn("year", F.year("claim_date")))
    running = F.sum("spent").over(Window.partitionBy("member_id", "year").orderBy("claim_date"))
    limits = policies.groupBy("member_id").agg(F.max("annual_limit_eur").alias("annual_limit_eur"))  # repeated policies count once
    used = (daily.withColumn("running", running).join(limits, "member_id").groupBy("member_id", "year", "annual_limit_eur")
            .agg(F.sum("spent").cast("decimal(20,2)").alias("approved_eur"), F.min(F.when(F.col("running") > F.col("annual_limit_eur"), F.col("claim_date"))).alias("exceeded_on")))
    return used.select("member_id", "year", "approved_eur", "annual_limit_eur",
                       (F.col("annual_limit_eur") - F.col("approved_eur")).cast("decimal(20,2)").alias("left_eur"), "exceeded_on")
