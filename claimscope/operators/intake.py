"""Bulk claim intake: validation, defaults and new ids.

New ids are dense above the current maximum without a global window:
each row gets its partition's offset (a running sum over per-partition
counts, one row per partition) plus its position in the partition. The
positions come from ``monotonically_increasing_id``, so the indexed rows
are checkpointed before they are used twice; a retried task then cannot
hand out different ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.claims import _ts
from claimscope.session import checkpoint_root

REQUIRED_REASON = "member_id and amount are required"
PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Attach a 0-based dense index, unique across the DataFrame."""
    checkpoint_root(df.sparkSession)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), PARTITION_BITS))
              .checkpoint())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos")).drop("_pid", "_pos", "_off"))


def ingest_claims(submissions: DataFrame, existing_ids: DataFrame, as_of) -> DataFrame:
    """Accept or reject each submission; accepted rows get defaults and ids.

    Rejected: member_id NULL or empty, or amount NULL or zero (negative
    amounts pass). Accepted rows get status 'pending', an empty description
    when none was given, ``created_at = as_of`` and a new id above every
    existing one.
    """
    member_ok = F.col("member_id").isNotNull() & (F.col("member_id") != "")
    amount_ok = F.col("amount").isNotNull() & (F.col("amount") != 0)
    s = submissions.select(F.col("id").alias("submission_ref"), "member_id", "amount", "description",
                           (member_ok & amount_ok).alias("accepted"))
    top = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    accepted = dense_index(s.where("accepted"), "_idx").crossJoin(F.broadcast(top))
    ok = accepted.select(
        "submission_ref", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        (F.col("_max") + F.col("_idx") + 1).alias("claim_id"), "member_id", "amount",
        F.coalesce(F.col("description"), F.lit("")).alias("description"), F.lit("pending").alias("status"),
        _ts(as_of).alias("created_at"))
    rejected = s.where(~F.col("accepted")).select(
        "submission_ref", F.lit(False).alias("accepted"), F.lit(REQUIRED_REASON).alias("reason"),
        F.lit(None).cast("long").alias("claim_id"), "member_id", "amount", "description",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("timestamp").alias("created_at"))
    return ok.unionByName(rejected)
