"""Streaming triage of claim events against the static policy table.

Each event is validated, decided by the written rules, and written to one
of two sinks: decisions or dead letters. Once more events than the alert
threshold are dead-lettered in all, each batch that adds some writes an alert row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.session import new_work_dir
from claimscope.sources.tables import read_table
from claimscope.streaming.common import run_available, stream_table, write_batch

DEAD_LETTER_ALERT_THRESHOLD = 10
HIGH_AMOUNT = 5000.0


def decide_events(events: DataFrame, policies: DataFrame, high_amount: float = HIGH_AMOUNT) -> DataFrame:
    """Validate and decide each event; works on batch and streaming input."""
    invalid = (F.col("id").isNull() | F.col("member_id").isNull() | F.col("amount").isNull()
               | F.col("claim_type").isNull() | (F.col("amount") <= 0))
    pol = policies.select("member_id", "annual_limit_eur", "covered_services", F.lit(True).alias("_has_policy"))
    joined = events.join(pol, "member_id", "left")
    covered = F.coalesce(F.array_contains(F.coalesce("covered_services", F.array().cast("array<string>")),
                                          F.col("claim_type")), F.lit(False))
    decision = (F.when(F.col("_has_policy").isNull(), "review")
                .when(~covered, "reject")
                .when(F.col("amount") > F.col("annual_limit_eur"), "review")
                .when(F.col("amount") > F.lit(high_amount), "review")
                .otherwise("approve"))
    return joined.select(F.col("id").alias("claim_id"), "member_id", "claim_type",
                         F.coalesce(invalid, F.lit(True)).alias("dead_letter"),
                         F.when(~F.coalesce(invalid, F.lit(True)), decision).alias("decision"))


def start(events: DataFrame, policies: DataFrame, out: str, trigger: dict | None = None):
    """Start the triage stream writing ``decisions``, ``dead_letters`` and
    ``alerts`` under ``out``; returns the running query."""
    decided = decide_events(events, policies)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(~F.col("dead_letter")), f"{out}/decisions", batch_id)
        dead = batch.where(F.col("dead_letter"))
        write_batch(dead, f"{out}/dead_letters", batch_id)
        so_far = batch.sparkSession.read.parquet(f"{out}/dead_letters").where(F.col("batch_id") <= batch_id)
        alert = (so_far.agg(F.count(F.lit(1)).alias("dead_letters"), F.max("batch_id").alias("last")).where(F.col("last") == batch_id)
                 .where(F.col("dead_letters") > DEAD_LETTER_ALERT_THRESHOLD)
                 .select(F.lit("ClaimEventsDeadLettered").alias("alert"), "dead_letters"))
        write_batch(alert, f"{out}/alerts", batch_id)
        batch.unpersist()

    writer = decided.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_claim_triage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run the stream over the claim events available now; returns every
    decided and dead-lettered event."""
    out = out or new_work_dir(spark, "stream-triage")
    run_available(start(stream_table(spark, tables_dir, "raw_claims"), read_table(spark, tables_dir, "policies"), out))
    cols = ["claim_id", "member_id", "claim_type", "dead_letter", "decision"]
    return (spark.read.parquet(f"{out}/decisions").select(*cols)
            .unionByName(spark.read.parquet(f"{out}/dead_letters").select(*cols)))


# Reference SQL: the final result of the stream over all events.
_INVALID = "(c.id IS NULL OR c.member_id IS NULL OR c.amount IS NULL OR c.claim_type IS NULL OR c.amount <= 0)"

STREAM_CLAIM_TRIAGE_SQL = f"""
SELECT c.id AS claim_id, c.member_id, c.claim_type, {_INVALID} AS dead_letter,
       CASE WHEN NOT {_INVALID} THEN
         CASE WHEN p.member_id IS NULL THEN 'review'
              WHEN NOT coalesce(list_contains(coalesce(p.covered_services, []), c.claim_type), false) THEN 'reject'
              WHEN c.amount > p.annual_limit_eur THEN 'review'
              WHEN c.amount > {HIGH_AMOUNT} THEN 'review'
              ELSE 'approve' END
       END AS decision
FROM raw_claims c LEFT JOIN policies p ON p.member_id = c.member_id
"""
