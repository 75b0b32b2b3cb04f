"""Keep members' recent-claims documents and the status summary current as
new claims stream in.

Each micro-batch merges its rows into the latest claims of the members it
touches and commits those lists and documents as their new version; the status
summary is replaced as a whole. Every few batches the newest versions are
written together, so a batch reads one snapshot and the few changes since,
however long the stream has run. Each table's log says which batches it
holds, so a replayed batch changes nothing, and one that stopped half-way is finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.claims import _ts, latest_member_rows, member_claims_json
from claimscope.session import new_work_dir
from claimscope.sources.commits import CommitLog, VersionedRows
from claimscope.sources.tables import STREAMED
from claimscope.streaming.common import run_available, stream_table

AS_OF_TS = "2026-07-01 00:00:00"
VIEW_SCHEMA = "member_id string, claims_json string"
SUMMARY_SCHEMA = "status string, count long, total_amount decimal(38,2)"


def _versioned(spark: SparkSession, table: str, schema: str, **options) -> VersionedRows:
    return VersionedRows(CommitLog(spark, table), spark.createDataFrame([], schema).schema, "member_id", **options)


def _latest(spark: SparkSession, out: str, **options) -> VersionedRows:
    return _versioned(spark, f"{out}/latest_claims", STREAMED["raw_claims"], **options)


def _views(spark: SparkSession, out: str, **options) -> VersionedRows:
    return _versioned(spark, f"{out}/member_views", VIEW_SCHEMA, **options)


def _summary_part(rows: DataFrame, as_of, days: int) -> DataFrame:
    recent = rows.where(F.col("created_at") > _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))
    return recent.groupBy("status").agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"))


def refresh(batch: DataFrame, batch_id: int, out: str, n: int = 100, as_of=AS_OF_TS, days: int = 90, **options) -> None:
    """Bring the lists, documents and summary under ``out`` up to date with one batch of claims."""
    spark = batch.sparkSession
    lists, views, summary = _latest(spark, out, **options), _views(spark, out, **options), CommitLog(spark, f"{out}/status_summary")
    batch.persist()
    if not lists.done(batch_id):
        rows = batch.where(F.col("member_id").isNotNull())
        stored = lists.current(rows.select("member_id").distinct()).drop("version")
        lists.replace(latest_member_rows(rows.unionByName(stored), n), batch_id)
    if not views.done(batch_id):
        views.replace(member_claims_json(lists.current().where(F.col("version") == batch_id), n), batch_id)
    if not summary.reached(batch_id):
        both = summary.read(SUMMARY_SCHEMA).unionByName(_summary_part(batch, as_of, days))
        total = both.groupBy("status").agg(F.sum("count").alias("count"), F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
        summary.append(total, str(batch_id), instead_of_all=True)
    batch.unpersist()


def start(claims: DataFrame, out: str, n: int = 100, as_of=AS_OF_TS, days: int = 90, trigger: dict | None = None):
    return (claims.writeStream.foreachBatch(lambda batch, batch_id: refresh(batch, batch_id, out, n, as_of, days))
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def current_views(spark: SparkSession, out: str) -> DataFrame:
    return _views(spark, out).current().select("member_id", "claims_json")


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    return CommitLog(spark, f"{out}/status_summary").read(SUMMARY_SCHEMA).withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))


def stream_member_views(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "stream-member-views")
    run_available(start(stream_table(spark, tables_dir, "raw_claims"), out))
    return current_views(spark, out)


def stream_status_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Claim count and total amount per status of the last 90 days, kept current by the same stream."""
    out = out or new_work_dir(spark, "stream-status-summary")
    run_available(start(stream_table(spark, tables_dir, "raw_claims"), out))
    return current_summary(spark, out)
