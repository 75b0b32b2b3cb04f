"""Continuous per-pod rate of matching log lines in event-time windows.

Windows are ``(w - r, w]`` for ``w`` on multiples of the step; Spark's
windows are ``[start, end)``, so the event time is shifted back by one
microsecond. The watermark bounds the state: lines later than the delay may
be dropped. The aggregate runs in update mode and each batch's updated
windows are written to a batch-keyed sink; the newest version of each
window is its count, so the table is complete also for a finite input whose
last windows the watermark never passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.series import label
from claimscope.session import new_work_dir
from claimscope.streaming.common import latest_per_key, run_available, stream_table, write_batch


def windowed_counts(logs: DataFrame, namespace: str = "default", needle: str = "ERROR", range_s: int = 300,
                    step_s: int = 60, delay: str = "10 minutes") -> DataFrame:
    hits = (logs.where((label("namespace") == F.lit(namespace)) & F.col("line").contains(needle))
            .select(label("pod").alias("pod"), (F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).alias("event_time")))
    return (hits.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", f"{range_s} seconds", f"{step_s} seconds"), "pod")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("pod", F.col("window.end").alias("window_end"), "lines",
                    (F.col("lines") / F.lit(float(range_s))).alias("per_second")))


def start(logs: DataFrame, out: str, trigger: dict | None = None, **params):
    counts = windowed_counts(logs, **params)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/windows", batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def current_windows(spark: SparkSession, out: str, range_s: int = 300, delay_s: int = 600) -> DataFrame:
    """The newest count of each window, and whether it is ``closed``: no line that still counts can fall into it.

    The newest window ends at most one range after the latest line, so the
    watermark is at least a range and the delay before that end.
    """
    windows = latest_per_key(f"{out}/windows", spark, ["pod", "window_end"])
    newest = windows.agg(F.max("window_end").alias("_newest"))
    closed = F.unix_micros("window_end") <= F.unix_micros("_newest") - (range_s + delay_s) * 1_000_000
    return windows.crossJoin(F.broadcast(newest)).select("pod", "window_end", "lines", "per_second", closed.alias("closed"))


def stream_log_rates(spark: SparkSession, tables_dir: str, out: str | None = None, namespace: str = "default",
                     needle: str = "ERROR") -> DataFrame:
    out = out or new_work_dir(spark, "stream-log-rates")
    run_available(start(stream_table(spark, tables_dir, "log_lines"), out, namespace=namespace, needle=needle))
    return current_windows(spark, out).drop("closed")


# Reference SQL: every window (w - 5 min, w] on whole minutes holding a line.
STREAM_LOG_RATES_SQL = """
WITH l AS (SELECT ts, json_extract_string(labels, '$."pod"') AS pod FROM log_lines
           WHERE json_extract_string(labels, '$."namespace"') = 'default' AND contains(line, 'ERROR')),
g AS (SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)) + INTERVAL 6 MINUTE,
                                    INTERVAL 1 MINUTE)) AS w FROM l)
SELECT pod, w AS window_end, count(*) AS lines, count(*) / 300.0 AS per_second
FROM l JOIN g ON l.ts > g.w - INTERVAL 5 MINUTE AND l.ts <= g.w GROUP BY pod, w
"""
