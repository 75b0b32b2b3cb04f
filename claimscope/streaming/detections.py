"""Runtime detection rules and trace-policy matches on streamed kernel events.

Both rule packs are stateless projections, so the streaming plan is the
batch plan on ``readStream``; nothing is buffered and every event is
evaluated however late it arrives. The file sink's commit log makes the
output exactly-once across restarts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import security
from claimscope.plans import observability
from claimscope.session import new_work_dir
from claimscope.streaming.common import run_available, stream_table


def detections(events: DataFrame) -> DataFrame:
    """One row per event and matching rule or policy, in a single pass over the events."""
    in_app = F.col("namespace") == security.APP_NAMESPACE
    policies = [replace(p, condition=in_app & p.condition) for p in security.trace_policies()]
    found = security.apply_detections(events, [*security.runtime_rules(), *policies], "name", "level")
    source = F.when(F.col("name").isin([p.name for p in policies]), "trace").otherwise("detection")
    return found.select("uuid", "ts", source.alias("source"), "name", "level")


def start(events: DataFrame, out: str, trigger: dict | None = None):
    return (detections(events).writeStream.format("parquet").option("path", f"{out}/detections")
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_runtime_detections(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "stream-detections")
    run_available(start(stream_table(spark, tables_dir, "runtime_events"), out))
    return spark.read.parquet(f"{out}/detections")


def _every_delivery(sql: str, source: str) -> str:
    """The batch rule SQL evaluated on every delivered event (copies included)."""
    return sql.replace(f"WITH e AS (SELECT DISTINCT ON (uuid) * FROM {source}", f"WITH e AS (SELECT * FROM {source}")


# Reference SQL: one row per delivered event and matching rule or policy.
STREAM_RUNTIME_DETECTIONS_SQL = f"""
SELECT uuid, ts, 'detection' AS source, rule AS name, priority AS level
FROM ({_every_delivery(observability.DETECT_RUNTIME_THREATS_SQL, 'runtime_events')})
UNION ALL
SELECT uuid, ts, 'trace', policy, action
FROM ({_every_delivery(observability.MATCH_TRACE_POLICIES_SQL, 'runtime_events')})
"""
