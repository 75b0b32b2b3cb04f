"""Continuous alert evaluation with pending, firing and resolved transitions.

State is kept per series with ``applyInPandasWithState``: the samples still
inside the lookback of future evaluations, the last evaluated grid point and
the current run of active evaluations. An evaluation time ``t`` is decided
once the watermark passes it, so samples up to the watermark delay late are
still used; an event-time timeout at the next grid point makes silent
series resolve without new data. Rows are appended, one per transition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimscope.operators.series import Grid, select_series
from claimscope.session import new_work_dir
from claimscope.streaming.common import run_available, stream_table

OUTPUT_SCHEMA = "labels string, t timestamp, transition string"
STATE_SCHEMA = "ts_us array<bigint>, vals array<double>, last_k bigint, run_start bigint, status string"


def _transitions(grid: Grid, lookback_us: int, for_us: int, is_active):
    """The per-series state function for ``applyInPandasWithState``.

    The closure holds only plain values, so Python workers can run it
    without importing this package.
    """
    start_us, step_us, last_grid_k = grid.start_us, grid.step_us, grid.last_k

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        labels = key[0]
        if state.exists:
            ts_list, vals, last_k, run_start, status = state.get
            ts_list, vals = list(ts_list), list(vals)
        else:
            ts_list, vals, last_k, run_start, status = [], [], -1, -1, "inactive"
        if not state.hasTimedOut:
            for pdf in batches:
                ts_list.extend(int(x) for x in pdf["ts_us"])
                vals.extend(float(x) for x in pdf["value"])
        samples = sorted(dict(zip(ts_list, vals)).items())
        watermark_us = state.getCurrentWatermarkMs() * 1000
        horizon = min(last_grid_k, (watermark_us - start_us) // step_us) if watermark_us > 0 else -1
        out = []
        k, seen = last_k + 1, 0
        while k <= horizon:
            t_us = start_us + k * step_us
            while seen < len(samples) and samples[seen][0] <= t_us:
                seen += 1
            active = seen > 0 and samples[seen - 1][0] > t_us - lookback_us and is_active(samples[seen - 1][1])
            if active:
                if status == "inactive":
                    run_start, status = k, "pending"
                    out.append((labels, t_us, "pending"))
                if status == "pending" and (k - run_start) * step_us >= for_us:
                    status = "firing"
                    out.append((labels, t_us, "firing"))
            else:
                if status == "firing":
                    out.append((labels, t_us, "resolved"))
                status, run_start = "inactive", -1
            last_k = k
            k += 1
        if last_k >= 0:
            keep_from = start_us + last_k * step_us - lookback_us
            samples = [(ts, v) for ts, v in samples if ts > keep_from]
        if last_k >= last_grid_k or (not samples and status == "inactive" and last_k >= 0):
            state.remove()
        else:
            state.update(([ts for ts, _ in samples], [v for _, v in samples], last_k, run_start, status))
            state.setTimeoutTimestamp(max(start_us + (last_k + 1) * step_us, 0) // 1000)
        if out:
            frame = pd.DataFrame(out, columns=["labels", "t_us", "transition"])
            frame["t"] = pd.to_datetime(frame["t_us"], unit="us", utc=True)
            yield frame[["labels", "t", "transition"]]

    return step


def backend_down_series(samples: DataFrame) -> DataFrame:
    """Replica-availability series of backend deployments in ``default``."""
    return select_series(samples, "kube_deployment_status_replicas_available", equal={"namespace": "default"},
                         regex={"deployment": ".*backend.*"})


def transitions(samples: DataFrame, grid: Grid, for_s: int = 60, lookback_s: int = 300,
                delay: str = "10 minutes", alert: str = "BackendDown") -> DataFrame:
    step = _transitions(grid, lookback_s * 1_000_000, for_s * 1_000_000, lambda v: v == 0)
    events = (backend_down_series(samples).withWatermark("ts", delay)
              .select("labels", "ts", F.unix_micros("ts").alias("ts_us"), "value"))
    out = events.groupBy("labels").applyInPandasWithState(
        step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return out.select(F.lit(alert).alias("alert"), "labels", "t", "transition")


def start(samples: DataFrame, grid: Grid, out: str, trigger: dict | None = None):
    return (transitions(samples, grid).writeStream.format("parquet").option("path", f"{out}/transitions")
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_alert_states(spark: SparkSession, tables_dir: str, start_time="2026-06-30T00:00:00+00:00",
                        end_time="2026-07-01T00:00:00+00:00", step: int = 60, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "stream-alerts")
    grid = Grid.of(start_time, end_time, step)
    run_available(start(stream_table(spark, tables_dir, "samples"), grid, out))
    return spark.read.parquet(f"{out}/transitions")


def _transitions_sql() -> str:
    from claimscope.plans.alerts import BACKEND_DOWN_ALERTS_SQL
    from claimscope.plans.metrics import GRID_END, GRID_START, GRID_STEP

    step_us = GRID_STEP * 1_000_000
    return f"""
WITH s AS (SELECT *, (epoch_us(t) - epoch_us(TIMESTAMPTZ '{GRID_START}')) // {step_us} AS k
           FROM ({BACKEND_DOWN_ALERTS_SQL})),
n AS (SELECT *, lag(k) OVER w AS prev_k, lag(state) OVER w AS prev_state, lead(k) OVER w AS next_k
      FROM s WINDOW w AS (PARTITION BY labels ORDER BY k))
SELECT alert, labels, t, 'pending' AS transition FROM n WHERE prev_k IS NULL OR prev_k <> k - 1
UNION ALL
SELECT alert, labels, t, 'firing' FROM n
WHERE state = 'firing' AND (coalesce(prev_state, '') <> 'firing' OR prev_k <> k - 1)
UNION ALL
SELECT alert, labels, t + INTERVAL {GRID_STEP} SECOND, 'resolved' FROM n
WHERE state = 'firing' AND (next_k IS NULL OR next_k <> k + 1)
  AND t < TIMESTAMPTZ '{GRID_END}'"""


# Reference SQL: transitions of the batch BackendDown states on in-order input.
STREAM_ALERT_STATES_SQL = _transitions_sql()
