"""Log search, parsing, rates, incident timelines and request summaries.

Log lines are ``(ts, labels, line)`` with labels as JSON text. Label and
substring predicates are plain column expressions; JSON lines are parsed
once into a variant, and only lines that are exactly one JSON object count
as structured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import replies as rp
from claimscope.functions.frames import null_safe_join
from claimscope.functions.stats import exact_percentiles
from claimscope.operators.claims import _ts
from claimscope.operators.series import Grid, duration_micros, label


def _in_window(start=None, end=None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("ts") < _ts(end))
    return cond


def filter_logs(logs: DataFrame, labels: dict | None = None, any_of: Sequence[str] = (),
                none_of: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Lines with the given label values that contain at least one ``any_of``
    text (when given) and none of ``none_of`` (case-sensitive)."""
    cond = _in_window(start, end)
    for k, v in (labels or {}).items():
        cond = cond & (label(k) == F.lit(v))
    if any_of:
        hit = F.lit(False)
        for s in any_of:
            hit = hit | F.col("line").contains(s)
        cond = cond & hit
    for s in none_of:
        cond = cond & ~F.col("line").contains(s)
    return logs.where(cond).select("ts", "labels", "line")


def _json_lines(df: DataFrame) -> DataFrame:
    """Add ``_ok`` and ``_v``: whether the line is one JSON object, and its
    parse; both computed once per line in their own projection."""
    # Space, tab, CR and LF around a document are insignificant in JSON.
    parsed = rp.with_json_object(df, F.col("line"), "_j",
                                 lambda t: F.regexp_replace(t, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return parsed.withColumnRenamed("_j_ok", "_ok").withColumnRenamed("_j_v", "_v").drop("_j_text")


def _field_text(v: Column, field: str) -> Column:
    """Field as text: strings as themselves, numbers and booleans as JSON."""
    kind = rp.field_type(v, field)
    raw = F.try_variant_get(v, f"$.{field}", "variant")
    return (F.when(kind == "STRING", F.try_variant_get(v, f"$.{field}", "string"))
            .when(kind.isNotNull() & (kind != "VOID"), F.to_json(raw)))


def _is_integer(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_number(kind: Column) -> Column:
    return _is_integer(kind) | kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parse_json_logs(logs: DataFrame, namespace: str = "default", min_status: int = 500) -> DataFrame:
    """JSON lines of a namespace with a numeric status of at least ``min_status``."""
    scoped = logs.where(label("namespace") == F.lit(namespace))
    parsed = _json_lines(scoped.select("ts", label("pod").alias("pod"), "line"))
    status_kind = rp.field_type(F.col("_v"), "status")
    status = F.try_variant_get("_v", "$.status", "double")
    return (parsed.where(F.col("_ok") & _is_number(status_kind) & (status >= min_status))
            .select("ts", "pod",
                    rp.string_field(F.col("_v"), "time").alias("time"),
                    rp.string_field(F.col("_v"), "level").alias("level"),
                    rp.string_field(F.col("_v"), "message").alias("message"),
                    status.cast("int").alias("status")))


def log_rate(logs: DataFrame, grid: Grid, namespace: str = "default", needle: str = "ERROR",
             range_=300) -> DataFrame:
    """Matching lines per pod in the trailing range ``(t - r, t]``.

    Each line is counted at the grid points whose range holds it, so the
    plan is a filter, an explode by ``r / step`` and one aggregation.
    """
    r_us = duration_micros(range_)
    hits = logs.where((label("namespace") == F.lit(namespace)) & F.col("line").contains(needle))
    ts_us = F.unix_micros("ts")
    per_t = hits.select(label("pod").alias("pod"),
                        F.explode(grid.k_range(ts_us, ts_us + F.lit(r_us - 1))).alias("k"))
    return (per_t.groupBy("pod", "k").agg(F.count(F.lit(1)).alias("lines"))
            .select("pod", grid.t_col(F.col("k")).alias("t"), "lines",
                    (F.col("lines") / F.lit(r_us / 1_000_000)).alias("per_second")))


def log_timeline(logs: DataFrame, start, end, namespace: str = "default", app: str = "claims-backend") -> DataFrame:
    """``time [level] message`` entries of one app's lines, in time order."""
    scoped = logs.where((label("namespace") == F.lit(namespace)) & (label("app") == F.lit(app))
                        & _in_window(start, end))
    parsed = _json_lines(scoped.select("ts", label("pod").alias("pod"), "line"))
    part = [F.coalesce(_field_text(F.col("_v"), f), F.lit("")) for f in ("time", "level", "message")]
    entry = F.concat(part[0], F.lit(" ["), part[1], F.lit("] "), part[2])
    return parsed.select("ts", "pod", entry.alias("entry")).orderBy("ts")


def _requests(logs: DataFrame, start, end) -> DataFrame:
    return _parsed_requests(logs.where(_in_window(start, end)))


def _parsed_requests(logs: DataFrame) -> DataFrame:
    lines = _json_lines(logs.select("ts", label("app").alias("app"), "line"))
    method_kind = rp.field_type(F.col("_v"), "method")
    status_kind = rp.field_type(F.col("_v"), "status")
    dur_kind = rp.field_type(F.col("_v"), "duration_ms")
    req = lines.where(F.col("_ok") & (method_kind == "STRING") & _is_integer(status_kind) & _is_number(dur_kind))
    method = F.try_variant_get("_v", "$.method", "string")
    status = F.try_variant_get("_v", "$.status", "long")
    is_error = ((method == "GET") & (status != 200)) | ((method == "POST") & (status >= 400))
    return req.select("app", "ts", is_error.alias("is_error"), rp.string_field(F.col("_v"), "path").alias("path"),
                      F.try_variant_get("_v", "$.duration_ms", "double").alias("duration_ms"))


def _summary(req: DataFrame, window_seconds: float) -> DataFrame:
    return req.groupBy("app").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count(F.lit(1)) / F.lit(float(window_seconds))).alias("rps"),
        (F.count_if("is_error") / F.count(F.lit(1))).alias("error_rate"))


def _window_seconds(start, end) -> float:
    return (_as_us(end) - _as_us(start)) / 1_000_000


def _as_us(value) -> int:
    return Grid.of(value).start_us


def _passed(df: DataFrame, p95_limit: float = 30000.0, error_limit: float = 0.05) -> DataFrame:
    return df.withColumn("passed", (F.col("p95_ms") < p95_limit) & (F.col("error_rate") < error_limit))


def request_summary(logs: DataFrame, start, end) -> DataFrame:
    """Volume, throughput, error rate and exact p95 / p99 per app.

    Percentiles are taken over per-value counts that are sorted by range, so no task
    holds all durations of a busy app.
    """
    req = _requests(logs, start, end)
    summary = _summary(req, _window_seconds(start, end))
    tails = exact_percentiles(req, ["app"], "duration_ms", {"p95_ms": 0.95, "p99_ms": 0.99})
    joined = null_safe_join(summary, tails, ["app"])
    return _passed(joined).select(
        "app", "requests", "rps", "error_rate", "p95_ms", "p99_ms", "passed")


def approx_request_latency(logs: DataFrame, start, end, accuracy: int = 10000) -> DataFrame:
    """As :func:`request_summary` with mergeable approximate percentiles."""
    req = _requests(logs, start, end)
    agg = req.groupBy("app").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count(F.lit(1)) / F.lit(_window_seconds(start, end))).alias("rps"),
        (F.count_if("is_error") / F.count(F.lit(1))).alias("error_rate"),
        F.percentile_approx("duration_ms", [0.95, 0.99], accuracy).alias("_p"))
    return _passed(agg.withColumn("p95_ms", F.col("_p")[0]).withColumn("p99_ms", F.col("_p")[1])).select(
        "app", "requests", "rps", "error_rate", "p95_ms", "p99_ms", "passed")


def latency_slo(logs: DataFrame, path: str = "/claims", slow_ms: float = 500.0, allowed: float = 0.001) -> DataFrame:
    """Per app and hour with requests to ``path``: how fast slow ones (``slow_ms`` or more) spend the error budget, and what is left of it.

    The budget is the ``allowed`` share of all the app's requests in ``logs``. Requests are counted per hour first, so the running totals are short.
    """
    hourly = (_parsed_requests(logs).where(F.substring_index("path", "?", 1) == path)
              .groupBy(F.coalesce("app", F.lit("")).alias("app"), F.date_trunc("hour", "ts").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("duration_ms") >= slow_ms).alias("slow")))
    app = Window.partitionBy("app")
    return hourly.select("app", "hour_start", "requests", "slow", (F.col("slow") / F.col("requests") / allowed).alias("burn_rate"),
                         (1 - F.sum("slow").over(app.orderBy("hour_start")) / (F.lit(allowed) * F.sum("requests").over(app))).alias("budget_left"))
