"""Runnable metric analyses: instant values, rates, quantiles, dashboards,
service levels, cache hit rate, canary verdicts and rightsizing.

Evaluation grids default to the whole collected day at one-minute steps.
The service-level report defaults to noon of that day; the cache and canary
reports default to the newest scrape of their metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import series as ts
from claimscope.operators.series import Grid, label, label_or_empty
from claimscope.sources.tables import read_table

GRID_START = "2026-06-30T00:00:00+00:00"
GRID_END = "2026-07-01T00:00:00+00:00"
GRID_STEP = 60
REPORT_AT = "2026-06-30T12:00:00+00:00"


def samples_of(spark: SparkSession, tables_dir: str, *metrics: str) -> DataFrame:
    """Samples of the given metrics; the name filter reaches the Parquet scan."""
    df = read_table(spark, tables_dir, "samples")
    return df.where(F.col("metric").isin(*metrics)) if metrics else df


def default_grid(start=GRID_START, end=GRID_END, step=GRID_STEP) -> Grid:
    return Grid.of(start, end, step)


def instant_values(spark: SparkSession, tables_dir: str, metric: str = "kube_deployment_status_replicas_available",
                   start=GRID_START, end=GRID_END, step=GRID_STEP, lookback=300) -> DataFrame:
    return ts.instant_values(samples_of(spark, tables_dir, metric), default_grid(start, end, step), lookback)


def counter_rates(spark: SparkSession, tables_dir: str, metric: str = "flask_http_request_total",
                  range_=300, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    return ts.counter_rates(samples_of(spark, tables_dir, metric), default_grid(start, end, step), range_)


def value_changes(spark: SparkSession, tables_dir: str, metric: str = "airflow_dag_run_duration_failed",
                  range_=600, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    return ts.value_changes(samples_of(spark, tables_dir, metric), default_grid(start, end, step), range_)


def _latency_quantile(samples: DataFrame, grid: Grid, q: float = 0.95) -> DataFrame:
    rates = ts.counter_rates(samples, grid, 300)
    buckets = (rates.groupBy(label_or_empty("service").alias("service"), label("le").alias("le"), "t")
               .agg(F.sum("rate").alias("value")))
    return ts.histogram_quantile(buckets, q, ("service",))


def latency_quantiles(spark: SparkSession, tables_dir: str, q: float = 0.95,
                      start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """p95 request latency in ms per service from the duration histogram."""
    s = samples_of(spark, tables_dir, "flask_http_request_duration_seconds_bucket")
    out = _latency_quantile(s, default_grid(start, end, step), q)
    return out.select("service", "t", (F.col("quantile") * 1000).alias("p95_ms"))


def service_red_metrics(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                        step=GRID_STEP) -> DataFrame:
    """Request rate, 5xx ratio (2-minute rates) and p95 latency per service."""
    grid = default_grid(start, end, step)
    rates = ts.counter_rates(samples_of(spark, tables_dir, "flask_http_request_total"), grid, 120)
    is_5xx = label_or_empty("status").rlike("^5..$")
    red = (rates.groupBy(label_or_empty("service").alias("service"), "t")
           .agg(F.sum("rate").alias("request_rate"), F.sum(F.when(is_5xx, F.col("rate"))).alias("err")))
    p95 = _latency_quantile(samples_of(spark, tables_dir, "flask_http_request_duration_seconds_bucket"), grid)
    return (red.join(p95, ["service", "t"], "left")
            .select("service", "t", "request_rate",
                    F.when(F.col("err").isNotNull(), ts.ieee_divide(F.col("err"), F.col("request_rate")))
                    .alias("error_ratio"),
                    (F.col("quantile") * 1000).alias("p95_ms")))


def resource_utilisation(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END,
                         step=GRID_STEP) -> DataFrame:
    """Node CPU %, node memory % and container memory / limit per t."""
    grid = default_grid(start, end, step)
    cpu = ts.counter_rates(ts.select_series(samples_of(spark, tables_dir, "node_cpu_seconds_total"),
                                            equal={"mode": "idle"}), grid, 300)
    node_cpu = (cpu.groupBy(label("node").alias("node"), "t").agg(F.avg("rate").alias("idle"))
                .select(F.lit("node_cpu_percent").alias("panel"), F.to_json(F.struct("node")).alias("labels"), "t",
                        (F.lit(100.0) - F.lit(100.0) * F.col("idle")).alias("value")))
    avail = ts.instant_values(samples_of(spark, tables_dir, "node_memory_MemAvailable_bytes"), grid)
    total = ts.instant_values(samples_of(spark, tables_dir, "node_memory_MemTotal_bytes"), grid)
    node_mem = ts.pair_series(avail, total).select(
        F.lit("node_memory_percent").alias("panel"), "labels", "t",
        ((F.lit(1.0) - ts.ieee_divide(F.col("lhs"), F.col("rhs"))) * 100).alias("value"))
    named = label_or_empty("container") != ""
    used = ts.instant_values(samples_of(spark, tables_dir, "container_memory_working_set_bytes").where(named), grid)
    limit = ts.instant_values(samples_of(spark, tables_dir, "container_spec_memory_limit_bytes").where(named), grid)
    ratio = ts.pair_series(used, limit).select(
        F.lit("container_memory_ratio").alias("panel"), "labels", "t",
        ts.ieee_divide(F.col("lhs"), F.col("rhs")).alias("value"))
    return node_cpu.unionByName(node_mem).unionByName(ratio)


def slo_report(spark: SparkSession, tables_dir: str, as_of=REPORT_AT, objective: float = 0.999) -> DataFrame:
    """30-day availability, 1-hour burn rate and error budget left."""
    budget = 1.0 - objective
    at = Grid.of(as_of)
    s = samples_of(spark, tables_dir, "flask_http_request_total")
    is_5xx = label_or_empty("status").rlike("^5..$")
    long = (ts.counter_rates(s, at, 30 * 86400)
            .agg(F.sum(F.when(is_5xx, F.col("increase"))).alias("e_num"), F.sum("increase").alias("e_den")))
    short = (ts.counter_rates(s, at, 3600)
             .agg(F.sum(F.when(is_5xx, F.col("rate"))).alias("h_num"), F.sum("rate").alias("h_den")))
    e30 = ts.ieee_divide(F.col("e_num"), F.col("e_den"))
    e1h = ts.ieee_divide(F.col("h_num"), F.col("h_den"))
    return long.crossJoin(short).select(
        at.t_col(F.lit(0)).alias("as_of"),
        (F.lit(1.0) - e30).alias("availability"),
        (e1h / F.lit(budget)).alias("burn_rate"),
        ((F.lit(budget) - e30) * F.lit(43200.0)).alias("budget_minutes_left"))


def latest_sample_time(samples: DataFrame):
    """Time of the newest sample in epoch microseconds (one scalar
    aggregate), for reports "as of now"."""
    return samples.agg(F.max(F.unix_micros("ts")).alias("ts")).first()["ts"]


def cache_hit_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hit rate per cache instance at ``as_of`` (default: the newest scrape
    of the cache metrics); low below 80%."""
    s = samples_of(spark, tables_dir, "redis_keyspace_hits_total", "redis_keyspace_misses_total")
    at = Grid.of(as_of if as_of is not None else latest_sample_time(s))
    v = ts.instant_values(s, at)
    agg = v.groupBy(label("instance").alias("instance")).agg(
        F.coalesce(F.sum(F.when(F.col("metric") == "redis_keyspace_hits_total", F.col("value"))), F.lit(0.0)).alias("hits"),
        F.coalesce(F.sum(F.when(F.col("metric") == "redis_keyspace_misses_total", F.col("value"))), F.lit(0.0))
        .alias("misses"))
    total = F.col("hits") + F.col("misses")
    rate = F.when(total != 0, F.round((F.col("hits") * 100 / total).cast("decimal(38,9)"), 1).cast("double"))
    return (agg.withColumn("hit_rate", rate)
            .withColumn("low", F.col("hit_rate") < 80))


def canary_verdict(spark: SparkSession, tables_dir: str, start=None, interval: int = 30, count: int = 3) -> DataFrame:
    """Three readiness measurements of the backend pods per cluster.

    By default the last measurement is taken at the newest readiness scrape.
    """
    s = ts.select_series(samples_of(spark, tables_dir, "kube_pod_status_ready"),
                         equal={"namespace": "default", "condition": "true"}, regex={"pod": "claims-backend.*"})
    if start is None:
        start = Grid.of(latest_sample_time(s)).start_us - (count - 1) * interval * 1_000_000
    grid = Grid.of(start, None, interval)
    grid = Grid(grid.start_us, grid.start_us + (count - 1) * grid.step_us, grid.step_us)
    v = ts.instant_values(s, grid)
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("int")
    mins = v.groupBy(label("cluster").alias("cluster")).agg(
        *[F.min(F.when(k == i, F.col("value"))).alias(f"m{i + 1}") for i in range(count)])
    ms = [F.col(f"m{i + 1}") for i in range(count)]
    any_fail = F.greatest(*[F.when(m < 1, 1).otherwise(0) for m in ms]) == 1
    all_ok = F.least(*[F.when(m >= 1, 1).otherwise(0) for m in ms]) == 1
    verdict = F.when(any_fail, "failed").when(all_ok, "successful").otherwise("inconclusive")
    return mins.withColumn("verdict", verdict)


def _usage_and_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pod_keys = [label(k).alias(k) for k in ("cluster", "namespace", "pod")]
    mem = (ts.distinct_samples(samples_of(spark, tables_dir, "container_memory_working_set_bytes"))
           .select(*pod_keys, F.lit("memory").alias("resource"), F.col("value").alias("usage")))
    cpu = (ts.sample_time_rates(samples_of(spark, tables_dir, "container_cpu_usage_seconds_total"), 300)
           .select(*pod_keys, F.lit("cpu").alias("resource"), F.col("rate").alias("usage")))
    usage = mem.unionByName(cpu).where(~F.isnan("usage"))
    req = (ts.distinct_samples(samples_of(spark, tables_dir, "kube_pod_container_resource_requests"))
           .where(~F.isnan("value"))
           .groupBy(*pod_keys, label("resource").alias("resource")).agg(F.avg("value").alias("request")))
    return usage, req


def _rightsize(usage_agg: DataFrame, req: DataFrame) -> DataFrame:
    keys = ["cluster", "namespace", "pod", "resource"]
    j = usage_agg.join(req, keys, "inner")
    eff = ts.ieee_divide(F.col("mean_usage"), F.col("request"))
    return j.select(*keys, eff.alias("efficiency"), (eff < 0.2).alias("low"), "p95",
                    (F.col("p95") * 1.5).alias("suggested_request"),
                    (F.col("p95") * 3.0).alias("limit_min"),
                    (F.col("p95") * 4.5).alias("limit_max"))


def rightsize_workloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency against requests and suggested requests from the exact p95.

    The exact percentile buffers one pod-resource's observations, which the
    fixed collection span bounds.
    """
    usage, req = _usage_and_requests(spark, tables_dir)
    agg = usage.groupBy("cluster", "namespace", "pod", "resource").agg(
        F.avg("usage").alias("mean_usage"), F.percentile("usage", 0.95).alias("p95"))
    return _rightsize(agg, req)


def approx_rightsize_workloads(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """As :func:`rightsize_workloads` with a mergeable quantile sketch."""
    usage, req = _usage_and_requests(spark, tables_dir)
    agg = usage.groupBy("cluster", "namespace", "pod", "resource").agg(
        F.avg("usage").alias("mean_usage"), F.percentile_approx("usage", 0.95, accuracy).alias("p95"))
    return _rightsize(agg, req)


# ---------------------------------------------------------------------------
# Reference SQL: grid points joined to the samples of their trailing range.

def grid_sql(start=GRID_START, end=GRID_END, step=GRID_STEP) -> str:
    return (f"SELECT unnest(generate_series(TIMESTAMPTZ '{start}', TIMESTAMPTZ '{end}', "
            f"INTERVAL {int(step)} SECOND)) AS t")


def label_sql(key: str) -> str:
    """A label's value, '' when absent."""
    return f"coalesce(json_extract_string(labels, '$.\"{key}\"'), '')"


def _series_sql(metric: str, where: str = "TRUE") -> str:
    return f"""SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
      FROM (SELECT DISTINCT ON (metric, labels, ts) metric, labels, ts, value FROM samples
            WHERE metric = '{metric}' AND ({where}))
      WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)"""


def _in_range_sql(metric: str, range_s: int, where: str = "TRUE", grid: str | None = None) -> str:
    return f"""SELECT l.*, g.t FROM ({_series_sql(metric, where)}) l JOIN ({grid or grid_sql()}) g
      ON l.ts > g.t - INTERVAL {range_s} SECOND AND l.ts <= g.t"""


def instant_values_sql(metric: str, where: str = "TRUE", lookback_s: int = 300, grid: str | None = None) -> str:
    return f"""
SELECT metric, labels, t, arg_max(value, ts) AS value, max(ts) AS sample_ts
FROM ({_in_range_sql(metric, lookback_s, where, grid)}) GROUP BY metric, labels, t"""


INSTANT_VALUES_SQL = instant_values_sql("kube_deployment_status_replicas_available")


def value_changes_sql(metric: str, range_s: int, where: str = "TRUE") -> str:
    return f"""
SELECT metric, labels, t,
       count(*) FILTER (WHERE prev_ts > t - INTERVAL {range_s} SECOND AND value <> prev_value) AS changes
FROM ({_in_range_sql(metric, range_s, where)}) GROUP BY metric, labels, t"""


def counter_rates_sql(metric: str, range_s: int, where: str = "TRUE", grid: str | None = None,
                      rows: str | None = None) -> str:
    """Counter increase and rate; ``rows`` may replace the grid join with any
    relation of (metric, labels, t, ts, value, prev_ts, prev_value)."""
    return f"""
WITH a AS (
  SELECT metric, labels, t, count(*) AS n, epoch_us(min(ts)) AS first_us, epoch_us(max(ts)) AS last_us,
         arg_min(value, ts) AS first, arg_max(value, ts) AS last,
         coalesce(sum(CASE WHEN prev_ts > t - INTERVAL {range_s} SECOND AND NOT isnan(value)
                            AND NOT isnan(prev_value) AND value < prev_value THEN prev_value END), 0) AS resets
  FROM ({rows or _in_range_sql(metric, range_s, where, grid)}) GROUP BY metric, labels, t HAVING count(*) >= 2),
b AS (SELECT *, last - first + resets AS delta, (last_us - first_us) / 1e6 AS span,
             (first_us - (epoch_us(t) - {range_s * 1_000_000})) / 1e6 AS head0, (epoch_us(t) - last_us) / 1e6 AS tail0
      FROM a),
c AS (SELECT *, span / (n - 1) AS gap FROM b),
d AS (SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
             CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM c),
e AS (SELECT *, CASE WHEN delta > 0 AND first >= 0 THEN least(head1, span * first / delta) ELSE head1 END AS head
      FROM d)
SELECT metric, labels, t, delta * (span + head + tail) / span AS increase,
       delta * (span + head + tail) / span / {range_s} AS rate
FROM e"""


COUNTER_RATES_SQL = counter_rates_sql("flask_http_request_total", 300)

VALUE_CHANGES_SQL = value_changes_sql("airflow_dag_run_duration_failed", 600)


def _ieee_ratio_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} <> 0 THEN {num} / {den} "
            f"WHEN isnan({num}) OR isnan({den}) OR {num} = 0 THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {num} > 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('-Infinity' AS DOUBLE) END")


def _is_nan(x: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's isnan misses."""
    return f"(isnan({x}) OR CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def latency_quantile_sql(q: float = 0.95) -> str:
    """(service, t, quantile) from the 5-minute bucket rates."""
    rates = counter_rates_sql("flask_http_request_duration_seconds_bucket", 300)
    return f"""
WITH b AS (SELECT {label_sql('service')} AS service, json_extract_string(labels, '$."le"') AS le, t,
                  sum(rate) AS value FROM ({rates}) GROUP BY 1, 2, 3),
n AS (SELECT *, CASE WHEN le = '+Inf' THEN CAST('Infinity' AS DOUBLE) ELSE TRY_CAST(le AS DOUBLE) END AS le_num FROM b),
c AS (SELECT *, max(CASE WHEN NOT {_is_nan('value')} THEN value END) OVER (PARTITION BY service, t ORDER BY le_num ROWS UNBOUNDED PRECEDING) AS cm
      FROM n WHERE le_num IS NOT NULL),
d AS (SELECT *, coalesce(lag(le_num) OVER w, 0) AS prev_le, coalesce(lag(cm) OVER w, 0) AS prev_cm,
             max(CASE WHEN le_num = CAST('Infinity' AS DOUBLE) AND NOT {_is_nan('value')} AND value <> 0 THEN cm END) OVER (PARTITION BY service, t) AS total,
             max(CASE WHEN le_num <> CAST('Infinity' AS DOUBLE) THEN le_num END)
                 OVER (PARTITION BY service, t) AS max_finite
      FROM c WINDOW w AS (PARTITION BY service, t ORDER BY le_num)),
e AS (SELECT *, total * {q} AS rnk FROM d),
hit AS (SELECT service, t, min(le_num) AS le_hit FROM e WHERE cm >= rnk GROUP BY 1, 2),
grp AS (SELECT service, t, max(total) AS total FROM e GROUP BY 1, 2)
SELECT g.service, g.t,
       CASE WHEN g.total IS NOT NULL AND g.total > 0 AND NOT isnan(g.total) THEN
            CASE WHEN e.le_num = CAST('Infinity' AS DOUBLE) THEN e.max_finite
                 ELSE e.prev_le + (e.le_num - e.prev_le) * (e.rnk - e.prev_cm) / (e.cm - e.prev_cm) END
       END AS quantile
FROM grp g LEFT JOIN hit h ON h.service = g.service AND h.t = g.t
LEFT JOIN e ON e.service = h.service AND e.t = h.t AND e.le_num = h.le_hit"""


LATENCY_QUANTILES_SQL = f"SELECT service, t, quantile * 1000 AS p95_ms FROM ({latency_quantile_sql()})"

SERVICE_RED_METRICS_SQL = f"""
WITH red AS (
  SELECT {label_sql('service')} AS service, t, sum(rate) AS request_rate,
         sum(CASE WHEN regexp_full_match({label_sql('status')}, '5..') THEN rate END) AS err
  FROM ({counter_rates_sql('flask_http_request_total', 120)}) GROUP BY 1, 2),
p AS ({latency_quantile_sql()})
SELECT red.service, red.t, request_rate,
       CASE WHEN err IS NOT NULL THEN {_ieee_ratio_sql('err', 'request_rate')} END AS error_ratio,
       p.quantile * 1000 AS p95_ms
FROM red LEFT JOIN p ON p.service = red.service AND p.t = red.t
"""

_NAMED_CONTAINER = f"{label_sql('container')} <> ''"

RESOURCE_UTILISATION_SQL = f"""
SELECT 'node_cpu_percent' AS panel,
       CASE WHEN node IS NULL THEN '{{}}' ELSE '{{"node":' || to_json(node) || '}}' END AS labels, t,
       100.0 - 100.0 * idle AS value
FROM (SELECT json_extract_string(labels, '$."node"') AS node, t, avg(rate) AS idle
      FROM ({counter_rates_sql('node_cpu_seconds_total', 300, label_sql('mode') + " = 'idle'")}) GROUP BY 1, 2)
UNION ALL
SELECT 'node_memory_percent', a.labels, a.t, (1 - {_ieee_ratio_sql('a.value', 'm.value')}) * 100
FROM ({instant_values_sql('node_memory_MemAvailable_bytes')}) a
JOIN ({instant_values_sql('node_memory_MemTotal_bytes')}) m ON m.labels = a.labels AND m.t = a.t
UNION ALL
SELECT 'container_memory_ratio', u.labels, u.t, {_ieee_ratio_sql('u.value', 'l.value')}
FROM ({instant_values_sql('container_memory_working_set_bytes', _NAMED_CONTAINER)}) u
JOIN ({instant_values_sql('container_spec_memory_limit_bytes', _NAMED_CONTAINER)}) l ON l.labels = u.labels AND l.t = u.t
"""


_AT = f"SELECT TIMESTAMPTZ '{REPORT_AT}' AS t"
_5XX = f"regexp_full_match({label_sql('status')}, '5..')"

SLO_REPORT_SQL = f"""
WITH l AS (SELECT sum(CASE WHEN {_5XX} THEN increase END) AS e_num, sum(increase) AS e_den
           FROM ({counter_rates_sql('flask_http_request_total', 30 * 86400, grid=_AT)})),
s AS (SELECT sum(CASE WHEN {_5XX} THEN rate END) AS h_num, sum(rate) AS h_den
      FROM ({counter_rates_sql('flask_http_request_total', 3600, grid=_AT)}))
SELECT TIMESTAMPTZ '{REPORT_AT}' AS as_of,
       1 - {_ieee_ratio_sql('e_num', 'e_den')} AS availability,
       {_ieee_ratio_sql('h_num', 'h_den')} / 0.001 AS burn_rate,
       (0.001 - {_ieee_ratio_sql('e_num', 'e_den')}) * 43200 AS budget_minutes_left
FROM l, s
"""

_CACHE = "metric IN ('redis_keyspace_hits_total', 'redis_keyspace_misses_total')"
_CACHE_AT = f"SELECT max(ts) AS t FROM samples WHERE {_CACHE}"


def _cache_values(metric: str) -> str:
    return instant_values_sql(metric, grid=_CACHE_AT)


CACHE_HIT_RATE_SQL = f"""
WITH v AS (SELECT * FROM ({_cache_values('redis_keyspace_hits_total')})
           UNION ALL SELECT * FROM ({_cache_values('redis_keyspace_misses_total')})),
a AS (SELECT json_extract_string(labels, '$."instance"') AS instance,
             coalesce(sum(CASE WHEN metric = 'redis_keyspace_hits_total' THEN value END), 0) AS hits,
             coalesce(sum(CASE WHEN metric = 'redis_keyspace_misses_total' THEN value END), 0) AS misses
      FROM v GROUP BY 1)
SELECT instance, hits, misses,
       CASE WHEN hits + misses <> 0 THEN CAST(round(CAST(hits * 100 / (hits + misses) AS DECIMAL(38,9)), 1) AS DOUBLE)
       END AS hit_rate,
       CASE WHEN hits + misses <> 0 THEN round(CAST(hits * 100 / (hits + misses) AS DECIMAL(38,9)), 1) < 80 END AS low
FROM a
"""

_READY = (f"{label_sql('namespace')} = 'default' AND {label_sql('condition')} = 'true' "
          f"AND regexp_full_match({label_sql('pod')}, 'claims-backend.*')")
_READY_LAST = f"(SELECT max(ts) FROM samples WHERE metric = 'kube_pod_status_ready' AND {_READY})"
_CANARY_AT = (f"SELECT {_READY_LAST} - INTERVAL 60 SECOND + INTERVAL (30 * i) SECOND AS t, i "
              f"FROM range(3) r(i)")

CANARY_VERDICT_SQL = f"""
WITH g AS ({_CANARY_AT}),
v AS ({instant_values_sql('kube_pod_status_ready', _READY, grid='SELECT t FROM g')}),
m AS (SELECT json_extract_string(v.labels, '$."cluster"') AS cluster,
             min(CASE WHEN g.i = 0 THEN value END) AS m1, min(CASE WHEN g.i = 1 THEN value END) AS m2,
             min(CASE WHEN g.i = 2 THEN value END) AS m3
      FROM v JOIN g ON g.t = v.t GROUP BY 1)
SELECT cluster, m1, m2, m3,
       CASE WHEN m1 < 1 OR m2 < 1 OR m3 < 1 THEN 'failed'
            WHEN m1 >= 1 AND m2 >= 1 AND m3 >= 1 THEN 'successful' ELSE 'inconclusive' END AS verdict
FROM m
"""


def _at_own_samples_sql(metric: str, range_s: int) -> str:
    s = _series_sql(metric)
    return f"""SELECT l.metric, l.labels, p.ts AS t, l.ts, l.value, l.prev_ts, l.prev_value
      FROM ({s}) p JOIN ({s}) l ON l.metric = p.metric AND l.labels = p.labels
       AND l.ts > p.ts - INTERVAL {range_s} SECOND AND l.ts <= p.ts"""


_POD_KEYS = ", ".join(f"json_extract_string(labels, '$.\"{k}\"') AS {k}" for k in ("cluster", "namespace", "pod"))

RIGHTSIZE_WORKLOADS_SQL = f"""
WITH usage AS (
  SELECT {_POD_KEYS}, 'memory' AS resource, value AS usage
  FROM (SELECT DISTINCT ON (labels, ts) labels, ts, value FROM samples
        WHERE metric = 'container_memory_working_set_bytes')
  UNION ALL
  SELECT {_POD_KEYS}, 'cpu', rate
  FROM ({counter_rates_sql('container_cpu_usage_seconds_total', 300,
                           rows=_at_own_samples_sql('container_cpu_usage_seconds_total', 300))})),
req AS (
  SELECT {_POD_KEYS}, json_extract_string(labels, '$."resource"') AS resource, avg(value) AS request
  FROM (SELECT DISTINCT ON (labels, ts) labels, ts, value FROM samples
        WHERE metric = 'kube_pod_container_resource_requests')
  WHERE NOT {_is_nan("value")} GROUP BY ALL),
agg AS (SELECT cluster, namespace, pod, resource, avg(usage) AS mean_usage, quantile_cont(usage, 0.95) AS p95
        FROM usage WHERE NOT {_is_nan("usage")} GROUP BY ALL)
SELECT a.cluster, a.namespace, a.pod, a.resource, {_ieee_ratio_sql('a.mean_usage', 'r.request')} AS efficiency,
       {_ieee_ratio_sql('a.mean_usage', 'r.request')} < 0.2 AS low, a.p95, a.p95 * 1.5 AS suggested_request,
       a.p95 * 3.0 AS limit_min, a.p95 * 4.5 AS limit_max
FROM agg a JOIN req r ON r.cluster = a.cluster AND r.namespace = a.namespace AND r.pod = a.pod
 AND r.resource = a.resource
"""


# ---------------------------------------------------------------------------
# Sets of series

def absent_series(spark: SparkSession, tables_dir: str, equal: dict | None = None, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """For every metric collected, the evaluation times at which none of its series reports."""
    samples, grid = read_table(spark, tables_dir, "samples"), default_grid(start, end, step)
    present = ts.instant_values(ts.select_series(samples, equal=equal), grid).select("metric", "t").distinct()
    times = spark.range(0, grid.last_k + 1).select(grid.t_col(F.col("id")).alias("t"))  # bounded by the grid
    every = samples.select("metric").distinct().crossJoin(F.broadcast(times))
    return every.join(present, ["metric", "t"], "left_anti").withColumn("value", F.lit(1.0))


def aggregate_series(spark: SparkSession, tables_dir: str, metric: str = "llm_cost_usd", by=("decision",), start=GRID_START, end=GRID_END,
                     step=GRID_STEP) -> DataFrame:
    """Count, sum, mean and smallest value of a metric's series per group of label values and time."""
    values = instant_values(spark, tables_dir, metric, start, end, step)
    names = F.struct(*[F.nullif(label_or_empty(k), F.lit("")).alias(k) for k in sorted(set(by))]) if by else None
    labels = F.to_json(names, {"ignoreNullFields": "true"}) if by else F.lit("{}")
    return values.groupBy(labels.alias("labels"), "t").agg(
        F.count("*").alias("series"), F.sum("value").alias("total"), F.avg("value").alias("mean"), F.min("value").alias("lowest"))


def with_partner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` (labels, t, value) for which ``right`` has a row at the same time with equal values of the labels ``on``."""
    keys = [f"_k{i}" for i in range(len(on))]
    keyed = lambda df: df.select("*", *[label_or_empty(name).alias(k) for name, k in zip(on, keys)])
    return keyed(left).join(keyed(right).select("t", *keys), ["t", *keys], "left_semi").select("labels", "t", "value")


def filled_with(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left``, and the rows of ``right`` (labels, t, value) whose label set ``left`` lacks at that time. Label sets are JSON text with sorted keys."""
    columns = ["labels", "t", "value"]
    return left.select(columns).unionByName(right.select(columns).join(left.select("labels", "t"), ["labels", "t"], "left_anti").select(columns))


def vector_and(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """Success gauges of workflows whose failure gauge changed within ten minutes."""
    changed = value_changes(spark, tables_dir, "airflow_dag_run_duration_failed", 600, start, end, step).where("changes > 0")
    return with_partner(instant_values(spark, tables_dir, "airflow_dag_run_duration_success", start, end, step), changed, ["dag_id"])


def vector_or(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """Circuit-breaker trips over all series, zero where none reports."""
    grid = default_grid(start, end, step)
    trips = instant_values(spark, tables_dir, "llm_circuit_breaker_total", start, end, step).groupBy("t").agg(F.sum("value").alias("value"))
    zero = spark.range(0, grid.last_k + 1).select(F.lit("{}").alias("labels"), grid.t_col(F.col("id")).alias("t"), F.lit(0.0).alias("value"))
    return filled_with(trips.withColumn("labels", F.lit("{}")), zero)


def vault_health(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """Secrets-store panels: unsealed nodes, request rate and error share over all series, leases and leader contact per series."""
    values = lambda metric: instant_values(spark, tables_dir, metric, start, end, step)
    panel = lambda name, df: df.select(F.lit(name).alias("panel"), "labels", "t", "value")
    rates = counter_rates(spark, tables_dir, "vault_core_handle_request_count", 300, start, end, step)
    requests = rates.groupBy("t").agg(F.sum("rate").alias("value"), F.sum(F.when(label_or_empty("status") == "error", F.col("rate"))).alias("errors"))
    over_all = lambda df: df.withColumn("labels", F.lit("{}"))
    share = requests.where("errors is not null").withColumn("value", ts.ieee_divide(F.col("errors"), F.col("value")) * 100)
    return (panel("unsealed_nodes", over_all(values("vault_core_unsealed").groupBy("t").agg(F.sum("value").alias("value"))))
            .unionByName(panel("request_rate", over_all(requests))).unionByName(panel("error_percent", over_all(share)))
            .unionByName(panel("active_leases", values("vault_expire_num_leases")))
            .unionByName(panel("leader_contact_ms", values("vault_raft_leader_lastContact_mean"))))


CONTAINER = ("cluster", "namespace", "pod", "container")


def vector_binary(spark: SparkSession, tables_dir: str, start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    """CPU use of each container as a share of what it requests."""
    used = counter_rates(spark, tables_dir, "container_cpu_usage_seconds_total", 300, start, end, step).withColumnRenamed("rate", "value")
    requests = ts.select_series(read_table(spark, tables_dir, "samples"), "kube_pod_container_resource_requests", equal={"resource": "cpu"})
    return ts.vector_binary(used, "/", ts.instant_values(requests, default_grid(start, end, step)), CONTAINER)


VAULT_HEALTH_SQL = f"""
WITH r AS (SELECT t, sum(rate) AS total, sum(CASE WHEN {label_sql('status')} = 'error' THEN rate END) AS err
           FROM ({counter_rates_sql('vault_core_handle_request_count', 300)}) GROUP BY t)
SELECT 'unsealed_nodes' AS panel, '{{}}' AS labels, t, sum(value) AS value FROM ({instant_values_sql('vault_core_unsealed')}) GROUP BY t
UNION ALL SELECT 'request_rate', '{{}}', t, total FROM r
UNION ALL SELECT 'error_percent', '{{}}', t, {_ieee_ratio_sql('err', 'total')} * 100 FROM r WHERE err IS NOT NULL
UNION ALL SELECT 'active_leases', labels, t, value FROM ({instant_values_sql('vault_expire_num_leases')})
UNION ALL SELECT 'leader_contact_ms', labels, t, value FROM ({instant_values_sql('vault_raft_leader_lastContact_mean')})
"""

ABSENT_SERIES_SQL = f"""
SELECT m.metric, g.t, 1.0 AS value FROM (SELECT DISTINCT metric FROM samples) m, ({grid_sql()}) g
WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.metric = m.metric AND s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t)
"""

AGGREGATE_SERIES_SQL = f"""
SELECT CASE WHEN d = '' THEN '{{}}' ELSE '{{"decision":' || to_json(d) || '}}' END AS labels, t, count(*) AS series,
       sum(value) AS total, avg(value) AS mean, min(value) AS lowest
FROM (SELECT {label_sql('decision')} AS d, t, value FROM ({instant_values_sql('llm_cost_usd')})) GROUP BY d, t
"""

VECTOR_AND_SQL = f"""
SELECT s.labels, s.t, s.value FROM ({instant_values_sql('airflow_dag_run_duration_success')}) s WHERE EXISTS (
  SELECT 1 FROM ({value_changes_sql('airflow_dag_run_duration_failed', 600)}) c
  WHERE c.changes > 0 AND c.t = s.t AND {label_sql('dag_id').replace('labels', 'c.labels')} = {label_sql('dag_id').replace('labels', 's.labels')})
"""

VECTOR_OR_SQL = f"""
SELECT '{{}}' AS labels, g.t, coalesce(v.value, 0) AS value FROM ({grid_sql()}) g
LEFT JOIN (SELECT t, sum(value) AS value FROM ({instant_values_sql('llm_circuit_breaker_total')}) GROUP BY t) v ON v.t = g.t
"""

_CONTAINER_SQL = ", ".join(f"{label_sql(k)} AS {k}" for k in sorted(CONTAINER))
_CONTAINER_JSON = " || ".join(f"CASE WHEN {k} = '' THEN '' ELSE ',\"{k}\":' || to_json({k}) END" for k in sorted(CONTAINER))

VECTOR_BINARY_SQL = f"""
WITH a AS (SELECT {_CONTAINER_SQL}, t, any_value(rate) AS value FROM ({counter_rates_sql('container_cpu_usage_seconds_total', 300)}) GROUP BY ALL HAVING count(*) = 1),
b AS (SELECT {_CONTAINER_SQL}, t, any_value(value) AS value
      FROM ({instant_values_sql('kube_pod_container_resource_requests', label_sql('resource') + " = 'cpu'")}) GROUP BY ALL HAVING count(*) = 1)
SELECT '{{' || substr({_CONTAINER_JSON}, 2) || '}}' AS labels, t, {_ieee_ratio_sql('a.value', 'b.value')} AS value
FROM a JOIN b USING ({", ".join(sorted(CONTAINER))}, t)
"""
