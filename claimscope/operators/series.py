"""Time-series operators over metric samples ``(metric, labels, ts, value)``.

A series is a metric name plus its label set; ``labels`` is the label set as
JSON text with sorted keys, so the text itself is the series key (no map
column is needed to group, join or de-duplicate).

Evaluation times form a grid ``t_k = start + k * step``. Instead of joining
samples to a grid table, each sample computes arithmetically which grid
points it contributes to and is exploded to exactly those, so every operator
is one shuffle on the series key (for the ordering window) plus one
aggregation on ``(series, k)``:

* instant value: a sample is the latest one for ``t`` in
  ``[ts, min(next_ts, ts + lookback))``;
* range functions: running totals per series are read at the first and the
  last sample of the range ``(t - r, t]``, so rows grow with the evaluation
  times and not with the length of the range.

Time arithmetic is in integer microseconds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("metric", "labels")
MICROS = 1_000_000
#: Samples that one task sorts into series.
TASK_SAMPLES = 200_000
#: Tasks that read samples hand them on to so many others without holding them; for more, Spark sorts all that one task
#: reads. So there are no more, until each would sort over ``MOST_TASK_SAMPLES``.
DIRECT_TASKS, MOST_TASK_SAMPLES = 200, 4_000_000


def _micros(value) -> int:
    if isinstance(value, (int,)):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(round(value.timestamp() * MICROS))


def duration_micros(value) -> int:
    """Seconds (number) or a ``timedelta`` to microseconds."""
    if isinstance(value, dt.timedelta):
        return int(value.total_seconds() * MICROS)
    return int(float(value) * MICROS)


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ...`` up to and including ``end``."""

    start_us: int
    end_us: int
    step_us: int

    @classmethod
    def of(cls, start, end=None, step=60) -> "Grid":
        s = _micros(start)
        e = _micros(end) if end is not None else s
        return cls(s, e, duration_micros(step))

    @property
    def last_k(self) -> int:
        return (self.end_us - self.start_us) // self.step_us

    def t_col(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))

    def t_us(self, k: Column) -> Column:
        return F.lit(self.start_us) + k * F.lit(self.step_us)

    def k_range(self, lo_us: Column, hi_us: Column) -> Column:
        """Grid indexes k with lo_us <= t_k <= hi_us, clipped to the grid."""
        lo = F.greatest(F.lit(0).cast("long"), _ceil_div(lo_us - F.lit(self.start_us), self.step_us))
        hi = F.least(F.lit(self.last_k), _floor_div(hi_us - F.lit(self.start_us), self.step_us))
        return F.when(lo <= hi, F.sequence(lo, hi))


def _floor_div(num: Column, den: int) -> Column:
    return F.floor(num / F.lit(float(den))).cast("long")


def _ceil_div(num: Column, den: int) -> Column:
    return F.ceil(num / F.lit(float(den))).cast("long")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per series and timestamp; repeated deliveries are copies."""
    return samples.dropDuplicates(["metric", "labels", "ts"])


def label(key: str, labels: Column | str = "labels") -> Column:
    """Value of one label, NULL when absent."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.get_json_object(col, f"$['{key}']")


def label_or_empty(key: str, labels: Column | str = "labels") -> Column:
    return F.coalesce(label(key, labels), F.lit(""))


def select_series(samples: DataFrame, metric: str | None = None, equal: dict | None = None,
                  not_equal: dict | None = None, regex: dict | None = None) -> DataFrame:
    """Series selection by name and label matchers (``=``, ``!=``, ``=~``).

    A missing label matches as the empty string; regexes match the whole value.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == metric)
    for k, v in (equal or {}).items():
        cond = cond & (label_or_empty(k) == F.lit(v))
    for k, v in (not_equal or {}).items():
        cond = cond & (label_or_empty(k) != F.lit(v))
    for k, v in (regex or {}).items():
        cond = cond & label_or_empty(k).rlike(f"^(?:{v})$")
    return samples.where(cond)


def series_tasks(rows: int, buckets: int = 1) -> int:
    """How many tasks sort ``rows`` samples into series: as many as their number asks for, up to ``DIRECT_TASKS``, and as many for each of ``buckets``."""
    tasks = lambda most: 1 + rows // (most * buckets)
    return buckets * min(tasks(TASK_SAMPLES), max(DIRECT_TASKS // buckets, tasks(MOST_TASK_SAMPLES)))


def with_neighbours(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """De-duplicated samples with their series' previous and next sample.

    Every later step (instant values, range functions) starts from this one
    window over the series key. Label matchers select whole series, so they
    may be applied before or after it; jobs that evaluate many expressions
    over the same samples prepare them once and filter afterwards.

    The samples are counted first unless ``tasks`` is given, so that a task's memory
    doesn't grow with them (see :func:`series_tasks`).
    """
    if "next_us" in samples.columns:
        return samples
    w = Window.partitionBy(*SERIES).orderBy("ts_us")
    # Hash-partitioning and sorting by series and time once serves both the
    # de-duplication and the neighbours, and holds each sample only once.
    copy = F.row_number().over(Window.partitionBy(*SERIES, "ts_us").orderBy("value"))
    return (samples.repartition(tasks or series_tasks(samples.count()), *SERIES)
            .withColumn("ts_us", F.unix_micros("ts"))
            .withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")
            .withColumn("prev_us", F.lag("ts_us").over(w))
            .withColumn("prev_value", F.lag("value").over(w))
            .withColumn("next_us", F.lead("ts_us").over(w)))


def stored_by_series(samples: DataFrame, path: str, buckets: int, rows: int | None = None) -> DataFrame:
    """Write prepared samples (see :func:`with_neighbours`) to ``path``, bucketed by series and sorted by metric, and read them back.

    Whatever groups, joins or windows them by series later needs no shuffle. The catalogue entry has a name of its own;
    to drop it leaves the files. ``rows`` is the number of samples, if known. Each task writes to one bucket only, as the number of tasks is
    a multiple of ``buckets``.
    """
    name = f"series_{uuid.uuid4().hex}"
    tasks = series_tasks(samples.count() if rows is None else rows, buckets)
    (with_neighbours(samples, tasks).write.bucketBy(buckets, *SERIES).sortBy(*SERIES, "ts_us").option("path", path).saveAsTable(name))
    return samples.sparkSession.table(name)


def instant_values(samples: DataFrame, grid: Grid, lookback=300) -> DataFrame:
    """Per series and t: the latest sample in ``(t - lookback, t]``.

    Output ``(metric, labels, t, value, sample_ts)``.
    """
    lb = duration_micros(lookback)
    s = with_neighbours(samples)
    upper = F.least(F.coalesce(F.col("next_us"), F.lit(2 ** 62)), F.col("ts_us") + F.lit(lb)) - F.lit(1)
    return (s.select(*SERIES, "value", F.col("ts").alias("sample_ts"),
                     F.explode(grid.k_range(F.col("ts_us"), upper)).alias("k"))
            .select(*SERIES, grid.t_col(F.col("k")).alias("t"), "value", "sample_ts"))


def _range_ends(samples: DataFrame, grid: Grid, range_us: int, steps: dict[str, Column]) -> DataFrame:
    """Per series and grid point t, the first and the last sample in ``(t - range, t]``.

    Each of ``steps`` says what a sample adds to a running total of its series, so what a range adds after its
    first sample is the difference of two totals. A sample is the last one for t from its own time until the next
    sample comes, and the first one from when its predecessor leaves the range until it leaves itself. So there are two rows per
    series and t, however many samples a range holds. Columns are ``first_`` and ``last_`` with
    us, value, n and the names of ``steps``.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts_us").rowsBetween(Window.unboundedPreceding, 0)
    s = with_neighbours(samples)
    s = s.select(*SERIES, "prev_us", "next_us", F.col("ts_us").alias("us"), "value", F.count(F.lit(1)).over(w).alias("n"),
                 *[F.sum(step).over(w).alias(name) for name, step in steps.items()])
    leaves = F.col("us") + F.lit(range_us - 1)
    points = lambda lo, hi, end: F.transform(F.coalesce(grid.k_range(lo, hi), F.array().cast("array<bigint>")), lambda k: F.struct(k.alias("k"), F.lit(end).alias("end")))
    ends = s.select("*", F.inline(F.concat(
        points(F.greatest("us", F.col("prev_us") + F.lit(range_us)), leaves, "first"),
        points(F.col("us"), F.least(F.col("next_us") - 1, leaves), "last"))))
    fields = ["us", "value", "n", *steps]
    return (ends.groupBy(*SERIES, "k").agg(*[F.max(F.when(F.col("end") == end, F.col(name))).alias(f"{end}_{name}") for end in ("first", "last") for name in fields]))


def _ieee_less(a: Column, b: Column) -> Column:
    """``a < b`` with IEEE semantics: false when either side is NaN."""
    return ~F.isnan(a) & ~F.isnan(b) & (a < b)


def counter_rates(samples: DataFrame, grid: Grid, range_=300) -> DataFrame:
    """Reset-aware ``increase`` and per-second ``rate`` of counters over the
    trailing range, extrapolated to the range boundaries.

    Output ``(metric, labels, t, increase, rate)``; fewer than two samples in
    the range give no row.
    """
    r_us, infinite = duration_micros(range_), F.col("prev_value") == float("inf")
    fell = _ieee_less(F.col("value"), F.col("prev_value"))
    ends = _range_ends(samples, grid, r_us, {"resets": F.when(fell & ~infinite, F.col("prev_value")).otherwise(0.0), "endless": F.when(fell & infinite, 1).otherwise(0)})
    g = ends.where(F.col("last_n") > F.col("first_n")).select(
        *SERIES, "k", grid.t_us(F.col("k")).alias("t_us"), "first_us", "last_us", F.col("first_value").alias("first"), F.col("last_value").alias("last"),
        (F.col("last_n") - F.col("first_n") + 1).alias("n"),
        F.when(F.col("last_endless") > F.col("first_endless"), float("inf")).otherwise(F.col("last_resets") - F.col("first_resets")).alias("resets"))
    out = _extrapolate(g, r_us)
    return out.select(*SERIES, grid.t_col(F.col("k")).alias("t"), "increase", "rate")


def _extrapolate(g: DataFrame, r_us: int) -> DataFrame:
    """Increase and rate from ``n, first_us, last_us, first, last, resets, t_us``.

    The raw growth is extended towards the range ends: fully when the
    boundary is near the samples, by half an average gap otherwise, and never
    below a zero count at the start.
    """
    delta = F.col("last") - F.col("first") + F.col("resets")
    span = (F.col("last_us") - F.col("first_us")) / F.lit(float(MICROS))
    gap = span / (F.col("n") - 1)
    head0 = (F.col("first_us") - (F.col("t_us") - F.lit(r_us))) / F.lit(float(MICROS))
    tail0 = (F.col("t_us") - F.col("last_us")) / F.lit(float(MICROS))
    head1 = F.when(head0 >= gap * 1.1, gap / 2).otherwise(head0)
    head = F.when((F.col("delta") > 0) & (F.col("first") >= 0),
                  F.least(head1, span * F.col("first") / F.col("delta"))).otherwise(head1)
    tail = F.when(tail0 >= gap * 1.1, gap / 2).otherwise(tail0)
    return (g.withColumn("delta", delta)
            .withColumn("increase", F.col("delta") * (span + head + tail) / span)
            .withColumn("rate", F.col("increase") / F.lit(r_us / MICROS)))


def sample_time_rates(samples: DataFrame, range_=300) -> DataFrame:
    """Counter rate of every series evaluated at each of its own sample times.

    A range frame over the series window replaces the grid: the sample is
    the last point of its range. Every sample in the frame except the first
    has its predecessor inside the frame, so the resets of the range are the
    frame's resets minus the first sample's.
    """
    r_us = duration_micros(range_)
    w = Window.partitionBy(*SERIES).orderBy("ts_us")
    frame = w.rangeBetween(-(r_us - 1), 0)
    s = (distinct_samples(samples).withColumn("ts_us", F.unix_micros("ts"))
         .withColumn("prev_value", F.lag("value").over(w)))
    s = s.withColumn("reset", F.when(F.col("prev_value").isNotNull()
                                     & _ieee_less(F.col("value"), F.col("prev_value")),
                                     F.col("prev_value")).otherwise(0.0))
    g = (s.withColumn("n", F.count(F.lit(1)).over(frame))
         .withColumn("first_us", F.min("ts_us").over(frame))
         .withColumn("first", F.min_by("value", "ts_us").over(frame))
         .withColumn("resets", F.sum("reset").over(frame) - F.min_by("reset", "ts_us").over(frame))
         .withColumn("last_us", F.col("ts_us"))
         .withColumn("last", F.col("value"))
         .withColumn("t_us", F.col("ts_us"))
         .where(F.col("n") >= 2))
    return _extrapolate(g, r_us).select(*SERIES, F.col("ts").alias("t"), "increase", "rate")


def value_changes(samples: DataFrame, grid: Grid, range_=600) -> DataFrame:
    """Number of value changes between consecutive samples inside the range.

    Spark compares NaN as equal to NaN, so two NaNs are no change while a NaN
    next to a number is one.
    """
    ends = _range_ends(samples, grid, duration_micros(range_), {"changes": F.when(F.col("value") != F.col("prev_value"), 1).otherwise(0)})
    return ends.select(*SERIES, grid.t_col(F.col("k")).alias("t"), (F.col("last_changes") - F.col("first_changes")).alias("changes"))


def histogram_quantile(buckets: DataFrame, q: float, by: tuple = ("service",)) -> DataFrame:
    """Quantile from cumulative ``le`` buckets per group and t.

    ``buckets`` holds ``(*by, le, t, value)`` with ``le`` as text. Buckets are
    made non-decreasing by a running maximum, which passes over NaN; the quantile is interpolated
    linearly inside the first bucket reaching ``q`` times the ``+Inf`` count.
    Each window partition holds one histogram, so it stays small.
    """
    keys = [*by, "t"]
    le = F.when(F.col("le") == "+Inf", F.lit(float("inf"))).otherwise(F.col("le").cast("double"))
    b = buckets.withColumn("le_num", le).where(F.col("le_num").isNotNull())
    w = Window.partitionBy(*keys).orderBy("le_num")
    b = b.withColumn("cm", F.max(F.when(~F.isnan("value"), F.col("value"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    whole = Window.partitionBy(*keys)
    b = (b.withColumn("prev_le", F.lag("le_num", 1, 0.0).over(w))
         .withColumn("prev_cm", F.coalesce(F.lag("cm").over(w), F.lit(0.0)))
         .withColumn("total", F.max(F.when((F.col("le_num") == float("inf")) & ~F.isnan("value") & (F.col("value") != 0), F.col("cm"))).over(whole))
         .withColumn("max_finite", F.max(F.when(F.col("le_num") != float("inf"), F.col("le_num"))).over(whole))
         .withColumn("rank", F.col("total") * F.lit(float(q))))
    hit = b.where(F.col("cm") >= F.col("rank"))
    first = hit.groupBy(*keys).agg(F.min_by(F.struct("le_num", "prev_le", "cm", "prev_cm", "rank", "max_finite"),
                                            "le_num").alias("b"))
    valid = b.groupBy(*keys).agg(F.max("total").alias("total"))
    interp = (F.col("b.prev_le") + (F.col("b.le_num") - F.col("b.prev_le"))
              * (F.col("b.rank") - F.col("b.prev_cm")) / (F.col("b.cm") - F.col("b.prev_cm")))
    value = F.when(F.col("b.le_num") == float("inf"), F.col("b.max_finite")).otherwise(interp)
    ok = F.col("total").isNotNull() & (F.col("total") > 0) & ~F.isnan("total")
    return (valid.join(first, keys, "left")
            .select(*keys, F.when(ok, value).alias("quantile")))


def pair_series(left: DataFrame, right: DataFrame, keys=("labels", "t")) -> DataFrame:
    """One-to-one match of two instant vectors on equal label sets and time;
    unmatched series drop out."""
    return (left.select(*keys, F.col("value").alias("lhs"))
            .join(right.select(*keys, F.col("value").alias("rhs")), list(keys), "inner"))


def ieee_divide(num: Column, den: Column) -> Column:
    """Division with IEEE results: ``x / 0`` is infinite and ``0 / 0`` NaN; NULL if either side is."""
    return (F.when(num.isNull() | den.isNull(), F.lit(None))
            .when(den != 0, num / den)
            .when(F.isnan(num) | F.isnan(den) | (num == 0), F.lit(float("nan")))
            .when(num > 0, F.lit(float("inf")))
            .otherwise(F.lit(float("-inf"))))


_EITHER_NAN = lambda a, b: F.isnan(a) | F.isnan(b)
ARITHMETIC = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "*": lambda a, b: a * b, "/": lambda a, b: ieee_divide(a, b)}
COMPARISON = {"==": lambda a, b: a == b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}


def _compared_labels(on: Sequence[str] | None) -> Column:
    """The non-empty labels, or those of ``on``, as JSON text with sorted keys."""
    if on is not None:
        return F.to_json(F.struct(*[F.nullif(label_or_empty(k), F.lit("")).alias(k) for k in sorted(set(on))]), {"ignoreNullFields": "true"}) if on else F.lit("{}")
    filled = F.map_filter(F.from_json("labels", "map<string,string>"), lambda k, v: v != "")
    return F.when(F.col("labels").contains(':""'), F.to_json(filled)).otherwise(F.col("labels"))


def vector_binary(left: DataFrame, operator: str, right: DataFrame | float, on: Sequence[str] | None = None) -> DataFrame:
    """Calculate or compare two sets of series values (labels, t, value), matched at the same t on all labels or those named in ``on``.

    Arithmetic gives the result, a comparison the left value where it holds, both by IEEE rules. A missing label equals an empty one, and the output
    has the non-empty labels compared. Rows without a partner drop, and so do rows of one side that share these labels
    at a t. ``right`` may be a number, which matches every left row and keeps its labels.
    """
    if isinstance(right, DataFrame):
        one = lambda df, name: (df.groupBy(_compared_labels(on).alias("labels"), "t").agg(F.count(F.lit(1)).alias("_rows"), F.first("value").alias(name))
                                .where(F.col("_rows") == 1).drop("_rows"))
        pairs = one(left, "a").join(one(right, "b"), ["labels", "t"])
    else:
        pairs = left.select("labels", "t", F.col("value").alias("a"), F.lit(float(right)).alias("b"))
    a, b = F.col("a"), F.col("b")
    if operator in ARITHMETIC:
        return pairs.select("labels", "t", ARITHMETIC[operator](a, b).alias("value"))
    holds = _EITHER_NAN(a, b) | (a != b) if operator == "!=" else ~_EITHER_NAN(a, b) & COMPARISON[operator](a, b)
    return pairs.where(holds).select("labels", "t", a.alias("value"))


def ieee_greater(a: Column, threshold: float) -> Column:
    """``a > threshold`` where NaN is never greater."""
    return ~F.isnan(a) & (a > F.lit(float(threshold)))


def alert_states(active: DataFrame, grid: Grid, for_=None, key=("labels",), for_col: str | None = None) -> DataFrame:
    """``pending`` from the first active evaluation, ``firing`` once active
    without a gap for at least ``for_``; one inactive evaluation restarts it.

    ``active`` holds one row per active series and t. Runs of consecutive grid
    indexes are found with the row-number difference, within one series.
    ``for_col`` names a column of per-row hold times in microseconds, so
    several rules are evaluated in one pass keyed by rule and series.
    """
    for_us = F.col(for_col) if for_col else F.lit(duration_micros(for_))
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long")
    w = Window.partitionBy(*key).orderBy("_k")
    a = (active.withColumn("_k", k)
         .withColumn("_run", F.col("_k") - F.row_number().over(w)))
    run_w = Window.partitionBy(*key, "_run")
    a = a.withColumn("_k0", F.min("_k").over(run_w))
    state = F.when((F.col("_k") - F.col("_k0")) * F.lit(grid.step_us) >= for_us, "firing").otherwise("pending")
    return a.withColumn("state", state).drop("_k", "_run", "_k0")
