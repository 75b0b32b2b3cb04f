import datetime as dt
import math

from pyspark.sql import functions as F

from claimscope.operators import series as ts
from claimscope.operators.series import Grid

T0 = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
# Spark hands timestamps back as naive datetimes in the (UTC) session zone.
N0 = T0.replace(tzinfo=None)


def _samples(spark, points, metric="m", labels='{"a":"1"}'):
    rows = [(metric, labels, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")


def test_counter_rate_with_reset_and_extrapolation(spark):
    df = _samples(spark, [(15, 10), (30, 20), (45, 5), (60, 15)])
    grid = Grid.of(T0 + dt.timedelta(seconds=60))
    row = ts.counter_rates(df, grid, 60).collect()[0]
    assert math.isclose(row["increase"], 33.3333333, rel_tol=1e-6)
    assert math.isclose(row["rate"], 0.5555555, rel_tol=1e-6)


def test_sample_time_rates_equal_grid_rates(spark):
    df = _samples(spark, [(15, 10), (30, 20), (45, 5), (60, 15)])
    at_last = [r for r in ts.sample_time_rates(df, 60).collect() if r["t"] == N0 + dt.timedelta(seconds=60)][0]
    assert math.isclose(at_last["increase"], 33.3333333, rel_tol=1e-6)


def test_counter_rate_needs_two_samples_and_keeps_monotone_non_negative(spark):
    df = _samples(spark, [(0, 1), (15, 2), (30, 4), (45, 4), (200, 9)])
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=300), 15)
    rows = ts.counter_rates(df, grid, 60).collect()
    assert rows and all(r["increase"] >= 0 for r in rows)
    times = {r["t"] for r in rows}
    assert N0 not in times
    assert N0 + dt.timedelta(seconds=15) in times


def test_instant_value_lookback(spark):
    df = _samples(spark, [(0, 1), (60, 2)])
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=600), 60)
    got = {(r["t"] - N0).total_seconds(): r["value"] for r in ts.instant_values(df, grid, 300).collect()}
    assert got == {0: 1.0, 60: 2.0, 120: 2.0, 180: 2.0, 240: 2.0, 300: 2.0}


def test_value_changes_nan_rules(spark):
    df = _samples(spark, [(0, 1), (10, 1), (20, 2), (30, float("nan")), (40, float("nan")), (50, 3)])
    grid = Grid.of(T0 + dt.timedelta(seconds=50))
    assert ts.value_changes(df, grid, 600).collect()[0]["changes"] == 3


def test_histogram_quantile_interpolates(spark):
    rows = [("svc", le, T0, v) for le, v in (("0.1", 50.0), ("0.5", 90.0), ("1", 100.0), ("+Inf", 100.0))]
    b = spark.createDataFrame(rows, "service string, le string, t timestamp, value double")
    q = ts.histogram_quantile(b, 0.95).collect()[0]["quantile"]
    assert math.isclose(q, 0.75)


def test_histogram_quantile_in_inf_bucket_and_empty(spark):
    rows = [("a", le, T0, v) for le, v in (("0.1", 1.0), ("1", 2.0), ("+Inf", 10.0))]
    rows += [("b", le, T0, v) for le, v in (("0.1", 0.0), ("+Inf", 0.0))]
    b = spark.createDataFrame(rows, "service string, le string, t timestamp, value double")
    got = {r["service"]: r["quantile"] for r in ts.histogram_quantile(b, 0.95).collect()}
    assert got == {"a": 1.0, "b": None}


def test_alert_states_gap_resets(spark):
    active = spark.createDataFrame(
        [('{}', T0 + dt.timedelta(seconds=s), 1.0) for s in (0, 30, 60, 120)],
        "labels string, t timestamp, value double")
    grid = Grid.of(T0, T0 + dt.timedelta(seconds=150), 30)
    got = {(r["t"] - N0).total_seconds(): r["state"] for r in ts.alert_states(active, grid, 60).collect()}
    assert got == {0: "pending", 30: "pending", 60: "firing", 120: "pending"}


def test_ieee_division(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(ts.ieee_divide(F.col("a"), F.col("b"))).collect()]
    assert got[0] == float("inf") and math.isnan(got[1]) and got[2] == float("-inf") and got[3] == 1.5


def test_rule_pack_equals_rules_one_by_one(spark, tables):
    from claimscope.operators import alerts
    from claimscope.sources.tables import read_table

    samples = read_table(spark, tables, "samples")
    grid = Grid.of("2026-06-30T00:00:00+00:00", "2026-07-01T00:00:00+00:00", 60)
    pack = alerts.evaluate_alerts(samples, grid)
    assert {r.alert for r in pack.select("alert").distinct().collect()} >= {"BackendDown", "VaultDown"}
    for rule in alerts.RULES:
        one = alerts.evaluate_rule(samples, grid, rule)
        got = sorted(tuple(r) for r in pack.where(F.col("alert") == rule.name).collect())
        want = sorted(tuple(r) for r in one.collect())
        assert len(got) == len(want), rule.name
        for a, b in zip(got, want):
            assert a[:3] == b[:3] and a[4:] == b[4:], rule.name
            assert a[3] == b[3] or math.isclose(a[3], b[3], rel_tol=1e-9), rule.name


def test_tasks_that_sort_series_grow_with_the_samples(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ts, "TASK_SAMPLES", 10)
    rows = [("m", f'{{"i":"{k % 50}"}}', N0 + dt.timedelta(seconds=k), float(k)) for k in range(100)]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    assert ts.with_neighbours(df).rdd.getNumPartitions() == 11
    stored = ts.stored_by_series(df, f"{tmp_path}/series", 4)
    assert stored.count() == 100
    assert len(list((tmp_path / "series").glob("part-*"))) <= ts.series_tasks(100, 4) == 12  # no task writes to two buckets


def test_samples_are_handed_on_to_few_enough_tasks_not_to_be_sorted_first():
    assert [ts.series_tasks(n) for n in (0, 7_000_000, 69_000_000, 416_000_000)] == [1, 36, 200, 200]
    assert [ts.series_tasks(n, buckets) for n, buckets in ((7_000_000, 4), (69_000_000, 34), (416_000_000, 200))] == [36, 170, 200]
    assert ts.series_tasks(4_000_000_000) == 1001  # none sorts more than MOST_TASK_SAMPLES


def test_neighbours_pass_over_repeated_samples(spark):
    at = lambda k: N0 + dt.timedelta(seconds=k)
    rows = [("m", "{}", at(k), float(k)) for k in (0, 1, 1, 1, 2, 2)] + [("n", "{}", at(1), 1.0)] * 2
    got = ts.with_neighbours(spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double"), 3)
    assert sorted((r.metric, r.value, r.prev_value, r.next_us and r.next_us - r.ts_us) for r in got.collect()) == [
        ("m", 0.0, None, 1_000_000), ("m", 1.0, 0.0, 1_000_000), ("m", 2.0, 1.0, None), ("n", 1.0, None, None)]
