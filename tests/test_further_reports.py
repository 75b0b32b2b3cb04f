"""Reports on limits, charges, episodes, latency and calibration, and general series arithmetic."""

import datetime as dt
import math
from datetime import timezone

import pytest

from claimscope.operators import alerts as alert_ops
from claimscope.operators import cost, logs, series
from claimscope.operators.series import Grid, stored_by_series
from claimscope.plans import alerts, claims, metrics, observability, triage
from claimscope.plans import cost as cost_plans
from claimscope.sources.tables import read_table
from oracle import assert_same, duck

REPORTS = {
    "vector_binary": (metrics.vector_binary, metrics.VECTOR_BINARY_SQL),
    "annual_limit_use": (claims.annual_limit_use, claims.ANNUAL_LIMIT_USE_SQL),
    "chargeback_statement": (cost_plans.chargeback_statement, cost_plans.CHARGEBACK_STATEMENT_SQL),
    "incident_history": (alerts.incident_history, alerts.INCIDENT_HISTORY_SQL),
    "latency_slo": (observability.latency_slo, observability.LATENCY_SLO_SQL),
    "triage_calibration": (triage.triage_calibration, triage.TRIAGE_CALIBRATION_SQL),
}
AT = lambda minute: dt.datetime(2026, 6, 30, minute // 60, minute % 60, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_reference_sql(spark, tables, odd_tables, name):
    job, sql = REPORTS[name]
    for folder in (tables, odd_tables):
        assert assert_same(job(spark, folder), duck(folder), sql) > 0


def vector(spark, rows):
    return spark.createDataFrame([(labels, AT(t), float(v)) for labels, t, v in rows], "labels string, t timestamp, value double")


def test_series_arithmetic_and_comparison(spark):
    nan, inf = float("nan"), float("inf")
    left = vector(spark, [('{"a":"1","b":""}', 0, 6), ('{"a":"2"}', 0, 0), ('{"a":"3"}', 0, nan), ('{"a":"4"}', 0, 5), ('{"a":"1"}', 1, 8)])
    right = vector(spark, [('{"a":"1"}', 0, 4), ('{"a":"2"}', 0, 0), ('{"a":"3"}', 0, 1), ('{"a":"1","c":""}', 1, 0)])

    def found(*args):
        return {(r.labels, r.t.astimezone(timezone.utc).minute): "nan" if math.isnan(r.value) else r.value for r in series.vector_binary(*args).collect()}

    one, two, three = '{"a":"1"}', '{"a":"2"}', '{"a":"3"}'
    assert found(left, "/", right) == {(one, 0): 1.5, (two, 0): "nan", (three, 0): "nan", (one, 1): inf}
    assert found(left, "!=", right) == {(one, 0): 6, (three, 0): "nan", (one, 1): 8}
    assert found(left, ">=", right) == {(one, 0): 6, (two, 0): 0, (one, 1): 8}
    assert found(left, "<", 6) == {(two, 0): 0, ('{"a":"4"}', 0): 5}
    assert found(left, "-", 1)['{"a":"1","b":""}', 0] == 5


def test_series_that_share_the_compared_labels_drop(spark):
    left = vector(spark, [('{"pod":"a","x":"1"}', 0, 1), ('{"pod":"a","x":"2"}', 0, 2), ('{"pod":"b","x":"1"}', 0, 3), ('{"x":"1"}', 0, 4)])
    right = vector(spark, [('{"pod":"a"}', 0, 1), ('{"pod":"b","y":"1"}', 0, 2), ('{"pod":""}', 0, 2), ('{"pod":"b"}', 5, 2)])
    assert sorted((r.labels, r.value) for r in series.vector_binary(left, "*", right, ["pod"]).collect()) == [('{"pod":"b"}', 6), ("{}", 8)]


def test_shared_cost_without_proportion(spark):
    label = lambda team: f'[{{"key":"team","value":"{team}"}}]'
    rows = [("EUR", "202601", label("a"), 60), ("EUR", "202601", label("b"), 30), ("EUR", "202601", None, 9), ("EUR", "202602", label("a"), 5), ("EUR", "202602", label("b"), -5),
            ("EUR", "202602", label(""), 7), ("USD", "202601", '[{"key":"Team","value":"a"}]', 3), ("USD", "202602", label("a"), 4)]
    df = spark.createDataFrame(rows, "currency string, invoice_month string, labels string, cost int").selectExpr("* except (cost)", "cast(cost as decimal(18,6)) cost")
    found = {(r.currency, r.invoice_month, r.team): (float(r.direct_cost), r.shared_cost, r.total_cost) for r in cost.chargeback_statement(df).collect()}
    assert found == {("EUR", "202601", "a"): (60, 6, 66), ("EUR", "202601", "b"): (30, 3, 33), ("EUR", "202602", "a"): (5, 0, 5), ("EUR", "202602", "b"): (-5, 0, -5),
                     ("EUR", "202602", None): (0, 7, 7), ("USD", "202601", None): (0, 3, 3), ("USD", "202602", "a"): (4, 0, 4)}


def test_error_budget(spark):
    # Invented requests: 2,000 in all, the first slow one in the third hour.
    line = lambda ms, path="/claims?page=2": f'{{"method":"GET","status":200,"duration_ms":{ms},"path":"{path}"}}'
    rows = [(AT(60 * (k // 800)), '{"app":"api"}', line(499.9 if k != 1700 else 500)) for k in range(2000)] + [(AT(0), '{"app":"api"}', line(9000, "/claims/7"))]
    found = logs.latency_slo(spark.createDataFrame(rows, "ts timestamp, labels string, line string")).orderBy("hour_start").collect()
    assert [(r.requests, r.slow, round(r.budget_left, 9)) for r in found] == [(800, 0, 1), (800, 0, 1), (400, 1, 0.5)] and found[2].burn_rate == pytest.approx(2.5)


def test_alert_rules_over_stored_series_need_no_shuffle_of_samples(spark, tables, tmp_path):
    grid = metrics.default_grid()
    samples = read_table(spark, tables, "samples")
    stored = stored_by_series(samples, f"{tmp_path}/series", 4)
    rates = series.counter_rates(series.select_series(stored, "container_cpu_usage_seconds_total"), grid)
    assert "Exchange" not in rates._jdf.queryExecution().executedPlan().toString()
    assert rates.count() == series.counter_rates(series.select_series(samples, "container_cpu_usage_seconds_total"), grid).count() > 0
    plan = alert_ops.evaluate_alerts(stored, grid)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(metric" not in plan


def test_ranges_hold_infinite_and_reset_counters(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("m", "{}", AT(k), v) for k, v in enumerate([5.0, inf, 1.0, 3.0, 2.0, nan, 7.0, 8.0])]
    samples = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    found = {r.t.astimezone(timezone.utc).minute: r.increase for r in series.counter_rates(samples, Grid.of(AT(0), AT(12), 60), 180).collect()}
    assert found[2] == inf or math.isnan(found[2])
    assert math.isfinite(found[4]) and found[4] > 0 and math.isnan(found[5]) and 0 not in found and found[8] > 0 and 10 not in found
