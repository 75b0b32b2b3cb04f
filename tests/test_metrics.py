import pytest

from claimscope.operators.series import histogram_quantile
from claimscope.plans import metrics as plans
from claimscope.sources.tables import read_table
from oracle import assert_same, duck

CASES = [
    ("instant_values", plans.instant_values, plans.INSTANT_VALUES_SQL),
    ("counter_rates", plans.counter_rates, plans.COUNTER_RATES_SQL),
    ("value_changes", plans.value_changes, plans.VALUE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


SETS = [
    ("absent_series", plans.absent_series, plans.ABSENT_SERIES_SQL),
    ("aggregate_series", plans.aggregate_series, plans.AGGREGATE_SERIES_SQL),
    ("vector_or", plans.vector_or, plans.VECTOR_OR_SQL),
    ("vault_health", plans.vault_health, plans.VAULT_HEALTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", SETS, ids=[c[0] for c in SETS])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_sets_of_series_match_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_series_with_a_partner(spark, tables):
    assert_same(plans.vector_and(spark, tables), duck(tables), plans.VECTOR_AND_SQL)
    left = spark.createDataFrame([('{"a":"1","b":"2"}', 1, 5.0), ('{"b":"2"}', 1, 0.0), ('{"a":"3"}', 2, 1.0)], "labels string, t int, value double")
    right = spark.createDataFrame([('{"a":"1"}', 1, 0.0), ('{"a":"1","c":"9"}', 1, 1.0), ('{"a":""}', 1, 1.0)], "labels string, t int, value double")
    assert sorted(r.value for r in plans.with_partner(left, right, ["a"]).collect()) == [0.0, 5.0]
    assert sorted(r.value for r in plans.filled_with(left, right).collect()) == [0.0, 0.0, 1.0, 1.0, 1.0, 5.0]


def test_service_level_without_series_is_null(spark, tables, tmp_path):
    samples = read_table(spark, tables, "samples")
    requests = samples.where("metric = 'flask_http_request_total'")
    for name, rows, nulls in (("none", samples.limit(0), (True, True, True)), ("quiet", requests.where("ts < '2026-06-30 10:55:00'"), (False, True, False)),
                              ("good", requests.where("labels not like '%\"status\":\"5%'"), (True, True, True))):
        rows.write.parquet(f"{tmp_path}/{name}/samples.parquet")
        found = plans.slo_report(spark, f"{tmp_path}/{name}").collect()
        assert [tuple(v is None for v in r[1:]) for r in found] == [nulls], name


def test_latency_passes_over_nan_buckets(spark):
    rows = [("s", "0.1", 1, 50.0), ("s", "0.3", 1, float("nan")), ("s", "0.5", 1, 90.0), ("s", "1", 1, 100.0), ("s", "+Inf", 1, 100.0),
            ("n", "0.1", 1, 5.0), ("n", "+Inf", 1, float("nan")), ("z", "0.1", 1, 5.0), ("z", "+Inf", 1, 0.0)]
    found = {r.service: r.quantile for r in histogram_quantile(spark.createDataFrame(rows, "service string, le string, t int, value double"), 0.95).collect()}
    assert found == {"s": 0.75, "n": None, "z": None}


MORE = [
    ("latency_quantiles", plans.latency_quantiles, plans.LATENCY_QUANTILES_SQL),
    ("service_red_metrics", plans.service_red_metrics, plans.SERVICE_RED_METRICS_SQL),
    ("resource_utilisation", plans.resource_utilisation, plans.RESOURCE_UTILISATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_panels_match_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


POINT = [
    ("slo_report", plans.slo_report, plans.SLO_REPORT_SQL),
    ("cache_hit_rate", plans.cache_hit_rate, plans.CACHE_HIT_RATE_SQL),
    ("canary_verdict", plans.canary_verdict, plans.CANARY_VERDICT_SQL),
]


@pytest.mark.parametrize("name,job,sql", POINT, ids=[c[0] for c in POINT])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_point_reports_match_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_rightsizing_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.rightsize_workloads(spark, folder), duck(folder), plans.RIGHTSIZE_WORKLOADS_SQL) > 0
