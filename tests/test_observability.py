import pytest

from claimscope.plans import observability as plans
from oracle import assert_same, duck

CASES = [
    ("filter_logs", plans.filter_logs, plans.FILTER_LOGS_SQL),
    ("log_rate", plans.log_rate, plans.LOG_RATE_SQL),
    ("search_audit_log", plans.search_audit_log, plans.SEARCH_AUDIT_LOG_SQL),
    ("classify_audit_events", plans.classify_audit_events, plans.CLASSIFY_AUDIT_EVENTS_SQL),
    ("detect_runtime_threats", plans.detect_runtime_threats, plans.DETECT_RUNTIME_THREATS_SQL),
    ("match_trace_policies", plans.match_trace_policies, plans.MATCH_TRACE_POLICIES_SQL),
    ("privileged_bindings", plans.privileged_bindings, plans.PRIVILEGED_BINDINGS_SQL),
    ("vulnerability_gate", plans.vulnerability_gate, plans.VULNERABILITY_GATE_SQL),
    ("violations_by_policy", plans.violations_by_policy, plans.VIOLATIONS_BY_POLICY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_inventory_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.validate_inventory(spark, folder), duck(folder), plans.VALIDATE_INVENTORY_SQL) > 0


LOGS = [
    ("parse_json_logs", plans.parse_json_logs, plans.PARSE_JSON_LOGS_SQL),
    ("log_timeline", plans.log_timeline, plans.LOG_TIMELINE_SQL),
    ("request_summary", plans.request_summary, plans.REQUEST_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", LOGS, ids=[c[0] for c in LOGS])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_json_logs_match_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0
