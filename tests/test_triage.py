import pytest

from claimscope.plans import triage as plans
from oracle import assert_same, duck

CASES = [
    ("sanitise_descriptions", plans.sanitise_descriptions, plans.SANITISE_DESCRIPTIONS_SQL),
    ("lookup_claims", plans.lookup_claims, plans.LOOKUP_CLAIMS_SQL),
    ("claims_with_policy", plans.claims_with_policy, plans.CLAIMS_WITH_POLICY_SQL),
    ("claims_with_decision", plans.claims_with_decision, plans.CLAIMS_WITH_DECISION_SQL),
    ("low_confidence_audit", plans.low_confidence_audit, plans.LOW_CONFIDENCE_AUDIT_SQL),
    ("triage_orphan_claims", plans.triage_orphan_claims, plans.TRIAGE_ORPHAN_CLAIMS_SQL),
    ("decision_metrics", plans.decision_metrics, plans.DECISION_METRICS_SQL),
    ("triage_dashboard", plans.triage_dashboard, plans.TRIAGE_DASHBOARD_SQL),
    ("weekly_triage_report", plans.weekly_triage_report, plans.WEEKLY_TRIAGE_REPORT_SQL),
    ("decision_drift", plans.decision_drift, plans.DECISION_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_rule_triage_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.rule_triage(spark, folder), duck(folder), plans.RULE_TRIAGE_SQL) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_reply_parsing_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.parse_triage_replies(spark, folder), duck(folder), plans.PARSE_TRIAGE_REPLIES_SQL) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_hypothesis_parsing_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.parse_oncall_hypotheses(spark, folder), duck(folder),
                       plans.PARSE_ONCALL_HYPOTHESES_SQL) > 0
