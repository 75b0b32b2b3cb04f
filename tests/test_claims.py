import pytest

from claimscope.plans import claims as plans
from oracle import assert_same, duck

CASES = [
    ("stg_claims", plans.stg_claims, plans.STG_CLAIMS_SQL),
    ("claims_clean", plans.claims_clean, plans.CLAIMS_CLEAN_SQL),
    ("fraud_signals", plans.fraud_signals, plans.FRAUD_SIGNALS_SQL),
    ("flagged_members", plans.flagged_members, plans.FLAGGED_MEMBERS_SQL),
    ("claims_totals", plans.claims_totals, plans.CLAIMS_TOTALS_SQL),
    ("daily_claim_counts", plans.daily_claim_counts, plans.DAILY_CLAIM_COUNTS_SQL),
    ("status_summary", plans.status_summary, plans.STATUS_SUMMARY_SQL),
    ("latest_claims", plans.latest_claims, plans.LATEST_CLAIMS_SQL),
    ("member_recent_claims", plans.member_recent_claims, plans.MEMBER_RECENT_CLAIMS_SQL),
    ("top_active_members", plans.top_active_members, plans.TOP_ACTIVE_MEMBERS_SQL),
    ("pending_worklist", plans.pending_worklist, plans.PENDING_WORKLIST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n > 0
