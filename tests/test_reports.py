import pytest

from claimscope.plans import cost, workload
from oracle import assert_same, duck

CASES = [
    ("statement_stats", workload.statement_stats, workload.STATEMENT_STATS_SQL),
    ("slowest_statements", workload.slowest_statements, workload.SLOWEST_STATEMENTS_SQL),
    ("costliest_statements", workload.costliest_statements, workload.COSTLIEST_STATEMENTS_SQL),
    ("n_plus_one_statements", workload.n_plus_one_statements, workload.N_PLUS_ONE_STATEMENTS_SQL),
    ("sessions_by_state", workload.sessions_by_state, workload.SESSIONS_BY_STATE_SQL),
    ("idle_transactions", workload.idle_transactions, workload.IDLE_TRANSACTIONS_SQL),
    ("connection_saturation", workload.connection_saturation, workload.CONNECTION_SATURATION_SQL),
    ("scan_billing_export", cost.scan_billing_export, cost.SCAN_BILLING_EXPORT_SQL),
    ("cost_by_label", cost.cost_by_label, cost.COST_BY_LABEL_SQL),
    ("cost_by_team_month", cost.cost_by_team_month, cost.COST_BY_TEAM_MONTH_SQL),
    ("budget_crossings", cost.budget_crossings, cost.BUDGET_CROSSINGS_SQL),
    ("allocate_cost", cost.allocate_cost, cost.ALLOCATE_COST_SQL),
]
# Shapes with many calls for about one row each do not occur in every table set.
MAY_BE_EMPTY = {"n_plus_one_statements", "idle_transactions"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n > 0 or name in MAY_BE_EMPTY
