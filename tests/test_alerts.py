import pytest

from claimscope.plans import alerts as plans
from oracle import assert_same, duck

CASES = [
    ("pod_crash_looping_alerts", plans.pod_crash_looping_alerts, plans.POD_CRASH_LOOPING_ALERTS_SQL),
    ("high_memory_alerts", plans.high_memory_alerts, plans.HIGH_MEMORY_ALERTS_SQL),
    ("backend_down_alerts", plans.backend_down_alerts, plans.BACKEND_DOWN_ALERTS_SQL),
    ("vault_down_alerts", plans.vault_down_alerts, plans.VAULT_DOWN_ALERTS_SQL),
    ("replication_lag_alerts", plans.replication_lag_alerts, plans.REPLICATION_LAG_ALERTS_SQL),
    ("dag_failed_alerts", plans.dag_failed_alerts, plans.DAG_FAILED_ALERTS_SQL),
    ("backup_failed_alerts", plans.backup_failed_alerts, plans.BACKUP_FAILED_ALERTS_SQL),
    ("policy_violation_alerts", plans.policy_violation_alerts, plans.POLICY_VIOLATION_ALERTS_SQL),
    ("route_alerts", plans.route_alerts, plans.ROUTE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_rule_pack_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(plans.evaluate_alerts(spark, folder), duck(folder), plans.EVALUATE_ALERTS_SQL) > 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_run_sql_matches_reference_sql(spark, request, which):
    from claimscope.plans import pipelines

    folder = request.getfixturevalue(which)
    assert assert_same(pipelines.run_sql(spark, folder), duck(folder), pipelines.RUN_SQL_SQL) > 0
