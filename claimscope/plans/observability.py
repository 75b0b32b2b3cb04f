"""Runnable log and security jobs over collected logs, audit events, kernel
events and the cluster inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import logs, security
from claimscope.plans.metrics import GRID_END, GRID_START, GRID_STEP, default_grid
from claimscope.sources.tables import read_table

# Default incident window for timelines and request summaries.
WINDOW_START = "2026-06-30 00:00:00"
WINDOW_END = "2026-07-01 00:00:00"
TIMELINE_START = "2026-06-30 12:00:00"
TIMELINE_END = "2026-06-30 13:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def filter_logs(spark: SparkSession, tables_dir: str, labels: dict | None = None,
                any_of=("ERROR",), none_of=("/health",)) -> DataFrame:
    """Backend error lines without health-check noise by default."""
    labels = labels if labels is not None else {"namespace": "default", "app": "claims-backend"}
    return logs.filter_logs(_t(spark, tables_dir, "log_lines"), labels, any_of, none_of)


def parse_json_logs(spark: SparkSession, tables_dir: str, namespace: str = "default",
                    min_status: int = 500) -> DataFrame:
    return logs.parse_json_logs(_t(spark, tables_dir, "log_lines"), namespace, min_status)


def log_rate(spark: SparkSession, tables_dir: str, namespace: str = "default", needle: str = "ERROR",
             start=GRID_START, end=GRID_END, step=GRID_STEP) -> DataFrame:
    return logs.log_rate(_t(spark, tables_dir, "log_lines"), default_grid(start, end, step), namespace, needle)


def log_timeline(spark: SparkSession, tables_dir: str, start=TIMELINE_START, end=TIMELINE_END,
                 namespace: str = "default", app: str = "claims-backend") -> DataFrame:
    return logs.log_timeline(_t(spark, tables_dir, "log_lines"), start, end, namespace, app)


def request_summary(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return logs.request_summary(_t(spark, tables_dir, "log_lines"), start, end)


def approx_request_latency(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return logs.approx_request_latency(_t(spark, tables_dir, "log_lines"), start, end)


def search_audit_log(spark: SparkSession, tables_dir: str, search: str = "secret_reads",
                     name: str = "postgresql") -> DataFrame:
    return security.search_audit_log(_t(spark, tables_dir, "audit_log"), search, name)


def classify_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.classify_audit_events(_t(spark, tables_dir, "audit_log"))


def detect_runtime_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.detect_runtime_threats(_t(spark, tables_dir, "runtime_events"))


def match_trace_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.match_trace_policies(_t(spark, tables_dir, "runtime_events"))


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.validate_inventory(_t(spark, tables_dir, "cluster_objects"))


def violations_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.violations_by_policy(_t(spark, tables_dir, "cluster_objects"))


def fill_inventory_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.fill_inventory_defaults(_t(spark, tables_dir, "cluster_objects"))


def privileged_bindings(spark: SparkSession, tables_dir: str, role: str | None = None) -> DataFrame:
    return security.privileged_bindings(_t(spark, tables_dir, "cluster_objects"), role)


def vulnerability_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.vulnerability_gate(_t(spark, tables_dir, "cluster_objects"))


def latency_slo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly burn rate and remaining error budget of the objective that 99.9% of claims requests take under 500 ms."""
    return logs.latency_slo(_t(spark, tables_dir, "log_lines"))


# ---------------------------------------------------------------------------
# Reference SQL

def _lab(key: str, col: str = "labels") -> str:
    return f"json_extract_string({col}, '$.\"{key}\"')"


FILTER_LOGS_SQL = f"""
SELECT ts, labels, line FROM log_lines
WHERE {_lab('namespace')} = 'default' AND {_lab('app')} = 'claims-backend'
  AND contains(line, 'ERROR') AND NOT contains(line, '/health')
"""

LOG_RATE_SQL = f"""
WITH g AS (SELECT unnest(generate_series(TIMESTAMPTZ '{GRID_START}', TIMESTAMPTZ '{GRID_END}',
                                          INTERVAL {GRID_STEP} SECOND)) AS t),
l AS (SELECT ts, {_lab('pod')} AS pod FROM log_lines
      WHERE {_lab('namespace')} = 'default' AND contains(line, 'ERROR'))
SELECT pod, t, count(*) AS lines, count(*) / 300.0 AS per_second
FROM l JOIN g ON l.ts > g.t - INTERVAL 300 SECOND AND l.ts <= g.t GROUP BY pod, t
"""

SEARCH_AUDIT_LOG_SQL = """
SELECT auditID, requestReceivedTimestamp AS time, "user".username AS "user", verb,
       objectRef.namespace AS namespace, objectRef.resource AS resource, objectRef.name AS name
FROM (SELECT DISTINCT ON (auditID, stage) * FROM audit_log WHERE stage = 'ResponseComplete')
WHERE objectRef.resource = 'secrets' AND verb = 'get'
ORDER BY time DESC, auditID LIMIT 20
"""

CLASSIFY_AUDIT_EVENTS_SQL = """
WITH a AS (SELECT DISTINCT ON (auditID, stage) * FROM audit_log),
l AS (
  SELECT auditID, stage, CASE
    WHEN objectRef IS NOT NULL AND objectRef.apiGroup = '' AND objectRef.resource = 'secrets'
         AND coalesce(objectRef.subresource, '') = ''
         AND verb IN ('get','list','watch','create','update','patch','delete') THEN 'RequestResponse'
    WHEN objectRef IS NOT NULL AND objectRef.apiGroup = '' AND objectRef.resource = 'pods'
         AND coalesce(objectRef.subresource, '') IN ('exec','attach','portforward') THEN 'Metadata'
    WHEN objectRef IS NOT NULL AND objectRef.apiGroup = 'rbac.authorization.k8s.io'
         AND objectRef.resource IN ('roles','rolebindings','clusterroles','clusterrolebindings')
         AND coalesce(objectRef.subresource, '') = '' THEN 'RequestResponse'
    WHEN objectRef IS NOT NULL AND objectRef.apiGroup = '' AND objectRef.resource IN ('configmaps','serviceaccounts')
         AND coalesce(objectRef.subresource, '') = '' AND verb IN ('create','update','patch','delete') THEN 'Request'
    WHEN "user".username IN ('system:kube-proxy','system:node') AND verb IN ('get','list','watch') THEN 'None'
    WHEN list_contains(coalesce(userGroups, []), 'system:nodes') AND verb IN ('get','list','watch') THEN 'None'
    WHEN stage = 'RequestReceived' THEN 'None'
    ELSE 'Metadata' END AS level
  FROM a)
SELECT * FROM l WHERE level <> 'None'
"""

_READ = ("evt_type IN ('open','openat','openat2') AND coalesce(fd_type,'') = 'file' "
         "AND (contains(coalesce(open_flags,''), 'O_RDONLY') OR contains(coalesce(open_flags,''), 'O_RDWR'))")
_CTR_APP = "container_id IS NOT NULL AND coalesce(namespace,'') = 'claims-app'"
_ENVIRON = "regexp_matches(coalesce(fd_name,''), '^/proc/.+/environ$')"

DETECT_RUNTIME_THREATS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (uuid) * FROM runtime_events)
SELECT uuid, ts, 'Shell Spawned in App Container' AS rule, 'CRITICAL' AS priority FROM e
 WHERE evt_type = 'execve' AND {_CTR_APP} AND coalesce(proc_name,'') IN ('sh','bash','zsh','dash','fish','tcsh','ksh')
UNION ALL SELECT uuid, ts, 'Sensitive File Read in App Container', 'ERROR' FROM e
 WHERE {_READ} AND {_CTR_APP}
   AND (coalesce(fd_name,'') IN ('/etc/passwd','/etc/shadow') OR starts_with(coalesce(fd_name,''), '/run/secrets/kubernetes.io'))
UNION ALL SELECT uuid, ts, 'Ptrace Syscall Attempt in App Container', 'CRITICAL' FROM e
 WHERE evt_type = 'ptrace' AND {_CTR_APP}
UNION ALL SELECT uuid, ts, 'Environment Variable Scraping in App Container', 'ERROR' FROM e
 WHERE {_READ} AND {_CTR_APP} AND {_ENVIRON} AND coalesce(proc_name,'') NOT IN ('python3','gunicorn','node','java')
UNION ALL SELECT uuid, ts, 'Unexpected Outbound Connection from Backend', 'WARNING' FROM e
 WHERE evt_type = 'connect' AND coalesce(fd_type,'') IN ('ipv4','ipv6') AND container_id IS NOT NULL
   AND coalesce(app,'') = 'claims-backend' AND NOT coalesce(server_port IN (5432, 6379, 9090, 443, 80), false)
UNION ALL SELECT uuid, ts, 'Shadow file read outside kube-system', 'WARNING' FROM e
 WHERE {_READ} AND coalesce(fd_name,'') = '/etc/shadow' AND coalesce(namespace,'') NOT IN ('kube-system','kube-public')
UNION ALL SELECT uuid, ts, 'Suspicious DB credential access', 'WARNING' FROM e
 WHERE {_READ} AND {_CTR_APP} AND {_ENVIRON} AND coalesce(proc_name,'') NOT IN ('python3','gunicorn','python')
"""

MATCH_TRACE_POLICIES_SQL = """
WITH e AS (SELECT DISTINCT ON (uuid) * FROM runtime_events WHERE namespace = 'claims-app')
SELECT uuid, ts, 'block-shell-exec' AS policy, 'Sigkill' AS action FROM e
 WHERE evt_type = 'execve' AND coalesce(proc_path,'') IN
   ('/bin/sh','/bin/bash','/usr/bin/bash','/usr/bin/sh','/bin/dash','/bin/zsh','/usr/bin/zsh')
UNION ALL SELECT uuid, ts, 'block-ptrace', 'Sigkill' FROM e WHERE syscall_nr = 101
UNION ALL SELECT uuid, ts, 'observe-sensitive-reads', 'Post' FROM e
 WHERE evt_type IN ('open','openat','openat2') AND (
   ((starts_with(coalesce(fd_name,''), '/etc/passwd') OR starts_with(coalesce(fd_name,''), '/etc/shadow')
     OR starts_with(coalesce(fd_name,''), '/run/secrets/kubernetes.io') OR starts_with(coalesce(fd_name,''), '/proc'))
    AND ends_with(coalesce(fd_name,''), '/environ'))
   OR coalesce(fd_name,'') IN ('/etc/passwd','/etc/shadow'))
"""

PRIVILEGED_BINDINGS_SQL = """
WITH b AS (SELECT DISTINCT ON (uid) * FROM cluster_objects WHERE kind = 'ClusterRoleBinding'),
s AS (SELECT cluster, name AS binding, role_ref,
             unnest(from_json(subjects, '[{"kind":"VARCHAR","namespace":"VARCHAR","name":"VARCHAR"}]')) AS s FROM b)
SELECT cluster, binding, role_ref, s.namespace AS sa_namespace, s.name AS sa_name FROM s WHERE s.kind = 'ServiceAccount'
"""

VULNERABILITY_GATE_SQL = """
WITH r AS (SELECT DISTINCT ON (uid) * FROM cluster_objects WHERE kind = 'VulnerabilityReport' AND image IS NOT NULL),
f AS (SELECT image, from_json(vulnerabilities, '[{"fixed_version":"VARCHAR","severity":"VARCHAR"}]') AS v FROM r)
SELECT image,
       CAST(sum(coalesce(len(list_filter(v, lambda x: upper(x.severity) IN ('CRITICAL','HIGH')
                                          AND coalesce(length(x.fixed_version), 0) > 0)), 0)) AS BIGINT) AS blocking,
       sum(coalesce(len(list_filter(v, lambda x: upper(x.severity) IN ('CRITICAL','HIGH')
                                     AND coalesce(length(x.fixed_version), 0) > 0)), 0)) = 0 AS passed
FROM f GROUP BY image
"""

VIOLATIONS_BY_POLICY_SQL = """
WITH r AS (SELECT DISTINCT ON (uid) * FROM cluster_objects WHERE kind = 'PolicyReport'),
e AS (SELECT unnest(from_json(results, '[{"policy":"VARCHAR","result":"VARCHAR","resources":[{"name":"VARCHAR"}]}]')) AS x
      FROM r)
SELECT x.policy AS policy, count(*) AS failures, sum(coalesce(len(x.resources), 0)) AS resources
FROM e WHERE x.result = 'fail' GROUP BY 1
"""

_NONEMPTY = "coalesce(length({}), 0) > 0"

VALIDATE_INVENTORY_SQL = f"""
WITH p AS (SELECT DISTINCT ON (uid) * FROM cluster_objects WHERE kind = 'Pod'),
f AS (
  SELECT uid, cluster, namespace, name AS pod, coalesce(namespace, '') AS ns,
         json_extract_string(labels, '$."team"') AS team, json_extract_string(labels, '$."cost-centre"') AS cc,
         json_extract_string(labels, '$."app"') AS app,
         json_extract_string(annotations, '$."kyverno.io/exempt"') AS exempt,
         from_json(containers, '[{{"run_as_non_root":"BOOLEAN","limits":{{"cpu":"VARCHAR","memory":"VARCHAR"}}}}]') AS c,
         from_json(volumes, '[{{"host_path":"VARCHAR"}}]') AS v
  FROM p),
g AS (
  SELECT *, ns = 'claims-app' AND coalesce(app = 'db-migrator', false) AS migrator,
         {_NONEMPTY.format('team')} AND {_NONEMPTY.format('cc')} AS labels_ok,
         coalesce(list_bool_and(list_transform(c, lambda x: {_NONEMPTY.format('x.limits.cpu')}
                                                  AND {_NONEMPTY.format('x.limits.memory')})), true) AS limits_ok,
         coalesce(list_bool_and(list_transform(c, lambda x: coalesce(x.run_as_non_root, false))), true) AS root_ok,
         NOT coalesce(list_bool_or(list_transform(v, lambda x: {_NONEMPTY.format('x.host_path')})), false) AS hp_ok
  FROM f)
SELECT uid, cluster, namespace, pod, 'require-labels' AS policy, 'check-team-label' AS rule,
       CASE WHEN labels_ok THEN 'pass' ELSE 'fail' END AS result FROM g WHERE ns IN ('claims-app', 'default')
UNION ALL
SELECT uid, cluster, namespace, pod, 'require-resource-limits', 'check-container-limits',
       CASE WHEN migrator THEN 'skip' WHEN limits_ok THEN 'pass' ELSE 'fail' END
FROM g WHERE ns IN ('claims-app', 'default') AND coalesce(exempt, '') <> 'true'
UNION ALL
SELECT uid, cluster, namespace, pod, 'require-non-root', 'check-run-as-non-root',
       CASE WHEN migrator THEN 'skip' WHEN root_ok THEN 'pass' ELSE 'fail' END FROM g WHERE ns = 'default'
UNION ALL
SELECT uid, cluster, namespace, pod, 'block-hostpath', 'no-hostpath-volumes',
       CASE WHEN hp_ok THEN 'pass' ELSE 'fail' END FROM g
"""

_JSON_TRIM = r"regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def _json_lines_sql(where: str, cols: str) -> str:
    """Lines of ``log_lines`` with ``j``: the trimmed line when it is one JSON object."""
    return f"""SELECT {cols}, CASE WHEN json_valid(j0) AND starts_with(j0, '{{') THEN j0 END AS j
      FROM (SELECT *, {_JSON_TRIM} AS j0 FROM log_lines WHERE {where})"""


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') "
            f"WHEN json_type(j, '$.{field}') <> 'NULL' THEN CAST(json_extract(j, '$.{field}') AS VARCHAR) END")


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"

PARSE_JSON_LOGS_SQL = f"""
SELECT ts, pod, {_json_string('time')} AS time, {_json_string('level')} AS level, {_json_string('message')} AS message,
       CAST(trunc(CAST(json_extract_string(j, '$.status') AS DOUBLE)) AS INTEGER) AS status
FROM ({_json_lines_sql(_lab('namespace') + " = 'default'", "ts, " + _lab('pod') + " AS pod")})
WHERE j IS NOT NULL AND json_type(j, '$.status') IN {_NUMBER}
  AND CAST(json_extract_string(j, '$.status') AS DOUBLE) >= 500
"""

LOG_TIMELINE_SQL = f"""
SELECT ts, pod, coalesce({_json_text('time')}, '') || ' [' || coalesce({_json_text('level')}, '') || '] '
                || coalesce({_json_text('message')}, '') AS entry
FROM ({_json_lines_sql(_lab('namespace') + " = 'default' AND " + _lab('app') + " = 'claims-backend' AND "
                       f"ts >= TIMESTAMPTZ '{TIMELINE_START}+00' AND ts < TIMESTAMPTZ '{TIMELINE_END}+00'",
                       "ts, " + _lab('pod') + " AS pod")})
"""

REQUEST_SUMMARY_SQL = f"""
WITH r AS (
  SELECT app, json_extract_string(j, '$.method') AS method, CAST(json_extract_string(j, '$.status') AS BIGINT) AS status,
         CAST(json_extract_string(j, '$.duration_ms') AS DOUBLE) AS d
  FROM ({_json_lines_sql(f"ts >= TIMESTAMPTZ '{WINDOW_START}+00' AND ts < TIMESTAMPTZ '{WINDOW_END}+00'",
                         _lab('app') + " AS app")})
  WHERE j IS NOT NULL AND json_type(j, '$.method') = 'VARCHAR' AND json_type(j, '$.status') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.duration_ms') IN {_NUMBER}),
s AS (SELECT app, count(*) AS requests, count(*) / 86400.0 AS rps,
             count(*) FILTER (WHERE (method = 'GET' AND status <> 200) OR (method = 'POST' AND status >= 400))
               / count(*) AS error_rate,
             quantile_cont(d, 0.95) AS p95_ms, quantile_cont(d, 0.99) AS p99_ms
      FROM r GROUP BY app)
SELECT *, p95_ms < 30000 AND error_rate < 0.05 AS passed FROM s
"""

LATENCY_SLO_SQL = f"""
WITH r AS (SELECT coalesce(app, '') AS app, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, CAST(json_extract_string(j, '$.duration_ms') AS DOUBLE) AS d
           FROM ({_json_lines_sql("TRUE", "ts, " + _lab('app') + " AS app")})
           WHERE j IS NOT NULL AND json_type(j, '$.method') = 'VARCHAR' AND json_type(j, '$.status') IN ('BIGINT', 'UBIGINT')
             AND json_type(j, '$.duration_ms') IN {_NUMBER} AND json_type(j, '$.path') = 'VARCHAR' AND split_part(json_extract_string(j, '$.path'), '?', 1) = '/claims'),
h AS (SELECT app, hour_start, count(*) AS requests, count(*) FILTER (WHERE d >= 500) AS slow FROM r GROUP BY 1, 2)
SELECT *, slow / requests / 0.001 AS burn_rate,
       1 - sum(slow) OVER (PARTITION BY app ORDER BY hour_start) / (0.001 * sum(requests) OVER (PARTITION BY app)) AS budget_left FROM h
"""
