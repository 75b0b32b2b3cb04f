"""Audit search, audit-policy levels, runtime detections, trace policies and
inventory checks.

Detection and admission rules are Python data compiled to column
predicates; every rule is evaluated in one projection, matching rules are
collected into an array and exploded, so one event yields one row per
matching rule without any join. All checks report and never enforce.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APP_NAMESPACE = "claims-app"


def _s(col: str) -> Column:
    """A string field with NULL read as '' so negations stay two-valued."""
    return F.coalesce(F.col(col), F.lit(""))


# --- API audit log ---------------------------------------------------------

AUDIT_SEARCHES = {
    "secret_reads": 20,
    "named_secret": 5,
    "rbac_changes": 10,
}


def completed_requests(audit: DataFrame) -> DataFrame:
    """One row per request: its ResponseComplete stage, copies removed."""
    return audit.where(F.col("stage") == "ResponseComplete").dropDuplicates(["auditID", "stage"])


def search_audit_log(audit: DataFrame, search: str = "secret_reads", name: str = "postgresql",
                     n: int | None = None) -> DataFrame:
    """Secret reads, reads of one named secret, or cluster role binding
    changes, newest first."""
    resource = F.col("objectRef.resource")
    if search == "secret_reads":
        cond = (resource == "secrets") & (F.col("verb") == "get")
    elif search == "named_secret":
        cond = (resource == "secrets") & F.col("objectRef.name").contains(name)
    elif search == "rbac_changes":
        cond = resource == "clusterrolebindings"
    else:
        raise ValueError(f"unknown audit search {search!r}")
    limit = n if n is not None else AUDIT_SEARCHES[search]
    return (completed_requests(audit.where(cond))
            .select("auditID", F.col("requestReceivedTimestamp").alias("time"), F.col("user.username").alias("user"),
                    "verb", F.col("objectRef.namespace").alias("namespace"),
                    F.col("objectRef.resource").alias("resource"), F.col("objectRef.name").alias("name"))
            .orderBy(F.col("time").desc(), "auditID").limit(limit))


@dataclass(frozen=True)
class AuditRule:
    level: str
    group: str | None = None
    resources: tuple = ()
    verbs: tuple = ()
    users: tuple = ()
    user_groups: tuple = ()
    stages: tuple = ()


READ_VERBS = ("get", "list", "watch")
WRITE_VERBS = ("create", "update", "patch", "delete")
# The audit policy, first match wins; "resource/subresource" names a subresource.
AUDIT_POLICY = (
    AuditRule("RequestResponse", group="", resources=("secrets",), verbs=READ_VERBS + WRITE_VERBS),
    AuditRule("Metadata", group="", resources=("pods/exec", "pods/attach", "pods/portforward")),
    AuditRule("RequestResponse", group="rbac.authorization.k8s.io",
              resources=("roles", "rolebindings", "clusterroles", "clusterrolebindings")),
    AuditRule("Request", group="", resources=("configmaps", "serviceaccounts"), verbs=WRITE_VERBS),
    AuditRule("None", users=("system:kube-proxy", "system:node"), verbs=READ_VERBS),
    AuditRule("None", user_groups=("system:nodes",), verbs=READ_VERBS),
    AuditRule("None", stages=("RequestReceived",)),
    AuditRule("Metadata"),
)


def _audit_rule_matches(rule: AuditRule) -> Column:
    cond = F.lit(True)
    if rule.group is not None or rule.resources:
        cond = cond & F.col("objectRef").isNotNull()
    if rule.group is not None:
        cond = cond & (F.col("objectRef.apiGroup") == F.lit(rule.group))
    if rule.resources:
        sub = F.coalesce(F.col("objectRef.subresource"), F.lit(""))
        any_res = F.lit(False)
        for r in rule.resources:
            res, _, subres = r.partition("/")
            any_res = any_res | ((F.col("objectRef.resource") == res) & (sub == subres))
        cond = cond & any_res
    if rule.verbs:
        cond = cond & F.col("verb").isin(*rule.verbs)
    if rule.users:
        cond = cond & F.col("user.username").isin(*rule.users)
    if rule.user_groups:
        cond = cond & F.arrays_overlap(F.coalesce(F.col("userGroups"), F.array().cast("array<string>")),
                                       F.array(*[F.lit(g) for g in rule.user_groups]))
    if rule.stages:
        cond = cond & F.col("stage").isin(*rule.stages)
    return F.coalesce(cond, F.lit(False))


def classify_audit_events(audit: DataFrame, policy: Sequence[AuditRule] = AUDIT_POLICY) -> DataFrame:
    """Level of the first matching policy rule; level ``None`` drops the event."""
    level = None
    for rule in policy:
        m = _audit_rule_matches(rule)
        level = F.when(m, F.lit(rule.level)) if level is None else level.when(m, F.lit(rule.level))
    return (audit.select("auditID", "stage", level.alias("level"))
            .where(F.col("level") != "None").dropDuplicates(["auditID", "stage"]))


# --- kernel events ---------------------------------------------------------

SHELLS = ("sh", "bash", "zsh", "dash", "fish", "tcsh", "ksh")
ENVIRON_ALLOWED = ("python3", "gunicorn", "node", "java")
DB_CREDENTIAL_ALLOWED = ("python3", "gunicorn", "python")
ALLOWED_PORTS = (5432, 6379, 9090, 443, 80)
SHELL_PATHS = ("/bin/sh", "/bin/bash", "/usr/bin/bash", "/usr/bin/sh", "/bin/dash", "/bin/zsh", "/usr/bin/zsh")
SENSITIVE_PREFIXES = ("/etc/passwd", "/etc/shadow", "/run/secrets/kubernetes.io", "/proc")


def _in_container() -> Column:
    return F.col("container_id").isNotNull()


def _in_app() -> Column:
    return _s("namespace") == APP_NAMESPACE


def _read() -> Column:
    return (F.col("evt_type").isin("open", "openat", "openat2") & (_s("fd_type") == "file")
            & (_s("open_flags").contains("O_RDONLY") | _s("open_flags").contains("O_RDWR")))


def _environ() -> Column:
    return _s("fd_name").rlike("^/proc/.+/environ$")


@dataclass(frozen=True)
class Detection:
    name: str
    level: str
    condition: Column


def runtime_rules() -> list[Detection]:
    """The seven runtime detection rules with their priorities."""
    read, ctr, app = _read(), _in_container(), _in_app()
    return [
        Detection("Shell Spawned in App Container", "CRITICAL",
                  (F.col("evt_type") == "execve") & ctr & app & _s("proc_name").isin(*SHELLS)),
        Detection("Sensitive File Read in App Container", "ERROR",
                  read & ctr & app & (_s("fd_name").isin("/etc/passwd", "/etc/shadow")
                                      | _s("fd_name").startswith("/run/secrets/kubernetes.io"))),
        Detection("Ptrace Syscall Attempt in App Container", "CRITICAL",
                  (F.col("evt_type") == "ptrace") & ctr & app),
        Detection("Environment Variable Scraping in App Container", "ERROR",
                  read & ctr & app & _environ() & ~_s("proc_name").isin(*ENVIRON_ALLOWED)),
        Detection("Unexpected Outbound Connection from Backend", "WARNING",
                  (F.col("evt_type") == "connect") & _s("fd_type").isin("ipv4", "ipv6") & ctr
                  & (_s("app") == "claims-backend")
                  & ~F.coalesce(F.col("server_port").isin(*ALLOWED_PORTS), F.lit(False))),
        Detection("Shadow file read outside kube-system", "WARNING",
                  read & (_s("fd_name") == "/etc/shadow") & ~_s("namespace").isin("kube-system", "kube-public")),
        Detection("Suspicious DB credential access", "WARNING",
                  read & ctr & app & _environ() & ~_s("proc_name").isin(*DB_CREDENTIAL_ALLOWED)),
    ]


def trace_policies() -> list[Detection]:
    """Enforcement policies: kill shells and ptrace, report sensitive opens."""
    opened = F.col("evt_type").isin("open", "openat", "openat2")
    fd = _s("fd_name")
    prefixed = F.lit(False)
    for p in SENSITIVE_PREFIXES:
        prefixed = prefixed | fd.startswith(p)
    return [
        Detection("block-shell-exec", "Sigkill", (F.col("evt_type") == "execve") & _s("proc_path").isin(*SHELL_PATHS)),
        Detection("block-ptrace", "Sigkill", F.coalesce(F.col("syscall_nr") == 101, F.lit(False))),
        Detection("observe-sensitive-reads", "Post",
                  opened & ((prefixed & fd.endswith("/environ")) | fd.isin("/etc/passwd", "/etc/shadow"))),
    ]


def apply_detections(events: DataFrame, rules: Sequence[Detection], name_col: str, level_col: str) -> DataFrame:
    """One row per event and matching rule, in a single pass over the events."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(r.condition, F.lit(False)),
               F.struct(F.lit(r.name).alias("n"), F.lit(r.level).alias("l"))) for r in rules]))
    return (events.select("uuid", "ts", F.explode(hits).alias("_h"))
            .select("uuid", "ts", F.col("_h.n").alias(name_col), F.col("_h.l").alias(level_col)))


def detect_runtime_threats(events: DataFrame) -> DataFrame:
    """Matches first, then copies are removed: only matches are shuffled."""
    return apply_detections(events, runtime_rules(), "rule", "priority").dropDuplicates(["uuid", "rule"])


def match_trace_policies(events: DataFrame) -> DataFrame:
    scoped = events.where(F.col("namespace") == APP_NAMESPACE)
    return apply_detections(scoped, trace_policies(), "policy", "action").dropDuplicates(["uuid", "policy"])


# --- cluster inventory -----------------------------------------------------

CONTAINER_SCHEMA = ("array<struct<name:string,image:string,run_as_non_root:boolean,"
                    "limits:struct<cpu:string,memory:string>,requests:struct<cpu:string,memory:string>>>")
VOLUME_SCHEMA = "array<struct<name:string,host_path:string>>"
SUBJECT_SCHEMA = "array<struct<kind:string,namespace:string,name:string>>"
RESULT_SCHEMA = ("array<struct<policy:string,rule:string,result:string,message:string,"
                 "resources:array<struct<name:string>>>>")
FINDING_SCHEMA = ("array<struct<vulnerability_id:string,package:string,installed_version:string,"
                  "fixed_version:string,severity:string>>")
LABELS_SCHEMA = "map<string,string>"


def inventory(objects: DataFrame, kind: str) -> DataFrame:
    """Objects of one kind, repeated rows (same uid) once."""
    return objects.where(F.col("kind") == kind).dropDuplicates(["uid"])


def _nonempty(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


LIMITED_NAMESPACES = ("claims-app", "default")
EXEMPT_ANNOTATION = "kyverno.io/exempt"


def validate_inventory(objects: DataFrame) -> DataFrame:
    """pass / fail / skip per pod and applicable admission rule (report only)."""
    pods = inventory(objects, "Pod")
    lab = F.from_json("labels", LABELS_SCHEMA)
    ann = F.from_json("annotations", LABELS_SCHEMA)
    ctrs = F.from_json("containers", CONTAINER_SCHEMA)
    vols = F.from_json("volumes", VOLUME_SCHEMA)
    ns = _s("namespace")
    p = pods.select("uid", "cluster", "namespace", F.col("name").alias("pod"), lab.alias("_lab"),
                    ann.alias("_ann"), ctrs.alias("_c"), vols.alias("_v"))
    in_scope = ns.isin(*LIMITED_NAMESPACES)
    exempt = F.coalesce(F.col("_ann")[EXEMPT_ANNOTATION] == "true", F.lit(False))
    migrator = (ns == "claims-app") & F.coalesce(F.col("_lab")["app"] == "db-migrator", F.lit(False))

    def verdict(ok: Column) -> Column:
        return F.when(ok, "pass").otherwise("fail")

    labels_ok = _nonempty(F.col("_lab")["team"]) & _nonempty(F.col("_lab")["cost-centre"])
    limits_ok = F.coalesce(F.forall("_c", lambda c: _nonempty(c["limits"]["cpu"]) & _nonempty(c["limits"]["memory"])),
                           F.lit(True))
    non_root_ok = F.coalesce(F.forall("_c", lambda c: F.coalesce(c["run_as_non_root"], F.lit(False))), F.lit(True))
    no_host_path = ~F.coalesce(F.exists("_v", lambda v: _nonempty(v["host_path"])), F.lit(False))
    checks = F.array_compact(F.array(
        F.when(in_scope, F.struct(F.lit("require-labels").alias("policy"), F.lit("check-team-label").alias("rule"),
                                  verdict(labels_ok).alias("result"))),
        F.when(in_scope & ~exempt, F.struct(F.lit("require-resource-limits").alias("policy"),
                                            F.lit("check-container-limits").alias("rule"),
                                            F.when(migrator, "skip").otherwise(verdict(limits_ok)).alias("result"))),
        F.when(ns == "default", F.struct(F.lit("require-non-root").alias("policy"),
                                         F.lit("check-run-as-non-root").alias("rule"),
                                         F.when(migrator, "skip").otherwise(verdict(non_root_ok)).alias("result"))),
        F.struct(F.lit("block-hostpath").alias("policy"), F.lit("no-hostpath-volumes").alias("rule"),
                 verdict(no_host_path).alias("result")),
    ))
    return (p.select("uid", "cluster", "namespace", "pod", F.explode(checks).alias("_r"))
            .select("uid", "cluster", "namespace", "pod", "_r.policy", "_r.rule", "_r.result"))


def violations_by_policy(objects: DataFrame) -> DataFrame:
    """Failed policy-report results per policy, with the resources they list."""
    reports = inventory(objects, "PolicyReport")
    results = reports.select(F.explode(F.from_json("results", RESULT_SCHEMA)).alias("r"))
    return (results.where(F.col("r.result") == "fail")
            .groupBy(F.col("r.policy").alias("policy"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.sum(F.when(F.col("r.resources").isNull(), 0).otherwise(F.size("r.resources")))
                 .cast("long").alias("resources"))
            .orderBy(F.col("failures").desc(), F.col("policy").asc_nulls_last()))


DEFAULT_LIMITS = {"cpu": "500m", "memory": "256Mi"}
DEFAULT_REQUESTS = {"cpu": "100m", "memory": "128Mi"}
MANAGED_BY = "platform-team"


def _fill(res: Column, defaults: dict) -> Column:
    return F.struct(*[F.coalesce(res[k], F.lit(v)).alias(k) for k, v in defaults.items()])


def fill_inventory_defaults(objects: DataFrame) -> DataFrame:
    """Pods with default labels and resources added where absent."""
    pods = inventory(objects, "Pod").where(F.col("namespace").isin(*LIMITED_NAMESPACES))
    lab = F.coalesce(F.from_json("labels", LABELS_SCHEMA), F.create_map().cast(LABELS_SCHEMA))
    defaults = F.map_from_arrays(F.array(F.lit("managed-by"), F.lit("namespace")),
                                 F.array(F.lit(MANAGED_BY), F.col("namespace")))
    missing = F.map_filter(defaults, lambda k, v: ~F.array_contains(F.map_keys(lab), k))
    merged = F.map_concat(lab, missing)
    sorted_labels = F.map_from_entries(F.array_sort(F.map_entries(merged)))
    ctrs = F.from_json("containers", CONTAINER_SCHEMA)
    filled = F.transform(ctrs, lambda c: c.withField("limits", _fill(c["limits"], DEFAULT_LIMITS))
                         .withField("requests", _fill(c["requests"], DEFAULT_REQUESTS)))
    opts = {"ignoreNullFields": "false"}
    return pods.select("uid", "namespace", "name", F.to_json(sorted_labels).alias("labels"),
                       F.when(F.col("containers").isNotNull(), F.to_json(filled, opts)).alias("containers"))


def privileged_bindings(objects: DataFrame, role: str | None = None) -> DataFrame:
    """Service-account subjects of cluster-wide role bindings."""
    b = inventory(objects, "ClusterRoleBinding")
    if role is not None:
        b = b.where(F.col("role_ref") == role)
    subjects = b.select("cluster", F.col("name").alias("binding"), "role_ref",
                        F.explode(F.from_json("subjects", SUBJECT_SCHEMA)).alias("s"))
    return (subjects.where(F.col("s.kind") == "ServiceAccount")
            .select("cluster", "binding", "role_ref", F.col("s.namespace").alias("sa_namespace"),
                    F.col("s.name").alias("sa_name")))


def vulnerability_gate(objects: DataFrame) -> DataFrame:
    """Images fail with any fixable CRITICAL or HIGH finding."""
    reports = inventory(objects, "VulnerabilityReport").where(F.col("image").isNotNull())
    findings = F.coalesce(F.from_json("vulnerabilities", FINDING_SCHEMA), F.array().cast(FINDING_SCHEMA))
    blocking = F.size(F.filter(findings, lambda f: F.upper(f["severity"]).isin("CRITICAL", "HIGH")
                               & _nonempty(f["fixed_version"])))
    return (reports.groupBy("image").agg(F.sum(blocking).cast("long").alias("blocking"))
            .withColumn("passed", F.col("blocking") == 0))
