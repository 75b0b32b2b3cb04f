"""Jobs without reference SQL, compared with plain-Python readings of the rows."""

import json
import math

import pytest

from claimscope.plans import claims as claim_plans
from claimscope.plans import observability, triage

NAMESPACES = ("claims-app", "default")


def _rows(spark, folder, name, where=None):
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return [r.asDict() for r in (df.where(where) if where else df).collect()]


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v


def _pods(spark, folder):
    seen = {}
    for r in _rows(spark, folder, "cluster_objects", "kind = 'Pod'"):
        seen.setdefault(r["uid"], r)
    return list(seen.values())


def _nonempty(v):
    return isinstance(v, str) and len(v) > 0


def expected_inventory(pod):
    labels = _obj(pod["labels"]) or {}
    ann = _obj(pod["annotations"]) or {}
    ctrs = _obj(pod["containers"])
    vols = _obj(pod["volumes"]) or []
    ns = pod["namespace"] or ""
    migrator = ns == "claims-app" and labels.get("app") == "db-migrator"
    out = []
    if ns in NAMESPACES:
        ok = _nonempty(labels.get("team")) and _nonempty(labels.get("cost-centre"))
        out.append(("require-labels", "check-team-label", "pass" if ok else "fail"))
        if ann.get("kyverno.io/exempt") != "true":
            ok = all(_nonempty((c.get("limits") or {}).get("cpu")) and _nonempty((c.get("limits") or {}).get("memory"))
                     for c in (ctrs or []))
            out.append(("require-resource-limits", "check-container-limits",
                        "skip" if migrator else ("pass" if ok else "fail")))
    if ns == "default":
        ok = all(c.get("run_as_non_root") is True for c in (ctrs or []))
        out.append(("require-non-root", "check-run-as-non-root", "skip" if migrator else ("pass" if ok else "fail")))
    ok = not any(_nonempty(v.get("host_path")) for v in vols)
    out.append(("block-hostpath", "no-hostpath-volumes", "pass" if ok else "fail"))
    return {(pod["uid"], p, r, res) for p, r, res in out}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_validate_inventory(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for pod in _pods(spark, folder):
        want |= expected_inventory(pod)
    got = {(r.uid, r.policy, r.rule, r.result) for r in observability.validate_inventory(spark, folder).collect()}
    assert got == want and any(x[3] == "fail" for x in got)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_fill_inventory_defaults(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.uid: r for r in observability.fill_inventory_defaults(spark, folder).collect()}
    pods = [p for p in _pods(spark, folder) if p["namespace"] in NAMESPACES]
    assert set(got) == {p["uid"] for p in pods}
    for p in pods:
        labels = _obj(p["labels"]) or {}
        labels.setdefault("managed-by", "platform-team")
        labels.setdefault("namespace", p["namespace"])
        row = got[p["uid"]]
        assert json.loads(row.labels) == labels
        assert list(json.loads(row.labels)) == sorted(labels)
        ctrs = _obj(p["containers"])
        if ctrs is None:
            assert row.containers is None
            continue
        for c in ctrs:
            for part, defaults in (("limits", {"cpu": "500m", "memory": "256Mi"}),
                                   ("requests", {"cpu": "100m", "memory": "128Mi"})):
                have = c.get(part) or {}
                c[part] = {k: (have.get(k) if have.get(k) is not None else v) for k, v in defaults.items()}
            for k in ("name", "image", "run_as_non_root"):
                c.setdefault(k, None)
        assert json.loads(row.containers) == ctrs


def _label(labels, key):
    return (_obj(labels) or {}).get(key)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_parse_json_logs(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for r in _rows(spark, folder, "log_lines"):
        if _label(r["labels"], "namespace") != "default":
            continue
        obj = _obj(r["line"].strip()) if r["line"].strip().startswith("{") else None
        if not isinstance(obj, dict):
            continue
        s = obj.get("status")
        if isinstance(s, bool) or not isinstance(s, (int, float)) or s < 500:
            continue
        text = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("time", "level", "message")]
        want.append((r["ts"], _label(r["labels"], "pod"), *text, int(s)))
    got = [tuple(r) for r in observability.parse_json_logs(spark, folder).collect()]

    def key(t):
        return tuple(str(x) for x in t)

    assert sorted(got, key=key) == sorted(want, key=key) and want


def _text(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_log_timeline(spark, request, which):
    folder = request.getfixturevalue(which)
    got = observability.log_timeline(spark, folder, start="2026-06-30 00:00:00", end="2026-07-01 00:00:00").collect()
    want = []
    for r in _rows(spark, folder, "log_lines"):
        if _label(r["labels"], "namespace") != "default" or _label(r["labels"], "app") != "claims-backend":
            continue
        obj = _obj(r["line"].strip()) if r["line"].strip().startswith("{") else None
        obj = obj if isinstance(obj, dict) else {}
        want.append((r["ts"], f"{_text(obj.get('time'))} [{_text(obj.get('level'))}] {_text(obj.get('message'))}"))
    assert [g.ts for g in got] == sorted(g.ts for g in got)
    assert sorted((g.ts, g.entry) for g in got) == sorted(want) and want


def _percentile(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_request_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    per_app = {}
    for r in _rows(spark, folder, "log_lines"):
        obj = _obj(r["line"].strip()) if r["line"].strip().startswith("{") else None
        if not isinstance(obj, dict):
            continue
        m, s, d = obj.get("method"), obj.get("status"), obj.get("duration_ms")
        if not isinstance(m, str) or isinstance(s, bool) or not isinstance(s, int) \
                or isinstance(d, bool) or not isinstance(d, (int, float)):
            continue
        err = (m == "GET" and s != 200) or (m == "POST" and s >= 400)
        per_app.setdefault(_label(r["labels"], "app"), []).append((err, float(d)))
    got = {r.app: r for r in observability.request_summary(spark, folder).collect()}
    assert set(got) == set(per_app) and per_app
    for app, reqs in per_app.items():
        row = got[app]
        durations = [d for _, d in reqs]
        assert row.requests == len(reqs)
        assert math.isclose(row.error_rate, sum(e for e, _ in reqs) / len(reqs))
        assert math.isclose(row.p95_ms, _percentile(durations, 0.95))
        assert math.isclose(row.p99_ms, _percentile(durations, 0.99))
        assert math.isclose(row.rps, len(reqs) / 86400)
    approx = {r.app: r for r in observability.approx_request_latency(spark, folder).collect()}
    for app, reqs in per_app.items():
        durations = sorted(d for _, d in reqs)
        n = len(durations)
        for q, v in ((0.95, approx[app].p95_ms), (0.99, approx[app].p99_ms)):
            ranks = [i for i, d in enumerate(durations) if d == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def _history_key(h):
    return h["claim_date"] is not None, h["claim_date"] or ""


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_triage_context_and_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _rows(spark, folder, "raw_claims")
    policies = {p["member_id"]: p for p in _rows(spark, folder, "policies")}
    ctx = {r.claim_id: r for r in triage.triage_context(spark, folder).collect()}
    pending_ids = {r["id"] for r in raw if r["status"] == "pending" and r["id"] is not None}
    assert set(ctx) == pending_ids and ctx
    by_member = {}
    for r in raw:
        if r["member_id"] is not None:
            by_member.setdefault(r["member_id"], []).append(r)
    for cid, row in ctx.items():
        pol = policies.get(row.member_id)
        assert row.policy_found == (pol is not None)
        assert row.covered_services == (list(pol["covered_services"] or []) if pol else [])
        hist = json.loads(row.history)
        own = by_member.get(row.member_id, [])
        assert len(hist) == min(10, len(own))
        dates = [h["claim_date"] for h in hist]
        nulls = dates.count(None)
        assert dates[:nulls] == [None] * nulls
        assert dates[nulls:] == sorted(dates[nulls:], reverse=True)
        if own:
            newest = sorted((r["created_at"].date().isoformat() if r["created_at"] else None for r in own),
                            key=lambda d: (d is None, d or ""), reverse=True)
            assert sorted(dates, key=lambda d: (d is None, d or "")) == sorted(newest[:len(dates)],
                                                                          key=lambda d: (d is None, d or ""))
    decisions = {r.claim_id: r.decision for r in triage.rule_triage(spark, folder).collect()}
    for cid, row in ctx.items():
        d = decisions[cid]
        if not row.policy_found:
            assert d in ("review", "reject")
        elif row.claim_type is None or row.claim_type not in row.covered_services:
            assert d == "reject"
        elif row.amount is not None and row.amount > row.annual_limit_eur:
            assert d == "review"
        else:
            assert d in ("approve", "review")


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_member_claims_json(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = [r for r in _rows(spark, folder, "raw_claims") if r["member_id"] is not None]
    got = {r.member_id: json.loads(r.claims_json) for r in claim_plans.member_claims_json(spark, folder).collect()}
    counts = {}
    for r in raw:
        counts[r["member_id"]] = counts.get(r["member_id"], 0) + 1
    assert set(got) == set(counts)
    for m, docs in got.items():
        assert len(docs) == min(100, counts[m])
        times = [d["created_at"] for d in docs]
        real = [t for t in times if t is not None]
        assert times[:len(times) - len(real)] == [None] * (len(times) - len(real))
        assert real == sorted(real, reverse=True)
        # Raw rows may lack an id; the document then carries null.
        assert all((d["id"] is None or isinstance(d["id"], int)) and d["member_id"] == m for d in docs)
        assert all(set(d) == {"id", "member_id", "amount", "description", "status", "created_at"} for d in docs)


def test_approx_rightsizing_within_band(spark, tables):
    from claimscope.plans import metrics

    exact = {tuple(r[:4]): r for r in metrics.rightsize_workloads(spark, tables).collect()}
    approx = {tuple(r[:4]): r for r in metrics.approx_rightsize_workloads(spark, tables).collect()}
    assert set(exact) == set(approx) and exact
    usage, _ = metrics._usage_and_requests(spark, tables)
    obs = {}
    for r in usage.select("cluster", "namespace", "pod", "resource", "usage").collect():
        obs.setdefault(tuple(r[:4]), []).append(r.usage)
    for key, row in approx.items():
        assert row.efficiency == exact[key].efficiency and row.low == exact[key].low
        values = sorted(obs[key])
        n = len(values)
        ranks = [i for i, v in enumerate(values) if v == row.p95]
        assert ranks and min(abs(i - 0.95 * n) for i in ranks) <= 0.01 * n + 1
        assert math.isclose(row.suggested_request, 1.5 * row.p95) and math.isclose(row.limit_max, 3 * row.suggested_request)
