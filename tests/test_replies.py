"""Reply parsing compared with a plain-Python reading of every reply."""

import json
import math
import re

import pytest

from claimscope.plans import triage as plans

FENCE = "```"


def _unfence(text):
    t = text.strip()
    if t.startswith(FENCE):
        inner = t[3:].split(FENCE, 1)[0]
        if inner.startswith("json"):
            inner = inner[4:]
        t = inner.strip()
    return t


def _load_object(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def expected_decision(text):
    if text is None or not text.strip():
        return (False, None, None, None)
    t = _unfence(text)
    if not t.startswith("{"):
        m = re.search(r"\{[^{}]*\}", t)
        if m:
            t = m.group(0)
    obj = _load_object(t)
    if obj is None:
        return (False, None, None, None)
    d, c, r = obj.get("decision"), obj.get("confidence"), obj.get("reason")
    if isinstance(c, str):
        try:
            c = float(c)
        except ValueError:
            c = None
    elif isinstance(c, bool) or not isinstance(c, (int, float)):
        c = None
    if d not in ("approve", "review", "reject") or c is None or math.isnan(c) or not 0 <= c <= 1 \
            or not isinstance(r, str):
        return (False, None, None, None)
    if c < 0.75 and d != "review":
        return (True, "review", c, f"[confidence gate] original={d} — {r}")
    return (True, d, float(c), r)


def expected_hypothesis(text):
    if text is None:
        return (False, "No text in response", "unknown", [], [], "medium")
    t = _unfence(text)
    if not t.startswith("{"):
        a, b = t.find("{"), t.rfind("}")
        if a >= 0 and b > a:
            t = t[a:b + 1]
    obj = _load_object(t)
    if obj is None:
        return (False, t[:200] if t else "No structured response",
                "See summary — model returned unstructured output", [],
                ["Review raw model output", "Investigate manually"], "medium")

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def lst(k):
        v = obj.get(k)
        return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None

    return (True, s("summary"), s("likely_cause"), lst("evidence"), lst("recommended_actions"), s("severity"))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_triage_replies_match_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    replies = {r.reply_id: r.text for r in
               spark.read.parquet(f"{folder}/model_replies.parquet").where("agent = 'triage'").collect()}
    got = plans.parse_triage_replies(spark, folder).collect()
    assert len(got) == len(replies) > 0
    valid = 0
    for row in got:
        want = expected_decision(replies[row.reply_id])
        assert (row.valid, row.decision, row.reason) == (want[0], want[1], want[3]), (row, replies[row.reply_id])
        assert (row.error is None) == row.valid
        if row.valid:
            valid += 1
            assert math.isclose(row.confidence, want[2])
    assert 0 < valid < len(got)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_oncall_replies_match_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    replies = {r.reply_id: r.text for r in
               spark.read.parquet(f"{folder}/model_replies.parquet").where("agent = 'oncall'").collect()}
    got = plans.parse_oncall_hypotheses(spark, folder).collect()
    assert len(got) == len(replies) > 0
    for row in got:
        want = expected_hypothesis(replies[row.reply_id])
        have = (row.parsed, row.summary, row.likely_cause, row.evidence, row.recommended_actions, row.severity)
        assert have == want, (have, replies[row.reply_id])


def test_gate_boundaries(spark):
    from pyspark.sql import functions as F

    from claimscope.operators.triage import confidence_gate

    df = spark.createDataFrame([("approve", 0.75, "ok"), ("approve", 0.749, "ok"), ("review", 0.1, "x")],
                               "d string, c double, r string")
    d, r = confidence_gate(F.col("d"), F.col("c"), F.col("r"))
    got = [tuple(x) for x in df.select(d, r).collect()]
    assert got == [("approve", "ok"), ("review", "[confidence gate] original=approve — ok"), ("review", "x")]


def test_replies_are_stored_once(spark, tables, tmp_path):
    from claimscope.plans import triage

    rows = triage.parse_triage_replies(spark, tables, str(tmp_path)).collect()
    triage.parse_triage_replies(spark, tables, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/claim_triage").count() == sum(r.valid for r in rows) > 0
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(not r.valid for r in rows) > 0


def test_word_forms_meet(spark):
    from pyspark.sql import functions as F

    from claimscope.functions.terms import normalised_terms

    pairs = [("prescribe", "prescribed"), ("dose", "dosing"), ("refer", "referred"), ("box", "boxes"), ("claim", "claims"), ("scan", "scanning"), ("fill", "filled"), ("study", "studies")]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", (normalised_terms(F.col("a")) == normalised_terms(F.col("b"))).alias("same")).collect()
    assert [r.a for r in rows if not r.same] == []
