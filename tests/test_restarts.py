"""Work that outlives a lost task, and sessions and windows with nothing in them."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from claimscope.operators import quality, triage
from claimscope.plans import pipelines

CONTEXT = "claim_id long, description string"


def scorer(calls: str, stop_at: int | None = None):
    """A made-up scorer that notes each call in a file and dies at one claim."""
    def connect():
        def answer(claim: dict) -> dict:
            if claim["claim_id"] == stop_at:
                raise RuntimeError("the executor is lost")
            with open(calls, "a") as file:
                file.write(f"{claim['claim_id']}\n")
            return {"text": '{"decision": "approve", "confidence": 0.9, "reason": "made up"}', "input_tokens": 10, "output_tokens": 1}
        return answer
    return connect


def test_each_claim_is_scored_once(spark, tmp_path):
    context = spark.createDataFrame([(k, "text") for k in range(40)], CONTEXT).repartition(3)
    calls, answers = f"{tmp_path}/calls", f"{tmp_path}/answers"
    with pytest.raises(Exception, match="lost"):
        triage.model_triage(context, scorer(calls, stop_at=17), answers=answers).collect()
    for _ in range(2):
        rows = triage.model_triage(context, scorer(calls), answers=answers).collect()
    assert len(rows) == 40 and {(r.decision, r.input_tokens) for r in rows} == {("approve", 10)}
    with open(calls) as file:
        assert sorted(map(int, file)) == list(range(40))


def test_no_alert_gives_no_evidence(spark, tmp_path):
    at = dt.datetime(2026, 6, 30, 1, tzinfo=dt.timezone.utc)
    up = [("vault_core_unsealed", "{}", at + dt.timedelta(minutes=m), 1.0) for m in range(60)]
    spark.createDataFrame(up, "metric string, labels string, ts timestamp, value double").write.parquet(f"{tmp_path}/samples.parquet")
    spark.createDataFrame([(at, "{}", "line")], "ts timestamp, labels string, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    assert pipelines.incident_evidence(spark, str(tmp_path), "2026-06-30T01:00:00+00:00", "2026-06-30T01:59:00+00:00").count() == 0


def test_log_ranges_leave_out_quiet_times():
    day, ten = dt.datetime(2026, 6, 30), dt.timedelta(minutes=10)
    at = lambda *minutes: [day + dt.timedelta(minutes=m) for m in minutes]
    assert pipelines.covering_ranges(at(1440, 3, 0), ten) == [(day - ten, at(3)[0]), (at(1430)[0], at(1440)[0])]
    assert pipelines.covering_ranges([], ten) == []
    few = pipelines.covering_ranges(at(0, 20, 500, 520, 2000), ten, most=3)
    assert few == [tuple(at(-10, 20)), tuple(at(490, 520)), tuple(at(1990, 2000))]
    assert pipelines.covering_ranges(at(0, 20, 500), ten, most=1) == [tuple(at(-10, 500))]


def test_local_session_without_a_shared_folder():
    code = ("from claimscope.session import build_session, new_work_dir\nspark = build_session('local[1]', 1)\n"
            "a, b = (new_work_dir(spark, 'x') for _ in 'ab')\nspark.range(3).write.parquet(a)\n"
            "assert a != b and a.rsplit('/', 1)[0] == b.rsplit('/', 1)[0] and spark.range(3).checkpoint().count() == 3\nprint('fine')")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert "fine" in found.stdout, found.stderr[-2000:]


def test_row_checks(spark):
    rows = spark.createDataFrame([(1, 5), (2, -5), (3, None), (None, 1)], "id int, amount int")
    assert [r.id for r in quality.check_expression(rows, F.col("amount") > 0).collect()] == [2]
    assert [r.id for r in quality.check_relationship(rows, spark.createDataFrame([(1,), (3,), (3,)], "key int"), "id", "key").collect()] == [2]
