"""Golden cases and properties of the multi-step jobs."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import duckdb
from pyspark.sql import functions as F

from claimscope.operators import search
from claimscope.operators.intake import ingest_claims
from claimscope.operators.search import claim_term_index, search_claims
from claimscope.plans import claims as claim_plans
from claimscope.plans import pipelines
from claimscope.sources import claims_io
from claimscope.sources.tables import PLATFORM_TABLES, read_table

UTC = dt.timezone.utc
RAW_SCHEMA = ("id long, member_id string, amount decimal(10,2), description string, status string, "
              "created_at timestamp, claim_type string")


def _claims(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_quarter_boundaries(spark):
    rows = [(1, "m", D(1), "x", "pending", dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC), "dental"),
            (2, "m", D(1), "x", "pending", dt.datetime(2026, 4, 1, tzinfo=UTC), "dental"),
            (3, "m", D(1), "x", "pending", dt.datetime(2026, 7, 1, tzinfo=UTC), "dental"),
            (4, "m", D(1), "x", "pending", None, "dental"),
            (5, "m", D(1), "x", "pending", dt.datetime(2023, 12, 31, tzinfo=UTC), "dental")]
    out = claims_io.repartition_by_quarter(_claims(spark, rows), tempfile.mkdtemp(prefix="quarters-") + "/c")
    got = {r.id: r.partition for r in out.collect()}
    assert got == {1: "2026_q1", 2: "2026_q2", 3: "default", 4: "default", 5: "default"}


def test_quarter_rewrite_keeps_rows_and_prunes(spark, tables):
    out = pipelines.repartition_claims_by_quarter(spark, tables, out=tempfile.mkdtemp(prefix="q-"))
    assert out.count() == read_table(spark, tables, "raw_claims").count()
    plan = out.where("partition = '2026_q1'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026_q1" in plan


def test_intake_rules_and_ids(spark):
    rows = [(10, "MBR1", D(0), "a", "x", None, "dental"), (11, "MBR2", D(-5), None, "paid", None, "dental"),
            (12, "", D(10), "c", None, None, "dental"), (13, None, D(10), "d", None, None, "dental"),
            (14, "0", D(10), "e", None, None, "dental"), (15, "MBR3", None, "f", None, None, "dental")]
    subs = _claims(spark, rows).repartition(3)
    existing = spark.createDataFrame([(100,), (250,)], "id long")
    out = {r.submission_ref: r for r in ingest_claims(subs, existing, "2026-07-01 00:00:00").collect()}
    assert len(out) == 6
    assert [k for k, r in sorted(out.items()) if r.accepted] == [11, 14]
    assert out[11].status == "pending" and out[11].description == "" and out[11].amount == -5
    ids = [r.claim_id for r in out.values() if r.accepted]
    assert len(set(ids)) == 2 and min(ids) > 250
    assert all(r.reason == "member_id and amount are required" and r.claim_id is None
               for r in out.values() if not r.accepted)


def test_intake_job_accounts_for_every_submission(spark, tables):
    out = pipelines.ingest_claim_submissions(spark, tables, out=tempfile.mkdtemp(prefix="intake-"))
    raw = read_table(spark, tables, "raw_claims")
    assert out.count() == raw.count()
    accepted = out.where("accepted")
    top = raw.agg(F.max("id")).first()[0]
    assert accepted.agg(F.min("claim_id")).first()[0] > top
    assert accepted.select("claim_id").distinct().count() == accepted.count()


def test_daily_run_publishes_once_and_a_replay_fails_the_gate(spark, tables):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    source = read_table(spark, tables, "raw_claims")
    # A day whose rows all have distinct ids, so the first run can pass.
    day = (source.where(F.col("created_at").isNotNull())
           .groupBy(F.to_date("created_at").alias("d"))
           .agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"),
                F.count_if(F.col("id").isNull()).alias("null_ids"))
           .where("n = ids AND null_ids = 0 AND n > 1").orderBy(F.col("d").desc()).first()["d"].isoformat())
    clean_day = source.where(F.col("member_id").isNotNull() & F.col("amount").isNotNull())
    first = {r.test: r for r in pipelines.run_claims_etl(spark, clean_day.where(
        F.lower("status").isin("pending", "approved", "rejected", "under_review")), day, warehouse).collect()}
    assert len(first) == 8
    assert all(r.status == "pass" for r in first.values()), first
    assert claims_io.path_exists(spark, f"{warehouse}/analytics/claims_clean")
    published = spark.read.parquet(f"{warehouse}/analytics/claims_clean").count()
    assert published > 0
    again = {r.test: r for r in pipelines.run_claims_etl(spark, clean_day.where(
        F.lower("status").isin("pending", "approved", "rejected", "under_review")), day, warehouse).collect()}
    assert again["assert_no_duplicate_claims"].status == "fail"
    assert again["unique_claims_clean_claim_id"].status == "pass"
    assert spark.read.parquet(f"{warehouse}/analytics/claims_clean").count() == published


def test_daily_run_report_matches_reference_counts(spark, tables):
    report = {r.test: r.failures for r in pipelines.claims_etl_daily(spark, tables).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    raw = f"read_parquet('{tables}/raw_claims.parquet')"
    day = (f"(SELECT * FROM {raw} WHERE created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00' "
           f"AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')")
    stg = f"(SELECT id AS claim_id FROM {day} WHERE id IS NOT NULL AND amount > 0)"
    dup = con.execute(f"SELECT count(*) FROM (SELECT claim_id FROM {stg} GROUP BY 1 HAVING count(*) > 1)").fetchall()
    assert report["assert_no_duplicate_claims"] == dup[0][0]
    assert report["unique_claims_clean_claim_id"] == 0


def test_retention_counts_and_is_idempotent(spark, tables):
    out = tempfile.mkdtemp(prefix="retention-")
    first = {r.table_name: r for r in pipelines.apply_retention(spark, tables, out=out).collect()}
    for name in ("samples", "log_lines", "audit_log"):
        assert first[name].kept + first[name].dropped == read_table(spark, tables, name).count()
    assert first["samples"].dropped > 0 and first["samples"].kept > 0
    again = pipelines.apply_retention(spark, out, out=tempfile.mkdtemp(prefix="retention-"))
    assert all(r.dropped == 0 for r in again.collect())


def test_reconcile_counts(spark, tables):
    got = {r.table_name: r.row_count for r in pipelines.reconcile_counts(spark, tables).collect()}
    con = duckdb.connect()
    for name in PLATFORM_TABLES:
        assert got[name] == con.execute(f"SELECT count(*) FROM read_parquet('{tables}/{name}.parquet')").fetchall()[0][0]


def test_search_index_and_scan_agree(spark, tables):
    raw = read_table(spark, tables, "raw_claims")
    index = claim_term_index(raw)
    for query in ("follow-up consultations", "insulin", "dental cleaning", "the and of"):
        scan = sorted(r.id for r in search_claims(raw, query).where("id IS NOT NULL").select("id").collect())
        via_index = sorted(r.id for r in search_claims(raw, query, index).select("id").collect())
        assert scan == via_index
    assert search_claims(raw, "the and of").count() == 0
    assert search_claims(raw, "insulin").count() > 0


def test_stored_index_reads_only_the_folders_of_its_terms(spark, tables, odd_tables, tmp_path):
    for number, folder in enumerate((tables, odd_tables)):
        path = f"{tmp_path}/{number}"
        search.write_term_index(read_table(spark, folder, "raw_claims"), path)
        for query in ("follow-up consultations", "insulin", "dental cleaning", "the and of", "insulin unheardof"):
            scan = pipelines.search_claims(spark, folder, query).where("id IS NOT NULL")
            found = pipelines.search_claims(spark, folder, query, index=path)
            assert sorted(map(str, found.collect())) == sorted(map(str, scan.collect()))
        plan = search.search_term_index(spark, path, "insulin")._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(folder" in plan and "Exchange" not in plan


def test_warm_cache_holds_top_members_documents(spark, tables):
    cache = pipelines.warm_member_cache(spark, tables, out=tempfile.mkdtemp(prefix="cache-"))
    docs = {r.member_id: r.claims_json for r in claim_plans.member_claims_json(spark, tables).collect()}
    top = {r.member_id for r in claim_plans.top_active_members(spark, tables).collect() if r.member_id is not None}
    got = {r.member_id: r.claims_json for r in cache.collect()}
    assert set(got) == top and all(got[m] == docs[m] for m in got)


REFERENCE = [
    ("claims_etl_daily", pipelines.claims_etl_daily, pipelines.CLAIMS_ETL_DAILY_SQL),
    ("reconcile_counts", pipelines.reconcile_counts, pipelines.RECONCILE_COUNTS_SQL),
    ("apply_retention", pipelines.apply_retention, pipelines.APPLY_RETENTION_SQL),
    ("repartition_claims_by_quarter", pipelines.repartition_claims_by_quarter,
     pipelines.REPARTITION_CLAIMS_BY_QUARTER_SQL),
]


def test_jobs_match_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        for name, job, sql in REFERENCE:
            assert assert_same(job(spark, folder), duck(folder), sql) > 0, name


def test_pending_in_quarter_prunes_partitions(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        df = pipelines.pending_in_quarter(spark, folder, out=tempfile.mkdtemp(prefix="pq-"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [partition" in plan and "IN (2026_q2,default)" in plan
        assert assert_same(df, duck(folder), pipelines.PENDING_IN_QUARTER_SQL) > 0


def test_search_matches_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        assert assert_same(pipelines.claim_term_index(spark, folder), duck(folder), pipelines.CLAIM_TERM_INDEX_SQL) > 0
        assert assert_same(pipelines.search_claims(spark, folder), duck(folder), pipelines.SEARCH_CLAIMS_SQL) > 0


def test_pending_claims_from_any_window(spark, tables):
    """An existing layout is reused, and every partition the window touches is read."""
    from claimscope.plans import claims

    out = tempfile.mkdtemp(prefix="pq-")
    for start, end in (("2026-04-01", "2026-07-01"), ("2026-01-01", "2026-07-01"), ("2026-07-01", "2026-10-01"), ("2026-03-20", "2026-07-09"), ("2023-01-01", "2024-02-01")):
        got = pipelines.pending_in_quarter(spark, tables, f"{start} 00:00:00", f"{end} 00:00:00", out=out)
        want = claims.pending_worklist(spark, tables, f"{start} 00:00:00", f"{end} 00:00:00")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_second_intake_never_reuses_ids(spark, small_tables):
    out = tempfile.mkdtemp(prefix="intake-")
    for _ in range(2):
        pipelines.ingest_claim_submissions(spark, small_tables, out=out).count()
    claims = spark.read.parquet(f"{out}/claims")
    assert claims.count() == claims.select("claim_id").distinct().count() > 0


def test_emptied_day_is_not_loaded_again(spark, small_tables):
    source, out = pipelines.read_table(spark, small_tables, "raw_claims"), tempfile.mkdtemp(prefix="etl-")
    pipelines.run_claims_etl(spark, source, "2026-06-30", out)
    before = spark.read.parquet(f"{out}/raw/claims").count()
    pipelines.run_claims_etl(spark, source.limit(0), "2026-06-30", out)
    assert spark.read.parquet(f"{out}/raw/claims").count() == before > 0


def test_undecided_claims_match_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        assert assert_same(pipelines.undecided_claims(spark, folder), duck(folder), pipelines.UNDECIDED_CLAIMS_SQL) > 0


def test_failing_items_match_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        assert assert_same(pipelines.data_test_failures(spark, folder), duck(folder), pipelines.DATA_TEST_FAILURES_SQL) > 0


def test_recorded_scorer_is_read_turn_by_turn(spark, tables):
    """Against a plain reading of the conversations; a rerun appends no decision twice."""
    out = tempfile.mkdtemp(prefix="triage-")
    found = {r.claim_id: r for r in pipelines.model_triage(spark, tables, out).collect()}
    answers = {(r.claim_id, r.turn): r for r in pipelines.read_table(spark, tables, "scorer_turns").collect()}
    for claim, row in found.items():
        turn, spent, used, outcome = 1, 0, [], None
        while outcome is None:
            answer = answers.get((claim, turn))
            if turn > 6 or spent > 8000:
                outcome = "tripped"
            elif answer is None:
                outcome = "invalid"
            else:
                used.append(answer)
                spent += answer.input_tokens + answer.output_tokens
                turn += 1
                outcome = "final" if answer.stop_reason == "end_turn" else None
        assert row.outcome == outcome or (outcome == "final" and row.outcome in ("decided", "invalid"))
        usage = (0, 0, 0) if outcome == "tripped" else tuple(sum(getattr(a, c) for a in used) for c in ("input_tokens", "output_tokens", "latency_ms"))
        assert (row.input_tokens, row.output_tokens, row.latency_ms) == usage
    assert {r.outcome for r in found.values()} == {"decided", "invalid", "tripped"}
    pipelines.model_triage(spark, tables, out).count()
    audit = spark.read.parquet(f"{out}/claim_triage")
    assert audit.count() == audit.select("claim_id").distinct().count() == sum(r.outcome != "invalid" for r in found.values())
    daily = {r.claim_id: r for r in pipelines.claims_triage_daily(spark, tables).collect()}
    talked = {c for c, _ in answers}
    assert set(daily) == {c for c, r in found.items() if c not in talked or r.outcome != "invalid"}
    assert all((r.source == "model") == (c in talked) and None not in (r.confidence, r.reason) for c, r in daily.items())


def test_every_incident_has_evidence(spark, tables):
    from claimscope.plans import alerts

    found = pipelines.incident_evidence(spark, tables).collect()
    firing = {(r.alert, r.labels, r.t): r.value for r in alerts.evaluate_alerts(spark, tables).where("state = 'firing'").collect()}
    began = {}
    for (alert, labels, t), value in firing.items():
        if (alert, labels, t - dt.timedelta(minutes=1)) not in firing:
            began.setdefault((alert, t), set()).add((labels, value))
    assert {(r.alert, r.t) for r in found} == set(began) and len(found) == len(began) > len({a for a, _, _ in firing})
    assert all({tuple(x) for x in r.instances} <= began[r.alert, r.t] and len(r.instances) == min(5, len(began[r.alert, r.t])) for r in found)
    assert all(1 <= len(r.instances) <= 5 and len(r.log_lines) <= 20 for r in found)
    assert all(r.t - dt.timedelta(minutes=10) < x.ts <= r.t for r in found for x in r.log_lines)
    assert any(r.log_lines for r in found)


def test_series_that_starts_while_another_fires_has_evidence(spark, tmp_path):
    # Invented samples and log lines: the second pod's memory fills up while the first pod's is still full.
    at = lambda minute: dt.datetime(2026, 6, 30, 1, minute, tzinfo=UTC)
    labels = lambda pod: f'{{"container":"api","namespace":"default","pod":"{pod}"}}'
    samples = [(metric, labels(pod), at(m), value) for pod, full in (("a", 0), ("b", 20)) for m in range(50)
               for metric, value in (("container_memory_working_set_bytes", 90.0 if m >= full else 10.0), ("container_spec_memory_limit_bytes", 100.0))]
    spark.createDataFrame(samples, "metric string, labels string, ts timestamp, value double").write.parquet(f"{tmp_path}/samples.parquet")
    logs = [(at(m), '{"namespace":"default"}', f"line {m}") for m in range(50)]
    spark.createDataFrame(logs, "ts timestamp, labels string, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    found = pipelines.incident_evidence(spark, str(tmp_path), "2026-06-30T01:00:00+00:00", "2026-06-30T01:49:00+00:00").where("alert = 'HighMemoryUsage'").collect()
    incidents = {r.t.astimezone(UTC): ([x.labels for x in r.instances], [x.line for x in r.log_lines]) for r in found}
    assert incidents == {at(5): ([labels("a")], [f"line {m}" for m in range(5, -1, -1)]), at(25): ([labels("b")], [f"line {m}" for m in range(25, 15, -1)])}
