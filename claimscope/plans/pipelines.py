"""Multi-step jobs: the daily warehouse run, claim intake, the quarterly
rewrite, reconciliation, retention, cache warm-up, the daily triage run,
ad-hoc SQL, full-text search and incident evidence.

Jobs that write take a folder for their outputs; by default each run gets a
new folder under the session's checkpoint root (``spark.checkpoint.dir``),
which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators import claims as claim_ops
from claimscope.operators import quality, search, triage
from claimscope.operators.intake import ingest_claims
from claimscope.functions.terms import STOP_WORDS
from claimscope.operators.series import Grid, label
from claimscope.plans.alerts import alerts_by_rule
from claimscope.plans.claims import claims_clean_sql, fraud_signals_sql, stg_claims_sql
from claimscope.session import checkpoint_root, new_work_dir
from claimscope.sources import claims_io
from claimscope.sources.commits import CommitLog, append_new
from claimscope.sources.tables import PLATFORM_TABLES, read_table

RUN_DATE = "2026-06-30"
AS_OF_TS = "2026-07-01 00:00:00"


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out.rstrip("/") if out else new_work_dir(spark, purpose)


# --- daily warehouse run ----------------------------------------------------

QUALITY_TESTS = (
    "unique_claims_clean_claim_id", "not_null_claims_clean_claim_id", "not_null_claims_clean_member_id",
    "not_null_claims_clean_claim_amount", "accepted_values_claims_clean_status", "unique_fraud_signals_member_id",
    "not_null_fraud_signals_member_id", "assert_no_duplicate_claims",
)


def warehouse_tests(stg: DataFrame, clean: DataFrame, signals: DataFrame) -> DataFrame:
    """The eight shipped data tests as one report."""
    return quality.test_report([
        ("unique_claims_clean_claim_id", quality.check_unique(clean, ["claim_id"])),
        ("not_null_claims_clean_claim_id", quality.check_not_null(clean, "claim_id")),
        ("not_null_claims_clean_member_id", quality.check_not_null(clean, "member_id")),
        ("not_null_claims_clean_claim_amount", quality.check_not_null(clean, "claim_amount")),
        ("accepted_values_claims_clean_status",
         quality.check_accepted_values(clean, "status", claim_ops.VALID_STATUSES)),
        ("unique_fraud_signals_member_id", quality.check_unique(signals, ["member_id"])),
        ("not_null_fraud_signals_member_id", quality.check_not_null(signals, "member_id")),
        ("assert_no_duplicate_claims", quality.check_unique(stg, ["claim_id"])),
    ])


def run_claims_etl(spark: SparkSession, source: DataFrame, ds: str, warehouse: str, as_of: str | None = None) -> DataFrame:
    """Extract the day, stage it, append it to the raw table, rebuild the
    models, test them and publish only when every test passes.

    Models are built into a new candidate folder and tested there; the
    published tables are replaced from the candidate only after a clean
    report, so a failing run leaves the previous ones in place. Returns the
    test report (read from the candidate tables).
    """
    as_of = as_of or ds
    staged, raw = f"{warehouse}/staging/claims", f"{warehouse}/raw/claims"
    day = claims_io.extract_day(source, ds)
    # A day that is empty now must not load what an earlier run staged for it.
    if claims_io.write_day_partition(day, staged, ds) or not claims_io.path_exists(spark, raw):
        claims_io.load_append(spark, staged, ds, raw, day.schema)
    stg = claim_ops.stg_claims(spark.read.parquet(raw))
    stg.createOrReplaceTempView("stg_claims")
    candidate = f"{warehouse}/candidates/{ds}-{_run_id()}"
    claim_ops.claims_clean(stg).write.mode("overwrite").parquet(f"{candidate}/claims_clean")
    clean = spark.read.parquet(f"{candidate}/claims_clean")
    claim_ops.fraud_signals(clean, as_of).write.mode("overwrite").parquet(f"{candidate}/fraud_signals")
    signals = spark.read.parquet(f"{candidate}/fraud_signals")
    report = warehouse_tests(stg, clean, signals)
    outcome = {r["test"]: r["failures"] for r in report.collect()}
    if all(v == 0 for v in outcome.values()):
        for model in ("claims_clean", "fraud_signals"):
            spark.read.parquet(f"{candidate}/{model}").write.mode("overwrite").parquet(f"{warehouse}/analytics/{model}")
    return report


def data_test_failures(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """The items that fail the warehouse's data tests over the whole raw table, with the number of rows of each."""
    stg = claim_ops.stg_claims(read_table(spark, tables_dir, "raw_claims"))
    clean = claim_ops.claims_clean(stg)
    signals = claim_ops.fraud_signals(clean, as_of)

    def rows(test: str, failing: DataFrame, item: str | None, least: int = 1) -> DataFrame:
        value = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return (failing.groupBy(value.alias("item")).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") >= least)
                .select(F.lit(test).alias("test"), "item", "occurrences"))

    parts = [
        rows("unique_claims_clean_claim_id", clean.where("claim_id is not null"), "claim_id", 2),
        *[rows(f"not_null_claims_clean_{c}", clean.where(F.col(c).isNull()), "claim_id") for c in ("claim_id", "member_id", "claim_amount")],
        rows("accepted_values_claims_clean_status", clean.where(~F.col("status").isin(*claim_ops.VALID_STATUSES)), "status"),
        rows("unique_fraud_signals_member_id", signals.where("member_id is not null"), "member_id", 2),
        rows("not_null_fraud_signals_member_id", signals.where("member_id is null"), None),
        rows("assert_no_duplicate_claims", stg, "claim_id", 2),
        rows("expression_claims_clean_claim_amount", clean.where("not claim_amount > 0"), "claim_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def claims_etl_daily(spark: SparkSession, tables_dir: str, ds: str = RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """One daily run against an empty warehouse; returns the eight-test report."""
    source = read_table(spark, tables_dir, "raw_claims")
    return run_claims_etl(spark, source, ds, _out(spark, warehouse, "warehouse"))


# --- intake, layout, reconciliation, retention --------------------------------

def ingest_claim_submissions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS,
                             out: str | None = None, run: str | None = None) -> DataFrame:
    """Treat the raw rows as submissions; append accepted claims to the claims
    table and keep rejections with their reason.

    ``run`` names one intake. Repeating a run that stopped goes on with the ids it had given and
    appends what is missing; without a name every call is an intake of its own.
    """
    raw = read_table(spark, tables_dir, "raw_claims")
    target, run = _out(spark, out, "intake"), run or _run_id()
    results, claims, rejected = (CommitLog(spark, f"{target}/{name}") for name in ("intake_results", "claims", "rejected_submissions"))
    if not results.has(run):
        taken = raw.select("id").unionByName(results.read("claim_id long").select(F.col("claim_id").alias("id")))
        results.append(ingest_claims(raw, taken.where("id is not null"), as_of), run)
    written = spark.read.parquet(*(f"{results.table}/{f}" for f in results.folders() if f.startswith(f"commit={run}-")))
    accepted = written.where("accepted").select("claim_id", "member_id", "amount", "description", "status", "created_at")
    for log, rows in ((claims, accepted), (rejected, written.where("NOT accepted"))):
        if not log.has(run):
            log.append(rows, run)
    return written


def repartition_claims_by_quarter(spark: SparkSession, tables_dir: str, lo: str = "2024-01-01",
                                  hi: str = "2026-07-01", out: str | None = None) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_claims")
    return claims_io.repartition_by_quarter(raw, f"{_out(spark, out, 'quarters')}/claims", lo, hi)


def reconcile_counts(spark: SparkSession, tables_dir: str, tables=PLATFORM_TABLES) -> DataFrame:
    """Row count per table, repeated and all-NULL rows included."""
    out = None
    for name in tables:
        one = read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


RETENTION = (("samples", "metrics", 7, "ts"), ("log_lines", "application logs", 30, "ts"),
             ("audit_log", "audit logs", 90, "requestReceivedTimestamp"))
RETENTION_AS_OF = "2026-07-07 12:00:00"


def apply_retention(spark: SparkSession, tables_dir: str, as_of: str = RETENTION_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Rewrite each store without expired rows and report kept and dropped.

    Rewrites go to a new tables folder, never over the input; applying the
    same ``as_of`` to that folder keeps every row.
    """
    target = _out(spark, out, "retention")
    reports = None
    for name, cls, days, col in RETENTION:
        df = read_table(spark, tables_dir, name)
        keep = F.col(col) >= claim_ops._ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
        df.where(keep).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
        rep = df.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped")).select(
            F.lit(name).alias("table_name"), F.lit(cls).alias("class"), "kept", "dropped")
        reports = rep if reports is None else reports.unionByName(rep)
    return reports


# --- serving caches ----------------------------------------------------------

def warm_member_cache(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, n: int = 1000,
                      out: str | None = None) -> DataFrame:
    """Documents of the ``n`` most active members, written to the cache table.

    The member list is bounded by ``n``, so it is broadcast into the semi
    join that selects their claims.
    """
    raw = read_table(spark, tables_dir, "raw_claims")
    top = claim_ops.top_active_members(raw, as_of, n).where(F.col("member_id").isNotNull()).select("member_id")
    docs = claim_ops.member_claims_json(raw.join(F.broadcast(top), "member_id", "left_semi"))
    target = f"{_out(spark, out, 'member-cache')}/member_cache"
    docs.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- daily triage --------------------------------------------------------------

TRIAGE_COLUMNS = ("claim_id", "decision", "confidence", "reason", "input_tokens", "output_tokens", "latency_ms")


def _recorded_triage(spark: SparkSession, tables_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Pending claims' contexts and the recorded scorer's outcomes, each computed once."""
    context = triage.triage_context(read_table(spark, tables_dir, "raw_claims"), read_table(spark, tables_dir, "policies"))
    run = f"{target}/runs/{_run_id()}"
    context.write.parquet(f"{run}/context")
    context = spark.read.parquet(f"{run}/context")
    triage.replay_scorer(context, read_table(spark, tables_dir, "scorer_turns")).write.parquet(f"{run}/outcomes")
    return context, spark.read.parquet(f"{run}/outcomes")


def _record(outcomes: DataFrame, target: str) -> None:
    """Append decisions to the audit table and invalid claims to the quarantine, once per claim."""
    append_new(outcomes.where("outcome <> 'invalid'").select(*TRIAGE_COLUMNS), f"{target}/claim_triage", "claim_id")
    append_new(outcomes.where("outcome = 'invalid'").select("claim_id", "error"), f"{target}/quarantine", "claim_id")


def model_triage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Triage every pending claim with the recorded scorer. A live scorer takes its place in
    :func:`claimscope.operators.triage.model_triage`, which hands it each claim's context."""
    target = _out(spark, out, "model-triage")
    _, outcomes = _recorded_triage(spark, tables_dir, target)
    _record(outcomes, target)
    return outcomes.drop("error", "recorded")


def claims_triage_daily(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pending claims -> context -> decision -> validation and gate -> recorded decisions and usage metrics.

    Claims with a recorded conversation get the model's decision, the others one by the
    written rules. Decisions are appended to the triage audit table once per claim, invalid
    answers go to a quarantine table, and usage metrics are written beside them.
    """
    target = _out(spark, out, "triage")
    context, outcomes = _recorded_triage(spark, tables_dir, target)
    answered = outcomes.where("recorded")
    zero = F.lit(0).cast("long")
    ruled = triage.rule_triage(context.join(answered, "claim_id", "left_anti")).select(
        "claim_id", "decision", "confidence", "reason", *[zero.alias(c) for c in TRIAGE_COLUMNS[4:]], F.lit("rules").alias("source"))
    decided = (answered.where("outcome <> 'invalid'").select(*TRIAGE_COLUMNS, F.lit("model").alias("source")).unionByName(ruled)
               .withColumn("cost_usd", triage.token_cost(F.col("input_tokens"), F.col("output_tokens"))))
    append_new(answered.where("outcome = 'invalid'").select("claim_id", "error"), f"{target}/quarantine", "claim_id")
    audit = append_new(decided, f"{target}/claim_triage", "claim_id")
    (triage.decision_metrics(audit.withColumn("triage_id", F.col("claim_id")).withColumn("created_at", F.lit(None).cast("timestamp")))
     .write.mode("overwrite").parquet(f"{target}/usage_metrics"))
    return audit.select("claim_id", "source", *TRIAGE_COLUMNS[1:], "cost_usd")


def undecided_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of pending claims without any stored decision."""
    pending = read_table(spark, tables_dir, "raw_claims").where("status = 'pending' and id is not null").select(F.col("id").alias("claim_id")).distinct()
    return pending.join(read_table(spark, tables_dir, "claim_triage").select("claim_id"), "claim_id", "left_anti")


UNDECIDED_CLAIMS_SQL = """
SELECT DISTINCT id AS claim_id FROM raw_claims c WHERE status = 'pending' AND id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM claim_triage t WHERE t.claim_id = c.id)
"""


# --- ad-hoc SQL and search ---------------------------------------------------------

WEEKLY_SUMMARY_SQL = """
SELECT t.decision, count(*) AS decisions, round(avg(CAST(t.confidence AS DOUBLE)), 3) AS avg_confidence,
       sum(c.amount) AS claimed_amount
FROM claim_triage t JOIN raw_claims c ON c.id = t.claim_id
WHERE t.created_at >= TIMESTAMP '2026-06-24 00:00:00' AND t.created_at < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY t.decision
"""


def run_sql(spark: SparkSession, tables_dir: str, sql: str = WEEKLY_SUMMARY_SQL,
            tables=("raw_claims", "claim_triage")) -> DataFrame:
    """Run analyst SQL over the named tables, registered as temporary views."""
    for name in tables:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def claim_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.claim_term_index(read_table(spark, tables_dir, "raw_claims"))


def search_claims(spark: SparkSession, tables_dir: str, query: str = "follow-up consultations", index: str | None = None) -> DataFrame:
    """Raw claims whose description holds every normalised term of ``query``.

    ``index`` names a stored index of the claims (:func:`claimscope.operators.search.write_term_index`). Descriptions are then only
    read of the claims found; claims without an id are in no index.
    """
    raw = read_table(spark, tables_dir, "raw_claims")
    if index:
        found = raw.join(search.search_term_index(spark, index, query).withColumnRenamed("claim_id", "id"), "id", "left_semi")
        # A claim id may have rows with other descriptions.
        found = search.search_claims(found, query)
    else:
        found = search.search_claims(raw, query)
    return found.select("id", "member_id", "claim_type", "amount", "description", "status", "created_at")


# --- incident evidence ---------------------------------------------------------------

EVIDENCE_INSTANCES = 5
EVIDENCE_LINES = 20
EVIDENCE_LOOKBACK, EVIDENCE_TIME = "INTERVAL 10 MINUTES", dt.timedelta(minutes=10)


def covering_ranges(times: list[dt.datetime], before: dt.timedelta, most: int = 64) -> list[tuple[dt.datetime, dt.datetime]]:
    """At most ``most`` disjoint ranges (after, until] that hold the time ``before`` each of ``times``. If there would be more, the closest are joined."""
    ranges: list[list[dt.datetime]] = []
    for t in sorted(times):
        if ranges and t - before <= ranges[-1][1]:
            ranges[-1][1] = t
        else:
            ranges.append([t - before, t])
    gaps = sorted(range(1, len(ranges)), key=lambda k: ranges[k - 1][1] - ranges[k][0])[: most - 1]  # the widest stay open
    starts = [0, *sorted(gaps)] if ranges else []
    return [(ranges[a][0], ranges[b - 1][1]) for a, b in zip(starts, [*starts[1:], len(ranges)])]


def incident_evidence(spark: SparkSession, tables_dir: str, start="2026-06-30T00:00:00+00:00",
                      end="2026-07-01T00:00:00+00:00", step: int = 60) -> DataFrame:
    """Per incident, the series of a rule that start firing at the same time: when that was, up to five
    of them with their values, and up to twenty log lines of their namespaces from the ten minutes before.

    Rules and evaluation times bound the number of incidents. The log scan reads only the ranges of time
    before incidents. Alerts without a namespace label have no log lines. Without any alert there are no rows.
    """
    grid = Grid.of(start, end, step)
    # The incidents feed three branches; checkpointing them evaluates the rule pack once.
    checkpoint_root(spark)
    before = F.lag("t").over(Window.partitionBy("alert", "labels").orderBy("t"))
    began = (alerts_by_rule(spark, tables_dir, grid).where(F.col("state") == "firing").withColumn("_before", before)
             .where(F.col("_before").isNull() | (F.unix_micros("t") - F.unix_micros("_before") > grid.step_us)))
    w = Window.partitionBy("alert", "t").orderBy(F.col("value").desc_nulls_last(), "labels")
    instances = (began.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= EVIDENCE_INSTANCES)
                 .groupBy("alert", "t", "severity")
                 .agg(F.sort_array(F.collect_list(F.struct("labels", "value"))).alias("instances"),
                      F.collect_set(label("namespace")).alias("_ns"))).checkpoint()
    times = [dt.datetime.fromtimestamp(r[0], dt.timezone.utc) for r in instances.select(F.unix_seconds("t")).distinct().collect()]  # at most one per evaluation
    near = reduce(lambda a, b: a | b, [(F.col("ts") > F.lit(lo)) & (F.col("ts") <= F.lit(hi + dt.timedelta(seconds=1))) for lo, hi in covering_ranges(times, EVIDENCE_TIME)], F.lit(False))
    # Ten minutes touch two buckets of that length, so a log line meets only incidents close to it.
    bucket = lambda time: F.floor(F.unix_seconds(time) / 600)
    logs = read_table(spark, tables_dir, "log_lines").where(near).select(
        "ts", label("namespace").alias("namespace"), "labels", "line", bucket("ts").alias("bucket"))
    ev = (instances.select("alert", "t", F.explode("_ns").alias("namespace"))
          .withColumn("bucket", F.explode(F.array(bucket("t") - 1, bucket("t")))))
    recent = logs.join(ev, (logs.namespace == ev.namespace) & (logs.bucket == ev.bucket) & (logs.ts > ev.t - F.expr(EVIDENCE_LOOKBACK))
                       & (logs.ts <= ev.t)).select("alert", "t", logs.ts, "labels", "line")
    lw = Window.partitionBy("alert", "t").orderBy(F.col("ts").desc(), "line")
    lines = (recent.withColumn("_rn", F.row_number().over(lw)).where(F.col("_rn") <= EVIDENCE_LINES)
             .groupBy("alert", "t").agg(F.sort_array(F.collect_list(F.struct("ts", "labels", "line")), False)
                                        .alias("log_lines")))
    return (instances.drop("_ns").join(lines, ["alert", "t"], "left")
            .withColumn("log_lines", F.coalesce("log_lines", F.array().cast(
                "array<struct<ts:timestamp,labels:string,line:string>>"))))


# ---------------------------------------------------------------------------
# Reference SQL

def _etl_report_sql(ds: str = RUN_DATE) -> str:
    day = (f"(SELECT * FROM raw_claims WHERE created_at >= TIMESTAMPTZ '{ds} 00:00:00+00' "
           f"AND created_at < TIMESTAMPTZ '{ds} 00:00:00+00' + INTERVAL 1 DAY)")
    stg, clean = stg_claims_sql(day), claims_clean_sql(day)
    signals = fraud_signals_sql(day, ds)
    allowed = ", ".join(f"'{s}'" for s in claim_ops.VALID_STATUSES)
    tests = [
        ("unique_claims_clean_claim_id",
         f"SELECT count(*) FROM (SELECT claim_id FROM ({clean}) WHERE claim_id IS NOT NULL "
         f"GROUP BY 1 HAVING count(*) > 1)"),
        ("not_null_claims_clean_claim_id", f"SELECT count(*) FROM ({clean}) WHERE claim_id IS NULL"),
        ("not_null_claims_clean_member_id", f"SELECT count(*) FROM ({clean}) WHERE member_id IS NULL"),
        ("not_null_claims_clean_claim_amount", f"SELECT count(*) FROM ({clean}) WHERE claim_amount IS NULL"),
        ("accepted_values_claims_clean_status",
         f"SELECT count(DISTINCT status) FROM ({clean}) WHERE status IS NOT NULL AND status NOT IN ({allowed})"),
        ("unique_fraud_signals_member_id",
         f"SELECT count(*) FROM (SELECT member_id FROM ({signals}) WHERE member_id IS NOT NULL "
         f"GROUP BY 1 HAVING count(*) > 1)"),
        ("not_null_fraud_signals_member_id", f"SELECT count(*) FROM ({signals}) WHERE member_id IS NULL"),
        ("assert_no_duplicate_claims",
         f"SELECT count(*) FROM (SELECT claim_id FROM ({stg}) GROUP BY 1 HAVING count(*) > 1)"),
    ]
    parts = [f"SELECT '{name}' AS test, ({q}) AS failures" for name, q in tests]
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union})"


CLAIMS_ETL_DAILY_SQL = _etl_report_sql()


def _failures_sql(as_of: str = "2026-07-01") -> str:
    stg, clean, signals = stg_claims_sql("raw_claims"), claims_clean_sql("raw_claims"), fraud_signals_sql("raw_claims", as_of)
    allowed = ", ".join(f"'{s}'" for s in claim_ops.VALID_STATUSES)
    tests = [("unique_claims_clean_claim_id", "claim_id", clean, "claim_id IS NOT NULL", 2),
             *[(f"not_null_claims_clean_{c}", "claim_id", clean, f"{c} IS NULL", 1) for c in ("claim_id", "member_id", "claim_amount")],
             ("accepted_values_claims_clean_status", "status", clean, f"status NOT IN ({allowed})", 1),
             ("unique_fraud_signals_member_id", "member_id", signals, "member_id IS NOT NULL", 2),
             ("not_null_fraud_signals_member_id", "NULL", signals, "member_id IS NULL", 1),
             ("assert_no_duplicate_claims", "claim_id", stg, "TRUE", 2),
             ("expression_claims_clean_claim_amount", "claim_id", clean, "NOT claim_amount > 0", 1)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS test, item, count(*) AS occurrences FROM (SELECT CAST({item} AS VARCHAR) AS item FROM ({table}) WHERE {where}) "
        f"GROUP BY item HAVING count(*) >= {least}" for name, item, table, where, least in tests)


DATA_TEST_FAILURES_SQL = _failures_sql()

RECONCILE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in PLATFORM_TABLES)

APPLY_RETENTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{cls}' AS class, "
    f"count(*) FILTER (WHERE {col} >= TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL {days} DAY) AS kept, "
    f"count(*) FILTER (WHERE NOT ({col} >= TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL {days} DAY)) AS dropped "
    f"FROM {name}" for name, cls, days, col in RETENTION)

REPARTITION_CLAIMS_BY_QUARTER_SQL = """
SELECT id, member_id, amount, description, status, created_at, claim_type,
       CASE WHEN created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN CAST(year(timezone('UTC', created_at)) AS VARCHAR) || '_q'
                 || CAST(quarter(timezone('UTC', created_at)) AS VARCHAR)
            ELSE 'default' END AS partition
FROM raw_claims
"""


def quarters_between(start: str, end: str) -> list[str]:
    """Names of the partitions that may hold times in [start, end): the quarters it touches, and ``default``."""
    first, last = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
    numbers = range(first.year * 4 + (first.month - 1) // 3, last.year * 4 + (last.month - 1) // 3 + 1)
    return [*(f"{n // 4}_q{n % 4 + 1}" for n in numbers), "default"]


def pending_in_quarter(spark: SparkSession, tables_dir: str, start: str = "2026-04-01 00:00:00",
                       end: str = "2026-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Pending claims created in a time window, read from the quarterly layout.

    A layout already under ``out`` is used as it is; otherwise the claims are
    first laid out there. The read names the partitions that the window
    touches (Spark does not derive them from the time range) and the default one, so only
    their files are scanned, and the time range prunes row groups inside them.
    """
    if out and claims_io.path_exists(spark, f"{out.rstrip('/')}/claims/_SUCCESS"):
        layout = spark.read.parquet(f"{out.rstrip('/')}/claims")
    else:
        layout = repartition_claims_by_quarter(spark, tables_dir, out=out)
    scoped = layout.where(F.col("partition").isin(quarters_between(start, end)))
    return claim_ops.pending_worklist(scoped, start, end)


PENDING_IN_QUARTER_SQL = """
SELECT id, member_id, claim_type, amount, created_at FROM raw_claims
WHERE status = 'pending' AND id IS NOT NULL
  AND created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


def _terms_sql(source: str) -> str:
    """(rid, term) of a relation (rid, text): tokens, stop words, suffix rules."""
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return f"""
WITH tok AS (SELECT rid, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}]+')) AS w FROM ({source})),
kept AS (SELECT rid, w FROM tok WHERE w NOT IN ({stop})),
s1 AS (SELECT rid, CASE WHEN regexp_matches(w, '(ss|x|ch|sh)es$') THEN regexp_replace(w, 'es$', '')
                        WHEN ends_with(w, 'ies') THEN regexp_replace(w, 'ies$', 'i')
                        WHEN ends_with(w, 'ss') THEN w
                        WHEN ends_with(w, 's') AND length(w) > 3 THEN regexp_replace(w, 's$', '')
                        ELSE w END AS p FROM kept),
s2 AS (SELECT rid, p, CASE WHEN regexp_matches(p, '[aeiouy].*ing$') AND length(p) > 5 THEN regexp_replace(p, 'ing$', '')
                        WHEN regexp_matches(p, '[aeiouy].*ed$') AND length(p) > 4 THEN regexp_replace(p, 'ed$', '')
                        ELSE p END AS v0 FROM s1),
s3 AS (SELECT rid, CASE WHEN v0 <> p AND v0[-1] = v0[-2] AND v0[-1] NOT IN ('l', 's', 'z') THEN v0[:-2] ELSE v0 END AS v FROM s2)
SELECT DISTINCT rid, CASE WHEN regexp_matches(v, '[aeiou].*y$') THEN regexp_replace(v, 'y$', 'i')
                          WHEN length(v) > 3 THEN regexp_replace(v, 'e$', '') ELSE v END AS term
FROM s3"""


CLAIM_TERM_INDEX_SQL = f"""
SELECT DISTINCT term, rid AS claim_id FROM ({_terms_sql("SELECT id AS rid, description AS text FROM raw_claims WHERE id IS NOT NULL")})
"""

SEARCH_QUERY = "follow-up consultations"

SEARCH_CLAIMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM raw_claims),
t AS ({_terms_sql("SELECT rid, description AS text FROM r")}),
q AS ({_terms_sql(f"SELECT 0 AS rid, '{SEARCH_QUERY}' AS text")}),
hit AS (SELECT t.rid FROM t JOIN q ON q.term = t.term GROUP BY t.rid
        HAVING count(*) = (SELECT count(*) FROM q) AND count(*) > 0)
SELECT id, member_id, claim_type, amount, description, status, created_at FROM r WHERE rid IN (SELECT rid FROM hit)
"""

# The weekly summary as DuckDB runs it over the same views.
RUN_SQL_SQL = """
SELECT t.decision, count(*) AS decisions, round(avg(CAST(t.confidence AS DOUBLE)), 3) AS avg_confidence,
       sum(c.amount) AS claimed_amount
FROM claim_triage t JOIN raw_claims c ON c.id = t.claim_id
WHERE t.created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND t.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY t.decision
"""
