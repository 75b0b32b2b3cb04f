"""Streaming jobs against their batch forms on in-order input, and restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimscope.operators import alerts as alert_ops
from claimscope.operators.series import Grid
from claimscope.plans import claims as claim_plans
from claimscope.plans import observability
from claimscope.sources.tables import read_table
from claimscope.streaming import alert_states, claim_triage, detections, log_rates, member_views
from claimscope.streaming.common import stream_table


def _rows(df, cols=None):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_claim_triage_routes_every_event(spark, tables):
    out = claim_triage.stream_claim_triage(spark, tables)
    raw = read_table(spark, tables, "raw_claims")
    assert out.count() == raw.count()
    bad = out.where("dead_letter")
    assert bad.where(F.col("decision").isNotNull()).count() == 0
    assert out.where("NOT dead_letter AND decision IS NULL").count() == 0
    invalid = raw.where("id IS NULL OR member_id IS NULL OR amount IS NULL OR claim_type IS NULL OR amount <= 0")
    assert bad.count() == invalid.count() > 0


def test_streams_start_on_an_empty_folder(spark, tables, tmp_path):
    from claimscope.sources.tables import STREAMED

    for name in STREAMED:
        assert stream_table(spark, tables, name).schema.simpleString() == read_table(spark, tables, name).schema.simpleString()
    os.mkdir(f"{tmp_path}/raw_claims.parquet")
    claim_triage.start(stream_table(spark, str(tmp_path), "raw_claims"), read_table(spark, tables, "policies"), f"{tmp_path}/out").awaitTermination()


def test_claim_triage_restart_keeps_sinks_exact(spark, tables):
    out = tempfile.mkdtemp(dir=os.environ.get("TMPDIR", "/tmp"), prefix="stream-restart-")
    policies = read_table(spark, tables, "policies")
    claim_triage.start(stream_table(spark, tables, "raw_claims"), policies, out).awaitTermination()
    first = spark.read.parquet(f"{out}/decisions").count() + spark.read.parquet(f"{out}/dead_letters").count()
    claim_triage.start(stream_table(spark, tables, "raw_claims"), policies, out).awaitTermination()
    again = spark.read.parquet(f"{out}/decisions").count() + spark.read.parquet(f"{out}/dead_letters").count()
    assert first == again == read_table(spark, tables, "raw_claims").count()


def test_log_rates_equal_batch_rates(spark, tables):
    streamed = log_rates.stream_log_rates(spark, tables)
    batch = observability.log_rate(spark, tables, start="2026-06-29T00:00:00+00:00",
                                   end="2026-07-02T00:00:00+00:00")
    got = _rows(streamed, ["pod", "window_end", "lines"])
    want = _rows(batch, ["pod", "t", "lines"])
    assert got == want and got


def test_runtime_detections_equal_batch(spark, tables):
    streamed = detections.stream_runtime_detections(spark, tables).distinct()
    det = observability.detect_runtime_threats(spark, tables).select(
        "uuid", "ts", F.lit("detection").alias("source"), F.col("rule").alias("name"), F.col("priority").alias("level"))
    trace = observability.match_trace_policies(spark, tables).select(
        "uuid", "ts", F.lit("trace").alias("source"), F.col("policy").alias("name"), F.col("action").alias("level"))
    assert _rows(streamed) == _rows(det.unionByName(trace))


def test_member_views_equal_batch_documents(spark, tables):
    out = tempfile.mkdtemp(prefix="stream-views-")
    member_views.start(stream_table(spark, tables, "raw_claims"), out).awaitTermination()
    views = member_views.current_views(spark, out)
    batch = claim_plans.member_claims_json(spark, tables)
    assert _rows(views) == _rows(batch)
    summary = member_views.current_summary(spark, out)
    assert _rows(summary) == _rows(claim_plans.status_summary(spark, tables))


def test_alert_transitions_equal_batch_states(spark, tables):
    start, end = "2026-06-30T00:00:00+00:00", "2026-07-01T00:00:00+00:00"
    streamed = alert_states.stream_alert_states(spark, tables, start, end)
    grid = Grid.of(start, end, 60)
    states = alert_ops.evaluate_rule(read_table(spark, tables, "samples"), grid, alert_ops.RULES_BY_NAME["BackendDown"])
    # Expected transitions from the batch states: first active evaluation of a
    # run is pending, the first firing one fires, and the evaluation after a
    # firing run ends resolves.
    k = ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long")
    w = Window.partitionBy("labels").orderBy("k")
    s = (states.withColumn("k", k).withColumn("prev_k", F.lag("k").over(w))
         .withColumn("prev_state", F.lag("state").over(w)).withColumn("next_k", F.lead("k").over(w)))
    pending = s.where(F.col("prev_k").isNull() | (F.col("prev_k") != F.col("k") - 1)).select("labels", "t", F.lit("pending").alias("transition"))
    firing = s.where((F.col("state") == "firing") & (F.coalesce(F.col("prev_state"), F.lit("")) != "firing")
                     | (F.col("state") == "firing") & (F.col("prev_k") != F.col("k") - 1)).select(
        "labels", "t", F.lit("firing").alias("transition"))
    resolved = s.where((F.col("state") == "firing")
                       & (F.col("next_k").isNull() | (F.col("next_k") != F.col("k") + 1))
                       & (F.col("k") < grid.last_k)).select(
        "labels", (F.col("t") + F.expr("INTERVAL 60 SECONDS")).alias("t"), F.lit("resolved").alias("transition"))
    want = _rows(pending.unionByName(firing).unionByName(resolved))
    assert _rows(streamed, ["labels", "t", "transition"]) == want and want


def test_stream_results_match_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        con = duck(folder)
        assert assert_same(claim_triage.stream_claim_triage(spark, folder), con,
                           claim_triage.STREAM_CLAIM_TRIAGE_SQL) > 0
        assert assert_same(log_rates.stream_log_rates(spark, folder), con, log_rates.STREAM_LOG_RATES_SQL) > 0


def test_more_stream_results_match_reference_sql(spark, tables, odd_tables):
    from oracle import assert_same, duck

    for folder in (tables, odd_tables):
        con = duck(folder)
        assert assert_same(detections.stream_runtime_detections(spark, folder), con,
                           detections.STREAM_RUNTIME_DETECTIONS_SQL) > 0
        assert assert_same(alert_states.stream_alert_states(spark, folder), con,
                           alert_states.STREAM_ALERT_STATES_SQL) > 0


def _files(spark, tables, name, order, count):
    """A table cut into files in time order, and a folder that they arrive in."""
    source = tempfile.mkdtemp(prefix="stream-source-")
    parts = read_table(spark, tables, name).withColumn("_n", F.ntile(count).over(Window.orderBy(order))).persist()
    os.mkdir(f"{source}/{name}.parquet")

    def arrive(numbers):
        for k in numbers:
            parts.where(F.col("_n") == k + 1).drop("_n").coalesce(1).write.parquet(f"{source}/{name}.parquet/part={k}")
        return (spark.readStream.schema(read_table(spark, tables, name).schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(f"{source}/{name}.parquet"))

    return arrive


def test_member_views_over_many_batches_and_a_stop(spark, tables):
    arrive, out = _files(spark, tables, "raw_claims", "created_at", 6), tempfile.mkdtemp(prefix="stream-views-")
    for files in (range(4), range(4, 6)):
        member_views.start(arrive(files), out).awaitTermination()
    assert _rows(member_views.current_views(spark, out)) == _rows(claim_plans.member_claims_json(spark, tables))
    assert _rows(member_views.current_summary(spark, out)) == _rows(claim_plans.status_summary(spark, tables))


def test_other_streams_over_many_batches_and_a_stop(spark, tables):
    arrive, out = _files(spark, tables, "raw_claims", "id", 4), tempfile.mkdtemp(prefix="stream-triage-")
    policies = read_table(spark, tables, "policies")
    for files in (range(2), range(2, 4)):
        claim_triage.start(arrive(files), policies, out).awaitTermination()
    dead = spark.read.parquet(f"{out}/dead_letters").count()
    assert dead + spark.read.parquet(f"{out}/decisions").count() == read_table(spark, tables, "raw_claims").count()
    assert spark.read.parquet(f"{out}/alerts").agg(F.max("dead_letters")).first()[0] == dead > 10

    arrive, out = _files(spark, tables, "log_lines", "ts", 4), tempfile.mkdtemp(prefix="stream-rates-")
    log_rates.start(arrive(range(2)), out).awaitTermination()
    closed = set(_rows(log_rates.current_windows(spark, out).where("closed")))
    log_rates.start(arrive(range(2, 4)), out).awaitTermination()
    got = log_rates.current_windows(spark, out)
    assert closed and closed <= set(_rows(got))  # later lines changed none of them
    got = got.drop("closed")
    assert _rows(got) == _rows(log_rates.stream_log_rates(spark, tables))

    arrive, out = _files(spark, tables, "runtime_events", "ts", 3), tempfile.mkdtemp(prefix="stream-events-")
    for files in (range(2), range(2, 3)):
        detections.start(arrive(files), out).awaitTermination()
    assert _rows(spark.read.parquet(f"{out}/detections").distinct()) == _rows(detections.stream_runtime_detections(spark, tables).distinct())
