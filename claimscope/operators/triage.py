"""Claims triage: context gathering, deterministic rules, reply validation,
the confidence gate, usage metrics and triage reports.

The agent's per-claim lookups become joins: pending claims join their
policy and their member's recent history once, instead of three queries per
claim. Only :func:`model_triage` runs Python on executors, because it calls
a user-supplied scorer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import replies as rp
from claimscope.functions.frames import null_safe_join
from claimscope.functions.stats import exact_percentiles
from claimscope.functions.text import sanitise
from claimscope.operators.claims import JSON_OPTIONS, _ts
from claimscope.sources.files import AnswerStore

DECISIONS = ("approve", "review", "reject")
GATE_THRESHOLD = 0.75
BREAKER_REASON = "circuit breaker trip — routed to manual review"
MAX_TURNS = 6
MAX_TOKENS = 8000
# Hosted-model prices in US dollars per million input and output tokens.
INPUT_USD_PER_MTOK = 3
OUTPUT_USD_PER_MTOK = 15


def token_cost(input_tokens: Column, output_tokens: Column) -> Column:
    return (input_tokens.cast("double") * INPUT_USD_PER_MTOK / 1_000_000
            + output_tokens.cast("double") * OUTPUT_USD_PER_MTOK / 1_000_000)


def sanitise_descriptions(claims: DataFrame) -> DataFrame:
    return claims.select("id", sanitise(F.col("description")).alias("description"))


def pending_claims(claims: DataFrame) -> DataFrame:
    """One row per distinct id with a row whose status is exactly 'pending'.

    When several pending rows share an id, the latest (then largest by value)
    stands for it; the per-id limit runs before the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.col("created_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
                                         F.col("member_id").desc_nulls_last(), F.col("claim_type").desc_nulls_last(),
                                         F.col("description").desc_nulls_last())
    return (claims.where((F.col("status") == "pending") & F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def lookup_claims(claims: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids with their claim, or an error record for unknown ids."""
    w = Window.partitionBy("id").orderBy(F.col("created_at").desc_nulls_last(), F.col("status").desc_nulls_last(),
                                         F.col("amount").desc_nulls_last(), F.col("description").desc_nulls_last())
    one = (claims.where(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
           .select(F.col("id").alias("claim_id"), "member_id", F.to_date("created_at").alias("claim_date"),
                   "claim_type", "amount", sanitise(F.col("description")).alias("description"), "status",
                   F.lit(True).alias("_found")))
    joined = ids.select("claim_id").where(F.col("claim_id").isNotNull()).distinct().join(one, "claim_id", "left")
    return joined.select(
        "claim_id", "member_id", "claim_date", "claim_type", "amount", "description", "status",
        F.when(F.col("_found").isNull(), F.concat(F.lit("No claim found with id="), F.col("claim_id").cast("string")))
        .alias("error"))


def claims_with_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    pending = claims.where(F.col("status") == "pending").select(
        F.col("id").alias("claim_id"), "member_id", "claim_type", "amount")
    return pending.join(policies.select("member_id", "plan_type"), "member_id", "inner").select(
        "claim_id", "member_id", "claim_type", "amount", "plan_type")


def claims_with_decision(claims: DataFrame, triage: DataFrame) -> DataFrame:
    c = claims.where(F.col("id").isNotNull()).select(F.col("id").alias("claim_id"), "claim_type", "amount")
    t = triage.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "decision", "confidence", "reason", F.col("created_at").alias("triaged_at"))
    return c.join(t, "claim_id", "inner").orderBy(F.col("triaged_at").desc_nulls_last())


def member_history(claims: DataFrame, n: int = 10) -> DataFrame:
    """Each member's ``n`` latest claims as one JSON array (newest date first).

    The row-number filter is limited per member before the shuffle, so a very
    active member contributes at most ``n`` rows per input partition.
    """
    dated = claims.where(F.col("member_id").isNotNull()).withColumn("claim_date", F.to_date("created_at"))
    w = Window.partitionBy("member_id").orderBy(
        F.col("claim_date").desc_nulls_first(), F.col("created_at").desc_nulls_first(),
        F.col("id").desc_nulls_last(), F.col("status").desc_nulls_last(), F.col("amount").desc_nulls_last())
    top = dated.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
    item = F.struct("_pos", F.struct(F.col("id").alias("claim_id"), F.date_format("claim_date", "yyyy-MM-dd")
                                     .alias("claim_date"), "claim_type", "amount", "status").alias("h"))
    return (top.groupBy("member_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select("member_id", F.to_json(F.transform("_items", lambda x: x["h"]), JSON_OPTIONS).alias("history")))


def triage_context(claims: DataFrame, policies: DataFrame, n: int = 10) -> DataFrame:
    """Per pending claim: the claim, its member's policy (or a missing
    marker) and the member's ``n`` latest claims."""
    pending = pending_claims(claims).select(
        F.col("id").alias("claim_id"), "member_id", F.to_date("created_at").alias("claim_date"), "claim_type",
        "amount", sanitise(F.col("description")).alias("description"))
    pol = policies.select("member_id", "plan_type", "deductible_eur", "annual_limit_eur", "covered_services",
                          F.lit(True).alias("_has_policy"))
    hist = member_history(claims, n)
    out = pending.join(pol, "member_id", "left").join(hist, "member_id", "left")
    return out.select(
        "claim_id", "member_id", "claim_date", "claim_type", "amount", "description",
        F.coalesce(F.col("_has_policy"), F.lit(False)).alias("policy_found"),
        "plan_type", "deductible_eur", "annual_limit_eur",
        F.coalesce(F.col("covered_services"), F.array().cast("array<string>")).alias("covered_services"),
        F.coalesce(F.col("history"), F.lit("[]")).alias("history"))


def rule_triage(context: DataFrame, high_amount: float = 5000.0) -> DataFrame:
    """Deterministic decision by the written coverage and limit rules.

    No policy: review. Type not covered: reject. Above the annual limit or
    ``high_amount``: review. A same-date, same-type, same-amount claim in the
    history: review. Otherwise approve. Confidence is 1.0, or 0.5 for review.
    """
    covered = F.coalesce(F.array_contains("covered_services", F.col("claim_type")), F.lit(False))
    history = F.from_json("history", "array<struct<claim_id:bigint,claim_date:string,claim_type:string,"
                                     "amount:decimal(10,2),status:string>>")
    duplicate = F.exists(history, lambda h: (h["claim_id"] != F.col("claim_id"))
                         & (h["claim_date"] == F.date_format("claim_date", "yyyy-MM-dd"))
                         & (h["claim_type"] == F.col("claim_type")) & (h["amount"] == F.col("amount")))
    decision = (F.when(~F.col("policy_found"), "review")
                .when(~covered, "reject")
                .when(F.col("amount").isNull(), "review")
                .when(F.col("amount") > F.col("annual_limit_eur"), "review")
                .when(F.col("amount") > F.lit(high_amount), "review")
                .when(F.coalesce(duplicate, F.lit(False)), "review")
                .otherwise("approve"))
    reason = (F.when(~F.col("policy_found"), "No policy found for member")
              .when(~covered, "Service not covered by plan")
              .when(F.col("amount").isNull(), "Amount missing")
              .when(F.col("amount") > F.col("annual_limit_eur"), "Amount above annual limit")
              .when(F.col("amount") > F.lit(high_amount), "Amount above high-value threshold")
              .when(F.coalesce(duplicate, F.lit(False)), "Possible duplicate of an earlier claim")
              .otherwise("Covered service within annual limit"))
    return context.select("claim_id", decision.alias("decision"),
                          F.when(decision == "review", 0.5).otherwise(1.0).alias("confidence"),
                          reason.alias("reason"))


def with_decision(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``d``, ``c``, ``r`` (decision, confidence, reason) and ``error``
    for the triage reply in column ``text``; invalid replies get NULL fields
    and an error. Each reply is extracted and parsed once."""
    parsed = rp.with_json_object(df, F.col(text), "_j", lambda t: rp.first_flat_object(rp.unfence(t)))
    fields = (parsed.withColumn("_d", rp.string_field(F.col("_j_v"), "decision"))
              .withColumn("_c", rp.number_field(F.col("_j_v"), "confidence"))
              .withColumn("_r", rp.string_field(F.col("_j_v"), "reason")))
    d, c, r, t = F.col("_d"), F.col("_c"), F.col("_r"), F.col(text)
    error = (F.when(t.isNull() | (F.trim(t) == ""), "empty response")
             .when(~F.col("_j_ok"), "response is not a single JSON object")
             .when(d.isNull() | ~d.isin(*DECISIONS), "decision must be approve, review or reject")
             .when(c.isNull() | F.isnan(c) | (c < 0) | (c > 1), "confidence must be a number in [0, 1]")
             .when(r.isNull(), "reason must be a string"))
    checked = fields.withColumn("error", error)
    ok = F.col("error").isNull()
    return (checked.withColumn("d", F.when(ok, d)).withColumn("c", F.when(ok, c)).withColumn("r", F.when(ok, r))
            .drop("_j_text", "_j_ok", "_j_v", "_d", "_c", "_r"))


def confidence_gate(decision: Column, confidence: Column, reason: Column,
                    threshold: float = GATE_THRESHOLD) -> tuple[Column, Column]:
    """Low-confidence approvals and rejections are forced to review; the
    reason records the original decision. Both outputs read the old values."""
    gated = (confidence < threshold) & (decision != "review")
    return (F.when(gated, F.lit("review")).otherwise(decision),
            F.when(gated, F.concat(F.lit("[confidence gate] original="), decision, F.lit(" — "), reason))
            .otherwise(reason))


def parse_triage_replies(replies: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Validated, gated decisions per triage reply; failures carry an error."""
    r = replies.where(F.col("agent") == "triage").select(
        "reply_id", "claim_id", "model", "input_tokens", "output_tokens", "latency_ms", "created_at", "text")
    staged = with_decision(r).withColumnRenamed("c", "confidence")
    gated_decision, gated_reason = confidence_gate(F.col("d"), F.col("confidence"), F.col("r"), threshold)
    return staged.select("reply_id", "claim_id", F.col("error").isNull().alias("valid"),
                         gated_decision.alias("decision"), "confidence", gated_reason.alias("reason"), "error",
                         "model", "input_tokens", "output_tokens", "latency_ms", "created_at")


UNSTRUCTURED_CAUSE = "See summary — model returned unstructured output"
FALLBACK_ACTIONS = ("Review raw model output", "Investigate manually")


def parse_oncall_hypotheses(replies: DataFrame) -> DataFrame:
    """Incident hypotheses from the on-call assistant's replies, with a prose
    fallback when a reply is not one JSON object."""
    r = rp.with_json_object(replies.where(F.col("agent") == "oncall").select("reply_id", "alert_name", "text"),
                            F.col("text"), "_j", lambda t: rp.outer_braces(rp.unfence(t)))
    r = r.withColumnRenamed("_j_text", "_x")
    single = F.col("_j_ok")
    v = F.col("_j_v")
    empty = F.array().cast("array<string>")
    no_text = F.col("text").isNull()
    parsed = ~no_text & single
    fallback_summary = F.when(F.col("_x") == "", "No structured response").otherwise(F.substring("_x", 1, 200))
    return r.select(
        "reply_id", "alert_name",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        F.when(no_text, "No text in response").when(parsed, rp.string_field(v, "summary"))
        .otherwise(fallback_summary).alias("summary"),
        F.when(no_text, "unknown").when(parsed, rp.string_field(v, "likely_cause"))
        .otherwise(UNSTRUCTURED_CAUSE).alias("likely_cause"),
        F.when(no_text, empty).when(parsed, rp.string_list_field(v, "evidence")).otherwise(empty).alias("evidence"),
        F.when(no_text, empty).when(parsed, rp.string_list_field(v, "recommended_actions"))
        .otherwise(F.array(*[F.lit(a) for a in FALLBACK_ACTIONS])).alias("recommended_actions"),
        F.when(no_text, "medium").when(parsed, rp.string_field(v, "severity")).otherwise("medium").alias("severity"))


def low_confidence_audit(triage: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    return (triage.where(F.col("confidence") < F.lit(threshold))
            .select("triage_id", "claim_id", "decision", "confidence", "reason", "created_at")
            .orderBy(F.col("created_at").desc_nulls_last(), "triage_id"))


def triage_orphan_claims(triage: DataFrame, claims: DataFrame) -> DataFrame:
    """Decisions whose non-NULL claim id matches no claim (an anti join)."""
    ids = claims.where(F.col("id").isNotNull()).select(F.col("id").alias("claim_id"))
    return (triage.where(F.col("claim_id").isNotNull()).select("triage_id", "claim_id")
            .join(ids, "claim_id", "left_anti").select("triage_id", "claim_id"))


def decision_metrics(triage: DataFrame) -> DataFrame:
    """Usage series of each claim's latest decision, one row per metric."""
    w = Window.partitionBy("claim_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("triage_id").desc())
    latest = (triage.where(F.col("claim_id").isNotNull()).withColumn("_rn", F.row_number().over(w))
              .where("_rn = 1"))
    metrics = latest.select("claim_id", "decision", F.explode(F.array(
        F.struct(F.lit("llm_input_tokens_total").alias("metric"), F.col("input_tokens").cast("double").alias("value")),
        F.struct(F.lit("llm_output_tokens_total").alias("metric"), F.col("output_tokens").cast("double").alias("value")),
        F.struct(F.lit("llm_latency_ms").alias("metric"), F.col("latency_ms").cast("double").alias("value")),
        F.struct(F.lit("llm_cost_usd").alias("metric"),
                 token_cost(F.col("input_tokens"), F.col("output_tokens")).alias("value")))).alias("m"))
    return (metrics.select("claim_id", "decision", "m.metric", "m.value").where(F.col("value").isNotNull()))


def triage_dashboard(triage: DataFrame) -> DataFrame:
    """Daily figures per decision: volume, tokens, cost, latency, breaker trips."""
    t = triage.withColumn("day", F.to_date("created_at"))
    keys = ["day", "decision"]
    agg = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.count_if(F.col("reason") == BREAKER_REASON).alias("breaker_trips"))
    p95 = exact_percentiles(t, keys, "latency_ms", {"p95_latency_ms": 0.95})
    return (null_safe_join(agg, p95, keys)
            .select(*keys, "claims", "input_tokens", "output_tokens",
                    token_cost(F.col("input_tokens"), F.col("output_tokens")).alias("cost_usd"),
                    "mean_latency_ms", "p95_latency_ms", "breaker_trips"))


def weekly_triage_report(triage: DataFrame, as_of) -> DataFrame:
    """This week against the previous one, per decision."""
    end = _ts(as_of)
    week = F.expr("INTERVAL 7 DAYS")
    this = (F.col("created_at") >= end - week) & (F.col("created_at") < end)
    prev = (F.col("created_at") >= end - week - week) & (F.col("created_at") < end - week)
    cost = F.coalesce(token_cost(F.coalesce(F.col("input_tokens"), F.lit(0)),
                                 F.coalesce(F.col("output_tokens"), F.lit(0))), F.lit(0.0))
    t = triage.where(this | prev).withColumn("_this", this)
    agg = t.groupBy("decision").agg(
        F.count_if("_this").alias("claims"),
        F.avg(F.when(F.col("_this"), F.col("confidence").cast("double"))).alias("avg_confidence"),
        F.coalesce(F.sum(F.when(F.col("_this"), cost)), F.lit(0.0)).alias("cost_usd"),
        F.coalesce(F.sum(F.when(~F.col("_this"), cost)), F.lit(0.0)).alias("prev_cost_usd"),
        F.count_if(F.col("_this") & (F.col("latency_ms") > 5000)).alias("slow_claims"),
        F.count_if(F.col("_this") & (F.col("reason") == BREAKER_REASON)).alias("breaker_trips"))
    week_total = triage.where(this).agg(F.count(F.lit(1)).alias("_week"))
    return agg.crossJoin(F.broadcast(week_total)).select(
        "decision", "claims",
        F.when(F.col("_week") > 0, F.col("claims") / F.col("_week")).alias("share"),
        "avg_confidence", "cost_usd", "prev_cost_usd", "slow_claims", "breaker_trips")


def decision_drift(triage: DataFrame, reject_limit: float = 0.3, review_limit: float = 0.25) -> DataFrame:
    """Hourly decision shares, flagged above the drift limits."""
    hourly = (triage.where(F.col("created_at").isNotNull())
              .groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("decisions"),
                   F.count_if(F.col("decision") == "reject").alias("_rej"),
                   F.count_if(F.col("decision") == "review").alias("_rev")))
    return hourly.select(
        "hour_start", "decisions",
        (F.col("_rej") / F.col("decisions")).alias("reject_share"),
        (F.col("_rev") / F.col("decisions")).alias("review_share"),
        (F.col("_rej") / F.col("decisions") > reject_limit).alias("high_reject"),
        (F.col("_rev") / F.col("decisions") > review_limit).alias("high_review"))


# --- model triage ----------------------------------------------------------

def replay_scorer(context: DataFrame, turns: DataFrame, max_turns: int = MAX_TURNS, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Outcome of each claim of ``context`` with recorded answers (claim_id, turn, stop_reason, text, usage) as the scorer.

    An answer counts if those before it were neither final nor missing and stayed
    within the limits. A final answer is validated and gated; otherwise the next turn trips the
    breaker beyond a limit and is missing within them. ``recorded`` tells whether the claim has any answer.
    """
    w = Window.partitionBy("claim_id").orderBy("turn")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    final = F.col("stop_reason") == "end_turn"
    tokens = F.col("input_tokens") + F.col("output_tokens")
    used = (turns.join(context.select("claim_id"), "claim_id", "left_semi").withColumn("final", F.coalesce(final, F.lit(False)))
            .withColumn("ended", F.coalesce(F.max("final").over(before), F.lit(False)))
            .withColumn("spent", F.coalesce(F.sum(tokens).over(before), F.lit(0)))
            .withColumn("asked", F.row_number().over(w) == F.col("turn"))
            .withColumn("used", F.col("asked") & ~F.col("ended") & (F.col("turn") <= max_turns) & (F.col("spent") <= max_tokens)))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("used"), F.col(c))), F.lit(0)).cast("long").alias(c)
    talks = used.groupBy("claim_id").agg(
        F.coalesce(F.max(F.when(F.col("used"), F.col("final"))), F.lit(False)).alias("final"), F.count_if("used").alias("calls"),
        F.max(F.when(F.col("used") & F.col("final"), F.col("text"))).alias("text"), *map(total, ("input_tokens", "output_tokens", "latency_ms")), F.lit(True).alias("recorded"))
    all_claims = context.select("claim_id").join(talks, "claim_id", "left")
    trip = F.coalesce(~F.col("final") & ((F.col("calls") >= max_turns) | (F.col("input_tokens") + F.col("output_tokens") > max_tokens)), F.lit(False))
    staged = with_decision(all_claims.withColumn("tripped", trip))
    decision, reason = confidence_gate(F.col("d"), F.col("c"), F.col("r"))
    tripped, usage = F.col("tripped"), lambda c: F.when(F.col("tripped"), 0).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(c)
    return staged.select(
        "claim_id", F.when(tripped, "tripped").when(F.col("error").isNull(), "decided").otherwise("invalid").alias("outcome"),
        F.when(tripped, "review").otherwise(decision).alias("decision"), F.when(tripped, 0.0).otherwise(F.col("c")).alias("confidence"),
        F.when(tripped, BREAKER_REASON).otherwise(reason).alias("reason"), *map(usage, ("input_tokens", "output_tokens", "latency_ms")),
        F.when(~tripped, F.col("error")).alias("error"), F.coalesce("recorded", F.lit(False)).alias("recorded"))


MODEL_RESULT_SCHEMA = ("claim_id long, text string, calls int, input_tokens int, output_tokens int, "
                       "latency_ms int, tripped boolean")


def model_triage(context: DataFrame, scorer_factory: Callable[[], Callable[[dict], dict]],
                 max_turns: int = MAX_TURNS, max_tokens: int = MAX_TOKENS, answers: str | None = None) -> DataFrame:
    """Ask a user-supplied scorer for each claim, in Arrow batches.

    ``scorer_factory`` is called once per partition to build a client; the
    client takes the claim context as a dict and returns ``{"text",
    "input_tokens", "output_tokens", "latency_ms", "done"}`` for one turn.
    Turns repeat until ``done``; more than ``max_turns`` turns or
    ``max_tokens`` tokens trips the breaker. The replies then go through the
    same validation and gate as recorded ones.

    ``answers`` names a shared folder that keeps each claim's outcome as soon as it is there. Tasks that
    are repeated, and later runs with the same folder, read it from there, so no claim is paid for twice. Use a new
    folder to ask again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = scorer_factory()
        store = AnswerStore(answers) if answers else None
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if store and (known := store.get(row["claim_id"])):
                    out.append(known)
                    continue
                used = calls = latency = tin = tout = 0
                text, tripped = None, False
                while True:
                    if calls >= max_turns or used > max_tokens:
                        tripped = True
                        break
                    reply = client(row)
                    calls += 1
                    tin += int(reply.get("input_tokens", 0))
                    tout += int(reply.get("output_tokens", 0))
                    latency += int(reply.get("latency_ms", 0))
                    used = tin + tout
                    text = reply.get("text")
                    if reply.get("done", True):
                        break
                out.append({"claim_id": row["claim_id"], "text": text, "calls": calls,
                            "input_tokens": 0 if tripped else tin, "output_tokens": 0 if tripped else tout,
                            "latency_ms": 0 if tripped else latency, "tripped": tripped})
                if store:
                    store.put(row["claim_id"], out[-1])
            yield pd.DataFrame(out, columns=["claim_id", "text", "calls", "input_tokens", "output_tokens",
                                             "latency_ms", "tripped"])

    staged = with_decision(context.mapInPandas(run, MODEL_RESULT_SCHEMA))
    gd, gr = confidence_gate(F.col("d"), F.col("c"), F.col("r"))
    trip = F.col("tripped")
    return staged.select(
        "claim_id", "calls",
        F.when(trip, "review").otherwise(gd).alias("decision"),
        F.when(trip, 0.0).otherwise(F.col("c")).alias("confidence"),
        F.when(trip, BREAKER_REASON).otherwise(gr).alias("reason"),
        F.when(trip, None).otherwise(F.col("error")).alias("error"),
        "input_tokens", "output_tokens", "latency_ms")


# --- how decisions turn out ---------------------------------------------------

GATE_MARK = "[confidence gate] original="


def triage_calibration(decisions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per model, decision and tenth of confidence: how many claims were later approved or rejected.

    Of a model's decisions on a claim the latest counts, as it was before the confidence gate. Breaker trips are no decisions, and
    claims that aren't settled yet drop out.
    """
    reason = F.coalesce("reason", F.lit(""))
    w = Window.partitionBy("model", "claim_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("triage_id").desc_nulls_last())
    latest = (decisions.where(F.col("claim_id").isNotNull() & (reason != BREAKER_REASON))
              .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .withColumn("decision", F.when(reason.startswith(GATE_MARK), F.substring_index(F.substring(reason, len(GATE_MARK) + 1, 1 << 30), " — ", 1))
                          .otherwise(F.col("decision"))))
    settled = clean.where(F.col("status").isin("approved", "rejected")).select("claim_id", "status")
    counts = (latest.join(settled, "claim_id")
              .groupBy("model", "decision", (F.floor(F.col("confidence") * 10) / 10).cast("decimal(3,1)").alias("confidence_from"))
              .agg(F.count_if(F.col("status") == "approved").alias("approved"), F.count_if(F.col("status") == "rejected").alias("rejected")))
    return counts.withColumn("approved_share", F.col("approved") / (F.col("approved") + F.col("rejected")))
