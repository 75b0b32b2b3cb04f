"""Cloud cost reports over the billing export and cluster requests.

Billing labels arrive as a JSON array of ``{key, value}`` objects. They are
parsed once with a declared schema and filtered before any explode, so only
matching elements multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_ARRAY = "array<struct<key:string,value:string>>"


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def parse_billing_labels(billing: DataFrame) -> DataFrame:
    return billing.withColumn("label_list", F.from_json("labels", LABEL_ARRAY))


def scan_billing_export(billing: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows whose partition date is on or after ``as_of - days``.

    The predicate is on the partition column itself, so partitioned exports
    are pruned and Parquet row groups are skipped.
    """
    return billing.where(F.col("partition_date") >= F.date_sub(_date(as_of), days))


def _label_values(billing: DataFrame, key: str) -> DataFrame:
    matching = F.filter(F.from_json("labels", LABEL_ARRAY), lambda e: e["key"] == F.lit(key))
    return billing.select("*", F.explode(matching).alias("_label")).withColumn("label_value", F.col("_label.value"))


def cost_by_label(scanned: DataFrame, key: str = "k8s-namespace") -> DataFrame:
    """Total cost per value of one label (exact key); rows without it drop out."""
    return (_label_values(scanned.select("cost", "labels"), key)
            .groupBy(F.col("label_value").alias("value"))
            .agg(F.sum("cost").alias("total_cost"))
            .orderBy(F.col("total_cost").desc(), "value"))


def cost_by_team_month(scanned: DataFrame) -> DataFrame:
    """Total cost per ``team`` label value and invoice month, newest month first."""
    return (_label_values(scanned.select("cost", "labels", "invoice_month"), "team")
            .groupBy(F.col("label_value").alias("team"), "invoice_month")
            .agg(F.sum("cost").alias("total_cost"))
            .orderBy(F.col("invoice_month").desc(), F.col("total_cost").desc(), "team"))


def budget_crossings(billing: DataFrame, budget: float = 200.0,
                     thresholds: Sequence[float] = (0.8, 1.0)) -> DataFrame:
    """First day per project and month on which cumulative spend reaches each
    threshold of the monthly budget.

    Daily sums come first, so the running-total window only ever sees one row
    per project and day (at most 31 per window partition).
    """
    daily = (billing.withColumn("day", F.to_date("usage_start_time"))
             .groupBy("project_id", "day").agg(F.sum("cost").alias("spend"))
             .withColumn("month", F.date_format("day", "yyyy-MM")))
    w = (Window.partitionBy("project_id", "month").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.withColumn("spend_to_date", F.sum("spend").over(w))
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    crossed = (running.select("*", F.explode(levels).alias("threshold"))
               .where(F.col("spend_to_date").cast("double") >= F.col("threshold") * F.lit(float(budget))))
    return (crossed.groupBy("project_id", "month", "threshold")
            .agg(F.min_by(F.struct("day", "spend_to_date"), "day").alias("first"))
            .select("project_id", "month", "threshold",
                    F.col("first.day").alias("crossed_on"),
                    F.col("first.spend_to_date").cast("decimal(28,6)").alias("spend_to_date")))


SAMPLE_SECONDS = 15


def allocate_cost(requests: DataFrame, cpu_price: float, memory_price: float, key: str = "namespace") -> DataFrame:
    """Requested core-hours and GiB-hours per label value, priced.

    ``requests`` holds de-duplicated samples of container resource requests
    (``labels`` as a JSON object); each sample stands for one scrape interval.
    """
    lab = F.from_json("labels", "map<string,string>")
    hours = F.lit(SAMPLE_SECONDS / 3600.0)
    enriched = requests.select(
        F.coalesce(F.nullif(lab[key], F.lit("")), F.lit("unallocated")).alias("allocation"),
        lab["resource"].alias("resource"), "value")
    agg = (enriched.where(F.col("resource").isin("cpu", "memory"))
           .groupBy("allocation").agg(
               F.sum(F.when(F.col("resource") == "cpu", F.col("value") * hours).otherwise(0.0)).alias("cpu_core_hours"),
               F.sum(F.when(F.col("resource") == "memory", F.col("value") / F.lit(float(2 ** 30)) * hours)
                     .otherwise(0.0)).alias("memory_gib_hours")))
    return agg.withColumn("cost", F.col("cpu_core_hours") * F.lit(float(cpu_price))
                          + F.col("memory_gib_hours") * F.lit(float(memory_price)))


def chargeback_statement(billing: DataFrame) -> DataFrame:
    """The whole bill of each currency and invoice month, charged to teams.

    A team pays its labelled cost and, in proportion to that, a share of what carries no team label. Where no proportion
    exists (no team, or their costs add up to nothing), the shared cost stands on a row without a team.
    """
    first = F.get(F.filter(F.from_json("labels", LABEL_ARRAY), lambda e: e["key"] == "team"), F.lit(0))["value"]
    costs = billing.groupBy("currency", "invoice_month", F.nullif(first, F.lit("")).alias("team")).agg(F.sum("cost").alias("cost"))
    month = Window.partitionBy("currency", "invoice_month")  # one row per team by now
    labelled, shared = F.col("team").isNotNull(), F.coalesce(F.col("_shared").cast("double"), F.lit(0.0))
    rows = (costs.withColumn("_direct", F.sum(F.when(labelled, F.col("cost"))).over(month)).withColumn("_shared", F.sum(F.when(~labelled, F.col("cost"))).over(month))
            .withColumn("_dealt", F.coalesce(F.col("_direct") != 0, F.lit(False))).where(labelled | ~F.col("_dealt")))
    share = (F.when(~labelled, shared).when(F.col("_dealt"), shared * F.col("cost").cast("double") / F.col("_direct").cast("double")).otherwise(0.0))
    direct = F.when(labelled, F.col("cost")).otherwise(0).cast("decimal(28,6)")
    return rows.select("currency", "invoice_month", "team", direct.alias("direct_cost"), share.alias("shared_cost"), (direct.cast("double") + share).alias("total_cost"))
