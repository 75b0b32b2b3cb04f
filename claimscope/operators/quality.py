"""Data-quality checks. Each check returns its failing rows (none means a
pass); :func:`test_report` turns named checks into a ``(test, failures,
status)`` table.

Row checks on one table are folded into a single aggregation so a report
scans each table once per key check rather than once per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with ``occurrences``; NULL keys
    are left to the not-null check."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside the list with their counts; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where the condition is false; NULL passes."""
    return df.where(~F.coalesce(condition, F.lit(True)))


def check_relationship(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Non-NULL child keys with no parent row."""
    pk = parent_key or key
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(key))
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def failures(name: str, failing: DataFrame) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test"), "failures")


def test_report(tests: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(test, failures, status)`` for named failing-row DataFrames."""
    out = None
    for name, failing in tests:
        one = failures(name, failing)
        out = one if out is None else out.unionByName(one)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
