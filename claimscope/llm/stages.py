"""Tables between the steps of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimscope.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps neither repeat
    the work before it nor lose it with an executor."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
