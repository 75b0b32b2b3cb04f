"""Stream sources and idempotent sinks shared by the streaming jobs.

Sources are file streams with a declared schema (no inference at read
time). ``foreachBatch`` sinks write each micro-batch to its own
``batch_id=<n>`` folder in overwrite mode, so replaying a batch after a
failure rewrites the same folder instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.session import ensure_utc
from claimscope.sources.tables import STREAMED, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A table as a stream of its files, in file order.

    The source path is a glob, which works both for a folder of arriving
    files and for a table stored as one file.
    """
    ensure_utc(spark)
    return (spark.readStream.schema(STREAMED[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(table_path(tables_dir, name) + "*"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple = ()) -> None:
    """Replace this batch's folder with the batch's rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Rows of the newest batch holding each key, from a batch-keyed sink."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
