"""Reading and writing claims and warehouse tables.

Writers never remove data they did not create: day partitions are replaced
with dynamic partition overwrite, appends add files, and new versions go to
new folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.claims import RAW_COLUMNS, _ts

EXTRACT_COLUMNS = RAW_COLUMNS


def day_bounds(ds: str) -> tuple[str, str]:
    day = dt.date.fromisoformat(ds)
    return f"{day} 00:00:00", f"{day + dt.timedelta(days=1)} 00:00:00"


def extract_day(source: DataFrame, ds: str, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Rows whose ``created_at`` falls on ``ds`` (UTC).

    A half-open range on the raw column (not a cast of it) pushes down to
    Parquet row groups and to JDBC sources.
    """
    lo, hi = day_bounds(ds)
    return source.where((F.col("created_at") >= _ts(lo)) & (F.col("created_at") < _ts(hi))).select(*columns)


def extract_day_jdbc(spark: SparkSession, url: str, table: str, ds: str, properties: dict | None = None,
                     num_partitions: int = 8, id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Extract one day from a database table, split on ``id`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if id_bounds is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", id_bounds[0])
                  .option("upperBound", id_bounds[1]).option("numPartitions", num_partitions))
    return extract_day(reader.load(), ds)


def write_day_partition(day: DataFrame, path: str, ds: str) -> bool:
    """Write the day under ``date=<ds>``, replacing only that day.

    An empty day writes nothing; returns whether anything was written.
    """
    if day.isEmpty():
        return False
    spark = day.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        day.withColumn("date", F.lit(ds)).write.mode("overwrite").partitionBy("date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def load_append(spark: SparkSession, staged_path: str, ds: str, target: str, schema) -> None:
    """Append the staged day to the raw table, creating the table if absent.

    Appending again (a rerun) adds the day again, as a load job does.
    """
    day_path = f"{staged_path}/date={ds}"
    if path_exists(spark, day_path):
        spark.read.schema(schema).parquet(day_path).write.mode("append").parquet(target)
    elif not path_exists(spark, target):
        spark.createDataFrame([], schema).write.mode("append").parquet(target)


def quarter_partition(created_at, lo: str, hi: str):
    """``YYYY_qN`` for times in [lo, hi), otherwise ``default``."""
    inside = (created_at >= _ts(lo)) & (created_at < _ts(hi))
    label = F.concat(F.year(created_at).cast("string"), F.lit("_q"), F.quarter(created_at).cast("string"))
    return F.when(inside, label).otherwise(F.lit("default"))


def repartition_by_quarter(claims: DataFrame, path: str, lo: str = "2024-01-01", hi: str = "2026-07-01",
                           max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite claims into quarter partitions and check the row count.

    No shuffle: every task writes its own rows to their quarter folders,
    sorted by member and time within each file so that member lookups skip
    row groups. Returns the rewritten table read back.
    """
    spark = claims.sparkSession
    out = claims.withColumn("partition", quarter_partition(F.col("created_at"), lo, hi))
    (out.sortWithinPartitions("partition", "member_id", "created_at")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("partition").parquet(path))
    written = spark.read.option("basePath", path).parquet(path)
    before, after = claims.count(), written.count()
    if before != after:
        raise RuntimeError(f"quarter rewrite lost rows: {before} read, {after} written")
    return written.select(*claims.columns, F.col("partition").cast("string").alias("partition"))

