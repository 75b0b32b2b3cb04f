"""Cutting a table into shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stages import stored

#: Leading bits beyond the expected directory depth that sizes are first summed by.
SPARE_BITS = 6
#: Bits of the hash of a row's content, and of its address with the bits that tell exact repeats apart.
CONTENT_BITS, ALL_BITS = 64, 128


def _prefix(bits: int) -> Column:
    """The leading ``bits`` bits of a row's address; none for 0."""
    text = lambda name: F.lpad(F.bin(name), 64, "0")
    return F.substring(text("hashed") if bits <= CONTENT_BITS else F.concat(text("hashed"), text("apart")), 1, bits)


def _assigned(docs: DataFrame, max_bytes: int, id_col: str, text_col: str, number: Column) -> DataFrame:
    """The shard of each row; ``number`` tells rows apart."""
    rows = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                              F.xxhash64(id_col, text_col).alias("hashed"), number.alias("number")).withColumn("apart", F.xxhash64("number")), "sizes")
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    first = SPARE_BITS + (total // max_bytes).bit_length()
    done, address = [], F.struct("hashed", "apart")
    for bits in (first, CONTENT_BITS, CONTENT_BITS + first, ALL_BITS):
        fine = rows.withColumn("fine", _prefix(bits))
        sizes = fine.groupBy("fine").agg(F.sum("n_bytes").alias("n_bytes"), F.min(address).alias("least"), F.max(address).alias("most"))
        levels = sizes.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn("shard", F.col("fine").substr(F.lit(1), F.col("depth")))
        buckets = levels.groupBy("depth", "shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.min("least").alias("least"), F.max("most").alias("most"))
        fitting = buckets.where((F.col("shard_bytes") <= max_bytes) | (F.col("least") == F.col("most"))).drop("least", "most")
        directory = stored(levels.select("fine", "depth", "shard").join(fitting, ["depth", "shard"])
                           .groupBy("fine").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("bucket")), "directory")
        done.append(fine.join(directory, "fine").select("id", "n_bytes", "hashed", "number", "bucket.*"))
        rows = fine.join(directory, "fine", "left_anti").drop("fine")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).withColumn("oversized", F.col("shard_bytes") > max_bytes)


def assign_shards(docs: DataFrame, max_bytes: int = 8 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, hashed, shard, depth, shard_bytes, oversized) for each row of ``docs``.

    Rows are hashed by id and text; further bits tell exact repeats apart. The directory starts with one bucket; a bucket
    over ``max_bytes`` of UTF-8 text splits on the next bit, and the others stay
    whole, so ``shard`` is a prefix of ``depth`` bits. Only a single row cannot
    split: its shard is marked ``oversized`` if it is over the limit.
    Null texts have no bytes. Sizes are summed by prefix first, so the directory is found on a table that
    grows with the number of shards, not of rows.
    """
    return _assigned(docs, max_bytes, id_col, text_col, F.monotonically_increasing_id()).drop("number")


def write_sharded(docs: DataFrame, path: str, max_bytes: int = 8 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=h<prefix>`` for each shard."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    shards = _assigned(numbered, max_bytes, f"row.{id_col}", f"row.{text_col}", F.col("number")).select("number", F.concat(F.lit("h"), "shard").alias("shard"))
    numbered.join(shards, "number").select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)
