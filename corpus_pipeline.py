"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import decontamination, packing, pii, quality, simhash
from claimscope.llm.queries import GOOD_SCORE
from claimscope.llm.stages import stored
from claimscope.sources.tables import read_table

ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as ids may be null or repeated. It is stored, so that all readers see the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _kept(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose numbers are in ``rows`` (id)."""
    return docs.join(rows.select(F.col("id").alias(ROW)), ROW, "left_semi").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is low."""
    model, docs = quality.fit_quality(docs, read_table(spark, tables_dir, "labels")), _numbered(docs)
    return _kept(docs, quality.score_quality(docs, model, id_col=ROW).where(F.col("score") >= GOOD_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    docs = _numbered(docs)
    ids = docs.select(F.col(ROW).alias("id"), F.struct(F.col("doc_id").isNull(), "doc_id", ROW).alias("place"))
    return _kept(docs, simhash.near_copies(docs, id_col=ROW).join(ids, "id").groupBy("component").agg(F.min("place").alias("first")).select(F.col(f"first.{ROW}").alias("id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    docs = _numbered(docs)
    return _kept(docs, decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), id_col=ROW).where(F.size("hit_words") == 0))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_private(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
