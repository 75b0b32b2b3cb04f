"""Full-text claim search: a postings table and all-terms matching.

Three plans give the same rows. Without an index, every description is
normalised and compared with the query's terms in one scan with no
shuffle. With a table of postings, claims are kept when they hold every term.
With a stored index, whose folders are dealt out by term, a search opens only the
folders of its terms and intersects their postings, beginning with the rarest term.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.terms import normalised_terms


def claim_term_index(claims: DataFrame, id_col: str = "id", text_col: str = "description") -> DataFrame:
    """Postings ``(term, claim_id)``, one per distinct pair."""
    return (claims.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("claim_id"), F.explode(normalised_terms(F.col(text_col))).alias("term"))
            .select("term", "claim_id").distinct())


def query_terms(spark: SparkSession, query: str) -> DataFrame:
    """The query's normalised terms, one per row."""
    return spark.range(1).select(F.explode(normalised_terms(F.lit(query))).alias("term"))


def search_claims(claims: DataFrame, query: str, index: DataFrame | None = None) -> DataFrame:
    """Claims whose description holds every normalised query term; unranked.

    A query without terms matches nothing.
    """
    spark = claims.sparkSession
    if index is None:
        wanted = normalised_terms(F.lit(query))
        have = normalised_terms(F.col("description"))
        return claims.where((F.size(wanted) > 0) & (F.size(F.array_except(wanted, have)) == 0))
    terms = query_terms(spark, query)
    n_terms = terms.agg(F.count(F.lit(1)).alias("_n"))
    hits = (index.join(F.broadcast(terms), "term", "left_semi")
            .groupBy("claim_id").agg(F.count(F.lit(1)).alias("_m"))
            .crossJoin(F.broadcast(n_terms)).where((F.col("_m") == F.col("_n")) & (F.col("_n") > 0))
            .select(F.col("claim_id").alias("id")))
    return claims.join(hits, "id", "left_semi")


INDEX_FOLDERS = 64


def _folder(term: str = "term"):
    return F.pmod(F.xxhash64(term), F.lit(INDEX_FOLDERS)).cast("int")


def write_term_index(claims: DataFrame, path: str, id_col: str = "id", text_col: str = "description") -> None:
    """Store the postings under ``path``, in folders by term and sorted inside them. Ranges of postings are dealt out to
    tasks, so a term that most claims have is written by several."""
    order = ("folder", "term", "claim_id")
    (claim_term_index(claims, id_col, text_col).withColumn("folder", _folder())
     .repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(path))


def search_term_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """(claim_id) of the claims that have every normalised term of ``query``, from an index that :func:`write_term_index` stored."""
    terms = {r.term: r.folder for r in query_terms(spark, query).withColumn("folder", _folder()).collect()}  # a query's few words
    postings = spark.read.schema("term string, claim_id long, folder int").parquet(path).where(F.col("folder").isin(*terms.values()) & F.col("term").isin(*terms)) if terms else None
    counts = {r.term: r["count"] for r in postings.groupBy("term").count().collect()} if terms else {}
    if not terms or len(counts) < len(terms):
        return spark.createDataFrame([], "claim_id long")
    having = lambda term: postings.where((F.col("folder") == terms[term]) & (F.col("term") == term)).select("claim_id")
    first, *others = sorted(terms, key=counts.__getitem__)
    return reduce(lambda found, term: found.join(having(term), "claim_id", "left_semi"), others, having(first))
