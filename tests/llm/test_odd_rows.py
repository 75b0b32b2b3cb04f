"""Defined results for nulls, empty and very long texts, repeated rows, empty tables and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimscope.llm import decontamination, near_vectors, packing, pii, quality, sharding, simhash, substrings, token_store, url_filter

SCHEMA = "doc_id long, text string, id string, key int, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, None), (2, ""), (3, "x7" * 150_000), (4, "one two three four five " * 20_000), (5, "same row twice " * 9), (5, "same row twice " * 9), (None, "no id " * 30), (6, " \t\n ")]
    return spark.createDataFrame([(k, t, "clash", None, None, "s", None) for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, None), (None, "one two three"), (2, "")], "item_id int, text string")


def jobs(spark, items, tmp):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")

    def shards(d):
        token_store.write_shards(d, tmp)
        return token_store.read_shards(spark, tmp)

    return {
        "quality": lambda d: quality.score_quality(d, quality.fit_quality(d, labels)), "tokens": shards, "repeats": substrings.remove_repeats,
        "passages": lambda d: decontamination.find_passages(d, items), "shards": sharding.assign_shards, "private": pii.find_private,
        "masked": pii.mask_private, "packed": lambda d: packing.pack_documents(d).where("start = 0"), "copies": simhash.near_copies,
        "urls": lambda d: url_filter.judge_urls(d, [], id_col="doc_id", url_col="text"),
    }


@pytest.mark.parametrize("name", ["quality", "tokens", "repeats", "passages", "shards", "private", "masked", "packed", "copies", "urls"])
def test_one_result_for_each_row(spark, docs, items, tmp_path, name):
    job = jobs(spark, items, f"{tmp_path}/a")[name]
    found = sorted((r[0] is not None, r[0]) for r in job(docs).collect())
    assert found == sorted((r[0] is not None, r[0]) for r in docs.collect())
    assert jobs(spark, items, f"{tmp_path}/b")[name](docs.limit(0)).count() == 0


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1), (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1), (10, [], 1), (11, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.id: (r.n_links, r.component) for r in near_vectors.link_vectors(df).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {k: (0, k) for k in range(4, 12)}
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


def test_pipeline_takes_odd_tables(spark, docs, items, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()]
    assert sorted(kept, key=str) == [1, 3, 5, None]  # 2 and 6 have no words, like 1; 4 has a benchmark passage; 5 is there twice
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_stages_keep_columns(spark, docs, tmp_path):
    masked = pii.mask_private(docs.withColumn("known", F.lit(1)))
    assert masked.columns == [*docs.columns, "known"]
