"""Every corpus job, and the pipeline, over small and odd tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kolam.llm import queries

JOBS = [queries.license_notices, queries.benchmark_overlap, queries.document_languages, queries.document_quality, queries.passage_repeats,
        queries.byte_repeats, queries.near_copy_groups, queries.mixed_sources]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_row_per_document(spark, data_dir, tables):
    count = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").count()
    for job in JOBS:
        assert job(spark, f"{data_dir}/{tables}").count() == count, job.__name__
    assert queries.page_texts(spark, f"{data_dir}/{tables}").count() == spark.read.parquet(f"{data_dir}/{tables}/pages.parquet").count()
    assert queries.embedding_neighbours(spark, f"{data_dir}/{tables}").where("rank = 20").count() > 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet")
    mix = corpus_pipeline.run(spark, f"{data_dir}/{tables}").persist()
    assert mix.columns == [*docs.columns, "shard"]
    assert mix.where(F.length("text") != F.col("n_chars")).count() == 0
    kept, given = mix.select("doc_id").distinct().count(), docs.select("doc_id").distinct().count()
    assert 0.5 * given < kept <= given


def test_stages_keep_columns_of_any_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["_id", "text_hash", "score", "kept", "_copy", "size", "lang_pred", "of", "shard", "Places"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), "doc_id"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns + (["shard_"] if name == "mix" else []), name
        assert out.count() > 0 and out.where(" or ".join(f"`{n}` <> concat('{n} of ', doc_id)" for n in names)).count() == 0, name
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_language_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang in ('en', 'de') and n_chars > 500").limit(200)
    # Made up for the test: one label is wrong, one is missing, and one text has no letter.
    wrong, missing, digits = [r.doc_id for r in docs.where("lang = 'en'").limit(3).collect()]
    given = docs.withColumn("lang", F.when(F.col("doc_id") == wrong, "de").when(F.col("doc_id") != missing, F.col("lang"))).withColumn(
        "text", F.when(F.col("doc_id") != digits, F.col("text")).otherwise("12 34"))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, given, folder).collect()}
    assert kept == {r.doc_id: r.lang for r in docs.collect() if r.doc_id not in (wrong, digits)}
