"""Jobs over the corpus tables, each a function of (spark, folder).

A job runs its operator over a whole table with production settings and returns
one row per document (or page, or query and neighbour) with short digests of
what the operator did, so that two runs can be compared without the texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kolam.llm.byte_dedup import remove_repeated_bytes
from kolam.llm.decontamination import evaluation_passages
from kolam.llm.exact_search import exact_neighbours
from kolam.llm.importance import bucket_gains, draw, weigh
from kolam.llm.language import identify_languages, learn_languages
from kolam.llm.licenses import scan_licenses
from kolam.llm.main_text import extract_main_text, learn_main_text
from kolam.llm.mixing import plan_mix
from kolam.llm.neighbours import nearest_neighbours
from kolam.llm.passage_dedup import remove_repeated_passages
from kolam.llm.quality import learn_quality, score_quality
from kolam.llm.simhash import near_copies
from kolam.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(of: int, which: int) -> Column:
    """Whether a document falls into one of ``of`` equal shares of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % of == which


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the base notices, labels and score."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark, and the items they are from."""
    found = evaluation_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the ids is kept out of the learning to measure it."""
    docs, held_out = _table(spark, folder, "documents"), _share(4, 2)
    model = learn_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is kept out of the learning to measure it."""
    docs, held_out = _table(spark, folder, "documents"), _share(5, 0)
    model = learn_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones."""
    left = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("n_letters").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones."""
    left = remove_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("n_letters").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return near_copies(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"), learn_main_text(pages)).drop("html")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    plan = plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the 5% drawn by it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weighed = weigh(docs, bucket_gains(docs, _table(spark, folder, "benchmark"))).drop("text")
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, what it loses by it, and what all vectors of its label lose."""
    coded, books = compress_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label").checkpoint()
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of the largest inner product, exactly, for every hundredth one."""
    return exact_neighbours(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")
