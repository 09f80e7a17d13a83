"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, documents, folder of the tables), works on all that the
one before it kept, and is written as Parquet before the next begins, so that a
lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kolam.llm.byte_dedup import remove_repeated_bytes
from kolam.llm.decontamination import evaluation_passages
from kolam.llm.frames import given_back, set_aside, spare_names
from kolam.llm.language import UNKNOWN, identify_languages, learn_languages
from kolam.llm.mixing import mix_sources
from kolam.llm.simhash import keep_one_of_each
from kolam.session import work_dir


#: A text is taken for another language than it is labelled with only if the model is this sure.
SURE = 0.99


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the language they are labelled with; those without a label get the one recognised.

    The model learns from all labelled documents.  Texts without a letter, null ones
    included, have no language and go, as do those that are surely in another one
    than ``lang`` says.  An empty table stays empty.
    """
    given, names = set_aside(docs, "lang_pred", "score")
    found = identify_languages(given, learn_languages(docs))
    other = F.coalesce((F.col("lang") != F.col("lang_pred")) & (F.col("score") >= SURE), F.lit(False))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & ~other).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(*given_back(given, names))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.

    Null texts and texts without words are near copies of each other; rows that repeat
    an id and text are one document.  An empty table stays empty.
    """
    return keep_one_of_each(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without long strings of earlier documents, cut between words; a document of which nothing is left goes."""
    given, names = set_aside(docs, "n_letters", "n_removed", "n_spans", "kept")
    left = remove_repeated_bytes(given, keep_words=True).where("n_letters > n_removed or n_letters = 0")
    kept = left.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*given_back(given, names))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark.

    An item of fewer words counts as one passage: each document that holds all
    of it, in order, goes too.
    """
    of, hashed = spare_names(docs, "of", "hashed")
    found = evaluation_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias(of), F.col("text_hash").alias(hashed))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(of)) & (F.xxhash64("text") == F.col(hashed)), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks, in shuffled shards.

    Null texts and texts without words are never taken; a null source is one of its
    own.  An empty table gives an empty mix.
    """
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("repeated_strings", without_repeated_strings),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go to the shared work folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return STAGES[-1][1](spark, docs, folder)
