"""Review-feed jobs: parsing, quarantine, cleaning and corpus statistics.

Cleaning is a narrow projection; corpus statistics explode token arrays and
aggregate with map-side partial counts, so frequent words never gather in
one task.  Near-duplicate search joins signatures that similar token sets must
share, built from Spark's own hash functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam.functions.dates import date_key, utc_day
from kolam.llm.graph import smallest_reachable
from kolam.operators import reviews as rv
from kolam.operators.ranking import top_k_per_group
from kolam.sources.json import read_json_files
from kolam.sources.storage import TableStore
from kolam.sources.tables import read_table
from kolam.session import work_dir

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("reason", T.StringType()),
])
CLEAN_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("clean", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("content_tokens", T.ArrayType(T.StringType())),
])

REVIEW_FILE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("tags", T.ArrayType(T.StringType())),
])


def _records(spark, base) -> DataFrame:
    return read_table(spark, base, "review_records")


def review_json_parse(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per valid review record."""
    return rv.parsed_reviews(rv.classify_records(_records(spark, base))).select(*rv.PARSED_COLUMNS)


def review_json_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the records whose payload cannot be used, with the reason."""
    store = TableStore(spark, work_dir(spark, "review_quarantine"))
    store.replace("review_quarantine", rv.quarantined(rv.classify_records(_records(spark, base))))
    return store.read("review_quarantine", QUARANTINE_SCHEMA)


def load_review_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load all JSON review files under ``folder``, in any common layout, into the table ``reviews`` under ``root``."""
    store = TableStore(spark, root)
    store.replace("reviews", read_json_files(spark, folder, REVIEW_FILE_SCHEMA))
    return store.read("reviews", REVIEW_FILE_SCHEMA)


def clean_json(spark: SparkSession, records: DataFrame, root: str) -> TableStore:
    """Validate, de-duplicate and clean raw review records into two tables under ``root``.

    The raw rows are classified once and stored, so the quarantine and the
    cleaned table come from the same single parse.
    """
    store = TableStore(spark, root)
    staged = store.replace("_classified", rv.classify_records(records))
    classified = spark.read.parquet(staged)
    store.replace("review_quarantine", rv.quarantined(classified))
    store.replace("reviews_clean", rv.with_clean_text(rv.parsed_reviews(classified)).select(*rv.CLEAN_COLUMNS))
    return store


def json_clean_transform(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw review feed, quarantine bad payloads and write the cleaned reviews."""
    store = clean_json(spark, _records(spark, base), work_dir(spark, "reviews"))
    return store.read("reviews_clean", CLEAN_SCHEMA)


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned reviews computed on the fly (not stored)."""
    return rv.clean_reviews(_records(spark, base))


def _token_counts(reviews: DataFrame, tokens: str, keys: list[str]) -> DataFrame:
    """Occurrences and distinct reviews per (keys..., token)."""
    per_review = (
        reviews.select("record_id", *keys, F.explode(tokens).alias("token"))
        .groupBy(*keys, "token", "record_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_review.groupBy(*keys, "token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("reviews")
    )


def review_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and review counts of every content word."""
    return _token_counts(cleaned(spark, base), "content_tokens", [])


def review_bigram_counts(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Two-word phrases of content words occurring at least ``min_count`` times."""
    reviews = cleaned(spark, base).select("record_id", rv.bigrams(F.col("content_tokens")).alias("bg"))
    counts = _token_counts(reviews, "bg", []).withColumnRenamed("token", "bigram")
    return counts.where(F.col("occurrences") >= min_count)


def review_top_terms_by_rating(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most used content words for each rating."""
    rated = cleaned(spark, base).where(F.col("rating").isNotNull())
    counts = (
        rated.select("rating", F.explode("content_tokens").alias("token"))
        .groupBy("rating", "token").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )
    top = top_k_per_group(counts, ["rating"], [F.col("occurrences").desc(), F.col("token").asc()], k,
                          spread_key=F.xxhash64("token"))
    return top.select("rating", "rank", "token", "occurrences")


def review_tfidf_top_terms(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per product, the ``k`` content words with the highest tf-idf over its reviews."""
    reviews = cleaned(spark, base).where(F.col("product_id").isNotNull())
    tf = (
        reviews.select("product_id", F.explode("content_tokens").alias("token"))
        .groupBy("product_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    ).checkpoint()
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n_products = tf.select("product_id").distinct().count()
    scored = tf.join(df, "token").withColumn(
        "tfidf", (F.col("tf") * F.log(F.lit(float(max(n_products, 1))) / F.col("df"))).cast("double")
    )
    top = top_k_per_group(scored, ["product_id"], [F.col("tfidf").desc(), F.col("token").asc()], k,
                          spread_key=F.xxhash64("token"))
    return top.select("product_id", "rank", "token", "tfidf")


def review_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned texts shared by two or more review records."""
    reviews = cleaned(spark, base).where(F.col("clean").isNotNull() & (F.col("clean") != ""))
    return (
        reviews.groupBy("clean")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("record_id").alias("first_record_id"))
        .where(F.col("copies") >= 2)
    )


def review_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Review counts and length in words per rating (NULL rating as its own group)."""
    reviews = cleaned(spark, base)
    has_text = F.col("text").isNotNull()
    size = F.when(has_text, F.size("tokens"))
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count(F.when(has_text & (F.col("text") != ""), 1)).cast("bigint").alias("with_text"),
        F.avg(size).cast("double").alias("avg_tokens"),
        F.max(size).cast("int").alias("max_tokens"),
    )


def product_review_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewed product: review volume, rating, share of low ratings and units sold."""
    reviews = cleaned(spark, base).where(F.col("product_id").isNotNull())
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.try_divide(F.count(F.when(F.col("rating") <= 2, 1)), F.count("rating")).cast("double").alias("low_share"),
    )
    units = read_table(spark, base, "order_lines").groupBy("product_id").agg(F.sum("quantity").alias("u"))
    names = read_table(spark, base, "products").select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        per_product.join(names, "product_id", "left").join(units, "product_id", "left")
        .select("product_id", "product_name", "reviews", "rated", "avg_rating", "low_share",
                F.coalesce("u", F.lit(0)).cast("bigint").alias("units_sold"))
    )


#: Differing tokens that one block of a set may have to allow for; longer sets are cut into more blocks.
MOST_APART = 10


def set_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """(set_id, tokens, odd, signature) such that any two sets ``s`` as similar as ``threshold`` share a signature.

    Sets are compared within classes of like size, where similar ones differ in at
    most ``apart`` tokens.  Each token belongs to one segment of one block by its
    hash.  Some block then has at most ``segments - 2`` differing tokens, so two of
    its segments are equal: every pair of a block's segments is a signature.  ``odd``
    has 64 bits, each flipped by the tokens that fall on it: two sets differ in at
    least as many tokens as in bits.
    """
    width = math.log(1 / threshold) + 1e-9
    own = F.floor(F.log(F.size("s")) / width)
    apart = F.floor(F.exp((F.col("class") + 1) * width) * (1 - threshold) / threshold + 1e-6)
    nothing = F.lit(0).cast("long")
    bits = F.expr("aggregate(hashes, 0L, (all, h) -> all ^ shiftleft(1L, int(shiftrightunsigned(h, 58))))")
    hashed = sets.select("set_id", F.size("s").alias("tokens"), F.transform("s", lambda t: F.xxhash64(t)).alias("hashes"), own.alias("own"))
    classed = hashed.select("set_id", "tokens", "hashes", bits.alias("odd"), F.explode(F.array(F.col("own") - 1, "own")).alias("class"))
    sized = classed.withColumn("apart", apart).withColumn("blocks", F.ceil((F.col("apart") + 1) / (MOST_APART + 1)))
    blocks = sized.withColumn("segments", F.floor(F.col("apart") / F.col("blocks")) + 2).select(
        "set_id", "tokens", "odd", "class", "segments", F.posexplode(F.transform(
            F.sequence(nothing, F.col("blocks") - 1),
            lambda b: F.filter("hashes", lambda h: F.pmod(h, F.col("blocks")) == b))).alias("block", "part"))
    cut = blocks.withColumn("cut", F.transform(F.sequence(nothing, F.col("segments") - 1), lambda i: F.aggregate(
        "part", nothing, lambda all, h: all.bitwiseXOR(F.when(F.pmod(F.shiftrightunsigned(h, 20), F.col("segments")) == i, h).otherwise(nothing)))))
    pairs = F.flatten(F.transform("cut", lambda x, i: F.transform(
        F.slice("cut", i + 2, F.size("cut")), lambda y, j: F.xxhash64("class", "block", i, j, x, y))))
    return cut.select("set_id", "tokens", "odd", F.explode(pairs).alias("signature"))


def similar_token_sets(reviews: DataFrame, threshold: float = 0.8, min_tokens: int = 5) -> tuple[DataFrame, DataFrame]:
    """(set_id, record_id) of each review, and pairs (a, b, jaccard) of distinct token sets
    whose Jaccard similarity is at least ``threshold``.

    Identical sets are grouped first, so repeated texts are hashed once; a set
    is named by its smallest record id.  Shared signatures then propose all pairs
    that can be similar, which are verified with the exact similarity.
    """
    sets = reviews.select("record_id", F.array_sort(F.array_distinct("tokens")).alias("s")).where(
        F.size("s") >= min_tokens
    ).checkpoint()
    groups = sets.groupBy("s").agg(F.min("record_id").alias("set_id")).checkpoint()
    signed = set_signatures(groups, threshold)
    left, right = (signed.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "tokens", "odd")]) for side in "ab")
    apart = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b")))
    alike = apart <= (F.col("tokens_a") + F.col("tokens_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    # Signatures are many more rows than Spark expects of the sets, too many to send to every task.
    candidates = left.join(right.hint("merge"), "signature").where(
        (F.col("set_id_a") < F.col("set_id_b")) & alike).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    sa = groups.select(F.col("set_id").alias("a"), F.col("s").alias("sa"))
    sb = groups.select(F.col("set_id").alias("b"), F.col("s").alias("sb"))
    jac = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    similar_sets = (
        candidates.join(sa, "a").join(sb, "b").select("a", "b", jac.cast("double").alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    return sets.join(groups, "s").select("set_id", "record_id"), similar_sets


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.8, min_tokens: int = 5) -> DataFrame:
    """Pairs of reviews whose distinct-token sets have Jaccard similarity >= ``threshold``."""
    members, similar_sets = similar_token_sets(reviews, threshold, min_tokens)
    ma = members.select(F.col("set_id").alias("a"), F.col("record_id").alias("ra"))
    mb = members.select(F.col("set_id").alias("b"), F.col("record_id").alias("rb"))
    across = similar_sets.join(ma, "a").join(mb, "b").select(
        F.least("ra", "rb").alias("record_id_a"), F.greatest("ra", "rb").alias("record_id_b"), "jaccard"
    )
    within = ma.join(mb, F.col("a") == F.col("b")).where(F.col("ra") < F.col("rb")).select(
        F.col("ra").alias("record_id_a"), F.col("rb").alias("record_id_b"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within)


def review_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of reviews with nearly the same words (Jaccard >= 0.8 on distinct words)."""
    return near_duplicate_pairs(cleaned(spark, base))


def review_near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each review with the smallest record id it reaches over near-duplicate links, and how many reach it.

    One row per review, however often a text was posted.  A review without near
    duplicates, or with too few words to compare, is a group of its own.
    """
    reviews = cleaned(spark, base).select("record_id", "tokens").checkpoint()
    members, similar_sets = similar_token_sets(reviews)
    linked = smallest_reachable(similar_sets.select("a", "b"))
    named = members.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "record_id", F.coalesce("root", "set_id").alias("group_id"))
    grouped = reviews.select("record_id").join(named, "record_id", "left").select(
        "record_id", F.coalesce("group_id", "record_id").alias("group_id")).checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("record_id", "group_id", "group_size")


REVIEW_FACT = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("date_id", T.IntegerType()), T.StructField("order_number", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("customer_id", T.LongType()), T.StructField("rating", T.IntegerType()),
    T.StructField("verified", T.BooleanType()), T.StructField("days_after_order", T.IntegerType()),
])


def review_fact_load(spark: SparkSession, base: str) -> DataFrame:
    """Store and return one row per review with its warehouse keys; keys that their table lacks are NULL.

    A review is ``verified`` if its order was placed by its customer and has a line of its product.
    """
    orders, lines, products, customers = (read_table(spark, base, t) for t in ("customer_orders", "order_lines", "products", "customers"))
    of_order = orders.select("order_number", F.col("customer_id").alias("buyer"), F.col("date").alias("ordered"), F.lit(True).alias("known_order"))
    bought = lines.where("product_id is not null").select("order_number", "product_id").distinct().withColumn("bought", F.lit(True))
    found = review_json_parse(spark, base).select("record_id", "order_number", "product_id", "customer_id", "rating", utc_day("created_at").alias("day"))
    found = found.join(of_order, "order_number", "left").join(bought, ["order_number", "product_id"], "left")
    for table, key in ((products, "product_id"), (customers, "customer_id")):
        known = table.select(F.col("id").alias(f"known_{key}")).where(F.col(f"known_{key}").isNotNull()).distinct()
        found = found.join(known, F.col(key) == F.col(f"known_{key}"), "left")
    fact = found.select(
        "record_id", date_key("day").alias("date_id"), F.when(F.col("known_order"), F.col("order_number")).alias("order_number"),
        F.col("known_product_id").alias("product_id"), F.col("known_customer_id").alias("customer_id"), "rating",
        F.coalesce((F.col("buyer") == F.col("customer_id")) & F.col("bought"), F.lit(False)).alias("verified"),
        F.datediff("day", "ordered").alias("days_after_order"))
    store = TableStore(spark, work_dir(spark, "fact_review"))
    store.replace("fact_review", fact)
    return store.read("fact_review", REVIEW_FACT)
