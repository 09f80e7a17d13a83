"""Parsing, validating, de-duplicating and cleaning the raw JSON review feed.

Payloads are parsed with an explicit schema by Spark's JSON reader (no
schema inference, no Python per row).  A record is valid when its payload is
a JSON object with an integer ``review_id``; invalid rows go to a quarantine
with the reason.  A record delivered again later counts once: per
``record_id`` the valid row received first (then the smallest payload) wins,
chosen with a ``min`` over a struct, which Spark pre-aggregates on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kolam.functions.text import clean_text, remove_stopwords, tokenize

# Fields read from a review payload; anything else is ignored.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("meta", T.StructType([
        T.StructField("device", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ])),
])

PARSED_COLUMNS = ["record_id", "received_at", "order_number", "product_id", "customer_id", "rating",
                  "text", "created_at", "lang", "device", "tags"]
CLEAN_COLUMNS = ["record_id", "product_id", "customer_id", "rating", "text", "clean", "tokens", "content_tokens"]


def payload_reason(payload: Column) -> Column:
    """Why a payload cannot be used, or NULL when it is a usable review object.

    Well-formedness is checked strictly by parsing the payload as the one value of
    an object and as the one element of a list (trailing text breaks the object,
    and a second value or a stray bracket the list); a well-formed payload
    whose first non-blank character is ``{`` is an object.
    """
    trimmed = F.trim(payload)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "v string")
    alone = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>")) == 1
    is_null = payload.rlike(r"^\s*null\s*$")
    well_formed = is_null | (wrapped.getField("v").isNotNull() & F.coalesce(alone, F.lit(False)))
    is_object = well_formed & payload.rlike(r"^\s*\{")
    review_id = F.from_json(payload, "review_id bigint").getField("review_id")
    return (
        F.when(payload.isNull() | (trimmed == "") | ~well_formed, F.lit("malformed"))
        .when(~is_object, F.lit("not_object"))
        .when(review_id.isNull(), F.lit("missing_id"))
    )


def rating_value(raw: Column) -> Column:
    """An integer rating 1-5 from a JSON number or numeric string, else NULL."""
    plain = F.regexp_extract(raw, r"^\s*([+-]?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?)\s*$", 1)
    num = plain.try_cast("double")
    return F.when((num >= 1) & (num <= 5) & (num == F.floor(num)), num.cast("int"))


def payload_time(raw: Column) -> Column:
    """An instant from 'YYYY-MM-DDTHH:MM:SSZ' or 'DD/MM/YYYY HH:MM' (UTC), else NULL."""
    iso = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    local = F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit("dd/MM/yyyy HH:mm Z"))
    return F.coalesce(iso, local)


def classify_records(records: DataFrame) -> DataFrame:
    """Every raw record with its quarantine ``reason`` (NULL when valid)."""
    return records.select("record_id", "payload", "received_at", payload_reason(F.col("payload")).alias("reason"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid rows, each kept with its reason (repeats included)."""
    return classified.where(F.col("reason").isNotNull()).select("record_id", "payload", "received_at", "reason")


def parsed_reviews(classified: DataFrame) -> DataFrame:
    """One typed row per valid record id (first received valid row wins).

    Payloads are parsed after the choice, so each text is shuffled once.
    """
    valid = classified.where(F.col("reason").isNull() & F.col("record_id").isNotNull())
    first = valid.groupBy("record_id").agg(F.min(F.struct("received_at", "payload")).alias("w"))
    return typed_reviews(first.select("record_id", "w.received_at", "w.payload"))


def typed_reviews(records: DataFrame) -> DataFrame:
    """The fields of valid records, a row for each."""
    parsed = records.select("record_id", "received_at", F.from_json("payload", PAYLOAD_SCHEMA).alias("j"))
    j = F.col("j")
    return parsed.select(
        "record_id",
        "received_at",
        j.order_number.alias("order_number"),
        j.product_id.alias("product_id"),
        j.customer_id.alias("customer_id"),
        rating_value(j.rating).alias("rating"),
        j.text.alias("text"),
        payload_time(j.created_at).alias("created_at"),
        j.lang.alias("lang"),
        j.meta.device.alias("device"),
        j.meta.tags.alias("tags"),
    )


def with_clean_text(reviews: DataFrame) -> DataFrame:
    """Add ``clean``, ``tokens`` and ``content_tokens`` computed from ``text``."""
    return (
        reviews.withColumn("clean", clean_text("text"))
        .withColumn("tokens", tokenize("clean"))
        .withColumn("content_tokens", remove_stopwords("tokens"))
    )


def clean_reviews(records: DataFrame) -> DataFrame:
    """Raw records to cleaned reviews: validate, keep one row per record, clean text."""
    return with_clean_text(parsed_reviews(classify_records(records))).select(*CLEAN_COLUMNS)


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space; [] for fewer than two tokens."""
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.concat_ws(" ", a, b)),
    ).otherwise(F.array().cast("array<string>"))
