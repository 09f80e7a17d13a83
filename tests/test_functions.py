"""Date and text rules."""

import datetime as dt

from pyspark.sql import functions as F

from kolam.functions import dates, text
from kolam.operators import dimensions, reviews as rv


def test_calendar_years(spark):
    for year, days, weekend in ((1998, 365, 104), (2000, 366, 106), (2022, 365, 105)):
        cal = dates.calendar(spark, dt.date(year, 1, 1), dt.date(year, 12, 31))
        row = cal.agg(F.count("*").alias("n"), F.sum(F.col("is_weekend").cast("int")).alias("w")).first()
        assert (row.n, row.w) == (days, weekend)


def test_partial_year_is_completed(spark):
    january = dates.calendar(spark, dt.date(1998, 1, 1), dt.date(1998, 1, 31))
    assert dimensions.load_calendar(spark, january, "1998-06-30").count() == 365


def test_date_key_and_lag(spark):
    df = spark.createDataFrame([(dt.date(2022, 2, 1), dt.date(2022, 1, 30)), (None, dt.date(2022, 1, 1))], "a date, b date")
    rows = df.select(dates.date_key("a").alias("k"), dates.lag_days_or_zero("a", "b").alias("l")).collect()
    assert [(r.k, r.l) for r in rows] == [(20220201, -2), (None, 0)]


def test_clean_text_laws(spark):
    # Made-up review texts for the test.
    samples = ["  Udang   BAGUS!!  ", "Édition—spéciale\tOK", "", None, "!!!", "a,b;;c"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    out = df.select(text.clean_text("t").alias("c")).collect()
    cleaned = [r.c for r in out]
    assert cleaned == ["udang bagus", "édition spéciale ok", "", None, "", "a b c"]
    again = spark.createDataFrame([(c,) for c in cleaned], "t string").select(text.clean_text("t").alias("c"))
    assert [r.c for r in again.collect()] == cleaned


def test_tokens_and_stopwords(spark):
    df = spark.createDataFrame([("the pakan is good and the pakan yang murah",), ("",), (None,)], "c string")
    out = df.select(text.tokenize("c").alias("t")).select("t", text.remove_stopwords("t").alias("s")).collect()
    assert out[0].s == ["pakan", "good", "pakan", "murah"]
    assert out[1].t == [] and out[1].s == []
    assert out[2].t is None and out[2].s is None


def test_payload_reasons(spark):
    # Made-up review payloads for the test, including broken ones.
    payloads = ['{"review_id": 1, "rating": "4", "text": "ok"}', '{"review_id": 2, "text": "cut', "[]", "null",
                '"abc"', "{}", "", '{"review_id": "3"}', '{"review_id": 4}  trailing']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    reasons = [r.r for r in df.orderBy("i").select(rv.payload_reason(F.col("payload")).alias("r")).collect()]
    assert reasons == [None, "malformed", "not_object", "not_object", "not_object", "missing_id", "malformed",
                       "missing_id", "malformed"]


def test_rating_and_time_parsing(spark):
    df = spark.createDataFrame([("5", "2024-01-02T03:04:05Z"), ("4.0", "02/01/2024 03:04"), ("7", "bad"),
                                (None, None), ("x", "2024-13-01T00:00:00Z")], "r string, t string")
    out = df.select(rv.rating_value(F.col("r")).alias("r"), F.unix_micros(rv.payload_time(F.col("t"))).alias("t")).collect()
    expected_t = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert out[0].r == 5 and out[0].t == expected_t
    assert out[1].r == 4 and out[1].t == expected_t - 5_000_000
    assert [r.r for r in out[2:]] == [None, None, None] and [r.t for r in out[2:]] == [None, None, None]


def test_day_arithmetic_ignores_session_time_zone(spark):
    # 2024-03-10 is a daylight-saving switch in the America/Los_Angeles zone.
    day = dt.date(2024, 3, 10)
    just_over = dt.datetime(2024, 3, 11, 0, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(day, just_over)], "d date, t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(dates.recorded_after("d", "t").alias("late"), dates.days_since_day_start("d", "t").alias("n"),
                        dates.utc_day("t").alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.late, row.n, row.u) == (True, 1, dt.date(2024, 3, 11))


def test_payloads_with_stray_ends_and_odd_ratings(spark):
    # Made-up review payloads for the test, deliberately broken.
    cases = {'{"review_id":9}}': "malformed", '{"review_id":1},"x":2': "malformed", "null\n": "not_object", '{"review_id":1}, {"review_id":2}': "malformed",
             ' {"review_id": 3}\n': None, "[1, 2]": "not_object", '"a"': "not_object", "": "malformed"}
    df = spark.createDataFrame([(p,) for p in cases], "payload string")
    assert {r.payload: r.r for r in df.select("payload", rv.payload_reason(F.col("payload")).alias("r")).collect()} == cases
    ratings = {"4d": None, "0x1p1": None, "4": 4, " 5 ": 5, "3.0": 3, "3.5": None, "6": None, "2e0": 2, "": None}
    df = spark.createDataFrame([(r,) for r in ratings], "raw string")
    assert {r.raw: r.v for r in df.select("raw", rv.rating_value(F.col("raw")).alias("v")).collect()} == ratings
