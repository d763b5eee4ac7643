"""Edge vectors for the column functions: money, dates, durations, ids, casts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinesift.functions import casts, dates, durations, ids, money

NBSP = "\u00a0"


def evaluate(spark, fn, values, kind="string", column=False):
    """Apply ``fn`` to a one-column table of ``values``; it receives the column name or Column."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    arg = F.col("v") if column else "v"
    return [r[0] for r in df.orderBy("i").select(fn(arg)).collect()]


MONEY_CASES = [
    ("$21.4 million", 21.4e6),
    ("US$ 2.5 Billion", 2.5e9),
    ("$3 millon", 3e6),
    (f"$7{NBSP}million", 7e6),
    ("$1,234,567", 1234567.0),
    ("$1,000.50", 1000.0),
    ("$1.2–1.5 million", 1.5e6),
    ("$10–$12 million", 12e6),
    ("$20[1] million", 20e6),
    ("$4 million (US) $9 million (world)", 4e6),
    ("$6 million (re-release)", 6e6),
    ("$1,234,567 million", 1234.0),
    ("$1.234", 1.234),
    ("$5 million (1998-99)", None),
    ("$1,234 million", None),
    ("$1.234.567", None),
    ("$500", None),
    ("£3 million", None),
    ("unknown", None),
    (None, None),
]


def test_money_edge_vectors(spark):
    got = evaluate(spark, money.parse_money, [v for v, _ in MONEY_CASES])
    for (text, want), value in zip(MONEY_CASES, got):
        if want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want), text


def test_money_steps(spark):
    assert evaluate(spark, money.collapse_range, ["$1.2–1.5 million", "$10–$12 million",
                                                  "$5 million (1998-99)", "$3 million", "$1-2\n$3-4"]) == [
        "$1.5 million", "$$12 million", "$99)", "$3 million", "$2\n$4"]
    assert evaluate(spark, money.strip_citations, [f"$20[1]{NBSP} million", "$5 [a] [12]x"]) == [
        "$20million", "$5 [a] x"]
    assert evaluate(spark, money.extract_token, ["about $ 2.5 Billion", "$1,234,567 million", "$500",
                                                 "$1,234 million"]) == ["$ 2.5 Billion", "$1,234", None, None]


def test_parse_amount_requires_leading_token(spark):
    assert evaluate(spark, money.parse_amount, ["$3 million", "about $3 million"]) == [3e6, None]


DATE_CASES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    (f"July{NBSP}11,{NBSP}1990 ( 1990-07-11 )", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("March 1994", dt.date(1994, 3, 1)),
    ("14 July 1996", dt.date(1996, 7, 1)),
    ("1999", dt.date(1999, 1, 1)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("1989 (festival) May 18, 1990", dt.date(1989, 1, 1)),
    ("February 30, 1999", None),
    ("TBA", None),
    (None, None),
]


def test_date_edge_vectors(spark):
    got = evaluate(spark, dates.parse_release_date, [v for v, _ in DATE_CASES])
    assert got == [want for _, want in DATE_CASES]


def test_date_token_is_kept_when_invalid(spark):
    assert evaluate(spark, dates.extract_date_token, ["February 30, 1999", "TBA"]) == ["February 30, 1999", None]


DURATION_CASES = [
    ("102 minutes", 102.0), ("1 hour 30 minutes", 90.0), ("1h 5m", 65.0), ("2 hours", 120.0),
    ("1 hour, 30 minutes", 60.0), ("90–95 minutes", 95.0), ("1.5 hours", 300.0),
    ("102 Minutes", 0.0), ("unknown", 0.0), (None, None),
]


def test_duration_edge_vectors(spark):
    got = evaluate(spark, durations.running_minutes, [v for v, _ in DURATION_CASES])
    assert got == [want for _, want in DURATION_CASES]


def test_duration_parts(spark):
    parts = evaluate(spark, durations.duration_parts, ["1h 5m", "1.5 hours", "88 min"])
    assert [tuple(p) for p in parts] == [(1, 5, 0), (5, 0, 0), (0, 0, 88)]


def test_imdb_id(spark):
    got = evaluate(spark, ids.extract_imdb_id, ["https://x/title/tt12345678/", "https://x/title/tt0012345/",
                                               "https://x/title/", "https://x/title/TT1234567/", None])
    assert got == ["tt1234567", "tt0012345", None, None, None]


def test_catalog_casts(spark):
    assert evaluate(spark, casts.null_tokens, ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "#N/A", "x", None]) \
        == [None] * 8 + ["x", None]
    assert evaluate(spark, casts.to_long_strict, ["12", " 7 ", "12.0", "abc", "1988-09-08", None]) == [
        12, 7, None, None, None, None]
    assert evaluate(spark, casts.to_double_lenient, ["81.0", "1e3", "12d", "x", None, "-Infinity"]) \
        == [81.0, 1000.0, None, None, None, float("-inf")]
    assert evaluate(spark, casts.to_whole_long, ["14.0", "14", "14.5", "x"]) == [14, 14, None, None]
    assert evaluate(spark, casts.to_iso_date, ["2017-01-05", "2017-1-5", "2017-02-30", None]) == [
        dt.date(2017, 1, 5), None, None, None]
    assert evaluate(spark, casts.flag_true, ["True", "False", "true", None]) == [True, False, False, False]


def test_epoch_to_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = evaluate(spark, casts.epoch_to_timestamp_ntz, [0, 789652800], kind="bigint", column=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(1995, 1, 9, 12, 0)]
