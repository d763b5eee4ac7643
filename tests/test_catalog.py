"""Catalog typing, strict validation and catalog reports."""

from __future__ import annotations

import datetime as dt

import pytest

from cinesift.plans import catalog as C
from cinesift.sources.tables import CATALOG_SCHEMA

BASE = {c: None for c in CATALOG_SCHEMA.fieldNames()}


def catalog(spark, rows):
    full = [tuple({**BASE, **r}[c] for c in CATALOG_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def good(i, **kw):
    row = {"id": str(i), "adult": "False", "budget": "0", "popularity": "1.5", "release_date": "2001-02-03",
           "vote_count": "14.0", "runtime": "81.0", "revenue": "0.0", "video": "False", "title": f" t{i} "}
    row.update(kw)
    return row


def test_adult_filter_and_types(spark):
    df = catalog(spark, [good(1), good(2, adult="True"), good(3, adult=None), good(4, adult=" - broken"),
                         good(5, video="True", vote_count="7", runtime="NA", tagline="NA"),
                         good(1)])
    rows = sorted(C.clean_catalog(df).collect(), key=lambda r: (r["id"], r["video"]))
    assert [r["id"] for r in rows] == [1, 1, 5]
    five = rows[-1]
    assert five["video"] is True and five["vote_count"] == 7 and five["runtime"] is None
    assert five["tagline"] is None
    assert rows[0]["title"] == " t1 " and rows[0]["release_date"] == dt.date(2001, 2, 3)
    assert rows[0]["popularity"] == 1.5 and rows[0]["budget"] == 0 and rows[0]["video"] is False


def test_strict_failure_names_rows(spark):
    df = catalog(spark, [good(1), good(2, budget=None), good(3, budget="/x.jpg"), good(4, popularity="abc"),
                         good(5, release_date="2001-02-30"), good(6, popularity=None, release_date=None),
                         good(7, adult="True", budget=None)])
    with pytest.raises(C.CatalogValidationError) as err:
        C.clean_catalog(df)
    assert err.value.total == 4
    assert spark.read.parquet(err.value.path).count() == 4
    rejects = sorted((r["row_ref"], r["column"]) for r in C.catalog_rejects(df).collect())
    assert rejects == [("2", "budget"), ("3", "budget"), ("4", "popularity"), ("5", "release_date")]
    assert C.clean_catalog(df, strict=False).count() == 6


def test_excluded_rows_and_profiles(spark):
    df = catalog(spark, [good(1), good(2, adult="True"), good(3, adult="NA"), good(4, adult=" - x"), good(1)])
    reasons = sorted((r["id"], r["reason"]) for r in C.excluded_catalog_rows(df).collect())
    assert reasons == [("2", "adult"), ("3", "missing"), ("4", "malformed")]
    prof = {r["column"]: (r["null_count"], r["row_count"]) for r in C.catalog_null_profile(df).collect()}
    assert prof["adult"] == (1, 5) and prof["homepage"] == (5, 5) and prof["id"] == (0, 5)
    reps = [(r["id"], r["rows"], r["distinct_rows"]) for r in C.catalog_repeated_ids(df).collect()]
    assert reps == [("1", 2, 1)]
