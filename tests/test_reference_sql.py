"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from cinesift import jobs
from cinesift.oracles import reference_sql
from conftest import data_dir

TABLES = ("wiki_records", "film_catalog", "film_ratings", "ratings_delivery")


def canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(canon(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, name):
    want_rel = duck.sql(reference_sql()[name])
    want = rows_of(want_rel.fetchall())
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_rel.columns]
    assert rows_of(df.collect()) == want
