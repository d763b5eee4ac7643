"""Scraped-record parsing and per-record operators on small hand-made records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cinesift.plans import wiki as W
from cinesift.sources.records import object_records, quarantined_records


def records(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "src_pos bigint, record string")


def test_quarantine_rejects_everything_but_one_object(spark):
    texts = ['{"a": "x"}', '  {"a": "x"}\n', '{"a": "x"} junk', '{"a": "x"}{"b": 1}', '{"a": "x"}}',
             '{"a": "x"', '["a"]', '"str"', '{}', '{"a": "}{"}', '{"a": "x", "a": "y"}', "5"]
    bad = sorted(r["src_pos"] for r in quarantined_records(records(spark, texts)).collect())
    assert bad == [2, 3, 4, 5, 6, 7, 11]
    good = {r["src_pos"]: r["rec"] for r in object_records(records(spark, texts)).collect()}
    assert sorted(good) == [0, 1, 8, 9, 10]


def test_duplicate_key_keeps_last_value(spark):
    rows = W.wiki_key_values(records(spark, ['{"a": "x", "a": "y"}'])).collect()
    assert [(r["key"], r["value"]) for r in rows] == [("a", ["y"])]


def test_key_values_encoding(spark):
    rec = {"s": "x", "l": ["p", "q"], "n": None, "num": 5, "mixed": [1, "z"], "empty": [], "Release Date": "a",
           "Release date": "b", "Productioncompany ": "c"}
    rows = {r["key"]: (r["is_list"], r["value"])
            for r in W.wiki_key_values(records(spark, [json.dumps(rec)])).collect()}
    assert rows == {"s": (False, ["x"]), "l": (True, ["p", "q"]), "n": (False, None), "num": (False, ["5"]),
                    "mixed": (True, ['[1,"z"]']), "empty": (True, []), "Release Date": (False, ["a"]),
                    "Release date": (False, ["b"]), "Productioncompany ": (False, ["c"])}


def test_film_filter_uses_presence(spark):
    texts = [json.dumps(r) for r in [
        {"Director": "a", "imdb_link": "l"},
        {"Directed by": "a", "imdb_link": None},
        {"Director": "a", "imdb_link": "l", "No. of episodes": None},
        {"imdb_link": "l"},
        {"Director": "a"},
    ]] + ["not json"]
    kept = sorted(r["src_pos"] for r in W.filter_film_records(records(spark, texts)).collect())
    assert kept == [0, 1]
    reasons = {r["src_pos"]: r["reason"] for r in W.excluded_wiki_records(records(spark, texts)).collect()}
    assert reasons == {2: "series", 3: "no_director", 4: "no_link", 5: "not_object"}


def test_synonym_priority_and_collisions(spark):
    rec = {"Written by": "A", "Screenplay by": "B", "Writer(s)": "C", "Released": "R1", "Release Date": "R2",
           "Original release": "R3", "Country of origin": None, "Country": "X", "French": "F", "Other": "o"}
    rows = {r["key"]: r["value"] for r in W.normalize_records(records(spark, [json.dumps(rec)])).collect()}
    assert rows == {"Writer(s)": ["A"], "Release date": ["R1"], "Country": None, "Other": ["o"]}
    coll = {r["target"]: (r["present_keys"], r["kept_key"])
            for r in W.synonym_collisions(records(spark, [json.dumps(rec)])).collect()}
    assert coll == {"Writer(s)": (["Written by", "Screenplay by", "Writer(s)"], "Written by"),
                    "Release date": (["Released", "Release Date", "Original release"], "Released"),
                    "Country": (["Country of origin", "Country"], "Country of origin")}


def test_alt_titles(spark):
    texts = [json.dumps({"French": "Le x", "Japanese": ["a", "b"], "Hangul": None, "title": "t"}),
             json.dumps({"title": "t"})]
    rows = W.collect_alt_titles(records(spark, texts)).collect()
    assert [(r["src_pos"], r["alt_titles"]) for r in rows] == [
        (0, {"French": ["Le x"], "Japanese": ["a", "b"], "Hangul": None})]


def test_flatten_values(spark):
    texts = [json.dumps({"a": ["x", "y"], "b": "s ", "c": None, "d": [], "e": 1.5})]
    rows = {r["key"]: r["text"] for r in W.flatten_list_values(records(spark, texts)).collect()}
    assert rows == {"a": "x y", "b": "s ", "d": "", "e": "1.5"}


def test_keep_first_and_null_ids(spark):
    texts = [json.dumps({"Director": "d", "imdb_link": link, "title": str(i)})
             for i, link in enumerate(["/tt0000001/", "/tt0000001/", "none", None])]
    rows = sorted((r["imdb_id"] or "", r["src_pos"], r["copies"])
                  for r in W.dedup_wiki_keep_first(records(spark, texts)).collect())
    assert rows == [("", 2, 2), ("tt0000001", 0, 2)]


def test_sparse_columns_are_nulled(spark):
    base = {"Director": "d", "imdb_link": "/tt{:07d}/", "Budget": "$1 million"}
    texts = []
    for i in range(10):
        rec = dict(base, imdb_link=f"/tt{i:07d}/")
        if i == 0:
            rec["Based on"] = "novel"        # 9 of 10 missing: pruned
        if i < 2:
            rec["Starring"] = ["a"]          # 8 of 10 missing: kept
        texts.append(json.dumps(rec))
    rows = W.clean_wiki_movies(records(spark, texts)).collect()
    assert all(r["based_on"] is None for r in rows)
    assert sum(r["starring"] is not None for r in rows) == 2
    assert all(r["budget"] == 1e6 for r in rows)


def test_wiki_null_profile_counts_json_null_as_missing(spark):
    texts = [json.dumps({"Director": "d", "imdb_link": "/tt0000001/", "Budget": None, "French": "f"}),
             json.dumps({"Director": "d", "imdb_link": "/tt0000002/", "Budget": "$1"})]
    prof = {r["key"]: (r["null_count"], r["row_count"])
            for r in W.wiki_null_profile(records(spark, texts)).collect()}
    assert prof["Budget"] == (1, 2)
    assert prof["alt_titles"] == (1, 2)
    assert prof["Director"] == (0, 2)
    kept = {r["key"] for r in W.prune_sparse_keys(W.wiki_null_profile(records(spark, texts))).collect()}
    assert "Budget" in kept


def test_no_python_udf_in_clean_wiki_plan(spark):
    texts = [json.dumps({"Director": "d", "imdb_link": "/tt0000001/", "Budget": "$1 million"})]
    typed = W.wiki_typed(records(spark, texts))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert typed.where(F.col("budget") == 1e6).count() == 1


def test_null_profile_of_a_record_with_its_own_alt_titles_key(spark):
    # made up: the key that alternate titles are gathered under is already there
    text = json.dumps({"Directed by": "A", "imdb_link": "tt0000001", "alt_titles": "x", "French": "y", "title": "T"})
    rows = {r["key"]: r["null_count"] for r in W.wiki_null_profile(spark.createDataFrame([(0, text)], "src_pos long, record string")).collect()}
    assert rows["alt_titles"] == 0 and rows["title"] == 0
