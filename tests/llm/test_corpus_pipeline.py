"""Which documents get through the corpus pipeline, on a small planted corpus made up for the test."""

from __future__ import annotations

import random

import plain_versions as plain
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, root long"  # the last clashes with a column of the links
DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]


def prose(words: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=words))


@pytest.fixture()
def folder(spark, scratch):
    item = prose(60)
    good = [(i, prose(DRAW.randint(700, 900)), "en", f"s{i % 2}", None) for i in range(80)]
    near = good[7][1] + " " + good[7][1].split()[0]
    assert (plain.simhash(good[7][1]) ^ plain.simhash(near)).bit_count() <= 3
    planted = [
        (100, good[5][1], "en", "s1", 1), (101, good[5][1], "en", "s0", None), (102, near, "en", "s1", None),
        (103, f"{prose(400)} {item} {prose(400)}", "en", "s1", None),  # holds a benchmark passage
        (104, "far too short", "en", "s0", None), (105, None, "en", "s0", None), (106, "again and again " * 250, None, None, None),
    ]
    spark.createDataFrame(good + planted, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_bad_documents_go_at_their_stage_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, clean = docs.columns, set(range(80))
    left = {"quality rules": clean | {100, 101, 102, 103}, "near-duplicate removal": clean | {103}, "benchmark decontamination": clean}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        ids = [r["doc_id"] for r in docs.collect()]
        assert sorted(ids) == sorted(left[name]), name


def test_the_whole_pipeline_writes_tokens_of_kept_documents_only(spark, folder):
    index = corpus_pipeline.run(spark, folder).collect()
    assert index and {r["doc_id"] for r in index} <= set(range(80))
    place = 0
    for row in sorted(index, key=lambda r: r["start"]):
        assert row["start"] == place
        place += row["n_tokens"]


def test_an_empty_table_gives_an_empty_index(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
