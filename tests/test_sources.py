"""File readers: JSON array and JSON Lines scrapes, catalog and ratings CSV, as round trips."""

from __future__ import annotations

import csv
import json
import os

import pytest

from cinesift.sources import tables
from cinesift.sources.tables import CATALOG_SCHEMA


def test_json_array_keeps_order_and_values(spark, scratch):
    records = [{"title": "A", "Budget": "$1 million"}, {"title": "B", "Starring": ["x", "y"]}, {"title": None}]
    path = os.path.join(scratch, "pages.json")
    with open(path, "w") as fh:
        json.dump(records, fh)
    rows = sorted(tables.scan_json_array(spark, path).collect())
    assert [r["src_pos"] for r in rows] == [0, 1, 2]
    assert [json.loads(r["record"]) for r in rows] == records


def test_json_lines_positions_are_dense_over_files(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    texts = [json.dumps({"title": f"t{i}"}) for i in range(25)]
    for part, chunk in enumerate((texts[:10], texts[10:11], texts[11:])):
        with open(os.path.join(folder, f"part-{part}.jsonl"), "w") as fh:
            fh.write("\n".join(chunk) + "\n")
    rows = sorted(tables.scan_json_lines(spark, folder).collect())
    assert [r["src_pos"] for r in rows] == list(range(25))
    assert [r["record"] for r in rows] == texts


def test_catalog_csv_with_multiline_quoted_overviews(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    names = CATALOG_SCHEMA.fieldNames()
    # made-up catalog rows: an overview spanning lines and holding doubled quotes
    rows = [dict.fromkeys(names, "") for _ in range(2)]
    rows[0].update(id="1", adult="False", overview='A "quoted"\nsecond line', title="One")
    rows[1].update(id="2", adult="True", overview="plain", title="Two")
    with open(path, "w", newline="") as fh:
        writer = csv.DictWriter(fh, fieldnames=names, quoting=csv.QUOTE_MINIMAL)
        writer.writeheader()
        writer.writerows(rows)
    got = sorted(tables.scan_catalog_csv(spark, path).collect(), key=lambda r: r["id"])
    assert [r["overview"] for r in got] == ['A "quoted"\nsecond line', "plain"]
    assert [r["title"] for r in got] == ["One", "Two"]


def test_ratings_csv_schema(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,10,4.5,789652800\n,11,,789652801\n")
    rows = tables.scan_ratings_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4.5, 789652800), (None, 11, None, 789652801)]


def test_csv_columns_go_by_their_names(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("movieId,timestamp,userId,rating\n10,789652800,1,4.5\n11,789652801,x7,3\n")
    assert [tuple(r) for r in tables.scan_ratings_csv(spark, path).collect()] == [(1, 10, 4.5, 789652800), (None, 11, 3.0, 789652801)]
    with open(path, "w") as fh:
        fh.write("movieId,timestamp,rating\n10,789652800,4.5\n")
    with pytest.raises(ValueError, match="userId"):
        tables.scan_ratings_csv(spark, path)


def test_json_array_positions_go_on_over_files(spark, scratch):
    for name, titles in (("a", ["x", "y"]), ("b", []), ("c", ["z"])):
        with open(os.path.join(scratch, f"{name}.json"), "w") as fh:
            json.dump([{"title": t} for t in titles], fh)
    rows = sorted(tables.scan_json_array(spark, scratch).collect())
    assert [(r["src_pos"], json.loads(r["record"])["title"]) for r in rows] == [(0, "x"), (1, "y"), (2, "z")]
