"""The command-line entry: lists jobs and writes one job's result to a new folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from cinesift.__main__ import job_names, main
from conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "movies_with_ratings" in listed and "full_refresh_movie_data" in listed


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = os.path.join(scratch, "top")
    assert main(["most_rated_films", data_dir("sf0.01"), "--output", out]) == 0
    assert pq.read_table(out).num_rows == 20
