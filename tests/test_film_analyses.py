"""Jobs on ratings in time, scores, similar films, people, titles, reports and history, against plain versions.

All films, people and ratings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinesift import jobs
from cinesift.operators.solvers import NotConverged, kept_by, solve_symmetric
from cinesift.plans import activity as A
from cinesift.plans import history as H
from cinesift.plans import movies as M
from cinesift.plans import people as P
from cinesift.plans import reports as RP
from cinesift.plans import scores as SC
from cinesift.sources import tables
from cinesift.streaming import ratings as S
from conftest import data_dir

DAY = 86_400


def random_ratings(rng, rows=3000, users=60, films=40, start=1_000_000_000, days=500):
    """One user has a third of the rows and one film another third; some rows repeat or lack a value."""
    out = []
    for i in range(rows):
        user = 1 if i % 3 == 0 else rng.randint(1, users)
        film = 1 if i % 3 == 1 else rng.randint(1, films)
        out.append((user if rng.random() > 0.02 else None, film, rng.randint(1, 10) / 2 if rng.random() > 0.02 else None,
                    start + rng.randint(0, days * DAY)))
    return out + out[:50]


@pytest.fixture(scope="module")
def rows():
    return random_ratings(random.Random(3))


@pytest.fixture(scope="module")
def ratings(spark, rows):
    return spark.createDataFrame(rows, tables.RATINGS_SCHEMA)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("frequent", [0.01, 0.2, 2])
def test_sessions_match_a_row_by_row_search(rows, ratings, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    users = defaultdict(list)
    for user, film, stars, when in rows:
        if user is not None:
            users[user].append((when, film, stars))
    want = {}
    for user, given in users.items():
        given.sort(key=lambda r: r[0])
        starts = [i for i, r in enumerate(given) if i == 0 or r[0] - given[i - 1][0] > DAY]
        for first, end in zip(starts, [*starts[1:], len(given)], strict=True):
            part = given[first:end]
            stars = [s for *_, s in part if s is not None]
            want[user, part[0][0]] = (part[-1][0], len(part), len({f for _, f, _ in part}), pytest.approx(sum(stars) / len(stars)) if stars else None)
    found = A.rating_sessions(ratings).collect()
    assert {(r["userId"], r["started"]): tuple(r)[2:] for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("frequent", [0.01, 0.2, 2])
def test_standing_counts_all_earlier_ratings(rows, ratings, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)

    def before(place, row):
        if row[place] is None:
            return None, None
        stars = [r[2] for r in rows if r[place] == row[place] and r[2] is not None and r[3] < row[3]]
        return len(stars), round(sum(stars) / len(stars), 6) if stars else None
    want = Counter((*r, *before(1, r), *before(0, r)) for r in rows)
    got = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in A.film_standing_at_rating(ratings).collect())
    assert got == want


def test_ratings_of_ordinary_users_and_films_move_once(ratings, monkeypatch):
    monkeypatch.setattr(A, "FREQUENT", 2)
    assert plan_of(A.rating_sessions(ratings)).count("Exchange hashpartitioning") == 1
    assert plan_of(A.film_standing_at_rating(ratings)).count("Exchange hashpartitioning") == 2


def plain_bursts(weeks):
    """Bursts of one film from {week: ratings}, week by week."""
    found, week = [], min(weeks) + 8
    while week <= max(weeks):
        norm = sum(weeks.get(w, 0) for w in range(week - 8, week)) / 8
        if weeks.get(week, 0) >= 5 and weeks[week] > 3 * norm:
            end = week
            while weeks.get(end + 1, 0) > 3 * norm:
                end += 1
            counts = [weeks[w] for w in range(week, end + 1)]
            found.append((week, end, sum(counts), max(counts), norm))
            week = end
        week += 1
    return found


def test_bursts_match_a_week_by_week_search():
    rng = random.Random(4)
    for _ in range(300):
        weeks = {w: rng.choice([1, 1, 2, 3, 5, 9, 20, 60]) for w in rng.sample(range(-20, 40), rng.randint(1, 40))}
        items = list(weeks.items())
        rng.shuffle(items)
        found = A.find_bursts(np.array([w for w, _ in items]), np.array([n for _, n in items]))
        assert found == plain_bursts(weeks)


def test_bursts_of_films_start_on_mondays(spark, rows, ratings):
    weekly = defaultdict(Counter)
    for _, film, stars, when in rows:
        if stars is not None:
            day = dt.datetime.fromtimestamp(when, dt.timezone.utc).date()
            weekly[film][(day - dt.timedelta(days=day.weekday())).toordinal() // 7] += 1
    want = {(film, dt.date.fromordinal(w * 7 + 1), dt.date.fromordinal(e * 7 + 1), *rest)
            for film, weeks in weekly.items() for w, e, *rest in plain_bursts(weeks)}
    got = {tuple(r) for r in A.film_rating_bursts(ratings).collect()}
    assert got == want and got


def test_fair_scores_solve_the_least_squares_problem(spark, rows, ratings):
    counted = [r for r in rows if r[0] is not None and r[2] is not None]
    users, films = (sorted({r[i] for r in counted}) for i in (0, 1))
    mean = sum(r[2] for r in counted) / len(counted)
    design = np.zeros((len(counted), len(films) + len(users)))
    for i, r in enumerate(counted):
        design[i, films.index(r[1])] = design[i, len(films) + users.index(r[0])] = 1
    effects = np.linalg.solve(design.T @ design + 10 * np.eye(design.shape[1]), design.T @ np.array([r[2] - mean for r in counted]))
    got = {r["movieId"]: (r["ratings"], r["score"]) for r in SC.fair_film_scores(ratings).collect()}
    counts = Counter(r[1] for r in counted)
    assert {f: n for f, (n, _) in got.items()} == counts
    for film, effect in zip(films, effects, strict=False):
        assert got[film][1] == pytest.approx(mean + effect, abs=2e-4)


def test_solver_reports_equations_that_it_cannot_solve(spark):
    system = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 4.0)], "id long, b double, diagonal double")
    solved = solve_symmetric(system, lambda v: v.join(system, "id").selectExpr("id", "diagonal * value AS value"), 1e-9)
    assert {tuple(r) for r in solved.collect()} == {(1, 1.0), (2, 0.5)}
    with pytest.raises(NotConverged):
        solve_symmetric(system, lambda v: v.join(system, "id").selectExpr("id", "diagonal * value + 0.1 * id AS value"), 1e-9, max_steps=1)


def test_solver_stops_by_each_entry_s_scale(spark):
    system = spark.createDataFrame([(i, float(i), 2.0, 10.0 ** i) for i in range(6)], "id long, b double, diagonal double, scale double")
    steps = []

    def multiply(values):
        steps.append(1)
        return values.selectExpr("id", "(2 + id) * value AS value")
    solve_symmetric(system, multiply, 1e-3)
    scaled = len(steps)
    found = {r["id"]: r["x"] for r in solve_symmetric(system.drop("scale"), multiply, 1e-3).collect()}
    assert scaled < len(steps) - scaled
    assert found == pytest.approx({i: i / (2 + i) for i in range(6)}, abs=1e-3)


def test_kept_links_stay_where_they_are(spark):
    links = kept_by(spark.range(1000).selectExpr("id % 50 AS film", "id AS person"), "film")
    values = spark.range(50).selectExpr("id AS film", "1D AS value").hint("merge")
    try:
        sums = links.join(values, "film").groupBy("film").agg(F.sum("value"))
        # one moves the values, one the links before they were kept
        assert plan_of(sums).count("Exchange hashpartitioning") == 2
    finally:
        links.unpersist()


def test_people_scores_are_those_of_the_walk(spark):
    rng = random.Random(5)
    films = [(i, [rng.choice([f"p{k}" for k in range(30)]) for _ in range(rng.randint(0, 6))]) for i in range(40)]
    films += [(100, ["alone"]), (101, [" p1 ", "p1", "", None]), (102, None)]
    frame = spark.createDataFrame([(i, names, None) for i, names in films], "src_pos long, director array<string>, producers array<string>")
    for c in P.CREDITS[2:]:
        frame = frame.withColumn(c, frame["producers"])
    crews = [{n.strip() for n in names or [] if n and n.strip()} for _, names in films]
    people = sorted(set().union(*crews))
    shared = np.array([[sum(a != b and a in crew and b in crew for crew in crews) for b in people] for a in people], dtype=float)
    links = shared.sum(axis=1)
    score = np.full(len(people), 1 / len(people))
    for _ in range(300):
        followed = np.where(links > 0, score / np.maximum(links, 1), 0) @ shared
        score = 0.85 * followed + (1 - 0.85 * score[links > 0].sum()) / len(people)
    got = {r["person"]: (r["films"], r["score"]) for r in P.film_people_ranking(frame).collect()}
    assert {p: n for p, (n, _) in got.items()} == {p: sum(p in crew for crew in crews) for p in people}
    assert [got[p][1] for p in people] == pytest.approx(score.tolist(), rel=1e-3)


def test_people_are_numbers_in_the_steps(spark, monkeypatch):
    types = []

    def solve(system, *args, **kwargs):
        types.append(dict(system.dtypes)["id"])
        return solve_symmetric(system, *args, **kwargs)
    monkeypatch.setattr(P, "solve_symmetric", solve)
    frame = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "c"])], "src_pos long, director array<string>")
    for c in P.CREDITS[1:]:
        frame = frame.withColumn(c, F.lit(None).cast("array<string>"))
    assert P.film_people_ranking(frame).count() == 3 and types == ["bigint"]


def true_similarities(rows):
    likers = defaultdict(set)
    for user, film, stars, _ in rows:
        if user is not None and stars is not None and stars >= 4:
            likers[film].add(user)
    return {a: {b: len(likers[a] & likers[b]) / (len(likers[a]) * len(likers[b])) ** 0.5
                for b in likers if b != a and likers[a] & likers[b]} for a in likers}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_market_totals_count_each_film_once(spark):
    both, one = "[{'name': 'Chad'}, {'name': 'Peru'}]", "[{'name': 'Peru'}]"
    films = [(1, both, "en", dt.date(1994, 1, 1), 5.0, 2, 1), (1, one, "fr", dt.date(1994, 1, 1), 7.0, 2, 1),
             (2, "nan", None, None, None, 0, 4), (3, one, "en", dt.date(2001, 1, 1), None, 1, 0)]
    frame = spark.createDataFrame(films, "kaggle_id long, production_countries string, original_language string, release_date date,"
                                         " revenue double, rating_0_5 long, rating_4_0 long")
    names = {both: ["Chad", "Peru"], one: ["Peru"], "nan": [None]}
    members = defaultdict(dict)
    for film, text, language, released, _, low, high in films:
        for country in names[text]:
            full = (country, language, released and released.year // 10 * 10)
            for hidden in range(8):
                flags = tuple(bool(hidden >> i & 1) for i in range(3))
                members[(*(None if h else v for v, h in zip(full, flags, strict=True)), *flags)][film] = low + high
    revenue = {1: 7.0, 2: None, 3: None}
    want = {(*key, len(found), sum(found.values()), sum(known) if (known := [revenue[f] for f in found if revenue[f] is not None]) else None)
            for key, found in members.items()}
    got = [tuple(r) for r in RP.film_market_totals(frame).collect()]
    assert set(got) == want and len(got) == len(want)


def test_completeness_of_each_field(spark):
    day = dt.date
    wiki = spark.createDataFrame(
        [(1, "tt1", " The Door", day(1990, 1, 1), 100.4, 0.0, 110.0, [], ["A"]), (2, "tt2", None, day(1990, 1, 1), 90.0, 5.0, None, ["x"], None),
         (3, "tt3", "x", day(2000, 1, 1), None, None, None, None, None)],
        "src_pos long, imdb_id string, title string, release_date date, running_time double, budget double, box_office double,"
        " language array<string>, production_companies array<string>")
    catalog = spark.createDataFrame(
        [(7, "tt1", "the door\t", day(1990, 12, 1), 111.0, 3.0, 100.0, "[]", " "), (7, "tt1", "Door", day(1991, 1, 1), 112.0, 3.0, 99.0, "[{}]", "[]"),
         (8, "tt2", "b", None, 0.0, 0.0, 0.0, None, "c"), (9, "tt3", "x", day(1950, 1, 1), 1.0, 1.0, 1.0, "x", "x")],
        "id long, imdb_id string, title string, release_date date, runtime double, budget double, revenue double, spoken_languages string,"
        " production_companies string")
    got = {r["field"]: tuple(r)[1:] for r in RP.source_completeness(M.CleanInputs(wiki, wiki, [], catalog)).collect()}
    assert got == {"title": (2, 0, 1, 0, 1), "release_date": (2, 1, 0, 0, 1), "runtime": (2, 1, 0, 0, 1), "budget": (0, 1, 2, 0, 0),
                   "revenue": (2, 0, 0, 1, 1), "language": (0, 1, 1, 1, None), "production_companies": (0, 2, 1, 0, None)}


def test_training_set_counts_weeks_from_release(spark):
    released = {1: dt.date(2001, 1, 1), 2: dt.date(2002, 6, 1), 3: dt.date(1999, 12, 31), 4: dt.date(2002, 9, 1), 5: None, 6: dt.date(2001, 1, 2)}
    first, last = dt.date(2000, 1, 1), dt.date(2002, 11, 1)
    epoch = dt.date(1970, 1, 1)
    films = [(i, d, b) for i, d in released.items() for b in (None, 0.0, 10.0 * i)] + [(1, dt.date(2003, 1, 1), 3.0)]
    rng = random.Random(8)
    rows = [(1, 99, 1.0, (d - epoch).days * DAY) for d in (first, last)]
    rows += [(u, rng.randint(1, 5), rng.choice([None, 1.0, 4.5]), (first - epoch).days * DAY + rng.randint(0, 1035 * DAY)) for u in range(4000)]
    movies = spark.createDataFrame(films, "kaggle_id long, release_date date, budget double")
    got = {r["kaggle_id"]: tuple(r)[1:] for r in RP.popularity_training_set(movies, spark.createDataFrame(rows, tables.RATINGS_SCHEMA)).collect()}
    assert set(got) == {1, 2, 6}
    for film, found in got.items():
        ages = [(when // DAY - (released[film] - epoch).days, stars) for _, f, stars, when in rows if f == film and stars is not None]
        early = [s for age, s in ages if 0 <= age < 84]
        later = sum(84 <= age <= 364 for age, _ in ages) if film != 2 else None
        assert found == (released[film], 10.0 * film, [sum(age // 7 == w for age, _ in ages) for w in range(12)],
                         pytest.approx(sum(early) / len(early)) if early else None, later)


def test_history_keeps_replaced_versions(spark, scratch):
    path = f"{scratch}/history"
    schema = "kaggle_id long, title string, director array<string>, rating_4_0 long"

    def movies(rows, levels=schema):
        return spark.createDataFrame(rows, levels)
    first = [(1, "a", ["x", None], 1), (2, None, None, 0), (2, None, None, 0), (3, "c", [], 5)]
    second = [(1, "a", ["x", None], 1, 0), (2, None, None, 0, 0), (3, "c", [], 5, 2), (4, "d", None, 0, 0)]
    H.record_refresh(movies(first), path, 1)
    H.record_refresh(movies(first), path, 2)
    assert H.read_history(spark, path).count() == 3
    for _ in range(2):  # a refresh that is run again leaves the same history
        H.record_refresh(movies(second, schema + ", rating_4_5 long"), path, 3)
        found = {tuple(map(repr, r)) for r in H.history_table(H.read_history(spark, path)).collect()}
        assert found == {tuple(map(repr, r)) for r in [
            (1, "a", ["x", None], 1, 0, 1, 1, None), (2, None, None, 0, 0, 2, 1, 3), (2, None, None, 0, 0, 1, 3, None),
            (3, "c", [], 5, 0, 1, 1, 3), (3, "c", [], 5, 2, 1, 3, None), (4, "d", None, 0, 0, 1, 3, None)]}
    H.record_refresh(movies(first), path, 4)  # a row may come back as it was
    current = H.read_history(spark, path).where("valid_to IS NULL")
    assert sorted((r["kaggle_id"], r["copies"]) for r in current.collect()) == [(1, 1), (2, 2), (3, 1)]


def test_repeated_ratings_pass_once_over_restarts(spark, scratch, rows):
    folder = f"{scratch}/arriving"
    parts = [rows[:1500], rows[1000:2500] + rows[:10], rows[2500:] + [(None, 1, None, rows[0][3])] * 2]
    for part in parts:
        # all lie within the time that late rows have
        near = [(u, f, s, 1_000_000_000 + t % (50 * DAY)) for u, f, s, t in part]
        spark.createDataFrame(near, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = S.distinct_ratings_stream(S.ratings_stream(spark, folder, max_files_per_trigger=1))
        S.start_ratings_append(stream, f"{scratch}/once", f"{scratch}/checkpoint")
    got = [tuple(r) for r in S.read_appended(spark, f"{scratch}/once").collect()]
    want = {(u, f, s, 1_000_000_000 + t % (50 * DAY)) for part in parts for u, f, s, t in part}
    assert len(got) == len(want) and set(got) == want


def test_distinct_ratings_are_appended_once_without_state_in_memory(spark, scratch, rows):
    folder, target, checkpoint = (f"{scratch}/{name}" for name in ("film_ratings.parquet", "once", "checkpoint"))
    parts = [rows[:1500], rows[1000:2500], rows[2500:] + [(None, 1, None, rows[0][3])] * 2]
    near = [[(u, f, s, 1_000_000_000 + t % (50 * DAY)) for u, f, s, t in part] for part in parts]
    for part in near:
        spark.createDataFrame(part, tables.RATINGS_SCHEMA).repartition(2).write.mode("append").parquet(folder)
        found = jobs.stream_ratings_once(spark, scratch, target, checkpoint)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, set().union(*near)))
    assert not os.path.exists(f"{checkpoint}/state")


def test_stopped_batch_adds_what_is_missing_and_late_ratings_never_come_twice(spark, scratch):
    folder, target, checkpoint = (f"{scratch}/{name}" for name in ("film_ratings.parquet", "once", "checkpoint"))
    first = [(1, 1, 4.0, 0), (2, 1, 4.0, 500 * DAY)]
    # as if a first run had been stopped after it had written one of the rows
    spark.createDataFrame(first[1:], tables.RATINGS_SCHEMA).write.parquet(f"{target}/batch_id=0")
    late = [(1, 1, 4.0, 0), (3, 1, 4.0, 439 * DAY)]
    in_time = [(3, 1, 4.0, 440 * DAY), (2, 1, 4.0, 500 * DAY)]
    for part in (first, late + in_time, in_time):
        spark.createDataFrame(part, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        found = jobs.stream_ratings_once(spark, scratch, target, checkpoint)
    assert sorted(map(tuple, found.collect())) == sorted([*first, in_time[0]])


def test_history_job_ends_with_the_table_of_the_later_refresh(spark):
    folder = data_dir("sf0.001")
    history = jobs.movies_history(spark, folder)
    first = history.where("valid_from = 1")
    assert first.agg(F.sum("copies")).first()[0] == jobs.movies_with_ratings(spark, folder).count()
    changed = history.where("valid_to = 2")
    assert changed.count() == history.where("valid_from = 2").count() > 0
