"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and a folder holding ``wiki_records.parquet``,
``film_catalog.parquet`` and ``film_ratings.parquet`` and returns a DataFrame.
Jobs that write (loads, refreshes, streams) put their targets in a fresh folder
under the session's checkpoint folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import reshape
from cinesift.plans import activity as A
from cinesift.plans import catalog as C
from cinesift.plans import deliveries as D
from cinesift.plans import genres as G
from cinesift.plans import history as H
from cinesift.plans import loads as L
from cinesift.plans import model as MD
from cinesift.plans import movies as M
from cinesift.plans import people as P
from cinesift.plans import ratings as RT
from cinesift.plans import recommendations as RC
from cinesift.plans import reports as RP
from cinesift.plans import scores as SC
from cinesift.plans import similar as SM
from cinesift.plans import unlinked as U
from cinesift.plans import wiki as W
from cinesift.session import materialize, prepare_session, scratch_path
from cinesift.sinks.targets import ParquetTarget
from cinesift.sources import tables
from cinesift.sources.records import write_quarantine
from cinesift.streaming import ratings as S


def _wiki(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_wiki_records(spark, tables.table_path(folder, "wiki_records"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_film_catalog(spark, tables.table_path(folder, "film_catalog"))


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_film_ratings(spark, tables.table_path(folder, "film_ratings"))


def _delivery(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_ratings_delivery(spark, tables.table_path(folder, "ratings_delivery"))


def _inputs(spark: SparkSession, folder: str) -> M.CleanInputs:
    return M.clean_inputs(_wiki(spark, folder), _catalog(spark, folder))


# ---- scrape -------------------------------------------------------------------------------

def _quarantined(records: DataFrame, path: str | None) -> DataFrame:
    """The records, once those that are not JSON objects are listed in ``path`` (a fresh folder by default)."""
    write_quarantine(records, path or scratch_path(records.sparkSession, "quarantined_wiki_records"))
    return records


def wiki_key_values(spark, folder, quarantine_path: str | None = None):
    """One row per scraped record and key, with the key's exact spelling, whether it is a list, and its values."""
    return W.wiki_key_values(_quarantined(_wiki(spark, folder), quarantine_path))


def quarantined_wiki_records(spark, folder):
    """Scraped records whose text is not exactly one JSON object, set aside unchanged."""
    return W.quarantined_wiki_records(_wiki(spark, folder))


def filter_film_records(spark, folder):
    """Scraped records that describe a film: a director key, a catalog link, and no episode count."""
    return W.filter_film_records(_wiki(spark, folder))


def excluded_wiki_records(spark, folder):
    """Scraped records the refresh leaves out, with the first reason that applies."""
    return W.excluded_wiki_records(_wiki(spark, folder))


def collect_alt_titles(spark, folder):
    """Each record's alternate-title keys gathered into one map of key to titles."""
    return W.collect_alt_titles(_wiki(spark, folder))


def normalize_records(spark, folder):
    """Records with synonymous keys folded into canonical ones, one row per resulting key."""
    return W.normalize_records(_wiki(spark, folder))


def synonym_collisions(spark, folder):
    """Records where several synonymous keys compete for one canonical key, and which one wins."""
    return W.synonym_collisions(_wiki(spark, folder))


def extract_imdb_id(spark, folder):
    """The catalog film id taken from each record's link."""
    return W.extract_imdb_id(_wiki(spark, folder))


def dedup_wiki_keep_first(spark, folder):
    """Per film id, the first scraped copy's position and the number of copies."""
    return W.dedup_wiki_keep_first(_wiki(spark, folder))


def wiki_null_profile(spark, folder):
    """Per normalized key of the first copies, how many records lack a value."""
    return W.wiki_null_profile(_wiki(spark, folder))


def prune_sparse_keys(spark, folder):
    """The normalized keys kept by the sparse-column rule (under 90% missing)."""
    return W.prune_sparse_keys(W.wiki_null_profile(_wiki(spark, folder)))


def flatten_list_values(spark, folder):
    """Every scraped value as one text, lists joined by single spaces."""
    return W.flatten_list_values(_wiki(spark, folder))


def money_range_upper_bound(spark, folder):
    """Box office and budget texts with dollar ranges reduced to their upper bound."""
    return W.money_range_upper_bound(_wiki(spark, folder))


def strip_citations(spark, folder):
    """Box office and budget texts with citation marks removed."""
    return W.strip_citations(_wiki(spark, folder))


def extract_money_token(spark, folder):
    """The first dollar amount token in each box office and budget text."""
    return W.extract_money_token(_wiki(spark, folder))


def parse_money_token(spark, folder):
    """Dollar amounts of the money tokens."""
    return W.parse_money_token(_wiki(spark, folder))


def wiki_box_office(spark, folder):
    """Box office in dollars per scraped record."""
    return W.wiki_box_office(_wiki(spark, folder))


def wiki_budget(spark, folder):
    """Budget in dollars per scraped record."""
    return W.wiki_budget(_wiki(spark, folder))


def wiki_release_date(spark, folder):
    """Release date per scraped record, parsed from free text."""
    return W.wiki_release_date(_wiki(spark, folder))


def extract_duration_parts(spark, folder):
    """Hours, minutes and bare minutes captured from running-time texts."""
    return W.extract_duration_parts(_wiki(spark, folder))


def wiki_running_time(spark, folder):
    """Running time in minutes per scraped record."""
    return W.wiki_running_time(_wiki(spark, folder))


def wiki_key_frequency(spark, folder):
    """Per exact key, how often it occurs, holds JSON null, or holds a list: a format-drift check."""
    return W.wiki_key_frequency(_wiki(spark, folder))


def clean_wiki_movies(spark, folder, quarantine_path: str | None = None):
    """One typed row per scraped film, with money, dates and running times parsed and sparse columns nulled."""
    return W.clean_wiki_movies(_quarantined(_wiki(spark, folder), quarantine_path))


# ---- catalog ------------------------------------------------------------------------------

def clean_catalog(spark, folder):
    """Typed non-adult catalog rows; stops with the failing rows named when a strict conversion fails."""
    return C.clean_catalog(_catalog(spark, folder))


def catalog_null_profile(spark, folder):
    """Per catalog column, how many rows lack a value, before any filtering."""
    return C.catalog_null_profile(_catalog(spark, folder))


def catalog_shifted_rows(spark, folder):
    """Catalog rows shifted by a broken overview, with their values back under the right names."""
    return C.catalog_shifted_rows(_catalog(spark, folder))


def catalog_repeated_ids(spark, folder):
    """Catalog ids on more than one row, and how many of those rows differ."""
    return C.catalog_repeated_ids(_catalog(spark, folder))


def excluded_catalog_rows(spark, folder):
    """Catalog rows left out for their adult flag, with the reason."""
    return C.excluded_catalog_rows(_catalog(spark, folder))


def rejected_values(spark, folder):
    """Every value that fails conversion, from the catalog and the clean films."""
    records = _wiki(spark, folder)
    return C.catalog_rejects(_catalog(spark, folder)).unionByName(W.wiki_rejects(W.wiki_typed(records)))


# ---- ratings ------------------------------------------------------------------------------

def rating_histogram(spark, folder):
    """Per rated film, the number of ratings at each star level, one wide row per film."""
    return RT.rating_histogram(_ratings(spark, folder))


def rating_level_counts(spark, folder):
    """Per film and star level, the number of ratings, in long form."""
    return RT.rating_level_counts(_ratings(spark, folder))


def typed_ratings(spark, folder):
    """Rating events with a UTC timestamp in place of epoch seconds."""
    return RT.typed_ratings(_ratings(spark, folder))


def film_rating_stats(spark, folder):
    """Per film: ratings, distinct raters, mean stars, first and last rating time."""
    return RT.film_rating_stats(_ratings(spark, folder))


def user_rating_stats(spark, folder):
    """Per user: ratings, distinct films, mean stars, first and last rating time."""
    return RT.user_rating_stats(_ratings(spark, folder))


def most_rated_films(spark, folder):
    """The twenty films with the most ratings."""
    return RT.most_rated_films(_ratings(spark, folder))


def monthly_rating_counts(spark, folder):
    """Ratings per calendar month and star level."""
    return RT.monthly_rating_counts(_ratings(spark, folder))


def monthly_film_charts(spark, folder):
    """Films of every month ranked by ratings received, with their rank in the month before."""
    return RT.monthly_film_charts(_ratings(spark, folder))


def rejected_rating_values(spark, folder):
    """Fields of the delivered ratings file that do not convert."""
    return D.rejected_rating_values(_delivery(spark, folder))


def rating_half_star_anomalies(spark, folder):
    """Ratings with half stars dated before half stars existed."""
    return D.half_star_anomalies(_ratings(spark, folder), _delivery(spark, folder))


def film_recommendations(spark, folder, error_path: str | None = None):
    """Ten films per user that they have not rated; the held-out error goes to ``error_path``."""
    return RC.film_recommendations(_ratings(spark, folder), error_path or scratch_path(spark, "recommendation_error"))


def orphan_ratings(spark, folder):
    """Rated film ids that no catalog row carries, with their rating counts."""
    return RT.orphan_ratings(_ratings(spark, folder), C.catalog_ids(_catalog(spark, folder)))


def repeated_rating_rows(spark, folder):
    """Rating rows delivered more than once, with their number of copies."""
    return RT.repeated_rating_rows(_ratings(spark, folder))


def approx_distinct_raters(spark, folder):
    """Estimated distinct raters per film, from mergeable sketches."""
    return RT.approx_distinct_raters(_ratings(spark, folder))


def approx_median_rating(spark, folder):
    """Estimated median stars per film, with bounded rank error."""
    return RT.approx_median_rating(_ratings(spark, folder))


def approx_heavy_hitter_films(spark, folder):
    """Films holding at least one percent of all ratings, with their share."""
    return RT.approx_heavy_hitter_films(_ratings(spark, folder))


def rating_sessions(spark, folder):
    """Each user's ratings grouped into sessions without a pause of more than a day."""
    return A.rating_sessions(_ratings(spark, folder))


def film_standing_at_rating(spark, folder):
    """Every rating with the number and mean of the film's and the user's earlier ratings."""
    return A.film_standing_at_rating(_ratings(spark, folder))


def film_rating_bursts(spark, folder):
    """Stretches of weeks in which a film suddenly drew far more ratings than before."""
    return A.film_rating_bursts(_ratings(spark, folder))


def fair_film_scores(spark, folder):
    """Film scores that allow for strict or generous users and for few ratings."""
    return SC.fair_film_scores(_ratings(spark, folder))


def similar_films(spark, folder):
    """For every film the ten films most liked by the same people."""
    return SM.similar_films(_ratings(spark, folder))


# ---- reconciliation -----------------------------------------------------------------------

def join_wiki_catalog(spark, folder):
    """Pairs of a clean scraped film and a catalog row with the same film id."""
    inputs = _inputs(spark, folder)
    return M.pair_view(M.join_wiki_catalog(inputs.wiki, inputs.catalog))


def date_conflict_rows(spark, folder):
    """Matched pairs whose scraped and catalog release dates contradict each other."""
    inputs = _inputs(spark, folder)
    return M.date_conflict_rows(M.join_wiki_catalog(inputs.wiki, inputs.catalog))


def backfill_zero(spark, folder):
    """Catalog runtime, budget and revenue, with zeros filled from the scraped page."""
    inputs = _inputs(spark, folder)
    return M.backfill_zero_view(M.join_wiki_catalog(inputs.wiki, inputs.catalog))


def title_mismatches(spark, folder):
    """Matched pairs whose titles differ after trimming and case folding."""
    inputs = _inputs(spark, folder)
    return M.title_mismatches(M.join_wiki_catalog(inputs.wiki, inputs.catalog))


def language_value_counts(spark, folder):
    """Frequency of the scraped Language values of the matched films."""
    return M.language_value_counts(_inputs(spark, folder))


def wiki_catalog_match_summary(spark, folder):
    """How well scraped films and catalog rows match on the film id, in one row."""
    return M.wiki_catalog_match_summary(_inputs(spark, folder))


def wiki_only_films(spark, folder):
    """Scraped films whose id no catalog row carries."""
    return M.wiki_only_films(_inputs(spark, folder))


def movies_with_ratings(spark, folder, quarantine_path: str | None = None):
    """The movies table: reconciled films with their rating counts per star level."""
    return M.movies_with_ratings(_quarantined(_wiki(spark, folder), quarantine_path), _catalog(spark, folder),
                                 _ratings(spark, folder))


def rated_non_adult_films(spark, folder):
    """Per non-adult catalog film, rating counts per star level, zero where none."""
    return M.rated_non_adult_films(_catalog(spark, folder), _ratings(spark, folder))


def unrated_films(spark, folder):
    """Films of the movies table without any countable rating."""
    return M.unrated_films(movies_with_ratings(spark, folder))


def genre_performance(spark, folder):
    """Genres compared by films, ratings, mean stars and return on budget."""
    return G.genre_performance(movies_with_ratings(spark, folder))


def match_unlinked_films(spark, folder):
    """Catalog films that scraped films without a film id may be, by title and release year."""
    return U.match_unlinked_films(_wiki(spark, folder), C.clean_catalog(_catalog(spark, folder)))


def match_misspelled_films(spark, folder):
    """Catalog films whose title a scraped film has but for typing errors, to check the film's link."""
    return U.match_misspelled_films(_wiki(spark, folder), C.clean_catalog(_catalog(spark, folder)))


def film_people_ranking(spark, folder):
    """People behind the films, ranked by how central they are among those who worked together."""
    return P.film_people_ranking(W.clean_wiki_movies(_wiki(spark, folder)))


def film_market_totals(spark, folder):
    """Films, ratings and revenue by country, language and decade, with all subtotals."""
    return RP.film_market_totals(movies_with_ratings(spark, folder))


def source_completeness(spark, folder):
    """Field by field, which source of the matched films has a value, and how often both agree."""
    return RP.source_completeness(_inputs(spark, folder))


def popularity_training_set(spark, folder):
    """Each film's first twelve weeks of ratings, and the audience it found in its first year."""
    return RP.popularity_training_set(movies_with_ratings(spark, folder), _ratings(spark, folder))


def popularity_model(spark, folder):
    """Low-budget films with their predicted chance of becoming popular."""
    return MD.popularity_predictions(movies_with_ratings(spark, folder))


# ---- loads and refresh --------------------------------------------------------------------

def _ratings_path(folder: str) -> str:
    return tables.table_path(folder, "film_ratings")


def bulk_load_ratings(spark, folder, target: str | None = None, log_path: str | None = None):
    """Load the raw ratings into a Parquet target (fresh folder by default) and return it."""
    base = scratch_path(spark, "bulk_load_ratings")
    tgt = L.ratings_target(target or f"{base}/ratings")
    L.load_ratings(spark, _ratings_path(folder), tgt, log_path or f"{base}/load_log")
    return L.read_loaded_ratings(spark, tgt)


def resume_ratings_load(spark, folder, target: str | None = None, log_path: str | None = None):
    """Resume (or start) a ratings load and return the target's rows once complete."""
    base = scratch_path(spark, "resume_ratings_load")
    tgt = L.ratings_target(target or f"{base}/ratings")
    L.load_ratings(spark, _ratings_path(folder), tgt, log_path or f"{base}/load_log", resume=True)
    return L.read_loaded_ratings(spark, tgt)


def merge_ratings_delivery(spark, folder, target: str | None = None, log_path: str | None = None,
                           rejects_path: str | None = None):
    """Add the delivered ratings that the target lacks and return them; loads the target first if that is due."""
    base = scratch_path(spark, "merge_ratings_delivery")
    target = target or f"{base}/ratings"
    resume_ratings_load(spark, folder, target, log_path or f"{base}/load_log")
    return L.merge_delivery(_delivery(spark, folder), L.ratings_target(target), rejects_path or f"{base}/rejected_lines")


def movies_history(spark, folder, history_path: str | None = None):
    """Every version of the movies rows over two refreshes, before and after the later ratings file."""
    path = history_path or scratch_path(spark, "movies_history")
    ratings = _ratings(spark, folder)
    prepared = M.prepare_inputs(_wiki(spark, folder), _catalog(spark, folder), ratings)
    inputs = M.clean_from_prepared(prepared)
    H.record_refresh(M.movies_from_clean(inputs, ratings, prepared.levels, prepared.level_counts), path, refresh=1)
    added = reshape.counts_by_level(L.unseen_ratings(_delivery(spark, folder), ratings))
    counts = materialize(prepared.level_counts.unionByName(added).groupBy("movieId", "rating").agg(F.sum("_n").alias("_n")), "level_counts")
    H.record_refresh(M.movies_from_clean(inputs, ratings, reshape.discover_levels(counts), counts), path, refresh=2)
    return H.history_table(H.read_history(spark, path))


def load_movies_database(spark, folder, target: L.Target | None = None):
    """Replace a database table by the movies, arrays as JSON text; without a target, the rows it would get."""
    return L.load_movies_database(movies_with_ratings(spark, folder), target)


def refresh_from_files(spark, wiki_path: str, catalog_path: str, ratings_path: str,
                       targets: L.RefreshTargets | None = None):
    """Full refresh from JSON and CSV files as delivered; returns the rows that the movies target then holds."""
    prepare_session(spark)
    targets = targets or _refresh_targets(spark)
    L.full_refresh(spark, wiki_path, catalog_path, ratings_path, targets)
    return L.read_target(spark, targets.movies)


def ratings_load_audit(spark, folder):
    """Per load batch, the index range and the running total of rows."""
    numbered, _ = L.numbered_ratings(spark, _ratings_path(folder))
    return L.ratings_load_audit(numbered)


def _refresh_targets(spark) -> L.RefreshTargets:
    base = scratch_path(spark, "full_refresh")
    return L.RefreshTargets(ParquetTarget(f"{base}/movies"), L.ratings_target(f"{base}/ratings"),
                            f"{base}/load_log", rejects_path=f"{base}/rejected_values",
                            quarantine_path=f"{base}/quarantined_wiki_records")


def full_refresh_movie_data(spark, folder, targets: L.RefreshTargets | None = None):
    """Rebuild the movies target and reload the ratings target; one row per target with its row count."""
    _wiki(spark, folder)
    targets = targets or _refresh_targets(spark)
    return L.full_refresh(spark, tables.table_path(folder, "wiki_records"),
                          tables.table_path(folder, "film_catalog"), _ratings_path(folder), targets)


def refresh_count_check(spark, folder, targets: L.RefreshTargets | None = None):
    """Compare each refreshed target's row count with what its inputs call for; fails on a mismatch."""
    _wiki(spark, folder)
    if targets is None:
        targets = _refresh_targets(spark)
        full_refresh_movie_data(spark, folder, targets)
    return L.refresh_count_check(spark, tables.table_path(folder, "wiki_records"),
                                 tables.table_path(folder, "film_catalog"), _ratings_path(folder), targets)


# ---- streams ------------------------------------------------------------------------------

def stream_ratings_append(spark, folder, target: str | None = None, checkpoint: str | None = None):
    """Append the ratings stream to a table exactly once and return the table's rows."""
    base = scratch_path(spark, "stream_ratings_append")
    target = target or f"{base}/ratings"
    S.start_ratings_append(S.ratings_stream(spark, _ratings_path(folder)), target,
                           checkpoint or f"{base}/checkpoint")
    return S.read_appended(spark, target)


def stream_ratings_once(spark, folder, target: str | None = None, checkpoint: str | None = None):
    """Append the ratings stream without ratings sent again to a table, and return the table's rows."""
    base = scratch_path(spark, "stream_ratings_once")
    target = target or f"{base}/ratings"
    S.start_distinct_append(S.ratings_stream(spark, _ratings_path(folder)), target, checkpoint or f"{base}/checkpoint")
    return S.read_appended(spark, target)


def stream_rating_histogram(spark, folder, log_path: str | None = None, checkpoint: str | None = None):
    """Keep per-film, per-level counts from the ratings stream and return the current counts."""
    base = scratch_path(spark, "stream_rating_histogram")
    log_path = log_path or f"{base}/counts"
    S.start_counts(S.level_counts_stream(S.ratings_stream(spark, _ratings_path(folder))), log_path,
                   checkpoint or f"{base}/checkpoint")
    return S.latest_counts(spark, log_path, ("movieId", "rating"), S.LEVEL_COUNTS_SCHEMA, "ratings")


def stream_monthly_rating_counts(spark, folder, log_path: str | None = None, checkpoint: str | None = None,
                                 finalized_path: str | None = None):
    """Current monthly counts from the stream; finalized months are also written to their own table."""
    base = scratch_path(spark, "stream_monthly_rating_counts")
    log_path = log_path or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    source = _ratings_path(folder)
    S.start_counts(S.monthly_counts_stream(S.ratings_stream(spark, source)), log_path, f"{checkpoint}/current")
    S.start_finalized_months(S.ratings_stream(spark, source), finalized_path or f"{base}/finalized",
                             f"{checkpoint}/finalized")
    return S.latest_counts(spark, log_path, ("month", "rating"), S.MONTHLY_SCHEMA, "ratings")
