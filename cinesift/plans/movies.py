"""Reconciling clean scraped films with the clean catalog, and the movies table.

Both film tables are small next to the ratings (one row per film); the joins are
plain equi-joins and adaptive execution broadcasts a side only when its measured
size is under the broadcast threshold, falling back to a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift import settings
from cinesift.operators import reshape
from cinesift.operators.profile import value_counts
from cinesift.operators.reconcile import backfill_zero, dates_conflict, join_unique_left
from cinesift.plans import catalog as C
from cinesift.plans import ratings as RT
from cinesift.plans import wiki as W
from cinesift.session import materialize, materialize_observed

CLASHES = ("title", "release_date", "budget")
PAIR_COLUMNS = ("imdb_id", "src_pos", "kaggle_id", "title_wiki", "title_kaggle",
                "release_date_wiki", "release_date_kaggle", "budget_wiki", "budget_kaggle")


@dataclass
class CleanInputs:
    """Clean scraped films (``wiki``), their unpruned typed form with its sparse columns, and the clean catalog."""
    wiki: DataFrame
    wiki_typed: DataFrame
    sparse: list[str]
    catalog: DataFrame


@dataclass
class PreparedInputs:
    """Both film sources typed and materialized once, before any validation."""
    checked_catalog: DataFrame
    bad_values: int
    wiki_typed: DataFrame
    sparse: list[str]
    level_counts: DataFrame | None = None
    levels: list[float] | None = None


def prepare_inputs(records: DataFrame, catalog: DataFrame, ratings: DataFrame | None = None) -> PreparedInputs:
    """Type the catalog and the scrape, and find the rating levels.

    These are independent Spark jobs, submitted concurrently so that small inputs
    do not wait on each other's scheduling.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        cat_job = pool.submit(materialize_observed, C.checked_catalog(catalog), "catalog",
                              {"bad": C.bad_value_metric()})
        wiki_job = pool.submit(W.typed_films, records)
        count_job = pool.submit(_level_counts, ratings) if ratings is not None else None
        checked, metrics = cat_job.result()
        typed, sparse = wiki_job.result()
        counts, levels = count_job.result() if count_job is not None else (None, None)
        return PreparedInputs(checked, metrics["bad"], typed, sparse, counts, levels)


def _level_counts(ratings: DataFrame) -> tuple[DataFrame, list[float]]:
    """Long rating counts per (film, level), materialized once, and the levels they hold."""
    counts = materialize(reshape.counts_by_level(ratings), "level_counts")
    return counts, reshape.discover_levels(counts)


def rejects_of(prepared: PreparedInputs) -> DataFrame:
    """Every value of both sources that fails conversion."""
    return C.rejects_of(prepared.checked_catalog).unionByName(W.wiki_rejects(prepared.wiki_typed))


def clean_from_prepared(prepared: PreparedInputs, strict: bool = True) -> CleanInputs:
    """Validate the catalog (when ``strict``) and return the clean inputs."""
    if strict:
        C.validate_checked(prepared.checked_catalog, prepared.bad_values)
    wiki = W.prune(prepared.wiki_typed, prepared.sparse)
    return CleanInputs(wiki, prepared.wiki_typed, prepared.sparse, prepared.checked_catalog.select(*C.CLEAN_CATALOG_COLUMNS))


def clean_inputs(records: DataFrame, catalog: DataFrame, strict: bool = True) -> CleanInputs:
    """Clean both film sources; a strict catalog failure stops here, before any output."""
    return clean_from_prepared(prepare_inputs(records, catalog), strict)


def join_wiki_catalog(wiki: DataFrame, clean_cat: DataFrame) -> DataFrame:
    """Pairs of a clean film and a catalog row with the same id (NULL matches NULL).

    The clean films are unique on the id (NULL included), so catalog rows without
    an id, however many, meet at most one film by broadcast.
    """
    wiki_side = wiki.drop("production_companies")
    cat_side = clean_cat.withColumnRenamed("id", "kaggle_id").withColumn(
        "budget", F.col("budget").cast("double"))
    return join_unique_left(wiki_side, cat_side, "imdb_id", CLASHES)


def pair_view(pairs: DataFrame) -> DataFrame:
    return pairs.select(*PAIR_COLUMNS)


def without_conflicts(pairs: DataFrame) -> DataFrame:
    return pairs.where(~dates_conflict(F.col("release_date_wiki"), F.col("release_date_kaggle"),
                                       settings.CONFLICT_WIKI_AFTER, settings.CONFLICT_CATALOG_BEFORE))


def date_conflict_rows(pairs: DataFrame) -> DataFrame:
    conflict = dates_conflict(F.col("release_date_wiki"), F.col("release_date_kaggle"),
                              settings.CONFLICT_WIKI_AFTER, settings.CONFLICT_CATALOG_BEFORE)
    return pairs.where(conflict).select("imdb_id", "src_pos", "kaggle_id", "release_date_wiki",
                                        "release_date_kaggle")


def title_mismatches(pairs: DataFrame) -> DataFrame:
    """Matched pairs whose scraped and catalog titles differ after trimming and case folding.

    Such pairs often point at a wrong film id in the scraped link.
    """
    def folded(c: str):
        return F.lower(F.trim(F.col(c)))
    return (pairs.where(~folded("title_wiki").eqNullSafe(folded("title_kaggle")))
            .select("imdb_id", "src_pos", "kaggle_id", "title_wiki", "title_kaggle"))


def with_backfill(pairs: DataFrame) -> DataFrame:
    """Catalog runtime, budget and revenue, with a zero replaced by the scraped value."""
    return pairs.withColumns({
        "runtime": backfill_zero(F.col("runtime"), F.col("running_time")),
        "budget_kaggle": backfill_zero(F.col("budget_kaggle"), F.col("budget_wiki")),
        "revenue": backfill_zero(F.col("revenue"), F.col("box_office")),
    })


def backfill_zero_view(pairs: DataFrame) -> DataFrame:
    filled = with_backfill(without_conflicts(pairs))
    return filled.select("imdb_id", "src_pos", "kaggle_id", "runtime",
                         F.col("budget_kaggle").alias("budget"), "revenue")


def movies_table(pairs: DataFrame) -> DataFrame:
    """The 31 movie columns, in output order, from conflict-free backfilled pairs."""
    filled = with_backfill(without_conflicts(pairs))
    return filled.select(*[F.col(src).alias(name) for name, src in settings.MOVIES_COLUMNS])


def attach_histogram(films: DataFrame, hist: DataFrame, key: str = "kaggle_id") -> DataFrame:
    """Left-join the rating histogram; films without a cell get 0."""
    levels = reshape.level_columns(hist)
    joined = films.join(hist, films[key] == hist["movieId"], "left").drop(hist["movieId"])
    return joined.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(0).cast("bigint")) for c in levels})


def movies_from_clean(inputs: CleanInputs, ratings: DataFrame, levels: Sequence[float] | None,
                      counts: DataFrame | None = None) -> DataFrame:
    """Join, drop conflicts, backfill, shape, and attach the rating histogram.

    ``counts``, long rating counts per (film, level), saves a scan of the ratings.
    """
    pairs = join_wiki_catalog(inputs.wiki, inputs.catalog)
    if counts is not None and levels is not None:
        hist = reshape.spread_levels(counts, levels, name="_n")
    else:
        hist = RT.rating_histogram(ratings, levels)
    return attach_histogram(movies_table(pairs), hist)


def movies_with_ratings(records: DataFrame, catalog: DataFrame, ratings: DataFrame,
                        levels: Sequence[float] | None = None, strict: bool = True) -> DataFrame:
    """The refresh's movies table: reconciled films with per-level rating counts."""
    prepared = prepare_inputs(records, catalog, ratings if levels is None else None)
    inputs = clean_from_prepared(prepared, strict)
    if levels is not None:
        return movies_from_clean(inputs, ratings, levels)
    return movies_from_clean(inputs, ratings, prepared.levels, prepared.level_counts)


def rated_non_adult_films(catalog: DataFrame, ratings: DataFrame,
                          levels: Sequence[float] | None = None) -> DataFrame:
    with ThreadPoolExecutor(max_workers=2) as pool:
        cat_job = pool.submit(C.clean_catalog, catalog)
        hist_job = pool.submit(RT.rating_histogram, ratings, levels)
        films = cat_job.result().select(F.col("id").alias("kaggle_id"))
        hist = hist_job.result()
    return attach_histogram(films, hist)


def unrated_films(movies: DataFrame) -> DataFrame:
    levels = reshape.level_columns(movies)
    all_zero = F.lit(True)
    for c in levels:
        all_zero = all_zero & (F.col(f"`{c}`") == 0)
    return movies.where(all_zero).select("imdb_id", "kaggle_id", "title")


def language_value_counts(inputs: CleanInputs) -> DataFrame:
    """Frequency of the scraped Language value (as JSON text) over conflict-free pairs."""
    wiki = W.prune(inputs.wiki_typed, inputs.sparse, extra=("_language_json",))
    pairs = without_conflicts(join_wiki_catalog(wiki, inputs.catalog))
    return value_counts(pairs, F.col("_language_json"), "language", "films")


def wiki_catalog_match_summary(inputs: CleanInputs) -> DataFrame:
    """Counts of films on each side, matched films, pairs and NULL-key pairs (one row).

    One plan: rows per id on each side (combined map-side), a full outer join of
    the two per-id tables (NULL id matching NULL id), then one aggregate. The
    pair count of an id is the product of its row counts on the two sides.
    """
    w = inputs.wiki.groupBy("imdb_id").agg(F.count("*").alias("nw"))
    c = inputs.catalog.groupBy("imdb_id").agg(F.count("*").alias("nc"))
    per_id = (w.join(c, w["imdb_id"].eqNullSafe(c["imdb_id"]), "full_outer")
              .select(F.coalesce(w["imdb_id"], c["imdb_id"]).alias("imdb_id"),
                      F.coalesce("nw", F.lit(0)).alias("nw"), F.coalesce("nc", F.lit(0)).alias("nc")))
    keyed = F.col("imdb_id").isNotNull()
    return per_id.agg(
        F.sum("nw").cast("bigint").alias("wiki_films"),
        F.sum("nc").cast("bigint").alias("catalog_films"),
        F.coalesce(F.sum(F.when(keyed & (F.col("nc") > 0), F.col("nw"))), F.lit(0)).cast("bigint")
        .alias("matched_wiki"),
        F.coalesce(F.sum(F.when(keyed & (F.col("nw") > 0), F.col("nc"))), F.lit(0)).cast("bigint")
        .alias("matched_catalog"),
        F.coalesce(F.sum(F.col("nw") * F.col("nc")), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum(F.when(~keyed, F.col("nw") * F.col("nc"))), F.lit(0)).cast("bigint")
        .alias("null_key_pairs"))


def wiki_only_films(inputs: CleanInputs) -> DataFrame:
    cat_keys = inputs.catalog.select("imdb_id").where(F.col("imdb_id").isNotNull())
    return (inputs.wiki.where(F.col("imdb_id").isNotNull())
            .join(cat_keys, "imdb_id", "left_anti").select("src_pos", "imdb_id", "title"))
