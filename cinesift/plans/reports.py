"""Reports on the reconciled films: market totals, completeness of the sources, and a training table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.reconcile import join_unique_left
from cinesift.operators.reshape import level_columns
from cinesift.plans.activity import DAY, start_of_day
from cinesift.plans.genres import literal_names
from cinesift.plans.movies import CleanInputs, without_conflicts

# ---- totals by market ---------------------------------------------------------------------

MARKET = ("country", "language", "decade")


def film_market_totals(movies: DataFrame) -> DataFrame:
    """Films, ratings and revenue per country, language and decade, with subtotals for every combination.

    Films are first counted once per total they belong to, so a film of two countries counts once
    in a total over countries.
    """
    films = movies.groupBy("kaggle_id").agg(F.max("revenue").alias("revenue"), *(F.max(c).alias(c) for c in level_columns(movies)))
    ratings = reduce(Column.__add__, (F.col(c) for c in level_columns(movies)), F.lit(0))
    kinds = (movies.select("kaggle_id", "production_countries", F.col("original_language").alias("language"),
                           (F.floor(F.year("release_date") / 10) * 10).alias("decade")).distinct()
             .withColumn("country", F.explode_outer(literal_names("production_countries"))))
    rows = kinds.join(films.select("kaggle_id", "revenue", ratings.alias("ratings")), "kaggle_id")
    subtotals = [[*(c for i, c in enumerate(MARKET) if chosen >> i & 1), "kaggle_id"] for chosen in range(8)]
    once = rows.groupingSets([[F.col(c) for c in chosen] for chosen in subtotals], *MARKET, "kaggle_id").agg(
        *((F.grouping(c) == 1).alias(f"all_{c}") for c in MARKET), F.max("ratings").alias("ratings"), F.max("revenue").alias("revenue"))
    return (once.withColumnsRenamed({"all_country": "all_countries", "all_language": "all_languages", "all_decade": "all_decades"})
            .groupBy(*MARKET, "all_countries", "all_languages", "all_decades")
            .agg(F.count("*").alias("films"), F.sum("ratings").cast("bigint").alias("ratings"), F.sum("revenue").alias("revenue")))


# ---- completeness -------------------------------------------------------------------------

# Field -> (scraped column, catalog column, how values agree).
COMPARED_FIELDS = {
    "title": ("title", "title", "text"),
    "release_date": ("release_date", "release_date", "year"),
    "runtime": ("running_time", "runtime", "number"),
    "budget": ("budget", "budget", "number"),
    "revenue": ("box_office", "revenue", "number"),
    "language": ("language", "spoken_languages", None),
    "production_companies": ("production_companies", "production_companies", None),
}


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def _has_value(frame: DataFrame, name: str) -> Column:
    """Whether a value is there: not null, 0, an empty list, or a text that is blank or '[]'."""
    kind, value = frame.schema[name].dataType.typeName(), F.col(name)
    filled = {"array": lambda: F.size(value) > 0, "string": lambda: ~_trimmed(value).isin("", "[]"),
              "date": lambda: F.lit(True)}.get(kind, lambda: value != 0)()
    return value.isNotNull() & filled


def _agree(ours: Column, theirs: Column, how: str | None) -> Column:
    if how == "text":
        return F.lower(_trimmed(ours)) == F.lower(_trimmed(theirs))
    if how == "year":
        return F.year(ours) == F.year(theirs)
    if how == "number":
        return 10 * F.abs(F.round(ours) - F.round(theirs)) <= F.abs(F.round(theirs))
    return F.lit(None).cast("boolean")


def source_completeness(inputs: CleanInputs) -> DataFrame:
    """Per field of the matched films: which source has a value, and how often both agree. One pass over the pairs."""
    catalog = inputs.catalog.withColumnRenamed("id", "kaggle_id")
    clashes = sorted({*inputs.wiki.columns} & {*catalog.columns} - {"imdb_id"})
    pairs = without_conflicts(join_unique_left(inputs.wiki, catalog, "imdb_id", clashes))
    found = []
    for field, (ours, theirs, how) in COMPARED_FIELDS.items():
        ours, theirs = (c + end if c in clashes else c for c, end in ((ours, "_wiki"), (theirs, "_kaggle")))
        found.append(F.struct(F.lit(field).alias("field"), _has_value(pairs, ours).alias("ours"), _has_value(pairs, theirs).alias("theirs"),
                              _agree(F.col(ours), F.col(theirs), how).alias("same"), F.lit(how is not None).alias("comparable")))
    ours, theirs = F.col("ours"), F.col("theirs")
    return pairs.select(F.inline(F.array(*found))).groupBy("field").agg(
        F.count_if(ours & theirs).alias("in_both"), F.count_if(ours & ~theirs).alias("wiki_only"),
        F.count_if(~ours & theirs).alias("catalog_only"), F.count_if(~ours & ~theirs).alias("in_neither"),
        F.when(F.bool_and("comparable"), F.count_if(ours & theirs & F.col("same"))).alias("agree"))


# ---- training table -----------------------------------------------------------------------

EARLY_WEEKS = 12
LAST_LATER_DAY = 364


def popularity_training_set(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per film: ratings in each of its first twelve weeks, their mean, and the ratings up to a year after release.

    Only films whose first twelve weeks lie within the ratings history are taken. Later ratings
    are unknown where the history ends within the film's first year.
    """
    rated = ratings.where("rating IS NOT NULL")
    first, last = rated.agg(F.min("timestamp"), F.max("timestamp")).first()
    films = (movies.groupBy("kaggle_id").agg(F.min("release_date").alias("release_date"), F.max(F.when(F.col("budget") > 0, F.col("budget"))).alias("budget"))
             .withColumn("release_day", F.unix_date("release_date").cast("bigint")))
    covered = films.where((F.col("release_day") * DAY >= F.lit(first)) & ((F.col("release_day") + 7 * EARLY_WEEKS) * DAY <= F.lit(last)))
    daily = rated.groupBy("movieId", (start_of_day() / DAY).cast("bigint").alias("rated_day")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"))
    age = F.col("rated_day") - F.col("release_day")
    early = age.between(0, 7 * EARLY_WEEKS - 1)

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    weekly = F.array(*(total("n", age.between(7 * week, 7 * week + 6)) for week in range(EARLY_WEEKS)))
    later = F.when((F.col("release_day") + LAST_LATER_DAY + 1) * DAY <= F.lit(last), F.col("later"))
    return (covered.join(daily, covered["kaggle_id"] == daily["movieId"], "left")
            .groupBy("kaggle_id", "release_date", "release_day", "budget")
            .agg(weekly.alias("weekly_ratings"), F.try_divide(total("stars", early), total("n", early)).alias("early_mean_stars"),
                 total("n", age.between(7 * EARLY_WEEKS, LAST_LATER_DAY)).alias("later"))
            .select("kaggle_id", "release_date", "budget", "weekly_ratings", "early_mean_stars", later.alias("later_ratings")))
