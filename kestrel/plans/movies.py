"""Movie catalogue and rating transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import NumericType

from kestrel.functions.columns import epoch_seconds_year, release_year
from kestrel.operators.ranking import with_row_number

# Genre labels dropped from a catalogue, and labels renamed, as the catalogue spells them.
DROPPED_GENRES = ["IMAX", "(no genres listed)"]
RENAMED_GENRES = {"Sci-Fi": "Science Fiction"}
UNKNOWN_YEAR = 9999


def explode_genres(movies: DataFrame) -> DataFrame:
    """One (movie_id, genre) row per pipe-separated part; null genres give no row."""
    return movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))


def normalize_genres(genres: DataFrame) -> DataFrame:
    """Trim parts, drop empty and excluded labels, and apply renames (exact, case-sensitive)."""
    g = F.trim(F.col("genre"))
    renamed = g
    for old, new in RENAMED_GENRES.items():
        renamed = F.when(g == old, F.lit(new)).otherwise(renamed)
    return (
        genres.withColumn("genre", g)
        .filter((F.col("genre") != "") & ~F.col("genre").isin(*DROPPED_GENRES))
        .withColumn("genre", renamed)
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre): a movie's genre set is the union over its rows."""
    return normalize_genres(explode_genres(movies)).distinct()


def genre_average_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and rating count per genre.

    Ratings are reduced to (sum, count) per movie before the join, so the join
    sees one row per movie instead of one per rating, and a heavily rated movie is
    combined map-side instead of fanning out once per genre.
    """
    per_movie = (
        ratings.filter(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
    )
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            (F.sum("rating_sum") / F.sum("rating_count")).alias("average_rating"),
            F.sum("rating_count").alias("rating_count"),
        )
    )


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a value in every required column."""
    return df.dropna(subset=list(required))


def list_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """The rows ``drop_incomplete`` removes."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def with_release_year(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, title) with the year from the title, 9999 when it has none.

    A title without a usable year gets `` (9999)`` appended.
    """
    pairs = movies.select("movie_id", "title").distinct()
    year = release_year(F.col("title"), UNKNOWN_YEAR)
    return pairs.select(
        "movie_id",
        F.when(year == UNKNOWN_YEAR, F.concat(F.col("title"), F.lit(f" ({UNKNOWN_YEAR})")))
        .otherwise(F.col("title"))
        .alias("title"),
        year.alias("release_year"),
    )


def find_defaulted(df: DataFrame, sentinels: dict) -> DataFrame:
    """Rows that carry every fallback value at once."""
    cond = F.lit(True)
    for c, v in sentinels.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.filter(cond)


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One row per exact (movie_id, title); genres is the group's smallest non-null value.

    The survivor does not depend on input order.
    """
    return movies.groupBy("movie_id", "title").agg(F.min("genres").alias("genres"))


def duplicate_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows before, distinct keys after, and duplicates removed, in one aggregation."""
    per_key = df.groupBy(*keys).count()
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


def add_rating_year(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating_year", epoch_seconds_year(F.col("rated_at")))


def titles_containing(movies: DataFrame, text: str) -> DataFrame:
    """Rows whose title holds ``text`` as a literal, case-sensitive substring."""
    return movies.filter(F.col("title").contains(F.lit(text)))


def ratings_collected_by_user(ratings: DataFrame) -> DataFrame:
    """Each user's rating values as one ascending list, repeats kept."""
    return ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sort_array(F.collect_list("rating")).alias("ratings")
    )


def first_rows(df: DataFrame, n: int, order: Sequence[str], merge_rows: int = 20_000_000) -> DataFrame:
    """First n rows in a total order (ascending, nulls first).

    Spark's per-task top-n ends by merging (input partitions x n) rows in one
    task; while that is at most ``merge_rows`` it is used. Past it, a cutoff on
    the leading numeric key is found with ``approxQuantile`` and checked by a
    count, only rows at or below it are kept (a filter Spark pushes to the scan),
    and those are numbered with the distributed row number. Exact either way.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order]
    lead = order[0]
    numeric = isinstance(df.schema[lead].dataType, NumericType)
    if not numeric or df.rdd.getNumPartitions() * n <= merge_rows:
        return df.orderBy(*ordered).limit(n)
    total = df.count()
    if total <= n:
        return df
    share = min(1.0, 1.2 * n / total)
    while True:
        cutoff = df.approxQuantile(lead, [share], 0.001)
        keep = F.col(lead).isNull() if not cutoff else (F.col(lead).isNull() | (F.col(lead) <= F.lit(cutoff[0])))
        if share >= 1.0 or df.filter(keep).count() >= n:
            break
        share = min(1.0, share * 2)
    candidates = df.filter(keep) if share < 1.0 else df
    numbered = with_row_number(candidates, list(order), "__rank")
    return numbered.filter(F.col("__rank") <= n).drop("__rank")


def global_totals(df: DataFrame, col: str) -> DataFrame:
    """Count, sum and mean of a column's non-null values, from mergeable partials."""
    return df.filter(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum(col).alias("rating_sum"),
        (F.sum(col) / F.count(F.lit(1))).alias("rating_mean"),
    )
