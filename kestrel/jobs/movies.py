"""Movie and rating jobs: genre averages, release years, dedupe, partitioned copies."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from kestrel.plans import movies as M
from kestrel.plans.recommendations import later_hits, recommend_movies
from kestrel.schemas import MOVIES, RATINGS
from kestrel.session import use_utc, work_dir
from kestrel.sources import files
from kestrel.sources.tables import read_table

log = logging.getLogger(__name__)

RECOMMEND_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
RATING_ORDER = ["rated_at", "user_id", "movie_id", "rating"]


def movie_genre_ratings_job(spark: SparkSession, movies_csv: str, ratings_csv: str, out_path: str) -> DataFrame:
    """Average rating per genre from CSV inputs (header, inferred types), stored as Parquet."""
    movies = files.read_csv_inferred(spark, movies_csv)
    ratings = files.read_csv_inferred(spark, ratings_csv)
    files.write_parquet(M.genre_average_rating(movies, ratings), out_path)
    return spark.read.parquet(out_path)


def ratings_by_user_job(spark: SparkSession, data_dir: str, out_path: str | None = None, user_id: int | None = None) -> DataFrame:
    """Complete ratings stored by user; one user's partition is read back and checked.

    Partitioning by user makes one folder per user; the rows are clustered by user
    first so each folder is written by one task as one file.
    """
    out_path = out_path or work_dir(spark, "ratings-by-user")
    kept = M.drop_incomplete(read_table(spark, data_dir, "ratings", RATINGS), ["user_id", "movie_id", "rating"])
    kept = kept.select("user_id", "movie_id", "rating")
    files.write_partitioned(kept, out_path, ["user_id"])
    if user_id is None:
        user_id = kept.agg(F.min("user_id")).first()[0]
    if user_id is not None:
        schema = StructType([StructField("movie_id", LongType()), kept.schema["rating"], StructField("user_id", LongType())])
        part = files.read_partition(spark, out_path, schema, user_id=user_id)
        others = part.filter(F.col("user_id") != F.lit(user_id)).limit(1).count()
        if others:
            raise AssertionError(f"partition user_id={user_id} holds other users")
    # The same rows as the stored ones, without listing and opening a file for each user.
    return kept


def movie_release_year_job(spark: SparkSession, movies_json: str, out_root: str) -> DataFrame:
    """Release years from titles of a JSON-lines catalogue; defaulted titles are repaired.

    Writes (movie_id, release_year) as JSON under ``years/`` and the movies whose
    year defaulted to 9999 under ``defaulted/``.
    """
    raw = files.read_json_lines(spark, movies_json)
    movies = raw.select(F.col("movie_id").cast(LongType()).alias("movie_id"), F.col("title").cast("string").alias("title"))
    years = M.with_release_year(movies)
    files.write_json(years.select("movie_id", "release_year"), f"{out_root}/years")
    files.write_json(M.find_defaulted(years, {"release_year": M.UNKNOWN_YEAR}), f"{out_root}/defaulted")
    return years.select("movie_id", "title", F.col("release_year").cast(IntegerType()))


def movie_recommendation_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMEND_FROM, k: int = 10, out_path: str | None = None
) -> DataFrame:
    """Recommend to each user the ``k`` unseen movies most likely to be rated next, and store them.

    Learns from ratings before ``cutoff`` only. Logs how many recommended movies were in fact
    rated later, beside the number that random choices would be expected to hit.
    """
    out_path = out_path or work_dir(spark, "recommendations")
    ratings, movies = read_table(spark, data_dir, "ratings", RATINGS), read_table(spark, data_dir, "movies", MOVIES)
    files.write_parquet(recommend_movies(ratings, movies, cutoff, k), out_path)
    stored = spark.read.parquet(out_path)
    log.info("recommended movies rated later: %s, expected at random: %s", *later_hits(stored, ratings, movies, cutoff))
    return stored


def movie_dedupe_job(spark: SparkSession, movies_csv: str, out_path: str) -> DataFrame:
    """Dedupe a CSV catalogue (declared schema) by (movie_id, title) and store it as Avro.

    Reports rows before, after and removed; the Avro copy is read back and its
    count checked against the deduplicated count.
    """
    movies = files.read_csv_typed(spark, movies_csv, MOVIES, header=True)
    audit = M.duplicate_audit(movies, ["movie_id", "title"]).first()
    log.info("movies before=%s after=%s removed=%s", audit.rows_before, audit.rows_after, audit.duplicates_removed)
    files.write_avro(M.dedupe_movies(movies), out_path)
    stored = files.read_avro(spark, out_path)
    if stored.count() != audit.rows_after:
        raise AssertionError("Avro copy count differs from the deduplicated count")
    return stored.select("movie_id", "title", "genres")


def movie_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.duplicate_audit(read_table(spark, data_dir, "movies", MOVIES), ["movie_id", "title"])


def ratings_by_year_job(spark: SparkSession, data_dir: str, out_path: str | None = None, year: int | None = None) -> DataFrame:
    """Ratings with their UTC year, stored by year; one year's partition is read back."""
    use_utc(spark)
    out_path = out_path or work_dir(spark, "ratings-by-year")
    with_year = M.add_rating_year(read_table(spark, data_dir, "ratings", RATINGS))
    files.write_partitioned(with_year, out_path, ["rating_year"])
    schema = StructType(list(RATINGS.fields) + [StructField("rating_year", IntegerType())])
    stored = spark.read.schema(schema).parquet(out_path)
    if year is None:
        year = stored.agg(F.min("rating_year")).first()[0]
    if year is not None:
        part = files.read_partition(spark, out_path, schema, rating_year=year)
        if part.filter(F.col("rating_year") != F.lit(year)).limit(1).count():
            raise AssertionError(f"partition rating_year={year} holds other years")
    return stored.select("user_id", "movie_id", "rating", "rated_at", "rating_year")


def titles_containing(spark: SparkSession, data_dir: str, text: str = "(1971)") -> DataFrame:
    return M.titles_containing(read_table(spark, data_dir, "movies", MOVIES), text)


def ratings_collected_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ratings_collected_by_user(read_table(spark, data_dir, "ratings", RATINGS))


def first_ratings(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    return M.first_rows(read_table(spark, data_dir, "ratings", RATINGS), n, RATING_ORDER)


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.global_totals(read_table(spark, data_dir, "ratings", RATINGS), "rating")


GENRE_AVERAGE_RATING_SQL = """
WITH parts AS (
  SELECT DISTINCT movie_id, TRIM(g) AS genre
  FROM movies, UNNEST(STRING_SPLIT(genres, '|')) AS t(g)
  WHERE genres IS NOT NULL
), genres AS (
  SELECT DISTINCT movie_id, CASE WHEN genre = 'Sci-Fi' THEN 'Science Fiction' ELSE genre END AS genre
  FROM parts WHERE genre <> '' AND genre NOT IN ('IMAX', '(no genres listed)')
)
SELECT g.genre, AVG(r.rating) AS average_rating, COUNT(*) AS rating_count
FROM ratings r JOIN genres g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL
GROUP BY g.genre
"""

RATINGS_BY_USER_SQL = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

RELEASE_YEAR_SQL = """
WITH p AS (SELECT DISTINCT movie_id, title FROM movies),
pos AS (
  SELECT movie_id, title,
    LENGTH(title) - STRPOS(REVERSE(title), '(') + 1 AS lo,
    LENGTH(title) - STRPOS(REVERSE(title), ')') + 1 AS lc,
    STRPOS(title, '(') > 0 AND STRPOS(title, ')') > 0 AS has_both
  FROM p
), y AS (
  SELECT movie_id, title,
    CASE WHEN has_both AND lc > lo AND regexp_full_match(SUBSTRING(title, lo + 1, lc - lo - 1), '[0-9]{4}')
         THEN CAST(SUBSTRING(title, lo + 1, lc - lo - 1) AS INTEGER) ELSE 9999 END AS release_year
  FROM pos
)
SELECT movie_id, CASE WHEN release_year = 9999 THEN title || ' (9999)' ELSE title END AS title, release_year FROM y
"""

MOVIE_DEDUPE_SQL = "SELECT movie_id, title, MIN(genres) AS genres FROM movies GROUP BY movie_id, title"

MOVIE_DUPLICATE_AUDIT_SQL = """
SELECT COUNT(*) AS rows_before,
  (SELECT COUNT(*) FROM (SELECT DISTINCT movie_id, title FROM movies)) AS rows_after,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT movie_id, title FROM movies)) AS duplicates_removed
FROM movies
"""

RATINGS_BY_YEAR_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(YEAR(TO_TIMESTAMP(rated_at)) AS INTEGER) AS rating_year FROM ratings
"""

TITLES_CONTAINING_SQL = "SELECT movie_id, title, genres FROM movies WHERE STRPOS(title, '(1971)') > 0"

RATINGS_COLLECTED_BY_USER_SQL = """
SELECT user_id, LIST_SORT(COALESCE(LIST(rating) FILTER (WHERE rating IS NOT NULL), [])) AS ratings
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

FIRST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
ORDER BY rated_at NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST LIMIT 100000
"""

RATING_TOTALS_SQL = """
SELECT COUNT(rating) AS ratings, SUM(rating) AS rating_sum, SUM(rating) / COUNT(rating) AS rating_mean FROM ratings
"""
