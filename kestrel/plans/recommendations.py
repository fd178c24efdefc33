"""Movie recommendations learned from who rated what."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import with_row_number

SECONDS_A_DAY = 86_400
_USERS_AT_ONCE = 1_024
_MOVIES_AT_ONCE = 2_048
# Below any score of a rated movie.
_UNRATED = -1e30


def known_interest(ratings: DataFrame, cutoff: datetime, half_life_days: float) -> DataFrame:
    """How much each user cared for each movie rated before ``cutoff``: user_id, movie_id, interest.

    Rating a movie counts as interest whatever the stars, as the aim is to foresee what is
    rated next; it halves with every ``half_life_days``. Repeated ratings count once, at
    their latest time. Rows with a null user, movie, rating or time are left out.
    """
    end = int(cutoff.timestamp())
    known = ratings.where(F.col("rated_at") < end).dropna(subset=["user_id", "movie_id", "rating"])
    days = (F.lit(end) - F.max("rated_at")) / SECONDS_A_DAY
    return known.groupBy("user_id", "movie_id").agg(F.pow(F.lit(0.5), days / half_life_days).alias("interest"))


def _numbered(ids: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct id with a small number, as the model takes no large ids."""
    numbered = with_row_number(ids.select(column).distinct(), [F.col(column)], name)
    return numbered.withColumn(name, F.col(name).cast("int"))


def _best_unseen(users: DataFrame, movies: pa.Table, k: int, rank: int) -> DataFrame:
    """Each user's ``k`` best movies of a block: the highest product of factors, then the smaller id.

    The block is in descending order of the length of the factors, and movies that nobody rated
    yet come last. No product exceeds that of the two lengths, so a user is done as
    soon as the ``k`` best so far are above what the next movies can reach.
    """
    vectors = movies.column("factors").combine_chunks()
    rated = len(vectors) - vectors.null_count
    factors = vectors.flatten().to_numpy().astype(np.float32).reshape(-1, rank)
    shared = users.sparkSession.sparkContext.broadcast((movies.column("movie_id").to_numpy(), factors))

    def best_of(own: np.ndarray, seen_by: np.ndarray, seen: np.ndarray, ids: np.ndarray, factors: np.ndarray):
        """Row numbers, places of movies and scores; movie ``seen[i]`` is left out for row ``seen_by[i]``."""
        lengths, reach = np.linalg.norm(factors, axis=1), np.linalg.norm(own, axis=1) * 1.0001
        scores, places = np.full((len(own), k), -np.inf, np.float32), np.zeros((len(own), k), np.int64)
        for start in [*range(0, rated, _MOVIES_AT_ONCE), *range(rated, len(ids), _MOVIES_AT_ONCE)]:
            least = scores.min(axis=1)
            open_rows = np.flatnonzero(least <= reach * lengths[start] if start < rated else least == -np.inf)
            if not len(open_rows):
                continue
            end = min(start + _MOVIES_AT_ONCE, rated if start < rated else len(ids))
            new = own[open_rows] @ factors[start:end].T if start < rated else np.full((len(open_rows), end - start), _UNRATED, np.float32)
            at = np.full(len(own), -1)
            at[open_rows] = np.arange(len(open_rows))
            first, last = np.searchsorted(seen, [start, end])
            rows = at[seen_by[first:last]]
            new[rows[rows >= 0], seen[first:last][rows >= 0] - start] = -np.inf
            both = np.concatenate([scores[open_rows], new], axis=1)
            enough = np.partition(both, both.shape[1] - k, axis=1)[:, both.shape[1] - k]
            row, column = np.nonzero((both >= enough[:, None]) & (both > -np.inf))
            place = np.where(column < k, places[open_rows[row], np.minimum(column, k - 1)], column - k + start)
            order = np.lexsort((ids[place], -both[row, column], row))
            row, column, place = row[order], column[order], place[order]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            kept = nth < k
            scores[open_rows] = -np.inf
            scores[open_rows[row[kept]], nth[kept]] = both[row[kept], column[kept]]
            places[open_rows[row[kept]], nth[kept]] = place[kept]
        row, column = np.nonzero(scores > -np.inf)
        return row, places[row, column], scores[row, column]

    def recommend(batches):
        ids, factors = shared.value
        by_id = np.argsort(ids)
        for whole in batches:
            for start in range(0, whole.num_rows, _USERS_AT_ONCE):
                batch = whole.slice(start, _USERS_AT_ONCE)
                own = batch.column("factors").flatten().to_numpy().reshape(batch.num_rows, -1)
                seen = batch.column("seen")
                rows = np.repeat(np.arange(batch.num_rows), np.diff(seen.offsets.to_numpy()))
                movies = seen.flatten().to_numpy()
                place = by_id[np.minimum(np.searchsorted(ids, movies, sorter=by_id), len(ids) - 1)]
                there = np.flatnonzero(ids[place] == movies)
                there = there[np.argsort(place[there])]
                row, place, score = best_of(own, rows[there], place[there], ids, factors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("user_id").take(pa.array(row)), pa.array(ids[place]), pa.array(score)], ["user_id", "movie_id", "score"]
                )

    return users.mapInArrow(recommend, "user_id long, movie_id long, score float")


def recommend_movies(
    ratings: DataFrame,
    movies: DataFrame,
    cutoff: datetime,
    k: int = 10,
    half_life_days: float = 730.0,
    factors: int = 8,
    block_movies: int = 1_000_000,
) -> DataFrame:
    """The ``k`` movies of the catalogue that each user is most likely to rate next: user_id, rank, movie_id.

    Every user with a rating before ``cutoff`` gets movies not rated by then, fewer than ``k``
    only if no more are left. Users and movies are described by a few factors each, fitted
    to all known interest. The catalogue is searched ``block_movies`` at a time within each
    task, strongest movies first, and scores are never stored for more than ``k`` movies a user and block.
    """
    spark = ratings.sparkSession
    interest = known_interest(ratings, cutoff, half_life_days).checkpoint()
    catalogue = movies.select("movie_id").dropna().distinct()
    if not interest.limit(1).count():
        return spark.createDataFrame([], "user_id long, rank int, movie_id long")
    users, items = _numbered(interest, "user_id", "user"), _numbered(interest, "movie_id", "item")
    learned = interest.join(users, "user_id").join(items, "movie_id").select("user", "item", F.col("interest").cast("float").alias("interest"))
    model = ALS(
        userCol="user", itemCol="item", ratingCol="interest", implicitPrefs=True, rank=factors, alpha=4.0, regParam=0.1, maxIter=8, seed=0
    ).fit(learned)

    seen = interest.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    own = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("factors"))
    asking = users.join(own, "user").join(seen, "user_id").select("user_id", "factors", "seen").checkpoint()
    of_movie = items.join(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("factors")), "item")
    length = F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x)
    described = with_row_number(
        catalogue.join(of_movie, "movie_id", "left").select("movie_id", "factors"), [length.desc_nulls_last(), F.col("movie_id")], "place"
    )
    best = None
    for first in range(0, described.count(), block_movies):
        block = described.where(F.col("place").between(first + 1, first + block_movies)).orderBy("place").select("movie_id", "factors").toArrow()
        part = _best_unseen(asking, block, k, factors)
        best = part if best is None else best.unionByName(part)
    if best is None:
        return spark.createDataFrame([], "user_id long, rank int, movie_id long")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id")


def later_hits(recommended: DataFrame, ratings: DataFrame, movies: DataFrame, cutoff: datetime) -> tuple[int, float]:
    """How many recommended pairs were rated from ``cutoff`` on, and how many random unseen movies would be expected to be."""
    catalogue = movies.select("movie_id").dropna().distinct().checkpoint()
    listed = ratings.dropna(subset=["user_id", "movie_id", "rating"]).join(catalogue, "movie_id", "left_semi")
    end = int(cutoff.timestamp())
    pairs = listed.groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    given = recommended.groupBy("user_id").agg(F.count(F.lit(1)).alias("given"))
    per_user = pairs.groupBy("user_id").agg(F.count_if(F.col("first") < end).alias("seen"), F.count_if(F.col("first") >= end).alias("new"))
    chance = F.try_divide(F.col("new") * F.col("given"), F.lit(catalogue.count()) - F.col("seen"))
    expected = per_user.join(given, "user_id").agg(F.sum(chance)).first()[0]
    hits = recommended.join(pairs.where(F.col("last") >= end), ["user_id", "movie_id"], "left_semi").count()
    return hits, expected or 0.0
