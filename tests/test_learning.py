"""Models: recommendations and the sales forecast against held-out rows, and on small odd tables."""

from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pytest

from kestrel.plans.forecast import forecast_errors, forecast_sales
from kestrel.plans.recommendations import _best_unseen, later_hits, recommend_movies
from kestrel.sources.tables import read_table

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
BEFORE, AFTER = int(START.timestamp()) - 1, int(START.timestamp())
RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def test_recommended_movies_are_rated_later(spark, sf001):
    ratings, movies = read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies")
    found = recommend_movies(ratings, movies, START).checkpoint()
    hits, expected = later_hits(found, ratings, movies, START)
    assert hits >= 3 * expected > 0
    known = ratings.dropna().where(f"rated_at < {AFTER}")
    users, listed = known.select("user_id").distinct().count(), {r.movie_id for r in movies.collect()}
    seen = {(r.user_id, r.movie_id) for r in known.collect()}
    rows = found.collect()
    assert len({r.user_id for r in rows}) == users
    assert len({(r.user_id, r.movie_id) for r in rows} - seen) == len(rows)
    assert {r.movie_id for r in rows} <= listed
    # Learning from earlier ratings only, whatever came later.
    again = recommend_movies(ratings.where(f"rated_at < {AFTER}"), movies, START)
    assert again.exceptAll(found).count() == 0


def test_each_user_gets_all_unseen_movies_of_a_small_catalogue(spark):
    rows = [(u, m, 4.0, BEFORE) for u in range(6) for m in range(u + 1)] + [(1, 9, 2.0, AFTER), (7, 1, 2.0, AFTER), (8, None, 1.0, BEFORE), (9, 1, None, BEFORE)]
    rows += [(5_000_000_000, 77, 1.0, BEFORE)]
    movies = spark.createDataFrame([(m, "t") for m in (0, 1, 2, 3, 3, 10_000_000_000)], "movie_id long, title string")
    for block in (200_000, 2):
        got = {}
        for r in recommend_movies(spark.createDataFrame(rows, RATINGS), movies, START, k=4, block_movies=block).orderBy("user_id", "rank").collect():
            got.setdefault(r.user_id, []).append(r.movie_id)
        left = {u: {0, 1, 2, 3, 10_000_000_000} - set(range(u + 1)) for u in range(6)}
        assert {u: set(m) for u, m in got.items() if u < 6} == {u: m for u, m in left.items()}
        assert len(got[5_000_000_000]) == 4 and set(got) == {*range(6), 5_000_000_000}
        # A movie that nobody has rated yet comes last.
        assert all(got[u][-1] == 10_000_000_000 for u in range(6))
    assert recommend_movies(spark.createDataFrame([], RATINGS), movies, START).count() == 0


def test_best_movies_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    # Whole numbers, so that products are exact and many are equal.
    movies = rng.integers(-3, 4, (6_000, 4)) * rng.integers(1, 9, (6_000, 1))
    movies, ids = movies[np.argsort(-(movies**2).sum(axis=1))], rng.permutation(7_000)
    users, k = rng.integers(-3, 4, (60, 4)), 10
    seen = [rng.choice(ids, 50, replace=False).tolist() if u else ids[3:].tolist() for u in range(60)]
    catalogue = pa.table({"movie_id": ids, "factors": pa.array([*movies.astype(float).tolist(), *[None] * 1_000], pa.list_(pa.float64()))})
    asking = spark.createDataFrame([(u, users[u].astype(float).tolist(), seen[u]) for u in range(60)], "user_id long, factors array<float>, seen array<long>")
    got = {(r.user_id, r.movie_id) for r in _best_unseen(asking, catalogue, k, 4).collect()}
    want = set()
    for u in range(60):
        scores = dict(zip(ids.tolist(), [*(movies @ users[u]).tolist(), *[-1e30] * 1_000]))
        want |= {(u, m) for m in sorted(scores.keys() - set(seen[u]), key=lambda m: (-scores[m], m))[:k]}
    assert got == want


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_forecast_beats_the_series_means(spark, data_root, scale):
    folder = f"{data_root}/sf{scale}"
    sales, features = read_table(spark, folder, "weekly_sales"), read_table(spark, folder, "store_features")
    forecast = forecast_sales(sales, features, date(2024, 11, 1)).checkpoint()
    errors = forecast_errors(sales, forecast).first()
    assert errors.weeks > 100 and errors.forecast_error <= 0.85 * errors.mean_error
    assert forecast.where("predicted_sales IS NULL OR isnan(predicted_sales) OR predicted_sales < 0").count() == 0


def test_forecast_covers_every_series_and_coming_week(spark):
    cut = date(2024, 11, 1)
    sales = [(1, 1, date(2024, 1, 5), 100.0), (1, 1, date(2024, 7, 5), 300.0), (1, 2, date(2024, 1, 5), 0.0), (9, 3, date(2024, 3, 1), 50.0)]
    later = [(1, 1, cut, 9e9), (2, 1, cut, 5.0), (1, 1, None, 5.0), (0, 1, date(2024, 1, 5), 5.0), (1, 1, date(2024, 1, 5), -5.0)]
    measures = "temperature double, fuel_price double, markdown1 double, markdown2 double, markdown3 double, markdown4 double, markdown5 double, unemployment double"
    weeks = [(1, date(2024, 1, 5), "FALSE"), (1, cut, "TRUE"), (2, cut, "TRUE"), (2, date(2024, 11, 8), None)]
    features = spark.createDataFrame([(s, d, h, *[None] * 8) for s, d, h in weeks], f"store long, date date, is_holiday string, {measures}")
    shape = "store long, department int, date date, weekly_sales double"
    got = {(r.store, r.department, r.date): r.predicted_sales for r in forecast_sales(spark.createDataFrame(sales + later, shape), features, cut).collect()}
    assert set(got) == {(s, d, w) for s, d in ((1, 1), (1, 2), (9, 3)) for w in (cut, date(2024, 11, 8))}
    assert all(v >= 0 for v in got.values()) and got[1, 2, cut] == 0
    known = {(r.store, r.department, r.date): r.predicted_sales for r in forecast_sales(spark.createDataFrame(sales, shape), features, cut).collect()}
    assert got == pytest.approx(known)
    assert forecast_sales(spark.createDataFrame([], shape), features, cut).count() == 0
    assert forecast_sales(spark.createDataFrame(sales, shape), features.limit(0), cut).count() == 0
