"""Weekly sales forecast: one regression over all series, from the season and each week's conditions.

A series is a store and department. What is learned is how a week compares with the mean of
its series, so stores of any size teach each other the course of the year, and a series
with a single week still gets a forecast.
"""

from __future__ import annotations

from datetime import date
from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.plans.retail import DIMENSION_BROADCAST_ROWS, HOLIDAY, validate_sales
from kestrel.schemas import FEATURE_MEASURES
from kestrel.session import broadcast_if_small, shared_root

SERIES = ["store", "department"]
_HARMONICS = 4
_MEASURES = ["temperature", "fuel_price", "unemployment"]
_MARKDOWNS = [m for m in FEATURE_MEASURES if m.startswith("markdown")]
_CONDITIONS = ["holiday", "markdown", *_MEASURES]


def _amounts(features: DataFrame) -> list[Column]:
    """Means of one group of feature rows: share of holiday flags, size of the markdowns, and measures."""
    given = sum((F.greatest(F.coalesce(m, F.lit(0.0)), F.lit(0.0)) for m in _MARKDOWNS), F.lit(0.0))
    holiday = F.avg((F.upper(F.trim("is_holiday")) == HOLIDAY).cast("double"))
    return [holiday.alias("holiday"), F.avg(F.log1p(given)).alias("markdown"), *[F.avg(m).alias(m) for m in _MEASURES]]


def with_conditions(weeks: DataFrame, features: DataFrame) -> DataFrame:
    """Add each week's conditions: the store's own, else the mean of all stores that week, else of all weeks.

    The holiday share is always that of all stores, as single flags are unreliable.
    """
    own = features.groupBy("store", "date").agg(*_amounts(features))
    common = features.groupBy("date").agg(*_amounts(features))
    overall = features.agg(*_amounts(features)).first()
    own = own.select("store", "date", *[F.col(c).alias(f"own_{c}") for c in _CONDITIONS])
    common = common.select("date", *[F.col(c).alias(f"all_{c}") for c in _CONDITIONS])
    joined = weeks.join(broadcast_if_small(own, DIMENSION_BROADCAST_ROWS), ["store", "date"], "left").join(broadcast_if_small(common), "date", "left")
    filled = [F.coalesce(*[f"own_{c}"] * (c != "holiday"), f"all_{c}", F.lit(float(overall[c] or 0.0))).alias(c) for c in _CONDITIONS]
    return joined.select(*weeks.columns, *filled)


def _described(weeks: DataFrame, features: DataFrame, cutoff: date) -> DataFrame:
    """The weeks with the vector ``conditions`` that the regression sees."""
    angle = F.dayofyear("date") * (2 * pi / 365.25)
    season = [f(angle * k).alias(f"{n}{k}") for k in range(1, _HARMONICS + 1) for n, f in (("sin", F.sin), ("cos", F.cos))]
    years = (F.datediff("date", F.lit(cutoff)) / 365.25).alias("years")
    told = with_conditions(weeks, features).select("*", *season, years)
    inputs = [c for c in told.columns if c not in weeks.columns]
    return VectorAssembler(inputCols=inputs, outputCol="conditions").transform(told).select(*weeks.columns, "conditions")


def series_means(history: DataFrame) -> DataFrame:
    """Mean weekly sales per store and department."""
    return history.groupBy(*SERIES).agg(F.avg("weekly_sales").alias("mean_sales"))


def forecast_sales(sales: DataFrame, features: DataFrame, cutoff: date) -> DataFrame:
    """Expected weekly sales after ``cutoff``: store, department, date, predicted_sales, mean_sales.

    Learns from valid sales dated before the cutoff. Each series found there gets every
    date in ``features`` from the cutoff on, whether or not its own store has a row for it.
    Forecasts are never negative; a series that only ever sold nothing is expected to
    go on so. Without history or without coming weeks the result is empty.
    """
    spark = sales.sparkSession
    shared_root(spark)
    known = validate_sales(sales).where(F.col("date") < F.lit(cutoff)).select(*SERIES, "date", "weekly_sales")
    means = series_means(known).checkpoint()
    # One entry per calendar week, however large the tables are.
    coming = [r.date for r in features.select("date").where(F.col("date") >= F.lit(cutoff)).distinct().orderBy("date").collect()]
    shape = "store long, department int, date date, predicted_sales double, mean_sales double"
    if not coming:
        return spark.createDataFrame([], shape)
    weeks = means.withColumn("date", F.explode(F.array(*[F.lit(d) for d in coming])))
    # Comparing with the mean needs one; weighing by it makes errors count in money.
    compared = known.join(broadcast_if_small(means, DIMENSION_BROADCAST_ROWS), SERIES).where("mean_sales > 0")
    learned = _described(compared, features, cutoff).select("conditions", "mean_sales", (F.col("weekly_sales") / F.col("mean_sales")).alias("level"))
    if not learned.limit(1).count():
        return weeks.select(*SERIES, "date", F.lit(0.0).alias("predicted_sales"), "mean_sales")
    model = LinearRegression(featuresCol="conditions", labelCol="level", weightCol="mean_sales", predictionCol="expected", regParam=1e-3, solver="normal").fit(learned)
    expected = model.transform(_described(weeks, features, cutoff))
    level = F.greatest(F.nanvl("expected", F.lit(1.0)), F.lit(0.0))
    return expected.select(*SERIES, "date", (level * F.col("mean_sales")).alias("predicted_sales"), "mean_sales")


def forecast_errors(sales: DataFrame, forecast: DataFrame) -> DataFrame:
    """Sums of absolute errors over the valid sales that have a forecast: of the forecast and of the series means."""
    actual = validate_sales(sales).select(*SERIES, "date", "weekly_sales").join(forecast, [*SERIES, "date"])
    return actual.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum(F.abs(F.col("weekly_sales") - F.col("predicted_sales"))).alias("forecast_error"),
        F.sum(F.abs(F.col("weekly_sales") - F.col("mean_sales"))).alias("mean_error"),
    )
