"""Retail sales: validation, enrichment and the four metric tables.

All metrics are plain aggregates or one window over the enriched facts, so Spark
combines partial aggregates map-side before any shuffle; a store that carries a
large share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.schemas import FEATURE_MEASURES
from kestrel.session import broadcast_if_small

HOLIDAY = "TRUE"
NOT_HOLIDAY = "FALSE"

# Row bound under which a dimension is broadcast instead of shuffled.
DIMENSION_BROADCAST_ROWS = 2_000_000


def validate_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with non-negative sales, positive store and department, and a date.

    A null in any of these fails the comparison, so the row is dropped.
    """
    return sales.filter(
        (F.col("weekly_sales") >= 0)
        & (F.col("store") > 0)
        & (F.col("department") > 0)
        & F.col("date").isNotNull()
    )


def enrich_sales(sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """Validated history left-joined to its store and to that week's conditions.

    Features match on (store, date, is_holiday) with the flag compared exactly, so
    a row flagged ``true`` finds none. Repeated feature rows repeat the match.
    The store dimension is small and broadcast after a size check; features grow
    with stores times weeks, so they are broadcast only under the same check.
    """
    kept = validate_sales(sales).select("store", "department", "date", "weekly_sales", "is_holiday")
    store_dim = broadcast_if_small(stores.select("store", "type", "size"), DIMENSION_BROADCAST_ROWS)
    feature_dim = broadcast_if_small(
        features.select("store", "date", "is_holiday", *FEATURE_MEASURES), DIMENSION_BROADCAST_ROWS
    )
    joined = kept.join(store_dim, "store", "left").join(feature_dim, ["store", "date", "is_holiday"], "left")
    return joined.select(
        "store", "department", "date", "weekly_sales", "is_holiday", "type", "size", *FEATURE_MEASURES
    )


def markdown_effect(enriched: DataFrame, markdowns: int = 5) -> DataFrame:
    """Mean weekly sales per store type with and without each kind of markdown.

    A markdown counts from the first date on which any row has it. Only series (a store's department)
    with weeks of both kinds are compared, and each weighs the same. All kinds are
    summed in one pass, to one row per series.
    """
    amounts = {n: F.col(f"markdown{n}") for n in range(1, markdowns + 1)}
    since = enriched.agg(*[F.min(F.when(a > 0, F.col("date"))).alias(str(n)) for n, a in amounts.items()]).first()
    sales = F.col("weekly_sales")
    means = []
    for n, amount in amounts.items():
        recorded, given = F.col("date") >= F.lit(since[str(n)]).cast("date"), F.coalesce(amount > 0, F.lit(False))
        means.append(
            F.struct(
                F.lit(n).alias("markdown"),
                F.avg(F.when(recorded & given, sales)).alias("with"),
                F.avg(F.when(recorded & ~given, sales)).alias("without"),
            )
        )
    series = enriched.groupBy("type", "store", "department").agg(F.array(*means).alias("means"))
    return (
        series.select("type", F.inline("means"))
        .where("with is not null and without is not null")
        .groupBy("type", "markdown")
        .agg(F.count(F.lit(1)).alias("series"), F.avg("with").alias("sales_with"), F.avg("without").alias("sales_without"))
    )


def store_metrics(enriched: DataFrame) -> DataFrame:
    """Per store: total, per-row mean rounded to cents, and row count; highest total first."""
    return (
        enriched.groupBy("store")
        .agg(
            F.sum("weekly_sales").alias("total_weekly_sales"),
            F.round(F.avg("weekly_sales"), 2).alias("average_weekly_sales"),
            F.count(F.lit(1)).alias("no_of_records"),
        )
        .orderBy(F.desc("total_weekly_sales"), F.asc("store"))
    )


def top_stores(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The k stores with the highest total; the lower store id wins a tie.

    Sort and limit stay adjacent so Spark plans a per-task top-k, not a full sort.
    """
    return metrics.orderBy(F.desc("total_weekly_sales"), F.asc("store")).limit(k)


def department_metrics(enriched: DataFrame) -> DataFrame:
    """Total weekly sales per store and department."""
    return enriched.groupBy("store", "department").agg(F.sum("weekly_sales").alias("total_weekly_sales"))


def weekly_trends(enriched: DataFrame) -> DataFrame:
    """Week-over-week change per store and department, from the previous row in date order.

    A series is one store and department at weekly grain, so each window partition
    is bounded by the number of weeks (plus restated repeats), not by store size.
    """
    order = Window.partitionBy("store", "department").orderBy(
        F.col("date").asc(), F.col("weekly_sales").asc(), F.col("is_holiday").asc_nulls_first()
    )
    previous = F.lag("weekly_sales").over(order)
    return enriched.select(
        "store",
        "department",
        "date",
        "weekly_sales",
        "is_holiday",
        previous.alias("previous_weekly_sales"),
        (F.col("weekly_sales") - previous).alias("weekly_trend"),
    )


def holiday_comparison(enriched: DataFrame) -> DataFrame:
    """Holiday and non-holiday sales per store and department, in one pass.

    Only the exact flags ``TRUE`` and ``FALSE`` count; a side with no rows is null.
    """
    flag = F.col("is_holiday")
    return (
        enriched.filter(flag.isin(HOLIDAY, NOT_HOLIDAY))
        .groupBy("store", "department")
        .agg(
            F.sum(F.when(flag == HOLIDAY, F.col("weekly_sales"))).alias("holiday_sales"),
            F.sum(F.when(flag == NOT_HOLIDAY, F.col("weekly_sales"))).alias("non_holiday_sales"),
        )
        .orderBy(F.col("holiday_sales").desc_nulls_last(), "store", "department")
    )


def store_department_grid(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Every listed store paired with every department seen in the history.

    Both sides are distinct key lists; the store list is the bounded side and is
    broadcast after a size check, the departments stream past it.
    """
    store_ids = stores.select("store").distinct()
    departments = sales.select("department").filter(F.col("department") > 0).distinct()
    return departments.crossJoin(broadcast_if_small(store_ids, DIMENSION_BROADCAST_ROWS)).select("store", "department")


def store_type_metrics(enriched: DataFrame) -> DataFrame:
    """Weekly sales per store type and week: total, per-row mean and rows.

    Facts whose store is not in the store table have a null type and form their
    own group.
    """
    return enriched.groupBy("type", "date").agg(
        F.sum("weekly_sales").alias("total_weekly_sales"),
        F.avg("weekly_sales").alias("average_weekly_sales"),
        F.count(F.lit(1)).alias("no_of_records"),
    )
