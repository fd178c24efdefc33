"""Retail sales jobs: the batch job, its four metric tables, and key comparisons."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import retail
from kestrel.plans.forecast import forecast_errors, forecast_sales
from kestrel.schemas import ENRICHED_SALES, STORE_FEATURES, STORES, WEEKLY_SALES
from kestrel.session import run_together, spread, use_utc, work_dir
from kestrel.sources import files
from kestrel.sources.tables import read_table
from kestrel.streaming.retail import write_history

log = logging.getLogger(__name__)

FORECAST_FROM = date(2024, 11, 1)
METRIC_TABLES = ("store_metrics", "department_metrics", "weekly_trends", "holiday_comparison")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_sales", WEEKLY_SALES)


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated history joined to stores and weekly conditions (not written)."""
    use_utc(spark)
    return retail.enrich_sales(
        load_history(spark, data_dir),
        read_table(spark, data_dir, "stores", STORES),
        read_table(spark, data_dir, "store_features", STORE_FEATURES),
    )


def write_metrics_json(df: DataFrame, root: str, name: str) -> str:
    """Overwrite one of the four named metric tables as JSON; other names are an error."""
    if name not in METRIC_TABLES:
        raise ValueError(f"unknown metric table {name!r}; expected one of {METRIC_TABLES}")
    path = f"{root}/{name}"
    files.write_json(df, path)
    return path


def retail_batch_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load, validate and enrich the history, then publish facts and metric tables.

    Layout under ``out_root``: ``enriched/`` (Parquet by store and date),
    ``metrics/<table>/`` (JSON), ``history/`` (the unvalidated history as
    headerless CSV, which seeds the update stream's history). Returns the
    enriched facts.
    """
    out_root = out_root or work_dir(spark, "retail")
    history = load_history(spark, data_dir)
    return publish_sales(spark, data_dir, history, out_root, lambda: write_history(history, f"{out_root}/history"))


def publish_sales(spark: SparkSession, data_dir: str, history: DataFrame, out_root: str, *more_writes: Callable[[], None]) -> DataFrame:
    """Enrich a sales history and replace the facts and the four metric tables under ``out_root``.

    ``more_writes`` run beside these writes. Returns the enriched facts.
    """
    use_utc(spark)
    enriched = retail.enrich_sales(
        spread(history),
        read_table(spark, data_dir, "stores", STORES),
        read_table(spark, data_dir, "store_features", STORE_FEATURES),
    )
    facts_path = f"{out_root}/enriched"
    # The facts feed one write and five aggregations; keep them instead of
    # re-reading the thousands of small store/date files the write produces.
    facts = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Filled before the writes start: each of them would compute the facts that others are still storing.
        facts.count()
        metrics = retail.store_metrics(facts)
        # The writes are independent; run them as concurrent jobs.
        run_together(
            lambda: files.write_partitioned(facts, facts_path, ["store", "date"]),
            lambda: write_metrics_json(metrics, f"{out_root}/metrics", "store_metrics"),
            lambda: write_metrics_json(retail.department_metrics(facts), f"{out_root}/metrics", "department_metrics"),
            lambda: write_metrics_json(retail.weekly_trends(facts), f"{out_root}/metrics", "weekly_trends"),
            lambda: write_metrics_json(retail.holiday_comparison(facts), f"{out_root}/metrics", "holiday_comparison"),
            *more_writes,
        )
        retail.top_stores(metrics, 3).show(truncate=False)
    finally:
        facts.unpersist()
    # The same rows as the written facts; recomputing them from the source tables
    # is cheaper than listing and opening one small file per store and week.
    return enriched.select(*ENRICHED_SALES.fieldNames())


def weekly_sales_forecast_job(spark: SparkSession, data_dir: str, cutoff: date = FORECAST_FROM, out_root: str | None = None) -> DataFrame:
    """Forecast the weeks from ``cutoff`` on whose conditions are published, from the sales before it.

    Stores the forecast as Parquet under ``forecast/`` and, as JSON under ``errors/``, how far it and the
    plain means of the series were off in those weeks that have been sold since.
    """
    use_utc(spark)
    out_root = out_root or work_dir(spark, "forecast")
    history = load_history(spark, data_dir)
    files.write_parquet(forecast_sales(history, read_table(spark, data_dir, "store_features", STORE_FEATURES), cutoff), f"{out_root}/forecast")
    stored = spark.read.parquet(f"{out_root}/forecast")
    files.write_json(forecast_errors(history, stored), f"{out_root}/errors")
    report = spark.read.schema("weeks long, forecast_error double, mean_error double").json(f"{out_root}/errors").first()
    log.info("absolute error over %s held-out weeks: %s, of the series means: %s", report.weeks, report.forecast_error, report.mean_error)
    return stored.select("store", "department", "date", "predicted_sales")


def store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.store_metrics(load_enriched(spark, data_dir))


def store_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.store_type_metrics(load_enriched(spark, data_dir))


def markdown_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.markdown_effect(load_enriched(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return retail.top_stores(retail.store_metrics(load_enriched(spark, data_dir)), k)


def department_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.department_metrics(load_enriched(spark, data_dir))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.weekly_trends(load_enriched(spark, data_dir))


def holiday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.holiday_comparison(load_enriched(spark, data_dir))


def store_department_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.store_department_grid(read_table(spark, data_dir, "stores", STORES), load_history(spark, data_dir))


def history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(store, department, date) of history rows with all three present."""
    return (
        load_history(spark, data_dir)
        .select("store", "department", "date")
        .dropna(subset=["store", "department", "date"])
    )


def update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(store, department, week) of update messages whose date text parses."""
    from kestrel.functions.columns import week_from_text

    return (
        read_table(spark, data_dir, "sales_updates")
        .select("store", "department", week_from_text(F.col("date")).alias("date"))
        .dropna(subset=["store", "department", "date"])
    )


def sales_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_keys(spark, data_dir).union(update_keys(spark, data_dir)).distinct()


def sales_key_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_keys(spark, data_dir).intersect(update_keys(spark, data_dir))


def sales_key_history_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_keys(spark, data_dir).subtract(update_keys(spark, data_dir))


def sales_history_to_parquet(
    spark: SparkSession, data_dir: str, out_root: str | None = None, single_file: bool = False
) -> DataFrame:
    """Seed the CSV history as the batch job does, then convert it to Parquet.

    The CSV is read back with the declared schema (unparsable cells become null)
    and written as Parquet; the result is the Parquet read back.
    """
    use_utc(spark)
    out_root = out_root or work_dir(spark, "sales-history")
    files.write_csv(load_history(spark, data_dir), f"{out_root}/csv")
    parsed = files.read_csv_typed(spark, f"{out_root}/csv", WEEKLY_SALES)
    files.write_parquet(parsed, f"{out_root}/parquet", single_file=single_file)
    return spark.read.schema(WEEKLY_SALES).parquet(f"{out_root}/parquet")


_ENRICHED_CTE = """
WITH kept AS (
  SELECT * FROM weekly_sales
  WHERE weekly_sales >= 0 AND store > 0 AND department > 0 AND date IS NOT NULL
), enriched AS (
  SELECT k.store, k.department, k.date, k.weekly_sales, k.is_holiday, s.type, s.size,
         f.temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3, f.markdown4,
         f.markdown5, f.cpi, f.unemployment
  FROM kept k
  LEFT JOIN stores s ON k.store = s.store
  LEFT JOIN store_features f ON k.store = f.store AND k.date = f.date AND k.is_holiday = f.is_holiday
)
"""

ENRICHED_SALES_SQL = _ENRICHED_CTE + "SELECT * FROM enriched"

STORE_METRICS_SQL = _ENRICHED_CTE + """
SELECT store, SUM(weekly_sales) AS total_weekly_sales,
       ROUND(AVG(weekly_sales), 2) AS average_weekly_sales, COUNT(*) AS no_of_records
FROM enriched GROUP BY store ORDER BY total_weekly_sales DESC, store
"""

TOP_STORES_SQL = STORE_METRICS_SQL + " LIMIT 3"

STORE_TYPE_METRICS_SQL = _ENRICHED_CTE + """
SELECT type, date, SUM(weekly_sales) AS total_weekly_sales, AVG(weekly_sales) AS average_weekly_sales,
  COUNT(*) AS no_of_records
FROM enriched GROUP BY type, date
"""

MARKDOWN_EFFECT_SQL = _ENRICHED_CTE + """
, long AS (
  SELECT type, store, department, date, weekly_sales, 1 AS markdown, markdown1 AS amount FROM enriched
  UNION ALL SELECT type, store, department, date, weekly_sales, 2, markdown2 FROM enriched
  UNION ALL SELECT type, store, department, date, weekly_sales, 3, markdown3 FROM enriched
  UNION ALL SELECT type, store, department, date, weekly_sales, 4, markdown4 FROM enriched
  UNION ALL SELECT type, store, department, date, weekly_sales, 5, markdown5 FROM enriched
), recorded AS (
  SELECT markdown, MIN(date) AS since FROM long WHERE amount > 0 GROUP BY markdown
), series AS (
  SELECT type, markdown, AVG(weekly_sales) FILTER (WHERE amount > 0) AS w,
    AVG(weekly_sales) FILTER (WHERE amount > 0 IS NOT TRUE) AS wo
  FROM long JOIN recorded USING (markdown) WHERE date >= since GROUP BY type, markdown, store, department
)
SELECT type, markdown, COUNT(*) AS series, AVG(w) AS sales_with, AVG(wo) AS sales_without
FROM series WHERE w IS NOT NULL AND wo IS NOT NULL GROUP BY type, markdown
"""

DEPARTMENT_METRICS_SQL = _ENRICHED_CTE + """
SELECT store, department, SUM(weekly_sales) AS total_weekly_sales FROM enriched GROUP BY store, department
"""

WEEKLY_TRENDS_SQL = _ENRICHED_CTE + """
SELECT store, department, date, weekly_sales, is_holiday,
  LAG(weekly_sales) OVER w AS previous_weekly_sales,
  weekly_sales - LAG(weekly_sales) OVER w AS weekly_trend
FROM enriched
WINDOW w AS (PARTITION BY store, department ORDER BY date, weekly_sales, is_holiday NULLS FIRST)
"""

HOLIDAY_COMPARISON_SQL = _ENRICHED_CTE + """
SELECT store, department,
  SUM(CASE WHEN is_holiday = 'TRUE' THEN weekly_sales END) AS holiday_sales,
  SUM(CASE WHEN is_holiday = 'FALSE' THEN weekly_sales END) AS non_holiday_sales
FROM enriched WHERE is_holiday IN ('TRUE', 'FALSE')
GROUP BY store, department ORDER BY holiday_sales DESC NULLS LAST
"""

STORE_DEPARTMENT_GRID_SQL = """
SELECT s.store, d.department
FROM (SELECT DISTINCT store FROM stores) s
CROSS JOIN (SELECT DISTINCT department FROM weekly_sales WHERE department > 0) d
"""

_KEYS_CTE = """
WITH h AS (
  SELECT DISTINCT store, department, date FROM weekly_sales
  WHERE store IS NOT NULL AND department IS NOT NULL AND date IS NOT NULL
), u AS (
  SELECT DISTINCT store, department, TRY_CAST(TRY_STRPTIME(SUBSTR(date, 1, 10), '%Y-%m-%d') AS DATE) AS date
  FROM sales_updates
), uk AS (SELECT * FROM u WHERE date IS NOT NULL AND store IS NOT NULL AND department IS NOT NULL)
"""

SALES_KEY_UNION_SQL = _KEYS_CTE + "SELECT * FROM h UNION SELECT * FROM uk"
SALES_KEY_INTERSECTION_SQL = _KEYS_CTE + "SELECT * FROM h INTERSECT SELECT * FROM uk"
SALES_KEY_HISTORY_ONLY_SQL = _KEYS_CTE + "SELECT * FROM h EXCEPT SELECT * FROM uk"
SALES_HISTORY_SQL = "SELECT store, department, date, weekly_sales, is_holiday FROM weekly_sales"
