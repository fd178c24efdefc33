"""Sensor telemetry: validation, mergeable statistics, hour labels.

Statistics are kept as mergeable partials -- sums, counts, minima and maxima per
sensor -- so any split of the readings (micro-batches, a stored state plus a new
batch) combines to the statistics of the whole, and each merge is one grouped
aggregate with map-side partials. Means are derived only when published.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kestrel.functions.columns import hour_parts

# Accepted measurement ranges, bounds inclusive.
TEMPERATURE_RANGE = (-40.0, 140.0)
HUMIDITY_RANGE = (0.0, 80.0)
# Sensor id 0 means "not sent".
MISSING_SENSOR = 0

PARTIAL_COLUMNS = [
    "sensor_id",
    "temperature_sum",
    "temperature_n",
    "humidity_sum",
    "humidity_n",
    "minimum_temperature",
    "maximum_temperature",
    "minimum_humidity",
    "maximum_humidity",
    "no_of_records",
]

STATISTICS_COLUMNS = [
    "sensor_id",
    "average_temperature",
    "average_humidity",
    "minimum_temperature",
    "maximum_temperature",
    "minimum_humidity",
    "maximum_humidity",
    "no_of_records",
]


def known_sensor(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("sensor_id").isNotNull() & (F.col("sensor_id") != MISSING_SENSOR))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Known sensor, temperature and humidity present and inside their ranges."""
    t, h = F.col("temperature"), F.col("humidity")
    return known_sensor(readings).filter(t.between(*TEMPERATURE_RANGE) & h.between(*HUMIDITY_RANGE))


def sensor_anomalies(readings: DataFrame, window_ms: int = 86_400_000, least: int = 30, deviations: float = 3.0) -> DataFrame:
    """Valid readings whose temperature is far from what the sensor reported just before.

    A reading is compared with the distinct readings of the ``window_ms`` before it, if there are
    ``least`` or more: it is returned if it differs from their mean by over ``deviations`` times their
    standard deviation. Each sensor's time is cut into slices of one window's length, and every reading
    also serves as past of the next slice. So a busy sensor is shared among many tasks. The sums over a
    window are differences of running sums, which cost the same for any number of readings in it.
    """
    kept = validate_readings(readings).where("reading_ms is not null").select("sensor_id", "reading_ms", "temperature").distinct()
    slice_no = F.floor(F.col("reading_ms") / window_ms)
    sliced = kept.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "slice", F.when(F.col("own"), slice_no).otherwise(slice_no + 1)
    )
    order = Window.partitionBy("sensor_id", "slice").orderBy("reading_ms")
    value = F.col("temperature").cast(DoubleType())

    def within(column):
        before, too_old = (order.rangeBetween(Window.unboundedPreceding, -ms) for ms in (1, window_ms + 1))
        return F.coalesce(F.sum(column).over(before), F.lit(0)) - F.coalesce(F.sum(column).over(too_old), F.lit(0))

    sums = sliced.select("*", within(F.lit(1)).alias("n"), within(value).alias("total"), within(value * value).alias("squares"))
    mean = F.try_divide("total", "n")
    spread = F.sqrt(F.greatest(F.try_divide("squares", "n") - mean * mean, F.lit(0.0)))
    # A millionth of a degree covers what the running sums lose in rounding.
    return sums.where(F.col("own") & (F.col("n") >= least) & (F.abs(value - mean) > deviations * spread + 1e-6)).select(
        "sensor_id", "reading_ms", "temperature", mean.alias("baseline_mean"), F.col("n").alias("baseline_readings")
    )


def partial_statistics(readings: DataFrame) -> DataFrame:
    """Mergeable per-sensor partials; null measurements are skipped, rows all count."""
    t, h = F.col("temperature"), F.col("humidity")
    return known_sensor(readings).groupBy("sensor_id").agg(
        F.sum(t.cast(DoubleType())).alias("temperature_sum"),
        F.count(t).alias("temperature_n"),
        F.sum(h.cast(DoubleType())).alias("humidity_sum"),
        F.count(h).alias("humidity_n"),
        F.min(t).alias("minimum_temperature"),
        F.max(t).alias("maximum_temperature"),
        F.min(h).alias("minimum_humidity"),
        F.max(h).alias("maximum_humidity"),
        F.count(F.lit(1)).alias("no_of_records"),
    )


def merge_partials(*parts: DataFrame) -> DataFrame:
    """Combine partials of disjoint reading sets; a side missing a sensor is skipped."""
    union = parts[0].select(*PARTIAL_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*PARTIAL_COLUMNS))
    return union.groupBy("sensor_id").agg(
        F.sum("temperature_sum").alias("temperature_sum"),
        F.sum("temperature_n").alias("temperature_n"),
        F.sum("humidity_sum").alias("humidity_sum"),
        F.sum("humidity_n").alias("humidity_n"),
        F.min("minimum_temperature").alias("minimum_temperature"),
        F.max("maximum_temperature").alias("maximum_temperature"),
        F.min("minimum_humidity").alias("minimum_humidity"),
        F.max("maximum_humidity").alias("maximum_humidity"),
        F.sum("no_of_records").alias("no_of_records"),
    )


def finalize_statistics(partials: DataFrame) -> DataFrame:
    """Published statistics: means from sums and counts, extremes as float, row count."""
    return partials.select(
        "sensor_id",
        F.try_divide("temperature_sum", "temperature_n").alias("average_temperature"),
        F.try_divide("humidity_sum", "humidity_n").alias("average_humidity"),
        F.col("minimum_temperature").cast(FloatType()),
        F.col("maximum_temperature").cast(FloatType()),
        F.col("minimum_humidity").cast(FloatType()),
        F.col("maximum_humidity").cast(FloatType()),
        F.col("no_of_records").cast("long"),
    )


def sensor_statistics(readings: DataFrame) -> DataFrame:
    """Per-sensor mean, extremes and row count, without range validation."""
    return finalize_statistics(partial_statistics(readings))


def statistics_as_partials(stats: DataFrame) -> DataFrame:
    """Published statistics of valid readings back to partials (each row has both measures)."""
    n = F.col("no_of_records")
    return stats.select(
        "sensor_id",
        (F.col("average_temperature") * n).alias("temperature_sum"),
        n.alias("temperature_n"),
        (F.col("average_humidity") * n).alias("humidity_sum"),
        n.alias("humidity_n"),
        "minimum_temperature",
        "maximum_temperature",
        "minimum_humidity",
        "maximum_humidity",
        n.alias("no_of_records"),
    )


def merge_statistics(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Statistics of stored state and a new batch together: count-weighted means,
    extremes over both sides, counts added. With no state it is the batch."""
    if state is None:
        return batch.select(*STATISTICS_COLUMNS)
    return finalize_statistics(merge_partials(statistics_as_partials(state), statistics_as_partials(batch)))


def with_event_hour(readings: DataFrame) -> DataFrame:
    """Add zero-padded UTC year, month, day and hour text of the event time."""
    return readings.withColumns(hour_parts(F.col("reading_ms")))


def with_arrival_hour(readings: DataFrame) -> DataFrame:
    """Add zero-padded UTC year, month, day and hour text of the arrival time."""
    ts = F.col("received_at")
    return readings.withColumns(
        {
            "year": F.date_format(ts, "yyyy"),
            "month": F.date_format(ts, "MM"),
            "day": F.date_format(ts, "dd"),
            "hour": F.date_format(ts, "HH"),
        }
    )


def sensor_outages(readings: DataFrame, min_silence: timedelta = timedelta(hours=6)) -> DataFrame:
    """Periods longer than ``min_silence`` between neighbouring valid readings of a sensor.

    Readings of one time slot of that length are never further apart than it, so only
    the first and last of each slot are compared: a busy sensor costs its slots, not its readings.
    """
    length = int(min_silence.total_seconds() * 1000)
    slots = (
        validate_readings(readings)
        .where("reading_ms IS NOT NULL")
        .groupBy("sensor_id", F.floor(F.col("reading_ms") / length).alias("slot"))
        .agg(F.min("reading_ms").alias("first"), F.max("reading_ms").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("slot"))
    silent = slots.select("sensor_id", before.alias("from_ms"), F.col("first").alias("until_ms"))
    return silent.where(F.col("until_ms") - F.col("from_ms") > length).select(
        "sensor_id",
        F.timestamp_millis("from_ms").alias("silent_from"),
        F.timestamp_millis("until_ms").alias("silent_until"),
        (F.col("until_ms") - F.col("from_ms")).alias("silent_ms"),
    )
