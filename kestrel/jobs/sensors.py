"""Sensor telemetry jobs over the sensor_readings table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from kestrel.functions import binary_records as B
from kestrel.plans import sensors as P
from kestrel.schemas import SENSOR_READING
from kestrel.session import use_utc, work_dir
from kestrel.sources import lake
from kestrel.sources.tables import read_table
from kestrel.streaming import sensors as S
from kestrel.streaming import transport

# Micro-batches the readings table is replayed in when it stands in for a live topic.
STATE_SPLIT = "2025-03-08 00:00:00"
RETENTION_AS_OF = datetime(2025, 3, 15)

READINGS_WITH_ARRIVAL = StructType(list(SENSOR_READING.fields) + [StructField("received_at", TimestampType())])


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings", READINGS_WITH_ARRIVAL)


def sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sensor_statistics(_readings(spark, data_dir))


def run_stream(spark: SparkSession, data_dir: str, root: str) -> str:
    """Replay the readings (in arrival order) through the streaming pipeline into ``root``."""
    stream = transport.replay(_readings(spark, data_dir), f"{root}/topic", "received_at", READINGS_WITH_ARRIVAL)
    S.run_sensor_pipeline(stream, f"{root}/out", f"{root}/checkpoint", clock="arrival").awaitTermination()
    return f"{root}/out"


def sensor_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out = run_stream(spark, data_dir, out_root or work_dir(spark, "sensor-stream"))
    return S.current_statistics(spark, out)


def latest_sensor_snapshot(spark: SparkSession, data_dir: str, sensor_id: int | None = None) -> DataFrame:
    out = run_stream(spark, data_dir, work_dir(spark, "sensor-snapshot"))
    return S.read_latest_snapshot(spark, out, sensor_id)


def sensor_batch_hour_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings filed by the hour each replayed micro-batch ran, counted per hour folder."""
    out = run_stream(spark, data_dir, work_dir(spark, "sensor-batch-archive"))
    archived = S.read_archived_readings(spark, f"{out}/archive_batch_hour")
    return archived.groupBy(*lake.HOUR_KEYS).agg(F.count(F.lit(1)).alias("readings"))


def merge_sensor_statistics(spark: SparkSession, data_dir: str, split: str = STATE_SPLIT) -> DataFrame:
    """Statistics of readings before ``split`` merged with those from ``split`` on."""
    valid = P.validate_readings(_readings(spark, data_dir))
    before = F.col("received_at") < F.to_timestamp(F.lit(split))
    state = P.sensor_statistics(valid.filter(before))
    batch = P.sensor_statistics(valid.filter(~before))
    return P.merge_statistics(state, batch)


def sensor_event_hour_archive(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Archive valid readings by event hour, then count what each hour folder holds."""
    out_path = out_path or work_dir(spark, "sensor-event-archive")
    valid = P.validate_readings(_readings(spark, data_dir)).select(*SENSOR_READING.fieldNames())
    S.archive_by_event_hour(valid, out_path)
    archived = S.read_archived_readings(spark, out_path)
    return archived.groupBy(*lake.HOUR_KEYS).agg(F.count(F.lit(1)).alias("readings"))


def sensor_retention(
    spark: SparkSession, data_dir: str, days: int = 1, as_of: datetime = RETENTION_AS_OF, dry_run: bool = False
) -> DataFrame:
    """Archive valid readings by arrival hour, report each hour folder, expire old ones.

    The archive is written by this run, so expired folders are deleted unless
    ``dry_run``; the report is computed before anything is deleted.
    """
    root = work_dir(spark, "sensor-retention")
    valid = P.with_arrival_hour(P.validate_readings(_readings(spark, data_dir)))
    encoded = B.encode(valid, B.SENSOR_READING_FIELDS, "SensorReading", keep=lake.HOUR_KEYS)
    lake.write_hour_archive(encoded, root)
    owned = lake.hour_folders_of(valid, root)
    report = lake.retention_report(spark, root, S.ARCHIVE_SCHEMA, as_of, days)
    report_path = f"{root}_report"
    report.write.mode("overwrite").parquet(report_path)
    lake.apply_retention(spark, root, as_of, days, owned=owned, dry_run=dry_run)
    return spark.read.parquet(report_path).select("hour_start", "readings", "expired")


def sensor_payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every reading as a binary message and decode it again."""
    readings = _readings(spark, data_dir).select(*SENSOR_READING.fieldNames())
    encoded = B.encode(readings, B.SENSOR_READING_FIELDS, "SensorReading", out="payload")
    decoded = B.decode(encoded, B.SENSOR_READING_FIELDS, "SensorReading", SENSOR_READING, col="payload", keep=["payload"])
    return decoded.select("sensor_id", "reading_ms", "temperature", "humidity", "payload")


_VALID = """
SELECT * FROM sensor_readings
WHERE sensor_id IS NOT NULL AND sensor_id <> 0
  AND temperature BETWEEN -40 AND 140 AND humidity BETWEEN 0 AND 80
"""

_STATS = """
SELECT sensor_id, AVG(temperature::DOUBLE) AS average_temperature, AVG(humidity::DOUBLE) AS average_humidity,
  MIN(temperature) AS minimum_temperature, MAX(temperature) AS maximum_temperature,
  MIN(humidity) AS minimum_humidity, MAX(humidity) AS maximum_humidity, COUNT(*) AS no_of_records
FROM ({src}) r GROUP BY sensor_id
"""

SENSOR_STATISTICS_SQL = _STATS.format(src="SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND sensor_id <> 0")
VALID_SENSOR_STATISTICS_SQL = _STATS.format(src=_VALID)

SENSOR_EVENT_HOUR_ARCHIVE_SQL = """
SELECT strftime(make_timestamp(reading_ms * 1000), '%Y') AS year, strftime(make_timestamp(reading_ms * 1000), '%m') AS month,
  strftime(make_timestamp(reading_ms * 1000), '%d') AS day, strftime(make_timestamp(reading_ms * 1000), '%H') AS hour,
  COUNT(*) AS readings
FROM (""" + _VALID + """) v GROUP BY 1, 2, 3, 4
"""

SENSOR_RETENTION_SQL = """
SELECT date_trunc('hour', received_at)::TIMESTAMP AS hour_start, COUNT(*) AS readings,
  date_trunc('hour', received_at)::TIMESTAMP < TIMESTAMP '2025-03-14 00:00:00' AS expired
FROM (""" + _VALID + """) v GROUP BY 1
"""

SENSOR_PAYLOAD_ROUNDTRIP_SQL = """
SELECT COALESCE(sensor_id, 0) AS sensor_id, COALESCE(reading_ms, 0) AS reading_ms,
  COALESCE(temperature, 0) AS temperature, COALESCE(humidity, 0) AS humidity
FROM sensor_readings
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor was silent for over six hours."""
    return P.sensor_outages(_readings(spark, data_dir))


SENSOR_OUTAGES_SQL = """
WITH r AS (
  SELECT sensor_id, reading_ms, LAG(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms) AS before
  FROM sensor_readings
  WHERE sensor_id <> 0 AND temperature BETWEEN -40 AND 140 AND humidity BETWEEN 0 AND 80 AND reading_ms IS NOT NULL
)
SELECT sensor_id, epoch_ms(before) AS silent_from, epoch_ms(reading_ms) AS silent_until, reading_ms - before AS silent_ms
FROM r WHERE reading_ms - before > 21600000
"""


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from what the same sensor reported during the day before."""
    return P.sensor_anomalies(_readings(spark, data_dir))


SENSOR_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, reading_ms, temperature FROM (""" + _VALID + """) v WHERE reading_ms IS NOT NULL),
b AS (
  SELECT *, AVG(temperature::DOUBLE) OVER w AS baseline_mean, COUNT(*) OVER w AS baseline_readings,
    STDDEV_POP(temperature::DOUBLE) OVER w AS deviation
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id, reading_ms, temperature, baseline_mean, baseline_readings
FROM b WHERE baseline_readings >= 30 AND ABS(temperature::DOUBLE - baseline_mean) > 3 * deviation + 1e-6
"""
