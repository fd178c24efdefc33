"""Sensor telemetry pipeline: validate, archive twice, merge statistics, publish snapshots.

Each micro-batch, in ``foreachBatch``:

1. drops invalid readings;
2. writes its own partial statistics, with the hour it ran in, as one part of the state;
3. appends the readings, as binary records, to an archive by event hour and to an archive
   by the hour the batch ran (both replaced per batch id, so a replay is harmless);
4. publishes the statistics over all parts as the hour's snapshot, in JSON and as binary
   records in Parquet.

A batch that runs again replaces what it wrote before and keeps the hour that its part
names, so restarting from the stream checkpoint never counts a batch twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from kestrel.functions import binary_records as B
from kestrel.plans import sensors as P
from kestrel.schemas import SENSOR_STATISTICS
from kestrel.session import run_together
from kestrel.sources import lake
from kestrel.streaming import parts

HOUR_LABEL = "%Y-%m-%d-%H"
ARCHIVE_SCHEMA = StructType([StructField("value", BinaryType())])
PARTIALS = StructType(
    [
        StructField("sensor_id", IntegerType()),
        StructField("temperature_sum", DoubleType()),
        StructField("temperature_n", LongType()),
        StructField("humidity_sum", DoubleType()),
        StructField("humidity_n", LongType()),
        StructField("minimum_temperature", FloatType()),
        StructField("maximum_temperature", FloatType()),
        StructField("minimum_humidity", FloatType()),
        StructField("maximum_humidity", FloatType()),
        StructField("no_of_records", LongType()),
        StructField("hour", StringType()),
    ]
)


def encoded_readings(valid: DataFrame, keep=()) -> DataFrame:
    return B.encode(valid, B.SENSOR_READING_FIELDS, "SensorReading", keep=list(keep))


def archive_by_event_hour(valid: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Encoded readings under the zero-padded UTC hour of their event time."""
    lake.write_hour_archive(encoded_readings(P.with_event_hour(valid), lake.HOUR_KEYS), root, batch_id)


def _at_hour(df: DataFrame, when: datetime) -> DataFrame:
    t = when.astimezone(timezone.utc)
    return df.withColumns({"year": F.lit(f"{t:%Y}"), "month": F.lit(f"{t:%m}"), "day": F.lit(f"{t:%d}"), "hour": F.lit(f"{t:%H}")})


def archive_by_batch_hour(valid: DataFrame, root: str, batch_time: datetime, batch_id: int | None = None) -> None:
    """Encoded readings under the hour the batch ran (literal partition values)."""
    lake.write_hour_archive(encoded_readings(_at_hour(valid, batch_time), lake.HOUR_KEYS), root, batch_id, cluster=False)


def read_archived_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings of an hour archive, with their hour columns."""
    stored = lake.read_hour_archive(spark, root, ARCHIVE_SCHEMA)
    return B.decode(stored, B.SENSOR_READING_FIELDS, "SensorReading", _reading_target(), keep=lake.HOUR_KEYS)


def _reading_target() -> StructType:
    return StructType(
        [
            StructField("sensor_id", IntegerType()),
            StructField("reading_ms", LongType()),
            StructField("temperature", FloatType()),
            StructField("humidity", FloatType()),
        ]
    )


def publish_snapshot(stats: DataFrame, root: str, hour_label: str, version: int) -> None:
    """The hour's statistics as binary records in Parquet and then as JSON, which makes the snapshot count."""
    base = f"{root}/snapshots/hour={hour_label}/version={version}"
    B.encode(stats, B.SENSOR_STATISTICS_FIELDS, "AggregatedSensorReading").write.mode("overwrite").parquet(f"{base}/binary")
    stats.write.mode("overwrite").json(f"{base}/json")


def read_latest_snapshot(spark: SparkSession, root: str, sensor_id: int | None = None) -> DataFrame:
    """Rows of the newest complete snapshot, optionally for one sensor.

    No complete snapshot gives an empty result; any other failure is raised.
    """
    complete = lake.finished_folders(spark, f"{root}/snapshots/hour=*/version=*/json")
    if not complete:
        return spark.createDataFrame([], SENSOR_STATISTICS)
    newest = max(complete, key=lambda path: int(path.split("version=")[-1].split("/")[0]))
    snap = spark.read.schema(SENSOR_STATISTICS).json(newest)
    if sensor_id is not None:
        snap = snap.filter(F.col("sensor_id") == F.lit(sensor_id))
    return snap.select(*P.STATISTICS_COLUMNS)


def _add_up(rows: DataFrame) -> DataFrame:
    """Partial statistics of all parts; the hour of the last one only fills the column."""
    hours = rows.groupBy("sensor_id").agg(F.max("hour").alias("hour"))
    return P.merge_partials(rows).join(hours, "sensor_id")


def current_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics over all micro-batches so far (empty before the first)."""
    return P.finalize_statistics(P.merge_partials(parts.read_parts(spark, f"{root}/state", PARTIALS)))


def _hour_of(batch: DataFrame, batch_id: int, state_root: str, clock: str) -> str:
    """The hour that the batch ran in; a batch stopped halfway and run again later stays in that of its first attempt."""
    spark = batch.sparkSession
    first = parts.read_part(spark, state_root, batch_id, PARTIALS).first() if parts.has_part(spark, state_root, batch_id) else None
    return first.hour if first else _batch_time(batch, clock).astimezone(timezone.utc).strftime(HOUR_LABEL)


def process_batch(batch: DataFrame, batch_id: int, root: str, clock: str = "processing") -> None:
    """One micro-batch of the pipeline (see the module docstring)."""
    spark = batch.sparkSession
    state_root = f"{root}/state"
    hour_label = _hour_of(batch, batch_id, state_root, clock)
    ran_at = datetime.strptime(hour_label, HOUR_LABEL).replace(tzinfo=timezone.utc)
    readings = P.validate_readings(batch).select("sensor_id", "reading_ms", "temperature", "humidity")
    # Encode each reading once (rows spread evenly over the tasks) and store the same binary
    # records in both archives; only the event-hour archive needs clustering by hour.
    encoded = encoded_readings(P.with_event_hour(readings), lake.HOUR_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts.write_part(P.partial_statistics(readings).withColumn("hour", F.lit(hour_label)), state_root, batch_id)
        batch_hour = _at_hour(encoded.drop(*lake.HOUR_KEYS), ran_at)
        run_together(
            lambda: lake.write_hour_archive(encoded, f"{root}/archive_event_hour", batch_id),
            lambda: lake.write_hour_archive(batch_hour, f"{root}/archive_batch_hour", batch_id, cluster=False),
        )
    finally:
        encoded.unpersist()
    parts.merge_parts(spark, state_root, PARTIALS, _add_up, batch_id)
    publish_snapshot(current_statistics(spark, root), root, hour_label, batch_id)


def _batch_time(batch: DataFrame, clock: str) -> datetime:
    """When the batch ran: the wall clock, or for a replay its latest arrival time."""
    if clock == "arrival":
        latest = batch.agg(F.date_format(F.max("received_at"), "yyyy-MM-dd HH:mm:ss")).first()[0]
        if latest is not None:
            return datetime.strptime(latest, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return datetime.now(timezone.utc)


def run_sensor_pipeline(stream: DataFrame, root: str, checkpoint: str, clock: str = "processing", available_now: bool = True):
    """Start the pipeline on a stream of readings; ``clock='arrival'`` labels each batch
    with its latest arrival time instead of the wall clock (for replays)."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root, clock))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()
