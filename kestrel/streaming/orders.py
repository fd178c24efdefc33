"""Order stream pipelines: enrichment to JSON files, and event-time window totals.

Both run as Structured Streaming queries with a checkpoint, so a stopped query
resumes where it left off. The JSON file sink commits each micro-batch through
its own log, and the window totals are written per batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import orders as O
from kestrel.schemas import ENRICHED_ORDER, WINDOW_TOTAL


def enrich_order_stream(stream: DataFrame, users: DataFrame) -> DataFrame:
    """Decode each message and left-join it to the static user table (stateless)."""
    return O.enrich_orders(O.decode_orders(stream, keep=("msg_offset",)), users).select(*ENRICHED_ORDER.fieldNames())


def run_order_enrichment(stream: DataFrame, users: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append enriched orders as JSON files; returns the started query."""
    writer = (
        enrich_order_stream(stream, users)
        .writeStream.format("json")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_enriched_orders(spark: SparkSession, out_path: str) -> DataFrame:
    """Committed rows of the enrichment sink (the sink's log hides partial batches)."""
    return spark.read.schema(ENRICHED_ORDER).json(out_path)


def run_window_totals(stream: DataFrame, out_path: str, checkpoint: str, width: str = "10 seconds", available_now: bool = True):
    """Write each micro-batch's own sum per window; returns the started query.

    The query keeps no state, and a message counts however late it arrives.
    """

    def write_sums(batch: DataFrame, batch_id: int) -> None:
        O.windowed_amounts(O.decode_orders(batch, keep=()), width).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_sums).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_window_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Total of every window over all micro-batches."""
    sums = spark.read.schema(WINDOW_TOTAL).parquet(out_path)
    return sums.groupBy("window_start", "window_end").agg(F.sum("total_amount").alias("total_amount"))
