"""Streaming pipelines: several micro-batches, a restart from the checkpoint, a replayed
batch id and an empty batch all give the same result as one batch computation."""

import datetime as dt
import tempfile

import pytest
from kestrel.schemas import  SALES_UPDATE
from kestrel.streaming import sensors as SS


def _append_topic_file(df, topic):
    df.coalesce(1).write.mode("append").parquet(topic)


def _updates(spark, start, n):
    rows = []
    for i in range(start, start + n):
        date = "2024-12-20T10:00:00" if i % 4 else ("n/a" if i % 8 == 0 else "2025-01-03T00:00:00")
        rows.append((i, dt.datetime(2025, 1, 6, 0, 0, i % 60), 1 + i % 3, 1 + i % 2, date, None if i % 5 == 0 else float(i), None if i % 7 == 0 else ("TRUE" if i % 2 else "FALSE")))
    return spark.createDataFrame(rows, SALES_UPDATE)


def test_no_snapshot_gives_no_rows(spark):
    assert SS.read_latest_snapshot(spark, tempfile.mkdtemp(prefix="empty-")).count() == 0
