"""Published files: hot keys, replayed batches, continued tables and unreadable files."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from kestrel.jobs.retail import retail_batch_job
from kestrel.jobs.sensors import READINGS_WITH_ARRIVAL
from kestrel.plans import sensors as P
from kestrel.plans.text import sorted_lines
from kestrel.schemas import STORE_FEATURES, STORES, WEEKLY_SALES
from kestrel.sources import files
from kestrel.streaming import sensors as SS


def test_hot_key_is_written_by_several_tasks(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 40).alias("key"))
    path = tempfile.mkdtemp(prefix="hot-") + "/out"
    files.write_partitioned(rows, path, ["key"])
    back = spark.read.parquet(path)
    assert back.count() == 4000 and back.where("key IS NULL").count() == 2000
    per_key = {r.key: r.n for r in back.select("key", F.input_file_name()).distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_key.pop(None) > 1
    assert set(per_key.values()) == {1}


def test_folders_are_written_without_a_process_for_each(spark):
    def started() -> int:
        with open("/proc/stat") as stat:
            return next(int(line.split()[1]) for line in stat if line.startswith("processes"))

    path = tempfile.mkdtemp(prefix="folders-") + "/out"
    rows = spark.range(1600).selectExpr("id % 800 AS store", "DATE'2024-01-05' AS date", "id * 0.5D AS sales", "CAST(id AS string) AS flag")
    files.write_partitioned(rows.limit(4), path, ["store", "date"])
    before = started()
    files.write_partitioned(rows, path, ["store", "date"])
    assert started() - before < 800
    back = spark.read.schema(rows.schema).parquet(path)
    assert sorted(map(tuple, back.select(rows.columns).collect())) == sorted(map(tuple, rows.collect()))


def test_folders_keep_missing_keys_and_appended_rows(spark):
    path = tempfile.mkdtemp(prefix="folders-") + "/out"
    rows = spark.createDataFrame([(None, dt.date(2024, 1, 5), None), (-3, None, "a"), (-3, None, "")], "store long, date date, flag string")
    files.write_partitioned(rows.limit(1), path, ["store", "date"])
    files.write_partitioned(rows, path, ["store", "date"])
    files.write_partitioned(rows, path, ["store", "date"], mode="append")
    back = spark.read.schema(rows.schema).parquet(path).select(rows.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect() * 2))
    files.write_partitioned(rows.limit(0), path, ["store", "date"])
    assert spark.read.schema(rows.schema).parquet(path).count() == 0


def test_large_csv_is_read_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    rows = spark.range(600_000).coalesce(1)
    files.write_csv(rows, path)
    back = files.read_csv_typed(spark, path, rows.schema)
    assert back.rdd.getNumPartitions() > 1
    assert back.distinct().count() == 600_000


def test_sales_in_one_file_are_enriched_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="facts-")
    sales = spark.createDataFrame([(s, d, dt.date(2024, 1, 5), 10.0 * d, "FALSE") for s in (1, 2) for d in range(1, 30)], WEEKLY_SALES)
    tables = {"weekly_sales": sales, "stores": spark.createDataFrame([], STORES), "store_features": spark.createDataFrame([], STORE_FEATURES)}
    for name, rows in tables.items():
        files.write_parquet(rows, f"{folder}/{name}.parquet", single_file=True)
    facts = retail_batch_job(spark, folder, f"{folder}/out")
    assert facts.count() == 58
    assert facts.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1


def test_one_partition_is_read_without_the_others(spark):
    root = tempfile.mkdtemp()
    files.write_partitioned(spark.range(40).selectExpr("id % 8 AS user_id", "id AS movie_id"), root, ["user_id"])
    schema = StructType([StructField("movie_id", LongType()), StructField("user_id", LongType())])
    part = files.read_partition(spark, root, schema, user_id=3)
    assert len(part.inputFiles()) == 1
    assert sorted(map(tuple, part.collect())) == [(m, 3) for m in range(3, 40, 8)]
    assert files.read_partition(spark, root, schema, user_id=9).count() == 0


def test_batch_run_again_later_keeps_its_hour(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame([(1, 1740700302348, 20.0, 30.0, dt.datetime(2025, 3, 1))], READINGS_WITH_ARRIVAL)
    hours = iter([dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 1, 11, tzinfo=dt.timezone.utc)])
    monkeypatch.setattr(SS, "_batch_time", lambda *_: next(hours))
    publish = SS.publish_snapshot

    def stop(*_):
        raise RuntimeError("stopped before the snapshot")

    monkeypatch.setattr(SS, "publish_snapshot", stop)
    with pytest.raises(RuntimeError):
        SS.process_batch(batch, 0, root)
    monkeypatch.setattr(SS, "publish_snapshot", publish)
    SS.process_batch(batch, 0, root)
    for archive in ("archive_event_hour", "archive_batch_hour"):
        assert SS.read_archived_readings(spark, f"{root}/{archive}").count() == 1
    assert SS.read_latest_snapshot(spark, root).count() == 1


def test_broken_json_array_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    for name, text in {"a": '[{"x": 1}, {"x": "2"}]', "b": '{"x": 3}', "c": "[]"}.items():
        with open(f"{folder}/{name}.json", "w") as f:
            f.write(text)
    assert sorted(r.record for r in files.read_json_documents(spark, folder).collect()) == ['{"x": 3}', '{"x":"2"}', '{"x":1}']
    with open(f"{folder}/d.json", "w") as f:
        f.write('[{"x": 4}, {"x"')
    with pytest.raises(Exception, match="not a JSON array"):
        files.read_json_documents(spark, folder).collect()


def test_json_array_lines_are_read_apart(spark):
    folder = tempfile.mkdtemp(prefix="array lines-")
    rows = [f'{{"x":{i},"y":"],["}}' for i in range(2_000)]
    texts = {"a": "[" + ",\n".join(rows) + "]", "b": "[\n" + ",\n".join(rows) + "\n]\n", "c": '[{"x":\n1},\n{"x":2}]', "d": '{"x":3}'}
    for name, text in texts.items():
        with open(f"{folder}/{name}.json", "w") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        read = files.read_json_documents(spark, folder)
        tasks = {r.task for r in read.where("record LIKE '%y%'").select(F.spark_partition_id().alias("task")).distinct().collect()}
        assert sorted(r.record for r in read.collect()) == sorted(rows * 2 + ['{"x":1}', '{"x":2}', '{"x":3}'])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) > 4


def test_outage_is_longer_than_the_given_silence(spark):
    hour = 3_600_000
    times = [0, 6 * hour, 12 * hour + 1, 5 * hour, 30 * hour, 30 * hour]
    rows = [(1, t, 20.0, 30.0) for t in times] + [(1, 20 * hour, 20.0, 99.0), (2, 0, 20.0, 30.0)]
    readings = spark.createDataFrame(rows, "sensor_id int, reading_ms long, temperature float, humidity float")
    assert sorted(r.silent_ms for r in P.sensor_outages(readings).collect()) == [6 * hour + 1, 18 * hour - 1]


def test_equal_lines_are_numbered_apart(spark):
    texts = spark.createDataFrame([("b\na",), ("b\nb",), (None,), ("b\na",)], "text string")
    got = sorted((r.position, r.line) for r in sorted_lines(texts).collect())
    assert got == [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "b"), (6, "b")]


def test_large_tables_are_shuffled_into_more_tasks(spark):
    from kestrel.session import in_small_tasks, writer_tasks

    df = spark.range(3000).selectExpr("id DIV 3 AS k", "id")
    tasks = in_small_tasks(df, ["k"], rows=100)
    assert tasks.rdd.getNumPartitions() == 30 > writer_tasks(spark)
    # Grouping by the same key needs no second shuffle into fewer tasks.
    assert tasks.groupBy("k").count().rdd.getNumPartitions() == 30
    assert {tuple(r) for r in tasks.collect()} == {tuple(r) for r in df.collect()}
    assert in_small_tasks(df, ["k"]) is df
