"""Session helpers: UTC time, a shared work folder, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "kestrel"


def use_utc(spark: SparkSession) -> None:
    """All calendar logic in this package is UTC; pin the session to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and job output is
    staged); only a local session gets a private folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


# Estimated bytes per value of each column type when sizing a broadcast; text and
# nested values are counted generously.
_TYPE_BYTES = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
}
_OTHER_BYTES = 48

# Largest estimated size of a side that is broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_row_bytes(df: DataFrame) -> int:
    return sum(_TYPE_BYTES.get(f.dataType.typeName(), _OTHER_BYTES) for f in df.schema.fields) + 16


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only for a side whose size is checked to be small.

    The bound is the smaller of ``max_rows`` and ``max_bytes`` over the estimated
    row width, and the row count is checked by reading at most that many rows
    plus one. Past the bound the side is returned unhinted, so Spark plans a
    shuffle join (adaptive execution may still broadcast from runtime sizes).
    """
    bound = min(max_rows, max(1, max_bytes // estimated_row_bytes(df)))
    return F.broadcast(df) if row_count_at_most(df, bound) else df


def writer_tasks(spark: SparkSession) -> int:
    """Tasks to spread a partitioned write over: the session's shuffle partition count.

    Giving the count explicitly keeps adaptive execution from merging a small
    shuffle into one task that then writes every folder in turn.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring equal ``keys`` together for a partitioned write, but split those that hold too many rows.

    A key with over twice the rows of an average writer task is spread over as many
    tasks as its share asks for, by a hash of the whole row. Fewer keys than half
    the tasks can be that large, so their table is safe to broadcast.
    """
    tasks = writer_tasks(df.sparkSession)
    share = max(1.0, df.count() / tasks)
    named = [F.col(k).alias(f"__hot_{i}") for i, k in enumerate(keys)]
    hot = df.groupBy(*named).agg(F.ceil(F.count(F.lit(1)) / share).alias("__pieces")).where("__pieces > 2")
    same = [F.col(k).eqNullSafe(F.col(f"__hot_{i}")) for i, k in enumerate(keys)]
    piece = F.pmod(F.xxhash64(*df.columns), F.coalesce("__pieces", F.lit(1)))
    joined = df.join(F.broadcast(hot), reduce(and_, same), "left")
    return joined.withColumn("__piece", piece).repartition(tasks, *keys, "__piece").select(*df.columns)


def in_small_tasks(df: DataFrame, keys: Sequence[str], rows: int = 1_000_000) -> DataFrame:
    """Bring equal ``keys`` together in tasks of about ``rows`` rows, for grouping, joining or writing them.

    Spark shuffles into a fixed number of tasks, whose memory then grows with the table. A table that
    needs more tasks than that is dealt out here; a smaller one passes through unchanged.
    """
    tasks = -(-df.count() // rows)
    return df.repartition(tasks, *keys) if tasks > writer_tasks(df.sparkSession) else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when the input has fewer partitions.

    Inputs of many files already have many partitions and pass through unchanged;
    a few large files get spread out before expensive per-row work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions (such as writes of different tables) as
    concurrent jobs and wait for all of them; the first failure is raised."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
