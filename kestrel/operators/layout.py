"""How a table is laid out over Spark partitions, to see skew before rebalancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, key: str, head: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """Rows per Spark partition of ``df`` and the first ``head`` keys of each.

    One row per non-empty partition: ``partition_id``, ``rows``, ``first_keys``
    (the smallest keys in ``order``, or in ``key`` order). The rows of one
    partition were already one task; the profile keeps at most ``head`` keys each.
    """
    tagged = df.select(F.spark_partition_id().alias("partition_id"), key, *order)
    counts = tagged.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.partitionBy("partition_id").orderBy(*(list(order) or [key])))
    firsts = (
        tagged.withColumn("__n", rank)
        .filter(F.col("__n") <= head)
        .groupBy("partition_id")
        .agg(F.array_sort(F.collect_list(F.struct("__n", F.col(key).alias("k")))).alias("__h"))
        .select("partition_id", F.col("__h.k").alias("first_keys"))
    )
    return counts.join(firsts, "partition_id").orderBy("partition_id")
