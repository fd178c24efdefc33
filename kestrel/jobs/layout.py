"""Layout diagnostics over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.layout import partition_profile
from kestrel.session import writer_tasks
from kestrel.sources.tables import read_table


def lineitem_partition_profile(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """Rows and first order keys of each partition of the lineitem scan."""
    return partition_profile(read_table(spark, data_dir, "lineitem").select("l_orderkey"), "l_orderkey", head)


def partition_profile_after_rebalance(spark: SparkSession, data_dir: str, partitions: int | None = None, head: int = 5) -> DataFrame:
    """The same profile after hash-rebalancing lineitem on its order key, by default over the session's shuffle partitions."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey").repartition(partitions or writer_tasks(spark), "l_orderkey")
    return partition_profile(li, "l_orderkey", head)
