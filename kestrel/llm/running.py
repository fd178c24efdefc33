"""Running totals over a whole table in a total order, without a single task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.session import broadcast_if_small, shared_root


def with_total_before(df: DataFrame, value: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the sum of the long column ``value`` over all rows that come earlier in ``order``.

    Rows are range-partitioned and each task adds up its own; one total per task then
    supplies what lies before it. Null values count as 0. Rows that tie in ``order``
    follow each other in some order. An empty table stays empty.
    """
    shared_root(df.sparkSession)
    schema = StructType([*df.schema.fields, StructField(name, LongType())])

    def add(batches):
        total = 0
        for batch in batches:
            values = batch.column(value).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(values)
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums - values)], schema.names)

    # Range bounds come from a sample; the checkpoint keeps both uses on the same split.
    summed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(add, schema)
        .withColumn("__task", F.spark_partition_id())
        .checkpoint()
    )
    tasks = summed.groupBy(F.col("__task").alias("__slice")).agg(F.sum(value).alias("__sum"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("__slice", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    return (
        summed.join(broadcast_if_small(before), F.col("__task") == F.col("__slice"))
        .withColumn(name, F.col(name) + F.col("__before"))
        .drop("__task", "__slice", "__before")
    )
