"""Consecutive row numbers in a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task, and a
window per group moves a whole group into one task. Here the rows are
range-partitioned and sorted by Spark, each task numbers its own rows, and a table
with one row per (task, group) -- at most the number of tasks plus the number of
groups -- supplies each slice's starting number. A group that holds a third of all
rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import broadcast_if_small, shared_root

_PID = "__rank_task"
_MONO = "__rank_mono"
_BASE = "__rank_base"


def _as_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def with_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_number",
    partition_by: Sequence[str] = (),
    offset_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... in ``order``, restarting for each ``partition_by`` group.

    ``order`` should be a total order (add a unique key last) when the numbers must
    be reproducible; rows that tie get some consecutive numbers.
    """
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + _as_cols(order)
    shared_root(df.sparkSession)
    # Range bounds come from a sample, so two evaluations could split rows
    # differently; the numbered rows are checkpointed once and read by both uses.
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Within a task the rows of one group are contiguous and in order, and the id
    # grows by one per row, so each slice needs only its size and first id.
    slices = numbered.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MONO).alias("__first")
    )
    earlier = (Window.partitionBy(*groups) if groups else Window).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {g: f"__slice_{i}" for i, g in enumerate(groups)}
    offsets = slices.select(
        F.col(_PID).alias("__slice_task"),
        *[F.col(g).alias(a) for g, a in renamed.items()],
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias(_BASE),
    )
    cond = F.col(_PID) == F.col("__slice_task")
    for g, a in renamed.items():
        cond = cond & F.col(g).eqNullSafe(F.col(a))
    joined = numbered.join(broadcast_if_small(offsets, offset_broadcast_rows), cond, "inner")
    return joined.withColumn(name, F.col(_MONO) + F.col(_BASE)).drop(
        _PID, _MONO, _BASE, "__slice_task", *renamed.values()
    )
