"""Taking in raw JSON records: valid ones are stored as tables, the others are kept apart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.records import Field, check_records, split_records
from kestrel.session import run_together, work_dir


def record_intake_job(
    spark: SparkSession, records: Mapping[str, tuple[DataFrame, Sequence[Field]]], out_root: str | None = None
) -> dict[str, DataFrame]:
    """Check each entity's records (column ``payload``) against its fields and store them.

    Valid records go to ``valid/<entity>/`` with typed columns and defaults, the others to
    ``rejected/<entity>/`` with their raw text, problem and first bad field. Both folders must
    not exist yet. Returns the checked records of each entity, read back from ``checked/<entity>/``.
    """
    out_root = out_root or work_dir(spark, "intake")
    stored = {}
    for entity, (rows, fields) in records.items():
        path = f"{out_root}/checked/{entity}"
        check_records(rows, fields).write.parquet(path)
        stored[entity] = spark.read.parquet(path)
        valid, rejected = split_records(stored[entity])
        run_together(
            lambda: valid.write.parquet(f"{out_root}/valid/{entity}"),
            lambda: rejected.write.parquet(f"{out_root}/rejected/{entity}"),
        )
    return stored
