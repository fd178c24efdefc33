"""Each job against its DuckDB statement on the odd tables (nulls, repeated rows,
repeated keys); the entry-point checks run the same statements on the 0.01 scale."""

import pytest

from kestrel.jobs import equipment, sensors, text
from tests.compare import assert_matches_sql

# Merging published means (mean times count) is exact only to about 1e-12.
LOOSE = {"merge_sensor_statistics": 9}


def test_validate_equipment_flags(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = equipment.validate_equipment_records(spark, data_dir).drop("reject_reason")
    assert_matches_sql(out, data_dir, equipment.VALID_EQUIPMENT_SQL)


def test_sensor_payload_roundtrip(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = sensors.sensor_payload_roundtrip(spark, data_dir).drop("payload")
    assert_matches_sql(out, data_dir, sensors.SENSOR_PAYLOAD_ROUNDTRIP_SQL)


def test_partition_profiles_cover_every_row(spark, data_root):
    from kestrel.jobs import layout

    data_dir = f"{data_root}/sf0.01"
    total = spark.read.parquet(f"{data_dir}/lineitem.parquet").count()
    for job in (layout.lineitem_partition_profile, layout.partition_profile_after_rebalance):
        rows = job(spark, data_dir).collect()
        assert sum(r.rows for r in rows) == total
        assert all(0 < len(r.first_keys) <= 5 and r.first_keys == sorted(r.first_keys) for r in rows)
