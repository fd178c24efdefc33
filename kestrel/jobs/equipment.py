"""Equipment jobs over the allocations, employees and equipment tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import equipment as E
from kestrel.plans.messages import route_notifications
from kestrel.session import run_together, work_dir
from kestrel.sources.files import publish_tables
from kestrel.sources.tables import read_table
from kestrel.streaming.transport import write_records

MESSAGE_TOPIC = "equipment-allocation"
AS_OF = date(2025, 1, 15)


def tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "allocations"),
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "equipment"),
    )


def match_equipment(spark: SparkSession, data_dir: str, loan_days: int = 20, out_root: str | None = None) -> DataFrame:
    """Match requested allocations to available items; writes the updated equipment table."""
    allocations, _, equipment = tables(spark, data_dir)
    outcome = E.match_equipment(allocations, equipment, loan_days)
    out_root = out_root or work_dir(spark, "match-equipment")
    outcome.equipment.write.mode("overwrite").parquet(f"{out_root}/equipment")
    outcome.matches.write.mode("overwrite").parquet(f"{out_root}/matches")
    return spark.read.parquet(f"{out_root}/matches")


def overdue_allocations(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    allocations, employees, _ = tables(spark, data_dir)
    return E.overdue_allocations(allocations, employees, as_of)


def allocations_of_active(spark: SparkSession, data_dir: str, role: str = "employee") -> DataFrame:
    allocations, employees, _ = tables(spark, data_dir)
    return E.allocations_of_active(allocations, employees, role)


def available_equipment(spark: SparkSession, data_dir: str, equipment_type: str = "LAPTOP") -> DataFrame:
    return E.available_equipment(read_table(spark, data_dir, "equipment"), equipment_type)


def validate_equipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.validate_equipment(read_table(spark, data_dir, "equipment"))


def equipment_cycle_job(
    spark: SparkSession,
    data_dir: str,
    decisions: DataFrame,
    returns: DataFrame,
    inspections: DataFrame,
    as_of: date = AS_OF,
    loan_days: int = 20,
    out_root: str | None = None,
) -> DataFrame:
    """Take all allocations through one run of approval, matching, return and repair.

    Publishes ``allocations``, ``equipment`` and ``maintenance`` together under
    ``out_root/tables``. Returns each allocation after the run, and whether its item is
    available (null without a known item).
    """
    allocations, _, equipment = tables(spark, data_dir)
    out_root = out_root or work_dir(spark, "equipment-cycle")
    outcome = E.run_cycle(allocations, equipment, decisions, returns, inspections, as_of, loan_days)
    publish_tables(outcome._asdict(), f"{out_root}/tables")
    after = spark.read.parquet(f"{out_root}/tables/allocations")
    items = spark.read.parquet(f"{out_root}/tables/equipment").select(F.col("id").alias("equipment_id"), F.col("is_available").alias("item_available"))
    return after.join(items, "equipment_id", "left").select(
        "id", "allocation_status", "equipment_id", "expected_return_date", "return_date", "item_available"
    )


MATCH_EQUIPMENT_SQL = """
WITH r AS (
  SELECT id, equipment_type, request_date,
    ROW_NUMBER() OVER (PARTITION BY equipment_type ORDER BY request_date, id) AS k
  FROM allocations WHERE allocation_status = 'REQUESTED'
), i AS (
  SELECT id AS item_id, equipment_type, ROW_NUMBER() OVER (PARTITION BY equipment_type ORDER BY id) AS k
  FROM equipment WHERE is_available
)
SELECT r.id, r.equipment_type,
  CASE WHEN i.item_id IS NULL THEN 'NOT_AVAILABLE' ELSE 'ALLOCATED' END AS allocation_status,
  i.item_id AS equipment_id,
  CASE WHEN i.item_id IS NOT NULL THEN CAST(r.request_date + INTERVAL 20 DAY AS DATE) END AS expected_return_date
FROM r LEFT JOIN i ON r.equipment_type = i.equipment_type AND r.k = i.k
"""

OVERDUE_ALLOCATIONS_SQL = """
SELECT a.id, a.employee_id, a.equipment_id, a.allocation_status, a.expected_return_date FROM allocations a
WHERE a.expected_return_date < DATE '2025-01-15' AND a.return_date IS NULL
  AND a.employee_id IN (SELECT id FROM employees WHERE is_active)
"""

ALLOCATIONS_OF_ACTIVE_SQL = """
SELECT id, employee_id, manager_id, allocation_status FROM allocations
WHERE employee_id IN (SELECT id FROM employees WHERE is_active)
"""

AVAILABLE_EQUIPMENT_SQL = """
SELECT id, name, model, serial_number, equipment_type, equipment_condition FROM equipment
WHERE equipment_type = 'LAPTOP' AND is_available
"""

VALID_EQUIPMENT_SQL = """
SELECT id,
  (name IS NOT NULL AND TRIM(name) <> '' AND model IS NOT NULL AND TRIM(model) <> ''
   AND serial_number IS NOT NULL AND TRIM(serial_number) <> ''
   AND equipment_type IN ('LAPTOP', 'TABLET', 'MOUSE', 'PROJECTOR', 'MONITOR', 'KEYBOARD')
   AND COALESCE(equipment_condition, 'WORKING') IN ('WORKING', 'UNDER_MAINTENANCE', 'DAMAGED')) AS is_valid
FROM equipment
"""


def send_messages(messages: DataFrame, root: str) -> DataFrame:
    """Publish equipment messages to their topic, deliver each to its receiver's log, and return them as stored.

    Messages for unknown receivers go to ``dead`` instead of ``logs``.
    """
    spark = messages.sparkSession
    messages.write.parquet(f"{root}/messages")
    stored = spark.read.parquet(f"{root}/messages")
    texts = stored.select(F.lit(MESSAGE_TOPIC).alias("topic"), "receiver", "message_type", E.message_text(stored).alias("message"))
    body = F.to_json(F.struct("receiver", "message_type", "message"))
    delivered, dead = route_notifications(spark, texts)
    run_together(
        lambda: write_records(texts.select("topic", F.col("receiver").alias("key"), body.alias("value")), f"{root}/topics"),
        lambda: delivered.write.partitionBy("log").parquet(f"{root}/logs"),
        lambda: dead.write.parquet(f"{root}/dead"),
    )
    return stored
