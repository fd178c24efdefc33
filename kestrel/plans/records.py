"""Checking raw JSON records against the fields that their kind must have."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json_values import field, json_object, kind_of
from kestrel.plans.equipment import EQUIPMENT_CONDITIONS, EQUIPMENT_TYPES, WORKING

_STORED = {"integer": "bigint", "text": "string", "boolean": "boolean"}
Intake = namedtuple("Intake", "valid rejected")


class Field(NamedTuple):
    """One field of a record: its kind (integer, text or boolean), the texts it allows, and what stands in for it."""

    name: str
    kind: str = "text"
    required: bool = True
    allowed: Sequence[str] = ()
    default: object = None


EQUIPMENT_RECORD = (
    Field("id", "integer", required=False),
    Field("name"),
    Field("model"),
    Field("serialNumber"),
    Field("equipmentType", allowed=EQUIPMENT_TYPES),
    Field("equipmentCondition", required=False, allowed=EQUIPMENT_CONDITIONS, default=WORKING),
    Field("isAvailable", "boolean", required=False, default=True),
)
EMPLOYEE_RECORD = (
    Field("id", "integer", required=False),
    Field("name"),
    Field("department"),
    Field("designation"),
    Field("email"),
    Field("managerId", "integer", required=False),
    Field("isActive", "boolean", required=False, default=True),
)


def issue_record(reported_at: str) -> tuple[Field, ...]:
    """The fields of an event issue; one without a time counts as reported at ``reported_at``."""
    return (
        Field("id", "integer", required=False),
        Field("taskId", "integer"),
        Field("eventId", "integer"),
        Field("teamId", "integer"),
        Field("issueType"),
        Field("issueDescription"),
        Field("reportedAt", required=False, default=reported_at),
        Field("resolvedAt", required=False),
    )


def _fault(spec: Field, value: Column) -> Column:
    """What is wrong with one field: missing, type or value; null if nothing is."""
    kind = kind_of(value)
    fault = F.when(kind == "missing", F.lit("missing" if spec.required else None)).when(kind != spec.kind, "type")
    if spec.allowed:
        fault = fault.when(~F.try_variant_get(value, "$", "string").isin(*spec.allowed), "value")
    return fault


def check_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``problem``, ``bad_field`` and the typed ``record`` to rows with a JSON text in ``payload``.

    Fields are checked in their order and the first bad one is named, with ``missing``
    (absent or null), ``type`` or ``value`` as the problem. Text that is not one JSON object has the
    problem ``json`` and no field. Empty text is a value. Valid records have null in both and
    their fields, defaults filled in, in ``record``, which is null for the others. Fields that
    are not listed are ignored.
    """
    parsed = records.withColumn("__object", json_object(F.col("payload")))
    values = {f.name: field(F.col("__object"), f.name) for f in fields}
    faults = [F.struct(_fault(f, values[f.name]).alias("problem"), F.lit(f.name).alias("field")) for f in fields]
    first = F.get(F.filter(F.array(*faults), lambda f: f["problem"].isNotNull()), F.lit(0))
    typed = [F.coalesce(F.try_variant_get(values[f.name], "$", _STORED[f.kind]), F.lit(f.default).cast(_STORED[f.kind])).alias(f.name) for f in fields]
    known = F.col("__object").isNotNull()
    checked = parsed.withColumn("__first", F.when(known, first)).withColumns(
        {"problem": F.when(known, F.col("__first.problem")).otherwise("json"), "bad_field": F.col("__first.field")}
    )
    return checked.withColumn("record", F.when(F.col("problem").isNull(), F.struct(*typed))).drop("__object", "__first")


def split_records(checked: DataFrame) -> Intake:
    """Valid records as a typed table, and the others with their raw text and the first fault."""
    others = [c for c in checked.columns if c != "record"]
    return Intake(checked.where("problem IS NULL").select("record.*"), checked.where("problem IS NOT NULL").select(*others))
