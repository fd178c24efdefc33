"""Equipment allocation workflow, applied to whole tables of requests and decisions.

Every step takes the current tables plus a table of commands and returns the
outcome per command and the updated tables. Joins are on unique keys (employee
id, allocation id, item id); ranking within an equipment type uses the
distributed row number, so a type holding most requests is not one task.
"""

from __future__ import annotations

from collections import namedtuple
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import with_row_number
from kestrel.operators.tables import append_with_ids, latest_per_key
from kestrel.session import broadcast_if_small

# Enumerations, as stored.
EQUIPMENT_TYPES = ["LAPTOP", "TABLET", "MOUSE", "PROJECTOR", "MONITOR", "KEYBOARD"]
EQUIPMENT_CONDITIONS = ["WORKING", "UNDER_MAINTENANCE", "DAMAGED"]
APPROVAL_PENDING, REJECTED, REQUESTED = "APPROVAL_PENDING", "REJECTED", "REQUESTED"
ALLOCATED, NOT_AVAILABLE = "ALLOCATED", "NOT_AVAILABLE"
OVERDUE_RETURNED, RETURNED = "OVERDUE_RETURNED", "RETURNED"
WORKING, UNDER_MAINTENANCE, DAMAGED = "WORKING", "UNDER_MAINTENANCE", "DAMAGED"
ISSUE_RAISED = "ISSUE_RAISED"

# Row bound under which the employee table is broadcast.
EMPLOYEE_BROADCAST_ROWS = 5_000_000

RequestOutcome = namedtuple("RequestOutcome", "decisions allocations rejected")
MatchOutcome = namedtuple("MatchOutcome", "matches equipment")
ReturnOutcome = namedtuple("ReturnOutcome", "returns equipment tickets")
MaintenanceOutcome = namedtuple("MaintenanceOutcome", "tickets equipment")
CycleOutcome = namedtuple("CycleOutcome", "allocations equipment maintenance")


def active_employees(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("is_active") == F.lit(True))


def request_allocations(requests: DataFrame, employees: DataFrame, allocations: DataFrame) -> RequestOutcome:
    """Accept requests of active employees; route them for approval when they have a manager.

    Accepted requests become new allocation rows with ids after the table's largest.
    """
    staff = active_employees(employees).select(
        F.col("id").alias("employee_id"), F.col("manager_id").alias("__manager"), F.lit(True).alias("__active")
    )
    joined = requests.join(broadcast_if_small(staff, EMPLOYEE_BROADCAST_ROWS), "employee_id", "left")
    accepted = F.coalesce(F.col("__active"), F.lit(False))
    status = F.when(accepted, F.when(F.col("__manager").isNotNull(), F.lit(APPROVAL_PENDING)).otherwise(F.lit(REQUESTED)))
    decisions = joined.select(
        "request_id",
        "employee_id",
        F.when(accepted, F.col("__manager")).alias("manager_id"),
        "equipment_type",
        "request_date",
        accepted.alias("accepted"),
        status.alias("allocation_status"),
    )
    new_rows = decisions.filter("accepted").select(
        "request_id", "employee_id", "manager_id", "equipment_type", "allocation_status", "request_date"
    )
    table = append_with_ids(allocations, new_rows, ["request_id"]).select(*allocations.columns)
    rejected = decisions.filter(~F.col("accepted")).withColumn("reason", F.lit("employee is not an active employee"))
    return RequestOutcome(decisions, table, rejected)


def apply_approvals(allocations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the first decision (lowest seq) per allocation, only to pending ones."""
    first = decisions.groupBy("allocation_id").agg(F.min_by("approved", "seq").alias("approved"))
    joined = allocations.join(first.withColumnRenamed("allocation_id", "id"), "id", "left")
    applies = F.coalesce((F.col("allocation_status") == APPROVAL_PENDING) & F.col("approved").isNotNull(), F.lit(False))
    new_status = F.when(applies, F.when(F.col("approved"), F.lit(REQUESTED)).otherwise(F.lit(REJECTED))).otherwise(
        F.col("allocation_status")
    )
    return joined.select("id", new_status.alias("allocation_status"), applies.alias("decision_applied"))


def match_equipment(allocations: DataFrame, equipment: DataFrame, loan_days: int = 20) -> MatchOutcome:
    """The k-th requested allocation of a type (by request date, then id) gets the k-th
    available item of that type (by id); requests beyond the items get NOT_AVAILABLE."""
    requests = with_row_number(
        allocations.filter(F.col("allocation_status") == REQUESTED).select("id", "equipment_type", "request_date"),
        ["request_date", "id"],
        "k",
        ["equipment_type"],
    )
    items = with_row_number(
        equipment.filter(F.col("is_available") == F.lit(True)).select(F.col("id").alias("item_id"), "equipment_type"),
        ["item_id"],
        "k",
        ["equipment_type"],
    )
    joined = requests.join(items, ["equipment_type", "k"], "left")
    got = F.col("item_id").isNotNull()
    matches = joined.select(
        "id",
        "equipment_type",
        F.when(got, F.lit(ALLOCATED)).otherwise(F.lit(NOT_AVAILABLE)).alias("allocation_status"),
        F.col("item_id").alias("equipment_id"),
        F.when(got, F.date_add("request_date", loan_days)).alias("expected_return_date"),
    )
    taken = matches.filter(F.col("equipment_id").isNotNull()).select(F.col("equipment_id").alias("id"), F.lit(True).alias("__taken"))
    updated = (
        equipment.join(taken, "id", "left")
        .withColumn("is_available", F.when(F.col("__taken"), F.lit(False)).otherwise(F.col("is_available")))
        .select(*equipment.columns)
    )
    return MatchOutcome(matches, updated)


def process_returns(allocations: DataFrame, equipment: DataFrame, returns: DataFrame, as_of) -> ReturnOutcome:
    """Record returns of ALLOCATED loans on ``as_of``; overdue when ``as_of`` is after the
    due date. Each item ends as its highest-id loan's return left it: WORKING and
    available, or UNDER_MAINTENANCE and unavailable with an ISSUE_RAISED ticket."""
    day = F.to_date(F.lit(str(as_of)))
    loans = allocations.filter(F.col("allocation_status") == ALLOCATED).select("id", "equipment_id", "expected_return_date")
    asked = returns.groupBy("allocation_id").agg(F.max("needs_repair").alias("needs_repair")).withColumnRenamed("allocation_id", "id")
    done = loans.join(asked, "id", "inner")
    overdue = F.coalesce(day > F.col("expected_return_date"), F.lit(False))
    result = done.select(
        "id",
        "equipment_id",
        F.when(overdue, F.lit(OVERDUE_RETURNED)).otherwise(F.lit(RETURNED)).alias("allocation_status"),
        day.alias("return_date"),
        F.col("needs_repair").cast("boolean").alias("needs_repair"),
    )
    last_loan = latest_per_key(
        result.filter(F.col("equipment_id").isNotNull()).select("equipment_id", F.col("id").alias("seq"), "needs_repair"),
        ["equipment_id"],
    ).withColumnRenamed("equipment_id", "id")
    updated = (
        equipment.join(last_loan, "id", "left")
        .withColumn(
            "equipment_condition",
            F.when(F.col("needs_repair"), F.lit(UNDER_MAINTENANCE))
            .when(F.col("needs_repair").isNotNull(), F.lit(WORKING))
            .otherwise(F.col("equipment_condition")),
        )
        .withColumn(
            "is_available",
            F.when(F.col("needs_repair").isNotNull(), ~F.col("needs_repair")).otherwise(F.col("is_available")),
        )
        .select(*equipment.columns)
    )
    tickets = result.filter("needs_repair").select(
        F.col("equipment_id"),
        F.col("id").alias("allocation_id"),
        day.alias("reported_date"),
        F.lit(ISSUE_RAISED).alias("status"),
    )
    return ReturnOutcome(result, updated, tickets)


def close_maintenance(tickets: DataFrame, equipment: DataFrame, outcomes: DataFrame, as_of) -> MaintenanceOutcome:
    """Close tickets as WORKING or DAMAGED on ``as_of`` (no prior status needed) and give
    the item the same condition; it is available only when working."""
    day = F.to_date(F.lit(str(as_of)))
    latest = latest_per_key(outcomes.select("ticket_id", "seq", "outcome"), ["ticket_id"]).withColumnRenamed("ticket_id", "id")
    closed = tickets.join(latest, "id", "inner").select(
        "id",
        "equipment_id",
        F.col("outcome").alias("status"),
        day.alias("service_completed_on"),
        (F.col("outcome") == WORKING).alias("item_available"),
    )
    per_item = latest_per_key(
        closed.select("equipment_id", F.col("id").alias("seq"), "status", "item_available"), ["equipment_id"]
    ).withColumnRenamed("equipment_id", "id")
    updated = (
        equipment.join(per_item, "id", "left")
        .withColumn("equipment_condition", F.coalesce(F.col("status"), F.col("equipment_condition")))
        .withColumn("is_available", F.when(F.col("status").isNotNull(), F.col("item_available")).otherwise(F.col("is_available")))
        .select(*equipment.columns)
    )
    return MaintenanceOutcome(closed, updated)


def overdue_allocations(allocations: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Open loans (no return date) due strictly before ``as_of`` of active employees."""
    day = F.to_date(F.lit(str(as_of)))
    staff = active_employees(employees).select(F.col("id").alias("employee_id"))
    return (
        allocations.filter((F.col("expected_return_date") < day) & F.col("return_date").isNull())
        .join(broadcast_if_small(staff, EMPLOYEE_BROADCAST_ROWS), "employee_id", "left_semi")
        .select("id", "employee_id", "equipment_id", "allocation_status", "expected_return_date")
    )


def allocations_of_active(allocations: DataFrame, employees: DataFrame, role: str = "employee") -> DataFrame:
    """Allocations whose requester (role 'employee') or manager (role 'manager') is active."""
    column = {"employee": "employee_id", "manager": "manager_id"}[role]
    staff = active_employees(employees).select(F.col("id").alias(column))
    return allocations.join(broadcast_if_small(staff, EMPLOYEE_BROADCAST_ROWS), column, "left_semi").select(
        "id", "employee_id", "manager_id", "allocation_status"
    )


def available_equipment(equipment: DataFrame, equipment_type: str = "LAPTOP") -> DataFrame:
    return equipment.filter((F.col("equipment_type") == equipment_type) & (F.col("is_available") == F.lit(True))).select(
        "id", "name", "model", "serial_number", "equipment_type", "equipment_condition"
    )


def validate_equipment(records: DataFrame) -> DataFrame:
    """Valid or rejected per record, naming the first failed check.

    A missing condition defaults to WORKING and a missing availability to true
    before the checks.
    """
    r = records.withColumn("equipment_condition", F.coalesce("equipment_condition", F.lit(WORKING))).withColumn(
        "is_available", F.coalesce("is_available", F.lit(True))
    )

    def blank(c: str):
        return ~F.coalesce(F.col(c).rlike(r"\S"), F.lit(False))

    reason = (
        F.when(blank("name"), F.lit("name is missing"))
        .when(blank("model"), F.lit("model is missing"))
        .when(blank("serial_number"), F.lit("serial_number is missing"))
        .when(~F.coalesce(F.col("equipment_type").isin(*EQUIPMENT_TYPES), F.lit(False)), F.lit("equipment_type is not a known type"))
        .when(
            ~F.coalesce(F.col("equipment_condition").isin(*EQUIPMENT_CONDITIONS), F.lit(False)),
            F.lit("equipment_condition is not a known condition"),
        )
    )
    return r.select("id", reason.isNull().alias("is_valid"), reason.alias("reject_reason"))


def allocation_notifications(
    requested: DataFrame | None = None,
    approvals: DataFrame | None = None,
    matches: DataFrame | None = None,
    returns: DataFrame | None = None,
    closed: DataFrame | None = None,
    overdue: DataFrame | None = None,
    allocations: DataFrame | None = None,
) -> DataFrame:
    """One notification row per allocation change, addressed by receiver.

    MANAGER: ALLOCATION_REQUEST for requests awaiting approval. INVENTORY:
    EQUIPMENT_ALLOCATED, EQUIPMENT_RETURNED (working returns only) and
    MAINTENANCE_SERVICE_UPDATE. MAINTENANCE: MAINTENANCE_REQUEST for returns needing
    repair. EMPLOYEE: OVERDUE_NOTIFICATION and ALLOCATION_STATUS_UPDATE.

    ``employee_id``, ``ticket_id``, ``purpose`` and ``day`` (of the request, due date,
    return or service) are filled where the change has them; ``allocations`` tells
    which employee an approval or a match is for.
    """
    parts = []
    employee_of = None
    if allocations is not None:
        employee_of = allocations.groupBy("id").agg(F.min("employee_id").alias("employee_id"))

    def with_employee(df):
        if "employee_id" in df.columns:
            return df
        return df.withColumn("employee_id", F.lit(None)) if employee_of is None else df.join(employee_of, "id", "left")

    def note(df, receiver, kind, alloc, item, day, text, *args):
        def known(name, kind):
            return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

        parts.append(
            df.select(
                F.lit(receiver).alias("receiver"),
                F.lit(kind).alias("message_type"),
                alloc.cast("long").alias("allocation_id"),
                item.cast("long").alias("equipment_id"),
                known("employee_id", "long"),
                known("ticket_id", "long"),
                known("purpose", "string"),
                day.cast("date").alias("day"),
                F.format_string(text, *args).alias("message"),
            )
        )

    none = F.lit(None)
    if requested is not None:
        pending = requested.filter(F.col("allocation_status") == APPROVAL_PENDING)
        note(pending, "MANAGER", "ALLOCATION_REQUEST", F.col("request_id"), none, F.col("request_date"),
             "Employee %s requests a %s (request %s, %s)", F.col("employee_id"), F.col("equipment_type"),
             F.col("request_id"), F.date_format("request_date", "yyyy-MM-dd"))
    if approvals is not None:
        applied = with_employee(approvals.filter("decision_applied"))
        note(applied, "EMPLOYEE", "ALLOCATION_STATUS_UPDATE", F.col("id"), none, none,
             "Employee %s: allocation %s is now %s", F.col("employee_id"), F.col("id"), F.col("allocation_status"))
    if matches is not None:
        matches = with_employee(matches)
        got = matches.filter(F.col("allocation_status") == ALLOCATED)
        note(got, "INVENTORY", "EQUIPMENT_ALLOCATED", F.col("id"), F.col("equipment_id"), F.col("expected_return_date"),
             "Item %s allocated to employee %s (allocation %s) until %s", F.col("equipment_id"), F.col("employee_id"), F.col("id"),
             F.date_format("expected_return_date", "yyyy-MM-dd"))
        note(matches, "EMPLOYEE", "ALLOCATION_STATUS_UPDATE", F.col("id"), F.col("equipment_id"), F.col("expected_return_date"),
             "Employee %s: allocation %s is now %s", F.col("employee_id"), F.col("id"), F.col("allocation_status"))
    if returns is not None:
        note(returns.filter(~F.col("needs_repair")), "INVENTORY", "EQUIPMENT_RETURNED", F.col("id"), F.col("equipment_id"), F.col("return_date"),
             "Item %s returned from allocation %s on %s", F.col("equipment_id"), F.col("id"),
             F.date_format("return_date", "yyyy-MM-dd"))
        note(returns.filter("needs_repair"), "MAINTENANCE", "MAINTENANCE_REQUEST", F.col("id"), F.col("equipment_id"), F.col("return_date"),
             "Item %s from allocation %s needs repair, reported on %s", F.col("equipment_id"), F.col("id"),
             F.date_format("return_date", "yyyy-MM-dd"))
    if closed is not None:
        serviced = closed.withColumnRenamed("id", "ticket_id")
        note(serviced, "INVENTORY", "MAINTENANCE_SERVICE_UPDATE", none, F.col("equipment_id"), F.col("service_completed_on"),
             "Item %s serviced on %s (ticket %s): %s", F.col("equipment_id"), F.date_format("service_completed_on", "yyyy-MM-dd"),
             F.col("ticket_id"), F.col("status"))
    if overdue is not None:
        note(overdue, "EMPLOYEE", "OVERDUE_NOTIFICATION", F.col("id"), F.col("equipment_id"), F.col("expected_return_date"),
             "Employee %s: allocation %s was due on %s", F.col("employee_id"), F.col("id"),
             F.date_format("expected_return_date", "yyyy-MM-dd"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def equipment_messages(
    allocations: DataFrame, requested: DataFrame, approvals: DataFrame, matches: DataFrame, returns: DataFrame, closed: DataFrame, overdue: DataFrame
) -> DataFrame:
    """One message per change, with just the fields that its type carries; the others are null.

    ``subject_id`` is the allocation's id, for service updates the ticket's. The employee and the purpose
    are those of the allocation.
    """

    def message(changes, kind, receiver, subject="id", of_employee=False, purpose=False, **fields):
        fields = {"equipment_id": "bigint", "equipment_type": "string", "status": "string", "event_date": "date"} | fields
        # A field is a column of the changes, or a null of its type.
        values = [(F.lit(None).cast(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
        flags = [F.lit(of_employee).alias("of_employee"), F.lit(purpose).alias("with_purpose")]
        return changes.select(F.lit(kind).alias("message_type"), F.col(subject).alias("subject_id"), F.lit(receiver).alias("receiver"), *values, *flags)

    item, repair = F.col("equipment_id"), F.col("needs_repair")
    status = F.when(F.col("allocation_status") == REJECTED, REJECTED).otherwise("APPROVED")
    parts = [
        message(requested.where(F.col("allocation_status") == APPROVAL_PENDING), "ALLOCATION_REQUEST", "MANAGER", "request_id",
                of_employee=True, purpose=True, equipment_type=F.col("equipment_type"), event_date=F.col("request_date")),
        message(approvals.where("decision_applied"), "ALLOCATION_STATUS_UPDATE", "EMPLOYEE", of_employee=True, status=status),
        message(matches.where(F.col("allocation_status") == ALLOCATED), "EQUIPMENT_ALLOCATED", "INVENTORY",
                of_employee=True, equipment_id=item, event_date=F.col("expected_return_date")),
        message(returns.where(~repair), "EQUIPMENT_RETURNED", "INVENTORY", equipment_id=item, event_date=F.col("return_date")),
        message(returns.where(repair), "MAINTENANCE_REQUEST", "MAINTENANCE", equipment_id=item, event_date=F.col("return_date")),
        message(closed, "MAINTENANCE_SERVICE_UPDATE", "INVENTORY", equipment_id=item, status=F.col("status")),
        message(overdue, "OVERDUE_NOTIFICATION", "EMPLOYEE", of_employee=True, equipment_id=item, event_date=F.col("expected_return_date")),
    ]
    known = allocations.groupBy(F.col("id").alias("known_id")).agg(F.min(F.struct("employee_id", "purpose")).alias("known"))
    joined = reduce(DataFrame.unionByName, parts).join(known, F.col("of_employee") & (F.col("subject_id") == F.col("known_id")), "left")
    purpose = F.when(F.col("with_purpose"), F.col("known.purpose")).alias("purpose")
    return joined.select(
        "message_type", "subject_id", "receiver", F.col("known.employee_id").alias("employee_id"),
        "equipment_id", "equipment_type", "status", "event_date", purpose,
    )


def message_text(messages: DataFrame) -> Column:
    """All fields of a message that are not null, as ``name value`` pairs."""
    named = [c for c in messages.columns if c not in ("message_type", "receiver")]
    return F.concat_ws(", ", *[F.concat(F.lit(c.replace("_", " ") + " "), F.col(c).cast("string")) for c in named])


def run_cycle(
    allocations: DataFrame,
    equipment: DataFrame,
    decisions: DataFrame,
    returns: DataFrame,
    inspections: DataFrame,
    as_of,
    loan_days: int = 20,
) -> CycleOutcome:
    """One run of approval, matching, return and repair; the three tables it leaves agree with each other.

    ``decisions`` and ``returns`` are as for ``apply_approvals`` and ``process_returns``;
    only loans from before the run are returned. ``inspections`` (equipment_id, outcome) tells
    the condition that each item under maintenance is found in; an item without one
    stays there. An item given out in this run stays locked for it: neither an older loan's
    return nor a repair makes it available. Items freed in this run wait for the next.

    A ticket is opened for each return that needs repair, and for each item that was under
    maintenance before. It is closed with its item: as inspected, or as WORKING if a
    later loan's return left the item in order. Tickets are numbered by item, then allocation.
    """
    day = F.to_date(F.lit(str(as_of)))
    approved = apply_approvals(allocations, decisions).select("id", F.col("allocation_status").alias("__status"))
    decided = allocations.join(approved, "id").withColumn("allocation_status", F.col("__status")).drop("__status")
    # Used for both tables below, so that the numbering behind it is done once.
    matches = match_equipment(decided, equipment, loan_days).matches.checkpoint()
    given_out = matches.where("equipment_id IS NOT NULL").select(F.col("equipment_id").alias("id"), F.lit(True).alias("__locked"))
    returned = process_returns(allocations, equipment, returns, as_of)

    changes = matches.select(
        "id", "allocation_status", "equipment_id", "expected_return_date", F.lit(None).cast("date").alias("return_date"), F.lit(True).alias("matched")
    ).unionByName(
        returned.returns.select(
            "id", "allocation_status", "equipment_id", F.lit(None).cast("date").alias("expected_return_date"), "return_date", F.lit(False).alias("matched")
        )
    )
    changes = changes.select("id", *[F.col(c).alias(f"__{c}") for c in changes.columns if c != "id"])
    updated = decided.join(changes, "id", "left").withColumns(
        {
            "allocation_status": F.coalesce("__allocation_status", "allocation_status"),
            **{c: F.when(F.col("__matched"), F.col(f"__{c}")).otherwise(F.col(c)) for c in ("equipment_id", "expected_return_date")},
            "return_date": F.coalesce("__return_date", "return_date"),
        }
    )

    found = inspections.groupBy(F.col("equipment_id").alias("id")).agg(F.min("outcome").alias("__outcome"))
    state = returned.equipment.join(found, "id", "left").join(given_out, "id", "left")
    repaired = (F.col("equipment_condition") == UNDER_MAINTENANCE) & F.col("__outcome").isNotNull()
    state = state.withColumns(
        {
            "is_available": F.when(F.col("__locked"), F.lit(False)).when(repaired, F.col("__outcome") == WORKING).otherwise(F.col("is_available")),
            "equipment_condition": F.when(repaired, F.col("__outcome")).otherwise(F.col("equipment_condition")),
        }
    ).select(*equipment.columns)

    before = equipment.where(F.col("equipment_condition") == UNDER_MAINTENANCE).select(
        F.col("id").alias("equipment_id"), F.lit(None).cast("long").alias("allocation_id"), day.alias("reported_date")
    )
    opened = before.unionByName(returned.tickets.select("equipment_id", "allocation_id", "reported_date"))
    ends = state.select(F.col("id").alias("equipment_id"), F.col("equipment_condition").alias("__end"))
    open_still = F.coalesce(F.col("__end") == UNDER_MAINTENANCE, F.lit(True))
    tickets = opened.join(ends, "equipment_id", "left").select(
        "equipment_id",
        "allocation_id",
        "reported_date",
        F.when(open_still, F.lit(ISSUE_RAISED)).otherwise(F.col("__end")).alias("status"),
        F.when(~open_still, day).alias("service_completed_on"),
    )
    tickets = with_row_number(tickets, ["equipment_id", "allocation_id"], "id")
    return CycleOutcome(updated.select(*allocations.columns), state, tickets)
