"""Event planning: bookings, task assignment, reminders, alerts and notifications.

Bookings are (id, event_type, event_date, slot_number, event_status); tasks are
(id, event_id, team_id, task_description, deadline). Everything is applied to
whole tables with joins and filters; time is an ``as_of`` argument, never the
wall clock.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import with_row_number
from kestrel.operators.tables import insert_if_absent, lookup_by_keys

# Booking statuses, and the team each team id stands for.
EVENT_STATUSES = ["SCHEDULED", "REJECTED", "CANCELLED"]
TEAMS = {1: "CATERING", 2: "ENTERTAINMENT", 3: "DECORATIONS", 4: "LOGISTICS"}
MANAGER = "MANAGER"
REMINDER_HOURS = [6, 3]


def team_receiver(team_id) -> F.Column:
    """Receiver name of a team id; null for an unknown team."""
    expr = F.lit(None).cast("string")
    for tid, name in sorted(TEAMS.items(), reverse=True):
        expr = F.when(team_id == tid, F.lit(name)).otherwise(expr)
    return expr


def insert_bookings(existing: DataFrame, requests: DataFrame):
    """Accept a request when no booking and no earlier request (smaller id) holds its
    (event_date, slot_number); accepted ones enter as SCHEDULED.

    Returns (decisions, bookings after the insert, rejected with a reason).
    """
    decided = insert_if_absent(existing, requests, ["event_date", "slot_number"], ["id"])
    decisions = decided.select(
        "id", "event_date", "slot_number", "accepted", F.when(F.col("accepted"), F.lit("SCHEDULED")).alias("event_status")
    )
    accepted = decided.filter("accepted").drop("accepted").withColumn("event_status", F.lit("SCHEDULED"))
    bookings = existing.unionByName(accepted, allowMissingColumns=True)
    rejected = decisions.filter(~F.col("accepted")).withColumn("reason", F.lit("date and slot already taken"))
    return decisions, bookings, rejected


def assign_tasks(requests: DataFrame) -> DataFrame:
    """Flatten (event_id, tasks[]) into ASSIGNED task rows numbered in list order.

    Task ids run 1, 2, 3, ... over (event_id, position) via the distributed row number.
    """
    flat = requests.select("event_id", F.posexplode("tasks").alias("pos", "task")).select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("task.team_id").cast("long").alias("team_id"),
        F.col("task.task_description").alias("task_description"),
        F.col("task.deadline").alias("deadline"),
        F.lit("ASSIGNED").alias("status"),
    )
    numbered = with_row_number(flat, ["event_id", "position"], "id")
    return numbered.select("id", "event_id", "position", "team_id", "task_description", "deadline", "status")


def deadline_reminders(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """PREPARATION_UPDATE reminders 6 and 3 hours before each deadline, strictly after ``as_of``."""
    cutoff = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")))
    hours = F.explode(F.array(*[F.lit(h) for h in REMINDER_HOURS])).alias("hours_before")
    with_hours = tasks.select(F.col("id").alias("task_id"), "team_id", F.col("deadline").cast("timestamp").alias("deadline"), hours)
    remind_at = F.col("deadline") - F.make_dt_interval(F.lit(0), F.col("hours_before"))
    return with_hours.select(
        "task_id", "team_id", F.col("hours_before").cast("int"), remind_at.alias("remind_at"), F.lit("PREPARATION_UPDATE").alias("message_type")
    ).filter(F.col("remind_at") > cutoff)


def event_alerts(bookings: DataFrame, tasks: DataFrame, as_of: date):
    """EVENT_DAY_ALERT for bookings dated ``as_of`` and PREPARATION_REMAINDER for the day
    after: one row per task to its team, and one per booking to the MANAGER.

    Returns (alerts, dead letters: tasks of unknown teams).
    """
    day = F.to_date(F.lit(str(as_of)))
    kind = F.when(F.col("event_date") == day, F.lit("EVENT_DAY_ALERT")).when(
        F.col("event_date") == F.date_add(day, 1), F.lit("PREPARATION_REMAINDER")
    )
    due = bookings.select(F.col("id").alias("booking_id"), kind.alias("message_type")).filter(F.col("message_type").isNotNull())
    with_tasks = due.join(tasks.select(F.col("event_id").alias("booking_id"), F.col("id").alias("task_id"), "team_id"), "booking_id")
    routed = with_tasks.withColumn("receiver", team_receiver(F.col("team_id")))
    to_teams = routed.filter(F.col("receiver").isNotNull()).select("booking_id", "task_id", "receiver", "message_type")
    to_manager = due.select("booking_id", F.lit(None).cast("long").alias("task_id"), F.lit(MANAGER).alias("receiver"), "message_type")
    dead = routed.filter(F.col("receiver").isNull()).select("booking_id", "task_id", "team_id", "message_type")
    return to_teams.unionByName(to_manager), dead


def task_issue_notifications(tasks: DataFrame, issues: DataFrame):
    """TASK_ALLOCATION to each task's team and ISSUE_ALERT to the MANAGER per issue.

    Returns (notifications, dead letters: tasks of unknown teams).
    """
    routed = tasks.select(F.col("id").alias("task_id"), "event_id", "team_id").withColumn("receiver", team_receiver(F.col("team_id")))
    allocation = routed.filter(F.col("receiver").isNotNull()).select(
        F.lit("TASK_ALLOCATION").alias("message_type"), "receiver", "task_id", "event_id"
    )
    alerts = issues.select(F.lit("ISSUE_ALERT").alias("message_type"), F.lit(MANAGER).alias("receiver"), "task_id", "event_id")
    dead = routed.filter(F.col("receiver").isNull()).select("task_id", "event_id", "team_id")
    return allocation.unionByName(alerts), dead


def filter_bookings(bookings: DataFrame, event_type: str | None = None, event_status: str | None = None, event_date: str | None = None) -> DataFrame:
    """Bookings meeting every supplied criterion; an unknown status or an unparsable
    date counts as not supplied. Status ignores case; type is exact."""
    cond = F.lit(True)
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    if event_status is not None and event_status.upper() in EVENT_STATUSES:
        cond = cond & (F.upper(F.col("event_status")) == F.lit(event_status.upper()))
    if event_date is not None:
        try:
            parsed = datetime.strptime(event_date, "%Y-%m-%d").date()
        except ValueError:
            parsed = None
        if parsed is not None:
            cond = cond & (F.col("event_date") == F.to_date(F.lit(parsed.isoformat())))
    return bookings.filter(cond).select("id", "event_type", "event_date", "slot_number", "event_status")


def tasks_for_events(tasks: DataFrame, event_ids: DataFrame):
    """Tasks of the listed events (each once) and the event ids that have none."""
    hits, misses = lookup_by_keys(tasks, event_ids, "event_id", "event_id")
    return hits.select(F.col("id").alias("task_id"), "event_id", "team_id"), misses
