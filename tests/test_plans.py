"""Small hand-built inputs, including odd rows, against expected results or brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.functions.columns import release_year
from kestrel.operators.ranking import with_row_number
from kestrel.plans import equipment as E
from kestrel.plans import events as V
from kestrel.plans import movies as M
from kestrel.plans import orders as O
from kestrel.plans import retail as R
from kestrel.plans import sensors as S
from kestrel.plans import text as T


def test_release_year_examples(spark):
    titles = ["A (1995)", "A (x) (1995) b", "A", "A (1995) (x)", "A (2007-)", "A (1995) (", "(12345)", "B (19a5)"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year(F.col("title"))).collect()]
    assert got == [1995, 1995, 9999, 9999, 9999, 9999, 9999, 9999]


def test_release_year_repairs_titles(spark):
    df = spark.createDataFrame([(1, "A (1995)"), (2, "B"), (2, "B"), (3, "C (1995) (")], "movie_id bigint, title string")
    got = sorted(tuple(r) for r in M.with_release_year(df).collect())
    assert got == [(1, "A (1995)", 1995), (2, "B (9999)", 9999), (3, "C (1995) ( (9999)", 9999)]


def test_sensor_statistics_golden(spark):
    rows = [(1, 120.46, 80.76), (1, 56.78, 34.56), (1, -32.56, 23.49), (2, 78.68, 54.32), (2, 0.0, 0.0)]
    df = spark.createDataFrame([(s, 1733960468159, t, h) for s, t, h in rows], "sensor_id int, reading_ms bigint, temperature float, humidity float")
    got = {r.sensor_id: r for r in S.sensor_statistics(df).collect()}
    assert got[1].average_temperature == pytest.approx(48.226665, rel=1e-6)
    assert got[1].average_humidity == pytest.approx(46.27, rel=1e-6)
    assert got[1].minimum_temperature == pytest.approx(-32.56, rel=1e-6)
    assert got[1].maximum_humidity == pytest.approx(80.76, rel=1e-6)
    assert got[1].no_of_records == 3
    assert got[2].average_temperature == pytest.approx(39.34, rel=1e-6)
    assert got[2].minimum_temperature == 0.0 and got[2].no_of_records == 2


def test_sensor_statistics_skip_nulls_and_missing_sensor(spark):
    df = spark.createDataFrame(
        [(1, 1, None, 5.0), (1, 2, 10.0, None), (0, 3, 1.0, 1.0), (None, 4, 1.0, 1.0)],
        "sensor_id int, reading_ms bigint, temperature float, humidity float",
    )
    (r,) = S.sensor_statistics(df).collect()
    assert (r.sensor_id, r.average_temperature, r.average_humidity, r.no_of_records) == (1, 10.0, 5.0, 2)


def test_validation_bounds_inclusive(spark):
    df = spark.createDataFrame(
        [(1, 1, -40.0, 0.0), (1, 2, 140.0, 80.0), (1, 3, 140.5, 10.0), (1, 4, 10.0, 80.1), (1, 5, None, 1.0), (0, 6, 1.0, 1.0)],
        "sensor_id int, reading_ms bigint, temperature float, humidity float",
    )
    assert sorted(r.reading_ms for r in S.validate_readings(df).collect()) == [1, 2]


def test_merge_statistics_any_split_equals_whole(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 4), i, float(rnd.randint(-40, 140)), float(rnd.randint(0, 80))) for i in range(300)]
    df = spark.createDataFrame(rows, "sensor_id int, reading_ms bigint, temperature float, humidity float")
    whole = {r.sensor_id: r for r in S.sensor_statistics(df).collect()}
    for cut in (0, 1, 150, 300):
        state = S.sensor_statistics(df.filter(F.col("reading_ms") < cut)) if cut else None
        batch = S.sensor_statistics(df.filter(F.col("reading_ms") >= cut))
        merged = {r.sensor_id: r for r in S.merge_statistics(state, batch).collect()}
        assert merged.keys() == whole.keys()
        for k, w in whole.items():
            m = merged[k]
            assert m.no_of_records == w.no_of_records
            assert m.average_temperature == pytest.approx(w.average_temperature, rel=1e-9)
            assert (m.minimum_temperature, m.maximum_humidity) == (w.minimum_temperature, w.maximum_humidity)


def test_text_counts(spark):
    docs = spark.createDataFrame(
        [("one",), ("one two",), ("one two  three",), (" a b c d ",), ("x y z w v",), (None,)], "text string"
    )
    assert T.total_words(docs).first().words == 15
    words = {r.word: r["count"] for r in T.word_frequency(spark.createDataFrame([("End. end END\tx",)], "text string")).collect()}
    assert words == {"end.": 1, "end": 1, "end\tx": 1}
    chars = {r.character: r["count"] for r in T.char_frequency(spark.createDataFrame([("Aa 😀\n",)], "text string")).collect()}
    assert chars == {"a": 2, "😀": 1, "\n": 1}


def test_sorted_lines_and_positions(spark):
    docs = spark.createDataFrame([("b\r\na\n\nc\n",), ("B\rb",), (None,), ("",)], "text string")
    got = [(r.position, r.line) for r in T.sorted_lines(docs).orderBy("position").collect()]
    lines = sorted(["b", "a", "", "c", "B", "b", ""])
    assert got == list(enumerate(lines, start=1))


def test_row_number_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 10**6), i) for i in range(3000)]
    rows += [(None, 5, 10**6 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k long, id long").repartition(6)
    got = {r.id: r.rn for r in with_row_number(df, ["k", "id"], "rn", ["g"]).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: i for i, r in enumerate(members, start=1)})
    assert got == expect
    total = [r.rn for r in with_row_number(df, ["k", "id"], "rn").orderBy("k", "id").collect()]
    assert total == list(range(1, len(rows) + 1))


def test_match_equipment_last_item_goes_to_the_earliest_request(spark):
    allocations = spark.createDataFrame(
        [(1, "LAPTOP", "REQUESTED", dt.date(2024, 1, 2)), (2, "LAPTOP", "REQUESTED", dt.date(2024, 1, 1)), (3, "laptop", "REQUESTED", dt.date(2024, 1, 1)), (4, "LAPTOP", "ALLOCATED", dt.date(2024, 1, 1))],
        "id long, equipment_type string, allocation_status string, request_date date",
    )
    equipment = spark.createDataFrame([(10, "LAPTOP", True), (11, "LAPTOP", False)], "id long, equipment_type string, is_available boolean")
    out = E.match_equipment(allocations, equipment, 20)
    got = sorted((tuple(r) for r in out.matches.collect()), key=lambda t: t[0])
    assert got == [
        (1, "LAPTOP", "NOT_AVAILABLE", None, None),
        (2, "LAPTOP", "ALLOCATED", 10, dt.date(2024, 1, 21)),
        (3, "laptop", "NOT_AVAILABLE", None, None),
    ]
    assert sorted(tuple(r) for r in out.equipment.collect()) == [(10, "LAPTOP", False), (11, "LAPTOP", False)]


def test_returns_on_the_due_date_are_not_overdue(spark):
    allocations = spark.createDataFrame(
        [(1, 10, "ALLOCATED", dt.date(2025, 1, 15)), (2, 10, "ALLOCATED", dt.date(2025, 1, 14)), (3, 11, "ALLOCATED", None), (4, 12, "RETURNED", dt.date(2025, 1, 1))],
        "id long, equipment_id long, allocation_status string, expected_return_date date",
    )
    equipment = spark.createDataFrame([(10, "WORKING", False), (11, "WORKING", False), (12, "WORKING", True)], "id long, equipment_condition string, is_available boolean")
    returns = spark.createDataFrame([(1, False), (2, True), (3, True), (4, False)], "allocation_id long, needs_repair boolean")
    out = E.process_returns(allocations, equipment, returns, dt.date(2025, 1, 15))
    status = {r.id: r.allocation_status for r in out.returns.collect()}
    assert status == {1: "RETURNED", 2: "OVERDUE_RETURNED", 3: "RETURNED"}
    items = {r.id: (r.equipment_condition, r.is_available) for r in out.equipment.collect()}
    # Loan 2 is the highest-id return of item 10 and needs repair.
    assert items == {10: ("UNDER_MAINTENANCE", False), 11: ("UNDER_MAINTENANCE", False), 12: ("WORKING", True)}
    assert sorted(r.allocation_id for r in out.tickets.collect()) == [2, 3]


def test_reminder_exactly_at_as_of_is_dropped(spark):
    tasks = spark.createDataFrame([(1, 1, dt.datetime(1998, 6, 15, 6, 0))], "id long, team_id long, deadline timestamp")
    got = [(r.hours_before, r.remind_at) for r in V.deadline_reminders(tasks, dt.datetime(1998, 6, 15)).collect()]
    assert got == [(3, dt.datetime(1998, 6, 15, 3, 0))]


def test_event_alerts_manager_row_without_tasks_and_dead_letters(spark):
    bookings = spark.createDataFrame([(1, dt.date(1998, 6, 15)), (2, dt.date(1998, 6, 16)), (3, dt.date(1998, 6, 17))], "id long, event_date date")
    tasks = spark.createDataFrame([(11, 1, 1), (12, 1, 5)], "id long, event_id long, team_id long")
    alerts, dead = V.event_alerts(bookings, tasks, dt.date(1998, 6, 15))
    assert sorted((tuple(r) for r in alerts.collect()), key=str) == sorted(
        [
            (1, 11, "CATERING", "EVENT_DAY_ALERT"),
            (1, None, "MANAGER", "EVENT_DAY_ALERT"),
            (2, None, "MANAGER", "PREPARATION_REMAINDER"),
        ],
        key=str,
    )
    assert [r.task_id for r in dead.collect()] == [12]


def test_filter_bookings_ignores_unusable_criteria(spark):
    bookings = spark.createDataFrame(
        [(1, "A", dt.date(1998, 6, 15), 1, "SCHEDULED"), (2, "B", dt.date(1998, 6, 15), 2, "CANCELLED")],
        "id long, event_type string, event_date date, slot_number int, event_status string",
    )
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(V.filter_bookings(bookings, event_status="scheduled")) == [1]
    assert ids(V.filter_bookings(bookings, event_status="maybe", event_date="15/06/1998")) == [1, 2]
    assert ids(V.filter_bookings(bookings, event_type="B", event_date="1998-06-15")) == [2]


def test_weekly_trends_one_row_series_and_gaps(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 5), 10.0, "FALSE"), (1, 1, dt.date(2024, 1, 26), 15.0, "FALSE"), (2, 1, dt.date(2024, 1, 5), 7.0, "TRUE")],
        "store long, department int, date date, weekly_sales double, is_holiday string",
    )
    got = sorted(tuple(r)[0:7] for r in R.weekly_trends(df).collect())
    assert got == [
        (1, 1, dt.date(2024, 1, 5), 10.0, "FALSE", None, None),
        (1, 1, dt.date(2024, 1, 26), 15.0, "FALSE", 10.0, 5.0),
        (2, 1, dt.date(2024, 1, 5), 7.0, "TRUE", None, None),
    ]


def test_validate_sales_keeps_zero_drops_negative_and_null(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 5), 0.0), (1, 1, dt.date(2024, 1, 5), -1.0), (1, 1, dt.date(2024, 1, 5), None), (0, 1, dt.date(2024, 1, 5), 3.0), (1, 1, None, 3.0)],
        "store long, department int, date date, weekly_sales double",
    )
    assert [r.weekly_sales for r in R.validate_sales(df).collect()] == [0.0]


def test_decode_orders_malformed_payloads(spark):
    # Made-up payloads, including broken ones.
    payloads = [
        '{"order_id": 1, "user_id": 2, "amount": 3, "timestamp": "2025-02-03T00:00:06.095Z"}',
        '{"order_id": 2, "user_id": 2, "amount": "n/a", "timestamp": "2025-02-03T00:00:06.095Z"}',
        '{"order_id": 3, "userId": 4, "amount": 1.5}',
        '{"order_id": 4, "user_id": 2, "amount": 3',
        "{}",
    ]
    msgs = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload string")
    got = {r.msg_offset: tuple(r)[1:] for r in O.decode_orders(msgs, keep=("msg_offset",)).collect()}
    assert got[0] == (1, 2, 3.0, dt.datetime(2025, 2, 3, 0, 0, 6, 95000))
    assert got[1] == (None, None, None, None)
    assert got[2] == (3, None, 1.5, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, None, None, None)


def test_young_users_from_lines(spark):
    lines = spark.createDataFrame([("1,Ann,13",), ("2,Bo,18",), ("3,Cy,",), ("4,Di,x",), ("5,Ed, 5",), ("6,Fay,5",)], "line string")
    got = sorted(tuple(r) for r in O.filter_delimited_records(lines, 18).collect())
    assert got == [("1,Ann,13", 13), ("6,Fay,5", 5)]


def test_genre_average_counts_each_genre_once_per_movie(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama| Sci-Fi |IMAX"), (1, "A", "Drama"), (2, "B", "(no genres listed)"), (3, "C", None)],
        "movie_id bigint, title string, genres string",
    )
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, 2.0), (2, 2, 5.0), (3, 9, 1.0), (4, None, 3.0)], "user_id bigint, movie_id bigint, rating double")
    got = sorted(tuple(r) for r in M.genre_average_rating(movies, ratings).collect())
    assert got == [("Drama", 3.0, 2), ("Science Fiction", 3.0, 2)]


def test_dedupe_keeps_trailing_space_titles_apart(spark):
    movies = spark.createDataFrame([(1, "A", "z"), (1, "A", "b"), (1, "A", None), (1, "A ", None)], "movie_id bigint, title string, genres string")
    got = sorted(tuple(r) for r in M.dedupe_movies(movies).collect())
    assert got == [(1, "A", "b"), (1, "A ", None)]
    (audit,) = M.duplicate_audit(movies, ["movie_id", "title"]).collect()
    assert tuple(audit) == (4, 2, 2)


def test_validate_equipment_reasons(spark):
    rows = [
        (1, "n", "m", "s", "LAPTOP", None),
        (2, " ", "m", "s", "LAPTOP", "WORKING"),
        (3, "n", "m", "s", "laptop", "WORKING"),
        (4, "n", "m", "s", "MOUSE", "BROKEN"),
    ]
    df = spark.createDataFrame(rows, "id long, name string, model string, serial_number string, equipment_type string, equipment_condition string").withColumn("is_available", F.lit(None).cast("boolean"))
    got = {r.id: (r.is_valid, r.reject_reason is None) for r in E.validate_equipment(df).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False), 4: (False, False)}


def test_rows_to_json_leaves_out_nulls(spark):
    import json

    df = spark.createDataFrame([Row(user_id=1, name="Zoë \"Q\"", age=None, email=None)], "user_id long, name string, age int, email string")
    (r,) = O.rows_to_json(df, "user_id").collect()
    assert json.loads(r.json) == {"user_id": 1, "name": 'Zoë "Q"'}


def test_first_rows_cutoff_path_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 30) if i % 17 else None, rnd.randint(0, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "t long, u long, id long")
    key = lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2])
    expect = sorted(rows, key=key)[:120]
    for merge_rows in (10**9, 0):
        got = sorted((tuple(r) for r in M.first_rows(df, 120, ["t", "u", "id"], merge_rows=merge_rows).collect()), key=key)
        assert got == expect


def test_allocation_notifications_route_each_change(spark):
    requested = spark.createDataFrame(
        [(1, 10, "LAPTOP", dt.date(2024, 1, 1), "APPROVAL_PENDING"), (2, 11, "MOUSE", dt.date(2024, 1, 1), "REQUESTED")],
        "request_id long, employee_id long, equipment_type string, request_date date, allocation_status string",
    )
    returns = spark.createDataFrame(
        [(3, 30, "RETURNED", dt.date(2025, 1, 15), False), (4, 31, "OVERDUE_RETURNED", dt.date(2025, 1, 15), True)],
        "id long, equipment_id long, allocation_status string, return_date date, needs_repair boolean",
    )
    overdue = spark.createDataFrame([(5, 12, 32, dt.date(2025, 1, 1))], "id long, employee_id long, equipment_id long, expected_return_date date")
    got = sorted((r.receiver, r.message_type, r.allocation_id) for r in E.allocation_notifications(requested=requested, returns=returns, overdue=overdue).collect())
    assert got == [
        ("EMPLOYEE", "OVERDUE_NOTIFICATION", 5),
        ("INVENTORY", "EQUIPMENT_RETURNED", 3),
        ("MAINTENANCE", "MAINTENANCE_REQUEST", 4),
        ("MANAGER", "ALLOCATION_REQUEST", 1),
    ]


def test_notifications_name_employee_purpose_day_and_ticket(spark):
    allocations = spark.createDataFrame([(1, 10), (2, 11)], "id long, employee_id long")
    requested = spark.createDataFrame(
        [(1, 10, "LAPTOP", dt.date(2024, 1, 1), "APPROVAL_PENDING", "travel")],
        "request_id long, employee_id long, equipment_type string, request_date date, allocation_status string, purpose string",
    )
    approvals = spark.createDataFrame([(2, "REQUESTED", True), (1, "REJECTED", False)], "id long, allocation_status string, decision_applied boolean")
    closed = spark.createDataFrame([(7, 30, "WORKING", dt.date(2025, 1, 15))], "id long, equipment_id long, status string, service_completed_on date")
    notes = E.allocation_notifications(requested=requested, approvals=approvals, closed=closed, allocations=allocations)
    got = {r.message_type: (r.employee_id, r.ticket_id, r.purpose, r.day) for r in notes.collect()}
    assert got == {
        "ALLOCATION_REQUEST": (10, None, "travel", dt.date(2024, 1, 1)),
        "ALLOCATION_STATUS_UPDATE": (11, None, None, None),
        "MAINTENANCE_SERVICE_UPDATE": (None, 7, None, dt.date(2025, 1, 15)),
    }


def test_every_notification_log_and_dead_letters(spark):
    from kestrel.plans.messages import NOTIFICATION_LOGS, route_notifications

    rows = [(topic, receiver, "NOTE", f"for {receiver}") for topic, receiver, _ in NOTIFICATION_LOGS]
    unknown = [("event-management", "EMPLOYEE", "NOTE", "a"), (None, "MANAGER", "NOTE", "b"), ("equipment-allocation", None, "NOTE", "c")]
    notes = spark.createDataFrame(rows + unknown, "topic string, receiver string, message_type string, message string")
    delivered, dead = route_notifications(spark, notes)
    assert {(r.topic, r.receiver, r.log) for r in delivered.collect()} == set(NOTIFICATION_LOGS)
    assert {r.text for r in delivered.where("log = 'event-catering'").collect()} == {"NOTE :: for CATERING"}
    assert sorted(r.message for r in dead.collect()) == ["a", "b", "c"]


def test_sensor_anomalies_across_slices(spark):
    """The day before a reading counts in full wherever its clock day begins; equal readings have no spread."""
    hour = 3_600_000
    steady = [(1, i * hour, 20.0 + i % 2, 40.0) for i in range(60)]
    rows = steady + steady[:5] + [(1, 30 * hour + 1, 90.0, 40.0), (2, 5, 20.0, 40.0), (1, 31 * hour, None, 40.0)]
    rows += [(3, i, 0.1, 40.0) for i in range(50)] + [(3, 50, 0.2, 40.0)]
    readings = spark.createDataFrame(rows, "sensor_id int, reading_ms long, temperature float, humidity float")
    got = sorted((r.sensor_id, r.reading_ms, r.baseline_readings) for r in S.sensor_anomalies(readings, least=24).collect())
    assert got == [(1, 30 * hour + 1, 24), (3, 50, 50)]


def test_equipment_messages_are_sent_with_their_fields(spark, tmp_path):
    from kestrel.jobs.equipment import send_messages

    day = dt.date(2025, 1, 2)
    made = {
        "allocations": ([(1, 10, "travel"), (2, 20, "work"), (3, 30, None)], "id long, employee_id long, purpose string"),
        "requested": ([(1, "LAPTOP", day, "APPROVAL_PENDING"), (2, "LAPTOP", day, "REQUESTED")], "request_id long, equipment_type string, request_date date, allocation_status string"),
        "approvals": ([(1, "REQUESTED", True), (2, "REJECTED", True), (3, "REJECTED", False)], "id long, allocation_status string, decision_applied boolean"),
        "matches": ([(3, "ALLOCATED", 7, day), (2, "NO_MATCH", None, None)], "id long, allocation_status string, equipment_id long, expected_return_date date"),
        "returns": ([(1, 5, day, True), (2, 6, day, False)], "id long, equipment_id long, return_date date, needs_repair boolean"),
        "closed": ([(1, 5, "WORKING")], "id long, equipment_id long, status string"),
        "overdue": ([(3, 7, day)], "id long, equipment_id long, expected_return_date date"),
    }
    messages = E.equipment_messages(**{name: spark.createDataFrame(*table) for name, table in made.items()})
    got = {tuple(r) for r in send_messages(messages, str(tmp_path / "sent")).collect()}
    assert got == {
        ("ALLOCATION_REQUEST", 1, "MANAGER", 10, None, "LAPTOP", None, day, "travel"),
        ("ALLOCATION_STATUS_UPDATE", 1, "EMPLOYEE", 10, None, None, "APPROVED", None, None),
        ("ALLOCATION_STATUS_UPDATE", 2, "EMPLOYEE", 20, None, None, "REJECTED", None, None),
        ("EQUIPMENT_ALLOCATED", 3, "INVENTORY", 30, 7, None, None, day, None),
        ("MAINTENANCE_REQUEST", 1, "MAINTENANCE", None, 5, None, None, day, None),
        ("EQUIPMENT_RETURNED", 2, "INVENTORY", None, 6, None, None, day, None),
        ("MAINTENANCE_SERVICE_UPDATE", 1, "INVENTORY", None, 5, None, "WORKING", None, None),
        ("OVERDUE_NOTIFICATION", 3, "EMPLOYEE", 30, 7, None, None, day, None),
    }
    logs = spark.read.parquet(str(tmp_path / "sent/logs"))
    assert logs.count() == 8 and spark.read.json(str(tmp_path / "sent/topics")).count() == 8
    assert "ALLOCATION_REQUEST :: subject id 1, employee id 10, equipment type LAPTOP, event date 2025-01-02, purpose travel" in {r.text for r in logs.collect()}
