"""Checking raw JSON records, and one run over allocations, items and maintenance."""

from datetime import date

from kestrel.functions.json_values import json_object
from kestrel.jobs.records import record_intake_job
from kestrel.plans.equipment import run_cycle
from kestrel.plans.records import EQUIPMENT_RECORD, check_records, issue_record
from kestrel.session import work_dir
from kestrel.sources.files import publish_tables


def test_only_lone_objects_count_as_json(spark):
    good = ['{"a":1}', ' {"a":"] }"}\n', "{}"]
    bad = [None, "", "5", "null", "[1]", '"x"', '{"a":1', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1},"w":2', "{'a':1}", '{"a":1,}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in rows.select(json_object(rows.t).isNotNull().alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)


def test_first_bad_field_is_named(spark):
    start = '{"id":1,"name":"n","model":"","serialNumber":"s","equipmentType":"LAPTOP"'
    cases = [
        (start + "}", None, None),
        (start + ',"equipmentCondition":null,"isAvailable":false,"more":[1]}', None, None),
        (start + ',"equipmentCondition":"working"}', "value", "equipmentCondition"),
        (start + ',"isAvailable":"true"}', "type", "isAvailable"),
        (start.replace('"n"', "null") + "}", "missing", "name"),
        (start.replace('"id":1', '"id":1.5').replace("LAPTOP", "") + "}", "type", "id"),
        (start.replace("LAPTOP", "laptop") + ',"isAvailable":1}', "value", "equipmentType"),
        ("{}", "missing", "name"),
        (start, "json", None),
        (None, "json", None),
    ]
    checked = check_records(spark.createDataFrame([(c[0],) for c in cases], "payload string"), EQUIPMENT_RECORD).collect()
    assert [(r.payload, r.problem, r.bad_field) for r in checked] == cases
    assert tuple(checked[0].record) == (1, "n", "", "s", "LAPTOP", "WORKING", True)
    assert checked[1].record.isAvailable is False and all(r.record is None for r in checked[2:])


def test_issues_are_stored_by_the_same_means(spark):
    whole = '{"taskId":1,"eventId":2,"teamId":3,"issueType":"t","issueDescription":"d"}'
    rows = spark.createDataFrame([(whole,), (whole.replace("3", '"3"'),)], "payload string")
    root = work_dir(spark, "intake-test")
    record_intake_job(spark, {"issue": (rows, issue_record("2025-01-15T00:00:00"))}, root)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/valid/issue").collect()] == [(None, 1, 2, 3, "t", "d", "2025-01-15T00:00:00", None)]
    rejected = spark.read.parquet(f"{root}/rejected/issue").collect()
    assert [(r.payload, r.problem, r.bad_field) for r in rejected] == [(rows.collect()[1].payload, "type", "teamId")]


def test_one_cycle_keeps_the_tables_consistent(spark):
    day, due = date(2025, 1, 15), date(2025, 1, 10)
    shape = "id long, equipment_type string, equipment_id long, allocation_status string, request_date date, expected_return_date date, return_date date"
    asked = date(2024, 12, 1)
    allocations = spark.createDataFrame(
        [
            (1, "LAPTOP", None, "APPROVAL_PENDING", asked, None, None),  # approved, gets item 10
            (2, "LAPTOP", None, "REQUESTED", date(2024, 12, 2), None, None),  # nothing left
            (3, "MOUSE", None, "APPROVAL_PENDING", asked, None, None),  # rejected
            (4, "LAPTOP", 10, "ALLOCATED", asked, due, None),  # older loan of the item that is given out again
            (5, "TABLET", 11, "ALLOCATED", asked, due, None),  # needs repair, but a later loan leaves the item in order
            (6, "TABLET", 11, "ALLOCATED", asked, None, None),
            (7, "TABLET", 12, "ALLOCATED", asked, day, None),  # needs repair, found damaged
            (8, "TABLET", 99, "ALLOCATED", asked, day, None),  # unknown item
            (9, "TABLET", 12, "RETURNED", asked, due, due),
        ],
        shape,
    )
    equipment = spark.createDataFrame(
        [(10, "LAPTOP", "UNDER_MAINTENANCE", True), (11, "TABLET", "WORKING", False), (12, "TABLET", "WORKING", False), (13, "MOUSE", "UNDER_MAINTENANCE", False)],
        "id long, equipment_type string, equipment_condition string, is_available boolean",
    )
    decisions = spark.createDataFrame([(1, 1, True), (3, 1, False), (4, 1, False)], "allocation_id long, seq long, approved boolean")
    returns = spark.createDataFrame([(i, i in (5, 7)) for i in (4, 5, 6, 7, 8)], "allocation_id long, needs_repair boolean")
    inspections = spark.createDataFrame([(10, "WORKING"), (11, "DAMAGED"), (12, "DAMAGED"), (13, "WORKING")], "equipment_id long, outcome string")
    outcome = run_cycle(allocations, equipment, decisions, returns, inspections, day)
    folder = work_dir(spark, "cycle-test")
    publish_tables(outcome._asdict(), folder)
    after = {r.id: (r.allocation_status, r.equipment_id, r.expected_return_date, r.return_date) for r in spark.read.parquet(f"{folder}/allocations").collect()}
    assert after == {
        1: ("ALLOCATED", 10, date(2024, 12, 21), None),
        2: ("NOT_AVAILABLE", None, None, None),
        3: ("REJECTED", None, None, None),
        4: ("OVERDUE_RETURNED", 10, due, day),
        5: ("OVERDUE_RETURNED", 11, due, day),
        6: ("RETURNED", 11, None, day),
        7: ("RETURNED", 12, day, day),
        8: ("RETURNED", 99, day, day),
        9: ("RETURNED", 12, due, due),
    }
    items = {r.id: (r.equipment_condition, r.is_available) for r in spark.read.parquet(f"{folder}/equipment").collect()}
    assert items == {10: ("WORKING", False), 11: ("WORKING", True), 12: ("DAMAGED", False), 13: ("WORKING", True)}
    tickets = {(r.id, r.equipment_id, r.allocation_id, r.status, r.service_completed_on) for r in spark.read.parquet(f"{folder}/maintenance").collect()}
    assert tickets == {(1, 10, None, "WORKING", day), (2, 11, 5, "WORKING", day), (3, 12, 7, "DAMAGED", day), (4, 13, None, "WORKING", day)}
    assert outcome.allocations.columns == allocations.columns and outcome.equipment.columns == equipment.columns
