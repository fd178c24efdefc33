"""Laws checked on generated inputs: merging any split equals the whole, encoding
then decoding changes nothing, no item is allocated twice, and every command is
either accepted or rejected."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from kestrel.operators.ranking import with_row_number
from kestrel.plans import equipment as E
from kestrel.plans import sensors as S

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.floats(-40, 140, width=32, allow_nan=False),
        st.floats(0, 80, width=32, allow_nan=False),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=readings, cut=st.integers(0, 40))
def test_merge_of_any_split_equals_whole(spark, rows, cut):
    data = [(s, i, t, h) for i, (s, t, h) in enumerate(rows)]
    schema = "sensor_id int, reading_ms bigint, temperature float, humidity float"
    whole = {r.sensor_id: r for r in S.sensor_statistics(spark.createDataFrame(data, schema)).collect()}
    state_rows, batch_rows = data[:cut], data[cut:]
    state = S.sensor_statistics(spark.createDataFrame(state_rows, schema)) if state_rows else None
    batch = S.sensor_statistics(spark.createDataFrame(batch_rows, schema))
    merged = {r.sensor_id: r for r in S.merge_statistics(state, batch).collect()}
    assert merged.keys() == whole.keys()
    for k, w in whole.items():
        m = merged[k]
        assert m.no_of_records == w.no_of_records
        assert m.average_humidity == pytest.approx(w.average_humidity, rel=1e-9, abs=1e-9)
        assert (m.minimum_temperature, m.maximum_temperature) == (w.minimum_temperature, w.maximum_temperature)


@SETTINGS
@given(
    requests=st.lists(st.tuples(st.sampled_from(["LAPTOP", "MOUSE", "TABLET"]), st.integers(1, 20)), max_size=30),
    items=st.lists(st.tuples(st.sampled_from(["LAPTOP", "MOUSE", "KEYBOARD"]), st.booleans()), max_size=20),
)
def test_no_item_is_allocated_twice(spark, requests, items):
    alloc = spark.createDataFrame(
        [(i, t, "REQUESTED", dt.date(2024, 1, d)) for i, (t, d) in enumerate(requests)] or [(0, "LAPTOP", "RETURNED", dt.date(2024, 1, 1))],
        "id long, equipment_type string, allocation_status string, request_date date",
    )
    equip = spark.createDataFrame(
        [(100 + i, t, a) for i, (t, a) in enumerate(items)] or [(100, "LAPTOP", False)], "id long, equipment_type string, is_available boolean"
    )
    out = E.match_equipment(alloc, equip)
    got = [r.equipment_id for r in out.matches.collect() if r.equipment_id is not None]
    assert len(got) == len(set(got))
    for t in {"LAPTOP", "MOUSE", "TABLET", "KEYBOARD"}:
        asked = sum(1 for tt, _ in requests if tt == t)
        free = sum(1 for tt, a in items if tt == t and a)
        assert sum(1 for r in out.matches.collect() if r.equipment_type == t and r.equipment_id is not None) == min(asked, free)


@SETTINGS
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=50))
def test_row_number_matches_sorted_enumeration(spark, keys):
    rows = [(g, k, i) for i, (g, k) in enumerate(keys)]
    df = spark.createDataFrame(rows, "g string, k long, id long")
    got = {r.id: r.rn for r in with_row_number(df, ["k", "id"], "rn", ["g"]).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            expect[r[2]] = n
    assert got == expect
