"""Input that is easy to get wrong: malformed payloads, line breaks, blank names, long lists."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions.columns import release_year
from kestrel.plans.equipment import validate_equipment
from kestrel.plans.orders import decode_orders
from kestrel.plans.text import text_lines
from kestrel.sources import files

GOOD = '{"order_id": 1, "user_id": 2, "amount": 3.5, "timestamp": "2025-02-03T10:00:00.000Z"}'


@pytest.mark.parametrize(
    "payload",
    [
        GOOD.replace('"2025-02-03T10:00:00.000Z"', "5"),
        GOOD.replace('"2025-02-03T10:00:00.000Z"', '{"a": 1}'),
        GOOD + " and more",
        GOOD + ", " + GOOD,
        GOOD.replace('"', "'"),
        GOOD.replace("3.5", '"NaN"'),
    ],
)
def test_malformed_payloads_give_nulls(spark, payload):
    rows = spark.createDataFrame([(1, payload), (2, GOOD)], "msg_offset long, payload string")
    bad, good = sorted(decode_orders(rows, ["msg_offset"]).collect())
    assert list(bad)[1:] == [None] * 4
    assert good.order_id == 1 and good.order_ts is not None


def test_csv_cells_keep_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, "two\nlines"), (2, "plain")], "id int, name string")
    files.write_csv(rows, str(tmp_path / "csv"))
    assert sorted(files.read_csv_typed(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_only_a_final_break_is_no_line(spark):
    rows = spark.createDataFrame([("a\n\u2028",), ("b\n",)], "text string")
    assert sorted(r.line for r in text_lines(rows).collect()) == ["a", "b", "\u2028"]


def test_year_is_four_digits_only(spark):
    rows = spark.createDataFrame([("x (1995)",), ("x (1995\n)",)], "t string")
    assert sorted(r[0] for r in rows.select(release_year(F.col("t"))).collect()) == [1995, 9999]


def test_a_tab_is_no_name(spark):
    schema = "id long, name string, model string, serial_number string, equipment_type string, equipment_condition string, is_available boolean"
    rows = spark.createDataFrame([(1, "\t", "m", "s", "LAPTOP", None, None)], schema)
    assert validate_equipment(rows).first().reject_reason == "name is missing"
