"""Order messages: decoding, user enrichment, windows and per-user totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import UNKNOWN_AGE, UNKNOWN_EMAIL, UNKNOWN_NAME, parity_cohort
from kestrel.session import broadcast_if_small

# Field names and types of an order payload; "_bad" receives a payload that does not fit.
ORDER_PAYLOAD_DDL = "order_id bigint, user_id bigint, amount double, timestamp string, _bad string"
ORDER_FIELDS = ["order_id", "user_id", "amount", "order_ts"]
ISO_UTC_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Row bound under which the user table is broadcast to the order stream.
USER_BROADCAST_ROWS = 5_000_000


def decode_order_payload(payload) -> dict:
    """Typed order columns from a JSON payload column.

    A payload that is not a JSON object, or has a named field of the wrong type,
    gives null in all four fields; an absent field alone is null.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    p = F.from_json(payload, ORDER_PAYLOAD_DDL, strict | {"columnNameOfCorruptRecord": "_bad"})
    # Text after the object would make it no element of its own, or more than one.
    alone = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", strict)) == 1
    stamp = F.try_variant_get(F.try_parse_json(payload), "$.timestamp", "variant")
    is_text = stamp.isNull() | F.schema_of_variant(stamp).isin("STRING", "VOID")
    ok = p.isNotNull() & p["_bad"].isNull() & F.coalesce(alone, F.lit(False)) & is_text
    return {
        "order_id": F.when(ok, p["order_id"]),
        "user_id": F.when(ok, p["user_id"]),
        "amount": F.when(ok, p["amount"]),
        "order_ts": F.when(ok, F.try_to_timestamp(p["timestamp"])),
    }


def decode_orders(messages: DataFrame, keep=("msg_offset", "received_at")) -> DataFrame:
    """One row per message: kept message columns plus the decoded order fields."""
    fields = decode_order_payload(F.col("payload"))
    return messages.select(*keep, *[fields[c].alias(c) for c in ORDER_FIELDS])


def enrich_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Left join to users; a missing user or value gets 'UNKNOWN', 0 and 'NOT_AVAILABLE'.

    The user table is the bounded side and is broadcast after a size check, so
    the order stream is never shuffled for the join and a hot user is no hot key.
    """
    u = users.select("user_id", "name", "age", "email")
    joined = orders.join(broadcast_if_small(u, USER_BROADCAST_ROWS), "user_id", "left")
    return joined.select(
        *[c for c in orders.columns],
        F.coalesce(F.col("name"), F.lit(UNKNOWN_NAME)).alias("name"),
        F.coalesce(F.col("age"), F.lit(UNKNOWN_AGE)).alias("age"),
        F.coalesce(F.col("email"), F.lit(UNKNOWN_EMAIL)).alias("email"),
    )


def unmatched_orders(enriched: DataFrame) -> DataFrame:
    """Enriched orders carrying all three fallback values."""
    return enriched.filter(
        (F.col("name") == UNKNOWN_NAME) & (F.col("age") == UNKNOWN_AGE) & (F.col("email") == UNKNOWN_EMAIL)
    )


def join_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join on user_id; user columns copied as stored."""
    u = users.select("user_id", "name", "age", "email")
    return orders.join(broadcast_if_small(u, USER_BROADCAST_ROWS), "user_id", "inner")


def windowed_amounts(orders: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Total amount per tumbling event-time window aligned to the epoch."""
    counted = orders.filter(F.col("order_ts").isNotNull() & F.col("amount").isNotNull())
    return (
        counted.groupBy(F.window("order_ts", width).alias("w"))
        .agg(F.sum("amount").alias("total_amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_amount")
    )


def user_totals_by_parity(orders: DataFrame) -> DataFrame:
    """Total amount per user with its even/odd cohort, in one aggregation."""
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("total_amount"))
        .select("user_id", parity_cohort(F.col("user_id")).alias("cohort"), "total_amount")
    )


def rows_to_json(df: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """Each row as one JSON object text; null fields are left out."""
    cols = cols or df.columns
    return df.select(key, F.to_json(F.struct(*cols)).alias("json"))


def filter_delimited_records(lines: DataFrame, max_age: int = 18, col: str = "line") -> DataFrame:
    """Keep comma-separated lines whose last field is an integer below ``max_age``.

    A last field that is not an integer drops the line; it never fails the job.
    """
    last = F.element_at(F.split(F.col(col), ",", -1), -1)
    age = F.when(F.trim(last).rlike(r"^[+-]?[0-9]+$") & (F.trim(last) == last), last.try_cast("int"))
    return lines.select(col, age.alias("age")).filter(F.col("age") < max_age)


def order_records(orders: DataFrame, topic: str) -> DataFrame:
    """Unkeyed topic records: the order as JSON with its time as ISO-8601 UTC text."""
    value = F.to_json(
        F.struct(
            "order_id",
            "user_id",
            "amount",
            F.date_format("order_ts", ISO_UTC_MILLIS).alias("timestamp"),
        )
    )
    return orders.filter(F.col("order_id").isNotNull()).select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value")
    )
