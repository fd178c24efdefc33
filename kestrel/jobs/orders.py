"""Order message jobs over the order stream and the shop users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import orders as O
from kestrel.schemas import APP_USERS, ORDER_STREAM, TOPIC_RECORD
from kestrel.session import use_utc, work_dir
from kestrel.sources import files
from kestrel.sources.tables import read_table
from kestrel.streaming import orders as S
from kestrel.streaming import transport

# Micro-batches the order table is replayed in when it stands in for a live topic.


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "order_stream", ORDER_STREAM)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_users", APP_USERS)


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.decode_orders(_messages(spark, data_dir))


def _replay_topic(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return transport.replay(_messages(spark, data_dir), f"{root}/topic", "msg_offset", ORDER_STREAM)


def order_enrichment_stream_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replay the order table as a topic, enrich it as a stream, and read the JSON sink."""
    out_root = out_root or work_dir(spark, "order-enrichment")
    stream = _replay_topic(spark, data_dir, out_root)
    S.run_order_enrichment(stream, _users(spark, data_dir), f"{out_root}/enriched", f"{out_root}/checkpoint").awaitTermination()
    return S.read_enriched_orders(spark, f"{out_root}/enriched")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment as one batch query (same transform as the stream)."""
    return O.enrich_orders(O.decode_orders(_messages(spark, data_dir), keep=("msg_offset",)), _users(spark, data_dir))


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.unmatched_orders(enriched_orders(spark, data_dir))


def windowed_order_amounts(
    spark: SparkSession, data_dir: str, width: str = "10 seconds", out_root: str | None = None
) -> DataFrame:
    """Replay the order table as a topic and keep window totals current as it arrives."""
    out_root = out_root or work_dir(spark, "order-windows")
    stream = _replay_topic(spark, data_dir, out_root)
    S.run_window_totals(stream, f"{out_root}/totals", f"{out_root}/checkpoint", width).awaitTermination()
    return S.read_window_totals(spark, f"{out_root}/totals").select("window_start", "window_end", "total_amount")


def order_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = O.decode_orders(_messages(spark, data_dir), keep=("msg_offset",))
    return O.join_users(orders, _users(spark, data_dir)).select(
        "msg_offset", "order_id", "user_id", "amount", "name", "age", "email"
    )


def user_totals_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.user_totals_by_parity(O.decode_orders(_messages(spark, data_dir)))


def app_users_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.rows_to_json(_users(spark, data_dir), "user_id", ["user_id", "name", "age", "email"])


def publish_orders_topic(
    spark: SparkSession, data_dir: str, topic: str = "transactions", out_root: str | None = None, servers: str | None = None
) -> DataFrame:
    """Publish decoded orders as unkeyed JSON records; returns what the file topic holds."""
    out_root = out_root or work_dir(spark, "orders-topic")
    records = O.order_records(O.decode_orders(_messages(spark, data_dir)), topic)
    transport.write_records(records, f"{out_root}/records", servers)
    if servers:
        return records
    return spark.read.schema(TOPIC_RECORD).json(f"{out_root}/records").select("topic", "key", "value")


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """Orders from files that each hold a JSON array of orders or a lone order."""
    fields = O.decode_order_payload(F.col("record"))
    return files.read_json_documents(spark, path).select(*[fields[c].alias(c) for c in O.ORDER_FIELDS])


_DECODED_CTE = """
WITH d AS (
  SELECT msg_offset, received_at, payload,
    TRY(json(payload)) AS j
  FROM order_stream
), t AS (
  SELECT msg_offset, received_at,
    json_type(j) = 'OBJECT' AS is_obj,
    json_type(j, '$.order_id') AS t_o, json_type(j, '$.user_id') AS t_u,
    json_type(j, '$.amount') AS t_a, json_type(j, '$.timestamp') AS t_t, j
  FROM d
), ok AS (
  SELECT *, COALESCE(is_obj, FALSE)
    AND COALESCE(t_o IN ('UBIGINT', 'BIGINT', 'NULL'), TRUE)
    AND COALESCE(t_u IN ('UBIGINT', 'BIGINT', 'NULL'), TRUE)
    AND COALESCE(t_a IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), TRUE)
    AND COALESCE(t_t IN ('VARCHAR', 'NULL'), TRUE) AS good
  FROM t
), decoded AS (
  SELECT msg_offset, received_at,
    CASE WHEN good THEN CAST(j->>'$.order_id' AS BIGINT) END AS order_id,
    CASE WHEN good THEN CAST(j->>'$.user_id' AS BIGINT) END AS user_id,
    CASE WHEN good THEN CAST(j->>'$.amount' AS DOUBLE) END AS amount,
    CASE WHEN good THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMPTZ) END AS order_ts
  FROM ok
)
"""

DECODE_ORDER_MESSAGES_SQL = _DECODED_CTE + "SELECT * FROM decoded"

ENRICHED_ORDERS_SQL = _DECODED_CTE + """
SELECT d.msg_offset, d.order_id, d.user_id, d.amount, d.order_ts,
  COALESCE(u.name, 'UNKNOWN') AS name, COALESCE(u.age, 0) AS age, COALESCE(u.email, 'NOT_AVAILABLE') AS email
FROM decoded d LEFT JOIN app_users u ON d.user_id = u.user_id
"""

UNMATCHED_ORDERS_SQL = "SELECT * FROM (" + ENRICHED_ORDERS_SQL + ") WHERE name = 'UNKNOWN' AND age = 0 AND email = 'NOT_AVAILABLE'"

WINDOWED_ORDER_AMOUNTS_SQL = _DECODED_CTE + """
SELECT time_bucket(INTERVAL 10 SECOND, order_ts) AS window_start,
  time_bucket(INTERVAL 10 SECOND, order_ts) + INTERVAL 10 SECOND AS window_end, SUM(amount) AS total_amount
FROM decoded WHERE order_ts IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
"""

ORDER_USER_JOIN_SQL = _DECODED_CTE + """
SELECT d.msg_offset, d.order_id, d.user_id, d.amount, u.name, u.age, u.email
FROM decoded d JOIN app_users u ON d.user_id = u.user_id
"""

USER_TOTALS_BY_PARITY_SQL = _DECODED_CTE + """
SELECT user_id, CASE WHEN user_id % 2 = 0 THEN 'even' ELSE 'odd' END AS cohort, SUM(amount) AS total_amount
FROM decoded WHERE user_id IS NOT NULL GROUP BY user_id
"""
