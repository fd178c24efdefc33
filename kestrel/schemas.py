"""Declared schemas of the domain tables, in one place."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


WEEKLY_SALES = _s(
    ("store", LongType()),
    ("department", IntegerType()),
    ("date", DateType()),
    ("weekly_sales", DoubleType()),
    ("is_holiday", StringType()),
)

STORES = _s(("store", LongType()), ("type", StringType()), ("size", IntegerType()))

FEATURE_MEASURES = [
    "temperature",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
]

STORE_FEATURES = _s(
    ("store", LongType()),
    ("date", DateType()),
    *[(m, DoubleType()) for m in FEATURE_MEASURES],
    ("is_holiday", StringType()),
)

ENRICHED_SALES = _s(
    ("store", LongType()),
    ("department", IntegerType()),
    ("date", DateType()),
    ("weekly_sales", DoubleType()),
    ("is_holiday", StringType()),
    ("type", StringType()),
    ("size", IntegerType()),
    *[(m, DoubleType()) for m in FEATURE_MEASURES],
)

SALES_UPDATE = _s(
    ("msg_offset", LongType()),
    ("received_at", TimestampType()),
    ("store", LongType()),
    ("department", IntegerType()),
    ("date", StringType()),
    ("weekly_sales", FloatType()),
    ("is_holiday", StringType()),
)

SENSOR_READING = _s(
    ("sensor_id", IntegerType()),
    ("reading_ms", LongType()),
    ("temperature", FloatType()),
    ("humidity", FloatType()),
)

SENSOR_STATISTICS = _s(
    ("sensor_id", IntegerType()),
    ("average_temperature", DoubleType()),
    ("average_humidity", DoubleType()),
    ("minimum_temperature", FloatType()),
    ("maximum_temperature", FloatType()),
    ("minimum_humidity", FloatType()),
    ("maximum_humidity", FloatType()),
    ("no_of_records", LongType()),
)

MOVIES = _s(("movie_id", LongType()), ("title", StringType()), ("genres", StringType()))

RATINGS = _s(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", LongType()),
)

APP_USERS = _s(("user_id", LongType()), ("name", StringType()), ("age", IntegerType()), ("email", StringType()))

ORDER_MESSAGE = _s(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("amount", DoubleType()),
    ("timestamp", StringType()),
)

TOPIC_RECORD = _s(("topic", StringType()), ("key", StringType()), ("value", StringType()))

BINARY_VALUE = _s(("value", BinaryType()))

ORDER_STREAM = _s(("msg_offset", LongType()), ("received_at", TimestampType()), ("payload", StringType()))

ENRICHED_ORDER = _s(
    ("msg_offset", LongType()),
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("amount", DoubleType()),
    ("order_ts", TimestampType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("email", StringType()),
)

WINDOW_TOTAL = _s(("window_start", TimestampType()), ("window_end", TimestampType()), ("total_amount", DoubleType()))
