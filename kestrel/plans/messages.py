"""Message routing: typed messages to topics, topics merged, notifications to logs.

Routing is a lookup of a small, fixed route table, broadcast to the messages;
a message whose type or receiver has no route goes to a dead-letter output
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic of each message type.
MESSAGE_TOPICS = {"NETWORK": "network-message", "APP": "app-message", "CLOUD": "cloud-message"}
CONSOLIDATED_TOPIC = "consolidated-messages"

# The nine notification logs: (topic, receiver) -> log.
NOTIFICATION_LOGS = [
    ("equipment-allocation", "MANAGER", "equipment-manager"),
    ("equipment-allocation", "INVENTORY", "equipment-inventory"),
    ("equipment-allocation", "MAINTENANCE", "equipment-maintenance"),
    ("equipment-allocation", "EMPLOYEE", "equipment-employee"),
    ("event-management", "MANAGER", "event-manager"),
    ("event-management", "CATERING", "event-catering"),
    ("event-management", "ENTERTAINMENT", "event-entertainment"),
    ("event-management", "DECORATIONS", "event-decorations"),
    ("event-management", "LOGISTICS", "event-logistics"),
]


def topic_of(message_type) -> F.Column:
    expr = F.lit(None).cast("string")
    for kind, topic in MESSAGE_TOPICS.items():
        expr = F.when(message_type == kind, F.lit(topic)).otherwise(expr)
    return expr


def route_messages(messages: DataFrame):
    """(message_type, message_key, message) rows to their topic; returns (routed, dead letters)."""
    with_topic = messages.withColumn("topic", topic_of(F.col("message_type")))
    routed = with_topic.filter(F.col("topic").isNotNull()).select("topic", "message_type", "message_key", "message")
    dead = with_topic.filter(F.col("topic").isNull()).select("message_type", "message_key", "message")
    return routed, dead


def consolidate_topics(topics: DataFrame) -> DataFrame:
    """Rows of several topics as one consolidated topic, duplicates kept."""
    return topics.select(
        F.lit(CONSOLIDATED_TOPIC).alias("topic"), F.col("topic").alias("source_topic"), "message_type", "message_key", "message"
    )


def route_notifications(spark: SparkSession, notifications: DataFrame):
    """Each (topic, receiver, message_type, message) row to one of the nine logs, as
    'type :: message' text; returns (delivered, dead letters)."""
    routes = F.broadcast(spark.createDataFrame(NOTIFICATION_LOGS, "topic string, receiver string, log string"))
    joined = notifications.join(routes, ["topic", "receiver"], "left")
    text = F.concat_ws(" :: ", F.col("message_type"), F.col("message"))
    delivered = joined.filter(F.col("log").isNotNull()).select("log", "topic", "receiver", "message_type", text.alias("text"))
    dead = joined.filter(F.col("log").isNull()).select("topic", "receiver", "message_type", "message")
    return delivered, dead
