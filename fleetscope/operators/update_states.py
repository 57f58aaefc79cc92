"""Update states that clients report: the state of each device for each update, and counts per update.

A later message replaces an earlier one of the same device and update, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Topic of messages on update detection, and its states.
UPDATE_TOPIC = 500
UPDATE_STATES = {1: "not_required", 2: "missing", 3: "installed"}


def update_messages(messages: DataFrame) -> DataFrame:
    """update_id (lower case), machine_id, message_time and state_id of the messages that tell an update's state."""
    known = (F.col("topic_type") == UPDATE_TOPIC) & F.col("state_id").isin(list(UPDATE_STATES))
    return messages.filter(known).select(F.lower("topic_id").alias("update_id"), "machine_id", "message_time", "state_id")


def latest_states(messages: DataFrame) -> DataFrame:
    """The latest message per device and update (ties: the greatest state), from rows of ``update_messages``.

    A maximum keeps one value per device and update; on a stream, this is the state that Spark keeps for it.
    """
    latest = F.max(F.struct("message_time", "state_id")).alias("latest")
    return messages.groupBy("update_id", "machine_id").agg(latest).select("update_id", "machine_id", "latest.*")


def count_states(states: DataFrame) -> DataFrame:
    """Devices per update and state."""
    return states.groupBy("update_id").agg(*(F.count_if(F.col("state_id") == code).alias(name) for code, name in UPDATE_STATES.items()))


def with_titles(counts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add the title of each update's newest revision; NULL if the catalogue lacks the update."""
    titles = revisions.groupBy(F.lower("update_id").alias("update_id")).agg(F.max_by("title", "revision_id").alias("title"))
    return counts.join(titles, "update_id", "left").select("update_id", "title", *UPDATE_STATES.values())


def update_compliance(messages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Devices that have each update installed, miss it or don't need it."""
    return with_titles(count_states(latest_states(update_messages(messages))), revisions)
