"""Post messages from a broker-style log: one row per delivered message.

A message is identified by ``(topic, partition_no, msg_offset)``; redelivered copies of it are
identical rows and count once. A payload sent again under a new offset is a new message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.functions.posts import integer_member, parsed_text, reject_reason, text_is_string, text_value

MESSAGE_KEY = ["topic", "partition_no", "msg_offset"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered copies (one shuffle on the message key, which is never skewed)."""
    return feed.dropDuplicates(MESSAGE_KEY)


def _with_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", parsed_text("payload"))


def post_texts(messages: DataFrame) -> DataFrame:
    """``topic, partition_no, msg_offset, text`` for messages whose top-level text is a string."""
    parsed = _with_text(messages)
    return parsed.where(text_is_string(F.col("_text"))).select(
        *MESSAGE_KEY, text_value(F.col("_text")).alias("text")
    )


def post_rejects(messages: DataFrame) -> DataFrame:
    """``topic, partition_no, msg_offset, reason, payload`` for messages without usable text."""
    parsed = _with_text(messages)
    return parsed.where(~text_is_string(F.col("_text"))).select(
        *MESSAGE_KEY, reject_reason("payload", F.col("_text")).alias("reason"), "payload"
    )


def extract_post_text(feed: DataFrame) -> DataFrame:
    """Texts of the distinct messages of a post log; payloads are cut to their text before the shuffle."""
    return distinct_messages(post_texts(feed))


def latest_posts(feed: DataFrame) -> DataFrame:
    """``post_id, reply_to, text`` of every post with an id, as its latest message has it.

    Copies of a message are equal, so taking the latest also drops them: one shuffle in all.
    """
    parsed = _with_text(feed).where(text_is_string(F.col("_text"))).select(
        integer_member("payload", "id").alias("post_id"),
        F.struct(
            integer_member("payload", "in_reply_to_status_id").alias("reply_to"), text_value(F.col("_text")).alias("text")
        ).alias("post"),
        F.struct("received_at", *MESSAGE_KEY).alias("version"),
    )
    latest = parsed.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.max_by("post", "version").alias("post"))
    return latest.select("post_id", "post.reply_to", "post.text")


def quarantine_posts(feed: DataFrame) -> DataFrame:
    """Rejected distinct messages of a post log, each with its reason; only rejects are shuffled."""
    return distinct_messages(post_rejects(feed))
