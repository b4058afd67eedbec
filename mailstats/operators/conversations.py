"""Who wrote what when, and which messages belong together.

A reply quotes the message it answers, so two messages of one topic that share
a text belong to one conversation.  Texts compare by digest.  An announcement
that very many messages quote links each of them to one message, not to all
others, and does so in buckets that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailstats.functions import headers as H
from mailstats.functions import text as T
from mailstats.operators.graph import connected_components, star_edges
from mailstats.session import materialize

# Shorter texts, such as "Thanks!", say nothing about what belongs together.
MIN_PART_CHARS = 20


def message_headers(messages: DataFrame) -> DataFrame:
    """Per message: when it was sent, by whom, its subject and topic."""
    return messages.select("msg_id", *H.headers(F.col("text")))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message with all its copies: the smallest ``msg_id``,
    ``sent``, ``sender``, ``topic``, ``mailboxes`` that hold a copy, and the
    digests of its ``parts`` (NULL for those too short to compare).

    Copies are folded where they are read before anything is shuffled, and no
    text travels.  ``messages`` may have a ``holder`` column, the mailbox as an
    export names it."""
    holder = F.col("holder") if "holder" in messages.columns else F.col("mailbox")
    read = messages.select("msg_id", holder.alias("holder"), T.strip_headers(F.col("text")).alias("body"),
                           *H.headers(F.col("text")))
    parts = F.transform(H.text_parts(F.col("body")), lambda part: F.when(
        F.length(part) >= MIN_PART_CHARS, F.sha2(part, 256)))
    narrow = read.select("msg_id", "holder", "sent", "sender", "topic", parts.alias("parts"), H.copy_digest(
        F.col("sender"), F.col("sent"), F.col("topic"), F.col("body")).alias("copy"))
    return narrow.groupBy("copy").agg(
        F.min("msg_id").alias("msg_id"), F.any_value("sent").alias("sent"), F.any_value("sender").alias("sender"),
        F.any_value("topic").alias("topic"), F.collect_set("holder").alias("mailboxes"),
        F.any_value("parts").alias("parts")).drop("copy")


def message_threads(distinct: DataFrame) -> DataFrame:
    """Conversations of :func:`distinct_messages`: messages of one topic that
    share a text, directly or through others.  ``thread_id`` is the smallest
    message id, copies count once."""
    distinct = materialize(distinct)
    texts = distinct.select("msg_id", "topic", F.explode(F.array_distinct("parts")).alias("part")).where("part is not null")
    linked = connected_components(star_edges(texts, ["topic", "part"], "msg_id")).select(
        F.col("node").alias("msg_id"), F.col("component").alias("thread_id"))
    placed = materialize(distinct.drop("parts").join(linked, "msg_id", "left").withColumn(
        "thread_id", F.coalesce("thread_id", "msg_id")))
    figures = placed.groupBy("thread_id").agg(
        F.any_value("topic").alias("topic"), F.count(F.lit(1)).alias("n_messages"), F.min("sent").alias("first_sent"),
        F.max("sent").alias("last_sent"))
    # Mailboxes are made distinct before they are collected, so that a long
    # conversation brings each of its mailboxes once.
    boxes = placed.select("thread_id", F.explode("mailboxes").alias("mailbox")).distinct().groupBy("thread_id").agg(
        F.sort_array(F.collect_list("mailbox")).alias("mailboxes"))
    return figures.join(boxes, "thread_id", "left").withColumn(
        "mailboxes", F.coalesce("mailboxes", F.array().cast("array<string>")))


def answers(distinct: DataFrame) -> DataFrame:
    """The earliest answer of each responder to each message of
    :func:`distinct_messages`: (msg_id, sender, responder, seconds).

    An answer has the message's own text as its second part.  Each answer is
    given the time since the same person's last answer to the same text; only
    messages sent within that time have it as their earliest one.  So a text
    with many answers is matched without building all pairs first."""
    known = materialize(distinct.where("sender is not null and sent is not null").select(
        "msg_id", "sender", "sent", "topic", F.get("parts", F.lit(0)).alias("own"), F.get("parts", F.lit(1)).alias("quoted")))
    asked = known.where("own is not null").select("msg_id", "sender", "topic", F.col("own").alias("part"), "sent")
    before = Window.partitionBy("topic", "part", "responder").orderBy("answered")
    replies = known.where("quoted is not null").select(
        "topic", F.col("quoted").alias("part"), F.col("sender").alias("responder"), F.col("sent").alias("answered")
    ).distinct().withColumn("last", F.lag("answered").over(before))
    return asked.join(replies, ["topic", "part"]).where(
        (F.col("sent") <= F.col("answered")) & (F.col("last").isNull() | (F.col("last") < F.col("sent")))
        & (F.col("sender") != F.col("responder"))
    ).select("msg_id", "sender", "responder", (F.unix_seconds("answered") - F.unix_seconds("sent")).alias("seconds"))


def reply_delays(distinct: DataFrame) -> DataFrame:
    """Per sender and responder: messages answered, mean and median delay."""
    return answers(distinct).groupBy("sender", "responder").agg(
        F.count(F.lit(1)).alias("n_answered"), F.avg("seconds").alias("avg_seconds"),
        F.median("seconds").alias("median_seconds"))
