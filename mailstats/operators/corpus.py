"""Per-mailbox and per-message summaries, duplicate groups and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.operators import recipients as R


def folder_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per mailbox."""
    return messages.groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_messages"))


def message_summary(messages: DataFrame) -> DataFrame:
    """Per message: path, average word length and a map from address to
    its summed weight (empty when it has no valid entries).

    Each message's list lines are split into entries without lambdas; every
    message keeps at least one row (an empty line gives one empty piece),
    with a NULL address for an invalid or empty entry.  Weights are summed
    per (message, address) and gathered per message
    into a map sorted by address, with path and average carried along, so
    there is no join back to the messages.  A message's map is bounded by
    its own list length."""
    body = T.strip_headers(F.col("text"))
    lines = messages.select(
        "msg_id", "path",
        T.safe_ratio(T.letter_char_count(body), T.letter_token_count(body)).alias("avg_word_length"),
        F.inline(T.field_lines(F.col("text"))))
    pieces = lines.select("msg_id", "path", "avg_word_length", "field",
                          F.explode(T.split_entries(F.col("line"))).alias("entry"))
    valid = T.is_valid_address(F.col("entry"))
    rows = pieces.select(
        "msg_id", "path", "avg_word_length",
        F.when(valid, T.address_of(F.col("entry"))).alias("address"),
        F.when(valid, T.field_weight(F.col("field"))).alias("weight"))
    per_address = rows.groupBy("msg_id", "address").agg(
        F.first("path").alias("path"), F.first("avg_word_length").alias("avg_word_length"),
        F.sum("weight").alias("score"))
    pairs = F.array_sort(F.collect_list(F.when(F.col("address").isNotNull(), F.struct("address", "score"))))
    return per_address.groupBy("msg_id").agg(
        F.first("path").alias("path"), F.first("avg_word_length").alias("avg_word_length"),
        F.map_from_entries(pairs).alias("scores"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Texts held by two or more messages: smallest msg_id, copies and
    distinct mailboxes.

    Messages are grouped by a SHA-256 digest and the length of their text
    rather than the text itself, so the shuffle carries 40 bytes per message
    instead of the whole body.  The first aggregate is per (text, mailbox),
    which folds the copies of a hot text map-side before any shuffle."""
    keyed = messages.select(
        "msg_id", "mailbox",
        F.sha2(F.col("text"), 256).alias("digest"), F.length("text").alias("n_chars"))
    per_box = keyed.groupBy("digest", "n_chars", "mailbox").agg(
        F.min("msg_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return (
        per_box.groupBy("digest", "n_chars")
        .agg(F.min("first").alias("first_msg_id"), F.sum("n").alias("n_copies"),
             F.count(F.lit(1)).alias("n_mailboxes"))
        .where(F.col("n_copies") >= 2)
        .select("first_msg_id", "n_copies", "n_mailboxes")
    )


def group_figures(messages: DataFrame, group_cols: list[str], figures: dict | None = None) -> DataFrame:
    """Per group: n_messages, n_recipients (distinct valid addresses) and
    the sum of each per-message figure, in one scan.

    Each message carries its figures and its distinct valid addresses; an
    outer explode keeps messages without recipients, and the figures count
    only on a message's first row.  Aggregating by (group, address) and then
    by group gives every value; both steps are hash aggregates with a
    partial step, so a hot group is folded on each task."""
    figures = figures or {}
    addresses = F.array_distinct(F.transform(
        F.filter(T.recipient_entry_array(F.col("text")), lambda e: T.is_valid_address(e["entry"])),
        lambda e: T.address_of(e["entry"])))
    names = list(group_cols)
    rows = messages.select(
        *names,
        *[expr.alias(name) for name, expr in figures.items()],
        F.posexplode_outer(addresses).alias("_pos", "address"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    per_address = rows.groupBy(*names, "address").agg(
        F.count(F.when(first, 1)).alias("_m"),
        *[F.sum(F.when(first, F.col(name))).alias(name) for name in figures])
    return per_address.groupBy(*names).agg(
        F.sum("_m").alias("n_messages"), F.count("address").alias("n_recipients"),
        *[F.sum(name).alias(name) for name in figures])


def mailbox_profile(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Per registered mailbox: register columns, message count, distinct
    recipients and pooled word length over its messages, from one scan of
    the messages; the final join is between two small per-mailbox tables."""
    body = T.strip_headers(F.col("text"))
    stats = group_figures(messages, ["mailbox"], {
        "n_chars": T.letter_char_count(body), "n_tokens": T.letter_token_count(body)})
    return mailboxes.select(
        "mailbox_id", "folder", "custodian", "department"
    ).join(stats, mailboxes["folder"] == stats["mailbox"], "left").select(
        "mailbox_id", "folder", "custodian", "department",
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce(F.col("n_recipients"), F.lit(0)).cast("long").alias("n_recipients"),
        T.safe_ratio(F.col("n_chars"), F.col("n_tokens")).alias("pooled_word_length"),
    )


def sent_month(text):
    """First day of the UTC month of the first 'Date: ' header; the weekday
    prefix and a trailing zone name in parentheses are ignored.  NULL when
    the header is missing or does not parse."""
    raw = F.regexp_extract(text, r"(?:\A|\n)Date: ([^\n]*)", 1)
    core = F.regexp_replace(F.regexp_replace(raw, r"\A[A-Za-z]+, ", ""), r" \([^)]*\)\z", "")
    ts = F.try_to_timestamp(core, F.lit("d MMM yyyy HH:mm:ss Z"))
    return T.utc_month(ts)


def mailbox_activity_by_month(messages: DataFrame) -> DataFrame:
    """Per mailbox and month of sending: messages and distinct recipients;
    messages without a usable Date header form a NULL month."""
    per = messages.select("mailbox", sent_month(F.col("text")).alias("month"), "text")
    return group_figures(per, ["mailbox", "month"]).select(
        "mailbox", "month", F.col("n_messages").cast("long").alias("n_messages"),
        F.col("n_recipients").cast("long").alias("n_recipients"))


def reply_depth(text):
    """Number of quoted-reply banner lines in a message's body: how many
    earlier messages it quotes."""
    return F.regexp_count(T.strip_headers(text), F.lit(P.BANNER_LINE)).cast("long")


def reply_chains(messages: DataFrame) -> DataFrame:
    """Per mailbox: messages, messages quoting at least one earlier message,
    their share, the deepest quoting and the quoted blocks in total.  One
    hash aggregate over per-message counts, partial before the shuffle."""
    depth = messages.select("mailbox", reply_depth(F.col("text")).alias("d"))
    return depth.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("d") > 0, 1)).alias("n_replies"),
        F.max("d").alias("max_depth"),
        F.sum("d").alias("quoted_blocks"),
    ).select("mailbox", "n_messages", "n_replies",
             (F.col("n_replies") / F.col("n_messages")).alias("reply_share"),
             "max_depth", "quoted_blocks")


def sample_messages_by_mailbox(messages: DataFrame, per_mailbox: int = 50,
                               seed: int = 17) -> DataFrame:
    """Up to ``per_mailbox`` messages per mailbox, uniformly without
    replacement.  Each message gets a seeded hash as its random key and the
    smallest keys win, so the draw is reproducible and independent of how
    the input is split.  A large mailbox is cut per hash bucket first, so
    no task sorts a whole hot mailbox."""
    keyed = messages.select(
        "msg_id", "mailbox",
        (-F.abs(F.xxhash64(F.lit(seed), F.col("msg_id")).cast("double"))).alias("score"))
    top = R.ranked_within(keyed, ["mailbox"], per_mailbox, score_col="score", key_col="msg_id")
    return top.select("msg_id", "mailbox")
