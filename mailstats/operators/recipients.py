"""Recipient extraction, validation, weighting and scoring.

A message's To and CC lists come from the first line starting ``To: `` and
the first line starting ``CC: `` anywhere in its text.  Entries are the
pieces between ``, ``; an entry is valid when it is a whole address with
optional angle brackets and one trailing comma.  A valid To entry weighs 1.0
and a valid CC entry 0.5; the address is the entry with commas removed, case
and brackets kept.

All scores are sums, so every aggregate here is a hash aggregate with a
map-side partial step: a distribution address listed on a tenth of all
messages is folded to one row per task before the shuffle, and the shuffle
carries only (address, partial sum) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T


def entry_rows(messages: DataFrame, fields=P.RECIPIENT_FIELDS,
               keep: list[str] | None = None) -> DataFrame:
    """Every non-empty raw entry: (msg_id, *keep, field, pos, entry).  Two
    chained generators (one row per field line, then one per piece), all in
    generated code; both fields come from a single scan."""
    keep = keep or []
    lines = messages.select("msg_id", *keep, F.inline(T.field_lines(F.col("text"), fields)))
    pieces = lines.select("msg_id", *keep, "field",
                          F.posexplode(T.split_entries(F.col("line"))).alias("pos", "entry"))
    return pieces.where(F.col("entry") != "")


def header_field(messages: DataFrame, prefix: str, field: str,
                 keep: list[str] | None = None) -> DataFrame:
    """Entries of one list header: the first line starting with ``prefix``,
    every occurrence of the prefix removed, split at ', '; empty pieces
    give no row but count in ``pos``."""
    return entry_rows(messages, ((field, prefix, None),), keep)


def to_recipients(messages: DataFrame) -> DataFrame:
    """Entries of the first ``To: `` line."""
    return header_field(messages, P.TO_PREFIX, "to")


def cc_recipients(messages: DataFrame) -> DataFrame:
    """Entries of the first ``CC: `` line (``Cc: `` does not match)."""
    return header_field(messages, P.CC_PREFIX, "cc")


def valid_recipients(entries: DataFrame) -> DataFrame:
    """Entries that are whole addresses (optional brackets, one trailing comma)."""
    return entries.where(T.is_valid_address(F.col("entry")))


def weight_recipients(entries: DataFrame, fields=P.RECIPIENT_FIELDS) -> DataFrame:
    """Address (entry without commas) and the field's weight."""
    cols = [c for c in entries.columns if c != "entry"]
    return entries.select(*cols, T.address_of(F.col("entry")).alias("address"),
                          T.field_weight(F.col("field"), fields).alias("weight"))


def _records(messages: DataFrame, unit: str) -> DataFrame:
    if unit == "message":
        return messages
    if unit == "line":
        from mailstats.operators.words import as_lines

        return as_lines(messages)
    raise ValueError(f"unit must be 'message' or 'line', not {unit!r}")


def recipient_entries(messages: DataFrame, fields=P.RECIPIENT_FIELDS, unit: str = "message") -> DataFrame:
    """Every raw To and CC entry: (msg_id, field, pos, entry, valid)."""
    return entry_rows(_records(messages, unit), fields).withColumn(
        "valid", T.is_valid_address(F.col("entry")))


def all_recipients(messages: DataFrame, fields=P.RECIPIENT_FIELDS,
                   keep: list[str] | None = None, unit: str = "message") -> DataFrame:
    """Weighted recipient rows (msg_id, field, pos, address, weight) of valid
    entries, repeats kept.  ``keep`` carries extra message columns along;
    ``unit="line"`` treats every line as its own record, so every line
    starting with a list prefix counts."""
    keep = keep or []
    if keep and unit != "message":
        raise ValueError("keep is only supported with unit='message'")
    entries = valid_recipients(entry_rows(_records(messages, unit), fields, keep))
    return weight_recipients(entries, fields).select("msg_id", *keep, "field", "pos", "address", "weight")


def message_recipient_scores(recipients: DataFrame) -> DataFrame:
    """Per (msg_id, address): the summed weight."""
    return recipients.groupBy("msg_id", "address").agg(F.sum("weight").alias("score"))


def recipient_scores(recipients: DataFrame) -> DataFrame:
    """Per address: total score and number of distinct messages listing it.

    Rolls up from per-message scores so that the distinct-message count needs
    no separate distinct aggregate: (msg_id, address) is unique after the
    first aggregate, which runs partially before its shuffle."""
    per_message = message_recipient_scores(recipients)
    return per_message.groupBy("address").agg(
        F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_messages")
    )


def address_scores(recipients: DataFrame) -> DataFrame:
    """Per address: total score only (one partial + final hash aggregate)."""
    return recipients.groupBy("address").agg(F.sum("weight").alias("score"))


def distinct_recipients(recipients: DataFrame) -> DataFrame:
    """Number of distinct addresses, exact."""
    return recipients.agg(F.count_distinct("address").alias("n_addresses"))


def approx_distinct_recipients(recipients: DataFrame, exact_below: int = 1000,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct addresses.

    The sketch is merged map-side, so only fixed-size registers shuffle.  An
    estimate under ``exact_below`` (well above the sketch's exact range
    error at this precision) is replaced by an exact count, which is cheap
    precisely because the set is then small."""
    est = recipients.agg(F.approx_count_distinct("address", rsd).alias("n")).first()["n"]
    if est < exact_below * 2:
        return distinct_recipients(recipients).select(
            F.col("n_addresses").alias("n_addresses_estimate"))
    spark = recipients.sparkSession
    return spark.createDataFrame([(int(est),)], "n_addresses_estimate bigint")


def ranked(scores: DataFrame, k: int, score_col: str = "score",
           key_col: str = "address", position_col: str = "position",
           extra: list[str] | None = None) -> DataFrame:
    """The ``k`` highest scores, descending, ties by key ascending (binary,
    i.e. code point order), with a 1-based position.  Planned as a
    TakeOrderedAndProject: each task keeps its own top k and only k rows per
    task reach the final merge."""
    top = scores.orderBy(F.col(score_col).desc(), F.col(key_col).asc()).limit(k)
    w = Window.orderBy(F.col(score_col).desc(), F.col(key_col).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias(position_col), key_col, score_col,
        *(extra or []),
    )


def top_recipients(recipients: DataFrame, k: int = 100) -> DataFrame:
    """Positions 1..k of addresses by score descending, then address."""
    return ranked(address_scores(recipients), k)


def ranked_within(scores: DataFrame, group_cols: list[str], k: int,
                  score_col: str = "score", key_col: str = "address",
                  rank_col: str = "rank") -> DataFrame:
    """Top ``k`` per group by score descending, then key ascending.

    ``scores`` has one row per (group, key) after aggregation, so a group's
    size is its number of distinct keys, not its number of messages.  The
    per-group sort runs in the window after a shuffle by group; a group with
    very many keys is first cut to its top k inside each hash bucket of the
    key, so no task ever sorts more than (buckets x k) rows of one group."""
    order = [F.col(score_col).desc(), F.col(key_col).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(64))
    pre = (
        scores.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(
            Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        pre.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
        .select(*group_cols, rank_col, key_col, score_col)
    )


def to_cc_overlap(recipients: DataFrame) -> DataFrame:
    """(msg_id, address) listed in both To and CC, with each field's count."""
    return (
        recipients.groupBy("msg_id", "address")
        .agg(F.count(F.when(F.col("field") == "to", 1)).alias("to_count"),
             F.count(F.when(F.col("field") == "cc", 1)).alias("cc_count"))
        .where((F.col("to_count") > 0) & (F.col("cc_count") > 0))
    )


def cc_only_recipients(recipients: DataFrame) -> DataFrame:
    """Addresses with CC rows and no To row anywhere, with their CC count."""
    return (
        recipients.groupBy("address")
        .agg(F.count(F.when(F.col("field") == "to", 1)).alias("n_to"),
             F.count(F.when(F.col("field") == "cc", 1)).alias("cc_count"))
        .where((F.col("n_to") == 0) & (F.col("cc_count") > 0))
        .select("address", "cc_count")
    )


def invalid_recipient_entries(entries: DataFrame) -> DataFrame:
    """Per (field, entry) that fails validation: occurrences and messages.
    The distinct-message count rolls up from a per-message aggregate."""
    per_message = (
        entries.where(~F.col("valid"))
        .groupBy("field", "entry", "msg_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_message.groupBy("field", "entry").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_messages"))


def recipients_per_message(messages: DataFrame, fields=P.RECIPIENT_FIELDS) -> DataFrame:
    """Per message, zeros included: valid To, valid CC and invalid entries.
    Counted on each message's entry array, so nothing shuffles."""
    entries = T.recipient_entry_array(F.col("text"), fields)

    def count(pred):
        return F.size(F.filter(entries, pred)).cast("long")

    return messages.select(
        "msg_id",
        count(lambda e: (e["field"] == "to") & T.is_valid_address(e["entry"])).alias("n_to"),
        count(lambda e: (e["field"] == "cc") & T.is_valid_address(e["entry"])).alias("n_cc"),
        count(lambda e: ~T.is_valid_address(e["entry"])).alias("n_invalid"),
    )


def recipient_mailbox_reach(recipients: DataFrame) -> DataFrame:
    """Per address: distinct mailboxes, distinct messages and score.
    ``recipients`` carries each message's mailbox.  Distinct counts roll up
    from (address, mailbox, msg_id) groups, which shuffle once each."""
    per_msg = recipients.groupBy("address", "mailbox", "msg_id").agg(F.sum("weight").alias("s"))
    per_box = per_msg.groupBy("address", "mailbox").agg(
        F.sum("s").alias("s"), F.count(F.lit(1)).alias("m"))
    return per_box.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_mailboxes"),
        F.sum("m").alias("n_messages"),
        F.sum("s").alias("score"),
    )


def canonical_address(address):
    """Address with angle brackets removed and lower-cased."""
    return F.lower(F.regexp_replace(address, "[<>]", ""))


def address_variants(scores: DataFrame) -> DataFrame:
    """Canonical forms held by two or more distinct addresses, with the
    variants sorted by code point and their combined score.  Groups hold
    distinct spellings of one address, so they stay small."""
    return (
        scores.withColumn("canonical", canonical_address(F.col("address")))
        .groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("n_variants"),
             F.sort_array(F.collect_list("address")).alias("variants"),
             F.sum("score").alias("score"))
        .where(F.col("n_variants") >= 2)
    )


def address_domain(address):
    """The part of an address after '@', without a closing '>', lower-cased."""
    return F.lower(F.regexp_extract(address, r"@([^>]*)>?\z", 1))


def recipient_domains(recipients: DataFrame) -> DataFrame:
    """Score per recipient domain, with its distinct addresses and messages.
    Both distinct counts roll up from a (domain, address, msg_id) aggregate,
    which runs partially before its shuffle, so a hot domain is folded
    map-side; the two per-domain results are joined on the small domain key."""
    per_msg = recipients.groupBy(address_domain(F.col("address")).alias("domain"), "address", "msg_id").agg(
        F.sum("weight").alias("s"))
    by_message = per_msg.groupBy("domain", "msg_id").agg(F.sum("s").alias("s")).groupBy("domain").agg(
        F.sum("s").alias("score"), F.count(F.lit(1)).alias("n_messages"))
    by_address = per_msg.groupBy("domain", "address").agg(F.count(F.lit(1)).alias("_n")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_addresses"))
    return by_message.join(by_address, "domain").select("domain", "score", "n_addresses", "n_messages")
