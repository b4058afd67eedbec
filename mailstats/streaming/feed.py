"""The live delivery feed as Structured Streaming jobs.

A message's identity is its Message-ID (``message_key``); a delivery without
one is its own identity (its ``delivery_id``).  Of the deliveries of one
identity the kept one has the earliest ``received_at``, then the lowest
``delivery_id``.  Redeliveries arrive in later micro-batches, and rarely an
earlier-received copy arrives after a later one, so the kept row can change.

Stage one reads the feed as a stream and turns it into a *changelog*: a
stateful operator keyed by identity remembers the kept row's ordering key
and small per-message features (never the text), emits ``sign = +1`` for a
newly kept row and ``sign = -1`` for the row it replaces.  The changelog is
written with the Parquet file sink, whose commit log makes the output
exactly-once across restarts.

Stage two jobs read the changelog as a stream and keep running aggregates
as ordinary streaming aggregations of ``sign`` times a measure, so a
replaced delivery is subtracted exactly.  Every query has its own
checkpoint folder and resumes from it after a stop.
"""

from __future__ import annotations

import json
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from mailstats.functions import text as T
from mailstats.session import ship_package

LATE_AFTER = "48 hours"
# Files of the feed table read per micro-batch; an ``availableNow`` run over
# a large backlog is split into batches of this size.
FILES_PER_TRIGGER = 1000
LATE_AFTER_SECONDS = 48 * 3600

IDENTITY = ["message_key", "keyless_delivery"]

CHANGE_SCHEMA = (
    "sign int, delivery_id bigint, message_key string, keyless_delivery bigint, mailbox string, "
    "sent_us bigint, received_us bigint, text string, n_chars bigint, n_tokens bigint, "
    "late boolean, addresses array<string>, weights array<double>"
)

STATE_SCHEMA = (
    "received_us bigint, delivery_id bigint, mailbox string, sent_us bigint, n_chars bigint, "
    "n_tokens bigint, late boolean, addresses string, weights string"
)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_feed_stream(spark: SparkSession, feed_path: str,
                     max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The feed table as a stream.  A table stored as one Parquet file is
    read through a glob of itself, since the file source lists folders."""
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, feed_path):
        return reader.parquet(feed_path)
    parent = os.path.dirname(feed_path.rstrip("/"))
    return reader.option("basePath", parent).parquet(feed_path[:-1] + "[" + feed_path[-1] + "]")


def feed_features(feed: DataFrame) -> DataFrame:
    """Per delivery: identity, ordering key, normalised text and the small
    features the running aggregates need, all computed on the JVM."""
    text = T.normalise_line_ends(F.col("raw"))
    body = T.strip_headers(text)
    valid = F.filter(T.recipient_entry_array(text), lambda e: T.is_valid_address(e["entry"]))
    late = F.col("sent_at").isNull() | (
        F.unix_micros("received_at") - F.unix_micros("sent_at") > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    return feed.select(
        "delivery_id", "message_key",
        F.when(F.col("message_key").isNull(), F.col("delivery_id")).alias("keyless_delivery"),
        "mailbox",
        F.unix_micros("sent_at").alias("sent_us"),
        F.unix_micros("received_at").alias("received_us"),
        text.alias("text"),
        T.letter_char_count(body).alias("n_chars"),
        T.letter_token_count(body).alias("n_tokens"),
        late.alias("late"),
        F.transform(valid, lambda e: T.address_of(e["entry"])).alias("addresses"),
        F.transform(valid, lambda e: T.field_weight(e["field"])).alias("weights"),
    )


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _int(v):
    v = _none(v)
    return None if v is None else int(v)


_CHANGE_COLUMNS = ["sign", "delivery_id", "message_key", "keyless_delivery", "mailbox", "sent_us",
                   "received_us", "text", "n_chars", "n_tokens", "late", "addresses", "weights"]


def _expire_after(state, pdf, ttl_ms):
    """Event-time expiry: the identity is forgotten ``ttl_ms`` after the
    latest arrival seen for it (never before the current watermark)."""
    latest_ms = int(pdf["received_us"].max()) // 1000
    state.setTimeoutTimestamp(max(latest_ms + ttl_ms, state.getCurrentWatermarkMs() + 1))


def keep_earliest(key, pdfs, state, ttl_ms: int | None = None):
    """Stateful step per identity: emit the newly kept delivery (+1) and,
    when it replaces an earlier-kept one, that one's features (-1).  Most
    identities arrive once, so the single-row case skips concatenation and
    sorting.  With ``ttl_ms`` the identity expires that long (event time)
    after its latest arrival."""
    if state.hasTimedOut:
        state.remove()
        return
    parts = list(pdfs)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    if len(pdf) > 1:
        pdf = pdf.sort_values(["received_us", "delivery_id"], kind="mergesort")
    best = pdf.iloc[0]
    rank = (int(best["received_us"]), int(best["delivery_id"]))
    rows = []
    if state.exists:
        old = state.get
        if rank >= (old[0], old[1]):
            if ttl_ms:
                _expire_after(state, pdf, ttl_ms)
            return
        rows.append([-1, old[1], key[0], _int(key[1]), old[2], _int(old[3]), old[0], None,
                     old[4], old[5], old[6], json.loads(old[7]), json.loads(old[8])])
    addresses = [str(a) for a in best["addresses"]]
    weights = [float(w) for w in best["weights"]]
    rows.append([1, rank[1], _none(best["message_key"]), _int(best["keyless_delivery"]),
                 _none(best["mailbox"]), _int(best["sent_us"]), rank[0], best["text"],
                 int(best["n_chars"]), int(best["n_tokens"]), bool(best["late"]), addresses, weights])
    state.update((rank[0], rank[1], _none(best["mailbox"]), _int(best["sent_us"]),
                  int(best["n_chars"]), int(best["n_tokens"]), bool(best["late"]),
                  json.dumps(addresses), json.dumps(weights)))
    if ttl_ms:
        _expire_after(state, pdf, ttl_ms)
    yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS)


def feed_changelog(feed_stream: DataFrame, state_ttl_ms: int | None = None,
                   arrival_slack: str = "1 hour") -> DataFrame:
    """The retractable changelog of kept deliveries.

    By default an identity's state is kept forever, so redeliveries are
    recognised however late they come.  ``state_ttl_ms`` bounds the state
    instead: an identity expires that long after its latest arrival, in
    event time (a watermark on ``received_at`` that trails the latest arrival
    by ``arrival_slack``), and a delivery of it arriving later is kept again.
    Deliveries older than the watermark are dropped by the watermark, so the
    slack must cover how far out of order arrivals come."""
    ship_package(feed_stream.sparkSession)
    features = feed_features(feed_stream)
    if state_ttl_ms:
        features = features.withColumn("received_at", F.timestamp_micros("received_us")) \
            .withWatermark("received_at", arrival_slack)

        def step(key, pdfs, state):
            return keep_earliest(key, pdfs, state, state_ttl_ms)
        timeout = GroupStateTimeout.EventTimeTimeout
    else:
        step, timeout = keep_earliest, GroupStateTimeout.NoTimeout
    return features.groupBy(*IDENTITY).applyInPandasWithState(
        step, CHANGE_SCHEMA, STATE_SCHEMA, "append", timeout)


def run_changelog(spark: SparkSession, feed_path: str, out_dir: str,
                  max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                  state_ttl_ms: int | None = None) -> str:
    """Stage one: process everything available in the feed into the
    changelog at ``out_dir``/changes, resuming from ``out_dir``/checkpoints.
    Returns the changelog path."""
    ship_package(spark)
    changes = f"{out_dir}/changes"
    query = (
        feed_changelog(read_feed_stream(spark, feed_path, max_files_per_trigger), state_ttl_ms)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoints/changes")
        .trigger(availableNow=True)
        .start(changes)
    )
    query.awaitTermination()
    return changes


def read_changes(spark: SparkSession, changes_path: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The changelog read as a stream, at most ``max_files_per_trigger``
    files per micro-batch."""
    reader = spark.readStream.schema(spark.read.parquet(changes_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(changes_path)


def kept_messages(changes: DataFrame) -> DataFrame:
    """The kept delivery per identity, resolved from the changelog (a batch
    read): the +1 row with the earliest ordering key."""
    order = F.struct("received_us", "delivery_id")
    kept = changes.where(F.col("sign") == 1).groupBy(*IDENTITY).agg(
        F.min_by(F.struct("delivery_id", "mailbox", "message_key", "sent_us", "received_us", "text"),
                 order).alias("k"))
    return kept.select(
        "k.delivery_id", "k.mailbox", "k.message_key",
        F.timestamp_micros("k.sent_us").alias("sent_at"),
        F.timestamp_micros("k.received_us").alias("received_at"),
        "k.text")


def run_aggregate(stream: DataFrame, out_dir: str, name: str, mode: str = "complete",
                  finish=None) -> None:
    """Run a running aggregate to the end of available input.  Each
    trigger's result (after ``finish``, if given) is written to a folder of
    its own named by batch id and attempt; a batch replayed after a restart
    writes a second, identical attempt, and readers use completed ones."""
    target = f"{out_dir}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish is not None else batch
        result.write.parquet(f"{target}/batch={batch_id:010d}-{uuid.uuid4().hex}")

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _completed_batches(spark: SparkSession, target: str) -> list[str]:
    """Completed batch folders, in batch order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [st.getPath().getName() for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith("batch=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return sorted(done)


def latest_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The result of the last trigger of a complete-mode running aggregate;
    only that trigger's folder is read."""
    last = _completed_batches(spark, f"{out_dir}/{name}")[-1]
    return spark.read.parquet(f"{out_dir}/{name}/{last}")


def latest_updates(spark: SparkSession, out_dir: str, name: str, keys: list[str]) -> DataFrame:
    """The final value per key of an update-mode running aggregate, read
    from the completed batch folders."""
    target = f"{out_dir}/{name}"
    folders = [f"{target}/{b}" for b in _completed_batches(spark, target)]
    rows = spark.read.option("basePath", target).parquet(*folders)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def running_recipient_scores(changes: DataFrame) -> DataFrame:
    """Running scores per address; ``n`` counts the rows still kept, so an
    address whose only deliveries were replaced drops out."""
    return (
        changes.select("sign", F.inline(F.arrays_zip("addresses", "weights")))
        .groupBy(F.col("addresses").alias("address"))
        .agg(F.sum(F.col("sign") * F.col("weights")).alias("score"), F.sum("sign").alias("n"))
    )


def running_word_length(changes: DataFrame) -> DataFrame:
    """Running messages, token characters, tokens and sum of per-message ratios."""
    ratio = F.coalesce(T.safe_ratio(F.col("n_chars"), F.col("n_tokens")), F.lit(0.0))
    return changes.agg(
        F.sum("sign").alias("n_messages"),
        F.sum(F.col("sign") * F.col("n_chars")).alias("n_chars"),
        F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"),
        F.sum(F.col("sign") * ratio).alias("ratio_sum"),
    )


def running_mailbox_volume(changes: DataFrame) -> DataFrame:
    """Running kept deliveries per mailbox and UTC hour of arrival."""
    hour = T.utc_hour(F.timestamp_micros("received_us"))
    return changes.groupBy("mailbox", hour.alias("hour")).agg(F.sum("sign").alias("n_messages"))


def running_daily_scores(changes: DataFrame) -> DataFrame:
    """Running scores per (UTC send day, address) over on-time deliveries.
    No watermark drops anything: every sum is kept, so an on-time delivery
    counts however late it is read and whatever send times came before it.
    ``latest_us`` is the latest arrival in a group; the row without day and
    address has that of the deliveries that count nowhere."""
    counted = F.when(~F.col("late"), F.arrays_zip("addresses", "weights"))
    rows = changes.select("sign", "received_us", "sent_us", F.inline_outer(counted))
    scored = F.col("addresses").isNotNull()
    return (
        rows.groupBy(F.when(scored, T.utc_date(F.timestamp_micros("sent_us"))).alias("day"),
                     F.col("addresses").alias("address"))
        .agg(F.sum(F.col("sign") * F.col("weights")).alias("score"),
             F.sum(F.when(scored, F.col("sign")).otherwise(0)).alias("n"),
             F.max("received_us").alias("latest_us"))
    )


def published_days(scores: DataFrame) -> DataFrame:
    """The daily scores of days that 48 hours of arrivals have passed, from
    the present values of :func:`running_daily_scores`.  On-time deliveries
    read later correct them the next time."""
    latest = scores.agg(F.timestamp_micros(F.max("latest_us") - F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("passed"))
    return scores.where(F.col("n") > 0).crossJoin(F.broadcast(latest)).where(
        F.date_add("day", 1) <= T.utc_date(F.col("passed"))).select("day", "address", "score")


def publish_days(scores: DataFrame, out_dir: str, name: str) -> None:
    """Writes :func:`published_days` of the aggregate ``name`` as a version of
    its own; :func:`latest_result` of 'published' reads the newest."""
    last = _completed_batches(scores.sparkSession, f"{out_dir}/{name}")[-1].partition("-")[0]
    published_days(scores).write.parquet(f"{out_dir}/published/{last}-{uuid.uuid4().hex}")
