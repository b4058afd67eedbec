"""Live-feed jobs over a tables folder.

Each job streams the feed table into a changelog of kept deliveries (stage
one), runs its own running aggregate over that changelog (stage two) until
all available input is processed, and returns the final result.  Both
stages keep checkpoints in ``out_dir``, by default a new folder in the shared
checkpoint storage.  Started again on the same folder, a job goes on where it
stopped and reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.functions import text as T
from mailstats.operators.recipients import ranked
from mailstats.plans.tables import SQL_DOT, SQL_TOKEN_CHAR, SQL_WS, entries_sql, ranked_sql, table_path
from mailstats.session import run_folder
from mailstats.streaming import feed as S


def _changelog(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return S.run_changelog(spark, table_path(tables_dir, "message_feed"), out_dir)


def feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the messages changelog exactly once, with
    redeliveries dropped, and return the kept messages it resolves to.
    Starting again on the same ``out_dir`` resumes from its checkpoint."""
    out_dir = out_dir or run_folder(spark, "feed_ingest")
    changes = _changelog(spark, tables_dir, out_dir)
    return S.kept_messages(spark.read.parquet(changes))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept deliveries with no send time or received more than 48 hours
    after sending, with the delay in whole seconds (rounded down)."""
    kept = feed_ingest(spark, tables_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return kept.where(
        F.col("sent_at").isNull() | (delay_us > F.lit(S.LATE_AFTER_SECONDS * 1_000_000))
    ).select(
        "delivery_id", "mailbox", "sent_at", "received_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


def stream_top_recipients(spark: SparkSession, tables_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """Running scores over the feed; after every trigger the current top
    ``k`` is written.  Returns the last trigger's top ``k``."""
    out_dir = out_dir or run_folder(spark, "stream_top_recipients")
    changes = _changelog(spark, tables_dir, out_dir)

    def top(batch: DataFrame) -> DataFrame:
        return ranked(batch.where(F.col("n") > 0).select("address", "score"), k)

    S.run_aggregate(S.running_recipient_scores(S.read_changes(spark, changes)), out_dir, "top", finish=top)
    return S.latest_result(spark, out_dir, "top").select("position", "address", "score")


def stream_word_length(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running pooled and mean word length over the kept feed messages."""
    out_dir = out_dir or run_folder(spark, "stream_word_length")
    changes = _changelog(spark, tables_dir, out_dir)
    S.run_aggregate(S.running_word_length(S.read_changes(spark, changes)), out_dir, "sums")
    sums = S.latest_result(spark, out_dir, "sums")
    return sums.select(
        F.col("n_messages").cast("long").alias("n_messages"),
        F.coalesce(F.col("n_chars"), F.lit(0)).cast("long").alias("n_chars"),
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"),
        T.safe_ratio(F.col("n_chars"), F.col("n_tokens")).alias("pooled_word_length"),
        T.safe_ratio(F.col("ratio_sum"), F.col("n_messages")).alias("mean_word_length"),
    )


def stream_mailbox_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept deliveries per mailbox and UTC hour of arrival."""
    out_dir = out_dir or run_folder(spark, "stream_mailbox_volume")
    changes = _changelog(spark, tables_dir, out_dir)
    S.run_aggregate(S.running_mailbox_volume(S.read_changes(spark, changes)), out_dir, "volume")
    return S.latest_result(spark, out_dir, "volume").where(F.col("n_messages") > 0).select(
        "mailbox", "hour", F.col("n_messages").cast("long").alias("n_messages"))


def stream_daily_recipient_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recipient scores per UTC send day over on-time deliveries; late
    deliveries are written to a side output and counted nowhere here.  Days
    that 48 hours of arrivals have passed are also published; a later start on
    the same ``out_dir`` publishes them anew with what has come in since."""
    out_dir = out_dir or run_folder(spark, "stream_daily_recipient_scores")
    changes = _changelog(spark, tables_dir, out_dir)
    late = (
        S.read_changes(spark, changes).where(F.col("late") & (F.col("sign") == 1))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoints/late")
        .trigger(availableNow=True)
        .start(f"{out_dir}/late")
    )
    late.awaitTermination()
    S.run_aggregate(S.running_daily_scores(S.read_changes(spark, changes)), out_dir, "daily", mode="update")
    final = S.latest_updates(spark, out_dir, "daily", ["day", "address"])
    S.publish_days(final, out_dir, "daily")
    return final.where(F.col("n") > 0).select("day", "address", "score")


# DuckDB statements of the same results over the whole feed, as a batch.
_KEPT_FEED_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY message_key, CASE WHEN message_key IS NULL THEN delivery_id END
      ORDER BY received_at, delivery_id) AS keep_rank
    FROM message_feed) WHERE keep_rank = 1
), kept_text AS (
  SELECT *, regexp_replace(coalesce(raw, ''), '\\r\\n?', chr(10), 'g') AS text,
         sent_at IS NULL OR epoch_us(received_at) - epoch_us(sent_at) > CAST({S.LATE_AFTER_SECONDS} AS BIGINT) * 1000000 AS late
  FROM kept
), feed_entries AS ({entries_sql("kept_text", "delivery_id", "text", ", late, sent_at")}
), feed_recipients AS (
  SELECT delivery_id, late, sent_at, replace(entry, ',', '') AS address,
         CASE WHEN field = 'to' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END AS weight
  FROM feed_entries WHERE valid
), feed_bodies AS (
  SELECT delivery_id, regexp_replace(text, '^(?s:.*?){SQL_WS}X-ZLID: {SQL_DOT}*{SQL_WS}*', '') AS body FROM kept_text
), feed_counts AS (
  SELECT length(regexp_replace(body, '[^A-Za-z{{|}}?]', '', 'g')) AS n_chars,
         CASE WHEN body = '' THEN 1
              ELSE len(regexp_extract_all(body, '{SQL_TOKEN_CHAR}+'))
                   + CASE WHEN regexp_matches(body, '^[^A-Za-z{{|}}?]') AND regexp_matches(body, '{SQL_TOKEN_CHAR}')
                          THEN 1 ELSE 0 END END AS n_tokens
  FROM feed_bodies
), feed_scores AS (SELECT address, sum(weight) AS score FROM feed_recipients GROUP BY address)
"""
FEED_INGEST_SQL = _KEPT_FEED_SQL + (
    "SELECT delivery_id, mailbox, message_key, sent_at, received_at, text FROM kept_text")
LATE_DELIVERIES_SQL = _KEPT_FEED_SQL + """
SELECT delivery_id, mailbox, sent_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM kept_text WHERE late"""
STREAM_TOP_RECIPIENTS_SQL = _KEPT_FEED_SQL + ranked_sql("feed_scores", "score", "address", 100)
STREAM_WORD_LENGTH_SQL = _KEPT_FEED_SQL + """
SELECT count(*) AS n_messages, CAST(coalesce(sum(n_chars), 0) AS BIGINT) AS n_chars,
       CAST(coalesce(sum(n_tokens), 0) AS BIGINT) AS n_tokens,
       CAST(sum(n_chars) AS DOUBLE) / NULLIF(sum(n_tokens), 0) AS pooled_word_length,
       avg(coalesce(CAST(n_chars AS DOUBLE) / NULLIF(n_tokens, 0), 0.0)) AS mean_word_length
FROM feed_counts"""
STREAM_MAILBOX_VOLUME_SQL = _KEPT_FEED_SQL + """
SELECT mailbox, date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS n_messages
FROM kept_text GROUP BY 1, 2"""
STREAM_DAILY_RECIPIENT_SCORES_SQL = _KEPT_FEED_SQL + """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, address, sum(weight) AS score
FROM feed_recipients WHERE NOT late GROUP BY 1, 2"""
