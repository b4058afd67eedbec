"""Jobs on who wrote to whom and when: headers, conversations, reply times, and
one corpus from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.operators import conversations as C
from mailstats.operators.unify import unified_corpus as unify
from mailstats.plans import archives, streams
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, messages, read_table
from mailstats.session import run_folder
from mailstats.sources.files import build_messages


def exported_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the later export, with the exported mailbox as ``holder``."""
    files = read_table(spark, tables_dir, "export_files").withColumnRenamed("mailbox", "holder")
    return build_messages(files, keep=("holder",))


def message_headers(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the header table of the corpus: who sent each message, when, and on
    what topic."""
    out_path = out_path or run_folder(spark, "message_headers")
    C.message_headers(messages(spark, tables_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def message_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations of the exported mail: topic, size, time span, mailboxes."""
    return C.message_threads(C.distinct_messages(exported_messages(spark, tables_dir)))


def reply_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each correspondent takes to answer another."""
    return C.reply_delays(C.distinct_messages(exported_messages(spark, tables_dir)))


def unified_corpus(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge file tree, export, zip archives and live feed into one table that
    holds each message once, and write it."""
    out_path = out_path or run_folder(spark, "unified_corpus")

    def files(msgs):
        return msgs.select(F.col("msg_id").alias("source_id"), F.lit(None).cast("string").alias("member"), "text")

    unify({
        "file": files(messages(spark, tables_dir)),
        "export": files(exported_messages(spark, tables_dir)),
        "archive": archives.unpack_archives(spark, tables_dir).select(F.col("archive_id").alias("source_id"), "member", "text"),
        "feed": files(streams.feed_ingest(spark, tables_dir).withColumnRenamed("delivery_id", "msg_id")),
    }).write.parquet(out_path)
    return spark.read.parquet(out_path)


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
HEADER_VIEWS_SQL = MESSAGE_VIEWS_SQL + f""", lines AS (
  SELECT *, regexp_extract(text, '(?:^|\\n)Date: ([^\\n]*)', 1) AS date_line,
         CASE WHEN regexp_matches(text, '(?:^|\\n)From: ') THEN regexp_extract(text, '(?:^|\\n)From: ([^\\n]*)', 1) END AS from_line,
         CASE WHEN regexp_matches(text, '(?:^|\\n)Subject: ') THEN regexp_extract(text, '(?:^|\\n)Subject: ([^\\n]*)', 1) END AS subject
  FROM bodies
), headers AS (
  SELECT *,
    try_strptime(NULLIF(regexp_extract(date_line,
      '^(?:[A-Za-z]+, )?(\\d{{1,2}} (?:{_MONTHS}) \\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}})(?: \\([^)]*\\))?$', 1), ''),
      '%d %b %Y %H:%M:%S %z') AS sent,
    NULLIF(CASE WHEN regexp_matches(from_line, '<[^>]*>') THEN regexp_extract(from_line, '<([^>]*)>', 1)
                ELSE trim(from_line, ' ' || chr(9) || chr(11) || chr(12)) END, '') AS sender,
    regexp_replace(trim(regexp_replace(lower(coalesce(subject, '')), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')),
                   '^(?:(?:re|fwd?): *)+', '') AS topic
  FROM lines
)
"""
MESSAGE_HEADERS_SQL = HEADER_VIEWS_SQL + "SELECT msg_id, sent, sender, subject, topic FROM headers"
EXPORT_COPIES_SQL = HEADER_VIEWS_SQL.replace("FROM message_files f", "FROM export_files f") + """, copies AS (
  SELECT min(msg_id) AS msg_id, sent, sender, topic, list_transform(
           string_split_regex(body, '(?:^|\\n)[^\\n]*--[^\\n]*Original Message[^\\n]*--[^\\n]*'),
           lambda p: trim(regexp_replace(regexp_replace(p,
             '(?:^|\\n)[ \\t\\x0B\\f\\r]*(?:(?:From:|To:|Cc:|Bcc:|Sent:|Subject:)[^\\n]*(?:\\n[ \\t\\x0B\\f\\r]*)*)+', chr(10), 'g'),
             '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS parts
  FROM headers GROUP BY sent, sender, topic, body
)
"""
REPLY_DELAYS_SQL = EXPORT_COPIES_SQL + """, earliest AS (
  SELECT a.msg_id, a.sender, b.sender AS responder, min(epoch(b.sent) - epoch(a.sent)) AS seconds
  FROM copies a JOIN copies b ON a.topic = b.topic AND a.parts[1] = b.parts[2] AND length(a.parts[1]) >= 20
       AND a.sender <> b.sender AND b.sent >= a.sent
  GROUP BY 1, 2, 3
)
SELECT sender, responder, count(*) AS n_answered, avg(seconds) AS avg_seconds, median(seconds) AS median_seconds
FROM earliest GROUP BY sender, responder"""
