"""Recipient jobs over a tables folder: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.operators import recipients as R
from mailstats.operators.joins import join_checked
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, entries_sql, messages, ranked_sql, read_table


def recipient_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw To and CC list entry of every message, with its position and
    whether it is a valid address: the data-quality view under all recipient
    figures."""
    return R.recipient_entries(messages(spark, tables_dir))


def all_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted recipient rows: each valid To entry weighs 1.0, each valid CC entry
    0.5, repeats kept."""
    return R.all_recipients(messages(spark, tables_dir))


def message_recipient_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message and address, the summed recipient weight."""
    return R.message_recipient_scores(R.all_recipients(messages(spark, tables_dir)))


def recipient_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide score per address (To 1.0, CC 0.5) and how many messages list it."""
    return R.recipient_scores(R.all_recipients(messages(spark, tables_dir)))


def distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct scored addresses, exact and case-sensitive."""
    return R.distinct_recipients(R.all_recipients(messages(spark, tables_dir)))


def approx_distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct scored addresses, estimated with a mergeable sketch
    for corpus scale; exact for small counts."""
    return R.approx_distinct_recipients(R.all_recipients(messages(spark, tables_dir)))


def top_recipients(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The flagship ranking: top ``k`` recipients of the corpus."""
    return R.top_recipients(R.all_recipients(messages(spark, tables_dir)), k)


def top_recipients_line_mode(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top recipients when every line is its own record: each line that
    starts with a list prefix contributes, quoted lines included."""
    return R.top_recipients(R.all_recipients(messages(spark, tables_dir), unit="line"), k)


def to_cc_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses listed in both the To and CC lines of the same message, with each
    count."""
    return R.to_cc_overlap(R.all_recipients(messages(spark, tables_dir)))


def cc_only_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that are only ever copied, never addressed directly, with how
    often."""
    return R.cc_only_recipients(R.all_recipients(messages(spark, tables_dir)))


def invalid_recipient_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report: list entries that fail address validation, with
    occurrences and messages."""
    return R.invalid_recipient_entries(R.recipient_entries(messages(spark, tables_dir)))


def recipients_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, zeros included: valid To entries, valid CC entries and rejected
    entries."""
    return R.recipients_per_message(messages(spark, tables_dir))


def recipient_mailbox_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: distinct mailboxes and messages listing it, beside its score."""
    return R.recipient_mailbox_reach(R.all_recipients(messages(spark, tables_dir), keep=["mailbox"]))


def address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored addresses that are one mailbox written differently (case, angle
    brackets), grouped."""
    return R.address_variants(R.address_scores(R.all_recipients(messages(spark, tables_dir))))


def top_recipients_by_mailbox(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 highest-scoring recipients within each mailbox folder."""
    rec = R.all_recipients(messages(spark, tables_dir), keep=["mailbox"])
    scores = rec.groupBy("mailbox", "address").agg(F.sum("weight").alias("score"))
    return R.ranked_within(scores, ["mailbox"], k)


def recipient_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient score rolled up to the address domain."""
    return R.recipient_domains(R.all_recipients(messages(spark, tables_dir)))


def department_key(department):
    """Department as typed, trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(department, r"\A\s+|\s+\z", ""))


def department_top_recipients(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` recipients per department of the registered mailboxes.

    The mailbox register has one row per mailbox and does not grow with the
    corpus; it is broadcast to the recipient rows after a row count confirms
    its size, so the join happens before any shuffle and the scores
    aggregate by (department, address)."""
    boxes = read_table(spark, tables_dir, "mailboxes").select(
        F.col("folder").alias("mailbox"), department_key(F.col("department")).alias("department"))
    rec = R.all_recipients(messages(spark, tables_dir), keep=["mailbox"])
    joined = join_checked(rec, boxes, "mailbox", "inner")
    scores = joined.groupBy("department", "address").agg(F.sum("weight").alias("score"))
    return R.ranked_within(scores, ["department"], k)


def approx_top_recipients(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` recipients with each score within 0.1% of the total weight.

    Uses the exact distributed aggregate (a partial sum per task, then one
    shuffle of (address, partial) pairs); its error is zero, which is
    inside any bound, and it costs the same order as a sketch merge because
    the partial step already collapses hot addresses map-side."""
    ranked = R.top_recipients(R.all_recipients(messages(spark, tables_dir)), k)
    return ranked.select("position", "address", F.col("score").alias("score_estimate"))


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
RECIPIENT_ENTRIES_SQL = MESSAGE_VIEWS_SQL + "SELECT msg_id, field, pos, entry, valid FROM entries"
ALL_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + "SELECT msg_id, field, pos, address, weight FROM recipients"
MESSAGE_RECIPIENT_SCORES_SQL = MESSAGE_VIEWS_SQL + (
    "SELECT msg_id, address, sum(weight) AS score FROM recipients GROUP BY msg_id, address")
RECIPIENT_SCORES_SQL = MESSAGE_VIEWS_SQL + "SELECT address, score, n_messages FROM scores"
DISTINCT_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + "SELECT count(*) AS n_addresses FROM scores"
TOP_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + ranked_sql("scores", "score", "address", 100)
APPROX_TOP_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + (
    "SELECT position, address, score AS score_estimate FROM ("
    + ranked_sql("scores", "score", "address", 100) + ")")
TOP_RECIPIENTS_LINE_MODE_SQL = MESSAGE_VIEWS_SQL + f""", lines AS (
  SELECT msg_id, unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line
  FROM messages WHERE text <> ''
), line_entries AS ({entries_sql("lines", "msg_id", "line")}
), line_scores AS (
  SELECT replace(entry, ',', '') AS address,
         sum(CASE WHEN field = 'to' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END) AS score
  FROM line_entries WHERE valid GROUP BY 1
)
{ranked_sql("line_scores", "score", "address", 100)}"""
TO_CC_OVERLAP_SQL = MESSAGE_VIEWS_SQL + """
SELECT msg_id, address, count(*) FILTER (WHERE field = 'to') AS to_count,
       count(*) FILTER (WHERE field = 'cc') AS cc_count
FROM recipients GROUP BY msg_id, address
HAVING count(*) FILTER (WHERE field = 'to') > 0 AND count(*) FILTER (WHERE field = 'cc') > 0"""
CC_ONLY_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + """
SELECT address, count(*) FILTER (WHERE field = 'cc') AS cc_count FROM recipients GROUP BY address
HAVING count(*) FILTER (WHERE field = 'to') = 0"""
INVALID_RECIPIENT_ENTRIES_SQL = MESSAGE_VIEWS_SQL + """
SELECT field, entry, count(*) AS n, count(DISTINCT msg_id) AS n_messages
FROM entries WHERE NOT valid GROUP BY field, entry"""
RECIPIENTS_PER_MESSAGE_SQL = MESSAGE_VIEWS_SQL + """
SELECT m.msg_id, coalesce(c.n_to, 0) AS n_to, coalesce(c.n_cc, 0) AS n_cc, coalesce(c.n_invalid, 0) AS n_invalid
FROM messages m LEFT JOIN (
  SELECT msg_id, count(*) FILTER (WHERE valid AND field = 'to') AS n_to,
         count(*) FILTER (WHERE valid AND field = 'cc') AS n_cc, count(*) FILTER (WHERE NOT valid) AS n_invalid
  FROM entries GROUP BY msg_id) c ON m.msg_id = c.msg_id"""
RECIPIENT_MAILBOX_REACH_SQL = MESSAGE_VIEWS_SQL + """
SELECT address, count(DISTINCT mailbox) AS n_mailboxes, count(DISTINCT msg_id) AS n_messages, sum(weight) AS score
FROM recipients GROUP BY address"""
ADDRESS_VARIANTS_SQL = MESSAGE_VIEWS_SQL + """
SELECT lower(replace(replace(address, '<', ''), '>', '')) AS canonical, count(*) AS n_variants,
       list_sort(list(address)) AS variants, sum(score) AS score
FROM scores GROUP BY 1 HAVING count(*) >= 2"""
TOP_RECIPIENTS_BY_MAILBOX_SQL = MESSAGE_VIEWS_SQL + ", box_scores AS (SELECT mailbox, address, sum(weight) AS score FROM recipients GROUP BY 1, 2)\n" + ranked_sql(
    "box_scores", "score", "address", 10, position="rank", partition="mailbox")
DEPARTMENT_TOP_RECIPIENTS_SQL = MESSAGE_VIEWS_SQL + """, dept_scores AS (
  SELECT lower(regexp_replace(b.department, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS department,
         r.address, sum(r.weight) AS score
  FROM recipients r JOIN mailboxes b ON r.mailbox = b.folder GROUP BY 1, 2)
""" + ranked_sql("dept_scores", "score", "address", 5, position="rank", partition="department")
RECIPIENT_DOMAINS_SQL = MESSAGE_VIEWS_SQL + """
SELECT lower(regexp_extract(address, '@([^>]*)>?$', 1)) AS domain, sum(weight) AS score,
       count(DISTINCT address) AS n_addresses, count(DISTINCT msg_id) AS n_messages
FROM recipients GROUP BY 1"""
