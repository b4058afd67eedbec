"""Correspondence-graph jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstats.operators import graph as G
from mailstats.operators import people
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, SQL_WS, messages, ranked_sql


def sender_recipient_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted sender-to-recipient edges of the correspondence graph."""
    return G.sender_recipient_edges(messages(spark, tables_dir))


def co_recipient_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of addresses listed together on two or more messages."""
    return G.co_recipient_pairs(messages(spark, tables_dir))


def recipient_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of correspondents in the sender-recipient graph."""
    edges = G.sender_recipient_edges(messages(spark, tables_dir))
    return G.connected_components(edges, "sender", "address")


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which addresses belong to the same person, so that figures can count
    people instead of addresses."""
    return people.resolve_people(messages(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The senders with most messages, beside how many addresses they reach."""
    return G.top_senders(messages(spark, tables_dir), k)


def address_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each correspondent by weighted PageRank over the
    sender-to-recipient graph."""
    edges = G.sender_recipient_edges(messages(spark, tables_dir))
    return G.pagerank(edges, "sender", "address", "weight")


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
_EDGES_SQL = MESSAGE_VIEWS_SQL + f""", from_lines AS (
  SELECT msg_id, regexp_extract(text, '(?:^|\\n)From: ([^\\n]*)', 1) AS rest FROM messages
  WHERE regexp_matches(text, '(?:^|\\n)From: ')
), senders AS (
  SELECT msg_id, CASE WHEN regexp_matches(rest, '<[^>]*>') THEN regexp_extract(rest, '<([^>]*)>', 1)
                      ELSE regexp_replace(rest, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') END AS sender
  FROM from_lines
), edges AS (
  SELECT s.sender, r.address, sum(r.weight) AS weight, count(DISTINCT r.msg_id) AS n_messages
  FROM recipients r JOIN senders s ON r.msg_id = s.msg_id WHERE s.sender <> '' GROUP BY 1, 2
)
"""
SENDER_RECIPIENT_EDGES_SQL = _EDGES_SQL + "SELECT sender, address, weight, n_messages FROM edges"
CO_RECIPIENT_PAIRS_SQL = MESSAGE_VIEWS_SQL + """, listed AS (SELECT DISTINCT msg_id, address FROM recipients)
SELECT a.address AS address_a, b.address AS address_b, count(*) AS n_messages
FROM listed a JOIN listed b ON a.msg_id = b.msg_id AND a.address < b.address
GROUP BY 1, 2 HAVING count(*) >= 2"""
RECIPIENT_COMPONENTS_SQL = "WITH RECURSIVE" + _EDGES_SQL.replace("WITH newest AS", " newest AS", 1) + """,
links AS (SELECT sender AS a, address AS b FROM edges UNION SELECT address, sender FROM edges),
reach(node, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON r.other = l.a
), labels AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM labels"""
TOP_SENDERS_SQL = _EDGES_SQL + """, sent AS (
  SELECT sender, count(*) AS n_messages FROM senders WHERE sender <> '' GROUP BY sender
), reached AS (
  SELECT s.sender, count(DISTINCT r.address) AS n_recipients
  FROM senders s JOIN recipients r ON r.msg_id = s.msg_id WHERE s.sender <> '' GROUP BY s.sender
)
SELECT t.position, t.sender, t.n_messages, coalesce(r.n_recipients, 0) AS n_recipients
FROM (""" + ranked_sql("sent", "n_messages", "sender", 100) + """) t LEFT JOIN reached r ON r.sender = t.sender"""
