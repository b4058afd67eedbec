"""Jobs that find messages by their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstats.operators import search as S
from mailstats.operators import words as W
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, messages
from mailstats.session import run_folder


def search_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the full-text index of the corpus."""
    return S.write_index(S.search_index(messages(spark, tables_dir)), out_path or run_folder(spark, "search_index"))


def mailbox_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each mailbox apart from the others."""
    return W.mailbox_keywords(messages(spark, tables_dir))


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
_POSTINGS_SQL = MESSAGE_VIEWS_SQL + """, words AS (
  SELECT msg_id, mailbox, unnest(w) AS word, unnest(range(len(w)))
         + CASE WHEN regexp_matches(body, '^[^A-Za-z{|}?]') THEN 1 ELSE 0 END AS pos
  FROM (SELECT *, list_transform(regexp_extract_all(body, '[A-Za-z{|}?]+'), lambda t: lower(t)) AS w FROM bodies)
)
"""
SEARCH_INDEX_SQL = _POSTINGS_SQL + """
SELECT word, msg_id, count(*) AS n, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions FROM words GROUP BY word, msg_id"""
MAILBOX_KEYWORDS_SQL = _POSTINGS_SQL + """, counts AS (
  SELECT mailbox, word, count(*) AS n FROM words GROUP BY mailbox, word
), scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT mailbox) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT mailbox, CAST(rank AS INTEGER) AS rank, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
WHERE rank <= 10"""
