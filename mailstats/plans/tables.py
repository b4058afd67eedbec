"""Reading the corpus tables from a folder of Parquet files.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``message_files``, ``mail_archives``, ``message_feed``, ``mailboxes``,
``message_tags`` and ``export_files``.  Every job reads what it needs from such a folder, so the
same jobs run over any snapshot of the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailstats.sources.files import build_messages


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table's Parquet data inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def message_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw file table of a tables folder."""
    return read_table(spark, tables_dir, "message_files")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages table derived from the raw file table."""
    return build_messages(message_files(spark, tables_dir))


# The same rules in DuckDB SQL, over views named after the tables, as an
# independent statement of what the jobs compute.  Java regular expressions
# become RE2: '.' is spelled [^\n\r\x{85}\x{2028}\x{2029}] and white space
# [ \t\n\x0B\f\r].  Invalid UTF-8 is repaired on the escaped form that a
# blob-to-text cast gives (every non-ASCII byte and the backslash as \xHH):
# well-formed sequences are kept, each maximal ill-formed part becomes
# U+FFFD, then the text is cast back to bytes and decoded.
_CONT = r"\\x[89AB][0-9A-F]"
_UTF8_WELL_FORMED = "|".join([
    r"\\x[0-7][0-9A-F]",
    r"\\x(?:C[2-9A-F]|D[0-9A-F])" + _CONT,
    r"\\xE0\\x[AB][0-9A-F]" + _CONT,
    r"\\x(?:E[1-9A-CEF])" + _CONT + _CONT,
    r"\\xED\\x[89][0-9A-F]" + _CONT,
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT + _CONT,
    r"\\xF[1-3]" + _CONT + _CONT + _CONT,
    r"\\xF4\\x8[0-9A-F]" + _CONT + _CONT,
])
_UTF8_ILL_FORMED = "|".join([
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT,
    r"\\xF[1-3]" + _CONT + _CONT,
    r"\\xF4\\x8[0-9A-F]" + _CONT,
    r"\\xE0\\x[AB][0-9A-F]",
    r"\\x(?:E[1-9A-CEF])" + _CONT,
    r"\\xED\\x[89][0-9A-F]",
    r"\\xF0\\x(?:9[0-9A-F]|[AB][0-9A-F])",
    r"\\xF[1-3]" + _CONT,
    r"\\xF4\\x8[0-9A-F]",
    r"\\x[89A-F][0-9A-F]",
])
DECODED_CONTENT_SQL = (
    "decode(CAST(regexp_replace(replace(regexp_replace(CAST(content AS VARCHAR), "
    f"'({_UTF8_WELL_FORMED})|({_UTF8_ILL_FORMED})', '\\1\\\\!\\2\\\\~', 'g'), '\\!\\~', ''), "
    "'\\\\!(?:\\\\x[0-9A-F][0-9A-F])+\\\\~', '\\\\xEF\\\\xBF\\\\xBD', 'g') AS BLOB))"
)
SQL_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
SQL_WS = r"[ \t\n\x0B\f\r]"
SQL_TOKEN_CHAR = "[A-Za-z{|}?]"

MESSAGE_VIEWS_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY path ORDER BY modified DESC, file_id DESC) AS version_rank
    FROM message_files f) WHERE version_rank = 1
), messages AS (
  SELECT file_id AS msg_id,
         CASE WHEN strpos(path, '/') = 0 THEN '' ELSE split_part(path, '/', 1) END AS mailbox,
         path, modified,
         regexp_replace(regexp_replace({DECODED_CONTENT_SQL}, '^\\x{{FEFF}}', ''), '\\r\\n?', chr(10), 'g') AS text
  FROM newest
  WHERE (suffix(path, '.txt') OR suffix(path, '.eml')) AND length > 0 AND length <= 100000
    AND NOT regexp_matches(path, '(^|/)[_.]')
), bodies AS (
  SELECT *, regexp_replace(text, '^(?s:.*?){SQL_WS}X-ZLID: {SQL_DOT}*{SQL_WS}*', '') AS body FROM messages
), stripped AS (
  SELECT *, regexp_replace(body,
    '{SQL_WS}*{SQL_DOT}*--{SQL_DOT}*Original Message{SQL_DOT}*--{SQL_DOT}*{SQL_WS}*|{SQL_WS}*(?:From:|To:|Cc:|Bcc:|Sent:|Subject:){SQL_DOT}*',
    '', 'g') AS stripped FROM bodies
), token_counts AS (
  SELECT *,
    CAST(length(regexp_replace(body, '[^A-Za-z{{|}}?]', '', 'g')) AS BIGINT) AS n_chars,
    CAST(CASE WHEN body = '' THEN 1
         ELSE len(regexp_extract_all(body, '{SQL_TOKEN_CHAR}+'))
              + CASE WHEN regexp_matches(body, '^[^A-Za-z{{|}}?]') AND regexp_matches(body, '{SQL_TOKEN_CHAR}')
                     THEN 1 ELSE 0 END END AS BIGINT) AS n_tokens
  FROM bodies
), entries AS (
  SELECT msg_id, mailbox, e.field AS field, CAST(e.pos AS INTEGER) AS pos, e.entry AS entry,
         regexp_full_match(e.entry, '<?[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\\.[A-Za-z]{{2,5}}>?,?') AS valid
  FROM (
    SELECT msg_id, mailbox, unnest(list_concat(
      list_transform(string_split(replace(regexp_extract(text, '(?:^|\\n)(To: [^\\n]*)', 1), 'To: ', ''), ', '),
                     lambda x, i: {{'field': 'to', 'pos': i - 1, 'entry': x}}),
      list_transform(string_split(replace(regexp_extract(text, '(?:^|\\n)(CC: [^\\n]*)', 1), 'CC: ', ''), ', '),
                     lambda x, i: {{'field': 'cc', 'pos': i - 1, 'entry': x}}))) AS e
    FROM messages)
  WHERE e.entry <> ''
), recipients AS (
  SELECT msg_id, mailbox, field, pos, replace(entry, ',', '') AS address,
         CASE WHEN field = 'to' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END AS weight
  FROM entries WHERE valid
), scores AS (
  SELECT address, sum(weight) AS score, count(DISTINCT msg_id) AS n_messages FROM recipients GROUP BY address
)
"""


def entries_sql(source: str, id_col: str, text_col: str, extra: str = "") -> str:
    """SQL rows (id, [extra,] field, pos, entry, valid) of the To and CC
    lists of ``text_col`` in relation ``source``."""
    lists = ",\n".join(
        f"""      list_transform(string_split(replace(regexp_extract({text_col}, '(?:^|\\n)({prefix}[^\\n]*)', 1),
                     '{prefix}', ''), ', '), lambda x, i: {{'field': '{field}', 'pos': i - 1, 'entry': x}})"""
        for field, prefix in (("to", "To: "), ("cc", "CC: ")))
    return f"""SELECT {id_col}{extra}, e.field AS field, CAST(e.pos AS INTEGER) AS pos, e.entry AS entry,
         regexp_full_match(e.entry, '<?[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\\.[A-Za-z]{{2,5}}>?,?') AS valid
  FROM (SELECT {id_col}{extra}, unnest(list_concat(
{lists})) AS e FROM {source})
  WHERE e.entry <> ''"""


def ranked_sql(source: str, score: str, key: str, k: int, position: str = "position",
               partition: str = "") -> str:
    """Top ``k`` rows of ``source`` by ``score`` descending, then ``key``."""
    over = f"PARTITION BY {partition} " if partition else ""
    cols = f"{partition}, " if partition else ""
    return f"""SELECT {cols}{position}, {key}, {score} FROM (
  SELECT {cols}CAST(row_number() OVER ({over}ORDER BY {score} DESC, {key}) AS INTEGER) AS {position},
         {key}, {score} FROM {source}) WHERE {position} <= {k}"""
