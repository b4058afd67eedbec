"""Body, token and word-length jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstats.functions import patterns as P
from mailstats.operators import words as W
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, SQL_DOT, SQL_TOKEN_CHAR, SQL_WS, messages
from mailstats.sources.files import scan_lines as _scan_lines


def strip_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's body: the text after the end-of-headers marker line."""
    return W.strip_headers(messages(spark, tables_dir))


def strip_quoted_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body with quoted reply banners and quoted header fields removed, the
    quoted prose kept."""
    return W.strip_quoted_headers(messages(spark, tables_dir))


def letter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every letter token of every body with its position and length, case kept."""
    return W.letter_tokens(messages(spark, tables_dir))


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every white-space separated piece of every body, punctuation attached."""
    return W.whitespace_tokens(messages(spark, tables_dir))


def word_char_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct token (the empty token included): occurrences and characters
    contributed."""
    return W.word_char_totals(W.letter_tokens(messages(spark, tables_dir)))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total token characters and total tokens (empty tokens included) of the
    corpus."""
    return W.token_totals(W.message_word_length(messages(spark, tables_dir)))


def pooled_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average characters per token, pooled over every token of the corpus."""
    return W.pooled_word_length(W.message_word_length(messages(spark, tables_dir)))


def message_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: token characters, tokens and their ratio."""
    return W.message_word_length(messages(spark, tables_dir))


def corpus_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus word length as a mean of per-message averages (a message without
    tokens counts 0)."""
    return W.corpus_word_length(W.message_word_length(messages(spark, tables_dir)))


def corpus_word_length_line_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word length as computed when every line is stripped and tokenised on
    its own; messages without lines still count in the mean."""
    per_message = W.message_word_length(messages(spark, tables_dir), unit="line")
    return W.word_length_summary(per_message).select(
        "n_messages", "n_chars", "n_tokens", "pooled_word_length", "mean_word_length")


def words_only_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-length figures counting only tokens that pass the word rule, so empty
    tokens drop out."""
    per_message = W.message_word_length(messages(spark, tables_dir), words_only=True)
    return W.word_length_summary(per_message).select(
        "n_tokens", "n_chars", "pooled_word_length", "mean_word_length")


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the words of its full text by the word rule."""
    return W.message_word_counts(messages(spark, tables_dir))


def hyphenated_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, words of the stripped body where hyphenated words count and
    numbers do not."""
    return W.stripped_word_counts(messages(spark, tables_dir), P.HYPHENATED_WORD)


def avg_words_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average email length in words, headers and quoted reply headers excluded."""
    return W.avg_words_per_message(messages(spark, tables_dir))


def longest_messages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The 100 longest messages by word count, with mailbox and path."""
    return W.longest_messages(messages(spark, tables_dir), k)


def word_frequencies(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The 1000 most frequent non-empty tokens, with the messages containing each."""
    return W.word_frequencies(messages(spark, tables_dir), k)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens of each length the corpus has."""
    return W.word_length_histogram(W.letter_tokens(messages(spark, tables_dir)))


def quoted_text_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox, the share of body characters that quoted reply banners and
    headers take."""
    return W.quoted_text_share(messages(spark, tables_dir))


def word_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox, approximate median and 90th percentile of per-message average
    word length."""
    per_message = W.message_word_length(messages(spark, tables_dir), keep=["mailbox"])
    return W.word_length_quantiles(per_message)


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every message with its number, for line-at-a-time processing."""
    return _scan_lines(messages(spark, tables_dir))


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
_TOKEN_LISTS_SQL = f""", token_lists AS (
  SELECT msg_id, mailbox, CASE
    WHEN body = '' THEN ['']
    WHEN NOT regexp_matches(body, '{SQL_TOKEN_CHAR}') THEN CAST([] AS VARCHAR[])
    WHEN regexp_matches(body, '^[^A-Za-z{{|}}?]') THEN list_prepend('', regexp_extract_all(body, '{SQL_TOKEN_CHAR}+'))
    ELSE regexp_extract_all(body, '{SQL_TOKEN_CHAR}+') END AS toks
  FROM bodies
), tokens AS (
  SELECT msg_id, mailbox, CAST(t.pos AS INTEGER) AS pos, t.token AS token, CAST(length(t.token) AS INTEGER) AS length
  FROM (SELECT msg_id, mailbox, unnest(list_transform(toks, lambda x, i: {{'pos': i - 1, 'token': x}})) AS t
        FROM token_lists)
)
"""
_WORD_SQL = f"{SQL_DOT}?{SQL_TOKEN_CHAR}+{SQL_DOT}?"
_HYPHENATED_WORD_SQL = f"{SQL_DOT}?[A-Za-z]+(?:-[A-Za-z]+)*{SQL_DOT}?"


def _word_count_sql(col: str, word: str = _WORD_SQL) -> str:
    return (f"CAST(len(list_filter(regexp_split_to_array({col}, '{SQL_WS}+'), "
            f"lambda p: regexp_full_match(p, '{word}'))) AS BIGINT)")


_RATIO = "CAST(n_chars AS DOUBLE) / NULLIF(n_tokens, 0)"

STRIP_HEADERS_SQL = MESSAGE_VIEWS_SQL + "SELECT msg_id, body FROM bodies"
STRIP_QUOTED_HEADERS_SQL = MESSAGE_VIEWS_SQL + "SELECT msg_id, stripped FROM stripped"
LETTER_TOKENS_SQL = MESSAGE_VIEWS_SQL + _TOKEN_LISTS_SQL + "SELECT msg_id, pos, token, length FROM tokens"
WHITESPACE_TOKENS_SQL = MESSAGE_VIEWS_SQL + f"""
SELECT msg_id, CAST(t.pos AS INTEGER) AS pos, t.token AS token FROM (
  SELECT msg_id, unnest(list_transform(list_filter(regexp_split_to_array(body, '{SQL_WS}+'), lambda x: x <> ''),
                                       lambda x, i: {{'pos': i - 1, 'token': x}})) AS t FROM bodies)"""
WORD_CHAR_TOTALS_SQL = MESSAGE_VIEWS_SQL + _TOKEN_LISTS_SQL + (
    "SELECT token, count(*) AS n, CAST(sum(length) AS BIGINT) AS chars FROM tokens GROUP BY token")
TOKEN_TOTALS_SQL = MESSAGE_VIEWS_SQL + (
    "SELECT CAST(coalesce(sum(n_chars), 0) AS BIGINT) AS n_chars, "
    "CAST(coalesce(sum(n_tokens), 0) AS BIGINT) AS n_tokens FROM token_counts")
POOLED_WORD_LENGTH_SQL = MESSAGE_VIEWS_SQL + (
    "SELECT CAST(sum(n_chars) AS DOUBLE) / NULLIF(sum(n_tokens), 0) AS pooled_word_length FROM token_counts")
MESSAGE_WORD_LENGTH_SQL = MESSAGE_VIEWS_SQL + (
    f"SELECT msg_id, n_chars, n_tokens, {_RATIO} AS avg_word_length FROM token_counts")
CORPUS_WORD_LENGTH_SQL = MESSAGE_VIEWS_SQL + (
    f"SELECT count(*) AS n_messages, avg(coalesce({_RATIO}, 0.0)) AS mean_word_length FROM token_counts")
CORPUS_WORD_LENGTH_LINE_MODE_SQL = MESSAGE_VIEWS_SQL + f""", lines AS (
  SELECT msg_id, unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line
  FROM messages WHERE text <> ''
), line_bodies AS (
  SELECT msg_id, regexp_replace(line, '^(?s:.*?){SQL_WS}X-ZLID: {SQL_DOT}*{SQL_WS}*', '') AS body FROM lines
), per_message AS (
  SELECT m.msg_id, sum(length(regexp_replace(l.body, '[^A-Za-z{{|}}?]', '', 'g'))) AS n_chars,
         sum(CASE WHEN l.body = '' THEN 1
                  ELSE len(regexp_extract_all(l.body, '{SQL_TOKEN_CHAR}+'))
                       + CASE WHEN regexp_matches(l.body, '^[^A-Za-z{{|}}?]')
                               AND regexp_matches(l.body, '{SQL_TOKEN_CHAR}') THEN 1 ELSE 0 END END) AS n_tokens
  FROM messages m LEFT JOIN line_bodies l ON m.msg_id = l.msg_id GROUP BY m.msg_id
)
SELECT count(*) AS n_messages, CAST(coalesce(sum(n_chars), 0) AS BIGINT) AS n_chars,
       CAST(coalesce(sum(n_tokens), 0) AS BIGINT) AS n_tokens,
       CAST(sum(n_chars) AS DOUBLE) / NULLIF(sum(n_tokens), 0) AS pooled_word_length,
       avg(coalesce(CAST(n_chars AS DOUBLE) / NULLIF(n_tokens, 0), 0.0)) AS mean_word_length
FROM per_message"""
WORDS_ONLY_WORD_LENGTH_SQL = MESSAGE_VIEWS_SQL + f""", kept AS (
  SELECT msg_id, n_chars, CAST(len(regexp_extract_all(body, '{SQL_TOKEN_CHAR}+')) AS BIGINT) AS n_words
  FROM token_counts
)
SELECT CAST(coalesce(sum(n_words), 0) AS BIGINT) AS n_tokens, CAST(coalesce(sum(n_chars), 0) AS BIGINT) AS n_chars,
       CAST(sum(n_chars) AS DOUBLE) / NULLIF(sum(n_words), 0) AS pooled_word_length,
       avg(coalesce(CAST(n_chars AS DOUBLE) / NULLIF(n_words, 0), 0.0)) AS mean_word_length
FROM kept"""
MESSAGE_WORD_COUNTS_SQL = MESSAGE_VIEWS_SQL + f"SELECT msg_id, {_word_count_sql('text')} AS n_words FROM messages"
HYPHENATED_WORD_COUNTS_SQL = MESSAGE_VIEWS_SQL + (
    f"SELECT msg_id, {_word_count_sql('stripped', _HYPHENATED_WORD_SQL)} AS n_words FROM stripped")
AVG_WORDS_PER_MESSAGE_SQL = MESSAGE_VIEWS_SQL + f"""
SELECT count(*) AS n_messages, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_words,
       CAST(sum(n) AS DOUBLE) / NULLIF(count(*), 0) AS avg_words
FROM (SELECT {_word_count_sql('stripped')} AS n FROM stripped)"""
LONGEST_MESSAGES_SQL = MESSAGE_VIEWS_SQL + f"""
SELECT rank, msg_id, mailbox, path, n_words FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_words DESC, msg_id) AS INTEGER) AS rank, msg_id, mailbox, path, n_words
  FROM (SELECT msg_id, mailbox, path, {_word_count_sql('stripped')} AS n_words FROM stripped))
WHERE rank <= 100"""
WORD_FREQUENCIES_SQL = MESSAGE_VIEWS_SQL + _TOKEN_LISTS_SQL + """
SELECT rank, token, n, n_messages FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n, n_messages
  FROM (SELECT token, count(*) AS n, count(DISTINCT msg_id) AS n_messages FROM tokens
        WHERE token <> '' GROUP BY token))
WHERE rank <= 1000"""
WORD_LENGTH_HISTOGRAM_SQL = MESSAGE_VIEWS_SQL + _TOKEN_LISTS_SQL + (
    "SELECT length, count(*) AS n_tokens FROM tokens GROUP BY length")
QUOTED_TEXT_SHARE_SQL = MESSAGE_VIEWS_SQL + """
SELECT mailbox, CAST(sum(length(body)) AS BIGINT) AS body_chars, CAST(sum(length(stripped)) AS BIGINT) AS kept_chars,
       1.0 - CAST(sum(length(stripped)) AS DOUBLE) / NULLIF(sum(length(body)), 0) AS share
FROM stripped GROUP BY mailbox"""
SCAN_LINES_SQL = MESSAGE_VIEWS_SQL + """
SELECT msg_id, CAST(l.line_no AS INTEGER) AS line_no, l.line AS line FROM (
  SELECT msg_id, unnest(list_transform(string_split(regexp_replace(text, '\\n$', ''), chr(10)),
                                       lambda x, i: {'line_no': i - 1, 'line': x})) AS l
  FROM messages WHERE text <> '')"""
