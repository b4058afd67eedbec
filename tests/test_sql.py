"""Each job against its DuckDB statement, on the smallest and the odd tables."""

import datetime
import math

import duckdb
import pytest

from mailstats.plans import conversations, corpus, graph, recipients, search, streams, words

TABLES = ["message_files", "mail_archives", "message_feed", "mailboxes", "message_tags", "export_files"]

CASES = {
    "build_messages": (corpus.build_messages, corpus.BUILD_MESSAGES_SQL),
    "resume_corpus_scan": (corpus.resume_corpus_scan, corpus.RESUME_CORPUS_SCAN_SQL),
    "rejected_files": (corpus.rejected_files, corpus.REJECTED_FILES_SQL),
    "upsert_message_versions": (corpus.upsert_message_versions, corpus.UPSERT_MESSAGE_VERSIONS_SQL),
    "scan_paths": (corpus.scan_paths, corpus.SCAN_PATHS_SQL),
    "messages_from_table": (corpus.messages_from_table, corpus.MESSAGES_FROM_TABLE_SQL),
    "folder_message_counts": (corpus.folder_message_counts, corpus.FOLDER_MESSAGE_COUNTS_SQL),
    "duplicate_messages": (corpus.duplicate_messages, corpus.DUPLICATE_MESSAGES_SQL),
    "mailbox_profile": (corpus.mailbox_profile, corpus.MAILBOX_PROFILE_SQL),
    "mailbox_activity_by_month": (corpus.mailbox_activity_by_month, corpus.MAILBOX_ACTIVITY_BY_MONTH_SQL),
    "reply_chains": (corpus.reply_chains, corpus.REPLY_CHAINS_SQL),
    "corpus_report": (corpus.corpus_report, corpus.CORPUS_REPORT_SQL),
    "recipient_entries": (recipients.recipient_entries, recipients.RECIPIENT_ENTRIES_SQL),
    "all_recipients": (recipients.all_recipients, recipients.ALL_RECIPIENTS_SQL),
    "message_recipient_scores": (recipients.message_recipient_scores, recipients.MESSAGE_RECIPIENT_SCORES_SQL),
    "recipient_scores": (recipients.recipient_scores, recipients.RECIPIENT_SCORES_SQL),
    "distinct_recipients": (recipients.distinct_recipients, recipients.DISTINCT_RECIPIENTS_SQL),
    "top_recipients": (recipients.top_recipients, recipients.TOP_RECIPIENTS_SQL),
    "top_recipients_line_mode": (recipients.top_recipients_line_mode, recipients.TOP_RECIPIENTS_LINE_MODE_SQL),
    "to_cc_overlap": (recipients.to_cc_overlap, recipients.TO_CC_OVERLAP_SQL),
    "cc_only_recipients": (recipients.cc_only_recipients, recipients.CC_ONLY_RECIPIENTS_SQL),
    "invalid_recipient_entries": (recipients.invalid_recipient_entries, recipients.INVALID_RECIPIENT_ENTRIES_SQL),
    "recipients_per_message": (recipients.recipients_per_message, recipients.RECIPIENTS_PER_MESSAGE_SQL),
    "recipient_mailbox_reach": (recipients.recipient_mailbox_reach, recipients.RECIPIENT_MAILBOX_REACH_SQL),
    "address_variants": (recipients.address_variants, recipients.ADDRESS_VARIANTS_SQL),
    "top_recipients_by_mailbox": (recipients.top_recipients_by_mailbox, recipients.TOP_RECIPIENTS_BY_MAILBOX_SQL),
    "department_top_recipients": (recipients.department_top_recipients, recipients.DEPARTMENT_TOP_RECIPIENTS_SQL),
    "strip_headers": (words.strip_headers, words.STRIP_HEADERS_SQL),
    "strip_quoted_headers": (words.strip_quoted_headers, words.STRIP_QUOTED_HEADERS_SQL),
    "letter_tokens": (words.letter_tokens, words.LETTER_TOKENS_SQL),
    "whitespace_tokens": (words.whitespace_tokens, words.WHITESPACE_TOKENS_SQL),
    "word_char_totals": (words.word_char_totals, words.WORD_CHAR_TOTALS_SQL),
    "token_totals": (words.token_totals, words.TOKEN_TOTALS_SQL),
    "pooled_word_length": (words.pooled_word_length, words.POOLED_WORD_LENGTH_SQL),
    "message_word_length": (words.message_word_length, words.MESSAGE_WORD_LENGTH_SQL),
    "corpus_word_length": (words.corpus_word_length, words.CORPUS_WORD_LENGTH_SQL),
    "corpus_word_length_line_mode": (words.corpus_word_length_line_mode, words.CORPUS_WORD_LENGTH_LINE_MODE_SQL),
    "words_only_word_length": (words.words_only_word_length, words.WORDS_ONLY_WORD_LENGTH_SQL),
    "message_word_counts": (words.message_word_counts, words.MESSAGE_WORD_COUNTS_SQL),
    "hyphenated_word_counts": (words.hyphenated_word_counts, words.HYPHENATED_WORD_COUNTS_SQL),
    "avg_words_per_message": (words.avg_words_per_message, words.AVG_WORDS_PER_MESSAGE_SQL),
    "longest_messages": (words.longest_messages, words.LONGEST_MESSAGES_SQL),
    "word_frequencies": (words.word_frequencies, words.WORD_FREQUENCIES_SQL),
    "word_length_histogram": (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    "quoted_text_share": (words.quoted_text_share, words.QUOTED_TEXT_SHARE_SQL),
    "scan_lines": (words.scan_lines, words.SCAN_LINES_SQL),
    "sender_recipient_edges": (graph.sender_recipient_edges, graph.SENDER_RECIPIENT_EDGES_SQL),
    "co_recipient_pairs": (graph.co_recipient_pairs, graph.CO_RECIPIENT_PAIRS_SQL),
    "recipient_components": (graph.recipient_components, graph.RECIPIENT_COMPONENTS_SQL),
    "top_senders": (graph.top_senders, graph.TOP_SENDERS_SQL),
    "recipient_domains": (recipients.recipient_domains, recipients.RECIPIENT_DOMAINS_SQL),
    "message_headers": (conversations.message_headers, conversations.MESSAGE_HEADERS_SQL),
    "reply_delays": (conversations.reply_delays, conversations.REPLY_DELAYS_SQL),
    "search_index": (search.search_index, search.SEARCH_INDEX_SQL),
    "mailbox_keywords": (search.mailbox_keywords, search.MAILBOX_KEYWORDS_SQL),
    "feed_ingest": (streams.feed_ingest, streams.FEED_INGEST_SQL),
    "late_deliveries": (streams.late_deliveries, streams.LATE_DELIVERIES_SQL),
    "stream_top_recipients": (streams.stream_top_recipients, streams.STREAM_TOP_RECIPIENTS_SQL),
    "stream_word_length": (streams.stream_word_length, streams.STREAM_WORD_LENGTH_SQL),
    "stream_mailbox_volume": (streams.stream_mailbox_volume, streams.STREAM_MAILBOX_VOLUME_SQL),
    "stream_daily_recipient_scores": (streams.stream_daily_recipient_scores,
                                      streams.STREAM_DAILY_RECIPIENT_SCORES_SQL),
}


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canonical(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, con, name):
    job, sql = CASES[name]
    assert canonical(job(spark, tables).collect()) == canonical(con.execute(sql).fetchall())
