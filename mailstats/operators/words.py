"""Bodies, tokens and word-length figures.

The body of a message is its text after the end-of-headers marker line.
Letter tokens are the pieces of a body between runs of characters other than
ASCII letters and ``{ | } ?``; an empty body has one empty token, which
counts in token totals.  Word counts split at ASCII white space and keep
pieces that match the word rule.

Corpus figures never shuffle tokens: characters and tokens are counted per
message with native string functions inside the scan's stage, and the corpus
totals are one global aggregate of per-task partial sums.  Only the
per-token reports (frequencies, per-token totals) group by token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.operators.recipients import ranked, ranked_within
from mailstats.session import materialize


def body_of(text, marker: str = P.HEADER_END_MARKER, strip_quoted: bool = False):
    """The body expression, optionally with quoted reply headers removed."""
    body = T.strip_headers(text, marker)
    return T.strip_quoted_headers(body) if strip_quoted else body


def with_body(messages: DataFrame, marker: str = P.HEADER_END_MARKER,
              strip_quoted: bool = False) -> DataFrame:
    """Adds the ``body`` column."""
    return messages.withColumn("body", body_of(F.col("text"), marker, strip_quoted))


def as_lines(messages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each line of each message as a record of its own (column ``text``),
    for running the message rules line by line."""
    from mailstats.sources.files import scan_lines

    return scan_lines(messages, keep_empty).select("msg_id", F.col("line").alias("text"))


def strip_headers(messages: DataFrame) -> DataFrame:
    """(msg_id, body) for every message."""
    return messages.select("msg_id", T.strip_headers(F.col("text")).alias("body"))


def strip_quoted_headers(messages: DataFrame) -> DataFrame:
    """(msg_id, stripped): bodies without quoted reply banners and header fields."""
    return messages.select(
        "msg_id", T.strip_quoted_headers(T.strip_headers(F.col("text"))).alias("stripped"))


def letter_tokens(messages: DataFrame, keep: list[str] | None = None, keep_hyphens: bool = False,
                  strip_quoted: bool = False, marker: str = P.HEADER_END_MARKER) -> DataFrame:
    """One row per letter token: (msg_id, pos, token, length).  A
    ``posexplode`` of the token array, in generated code."""
    keep = keep or []
    body = body_of(F.col("text"), marker, strip_quoted)
    return token_lengths(messages.select(
        "msg_id", *keep, F.posexplode(T.letter_tokens(body, keep_hyphens)).alias("pos", "token")))


def token_lengths(tokens: DataFrame) -> DataFrame:
    """Adds each token's length in characters."""
    return tokens.withColumn("length", F.length("token"))


def filter_words(tokens: DataFrame, keep_hyphens: bool = False) -> DataFrame:
    """Keeps tokens that are words: letters with at most one other
    character on each side; with ``keep_hyphens`` hyphenated runs too."""
    rule = P.WORD_WITH_HYPHENS if keep_hyphens else P.WORD
    return tokens.where(F.col("token").rlike(rule))


def whitespace_tokens(messages: DataFrame) -> DataFrame:
    """One row per white-space separated piece of a body: (msg_id, pos, token)."""
    return messages.select(
        "msg_id", F.posexplode(T.whitespace_tokens(T.strip_headers(F.col("text")))).alias("pos", "token"))


def message_word_length(messages: DataFrame, words_only: bool = False,
                        keep: list[str] | None = None, unit: str = "message",
                        strip_quoted: bool = False, keep_hyphens: bool = False,
                        marker: str = P.HEADER_END_MARKER) -> DataFrame:
    """Per message: n_chars, n_tokens and their ratio (NULL without tokens).

    Counted with regex functions on the body, without exploding tokens.
    ``words_only`` drops the empty tokens (the only tokens the word rule
    rejects); ``unit="line"`` strips and tokenises every line on its own
    and sums per message; ``strip_quoted`` removes quoted reply headers
    from the body first; ``keep_hyphens`` joins hyphenated letter runs."""
    if unit == "line":
        if keep:
            raise ValueError("keep is not supported with unit='line'")
        return line_mode_word_length(
            as_lines(messages, keep_empty=True).withColumnRenamed("text", "line"),
            strip_quoted=strip_quoted, keep_hyphens=keep_hyphens, words_only=words_only, marker=marker)
    if unit != "message":
        raise ValueError(f"unit must be 'message' or 'line', not {unit!r}")
    body = body_of(F.col("text"), marker, strip_quoted)
    if words_only:
        n_tokens = F.regexp_count(body, F.lit(P.HYPHENATED_TOKEN if keep_hyphens else P.LETTER_TOKEN)).cast("long")
    else:
        n_tokens = T.letter_token_count(body, keep_hyphens)
    return (
        messages.select("msg_id", *(keep or []), T.letter_char_count(body, keep_hyphens).alias("n_chars"),
                        n_tokens.alias("n_tokens"))
        .withColumn("avg_word_length", T.safe_ratio(F.col("n_chars"), F.col("n_tokens")))
    )


def token_totals(per_message: DataFrame) -> DataFrame:
    """Corpus token characters and tokens from per-message figures."""
    return per_message.agg(
        F.coalesce(F.sum("n_chars"), F.lit(0)).cast("long").alias("n_chars"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"),
    )


def pooled_word_length(per_message: DataFrame) -> DataFrame:
    """Corpus characters per token from per-message figures."""
    return token_totals(per_message).select(
        T.safe_ratio(F.col("n_chars"), F.col("n_tokens")).alias("pooled_word_length"))


def word_length_summary(per_message: DataFrame) -> DataFrame:
    """One row: n_messages, n_chars, n_tokens, pooled and mean word length.
    The mean is over messages of each ratio, a missing ratio counting 0."""
    return per_message.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_chars"), F.lit(0)).cast("long").alias("n_chars"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"),
        F.avg(F.coalesce(F.col("avg_word_length"), F.lit(0.0))).alias("mean_word_length"),
    ).withColumn("pooled_word_length", T.safe_ratio(F.col("n_chars"), F.col("n_tokens")))


def corpus_word_length(per_message: DataFrame) -> DataFrame:
    """Messages and mean of per-message averages (missing averages count 0)."""
    return word_length_summary(per_message).select("n_messages", "mean_word_length")


def line_mode_word_length(lines: DataFrame, strip_quoted: bool = False, keep_hyphens: bool = False,
                          words_only: bool = False, marker: str = P.HEADER_END_MARKER) -> DataFrame:
    """Per message, each line stripped and tokenised as if it were a whole
    message, sums taken over its lines.  A NULL line (an empty message
    scanned with ``keep_empty``) counts nothing."""
    body = body_of(F.col("line"), marker, strip_quoted)
    if words_only:
        tokens = F.regexp_count(body, F.lit(P.HYPHENATED_TOKEN if keep_hyphens else P.LETTER_TOKEN))
    else:
        tokens = T.letter_token_count(body, keep_hyphens)
    return (
        lines.select("msg_id", T.letter_char_count(body, keep_hyphens).alias("c"), tokens.alias("t"))
        .groupBy("msg_id").agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_chars"),
                               F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("n_tokens"))
        .withColumn("avg_word_length", T.safe_ratio(F.col("n_chars"), F.col("n_tokens")))
    )


def word_char_totals(tokens: DataFrame) -> DataFrame:
    """Per distinct token: occurrences and characters."""
    return tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").cast("long").alias("chars"))


def word_length_histogram(tokens: DataFrame) -> DataFrame:
    """Tokens per length; the partial aggregate folds token rows to
    (length, count) pairs before the shuffle."""
    return tokens.groupBy("length").agg(F.count(F.lit(1)).alias("n_tokens"))


def word_frequencies(messages: DataFrame, k: int = 1000, marker: str = P.HEADER_END_MARKER) -> DataFrame:
    """Top ``k`` non-empty tokens by occurrences, with distinct messages.

    Each message's tokens are sorted in place and zipped with the array
    shifted by one, so a token's first occurrence in the message is where it
    differs from its predecessor (linear, no lambdas); occurrences and
    messages then come from a single aggregate by token, whose partial step
    leaves one row per token per task before the shuffle."""
    runs = F.array_sort(F.regexp_extract_all(T.strip_headers(F.col("text"), marker), F.lit(P.LETTER_TOKEN), 0))
    sorted_runs = messages.select(runs.alias("t"))
    previous = F.slice(F.concat(F.array(F.lit(None).cast("string")), F.col("t")), 1, F.size("t"))
    rows = sorted_runs.select(F.inline(F.arrays_zip(F.col("t").alias("token"), previous.alias("prev"))))
    first = F.col("prev").isNull() | (F.col("prev") != F.col("token"))
    totals = rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(first, 1)).alias("n_messages"))
    return ranked(totals, k, score_col="n", key_col="token", position_col="rank", extra=["n_messages"])


def message_word_counts(messages: DataFrame, text_col: str = "text",
                        word_pattern: str = P.WORD) -> DataFrame:
    """Per message, the number of words of ``text_col`` by ``word_pattern``."""
    return messages.select("msg_id", T.word_count(F.col(text_col), word_pattern).alias("n_words"))


def stripped_word_counts(messages: DataFrame, word_pattern: str = P.WORD) -> DataFrame:
    """Words per message after removing headers and quoted reply headers."""
    stripped = T.strip_quoted_headers(T.strip_headers(F.col("text")))
    return messages.select("msg_id", T.word_count(stripped, word_pattern).alias("n_words"))


def avg_words_per_message(messages: DataFrame) -> DataFrame:
    """Messages, words and average words per message of the stripped bodies."""
    return stripped_word_counts(messages).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("n_words"),
    ).withColumn("avg_words", T.safe_ratio(F.col("n_words"), F.col("n_messages")))


def longest_messages(messages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` messages with most words in their stripped bodies, ranked."""
    stripped = T.strip_quoted_headers(T.strip_headers(F.col("text")))
    counts = messages.select("msg_id", "mailbox", "path", T.word_count(stripped).alias("n_words"))
    top = counts.orderBy(F.col("n_words").desc(), F.col("msg_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_words").desc(), F.col("msg_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "msg_id", "mailbox", "path", "n_words")


def quoted_text_share(messages: DataFrame) -> DataFrame:
    """Per mailbox: body characters, characters left after stripping, and the quoted
    share."""
    body = T.strip_headers(F.col("text"))
    return (
        messages.select("mailbox", F.length(body).alias("b"),
                        F.length(T.strip_quoted_headers(body)).alias("k"))
        .groupBy("mailbox")
        .agg(F.sum("b").cast("long").alias("body_chars"), F.sum("k").cast("long").alias("kept_chars"))
        .withColumn("share", F.lit(1.0) - T.safe_ratio(F.col("kept_chars"), F.col("body_chars")))
    )


def word_length_quantiles(per_message: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per mailbox: exact count of non-null message averages and approximate
    p50 and p90.  ``percentile_approx`` keeps a mergeable sketch per group,
    so a hot mailbox is summarised partially on every task before the
    shuffle; relative rank error is at most 1/accuracy."""
    vals = per_message.where(F.col("avg_word_length").isNotNull())
    q = F.percentile_approx("avg_word_length", [0.5, 0.9], accuracy)
    return vals.groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "mailbox", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def mailbox_keywords(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each mailbox apart: (mailbox, rank, word,
    n, score).  A word scores its occurrences times ln(M / d) when it occurs in
    ``d`` of ``M`` mailboxes, so words that all use score 0 and are left out.

    Tokens are lower-cased and folded per mailbox before they are shuffled; the
    mailboxes of a word are then counted on one row for each."""
    tokens = letter_tokens(messages, keep=["mailbox"]).where(F.col("token") != "")
    counts = materialize(tokens.groupBy("mailbox", F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    n_mailboxes = counts.select("mailbox").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") < n_mailboxes)
    scored = counts.join(spread, "word").select(
        "mailbox", F.round(F.col("n") * F.log(F.lit(n_mailboxes) / F.col("d")), 6).alias("score"), F.struct("word", "n").alias("of"))
    return ranked_within(scored.where(F.col("score") > 0), ["mailbox"], k, key_col="of").select(
        "mailbox", "rank", "of.word", "of.n", "score")
