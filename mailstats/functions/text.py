"""Column expressions over message text.

Every function here returns a Spark ``Column`` built from native functions
(no Python UDFs), evaluated per row inside the scan's stage; nothing here
shuffles.  Most are plain expressions that run in whole-stage generated
code.  The few that take lambdas (``field_entries``,
``recipient_entry_array``, ``whitespace_tokens``, ``word_count``) are
higher-order functions, which Spark evaluates without code generation;
the row-producing hot paths use the lambda-free forms (``field_lines`` with
``split_entries``, ``letter_tokens``) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailstats.functions import patterns as P


def decode_text(content: Column) -> Column:
    """Bytes to text: UTF-8 with each invalid sequence replaced by U+FFFD,
    one leading byte-order mark removed, CRLF and lone CR turned into LF."""
    decoded = F.make_valid_utf8(content.cast("string"))
    return normalise_line_ends(F.regexp_replace(decoded, r"\A\x{FEFF}", ""))


def normalise_line_ends(text: Column) -> Column:
    """Every CRLF, then every remaining CR, becomes LF; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), P.LINE_END, "\n")


def mailbox_of(path: Column) -> Column:
    """First '/'-separated segment of a relative path, '' for a root file."""
    return F.when(F.instr(path, "/") == 0, F.lit("")).otherwise(
        F.substring_index(path, "/", 1)
    )


def last_segment(path: Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def has_extension(path: Column, extensions=P.EXTENSIONS, any_case: bool = False) -> Column:
    """True when the path ends with one of ``extensions``."""
    target = F.lower(path) if any_case else path
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | target.endswith(ext.lower() if any_case else ext)
    return cond


def is_hidden(path: Column) -> Column:
    """True when some path segment starts with '_' or '.'."""
    return path.rlike(P.HIDDEN_SEGMENT)


def first_line_after(text: Column, prefix: str) -> Column:
    """The rest of the first line that starts with ``prefix``, with every
    further occurrence of the prefix removed; NULL when no line starts so."""
    pattern = r"(?:\A|\n)(" + P.java_quote(prefix) + r"[^\n]*)"
    line = F.regexp_extract(text, pattern, 1)
    return F.when(line != "", F.replace(line, F.lit(prefix), F.lit("")))


def field_entries(text: Column, field: str, prefix: str) -> Column:
    """Array of struct(field, pos, entry) for the non-empty pieces of the
    first ``prefix`` line split at ', '; pos counts empty pieces too."""
    line = first_line_after(text, prefix)
    pieces = F.split(F.coalesce(line, F.lit("")), P.java_quote(P.ENTRY_SEPARATOR))
    tagged = F.transform(
        pieces,
        lambda e, i: F.struct(F.lit(field).alias("field"), i.alias("pos"), e.alias("entry")),
    )
    return F.filter(tagged, lambda s: s["entry"] != "")


def recipient_entry_array(text: Column, fields=P.RECIPIENT_FIELDS) -> Column:
    """All To and CC entries of a message as one array, so both fields come
    from a single scan and a single generator."""
    return F.concat(*[field_entries(text, name, prefix) for name, prefix, _ in fields])


def field_lines(text: Column, fields=P.RECIPIENT_FIELDS) -> Column:
    """Array of struct(field, line): each list field's first line with the
    prefix removed ('' when missing).  No lambdas, so it stays in generated
    code; ``split`` and ``posexplode`` then turn lines into entries."""
    return F.array(*[
        F.struct(F.lit(name).alias("field"),
                 F.coalesce(first_line_after(text, prefix), F.lit("")).alias("line"))
        for name, prefix, _ in fields])


def split_entries(line: Column) -> Column:
    """A list line split at ', ' (empty pieces kept, so positions count them)."""
    return F.split(line, P.java_quote(P.ENTRY_SEPARATOR))


def is_valid_address(entry: Column) -> Column:
    """True when the whole entry is an address (optional brackets, one trailing
    comma)."""
    return entry.rlike(P.ADDRESS)


def address_of(entry: Column) -> Column:
    """The scored address: the entry with every comma removed."""
    return F.replace(entry, F.lit(","), F.lit(""))


def field_weight(field: Column, fields=P.RECIPIENT_FIELDS) -> Column:
    """The weight of a list field: To 1.0, CC 0.5."""
    expr = None
    for name, _, weight in fields:
        expr = (F.when(field == name, F.lit(weight)) if expr is None
                else expr.when(field == name, F.lit(weight)))
    return expr


def strip_headers(text: Column, marker: str = P.HEADER_END_MARKER) -> Column:
    """The body: text after the end of the first end-of-headers match, or
    the whole text when there is none."""
    return F.element_at(F.split(text, P.marker_pattern(marker), 2), -1)


def strip_quoted_headers(body: Column) -> Column:
    """Remove quoted reply banners and quoted header fields."""
    return F.regexp_replace(body, P.QUOTED, "")


def _token_pattern(keep_hyphens: bool) -> str:
    return P.HYPHENATED_TOKEN if keep_hyphens else P.LETTER_TOKEN


def letter_tokens(body: Column, keep_hyphens: bool = False) -> Column:
    """Array of letter tokens with Java ``String.split`` semantics: the
    maximal token runs, preceded by one empty token when the body starts
    with a separator and has a token; an empty body gives one empty token.
    Built from ``regexp_extract_all`` and ``concat``, without lambdas."""
    runs = F.regexp_extract_all(body, F.lit(_token_pattern(keep_hyphens)), 0)
    leading = ~body.rlike(r"\A" + P.TOKEN_CHAR)
    return (
        F.when(body == "", F.array(F.lit("")))
        .when(F.size(runs) == 0, F.array().cast("array<string>"))
        .when(leading, F.concat(F.array(F.lit("")), runs))
        .otherwise(runs)
    )


def letter_token_count(body: Column, keep_hyphens: bool = False) -> Column:
    """Number of letter tokens, without building the token array."""
    n_words = F.regexp_count(body, F.lit(_token_pattern(keep_hyphens)))
    leading = ~body.rlike(r"\A" + P.TOKEN_CHAR) & (n_words > 0)
    return (
        F.when(body == "", F.lit(1))
        .otherwise(n_words + F.when(leading, F.lit(1)).otherwise(F.lit(0)))
        .cast("long")
    )


def letter_char_count(body: Column, keep_hyphens: bool = False) -> Column:
    """Sum of letter-token lengths: the number of token characters.  Counted
    with ``regexp_count`` rather than by deleting separators, which is
    several times slower on long bodies."""
    if keep_hyphens:
        return F.length(F.array_join(F.regexp_extract_all(body, F.lit(P.HYPHENATED_TOKEN), 0), "")).cast("long")
    return F.regexp_count(body, F.lit(P.TOKEN_CHAR)).cast("long")


def whitespace_tokens(text: Column) -> Column:
    """Non-empty pieces between runs of ASCII white space."""
    return F.filter(F.split(text, P.WHITESPACE_RUN), lambda t: t != "")


def word_count(text: Column, word_pattern: str = P.WORD) -> Column:
    """Number of whitespace pieces that are words by ``word_pattern``."""
    return F.size(
        F.filter(F.split(text, P.WHITESPACE_RUN), lambda t: t.rlike(word_pattern))
    ).cast("long")


def sender_of(text: Column) -> Column:
    """Sender address from the first 'From: ' line: the text between the
    first '<' and the next '>', else the trimmed rest; NULL when missing
    or empty."""
    pattern = r"(?:\A|\n)" + P.java_quote(P.FROM_PREFIX) + r"([^\n]*)"
    rest = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    bracketed = F.regexp_extract(rest, r"<([^>]*)>", 1)
    has_brackets = rest.rlike(r"<[^>]*>")
    trimmed = F.regexp_replace(rest, r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    sender = F.when(has_brackets, bracketed).otherwise(trimmed)
    return F.when(sender != "", sender)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
