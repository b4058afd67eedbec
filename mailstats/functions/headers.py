"""Column expressions over a message's headers and quoted texts: when it was
sent, on what topic, and which texts it consists of."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T

# "Tue, 6 Feb 2001 09:15:00 -0800 (PST)"; weekday and zone name are optional.
SENT = (r"\A(?:[A-Za-z]+, )?(\d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} "
        r"\d{1,2}:\d{2}:\d{2} [+-]\d{4})(?: \([^)]*\))?\z")
SENT_FORMAT = "d MMM yyyy H:mm:ss Z"

# What replies and forwards put before a subject.
REPLY_MARKS = r"\A(?:(?:re|fwd?): *)+"

# A quoted-reply banner line as a whole, and quoted header lines.  Atomic groups
# keep the time linear in long runs of dashes.
BANNER = r"(?dm)^(?>[^\n]*?--)(?>[^\n]*?Original Message)(?>[^\n]*?--)[^\n]*"
QUOTED_FIELD = r"(?dm)^[ \t\x0B\f\r]*+(?:From:|To:|Cc:|Bcc:|Sent:|Subject:)[^\n]*"


def header_value(text: Column, prefix: str) -> Column:
    """The first line starting with ``prefix``, without it; NULL if none."""
    line = F.regexp_extract(text, r"(?:\A|\n)(" + P.java_quote(prefix) + r"[^\n]*)", 1)
    return F.when(line != "", F.substring(line, len(prefix) + 1, 1 << 30))


def sent_of(text: Column) -> Column:
    """The instant of the ``Date: `` line; NULL if it is missing, has another
    form or names an impossible date."""
    return F.try_to_timestamp(F.nullif(F.regexp_extract(header_value(text, "Date: "), SENT, 1), F.lit("")), F.lit(SENT_FORMAT))


def one_space(text: Column) -> Column:
    """White-space runs as one space, none at the ends."""
    return F.trim(F.regexp_replace(text, P.WHITESPACE_RUN, " "))


def topic_of(subject: Column) -> Column:
    """The subject in lower case without reply and forward marks; '' if NULL."""
    return F.regexp_replace(one_space(F.lower(F.coalesce(subject, F.lit("")))), REPLY_MARKS, "")


def digest(*columns: Column) -> Column:
    """A digest that is equal only for equal values, NULLs included."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def copy_digest(sender: Column, sent: Column, topic: Column, body: Column) -> Column:
    """Equal for copies: messages of the same sender, time, topic and body."""
    return digest(sender, F.unix_micros(sent).cast("string"), topic, body)


def text_parts(body: Column) -> Column:
    """The texts that a body consists of: its own, then those it quotes.

    Banner lines separate them.  Quoted header lines are dropped and white
    space is evened out, so a text compares equal wherever it is quoted."""
    return F.transform(F.split(body, BANNER), lambda part: one_space(F.regexp_replace(part, QUOTED_FIELD, "")))


def headers(text: Column) -> list[Column]:
    """``sent``, ``sender``, ``subject`` and ``topic`` of a message."""
    subject = header_value(text, "Subject: ")
    return [sent_of(text).alias("sent"), T.sender_of(text).alias("sender"), subject.alias("subject"),
            topic_of(subject).alias("topic")]
