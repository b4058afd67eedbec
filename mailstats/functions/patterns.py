"""Literal values and regular expressions that define how mail text is read.

All patterns are Java regular expressions, because Spark evaluates them on the
JVM.  In Java, ``.`` matches anything except the line terminators LF, CR,
U+0085, U+2028 and U+2029, and ``\\s`` is ASCII white space only (space, tab,
LF, VT, FF, CR).  Full-string matches are written with ``\\A`` and ``\\z``
because ``rlike`` searches and ``$`` would also match before a final line
terminator.
"""

from __future__ import annotations

# Header prefixes of the recipient lists, case-sensitive ("Cc: " is not "CC: "),
# and the weight each listed recipient earns.
TO_PREFIX = "To: "
CC_PREFIX = "CC: "
RECIPIENT_FIELDS = (("to", TO_PREFIX, 1.0), ("cc", CC_PREFIX, 0.5))

# The last header line of every message starts with this marker.
HEADER_END_MARKER = "X-ZLID: "

# Separator between entries of a recipient list.
ENTRY_SEPARATOR = ", "

# A valid recipient entry: optional '<', local part, '@', domain, '.', a 2-5
# letter top-level domain, optional '>', optional single trailing comma.
ADDRESS = r"\A<?[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,5}>?,?\z"

# Letter tokens are the pieces between runs of anything that is not an ASCII
# letter or one of the four characters { | } ?
TOKEN_SEPARATOR = r"[^A-Za-z{|}?]+"
TOKEN_CHAR = r"[A-Za-z{|}?]"
# A letter token is a maximal run of those characters; with hyphens kept,
# runs joined by single hyphens form one token ("well-known").
LETTER_TOKEN = TOKEN_CHAR + "+"
HYPHENATED_TOKEN = TOKEN_CHAR + "+(?:-" + TOKEN_CHAR + "+)*"

# A word: letters (as above), with at most one extra character on each side.
WORD = r"\A.?[A-Za-z{|}?]+.?\z"

# A word where hyphenated compounds count and numbers do not.
HYPHENATED_WORD = r"\A.?[A-Za-z]+(?:-[A-Za-z]+)*.?\z"
# The word rule with hyphenated letter runs allowed in the middle.
WORD_WITH_HYPHENS = r"\A.?[A-Za-z{|}?]+(?:-[A-Za-z{|}?]+)*.?\z"

# ASCII white space, the separator of whitespace tokens and word counts.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Line ends as they occur in raw files: CRLF or a lone CR become LF.
LINE_END = r"\r\n?"

# The end of the header block: one white-space character, the marker, the rest
# of that line and any white space after it.
MARKER = r"\sX-ZLID: .*\s*"

# Quoted reply banners ("-----Original Message-----", with the lines of white
# space around them) and quoted header fields, each to the end of its line.
# The (?m)...(?:^|\G) anchor only lets the banner branch start where a line or
# the previous match starts; it finds the same matches as the unanchored form
# but avoids quadratic backtracking on long lines.
# Possessive parts and the look-behind keep the time linear in long runs of
# spaces, line ends or dashes.
QUOTED = (
    r"(?m)(?:\G|(?<!\s))\s*(?:^|\G)(?>.*?--)(?>.*?Original Message)(?>.*?--).*\s*"
    r"|(?:\G|(?<!\s))\s*(?:From:|To:|Cc:|Bcc:|Sent:|Subject:).*"
)

# A quoted-reply banner line: a line holding "--", then "Original Message",
# then "--" again.  Lines end at LF only.
BANNER_LINE = r"(?:\A|\n)[^\n]*--[^\n]*Original Message[^\n]*--"

# File eligibility: accepted extensions (case-sensitive), the size limit in
# bytes, and path segments that mark hidden or scratch files.
EXTENSIONS = (".txt", ".eml")
MAX_BYTES = 100_000
HIDDEN_SEGMENT = r"(?:\A|/)[_.]"

# A sender line and its prefix.
FROM_PREFIX = "From: "


def java_quote(literal: str) -> str:
    """Quote a literal for use inside a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def marker_pattern(marker: str = HEADER_END_MARKER) -> str:
    """The end-of-headers pattern for a given marker literal."""
    return r"\s" + java_quote(marker) + r".*\s*"
