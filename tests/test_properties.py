"""Random texts through the Spark rules, compared with the plain-Python model.

Texts are made up for the test from fragments that exercise the rules:
marker and list prefixes, banners, odd white space and line terminators,
non-ASCII letters and symbols outside the Basic Multilingual Plane.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from mailstats.functions import patterns as P
from mailstats.functions import text as T

FRAGMENTS = [
    "To: ", "CC: ", "Cc: ", "From: ", "X-ZLID: ", "Subject: ", "Sent:", "Bcc:", "-----Original Message-----",
    "-- Original Message --", "a@x.com", "<b@y.org>", "c@z.museum", "d@x.com,", ", ", ",", "<", ">", "@",
    "word", "Word", "well-known", "co-op", "8am", "2024", "?", "{|}", "don't", "wait...", "café", "naïve",
    "北京", "\U0001F600", " ", "  ", "\t", "\n", "\n\n", "\r", "\x0b", "\x0c", "\x85", "\u2028", "--", ".",
]

texts = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=40, max_size=40)


def run(spark, values, exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", *[e(F.col("s")).alias(f"c{k}") for k, e in enumerate(exprs)]).orderBy("i").collect()
    return [tuple(r[f"c{k}"] for k in range(len(exprs))) for r in rows]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_body_and_tokens(spark, values):
    got = run(spark, values, [
        T.strip_headers,
        lambda c: T.letter_tokens(T.strip_headers(c)),
        lambda c: T.letter_token_count(T.strip_headers(c)),
        lambda c: T.letter_char_count(T.strip_headers(c)),
        lambda c: T.strip_quoted_headers(T.strip_headers(c)),
    ])
    for text, (body, tokens, n_tokens, n_chars, stripped) in zip(values, got):
        want_tokens = M.tokens(M.body(text))
        assert body == M.body(text)
        assert tokens == want_tokens
        assert n_tokens == len(want_tokens)
        assert n_chars == sum(len(t) for t in want_tokens)
        assert stripped == M.stripped(text)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_word_counts(spark, values):
    got = run(spark, values, [T.word_count, lambda c: T.word_count(c, P.HYPHENATED_WORD)])
    for text, (words, hyphenated) in zip(values, got):
        assert words == M.word_count(text)
        assert hyphenated == M.word_count(text, M.HYPHENATED)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_entries_and_sender(spark, values):
    got = run(spark, values, [
        lambda c: T.recipient_entry_array(c),
        T.sender_of,
    ])
    for text, (entries, sender) in zip(values, got):
        want = [(f, pos, e) for f, pos, e, _, _ in M.all_entries(text)]
        assert [(e["field"], e["pos"], e["entry"]) for e in entries] == want
        assert sender == M.sender(text)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_address_rule(spark, values):
    pieces = [p for v in values for p in re.split(", ", v)][:200] or [""]
    got = run(spark, pieces, [T.is_valid_address])
    for piece, (valid,) in zip(pieces, got):
        assert valid == (M.ADDRESS.fullmatch(piece) is not None)


BYTE_PIECES = [b"a", b" ", b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\xc3\xa9", b"\xe2\x82\xac",
               b"\xf0\x9f\x98\x80", b"\x80", b"\xbf", b"\xc0", b"\xc2", b"\xe0", b"\xe0\xa0", b"\xed\xa0",
               b"\xf0", b"\xf0\x90", b"\xf4\x90", b"\xf5", b"\xff", b"\\x41"]

# Made-up byte strings for the test, many of them deliberately invalid UTF-8.
contents = st.lists(st.lists(st.sampled_from(BYTE_PIECES), max_size=30).map(b"".join), min_size=60, max_size=60)


@settings(max_examples=4, deadline=None)
@given(contents)
def test_decoding(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, b binary")
    got = [r.t for r in df.select("i", T.decode_text(F.col("b")).alias("t")).orderBy("i").collect()]
    assert got == [M.decode(v) for v in values]
