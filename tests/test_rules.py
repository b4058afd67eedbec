"""Edge cases of the text rules, run through the Spark expressions."""

import random
import time

import pytest
from pyspark.sql import functions as F

from mailstats.functions import text as T
from mailstats.operators import recipients as R
from mailstats.operators import words as W


def one_column(spark, values, expr, name="v"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", expr(F.col("s")).alias(name)).orderBy("i").collect()
    return [r[name] for r in rows]


def messages_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id bigint, text string")


TO_CASES = [
    ("To: a@x.com, Pat Doe <p@x.com>\nTo: b@x.com", ["a@x.com", "Pat Doe <p@x.com>"]),
    ("To: a@x.com,\n\tb@x.com", ["a@x.com,"]),
    ("To: a@x.com,b@x.com", ["a@x.com,b@x.com"]),
    ("To:\ta@x.com\nReply-To: b@x.com", []),
    ("Subject: s\nX-ZLID: 1\n\nTo: late@x.com", ["late@x.com"]),
    ("To: , a@x.com, , b@x.com, ", ["a@x.com", "b@x.com"]),
    ("To: To: a@x.com", ["a@x.com"]),
]


def test_to_entries(spark):
    df = R.recipient_entries(messages_of(spark, [t for t, _ in TO_CASES]))
    got = {}
    for r in df.where("field = 'to'").orderBy("msg_id", "pos").collect():
        got.setdefault(r.msg_id, []).append(r.entry)
    for i, (_, expected) in enumerate(TO_CASES):
        assert got.get(i, []) == expected, TO_CASES[i]


def test_entry_positions_count_empty_pieces(spark):
    df = R.recipient_entries(messages_of(spark, ["To: , a@x.com, , b@x.com"]))
    assert [(r.pos, r.entry) for r in df.orderBy("pos").collect()] == [(1, "a@x.com"), (3, "b@x.com")]


def test_cc_prefix_is_case_sensitive(spark):
    df = R.recipient_entries(messages_of(spark, ["Cc: a@x.com\nCC: b@x.com, c@x.com"]))
    assert sorted((r.field, r.entry) for r in df.collect()) == [("cc", "b@x.com"), ("cc", "c@x.com")]


VALID_CASES = [
    ("a@x.com", True), ("<a@x.com>", True), ("a@x.com,", True), ("a..b@X.COM", True),
    ("a@x", False), ("a@x.museum", False), ("a+b@x.com", False), (" a@x.com", False),
    ("Pat <a@x.com>", False), ("a@x.com,b@x.com", False), ("a@x.com ", False),
    ("a@x.com,,", False), ("é@x.com", False),
]


def test_valid_addresses(spark):
    got = one_column(spark, [v for v, _ in VALID_CASES], T.is_valid_address)
    assert got == [e for _, e in VALID_CASES]


STRIP_CASES = [
    ("Subject: s\nX-ZLID: 1\n \nBody here", "Body here"),
    ("Subject: s\nX-ZLID: 1", ""),
    ("X-ZLID: 1\nBody", "X-ZLID: 1\nBody"),
    ("Subject: s\n\nBody", "Subject: s\n\nBody"),
    ("s\nX-ZLID: 1\none\nX-ZLID: 2\ntwo", "one\nX-ZLID: 2\ntwo"),
    ("a X-ZLID: z tail", " tail"),
]


def test_strip_headers(spark):
    got = one_column(spark, [t for t, _ in STRIP_CASES], T.strip_headers)
    assert got == [e for _, e in STRIP_CASES]


QUOTED_CASES = [
    ("-- Original Message --\nFrom: Pat\nSent: today\nOld", "\nOld"),
    ("New\n --Original Message--\nTo:\tPat\nOld", "New\nOld"),
    ("New\n--Original Message--\nOld", "NewOld"),
    ("--Original Message--\n  --Original Message--\nOld", "Old"),
    ("Reply-To: a@x.com\nCC: b@x.com", "Reply-\nCC: b@x.com"),
    ("x ---- Original Message ---- y\nkeep", "keep"),
]


def test_strip_quoted_headers(spark):
    got = one_column(spark, [t for t, _ in QUOTED_CASES], T.strip_quoted_headers)
    assert got == [e for _, e in QUOTED_CASES]


def test_quoted_banner_on_long_line_is_fast(spark):
    import time

    long_line = "word " * 20000 + "-- Original Message --"
    t0 = time.time()
    got = one_column(spark, [long_line + "\nkeep"], T.strip_quoted_headers)
    assert got == ["keep"]
    assert time.time() - t0 < 30


TOKEN_CASES = [
    ("", [""]), ("12345 ***", []), ("> hi there.", ["", "hi", "there"]),
    ("well-known", ["well", "known"]), ("ok? a|b 9am", ["ok?", "a|b", "am"]),
    ("naïve", ["na", "ve"]), ("hi", ["hi"]), ("hi!!", ["hi"]),
]


def test_letter_tokens(spark):
    got = one_column(spark, [t for t, _ in TOKEN_CASES], T.letter_tokens)
    assert got == [e for _, e in TOKEN_CASES]
    counts = one_column(spark, [t for t, _ in TOKEN_CASES], T.letter_token_count)
    assert counts == [len(e) for _, e in TOKEN_CASES]
    chars = one_column(spark, [t for t, _ in TOKEN_CASES], T.letter_char_count)
    assert chars == [sum(len(x) for x in e) for _, e in TOKEN_CASES]


WORD_CASES = [
    ("word.", True), ("(word)", True), ("8am", True), ("?", True), ("café", True),
    ("", False), ("2024", False), ("well-known", False), ("don't", False), ("wait...", False),
]


def test_word_rule(spark):
    from mailstats.functions import patterns as P

    got = one_column(spark, [w for w, _ in WORD_CASES], lambda c: c.rlike(P.WORD))
    assert got == [e for _, e in WORD_CASES]


COUNT_CASES = [
    ("Send the draft today.\n\nCheers,\nPat", 6),
    (" << File: q3_plan.xls >> ", 1),
    ("Due 3/14 at 9:30 or 8am", 4),
    ("", 0),
]


def test_word_counts(spark):
    got = one_column(spark, [t for t, _ in COUNT_CASES], T.word_count)
    assert got == [e for _, e in COUNT_CASES]


def test_hyphenated_words(spark):
    from mailstats.functions import patterns as P

    got = one_column(spark, ["well-known co-op 2024 -- a- -b well--known"],
                     lambda c: T.word_count(c, P.HYPHENATED_WORD))
    assert got == [4]


def test_scores_for_to_and_cc(spark):
    msgs = messages_of(spark, ["To: bad@x, a@x.com\nCC: a@x.com, b@x.com"])
    scores = {r.address: r.score for r in R.recipient_scores(R.all_recipients(msgs)).collect()}
    assert scores == {"a@x.com": 1.5, "b@x.com": 0.5}


def test_pooled_against_mean_of_means(spark):
    texts = ["s\nX-ZLID: 1\naa bb cc", "s\nX-ZLID: 2\ndddddd"]
    pm = W.message_word_length(messages_of(spark, texts))
    row = W.word_length_summary(pm).first()
    assert row.pooled_word_length == pytest.approx(3.0)
    assert row.mean_word_length == pytest.approx(4.0)
    pm = W.message_word_length(messages_of(spark, texts + ["s\nX-ZLID: 3\n123"]))
    row = W.word_length_summary(pm).first()
    assert row.pooled_word_length == pytest.approx(3.0)
    assert row.mean_word_length == pytest.approx(8 / 3)


def test_decode_text(spark):
    # Made-up bytes: a byte-order mark, CRLF and CR line ends, an invalid byte.
    raw = [b"\xef\xbb\xbfa\r\nb\rc", b"\xe9t\xe9 ok", b"\xef\xbb\xbf\xef\xbb\xbfx"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, b binary")
    got = [r.t for r in df.select("i", T.decode_text(F.col("b")).alias("t")).orderBy("i").collect()]
    assert got == ["a\nb\nc", "�t� ok", "﻿x"]


def test_sender(spark):
    cases = ["From: Doe, Pat <pat@x.com>", "From:  pat@x.com  ", "From: <>", "Subject: none",
             "From: a <b <c> d"]
    got = one_column(spark, cases, T.sender_of)
    assert got == ["pat@x.com", "pat@x.com", None, None, "b <c"]


def test_hyphenated_tokens(spark):
    got = one_column(spark, ["well-known co-op a--b -x", "-lead"], lambda c: T.letter_tokens(c, keep_hyphens=True))
    assert got == [["well-known", "co-op", "a", "b", "x"], ["", "lead"]]
    counts = one_column(spark, ["well-known co-op a--b -x", "-lead"],
                        lambda c: T.letter_token_count(c, keep_hyphens=True))
    assert counts == [5, 2]
    chars = one_column(spark, ["well-known co-op"], lambda c: T.letter_char_count(c, keep_hyphens=True))
    assert chars == [len("well-known") + len("co-op")]


def test_word_filter_and_options(spark):
    tokens = spark.createDataFrame([(1, 0, t) for t in ["", "ok", "well-known", "2024", "(word)"]],
                                   "msg_id bigint, pos int, token string")
    assert sorted(r.token for r in W.filter_words(tokens).collect()) == ["(word)", "ok"]
    assert sorted(r.token for r in W.filter_words(tokens, keep_hyphens=True).collect()) == \
        ["(word)", "ok", "well-known"]
    text = "s\nX-ZLID: 1\nhello there\n-----Original Message-----\nFrom: Pat Lee\nold words"
    msgs = messages_of(spark, [text])
    plain = W.message_word_length(msgs).first()
    stripped = W.message_word_length(msgs, strip_quoted=True).first()
    assert stripped.n_tokens < plain.n_tokens
    lines = W.message_word_length(msgs, unit="line").first()
    assert lines.n_tokens >= plain.n_tokens


def test_single_header_fields(spark):
    msgs = messages_of(spark, ["To: a@x.com, , b@x\nCC: c@x.com"])
    assert [(r.pos, r.entry) for r in R.to_recipients(msgs).orderBy("pos").collect()] == [(0, "a@x.com"), (2, "b@x")]
    assert [r.entry for r in R.cc_recipients(msgs).collect()] == ["c@x.com"]
    weighted = R.weight_recipients(R.valid_recipients(R.to_recipients(msgs))).collect()
    assert [(r.address, r.weight) for r in weighted] == [("a@x.com", 1.0)]
    by_line = R.all_recipients(messages_of(spark, ["To: a@x.com\n> To: a@x.com"]), unit="line").collect()
    assert len(by_line) == 1
    by_line = R.all_recipients(messages_of(spark, ["To: a@x.com\nTo: a@x.com"]), unit="line").collect()
    assert len(by_line) == 2


def test_file_filters(spark):
    import datetime as dt

    from mailstats.sources import files as S

    rows = [(1, "a/1.txt", 10), (2, "a/2.TXT", 10), (3, "b/3.eml", 0), (4, "4.eml", 100001), (5, "c/d/5.eml", 100000)]
    df = spark.createDataFrame([(i, p, dt.datetime(2001, 1, 1), n, b"") for i, p, n in rows],
                               "file_id bigint, path string, modified timestamp, length bigint, content binary")
    assert sorted(r.file_id for r in S.filter_extension(df).collect()) == [1, 3, 4, 5]
    assert sorted(r.file_id for r in S.filter_size(df).collect()) == [1, 2, 5]
    assert sorted((r.file_id, r.mailbox) for r in S.tag_folders(df).collect()) == \
        [(1, "a"), (2, "a"), (3, "b"), (4, ""), (5, "c")]


def test_quoted_headers_take_linear_time_on_long_runs(spark):
    texts = [" " * 90_000, "\n" * 90_000, "-" * 90_000, "--Original Message" * 5_000, "a\n" * 45_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    started = time.monotonic()
    df.select(T.strip_quoted_headers(F.col("text"))).collect()
    assert time.monotonic() - started < 30


def test_quoted_headers_agree_with_the_plain_pattern(spark):
    plain = (r"(?m)\s*(?:^|\G).*--.*Original Message.*--.*\s*"
             r"|\s*(?:From:|To:|Cc:|Bcc:|Sent:|Subject:).*")
    rnd = random.Random(8)
    pieces = ["--", "-", " ", "\n", "\t", "Original Message", "From:", "To:", "Subject:", "x", "y z", "\n\n"]
    texts = [("".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 25))),) for _ in range(5000)]
    df = spark.createDataFrame(texts, "text string")
    both = df.select("text", T.strip_quoted_headers(F.col("text")).alias("a"),
                     F.regexp_replace("text", plain, "").alias("b"))
    assert both.where("a != b").count() == 0
