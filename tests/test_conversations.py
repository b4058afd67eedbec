"""Headers, conversations, reply times and the merged corpus against a plain
Python model, and on made-up messages."""

import collections
import datetime as dt
import re
import statistics

import pytest

import model as M
from mailstats.functions import headers as H
from mailstats.operators import conversations as C
from mailstats.operators.graph import connected_components, star_edges
from mailstats.plans import archives, conversations, streams
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SPACE = " \t\n\x0b\x0c\r"


def line_of(text, prefix):
    return next((line[len(prefix):] for line in text.split("\n") if line.startswith(prefix)), None)


def sent(text):
    m = re.fullmatch(r"(?:[A-Za-z]+, )?(\d{1,2} [A-Z][a-z]{2} \d{4} \d{1,2}:\d\d:\d\d [+-]\d{4})(?: \([^)]*\))?",
                     line_of(text, "Date: ") or "")
    try:
        return m and dt.datetime.strptime(m[1], "%d %b %Y %H:%M:%S %z").astimezone(UTC)
    except ValueError:
        return None


def topic(text):
    found = re.sub(f"[{SPACE}]+", " ", (line_of(text, "Subject: ") or "").lower()).strip(" ")
    while m := re.match("(re|fwd?): *", found):
        found = found[m.end():]
    return found


def parts(text):
    found = [[]]
    for line in M.body(text).split("\n"):
        if re.search("--.*Original Message.*--", line, re.S):
            found.append([])
        elif not line.lstrip(SPACE).startswith(("From:", "To:", "Cc:", "Bcc:", "Sent:", "Subject:")):
            found[-1].append(line)
    return [re.sub(f"[{SPACE}]+", " ", "\n".join(lines)).strip(" ") for lines in found]


def copy_key(text):
    return M.sender(text), sent(text), topic(text), M.body(text)


def exported(tables):
    files = M.read(tables, "export_files")
    holder = {f["file_id"]: f["mailbox"] for f in files}
    return [m | {"holder": holder[m["msg_id"]]} for m in M.messages(files)]


def distinct(msgs):
    groups = collections.defaultdict(list)
    for m in msgs:
        groups[copy_key(m["text"])].append(m)
    return [{"msg_id": min(m["msg_id"] for m in of), "sender": key[0], "sent": key[1], "topic": key[2],
             "parts": parts(of[0]["text"]), "holders": {m["holder"] for m in of} - {None}} for key, of in groups.items()]


def utc(value):
    return value and (value if value.tzinfo else value.astimezone()).astimezone(UTC)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


def threads_of(msgs):
    root = {m["msg_id"]: m["msg_id"] for m in msgs}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    holding = {}
    for m in msgs:
        for part in m["parts"]:
            if len(part) >= 20:
                a, b = find(holding.setdefault((m["topic"], part), m["msg_id"])), find(m["msg_id"])
                root[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for m in msgs:
        groups[find(m["msg_id"])].append(m)
    return {k: (of[0]["topic"], len(of), min((m["sent"] for m in of if m["sent"]), default=None),
                max((m["sent"] for m in of if m["sent"]), default=None), sorted(set().union(*(m["holders"] for m in of))))
            for k, of in groups.items()}


def test_message_threads(spark, tables):
    got = conversations.message_threads(spark, tables).collect()
    assert {r.thread_id: (r.topic, r.n_messages, utc(r.first_sent), utc(r.last_sent), r.mailboxes) for r in got} == threads_of(
        distinct(exported(tables)))


def test_reply_delays(spark, tables):
    msgs = [m for m in distinct(exported(tables)) if m["sender"] and m["sent"]]
    earliest = {}
    for a in msgs:
        for b in msgs:
            if (a["topic"] == b["topic"] and len(b["parts"]) > 1 and b["parts"][1] == a["parts"][0] and len(a["parts"][0]) >= 20
                    and a["sender"] != b["sender"] and b["sent"] >= a["sent"]):
                key = a["msg_id"], a["sender"], b["sender"]
                delay = (b["sent"] - a["sent"]).total_seconds()
                earliest[key] = min(delay, earliest.get(key, delay))
    delays = collections.defaultdict(list)
    for (_, sender, responder), delay in earliest.items():
        delays[sender, responder].append(delay)
    got = conversations.reply_delays(spark, tables).collect()
    assert {(r.sender, r.responder): (r.n_answered, round(r.avg_seconds, 6), r.median_seconds) for r in got} == {
        k: (len(v), round(statistics.fmean(v), 6), statistics.median(v)) for k, v in delays.items()}


def test_unified_corpus(spark, tables):
    rows = [(0, "file", m["msg_id"], None, m["text"]) for m in M.messages(M.read(tables, "message_files"))]
    rows += [(1, "export", m["msg_id"], None, m["text"]) for m in exported(tables)]
    rows += [(2, "archive", r.archive_id, r.member, r.text) for r in archives.unpack_archives(spark, tables).collect()]
    rows += [(3, "feed", r.delivery_id, None, r.text) for r in streams.feed_ingest(spark, tables).collect()]
    groups = collections.defaultdict(list)
    for row in rows:
        groups[copy_key(row[4])].append(row)
    expected = [(*min(of, key=lambda r: (r[0], r[2], r[3] or ""))[1:], len(of)) for of in groups.values()]
    got = [(r.source, r.source_id, r.member, r.text, r.n_copies) for r in conversations.unified_corpus(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[-1] for r in got) == len(rows)


def test_header_forms(spark):
    dates = {"Tue, 6 Feb 2001 09:15:00 -0800 (PST)": dt.datetime(2001, 2, 6, 17, 15, tzinfo=UTC),
             "6 Feb 2001 9:15:00 +0530": dt.datetime(2001, 2, 6, 3, 45, tzinfo=UTC),
             "31 Feb 2001 09:15:00 -0800": None, "Tue, 6 Feb 2001": None, "6 Feb 2001 25:15:00 +0000": None,
             "6 Foo 2001 09:15:00 +0000": None, "": None}
    df = spark.createDataFrame([(f"X: 1\nDate: {d}\nDate: 1 Jan 2000 00:00:00 +0000",) for d in dates], "text string")
    assert [utc(r[0]) for r in df.select(H.sent_of(F.col("text"))).collect()] == list(dates.values())
    subjects = {"RE: Fw:fwd:  Lunch\t today ": "lunch today", "Re:": "", "Review: re: x": "review: re: x", None: ""}
    df = spark.createDataFrame([(s,) for s in subjects], "s string")
    assert [r[0] for r in df.select(H.topic_of(F.col("s"))).collect()] == list(subjects.values())


# Made-up announcement and answers.
ASKED = "Please send in your plans for the summer."


def made_up(msg_id, sender, minute, own, quoted=None):
    text = f"Date: 5 Mar 2001 10:{minute:02}:00 +0000\nFrom: {sender}\nSubject: {'Re: ' if quoted else ''}Plans\nX-ZLID: 1\n\n{own}"
    return msg_id, "box", text + (f"\n -----Original Message-----\nFrom:\tX\n\n{quoted}" if quoted else "")


def test_announcement_with_many_answers(spark):
    rows = [made_up(1, "a@x.com", 1, ASKED), made_up(2, "a@x.com", 20, ASKED + "\n")]
    rows += [made_up(100 + k, f"p{k % 70}@x.com", 2 + k % 50, f"Answer {k}", ASKED) for k in range(700)]
    found = C.distinct_messages(spark.createDataFrame(rows, "msg_id long, mailbox string, text string"))
    thread = C.message_threads(found).collect()
    assert [(t.thread_id, t.n_messages, t.mailboxes) for t in thread] == [(1, 702, ["box"])]
    times = {1: 1, 2: 20}
    expected = sorted((a, f"p{p}@x.com", 60 * min(m for m in late))
                      for a, at in times.items() for p in range(70)
                      if (late := [2 + k % 50 - at for k in range(p, 700, 70) if 2 + k % 50 >= at]))
    assert sorted((r.msg_id, r.responder, r.seconds) for r in C.answers(found).collect()) == expected


def test_star_edges_connect_each_group(spark):
    rows = [("hot", k) for k in range(1000)] + [("pair", 5000), ("pair", 5001), ("one", 6000), ("link", 5001), ("link", 999)]
    edges = star_edges(spark.createDataFrame(rows, "g string, node long"), ["g"], "node")
    assert edges.count() < 1100
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in [*range(1000), 5000, 5001]}
