"""The feed jobs over several micro-batches, with a stop and a restart."""

import datetime as dt
import os

import pandas as pd

from mailstats.plans import streams
from mailstats.streaming import feed as S

T0 = dt.datetime(2001, 5, 1, 12, 0, 0)

# Made-up deliveries for the test: a message delivered twice where the
# earlier-received copy arrives in a later file, an exact repeated row, rows
# without a Message-ID, a CRLF text, a delivery without a send time and one
# received three days after sending.
BATCHES = [
    [
        (1, "box-a", "<m1>", T0, T0 + dt.timedelta(minutes=10), "To: a@x.com, b@x.com\nX-ZLID: 1\n\nhello world"),
        (2, "box-a", "<m2>", T0, T0 + dt.timedelta(minutes=20), "To: a@x.com\nCC: c@x.com\nX-ZLID: 2\n\nsee you"),
        (3, None, None, None, T0 + dt.timedelta(minutes=25), "CC: d@x.com\r\nX-ZLID: 3\r\n\r\nno key"),
    ],
    [
        (4, "box-b", "<m1>", T0, T0 + dt.timedelta(minutes=5), "To: a@x.com, b@x.com\nX-ZLID: 4\n\nhello world"),
        (2, "box-a", "<m2>", T0, T0 + dt.timedelta(minutes=20), "To: a@x.com\nCC: c@x.com\nX-ZLID: 2\n\nsee you"),
        (5, "box-b", None, T0, T0 + dt.timedelta(minutes=30), "To: e@x.com\nX-ZLID: 5\n\nkeyless"),
    ],
    [
        (6, "box-a", "<m2>", T0, T0 + dt.timedelta(hours=5), "To: a@x.com\nCC: c@x.com\nX-ZLID: 6\n\nsee you"),
        (7, "box-c", "<m3>", T0, T0 + dt.timedelta(days=3), "To: z@x.com\nX-ZLID: 7\n\nlate one"),
    ],
]
SCHEMA = "delivery_id bigint, mailbox string, message_key string, sent_at timestamp, received_at timestamp, raw string"


def write_batch(spark, folder, i):
    pdf = pd.DataFrame(BATCHES[i], columns=["delivery_id", "mailbox", "message_key", "sent_at", "received_at", "raw"])
    spark.createDataFrame(pdf, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def expected_kept():
    best = {}
    for batch in BATCHES:
        for row in batch:
            ident = ("k", row[2]) if row[2] is not None else ("d", row[0])
            if ident not in best or (row[4], row[0]) < (best[ident][4], best[ident][0]):
                best[ident] = row
    return best


def test_changelog_across_batches_and_restart(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    out_dir = os.path.join(scratch, "out")
    write_batch(spark, feed_dir, 0)
    write_batch(spark, feed_dir, 1)
    changes = S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1)
    S.run_aggregate(S.running_recipient_scores(S.read_changes(spark, changes)), out_dir, "scores")

    write_batch(spark, feed_dir, 2)
    changes = S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1)
    S.run_aggregate(S.running_recipient_scores(S.read_changes(spark, changes)), out_dir, "scores")

    log = spark.read.parquet(changes)
    # delivery 4 replaced delivery 1 in a later batch: one retraction
    assert log.where("sign = -1").select("delivery_id").collect()[0][0] == 1

    kept = {r.delivery_id: r for r in S.kept_messages(log).collect()}
    want = expected_kept()
    assert sorted(kept) == sorted(r[0] for r in want.values())
    assert kept[3].text == "CC: d@x.com\nX-ZLID: 3\n\nno key"
    assert kept[3].mailbox is None and kept[3].sent_at is None

    scores = S.latest_result(spark, out_dir, "scores").where("n > 0").collect()
    got = {r.address: r.score for r in scores}
    assert got == {"a@x.com": 2.0, "b@x.com": 1.0, "c@x.com": 0.5, "d@x.com": 0.5,
                   "e@x.com": 1.0, "z@x.com": 1.0}


def test_daily_scores_skip_late_rows(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    out_dir = os.path.join(scratch, "out")
    for i in range(3):
        write_batch(spark, feed_dir, i)
    changes = S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1)
    S.run_aggregate(S.running_daily_scores(S.read_changes(spark, changes)), out_dir, "daily", mode="update")
    final = S.latest_updates(spark, out_dir, "daily", ["day", "address"]).where("n > 0")
    got = {(r.day, r.address): r.score for r in final.collect()}
    day = T0.date()
    assert got == {(day, "a@x.com"): 2.0, (day, "b@x.com"): 1.0, (day, "c@x.com"): 0.5, (day, "e@x.com"): 1.0}


def test_daily_scores_count_every_on_time_row(spark, scratch):
    """A send time in the future closes no day, and a published day is
    corrected by on-time rows that are read later."""
    feed_dir, out_dir = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    hour, day, future = dt.timedelta(hours=1), T0.date(), T0 + dt.timedelta(days=3650)
    # Made-up deliveries, one micro-batch each; the last but one is late.
    batches = [
        [(1, "box-a", "<n1>", future, T0 + hour, "To: f@x.com\nX-ZLID: 1\n\nfrom the future"),
         (2, "box-a", "<n2>", T0, T0 + hour, "To: a@x.com\nX-ZLID: 2\n\nfirst")],
        [(3, "box-a", "<n3>", T0, T0 + 2 * hour, "To: b@x.com\nX-ZLID: 3\n\nsecond"),
         (4, "box-a", "<n4>", T0, T0 + 60 * hour, "To: z@x.com\nX-ZLID: 4\n\nlate")],
        [(5, "box-a", "<n5>", T0, T0 + 3 * hour, "To: a@x.com, c@x.com\nX-ZLID: 5\n\nthird")],
    ]
    sums = [{"a@x.com": 1.0}, {"a@x.com": 1.0, "b@x.com": 1.0}, {"a@x.com": 2.0, "b@x.com": 1.0, "c@x.com": 1.0}]
    for i, (batch, want) in enumerate(zip(batches, sums)):
        pdf = pd.DataFrame(batch, columns=["delivery_id", "mailbox", "message_key", "sent_at", "received_at", "raw"])
        spark.createDataFrame(pdf, SCHEMA).coalesce(1).write.parquet(f"{feed_dir}/part={i}")
        changes = S.run_changelog(spark, feed_dir, out_dir)
        S.run_aggregate(S.running_daily_scores(S.read_changes(spark, changes)), out_dir, "daily", mode="update")
        scores = S.latest_updates(spark, out_dir, "daily", ["day", "address"])
        got = {(r.day, r.address): r.score for r in scores.where("n > 0").collect()}
        assert got == {(future.date(), "f@x.com"): 1.0} | {(day, a): s for a, s in want.items()}
        published = {(r.day, r.address): r.score for r in S.published_days(scores).collect()}
        assert published == ({(day, a): s for a, s in want.items()} if i else {})


def test_word_length_and_volume(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    out_dir = os.path.join(scratch, "out")
    for i in range(3):
        write_batch(spark, feed_dir, i)
    # One file per trigger: delivery 4 replaces delivery 1 a batch later, so
    # the sums and the volume must take delivery 1 back out.
    changes = S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1)
    S.run_aggregate(S.running_word_length(S.read_changes(spark, changes, max_files_per_trigger=1)), out_dir, "sums")
    row = S.latest_result(spark, out_dir, "sums").first()
    bodies = ["hello world", "see you", "no key", "keyless", "late one"]
    assert row.n_messages == 5
    assert row.n_chars == sum(len(b.replace(" ", "")) for b in bodies)
    assert row.n_tokens == sum(len(b.split()) for b in bodies)
    S.run_aggregate(S.running_mailbox_volume(S.read_changes(spark, changes, max_files_per_trigger=1)),
                    out_dir, "volume")
    vol = S.latest_result(spark, out_dir, "volume").where("n_messages > 0")
    got = sorted((r.mailbox or "", r.n_messages) for r in vol.collect())
    assert got == [("", 1), ("box-a", 1), ("box-b", 2), ("box-c", 1)]


def test_feed_path_may_be_a_single_file(spark, scratch):
    folder = os.path.join(scratch, "one")
    write_batch(spark, folder, 0)
    part = [f for f in os.listdir(f"{folder}/part=0") if f.endswith(".parquet")][0]
    single = os.path.join(scratch, "feed.parquet")
    os.link(os.path.join(folder, "part=0", part), single)
    stream = S.read_feed_stream(spark, single)
    assert stream.isStreaming
    assert set(stream.columns) >= {"delivery_id", "raw"}


def test_optional_state_lifetime(spark, scratch):
    """With a lifetime, an identity is forgotten once arrivals pass its
    latest one by that much (event time); a later redelivery is kept again."""
    hour = 3600 * 1000
    for ttl, expect_six in ((None, False), (10 * hour, False), (hour, True)):
        feed_dir = os.path.join(scratch, f"feed-{ttl}")
        out_dir = os.path.join(scratch, f"out-{ttl}")
        write_batch(spark, feed_dir, 0)
        S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1, state_ttl_ms=ttl)
        # Made-up arrival five hours later moves the watermark past <m2>'s
        # lifetime of one hour before delivery 6 of <m2> arrives.
        later = [(8, "box-d", "<m8>", T0, T0 + dt.timedelta(hours=5), "To: q@x.com\nX-ZLID: 8\n\nlater")]
        pdf = pd.DataFrame(later, columns=["delivery_id", "mailbox", "message_key", "sent_at", "received_at", "raw"])
        spark.createDataFrame(pdf, SCHEMA).coalesce(1).write.parquet(f"{feed_dir}/part=1")
        S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1, state_ttl_ms=ttl)
        write_batch(spark, feed_dir, 2)
        changes = S.run_changelog(spark, feed_dir, out_dir, max_files_per_trigger=1, state_ttl_ms=ttl)
        emitted = {r.delivery_id for r in spark.read.parquet(changes).where("sign = 1").collect()}
        assert (6 in emitted) == expect_six, ttl


def test_jobs_go_on_where_they_stopped(spark, scratch):
    feed = f"{scratch}/message_feed.parquet"
    jobs = {"top": streams.stream_top_recipients, "length": streams.stream_word_length,
            "volume": streams.stream_mailbox_volume, "daily": streams.stream_daily_recipient_scores}

    def results(folder):
        return {name: sorted(map(tuple, job(spark, scratch, out_dir=f"{scratch}/{folder}/{name}").collect()), key=str)
                for name, job in jobs.items()}

    write_batch(spark, feed, 0)
    first = results("kept")
    published = S.latest_result(spark, f"{scratch}/kept/daily", "published").count()
    for i in (1, 2):
        write_batch(spark, feed, i)
    whole = results("new")
    # Only new files are read, so the first ones may be gone.
    for name in os.listdir(f"{feed}/part=0"):
        os.remove(f"{feed}/part=0/{name}")
    assert results("kept") == whole != first
    assert published == 0 < S.latest_result(spark, f"{scratch}/kept/daily", "published").count()
    assert results("kept") == whole
