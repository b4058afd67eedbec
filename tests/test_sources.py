"""Archive unpacking, the incremental messages build and the report writer."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from mailstats.plans import corpus
from mailstats.sources import archives as A
from mailstats.sources import incremental as I
from mailstats.sources.files import build_messages


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_unpack_archives(spark):
    # Made-up archives: a text export with eligible, hidden, oversize, empty
    # and wrongly named members; a non-text export; a truncated archive.
    good = make_zip([
        ("text_000/1.txt", b"To: a@x.com\r\nX-ZLID: 1\r\n\r\nhi"),
        ("text_000/deep/2.eml", b"\xef\xbb\xbfCC: b@x.com"),
        ("text_000/_3.txt", b"hidden"),
        (".4.txt", b"hidden"),
        ("5.txt", b"outside any folder"),
        ("text_000/6.TXT", b"upper case"),
        ("text_000/7.txt", b""),
        ("text_000/8.txt", b"x" * 100001),
        ("text_001/", b""),
    ])
    corrupt = bytearray(make_zip([("t/1.txt", b"To: a@x.com " * 50), ("t/2.txt", b"ok")]))
    start = corrupt.find(b"t/1.txt") + len("t/1.txt")
    corrupt[start + 2:start + 12] = b"\xff" * 10  # made-up damage inside the first member's data
    rows = [
        (1, "batch/m_xml.zip", good),
        (5, "p_xml.zip", bytes(corrupt)),
        (2, "m_pst.zip", make_zip([("a.txt", b"x")])),
        (3, "n_xml.zip", good[: len(good) // 2]),
        (4, "o_xml.ZIP", good),
    ]
    df = spark.createDataFrame(
        [(i, p, dt.datetime(2001, 1, 1), len(c), c) for i, p, c in rows],
        "archive_id bigint, path string, modified timestamp, length bigint, content binary")
    opened = A.open_archives(df).cache()
    members = sorted((r.archive_id, r.folder, r.member, r.text) for r in A.unpack_archives(opened).collect())
    assert members == [
        (1, "m_xml", "5.txt", "outside any folder"),
        (1, "m_xml", "text_000/1.txt", "To: a@x.com\nX-ZLID: 1\n\nhi"),
        (1, "m_xml", "text_000/deep/2.eml", "CC: b@x.com"),
        (5, "p_xml", "t/2.txt", "ok"),
    ]
    counts = sorted((r.archive_id, r.folder, r.n_members, r.n_messages)
                    for r in A.archive_member_counts(opened).collect())
    assert counts == [(1, "m_xml", 8, 3), (5, "p_xml", 2, 1)]
    assert sorted(r.archive_id for r in A.unreadable_archives(opened).collect()) == [3, 5]


def test_incremental_build_survives_stops(spark, scratch, small_tables):
    files = spark.read.parquet(f"{small_tables}/message_files.parquet")
    first = files.where(F.col("file_id") % 3 != 0)
    table = os.path.join(scratch, "messages")
    assert I.run_increment(spark, first, table, stop_before_commit=True) > 0
    assert I.read_table(spark, table).count() == 0
    assert I.run_increment(spark, first, table) > 0
    assert I.run_increment(spark, first, table) == 0
    # A newer version of a committed path arrives, with different content.
    newest = files.orderBy("file_id").limit(1).select(
        (F.lit(10 ** 9) + F.col("file_id")).alias("file_id"), "path",
        (F.col("modified") + F.expr("INTERVAL 1 DAY")).alias("modified"),
        F.lit(5).cast("long").alias("length"), F.lit(b"To: z@x.com").alias("content"))
    everything = files.unionByName(newest)
    assert I.run_increment(spark, everything, table) > 0
    got = I.read_table(spark, table)
    want = build_messages(everything)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_is_written(spark, scratch, small_tables):
    out = os.path.join(scratch, "report")
    top = corpus.corpus_report(spark, small_tables, out_path=out).collect()
    lines = spark.read.text(f"{out}/report").collect()
    text = [r.value for r in lines]
    assert len(text) == len(top) + 5
    assert text[0] == f"{top[0].address}={top[0].score:.1f}"
    assert text[len(top)].startswith("average word length: ")
    assert text[len(top) + 1].startswith("messages scanned: ")
    for part in ("top_recipients", "corpus_word_length", "run_summary"):
        assert spark.read.parquet(f"{out}/{part}").count() >= 1


def test_path_version_merges(spark, scratch, small_tables):
    from mailstats.sources.files import path_versions

    files = spark.read.parquet(f"{small_tables}/message_files.parquet")
    target = os.path.join(scratch, "versions")
    source = path_versions(files)
    first = sorted(map(tuple, corpus.merge_into_target(spark, target, source).collect()))
    again = sorted(map(tuple, corpus.merge_into_target(spark, target, source).collect()))
    assert first == again
    one = files.orderBy("path").limit(1)
    newer = path_versions(one.select(
        (F.col("file_id") + 10 ** 9).alias("file_id"), "path",
        (F.col("modified") + F.expr("INTERVAL 1 DAY")).alias("modified"), "length", "content"))
    older = path_versions(one.select(
        (F.col("file_id") + 2 * 10 ** 9).alias("file_id"), "path",
        (F.col("modified") - F.expr("INTERVAL 1 DAY")).alias("modified"), "length", "content"))
    corpus.merge_into_target(spark, target, newer)
    merged = corpus.merge_into_target(spark, target, older)
    path = one.first().path
    row = merged.where(F.col("path") == path).first()
    assert row.file_id == one.first().file_id + 10 ** 9
    assert merged.count() == len(first)


def test_written_tables_keep_numeric_names_and_may_be_empty(spark, scratch):
    from mailstats.plans import archives, corpus

    when = dt.datetime(2001, 1, 1)
    files = [(1, "2001/a.txt", when, 2, b"hi"), (2, "007/b.txt", when, 2, b"ho"), (3, "root.txt", when, 2, b"hu")]
    schema = "file_id bigint, path string, modified timestamp, length bigint, content binary"
    spark.createDataFrame(files, schema).write.parquet(f"{scratch}/some/message_files.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/message_files.parquet")
    spark.createDataFrame([], schema.replace("file_id", "archive_id")).write.parquet(f"{scratch}/none/mail_archives.parquet")
    built = corpus.build_messages(spark, f"{scratch}/some", f"{scratch}/out")
    assert sorted((r.mailbox, r.text) for r in built.collect()) == [("", "hu"), ("007", "ho"), ("2001", "hi")]
    assert corpus.build_messages(spark, f"{scratch}/none", f"{scratch}/out2").count() == 0
    assert archives.unpack_archives(spark, f"{scratch}/none", f"{scratch}/out3").count() == 0
    named = corpus.scan_paths(spark, f"{scratch}/some", ["007/", "root.txt", "x/"])
    assert sorted(r.path for r in named.collect()) == ["007/b.txt", "root.txt"]
