"""Directory trees and archive folders read as the file and archive tables."""

import os

import pyarrow.parquet as pq

import model as M
from mailstats.plans import archives, corpus
from mailstats.sources import archives as A
from mailstats.sources import directory as D


def write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_tree_rules(spark, scratch):
    root = os.path.join(scratch, "corpus")
    # Made-up files: mixed line ends, nesting, rejected extensions, the size
    # limit on both sides, an invalid byte and spaces in names, a root file,
    # an empty file and hidden or scratch names.
    write(root, "a/1.txt", b"To: a@x.com\r\nCC: b@x.com\rX-ZLID: 1\n\nhello")
    write(root, "a/d/2.eml", b"nested")
    write(root, "a/3.TXT", b"upper")
    write(root, "a/4.xls", b"sheet")
    write(root, "a/cap.txt", b"x" * 100000)
    write(root, "a/over.txt", b"x" * 100001)
    write(root, "b c/7 x.txt", b"caf\xe9")
    write(root, "top.txt", b"root file")
    write(root, "a/empty.txt", b"")
    write(root, "a/_5.txt", b"scratch")
    write(root, "a/.6.txt", b"hidden")
    write(root, "_u/9.txt", b"scratch folder")
    got = {r.path: (r.mailbox, r.text) for r in D.scan_messages(spark, root).collect()}
    assert got == {
        "a/1.txt": ("a", "To: a@x.com\nCC: b@x.com\nX-ZLID: 1\n\nhello"),
        "a/d/2.eml": ("a", "nested"),
        "a/cap.txt": ("a", "x" * 100000),
        "b c/7 x.txt": ("b c", "caf�"),
        "top.txt": ("", "root file"),
    }
    named = {r.path for r in D.scan_named(spark, root, ["a/d/", "a/3.TXT", "top.txt"]).collect()}
    assert named == {"a/d/2.eml", "a/3.TXT", "top.txt"}


def test_many_small_files_share_tasks(spark, scratch):
    root = os.path.join(scratch, "corpus")
    for k in range(40):
        write(root, f"a/{k}.txt", b"text")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", D.NO_LOCATIONS)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        assert D.scan_files(spark, root).rdd.getNumPartitions() == 40
        found = D.scan_messages(spark, root)
        assert found.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism and found.count() == 40
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before["spark.sql.files.maxPartitionBytes"])
    assert spark.conf.get(D.NO_LOCATIONS) == before[D.NO_LOCATIONS]


def test_tree_matches_table(spark, scratch, small_tables):
    root = os.path.join(scratch, "corpus")
    files = M.read(small_tables, "message_files")
    for f in M.newest_per_path(files).values():
        write(root, f["path"], f["content"])
    got = sorted((r.path, r.mailbox, r.text) for r in D.scan_messages(spark, root).collect())
    want = sorted((m["path"], m["mailbox"], m["text"]) for m in M.messages(files))
    assert got == want


def test_archive_folder_matches_table(spark, scratch, small_tables):
    root = os.path.join(scratch, "exports")
    table = pq.read_table(f"{small_tables}/mail_archives.parquet").to_pylist()
    for a in table:
        write(root, a["path"], a["content"])
    from_dir = A.unpack_archives(A.open_archives(D.scan_archives(spark, root)))
    from_table = A.unpack_archives(A.open_archives(spark.read.parquet(f"{small_tables}/mail_archives.parquet")))
    assert sorted((r.folder, r.member, r.text) for r in from_dir.collect()) == \
        sorted((r.folder, r.member, r.text) for r in from_table.collect())


def sections(texts):
    """The report's rows by the plain model."""
    msgs = [{"msg_id": k, "text": text, "mailbox": ""} for k, text in enumerate(texts)]
    rows = [("top_recipients", p, a, s) for p, a, s in M.top(M.recipient_scores(msgs)[0], 100)]
    lengths = []
    for text in texts:
        tokens = M.tokens(M.body(text))
        lengths.append(sum(map(len, tokens)) / len(tokens) if tokens else 0.0)
    mean = round(sum(lengths) / len(lengths), 9) if lengths else None
    return [*rows, ("messages", 1, None, float(len(texts))), ("word_length", 1, None, mean)]


def rows_of(report):
    return [(r.section, r.position, r.name, r.value and round(r.value, 9)) for r in report.collect()]


def test_report_on_a_tree(spark, scratch, small_tables):
    root = os.path.join(scratch, "corpus")
    files = M.read(small_tables, "message_files")
    for f in M.newest_per_path(files).values():
        write(root, f["path"], f["content"])
    got = rows_of(corpus.directory_report(spark, root, os.path.join(scratch, "report")))
    assert sorted(got, key=str) == sorted(sections([m["text"] for m in M.messages(files)]), key=str)
    assert spark.read.text(os.path.join(scratch, "report", "report")).count() == 5 + sum(r[0] == "top_recipients" for r in got)


def test_report_on_a_tree_without_messages(spark, scratch):
    root = os.path.join(scratch, "corpus")
    write(root, "a/b.pdf", b"no message")
    assert sorted(rows_of(corpus.directory_report(spark, root))) == [("messages", 1, None, 0.0), ("word_length", 1, None, None)]


def test_report_on_archives(spark, scratch, small_tables):
    got = rows_of(archives.archive_report(spark, small_tables, os.path.join(scratch, "report")))
    texts = [r.text for r in archives.unpack_archives(spark, small_tables).collect()]
    assert sorted(got, key=str) == sorted(sections(texts), key=str)
    assert spark.read.parquet(os.path.join(scratch, "report", "unpacked", "unreadable")).columns == ["archive_id", "folder", "error"]
