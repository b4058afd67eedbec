"""The full-text index, groups of near copies, and archive checks."""

import collections
import io
import random
import zipfile

import pytest

import model as M
from mailstats.operators import search as S
from mailstats.operators.copy_groups import near_copy_groups
from mailstats.plans import review, search
from mailstats.plans.tables import messages
from mailstats.sources import archives as A


def test_phrases_are_found_where_they_stand(spark, small_tables):
    index = search.search_index(spark, small_tables)
    msgs = {m["msg_id"]: [t.lower() for t in M.tokens(M.body(m["text"]))] for m in M.messages(M.read(small_tables, "message_files"))}
    some = next(t for t in msgs.values() if len(t) > 30)
    for words in (some[10:12], some[11:15], ["the"], ["the", "the"], ["no", "such", "phrase"], []):
        expected = {}
        for msg_id, tokens in msgs.items():
            at = [k for k in range(len(tokens)) if words and tokens[k:k + len(words)] == words]
            if at:
                expected[msg_id] = at
        got = S.messages_with_phrase(index, " - ".join(words).upper()).collect()
        assert {r.msg_id: r.positions for r in got} == expected


def test_lookup_skips_files_without_the_word(spark, small_tables, scratch):
    # So small an index would otherwise fill a single file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = S.write_index(S.search_index(messages(spark, small_tables)), f"{scratch}/index")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = index.selectExpr("input_file_name() as f", "word").groupBy("f").agg({"word": "min"}).collect()
    assert len(files) > 1
    # Ranges of words don't overlap, so one word is in one file, or in neighbours.
    assert index.where("word = 'meeting'").selectExpr("input_file_name()").distinct().count() <= 2
    plan = index.where("word = 'the'")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,the)]" in plan


def test_odd_bodies(spark):
    rows = [(1, ""), (2, "?!.. 12"), (3, "> Gas gas"), (4, "a" * 50_000 + " gas" * 10_000)]
    got = S.search_index(spark.createDataFrame(rows, "msg_id long, text string"))
    found = {(r.word[:5], r.msg_id): (r.n, r.positions[:3]) for r in got.collect()}
    assert found == {("?", 2): (1, [0]), ("gas", 3): (2, [1, 2]), ("aaaaa", 4): (1, [0]), ("gas", 4): (10_000, [1, 2, 3])}
    assert S.search_index(spark.createDataFrame([], "msg_id long, text string")).collect() == []


def similar(a, b):
    return len(a & b) / len(a | b)


def test_near_copy_groups(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.sample(words, 60)
        for _ in range(25):
            variant = list(base)
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(variant))
    texts += [texts[0].upper()] * 40 + ["Thanks a lot"] * 3 + ["thanks a lot", "", "", "lot a thanks"]
    got = near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")).collect()
    group = {r.msg_id: r.group_id for r in got}
    sizes = collections.Counter(group.values())
    assert sorted(group) == list(range(len(texts))) and all(r.group_size == sizes[r.group_id] for r in got)
    sets = [frozenset(t.lower().split()) for t in texts]
    close = [(a, b) for a in range(300) for b in range(a) if similar(sets[a], sets[b]) >= 0.9]
    assert sum(group[a] == group[b] for a, b in close) >= 0.95 * len(close) > 0
    # Short texts group only if they are equal.
    assert [group[k] for k in range(340, 347)] == [340, 340, 340, 343, 344, 344, 346]
    for first in sizes:
        left, reached = {k for k in group if group[k] == first}, {first}
        left -= reached
        while step := {k for k in left if any(texts[k] == texts[r] or similar(sets[k], sets[r]) >= 0.7 for r in reached)}:
            reached, left = step, left - step
        assert not left


def test_corpus_with_one_message_per_group(spark, small_tables, scratch):
    groups = review.near_copy_groups(spark, small_tables, f"{scratch}/groups")
    kept = spark.read.parquet(f"{scratch}/groups/messages")
    assert {r.msg_id for r in kept.collect()} == {r.group_id for r in groups.collect()}


@pytest.fixture()
def archive():
    # A made-up export: a repeated name, and a member that is damaged below.
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        for name, content in (("t/a.txt", b"old"), ("t/b.xls", b"sheet"), ("t/c.txt", b"to be damaged"), ("t/d.txt", b"d"), ("e", b"")):
            zf.writestr(name, content)
        with pytest.warns(UserWarning):
            zf.writestr("t/a.txt", b"new")
    return data.getvalue().replace(b"to be damaged", b"TO BE damaged")


def test_verify_unpacked(spark, archive):
    archives = spark.createDataFrame(
        [(1, "batch/m_xml.zip", bytearray(archive)), (2, "n_xml.zip", bytearray(b"no zip")), (3, "o_pst.zip", bytearray(archive))],
        "archive_id long, path string, content binary")
    files = [(10, 1, "m_xml/t/a.txt", 1, b"new"), (11, 1, "m_xml/t/b.xls", 1, b"sheet"), (12, 1, "m_xml/t/b.xls", 2, b"other"),
             (13, 1, "m_xml/t/c.txt", 1, b"to be damaged"), (14, 1, "m_xml/z.txt", 1, b""), (15, 2, "n_xml/a", 1, b""),
             (16, None, "m_xml/t/d.txt", 1, b"d"), (17, 9, "q/a", 1, b"")]
    table = spark.createDataFrame([(i, a, p, m, bytearray(c)) for i, a, p, m, c in files],
                                  "file_id long, archive_id long, path string, modified long, content binary")
    got = {(r.archive_id, r.path): (r.status, r.file_id) for r in A.verify_unpacked(archives, table).collect()}
    assert got == {
        (1, "m_xml/t/a.txt"): ("same", 10), (1, "m_xml/t/b.xls"): ("changed", 12), (1, "m_xml/t/c.txt"): ("damaged", 13),
        (1, "m_xml/t/d.txt"): ("missing", None), (1, "m_xml/e"): ("missing", None), (1, "m_xml/z.txt"): ("extra", 14),
        (2, "n_xml/a"): ("extra", 15), (9, "q/a"): ("extra", 17)}
