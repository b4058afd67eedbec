"""Repeated passages against a brute-force search over all windows."""

import hashlib
import random

from pyspark.sql import functions as F

from mailstats.llm import repeats


def brute(rows, window):
    """Windows of every document, looked up in all documents with a smaller id."""
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            seq = words[at:at + window]
            if i is not None and any(
                    j is not None and j < i and any(other[k:k + window] == seq for k in range(len(other) - window + 1))
                    for j, other in texts):
                gone.update(range(at, at + window))
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((i, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts that share passages: copies, a common line, runs of one word."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefghijklmnopqrstuvwxyz") + rnd.choice("éxyz ") .strip()
    passages = [[word() for _ in range(rnd.choice([3, 9, 14, 30]))] for _ in range(5)]
    rows = []
    for i in range(90):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else [word() for _ in range(rnd.randint(0, 12))]
                 for _ in range(rnd.randint(0, 5))]
        rows.append((i, rnd.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(200, rows[3][1]), (200, rows[3][1]), (201, None), (202, ""), (None, rows[3][1]), (None, None),
             (203, "z " * 60), (204, "z " * 40), (7, "z " * 30)]
    return rows


def test_same_as_brute_force(spark):
    for seed, window, group in ((1, 8, 3), (2, 5, 5), (3, 12, 4)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = repeats.repeats_removed(docs, window=window, group=group).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, window)


def test_hot_minimisers_are_divided_and_then_travel_as_single_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 0)
    rows = made_up_rows(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for counted in ((1, 1 << 40), (1, 1)):
        monkeypatch.setattr(repeats, "COUNTED", counted)
        got = repeats.repeats_removed(docs, window=8, group=3).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, 8)


def test_near_copies_send_few_words(spark):
    """Groups of made-up near copies: five of 300 words differ."""
    sent = []
    words = F.size(F.split(F.decode("packed", "utf-8"), " "))
    for copies in (30, 1000):
        rnd = random.Random(copies)
        base = [f"w{rnd.randrange(10**6)}" for _ in range(300)]
        rows = []
        for i in range(copies):
            text = list(base)
            for at in rnd.sample(range(300), 5):
                text[at] = f"x{rnd.randrange(10**9)}"
            rows.append((i, " ".join(text)))
        texts = spark.createDataFrame(rows, "doc long, text string").repartition(4)
        levels = spark.sparkContext.broadcast(repeats.hot_levels(texts, 50, 16))
        strings = texts.mapInArrow(repeats.strings_of(50, levels, True), "key long, digest long, doc long, packed binary")
        sent.append(strings.select("key", "digest", "packed").distinct().agg(F.sum(words)).first()[0] / (300 * copies))
    assert max(sent) < 4, sent


def test_removal_keeps_columns_and_unaffected_texts(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, f"first {passage} end", 5), (2, f"a\n{passage}\nb  c", 6), (3, passage, 7), (4, None, 8), (5, "", 9)],
        "doc_id long, text string, _spans int")
    got = {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert got == {1: (f"first {passage} end", 5), 2: ("a\n\nb  c", 6), 4: (None, 8), 5: ("", 9)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeats_removed(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
