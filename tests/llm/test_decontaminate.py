"""Benchmark passages against a search for every window."""

import hashlib
import random
import re

from mailstats.llm import decontaminate as D


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window):
    out = []
    for i, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            size = min(window, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else ()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(item)
        listed = ",".join(sorted(str(x) for x in ids if x is not None))
        out.append((i, len(words), len(hit), len(ids - {None}), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    return sorted(out)


def made_up_tables(seed):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["Ab", "c", "dé", "E9", "f", "g", "h"])
    join = lambda words: "".join(w + rnd.choice([" ", ", ", "\n", "_"]) for w in words)
    items = [(k, join(word() for _ in range(rnd.choice([0, 2, 5, 20])))) for k in range(12)] + [(3, None), (None, "zz top")]
    docs = [(i, join([word() for _ in range(rnd.randint(0, 30))]) + rnd.choice([x for _, x in items if x is not None]))
            for i in range(80)]
    return docs + [(90, None), (91, ""), (92, "... !"), (93, "a ZZ Top b")], items


def test_same_as_brute_force(spark, monkeypatch):
    for seed, size in ((1, D.AUTOMATON_WORDS), (2, 30)):
        # The small size matches the items in several passes.
        monkeypatch.setattr(D, "AUTOMATON_WORDS", size)
        docs, items = made_up_tables(seed)
        got = D.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"), window=4)
        assert sorted(tuple(r)[:6] for r in got.collect()) == brute(docs, items, 4)


def test_removal(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id int, text string")
    rest = "many other words stand before and after the passage so that it is only a small part of all, "
    docs = spark.createDataFrame(
        [(1, rest + "One, two three four five six seven eight nine TEN. " + rest, 1), (2, rest, 2), (3, None, 3), (4, "", 4),
         (5, "one two three four five six seven eight nine ten", 5)], "doc_id long, text string, items int")
    got = {r.doc_id: (r.text, r["items"]) for r in D.remove_passages(docs, items).collect()}
    assert got == {1: (f"{rest}. {rest}", 1), 2: (rest, 2), 3: (None, 3), 4: ("", 4)}


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in D.contamination(docs, items).collect()] == [(1, 2, 0, 0)]
    assert D.contamination(docs.where("false"), items).count() == 0
