"""Ranked search against plain scoring of all pairs."""

import collections
import math
import random
import re

import numpy as np

from mailstats.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def bag(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain(docs, queries, k):
    bags = [(i, bag(t)) for i, t in docs]
    n_docs, n_terms = sum(map(bool, (b for _, b in bags))), sum(b.total() for _, b in bags)
    holding = collections.Counter(t for _, b in bags for t in b)
    found = []
    for item, text in queries:
        scores = []
        for doc, b in bags:
            if b and doc is not None:
                m = 75 + 25 * b.total() * n_docs // n_terms
                scores.append((-sum(c * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                                    * (10 ** 9 * b[t] // (1000 * b[t] + 12 * m)) for t, c in bag(text).items() if b[t]), doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found, key=str)


def test_search_matches_plain_scoring(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Rare", "tea", "the", "l'été", "2024", "__", "x_y", "of", "and", "Boat"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    # Copies tie; their ids decide.
    docs = [(k, text(rng.randrange(12))) for k in range(60)] + [(100 + k, "tea boat") for k in range(30)] + [
        (200, None), (201, ""), (None, "tea tea"), (202, "tea " * 50_000), (203, "?!")]
    queries = [(k, text(rng.randrange(1, 9))) for k in range(8)] + [(90, None), (91, "absent"), (92, "tea " * 3000 + "boat")]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = S.search(table, items, 5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, queries, 5)
    monkeypatch.setattr(S, "PASS_BYTES", 6000)
    assert sorted(map(tuple, S.search(table, items, 5).collect()), key=str) == plain(docs, queries, 5)
    assert S.search(table, items.limit(0)).collect() == [] and S.search(table.limit(0), items).collect() == []


def test_tiles_don_t_change_results(monkeypatch):
    rng = np.random.default_rng(5)
    vocabulary = {b"w%d" % k: k for k in range(40)}
    docs = S.Texts([" ".join(f"W{k}" for k in rng.integers(0, 50, n)) for n in rng.integers(0, 30, 200)], vocabulary)
    gains = S.impacts(docs.counts, np.full(len(docs.counts), 100))
    query, term = np.divmod(np.unique(rng.integers(0, 12 * 40, 150)), 40)
    weights = rng.integers(1, 10_000_000_000, len(query))
    exact = np.zeros((12, 200), object)
    for q, t, w in zip(query.tolist(), term.tolist(), weights.tolist()):
        for at in np.flatnonzero(docs.term == t).tolist():
            exact[q, docs.text[at]] += w * int(gains[at])
    monkeypatch.setattr(S, "TERM_TILE", 7)
    scores = S.QueryTile(0, query, term, weights).scores(docs, gains)
    assert (scores == exact[:len(scores)]).all()

    scores = scores // 10 ** 15
    whole, parts = S.Best(len(scores), 6), S.Best(len(scores), 6)
    ids = rng.permutation(200)
    whole.add(scores, ids)
    for at in range(0, 200, 9):
        parts.add(scores[:, at:at + 9], ids[at:at + 9])
    for a, b in ((whole.query, parts.query), (whole.doc, parts.doc), (whole.score, parts.score)):
        assert (a == b).all()
