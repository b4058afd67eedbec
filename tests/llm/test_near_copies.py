"""Groups of near copies against all pairs of sets."""

import random

import numpy as np

from mailstats.llm import near_copies as N


def brute(rows):
    """Every two shingle sets compared; components by repeated merging."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {}
    for (i, _), p in zip(rows, part):
        least[p] = min(least.get(p, i), i)
    return sorted((i, len(s), least[p]) for (i, _), s, p in zip(rows, sets, part))


def made_up_rows(seed, n=250):
    """Texts with edits at rates that put similarities around the threshold."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    line = " ".join(rnd.choices(vocabulary, k=15))
    bases = [rnd.choices(vocabulary, k=rnd.choice([1, 3, 5, 40, 90, 200])) for _ in range(12)]
    rows = []
    for i in range(n):
        words = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 1, 1, 2, 3, 8])):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        if rnd.random() < 0.3:
            words = line.split() + words
        rows.append((i, rnd.choice([" ", "  \n"]).join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, rows[5][1].upper()), (n + 4, "one"), (n + 5, "One")]


def test_same_as_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
        assert sorted(map(tuple, N.near_copy_components(docs).collect())) == brute(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 7)
    rows = made_up_rows(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, N.near_copy_components(docs).collect())) == brute(rows)


def test_tree_finds_all_links():
    rnd = random.Random(5)
    for _ in range(300):
        tree, sets = N.Tree(60), []
        for k in range(rnd.randint(2, 25)):
            new = sorted(rnd.sample(range(14), rnd.randint(1, 12)))
            tree.add(np.array(new, np.uint64))
            sets.append(set(new))
        part = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 60 * len(a | sets[j]):
                    old, new = part[i], part[j]
                    part = [new if p == old else p for p in part]
        same = lambda f: {(i, j) for i in range(len(sets)) for j in range(i) if f(i) == f(j)}
        assert same(tree.find) == same(lambda i: part[i])


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(3, text, "a"), (2, text + " more", "b"), (9, text, "c"), (4, None, "d"), (5, None, "e"), (None, text, "f"),
         (6, "another text", "g")], "doc_id long, text string, name string")
    assert sorted(r.name for r in N.one_of_each(docs).collect()) == ["b", "d", "e", "f", "g"]


def test_empty_table(spark):
    assert N.near_copy_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
