"""Collocations against plain counting."""

import collections
import random
import re

import pyarrow as pa

from mailstats.llm import phrases as P


def plain(rows, max_words, min_count, k):
    totals, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= min_count and len(p) > 1}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, cut = min((1000 * a * totals[lang] // (of[p[:i]] * of[p[i:]]), i) for i in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found)


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["New", "york", "the", "é", "of", "a\x1cb", "Tea", " ", "x" * 300, "and"]
    ends = [" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(40))))
            for _ in range(n)]


def test_collocations_match_plain_counting(spark):
    rows = made_up_texts(300, 1) + [("en", None), (None, ""), ("en", "tea " * 20_000), ("de", "one two")]
    docs = spark.createDataFrame([(k, t, g, 1) for k, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    got = P.collocations(docs, 4, 5, 40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 5, 40)
    assert P.collocations(docs.limit(0), 4, 5, 40).collect() == []


def test_full_tries_lose_nothing(monkeypatch):
    def counts():
        total = collections.Counter()
        for batch in P.counted(2, None, None)(iter([table] * 3)):
            for row in batch.to_pylist():
                total[row["lang"], row["head"], row["tail"]] += row["n"]
        return total

    rows = made_up_texts(400, 2)
    table = pa.record_batch({"lang": [g or "und" for g, _ in rows], "text": [t.encode() for _, t in rows]})
    whole = counts()
    # Tables burst, the trie sheds subtrees, and words are forgotten.
    for name, value in (("BURST", 3), ("TRIE_PHRASES", 10), ("KNOWN_WORDS", 12)):
        monkeypatch.setattr(P, name, value)
    assert counts() == whole


def test_rare_pairs_of_frequent_words_stay_in_their_task(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(200)]
    rows = [("en", " ".join(rng.choices(words, k=99)) + ". new york") for _ in range(100)]
    texts = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "cast(text as binary) as text")
    likely = spark.sparkContext.broadcast(P.hash_filter(P.likely_hashes(texts.repartition(3), 20), "key"))
    table = pa.record_batch({"lang": [g for g, _ in rows], "text": [t.encode() for _, t in rows]})
    sent = {row["head"]: row["n"] for batch in P.counted(2, likely, None)(iter([table])) for row in batch.to_pylist()}
    assert sent[b"new york"] == sent[b"new"] == 100 and sent[b""] == 100 * 101
    assert {w.encode() for w in words} < set(sent) and sum(b" " in head for head in sent) < 10


def test_scores_beyond_64_bits(spark):
    score = spark.sql("select (1000 * cast(4000000000000 as decimal(19,0)) * cast(9000000000000 as decimal(19,0))) div "
                      "(cast(5000000000000 as decimal(19,0)) * cast(7000000000000 as decimal(19,0))) as s").first()[0]
    assert score == 1000 * 4 * 9 // 35
