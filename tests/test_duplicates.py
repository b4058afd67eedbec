"""The bound that keeps unlike messages from being compared."""

import random

from mailstats.operators import duplicates as D


def test_only_sets_that_may_be_similar_meet(spark):
    # Made-up word sets that share from none to all of their words.
    rnd = random.Random(4)
    sets = {}
    for k in range(60):
        own = [f"w{k // 6}x{n}" for n in range(rnd.choice([5, 40, 150]))]
        sets[k] = sorted({w if rnd.random() > (k % 6) / 10 else f"{w}y{k}" for w in own})
    frame = spark.createDataFrame(list(sets.items()), "set_key long, tokens array<string>")
    rows = D.minhash_buckets(frame, 1, 1, D.token_bits()).drop("band", "bucket")
    a, b = rows.alias("a"), rows.alias("b")
    met = {(r[0], r[1]) for r in a.join(b, D.may_be_similar("a", "b", 0.8)).select("a.set_key", "b.set_key").collect()}
    jaccard = {(i, j): len({*x} & {*y}) / len({*x} | {*y}) for i, x in sets.items() for j, y in sets.items()}
    assert {pair for pair, alike in jaccard.items() if alike >= 0.8} <= met
    assert not [pair for pair in met if jaccard[pair] < 0.5]
