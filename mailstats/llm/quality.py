"""A quality classifier without hand-made labels.

Several simple rules vote on each document: good, bad or no opinion.  They
overlap and err, so expectation-maximisation estimates how reliable each one
is from how they agree over the whole corpus, and turns every pattern of votes
into the probability that a document is good.  Those probabilities train a
linear model over hashed words and word shapes, which then judges all
documents, also those on which the rules have no opinion.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.llm.texts import per_text, unused_name, with_results
from mailstats.llm.windows import Words
from mailstats.session import ship_package

GOOD, BAD, NONE = 1, 0, -1
#: First guess of how often a rule votes good on bad and on good documents.
PASS_BAD, PASS_GOOD = 0.7, 0.99

#: Hashed features, and the documents that the linear model is fitted on.
FEATURES, SAMPLE = 1 << 16, 4000
EPOCHS, RATE, BATCH = 12, 0.5, 100

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
SPACES, ENDS = b" \t\n\r\x0b\x0c", b".!?"
SYMBOLS, BARS = b"#*$%&<>=@^~\\{}[]", b"|\t"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
OTHER_LETTERS = bytes(range(128, 256))
#: Letters of other scripts count as lower case.
SHAPES = bytes(65 if b in UPPER else 97 if b in LOWER or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def between(value: float, good: tuple[float, float], bad: tuple[float, float]) -> int:
    """Good inside one range, bad outside the other, else no opinion."""
    return GOOD if good[0] <= value <= good[1] else BAD if not bad[0] <= value <= bad[1] else NONE


def votes(text: str | None) -> list[int]:
    """The opinion of each rule on one text; none on a text without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [NONE] * len(RULES)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    n, upper = len(words), count(UPPER)
    letters = upper + count(LOWER) + count(OTHER_LETTERS)
    solid = len(data) - count(SPACES)
    triples = len(set(zip(words, words[1:], words[2:]))) / (n - 2) if n > 2 else 1.0
    measures = {"symbols": count(SYMBOLS) / n, "capitals": upper / max(letters, 1), "letters": letters / solid,
                "new_triples": triples, "word_bytes": solid / n, "sentence_ends": count(ENDS) / (n + 5),
                "bars": count(BARS) / n, "lone_marks": sum(not w.strip(MARKS) for w in words) / n,
                "echoes": sum(map(eq, words, words[1:])) / n}
    return [between(measures[name], good, bad) for name, (good, bad) in RULES.items()]


#: What each rule measures, per word or as a share: the range of good
#: documents, and the wider one outside which they are bad.
RULES = {
    "symbols": ((0, 0.05), (0, 0.3)),
    "capitals": ((0, 0.15), (0, 0.5)),
    "letters": ((0.9, 1), (0.75, 1)),
    "new_triples": ((0.8, 1), (0.5, 1)),
    "word_bytes": ((3.5, 9), (2, 20)),
    "sentence_ends": ((0.02, 0.35), (0.003, 0.7)),
    "bars": ((0, 0.02), (0, 0.2)),
    "lone_marks": ((0, 0.05), (0, 0.25)),
    "echoes": ((0, 0.05), (0, 0.25)),
}


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over distinct vote ``patterns`` and their
    document ``counts``.  Gives each rule's probability of voting good on good
    and on bad documents, given that it votes, and the share of good ones.

    Bad documents are bad in different ways, so it starts from rules that let
    most of them pass but hardly ever object to a good one.  One added document
    of each kind keeps rules that rarely vote from extremes."""
    rates, share = np.tile([[PASS_BAD], [PASS_GOOD]], (1, patterns.shape[1])), 0.8
    for _ in range(rounds):
        good = posteriors(patterns, rates, share)
        new = []
        for start, weight in ((PASS_BAD, counts * (1 - good)), (PASS_GOOD, counts * good)):
            said = (weight[:, None] * (patterns == GOOD)).sum(axis=0) + start
            voted = (weight[:, None] * (patterns != NONE)).sum(axis=0) + 1
            new.append(said / voted)
        before, rates, share = rates, np.array(new), float((counts @ good + 1) / (counts.sum() + 2))
        if np.abs(before - rates).max() < 1e-6:
            break
    return rates, share


def posteriors(patterns: np.ndarray, rates: np.ndarray, share: float) -> np.ndarray:
    """The probability of a good document for each pattern of votes."""
    logs = []
    for prior, rate in ((1 - share, rates[0]), (share, rates[1])):
        said = np.where(patterns == GOOD, np.log(rate), np.log1p(-rate))
        logs.append(np.log(prior) + np.where(patterns == NONE, 0, said).sum(axis=1))
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def features(texts: list[str | None]) -> list[np.ndarray]:
    """The hashed features of each text, as positions that may repeat: half of
    them for its words, half for the shapes of its words, where capitals,
    small letters and digits count alike."""
    data = [(text or "").encode("utf-8", "replace") for text in texts]
    half = np.uint64(FEATURES // 2 - 1)
    words = Words([d.split() for d in data])
    shapes = Words([d.translate(SHAPES).split() for d in data])
    # A word that repeats the one before has a feature of its own.
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    own, shaped = (words.hashes & half).astype(np.int32), (shapes.hashes & half).astype(np.int32)
    own[again] = shaped[again] = 0
    shaped += FEATURES // 2
    edges = words.edges.tolist()
    return [np.concatenate([own[a:b], shaped[a:b]]) for a, b in zip(edges, edges[1:])]


def fit_scorer(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model over the mean of each text's features; the
    last weight is the intercept.  Steps adapt to how often a feature occurs."""
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // BATCH)):
            slope = np.zeros(FEATURES + 1)
            for k in part.tolist():
                at = rows[k]
                error = chance(weights[at].mean() * 2 + weights[-1]) - labels[k]
                np.add.at(slope, at, error * 2 / len(at))
                slope[-1] += error
            slope /= len(part)
            seen += slope * slope
            weights -= RATE * slope / np.sqrt(seen)
    return weights


def chance(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -500, 500))))


def fit(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """The linear model for a corpus.  The rules' reliabilities come from all
    documents; the model itself is fitted on about ``sample`` of them, chosen
    by a hash of the text."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    vote = per_text(lambda: lambda part: ((votes(t),) for t in part), {"votes": "array<int>"}, F.col("text"))
    found = texts.select(vote["votes"].alias("votes")).groupBy("votes").count().collect()
    found = [r for r in found if any(v != NONE for v in r["votes"])]
    if not found:
        return np.zeros(FEATURES + 1)
    patterns, counts = np.array([r["votes"] for r in found]), np.array([r["count"] for r in found], float)
    rates, share = reliabilities(patterns, counts)

    part = min(1.0, sample / counts.sum())
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000)

    def examples():
        return lambda part: ((votes(t), f.astype(np.int32).tobytes()) for t, f in zip(part, features(part)))

    rows = chosen.select(per_text(examples, {"votes": "array<int>", "features": "binary"}, F.col("text")).alias("r")) \
        .select("r.*").where(F.length("features") > 0).collect()
    if not rows:
        return np.zeros(FEATURES + 1)
    rows.sort(key=lambda r: bytes(r["features"]))
    labels = posteriors(np.array([r["votes"] for r in rows]), rates, share)
    return fit_scorer([np.frombuffer(r["features"], np.int32) for r in rows], labels)


def scorer(weights):
    """Starts the scoring of lists of texts with broadcast weights."""

    def start():
        known = weights.value
        return lambda texts: [(score, score >= 0.5) for score in (
            chance(known[at].mean() * 2 + known[-1]) if len(at) else 0.0 for at in features(texts))]

    return start


SCORED = {"score": "double", "kept": "boolean"}


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the probability that it is good (``score``) and whether
    it is ``kept``.  Null, empty and blank texts score 0 and are not kept."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, text_col))
    return with_results(docs, scorer(weights), SCORED, id_col, text_col)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, text_col))
    judged = unused_name(docs, "judged")
    return docs.withColumn(judged, per_text(scorer(weights), SCORED, F.col(text_col))).where(
        F.col(f"{judged}.kept")).select(*docs.columns)
