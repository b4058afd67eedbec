"""Language identification by word frequencies with a character back-off.

A word known from training scores its logarithmic frequency in each language.
An unseen word falls back to character n-grams, the longest known ones first.
A text gets the language with the highest total.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailstats.llm.texts import slices, with_results
from mailstats.session import materialize, ship_package

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

#: The model is fitted on about so many training texts of each language, and
#: keeps so many of their most frequent words.
TEXTS_PER_LANGUAGE, WORDS_PER_LANGUAGE = 4000, 50_000
LONGEST_GRAM = 5
#: Unseen words remembered by a task.
MEMO_WORDS = 300_000

FIELDS = {"lang_pred": "string", "score": "double"}


def grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def word_counts(batches):
    """Arrow batches of (lang, text) to partial counts of (lang, word)."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        langs, at = batch.column(0).to_pylist(), 0
        for part in slices(batch.column(1)):
            for text in part:
                counts.setdefault(langs[at], Counter()).update(WORD.findall(text.lower()))
                at += 1
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
            names=["lang", "word", "n"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE, words_per_language: int = WORDS_PER_LANGUAGE) -> dict:
    """Word counts by language from a sample of the labelled texts, chosen by
    a hash of the text.  Rows without text or language are left out."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    # Written once, as each language takes its own words from it.
    counts = materialize(chosen.mapInArrow(word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")))
    model = {lang: {} for lang in sorted(totals)}
    for lang in model:
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(words_per_language)
        model[lang] = {r["word"]: r["n"] for r in top.select("word", "n").collect()}
    return model


class Scorer:
    """Scores texts with the counts of :func:`fit`."""

    def __init__(self, model: dict[str, dict[str, int]]):
        self.langs, n = list(model), len(model)
        self.rows: list[list[float]] = []
        self.word: dict[str, int] = {}
        counts: dict[str, list[float]] = {}
        found: list[dict[str, list[float]]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for k, words in enumerate(model.values()):
            for word, times in words.items():
                counts.setdefault(word, [0.0] * n)[k] += times
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        found[size].setdefault(gram, [0.0] * n)[k] += times
        for word, scores in zip(counts, self.logs(counts)):
            self.word[word] = len(self.rows)
            self.rows.append(scores)
        self.grams = [dict(zip(by, self.logs(by))) for by in found]
        self.known = len(self.rows)
        self.table = np.array(self.rows or [[0.0] * n])

    def logs(self, counts: dict[str, list[float]]) -> list[list[float]]:
        """Smoothed log frequencies, relative to the mean over languages."""
        if not counts:
            return []
        table = np.array(list(counts.values()))
        logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
        return (logs - logs.mean(axis=1, keepdims=True)).tolist()

    def unseen(self, word: str) -> list[float]:
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [s for gram in grams(word, size) if (s := self.grams[size].get(gram))]:
                return [sum(column) / len(known) for column in zip(*known)]
        return [0.0] * len(self.langs)

    def score(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        # Fractions and superscript numbers count as word characters, but aren't letters.
        if not self.langs or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if len(self.rows) - self.known > MEMO_WORDS:
            self.word = {w: i for w, i in self.word.items() if i < self.known}
            del self.rows[self.known:]
            self.table = np.array(self.rows)
        if new := set(words).difference(self.word):
            for word in new:
                self.word[word] = len(self.rows)
                self.rows.append(self.unseen(word))
            if len(self.rows) > len(self.table):
                grown = np.zeros((2 * len(self.rows), len(self.langs)))
                grown[:len(self.table)] = self.table
                self.table = grown
            self.table[len(self.rows) - len(new):len(self.rows)] = self.rows[-len(new):]
        total = self.table[np.fromiter(map(self.word.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.langs[best], 1 / float(np.exp(np.maximum(total - total[best], -700)).sum())


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """Per document: the most probable language and its probability, 0 to 1.

    Texts that are null or without a letter give ``und`` and 0, as do all
    texts when there was nothing to learn from.  Of equally probable
    languages the first by name wins."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scorer = Scorer(shared.value)
        return lambda texts: map(scorer.score, texts)

    return with_results(docs, start, FIELDS, id_col, text_col, keep)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fifth of the ids that is never learned
    from; false without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def identify_held_out(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """:func:`identify` for all documents, with a model that was fitted on
    those with an id outside the held-out fold, and the ``held_out`` flag."""
    learned = docs.where(F.crc32(F.col(id_col).cast("string")) % 5 != 0)
    found = identify(docs, fit(learned, text_col, lang_col), id_col, text_col, {"held_out": held_out(id_col)})
    return found
