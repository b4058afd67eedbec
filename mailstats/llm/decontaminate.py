"""Finding and removing benchmark passages in training texts.

The benchmark items, reduced to lower-case words, form one suffix automaton:
each of its states stands for word sequences that occur in the same places.
A document's words are streamed through it, which gives at every word the
longest sequence ending there that some item contains; where that is at least
a window long, the window's words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.llm.texts import per_text, unused_name
from mailstats.session import materialize, ship_package

WINDOW = 10
#: A document that consists of hits by more than this share is dropped whole.
MAX_COVERAGE = 0.5
#: Item words in one automaton (about 400 bytes each).  Larger benchmarks are
#: matched in several passes, so no automaton outgrows a task.
AUTOMATON_WORDS = 500_000

#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and not 123 <= b <= 127 else 32
               for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = {"n_words": "long", "spans": "array<int>", "items": "array<string>", "longest": "long"}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class Automaton:
    """A generalised suffix automaton over the words of (id, words) items."""

    PAIR_BITS = 22

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.own: dict[int, list[tuple[int, set]]] = {}
        self.pairs = np.zeros(1 << self.PAIR_BITS, bool)
        coded = []
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            coded.append((item, ids))
            state = 0
            for word in ids:
                state = self.extend(state, word)
            if len(ids) > 1:
                self.pairs[self.pair(np.array(ids))] = True
        self.shortest = min((min(window, len(ids)) for _, ids in coded if ids), default=0)
        for item, ids in coded:
            size = min(window, len(ids))
            for end, state, length in self.matches(ids):
                if size and length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    known = self.own.setdefault(state, [])
                    of_size = next((found for n, found in known if n == size), None)
                    if of_size is None:
                        known.append((size, of_size := set()))
                    of_size.add(item)

    def extend(self, last: int, word: int) -> int:
        """Adds ``word`` after the sequence that ends in state ``last``."""
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self.split(last, word, old)
        new = self.state(self.length[last] + 1, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self.split(last, word, old)
        return new

    def split(self, last: int, word: int, old: int) -> int:
        """Separates the shorter sequences of state ``old``, which now also
        end elsewhere."""
        part = self.state(self.length[last] + 1, dict(self.next[old]))
        self.link[part], self.link[old] = self.link[old], part
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def pair(self, ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 1_000_003 + ids[1:]) & (len(self.pairs) - 1)

    def matches(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its position, the state and the length of the
        longest item sequence that ends there."""
        state = length = 0
        for end, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield end, state, length

    def runs(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches that can hold a window: known words whose neighbours
        also follow each other in some item."""
        known = ids >= 0
        if self.shortest > 1:
            follows = known[:-1] & known[1:] & self.pairs[self.pair(ids)]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], follows, [False]]).astype(np.int8)))
            starts, ends = edges[::2], edges[1::2] + 1
        else:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Hit spans of ``words`` as (first, end) positions in order, the ids
        of the items whose windows occur, and the longest match."""
        spans, items, longest = [], set(), 0
        if not self.shortest or len(words) < self.shortest:
            return spans, items, longest
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        for start, stop in self.runs(ids):
            for end, state, length in self.matches(ids[start:stop].tolist()):
                if length < self.shortest:
                    continue
                size = 0
                while state:
                    for n, found in self.own.get(state, ()):
                        if n <= length:
                            size = max(size, n)
                            items |= found
                    state = self.link[state]
                if size:
                    longest = max(longest, length)
                    spans.append((start + end + 1 - size, start + end + 1))
        return merged(spans), items, longest


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and adjacent ones joined."""
    found: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def automata(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Automaton]:
    """Automata over all items, each of a bounded number of words.  The items
    come to the driver one partition at a time."""
    held, n = [], 0
    for row in items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).toLocalIterator():
        words = words_of(row["text"])
        if held and n + len(words) > AUTOMATON_WORDS:
            yield Automaton(held, window)
            held, n = [], 0
        held.append((row["id"], words))
        n += len(words)
    yield Automaton(held, window)


def mark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, into: str = "_hits") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, hit ``spans`` as
    pairs of word positions, the ids of the ``items`` found, and the length
    of the ``longest`` match."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    for k, automaton in enumerate(automata(items, item_id_col, item_text_col, window)):
        shared = context.broadcast(automaton)

        def start(shared=shared, first=not k):
            automaton = shared.value

            def one(row):
                words = words_of(row["text"])
                spans, found, longest = automaton.find(words)
                found.discard(None)
                if not first:
                    before = row["before"]
                    flat = before["spans"]
                    spans = merged(spans + list(zip(flat[::2], flat[1::2])))
                    found.update(before["items"])
                    longest = max(longest, before["longest"])
                return len(words), [n for span in spans for n in span], sorted(found), longest

            return lambda rows: map(one, rows)

        given = [F.col(text_col).alias("text")] + ([F.col(into).alias("before")] if k else [])
        if k:
            docs = materialize(docs)
        docs = docs.withColumn(into, per_text(start, FOUND, F.struct(*given)))
    return docs


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside any benchmark window, and the
    number and digest of the items whose windows occur.

    Null, empty and wordless texts have no words and no hits; such items have
    no windows.  An item without an id marks words but isn't listed, and one
    that is repeated counts once."""
    hits = mark_passages(docs.select(id_col, text_col), items, text_col, window=window)
    spans = F.col("_hits.spans")
    n_hit = F.aggregate(F.transform(spans, lambda n, i: F.when(i % 2 == 0, -n).otherwise(n).cast("long")),
                        F.lit(0).cast("long"), lambda a, b: a + b)
    return hits.select(
        id_col, F.col("_hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(spans) > 0).alias("contaminated"), F.col("_hits.longest").alias("longest_match"))


def without_spans(text: str, spans: list[int]) -> str:
    """``text`` without the words at the given positions and what lies
    between them."""
    edges = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:edges[first][0]])
        at = edges[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark passages cut from their texts, and without the
    documents that hits cover by more than ``max_coverage``.  All columns and
    all other documents stay as they are, null and empty texts too."""
    found, rest = unused_name(docs, "hits"), unused_name(docs, "rest")
    hits = mark_passages(docs, items, text_col, window=window, into=found)
    spans = F.col(f"{found}.spans")
    covered = F.aggregate(F.transform(spans, lambda n, i: F.when(i % 2 == 0, -n).otherwise(n)), F.lit(0),
                          lambda a, b: a + b)

    def start():
        return lambda rows: ((without_spans(r["text"], r["spans"]) if r["text"] else None,) for r in rows)

    hit = F.when(F.size(spans) > 0, F.col(text_col))
    cut = per_text(start, {"text": "string"}, F.struct(hit.alias("text"), spans.alias("spans")))
    kept = hits.where(covered <= F.lit(max_coverage) * F.col(f"{found}.n_words"))
    return kept.withColumn(rest, cut).withColumn(
        text_col, F.coalesce(F.col(f"{rest}.text"), F.col(text_col))).select(*docs.columns)
