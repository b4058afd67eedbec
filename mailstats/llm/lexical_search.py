"""The best documents for many queries at once, ranked by shared terms.

A rare term weighs more than a common one, repeats of a term count less and
less, and long documents need more of them.  Both factors are integers, so
scores are exact and ties are real.

Every task keeps only the terms that some query has, and numbers them.  Terms of
the queries times terms of the documents is then a dense matrix product, done
tile by tile in float64: a tile ends before any sum in it could reach 2**53, so
the products are exact too.  A task keeps the best documents of each query, and
these meet in a last ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailstats.llm.texts import slices
from mailstats.session import materialize, ship_package

TOP = 20

#: A-Z to lower case, and ASCII characters that belong to no term to spaces.
TERM_CHARS = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
FOLDED = bytes(b + 32 if 65 <= b < 91 else b if b in TERM_CHARS else 32 for b in range(256))

#: Queries, documents and terms of one matrix tile.
QUERY_TILE, DOC_TILE, TERM_TILE = 256, 1024, 2048
#: Queries are read in passes of about so many bytes.
PASS_BYTES = 16 << 20
#: No impact exceeds this, so a tile's query weights may add up to EXACT / it.
MOST_IMPACT, EXACT = 1_000_000, 1 << 53


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def weight(n_docs: int, n_holding: int) -> int:
    """What a term is worth that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What occurrences of a term add to a document's score."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


class Texts:
    """Terms of some texts that queries have, as (text, term, count) arrays,
    and the number of all terms of each text."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int]):
        split = [terms(t) for t in texts]
        self.sizes = [len(t) for t in split]
        found = np.fromiter((vocabulary.get(t, -1) for own in split for t in own), np.int64, sum(self.sizes))
        known = found >= 0
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        pair, self.counts = np.unique(owner[known] * len(vocabulary) + found[known], return_counts=True)
        self.text, self.term = np.divmod(pair, max(len(vocabulary), 1))


def statistics(vocabulary):
    """Rows (term, n): documents that hold each query term, documents with any
    term (-1) and all their terms (-2)."""

    def run(batches):
        holding, n_docs, n_terms = np.zeros(len(vocabulary.value), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch.column(0)):
                found = Texts(part, vocabulary.value)
                holding += np.bincount(found.term, minlength=len(holding))
                n_docs, n_terms = n_docs + sum(map(bool, found.sizes)), n_terms + sum(found.sizes)
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-1, -2], term])), pa.array(np.concatenate([[n_docs, n_terms], holding[term]]))],
            names=["term", "n"])

    return run


class QueryTile:
    """Some queries with their terms, cut into matrices that multiply exactly."""

    def __init__(self, first: int, query: np.ndarray, term: np.ndarray, weights: np.ndarray):
        self.first, self.n = first, int(query.max()) - first + 1
        # A term that a query repeats very often takes several columns.
        most = EXACT // MOST_IMPACT // TERM_TILE
        self.parts = []
        while len(term):
            columns, at = np.unique(term, return_inverse=True)
            for start in range(0, len(columns), TERM_TILE):
                own = (at >= start) & (at < start + TERM_TILE)
                matrix = np.zeros((self.n, min(TERM_TILE, len(columns) - start)))
                matrix[query[own] - first, at[own] - start] = np.minimum(weights[own], most)
                self.parts.append((columns[start:start + TERM_TILE], matrix))
            left = weights > most
            query, term, weights = query[left], term[left], weights[left] - most

    def scores(self, docs: Texts, gains: np.ndarray) -> np.ndarray:
        """Scores of all documents of a tile for all queries."""
        total = np.zeros((self.n, len(docs.sizes)), np.int64)
        for columns, matrix in self.parts:
            at = np.minimum(np.searchsorted(columns, docs.term), len(columns) - 1)
            own = columns[at] == docs.term
            tile = np.zeros((len(columns), len(docs.sizes)))
            tile[at[own], docs.text[own]] = gains[own]
            total += (matrix @ tile).astype(np.int64)
        return total


class Best:
    """The ``k`` best documents of each query so far; of equal ones, those of
    the smallest ids."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.ones(n, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        # Documents as good as the last of the best may still replace it.
        query, doc = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        score = np.concatenate([self.score, scores[query, doc]])
        query, doc = np.concatenate([self.query, query]), np.concatenate([self.doc, ids[doc]])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = score[last]
        keep = place < self.k
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]


def best_documents(shared, n_docs: int, n_terms: int, k: int):
    """Rows (query, doc, score) for (doc, text): the best of each task."""

    def run(batches):
        vocabulary, query, term, weights = shared.value
        tiles = []
        for first in range(0, int(query[-1]) + 1 if len(query) else 0, QUERY_TILE):
            own = slice(*np.searchsorted(query, [first, first + QUERY_TILE]))
            if own.start < own.stop:
                tiles.append(QueryTile(first, query[own], term[own], weights[own]))
        best = [Best(tile.n, k) for tile in tiles]
        for batch in batches:
            for start in range(0, batch.num_rows, DOC_TILE):
                ids = batch.column(0).slice(start, DOC_TILE).to_numpy(zero_copy_only=False)
                at = 0
                for part in slices(batch.column(1).slice(start, DOC_TILE)):
                    docs = Texts(part, vocabulary)
                    damping = np.array([75 + 25 * n * n_docs // n_terms if n else 0 for n in docs.sizes], np.int64)
                    gains = impacts(docs.counts, damping[docs.text])
                    for tile, found in zip(tiles, best):
                        found.add(tile.scores(docs, gains), ids[at:at + len(part)])
                    at += len(part)
        for tile, found in zip(tiles, best):
            yield pa.RecordBatch.from_arrays([pa.array(found.query + tile.first), pa.array(found.doc), pa.array(found.score)],
                                             names=["query", "doc", "score"])

    return run


def query_terms(batches):
    """Rows (item, term, n) for (item, text)."""
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            for item, text in zip(batch.column(0).slice(at, len(part)).to_pylist(), part):
                own, counts = np.unique(np.array(terms(text), object), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(own), pa.int64()), pa.array(own.tolist(), pa.binary()), pa.array(counts, pa.int64())],
                    names=["item", "term", "n"])
            at += len(part)


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Per query its ``k`` best documents with a score above 0: (query id,
    ``rank`` from 1, document id, ``score``).  Equal scores rank by document id.

    Ids are integers.  Null texts have no terms, and queries without terms no
    rows.  Queries of one id count as one, with the terms of all; so a repeated
    row doubles its scores and leaves the order.  Documents without an id count
    in the statistics, but are not returned; repeated ones rank each on its
    own.  Long texts count whole."""
    spark = docs.sparkSession
    ship_package(spark)
    queries = queries.select(F.col(query_id_col).cast("long").alias("item"), F.col(query_text_col).alias("text")).where(
        "item is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = size // PASS_BYTES + 1, None
    for part in range(passes):
        own = queries.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).mapInArrow(
            query_terms, "item long, term binary, n long").groupBy("item", "term").agg(F.sum("n").alias("n")).toArrow()
        items, query = np.unique(own["item"].to_numpy(), return_inverse=True)
        names = own["term"].to_pylist()
        vocabulary = {name: k for k, name in enumerate(dict.fromkeys(names))}
        shared = spark.sparkContext.broadcast(vocabulary)
        counts = {row["term"]: row["n"] for row in texts.select("text").mapInArrow(
            statistics(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
        term = np.array([vocabulary[name] for name in names], np.int64)
        weights = own["n"].to_numpy() * np.array([weight(n_docs, counts.get(t, 0)) for t in term.tolist()], np.int64)
        order = np.argsort(query, kind="stable")
        lists = spark.sparkContext.broadcast((vocabulary, query[order], term[order], weights[order]))
        best = texts.where("doc is not null").mapInArrow(
            best_documents(lists, n_docs, n_terms, k), "query long, doc long, score long")
        numbers = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(items))), "item": pa.array(items)}))
        best = best.join(F.broadcast(numbers), "query").select("item", "doc", "score")
        best = materialize(best) if passes > 1 else best
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")
