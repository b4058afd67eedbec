"""Near copies: documents whose sets of word shingles are similar enough.

Two documents link when their sets' Jaccard similarity reaches a threshold.
All shingles stand in one global order, that of their hashes.  Linked sets
share a shingle among the first few of each, and many among the first third:
only documents with enough shingles that also begin another set are
candidates, so a common line or passage alone makes none.  Candidates with a
first shingle in common are compared in a prefix tree of their ordered sets:
documents that begin alike share one walk from the root, and a branch is left
as soon as what remains of it can't reach the needed overlap.

Equal sets are one node from the start, and documents that are already
connected aren't compared again, so a large group of copies costs about one
comparison per document instead of one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mailstats.llm.texts import slices, unused_name
from mailstats.llm.windows import Words, hash_filter, maybe
from mailstats.operators.graph import connected_components
from mailstats.session import materialize, ship_package

SHINGLE, PERCENT = 4, 85
#: A group of candidates with more sets is compared in blocks of about so many.
BLOCK = 4000
#: Shingles of a set that are looked up at once while walking the tree.
STEP = 48


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.  Texts of fewer
    words have one, of all their words; texts without words have none."""
    split = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    words = Words(split)
    if not len(words.hashes):
        return [np.zeros(0, np.uint64) for _ in texts]
    rolled, edges = words.rolled(size), words.edges.tolist()
    found = []
    for k, own in enumerate(split):
        if 0 < len(own) < size:
            found.append(Words([own]).rolled(len(own))[:1] ^ np.uint64(len(own)))
        else:
            found.append(np.unique(rolled[edges[k]:max(edges[k], edges[k + 1] - size + 1)]))
    return found


def least_overlap(a: int, b: int, percent: int = PERCENT) -> int:
    """Shared shingles from which sets of ``a`` and ``b`` shingles link:
    100 * shared >= percent * (a + b - shared)."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_size(n: int, percent: int = PERCENT) -> int:
    """How many of a set's first shingles are sure to hold one that any
    linked set has among its own first ones."""
    return n - -(-percent * n // 100) + 1 if n else 0


def needed_size(n: int, percent: int = PERCENT) -> int:
    """How many shingles a set of ``n`` shares at least with the first ones of
    any linked set, among its own first ``prefix_size + needed_size``: for the
    smallest set that can link with it."""
    return prefix_size(-(-percent * n // 100), percent)


def name_of(shingles: np.ndarray) -> tuple[str, int]:
    """A set's name, a 128-bit digest, and the half of it that candidate
    search works with."""
    digest = xxh3_128_digest(shingles.tobytes())
    return digest.hex(), int.from_bytes(digest[:8], "little", signed=True)


def first_shingles(size: int, percent: int):
    """Rows (shingle, key) of every set's first shingles."""

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                sets = [s for s in shingle_sets(part, size) if len(s)]
                first = [s[:2 * prefix_size(len(s), percent)] for s in sets]
                keys = np.repeat(np.array([name_of(s)[1] for s in sets], np.int64), list(map(len, first)))
                flat = np.concatenate([np.zeros(0, np.uint64), *first])
                yield pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(keys)], names=["shingle", "key"])

    return run


NAMED = "doc long, n_shingles long, name string, key long, text_hash long, first array<long>, need int, n_first int"


def named_sets(size: int, percent: int, shared):
    """Rows of :data:`NAMED` for (doc, text_hash, text).  ``first`` has those
    of a set's first shingles that may be ``shared``, where they are enough
    for a link; the first ``n_first`` of them are among its very first."""

    def run(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                rows = []
                for found in shingle_sets(part, size):
                    n, need = len(found), needed_size(len(found), percent)
                    name, key = name_of(found) if n else (None, None)
                    first = found[:2 * prefix_size(n, percent)]
                    hits = np.flatnonzero(maybe(shared.value, first)) if n else ()
                    enough = n and len(hits) >= need
                    rows.append((n, name, key, first[hits].view(np.int64) if enough else None, need,
                                 int((hits < prefix_size(n, percent)).sum()) if enough else 0))
                n, name, key, first, need, n_first = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(n, pa.int64()), pa.array(name, pa.string()),
                     pa.array(key, pa.int64()), batch.column(1).slice(at, len(part)),
                     pa.array(first, pa.list_(pa.int64())), pa.array(need, pa.int32()), pa.array(n_first, pa.int32())],
                    names=["doc", "n_shingles", "name", "key", "text_hash", "first", "need", "n_first"])
                at += len(part)

    return run


def whole_sets(size: int, wanted):
    """Rows (name, key, n, shingles) for the texts whose hash is wanted."""

    def run(batches):
        sent: set[int] = set()
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False)
            chosen = np.flatnonzero(maybe(wanted.value, hashes.view(np.uint64)))
            chosen = [k for k in chosen.tolist() if hashes[k] not in sent and not (
                len(sent) < 100_000 and sent.add(hashes[k]))]
            for part in slices(batch.column(1).take(pa.array(chosen, pa.int64()))):
                sets = [s for s in shingle_sets(part, size) if len(s)]
                names = [name_of(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in names], pa.string()), pa.array([k for _, k in names], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int32()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["name", "key", "n", "shingles"])

    return run


class Node:
    """A stretch of shingles that several sets have in common, or the rest of
    one set (``leaf`` is then its number)."""

    __slots__ = ("run", "below", "leaf", "above")

    def __init__(self, run, leaf, above):
        self.run, self.below, self.leaf, self.above = run, {}, leaf, above


class Tree:
    """A prefix tree of ordered sets that links each new set with those
    stored before.

    Every set also has a short bit map in which each shingle flips one bit.
    Two maps differ in no more bits than their sets do in shingles, which
    rules out nearly all sets at once; only branches that lead to the others
    are walked."""

    BITS = 1024

    def __init__(self, percent: int):
        self.percent, self.root, self.group, self.leaves = percent, Node([], None, None), [], []
        self.maps, self.sizes = np.zeros((64, self.BITS // 64), np.uint64), np.zeros(64, np.int64)
        self.numbers = np.zeros(64, np.int64)

    def find(self, k: int) -> int:
        while self.group[k] != k:
            self.group[k] = k = self.group[self.group[k]]
        return k

    def add(self, shingles: np.ndarray, compare: bool = True, store: bool = True) -> list[int]:
        """Links a set with stored ones; the numbers of those it newly
        connects to."""
        k = len(self.group)
        self.group.append(k)
        flips = np.bincount((shingles >> np.uint64(17)).astype(np.int64) % self.BITS, minlength=self.BITS) & 1
        bits = np.packbits(flips.astype(np.uint8)).view(np.uint64)
        linked = self.links(k, shingles.tolist(), bits) if compare and self.leaves else []
        if store:
            at = len(self.leaves)
            if at == len(self.sizes):
                self.maps, self.sizes, self.numbers = (
                    np.concatenate([a, np.zeros_like(a)]) for a in (self.maps, self.sizes, self.numbers))
            self.maps[at], self.sizes[at], self.numbers[at] = bits, len(shingles), k
            self.leaves.append(None)
            self.insert(at, shingles.tolist())
        return linked

    def links(self, k: int, shingles: list[int], bits: np.ndarray) -> list[int]:
        n, sizes = len(shingles), self.sizes[:len(self.leaves)]
        need = -(-self.percent * (n + sizes) // (100 + self.percent))
        differ = np.bitwise_count(self.maps[:len(sizes)] ^ bits).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero((differ <= n + sizes - 2 * need) & (need <= np.minimum(n, sizes)))
        own, linked, open_nodes, me = set(shingles), [], {}, self.find(k)
        for leaf in near.tolist():
            if self.find(self.numbers[leaf]) != me:
                node = self.leaves[leaf]
                while node is not None and node not in open_nodes:
                    open_nodes[node] = True
                    node = node.above
        stack = [(self.root, 0, 0)] if open_nodes else []
        while stack:
            node, depth, shared = stack.pop()
            if node.leaf is None:
                shared += len(own.intersection(node.run))
                depth += len(node.run)
                # A linked set has few shingles that this one lacks.
                if self.percent * (depth - shared) <= (100 - self.percent) * n:
                    stack += [(child, depth, shared) for child in node.below.values() if child in open_nodes]
                continue
            other = int(self.numbers[node.leaf])
            if self.find(other) == self.find(k):
                continue
            at, least, spare = 0, int(need[node.leaf]), int(sizes[node.leaf] - need[node.leaf])
            while at < len(node.run) and depth - shared <= spare:
                part = node.run[at:at + STEP]
                shared, depth, at = shared + len(own.intersection(part)), depth + len(part), at + STEP
            if shared >= least:
                self.group[self.find(other)] = self.find(k)
                linked.append(other)
        return linked

    def insert(self, leaf: int, shingles: list[int]) -> None:
        node, at, n = self.root, 0, len(shingles)
        while True:
            child = node.below.get(shingles[at]) if at < n else None
            if child is None:
                self.leaves[leaf] = node.below[shingles[at] if at < n else ("end", leaf)] = Node(shingles[at:], leaf, node)
                return
            same = next((i for i, (a, b) in enumerate(zip(child.run, shingles[at:])) if a != b),
                        min(len(child.run), n - at))
            if same < len(child.run) or child.leaf is not None:
                # The child splits where the two sets part.
                upper = node.below[shingles[at]] = Node(child.run[:same], None, node)
                child.run, child.above = child.run[same:], upper
                upper.below[child.run[0] if child.run else ("end", child.leaf)] = child
                child = upper
            node, at = child, at + same


def block_links(percent: int):
    """Links among the sets of one block, or between those of two."""

    def run(table: pa.Table) -> pa.Table:
        names, left = table["name"].to_pylist(), table["left"].to_pylist()
        right, sizes = table["right"].to_pylist(), table["n"].to_numpy()
        data = table["shingles"].to_pylist()
        tree, numbers, edges = Tree(percent), [], []
        both = all(a and b for a, b in zip(left, right))
        # The stored side first; each side by size.
        for k in sorted(range(len(names)), key=lambda k: (not left[k], sizes[k], names[k])):
            numbers.append(k)
            for other in tree.add(np.frombuffer(data[k], np.uint64), both or not left[k], both or left[k]):
                edges.append((names[k], names[numbers[other]]))
        src, dst = zip(*edges) if edges else ((), ())
        return pa.table({"src": pa.array(src, pa.string()), "dst": pa.array(dst, pa.string())})

    return run


def set_links(texts: DataFrame, named: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different shingle sets, enough of them to connect every
    two that any chain of links connects: rows of (src, dst) set names."""
    # Linked sets have similar sizes: the same size class or neighbouring
    # ones.  Groups form within two neighbouring classes at a time, so a chain
    # of shared passages doesn't tie sets of all sizes together.
    def bands(n):
        band = F.floor(F.log(n) / math.log(100 / percent)).cast("int")
        return F.explode(F.array(band, band + 1))

    node = F.xxhash64("key", "band")
    first = named.where(F.col("first").isNotNull()).select(
        "key", "n_shingles", "need", "n_first", F.posexplode("first").alias("at", "shingle")).distinct()
    # The filter errs on the side of keeping; now the exact rule.
    several = materialize(first.groupBy("shingle").agg(F.min("key").alias("a"), F.max("key").alias("b")).where(
        F.col("a") < F.col("b")).select("shingle"))
    first = materialize(first.join(several, "shingle"))
    enough = materialize(first.groupBy("key").agg(F.count(F.lit(1)).alias("have"), F.first("need").alias("need")).where(
        F.col("have") >= F.col("need")).select("key"))
    meet = first.where(F.col("at") < F.col("n_first")).join(enough, "key").select(
        "shingle", "key", bands(F.col("n_shingles")).alias("band")).select("shingle", "band", node.alias("node"))
    meet = materialize(meet)
    centre = materialize(meet.groupBy("shingle", "band").agg(F.min("node").alias("src")))
    pairs = meet.join(centre, ["shingle", "band"]).where(F.col("src") < F.col("node")).select(
        "src", F.col("node").alias("dst"))
    groups = materialize(connected_components(pairs.distinct()).select(
        "node", F.col("component").alias("part"), F.col("size").alias("members")))

    # Each candidate set once, from one of the texts that have it.
    texts_of = named.join(enough, "key").groupBy("name").agg(F.min("text_hash").alias("text_hash"))
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(texts_of.select("text_hash").distinct(), "text_hash"))
    sets = texts.select("text_hash", "text").mapInArrow(
        whole_sets(size, wanted), "name string, key long, n int, shingles binary").groupBy("name").agg(
        F.first("key").alias("key"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    sets = sets.withColumn("band", bands(F.col("n"))).withColumn("node", node).join(groups, "node")

    # Large groups are compared block by block.
    deals = F.ceil(F.col("members") / BLOCK).cast("int")
    blocks = sets.withColumn("own", F.pmod(F.xxhash64("name"), deals).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), deals - 1))).select(
        "part", "name", "n", "shingles", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"))
    return blocks.groupBy("part", "a", "b").applyInArrow(block_links(percent), "src string, dst string")


def near_copy_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                         percent: int = PERCENT) -> DataFrame:
    """Per document: the distinct ``size``-word shingles of its lower-cased
    text (``n_shingles``) and the smallest document id it is connected to by
    links of at least ``percent`` per cent similarity (``component_id``).

    Null, empty and blank texts have no shingles and stand alone, as their own
    component.  Texts with fewer words have one shingle of all their words.
    Rows without an id take part in links but never name a component, unless
    no connected row has an id: then it is null."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    seen = texts.select("text").mapInArrow(first_shingles(size, percent), "shingle long, key long").groupBy(
        "shingle").agg(F.min("key").alias("least"), F.max("key").alias("most"))
    shared = docs.sparkSession.sparkContext.broadcast(
        hash_filter(seen.where(F.col("least") < F.col("most")), "shingle"))
    named = materialize(texts.mapInArrow(named_sets(size, percent, shared), NAMED))
    links = materialize(set_links(texts, named, size, percent))
    connected = connected_components(links).select(F.col("node").alias("name"), F.col("component").alias("part"))
    least = named.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("doc").alias("doc")).join(
        connected, "name", "left").withColumn("part", F.coalesce("part", "name"))
    by_part = least.groupBy("part").agg(F.min("doc").alias("component_id"))
    by_name = materialize(least.select("name", "part").join(by_part, "part").select("name", "component_id"))
    return named.join(by_name, "name", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("name").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the
    smallest id.  Rows without text or id stay, as do all columns."""
    parts = near_copy_components(docs, id_col, text_col, size, percent)
    copy = unused_name(docs, "copy")
    copies = materialize(parts.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias(copy)).distinct())
    return docs.join(copies, F.col(id_col) == F.col(copy), "left_anti")
