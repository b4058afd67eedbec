"""Removing word passages that an earlier document already holds.

Every window of 50 consecutive words belongs to the bucket of its minimiser,
the least hash of the shorter word groups inside it.  Neighbouring windows
mostly share their minimiser, so they travel there together as one packed
string instead of 50 words each.  In its bucket each string is taken apart
again, and sorting the windows brings equal ones together.

What keeps the traffic small and the buckets even:

* only minimisers that occur in more than one document travel, chosen with a
  filter of bounded size that errs on the side of sending;
* equal strings are merged before the shuffle, so copies of one text cost one
  string per task;
* a minimiser with many different strings, such as one inside a common line or
  in a large group of near copies, is divided by a second one over longer word
  groups.  Where even that has thousands of strings, each window travels on its
  own, to the bucket of its whole content;
* a bucket answers only to the first document of each string.  Any other
  document that finds one of its strings sent but not answered knows that all
  of it is repeated, so nothing is returned for each copy.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailstats.llm.decontaminate import merged
from mailstats.llm.texts import per_text, slices
from mailstats.llm.windows import Words, filter_bits, hash_filter, maybe, sliding_min
from mailstats.session import materialize, ship_package

WINDOW = 50
#: Words in the groups that minimisers are chosen from.
GROUP = 16
#: Windows in one packed string, at most.
RUN = 128
#: Of 64 hash classes, those that the counted strings of one minimiser may
#: fill before it is divided (40 classes: about 60 strings).
MANY = 40
#: One in so many strings is counted, for the first and the second minimiser.
COUNTED = (1, 64)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def routed(words: Words, window: int, levels: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions of the windows that travel, their buckets and hashes of
    their content.

    ``levels`` are (group, shared, many): windows whose minimiser is not in
    ``shared`` stay, those in ``many`` go on to the next level.  A last level
    without filters returns only the windows that reach it."""
    at = np.flatnonzero(words.room(window)) if len(words.hashes) else np.zeros(0, np.int64)
    if not len(at):
        return at, at.astype(np.uint64), at.astype(np.uint64)
    content = words.rolled(window)[at]
    key, sent, left = content.copy(), np.zeros(len(at), bool), np.arange(len(at))
    for group, shared, many in levels:
        least = sliding_min(words.rolled(group), window - group + 1)[at[left]]
        if shared is None:
            return at[left], least, content[left]
        known = maybe(shared, least)
        left, least = left[known], least[known]
        hot = maybe(many, least)
        key[left[~hot]], sent[left[~hot]] = least[~hot], True
        left = left[hot]
    sent[left] = True
    return at[sent], key[sent], content[sent]


def packed_runs(texts: list[list[bytes]], window: int, levels: list):
    """Per string of neighbouring windows with one bucket: the bucket, a hash
    of its content, the text it is from, the position of its first window and
    the number of windows."""
    words = Words(texts)
    at, key, content = routed(words, window, levels)
    if not len(at):
        return [np.zeros(0, np.int64)] * 5
    text = np.searchsorted(words.edges, at, side="right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    new |= (np.arange(len(at)) - run_start) % RUN == 0
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(at)))
    # The windows' hashes and their number identify the string.
    digest = np.bitwise_xor(np.add.reduceat(content * (2 * at.astype(np.uint64) + np.uint64(1)
                                                       - 2 * np.repeat(at[starts], sizes).astype(np.uint64)), starts),
                            sizes.astype(np.uint64))
    return (key[starts].view(np.int64), digest.view(np.int64), text[starts], at[starts] - words.edges[text[starts]],
            sizes)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def strings_of(window: int, levels, packed: bool):
    """A function from batches of (doc, text) to the buckets, hashes and
    documents of their strings, and the ``packed`` strings if wanted."""

    def run(batches):
        for batch in batches:
            docs, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in slices(batch.column(1)):
                texts = [split_words(text) for text in part]
                key, digest, text, first, n = packed_runs(texts, window, levels.value)
                columns = [pa.array(key), pa.array(digest), pa.array(docs[done + text])]
                if packed:
                    columns.append(pa.array([b" ".join(texts[t][f:f + k + window - 1]) for t, f, k in zip(
                        text.tolist(), first.tolist(), n.tolist())], pa.binary()))
                done += len(part)
                yield pa.RecordBatch.from_arrays(columns, names=["key", "digest", "doc", "packed"][:len(columns)])

    return run


def earlier_windows(window: int):
    """A function over packed strings sorted by key (key, digest, doc,
    packed): for each string and its first document, the positions of its
    windows that an earlier document also holds.  Buckets may span batches."""

    def bucket(rows):
        windows = []
        for k, (_, _, doc, packed) in enumerate(rows):
            words = packed.split(b" ")
            windows += [(b" ".join(words[i:i + window]), doc, k, i) for i in range(len(words) - window + 1)]
        windows.sort()
        found = [[] for _ in rows]
        for _, same in groupby(windows, key=lambda w: w[0]):
            same = list(same)
            for _, doc, k, i in same:
                if doc > same[0][1]:
                    found[k].append(i)
        return [(doc, digest, sorted(at)) for (_, digest, doc, _), at in zip(rows, found)]

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        ready = []
        for _, same in groupby(rows(), key=lambda r: r[0]):
            ready += bucket(list(same))
            if len(ready) >= 5000:
                yield to_batch(ready)
                ready = []
        yield to_batch(ready)

    def to_batch(rows):
        doc, digest, at = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(digest, pa.int64()), pa.array(at, pa.list_(pa.int32()))],
            names=["doc", "digest", "earlier"])

    return run


def hot_levels(texts: DataFrame, window: int, group: int) -> list:
    """The levels of :func:`routed` for these texts: which minimisers occur in
    several documents, and which of them in too many strings."""
    context, levels = texts.sparkSession.sparkContext, []
    for size, share in zip((group, max(group, window * 4 // 5)), COUNTED):
        so_far = context.broadcast([*levels, (size, None, None)])
        counted = f"case when shiftright(digest, 6) & {share - 1} = 0 then shiftleft(1L, cast(digest & 63 as int)) else 0L end"
        shared = materialize(texts.mapInArrow(strings_of(window, so_far, False), "key long, digest long, doc long").groupBy(
            "key").agg(F.min("doc").alias("least"), F.max("doc").alias("most"),
                       F.expr(f"bit_count(bit_or({counted}))").alias("classes")).where("least < most").select("key", "classes"))
        many = shared.where(F.col("classes") > MANY)
        levels.append((size, hash_filter(shared, "key", filter_bits(shared.count())), hash_filter(many, "key")))
        if many.isEmpty():
            break
    return levels


def with_removal(docs: DataFrame, id_col: str, text_col: str, window: int, group: int, outcome,
                 fields: dict[str, str]) -> DataFrame:
    """``docs`` as a struct ``row`` beside a struct ``found`` of the ``fields``
    that ``outcome`` makes of each text and the word spans to remove from it."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    doc_id, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    texts = docs.select(doc_id.alias("doc"), text.alias("text")).where("doc is not null and text is not null")
    levels = context.broadcast(hot_levels(texts, window, group))
    strings = texts.mapInArrow(strings_of(window, levels, True), "key long, digest long, doc long, packed binary").groupBy(
        "key", "digest", "packed").agg(F.min("doc").alias("doc"))
    buckets = strings.select("key", "digest", "doc", "packed").repartition("key").sortWithinPartitions("key")
    first = materialize(buckets.mapInArrow(earlier_windows(window), "doc long, digest long, earlier array<int>").groupBy(
        "doc").agg(F.collect_list(F.struct("digest", "earlier")).alias("first")))

    # Only documents that are the first with some string need their answers;
    # all others are judged where they are read.
    answered = context.broadcast(hash_filter(first, "doc", filter_bits(first.count())))

    def may_be_first(doc: pa.Array) -> pa.Array:
        return pa.array(maybe(answered.value, doc.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc_id.alias("doc"),
                       F.arrow_udf(may_be_first, "boolean")(doc_id).alias("asks"))
    rows = rows.where("asks").join(first, "doc", "left").select("row", "doc", "first").unionByName(
        rows.where("not asks").select("row", "doc", F.lit(None).cast(first.schema["first"].dataType).alias("first")))

    def start():
        def work(part):
            texts = [split_words(row["text"]) if row["doc"] is not None else [] for row in part]
            answers = [{a["digest"]: a["earlier"] for a in row["first"] or ()} for row in part]
            spans = [[] for _ in part]
            _, digest, text, first, n = packed_runs(texts, window, levels.value)
            for d, t, f, k in zip(digest.tolist(), text.tolist(), first.tolist(), n.tolist()):
                if d in answers[t]:
                    spans[t] += [(f + i, f + i + window) for i in answers[t][d]]
                else:
                    spans[t].append((f, f + k + window - 1))
            return [outcome(row["text"], merged(found)) for row, found in zip(part, spans)]

        return work

    return rows.select("row", per_text(start, fields, F.struct(
        "doc", F.col(f"row.`{text_col}`").alias("text"), "first")).alias("found"))


def kept_digest(text: str | None, spans: list) -> tuple:
    words = split_words(text)
    kept, at = [], 0
    for first, end in spans:
        kept += words[at:first]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def cut(text: str | None, spans: list) -> tuple:
    """The text without the spans; None where nothing goes."""
    if not spans:
        return (None,)
    edges, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
    for first, end in spans:
        kept.append(text[at:edges[first][0]])
        at = edges[end - 1][1]
    return ("".join([*kept, text[at:]]),)


def repeats_removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    group: int = GROUP) -> DataFrame:
    """Per document: its words, those removed because a window of ``window``
    words around them also starts in a document with a smaller id, and the
    digest of the rest.

    Null, empty and shorter texts lose nothing, and texts of any length are
    read whole.  An empty table gives an empty result.  Rows without an id
    neither lose words nor count as earlier; of rows with equal ids and texts
    each gets the same result, and rows with equal ids don't count as earlier."""
    found = with_removal(docs.select(id_col, text_col), id_col, text_col, window, group, kept_digest,
                         {"n_words": "long", "n_removed": "long", "kept_sha256": "string"})
    return found.select(f"row.{id_col}", "found.*")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   group: int = GROUP) -> DataFrame:
    """``docs`` with the repeated words of :func:`repeats_removed` cut from
    their texts.  Documents that consist of nothing else are dropped; all
    others keep their columns, whatever their names, and unaffected texts stay
    as they are."""
    found = with_removal(docs, id_col, text_col, window, group, cut, {"text": "string"})
    rest = F.col("found.text")

    def column(name: str) -> Column:
        old = F.col(f"row.`{name}`")
        return (F.coalesce(rest, old) if name == text_col else old).alias(name)

    return found.where(rest.isNull() | rest.rlike(WORD.pattern)).select(*map(column, docs.columns))
