"""Collocations: phrases whose words occur together more often than apart.

Most words and pairs are rare, and there are too many of them to send each from
every task.  So a first pass adds up short hashes of them, and a second one counts
only those whose hash came often enough.  Longer phrases are counted length by
length.  One can only be frequent if it is without its first and without its last
word, so each pass counts just the phrases whose two shorter parts were frequent.
Bit maps of hashes and parts go to every task; where they err, a phrase is counted
in vain.

A task counts in a burst trie: the first word's number leads to a hash table of
phrases, and a table that grows too large bursts by what follows.  When the trie
is full, its largest subtrees leave as sorted runs.  Runs are merged by phrase in
the partition of their first words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mailstats.llm.texts import SLICE_BYTES
from mailstats.llm.windows import BASE, hash_filter, maybe, mixed
from mailstats.operators.recipients import ranked_within
from mailstats.session import materialize, ship_package

MAX_WORDS, MIN_COUNT, PER_LANGUAGE = 5, 100, 2000

#: Letters to lower case, and the characters that end a piece to full stops.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + b"." * len(PIECE_ENDS))

#: A table of more phrases bursts; a trie of more phrases sheds subtrees.
BURST, TRIE_PHRASES = 32_768, 600_000
#: A run has subtrees of about so many phrases.
RUN_PHRASES = 50_000
#: Words that a task remembers.  All counts leave the trie before it forgets.
KNOWN_WORDS = 500_000
#: Hashes are added up in so many groups, each by 32 more bits.  A task sends them
#: when it holds so many.
HASH_GROUPS, HELD_HASHES = 4096, 4_000_000
#: Bits of a filter for each phrase, and the most that any filter has (64 MB).
PHRASE_BITS, MOST_BITS = 16, 1 << 29

#: A phrase is its first two words and the rest, empty for shorter ones.
RUN = "lang string, head binary, tail binary, n long"


def seed_of(lang: str) -> int:
    return xxh3_64_intdigest(lang.encode("utf-8", "replace"))


def word_key(word: bytes, seed: int) -> int:
    """A word's hash, never 0, which stands for the ends of pieces."""
    return xxh3_64_intdigest(word, seed) or 1


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with a full stop where a piece ends."""
    return b".".join(texts).translate(FOLDED).replace(b".", b" . ").split()


class Keys(dict):
    """Hashes of the words of one language."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})
        self.seed = seed_of(lang)

    def __missing__(self, word: bytes) -> int:
        key = self[word] = word_key(word, self.seed)
        return key


class Words(dict):
    """Numbers for the words of one language, from 1 on in a list that all
    languages of a task share.  Words that can't be frequent have number 0, as
    have the ends of pieces."""

    def __init__(self, lang: str, known: list[tuple[str, bytes, int]], frequent: np.ndarray | None):
        super().__init__({b".": 0})
        self.lang, self.known, self.frequent = lang, known, frequent
        self.seed = seed_of(lang)

    def __missing__(self, word: bytes) -> int:
        key = word_key(word, self.seed)
        number = 0
        if self.frequent is None or holds(self.frequent, key):
            number = len(self.known)
            self.known.append((self.lang, word, key))
        self[word] = number
        return number


def holds(bits: np.ndarray, key: int) -> int:
    """:func:`maybe` for a single key."""
    return int(bits[(key & len(bits) * 64 - 1) >> 6]) >> (key & 63) & 1


class Trie:
    """Counts of phrases, each a string of word numbers of four bytes.

    The first three bytes, a stretch of 256 words, lead to a hash table of
    phrases.  One that grows too large bursts into a table for each next byte."""

    def __init__(self):
        self.root, self.size = Inner(3), 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Adds rows of word numbers, in ascending order."""
        keys = phrases.astype(">i4").view(f"V{4 * phrases.shape[1]}").ravel().tolist()
        counts = counts.tolist()
        edges = np.flatnonzero(np.diff(phrases[:, 0] >> 8, prepend=-1, append=-1)).tolist()
        for start, end in zip(edges, edges[1:]):
            self.put(self.root, keys[start][:3], list(zip(keys[start:end], counts[start:end])))

    def put(self, above: Inner, at: bytes, found: list[tuple[bytes, int]]) -> None:
        table = above.setdefault(at, {})
        if isinstance(table, Inner):
            for below, own in groupby(found, lambda entry: entry[0][:table.depth]):
                self.put(table, below, list(own))
            return
        before, get = len(table), table.get
        for key, n in found:
            table[key] = get(key, 0) + n
        self.size += len(table) - before
        if len(table) > BURST and len(at) < len(found[0][0]):
            inner = above[at] = Inner(len(at) + 1)
            for key, n in table.items():
                inner.setdefault(key[:inner.depth], {})[key] = n

    def shed(self, keep: int) -> list[dict]:
        """Removes the largest subtrees until at most ``keep`` phrases stay."""
        found = []
        for size, at in sorted(((len(leaves(table)), at) for at, table in self.root.items()), reverse=True):
            if self.size <= keep:
                break
            found.append(leaves(self.root.pop(at)))
            self.size -= size
        return found


class Inner(dict):
    """A node of the trie: the first ``depth`` bytes lead on."""

    def __init__(self, depth: int):
        super().__init__()
        self.depth = depth


def leaves(table: dict) -> dict:
    """All phrases of a subtree."""
    if not isinstance(table, Inner):
        return table
    return {key: n for below in table.values() for key, n in leaves(below).items()}


def phrase_keys(hashes: list[np.ndarray]) -> np.ndarray:
    """A hash for each phrase; the k-th array has those of the k-th words."""
    key = hashes[0]
    for following in hashes[1:]:
        key = key * BASE + following
    return mixed(key) if len(hashes) > 1 else key


def distinct_phrases(numbers: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases of ``size`` words at the given positions, as rows
    of word numbers, and how often each occurs.  Exact: word by word, the
    number of the phrase so far and that of the next word make a new one."""
    node = numbers[at].astype(np.int64)
    for k in range(1, size):
        pair = node << 32 | numbers[at + k]
        if k < size - 1:
            node = np.unique(pair, return_inverse=True)[1]
        else:
            node = pair
    _, where, counts = np.unique(node, return_index=True, return_counts=True)
    return numbers[at[where][:, None] + np.arange(size)], counts


class Counter:
    """Counts the phrases of one length in the texts of a task, and single words
    along with pairs.  ``likely`` has the words and pairs that may be frequent,
    ``parts`` the phrases one word shorter."""

    def __init__(self, size: int, likely: np.ndarray | None, parts: np.ndarray | None):
        self.size, self.frequent = size, likely
        self.parts, self.part_size = (likely, 2) if size == 2 else (parts, size - 1)
        self.forget()

    def forget(self) -> None:
        self.trie, self.languages, self.totals = Trie(), {}, {}
        self.known: list[tuple[str, bytes, int]] = [("", b"", 0)]
        self.hashes, self.singles = np.zeros(1, np.uint64), np.zeros(1, np.int64)

    def add(self, lang: str, texts: list[bytes]) -> None:
        words = self.languages.get(lang)
        if words is None:
            words = self.languages[lang] = Words(lang, self.known, self.frequent)
        split = words_of(texts)
        numbers = np.fromiter(map(words.__getitem__, split), np.int32, len(split))
        new = np.array([key for _, _, key in self.known[len(self.hashes):]], np.uint64)
        self.hashes = np.concatenate([self.hashes, new])
        if self.size == 2:
            self.totals[lang] = self.totals.get(lang, 0) + len(split) - split.count(b".")
            singles = np.bincount(numbers, minlength=len(self.known))
            singles[:len(self.singles)] += self.singles
            self.singles = singles
        # Phrases without a gap, whose parts may all be frequent.
        gaps = np.concatenate([[0], np.cumsum(numbers == 0)])
        at = np.flatnonzero(gaps[self.size:] == gaps[:-self.size])
        if self.parts is not None and len(at):
            hashes, n = self.hashes[numbers], len(numbers) - self.part_size + 1
            part = maybe(self.parts, phrase_keys([hashes[k:n + k] for k in range(self.part_size)]))
            for k in range(self.size - self.part_size + 1):
                at = at[part[at + k]]
        if len(at):
            self.trie.add(*distinct_phrases(numbers, at, self.size))

    def runs(self, keep: int):
        """Subtrees that have to go, many at a time as one sorted run."""
        found: dict[bytes, int] = {}
        for subtree in self.trie.shed(keep):
            found |= subtree
            if len(found) > RUN_PHRASES:
                yield self.run(found)
                found = {}
        if found:
            yield self.run(found)

    def words(self) -> pa.RecordBatch:
        """The single words, and for each language the empty phrase for all of them."""
        at = np.flatnonzero(self.singles[1:]) + 1
        found = [self.known[k][:2] for k in at.tolist()] + [(lang, b"") for lang in self.totals]
        langs, words = zip(*found)
        return run_batch(langs, words, [b""] * len(found), self.singles[at].tolist() + list(self.totals.values()))

    def run(self, found: dict[bytes, int]) -> pa.RecordBatch:
        numbers = np.frombuffer(b"".join(found), ">i4").reshape(len(found), -1)
        # Phrases that begin alike lie together, which also compresses well.
        order = np.lexsort(numbers.T[::-1])
        columns, known = numbers[order].T.tolist(), self.known
        words = [[known[k][1] for k in column] for column in columns]
        tails = list(map(b" ".join, zip(*words[2:]))) if len(words) > 2 else [b""] * len(order)
        return run_batch([known[k][0] for k in columns[0]], list(map(b" ".join, zip(*words[:2]))), tails,
                         np.fromiter(found.values(), np.int64, len(found))[order])


def run_batch(langs: Sequence[str], heads: Sequence[bytes], tails: Sequence[bytes], counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(heads, pa.binary()), pa.array(tails, pa.binary()), pa.array(counts, pa.int64())],
        names=["lang", "head", "tail", "n"])


def keys_of(batches):
    """The hash of each (lang, phrase), as :class:`Counter` looks it up."""
    for batch in batches:
        seeds, keys = {}, []
        for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if lang not in seeds:
                seeds[lang] = seed_of(lang)
            keys.append([word_key(word, seeds[lang]) for word in phrase.split(b" ")])
        columns = np.array(keys, np.uint64).reshape(len(keys), -1).T
        yield pa.RecordBatch.from_arrays([pa.array(phrase_keys(list(columns)).view(np.int64) if keys else [], pa.int64())],
                                         names=["key"])


def counted(size: int, likely, parts):
    """Rows of :data:`RUN` for (lang, text): phrases of ``size`` words.  With
    pairs come single words, and the empty phrase counts all of a language."""

    def run(batches):
        counter = Counter(size, likely and likely.value, parts and parts.value)
        for batch in batches:
            for lang, texts in by_language(batch):
                counter.add(lang, texts)
                if counter.trie.size > TRIE_PHRASES:
                    yield from counter.runs(TRIE_PHRASES // 2)
                if sum(map(len, counter.languages.values())) > KNOWN_WORDS:
                    yield from leave(counter)
        yield from leave(counter)

    def leave(counter):
        yield from counter.runs(0)
        if counter.totals:
            yield counter.words()
        counter.forget()

    return run


def by_language(batch: pa.RecordBatch):
    """Each language and its texts in a batch, a few MB at a time."""
    step = max(1, int(batch.num_rows * 4 * SLICE_BYTES / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, step):
        part, found = batch.slice(at, step), {}
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            found.setdefault(lang, []).append(text)
        yield from found.items()


def hash_counts(batches):
    """How often the hashes of words and pairs occur in (lang, text), by group."""
    known, held, n = {}, [], 0
    for batch in batches:
        for lang, texts in by_language(batch):
            split = words_of(texts)
            keys = np.fromiter(map(known.setdefault(lang, Keys(lang)).__getitem__, split), np.uint64, len(split))
            word = keys != 0
            held += [keys[word], phrase_keys([keys[:-1], keys[1:]])[word[:-1] & word[1:]]]
            n += len(held[-2]) + len(held[-1])
            if n > HELD_HASHES:
                yield grouped_hashes(held)
                held, n = [], 0
            if sum(map(len, known.values())) > KNOWN_WORDS:
                known = {}
    if n:
        yield grouped_hashes(held)


def grouped_hashes(held: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.concatenate(held) & np.uint64((HASH_GROUPS << 32) - 1)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts, keys = np.diff(first, append=len(keys)).astype("<u4").tobytes(), keys[first]
    edges = 4 * np.searchsorted(keys, np.arange(HASH_GROUPS + 1, dtype=np.uint64) << np.uint64(32))
    keys, groups = keys.astype("<u4").tobytes(), np.flatnonzero(np.diff(edges))
    spans = list(zip(edges[groups].tolist(), edges[groups + 1].tolist()))
    return pa.RecordBatch.from_arrays(
        [pa.array(groups, pa.int32()), pa.array([keys[a:b] for a, b in spans], pa.binary()),
         pa.array([counts[a:b] for a, b in spans], pa.binary())], names=["part", "hashes", "counts"])


def likely_hashes(texts: DataFrame, min_count: int) -> DataFrame:
    """The hashes (key) of words and pairs of (lang, text) that together occur
    ``min_count`` times or more.  Those of all frequent ones are among them."""

    def often(group: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(group[name].to_pylist()), "<u4") for name in ("hashes", "counts"))
        found, at = np.unique(hashes, return_inverse=True)
        found = found[np.bincount(at, counts) >= min_count].astype(np.int64)
        return pa.table({"key": found + (group["part"][0].as_py() << 32)})

    return texts.mapInArrow(hash_counts, "part int, hashes binary, counts binary").groupBy("part").applyInArrow(
        often, "key long")


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text_col: str = "text",
                     lang_col: str = "lang") -> list[DataFrame]:
    """For each length from 1 word on, the phrases (lang, phrase, n) that
    occur ``min_count`` times or more in a language.  The first frame also has
    each language's number of words, as that of the empty phrase."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def shared_filter(keys: DataFrame, n: int):
        bits = 1 << min(max(n * PHRASE_BITS, 1 << 16).bit_length(), MOST_BITS.bit_length() - 1)
        return spark.sparkContext.broadcast(hash_filter(keys, "key", bits))

    keys = materialize(likely_hashes(texts, min_count))
    likely, parts, found = shared_filter(keys, keys.count()), None, []
    for size in range(2, max(max_words, 2) + 1):
        runs = texts.mapInArrow(counted(size, likely, parts), RUN)
        # Runs meet in the partition of their first two words.
        merged = runs.repartition("lang", "head").groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
        phrase = F.when(F.length("tail") > 0, F.concat("head", F.lit(b" "), "tail")).otherwise(F.col("head"))
        counts = materialize(merged.where((F.col("n") >= min_count) | (F.length("head") == 0)).select(
            "lang", phrase.cast("string").alias("phrase"), "n"))
        frequent = counts.where("phrase like '% %'")
        found += [counts.where("phrase not like '% %'"), frequent] if size == 2 else [frequent]
        n = frequent.count()
        if not n or size >= max_words:
            break
        parts = shared_filter(frequent.select("lang", F.col("phrase").cast("binary")).mapInArrow(keys_of, "key long"), n)
    return found[:max_words]


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, k: int = PER_LANGUAGE,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``k`` best phrases of 2 to ``max_words`` words of each language.

    With ``a`` occurrences of a phrase among ``n`` words, and ``l`` and ``r`` of
    the two parts that a cut leaves, a cut scores floor(1000 * a * n / (l * r)).
    The cut with the lowest score counts, the first of equal ones.  Phrases that
    only occur within a longer frequent one are left out.

    Words are what white space separates, with A-Z in lower case; phrases don't
    cross punctuation or line ends.  Null texts are empty, a null language is
    'und'.  Repeated rows count again, and long texts count whole.  An empty
    table, or one without frequent phrases, gives no rows."""
    by_size = frequent_phrases(docs, max_words, min_count, text_col, lang_col)
    counts = by_size[0]
    for longer in by_size[1:]:
        counts = counts.unionByName(longer)
    counts = counts.select("lang", "phrase", "n")
    split = F.split("phrase", " ")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), split.alias("words"))

    # A phrase inside a longer one of the same count is also inside one that is
    # a single word longer.
    def cut(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inside = phrases.where(size > 2).select("lang", F.explode(F.array(cut(1, size - 1), cut(2, size - 1))).alias("phrase"),
                                            F.col("a").alias("longer"))
    free = phrases.select("lang", "phrase", "a", F.lit(None).cast("long").alias("longer")).unionByName(
        inside.select("lang", "phrase", F.lit(None).cast("long").alias("a"), "longer")).groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max("longer").alias("longer")).where("longer is null or longer < a")
    free = free.select("lang", "phrase", "a", split.alias("words"))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", F.explode(F.array(
        F.struct(F.lit("l").alias("side"), cut(1, F.col("cut")).alias("part")),
        F.struct(F.lit("r").alias("side"), cut(F.col("cut") + 1, size - F.col("cut")).alias("part")))).alias("p"))
    of_parts = counts.where("phrase <> ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("m"))
    sides = parts.select("lang", "phrase", "a", "cut", "p.side", "p.part").join(of_parts, ["lang", "part"]).groupBy(
        "lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("side") == "l", F.col("m"))).alias("l"),
                                          F.max(F.when(F.col("side") == "r", F.col("m"))).alias("r"))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    # Products may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div "
                   "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = sides.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("b"))
    top = ranked_within(
        best.select("lang", F.struct("b.score", "a").alias("score"), F.struct("phrase", "b.l", "b.r", "n").alias("key")),
        ["lang"], k, key_col="key")
    return top.select("lang", "rank", "key.phrase", "score.a", "key.l", "key.r", "key.n", "score.score")
