"""Near-duplicate messages by MinHash with banded locality-sensitive hashing.

A message is represented by its set of distinct non-empty letter tokens,
lower-cased; messages with fewer than ``min_tokens`` such tokens are left
out.  Similarity is the Jaccard index of two sets.

1. Token sets are computed once and checkpointed to the shared checkpoint
   folder for the branches below (nothing stays cached after the result is
   read); messages with identical sets are collapsed to one set row (a hash
   aggregate with a partial step, so a large group of copies folds map-side).
2. Each distinct set gets ``bands * rows`` min-hashes, computed as one
   code-generated aggregate over its exploded tokens.  Two sets meet when all ``rows`` hashes of
   some band agree; with 10 bands of 5 rows a pair with Jaccard 0.9 meets
   with probability above 0.9998, one with 0.5 with about 0.27.
3. Sets that meet are mostly less similar than asked for, and their number grows
   with the square of the corpus.  So each set carries a bit map of its tokens:
   the bits in which two differ bound what the sets can share, and the join
   itself drops pairs that can't be similar enough.
4. The rest is verified with the exact Jaccard index and kept at or
   above ``min_similarity``, so reported values are exact.
5. Set pairs expand to message pairs; messages with identical sets pair
   with similarity 1.0.  The expansion is as large as the output itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.session import materialize

BANDS = 10
ROWS = 5
MIN_TOKENS = 5
MIN_SIMILARITY = 0.8
#: Words of 64 bits in a set's bit map.
BIT_WORDS = 8


def token_sets(messages: DataFrame, min_tokens: int = MIN_TOKENS, keep: list[str] | None = None) -> DataFrame:
    """Sorted distinct non-empty letter tokens, ASCII-lower-cased, with the
    columns of ``keep``.  The
    tokens are extracted, joined with spaces and lower-cased as one string:
    they hold only ASCII letters and ``{ | } ?``, so ``lower`` is exactly
    ASCII lower-casing; the rest are native array functions."""
    body = T.strip_headers(F.col("text"))
    runs = F.regexp_extract_all(body, F.lit(P.LETTER_TOKEN), 0)
    words = F.split(F.lower(F.array_join(runs, " ")), " ")
    distinct = F.array_sort(F.array_distinct(F.array_remove(words, "")))
    return messages.select("msg_id", distinct.alias("tokens"), *(keep or [])).where(F.size("tokens") >= min_tokens)


def minhash_buckets(sets: DataFrame, bands: int, rows: int, also: dict[str, Column] | None = None) -> DataFrame:
    """(set_key, band, bucket) for every band of every set, with the aggregates
    of ``also`` over the set's tokens ``t``.

    Tokens are exploded and each of the ``bands * rows`` seeded hashes is a
    plain column, so the minima are one code-generated hash aggregate whose
    partial step runs before the shuffle (a set's tokens sit in one task, so
    each set leaves its task as a single row)."""
    n = bands * rows
    exploded = sets.select("set_key", F.explode("tokens").alias("t"))
    minima = exploded.groupBy("set_key").agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("t"))).alias(f"h{i}") for i in range(n)],
        *[total.alias(name) for name, total in (also or {}).items()])
    keys = F.array(*[
        F.struct(F.lit(j).alias("band"),
                 F.xxhash64(F.lit(j), *[F.col(f"h{j * rows + r}") for r in range(rows)]).alias("bucket"))
        for j in range(bands)])
    return minima.select("set_key", *(also or {}), F.inline(keys))


def token_bits() -> dict[str, Column]:
    """Aggregates over tokens ``t``: their number and their bit map."""
    place = F.xxhash64(F.lit(-1), F.col("t"))
    word = place.bitwiseAND(F.lit(BIT_WORDS - 1))
    bit = F.expr("shiftleft(1L, cast(shiftright(xxhash64(-1, t), 32) & 63 as int))")
    return {"size": F.count(F.lit(1))} | {
        f"bits{i}": F.bit_or(F.when(word == i, bit).otherwise(F.lit(0))) for i in range(BIT_WORDS)}


def may_be_similar(a: str, b: str, min_similarity: float) -> Column:
    """False only if the Jaccard index of two sets with :func:`token_bits` is
    below ``min_similarity``.  Each bit in which they differ is a token that
    only one of them has."""
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    differ = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(BIT_WORDS)), F.lit(0))
    return (both - differ) * (1 + min_similarity) + 1e-6 >= both * (2 * min_similarity)


def jaccard(a, b):
    """Jaccard index of two token arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_messages(messages: DataFrame, bands: int = BANDS, rows: int = ROWS,
                            min_similarity: float = MIN_SIMILARITY,
                            min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Pairs (msg_a < msg_b) of messages whose token sets have Jaccard index at
    least ``min_similarity``, found by banded MinHash and verified exactly."""
    words = token_sets(messages, min_tokens).select("msg_id", F.array_join("tokens", " ").alias("words"))
    sets = materialize(words.withColumn("set_key", F.unhex(F.sha2("words", 256))))
    members = sets.select("set_key", "msg_id")
    distinct_sets = sets.groupBy("set_key").agg(F.any_value("words").alias("words")).select(
        "set_key", F.split("words", " ").alias("tokens"))

    buckets = minhash_buckets(distinct_sets, bands, rows, token_bits())
    a = buckets.alias("a")
    b = buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.set_key") < F.col("b.set_key")) & may_be_similar("a", "b", min_similarity))
        .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
        .distinct()
    )
    ta = distinct_sets.select(F.col("set_key").alias("ka"), F.col("tokens").alias("ta"))
    tb = distinct_sets.select(F.col("set_key").alias("kb"), F.col("tokens").alias("tb"))
    similar = (
        candidates.join(ta, "ka").join(tb, "kb")
        .select("ka", "kb", jaccard(F.col("ta"), F.col("tb")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    ma = members.select(F.col("set_key").alias("ka"), F.col("msg_id").alias("m1"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("msg_id").alias("m2"))
    across = similar.join(ma, "ka").join(mb, "kb").select(
        F.least("m1", "m2").alias("msg_a"), F.greatest("m1", "m2").alias("msg_b"), "similarity")
    copies = (
        ma.join(mb.withColumnRenamed("kb", "ka"), "ka")
        .where(F.col("m1") < F.col("m2"))
        .select(F.col("m1").alias("msg_a"), F.col("m2").alias("msg_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(copies)
