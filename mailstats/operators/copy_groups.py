"""Groups of identical and nearly identical messages.

A message is the set of its distinct words in lower case.  Sets that agree in
all min-hashes of a band are compared with one set of that band's bucket, not
with each other, and link if they really are similar.  Work and output so grow
with the messages, however many copies a text has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.operators.duplicates import MIN_TOKENS, jaccard, minhash_buckets, token_sets
from mailstats.operators.graph import connected_components, star_edges
from mailstats.session import materialize

# With 12 bands of 8 min-hashes, sets of similarity 0.9 meet in some band with
# probability 0.999, those of 0.7 with 0.51 and those of 0.5 with 0.05.
BANDS, ROWS = 12, 8
MIN_SIMILARITY = 0.7


def near_copy_groups(messages: DataFrame, bands: int = BANDS, rows: int = ROWS,
                     min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per message: the smallest id and the size of its group.

    Messages with equal word sets are one from the start; those with fewer
    than five words only if their texts are equal.  Two different sets link
    only if their Jaccard similarity is at least ``min_similarity``."""
    sets = token_sets(messages.select("msg_id", "text"), 0, ["text"])
    named = materialize(sets.select("msg_id", F.when(F.size("tokens") >= MIN_TOKENS, F.array_join("tokens", " ")).alias("words"),
                                    F.sha2("text", 256).alias("text_key")).select(
        "msg_id", "words", F.coalesce(F.sha2("words", 256), F.concat(F.lit("text "), "text_key")).alias("set_key")))
    distinct = materialize(named.where("words is not null").groupBy("set_key").agg(
        F.split(F.any_value("words"), " ").alias("tokens")))

    # In each band another set of a bucket may be its centre, so two similar
    # sets that one centre keeps apart can still meet at another.
    buckets = minhash_buckets(distinct, bands, rows).withColumn("node", F.concat(
        F.hex(F.xxhash64("band", "set_key")), F.lit(" "), "set_key"))
    meets = star_edges(buckets, ["band", "bucket"], "node").select(
        F.substring_index("src", " ", -1).alias("src"), F.substring_index("dst", " ", -1).alias("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    links = meets.join(distinct.select(F.col("set_key").alias("src"), F.col("tokens").alias("a")), "src").join(
        distinct.select(F.col("set_key").alias("dst"), F.col("tokens").alias("b")), "dst").where(
        jaccard(F.col("a"), F.col("b")) >= min_similarity).select("src", "dst")

    part = connected_components(materialize(links)).select(F.col("node").alias("set_key"), F.col("component").alias("part"))
    by_set = named.groupBy("set_key").agg(F.min("msg_id").alias("first"), F.count(F.lit(1)).alias("n")).join(
        part, "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
    by_set = materialize(by_set)
    groups = by_set.groupBy("part").agg(F.min("first").alias("group_id"), F.sum("n").alias("group_size"))
    return named.select("msg_id", "set_key").join(by_set.select("set_key", "part").join(groups, "part"), "set_key").select(
        "msg_id", "group_id", "group_size")
