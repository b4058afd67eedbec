"""One corpus from several sources that partly hold the same messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import headers as H
from mailstats.functions import text as T
from mailstats.session import materialize


def unified_corpus(sources: dict[str, DataFrame]) -> DataFrame:
    """Each message once, from the first source that has it.

    ``sources`` are frames (source_id, member, text) by name, in order of
    preference; within one, the smallest id and then member describes the
    message.  Messages are copies if sender, time, topic and body are equal.
    ``n_copies`` adds up to the number of input rows.

    Texts are read once.  Which copy to keep is settled on digests; the texts
    of the others are dropped where they lie or in the one join that follows."""
    rows = None
    for order, (name, source) in enumerate(sources.items()):
        part = source.select(F.lit(order).alias("order"), F.lit(name).alias("source"), F.col("source_id").cast("long"),
                             F.col("member").cast("string"), "text")
        rows = part if rows is None else rows.unionByName(part)
    headed = rows.select("*", T.strip_headers(F.col("text")).alias("body"), *H.headers(F.col("text")))
    # The row number is fixed by writing it; ids alone may repeat in an archive.
    headed = materialize(headed.select(
        "order", "source", "source_id", "member", "sent", "sender", "text", F.monotonically_increasing_id().alias("row"),
        H.copy_digest(F.col("sender"), F.col("sent"), F.col("topic"), F.col("body")).alias("copy")))
    first = headed.groupBy("copy").agg(
        F.min(F.struct("order", "source_id", "member", "row")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return headed.join(first.select("first.row", "n_copies"), "row").select(
        "source", "source_id", "member", "sent", "sender", "text", "n_copies")
