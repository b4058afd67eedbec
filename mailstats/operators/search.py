"""A full-text index with word positions, and lookups in it."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.session import ship_package

# Bytes of a row group.  A lookup reads those whose range of words has the word.
ROW_GROUP_BYTES = 8 << 20

_RUN = re.compile(P.LETTER_TOKEN)


def _postings(batches):
    """Merges a message's repeats of a word where the message is read, so one
    row per word and message is shuffled instead of one per token."""
    for batch in batches:
        words, ids, positions = [], [], []
        for msg_id, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found: dict[str, list[int]] = {}
            runs = _RUN.finditer(body)
            # Text before the first word is an empty token of its own.
            first = next(runs, None)
            if first is None:
                continue
            at = 1 if first.start() else 0
            found[first[0].lower()] = [at]
            for at, run in enumerate(runs, at + 1):
                found.setdefault(run[0].lower(), []).append(at)
            words += found
            positions += found.values()
            ids += [msg_id] * len(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(ids, pa.int64()), pa.array(map(len, positions), pa.int64()),
             pa.array(positions, pa.list_(pa.int32()))], names=["word", "msg_id", "n", "positions"])


def search_index(messages: DataFrame) -> DataFrame:
    """Per word, in lower case, and message that has it: how often, and at
    which token positions.  Words are the non-empty letter tokens of bodies."""
    ship_package(messages.sparkSession)
    return messages.select("msg_id", T.strip_headers(F.col("text")).alias("body")).mapInArrow(
        _postings, "word string, msg_id long, n long, positions array<int>")


def write_index(index: DataFrame, out_path: str) -> DataFrame:
    """Writes an index sorted by word and message, and returns it as read back.

    Files hold ranges of (word, message), so a frequent word is split over
    several and a lookup skips every file, row group and page without it."""
    (index.repartitionByRange("word", "msg_id").sortWithinPartitions("word", "msg_id")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(out_path))
    return read_index(index.sparkSession, out_path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, msg_id long, n long, positions array<int>").parquet(path)


def phrase_words(phrase: str) -> list[str]:
    return [run.lower() for run in _RUN.findall(phrase)]


def messages_with_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Messages with the words of ``phrase`` in this order and none between,
    and the positions where they start: (msg_id, positions).  Reads only the
    phrase's words; a phrase without words is in no message."""
    words = phrase_words(phrase)
    if not words:
        return index.select("msg_id", "positions").limit(0)
    # Where the phrase would start if a position is that of its k-th word.
    offsets = F.create_map(*[x for word in dict.fromkeys(words) for x in (
        F.lit(word), F.array(*[F.lit(k) for k, w in enumerate(words) if w == word]))])
    starts = index.where(F.col("word").isin(words)).select(
        "msg_id", "positions", F.explode(offsets[F.col("word")]).alias("k")).select(
        "msg_id", F.explode("positions").alias("at"), "k")
    return starts.groupBy("msg_id", (F.col("at") - F.col("k")).alias("start")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") == len(words)).groupBy("msg_id").agg(
        F.sort_array(F.collect_list("start")).alias("positions"))
