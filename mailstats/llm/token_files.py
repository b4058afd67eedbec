"""Training sets of token ids as compressed files.

Documents are encoded in ascending order of their ids, each with an end id
after it, and packed into segments of whole documents (see
:mod:`mailstats.llm.range_coder`).  Segments lie in Parquet files, so the
session's storage holds them; each can be read by itself.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import accumulate, chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.llm.range_coder import read_segment, write_segment
from mailstats.llm.texts import slices
from mailstats.llm.units import Units, in_parts, is_byte_level, library_ids
from mailstats.session import ship_package

#: Ids from which a segment is complete.  It holds whole documents, so a very
#: long one makes it larger.
SEGMENT_IDS = 4_000_000


@lru_cache(maxsize=1)
def column_ids(model: bytes):
    """A function from a column of texts to their ids, in the form of
    :meth:`Units.ids`, and the bits of the largest id.  A worker keeps it, with
    the units that it remembers, for its next tasks."""
    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(model.decode()), json.loads(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bits = max(tokenizer.get_vocab(with_added_tokens=True).values()).bit_length()
    if is_byte_level(spec):
        ids = library_ids(tokenizer, spec)
        return Units(spec, lambda new: [array("I", i).tobytes() for i in ids(new)]).ids, bits

    def whole(texts: pa.Array):
        first = 0
        for part in slices(texts):
            found = [e.ids for e in tokenizer.encode_batch_fast([t or "" for t in part], add_special_tokens=False)]
            yield first, np.array(list(map(len, found)), np.int64), np.array(list(chain.from_iterable(found)), np.uint32)
            first += len(part)

    return whole, bits


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Writes the ids of all documents to the new folder ``path``.  Null and
    empty texts have only the end id.  Rows without an id come first; rows
    with equal ids are ordered by their texts."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches):
        encode, bits = column_ids(model.value)
        part, number = TaskContext.get().partitionId(), 0
        held, parts, n = [], [], 0

        def complete():
            data = write_segment(held, np.frombuffer(b"".join(parts), "<u4"), bits)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                                               pa.array([n], pa.int64()), pa.array([data], pa.binary())],
                                              names=["part", "segment", "n_ids", "data"])

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            docs = batch.column(0).to_pylist()
            # A long text comes in several parts.
            own = ((first + k, part) for first, sizes, ids in encode(batch.column(1))
                   for k, part in enumerate(in_parts(ids, sizes)))
            for k, found in groupby(own, itemgetter(0)):
                before = len(parts)
                parts += [*map(itemgetter(1), found), end]
                size = sum(map(len, parts[before:])) // 4
                held.append((docs[k], size))
                n += size
                if n >= SEGMENT_IDS:
                    yield complete()
                    number, held, parts, n = number + 1, [], [], 0
        if held:
            yield complete()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).repartitionByRange(
        "doc").sortWithinPartitions("doc", "text")
    ordered.mapInArrow(segments, "part int, segment int, n_ids long, data binary").write.parquet(path)


def index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Reads token files back.  Per document: the ids of all documents before
    it (``start``), its own with the end id (``n_tokens``), and their CRC-32
    as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    files = spark.read.parquet(path)
    # A few numbers for each segment of millions of ids.
    sizes = files.select("part", "segment", "n_ids").orderBy("part", "segment").collect()
    starts = {(r["part"], r["segment"]): start
              for r, start in zip(sizes, accumulate((r["n_ids"] for r in sizes), initial=0))}
    known = spark.sparkContext.broadcast(starts)

    def documents(batches):
        for batch in batches:
            for part, segment, data in zip(*(c.to_pylist() for c in batch.columns)):
                docs, ids = read_segment(data)
                edges = [0, *accumulate(n for _, n in docs)]
                start, raw = known.value[part, segment], ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in docs], pa.int64()), pa.array([start + e for e in edges[:-1]], pa.int64()),
                     pa.array([n for _, n in docs], pa.int64()),
                     pa.array([crc32(raw[4 * a:4 * b]) for a, b in zip(edges, edges[1:])], pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"])

    return files.select("part", "segment", "data").mapInArrow(
        documents, f"{id_col} long, start long, n_tokens long, ids_crc32 long")
