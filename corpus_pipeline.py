"""From raw documents to token ids: judge quality, keep one of each group of
near copies, cut passages that repeat or belong to a benchmark, encode.

Each stage reads what the one before wrote, so a failed run goes on from the
last complete stage when it is given its folder again, and no plan grows over
the whole pipeline.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from mailstats.llm import decontaminate, near_copies, quality, repeats, transducer
from mailstats.llm.units import tokenizer_file
from mailstats.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.
    Copies share at least 80 per cent of their 5-word shingles."""
    return near_copies.one_of_each(docs, size=5, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-word passages that an earlier document holds."""
    return with_length(repeats.remove_repeats(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of the folder's benchmark items."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return with_length(decontaminate.remove_passages(docs, items))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    return transducer.encode_texts(docs, tokenizer_file())


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where present, that of the present text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.selectExpr(*[f"cast(length(text) as {kind.simpleString()}) as n_chars" if c == "n_chars" else f"`{c}`"
                             for c in docs.columns])


STAGES = [
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("repeats", without_repeats),
    ("benchmark", without_benchmark),
    ("token_ids", encoded),
]


def exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's
    result.  Each stage's output stays in ``folder``, by default a new one
    beside the checkpoints.

    Stages that an earlier run completed there are read, not repeated.  What a
    stopped stage left behind is neither read nor removed: the stage writes
    beside it."""
    folder = folder or run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        tries = (f"{folder.rstrip('/')}/{name}-{k}" for k in count())
        path = next(p for p in tries if exists(spark, f"{p}/_SUCCESS") or not exists(spark, p))
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
