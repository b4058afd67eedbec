"""Restartable, incremental build of the messages table.

The table lives in a folder of commits, ``commit-00001``, ``commit-00002``,
...  A run compares the newest version of every path in the file table
with the version last committed for that path, and reads content only for
paths that are new or have a newer version.  It writes, inside one new
commit folder, the message rows of those versions that are eligible
(``messages``) and then the version of every changed path (``versions``).
The Spark job commit of ``versions`` (its ``_SUCCESS`` marker) commits the
whole folder: output and progress become visible together.  A run stopped
at any point leaves a folder without that marker, which readers ignore and
the next run supersedes.

The current table is, per path, the message row of the path's latest
committed version; a path whose latest version is not eligible has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.operators.joins import join_checked
from mailstats.sources.files import MESSAGE_COLUMNS, eligible, to_messages

COMMIT_PREFIX = "commit-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _commits(spark: SparkSession, table_dir: str) -> tuple[list[int], int]:
    """Committed sequence numbers, and the highest number used by any run."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return [], 0
    committed, highest = [], 0
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(COMMIT_PREFIX)):
            continue
        seq = int(name[len(COMMIT_PREFIX):])
        highest = max(highest, seq)
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "versions/_SUCCESS")
        if fs.exists(marker):
            committed.append(seq)
    return sorted(committed), highest


def _commit_path(table_dir: str, seq: int) -> str:
    return f"{table_dir.rstrip('/')}/{COMMIT_PREFIX}{seq:05d}"


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Per path, the latest committed version (path, file_id, modified, eligible)."""
    seqs, _ = _commits(spark, table_dir)
    if not seqs:
        return None
    versions = spark.read.parquet(*[f"{_commit_path(table_dir, s)}/versions" for s in seqs])
    latest = versions.groupBy("path").agg(
        F.max_by(F.struct("file_id", "modified", "eligible"), F.col("seq")).alias("v"))
    return latest.select("path", "v.file_id", "v.modified", "v.eligible")


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current messages table of a commit folder."""
    seqs, _ = _commits(spark, table_dir)
    if not seqs:
        return spark.createDataFrame(
            [], "msg_id bigint, mailbox string, path string, modified timestamp, text string")
    rows = spark.read.parquet(*[f"{_commit_path(table_dir, s)}/messages" for s in seqs])
    current = committed_versions(spark, table_dir).where("eligible").select(F.col("file_id").alias("msg_id"))
    return rows.join(current, "msg_id", "left_semi").select(*MESSAGE_COLUMNS)


def pending_versions(files: DataFrame, committed: DataFrame | None,
                     extensions=P.EXTENSIONS, max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Newest version per path that is not yet committed: a new path, or a
    later (modified, file_id) than the committed one.  Metadata only."""
    newest = files.groupBy("path").agg(
        F.max(F.struct("modified", "file_id", "length")).alias("n")).select(
        "path", F.col("n.modified").alias("modified"), F.col("n.file_id").alias("file_id"),
        F.col("n.length").alias("length"))
    if committed is not None:
        c = committed.select("path", F.struct("modified", "file_id").alias("c"))
        newest = newest.join(c, "path", "left").where(
            F.col("c").isNull() | (F.struct("modified", "file_id") > F.col("c"))).drop("c")
    return newest.withColumn(
        "eligible", eligible(F.col("path"), F.col("length"), extensions, max_bytes))


def run_increment(spark: SparkSession, files: DataFrame, table_dir: str,
                  stop_before_commit: bool = False) -> int:
    """Add one commit for everything pending; returns the number of changed
    paths (0 when there was nothing to do, in which case nothing is
    written).  ``stop_before_commit`` leaves the run unfinished after the
    message rows are written, as a stop at that moment would."""
    meta = files.select("file_id", "path", "modified", "length")
    pending = pending_versions(meta, committed_versions(spark, table_dir)).persist()
    try:
        n = pending.count()
        if n == 0:
            return 0
        _, highest = _commits(spark, table_dir)
        seq = highest + 1
        target = _commit_path(table_dir, seq)
        wanted = pending.where("eligible").select("file_id")
        rows = join_checked(files, wanted, "file_id", "left_semi")
        to_messages(rows).write.parquet(f"{target}/messages")
        if stop_before_commit:
            return n
        pending.select("path", "file_id", "modified", "eligible", F.lit(seq).alias("seq")) \
            .write.parquet(f"{target}/versions")
        return n
    finally:
        pending.unpersist()
