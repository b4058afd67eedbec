"""Message files and archives read straight from a directory tree.

``binaryFile`` lists the tree on the executors' file system, recursively,
and yields ``(path, modificationTime, length, content)``.  Filters on
``length`` and the name glob are applied while listing, so oversized files
and other extensions are never read.  The rows are shaped like the file
table (``file_id, path, modified, length, content``) with ``path`` relative
to the root, so every job built on the file table runs on a directory too.

Like any Spark file source, the scan skips files and folders whose names
start with ``_`` or ``.`` and zero-byte files; those are not messages under
the eligibility rules anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.sources.files import eligible, to_messages

NO_LOCATIONS = "spark.sql.sources.ignoreDataLocality"


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as file sources report it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _relative(spark: SparkSession, path_col, root: str):
    """Path relative to ``root``: the listed path without the root prefix."""
    prefix = qualified(spark, root) + "/"
    return F.when(path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)) \
        .otherwise(path_col)


def listed(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """``binaryFile`` rows of all files below ``paths``.  The listing goes to the
    driver; the location of each small file's blocks would make it about 30 per
    cent larger, so it is not asked for."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    before = spark.conf.get(NO_LOCATIONS, None)
    spark.conf.set(NO_LOCATIONS, "true")
    try:
        return reader.load(paths)
    finally:
        if before is None:
            spark.conf.unset(NO_LOCATIONS)
        else:
            spark.conf.set(NO_LOCATIONS, before)


def in_fewer_tasks(files: DataFrame) -> DataFrame:
    """Spark counts 4 MB for opening a file, which gives a task about 32 small
    ones.  Each task reports to the driver, so up to 16 are joined where there
    are many more than cores."""
    n = files.rdd.getNumPartitions()
    return files.coalesce(max(n // 16, 4 * files.sparkSession.sparkContext.defaultParallelism))


def scan_files(spark: SparkSession, root: str, glob: str | None = None,
               max_bytes: int | None = P.MAX_BYTES) -> DataFrame:
    """The file table of a directory tree (any depth).  ``file_id`` is a
    64-bit hash of the relative path and modification time, stable across
    rescans of an unchanged file."""
    files = listed(spark, root, glob)
    if max_bytes is not None:
        files = files.where(F.col("length") <= max_bytes)
    rel = _relative(spark, F.col("path"), root)
    return files.select(
        F.xxhash64(rel, F.col("modificationTime")).alias("file_id"),
        rel.alias("path"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def scan_messages(spark: SparkSession, root: str, extensions=P.EXTENSIONS,
                  max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Messages of a directory tree: eligible files, decoded, mailbox
    tagged.  The extension glob and the size bound are applied at listing.  A
    tree holds one version of each path, so nothing is compared or shuffled."""
    glob = "*.{" + ",".join(e.lstrip(".") for e in extensions) + "}"
    files = in_fewer_tasks(scan_files(spark, root, glob, max_bytes))
    return to_messages(files.where(eligible(F.col("path"), F.col("length"), extensions, max_bytes)))


def scan_archives(spark: SparkSession, root: str, pattern: str = "*_xml.zip") -> DataFrame:
    """Zip archives under ``root`` as the archive table
    ``(archive_id, path, modified, length, content)``; open them with
    :func:`mailstats.sources.archives.open_archives`."""
    files = listed(spark, root, pattern)
    rel = _relative(spark, F.col("path"), root)
    return files.select(
        F.xxhash64(rel, F.col("modificationTime")).alias("archive_id"),
        rel.alias("path"), F.col("modificationTime").alias("modified"), "length", "content")


def scan_named(spark: SparkSession, root: str, targets: list[str],
               extensions=P.EXTENSIONS, max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Messages of named parts of a tree: ``targets`` are paths relative to
    ``root``, folders ending with '/' (read recursively) and single files
    (whose extension may be in any case).  Only the targets are listed."""
    from mailstats.sources.files import scan_paths

    base = root.rstrip("/")
    files = listed(spark, [f"{base}/{t}" for t in targets]).where(F.col("length") <= max_bytes)
    rel = _relative(spark, F.col("path"), root)
    table = files.select(
        F.xxhash64(rel, F.col("modificationTime")).alias("file_id"), rel.alias("path"),
        F.col("modificationTime").alias("modified"), "length", "content")
    wanted = spark.createDataFrame([(t,) for t in targets], "target string")
    return scan_paths(table, wanted, extensions, max_bytes)
