"""Raw message files to the messages table.

Input is a table of listed files ``(file_id, path, modified, length, content)``
such as a directory scan produces.  Several rows may share a path when a
mailbox was re-exported; the newest version (latest ``modified``, then highest
``file_id``) is the current one.  A current file becomes a message when its
name ends ``.txt`` or ``.eml``, it holds 1 to 100,000 bytes, and no path
segment starts with ``_`` or ``.``.

The version check only needs the narrow metadata columns, so it runs over a
pruned scan; the wide ``content`` column is read once, filtered at the scan,
and never shuffled when the set of superseded ids is small enough to
broadcast (checked by count, see :func:`mailstats.operators.joins.join_checked`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.operators.joins import join_checked

MESSAGE_COLUMNS = ["msg_id", "mailbox", "path", "modified", "text"]


def version_key(modified="modified", file_id="file_id"):
    """One order-preserving number for (modified, file_id): microseconds
    times 2^64 plus file_id shifted to be non-negative, as decimal(38,0).
    A plain ``max`` over it is a hash aggregate with a fixed-width buffer,
    where a ``max`` over a struct would sort."""
    micros = F.unix_micros(F.col(modified)).cast("decimal(38,0)")
    shifted = F.col(file_id).cast("decimal(38,0)") + F.lit(Decimal(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(Decimal(2 ** 64)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def _multi_version_paths(meta: DataFrame) -> DataFrame:
    """Paths listed more than once, with the version key of their newest
    row.  A partial-then-final hash aggregate, so a path with very many
    versions never lands whole in one task."""
    return (
        meta.groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"), F.max(version_key()).alias("newest_key"))
        .where(F.col("n") > 1)
        .select("path", "newest_key")
    )


def superseded_ids(files: DataFrame) -> DataFrame:
    """file_ids of rows that a newer row of the same path replaces (latest
    ``modified``, then highest ``file_id`` wins).  Only the metadata of
    paths with several versions is joined back."""
    meta = files.select("file_id", "path", "modified")
    multi = _multi_version_paths(meta)
    return meta.join(multi, "path").where(version_key() < F.col("newest_key")).select("file_id")


def with_superseded_flag(files: DataFrame) -> DataFrame:
    """Metadata of every row with a boolean ``superseded``."""
    meta = files.select("file_id", "path", "modified", "length")
    multi = _multi_version_paths(meta.select("file_id", "path", "modified"))
    return meta.join(multi, "path", "left").select(
        "file_id", "path", "modified", "length",
        F.coalesce(version_key() < F.col("newest_key"), F.lit(False)).alias("superseded"),
    )


def eligible(path, length, extensions=P.EXTENSIONS, max_bytes=P.MAX_BYTES,
             any_case_extension=None):
    """The message rule on a file: accepted extension, 1 to ``max_bytes`` bytes, no
    hidden path segment."""
    ext = T.has_extension(path, extensions)
    if any_case_extension is not None:
        ext = F.when(any_case_extension, T.has_extension(path, extensions, any_case=True)).otherwise(ext)
    return ext & (length > 0) & (length <= max_bytes) & ~T.is_hidden(path)


def filter_extension(files: DataFrame, extensions=P.EXTENSIONS) -> DataFrame:
    """Rows whose path ends with an accepted extension (case-sensitive); a
    suffix test that Parquet scans receive as a pushed filter."""
    return files.where(T.has_extension(F.col("path"), extensions))


def filter_size(files: DataFrame, max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Rows of 1 to ``max_bytes`` bytes, inclusive; pushed to the scan."""
    return files.where((F.col("length") > 0) & (F.col("length") <= max_bytes))


def tag_folders(files: DataFrame) -> DataFrame:
    """Adds ``mailbox``: the first path segment, '' for a file in the root."""
    return files.withColumn("mailbox", T.mailbox_of(F.col("path")))


def current_files(files: DataFrame) -> DataFrame:
    """Rows of ``files`` that no newer row of the same path replaces."""
    return join_checked(files, superseded_ids(files), "file_id", "left_anti")


def to_messages(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode file rows into message rows (no filtering), with the columns of
    ``keep`` as they are."""
    return files.select(
        F.col("file_id").alias("msg_id"),
        T.mailbox_of(F.col("path")).alias("mailbox"),
        "path",
        "modified",
        T.decode_text(F.col("content")).alias("text"),
        *keep,
    )


def build_messages(files: DataFrame, extensions=P.EXTENSIONS,
                   max_bytes: int = P.MAX_BYTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """The messages table: current version per path, eligible files only,
    text decoded and line ends normalised, mailbox tagged.

    Columns: msg_id, mailbox, path, modified, text, and those of ``keep``.  The eligibility filter
    is applied before the version join so that it reaches the Parquet scan
    (length bounds and suffix tests appear as pushed filters)."""
    candidates = files.where(eligible(F.col("path"), F.col("length"), extensions, max_bytes))
    kept = join_checked(candidates, superseded_ids(files), "file_id", "left_anti")
    return to_messages(kept, keep)


def rejection_reason(superseded, path, length, extensions=P.EXTENSIONS,
                     max_bytes=P.MAX_BYTES):
    """First rule a file row breaks, or NULL when it becomes a message."""
    return (
        F.when(superseded, F.lit("superseded"))
        .when(~T.has_extension(path, extensions), F.lit("extension"))
        .when(T.is_hidden(path), F.lit("hidden"))
        .when(length == 0, F.lit("empty"))
        .when(length > max_bytes, F.lit("oversize"))
    )


def rejected_files(files: DataFrame, extensions=P.EXTENSIONS,
                   max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Quarantine report: each file row that does not become a message, with
    the first rule it breaks.  Reads only metadata columns."""
    flagged = with_superseded_flag(files)
    reason = rejection_reason(F.col("superseded"), F.col("path"), F.col("length"),
                              extensions, max_bytes)
    return (
        flagged.select("file_id", "path", "length", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def path_versions(files: DataFrame) -> DataFrame:
    """One row per path: the newest version's file_id, modified and length,
    and how many rows carry that path.  A single hash aggregate with map-side
    partial aggregation; the newest version is a max over a struct."""
    newest = F.max(F.struct("modified", "file_id", "length"))
    return files.groupBy("path").agg(
        newest.alias("v"), F.count(F.lit(1)).alias("n_versions")
    ).select(
        "path",
        F.col("v.file_id").alias("file_id"),
        F.col("v.modified").alias("modified"),
        F.col("v.length").alias("length"),
        "n_versions",
    )


def folder_prefixes(path):
    """Every '/'-terminated prefix of a path: 'a/b/c.txt' gives 'a/', 'a/b/'."""
    segments = F.split(path, "/")
    n = F.size(segments) - 1
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/")),
    )
    return F.when(n > 0, prefixes).otherwise(F.array().cast("array<string>"))


def scan_paths(files: DataFrame, targets: DataFrame, extensions=P.EXTENSIONS,
               max_bytes: int = P.MAX_BYTES) -> DataFrame:
    """Read only the named files and folders.

    ``targets`` has one string column ``target``: a folder when it ends with
    '/', else a file path, both relative to the corpus root.  A file under a
    folder target must pass every message rule; a named file may have its
    extension in any case.  Targets are matched by equi-joins (on the path,
    and on each folder prefix of the path), so any number of targets scales."""
    t = targets.select(F.col("target")).distinct()
    folder_t = t.where(F.col("target").endswith("/")).select(F.col("target").alias("prefix"))
    file_t = t.where(~F.col("target").endswith("/")).select(F.col("target").alias("path"))

    current = current_files(files.select("file_id", "path", "modified", "length"))
    by_folder = (
        current.select("file_id", "path", "length", F.explode(folder_prefixes(F.col("path"))).alias("prefix"))
        .join(folder_t, "prefix", "left_semi")
        .select("file_id", "path", "length", F.lit(False).alias("named"))
    )
    by_file = current.join(file_t, "path", "left_semi").select(
        "file_id", "path", "length", F.lit(True).alias("named"))
    matched = (
        by_folder.unionByName(by_file)
        .groupBy("file_id", "path", "length").agg(F.max("named").alias("named"))
        .where(eligible(F.col("path"), F.col("length"), extensions, max_bytes,
                        any_case_extension=F.col("named")))
        .select("file_id")
    )
    kept = join_checked(files, matched, "file_id", "left_semi")
    return to_messages(kept).select("msg_id", "mailbox", "path", "text")


def scan_lines(messages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per line: split at LF, a final LF adds no line, an empty text
    gives no rows.  With ``keep_empty`` an empty text gives one row with a
    NULL line instead, so per-message sums keep every message without a
    join back to the messages."""
    body = F.regexp_replace(F.col("text"), r"\n\z", "")
    lines = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\n"))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return messages.select("msg_id", explode(lines).alias("line_no", "line"))


def messages_from_table(table: DataFrame, id_col: str, raw_col: str) -> DataFrame:
    """A table with one whole message per row to (msg_id, text) with line
    ends normalised; NULL text becomes ''."""
    return table.select(
        F.col(id_col).alias("msg_id"), T.normalise_line_ends(F.col(raw_col)).alias("text")
    )
