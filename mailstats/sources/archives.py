"""Zip archives of mailbox exports to messages.

Each archive is one row ``(archive_id, path, modified, length, content)``.
Only archives whose file name ends ``_xml.zip`` are text exports; the name
filter is applied before ``content`` is read, so other archives are never
loaded.  Archives are opened on the executors, one Arrow batch at a time: a
member is inflated only when its name and declared size already make it
eligible, and its bytes are decoded on the JVM with the same expression as
raw files.  An archive that cannot be opened yields an error row instead of
failing the job.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.session import ship_package

ARCHIVE_SUFFIX = "_xml.zip"

UNPACKED_SCHEMA = (
    "archive_id bigint, folder string, kind string, member string, content binary, "
    "n_members bigint, n_messages bigint, error string"
)

_HIDDEN = re.compile(r"(?:^|/)[_.]")


def member_is_eligible(name: str, size: int, extensions=P.EXTENSIONS,
                       max_bytes: int = P.MAX_BYTES) -> bool:
    """A member becomes a message when its name ends with an accepted
    extension (case-sensitive), it holds 1 to ``max_bytes`` bytes, and no
    '/'-separated segment of its name starts with '_' or '.'."""
    return (name.endswith(tuple(extensions)) and 0 < size <= max_bytes
            and _HIDDEN.search(name) is None)


_READ_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError,
                NotImplementedError, RuntimeError)


def _unpack_batches(batches):
    """Open each archive of each Arrow batch.  A damaged member gives an error
    row with its name and leaves the archive's other members as they are; an
    archive that cannot be opened gives a single error row."""
    for pdf in batches:
        out = []
        for archive_id, folder, content in zip(pdf["archive_id"], pdf["folder"], pdf["content"]):
            rows, damaged = [], []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    infos = [i for i in zf.infolist() if not i.is_dir()]
                    for info in infos:
                        if not member_is_eligible(info.filename, info.file_size):
                            continue
                        try:
                            rows.append((archive_id, folder, "member", info.filename, zf.read(info),
                                         None, None, None))
                        except _READ_ERRORS as exc:
                            damaged.append((archive_id, folder, "error", info.filename, None, None, None,
                                            f"{info.filename}: {type(exc).__name__}: {exc}"))
                    rows.append((archive_id, folder, "summary", None, None, len(infos), len(rows), None))
            except _READ_ERRORS as exc:
                damaged = []
                rows = [(archive_id, folder, "error", None, None, None, None, f"{type(exc).__name__}: {exc}")]
            out.extend(rows + damaged)
        yield pd.DataFrame(out, columns=["archive_id", "folder", "kind", "member", "content",
                                         "n_members", "n_messages", "error"])


def selected_archives(archives: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Archives whose file name ends with ``suffix``, with the folder that each
    unpacks to."""
    name = T.last_segment(F.col("path"))
    return archives.where(name.endswith(suffix)).select(
        "archive_id", F.regexp_replace(name, r"\.zip\z", "").alias("folder"), "content")


def open_archives(archives: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Selected archives opened: one 'member' row per eligible member (raw
    bytes), one 'summary' row per readable archive, one 'error' row per
    archive or member that cannot be read."""
    ship_package(archives.sparkSession)
    return selected_archives(archives, suffix).mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def unpack_archives(opened: DataFrame) -> DataFrame:
    """Members as messages: (archive_id, folder, member, text)."""
    return opened.where(F.col("kind") == "member").select(
        "archive_id", "folder", "member", T.decode_text(F.col("content")).alias("text"))


def archive_member_counts(opened: DataFrame) -> DataFrame:
    """Per readable archive: file members and eligible members."""
    return opened.where(F.col("kind") == "summary").select(
        "archive_id", "folder", "n_members", "n_messages")


def unreadable_archives(opened: DataFrame) -> DataFrame:
    """Archives that could not be opened, and those with damaged members, with
    one error each."""
    return opened.where(F.col("kind") == "error").select("archive_id", "folder", "error")


MEMBER_SCHEMA = "archive_id bigint, path string, digest string, damaged boolean"


def _member_digests(batches):
    """One row per name in an archive; the last member of a name counts.  An
    archive that cannot be opened has none."""
    for pdf in batches:
        out = []
        for archive_id, folder, content in zip(pdf["archive_id"], pdf["folder"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in {i.filename: i for i in zf.infolist() if not i.is_dir()}.values():
                        digest = hashlib.sha256()
                        try:
                            with zf.open(info) as member:
                                while part := member.read(1 << 20):
                                    digest.update(part)
                            found = digest.hexdigest()
                        except _READ_ERRORS:
                            found = None
                        out.append((archive_id, f"{folder}/{info.filename}", found, found is None))
            except _READ_ERRORS:
                continue
        yield pd.DataFrame(out, columns=["archive_id", "path", "digest", "damaged"])


def archive_members(archives: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Every file member of the selected archives, whatever its name or size:
    the path it unpacks to and the SHA-256 of its bytes, or that it is damaged.
    Members are read piece by piece and none leaves its task."""
    ship_package(archives.sparkSession)
    return selected_archives(archives, suffix).mapInPandas(_member_digests, MEMBER_SCHEMA)


def verify_unpacked(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Compares archives with the files unpacked from them: per archive and path
    'same', 'changed', 'missing', 'damaged' (the member can't be read) or
    'extra' (the archive has no such member, or can't be opened or is not a text
    export), with the newest such file's id."""
    unpacked = files.where("archive_id is not null").groupBy("archive_id", "path").agg(
        F.max(F.struct("modified", "file_id", F.sha2("content", 256).alias("digest"))).alias("file"))
    status = (
        F.when(F.col("damaged"), "damaged").when(F.col("file").isNull(), "missing").when(F.col("damaged").isNull(), "extra")
        .when(F.col("digest") == F.col("file.digest"), "same").otherwise("changed"))
    return archive_members(archives).join(unpacked, ["archive_id", "path"], "full_outer").select(
        "archive_id", "path", status.alias("status"), "file.file_id")
