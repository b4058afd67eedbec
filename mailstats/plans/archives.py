"""Archive jobs over a tables folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mailstats.operators import recipients as R
from mailstats.plans.corpus import report_sections, write_report
from mailstats.plans.tables import read_table
from mailstats.session import run_folder
from mailstats.sources import archives as A


def opened_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table opened on the executors.  Archives are large rows;
    Arrow batches into Python are bounded by bytes
    (``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MiB by default) as
    well as by rows, so a batch holds only as many archives as fit."""
    return A.open_archives(read_table(spark, tables_dir, "mail_archives"))


def unpack_archives(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Unpack the text-export archives into messages, writing the members
    with their folder and, as a side output, the archives that could not
    be read.  Archives are opened once for both outputs."""
    out_path = out_path or run_folder(spark, "unpacked")
    opened = opened_archives(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        members = A.unpack_archives(opened)
        members.write.partitionBy("folder").parquet(f"{out_path}/messages")
        A.unreadable_archives(opened).write.parquet(f"{out_path}/unreadable")
    finally:
        opened.unpersist()
    # The given schema keeps folder names such as "007" as they are, and reads
    # a result without members as an empty table.
    return spark.read.schema(members.schema).parquet(f"{out_path}/messages").select("archive_id", "folder", "member", "text")


def archive_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable text-export archive: file members and members that become
    messages."""
    return A.archive_member_counts(opened_archives(spark, tables_dir))


def archive_top_recipients(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The 100 top recipients over the messages unpacked from the archives."""
    members = A.unpack_archives(opened_archives(spark, tables_dir))
    keyed = members.selectExpr("concat(archive_id, '/', member) as msg_id", "text")
    return R.top_recipients(R.all_recipients(keyed), k)


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-export archives that cannot be opened, with the read error."""
    opened = opened_archives(spark, tables_dir)
    names = read_table(spark, tables_dir, "mail_archives").select("archive_id", "path")
    return A.unreadable_archives(opened).join(names, "archive_id").select("archive_id", "path", "error")


def verify_unpacked_archives(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Check the unpacked files of the export against their archives.  Writes
    the full result and the list of members to unpack again."""
    out_path = out_path or run_folder(spark, "verified_archives")
    A.verify_unpacked(read_table(spark, tables_dir, "mail_archives"), read_table(spark, tables_dir, "export_files")).write.parquet(
        f"{out_path}/members")
    checked = spark.read.parquet(f"{out_path}/members")
    checked.where("status in ('missing', 'changed')").write.parquet(f"{out_path}/unpack_again")
    return checked


def archive_report(spark: SparkSession, tables_dir: str, out_path: str | None = None, k: int = 100) -> DataFrame:
    """The main job on zipped mailbox exports: writes the report, the unpacked
    messages and the list of unreadable archives and damaged members, and
    returns the report's sections."""
    out_path = out_path or run_folder(spark, "archive_report")
    members = unpack_archives(spark, tables_dir, f"{out_path}/unpacked")
    write_report(members.selectExpr("concat(archive_id, '/', member) as msg_id", "text"), out_path, k)
    return report_sections(spark, out_path)
