"""Corpus jobs over a tables folder: building and checking the messages
table, the main report, and per-mailbox and per-message summaries."""

from __future__ import annotations

import datetime as dt
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailstats.functions import text as T
from mailstats.operators import corpus as C
from mailstats.operators import recipients as R
from mailstats.operators import words as W
from mailstats.plans.tables import MESSAGE_VIEWS_SQL, message_files, messages, ranked_sql, read_table
from mailstats.session import run_folder
from mailstats.sources import files as S
from mailstats.sources import incremental as I
from mailstats.sources.directory import scan_messages

# Largest output file the writers produce for one mailbox; a hot mailbox is
# split over several files instead of one huge one.
MAX_RECORDS_PER_FILE = 200_000


def write_messages(msgs: DataFrame, out_path: str) -> DataFrame:
    """Write the messages table partitioned by mailbox and return it as
    read back.  Rows are range-partitioned on (mailbox, msg_id) before the
    write: each task holds a contiguous run of mailboxes, so it writes into
    few partition folders, and a mailbox too large for one task is split
    across several by msg_id ranges instead of landing in a single task."""
    (msgs.repartitionByRange("mailbox", "msg_id")
     .write
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("mailbox")
     .parquet(out_path))
    spark = msgs.sparkSession
    # Files in the corpus root have mailbox '', which a partitioned write
    # stores as the null partition; a mailbox is never null, so map it back.
    # The given schema keeps names such as "007" as they are, and reads a corpus
    # without messages as an empty table.
    written = spark.read.schema(msgs.schema).parquet(out_path).withColumn("mailbox", F.coalesce("mailbox", F.lit("")))
    return written.select(*S.MESSAGE_COLUMNS)


def build_messages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the messages table from the raw file table and write it,
    partitioned by mailbox, to ``out_path`` (a new run folder by default)."""
    out_path = out_path or run_folder(spark, "messages")
    return write_messages(messages(spark, tables_dir), out_path)


def rejected_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the quarantine table of rejected file rows and return it."""
    out_path = out_path or run_folder(spark, "quarantine")
    S.rejected_files(message_files(spark, tables_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def merge_path_versions(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Merge per-path versions into a path-keyed target: a source row
    replaces the target row only when it is newer (later ``modified``, then
    higher ``file_id``); an equal or older source row leaves the target as
    it is, so merging the same input again changes nothing."""
    if target is None:
        return source
    t = target.select("path", F.struct("modified", "file_id", "length", "n_versions").alias("t"))
    s = source.select("path", F.struct("modified", "file_id", "length", "n_versions").alias("s"))
    newer = (F.col("t").isNull() | (F.col("s").isNotNull() & (
        F.struct(F.col("s.modified"), F.col("s.file_id")) > F.struct(F.col("t.modified"), F.col("t.file_id")))))
    merged = t.join(s, "path", "full_outer").select(
        "path", F.when(newer, F.col("s")).otherwise(F.col("t")).alias("v"))
    return merged.select("path", "v.file_id", "v.modified", "v.length", "v.n_versions")


def _snapshots(spark: SparkSession, target_path: str) -> tuple[list[str], int]:
    """Completed snapshot folders of a path-keyed target, oldest first, and
    the highest snapshot number any run has used."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], 0
    done, highest = [], 0
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot="):
            highest = max(highest, int(name.split("=", 1)[1]))
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    return sorted(done), highest


def merge_into_target(spark: SparkSession, target_path: str, source: DataFrame) -> DataFrame:
    """Merge per-path versions into the target at ``target_path``: the
    latest completed snapshot merged with ``source`` is written as a new
    snapshot, which becomes current only when its write commits.  A merge
    stopped part-way leaves the previous snapshot current; nothing is
    deleted."""
    done, highest = _snapshots(spark, target_path)
    current = spark.read.parquet(f"{target_path}/{done[-1]}") if done else None
    snapshot = f"{target_path}/snapshot={highest + 1:05d}"
    merge_path_versions(current, source).write.parquet(snapshot)
    return spark.read.parquet(snapshot).select("path", "file_id", "modified", "length", "n_versions")


def upsert_message_versions(spark: SparkSession, tables_dir: str,
                            target_path: str | None = None) -> DataFrame:
    """Merge the file table's versions into a path-keyed target table
    (a new one by default) and return the merged table."""
    target_path = target_path or run_folder(spark, "path_versions")
    return merge_into_target(spark, target_path, S.path_versions(message_files(spark, tables_dir)))


def scan_paths(spark: SparkSession, tables_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Read named parts of the corpus: ``targets`` are folders (ending in '/')
    and file paths, relative to the root.  By default, every top-level folder and
    every file in the corpus root by its own name."""
    files = message_files(spark, tables_dir)
    if targets is not None:
        return S.scan_paths(files, spark.createDataFrame([(t,) for t in targets], "target string"))
    folders = files.where(F.instr("path", "/") > 0).select(
        F.concat(F.substring_index("path", "/", 1), F.lit("/")).alias("target")).distinct()
    root_files = files.where(F.instr("path", "/") == 0).select(F.col("path").alias("target"))
    return S.scan_paths(files, folders.unionByName(root_files))


def messages_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of the live feed as a message with normalised line ends."""
    return S.messages_from_table(read_table(spark, tables_dir, "message_feed"), "delivery_id", "raw")


def folder_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of messages per mailbox folder."""
    return C.folder_message_counts(messages(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages scanned, wall-clock start and end, elapsed milliseconds."""
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    n = messages(spark, tables_dir).count()
    elapsed = int((time.monotonic() - t0) * 1000)
    ended = started + dt.timedelta(milliseconds=elapsed)
    return spark.createDataFrame(
        [(n, started, ended, elapsed)],
        "n_messages bigint, started timestamp, ended timestamp, elapsed_ms bigint")


def message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: path, average word length and its map of recipient scores."""
    return C.message_summary(messages(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of messages with identical text, such as one message filed in several
    folders."""
    return C.duplicate_messages(messages(spark, tables_dir))


def mailbox_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered mailbox: custodian, department, messages, distinct recipients,
    pooled word length."""
    return C.mailbox_profile(messages(spark, tables_dir), read_table(spark, tables_dir, "mailboxes"))


def mailbox_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct recipients per mailbox and month of sending."""
    return C.mailbox_activity_by_month(messages(spark, tables_dir))


def reply_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox, how much of its mail quotes earlier messages, and how deeply."""
    return C.reply_chains(messages(spark, tables_dir))


def sample_messages_by_mailbox(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """A reproducible stratified random sample of up to 50 messages per mailbox for
    review."""
    return C.sample_messages_by_mailbox(messages(spark, tables_dir), 50, seed)


def report_lines(top: DataFrame, word_length: DataFrame, summary: DataFrame) -> DataFrame:
    """The printed report as (part, section, position, line) rows: the ranking as
    address=score with one decimal, the mean word length, the run summary."""
    ranking = top.select(
        F.lit(1).alias("part"), F.lit("top_recipients").alias("section"), F.col("position"),
        F.format_string("%s=%.1f", F.col("address"), F.col("score")).alias("line"))
    length_line = word_length.select(
        F.lit(2).alias("part"), F.lit("corpus_word_length").alias("section"), F.lit(1).alias("position"),
        F.concat(F.lit("average word length: "),
                 F.coalesce(F.col("mean_word_length").cast("string"), F.lit("null"))).alias("line"))
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    items = [
        ("messages scanned: ", F.col("n_messages").cast("string")),
        ("started: ", F.date_format("started", fmt)),
        ("ended: ", F.date_format("ended", fmt)),
        ("elapsed ms: ", F.col("elapsed_ms").cast("string")),
    ]
    summary_lines = summary.select(F.inline(F.array(*[
        F.struct(F.lit(3).alias("part"), F.lit("run_summary").alias("section"),
                 F.lit(n).alias("position"), F.concat(F.lit(label), value).alias("line"))
        for n, (label, value) in enumerate(items, start=1)
    ])))
    return ranking.unionByName(length_line).unionByName(summary_lines)


def write_report(msgs: DataFrame, out_path: str, k: int = 100) -> None:
    """The main job on any messages (msg_id, text): top ``k`` recipients, corpus
    word length and run summary, as Parquet tables and one printed report.

    Messages are read once into a narrow per-message table (the To and CC list
    lines and the two token counts), kept on executors with memory-and-disk
    persistence; the ranking and the word-length figure both come from it."""
    spark = msgs.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()

    body = T.strip_headers(F.col("text"))
    narrow = msgs.select(
        "msg_id",
        T.field_lines(F.col("text")).alias("lists"),
        T.letter_char_count(body).alias("n_chars"),
        T.letter_token_count(body).alias("n_tokens"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = narrow.select("msg_id", F.inline("lists"))
        entries = lines.select("msg_id", "field", F.posexplode(T.split_entries(F.col("line"))).alias("pos", "entry"))
        rec = entries.where(T.is_valid_address(F.col("entry"))).select(
            "msg_id", "field", "pos", T.address_of(F.col("entry")).alias("address"),
            T.field_weight(F.col("field")).alias("weight"))
        top = R.top_recipients(rec, k)
        top.write.parquet(f"{out_path}/top_recipients")
        per_message = narrow.select(
            "msg_id", "n_chars", "n_tokens",
            T.safe_ratio(F.col("n_chars"), F.col("n_tokens")).alias("avg_word_length"))
        summary_row = W.word_length_summary(per_message).first()
    finally:
        narrow.unpersist()

    elapsed = int((time.monotonic() - t0) * 1000)
    ended = started + dt.timedelta(milliseconds=elapsed)
    word_length = spark.createDataFrame(
        [(summary_row["n_messages"], summary_row["mean_word_length"])],
        "n_messages bigint, mean_word_length double")
    summary = spark.createDataFrame(
        [(summary_row["n_messages"], started, ended, elapsed)],
        "n_messages bigint, started timestamp, ended timestamp, elapsed_ms bigint")
    word_length.write.parquet(f"{out_path}/corpus_word_length")
    summary.write.parquet(f"{out_path}/run_summary")
    (report_lines(spark.read.parquet(f"{out_path}/top_recipients"), word_length, summary)
     .orderBy("part", "position").select("line")
     .coalesce(1).write.text(f"{out_path}/report"))


def report_sections(spark: SparkSession, out_path: str) -> DataFrame:
    """A written report as one table: the ranking in section 'top_recipients',
    one row each in 'word_length' and 'messages'."""
    def section(name, table, position, label, value):
        return spark.read.parquet(f"{out_path}/{table}").select(
            F.lit(name).alias("section"), position.cast("int").alias("position"), label.cast("string").alias("name"),
            F.col(value).cast("double").alias("value"))

    return (
        section("top_recipients", "top_recipients", F.col("position"), F.col("address"), "score")
        .unionByName(section("word_length", "corpus_word_length", F.lit(1), F.lit(None), "mean_word_length"))
        .unionByName(section("messages", "corpus_word_length", F.lit(1), F.lit(None), "n_messages")))


def corpus_report(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  k: int = 100) -> DataFrame:
    """The main job on the file table.  Writes the report and returns its
    ranking."""
    out_path = out_path or run_folder(spark, "corpus_report")
    write_report(messages(spark, tables_dir), out_path, k)
    return spark.read.parquet(f"{out_path}/top_recipients").select("position", "address", "score")


def directory_report(spark: SparkSession, root: str, out_path: str | None = None, k: int = 100) -> DataFrame:
    """The main job on a folder of mail files: writes the report and returns its
    sections.  A tree without messages has no recipients and no word length."""
    out_path = out_path or run_folder(spark, "directory_report")
    write_report(scan_messages(spark, root), out_path, k)
    return report_sections(spark, out_path)


def resume_corpus_scan(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the incremental messages table at ``table_dir`` up to date with
    the file table and return it.  Safe to stop and start again at any
    moment; a rerun reads only files not yet committed."""
    table_dir = table_dir or run_folder(spark, "messages_incremental")
    I.run_increment(spark, message_files(spark, tables_dir), table_dir)
    return I.read_table(spark, table_dir)


# DuckDB statements of the same results (see MESSAGE_VIEWS_SQL).
BUILD_MESSAGES_SQL = MESSAGE_VIEWS_SQL + "SELECT msg_id, mailbox, path, modified, text FROM messages"
RESUME_CORPUS_SCAN_SQL = BUILD_MESSAGES_SQL
REJECTED_FILES_SQL = """
SELECT file_id, path, length, reason FROM (
  SELECT file_id, path, length, CASE
    WHEN row_number() OVER (PARTITION BY path ORDER BY modified DESC, file_id DESC) > 1 THEN 'superseded'
    WHEN NOT (suffix(path, '.txt') OR suffix(path, '.eml')) THEN 'extension'
    WHEN regexp_matches(path, '(^|/)[_.]') THEN 'hidden'
    WHEN length = 0 THEN 'empty'
    WHEN length > 100000 THEN 'oversize' END AS reason
  FROM message_files)
WHERE reason IS NOT NULL"""
UPSERT_MESSAGE_VERSIONS_SQL = """
SELECT path, v.file_id AS file_id, v.modified AS modified, v.length AS length, n_versions FROM (
  SELECT path, arg_max({'file_id': file_id, 'modified': modified, 'length': length}, (modified, file_id)) AS v,
         count(*) AS n_versions
  FROM message_files GROUP BY path)"""
SCAN_PATHS_SQL = MESSAGE_VIEWS_SQL.replace(
    "WHERE (suffix(path, '.txt') OR suffix(path, '.eml'))",
    "WHERE ((suffix(path, '.txt') OR suffix(path, '.eml'))"
    " AND strpos(path, '/') > 0"
    " OR strpos(path, '/') = 0 AND (suffix(lower(path), '.txt') OR suffix(lower(path), '.eml')))",
) + "SELECT msg_id, mailbox, path, text FROM messages"
MESSAGES_FROM_TABLE_SQL = """
SELECT delivery_id AS msg_id, regexp_replace(coalesce(raw, ''), '\\r\\n?', chr(10), 'g') AS text FROM message_feed"""
FOLDER_MESSAGE_COUNTS_SQL = MESSAGE_VIEWS_SQL + "SELECT mailbox, count(*) AS n_messages FROM messages GROUP BY mailbox"
DUPLICATE_MESSAGES_SQL = MESSAGE_VIEWS_SQL + """
SELECT min(msg_id) AS first_msg_id, count(*) AS n_copies, count(DISTINCT mailbox) AS n_mailboxes
FROM messages GROUP BY text HAVING count(*) >= 2"""
MAILBOX_PROFILE_SQL = MESSAGE_VIEWS_SQL + """
SELECT b.mailbox_id, b.folder, b.custodian, b.department, coalesce(s.n_messages, 0) AS n_messages,
       coalesce(r.n_recipients, 0) AS n_recipients,
       CAST(s.n_chars AS DOUBLE) / NULLIF(s.n_tokens, 0) AS pooled_word_length
FROM mailboxes b
LEFT JOIN (SELECT mailbox, count(*) AS n_messages, sum(n_chars) AS n_chars, sum(n_tokens) AS n_tokens
           FROM token_counts GROUP BY mailbox) s ON s.mailbox = b.folder
LEFT JOIN (SELECT mailbox, count(DISTINCT address) AS n_recipients FROM recipients GROUP BY mailbox) r
       ON r.mailbox = b.folder"""
CORPUS_REPORT_SQL = MESSAGE_VIEWS_SQL + ranked_sql("scores", "score", "address", 100)
MAILBOX_ACTIVITY_BY_MONTH_SQL = MESSAGE_VIEWS_SQL + """, dated AS (
  SELECT msg_id, mailbox, CAST(date_trunc('month', try_strptime(
           regexp_replace(regexp_replace(regexp_extract(text, '(?:^|\\n)Date: ([^\\n]*)', 1),
                                         '^[A-Za-z]+, ', ''), ' \\([^)]*\\)$', ''),
           '%d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC') AS DATE) AS month
  FROM messages
)
SELECT d.mailbox, d.month, count(DISTINCT d.msg_id) AS n_messages, count(DISTINCT r.address) AS n_recipients
FROM dated d LEFT JOIN recipients r ON r.msg_id = d.msg_id
GROUP BY d.mailbox, d.month"""
REPLY_CHAINS_SQL = MESSAGE_VIEWS_SQL + """, depths AS (
  SELECT mailbox, CAST(len(regexp_extract_all(body, '(?:^|\\n)[^\\n]*--[^\\n]*Original Message[^\\n]*--'))
                       AS BIGINT) AS d
  FROM bodies
)
SELECT mailbox, count(*) AS n_messages, count(*) FILTER (WHERE d > 0) AS n_replies,
       CAST(count(*) FILTER (WHERE d > 0) AS DOUBLE) / count(*) AS reply_share,
       max(d) AS max_depth, CAST(sum(d) AS BIGINT) AS quoted_blocks
FROM depths GROUP BY mailbox"""
