"""Review jobs over a tables folder: the personal-mail classifier and its
per-mailbox share."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mailstats.operators import classify as K
from mailstats.operators import duplicates as D
from mailstats.operators.copy_groups import near_copy_groups as copy_groups
from mailstats.plans.tables import messages, read_table
from mailstats.session import run_folder

log = logging.getLogger(__name__)


def personal_mail_classifier(spark: SparkSession, tables_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Train on reviewer tags, report hold-out accuracy, and write and
    return scores for every message."""
    out_path = out_path or run_folder(spark, "personal_scores")
    msgs = messages(spark, tables_dir)
    trained = K.train_personal_classifier(msgs, read_table(spark, tables_dir, "message_tags"))
    log.info("personal-mail classifier: hold-out accuracy %s on %d messages (trained on %d)",
             trained.holdout_accuracy, trained.n_holdout, trained.n_train)
    spark.createDataFrame(
        [(trained.holdout_accuracy, trained.n_holdout, trained.n_train)],
        "holdout_accuracy double, n_holdout bigint, n_train bigint",
    ).write.parquet(f"{out_path}/evaluation")
    K.score_messages(trained.model, msgs).write.parquet(f"{out_path}/scores")
    return spark.read.parquet(f"{out_path}/scores")


def personal_mail_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox, how much of its mail the classifier judges personal."""
    msgs = messages(spark, tables_dir)
    trained = K.train_personal_classifier(msgs, read_table(spark, tables_dir, "message_tags"))
    return K.personal_share(K.score_messages(trained.model, msgs, keep=["mailbox"]))


def near_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of messages whose word sets are nearly the same."""
    return D.near_duplicate_messages(messages(spark, tables_dir))


def near_copy_groups(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The group of identical and nearly identical messages that each message
    belongs to.  Writes the groups and the corpus with one message per group."""
    out_path = out_path or run_folder(spark, "near_copy_groups")
    msgs = messages(spark, tables_dir)
    copy_groups(msgs).write.parquet(f"{out_path}/groups")
    groups = spark.read.parquet(f"{out_path}/groups")
    others = groups.where("msg_id != group_id").select("msg_id")
    msgs.join(others, "msg_id", "left_anti").write.parquet(f"{out_path}/messages")
    return groups
