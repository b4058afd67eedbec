"""Identities that hold between jobs, and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from mailstats.plans import corpus, recipients, words


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


def test_scores_sum_to_weighted_entries(spark, tables):
    entries = recipients.recipients_per_message(spark, tables).agg(
        F.sum("n_to").alias("to"), F.sum("n_cc").alias("cc")).first()
    total = recipients.recipient_scores(spark, tables).agg(F.sum("score")).first()[0] or 0.0
    assert total == pytest.approx(entries.to + 0.5 * entries.cc)


def test_message_scores_roll_up(spark, tables):
    rolled = recipients.message_recipient_scores(spark, tables).groupBy("address").agg(
        F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_messages"))
    direct = recipients.recipient_scores(spark, tables)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, direct.select("address", "score", "n_messages").collect()))


def test_token_figures_agree(spark, tables):
    totals = words.token_totals(spark, tables).first()
    per_token = words.word_char_totals(spark, tables).agg(F.sum("n").alias("n"), F.sum("chars").alias("c")).first()
    histogram = words.word_length_histogram(spark, tables).agg(
        F.sum("n_tokens").alias("n"), F.sum(F.col("length") * F.col("n_tokens")).alias("c")).first()
    assert (per_token.n, per_token.c) == (totals.n_tokens, totals.n_chars)
    assert (histogram.n, histogram.c) == (totals.n_tokens, totals.n_chars)


def test_folder_counts_sum_to_summary(spark, tables):
    counted = corpus.folder_message_counts(spark, tables).agg(F.sum("n_messages")).first()[0]
    assert counted == corpus.run_summary(spark, tables).first().n_messages


def test_results_do_not_depend_on_partitioning(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                [tuple(r) for r in recipients.top_recipients(spark, tables).collect()],
                sorted(map(tuple, words.word_frequencies(spark, tables).collect())),
                # the mean is a floating-point sum whose order follows the partitions
                tuple(round(v, 12) if isinstance(v, float) else v
                      for v in words.corpus_word_length(spark, tables).first()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
