"""Physical-plan properties the jobs rely on at scale."""

import re

from mailstats.operators import recipients as R
from mailstats.operators import words as W
from mailstats.plans import corpus, graph, recipients, words
from mailstats.sources.files import build_messages


def formatted(df):
    """The text of ``df.explain("formatted")``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_flagship_plan(spark, small_tables):
    text = formatted(recipients.top_recipients(spark, small_tables))
    assert "TakeOrderedAndProject" in text
    # The content scan receives the eligibility filters ...
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(length,100000\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*StringEndsWith\(path,\.txt\)", text)
    # Scores are summed partially before the shuffle.
    assert "partial_sum" in text


def test_version_check_reads_metadata_only(spark, small_tables):
    from mailstats.sources.files import superseded_ids

    files = spark.read.parquet(f"{small_tables}/message_files.parquet")
    text = formatted(superseded_ids(files))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("content" not in s for s in schemas)
    assert "ReadSchema: struct<file_id:bigint,path:string,modified:timestamp>" in text


def test_per_message_figures_do_not_shuffle(spark, small_tables):
    files = spark.read.parquet(f"{small_tables}/message_files.parquet")
    msgs = build_messages(files)
    per_message = W.message_word_length(msgs)
    plan = formatted(per_message)
    # Only the version check aggregates; the per-message figures add no exchange.
    exchanges_messages = formatted(msgs).count("Exchange")
    assert plan.count("Exchange") == exchanges_messages
    per_entry = formatted(R.recipients_per_message(msgs))
    assert per_entry.count("Exchange") == exchanges_messages


def test_no_python_outside_archive_and_feed_jobs(spark, small_tables):
    jobs = [recipients.top_recipients, recipients.recipient_scores, words.corpus_word_length,
            words.word_frequencies, words.avg_words_per_message, corpus.message_summary,
            corpus.duplicate_messages, graph.sender_recipient_edges, graph.co_recipient_pairs]
    for job in jobs:
        text = formatted(job(spark, small_tables))
        for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in text, (job.__name__, marker)


def test_generators_stay_in_generated_code(spark, small_tables):
    files = spark.read.parquet(f"{small_tables}/message_files.parquet")
    df = R.all_recipients(build_messages(files))
    df.collect()  # codegen ids appear in the final adaptive plan
    text = formatted(df)
    generates = re.findall(r"\(\d+\) Generate \[codegen id : \d+\]", text)
    assert len(generates) == 2
