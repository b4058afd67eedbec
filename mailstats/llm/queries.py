"""Whole jobs over the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailstats.llm import compression, decontaminate, language, lexical_search, main_text, near_copies, phrases, \
    quality, repeats, token_counts, token_files, transducer, url_rules
from mailstats.llm.units import tokenizer_file
from mailstats.session import run_folder

#: Hosts and paths to take pages from or to leave out: (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read(spark, tables, "pages"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    return quality.judge(read(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    return language.identify_held_out(read(spark, tables, "documents"))


def compression_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, line and repetition counts and the compression verdict."""
    return compression.compression_rules(read(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that remain after earlier passages are removed."""
    return repeats.repeats_removed(read(spark, tables, "documents"))


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_components(read(spark, tables, "documents"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as compressed token files in a new folder of the
    run, reads them back, and gives each document's place and checksum."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, tables, "documents"), folder, tokenizer_file())
    return token_files.index(spark, folder)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts.token_counts(read(spark, tables, "documents"), tokenizer_file())


def encoded_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return transducer.encoded_digests(read(spark, tables, "documents"), tokenizer_file())


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the url rules allow."""
    return url_rules.judge_urls(read(spark, tables, "pages"), url_rules.rule_table(spark, URL_RULES))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(read(spark, tables, "documents"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return lexical_search.search(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
