"""Which addresses belong to the same person.

Mail names people beside their addresses: ``"Doe, Jane" <jane@example.com>``.
Addresses that appear with one name are one person's, directly or through
others.  A name that very many addresses carry, such as ``support``, links each
of them to one address, not to all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailstats.functions import headers as H
from mailstats.functions import patterns as P
from mailstats.functions import text as T
from mailstats.operators.graph import connected_components, star_edges
from mailstats.session import materialize

# The name before an address in angle brackets, and that address.
NAMED = r"\A([^<]*)<([^>]*)>"


def person_name(written: Column) -> Column:
    """A name in lower case without quotes, first name first; NULL if empty."""
    plain = F.replace(written, F.lit('"'), F.lit(""))
    ordered = F.regexp_replace(plain, r"\A([^,]*),([^,]*)\z", "$2 $1")
    return F.nullif(H.one_space(F.lower(ordered)), F.lit(""))


def mentions(messages: DataFrame) -> DataFrame:
    """The distinct (address, name) of all senders and recipients, from one scan."""
    text = F.col("text")
    listed = T.recipient_entry_array(text).getField("entry")
    written = messages.select(F.explode(F.concat(listed, F.array(H.header_value(text, P.FROM_PREFIX)))).alias("written"))
    named = F.col("written").rlike(NAMED)
    raw = F.when(named, F.regexp_extract("written", NAMED, 2)).otherwise(F.col("written"))
    found = written.select(
        F.regexp_replace(raw, rf"\A{P.WHITESPACE_RUN}|{P.WHITESPACE_RUN}\z", "").alias("raw"),
        person_name(F.when(named, F.regexp_extract("written", NAMED, 1))).alias("name"))
    return found.where(T.is_valid_address(F.col("raw")) & ~F.col("raw").rlike("[<>]")).select(
        F.lower(F.regexp_replace("raw", r",\z", "")).alias("address"), "name").distinct()


def resolve_people(messages: DataFrame) -> DataFrame:
    """Per address: its ``person``, named by the smallest of that person's
    addresses, how many addresses the person has, and all names they go by."""
    known = materialize(mentions(messages))
    linked = connected_components(star_edges(known.where("name is not null"), ["name"], "address")).select(
        F.col("node").alias("address"), F.col("component").alias("person"))
    placed = materialize(known.join(linked, "address", "left").withColumn("person", F.coalesce("person", "address")))
    addresses = placed.select("person", "address").distinct()
    sizes = addresses.groupBy("person").agg(F.count(F.lit(1)).alias("n_addresses"))
    # Names are made distinct before they are collected, once for each person.
    names = placed.where("name is not null").select("person", "name").distinct().groupBy("person").agg(
        F.sort_array(F.collect_list("name")).alias("names"))
    return addresses.join(sizes.join(names, "person", "left"), "person").select(
        "address", "person", "n_addresses", F.coalesce("names", F.array().cast("array<string>")).alias("names"))
