"""Addresses of one person against a plain Python model, and on made-up mail."""

import re

import model as M
import pytest
from mailstats.operators import people
from mailstats.plans import graph

SPACE = " \t\n\x0b\x0c\r"
VALID = r"[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,5},?"


def mention(written):
    before, mark, rest = written.partition("<")
    address, closed, _ = rest.partition(">")
    name = before if mark and closed else ""
    address = (address if mark and closed else written).strip(SPACE)
    if not re.fullmatch(VALID, address):
        return None
    name = name.replace('"', "")
    if name.count(",") == 1:
        name = " ".join(reversed(name.split(",")))
    return address.removesuffix(",").lower(), re.sub(f"[{SPACE}]+", " ", name.lower()).strip(" ")


def expected(texts):
    """Groups merge as long as two of them share a name."""
    names = {}
    for text in texts:
        written = [e[2] for e in M.all_entries(text)]
        written += [line[6:] for line in text.split("\n") if line.startswith("From: ")][:1]
        for address, name in filter(None, map(mention, written)):
            names.setdefault(address, set()).update({name} - {""})
    groups = []
    for address, own in names.items():
        same = [g for g in groups if g[1] & own]
        groups = [g for g in groups if not g[1] & own]
        groups.append(({address}.union(*(g[0] for g in same)), own.union(*(g[1] for g in same))))
    return sorted((a, min(g), len(g), sorted(n)) for g, n in groups for a in g)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_same_as_model(spark, tables, request):
    tables = request.getfixturevalue(tables)
    want = expected(m["text"] for m in M.messages(M.read(tables, "message_files")))
    assert sorted(map(tuple, graph.resolve_people(spark, tables).collect())) == want


def test_names_link_addresses(spark):
    """The people and their mail are made up for this test."""
    texts = ['From: "Doe, Jane" <jane@example.com>\nTo: JANE.D@example.com, Bob <bob@example.org>, <solo@example.net>',
             "From: jane  doe <jane.d@example.com>\nCC: J D <jane.d@example.com>, j d <jd@example.org>",
             "From: nobody\nTo: broken <a b@example.com>, bob@example.org>", "", "From: A, B, C <abc@example.com>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    got = sorted(map(tuple, people.resolve_people(rows).collect()))
    assert got == expected(texts)
    assert {a for a, person, _, _ in got if person == "jane.d@example.com"} == {
        "jane.d@example.com", "jane@example.com", "jd@example.org"}


def test_no_messages(spark):
    assert people.resolve_people(spark.createDataFrame([], "msg_id long, text string")).count() == 0
