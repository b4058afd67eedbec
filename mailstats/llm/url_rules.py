"""Allow and block lists of hosts and paths, looked up without joins.

A rule names a host and the beginning of a path.  It fits the urls of that host
and its subdomains whose path begins so; of all rules that fit, the longest
decides.  Each url therefore asks for a handful of keys: its host and every
parent domain, each with the path beginnings of the lengths that rules have.

The listed keys travel as a cascade of Bloom filters.  The first filter holds
the listed keys and wrongly claims a few others.  Those of them that the corpus
has go into a second filter, the listed keys that this one claims into a third,
and so on until nothing is claimed wrongly.  For every key of the corpus the
cascade then answers exactly, at about two bytes a listed key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mailstats.llm.texts import slices, with_results
from mailstats.llm.windows import mixed
from mailstats.session import materialize, ship_package

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "host string, path string, verdict string"

#: Bits for each key of a filter, and how many of them a key sets.
KEY_BITS, KEY_HASHES = 16, 4
#: Longer lists are looked up in parts of about so many keys, so that no
#: cascade much exceeds 64 MB.
KEYS_PER_CASCADE = 32_000_000

DIGEST = "low long, high long"


def url_parts(url: str | None) -> tuple[str, str]:
    """Host and path of a url; both empty without ``://``."""
    start = (url or "").find("://")
    if start < 0:
        return "", ""
    rest = url[start + 3:]
    rest = rest[:min(at for at in (rest.find("?"), rest.find("#"), len(rest)) if at >= 0)]
    host, slash, path = rest.partition("/")
    return lower_ascii(host), slash + path


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else text.translate({c: c + 32 for c in range(65, 91)})


def fitting_keys(host: str, path: str, lengths: Iterable[int]) -> list[str]:
    """The keys of all rules that could fit a url."""
    if not host:
        return []
    beginnings = [path[:n] for n in lengths if n <= len(path)]
    found, at = [], 0
    while True:
        found += [host[at:] + beginning for beginning in beginnings]
        at = host.find(".", at) + 1
        if not at:
            return found


def digests(keys: list[str]) -> np.ndarray:
    """Two 64-bit numbers for each key."""
    return np.frombuffer(b"".join(xxh3_128_digest(k.encode("utf-8", "replace")) for k in keys), np.uint64).reshape(-1, 2)


def places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits that keys set in the filter of a level."""
    for k in range(KEY_HASHES):
        yield mixed(keys[:, 0] + np.uint64(level * KEY_HASHES + k + 1) * (keys[:, 1] | np.uint64(1))) % np.uint64(size)


def claimed(bits: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    """Whether the filter of a level holds each key."""
    found = np.ones(len(keys), bool)
    for at in places(keys, level, len(bits) * 64):
        found &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def listed(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first filter that doesn't hold it
    tells, as the odd ones hold listed keys and the even ones others."""
    answer, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, bits in enumerate(levels):
        left = left[claimed(bits, keys[left], level)]
        answer[left] = level % 2 == 0
    return answer


def as_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)], 1).view(np.uint64)


def as_batch(keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys[:, k].view(np.int64)) for k in (0, 1)], names=["low", "high"])


def bloom_filter(keys: DataFrame, level: int) -> np.ndarray:
    """The filter of a level, built where its keys are and merged by word."""
    size = max(1, -(-keys.count() * KEY_BITS // 64)) * 64

    def words(batches):
        for batch in batches:
            at = np.unique(np.concatenate(list(places(as_keys(batch), level, size))))
            word, start = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), start) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))],
                                             names=["word", "bits"])

    found = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(
        F.expr("bit_or(bits)").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def claimed_keys(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for batch in batches:
            of = as_keys(batch)
            yield as_batch(of[claimed(shared.value, of, level)])

    return keys.mapInArrow(run, DIGEST)


def cascade(keys: DataFrame, universe: DataFrame) -> list[np.ndarray]:
    """Filters that tell ``keys`` from all others in ``universe``, both rows
    of :data:`DIGEST`.  ``universe`` may hold some of ``keys``, and repeats."""
    levels = [bloom_filter(keys, 0)]
    met = claimed_keys(universe, levels[0], 0).withColumn("own", F.lit(False)).unionByName(
        keys.withColumn("own", F.lit(True)))
    met = materialize(met.groupBy("low", "high").agg(F.max("own").alias("own")))
    inside, outside = met.where("own").drop("own"), met.where("not own").drop("own")
    while not outside.isEmpty():
        levels.append(bloom_filter(outside, len(levels)))
        inside, outside = outside, materialize(claimed_keys(inside, levels[-1], len(levels) - 1))
    return levels


def rule_digests(rules: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                yield as_batch(digests(part))

    return rules.select("key").mapInArrow(run, DIGEST)


def corpus_keys(urls: DataFrame, lengths: list[int]) -> DataFrame:
    """The keys that the urls of a one-column frame ask for."""

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                found = {key for url in part for key in fitting_keys(*url_parts(url), lengths)}
                yield as_batch(digests(list(found)))

    return urls.mapInArrow(run, DIGEST)


def judged(shared, lengths: list[int], default: str):
    """Host, path, rule and verdict of each url of a list."""

    def start():
        rules, blocked = shared.value

        def work(urls):
            parts = [url_parts(url) for url in urls]
            asked = [fitting_keys(host, path, lengths) for host, path in parts]
            keys = [key for of in asked for key in of]
            owner = np.repeat(np.arange(len(urls)), [len(of) for of in asked])
            best: dict[int, str] = {}
            for k in np.flatnonzero(listed(rules, digests(keys))).tolist() if keys else ():
                url = int(owner[k])
                # Of equally long rules, the first names the longer host.
                if len(keys[k]) > len(best.get(url, "")):
                    best[url] = keys[k]
            stop = listed(blocked, digests(list(best.values()))).tolist() if best else []
            verdicts = {url: BLOCK if s else ALLOW for url, s in zip(best, stop)}
            return [(host, path, best.get(k), verdicts.get(k, default)) for k, (host, path) in enumerate(parts)]

        return work

    return start


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Per page: ``host``, ``path``, the longest ``rule`` that fits (host and
    path in one, null if none) and the ``verdict``, that of the rule or else
    ``default``.

    ``rules`` has the columns of :data:`RULE_COLUMNS`.  Rules without a host
    fit nothing; a rule listed both ways blocks; a null path is an empty one.
    Null urls and those without ``://`` have an empty host and path, which no
    rule fits.  Repeated pages give repeated rows, an empty table none."""
    spark = pages.sparkSession
    ship_package(spark)
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.coalesce("path", F.lit(""))
    rules = materialize(rules.where("host <> ''").groupBy(F.concat(host, path).alias("key"), F.length(path).alias("n")).agg(
        F.max(F.col("verdict") == BLOCK).alias("blocked")))
    lengths = sorted((row["n"] for row in rules.select("n").distinct().toLocalIterator()), reverse=True)
    parts = max(1, -(-rules.count() // KEYS_PER_CASCADE))
    fields = {"host": "string", "path": "string", "rule": "string", "verdict": "string"}
    found = None
    for part in range(parts):
        own = rules.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        keys, blocked = rule_digests(own), rule_digests(own.where("blocked"))
        shared = spark.sparkContext.broadcast(
            (cascade(keys, corpus_keys(pages.select(url_col), lengths)), cascade(blocked, keys)))
        if found is None:
            source, keep = pages, {}
        else:
            source, keep = found.withColumnRenamed("url", url_col), {"rule_0": F.col("rule"), "verdict_0": F.col("verdict")}
        if parts > 1:
            keep["url"] = F.col(url_col)
        found = with_results(source, judged(shared, lengths, default), fields, id_col, url_col, keep)
        if part:
            earlier = F.coalesce(F.length("rule_0"), F.lit(0)) >= F.coalesce(F.length("rule"), F.lit(0))
            found = found.withColumn("verdict", F.when(earlier, F.col("verdict_0")).otherwise(F.col("verdict"))).withColumn(
                "rule", F.when(earlier, F.col("rule_0")).otherwise(F.col("rule")))
        if parts > 1:
            found = materialize(found.select(id_col, "url", *fields))
    return found.select(id_col, *fields)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A short list of (host, path, verdict) rules as a table."""
    return spark.createDataFrame(list(rules), RULE_COLUMNS)
