"""Quality rules by compressibility.

Natural prose compresses by a factor that depends on little but its length.
Text that repeats itself compresses far better, and random characters, dumps
and encoded data hardly at all.  Whole documents and their fixed-size chunks
are compressed with Zstandard, and ratios outside the limits for that length
reject the document.

Fixed bands tell apart what no language compresses to.  Narrower limits come
from the corpus itself: how far the ratios of its distinct texts of about that
length spread around their median.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.llm.texts import with_results

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

#: Text of at least so many bytes: lowest and highest plausible ratio of
#: plain to compressed size.
BANDS = ((0, 0.0, 4.0), (256, 1.05, 4.0), (1024, 1.25, 4.5), (4096, 1.4, 5.5), (16384, 1.5, 7.0),
         (65536, 1.5, 9.0))
#: Length classes in each doubling of the length, and ratio steps in 1.0.
CLASSES, STEPS = 8, 200
#: Texts from which a length's limits are taken; where its own class has fewer,
#: its neighbours join in.  A corpus of fewer texts has only the fixed bands.
LEAST_TEXTS = 200
#: Limits lie so many standard deviations from the median.
DEVIATIONS = 3.5
CHUNK_BYTES = 4096
#: The share of implausible chunks from which a document is rejected.
BAD_CHUNKS = 0.5
MIN_WORDS = 50

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "ratio": "double",
          "bad_chunks": "long"}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= again
    return int(covered.sum())


def length_class(size: int) -> int:
    return int(CLASSES * math.log2(size))


def limits_of(counts: np.ndarray) -> dict[int, tuple[float, float]]:
    """Per length class its lowest and highest ratio, from rows of (class,
    ratio step, texts).  Half the distance between the 16th and the 84th
    percentile stands for the standard deviation, so outliers don't widen the
    limits."""
    if not len(counts) or counts[:, 2].sum() < LEAST_TEXTS:
        return {}
    counts, limits = counts[np.argsort(counts[:, 1], kind="stable")], {}
    for at in range(int(counts[:, 0].min()), int(counts[:, 0].max()) + 1):
        away = np.abs(counts[:, 0] - at)
        reach = next(r for r in range(int(away.max()) + 1) if counts[away <= r, 2].sum() >= LEAST_TEXTS)
        near = counts[away <= reach]
        share = np.cumsum(near[:, 2]) / near[:, 2].sum()
        low, middle, high = (near[np.searchsorted(share, q), 1] / STEPS for q in (0.16, 0.5, 0.84))
        spread = DEVIATIONS * max((high - low) / 2, 2 / STEPS)
        limits[at] = middle - spread, middle + spread
    return limits


def corpus_limits(docs: DataFrame, text_col: str = "text") -> dict[int, tuple[float, float]]:
    """The limits of :func:`limits_of` for all texts that pass the basic rule.
    Copies of a text count once.  Only counts per class and step, a table of
    bounded size, leave Spark."""

    def start():
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)

        def one(text):
            data = (text or "").encode("utf-8", "replace")
            if basic_failure(data.split()):
                return None, None
            return length_class(len(data)), min(int(STEPS * len(data) / len(compressor.compress(data))), 100 * STEPS)

        return lambda texts: map(one, texts)

    found = with_results(docs, start, {"class": "long", "step": "long"}, text_col, text_col,
                         {"text_hash": F.xxhash64(text_col)}).where("class is not null")
    counts = found.groupBy("text_hash").agg(F.min("class").alias("class"), F.min("step").alias("step")).groupBy(
        "class", "step").count().toArrow()
    return limits_of(np.column_stack([counts[c].to_numpy() for c in ("class", "step", "count")]))


def plausible(size: int, ratio: float, limits: dict[int, tuple[float, float]]) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, size, key=lambda band: band[0]) - 1]
    near, far = limits.get(length_class(size), (low, high))
    return max(low, near) <= ratio <= min(high, far)


def basic_failure(words: list[bytes]) -> bool:
    """Too few words, or more than half of them in repeated windows."""
    return len(words) < MIN_WORDS or 100 * repeated_words(words) > 50 * len(words)


def measure(text: str | None, compressor: zstandard.ZstdCompressor, limits: dict[int, tuple[float, float]]) -> tuple:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        return 0, 0, symbols, 0, 0, True, False, None, 0
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > 50 * len(words)
    ratio = len(data) / len(compressor.compress(data))
    # The last chunk takes in the remainder, so none is too short to judge.
    edges = [*range(0, max(len(data) - CHUNK_BYTES, 0) + 1, CHUNK_BYTES), len(data)]
    chunks = [data[a:b] for a, b in zip(edges, edges[1:])]
    bad = sum(not plausible(len(c), len(c) / len(compressor.compress(c)), limits) for c in chunks)
    kept = not failed and plausible(len(data), ratio, limits) and bad < BAD_CHUNKS * len(chunks)
    n_chars = len(text) - (len(data) - len(data.translate(None, SPACES)))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (len(words), n_chars, n_symbols, len(lines) - len(set(lines)), repeated, failed, kept,
            ratio, bad)


def compression_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: word and repetition counts, the basic length and
    repetition rule (``base_failed``), the compression ratio, the chunks
    outside their band, and whether the document is ``kept``.

    Null, empty and blank texts have no words: they fail the basic rule and
    are not kept.  Texts of any length are read whole, and an empty table gives
    an empty result.  Repeated rows are judged alike."""
    limits = corpus_limits(docs, text_col)

    def start():
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        return lambda texts: [measure(text, compressor, limits) for text in texts]

    return with_results(docs, start, FIELDS, id_col, text_col)
