"""Word windows of many texts at once, as arrays of hashes, and a fixed-size
filter for sets of hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15)

#: Bits of a filter, unless its keys are counted: 4 MB.
FILTER_BITS = 1 << 25


class Words:
    """The words of several texts in one array of hashes.

    ``edges[k]`` is the position of text k's first word."""

    def __init__(self, texts: list[list[bytes]]):
        self.edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        n = int(self.edges[-1])
        self.hashes = np.fromiter((xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, n)

    def rolled(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each position, across texts too."""
        done, width, have = None, 0, self.hashes
        span = 1
        while True:
            if size & span:
                done = have if done is None else joined(done, width, have, span)
                width += span
            if span * 2 > size:
                return mixed(done)
            have = joined(have, span, have, span)
            span *= 2

    def room(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each position lie in one text."""
        n = len(self.hashes)
        ends = np.repeat(self.edges[1:], np.diff(self.edges))
        return np.arange(n) + size <= ends


def joined(left: np.ndarray, width: int, right: np.ndarray, span: int) -> np.ndarray:
    """Hashes of ``width`` words followed by ``span`` words."""
    after = np.zeros_like(right)
    after[:max(len(right) - width, 0)] = right[width:]
    return left * power(span) + after


def power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the differences of polynomial hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position; short at the end."""
    least, span = values, 1
    while span < width:
        step = min(span, width - span)
        ahead = least.copy()
        ahead[:max(len(least) - step, 0)] = least[step:]
        least, span = np.minimum(least, ahead), span + step
    return least


def filter_bits(n_keys: int) -> int:
    """Bits of a filter for so many hashes: eight each or more, within 4 and
    64 MB.  A fuller filter lets more rows travel and changes no result."""
    return min(max(FILTER_BITS, 1 << (8 * n_keys).bit_length()), 1 << 29)


def hash_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of the hashes in a long column.  Its size is fixed, so it can
    go to every task; :func:`maybe` answers no only for absent hashes."""
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = keys.groupBy(F.shiftright(at, 6).cast("int").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[words["at"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def maybe(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    at = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
