"""Cutting text into small units that a byte-level BPE encodes independently.

A byte-level tokenizer first splits text into pre-tokens (words, numbers and
symbols with a leading space) and merges only inside them.  A unit here is one
or more whole pre-tokens, mostly one: cuts are made around white space and where
letters, digits and symbols of the common alphabets meet.  The ids of a text are
those of its units in order, so each distinct unit needs encoding only once.

Units are found in the bytes of a whole column at a time, with array operations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: White space of ASCII, by byte, and beyond it as the numbers that its two or
#: three bytes of UTF-8 make.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WIDE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
WIDE_2, WIDE_3 = (np.array([int.from_bytes(c.encode()) for c in chars]) for chars in (
    "\x85\xa0", "\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))))
#: Letters, digits and symbols by their bytes: those of ASCII, and letters of two
#: bytes up to U+047F, which begin with one of LETTER_LEADS.  Others are 0.
KIND = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 0 if IS_SPACE[b] else 3 for b in range(128)]
                + [0] * 128, np.uint8)
LETTER_LEADS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: Units that are surely one pre-token.
PLAIN = re.compile(" ?(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u027f\u0400-\u047f]+|[0-9]+|[!-&(-/:-@]+)")
SAFE_CUT = re.compile(rb"(?<=[!-~]) (?=[!-~])")

#: Texts are worked on in windows of about so many bytes.
WINDOW_BYTES = 4 << 20
#: Results are remembered for so many units of at most so many characters.
MEMO_UNITS, MEMO_CHARS = 1_000_000, 64


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_byte_level(spec: dict) -> bool:
    """Whether the rule above holds: byte-level BPE that splits into words,
    adds no space of its own and does not change the text first."""
    pre = spec.get("pre_tokenizer") or {}
    return (spec["model"]["type"] == "BPE" and not spec.get("normalizer") and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                        for t in spec.get("added_tokens", ())))


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself where printable in Latin-1, else the next one from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def library_ids(tokenizer, spec: dict) -> Callable[[list[str]], list[list[int]]]:
    """The ids of each of many units by the tokenizers library.  Plain ones go
    straight to its model, which takes about half the time."""
    table = {byte: letter for letter, byte in byte_letters().items()}
    added = {t["content"] for t in spec.get("added_tokens", ())}
    merge, plain = tokenizer.model.tokenize, PLAIN.fullmatch

    def encode(units: list[str]) -> list[list[int]]:
        found = [[t.id for t in merge(u.encode().decode("latin-1").translate(table))]
                 if plain(u) and u not in added else None for u in units]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(others, tokenizer.encode_batch_fast([units[k] for k in others], add_special_tokens=False)):
            found[k] = e.ids
        return found

    return encode


def unit_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where units start in UTF-8 ``data``.  No unit crosses one of ``edges``,
    and the text on one side of an edge doesn't change the units on the other."""
    space = IS_SPACE[data]
    leads = np.flatnonzero(WIDE_LEADS[data[:-1]])
    number = data[leads].astype(np.int32) << 8 | data[leads + 1]
    two, three = np.isin(number, WIDE_2), leads + 2 < len(data)
    number = number[three] << 8 | data[leads[three] + 2]
    two, three = leads[two], leads[three][np.isin(number, WIDE_3)]
    for at in two, two + 1, three, three + 1, three + 2:
        space[at] = True
    start = np.zeros(len(data) + 1, bool)
    start[edges] = True
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    start[change[space[change]]] = True
    # Words after a run of spaces: its last character stands alone, or with the
    # word if it is a plain space.
    word = change[~space[change]]
    word = word[~start[word]]
    before = data[word - 1]
    start[word - np.where(before < 128, 1, np.where(data[word - 2] == 0xC2, 2, 3))] = True
    start[word[before != 32]] = True
    kind = KIND[data]
    letters = np.flatnonzero(LETTER_LEADS[data])
    letters = letters[(data[letters] != 0xC3) | (data[letters + 1] != 0x97) & (data[letters + 1] != 0xB7)]
    kind[letters] = kind[letters + 1] = 1
    left, right = kind[:-1], kind[1:]
    # An apostrophe may begin a pre-token with the letters after it.
    start[1:-1] |= (left != right) & (left > 0) & (right > 0) & (data[:-1] != 39)
    return np.flatnonzero(start[:-1])


def in_parts(ids: np.ndarray, sizes: np.ndarray):
    """``ids`` as bytes, so many at a time."""
    raw, edges = ids.tobytes(), np.concatenate([[0], np.cumsum(4 * sizes)]).tolist()
    return (raw[start:end] for start, end in zip(edges, edges[1:]))


class Units:
    """Splits texts into added tokens and units, remembering ``encode``'s
    result for each distinct one.  ``encode`` maps a list of strings to a
    list of results."""

    def __init__(self, spec: dict, encode: Callable[[list[str]], list]):
        added = [t["content"].encode() for t in spec.get("added_tokens", ())]
        self.added = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.window = WINDOW_BYTES if not any(b" " in t for t in added) else 1 << 62
        self.encode, self.memo = encode, {}

    def windows(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
        """The units of a column of texts, a bounded part at a time: the first
        text's place, each text's number of units, the units as places in a
        list of results, and that list.  A long text goes on in the next part."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw, first, at = memoryview(buffer or b""), 0, int(offsets[0])
        while first < len(texts):
            last = int(np.searchsorted(offsets, at + self.window, "right")) - 1
            end, whole = int(offsets[max(last, first + 1)]), True
            if last <= first:
                last = first + 1
                cut = SAFE_CUT.search(raw[:end], at + self.window)
                if cut:
                    end, whole = cut.start(), False
            edges = np.clip(offsets[first:last + 1], at, end) - at
            yield first, *self.split(raw[at:end], edges)
            first, at = last if whole else first, end

    def split(self, raw: memoryview, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        if not len(raw):
            return np.zeros(len(edges) - 1, np.int64), np.zeros(0, np.int64), []
        data, hard, inside = np.frombuffer(raw, np.uint8), edges, []
        if self.added and self.added.search(raw):
            inside = [(a + m.start(), a + m.end()) for a, b in zip(edges.tolist(), edges[1:].tolist())
                      for m in self.added.finditer(raw[a:b])]
            hard = np.concatenate([edges, np.array(inside, np.int64).reshape(-1)])
        starts = unit_starts(data, hard)
        if inside:
            begin, end = np.array(inside).T
            last = np.searchsorted(begin, starts, "right") - 1
            starts = starts[(last < 0) | (starts == begin[last]) | (starts >= end[last])]
        bounds = np.append(starts, len(data)).astype(np.int32 if len(data) < 1 << 31 else np.int64)
        kind = pa.string() if bounds.dtype == np.int32 else pa.large_string()
        units = pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
        return (np.diff(np.searchsorted(starts, edges)), units.indices.to_numpy(),
                self.results(units.dictionary.to_numpy(zero_copy_only=False).tolist()))

    def sums(self, texts: pa.Array) -> np.ndarray:
        """For each text the sum of its units' results, which are numbers."""
        total = np.zeros(len(texts), np.int64)
        for first, sizes, units, results in self.windows(texts):
            upto = np.concatenate([[0], np.cumsum(np.array(results, np.int64)[units])])
            total[first:first + len(sizes)] += np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])])
        return total

    def ids(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of texts, if results are ids packed as unsigned 32-bit
        integers.  As :meth:`windows`: the first text's place, each text's number
        of ids, and all ids in order."""
        for first, sizes, units, results in self.windows(texts):
            known = np.frombuffer(b"".join(results), "<u4")
            length = np.fromiter(map(len, results), np.int64, len(results)) >> 2
            start, length = (np.cumsum(length) - length)[units], length[units]
            upto = np.concatenate([[0], np.cumsum(length)])
            found = known[np.repeat(start - upto[:-1], length) + np.arange(upto[-1])]
            yield first, np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])]), found

    def results(self, units: list[str]) -> list:
        """The result of each of ``units``, which are all different."""
        found = list(map(self.memo.get, units))
        new = [k for k, result in enumerate(found) if result is None]
        for k, result in zip(new, self.encode([units[k] for k in new]) if new else ()):
            found[k] = result
        if len(self.memo) + len(new) > MEMO_UNITS:
            # The units at hand are the likeliest to come again.
            self.memo, new = {}, range(len(units))
        self.memo.update((units[k], found[k]) for k in new if len(units[k]) <= MEMO_CHARS)
        return found
