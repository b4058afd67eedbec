"""Byte-pair encoding as a streaming transducer, and the way back to text.

The encoding of a text is a path of tokens in which every two neighbours are
*stable*: merging their bytes afresh gives the same two tokens.  Each prefix
of the text has exactly one such path, so the path of a longer prefix extends
that of a shorter one by a single token.  The transducer keeps the last token
of each prefix, and emits a token as soon as the paths of all prefixes that
later input can still build on agree on it.  Those are the prefixes that end
within the last ``lookahead`` bytes, the length of the longest token that the
merge list makes; memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mailstats.llm.texts import per_column, slices, with_results
from mailstats.llm.units import Units, byte_letters, in_parts, is_byte_level

#: How byte-level vocabularies split text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 60

FIELDS = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}


class Transducer:
    """Encodes the bytes of one pre-token with a vocabulary's merge list."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        as_bytes = lambda word: bytes(letters[c] for c in word)
        self.ids = {as_bytes(word): i for word, i in spec["model"]["vocab"].items()}
        self.text = {i: word for word, i in self.ids.items()} | {
            t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (left, right, rank))
        self.tokens, self.lookahead = ahocorasick.Automaton(), 1
        for token in self.ids:
            if len(token) == 1 or token in self.parts:
                self.tokens.add_word(token.decode("latin-1"), (len(token), token))
                self.lookahead = max(self.lookahead, len(token))
        self.tokens.make_automaton()
        self.edge = lru_cache(1 << 16)(self.edge)
        self.stable = lru_cache(1 << 16)(self.stable)
        self.remembered = lru_cache(1 << 15)(self.packed)

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged
        (0: the left edge, 1: the right), each with the rank of the merge
        that replaces it."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.parts[token][2]
            token = self.parts[token][side]

    def stable(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses from ``left`` to ``right`` before both
        are complete.  Of equal ranks, the one further left comes first."""
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            if across < x_until and across <= y_until and across < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def packed(self, data: bytes) -> bytes:
        return array("I", self.stream(data)).tobytes()

    def encode(self, data: bytes) -> bytes:
        """The packed ids of ``data``; those of short pre-tokens are remembered."""
        return (self.remembered if len(data) <= self.lookahead else self.packed)(data)

    def stream(self, data: bytes):
        """Yields the ids of ``data``, each once later bytes can't change it."""
        # last[n]: the last token of the prefix that ends n bytes after base.
        base, last, done, limit, stable = 0, [b""], 0, 4 * self.lookahead, self.stable
        # The tokens that end at each byte, the longest first.
        for at, (size, token) in self.tokens.iter(data.decode("latin-1")):
            if at < done:
                continue
            while done < at:
                last.append(None)
                done += 1
            before = last[-size]
            if before is None or before and not stable(before, token):
                continue
            last.append(token)
            done += 1
            if done - base >= limit:
                agreed, start = self.agreed(last), base
                for token in agreed:
                    yield self.ids[token]
                    base += len(token)
                if agreed:
                    last = [agreed[-1], *last[base - start + 1:]]
        yield from (self.ids[t] for t in self.path(last, len(last) - 1))

    def path(self, last: list, end: int) -> list[bytes]:
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def agreed(self, last: list) -> list[bytes]:
        """The tokens shared by the paths of all prefixes that end within the
        lookahead."""
        paths = [self.path(last, n) for n in range(len(last) - self.lookahead, len(last)) if last[n]]
        done = []
        for tokens in zip(*paths):
            if any(t != tokens[0] for t in tokens):
                break
            done.append(tokens[0])
        return done


class Codec:
    """Encodes whole texts and decodes ids with one vocabulary."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        if not is_byte_level(spec):
            raise ValueError("the transducer needs a byte-level BPE vocabulary")
        self.transducer = Transducer(spec)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}

        def ids(unit: str) -> bytes:
            if unit in added:
                return array("I", [added[unit]]).tobytes()
            return b"".join([self.transducer.encode(part.encode("utf-8", "replace"))
                             for part in PRE_TOKEN.findall(unit)])

        self.units = Units(spec, lambda new: list(map(ids, new)))

    def encode(self, text: str):
        """Yields the ids of ``text`` as packed little-endian unsigned
        32-bit integers, a bounded part at a time."""
        for parts in self.each(pa.array([text])):
            yield from parts

    def each(self, texts: pa.Array):
        """As :meth:`encode` for each text of a column, in order."""
        parts = ((first + k, part) for first, sizes, ids in self.units.ids(texts)
                 for k, part in enumerate(in_parts(ids, sizes)))
        for _, own in groupby(parts, itemgetter(0)):
            yield (part for _, part in own)

    def decode(self, parts):
        """Yields the text of packed ids.  Bytes are turned into characters as
        soon as a character is whole; invalid ones give U+FFFD."""
        state, words = codecs.getincrementaldecoder("utf-8")("replace"), self.transducer.text
        for part in parts:
            yield state.decode(b"".join(map(words.__getitem__, np.frombuffer(part, "<u4").tolist())))
        yield state.decode(b"", final=True)


def encoded_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: its tokens, the SHA-256 of its ids, and that of the text
    decoded from them.  Null and empty texts have no tokens."""
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = Codec(model.value)

        def columns(texts: pa.Array):
            found = []
            for parts in codec.each(texts):
                ids, decoded, n = hashlib.sha256(), hashlib.sha256(), 0

                def seen():
                    nonlocal n
                    for part in parts:
                        ids.update(part)
                        n += len(part) // 4
                        yield part

                for part in codec.decode(seen()):
                    decoded.update(part.encode("utf-8"))
                found.append((n, ids.hexdigest(), decoded.hexdigest()))
            return list(zip(*found)) or [()] * len(FIELDS)

        return columns

    return with_results(docs, start, FIELDS, id_col, text_col, apply=per_column)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its token ids as packed little-endian unsigned 32-bit
    integers, their number, and whether they decode to the text again.  Null
    and empty texts have no ids."""
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = Codec(model.value)

        def columns(texts: pa.Array):
            found = []
            for text, parts in zip(chain.from_iterable(slices(texts)), codec.each(texts)):
                ids = b"".join(parts)
                found.append((len(ids) // 4, ids, "".join(codec.decode([ids])) == (text or "")))
            return list(zip(*found)) or [()] * 3

        return columns

    return with_results(docs, start, {"n_tokens": "long", "ids": "binary", "round_trip": "boolean"}, id_col, text_col,
                        apply=per_column)
