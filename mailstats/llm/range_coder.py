"""Compressed blocks of token ids.

Ids are predicted from those before them: one guess is what last followed the
same two ids, another what last followed the same one.  The probability that
a guess is right mixes running frequencies, by how often the guess held so
far, by how the last ids went, and by both.  An id that neither guess names is
coded by the running frequency of each id, and in plain bits the first time.  A
range coder turns the probabilities into bytes.

Each block starts with an empty model and carries its length and a checksum, so
a damaged one harms no other.  It is cut into lanes that are coded side by side,
one id of each per step, with arrays in place of loops.  All lanes teach the same
model.  Whatever is rounded is an integer: every machine makes and reads the same
bytes.

A segment holds whole documents::

    b"TKS2" | documents u32 | blocks u32 | ids u64 | bits of an id u32
    per document: id i64 (or the least value for none) | length u64
    per block: ids u32 | bytes u32 | CRC-32 of the ids u32
    per block: words of each lane u16 | the lanes' words of 24 bits, big-endian
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

MAGIC, HEAD = b"TKS2", struct.Struct("<4sIIQI")
NO_ID = -(1 << 63)
BLOCK_IDS, LANE_IDS = 1 << 21, 512

#: Pairs of ids are remembered in so many bits.
PAIR_BITS = 18
#: Bits of the sums of frequencies: of the outcomes below, and of ids.
OUTCOME_BITS, ID_BITS = 16, 18
#: What can happen to an id: a guess names it, it came before, or it is new.
BY_PAIR, BY_LAST, KNOWN, NEW = range(4)
WORD = 24
LOW_WORD = (1 << WORD) - 1
ALL = slice(None)


class Model:
    """The predictions for ``n`` lanes in step."""

    def __init__(self, n: int, bits: int):
        # What followed, times four, plus how often it held (3: or more).
        self.after_pair, self.after_last = np.zeros(1 << PAIR_BITS, np.int64), np.zeros(1 << bits, np.int64)
        self.last, self.older, self.past = np.zeros((3, n), np.int64)
        # By trust in the guesses, by how the last five ids went, and by outcome.
        self.outcomes = np.zeros((32, 32, 4), np.int64)
        self.count, self.start, self.size = np.zeros((3, 1 << bits), np.int64)
        self.size[0], self.id_at = 1 << ID_BITS, np.zeros(1 << ID_BITS, np.int64)
        self.steps, self.new_outcomes, self.new_ids = 0, [], []
        self.mix()

    def guesses(self) -> tuple[np.ndarray, np.ndarray]:
        """The two guesses for each lane."""
        self.pair = (self.last * 40503 + self.older * 2654435761 >> 7) & (1 << PAIR_BITS) - 1
        self.found = pair, last = self.after_pair[self.pair], self.after_last[self.last]
        guess = pair >> 2, last >> 2
        self.context = ((pair & 3) << 3 | (last & 3) << 1 | (guess[0] == guess[1])) << 5 | self.past
        return guess

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        """Takes in the ids that came."""
        new = ids << 2
        for table, at, old in (self.after_pair, self.pair, self.found[0]), (self.after_last, self.last, self.found[1]):
            # If the guess was right, the two differ only by how often it held.
            table[at] = new | np.minimum(old - new + 1, 3) * ((old ^ new) < 4)
        self.past = (self.past << 1 | (outcome < KNOWN)) & 31
        self.older, self.last = self.last, ids
        self.new_outcomes.append(self.context << 2 | outcome)
        self.new_ids.append(ids)
        self.steps += 1
        # Frequencies change most at the start.
        if self.steps % 64 == 0 or self.steps & self.steps - 1 == 0:
            self.outcomes += np.bincount(np.concatenate(self.new_outcomes), minlength=4096).reshape(32, 32, 4)
            self.count += np.bincount(np.concatenate(self.new_ids), minlength=len(self.count))
            self.new_outcomes, self.new_ids = [], []
            self.mix()
            self.share_out()

    def mix(self) -> None:
        """Intervals for the outcomes in each context."""
        def shares(count):
            return (4 * count + 1 << 16) // (4 * count + 1).sum(axis=-1, keepdims=True)

        by_trust, by_past = (shares(self.outcomes.sum(axis=way, keepdims=True)) for way in (1, 0))
        mixed = (self.outcomes << 13) + by_trust + by_past
        size = 1 + mixed * ((1 << OUTCOME_BITS) - 4) // mixed.sum(axis=-1, keepdims=True)
        size[..., NEW] += (1 << OUTCOME_BITS) - size.sum(axis=-1)
        size = size.reshape(-1, 4)
        upto = np.cumsum(size, axis=1)
        self.outcome_size, self.outcome_start = size.reshape(-1), (upto - size).reshape(-1)
        self.edges = np.ascontiguousarray(upto[:, :NEW].T)

    def share_out(self) -> None:
        """Intervals for the ids that came before; if they are very many, for
        the most frequent."""
        known, most = self.count.nonzero()[0], 1 << ID_BITS - 1
        if len(known) > most:
            known = np.sort(known[np.argsort(-self.count[known], kind="stable")[:most]])
        count = self.count[known]
        size = 1 + count * ((1 << ID_BITS) - len(known)) // count.sum()
        size[-1] += (1 << ID_BITS) - size.sum()
        self.size[:] = 0
        self.size[known], self.start[known] = size, np.cumsum(size) - size
        self.id_at = np.repeat(known, size)


class Coder:
    """Range coders for lanes in step, one for each row of ``words``.  They fill
    the rows or, as decoders, read them."""

    def __init__(self, words: np.ndarray, decode: bool = False):
        n, room = words.shape
        self.words, self.flat, self.decode = words, words.reshape(-1), decode
        self.lanes, self.place = np.arange(n), np.arange(n) * room + 2 * decode
        # Of a decoder: how far the code lies above the lower end.
        self.low = words[:, 0] << WORD | words[:, 1] if decode else np.zeros(n, np.int64)
        self.range = np.full(n, 1 << 2 * WORD)

    def point(self, k, bits: int) -> np.ndarray:
        """Where the next symbol of lanes ``k`` lies, of ``1 << bits``."""
        # Both numbers are below 2 ** 49, so the quotient is never rounded up to the next integer.
        return (self.low[k] / (self.range[k] >> bits)).astype(np.int64)

    def narrow(self, k, start, size, bits: int) -> None:
        """Codes the interval from ``start`` of ``size`` in ``1 << bits``."""
        width = self.range[k] >> bits
        wide, step = width * size, width * start
        low = self.low[k] - step if self.decode else self.low[k] + step
        short = (wide <= LOW_WORD).nonzero()[0]
        lanes, part = self.lanes[k][short], low[short]
        place = self.place[lanes]
        if self.decode:
            low[short] = part << WORD | self.flat.take(place, mode="clip")
        else:
            # A bit above the word is carried in the end.
            self.flat[place] = part >> WORD
            low[short] = (part & LOW_WORD) << WORD
        wide[short] <<= WORD
        self.place[lanes] = place + 1
        self.low[k], self.range[k] = low, wide

    def finish(self) -> bytes:
        self.flat[self.place] = self.low + LOW_WORD >> WORD
        used = self.place + 1 - self.lanes * self.words.shape[1]
        words = self.words[:, :used.max()].copy()
        while (carry := words >> WORD).any():
            words &= LOW_WORD
            words[:, :-1] += carry[:, 1:]
        words = words[np.arange(words.shape[1]) < used[:, None]]
        return used.astype("<u2").tobytes() + words.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()


def shape(size: int) -> tuple[int, int]:
    """The lanes of a block of ``size`` ids, and the ids of each.  The last one
    is filled up."""
    n = -(-size // LANE_IDS)
    return n, -(-size // n)


def halves(bits: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """How a new id is cut in two: where each part begins, and its bits."""
    return (16, max(bits - 16, 0)), (0, min(bits, 16))


def encode_block(ids: np.ndarray, bits: int) -> bytes:
    n, steps = shape(len(ids))
    lanes = np.zeros((n, steps), np.int64)
    lanes.reshape(-1)[:len(ids)] = ids
    # No id takes more than two words.
    model, coder = Model(n, bits), Coder(np.zeros((n, 2 * steps + 1), np.int64))
    for now in np.ascontiguousarray(lanes.T):
        guess = model.guesses()
        outcome = KNOWN + (model.size[now] == 0)
        for way in BY_LAST, BY_PAIR:
            outcome[(guess[way] == now).nonzero()] = way
        at = model.context << 2 | outcome
        coder.narrow(ALL, model.outcome_start[at], model.outcome_size[at], OUTCOME_BITS)
        k = (outcome == KNOWN).nonzero()[0]
        coder.narrow(k, model.start[now[k]], model.size[now[k]], ID_BITS)
        k = (outcome == NEW).nonzero()[0]
        if len(k):
            for at, wide in halves(bits):
                coder.narrow(k, now[k] >> at & (1 << wide) - 1, 1, wide)
        model.learn(now, outcome)
    return coder.finish()


def decode_block(data: bytes, size: int, bits: int) -> np.ndarray:
    """The ``size`` ids of a block from :func:`encode_block`."""
    n, steps = shape(size)
    used = np.frombuffer(data, "<u2", n).astype(np.int64)
    parts = np.frombuffer(data, np.uint8, offset=2 * n).reshape(-1, 3).astype(np.int64)
    words = np.zeros((n, int(used.max()) + 2), np.int64)
    words[np.arange(words.shape[1]) < used[:, None]] = parts[:, 0] << 16 | parts[:, 1] << 8 | parts[:, 2]
    model, coder = Model(n, bits), Coder(words, decode=True)
    ids = np.zeros((steps, n), np.uint32)
    for row in ids:
        guess = model.guesses()
        point = coder.point(ALL, OUTCOME_BITS)
        outcome = sum((point >= edge[model.context] for edge in model.edges), np.zeros(n, np.int64))
        at = model.context << 2 | outcome
        coder.narrow(ALL, model.outcome_start[at], model.outcome_size[at], OUTCOME_BITS)
        now, k = guess[BY_PAIR], (outcome == BY_LAST).nonzero()[0]
        now[k] = guess[BY_LAST][k]
        k = (outcome == KNOWN).nonzero()[0]
        now[k] = known = model.id_at.take(coder.point(k, ID_BITS), mode="clip")
        coder.narrow(k, model.start[known], model.size[known], ID_BITS)
        k = (outcome == NEW).nonzero()[0]
        if len(k):
            now[k] = 0
            for at, wide in halves(bits):
                # In damaged data a point may lie outside.
                half = coder.point(k, wide) & (1 << wide) - 1
                coder.narrow(k, half, 1, wide)
                now[k] |= half << at
        row[:] = now
        model.learn(now, outcome)
    return ids.T.reshape(-1)[:size]


def write_segment(docs: list[tuple[int | None, int]], ids: np.ndarray, bits: int) -> bytes:
    """A segment of documents, given as (id, length), and all their ids."""
    blocks = [ids[at:at + BLOCK_IDS].astype("<u4") for at in range(0, len(ids), BLOCK_IDS)]
    parts = [encode_block(block, bits) for block in blocks]
    table = np.array([(NO_ID if i is None else i, length) for i, length in docs], "<i8").reshape(-1, 2)
    sizes = np.array([(len(block), len(part), crc32(block.tobytes())) for block, part in zip(blocks, parts)],
                     "<u4").reshape(-1, 3)
    return b"".join([HEAD.pack(MAGIC, len(docs), len(blocks), len(ids), bits), table.tobytes(), sizes.tobytes(), *parts])


def read_segment(data: bytes) -> tuple[list[tuple[int | None, int]], np.ndarray]:
    """The documents and ids of a segment; raises on damage."""
    magic, n_docs, n, _, bits = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    table = np.frombuffer(data, "<i8", 2 * n_docs, HEAD.size).reshape(-1, 2)
    blocks = np.frombuffer(data, "<u4", 3 * n, HEAD.size + table.nbytes).reshape(-1, 3)
    at, found = HEAD.size + table.nbytes + blocks.nbytes, [np.zeros(0, np.uint32)]
    for k, (size, length, checksum) in enumerate(blocks.tolist()):
        ids = decode_block(data[at:at + length], size, bits)
        if crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {k} is damaged")
        found.append(ids)
        at += length
    return [(None if i == NO_ID else i, length) for i, length in table.tolist()], np.concatenate(found)
