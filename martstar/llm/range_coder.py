"""A context-mixing range coder for token ids that works on many lanes at once.

A block of ids is cut into equally long lanes. Each lane has a range coder of
its own; all lanes share one model and move together, so numpy codes one id of
every lane per step. The model predicts an id in three ways and adds the
predictions up: an adaptive frequency table (order 0), the id last seen after
the previous one (order 1), and the id last seen after the previous two (order
2). How much weight the two guesses get follows from how often guesses of the
same standing have been right so far. The decoder repeats the same steps and
so holds the same model. A block starts from a fresh model and carries a
checksum of its ids, so it can be read alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEADER = struct.Struct("<IIII")
_WORD = np.uint64(32)
_SMALLEST = np.uint64(1 << 32)
_SLOTS = 1 << 18
#: Weight of one occurrence in the order-0 table, and the table's total at which old counts are halved.
_STEP, _LARGEST = 24, 1 << 25
#: Steps between two updates of the order-0 table's running sums.
_REFRESH = 8
#: A guess and its standing share a number: the id times 16, plus how often in a row it was right, at most 7.
_UNSEEN = 8
_NEXT = np.array([0] * 16 + [1, 2, 3, 4, 5, 6, 7, 7] + [0] * 8)


class _Model:
    """Adaptive predictions for ``lanes`` streams of ids below ``size``."""

    def __init__(self, lanes: int, size: int):
        self.counts = np.ones(size, dtype=np.int64)
        self.sums = np.arange(size + 1, dtype=np.int64)
        self.first = np.full(size, _UNSEEN, dtype=np.int64)
        self.second = np.full(_SLOTS, _UNSEEN, dtype=np.int64)
        self.right = np.ones((2, 8), dtype=np.int64)
        self.seen = np.full((2, 8), 4, dtype=np.int64)
        self.weights = np.zeros((2, 16), dtype=np.int64)
        self.last = np.zeros(lanes, dtype=np.int64)
        self.slot = np.zeros(lanes, dtype=np.int64)
        self.steps = 0
        self.marks: np.ndarray | None = None

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose ranges in the order-0 table hold ``values``. Marks at equal distances name the id
        there, which most often is the one sought; only the others are searched for."""
        if self.marks is None:
            self.shift = max(int(self.sums[-1]).bit_length() - 15, 0)
            self.marks = np.cumsum(np.bincount((self.sums + ((1 << self.shift) - 1)) >> self.shift)) - 1
        ids = self.marks.take(values >> self.shift)
        beyond = np.flatnonzero(values >= self.sums.take(ids + 1))
        ids[beyond] = self.sums.searchsorted(values[beyond], "right") - 1
        return ids

    def guesses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """The two guessed ids of each lane, their weights (0: no guess), and the order-0 total."""
        total = int(self.sums[-1])
        self.weights[:, :8] = np.minimum(self.right * total // np.maximum(self.seen - self.right, 1), total * 30)
        one, two = self.first.take(self.last), self.second.take(self.slot)
        self.level_one, self.level_two = one & 15, two & 15
        self.guess_one, self.guess_two = one, two = one >> 4, two >> 4
        weight_one, weight_two = self.weights[0].take(self.level_one), self.weights[1].take(self.level_two)
        shared = weight_two * (one == two)
        return one, two, weight_one + shared, weight_two - shared, total

    def learn(self, ids: np.ndarray) -> None:
        named = ids << 4
        for row, (guess, level, table, at) in enumerate((
                (self.guess_one, self.level_one, self.first, self.last),
                (self.guess_two, self.level_two, self.second, self.slot))):
            outcome = level + ((guess == ids) << 4)
            found = np.bincount(outcome, minlength=32)
            self.right[row] += found[16:24]
            self.seen[row] += found[:8] + found[16:24]
            table[at] = named + _NEXT.take(outcome)
        np.add.at(self.counts, ids, _STEP)
        self.steps += 1
        if self.steps % _REFRESH == 0 or self.steps < _REFRESH:
            np.cumsum(self.counts, out=self.sums[1:])
            if self.sums[-1] > _LARGEST:
                self.counts = (self.counts + 1) >> 1
                np.cumsum(self.counts, out=self.sums[1:])
            self.marks = None
        self.slot = (self.last * 40503 + ids * 2654435 + (ids >> 5)) & (_SLOTS - 1)
        self.last = ids


def _lanes(count: int) -> int:
    return int(np.clip(count // 256, 1, 4096))


def encode_block(ids: np.ndarray, size: int) -> bytes:
    """Code ids below ``size``. The result stands alone and holds a checksum of the ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    header = _HEADER.pack(len(ids), size, _lanes(len(ids)), zlib.crc32(ids))
    if not len(ids):
        return header
    lanes = _lanes(len(ids))
    steps = -(-len(ids) // lanes)
    columns = np.zeros(lanes * steps, dtype=np.int64)
    columns[:len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, steps).T)
    model = _Model(lanes, size)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    out, used = np.zeros((lanes, steps + 2), dtype="<u4"), np.zeros(lanes, dtype=np.int64)
    for now in columns:
        one, two, weight_one, weight_two, total = model.guesses()
        start = model.sums.take(now)
        share = model.sums.take(now + 1) - start + weight_one * (now == one) + weight_two * (now == two)
        start = start + weight_one * (now > one) + weight_two * (now > two)
        unit = span // (total + weight_one + weight_two).astype(np.uint64)
        low += start.astype(np.uint64) * unit
        span = share.astype(np.uint64) * unit
        low, span, ready, words = _settle(low, span)
        out[ready, used[ready]] = words
        used[ready] += 1
        model.learn(now)
    every = np.arange(lanes)
    out[every, used], out[every, used + 1] = low >> _WORD, low & (_SMALLEST - np.uint64(1))
    used += 2
    return b"".join((header, used.astype("<u4").tobytes(), out[np.arange(steps + 2) < used[:, None]].tobytes()))


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find lanes whose leading 32 bits are final, or must be made so, and shift them out."""
    final = (low ^ (low + span)) < _SMALLEST
    narrow = ~final & (span < _SMALLEST)
    if narrow.any():
        span = np.where(narrow, (~low + np.uint64(1)) & (_SMALLEST - np.uint64(1)), span)
    ready = np.flatnonzero(final | narrow)
    words = low[ready] >> _WORD
    low[ready] <<= _WORD
    span[ready] <<= _WORD
    return low, span, ready, words


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block. Raises ``ValueError`` if they don't match its checksum."""
    count, size, lanes, checksum = _HEADER.unpack_from(block)
    if not count:
        return np.zeros(0, dtype="<u4")
    used = np.frombuffer(block, dtype="<u4", count=lanes, offset=_HEADER.size).astype(np.int64)
    data = np.append(np.frombuffer(block, dtype="<u4", offset=_HEADER.size + 4 * lanes).astype(np.uint64), np.uint64(0))
    at = np.cumsum(used) - used
    steps = -(-count // lanes)
    model = _Model(lanes, size)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    code = (data[at] << _WORD) | data[at + 1]
    at += 2
    columns = np.empty((steps, lanes), dtype="<u4")
    for step in range(steps):
        one, two, weight_one, weight_two, total = model.guesses()
        whole = total + weight_one + weight_two
        unit = span // whole.astype(np.uint64)
        value = np.minimum((code - low) // unit, (whole - 1).astype(np.uint64)).astype(np.int64)
        sums = model.sums
        start_one, start_two = sums.take(one) + weight_two * (one > two), sums.take(two) + weight_one * (two > one)
        end_one, end_two = sums.take(one + 1) + start_one, sums.take(two + 1) + start_two
        end_one += weight_one - sums.take(one)
        end_two += weight_two - sums.take(two)
        past_one, past_two = value >= end_one, value >= end_two
        is_one = (value >= start_one) & ~past_one
        now = two + (one - two) * is_one
        other = np.flatnonzero(~is_one & (past_two | (value < start_two)))
        rest = (value - weight_one * past_one - weight_two * past_two)[other]
        now[other] = model.find(rest)
        start = sums.take(now)
        share = sums.take(now + 1) - start + weight_one * (now == one) + weight_two * (now == two)
        start += weight_one * (now > one) + weight_two * (now > two)
        low += start.astype(np.uint64) * unit
        span = share.astype(np.uint64) * unit
        low, span, ready, _ = _settle(low, span)
        code[ready] = (code[ready] << _WORD) | data[np.minimum(at[ready], len(data) - 1)]
        at[ready] += 1
        model.learn(now)
        columns[step] = now
    ids = np.ascontiguousarray(columns.T).reshape(-1)[:count]
    if zlib.crc32(ids) != checksum:
        raise ValueError("the block's ids don't match its checksum")
    return ids
