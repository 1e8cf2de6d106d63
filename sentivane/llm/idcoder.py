"""Compressing token ids with an adaptive range coder.

Each id is predicted in three ways: by how often ids occur at all (order 0), by
what last followed the previous id (order 1), and by what last followed the
previous two (order 2). The predictions are mixed into one distribution, in
which orders 1 and 2 weigh as much as they have lately been right, and the id
is written by arithmetic coding with that distribution. All numbers are whole
and below 2**53. Floating point holds and divides those exactly and much
faster than integer division does, so every machine decodes alike.

Ids are coded in blocks. Adaptive state starts anew in each block, and each
block has its own checksum, so damage stays within a block. Because blocks are
independent, all blocks of a segment are coded side by side with array
operations. The order-0 counts are taken once per segment and stored with it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids per block, at most.
BLOCK = 4096

#: Sum of the order-0 frequencies, and the most that all predictions can weigh together.
SCALE, HEAVIEST = 1 << 18, 1 << 24

#: Slots in which a block remembers what followed a context.
SLOTS = 1024

HEADER = struct.Struct("<4sIIII")
MAGIC = b"IDC2"

#: Coded blocks are numbers with digits of 24 bits. An interval is at least one digit wide and at most two.
DIGIT = float(1 << 24)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Order-0 frequencies: at least 1 for each id that occurs, ``SCALE`` in total."""
    if not counts.any():
        return np.zeros(len(counts), np.int64)
    found = np.where(counts > 0, np.maximum(1, counts * (SCALE - np.count_nonzero(counts)) // counts.sum()), 0)
    found[np.argmax(found)] += SCALE - found.sum()
    return found


def _odds() -> np.ndarray:
    """The weight of a guess by its chance of being right, in steps of 1/1024; never zero."""
    chance = np.arange(1, 1024)
    return np.minimum(SCALE * chance // (1024 - chance), (HEAVIEST - SCALE) // 2).astype(float)


class _Model:
    """The mixed distribution of the next id in each block.

    Ids are known by their rank: the most frequent one is 0. Arrays with two
    rows have order 1 in the first and order 2 in the second.
    """

    ODDS = _odds()

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.nothing = np.count_nonzero(frequencies)
        self.ids = np.argsort(-frequencies, kind="stable")[:self.nothing]
        self.frequency = frequencies[self.ids].astype(float)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.rows = rows = np.arange(2 * blocks).reshape(2, blocks)
        # A guessed rank times 4, plus how sure it is: 0 for a new slot, then 1 or 2. The slots that all
        # blocks have for a context lie together, so those of frequent contexts stay in the processor's cache.
        self.slots = np.full(SLOTS * 2 * blocks, self.nothing * 4, np.int32)
        # The chance that a guess is right, times 2**16, for each degree of being sure.
        self.kinds, self.chance = rows * 3, np.tile(np.array([0, 8_000, 32_000], np.int32), 2 * blocks)
        self.at, self.last = rows.copy(), np.zeros(blocks, np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Prepare the next step; returns where the share of the second guess begins, and the total.

        Order 0 has the first ``SCALE`` parts and the first guess those after
        it. Equal guesses have one share together.
        """
        self.slot = self.slots.take(self.at)
        self.guess = self.slot >> 2
        self.kind = self.kinds + (self.slot & 3)
        self.was = self.chance.take(self.kind)
        one, two = self.ODDS.take(self.was >> 6)
        second = one * (self.guess[0] != self.guess[1])
        second += SCALE
        one += two
        one += SCALE
        return second, one

    def learn(self, now: np.ndarray, hit: np.ndarray) -> None:
        """Remember the ranks that came; ``hit`` says which guesses were right."""
        change = hit * np.int32(65_000)
        change -= self.was
        change >>= 5
        change += self.was
        self.chance[self.kind] = change
        # A sure guess survives one miss.
        kept = np.where(self.slot & 2, self.slot - np.int32(1), now * np.int32(4) + np.int32(1))
        kept += hit
        self.slots[self.at] = kept
        self.at[0] = now & np.int32(SLOTS - 1)
        self.at[1] = (now * np.int32(405) + self.last * np.int32(997)) & np.int32(SLOTS - 1)
        self.at *= self.rows.size
        self.at += self.rows
        self.last = now


def encode(ids: np.ndarray) -> bytes:
    """One segment: header, order-0 counts, and the coded blocks with their checksums."""
    ids = np.ascontiguousarray(ids, "<u4")
    blocks = -(-len(ids) // BLOCK)
    size = -(-len(ids) // max(1, blocks))
    frequencies = _frequencies(np.bincount(ids) if len(ids) else np.zeros(0, np.int64))
    model = _Model(blocks, frequencies)
    rank = np.zeros(len(frequencies), np.int32)
    rank[model.ids] = np.arange(model.nothing)
    # The last block is filled up with the most frequent id.
    steps = np.zeros(blocks * size, np.int32)
    steps[:len(ids)] = rank[ids]
    low, width = np.zeros(blocks), np.full(blocks, DIGIT * DIGIT)
    # An id takes one digit at most, and each block ends with two.
    out = np.zeros(blocks * (size + 2), np.uint32)
    begin = np.arange(blocks) * (size + 2)
    end = begin.copy()
    for now in np.ascontiguousarray(steps.reshape(blocks, size).T):
        second, total = model.predict()
        hit = model.guess == now
        place = now.astype(np.intp)
        start, share = model.below.take(place), model.frequency.take(place)
        # The second guess comes last, as it counts if both are right.
        for guess, first, last in ((0, None, second), (1, second, total)):
            at = np.flatnonzero(hit[guess])
            begins = SCALE if first is None else first[at]
            start[at], share[at] = begins, last[at] - begins
        width /= total
        np.floor(width, out=width)
        start *= width
        low += start
        width *= share
        at = np.flatnonzero(width < DIGIT)
        ends = low[at]
        digit = np.floor(ends / DIGIT)
        out[end[at]] = digit
        end[at] += 1
        low[at] = (ends - digit * DIGIT) * DIGIT
        width[at] *= DIGIT
        model.learn(now, hit)
    out[end] = low // DIGIT
    out[end + 1] = low % DIGIT
    # A digit can have grown by one bit, which belongs to the digit before it.
    while len(over := np.flatnonzero(out >> 24)):
        out[over] &= 0xFFFFFF
        out[over - 1] += 1
    filled = end + 2 - begin
    coded = out.reshape(blocks, size + 2)[np.arange(size + 2) < filled[:, None]].astype("<u4")
    sums = [zlib.crc32(ids[i * size:(i + 1) * size]) for i in range(blocks)]
    table = zlib.compress(frequencies.astype("<u4").tobytes(), 1)
    return b"".join([HEADER.pack(MAGIC, len(ids), size, len(frequencies), len(table)), table, filled.astype("<u4").tobytes(),
                     np.array(sums, "<u4").tobytes(), coded.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()])


def decode(segment: bytes) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` naming the blocks that are damaged."""
    magic, length, size, _, table_size = HEADER.unpack_from(segment)
    if magic != MAGIC or size > BLOCK:
        raise ValueError("not a segment of coded ids")
    at, blocks = HEADER.size + table_size, -(-length // BLOCK)
    frequencies = np.frombuffer(zlib.decompress(segment[HEADER.size:at]), "<u4").astype(np.int64)
    filled = np.frombuffer(segment, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(segment, "<u4", blocks, at + 4 * blocks)
    digits = np.zeros((filled.sum(), 4), np.uint8)
    digits[:, :3] = np.frombuffer(segment, np.uint8, offset=at + 8 * blocks).reshape(-1, 3)
    coded = digits.view("<u4").reshape(-1)
    read = np.cumsum(filled) - filled
    code = coded[read] * DIGIT + coded[read + 1]
    read += 2
    model = _Model(blocks, frequencies)
    rank_at = np.repeat(np.arange(model.nothing, dtype=np.int32), frequencies[model.ids])
    width = np.full(blocks, DIGIT * DIGIT)
    steps = np.zeros((size, blocks), np.int32)
    for now in steps:
        second, total = model.predict()
        width /= total
        np.floor(width, out=width)
        # Only damaged data reaches beyond the total, or beyond the last digit.
        part = np.minimum(code / width, total - 1).astype(np.intp)
        rank_at.take(part, mode="clip", out=now)
        place = now.astype(np.intp)
        start, share = model.below.take(place), model.frequency.take(place)
        at = np.flatnonzero(part >= SCALE)
        begins, ends = second[at], total[at]
        late = part[at] >= begins
        now[at] = np.where(late, model.guess[1][at], model.guess[0][at])
        start[at] = np.where(late, begins, SCALE)
        share[at] = np.where(late, ends, begins) - start[at]
        start *= width
        code -= start
        width *= share
        at = np.flatnonzero(width < DIGIT)
        wide, more = width[at] * DIGIT, read[at]
        width[at] = wide
        code[at] = np.minimum(code[at] * DIGIT + coded.take(more, mode="clip"), wide)
        read[at] = more + 1
        model.learn(now, model.guess == now)
    ids = np.append(model.ids, 0).astype("<u4")[steps.T.reshape(-1)[:length]]
    damaged = [i for i in range(blocks) if zlib.crc32(ids[i * size:(i + 1) * size]) != sums[i]]
    if damaged:
        raise ValueError(f"damaged blocks: {damaged}")
    return ids
