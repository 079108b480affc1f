"""A range coder for token ids, driven by mixed predictions from the last two, the last and no earlier ids.

Ids are cut into blocks of equal length, and all blocks of a segment are coded side by side, one NumPy step for
each position. Each block starts with empty contexts and has a checksum, so any block can be decoded alone.

A segment's bytes, all little-endian:

    magic "TIDS", bits of the frequency total (u1), 3 zero bytes, ids (u8), ids in a block (u4), distinct ids (u4),
    the distinct ids ascending (u4 each), their frequencies (u4 each),
    for each block: number of 32-bit words (u4) and crc32 of its ids as u4 (u4),
    the blocks' words (u4 each)
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
HEADER = struct.Struct("<4sB3xQII")
BLOCK = 4096
CONTEXTS = 256  # slots for contexts of one order in a block: all blocks' slots fit in a core's cache
SHARES = 4  # bits: predictions share 16 parts, of which the frequencies always keep one
U = np.uint64
# NumPy scalars, as Python's take longer to convert than a step's arithmetic.
SIGN, LAST_BIT, FOUR, SIXTEEN, THIRTEEN = np.int32(31), np.int64(63), np.int64(4), np.int64(16), np.int64(13)
ALL_PARTS, PARTS, CERTAIN = np.int64(1 << SHARES), np.int64((1 << SHARES) - 1), np.int64(65535)
SPREAD, LAST_CONTEXT = np.int64(40503), np.int64(CONTEXTS - 1)


def _frequencies(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Bits of a total and frequencies of at least 1 that sum to it, in proportion to the counts."""
    bits = max(12, int(len(counts)).bit_length() + 2)
    spare = (1 << bits) - len(counts)
    shares = counts.astype(np.float64) / counts.sum() * spare
    freq = np.floor(shares).astype(np.int64) + 1
    freq[np.argmax(freq)] += (1 << bits) - freq.sum()
    return bits, freq


class _Mixer:
    """What each block expects next: ids by their frequency, and the id last seen after the same two ids or one id.

    The guess after two ids comes first, then that after one. How far a guess counts follows from how often guesses
    of its kind (which contexts made it, and whether they agree) were right in this block.
    """

    def __init__(self, blocks: int, freq: np.ndarray, bits: int) -> None:
        self.freq, self.start = freq.astype(np.int64), np.cumsum(freq, dtype=np.int64) - freq
        self.bits, self.row, self.kinds = np.int64(bits), np.arange(blocks) * CONTEXTS, np.arange(blocks) * 3 + 2
        self.after_two, self.after_one = np.full(blocks * CONTEXTS, -1, np.int32), np.zeros(blocks * CONTEXTS, np.int32)
        self.right = np.full(blocks * 3, 1 << 13)
        self.two, self.one = self.row, self.row

    def predict(self) -> None:
        two, one = self.after_two.take(self.two, mode="clip"), self.after_one.take(self.one, mode="clip")
        unknown = two >> SIGN  # -1 or 0, as are the other signs below: they select without a branch or a cast
        apart = one - two
        self.guess = (two + (unknown & apart)).astype(np.int64)
        self.kind = self.kinds + (unknown + ((apart | -apart) >> SIGN))
        self.rate = self.right.take(self.kind, mode="clip")
        part = self.rate * PARTS >> SIXTEEN
        self.base, self.extra = ALL_PARTS - part, part << self.bits

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the total; the guess widens the part of the id that it names."""
        self.hit = -(self.guess == ids).astype(np.int64)
        return (self.base * self.start.take(ids, mode="clip") + (self.extra & (self.guess - ids >> LAST_BIT)),
                self.base * self.freq.take(ids, mode="clip") + (self.extra & self.hit))

    def find(self, value: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
        """The ids in whose parts the values lie."""
        start = self.base * self.start.take(self.guess, mode="clip")
        end = start + self.base * self.freq.take(self.guess, mode="clip") + self.extra
        after = value >= end
        ids = by_slot.take((value - self.extra * after) // self.base, mode="clip")
        np.copyto(ids, self.guess, where=(value >= start) & ~after)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Call after interval(ids)."""
        self.after_two[self.two] = self.after_one[self.one] = ids.astype(np.int32)
        self.right[self.kind] = self.rate + ((self.hit & CERTAIN) - self.rate >> FOUR)
        slot = ids * SPREAD & LAST_CONTEXT
        self.two, self.one = self.row + (slot ^ (self.one * THIRTEEN & LAST_CONTEXT)), self.row + slot


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment holding the ids (non-negative, below 2**29)."""
    if not len(ids):
        return HEADER.pack(MAGIC, 0, 0, 0, 0)
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    bits, freq = _frequencies(counts[names])
    size = min(BLOCK, len(ids))
    blocks = -(-len(ids) // size)
    steps = np.zeros(blocks * size, np.int64)
    steps[: len(ids)] = (np.cumsum(counts > 0) - 1).take(ids)
    steps = np.ascontiguousarray(steps.reshape(blocks, size).T)
    mixer, shift, edge = _Mixer(blocks, freq, bits), U(bits + SHARES), U(32)
    low, span = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    words, full, carry = np.empty((size + 2, blocks), np.uint32), np.ones((size + 2, blocks), bool), np.zeros((size + 2, blocks), bool)
    for k, now in enumerate(steps):
        mixer.predict()
        start, width = mixer.interval(now)
        mixer.learn(now)
        span >>= shift
        moved = low + span * start.view(U)
        np.less(moved, low, out=carry[k])  # the sum went over 64 bits: one more in the word before
        span *= width.view(U)
        words[k] = moved >> edge
        small = np.less(span, U(1 << 32), out=full[k])
        by = small * edge
        low, span = moved << by, span << by
    words[size], words[size + 1] = low >> edge, low & U(2**32 - 1)
    used = full.sum(0)
    places = np.flatnonzero(full.T)  # the blocks' written words in turn
    out = words.T.reshape(-1)[places].astype(U)
    before = np.searchsorted(places, np.flatnonzero(carry.T)) - 1  # a carry goes to the word written before it
    while len(before):
        np.add.at(out, before, U(1))
        over = np.unique(before)
        over = over[out[over] > U(2**32 - 1)]
        out[over] &= U(2**32 - 1)
        before = over - 1
    out = out.astype("<u4").tobytes()
    sums = [zlib.crc32(ids[i : i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)]
    return b"".join([HEADER.pack(MAGIC, bits, len(ids), size, len(names)), names.astype("<u4").tobytes(),
                     freq.astype("<u4").tobytes(), np.stack([used, sums], 1).astype("<u4").tobytes(), out])


def decode_ids(segment: bytes, only: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its block number ``only``. A damaged block raises a ValueError."""
    magic, bits, total, size, distinct = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not total:
        return np.zeros(0, np.uint32)
    blocks = -(-total // size)
    at = HEADER.size
    names = np.frombuffer(segment, "<u4", distinct, at)
    freq = np.frombuffer(segment, "<u4", distinct, at + 4 * distinct)
    used, sums = np.frombuffer(segment, "<u4", 2 * blocks, at + 8 * distinct).reshape(blocks, 2).T.astype(np.int64)
    data = np.frombuffer(segment, "<u4", offset=at + 8 * distinct + 8 * blocks)
    first = np.cumsum(used) - used
    if only is not None:
        used, sums, first = (x[only : only + 1] for x in (used, sums, first))
        total, blocks = min(size, total - only * size), 1
    data = np.concatenate([data, np.zeros(2, "<u4")]).astype(U)
    mixer, shift, edge = _Mixer(blocks, freq, bits), U(bits + SHARES), U(32)
    by_slot = np.repeat(np.arange(distinct), freq)
    code, span, at = data[first] << edge | data[first + 1], np.full(blocks, 2**64 - 1, U), first + 2
    out = np.empty((size, blocks), np.int64)
    for k in range(size):
        mixer.predict()
        span >>= shift
        now = out[k] = mixer.find((code // span).view(np.int64), by_slot)
        start, width = mixer.interval(now)
        mixer.learn(now)
        code -= span * start.view(U)
        span *= width.view(U)
        small = span < U(1 << 32)
        by = small * edge
        code, span = code << by | data.take(at, mode="clip") * small, span << by
        at += small
    ids = names[out.T.reshape(-1)[:total]]
    for i, crc in enumerate(sums):
        if zlib.crc32(ids[i * size : (i + 1) * size].tobytes()) != crc:
            raise ValueError(f"block {i if only is None else only} is damaged")
    return ids
