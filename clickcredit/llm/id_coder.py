"""Compress token ids with an adaptive context-mixing range coder.

Ids are coded in blocks that start afresh, each with its own checksum, so a damaged block
spoils no other. First, ids are numbered by how frequent they are. Within a block three
models then predict the next number from those before it:

* order 2 names the number that last followed the same two,
* order 1 names the number that last followed the same one,
* order 0 expects small numbers, as far as the block has had them.

What is coded is the outcome: which model's guess was right, or else the number's size,
followed by the rest of the number. Two adaptive distributions of outcomes, one by how
reliable the order-2 guess has been and one by that of order 1, are mixed with a weight
that follows the better of them.

A step of the coder works on one number of every block at once, with numpy, so the time
for an id falls with the number of blocks coded together.
"""

from __future__ import annotations

import zlib

import numpy as np

# Blocks have this many ids, or fewer where that gives more of them to code together.
BLOCK_IDS, LEAST_BLOCK_IDS = 4096, 512
# Blocks that are coded together, with about 50 KB each.
LANES = 1024

_SLOTS_1, _SLOTS_2 = 10, 10
_TOTAL = 12  # distributions of outcomes add up to 1 << _TOTAL
# Outcomes: right guess of order 2, of order 1, or a number by size (0 to 7, 8 to 15, 16
# to 31 and so on). With each, the bits that follow it, and the smallest such number.
_OUTCOMES = 16
_OUTCOME_OF_SIZE = np.array([max(n.bit_length() - 3, 0) + 2 for n in range(1 << 16)], dtype=np.uint8)
_REST_BITS = np.array([0, 0, 3, *range(3, 16)], dtype=np.uint64)
_SMALLEST = np.array([0, 0, 0, *(1 << bits for bits in range(3, 16))], dtype=np.int64)
# Bits that an outcome with this share of the total needs, by whole bits.
_LENGTH = np.array([_TOTAL - n.bit_length() for n in range((1 << _TOTAL) + 1)], dtype=np.int32)
# The mix is renewed after so many ids, at first sooner.
_RENEW, _FIRST_RENEWALS = 128, (8, 16, 32, 64)
# Range and lower bound are numbers of 63 bits, so that bit 64 can take a carry.
_FULL, _LOW, _WORD = np.uint64(1 << 63), np.uint64(1 << 31), np.uint64(32)


class _Models:
    """The models of order 1 and 2 and the mix of outcomes, one state for each block."""

    def __init__(self, blocks: int):
        row = np.arange(blocks)
        self.rows_1, self.rows_2, self.rows = row << _SLOTS_1, row << _SLOTS_2, row << 8
        # What came last in a context, and above these 16 bits how often in a row (0 to 3).
        self.last_1 = np.zeros(blocks << _SLOTS_1, dtype=np.int32)
        self.last_2 = np.zeros(blocks << _SLOTS_2, dtype=np.int32)
        self.before_1 = self.before_2 = np.zeros(blocks, dtype=np.int64)
        # Outcomes since the last renewal, and all with older ones counting less, by the
        # reliability of the order-2 guess, that of the order-1 guess, and outcome. Between
        # two renewals no count passes _RENEW, so a byte holds it.
        self.new = np.zeros(blocks << 8, dtype=np.uint8)
        self.seen = [np.ones((blocks, 4, _OUTCOMES), dtype=np.int32) for _ in range(2)]
        self.shares = [np.full((blocks, 4, _OUTCOMES), 1 << _TOTAL - 4, dtype=np.uint16) for _ in range(2)]
        self.weight = np.full(blocks, 4)
        self.steps = 0
        self._renew()

    def _renew(self) -> None:
        """Brings both distributions and their mix up to date."""
        # Eight counts are added at once.
        lengths, new = [], self.new.view(np.uint64).reshape(-1, 4, 4, _OUTCOMES // 8)
        for which, axis in enumerate((2, 1)):
            counts, seen = new.sum(axis=axis).view(np.uint8).astype(np.int32), self.seen[which]
            # Bits that this distribution alone would have needed.
            lengths.append((counts * _LENGTH.take(self.shares[which])).sum(axis=(1, 2)))
            seen += counts * 16
            total = seen.sum(axis=2, keepdims=True, dtype=np.int32)
            # Rounded down as whole numbers would be, since all are far below 2**53.
            self.shares[which] = (1 + seen * ((1 << _TOTAL) - _OUTCOMES) / total).astype(np.uint16)
            seen -= (seen >> 1) * (total > 1 << 14)
        self.weight = np.clip(self.weight + np.sign(lengths[1] - lengths[0]), 1, 7)
        weight = self.weight.astype(np.uint16)[:, None, None]
        mixed = (self.shares[0] * weight)[:, :, None] + (self.shares[1] * (8 - weight))[:, None] >> 3
        ends = np.cumsum(mixed, axis=3, dtype=np.uint16)
        starts = ends - mixed
        ends[..., -1] = 1 << _TOTAL
        self.ends = ends.view(np.int16).reshape(-1, _OUTCOMES)
        # Start and share of each outcome in one number.
        self.bounds = (starts.astype(np.uint32) << 16 | ends - starts).ravel()
        self.new[:] = 0

    def predict(self) -> None:
        """Guesses the next numbers and finds which distribution their outcomes have."""
        self.slot_1 = (self.before_1 & (1 << _SLOTS_1) - 1) + self.rows_1
        self.slot_2 = (self.before_1 * 0x9E3B + self.before_2 & (1 << _SLOTS_2) - 1) + self.rows_2
        self.entry_1, self.entry_2 = self.last_1.take(self.slot_1), self.last_2.take(self.slot_2)
        self.guess_1, self.guess_2 = self.entry_1 & 0xFFFF, self.entry_2 & 0xFFFF
        self.context = self.rows + (self.entry_2 >> 16 << 6) + (self.entry_1 >> 16 << 4)

    def learn(self, numbers: np.ndarray, at: np.ndarray) -> None:
        """Updates all models with the numbers that came and where their outcomes stand."""
        self.new[at] += 1
        came = numbers.astype(np.int32)
        most, one = came + (3 << 16), 1 << 16
        self.last_1[self.slot_1] = np.where(self.guess_1 == came, np.minimum(self.entry_1 + one, most), came)
        self.last_2[self.slot_2] = np.where(self.guess_2 == came, np.minimum(self.entry_2 + one, most), came)
        self.before_1, self.before_2 = numbers, self.before_1
        self.steps += 1
        if self.steps % _RENEW == 0 or self.steps in _FIRST_RENEWALS:
            self._renew()


def _encode_blocks(blocks: np.ndarray) -> list[bytes]:
    """Codes each row of ``blocks``."""
    count, length = blocks.shape
    models = _Models(count)
    low, span = np.zeros(count, dtype=np.uint64), np.full(count, _FULL)
    words = np.zeros((count, length + 3), dtype=np.uint64)
    # Where each row's next word goes in ``flat``.
    flat, first = words.reshape(-1), np.arange(count) * (length + 3)
    place, columns = first.copy(), np.ascontiguousarray(blocks.T)
    sizes = _OUTCOME_OF_SIZE.take(columns)
    rests = columns - _SMALLEST.astype(np.uint16).take(sizes)
    for numbers, outcomes, rest in zip(columns, sizes, rests):
        models.predict()
        np.putmask(outcomes, models.guess_1 == numbers, 1)
        np.putmask(outcomes, models.guess_2 == numbers, 0)
        at = models.context + outcomes
        bounds = models.bounds.take(at)
        span >>= np.uint64(_TOTAL)
        low += span * (bounds >> np.uint64(16))
        span = span * (bounds & np.uint64(0xFFFF)) >> _REST_BITS.take(outcomes)
        low += rest * (outcomes > 1) * span
        models.learn(numbers.astype(np.int64), at)
        full = np.flatnonzero(span < _LOW)
        if len(full):
            ready = low.take(full)
            to = place.take(full)
            flat[to] = ready >> np.uint64(31)
            place[full] = to + 1
            low[full] = (ready & (_LOW - np.uint64(1))) << _WORD
            span[full] <<= _WORD
    flat[place], flat[place + 1] = low >> np.uint64(31), (low & (_LOW - np.uint64(1))) << np.uint64(1)
    while (over := words >> _WORD).any():  # carries go to the word before
        words &= np.uint64(0xFFFFFFFF)
        words[:, :-1] += over[:, 1:]
    return [row[: n + 2].astype("<u4").tobytes() for row, n in zip(words, place - first)]


def _decode_blocks(coded: list[bytes], length: int) -> np.ndarray:
    """The rows that ``_encode_blocks`` coded, of ``length`` numbers each."""
    count = len(coded)
    words = np.zeros((count, max(map(len, coded)) // 4 + 2), dtype=np.uint64)
    for row, data in zip(words, coded):
        row[: len(data) // 4] = np.frombuffer(data, dtype="<u4")
    models = _Models(count)
    code, span = (words[:, 0] << np.uint64(31)) | (words[:, 1] >> np.uint64(1)), np.full(count, _FULL)
    # What follows the first 63 bits, in words of 32; a damaged block may ask for more.
    words = ((words[:, 1:-1] & np.uint64(1)) << np.uint64(31)) | (words[:, 2:] >> np.uint64(1))
    used, out = np.zeros(count, dtype=np.int64), np.empty((length, count), dtype=np.uint16)
    for step in range(length):
        models.predict()
        span >>= np.uint64(_TOTAL)
        target = np.minimum(code // span, (1 << _TOTAL) - 1).astype(np.int16)
        past = models.ends.take(models.context >> 4, axis=0) <= target[:, None]
        past = np.bitwise_count(past.view(np.uint64)).view(np.uint16)
        outcomes = (past & 0xFF).astype(np.int64)[:, 0] + (past >> 8)[:, 0]
        at = models.context + outcomes
        bounds = models.bounds.take(at)
        code -= span * (bounds >> np.uint64(16))
        span = span * (bounds & np.uint64(0xFFFF)) >> _REST_BITS.take(outcomes)
        beyond = code // span * (outcomes > 1)
        code -= beyond * span
        guessed = np.where(outcomes == 0, models.guess_2, models.guess_1)
        numbers = np.where(outcomes > 1, _SMALLEST.take(outcomes) + beyond.view(np.int64) & 0xFFFF, guessed)
        out[step] = numbers
        models.learn(numbers, at)
        full = np.flatnonzero(span < _LOW)
        if len(full):
            code[full] = (code.take(full) << _WORD) | words[full, np.minimum(used.take(full), words.shape[1] - 1)]
            used[full] += 1
            span[full] <<= _WORD
    return out.T


def encode_ids(ids: np.ndarray) -> bytes:
    """Any number of ids below 65,536 as one byte string."""
    count = len(ids)
    length = int(np.clip(-(-count // LANES), min(count, LEAST_BLOCK_IDS), BLOCK_IDS)) or 1
    often = np.bincount(ids, minlength=1)
    known = np.argsort(-often, kind="stable")[: np.count_nonzero(often)].astype("<u2")
    number = np.zeros(len(often), dtype=np.uint16)
    number[known] = np.arange(len(known))
    blocks = np.zeros((-(-count // length), length), dtype="<u2")
    blocks.ravel()[:count] = number[ids]
    coded = [data for low in range(0, len(blocks), LANES) for data in _encode_blocks(blocks[low : low + LANES])]
    sums = [zlib.crc32(row.tobytes()) for row in blocks]
    head = np.array([count, length, len(blocks), len(known), zlib.crc32(known.tobytes())], dtype="<u8")
    sizes = np.array([*map(len, coded), *sums], dtype="<u4")
    return b"".join([head.tobytes(), sizes.tobytes(), *coded, known.tobytes()])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` wrote; raises ValueError where a checksum fails."""
    count, length, blocks, size, expected = map(int, np.frombuffer(data, dtype="<u8", count=5))
    sizes, sums = np.frombuffer(data, dtype="<u4", count=2 * blocks, offset=40).reshape(2, blocks)
    ends = 40 + 8 * blocks + np.cumsum(sizes, dtype=np.int64)
    known = data[len(data) - 2 * size :]
    if zlib.crc32(known) != expected:
        raise ValueError("the list of token ids is damaged")
    coded = [data[end - size : end] for size, end in zip(sizes.tolist(), ends.tolist())]
    found = np.zeros((blocks, length), dtype="<u2")
    for low in range(0, blocks, LANES):
        found[low : low + LANES] = _decode_blocks(coded[low : low + LANES], length)
    for number, (row, expected) in enumerate(zip(found, sums.tolist())):
        if zlib.crc32(row.tobytes()) != expected:
            raise ValueError(f"block {number} of token ids is damaged")
    return np.frombuffer(known, dtype="<u2")[found.ravel()[:count]]
