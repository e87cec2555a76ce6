"""Vectorised text work on whole Arrow batches of UTF-8 bytes.

Arrow keeps the texts of a batch in one byte buffer. The functions here work on
slices of that buffer with numpy, so no Python code runs per word or byte. A
slice holds whole texts only and about ``SLICE_BYTES`` bytes; a longer single
text is a slice of its own, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 1 << 21
# For steps that send or settle nothing by slice, and so lose nothing by small ones.
SMALL_SLICE_BYTES = 1 << 19

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit numbers for one ``seed``."""
    with np.errstate(over="ignore"):
        start = np.uint64(seed) * _M1
        return mix(np.arange(1, count + 1, dtype=np.uint64) * _STEP + start) | np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true inside the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words end at white space; every byte of a non-ASCII character belongs to a word.
SPACED_WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Words of digits, lower-case letters and all non-ASCII characters.
PLAIN_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}
# Powers kept for later calls (64 MB of each kind at most).
_KEPT_POWERS = 1 << 23


def powers(kind: str, count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base or of its inverse, modulo 2**64."""
    known = _POWERS.get(kind)
    if known is None or len(known) < count:
        base = _BASE if kind == "base" else _INVERSE
        # Up to the next multiple of a small slice, so that few slices ask for more.
        steps = np.full(-(-count // SMALL_SLICE_BYTES) * SMALL_SLICE_BYTES + 1, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= _KEPT_POWERS:
            _POWERS[kind] = known
    return known[:count]


@dataclass
class Slice:
    """Texts ``first`` to ``first + len(starts) - 1`` of a batch as one byte array;
    text ``i`` is ``data[starts[i]:ends[i]]``, null texts are empty."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts a string column into slices of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    count = len(column)
    if not count:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + count + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < count:
        high = int(np.searchsorted(offsets, offsets[low] + slice_bytes, side="right")) - 1
        high = min(count, max(high, low + 1))
        start = offsets[low]
        yield Slice(low, data[start : offsets[high]], offsets[low:high] - start, offsets[low + 1 : high + 1] - start)
        low = high


@dataclass
class Words:
    """Word spans of a slice: byte ``starts`` and ``ends``, and the ``text`` each is in.
    ``first[i]:first[i + 1]`` are the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def words(part: Slice, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text to the next."""
    size = len(part.data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = is_word[part.data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    full = part.starts < part.ends
    heads, tails = part.starts[full], part.ends[full] - 1
    begins[heads] = inside[1:-1][heads]
    stops[tails] = inside[1:-1][tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.append(np.searchsorted(starts, part.starts), len(starts))
    # An empty text at the slice's end starts where the data ends.
    text = np.repeat(np.arange(len(part)), np.diff(first))
    return Words(starts, ends, text, first)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix polynomial sums of the bytes, modulo 2**64; see ``span_hash``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers("base", len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers("inverse", len(sums))[starts])


def shingles(hashes: np.ndarray, found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and the text each is in. A text
    with fewer words gives one shingle of all its words, one without words none."""
    factors = constants(width, seed=width)
    count = len(hashes) - width + 1
    if count > 0:
        total = hashes[:count] * factors[0]
        for k in range(1, width):
            total += hashes[k : k + count] * factors[k]
        whole = found.text[:count] == found.text[width - 1 :]
        values, texts = mix(total[whole]), found.text[:count][whole]
    else:
        values, texts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    lengths = np.diff(found.first)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    if len(short):
        total = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = lengths[short] > k
            total[has] += hashes[found.first[short[has]] + k] * factors[k]
        total += lengths[short].astype(np.uint64)
        values, texts = np.append(values, mix(total)), np.append(texts, short)
    return values, texts


def distinct_per_text(values: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, one after the other, and the bounds:
    text ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    values, texts = values[new], texts[new]
    return values, np.searchsorted(texts, np.arange(count + 1))


def without_spans(text: str | None, spans: np.ndarray | None) -> str | None:
    """``text`` less the given byte spans: start, end, start, end and so on, in order."""
    if text is None or spans is None or not len(spans):
        return text
    data = text.encode()
    edges = [0, *map(int, spans), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Column ``text`` compressed as ``packed``, to be shuffled; ``key`` stays."""
    for batch in batches:
        packed = [zstandard.compress(text.as_buffer()) if text.is_valid else None for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(packed, pa.binary())], ["key", "packed"])
