"""Find benchmark passages in documents, also with a few characters changed.

By the q-gram lemma, a passage of ``m`` characters that stands in a text with at most
``e`` edits shares ``m - q + 1 - q * e`` of its q-grams with it, all on neighbouring
diagonals. So shared q-grams are counted in diagonal bands, and only regions that
reach this number are aligned with the passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import LOWER, SMALL_SLICE_BYTES, Slice, slices
from clickcredit.sources.tables import read_table

# Q-grams of eight bytes are compared as whole numbers.
Q = 8
# One edit per this many bytes of a passage.
BYTES_PER_EDIT = 20
# Passages are searched for in blocks of this many bytes, each in one pass.
BLOCK_BYTES = 8_000_000

_FOLD = LOWER.copy()
_FOLD[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PAD = 0xFF  # no byte of a UTF-8 text


def fold(data: np.ndarray) -> np.ndarray:
    """Lower-case letters (A-Z and those of Latin-1) and plain spaces, byte for byte."""
    folded = _FOLD[data]
    # Latin-1 letters are 0xC3 and a second byte: 0x80-0x9E in capitals, 0x20 more else.
    capital = (folded[:-1] == 0xC3) & (folded[1:] >= 0x80) & (folded[1:] <= 0x9E) & (folded[1:] != 0x97)
    folded[1:][capital] += 0x20
    return folded


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as a number."""
    found = data.astype(np.uint64)
    for width in (1, 2, 4):
        found = found[:-width] | (found[width:] << np.uint64(8 * width))
    return found


def _slot(found: np.ndarray) -> np.ndarray:
    return (found * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class Passages:
    """Passages of one block, with an index of their q-grams: ``grams[k]`` stands at
    ``places[first[k]:first[k + 1]]`` of ``owners``."""

    keys: list
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    table: np.ndarray

    @classmethod
    def index(cls, items: Iterable[tuple[object, str]]) -> Passages:
        keys, texts, found, owners, places = [], [], [], [], []
        for key, text in items:
            data = fold(np.frombuffer(text.encode(), dtype=np.uint8))
            own = grams(data)
            found.append(own)
            owners.append(np.full(len(own), len(keys)))
            places.append(np.arange(len(own)))
            keys.append(key)
            texts.append(data)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        edits = lengths // BYTES_PER_EDIT
        joined = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
        order = np.argsort(joined, kind="stable")
        distinct, first = np.unique(joined[order], return_index=True)
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[_slot(distinct)] = True
        flat = lambda parts: np.concatenate(parts)[order] if parts else np.zeros(0, dtype=np.int64)
        return cls(keys, texts, edits, lengths - Q + 1 - Q * edits, distinct, np.append(first, len(order)), flat(owners), flat(places), table)


def align(passage: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits between the passage and any part of ``region``, and that part's
    end. ``region`` is longer than the passage by the band's width; every row of the
    table covers this band only."""
    width = len(region) - len(passage)
    steps = np.arange(width + 1)
    costs = np.zeros(width + 1, dtype=np.int64)
    for row, letter in enumerate(passage):
        down = np.append(costs[1:], len(passage)) + 1
        costs = np.minimum(costs + (region[row : row + width + 1] != letter), down)
        costs = np.minimum.accumulate(costs - steps) + steps
    best = int(np.argmin(costs))
    return int(costs[best]), len(passage) + best


def find_passages(part: Slice, known: Passages) -> list[tuple[int, int, int, int, int]]:
    """Matches in a slice: (text, passage, start, end, edits), the best per pair."""
    if len(part.data) < Q or not len(known.grams):
        return []
    data = fold(part.data)
    own = grams(data)
    at = np.flatnonzero(known.table[_slot(own)])
    slot = np.minimum(np.searchsorted(known.grams, own[at]), len(known.grams) - 1)
    real = known.grams[slot] == own[at]
    at, slot = at[real], slot[real]
    text = np.searchsorted(part.starts, at, side="right") - 1
    inside = at + Q <= part.ends[text]
    at, slot, text = at[inside], slot[inside], text[inside]
    # One entry for each place of the q-gram in the passages.
    times = known.first[slot + 1] - known.first[slot]
    entry = np.repeat(known.first[slot] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
    at, text, owner = np.repeat(at, times), np.repeat(text, times), known.owners[entry]
    # Bands are as wide as the edits can shift a match, so that one lies in two
    # neighbouring bands at most; each pair of neighbours is counted together.
    band = (at - known.places[entry] + len(data)) // (known.edits[owner] + 1)
    places = 2 * len(data) + 2
    key, counts = np.unique((text * len(known.keys) + owner) * places + band, return_counts=True)
    after = np.minimum(np.searchsorted(key, key + 1), len(key) - 1)
    both = counts + np.where(key[after] == key + 1, counts[after], 0)
    before = np.maximum(np.searchsorted(key, key - 1), 0)
    needed = known.needed[key // places % len(known.keys)]
    # A band that ends a pair of neighbours was counted with the one before it.
    covered = (both == counts) & (key[before] == key - 1) & (counts[before] + counts >= needed)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for k in np.flatnonzero((both >= needed) & ~covered).tolist():
        pair, place = divmod(int(key[k]), places)
        where, item = divmod(pair, len(known.keys))
        passage, edits = known.texts[item], int(known.edits[item])
        low = place * (edits + 1) - len(data) - edits
        high = low + 2 * (edits + 1) + 2 * edits + len(passage)
        start, end = int(part.starts[where]), int(part.ends[where])
        region = np.full(high - low, _PAD, dtype=np.uint8)
        from_, to = max(low, start), min(high, end)
        region[from_ - low : to - low] = data[from_:to]
        exact = region.tobytes().find(passage.tobytes())
        cost, stop = (0, exact + len(passage)) if exact >= 0 else align(passage, region)
        stop = min(low + stop, end) - start
        if cost <= edits and (cost, stop) < found.get((where, item), (edits + 1, 0, 0))[::2]:
            found[where, item] = (cost, max(0, stop - len(passage)), stop)
    return [(where, item, begin, stop, cost) for (where, item), (cost, begin, stop) in found.items()]


def passage_blocks(benchmark: DataFrame, text: str = "text", key: str = "item_id") -> Iterator[list[tuple[object, str]]]:
    """The benchmark's passages in blocks of bounded size. Passages shorter than a
    q-gram, and null ones, are left out: they would stand in clean texts by chance."""
    rows = benchmark.where(F.octet_length(F.col(text)) >= 2 * Q).select(F.col(key).alias("key"), F.col(text).alias("text"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row["key"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Benchmark passages that stand in documents: ``key``, ``item``, ``start``, ``end``
    (bytes; the start is off by the edits at most) and ``edits``.

    A passage counts with up to one edit in ``BYTES_PER_EDIT`` bytes; letter case and
    kind of white space don't. Each text is searched by itself, so nothing is shuffled.
    Null and empty texts have no passages. Repeated rows are searched each, and a
    passage that a text holds several times gives its best match. An empty benchmark
    gives no rows.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, start long, end long, edits int"

    def search(block: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Passages.index(block)
            items = pa.array(known.keys)
            for batch in batches:
                for part in slices(batch.column("text")):
                    if found := find_passages(part, known):
                        where, owner, *rest = (pa.array(x, pa.int64()) for x in zip(*found))
                        own = batch.column("key").slice(part.first, len(part)).take(where)
                        yield pa.RecordBatch.from_arrays([own, items.take(owner), rest[0], rest[1], rest[2].cast(pa.int32())], ["key", "item", "start", "end", "edits"])

        return run

    found = documents.sparkSession.createDataFrame([], schema)
    for block in passage_blocks(benchmark, key=item):
        found = found.unionByName(rows.mapInArrow(search(block), schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage. Null and empty
    texts stay; of repeated rows all stay or none."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    schema = f"document {rows.schema['document'].dataType.simpleString()}"
    place = documents.columns.index(text)

    def clean(block: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Passages.index(block)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for part in slices(batch.column("document").field(place), SMALL_SLICE_BYTES):
                    keep[[part.first + where for where, *_ in find_passages(part, known)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for block in passage_blocks(benchmark, key=item):
        rows = rows.mapInArrow(clean(block), schema)
    return rows.select("document.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` that stand in ``documents``."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
