"""Find near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets with a similarity of 0.8 or more share one of the first 20% of their shingles
in any fixed order. So only documents that share such a shingle are compared, in tiles
of similar set size, by bitmaps into which shingles are hashed: each bit that one has
alone is a shingle that the other lacks, which bounds the overlap from above. What
passes is decided by the shingles themselves. No step lists all pairs of a large group:
each names as many as it takes to hold the group together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import LOWER, SMALL_SLICE_BYTES, SPACED_WORD, Slice, constants, distinct_per_text, mix, packed_texts, prefix_hash, shingles, slices, span_hash, words
from clickcredit.llm.components import connected_components
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

WORDS = 5
PERCENT = 80
# A shingle is common if it makes up more than one in COMMON of all. There can't be
# more than COMMON such shingles, however large the corpus.
COMMON = 1 << 18
# Shingles that a task counts at a time (8 MB, and a few times that while it counts).
_COUNTED = 1 << 20
_BAND = math.log(1.25)
# Up to so many document keys (8 MB) are sent to all tasks; more are joined by a shuffle.
SENT_KEYS = 1_000_000
# Rows of one call that compares groups of documents; a group is never cut.
CALL_ROWS = 20_000
# Texts of one call that compares whole texts, and about how many of a group are compared
# with each other at once; larger groups are dealt out to several calls.
CALL_TEXTS, BLOCK_TEXTS = 2000, 500
# Digests of sets that a task keeps to know equal ones by (about 3 MB).
KEPT_DIGESTS = 1 << 14
# Pairs of documents whose shingle sets are held at a time.
HELD_PAIRS = 256


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text of a slice, and their bounds."""
    lowered = LOWER[part.data]
    found = words(Slice(part.first, lowered, part.starts, part.ends), SPACED_WORD)
    hashes = span_hash(prefix_hash(lowered), found.starts, found.ends)
    return distinct_per_text(*shingles(hashes, found, width), len(part))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, shingles and bounds of slice after slice."""
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        for part in slices(batch.column("text"), SMALL_SLICE_BYTES):
            yield keys[part.first : part.first + len(part)], *shingle_sets(part, width)


def _set_digests(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set; equal sets have equal ones."""
    digests = []
    for seed in constants(2, seed=77):
        sums = np.append(np.uint64(0), np.cumsum(mix(values ^ seed)))
        digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return digests[0], digests[1]


def common_shingles(rows: DataFrame, width: int) -> np.ndarray:
    """Shingles that make up more than one in ``COMMON`` of all, found over all rows.

    What is that frequent in the whole is so in one part at least. So each part names
    its own frequent shingles, and at most ``COMMON`` are kept. They only decide the
    order in which shingles are tried, so their counts need not be exact."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, values, _ in _sets(batches, width):
            held.append(values)
            size += len(values)
            if size >= _COUNTED:
                yield frequent(held, size)
                held, size = [], 0
        if held:
            yield frequent(held, size)

    def frequent(held: list[np.ndarray], size: int) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        often = (counts * COMMON > size) & (counts > 1)
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "count"])

    found = rows.mapInArrow(count, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    return np.sort(found.orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()["shingle"].to_numpy().view(np.uint64))


def set_features(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, digests and bitmap, with one to two bits per shingle."""
    for keys, values, bounds in _sets(batches, width):
        sizes, maps = np.diff(bounds), []
        for low, high in zip(bounds[:-1], bounds[1:]):
            bits = max(64, 1 << int(high - low - 1).bit_length()) if high > low else 64
            filled = np.zeros(bits, dtype=bool)
            filled[(values[low:high] & np.uint64(bits - 1)).astype(np.int64)] = True
            maps.append(np.packbits(filled, bitorder="little").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes), *map(pa.array, _set_digests(values, bounds)), pa.array(maps, pa.binary())], ["key", "size", "high", "low", "bits"])


def first_shingles(batches: Iterator[pa.RecordBatch], width: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of each text by which similar ones must meet, rare ones first. Of
    equal sets that follow each other closely only the first is given."""
    seen: set[tuple[int, int]] = set()
    for keys, values, bounds in _sets(batches, width):
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(keys)), sizes)
        slot = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
        often = common[slot] == values if len(common) else np.zeros(len(values), dtype=bool)
        order = np.lexsort((values, often, text))
        needed = sizes - -(-percent * sizes // 100) + 1
        order = order[np.arange(len(order)) - bounds[text] < needed[text]]
        if len(seen) > KEPT_DIGESTS:
            seen.clear()
        new = np.zeros(len(keys), dtype=bool)
        for i, digest in enumerate(zip(*(side.tolist() for side in _set_digests(values, bounds)))):
            new[i] = digest not in seen
            seen.add(digest)
        order = order[new[text[order]]]
        yield pa.RecordBatch.from_arrays([pa.array(values[order].view(np.int64)), pa.array(keys[text[order]])], ["shingle", "key"])


def _bitmap(data: bytes, size: int) -> int:
    """A bitmap folded to ``size`` bytes: as if hashed into so few bits."""
    value, bits = int.from_bytes(data, "little"), len(data) * 8
    while bits > size * 8:
        bits //= 2
        value = (value >> bits) | (value & ((1 << bits) - 1))
    return value


def overlap_bound(size_a: int, bits_a: bytes, size_b: int, bits_b: bytes) -> int:
    """No two sets with these sizes and bitmaps have more elements in common."""
    width = min(len(bits_a), len(bits_b))
    a, b = _bitmap(bits_a, width), _bitmap(bits_b, width)
    return min(size_a - (a & ~b).bit_count(), size_b - (b & ~a).bit_count())


def similar(overlap: int, size_a: int, size_b: int, percent: int) -> bool:
    return 100 * overlap >= percent * (size_a + size_b - overlap)


class _Groups:
    """Things 0, 1, 2 and so on in groups: ``of[i]`` is the group of ``i``."""

    def __init__(self, of: list[int]):
        self.of, self.members = of, {}
        for i, group in enumerate(of):
            self.members.setdefault(group, []).append(i)

    def join(self, i: int, j: int) -> None:
        """Makes one group of those of ``i`` and ``j``, which differ."""
        small, large = sorted((self.of[i], self.of[j]), key=lambda group: len(self.members[group]))
        moved = self.members.pop(small)
        self.members[large] += moved
        for k in moved:
            self.of[k] = large


def _edges(rows: pa.Table, names: list[str]) -> list[int]:
    """Where runs of rows that agree in ``names`` start, and the number of rows."""
    held = np.column_stack([rows[name].to_numpy() for name in names])
    return [0, *(np.flatnonzero((held[1:] != held[:-1]).any(axis=1)) + 1).tolist(), len(held)]


def _key_pairs(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def compare_tiles(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs within a tile that may be similar by size and bitmap; ``rows`` holds whole
    tiles. Of all such pairs only as many are given as connect the same documents, so
    fewer than there are documents. Documents that belong together already aren't
    compared, nor are those of the next size band among themselves, which have a tile of
    their own."""
    rows = rows.sort_by([("shingle", "ascending"), ("tile", "ascending"), ("size", "ascending"), ("key", "ascending")])
    keys, sizes, parts = (rows[c].to_pylist() for c in ("key", "size", "component"))
    data, own = rows["bits"].to_pylist(), rows["own"].to_pylist()
    distinct, place = np.unique(rows["key"].to_numpy(), return_inverse=True)
    place, met = place.tolist(), _Groups(list(range(len(distinct))))
    group, found = met.of, []
    edges = _edges(rows, ["shingle", "tile"])
    for low, high in zip(edges, edges[1:]):
        width = min(map(len, data[low:high]))
        maps = [_bitmap(d, width) for d in data[low:high]]
        for i in range(low, high):
            size, part, bits, limit, at = sizes[i], parts[i], maps[i - low], sizes[i] * 100 // percent, place[i]
            for j in range(i + 1, high):
                if sizes[j] > limit:
                    break
                if parts[j] != part and group[place[j]] != group[at] and (own[i] or own[j]):
                    other = maps[j - low]
                    bound = min(size - (bits & ~other).bit_count(), sizes[j] - (other & ~bits).bit_count())
                    if 100 * bound >= percent * (size + sizes[j] - bound):
                        found.append((keys[i], keys[j]))
                        met.join(at, place[j])
    return _key_pairs(found)


def _unpacked_sets(packed: pa.Array, width: int) -> list[np.ndarray]:
    texts = pa.array([zstandard.decompress(text) for text in packed.to_pylist()], pa.large_binary())
    sets = []
    for part in slices(texts, SMALL_SLICE_BYTES):
        values, bounds = shingle_sets(part, width)
        sets += np.split(values, bounds[1:-1])
    return sets


def compare_texts(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Pairs of similar texts, as many as it takes to connect all that are linked.

    ``rows`` holds whole groups (equal ``cluster``, ``x`` and ``y``) of packed texts from
    the blocks x and y of a cluster. Texts of one block are compared with each other only
    where x and y are the same."""
    rows = rows.sort_by([("cluster", "ascending"), ("x", "ascending"), ("y", "ascending"), ("key", "ascending")])
    edges, found = _edges(rows, ["cluster", "x", "y"]), []
    for low, high in zip(edges, edges[1:]):
        part = rows.slice(low, high - low)
        sets = _unpacked_sets(part["packed"], width)
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        part, sets = part.take(order), [sets[i] for i in order]
        keys, blocks, linked = part["key"].to_pylist(), part["block"].to_numpy(), _Groups(part["component"].to_pylist())
        sizes = np.array([*map(len, sets)])
        bounds = np.append(0, np.cumsum(sizes))
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        inside = np.zeros(len(distinct), dtype=np.int64)
        ends = np.searchsorted(sizes, sizes * 100 // percent, side="right").tolist()
        for i, end in enumerate(ends):
            if end <= i + 1 or not sizes[i]:
                continue
            own = numbers[bounds[i] : bounds[i + 1]]
            inside[own] = 1
            overlaps = np.add.reduceat(inside[numbers[bounds[i + 1] : bounds[end]]], bounds[i + 1 : end] - bounds[i + 1])
            inside[own] = 0
            near = 100 * overlaps >= percent * (sizes[i] + sizes[i + 1 : end] - overlaps)
            if part["x"][0] != part["y"][0]:
                near &= blocks[i + 1 : end] != blocks[i]
            for j in (np.flatnonzero(near) + i + 1).tolist():
                if linked.of[i] != linked.of[j]:
                    found.append((keys[i], keys[j]))
                    linked.join(i, j)
    return _key_pairs(found)


def similar_pairs(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts, packed in x and y, have similar shingle sets."""
    for batch in batches:
        for low in range(0, len(batch), HELD_PAIRS):
            pairs, keep = batch.slice(low, HELD_PAIRS), []
            # One b often stands in many pairs in a row.
            _, first, place = np.unique(pairs.column("b").to_numpy(), return_index=True, return_inverse=True)
            others = _unpacked_sets(pairs.column("y").take(pa.array(first)), width)
            for x, y in zip(_unpacked_sets(pairs.column("x"), width), (others[i] for i in place)):
                slot = np.minimum(np.searchsorted(x, y), len(x) - 1)
                keep.append(similar(int((x[slot] == y).sum()), len(x), len(y), percent))
            yield pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles are linked by a Jaccard
    similarity of ``percent`` or more: ``key``, ``n_shingles`` and ``component_id``, the
    smallest key that can be reached by links.

    No link is lost: equal sets are linked by their digests; then each document is
    compared with the first one of every group it shares a rare shingle with; at last,
    all documents that still share one but belong to different components are compared
    in tiles by their bitmaps, and the texts that this connects by their shingles. The
    middle step joins large groups of near copies by few comparisons, so the last one has
    little left to do. Shingles that very many documents share are
    tried last, so common passages bring no documents together.

    Keys are whole numbers; rows with a null key are left out. A text of fewer words is
    one shingle; null and empty texts have none and are linked with nothing. Rows that
    repeat a key count once. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def stored(df: DataFrame, what: str) -> DataFrame:
        path = scratch_path(spark, what)
        df.write.parquet(path)
        return spark.read.parquet(path)

    features = stored(rows.mapInArrow(partial(set_features, width=width), "key long, size long, high long, low long, bits binary"), "set-features")
    copies = features.where("size > 0").groupBy("size", "high", "low").agg(F.min("key").alias("b"))
    copies = features.join(copies, ["size", "high", "low"]).where("key > b").select(F.col("key").alias("a"), "b")

    first = partial(first_shingles, width=width, percent=percent, common=common_shingles(rows, width))
    same = Window.partitionBy("shingle")
    met = rows.mapInArrow(first, "shingle long, key long").select("shingle", "key", F.min("key").over(same).alias("leader"), F.max("key").over(same).alias("last"))
    met = stored(met.where("leader < last").drop("last"), "met")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, *sides = (batch.column(c).to_pylist() for c in ("a", "b", "size_a", "bits_a", "size_b", "bits_b"))
            bounds = [overlap_bound(*side) for side in zip(*sides)]
            keep = [similar(bound, x, y, percent) for bound, x, y in zip(bounds, sides[0], sides[2])]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bounds, pa.int64())], ["a", "b", "bound"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return features.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))

    def texts(keys: DataFrame) -> DataFrame:
        """The texts of these keys, each once."""
        asked = stored(keys, "compared")
        asked = F.broadcast(asked) if asked.count() <= SENT_KEYS else asked
        # Compressed texts have about a third of the size of their shingle sets.
        return rows.join(asked, "key", "left_semi").mapInArrow(packed_texts, "key long, packed binary").dropDuplicates(["key"])

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose shingle sets are similar."""
        pairs = stored(pairs, "pairs")
        x, y = (texts(pairs.select(F.col(side).alias("key")).distinct()) for side in ("a", "b"))
        both = pairs.join(x.toDF("a", "x"), "a").join(y.toDF("b", "y"), "b").select("a", "b", "x", "y")
        return both.mapInArrow(partial(similar_pairs, width=width, percent=percent), "a long, b long")

    led = met.where("key > leader").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct().join(side("a"), "a").join(side("b"), "b")
    led = led.where(F.col("size_a") * 100 >= F.col("size_b") * percent).where(F.col("size_b") * 100 >= F.col("size_a") * percent)
    # The most similar leader is enough to join a group.
    best = led.mapInArrow(bounded, "a long, b long, bound long").groupBy("a").agg(F.max_by("b", F.struct("bound", -F.col("b"))).alias("b"))
    links = stored(copies.union(verified(best)), "links")
    parts = connected_components(links)

    # Shingles that still join documents of different components. Many of them bring
    # the same documents together; one of these is enough.
    placed = met.select("shingle", "key").join(parts, "key", "left").select("shingle", "key", F.coalesce("component", "key").alias("component"))
    who = F.xxhash64("key")
    mixed = placed.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"), F.sum(who.bitwiseAND(0x7FFFFFFF)).alias("sum"), F.bit_xor(who).alias("xor")
    )
    mixed = mixed.where("least < most").groupBy("n", "sum", "xor").agg(F.min("shingle").alias("shingle"))
    open_rows = stored(placed.join(mixed.select("shingle"), "shingle"), "open")

    # Tile b holds the sets of size band b, and those of the next one to compare with.
    calls = open_rows.count() * 2 // CALL_ROWS + 1
    tiled = (
        open_rows.join(features.select("key", "size", "bits"), "key")
        .withColumn("band", F.floor(F.log(F.col("size").cast("double")) / _BAND + 1e-9))
        .withColumn("tile", F.explode(F.array("band", F.col("band") - 1)))
        .withColumn("own", F.col("tile") == F.col("band"))
        .withColumn("call", F.pmod(F.xxhash64("shingle", "tile"), F.lit(calls)))
        .select("call", "shingle", "tile", "key", "size", "component", "own", "bits")
    )
    maybe = tiled.groupBy("call").applyInArrow(lambda rows: compare_tiles(rows, percent), "a long, b long")

    # Every link that is left joins two texts of one cluster. Blocks of a large cluster are
    # compared two by two, in calls of their own.
    clusters = stored(connected_components(stored(maybe, "maybe")).withColumnRenamed("component", "cluster"), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    dealt = (
        clusters.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        .join(parts, "key", "left")
        .join(texts(clusters.select("key")), "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "key", F.coalesce("component", "key").alias("component"), "packed")
    )
    calls = clusters.count() // CALL_TEXTS + 1
    called = dealt.groupBy(F.pmod(F.xxhash64("cluster", "x", "y"), F.lit(calls)))
    found = called.applyInArrow(lambda rows: compare_texts(rows, width, percent), "a long, b long")
    components = connected_components(links.union(found))
    return (
        features.groupBy("key").agg(F.max("size").alias("n_shingles"))
        .join(components, "key", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, less those that are near duplicates of one
    with a smaller key: one of each group stays. Rows with a null key stay."""
    groups = near_duplicates(documents, text, key)
    gone = groups.where(F.col("component_id") < F.col(key)).select(F.col(key).alias("gone"))
    return documents.join(gone, documents[key].cast("long") == F.col("gone"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
