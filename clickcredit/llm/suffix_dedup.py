"""Remove every byte that a long string covers which an earlier document holds too.

All strings of ``LENGTH`` bytes of all texts are compared, by sorting suffixes. So that
equal strings meet in one task, each string is sent where its *anchor* points: the
12 bytes in it with the smallest hash. Neighbouring strings mostly share their anchor and
travel as one segment of text. In a task, suffixes are merge-sorted; two of them are
compared by a binary search for their common extension over prefix hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import Slice, mix, packed_texts, powers, prefix_hash, slices, span_hash
from clickcredit.llm.decontaminate import grams
from clickcredit.llm.rowkeys import with_text_keys
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

LENGTH = 50
ANCHOR = 12
# Text per part of the comparison; the number of parts follows the corpus. A task sorts
# one share of its part after the other.
PART_BYTES = 6_000_000
SHARES = 4
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def segments(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first string's start, number of strings, hash of
    the anchor, and its distance from the first start. Strings stay within a text."""
    size = len(part.data)
    if size < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 4
    eight = grams(part.data)
    hashes = mix(eight[:-4] * _FACTOR + eight[4:])
    bits = np.uint64(size.bit_length())
    # The place in the low bits lets the first of equal hashes win.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[:-7], least[7:])  # 39 places are in a string of 50 bytes
    starts = np.arange(len(least))
    text = np.repeat(np.arange(len(part)), part.ends - part.starts)[: len(least)]
    inside = starts + LENGTH <= part.ends[text]
    starts, least, text = starts[inside], least[inside], text[inside]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    place = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts[first], np.diff(np.append(first, len(starts))), hashes[place].view(np.int64), place - starts[first]


def common_bytes(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, the suffixes at ``a`` and ``b`` have in common."""
    scale = powers("base", len(sums))
    low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), LENGTH)
    for _ in range(LENGTH.bit_length()):
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums[a]) * scale[b] == (sums[b + middle] - sums[b]) * scale[a]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """``starts``, sorted within each ``group`` by the ``LENGTH`` bytes that follow.
    ``group`` is sorted. Returns the order as places in ``starts``.

    A merge sort that merges all pairs of runs at once: each suffix's new place is its
    place in its own run plus the number of suffixes before it in the other run."""
    begins = np.searchsorted(group, group)
    sizes = np.searchsorted(group, group, side="right") - begins
    order, width = np.arange(len(starts)), 1
    while (active := np.flatnonzero(sizes > width)).size:
        place = active - begins[active]
        run = place // width
        low = np.minimum((run ^ 1) * width, sizes[active])
        other = low.copy()
        high = np.minimum(low + width, sizes[active])
        own = starts[order[active]]
        for _ in range(width.bit_length()):
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], starts[order[begins[active[open_]] + middle]]
            shared = common_bytes(sums, a, b)
            after = np.minimum(shared, LENGTH - 1)
            # Of equal suffixes, those of the left run stay first.
            before = np.where(shared == LENGTH, run[open_] % 2 == 1, data[b + after] < data[a + after])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        moved = begins[active] + (run & ~1) * width + place - run * width + low - other
        order[moved] = order[active].copy()
        width *= 2
    return order


def repeated_in_part(anchor: np.ndarray, shift: np.ndarray, key: np.ndarray, count: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments and strings in them that a smaller key holds too, as (segment, string).
    ``data`` holds the segments' text, one after the other.

    Of equal segments, those with a larger key than the first are repeated as a whole.
    Only anchors that still stand in different documents need their suffixes sorted."""
    length = count + LENGTH - 1
    offset = np.cumsum(length) - length
    sums = prefix_hash(data)
    digest = span_hash(sums, offset, offset + length)
    order = np.lexsort((key, digest, count, anchor))
    equal = np.zeros(len(order), dtype=bool)
    for x in (anchor, count, digest):
        equal[1:] = (x[order][1:] == x[order][:-1]) & (equal[1:] | (x is anchor))
    head = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    later = key[order] > key[order[head]]
    copies, order = order[later], order[~later]
    copied = np.repeat(copies, count[copies])
    copied_at = np.arange(len(copied)) - np.repeat(np.cumsum(count[copies]) - count[copies], count[copies])
    order = order[np.lexsort((key[order], anchor[order]))]
    edges = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    last = np.append(edges[1:], len(order)) - 1
    shared = np.repeat(key[order][edges] != key[order][last], last - edges + 1)
    chosen = order[shared]
    segment = np.repeat(chosen, count[chosen])
    string = np.arange(len(segment)) - np.repeat(np.cumsum(count[chosen]) - count[chosen], count[chosen])
    # A string whose hash no other one has is not repeated and needs no sorting.
    starts = offset[segment] + string
    hashes = span_hash(sums, starts, starts + LENGTH)
    order = np.argsort(hashes)
    equal = hashes[order][1:] == hashes[order][:-1]
    met = np.zeros(len(order), dtype=bool)
    met[order[1:][equal]] = met[order[:-1][equal]] = True
    segment, string = segment[met], string[met]
    # Equal strings have the same anchor at the same distance.
    distance = shift[segment] - string
    order = np.lexsort((distance, anchor[segment]))
    segment, string, distance = segment[order], string[order], distance[order]
    new = np.ones(len(segment), dtype=bool)
    new[1:] = (anchor[segment][1:] != anchor[segment][:-1]) | (distance[1:] != distance[:-1])
    group = np.cumsum(new)
    starts = offset[segment] + string
    if not len(starts):
        return copied, copied_at
    order = sort_suffixes(data, sums, starts, group)
    segment, string, starts, group = segment[order], string[order], starts[order], group[order]
    # Neighbours that are equal by hash are compared byte for byte.
    eight, same = grams(data), group[1:] == group[:-1]
    for k in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        same &= eight[starts[1:] + k] == eight[starts[:-1] + k]
    heads = np.flatnonzero(np.append(True, ~same))
    least = np.repeat(np.minimum.reduceat(key[segment], heads), np.diff(np.append(heads, len(segment))))
    found = key[segment] > least
    return np.append(segment[found], copied), np.append(string[found], copied_at)


# What is sent of each segment beside its text. A text has less than 2 GB.
_SENT = {"key": np.int64, "start": np.int32, "count": np.uint8, "shift": np.uint8}


def _pack(columns: dict[str, np.ndarray], text: np.ndarray) -> bytes:
    parts = [np.int64(len(columns["key"])).tobytes(), *(columns[k].astype(kind).tobytes() for k, kind in _SENT.items()), text.tobytes()]
    return zstandard.compress(b"".join(parts))


def _unpack(packed: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The segments of all packets, and their text, one after the other."""
    held: dict[str, list[np.ndarray]] = {k: [np.zeros(0, dtype=kind)] for k, kind in (_SENT | {"text": np.uint8}).items()}
    for data in map(zstandard.decompress, packed):
        count, at = int.from_bytes(data[:8], "little"), 8
        for k, kind in _SENT.items():
            held[k].append(np.frombuffer(data, kind, count, at))
            at += count * np.dtype(kind).itemsize
        held["text"].append(np.frombuffer(data, np.uint8, offset=at))
    text = np.concatenate(held.pop("text"))
    return {k: np.concatenate(v).astype(np.int64) for k, v in held.items()}, text


def _cut_out(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of the given spans, one after the other."""
    return data[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]


def repeated_in_segments(columns: dict[str, np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and starts of the strings that a smaller key holds too."""
    length = columns["count"] + LENGTH - 1
    offset = np.cumsum(length) - length
    # Bytes 0 to 7 and 4 to 11 of each anchor, as two numbers.
    halves = text[(offset + columns["shift"])[:, None] + np.append(np.arange(8), np.arange(ANCHOR - 8, ANCHOR))].view(np.uint64)
    anchor = mix(halves[:, 0] * _FACTOR + halves[:, 1])
    share = (anchor >> np.uint64(32)) % np.uint64(SHARES)
    keys, starts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for k in range(SHARES):
        own = np.flatnonzero(share == k)
        if len(own):
            key, start, count, shift = (columns[c][own] for c in ("key", "start", "count", "shift"))
            segment, string = repeated_in_part(anchor[own].view(np.int64), shift, key, count, _cut_out(text, offset[own], length[own]))
            keys.append(key[segment])
            starts.append(start[segment] + string)
    return np.concatenate(keys), np.concatenate(starts)


def _spans(key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Byte spans that strings at these starts cover; overlapping ones are joined."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] > start[:-1] + LENGTH)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key)) - 1 if len(key) else first
    return pa.record_batch({"key": pa.array(key[first], pa.int64()), "start": pa.array(start[first], pa.int64()), "end": pa.array(start[last] + LENGTH, pa.int64())})


def repeated_strings(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Byte spans covered by strings of ``LENGTH`` bytes that also start in a document
    with a smaller key: ``key``, ``start`` and ``end``. Spans may overlap.

    Where several texts of a slice hold the same segment, only the one with the smallest
    key is sent on; the others are settled. So a passage that very many documents share
    is sent once per slice. Null and short texts hold no strings; null keys are left out.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                start, count, anchor, shift = segments(part)
                if not len(start):
                    continue
                text = np.searchsorted(part.starts, start, side="right") - 1
                owner, own_start = keys[part.first + text], start - part.starts[text]
                digest = span_hash(prefix_hash(part.data), start, start + count + LENGTH - 1)
                order = np.lexsort((owner, count, digest, anchor))
                same = np.zeros(len(order), dtype=bool)
                same[1:] = (digest[order][1:] == digest[order][:-1]) & (anchor[order][1:] == anchor[order][:-1]) & (count[order][1:] == count[order][:-1])
                head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                settled = np.zeros(len(order), dtype=bool)
                settled[order] = owner[order] > owner[order[head]]
                target = np.where(settled, owner, anchor) % parts
                order = np.lexsort((settled, target))
                edges = np.flatnonzero(np.append(True, (target[order][1:] != target[order][:-1]) | (settled[order][1:] != settled[order][:-1])))
                columns = {"key": owner[order], "start": own_start[order], "count": count[order], "shift": shift[order]}
                packed = []
                for low, high in zip(edges, np.append(edges[1:], len(order))):
                    some = order[low:high]
                    text = part.data[:0] if settled[some[0]] else _cut_out(part.data, start[some], count[some] + LENGTH - 1)
                    packed.append(_pack({k: v[low:high] for k, v in columns.items()}, text))
                heads = order[edges]
                yield pa.record_batch({"part": pa.array(target[heads]), "settled": pa.array(settled[heads]), "data": pa.array(packed, pa.binary())})

    def compare(rows: pa.Table) -> pa.Table:
        settled = rows["settled"].combine_chunks()
        key, start = repeated_in_segments(*_unpack(rows["data"].filter(pc.invert(settled)).to_pylist()))
        known, _ = _unpack(rows["data"].filter(settled).to_pylist())
        every = np.repeat(np.arange(len(known["count"])), known["count"])
        within = np.arange(len(every)) - np.repeat(np.cumsum(known["count"]) - known["count"], known["count"])
        found = _spans(np.append(key, known["key"][every]), np.append(start, known["start"][every] + within))
        return pa.Table.from_batches([found])

    sent = rows.mapInArrow(send, "part long, settled boolean, data binary")
    return sent.groupBy("part").applyInArrow(compare, "key long, start long, end long").withColumnRenamed("key", key)


def cut_repeated_strings(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the
    bytes that are left) of every document; a null text is empty.

    Different texts that share an id count as documents of their own, in the order of their
    hashes; copies of one row are cut alike. Rows with a null id lose nothing."""
    documents, own = with_text_keys(documents.select(key, text), text, key)
    found = _cut_by_key(documents, text, own)
    if own == key:
        return found
    ids = documents.select(F.col(own).alias("number"), F.col(key).alias("id")).distinct()
    results = [c for c in found.columns if c != own]
    return found.join(ids, found[own].eqNullSafe(ids["number"])).select(F.col("id").alias(key), *results)


def _cut_by_key(documents: DataFrame, text: str, key: str) -> DataFrame:
    """The same for documents with one text per key."""
    path = scratch_path(documents.sparkSession, "string-spans")
    repeated_strings(documents, text, key).write.parquet(path)
    spans = documents.sparkSession.read.parquet(path).groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    edges = F.flatten(F.transform("spans", lambda x: F.array(x["start"], x["end"])))
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(packed_texts, f"key {kind}, packed binary").toDF("own", "packed")
    rows = rows.join(spans, F.col("own") == F.col("key"), "left").select("own", "packed", edges.alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, edges in zip(batch.column("packed"), batch.column("edges")):
                data, at, kept, removed, runs = zstandard.decompress(packed.as_buffer()), 0, [], 0, 0
                spans = edges.values.to_numpy().reshape(-1, 2).tolist() if edges.is_valid else ()
                end = -1
                for start, stop in spans:
                    runs += start > end
                    kept.append(data[at : max(at, start)])
                    removed += max(0, stop - max(at, start))
                    at, end = max(at, stop), max(end, stop)
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                ["own", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return rows.mapInArrow(cut, f"own {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("own", key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of ``documents`` without strings of earlier ones."""
    return cut_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
