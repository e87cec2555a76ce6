"""Remove passages that repeat across documents, by content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a chunk ends. So chunk borders
move with the text, and a passage gets the same borders wherever it stands, whatever was
inserted before it. Equal pieces of text before two borders are where a repeat is
found; from there it is followed byte by byte to where it really starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import SMALL_SLICE_BYTES, Slice, byte_class, constants, packed_texts, slices, without_spans
from clickcredit.llm.rowkeys import with_text_keys
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

CHUNK_BYTES = 32
# Shorter repeats stay: they are phrases, not passages.
LEAST_BYTES = 80
WINDOW = 32

_GEAR = (constants(256, seed=9) >> np.uint64(32)).astype(np.uint32)
# ASCII letters and digits, and characters of two bytes. Scripts whose characters take
# more bytes mostly have no spaces, so text may be cut after each of them.
_LETTER = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xDF)).tolist()


def chunk_ends(part: Slice, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Sorted ends of all chunks of a slice, each text's own end among them.

    Of any ``2 * chunk_bytes - 1`` places in a row, the one with the smallest gear hash of
    the last ``WINDOW`` bytes ends a chunk. That is every ``chunk_bytes`` on average, and no
    stretch of that many places is without an end. None is within a character nor in a
    text's first ``2 * chunk_bytes`` bytes."""
    rolled = _GEAR[part.data]
    for width in (1, 2, 4, 8, 16):  # hashes of 2, 4, ... 32 bytes from those of half
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    size, places = len(rolled), 2 * chunk_bytes - 1
    own = part.ends[part.ends > part.starts]
    if size < places:
        return own
    lowest = rolled.astype(np.uint64) << np.uint64(32) | np.arange(size, dtype=np.uint64)
    lowest[:-1][(part.data[1:] & 0xC0) == 0x80] |= np.uint64(0xFFFFFFFF << 32)
    width = 1
    while width < places:  # the lowest of 2, 4, ... places, then of all
        step = min(width, places - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    inside = np.zeros(size + 1, dtype=np.int32)
    first, last = part.starts + max(places, WINDOW - 1), part.ends - places + 1
    some = first < last
    np.add.at(inside, first[some], 1)
    np.add.at(inside, last[some], -1)
    found = np.unique(lowest[np.cumsum(inside)[: len(lowest)] > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Within one repeated byte all places are equal: every chunk_bytes-th ends a chunk.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (rolled[found[1:]] != rolled[found[:-1]]) | (np.diff(found) > 1)
    head = found[np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))] if len(found) else found
    return np.unique(np.concatenate([found[(found - head) % chunk_bytes == 0] + 1, own]))


def chunk_rows(part: Slice, keys: list, chunk_bytes: int) -> dict[str, list | np.ndarray]:
    """The slice's chunks, each with as much text before it as makes ``2 * chunk_bytes``
    or a little more: digest (two numbers), document key, first and last byte, the smallest
    key of this slice that holds the same piece, and where it starts there."""
    ends = chunk_ends(part, chunk_bytes)
    text = np.searchsorted(part.starts, ends, side="left") - 1
    starts = np.maximum(ends - 2 * chunk_bytes - 3, part.starts[text])
    for _ in range(3):  # on to the next whole character
        starts += (part.data[starts] & 0xC0) == 0x80
    data = part.data.tobytes()
    digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]
    pairs = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
    owner = np.asarray(keys, dtype=np.int64)[text]
    starts, ends = starts - part.starts[text], ends - part.starts[text]
    order = np.lexsort((owner, pairs[:, 1], pairs[:, 0]))
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (pairs[order[1:]] == pairs[order[:-1]]).all(axis=1)
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    holder, held = np.empty_like(owner), np.empty_like(starts)
    holder[order], held[order] = owner[order[head]], starts[order[head]]
    return {"high": pairs[:, 0], "low": pairs[:, 1], "key": owner, "start": starts, "end": ends, "holder": holder, "held": held}


def joined_spans(spans: DataFrame, *more: Column) -> DataFrame:
    """Spans of one key that touch or overlap become one; ``more`` are further aggregates."""
    before = Window.partitionBy("key").orderBy("start", "end")
    opens = F.col("start") > F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        spans.withColumn("opens", opens.cast("int"))
        .withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_key").alias("first_key"), *more)
        .drop("run")
    )


def common_bytes(own: bytes, other: bytes) -> int:
    """How many bytes two byte strings have in common from their start."""
    return next((k for k, (a, b) in enumerate(zip(own, other)) if a != b), min(len(own), len(other)))


def whole_words(data: bytes, near: int, far: int) -> int:
    """The place from ``far`` back to ``near`` where ``data`` can be cut between words, so
    that letters which are equal by chance stay with their word; ``far``, or the start of
    a character next to it, where all of it is within one word."""
    step = 1 if near > far else -1
    whole = [k for k in range(far, near + step, step) if not 0 < k < len(data) or data[k] & 0xC0 != 0x80]
    return next((k for k in whole if not (0 < k < len(data) and _LETTER[data[k - 1]] and _LETTER[data[k]])), whole[0])


def followed_spans(texts: DataFrame, runs: DataFrame, reach: int) -> DataFrame:
    """What stands next to each run and goes on as in a document where a part of the run
    was found: ``key``, ``start``, ``end``, ``first_key``.

    Only the ``reach`` bytes on both sides of each place in question leave their document,
    once however many runs ask for them."""
    spark = texts.sparkSession
    sides = F.explode(F.array(F.struct(F.lit(False).alias("onward"), F.col("start").alias("place")), F.struct(F.lit(True).alias("onward"), F.col("end").alias("place"))))
    edges = (
        runs.select("key", sides.alias("edge"), "seeds")
        .select("key", "edge.*", F.explode("seeds").alias("seed"))
        .select("key", "onward", "place", F.col("seed.first_key").alias("first_key"), (F.col("place") - F.col("seed.shift")).alias("there"))
        .where("place > 0 and there > 0")
    )
    asked = edges.select("key", "place").union(edges.select("first_key", "there")).groupBy("key").agg(F.collect_set("place").alias("places"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, packed, places in zip(*(batch.column(c).to_pylist() for c in ("key", "packed", "places"))):
                data = zstandard.decompress(packed)
                rows += [(key, at, data[max(0, at - reach) : at], data[at : at + reach]) for at in places if at <= len(data)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["key", "place", "before", "after"]
            )

    path = scratch_path(spark, "repeat-edges")
    packed = texts.where("text is not null").mapInArrow(packed_texts, "key long, packed binary")
    packed.join(asked, "key").select("key", "packed", "places").mapInArrow(cut_out, "key long, place int, before binary, after binary").write.parquet(path)
    around = spark.read.parquet(path)
    theirs = around.toDF("first_key", "there", "their_before", "their_after")

    @F.pandas_udf("int")
    def gain(onward: pd.Series, before: pd.Series, after: pd.Series, their_before: pd.Series, their_after: pd.Series) -> pd.Series:
        gains = []
        for on, a, b, c, d in zip(onward, before, after, their_before, their_after):
            if on:
                more = common_bytes(b, d) if a[-WINDOW:] == c[-WINDOW:] else 0
            else:
                more = -common_bytes(a[::-1], c[::-1]) if b[:WINDOW] == d[:WINDOW] else 0
            gains.append(abs(whole_words(a + b, len(a), len(a) + more) - len(a)) if more else 0)
        return pd.Series(gains, dtype="int32")

    found = edges.join(theirs, ["first_key", "there"]).join(around, ["key", "place"])
    found = found.select("key", "onward", "place", "first_key", gain("onward", "before", "after", "their_before", "their_after").alias("more")).where("more > 0")
    start, end = F.when(F.col("onward"), F.col("place")).otherwise(F.col("place") - F.col("more")), F.when(F.col("onward"), F.col("place") + F.col("more")).otherwise(F.col("place"))
    return found.select("key", start.alias("start"), end.alias("end"), "first_key")


def repeated_spans(
    documents: DataFrame, text: str = "text", key: str = "doc_id", chunk_bytes: int = CHUNK_BYTES, least_bytes: int = LEAST_BYTES
) -> DataFrame:
    """Byte spans that also stand in documents with a smaller key: ``key``, ``start``,
    ``end`` and ``first_key``, the smallest document seen to hold a part.

    Only spans of ``least_bytes`` or more are returned. Any repeat of ``4 * chunk_bytes + 2``
    bytes or more holds a border with a whole piece before it, and so is found; most
    shorter ones are too. The document with the smallest key keeps its text, and repeats
    within one document stay.

    Each task settles first what repeats among its own texts, so only one document per
    piece and slice is compared with the rest. A passage that a third of all documents
    share is one row per slice, not one per document. Rows that are settled already
    travel under keys of their own and so spread evenly. Runs of repeated pieces are
    stored below the checkpoint folder, then followed to both sides.

    Keys are whole numbers; rows with a null key have no spans. Null and empty texts
    have no chunks. Rows with the same key don't count as repeats of each other, and their
    spans can't be told apart; ``without_repeats`` gives such texts keys of their own.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text"), SMALL_SLICE_BYTES):
                found = chunk_rows(part, keys[part.first : part.first + len(part)], chunk_bytes)
                holder, held = found.pop("holder"), found.pop("held")
                settled = found["repeated"] = holder < found["key"]
                found["high"] = np.where(settled, holder, found["high"])
                found["low"] = np.where(settled, (found["key"] << 20) + found["start"], found["low"])
                found["held"] = np.where(settled, held, found["start"])
                yield pa.RecordBatch.from_pydict(
                    {k: pa.array(v, pa.bool_() if k == "repeated" else pa.int32() if k in ("start", "end", "held") else pa.int64()) for k, v in found.items()}
                )

    chunks = rows.mapInArrow(cut, "high long, low long, key long, start int, end int, repeated boolean, held int")
    same = Window.partitionBy("high", "low", "repeated")
    first = F.when(F.col("repeated"), F.struct(F.col("high").alias("key"), "held")).otherwise(F.min(F.struct("key", "held")).over(same))
    again = chunks.withColumn("first", first).where("key > first.key").select("key", "start", "end", F.col("first.key").alias("first_key"), (F.col("start") - F.col("first.held")).alias("shift"))
    path = scratch_path(documents.sparkSession, "repeat-runs")
    joined_spans(again, F.collect_set(F.struct("first_key", "shift")).alias("seeds")).write.parquet(path)
    runs = documents.sparkSession.read.parquet(path)
    spans = runs.drop("seeds").unionByName(followed_spans(rows, runs, 2 * chunk_bytes + WINDOW))
    return joined_spans(spans).where(F.col("end") - F.col("start") >= least_bytes).select(F.col("key").alias(key), "start", "end", "first_key")


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The documents, with all their columns, less the passages that ``repeated_spans``
    finds. Documents without such passages stay as they are. Different texts that share an
    id count as documents of their own, in the order of their hashes; copies of one row are
    cut alike. Rows with a null id and null or empty texts stay."""
    columns = documents.columns
    documents, own = with_text_keys(documents, text, key)
    ordered = F.array_sort(F.collect_list(F.struct("start", "end")))
    edges = F.flatten(F.transform(ordered, lambda x: F.array(x["start"], x["end"]))).alias("edges")
    spans = repeated_spans(documents, text, own, **options).groupBy(F.col(own).alias("key")).agg(edges)
    document = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document")
    rows = documents.select(document, F.col(own).cast("long").alias("own")).join(spans, F.col("own") == F.col("key"), "left")

    @F.pandas_udf("string")
    def kept(texts: pd.Series, edges: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, e) for t, e in zip(texts, edges)], dtype=object)

    results = {c: F.col("document").getField(c) for c in columns}
    results[text] = kept(results[text], F.col("edges"))
    return rows.select(*[column.alias(c) for c, column in results.items()])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``documents`` that repeat passages of earlier ones: how many bytes,
    where, and the first document that holds a part of them."""
    spans = repeated_spans(read_table(spark, folder, "documents"))
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_repeated"),
        F.array_sort(F.collect_list(F.struct("start", "end", "first_key"))).alias("spans"),
        F.min("first_key").alias("first_doc_id"),
    )
