"""Score texts for quality with a factorisation machine.

The model reads three kinds of features: hashed words, statistics of the text's
structure, and metadata (the recorded length). It learns a weight for each feature
and, through a short vector per feature, one for every pair of them. The sum over all
pairs takes linear time, since it is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import LOWER, PLAIN_WORD, SMALL_SLICE_BYTES, SPACED_WORD, Slice, byte_class, distinct_per_text, prefix_hash, slices, span_hash, words
from clickcredit.sources.tables import read_table

WORD_BITS = 16
FACTORS = 6
# The model learns from this many labelled documents at most, chosen by a hash.
TRAINING_DOCUMENTS = 4096
# Learning takes this many steps of BATCH texts, however few texts there are.
STEPS, BATCH, RATE, DECAY = 640, 96, 0.1, 1e-5
THRESHOLD = 0.3

_UPPER, _DIGIT = byte_class((0x41, 0x5A)), byte_class((0x30, 0x39))
_MARK = np.isin(np.arange(256), list(b".,;:!?'\"-()"))
_SYMBOL = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)) & ~_MARK
_SHOUT = np.isin(np.arange(256), list(b"!?"))
_LINE = byte_class((0x0A, 0x0A))
STATISTICS = ("upper", "digits", "marks", "symbols", "shouts", "lines", "distinct", "word_length", "bare_words", "size", "recorded_size", "no_recorded_size")


@dataclass
class Features:
    """Features of many texts: text ``i`` has the hashed words
    ``slots[bounds[i]:bounds[i + 1]]`` and the statistics ``numbers[i]`` (0 to 1)."""

    slots: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray


def text_features(part: Slice, recorded: np.ndarray) -> Features:
    """Features of a slice's whole texts. ``recorded`` is their recorded length, or NaN."""
    lowered = LOWER[part.data]
    found = words(Slice(part.first, lowered, part.starts, part.ends), PLAIN_WORD)
    spaced = np.diff(words(part, SPACED_WORD).first)
    hashes = span_hash(prefix_hash(lowered), found.starts, found.ends) >> np.uint64(64 - WORD_BITS)
    slots, bounds = distinct_per_text(hashes.astype(np.int64), found.text, len(part))
    sizes, counts = part.ends - part.starts, np.diff(found.first)

    def share(table: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(part.data) + 1, dtype=np.int64)
        np.cumsum(table[part.data], out=sums[1:])
        return (sums[part.ends] - sums[part.starts]) / np.maximum(total, 1)

    letters = np.add.reduceat(np.append(found.ends - found.starts, 0), np.minimum(found.first[:-1], len(found.starts))) * (counts > 0)
    numbers = [
        share(_UPPER, sizes),
        share(_DIGIT, sizes) * 5,
        share(_MARK, spaced) / 2,
        share(_SYMBOL, spaced) / 2,
        share(_SHOUT, spaced) / 2,
        share(_LINE, spaced) * 2,
        np.diff(bounds) / np.maximum(counts, 1),
        letters / np.maximum(counts, 1) / 20,
        (spaced - counts) / np.maximum(spaced, 1) + 0.0,
        np.log1p(sizes) / 20,
        np.log1p(np.maximum(np.nan_to_num(recorded), 0)) / 20,
        np.isnan(recorded),
    ]
    return Features(slots, bounds, np.clip(np.column_stack(numbers), -1, 1).astype(np.float32))


@dataclass
class Machine:
    """``weights[f]`` and ``factors[f]`` belong to feature ``f``: first the hashed
    words, then the statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Raw scores, the sums over factors, and each text's word value; words of a
        text share a length of one."""
        counts = np.diff(x.bounds)
        value = (1 / np.sqrt(np.maximum(counts, 1))).astype(np.float32)

        def gather(table: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(x.slots) + 1, table.shape[1]))
            np.cumsum(table[x.slots], axis=0, out=sums[1:])
            return sums[x.bounds[1:]] - sums[x.bounds[:-1]]

        n = 1 << WORD_BITS
        joined = gather(np.column_stack([self.weights[:n], (self.factors[:n] ** 2).sum(1), self.factors[:n]]))
        own = self.factors[n:]
        total = joined[:, 2:] * value[:, None] + x.numbers @ own
        squares = joined[:, 1] * value**2 + (x.numbers**2) @ (own**2).sum(1)
        raw = self.bias + joined[:, 0] * value + x.numbers @ self.weights[n:] + ((total**2).sum(1) - squares) / 2
        return raw, total, value, counts

    def score(self, x: Features) -> np.ndarray:
        """Probability of good quality, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0], -30, 30)))


def train(x: Features, good: np.ndarray, seed: int = 1) -> Machine:
    """Fits a machine to labelled texts by mini-batches with adaptive steps; both
    labels weigh the same in all. Without texts, every score is 0.5."""
    rng = np.random.default_rng(seed)
    n = (1 << WORD_BITS) + x.numbers.shape[1]
    machine = Machine(0.0, np.zeros(n, dtype=np.float32), rng.normal(0, 0.05, (n, FACTORS)).astype(np.float32))
    if not len(good):
        machine.factors[:] = 0
        return machine
    share = np.clip(good.mean(), 0.02, 0.98)
    weight = np.where(good > 0, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_v = np.full(n, 1e-4, dtype=np.float32), np.full((n, FACTORS), 1e-4, dtype=np.float32)
    words_ = 1 << WORD_BITS
    order, low = np.zeros(0, dtype=np.int64), 0
    for _ in range(STEPS):
        if low >= len(order):
            order, low = rng.permutation(len(good)), 0
        rows = order[low : low + BATCH]
        low += BATCH
        slots = np.concatenate([x.slots[x.bounds[r] : x.bounds[r + 1]] for r in rows])
        bounds = np.append(0, np.cumsum(x.bounds[rows + 1] - x.bounds[rows]))
        batch = Features(slots, bounds, x.numbers[rows])
        raw, total, value, counts = machine.parts(batch)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[rows]) * weight[rows] / len(rows)
        machine.bias -= RATE * float(error.sum())
        # Features of the batch: its distinct words, then all statistics.
        used, at = np.unique(slots, return_inverse=True)
        text = np.repeat(np.arange(len(rows)), counts)
        step = (error * value)[text]
        squares = np.bincount(at, (error * value**2)[text], len(used))
        touched = np.append(used, np.arange(words_, n))
        grad_w = np.append(np.bincount(at, step, len(used)), error @ batch.numbers)
        pull = np.column_stack([np.bincount(at, step * total[text, f], len(used)) for f in range(FACTORS)])
        grad_v = np.vstack([pull, (batch.numbers * error[:, None]).T @ total])
        grad_v -= machine.factors[touched] * np.append(squares, error @ batch.numbers**2)[:, None]
        grad_w += DECAY * machine.weights[touched]
        grad_v += DECAY * machine.factors[touched]
        seen_w[touched] += grad_w**2
        seen_v[touched] += grad_v**2
        machine.weights[touched] -= RATE * grad_w / np.sqrt(seen_w[touched])
        machine.factors[touched] -= RATE * grad_v / np.sqrt(seen_v[touched])
    return machine


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def _recorded(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("recorded").to_numpy(zero_copy_only=False).astype(float)


def train_on(documents: DataFrame, labels: DataFrame, text: str = "text", size: str = "n_chars", key: str = "doc_id", label: str = "quality") -> Machine:
    """Learns from labelled documents that aren't held out, ``TRAINING_DOCUMENTS`` at
    most; only their features come to the driver. Null labels and texts without a
    label teach nothing."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(label).cast("float").alias("good"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(TRAINING_DOCUMENTS))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(size).cast("double").alias("recorded")).join(chosen, "key")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recorded = _recorded(batch)
            for part in slices(batch.column("text")):
                x = text_features(part, recorded[part.first : part.first + len(part)])
                lists = pa.ListArray.from_arrays(pa.array(x.bounds, pa.int32()), pa.array(x.slots, pa.int32()))
                numbers = pa.array(x.numbers.tolist(), pa.list_(pa.float32()))
                own = [batch.column(c).slice(part.first, len(part)) for c in ("key", "good")]
                yield pa.RecordBatch.from_arrays([*own, lists, numbers], ["key", "good", "slots", "numbers"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(featurise, f"key {kind}, good float, slots array<int>, numbers array<float>").orderBy("key").toArrow()
    found = found.slice(0, TRAINING_DOCUMENTS).combine_chunks()
    lists = found["slots"].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32()))
    slots = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int64)
    numbers = np.array(found["numbers"].to_pylist(), dtype=np.float32).reshape(-1, len(STATISTICS))
    return train(Features(slots, bounds, numbers), found["good"].to_numpy())


def score_quality(documents: DataFrame, machine: Machine, text: str = "text", size: str = "n_chars") -> DataFrame:
    """Scores every whole text: ``document`` (a struct of all input columns, whatever
    their names) and ``score``, 0 to 1, higher for better texts.

    Each text is scored by itself and nothing is shuffled. Null and empty texts have
    no words and get the score of their statistics; a null recorded length is a
    feature of its own. Repeated rows are scored each.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = documents.select(document.alias("document"), F.col(size).cast("double").alias("recorded"))
    place = documents.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recorded = _recorded(batch)
            parts = slices(batch.column("document").field(place), SMALL_SLICE_BYTES)
            found = [machine.score(text_features(part, recorded[part.first : part.first + len(part)])) for part in parts]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(scores, pa.float64())], ["document", "score"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {kind}, score double")


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text scores at least ``threshold``, with all their columns."""
    return score_quality(documents, train_on(documents, labels)).where(F.col("score") >= threshold).select("document.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from ``labels``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    machine = train_on(documents, read_table(spark, folder, "labels"))
    light = documents.withColumn("held_out", held_out(F.col("doc_id")))
    return score_quality(light, machine).select(
        "document.doc_id", "document.held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
