"""Align the tokens of two tokenizers over the bytes of each text.

Each tokenizer's cut of a text is a sparse incidence matrix of tokens and bytes, in
compressed rows. The product of one with the other's transpose links every two tokens that
share bytes. Where both cuts have a border at the same byte, no link crosses it: so the
chains of links are the smallest groups of tokens that cover the same bytes, and the last
tokens of a group end together. The product of the token-group matrices links all tokens
of a group.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import slices
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies cut a text into words before they look for tokens.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts that are aligned together; a longer text is aligned alone.
_TOGETHER = 1 << 18
# Links that are counted together.
_COUNTED = 1 << 23


@dataclass
class Rows:
    """A sparse matrix of counts in compressed rows: row ``i`` has the columns
    ``columns[starts[i]:starts[i + 1]]`` with ``counts`` beside them."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> Rows:
        """Tokens that follow one another, and the bytes that each covers."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(starts, np.arange(starts[-1]), np.ones(starts[-1], dtype=np.int64), int(starts[-1]))

    @classmethod
    def of_groups(cls, group: np.ndarray, groups: int) -> Rows:
        """Tokens and the one group that each is in."""
        return cls(np.arange(len(group) + 1), group, np.ones(len(group), dtype=np.int64), groups)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return Rows(starts, self.rows()[order], self.counts[order], len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The matrix product, row by row (Gustavson): row ``i`` is the sum of the rows of
        ``other`` that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        entry = np.repeat(other.starts[self.columns] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        place = np.repeat(self.rows() * other.width, sizes) + other.columns[entry]
        counts = np.repeat(self.counts, sizes) * other.counts[entry]
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, counts = place[order], counts[order]
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
        place, counts = place[first], np.add.reduceat(counts, first) if len(first) else counts
        rows, columns = np.divmod(place, max(other.width, 1))
        return Rows(np.searchsorted(rows, np.arange(len(self.starts))), columns, counts, other.width)


@dataclass
class Alignment:
    """Two cuts of the same bytes: ``overlaps`` counts the bytes that tokens of both share,
    ``group_a`` and ``group_b`` give each token's group, ``last_a`` and ``last_b`` the last
    tokens of each group, which end together."""

    overlaps: Rows
    group_a: np.ndarray
    group_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray

    def shared_groups(self) -> Rows:
        """Links between all tokens of the same group."""
        groups = len(self.last_a)
        return Rows.of_groups(self.group_a, groups).times(Rows.of_groups(self.group_b, groups).transposed())


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Aligns two cuts, given the bytes of each token (at least one)."""
    overlaps = Rows.of_spans(lengths_a).times(Rows.of_spans(lengths_b).transposed())
    a, b = overlaps.rows(), overlaps.columns
    # Links come in order. One that shares no token with the link before starts a group.
    fresh = np.append(True, (a[1:] != a[:-1]) & (b[1:] != b[:-1]))[: len(a)]
    group, last = np.cumsum(fresh) - 1, np.append(np.flatnonzero(fresh)[1:], len(a))[: fresh.sum()] - 1
    group_b = np.zeros(len(lengths_b), dtype=np.int64)
    group_b[b] = group
    return Alignment(overlaps, group[overlaps.starts[:-1]], group_b, a[last], b[last])


class Tokenizers:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        first, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        # Byte-level vocabularies write printable bytes as their Latin-1 characters and the
        # others as the characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        value = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
        self.bytes_a = [b""] * first.get_vocab_size()
        for token, number in first.get_vocab(with_added_tokens=False).items():
            self.bytes_a[number] = bytes(value[letter] for letter in token)
        # The same vocabulary, in a library that encodes five times as fast. Its merges come in
        # the order of their ids; special tokens in a text are plain text to it.
        ranks = {data: number for number, data in enumerate(self.bytes_a) if data}
        self.a = Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.size_a, self.size_b = (np.array([*map(len, table)]) for table in (self.bytes_a, self.bytes_b))
        # Ids as text with what may follow them, see groups_text.
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{number}{mark}" for mark in ",|;" for number in range(most)]
        self.known = most

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of space and text by the first, of the text by the second, which adds the
        space. Empty where the text is, or where a tokenizer changes its bytes."""
        full = [text or "" for text in texts]
        ids_a = [self.a.encode_ordinary(f" {text}") for text in full]
        ids_b = self.b.encode(full, num_threads=1)
        for place, text in enumerate(full):
            data = b" " + text.encode()
            same = text and all(b"".join(map(table.__getitem__, ids)) == data for table, ids in ((self.bytes_a, ids_a[place]), (self.bytes_b, ids_b[place])))
            if not same:
                ids_a[place], ids_b[place] = [], []
        return ids_a, ids_b

    def groups_text(self, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, starts: np.ndarray) -> list[str]:
        """Per text its groups, as in ``a1,a2|b1;a3|b2,b3``. Text ``i`` has the tokens from
        ``starts[i]`` on, counting those of both tokenizers."""
        marks_a, marks_b = np.zeros_like(ids_a), np.zeros_like(ids_b)
        marks_a[found.last_a], marks_b[found.last_b] = 1, 2
        before_a, before_b = np.append(found.last_a, -1) + 1, np.append(-1, found.last_b) + 1
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        order[np.arange(len(ids_a)) + before_b[found.group_a]] = ids_a + marks_a * self.known
        order[np.arange(len(ids_b)) + before_a[found.group_b]] = ids_b + marks_b * self.known
        order = order.tolist()
        return ["".join(map(self.written.__getitem__, order[low:high]))[:-1] for low, high in zip(starts.tolist(), starts[1:].tolist())]


@cache
def _tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where each text's start."""
    starts = np.append(0, np.cumsum([*map(len, ids)], dtype=np.int64))
    return np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=starts[-1]), starts


def align_texts(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Per text the number of tokens and groups, its groups' digest, and ``links``: the ids
    of tokens that end together, the first's in the upper 16 bits."""
    both = _tokenizers(*files)
    for batch in batches:
        for part in slices(batch.column("text"), _TOGETHER):
            rows = batch.slice(part.first, len(part))
            encoded = both.encode(rows.column("text").to_pylist())
            (ids_a, starts_a), (ids_b, starts_b) = map(_flat, encoded)
            found = align(both.size_a[ids_a], both.size_b[ids_b])
            texts = both.groups_text(ids_a, ids_b, found, starts_a + starts_b)
            links = (ids_a[found.last_a] << 16 | ids_b[found.last_b]).astype("<u4")
            groups = np.searchsorted(found.last_a, starts_a)
            columns = {
                "key": rows.column("key"),
                "n_a": pa.array(np.diff(starts_a)),
                "n_b": pa.array(np.diff(starts_b)),
                "n_groups": pa.array(np.diff(groups)),
                "groups_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]),
                "links": pa.array([links[low:high].tobytes() for low, high in zip(groups.tolist(), groups[1:].tolist())], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of all texts with the number of times each occurs."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        links, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"link": links.astype(np.int64), "count": counts})

    for batch in batches:
        for data in batch.column("links"):
            held.append(np.frombuffer(data.as_buffer(), dtype="<u4").copy())
            size += len(held[-1])
            if size >= _COUNTED:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def weigh_links(batches: Iterator[pa.RecordBatch], known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per text how many links are the best of their second token, and the sum of counts."""
    for batch in batches:
        n_links, n_best, sums = [], [], []
        for data in batch.column("links"):
            at = np.searchsorted(known, np.frombuffer(data.as_buffer(), dtype="<u4"))
            n_links.append(len(at))
            n_best.append(int(best[at].sum()))
            sums.append(int(counts[at].sum()))
        kept = [batch.column(name) for name in ("key", "n_a", "n_b", "n_groups", "groups_sha256")]
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in (n_links, n_best, sums))], ["key", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"])


def aligned_documents(documents: DataFrame, byte_file: str, piece_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document ``key``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups_sha256`` and
    ``links``, the id pairs of tokens that end together (little-endian 32-bit numbers, the
    first tokenizer's id in the upper half).

    Texts that are null, empty or changed by a tokenizer have no tokens: zeros and empty
    values. Rows with a null or repeated key are kept as they are. Both tokenizer files
    must be readable on every executor; vocabularies may have up to 65,536 ids."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    run = partial(align_texts, files=(byte_file, piece_file))
    found = rows.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")
    return found.withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair of ``aligned_documents`` is linked in the whole corpus:
    ``link``, ``count``, and whether that is the highest count of the second id (``best``).

    Of two tokens that end together one is the end of the other. So there are no more rows
    than the vocabularies' tokens have such ends (under a million), however large the corpus."""
    counts = aligned.select("links").mapInArrow(count_links, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))
    second = F.col("link").bitwiseAND(0xFFFF).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of ``documents`` align between the two tokenizers in the folder
    that ``TOKENIZER_DIR`` names: tokens, groups and links of each document, how many links
    are the usual partner of their second token, and the sum of the links' corpus counts."""
    path, tokenizers = scratch_path(spark, "aligned"), os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizers, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned_documents(read_table(spark, folder, "documents"), *files).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = link_counts(aligned).orderBy("link").toArrow()  # bounded by the vocabularies
    known, count, best = (counts[name].to_numpy() for name in ("link", "count", "best"))
    weigh = partial(weigh_links, known=known.astype(np.uint32), counts=count, best=best)
    kind = aligned.schema["doc_id"].dataType.simpleString()
    result = aligned.withColumnRenamed("doc_id", "key").mapInArrow(
        weigh, f"key {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    )
    return result.withColumnRenamed("key", "doc_id")
