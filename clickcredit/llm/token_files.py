"""Write documents as compressed files of token ids, and read them back.

A file holds whole documents in the order of their keys: a header, the documents' keys
and lengths, and their ids from :mod:`clickcredit.llm.id_coder`. Files are about equal in
ids, whatever the texts' lengths, and each can be read by itself. Spark's text writer puts
them in place, so a lost or repeated task leaves neither gaps nor copies, and any file
system that Spark can use will do. (It ends each file with a line break, which is ignored.)
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.id_coder import BLOCK_IDS, LANES, decode_ids, encode_ids
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# A file is complete when it has this many ids (about 11 MB of text).
FILE_IDS = LANES * BLOCK_IDS
# Words whose ids are kept for later texts (some 200 MB), and how many are encoded at a time.
KEPT_WORDS, WORDS_AT_ONCE = 1 << 20, 1 << 12
ROWS_AT_ONCE = 1 << 12

# Words of lower-case letters, digits and marks (but ' and <), and their pieces.
_ACCENTED = "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
_PLAIN = re.compile(f"[a-z0-9{_ACCENTED}!-&(-;=-@]+")
_PIECES = re.compile(f"[a-z{_ACCENTED}]+|[0-9]|[^a-z0-9{_ACCENTED}]+")
_PROBE = f"extraordinarily(!),42{_ACCENTED}"

_HEADER = np.dtype([("task", ">i8"), ("number", ">i8"), ("ids", ">i8"), ("documents", ">i8"), ("bytes", ">i8")])
_ENCODERS: dict[str, Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]] = {}


def word_encoder(tokenizer_file: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and the number of ids of each text.

    The tokenizer must ignore case and white space and know fewer than 65,536 ids. So the
    words between spaces are encoded one by one, each only once as long as it is kept."""
    if tokenizer_file in _ENCODERS:
        return _ENCODERS[tokenizer_file]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, known = Tokenizer.from_file(tokenizer_file), {}
    model, cut = tokenizer.model, tokenizer.pre_tokenizer
    # How the model spells letters whose UTF-8 form has several bytes.
    spelt = {ord(letter): "".join(piece for piece, _ in cut.pre_tokenize_str(letter)) for letter in _ACCENTED} if cut else {}

    def whole(piece: str) -> bytes:
        return array("H", [token.id for token in model.tokenize(piece if piece.isascii() else piece.translate(spelt))]).tobytes()

    def piecewise(word: str) -> bytes:
        """Ids of a plain word. Its pieces often stand in other words too, so theirs are kept."""
        if word.isalpha():
            return whole(word)
        pieces = _PIECES.findall(word)
        for piece in pieces:
            if piece not in known:
                known[piece] = whole(piece)
        return b"".join([known[piece] for piece in pieces])

    # Most tokenizers of this kind cut plain words alike; then the model alone will do, in a
    # third of the time.
    direct = piecewise(_PROBE) == array("H", tokenizer.encode(_PROBE, add_special_tokens=False).ids).tobytes()
    known.clear()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A copy from the start of its buffer: ascii_lower spoils parts of larger arrays.
        texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
        # Marks like <|end|> are known in this very spelling only.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = split.flatten().dictionary_encode()
        words, places = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        if len(known) > KEPT_WORDS:
            known.clear()
        new = [word for word in words if word not in known]
        if direct:
            for word in new:
                if word not in known and _PLAIN.fullmatch(word):
                    known[word] = piecewise(word)
            new = [word for word in new if word not in known]
        for low in range(0, len(new), WORDS_AT_ONCE):
            part = new[low : low + WORDS_AT_ONCE]
            encoded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            data = np.array(encoded.ids, dtype=np.uint16).tobytes()
            cuts = (2 * np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(part) + 1))).tolist()
            known.update((word, data[a:b]) for word, a, b in zip(part, cuts, cuts[1:]))
        coded = [known[word] for word in words]
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 2
        starts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(coded), dtype=np.uint16)
        size = lengths[places]
        ends = np.cumsum(size)
        # Ids of all words in order: each place less where its word starts, plus the word's.
        ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[places] - (ends - size), size)]
        bounds = np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return ids, np.diff(bounds)

    _ENCODERS[tokenizer_file] = encode
    return encode


def encode_files(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, file_ids: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows of ``key`` and ``text`` as whole files, one a row."""
    encode, context, number = word_encoder(tokenizer_file), TaskContext.get(), 0
    keys, sizes, parts, held = [], [], [], 0

    def file() -> pa.RecordBatch:
        all_keys, all_sizes, coded = np.concatenate(keys), np.concatenate(sizes), encode_ids(np.concatenate(parts))
        head = np.array([(context.partitionId() if context else 0, number, held, len(all_keys), len(coded))], dtype=_HEADER)
        return pa.RecordBatch.from_pydict({"file": pa.array([b"".join([head.tobytes(), all_keys.tobytes(), all_sizes.tobytes(), coded])], pa.binary())})

    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(low, ROWS_AT_ONCE)
            ids, lengths = encode(part.column("text"))
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            keys.append(part.column("key").to_numpy().astype("<i8"))
            sizes.append(lengths.astype("<i8"))
            parts.append(ids)
            held += len(ids)
            if held >= file_ids:
                yield file()
                keys, sizes, parts, held, number = [], [], [], 0, number + 1
    if held:
        yield file()


def decode_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a file's documents, the number of ids of each, and all ids."""
    head = np.frombuffer(data, dtype=_HEADER, count=1)[0]
    count, start = int(head["documents"]), _HEADER.itemsize
    keys, sizes = np.frombuffer(data, dtype="<i8", count=2 * count, offset=start).reshape(2, count)
    start += 16 * count
    return keys, sizes, decode_ids(data[start : start + int(head["bytes"])])


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, text: str = "text", key: str = "doc_id", file_ids: int = FILE_IDS
) -> None:
    """Writes all texts, each followed by ``end_id``, as files below ``path``.

    The tokenizer file must be readable on every executor; see :func:`word_encoder` for
    the kind it must be. Null and empty texts have the end id only. Rows with a null key
    are left out; rows that repeat a key are all written, in the order of their texts'
    hashes. An empty table gives no documents."""
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    files = rows.mapInArrow(lambda batches: encode_files(batches, tokenizer_file, end_id, file_ids), "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """All documents of the files below ``path``: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and ``ids``, both of the ids as little-endian
    32-bit numbers. Raises where a file is damaged."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                data = data.as_py()
                head = np.frombuffer(data, dtype=_HEADER, count=1)[0]
                keys, sizes, ids = decode_file(data)
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                for low in range(0, len(keys), 1024):
                    part = slice(low, low + 1024)
                    held = [raw[4 * (end - size) : 4 * end] for end, size in zip(ends[part].tolist(), sizes[part].tolist())]
                    columns = [np.full(len(held), int(head[name])) for name in ("task", "number")]
                    columns += [keys[part], ends[part] - sizes[part], sizes[part], np.array([*map(zlib.crc32, held)], dtype=np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(held, pa.binary())], ["task", "number", "key", "offset", "n_tokens", "ids_crc32", "ids"])

    rows = files.mapInArrow(decode, "task long, number long, key long, offset long, n_tokens long, ids_crc32 long, ids binary")

    def field(name: str) -> F.Column:
        start = _HEADER.fields[name][1]
        return F.conv(F.hex(F.substring("content", start + 1, 8)), 16, 10).cast("long").alias(name)

    # One short row per file.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(*map(field, ("task", "number", "ids"))).select("task", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, ["task", "number"]).select(F.col("key").alias(key), (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``documents`` as token files below the checkpoint folder and returns where
    each document stands in them, with its length and checksum, as read from the files.
    The tokenizer is taken from the folder that ``TOKENIZER_DIR`` names."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return read_token_files(spark, path).drop("ids")
