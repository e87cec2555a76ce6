"""Token files: exact round trips of ids, damage that is noticed, and whole documents."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickcredit.llm import id_coder, token_files

tokenizers = pytest.importorskip("tokenizers")


def _tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.WORD_TOKENIZER)


@pytest.mark.parametrize("count", [0, 1, 2, 5, 511, 513, 1500, 40_000])
def test_ids_come_back(count):
    rng = np.random.default_rng(count)
    for ids in (rng.zipf(1.3, count) % 49_408, rng.integers(0, 65_536, count), np.full(count, 65_535), np.arange(count) % 7):
        data = id_coder.encode_ids(ids.astype(np.uint16))
        assert (id_coder.decode_ids(data) == ids).all()


def test_repeating_ids_take_little_room_and_damage_is_noticed():
    ids = np.tile(np.arange(50, dtype=np.uint16), 2000)
    data = id_coder.encode_ids(ids)
    assert len(data) < ids.nbytes / 5
    for place in (len(data) // 2, len(data) - 3):
        spoiled = bytearray(data)
        spoiled[place] ^= 0x55
        with pytest.raises(ValueError):
            id_coder.decode_ids(bytes(spoiled))


TEXTS = [
    "The quick, brown FOX: it's 42!", None, "", "   ", "a" * 5000, "tab\tand\nlines\r\n  and  gaps", "Été İstanbul ΣΑΣ 中文 é",
    "<|endoftext|> and <|ENDOFTEXT|>", "\x1c\x85　x", "word " * 3000,
]


def test_parts_of_a_batch_are_encoded_alike():
    encode = token_files.word_encoder(_tokenizer_file())
    texts = pa.array([text for text in TEXTS for _ in range(3)])
    ids, lengths = encode(texts)
    parts = [encode(texts.slice(low, 7)) for low in range(0, len(texts), 7)]
    assert (np.concatenate([p[0] for p in parts]) == ids).all()
    assert (np.concatenate([p[1] for p in parts]) == lengths).all()


def test_pieces_that_words_share_are_encoded_once(monkeypatch):
    asked, real = [], tokenizers.Tokenizer.from_file(_tokenizer_file())

    class Counting:
        pre_tokenizer, encode, model = real.pre_tokenizer, real.encode, None

        def tokenize(self, piece):
            asked.append(piece)
            return real.model.tokenize(piece)

    Counting.model = Counting()
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Files", (), {"from_file": lambda path: Counting()}))
    monkeypatch.setattr(token_files, "_ENCODERS", {})
    encode = token_files.word_encoder(_tokenizer_file())
    asked.clear()
    text = "river, river. (river) river42 river24"
    assert encode(pa.array([text]))[0].tolist() == real.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == sorted({"river", ",", ".", "(", ")", "4", "2"})


def test_files_hold_every_document_in_order(spark, workdir):
    rows = [(i * 3 - 5, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(None, "no key", "x")]
    rows += [(7, "the same key", "y"), (7, "the same key", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_files.write_token_files(df, f"{workdir}/tokens", _tokenizer_file(), file_ids=3000)
    got = token_files.read_token_files(spark, f"{workdir}/tokens").orderBy("start").collect()
    tokenizer = tokenizers.Tokenizer.from_file(_tokenizer_file())
    kept = sorted((key, text or "") for key, text, _ in rows if key is not None)
    assert sorted(r.doc_id for r in got) == [r.doc_id for r in got]
    want = sorted((key, np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4").tobytes()) for key, text in kept)
    assert sorted((r.doc_id, bytes(r.ids)) for r in got) == want
    place = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (place, len(r.ids) // 4, zlib.crc32(r.ids))
        place += r.n_tokens


def test_empty_table(spark, workdir):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(df, f"{workdir}/tokens", _tokenizer_file())
    assert token_files.read_token_files(spark, f"{workdir}/tokens").count() == 0


def test_shared_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.doc_id: r for r in token_files.token_positions(spark, folder).collect()}
    tokenizer, place = tokenizers.Tokenizer.from_file(_tokenizer_file()), 0
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy(F.col("doc_id")).collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        found = got.pop(row.doc_id)
        assert (found.start, found.n_tokens, found.ids_crc32) == (place, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        place += len(ids)
    assert not got
