"""Token alignment against plain loops over byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcredit.llm import token_alignment as ta

pytest.importorskip("tokenizers")
pytest.importorskip("sentencepiece")


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_TOKENIZER, ta.PIECE_TOKENIZER)]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    for _ in range(30):
        cuts = []
        size = int(rng.integers(1, 40))
        for _ in range(2):
            borders = np.flatnonzero(rng.random(size - 1) < 0.5) + 1
            cuts.append(np.diff(np.concatenate([[0], borders, [size]])))
        found = ta.align(*cuts)
        a, b = (np.repeat(np.arange(len(cut)), cut) for cut in cuts)
        dense = (a[:, None] == np.arange(len(cuts[0]))).T.astype(int) @ (b[:, None] == np.arange(len(cuts[1]))).astype(int)
        got = np.zeros_like(dense)
        got[found.overlaps.rows(), found.overlaps.columns] = found.overlaps.counts
        assert (got == dense).all()
        ends = [set(np.cumsum(cut).tolist()) for cut in cuts]
        both = sorted(ends[0] & ends[1])
        groups = [np.searchsorted(both, np.cumsum(cut)) for cut in cuts]
        assert (groups[0] == found.group_a).all() and (groups[1] == found.group_b).all()
        shared = found.shared_groups()
        pairs = {(i, j) for i, g in enumerate(groups[0]) for j, h in enumerate(groups[1]) if g == h}
        assert set(zip(shared.rows().tolist(), shared.columns.tolist())) == pairs


def _plain(rows):
    """The summary by loops: doc_id to all other columns."""
    both = ta.Tokenizers(*_files())
    counts, docs = Counter(), {}
    for key, text in rows:
        (a,), (b,) = both.encode([text])
        ends = []
        for ids, table in ((a, both.bytes_a), (b, both.bytes_b)):
            place, found = 0, {}
            for n, i in enumerate(ids):
                place += len(table[i])
                found[place] = n
            ends.append(found)
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, last = [], (0, 0)
        for cut in cuts:
            now = (ends[0][cut] + 1, ends[1][cut] + 1)
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), last, now)))
            last = now
        links = [(a[ends[0][cut]], b[ends[1][cut]]) for cut in cuts]
        counts.update(links)
        docs[key] = (len(a), len(b), len(groups), ";".join(groups), links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {
        key: (n_a, n_b, n, hashlib.sha256(text.encode()).hexdigest() if text else "", len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for key, (n_a, n_b, n, text, links) in docs.items()
    }


TEXTS = [
    None, "", " ", "Hello there, world", "naïve  café — 中文字 🙂", "<|endoftext|> </s> <unk>", "changed ▁ mark", "a\tb\n\n c ",
    "Hello there, world", "x" * 3000, "many words " * 2000, "\u0000\u0001", "ﬁ ligature",
]


def test_ids_are_those_of_the_tokenizer_file(spark, data_root):
    from tokenizers import Tokenizer

    plain, both = Tokenizer.from_file(_files()[0]), ta.Tokenizers(*_files())
    plain.encode_special_tokens = True
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = [t for t in TEXTS if t and "▁" not in t] + [r.text for r in documents.where("text <> ''").select("text").collect()]
    for text, ids in zip(texts, both.encode(texts)[0]):
        assert not ids or ids == plain.encode(f" {text}", add_special_tokens=False).ids


def test_odd_texts(spark, workdir):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in ta.alignment_summary(spark, workdir).collect()}
    want = _plain(rows)
    assert got == want
    assert want[0] == want[1] == want[6] == (0, 0, 0, "", 0, 0, 0)
    assert want[5][0] > 3  # special tokens are plain text


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert ta.alignment_summary(spark, workdir).count() == 0


def test_shared_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in ta.alignment_summary(spark, folder).collect()} == _plain(rows)
