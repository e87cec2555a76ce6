import hashlib
import random

from clickcredit.llm.suffix_dedup import LENGTH, cut_repeated_strings
from clickcredit.sources.tables import read_table


def plain_cut(texts):
    """Removes repeated strings by looking each one up in a table of first holders."""
    first, results = {}, {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if first.setdefault(data[at : at + LENGTH], key) < key:
                gone[at : at + LENGTH] = b"\x01" * LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        results[key] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return results


def check_cut(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = cut_repeated_strings(documents).drop("kept").collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_cut(texts)


def test_shared_documents(spark, data_root):
    check_cut(read_table(spark, f"{data_root}/sf0.001", "documents"))


def test_made_up_overlaps_and_odd_texts(spark):
    rng = random.Random(4)
    pool = "".join(rng.choice("abé ") for _ in range(900))
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(850)
            parts += [pool[at : at + rng.randint(20, 90)], str(rng.random())]
        texts.append("".join(parts))
    texts += [None, "", "x" * 49, "x" * 50, "x" * 400, "x" * 51, "ab" * 300, "ba" * 40, pool, pool]
    rng.shuffle(texts)
    check_cut(spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4))
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id(spark):
    # Made-up rows: a text without any repeat has the id of one that is a copy.
    alone, copied = " ".join(map(str, range(1000, 1090))), " ".join(map(str, range(5000, 5080)))
    rows = [(1, copied), (2, copied), (2, alone), (2, alone), (None, copied), (None, None)]
    found = cut_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in found)
    assert left == sorted([("1", copied), ("2", ""), ("2", alone), ("2", alone), ("None", copied), ("None", "")])
