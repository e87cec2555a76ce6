import random

from clickcredit.llm.bytetext import without_spans
from clickcredit.llm.chunk_dedup import LEAST_BYTES, repeated_passages, repeated_spans, without_repeats
from clickcredit.sources.tables import read_table


def prose(seed, count):
    """Made-up words that no two seeds share."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choice("abcdefghijklmnopqrsétuv") for _ in range(rng.randint(2, 9))) for _ in range(count))


def test_shared_passages_go_from_later_documents_only(spark):
    passages = [prose(f"p{k}", 60) for k in range(30)]
    rows = [(k, f"{prose(k, 80)} {passages[k % 30]} {prose(-k - 1, 40)}") for k in range(90)] + [(1000 + k, prose(k + 5000, 150)) for k in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    left = {r["doc_id"]: r["text"] for r in without_repeats(documents).collect()}
    for key, text in rows:
        if key < 30 or key >= 1000:
            assert left[key] == text
        else:
            assert len(passages[key % 30]) * 0.25 < len(text) - len(left[key]) <= len(passages[key % 30]) + 2
            assert left[key].startswith(prose(key, 80)) and left[key].endswith(prose(-key - 1, 40))


def test_passages_of_just_over_fifty_words_go_whole(spark):
    passages = [prose(f"q{k}", 51 + k % 10) for k in range(1500)]
    rows = [(k, f"{prose(k, 20)} {passages[k % 1500]} {prose(-k - 1, 20)}") for k in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    left = {r["doc_id"]: r["text"] for r in without_repeats(documents).collect()}
    for key, text in rows:
        gone, length = len(text) - len(left[key]), len(passages[key % 1500])
        # The spaces around a passage repeat as well, and now and then the next letters.
        assert gone == 0 if key < 1500 else length <= gone <= length + 8


def test_every_span_stands_in_its_first_document(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    texts = {r["doc_id"]: r["text"].encode() for r in documents.collect()}
    spans = repeated_spans(documents).collect()
    assert spans
    everything = {key: data for key, data in texts.items()}
    for r in spans:
        assert r["end"] - r["start"] >= LEAST_BYTES and r["first_key"] < r["doc_id"]
        # Each end of the span is part of a chunk that an earlier document holds.
        for piece in (everything[r["doc_id"]][r["start"] : r["start"] + 4], everything[r["doc_id"]][r["end"] - 4 : r["end"]]):
            assert any(piece in data for key, data in everything.items() if key < r["doc_id"])
    copies = {}
    for key in sorted(texts):
        copies.setdefault(texts[key], []).append(key)
    covered = {r["doc_id"]: r["n_repeated"] for r in repeated_passages(spark, f"{data_root}/sf0.01").collect()}
    for data, keys in copies.items():
        for key in keys[1:]:
            assert len(data) < LEAST_BYTES or covered[key] == len(data)


def test_odd_rows(spark):
    long_text = "x" * 300_000
    rows = [(None, long_text, 1), (1, None, 2), (2, "", 3), (3, long_text, 4), (3, long_text, 4), (4, long_text, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    left = [tuple(r) for r in without_repeats(documents).collect()]
    assert sorted(map(str, left)) == sorted(map(str, [*rows[:5], (4, "", 5)]))
    assert without_repeats(documents.limit(0)).count() == 0


def test_cutting_spans():
    assert without_spans("añb", [1, 3]) == "ab"
    assert without_spans("abcdef", [0, 2, 3, 6]) == "c"
    assert without_spans(None, [0, 1]) is None and without_spans("a", None) == "a"


def test_texts_that_share_an_id(spark):
    # Made-up rows: a text without any repeat has the id of one that is a copy.
    alone, copied = prose("alone", 70), prose("copied", 70)
    rows = [(1, copied, "a"), (2, copied, "b"), (2, alone, "c"), (2, alone, "c"), (None, copied, "d"), (None, None, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    left = without_repeats(documents)
    assert left.columns == documents.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[0], (2, "", "b"), *rows[2:]]))
