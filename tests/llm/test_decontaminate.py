import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcredit.llm.decontaminate import BYTES_PER_EDIT, align, benchmark_leaks, leaked_passages, without_leaks
from clickcredit.sources.tables import read_table


def edits(a, b):
    """Fewest edits between ``a`` and any part of ``b``, by plain loops."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=4, max_size=12), st.text("ab", max_size=6), st.text("ab", max_size=6))
def test_alignment_equals_plain_loops_inside_the_band(passage, left, right):
    region = left + passage[1:] + right + "b" * 3
    region = region[: len(passage) + 6].ljust(len(passage), "a")
    cost, _ = align(np.frombuffer(passage.encode(), np.uint8), np.frombuffer(region.encode(), np.uint8))
    assert cost >= edits(passage, region)
    if passage in region:
        assert cost == 0


def prose(seed, count):
    """Made-up words."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvé") for _ in range(rng.randint(2, 9))) for _ in range(count))


def test_passages_with_few_edits_are_found_and_others_not(spark):
    rng = random.Random(5)
    items = [(k, prose(f"i{k}", 25 + k)) for k in range(20)]
    rows, expected = [], set()
    for k, passage in items:
        for doc, share in ((k, 0), (100 + k, 0.9), (200 + k, 3)):
            letters = list(passage)
            for place in rng.sample(range(1, len(letters) - 1), int(share * len(letters) / BYTES_PER_EDIT)):
                letters[place] = rng.choice(["", "z", letters[place] + "y"])
            rows.append((doc, f"{prose(doc, 90)} {''.join(c.upper() if c.isascii() and not share else c for c in letters)}\n{prose(-doc, 9)}"))
            if share < 1:
                expected.add((doc, k))
    rows += [(500, None), (501, ""), (502, prose(502, 60_000)), (503, items[3][1][:-60])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaked_passages(documents, benchmark).collect()} == expected
    assert {r["doc_id"] for r in without_leaks(documents, benchmark).collect()} == {d for d, _ in rows} - {d for d, _ in expected}
    assert leaked_passages(documents, benchmark.limit(0)).count() == 0
    assert without_leaks(documents.limit(0), benchmark).count() == 0


def test_exact_copies_in_shared_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    items = [(r["item_id"], " ".join(r["text"].lower().split())) for r in read_table(spark, folder, "benchmark").collect()]
    texts = [(r["doc_id"], " ".join(r["text"].lower().split())) for r in read_table(spark, folder, "documents").collect() if r["text"]]
    exact = {(doc, item) for doc, text in texts for item, passage in items if passage in text}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, folder).collect()}
    assert exact and exact <= found
    assert len(found) <= 1.05 * len(exact)
