import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from clickcredit.llm import jaccard_join
from clickcredit.sources.tables import read_table


def plain_groups(texts):
    """Set sizes and smallest linked keys, by comparing all that share a shingle."""
    sets = {}
    for key, text in texts.items():
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders, parent = {}, {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for key in sorted(sets):
        for other in {h for s in sets[key] for h in holders.get(s, ())}:
            both = len(sets[key] & sets[other])
            if 100 * both >= 80 * (len(sets[key]) + len(sets[other]) - both):
                a, b = sorted((root(key), root(other)))
                parent[b] = a
        for s in sets[key]:
            holders.setdefault(s, []).append(key)
    return {key: (len(sets[key]), root(key)) for key in sets}


def check_groups(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = jaccard_join.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(texts)
    assert len(found) == len(texts)


def test_shared_documents(spark, data_root):
    check_groups(read_table(spark, f"{data_root}/sf0.01", "documents"))


def test_copies_with_random_edits_around_the_limit(spark):
    rng = random.Random(8)
    passage = [f"p{k}" for k in range(40)]
    rows = []
    for group in range(12):
        base = [f"g{group}w{k}" for k in range(rng.choice([4, 5, 30, 90, 200]))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            if rng.random() < 0.3:
                copy += passage[: rng.randint(0, 40)]
            rows.append((len(rows) * 7 % 997, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "a b c d"), (2006, "a b c d e")]
    check_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(jaccard_join, "CALL_TEXTS", 10)
    rng = random.Random(5)
    # Made-up copies of one text whose similarity is about 0.8, so only some are linked.
    base = [f"w{k}" for k in range(150)]
    rows = []
    for key in range(60):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"x{rng.random()}"
        rows.append((key, " ".join(copy)))
    check_groups(spark.createDataFrame(rows, "doc_id long, text string"))


def test_one_of_each_group_stays(spark):
    rows = [(None, "a b", 1), (5, "a b", 2), (3, "A b", 3), (9, "c", 4), (9, "c", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    left = jaccard_join.without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r["component_id"] for r in left.collect()) == [1, 3, 4, 4]
    assert jaccard_join.near_duplicates(documents.limit(0)).count() == 0


def test_bitmaps_bound_the_overlap():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (set(rng.sample(range(400), rng.randint(1, 200))) for _ in "ab")
        data = []
        for values, size in ((a, 64), (b, 32)):
            data.append((len(values), sum({1 << (v % (size * 8)) for v in values}).to_bytes(size, "little")))
        assert jaccard_join.overlap_bound(*data[0], *data[1]) >= len(a & b)


def test_found_pairs_take_little_memory():
    # Made-up sets with equal sizes and bitmaps, so that all of them may be similar.
    n = 500
    same = {"shingle": 1, "tile": 1, "size": 64, "own": True, "bits": bytes(8)}
    rows = pa.table({name: [value] * n for name, value in same.items()} | {"key": range(n), "component": range(n)})
    tracemalloc.start()
    pairs = jaccard_join.compare_tiles(rows, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # As many as it takes to connect all sets, not all pairs of them.
    assert pairs.num_rows == n - 1
    assert len(set(pairs["a"].to_pylist() + pairs["b"].to_pylist())) == n
    assert peak < 80 * n * (n - 1) // 2


def test_first_shingles_take_little_memory():
    # Made-up texts, 3 MB in all.
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(440)) for _ in range(1000)]
    # Copies follow in a later slice; theirs need not be given again.
    batch = pa.record_batch({"key": range(1100), "text": texts + texts[:100]})
    none = np.zeros(0, dtype=np.uint64)
    tracemalloc.start()
    keys = {key for found in jaccard_join.first_shingles(iter([batch]), 5, 80, none) for key in found["key"].to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys == set(range(1000))
    assert peak < 60 << 20
