"""Spelling groups against comparing every word with every other."""

import random
from collections import Counter

import pytest

from clickcredit.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(counts):
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * counts[word] else None
    result = {}
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        result[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return result


def _found(df):
    rows = df.collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("letters", ["ab", "abc\u00e9", "abcdefgh"])
@pytest.mark.parametrize("frequent", [2, 100, 1 << 16])
def test_equals_comparing_all_words(spark, monkeypatch, letters, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "CALL_ROWS", 500)
    monkeypatch.setattr(spelling, "PAIRS", 300)
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(250)}
    counts = {word: 5 ** rng.randrange(1, 7) + rng.randrange(3) for word in sorted(words)}
    counts["a" * 300], counts["a" * 301] = 5, 25
    df = spark.createDataFrame([*counts.items(), (None, 7), ("nocount", None)], "word string, n long")
    assert _found(spelling.spelling_variants(df)) == _plain(counts)


def test_words_of_texts(spark):
    text = "Kitchen KITCHEN kitchen, kitchen; kitchen's r\u00e9sum\u00e9\u00d7r\u00e9sum\u00e9 \u00c9tudes short "
    rows = [(text * 2,), (None,), ("",), ("r\u00e9sum\u00e9 \u4e2dkitchen\u4e2d",)]
    got = spelling.word_counts(spark.createDataFrame(rows, "text string"))
    # The multiplication sign lies within the range of letters and joins two words.
    assert Counter({r.word: r.n for r in got.collect()}) == {"kitchen": 11}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
