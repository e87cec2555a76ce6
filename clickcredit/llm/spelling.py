"""Group spelling variants of words with an index of variable-length grams.

Words that differ by one letter share most of their grams (runs of letters). Short grams
that very many words share say little, so these are replaced by longer ones: the gram
dictionary holds every gram whose beginning is frequent. A word is cut into the longest
grams that the dictionary has at each place, less those inside others.

One edit changes a few of a word's grams. How many at most is worked out for each word from
the dictionary, so near words must share all but so many grams. Hence it is enough to look
a word up by its rarest grams, one more than an edit can change. Words that meet there are
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import constants, mix
from clickcredit.runtime import scratch_path

# Letters are those of Latin-1, so each is one byte here.
_RUN = re.compile("[A-Za-z\\u00C0-\\u00FF]+")
_LOWER = {code: code + 32 for code in range(0x41, 0x5B)}
# Grams have 2 to 4 letters. With the marks at both ends a word has 8 at least, so an edit
# always leaves a gram that both words have.
SHORTEST, LONGEST = 2, 4
LEAST_LETTERS, LEAST_COUNT, TIMES = 6, 5, 5
# A gram is frequent when it makes up more than one in so many. This bounds the dictionary.
FREQUENT = 1 << 16
_START, _END = 1, 2
# Different words that are counted together, rows of one call, pairs compared at a time.
_COUNTED, CALL_ROWS, PAIRS = 1 << 19, 400_000, 1 << 19


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts and how often they occur, counted over many texts at a time."""
    total: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        found = pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
        total.clear()
        return found

    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                text = text.as_py()
                total.update(_RUN.findall(text.lower() if text.isascii() else text.translate(_LOWER)))
            if len(total) >= _COUNTED:
                yield counted()
    if total:
        yield counted()


@dataclass
class Cut:
    """Words between marks as one row of bytes: word ``i`` is
    ``data[starts[i]:starts[i + 1]]``. ``word`` is the word of each byte."""

    data: np.ndarray
    starts: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Cut:
        data = np.frombuffer(b"".join(b"\x01%b\x02" % word for word in words), dtype=np.uint8)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        return cls(data, np.append(0, np.cumsum(sizes)), np.repeat(np.arange(len(words)), sizes))

    def grams(self, length: int) -> np.ndarray:
        """The gram that starts at each byte as a number; 0 where it would leave the word."""
        grams = np.zeros(len(self.data), dtype=np.int64)
        inside = max(len(self.data) - length + 1, 0)
        for k in range(length):
            grams[:inside] = grams[:inside] << 8 | self.data[k : k + inside]
        within = np.arange(len(self.data)) + length <= self.starts[self.word + 1]
        return grams * within


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = Cut.of([word.encode("latin-1") for word in batch.column("word").to_pylist()])
        grams, counts = np.unique(np.concatenate([cut.grams(q) for q in range(SHORTEST, LONGEST + 1)]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"gram": grams, "count": counts})


def _has(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Grams:
    """The gram dictionary: grams in order with their counts. The shortest grams all belong
    to it, of longer ones those whose beginning (all but the last letter) is frequent."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, limit: int):
        self.frequent = grams[counts > limit]
        kept = (grams < 1 << 8 * SHORTEST) | _has(self.frequent, grams >> 8)
        self.grams, self.counts = grams[kept], counts[kept]
        # Ends of longer grams, by length, that an edit before them might bring about.
        longer = self.grams[self.grams >= 1 << 8 * SHORTEST]
        size = 1 + sum((longer >= 1 << 8 * q).astype(int) for q in range(1, LONGEST))
        self.tails = {q: np.unique(longer[size > q] & (1 << 8 * q) - 1) for q in range(1, LONGEST)}

    def cut(self, words: Cut) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of every gram of the words, and for each word how many of its
        grams one edit can change at most."""
        size = len(words.data)
        place = np.arange(size)
        by_length = {q: words.grams(q) for q in range(SHORTEST, LONGEST + 1)}
        gram, ends = by_length[SHORTEST].copy(), place + SHORTEST
        for q in range(SHORTEST + 1, LONGEST + 1):
            longer = (by_length[q] > 0) & _has(self.grams, by_length[q])
            gram[longer], ends[longer] = by_length[q][longer], place[longer] + q
        ends[gram == 0] = 0
        furthest = np.maximum.accumulate(ends)
        used = ends > np.append(0, furthest[:-1])
        starts = np.flatnonzero(used)

        # Grams that start before a place, and that end at or before it.
        before = np.append(0, np.cumsum(used))
        ended = np.cumsum(np.bincount(ends[used], minlength=size + 1))
        last = words.starts[words.word + 1]
        # Of an edit right before or at place i, grams starting before reach[i] are safe: from
        # there on, a gram might stretch over the edit.
        reach = place - SHORTEST + 1
        for q in range(SHORTEST, LONGEST):
            open_end = np.zeros(size, dtype=bool)
            open_end[q:] = _has(self.frequent, by_length[q][:-q]) & (by_length[q][:-q] > 0)
            reach[open_end] = place[open_end] - q
        left = before[np.maximum(reach, words.starts[words.word])] - before[words.starts[words.word]]
        # Of what follows an edit, from place r on, grams that end after cover[r] are safe:
        # up to there, one that begins before r might hold them.
        cover = place.copy()
        for q in range(1, LONGEST):
            tail = words.grams(q)
            covered = (tail > 0) & _has(self.tails[q], tail)
            cover[covered] = place[covered] + q
        right = np.minimum(before[last] - before[place], before[last] - ended[cover])
        total = before[last] - before[words.starts[words.word]]
        inserted = total - left - right
        replaced = total - left - np.append(right[1:], 0)
        first, final = place == words.starts[words.word], place == last - 1
        inserted[first], replaced[first | final] = 0, 0
        changed = np.maximum.reduceat(np.maximum(inserted, replaced), words.starts[:-1]) if size else total
        return starts, gram[starts], changed


def look_ups(batches: Iterator[pa.RecordBatch], grams: Grams, calls: int) -> Iterator[pa.RecordBatch]:
    """The rarest grams of each word, by which near words meet. Words meet in a list for a
    gram, its place and a length; a word also stands in the lists of words one shorter."""
    for batch in batches:
        words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
        cut = Cut.of(words)
        starts, found, changed = grams.cut(cut)
        owner = cut.word[starts]
        counts = grams.counts[np.searchsorted(grams.grams, found)]
        order = np.lexsort((found, counts, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner, np.arange(len(words)))[owner]
        order = order[rank <= changed[owner]]
        owner, found, at = owner[order], found[order], starts[order] - cut.starts[owner[order]]
        length = np.diff(cut.starts)[owner] - 2
        lists = [(length, at, True), (length - 1, at, False), (length - 1, at - 1, False)]
        size = np.concatenate([x for x, _, _ in lists])
        place = np.concatenate([x for _, x, _ in lists])
        own = np.repeat([x for _, _, x in lists], len(owner))
        owner, found, at = (np.tile(x, 3) for x in (owner, found, at))
        with np.errstate(over="ignore"):
            factors = constants(3, seed=13)
            name = mix(found.astype(np.uint64) * factors[0] + size.astype(np.uint64) * factors[1] + place.astype(np.uint64) * factors[2])
        keep = place >= 0
        gram_size = SHORTEST + sum((found >= 1 << 8 * q).astype(int) for q in range(SHORTEST, LONGEST))
        columns = {"call": (name % np.uint64(calls)).astype(np.int64), "list": name.view(np.int64), "size": size, "own": own, "at": at, "gram_size": gram_size}
        columns = {name: pa.array(values[keep]) for name, values in columns.items()}
        columns["word"] = pa.array(words, pa.binary()).take(pa.array(owner[keep]))
        columns["n"] = batch.column("n").take(pa.array(owner[keep]))
        yield pa.RecordBatch.from_pydict(columns)


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit; ``b`` has one letter more where ``longer``."""
    width = a.shape[1] - 1
    equal = a[:, :width] == b[:, :width]
    alike = equal.sum(axis=1) == width - 1
    rest = np.flatnonzero(longer)
    head = np.cumprod(equal[rest], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    tail = np.cumprod((a[rest, :width] == b[rest, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    alike[rest] = head + tail >= width
    return alike


def near_words(rows: pa.Table) -> pa.Table:
    """Pairs of near words, both ways, that stand in the same list.

    As a shared gram is outside the edit, either all before it is equal or all after it. So
    only words of a list that agree in one of the two are compared."""
    a, b = [], []
    name, size, own, at, gram_size = (rows[c].to_numpy() for c in ("list", "size", "own", "at", "gram_size"))
    words = rows["word"].combine_chunks()
    for width in np.unique(size):
        chosen = np.flatnonzero(size == width)
        letters = np.array(words.take(pa.array(chosen)).to_pylist(), dtype=f"S{width + 1}").view(np.uint8).reshape(-1, width + 1)
        with np.errstate(over="ignore"):
            values = mix(letters.astype(np.uint64) + np.uint64(256))
            place, begin = np.arange(width + 1), at[chosen, None] - 1
            # From the left by places from the start, from the right by places from the end.
            back = np.where(own[chosen, None], width - 1, width) - place
            powers = constants(width + 2, seed=17)
            heads = (values * powers[place] * (place < begin)).sum(axis=1)
            tails = (values * powers[back] * ((place >= begin + gram_size[chosen, None]) & (back >= 0))).sum(axis=1)
        for side in (heads, tails):
            order = np.lexsort((~own[chosen], side, name[chosen]))
            sorted_name, sorted_side = name[chosen][order], side[order]
            new = np.flatnonzero(np.append(True, (sorted_name[1:] != sorted_name[:-1]) | (sorted_side[1:] != sorted_side[:-1])))
            ends = np.repeat(np.append(new[1:], len(order)), np.diff(np.append(new, len(order))))
            partners = (ends - np.arange(len(order)) - 1) * own[chosen][order]
            total = np.append(0, np.cumsum(partners))
            for low in range(0, int(total[-1]), PAIRS):
                pair = np.arange(low, min(low + PAIRS, int(total[-1])))
                left = np.searchsorted(total, pair, side="right") - 1
                right = left + 1 + pair - total[left]
                left, right = order[left], order[right]
                near = one_edit_apart(letters[left], letters[right], ~own[chosen[right]])
                a.append(chosen[left[near]])
                b.append(chosen[right[near]])
    first, second = (np.concatenate([*x, *y, np.zeros(0, dtype=np.int64)]) for x, y in ((a, b), (b, a)))
    texts = pa.array([word.decode("latin-1") for word in words.to_pylist()], pa.string())
    return pa.table({"word": texts.take(pa.array(first)), "near": texts.take(pa.array(second)), "near_n": rows["n"].take(pa.array(second))})


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each row of ``word`` and ``n`` (its count): ``form``, the near word with the
    largest count if that is ``times`` its own or more, ``root``, where following forms ends
    (the word itself without a form), ``n_near``, the number of near words, and ``form_n``.

    Near words differ by one letter inserted, deleted or replaced. Of equal counts the
    smallest word wins. Words are distinct, of ``LEAST_LETTERS`` or more letters up to
    U+00FF; rows with nulls are left out. An empty table gives no rows."""
    spark = words.sparkSession

    def stored(df: DataFrame, what: str) -> DataFrame:
        path = scratch_path(spark, what)
        df.write.parquet(path)
        return spark.read.parquet(path)

    words = stored(words.where("word IS NOT NULL AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    counts = words.select("word").mapInArrow(count_grams, "gram long, count long").where("gram > 0")
    counts = stored(counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams")
    limit = (counts.agg(F.sum("count")).first()[0] or 0) // FREQUENT
    # Of longer grams only those with a frequent beginning; of both there is a bounded number.
    begins = counts.where(F.col("count") > limit).select(F.col("gram").alias("begin"))
    kept = counts.join(begins, F.shiftright("gram", 8) == F.col("begin"), "left")
    kept = kept.where((F.col("gram") < 1 << 8 * SHORTEST) | F.col("begin").isNotNull()).orderBy("gram").toArrow()
    grams = Grams(kept["gram"].to_numpy(), kept["count"].to_numpy(), limit)

    calls = words.count() * 3 * LONGEST // CALL_ROWS + 1
    met = words.mapInArrow(
        partial(look_ups, grams=grams, calls=calls),
        "call long, list long, size long, own boolean, at long, gram_size long, word binary, n long",
    )
    near = met.groupBy("call").applyInArrow(near_words, "word string, near string, near_n long").distinct()
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = F.col("best.near_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, F.col("best.near_n")).alias("form_n")
    )
    found = stored(found, "forms")

    # Each round doubles the steps that are followed. Counts rise from form to form, so
    # chains are short.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = stored(steps.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with ``LEAST_LETTERS`` letters and ``LEAST_COUNT``
    occurrences in all texts. Only A to Z are lower-cased. Null texts have no words."""
    counts = documents.select(F.col(text).alias("text")).mapInArrow(count_words, "word string, n long")
    return counts.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
