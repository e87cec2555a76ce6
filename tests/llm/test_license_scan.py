import re

import pytest

from clickcredit.llm.license_scan import BASE_PHRASES, compile_template, scan_licenses
from clickcredit.sources.tables import read_table


def plain_scan(text):
    """Words and license names of one text, by plain loops."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for label, phrase in BASE_PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def check_scan(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = scan_licenses(documents).collect()
    assert len(found) == documents.count()
    for r in found:
        assert tuple(r)[1:6] == plain_scan(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_scan_matches_plain_loops(spark, data_root):
    check_scan(read_table(spark, f"{data_root}/sf0.01", "documents"))
    check_scan(read_table(spark, f"{data_root}/odd", "documents").dropDuplicates(["doc_id"]))


def test_odd_texts(spark):
    texts = ["MIT License", "cc-by cc by CC BY", "GNU General\nPublic--License. gnu general public", "cc", "by", None, "", "émit license mit license9", "cc by " * 9000]
    check_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.mark.parametrize(
    "words, length",
    [("a b c", 3), ("a x b c", 4), ("a x y b c", 5), ("a x y z b c", 0), ("a b d", 0), ("a b q c", 4), ("a b q q c", 0)],
)
def test_template_regions(words, length):
    automaton = compile_template("t", "a <<any 0-2>> b <<optional>> q <<end>> c")
    assert automaton.match(w.encode() for w in words.split()) == length


def test_notice_with_changed_wording_is_refused(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    rows = scan_licenses(spark.createDataFrame([(1, notice), (2, notice.replace("binary", "object"))], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["bsd-notice", ""]
    assert rows[0]["score"] == 1.0
