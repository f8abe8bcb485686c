"""Notices against a plain word-by-word search, and misspelt ones against what was put in."""

import random
import re

from lapak.llm.license_scan import NOTICES, find_notices, scan_licenses

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for p, label in BASE.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_places_equal_a_plain_search(spark):
    r = random.Random(2)
    parts = "under the MIT license Apache License, Version 2 2.0 CC BY-NC é cc_by nc x ß— licensé".split()
    texts = [" ".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(300)]
    texts += [None, "", "CC BY-NC", "xcc by nc", "cc by ncs", "Under the MIT-License", "cc by nc cc by nc by nc"]
    texts += ["Licensed under the Apache License, Version 2.0.", "under the mit license " * 300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "x")], "doc_id long, text string, labels string")
    out = scan_licenses(docs).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain("cc by nc" if r.doc_id is None else texts[r.doc_id])
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licenses(docs.limit(0)).count() == 0


def test_misspelt_notices():
    r = random.Random(4)
    for notice in NOTICES:
        for _ in range(30):
            letters = list(notice.phrase)
            for _ in range(notice.errors):
                i = r.randrange(1, len(letters) - 1)
                letters[i] = r.choice(["", "q", letters[i] + "z"]) if letters[i] != " " else " "
            _, places = find_notices("some words before " + "".join(letters) + " and after")
            assert notice.label in {p.notice.label for p in places}, "".join(letters)
    assert find_notices("that is under the hood, a mitigated licence to print version 2")[1] == []
