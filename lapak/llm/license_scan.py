"""Finding license notices in texts, also misspelt ones.

Texts are compared as words: ASCII letters in lower case, and anything that is
neither an ASCII digit or letter nor beyond ASCII parts words.  A notice that may
have ``k`` errors is cut into ``k + 1`` seeds.  By the pigeonhole principle, one
of them stands unchanged in every place with no more errors.  So a plain search
for the seeds finds all candidates, and only around those the fuzzy matching of
the regex library runs, which counts the errors and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Notice:
    """A phrase in normal form, the license it tells of, and how many letters may be wrong."""

    phrase: str
    label: str
    errors: int = 0

    @cached_property
    def text(self) -> bytes:
        return self.phrase.encode()

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """Offset and text of each seed."""
        size, parts = len(self.text), self.errors + 1
        cuts = [size * i // parts for i in range(parts + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def fuzzy(self) -> regex.Pattern:
        return regex.compile(rb"\b(?:%s){e<=%d}\b" % (regex.escape(self.text), self.errors), regex.BESTMATCH)


#: Short notices by which texts name their license.
NOTICES = (
    Notice("under the mit license", "mit", 2),
    Notice("apache license version 2", "apache-2", 3),
    Notice("cc by nc", "cc-by-nc"),
    Notice("permission is hereby granted free of charge to any person", "mit", 5),
    Notice("gnu general public license", "gpl", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 4),
    Notice("creative commons attribution sharealike", "cc-by-sa", 4),
)

_APART = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Place:
    """Where a notice stands: words from ``start`` to ``stop``, and how many letters are wrong."""

    start: int
    stop: int
    notice: Notice
    errors: int


def find_notices(text: str | None, notices: Sequence[Notice] = NOTICES) -> tuple[int, list[Place]]:
    """The number of words in a text, and all places of the notices."""
    words = (text or "").encode().translate(_APART).split()
    line = b" %s " % b" ".join(words)
    found: dict[tuple[Notice, int], Place] = {}
    for notice in notices:
        size = len(notice.text)
        for offset, seed in notice.seeds:
            at = line.find(seed)
            while at >= 0:
                begin = at - offset
                if begin > 0 and line[begin - 1 : begin + size + 1] == b" %s " % notice.text:
                    span, errors = (begin, begin + size), 0
                elif notice.errors:
                    low = max(0, begin - notice.errors - 1)
                    match = notice.fuzzy.search(line, low, begin + size + notice.errors + 1)
                    span, errors = (match.span(), sum(match.fuzzy_counts)) if match else (None, 0)
                else:
                    span = None
                if span:
                    start = line.count(b" ", 0, span[0] + (line[span[0]] == 32)) - 1
                    stop = line.count(b" ", 0, span[1])
                    old = found.get((notice, start))
                    if old is None or errors < old.errors:
                        found[notice, start] = Place(start, stop, notice, errors)
                at = line.find(seed, at + 1)
    return len(words), sorted(found.values(), key=lambda p: (p.start, p.stop, p.notice.phrase))


def scan_licenses(docs: DataFrame, exact: Sequence[str] = tuple(n.phrase for n in NOTICES[:3])) -> DataFrame:
    """License notices in each text of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    tell of the places where the ``exact`` phrases stand without an error (their
    number, smallest and largest start; null if none).  ``labels`` are those of
    all places, ``score`` the share of right letters in the best one (0 if none),
    ``places`` their spans in words with label and errors.  A null text is empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n_words, places = find_notices(text.as_py())
                base = [p for p in places if not p.errors and p.notice.phrase in exact]
                rows.append(
                    {
                        "doc_id": doc,
                        "n_words": n_words,
                        "n_base": len(base),
                        "first_word": base[0].start if base else None,
                        "last_word": base[-1].start if base else None,
                        "base_labels": ",".join(sorted({p.notice.label for p in base})),
                        "labels": ",".join(sorted({p.notice.label for p in places})),
                        "score": max((1 - p.errors / len(p.notice.text) for p in places), default=0.0),
                        "places": [{"start": p.start, "stop": p.stop, "label": p.notice.label, "errors": p.errors} for p in places],
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_SCAN)

    place = "array<struct<start: bigint, stop: bigint, label: string, errors: int>>"
    schema = f"doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, places {place}"
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(scan, schema)


_PLACE = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("errors", pa.int32())])
_SCAN = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("places", pa.list_(_PLACE))]
)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its license notices, exact and misspelt."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet")).drop("places")
