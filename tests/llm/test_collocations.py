"""Phrases of each language against SQL that counts them one by one, and by hand where numbers are large."""

import os

import duckdb
from pyspark.sql import functions as F

from lapak.llm.collocations import COLLOCATIONS_SQL, mine_collocations


def both(spark, docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = con.execute(COLLOCATIONS_SQL).fetchall()
    return sorted(map(tuple, mine_collocations(docs).collect())), sorted(want)


def test_equal_to_sql_on_stored_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text", "lang")
    got, want = both(spark, docs)
    assert got == want and len(got) > 100


def test_odd_texts(spark):
    rows = [("New York, new york! NEW YORK;", "en")] * 6 + [("a b c a b c\ta  b c\x0bend a b", None)] * 5
    rows += [("x x x x x x x x x x x x x x", "und"), (None, "en"), ("", None), (" ,;. ", "fr"), ("Ärger im Ärger", "de"), ("été " * 5000, "fr")]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, n int").repartition(3)
    got, want = both(spark, docs)
    assert got == want
    assert ("en", 1, "new york", 18, 18, 18, 36, 1_000_000) in got
    assert mine_collocations(docs.limit(0)).count() == 0


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    """The products pass 64 bits here; the counts are put in place of counted ones."""
    from lapak.llm import collocations

    big = 3_000_000_019
    rows = [("en", "a", 1, 3 * big, None), ("en", "b", 1, 7 * big + 1, None), ("en", "a b", 2, 2 * big, 0)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, size int, a long, longer long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: counts)
    (row,) = mine_collocations(spark.range(1).select(F.lit("").alias("text"))).collect()
    assert row.score == 1_000_000 * (2 * big) ** 2 // (3 * big * (7 * big + 1))
