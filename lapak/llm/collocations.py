"""Mining phrases whose words stand together more often than their parts would.

Counting uses stripes: each word keys a counter of what follows it, the next word
and the one after.  Tasks fill stripes from whole texts and Spark brings those of one
word together, where they are added element by element.  The merged stripe of a word
holds the counts of all phrases that begin with it: of the word itself (the stripe's
total), of its pairs (the total over what comes after), of its triples, and for each
pair its most frequent extension.

The stripes of the most common words are dealt out in slots by the next word, so no
task has to hold all that follows them.  A sample of texts tells which words these are;
it bears on the sharing of work only, never on counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapak.llm.rows import whole_groups
from lapak.llm.textvec import Block, blocks
from lapak.session import checkpoint_root

WORDS_AT_ONCE = 800_000
"""Words whose stripes a task gathers before it passes them on."""
SLOTS = 64
SAMPLED_TEXTS = 2_000
"""Texts among which common words are looked up, at most (about)."""
COMMON_SHARE = 0.001
"""A word with a larger share of all words is common, so there are 1,000 at most."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_INK, _SPACE, _BREAK = range(3)
_KIND = np.zeros(256, np.int8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


def piece_words(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, the piece each stands in (rising numbers) and the text.

    Spaces and tabs part words; punctuation, line ends and the end of a text part pieces.
    """
    kind = _KIND[block.data]
    ink = kind == _INK
    first = np.zeros(len(ink) + 1, bool)
    first[block.offsets] = True
    starts = np.flatnonzero(ink & (first[:-1] | ~np.concatenate([[False], ink[:-1]])))
    places = np.concatenate([[0], np.cumsum(ink)])
    offsets = np.append(places[starts], places[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[ink])])
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    return words, np.cumsum(kind == _BREAK)[starts] + text, text


def common_words(texts: DataFrame) -> list[str]:
    """The most common words in a sample of ``texts`` (``text``)."""
    n = texts.count()
    sample = texts.sample(min(1.0, SAMPLED_TEXTS / n), seed=17) if n > SAMPLED_TEXTS else texts
    words = sample.select(F.explode(F.split(F.translate("text", _UPPER, _LOWER), r"[\s.,;:!?]+")).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    least = COMMON_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    return [row.word for row in counts.where(F.col("n") > least).collect()]


def stripes(words: pa.Array, pieces: np.ndarray, langs: pa.Array, common: list[str]) -> pa.Table:
    """One row for each language, word and slot: what follows the word (lines of ``next``), and how often (``n``).

    A line has the next word, a space and the word after; a word beyond the piece's
    end is empty.  Only ``common`` words have more than one slot.
    """
    coded = words.dictionary_encode()
    here = coded.indices.to_numpy().astype(np.int64)
    follows = np.full((2, len(here)), -1)
    for i, after in enumerate(follows, 1):
        after[:-i] = np.where(pieces[i:] == pieces[:-i], here[i:], -1)
    lang = langs.dictionary_encode()
    keys = pa.table([lang.indices, here, *follows], ["lang", "word", "second", "third"])
    seen = keys.group_by(keys.column_names, use_threads=False).aggregate([([], "count_all")])
    lang_at, word_at, second, third = (seen[c].to_numpy() for c in keys.column_names)
    slots = np.append(pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) % SLOTS, 0).astype(np.int64)
    dealt = pc.is_in(coded.dictionary, pa.array(common, pa.string())).to_numpy(zero_copy_only=False)
    slot = slots[second] * dealt[word_at]
    key = (lang_at * len(coded.dictionary) + word_at) * SLOTS + slot
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))

    # The empty word stands last, where -1 finds it.
    names = pa.concat_arrays([coded.dictionary, pa.array([""])])
    following = pc.binary_join_element_wise(*[names.take(pa.array(at[order] % len(names))) for at in (second, third)], " ")
    ends = pa.array(np.append(starts, len(key)), pa.int32())
    counts = seen["count_all"].combine_chunks().take(pa.array(order)).cast(pa.int32())
    first = order[starts]
    return pa.table(
        [
            lang.dictionary.take(pa.array(lang_at[first])),
            coded.dictionary.take(pa.array(word_at[first])),
            pa.array(slot[first], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(ends, following), "\n"),
            pa.ListArray.from_arrays(ends, counts),
        ],
        ["lang", "word", "slot", "next", "n"],
    )


def gathered(batches: Iterator[pa.RecordBatch], common: list[str]) -> Iterator[pa.RecordBatch]:
    """The stripes of all texts, each time of about ``WORDS_AT_ONCE`` words."""
    held: list[tuple[pa.Array, np.ndarray, pa.Array]] = []
    size = last = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        words, pieces, langs = zip(*held)
        yield from stripes(pa.concat_arrays(words), np.concatenate(pieces), pa.concat_arrays(langs), common).to_batches(20_000)

    for batch in batches:
        for block in blocks(batch["text"]):
            words, pieces, text = piece_words(block.lower())
            if len(words):
                held.append((words, pieces + last, batch["lang"].take(pa.array(text + block.first))))
                size, last = size + len(words), last + int(pieces[-1]) + 1
            if size >= WORDS_AT_ONCE:
                yield from passed_on()
                held, size = [], 0
    if held:
        yield from passed_on()


def merged(table: pa.Table, least: int) -> pa.Table:
    """Add up stripes; whole slots of a word give its phrases of 1 to 3 words.

    ``a`` counts a phrase and ``longer`` a pair's most frequent extension by one word.
    Phrases of two words or more are kept from a count of ``least`` on, extensions too;
    the counts of single words are those of a slot.
    """
    at = pc.list_parent_indices(table["n"].combine_chunks())
    following = pc.list_flatten(pc.split_pattern(table["next"], "\n"))
    flat = pa.table([table["lang"].take(at), table["word"].take(at), following, pc.list_flatten(table["n"])], ["lang", "word", "next", "a"])

    def added(rows: pa.Table, keys: list[str], *more: tuple[str, str]) -> pa.Table:
        return rows.group_by(keys, use_threads=False).aggregate([("a", "sum"), *more]).rename_columns([*keys, "a", *(name for name, _ in more)])

    triples = added(flat, ["lang", "word", "next"])
    frequent = pc.and_(pc.invert(pc.ends_with(triples["next"], " ")), pc.greater_equal(triples["a"], least))
    second = pc.list_element(pc.split_pattern(triples["next"], " ", max_splits=1), 0)
    triples = triples.append_column("second", second).append_column("longer", pc.if_else(frequent, triples["a"], 0))
    pairs = added(triples, ["lang", "word", "second"], ("longer", "max"))
    words = added(pairs, ["lang", "word"])
    triples = triples.filter(frequent)
    pairs = pairs.filter(pc.and_(pc.not_equal(pairs["second"], ""), pc.greater_equal(pairs["a"], least)))

    def phrases(rows: pa.Table, size: int, *parts: str) -> pa.Table:
        phrase = pc.binary_join_element_wise(*[rows[p] for p in parts], " ")
        longer = rows["longer"] if size == 2 else pa.nulls(len(rows), pa.int64())
        return pa.table([rows["lang"], phrase, pa.array(np.full(len(rows), size, np.int32)), rows["a"], longer], ["lang", "phrase", "size", "a", "longer"])

    return pa.concat_tables([phrases(words, 1, "word"), phrases(pairs, 2, "word", "second"), phrases(triples, 3, "word", "next")])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words, ``a`` (its count) and ``longer``, from all texts of ``docs``.

    All single words are there, phrases of 2 and 3 words if they occur ``least`` times.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "stripe", 4_000):
            yield from merged(table, least).to_batches()

    checkpoint_root(docs.sparkSession)
    common = common_words(docs.select("text"))
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = (
        texts.mapInArrow(lambda batches: gathered(batches, common), "lang string, word string, slot int, next string, n array<int>")
        .repartition("lang", "word", "slot")
        .sortWithinPartitions("lang", "word", "slot")
        .withColumn("stripe", F.concat_ws(" ", "word", "slot"))
        .mapInArrow(merge, "lang string, phrase string, size int, a bigint, longer bigint")
        .checkpoint()
    )
    words = counts.where("size = 1").groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"), F.max("longer").alias("longer"))
    return words.unionByName(counts.where("size > 1"))


def mine_collocations(docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold together.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``).  A phrase of 2 or
    3 words that occurs ``a >= least`` times is cut in two parts that occur ``l`` and
    ``r`` times; its score is a million times a * a / (l * r), rounded down, at its
    weakest cut.  A phrase is left out if a longer one around it has ``percent`` of its
    count.  Ties go to the more frequent phrase, then to the first in byte order.
    ``n`` counts the language's words.  Texts without words give no rows.
    """
    counts = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    known = counts.where(F.col("a") >= least).select("lang", "phrase", "a")
    found = counts.where("size > 1").withColumn("words", words)
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang",
        "phrase",
        F.col("a").cast("decimal(19,0)").alias("a"),
        "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, 3), " ").alias("right"),
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    score = F.expr("(1000000 * (a * a)) div (cast(l as decimal(19,0)) * r)").alias("score")
    weakest = cuts.select("lang", "phrase", score, "k", "l", "r").groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # What extends a pair to the right is in its stripe; here is what extends it to the left.
    before = found.where("size = 3").groupBy("lang", F.array_join(F.slice("words", 2, 2), " ").alias("phrase")).agg(F.max("a").alias("before"))
    longer = F.greatest(F.col("longer"), F.col("before"))
    kept = found.join(before, ["lang", "phrase"], "left").where(F.coalesce(100 * longer < percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    ranked = kept.join(weakest, ["lang", "phrase"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that hold together most firmly."""
    return mine_collocations(spark.read.parquet(f"{root}/documents.parquet"))


#: The same phrases counted one by one, for DuckDB.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), listed AS (
  SELECT lang, row_number() OVER () AS piece, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS words FROM pieces
), places AS (
  SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM listed
), followed AS (
  SELECT lang, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third FROM places WINDOW w AS (PARTITION BY piece ORDER BY i)
), grams AS MATERIALIZED (
  SELECT lang, word AS phrase, 1 AS size, count(*) AS f FROM followed GROUP BY ALL
  UNION ALL SELECT lang, word || ' ' || second, 2, count(*) FROM followed WHERE second IS NOT NULL GROUP BY ALL
  UNION ALL SELECT lang, word || ' ' || second || ' ' || third, 3, count(*) FROM followed WHERE third IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT lang, sum(f)::BIGINT AS n FROM grams WHERE size = 1 GROUP BY lang
), candidates AS MATERIALIZED (
  SELECT lang, phrase, size, f, string_split(phrase, ' ') AS words FROM grams WHERE size > 1 AND f >= 10
), cuts AS (
  SELECT lang, phrase, f, 1 AS k, words[1] AS x, array_to_string(words[2:], ' ') AS y FROM candidates
  UNION ALL SELECT lang, phrase, f, 2, array_to_string(words[1:2], ' '), words[3] FROM candidates WHERE size = 3
), scored AS (
  SELECT c.lang, c.phrase, c.f AS a, k, l.f AS l, r.f AS r, (1000000::HUGEINT * c.f * c.f) // (l.f::HUGEINT * r.f) AS score
  FROM cuts c JOIN grams l ON l.lang = c.lang AND l.phrase = c.x JOIN grams r ON r.lang = c.lang AND r.phrase = c.y
), weakest AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inside AS (
  SELECT lang, phrase, max(f) AS f
  FROM (SELECT lang, array_to_string(words[1:2], ' ') AS phrase, f FROM candidates WHERE size = 3
        UNION ALL SELECT lang, array_to_string(words[2:3], ' '), f FROM candidates WHERE size = 3)
  GROUP BY ALL
), kept AS (
  SELECT w.* FROM weakest w LEFT JOIN inside i USING (lang, phrase) WHERE coalesce(100 * i.f < 50 * w.a, true)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
