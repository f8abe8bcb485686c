"""Aligning the tokens that two tokenizers cut the same texts into.

Both token lists of a text cover the same bytes.  Where tokens of both end at one
byte, the text falls into groups that can be compared, and each token of one side
is linked to those of the other side whose bytes it shares.  How many documents hold
a link says how well two vocabularies' entries match.

The work runs on whole Arrow columns: token lists are flattened, ends are cumulative
sums of token lengths, and a hash join on these ends finds the common ones.  Tasks
count links with ``Table.group_by``, and Spark adds the counts.  Of the counts, the
``COMMON_LINKS`` highest go to all tasks; the documents' other links go to the
counts in a join, so no link is left out, and none in it is frequent.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm.rows import ROW, numbered
from lapak.llm.textvec import blocks
from lapak.session import fresh_dir

COMMON_LINKS = 1 << 18
"""Link counts that every task gets: at most 4 MB."""
BLOCK_BYTES = 1 << 20

#: How byte-level vocabularies split a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Vocabulary:
    """What the entries of a tokenizer stand for, and their ids as text for the digests."""

    entries: list[bytes]
    inner: str
    last: str

    @cached_property
    def texts(self) -> pa.Array:
        return pa.array(self.entries, pa.binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(entry) for entry in self.entries])

    @cached_property
    def names(self) -> pa.Array:
        """Each id with the sign that follows it inside a group, then each with the sign after the group's last."""
        return pa.array([f"{i}{sign}" for sign in (self.inner, self.last) for i in range(len(self.entries))])


@cache
def byte_level(path: str):
    """The encoder of a byte-level BPE file and its vocabulary; special tokens in texts count as plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable bytes stand for themselves, the others for letters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merged = {"".join(m if isinstance(m, list) else m.split(" ")): 256 + i for i, m in enumerate(model["merges"])}
    if any(model["vocab"][entry] != rank for entry, rank in merged.items()):
        raise ValueError(f"ids of {path} don't follow its merges")
    entries = {i: bytes(letters[c] for c in entry) for entry, i in model["vocab"].items() if entry in merged or entry in letters}
    encoder = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks={b: i for i, b in entries.items()}, special_tokens={})
    return encoder, Vocabulary([entries.get(i, b"") for i in range(max(entries) + 1)], ",", "|")


@cache
def piece_level(path: str):
    """The encoder of a sentencepiece file and its vocabulary."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [encoder.id_to_piece(i) for i in range(len(encoder))]
    entries = [bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return encoder, Vocabulary(entries, ",", ";")


def _whole(ids: list[np.ndarray], vocabulary: Vocabulary, texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens' bytes give back."""
    joined = vocabulary.texts.take(pa.array(np.concatenate(ids)))
    _, where, what = joined.buffers()
    ends = np.frombuffer(where, np.int32)[np.cumsum([0, *map(len, ids)])]
    data = memoryview(what).cast("B") if what is not None else memoryview(b"")
    return np.array([data[a:b] == text for a, b, text in zip(ends, ends[1:], texts)], bool)


def _listed(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids), pa.int64()))


def align(texts: list[str], first: tuple, second: tuple) -> pa.Table:
    """Tokens, groups and links of each text; ``links`` are its distinct id pairs, ``times`` how often each occurs.

    A text whose tokens don't give back a space and the text has none of them.
    """
    sides = []
    spaced = [b" " + text.encode() if text else b"" for text in texts]
    (encoder, left), (pieces, right) = first, second
    a = [np.array(encoder.encode_ordinary(" " + text) if text else [], np.int64) for text in texts]
    b = [np.array(ids, np.int64) for ids in pieces.encode(texts, num_threads=1)]
    good = _whole(a, left, spaced) & _whole(b, right, spaced)
    none = np.zeros(0, np.int64)
    for ids, vocabulary, name in ((a, left, "a"), (b, right, "b")):
        tokens = _listed([x if ok else none for x, ok in zip(ids, good)])
        flat = tokens.flatten()
        # Texts stand one after the other, so an end tells the text as well as the place.
        ends = np.cumsum(vocabulary.lengths[flat.to_numpy()])
        sides.append((tokens, pa.table({"end": ends, name: flat, f"text_{name}": pc.list_parent_indices(tokens)})))
    (a_tokens, a_ends), (b_tokens, b_ends) = sides
    marks = a_ends.join(b_ends, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    in_a, in_b = (marks[name].is_valid().to_numpy() for name in "ab")
    common = in_a & in_b
    text = pc.coalesce(marks["text_a"], marks["text_b"]).to_numpy().astype(np.int64)
    # The token that covers the bytes before an end is the next one to end.
    covering = [pc.fill_null_backward(marks[name].combine_chunks()).to_numpy().astype(np.int64) for name in "ab"]
    links = pa.table({"text": text, "link": covering[0] << 32 | covering[1]}).group_by(["text", "link"], use_threads=False).aggregate([([], "count_all")])
    links = links.take(pc.sort_indices(links["text"]))
    cuts = pa.array(np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1)), pa.int32())
    return pa.table(
        {
            "n_a": pc.list_value_length(a_tokens).cast(pa.int64()),
            "n_b": pc.list_value_length(b_tokens).cast(pa.int64()),
            "n_groups": np.bincount(text[common], minlength=len(texts)),
            "n_links": np.bincount(text, minlength=len(texts)),
            "groups_sha256": _digests(marks, in_a, in_b, left, right, np.bincount(text, in_a.astype(int) + in_b, len(texts)).astype(np.int64)),
            "links": pa.ListArray.from_arrays(cuts, links["link"].combine_chunks()),
            "times": pa.ListArray.from_arrays(cuts, links["count_all"].combine_chunks().cast(pa.int32())),
        }
    )


def _digests(marks: pa.Table, in_a: np.ndarray, in_b: np.ndarray, left: Vocabulary, right: Vocabulary, tokens: np.ndarray) -> pa.Array:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2``; '' for texts without tokens."""
    common = in_a & in_b
    group = np.cumsum(common) - common
    a_done, b_done = (np.concatenate([[0], np.cumsum(side)[common]]) for side in (in_a, in_b))
    order = np.zeros(int(tokens.sum()), np.int64)
    # A group's second tokens follow all of its first ones.
    order[np.arange(in_a.sum()) + b_done[group[in_a]]] = marks["a"].drop_null().to_numpy() + common[in_a] * len(left.entries)
    order[np.arange(in_b.sum()) + a_done[group[in_b] + 1]] = marks["b"].drop_null().to_numpy() + common[in_b] * len(right.entries) + len(left.names)
    names = pa.concat_arrays([left.names, right.names]).take(pa.array(order))
    _, where, what = names.buffers()
    ends = np.frombuffer(where, np.int32)[np.concatenate([[0], np.cumsum(tokens)])] if len(order) else np.zeros(len(tokens) + 1, int)
    data = memoryview(what) if what is not None else memoryview(b"")
    # The last group has no sign after it.
    return pa.array([hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])], pa.string())


_ALIGNED = f"{ROW} bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>, times array<int>"


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``align`` for each row of ``docs``; the files are read where the tasks run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(block.first, len(block))
                texts = [text or "" for text in part["text"].to_pylist()]
                found = align(texts, byte_level(byte_path), piece_level(piece_path))
                columns = [part[ROW], part["doc_id"], *[c.combine_chunks() for c in found.columns]]
                yield from pa.table(columns, [ROW, "doc_id", *found.column_names]).to_batches()

    return docs.select(ROW, F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each ``link``, and whether it is its first token's most frequent (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.table([batch["links"].flatten()], ["link"]).group_by("link", use_threads=False).aggregate([([], "count_all")]))
            if sum(map(len, held)) > 1_000_000:
                yield from added(held).to_batches()
                held = []
        if held:
            yield from added(held).to_batches()

    def added(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("link", use_threads=False).aggregate([("count_all", "sum")]).rename_columns(["link", "n"])

    counts = aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n")).withColumn("token", F.shiftright("link", 32))
    return counts.join(counts.groupBy("token").agg(F.max("n").alias("most")), "token").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): how the tokens of two tokenizers match.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the places where both end, ``n_links``
    the pairs of tokens that share bytes.  ``n_best`` are links whose number of
    documents is the highest of their first token (ties included), ``count_sum`` adds
    these numbers over all links.  ``groups_sha256`` is a digest of the groups.  Null
    and empty texts, and those that a tokenizer doesn't give back, have zeros and ''.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "aligned")
    aligned_tokens(numbered(docs), byte_path, piece_path).write.parquet(f"{folder}/tokens")
    aligned = spark.read.parquet(f"{folder}/tokens")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    common = counts.orderBy(F.desc("n"), "link").limit(COMMON_LINKS).toArrow().sort_by("link").combine_chunks()
    links, n, best = (common[c].to_numpy() for c in ("link", "n", "best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pc.list_parent_indices(batch["links"]).to_numpy()
            link, times = batch["links"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.searchsorted(links, link)
            known = np.append(links, -1)[at] == link
            row, at, seen = row[known], at[known], times[known]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row, seen * best[at])
            np.add.at(sums[1], row, seen * n[at])
            yield pa.record_batch([batch[ROW], *map(pa.array, sums)], [ROW, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link = batch["links"].flatten()
            rare = np.append(links, -1)[np.searchsorted(links, link.to_numpy())] != link.to_numpy()
            row = batch[ROW].take(pc.list_parent_indices(batch["links"]))
            yield pa.record_batch([row, link, batch["times"].flatten()], [ROW, "link", "times"]).filter(pa.array(rare))

    sums = [F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")]
    held = aligned.select(ROW, "links", "times")
    rare = held.mapInArrow(others, f"{ROW} bigint, link bigint, times int").join(counts, "link")
    rare = rare.select(ROW, F.expr("if(best, times, 0)").cast("bigint").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    weights = held.mapInArrow(weigh, f"{ROW} bigint, n_best bigint, count_sum bigint").unionByName(rare).groupBy(ROW).agg(*sums)
    return aligned.drop("links", "times").join(weights, ROW).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the piece tokenizer in the folder TOKENIZER_DIR match on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
