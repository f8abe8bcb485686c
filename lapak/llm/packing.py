"""Packing token sequences of one length with few gaps: linear grouping, then best fit.

Documents are dealt into shards of bounded size, and each shard packs its own:

1. Pieces above a small size are sorted and parted into groups of equal number.
   Every length in a group is rounded up to its largest, which leaves few sizes.
2. For these sizes, configurations (how many pieces of each size share a
   sequence) are chosen one after another: the largest size left, with the
   fullest combination of the others, as often as the counts allow.
3. The actual pieces of a group take its places, and what they are shorter than
   their rounded size is free again.
4. Small pieces, longest first, go to the sequence where they leave least room.

A shard wastes less than a few sequences, however many shards there are.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = 1024
SHARD_DOCS = 50_000
CACHED_WORDS = 1_000_000

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")


class WordTokens:
    """Token ids of texts, word by word, for tokenizers that split at white space.

    ``ids(text)`` is what the tokenizer of ``path`` returns for the text,
    little-endian, four bytes each.  Words are kept, up to a fixed number, so
    each is tokenized once.  Where the file's own splitting rule is the known one,
    new words of plain letters are split here and only their parts go through
    the tokenizer's merges, many at a time.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_file(path)
        spec = json.loads(self._whole.to_str())
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self._parts = None
        if steps[0].get("pattern") == {"Regex": _SPLIT.pattern} and spec["model"].get("end_of_word_suffix"):
            suffix = spec["model"]["end_of_word_suffix"]
            self._last = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
            self._last[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
            spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, steps[-1]]}}
            self._parts = Tokenizer.from_str(json.dumps(spec))
        self._known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list(words)
        plain, other = {}, []
        for word in new:
            text = word.decode()
            if self._parts is not None and word.isalpha():
                plain[word] = (text.lower(),)
            elif self._parts is not None and b"<|" not in word and _PLAIN.fullmatch(text):
                plain[word] = _SPLIT.findall(text.lower())
            else:
                other.append(word)
        known = self._known
        parts = list({p for ps in plain.values() for p in ps if p.encode() not in known})
        for low in range(0, len(parts), 200):
            some = parts[low : low + 200]
            found = np.array(self._parts.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            data, ends = found.tobytes(), (4 * np.flatnonzero(self._last[found]) + 4).tolist()
            known |= {p.encode(): data[a:b] for p, a, b in zip(some, [0, *ends], ends)}
        known |= {w: b"".join([known[p.encode()] for p in ps]) for w, ps in plain.items()}
        found = self._whole.encode_batch([w.decode() for w in other], add_special_tokens=False)
        self._known |= {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(other, found)}

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        for low in range(0, len(texts), 200):
            split = [(t or "").encode().split() for t in texts[low : low + 200]]
            self.learn(set().union(*split))
            for words in split:
                yield b"".join(map(self._known.__getitem__, words))


_tokens: dict[str, WordTokens] = {}


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``: each document's ids and an end, cut only where longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokens:
            _tokens[tokenizer] = WordTokens(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = []
            for doc, data in zip(ids, _tokens[tokenizer].ids(batch["text"].to_pylist())):
                data += end
                for start in range(0, len(data), 4 * capacity):
                    piece = data[start : start + 4 * capacity]
                    rows.append((doc, start // (4 * capacity), start // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fullest(sizes: list[int], left: dict[int, int], room: int) -> dict[int, int]:
    """How many of each size, within ``left``, fill ``room`` best.  Bit k of a number stands for the sum k."""
    reach, steps, limit = 1, [], (1 << room + 1) - 1
    for size in sizes:
        steps.append(reach)
        for _ in range(min(left[size], room // size)):
            more = (reach | reach << size) & limit
            if more == reach:
                break
            reach = more
    total, used = reach.bit_length() - 1, {}
    for size, before in zip(reversed(sizes), reversed(steps)):
        while not before >> total & 1:
            total -= size
            used[size] = used.get(size, 0) + 1
    return used


def configurations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Configurations (number of pieces by size) and how often each is used, until ``counts`` is used up."""
    left = dict(counts)
    while left:
        largest = max(left)
        left[largest] -= 1
        fit = sorted((s for s, n in left.items() if n and s <= capacity - largest), reverse=True)
        chosen = _fullest(fit, left, capacity - largest)
        left[largest] += 1
        chosen[largest] = chosen.get(largest, 0) + 1
        times = min(left[s] // n for s, n in chosen.items())
        for size, n in chosen.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        yield chosen, times


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) of each piece and its offset there.  ``lengths`` are from 1 to ``capacity``."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    small = lengths[order] <= capacity // 4
    large, small = order[~small], order[small]
    used: list[int] = []

    waiting: dict[int, list[int]] = defaultdict(list)
    for group in np.array_split(large, min(GROUPS, len(large))) if len(large) else ():
        waiting[int(lengths[group[0]])] += group.tolist()
    for chosen, times in configurations({size: len(group) for size, group in waiting.items()}, capacity):
        for _ in range(times):
            filled = 0
            for size, n in chosen.items():
                for _ in range(n):
                    piece = waiting[size].pop()
                    where[piece], offset[piece] = len(used), filled
                    filled += int(lengths[piece])
            used.append(filled)

    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for sequence, filled in enumerate(used):
        by_room[capacity - filled].append(sequence)
        rooms |= 1 << capacity - filled
    for piece in small.tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(used)
            used.append(0)
        where[piece], offset[piece] = sequence, used[sequence]
        used[sequence] += length
        by_room[room - length].append(sequence)
        rooms |= 1 << room - length
    return where, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Places for all documents in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers file that all executors see.  A
    document is its ids and ``end_id``; a null text is empty.  Only longer ones
    are cut.  Returns for each piece ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Repeated rows
    are packed as often as they come.
    """
    shards = docs.select(F.lit(1)).count() // SHARD_DOCS + 1
    pieces = cut_pieces(docs, tokenizer, capacity, end_id)
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("bigint"))

    def place(table: pa.Table) -> pa.Table:
        where, offset = pack(table["length"].to_numpy(), capacity)
        sequence = where * shards + table["shard"].to_numpy()
        return table.drop_columns("shard").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return pieces.groupBy("shard").applyInArrow(place, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens.  The tokenizer is found by TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
