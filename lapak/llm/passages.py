"""Finding every passage of a corpus that has already stood earlier in it.

A *window* is a fixed number of consecutive symbols (words or bytes) of one
text.  A window repeats if an equal one starts earlier: in an earlier row, or
further up in the same text.  Comparing all windows of a large corpus would
move many times the corpus, so the search narrows down in steps:

1. Neighbouring windows share an *anchor*, their least gram code, and travel as
   one run.  Equal windows have equal anchors, so only runs with one anchor
   need to meet.  Equal runs are settled without their text: all but the first
   repeat.
2. Runs that share an anchor but differ, such as those at the rim of a copied
   passage, are cut from their texts and handed to a *matcher*, which compares
   the symbols themselves.
3. All repeated ranges meet their texts again.

Anchors that a notable share of the texts hold are found on a sample of texts
first.  Their windows travel one by one, keyed by their own content, so that a
line which stands in a third of all texts doesn't gather them in one task.
Equal runs within a block of texts are merged before the shuffle.  The sample
only decides how rows are dealt out, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.rows import ROW, whole_groups
from lapak.llm.textvec import Block, anchor_runs, blocks, mix, span_codes

SAMPLED_TEXTS = 20_000
COMMON_SHARE = 0.004
"""An anchor in this share of the sampled texts is common; so there are at most 250 times as many as a text has."""

Matcher = Callable[[list[bytes], np.ndarray], list[tuple[int, int, int]]]
"""Takes passages in the order of their places, and the number of windows in each.

Returns (passage, first window, number of windows) for each run of windows that
an earlier passage, or an earlier part of the same one, holds too.
"""


@dataclass(frozen=True)
class Unit:
    """What a window is made of: how many symbols, which gram anchors it, and how to read them."""

    window: int
    gram: int
    words: bool

    def symbols(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        return block.word_codes() if self.words else (block.byte_codes(), block.offsets)


_RUN = pa.schema([("key", pa.int64()), ("seg", pa.int64()), (ROW, pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("settled", pa.bool_())])
_CUT = pa.schema([("key", pa.int64()), (ROW, pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("passage", pa.binary())])
_RANGE = pa.schema([(ROW, pa.int64()), ("start", pa.int64()), ("n", pa.int32())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def common_anchors(texts: DataFrame, unit: Unit) -> np.ndarray:
    """Anchor codes that stand in a notable share of the texts, from a sample of them."""
    total = texts.count()
    share = min(1.0, SAMPLED_TEXTS / max(1, total))
    sample = texts.select("text") if share == 1 else texts.select("text").sample(share, seed=7)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                text, _, _, key = anchor_runs(*unit.symbols(block), unit.window, unit.gram)
                pairs = np.unique(np.column_stack([key, text.astype(np.uint64)]), axis=0)
                codes, n = np.unique(pairs[:, 0], return_counts=True)
                often = n >= max(2, COMMON_SHARE / 4 * len(block))
                yield pa.record_batch({"key": codes[often].view(np.int64), "n": n[often]})

    found = sample.mapInArrow(anchors, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    least = max(8.0, COMMON_SHARE * share * total)
    return np.sort(np.array([r.key for r in found.where(F.col("n") >= least).collect()], np.int64).view(np.uint64))


def _joined(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of one row as one range each."""
    order = np.lexsort((start, row))
    row, start, stop = row[order], start[order], (start + n)[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    return row[first], start[first], stop[last] - start[first]


def _runs(unit: Unit, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[ROW].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                symbols, offsets = unit.symbols(block)
                text, start, n, key = anchor_runs(symbols, offsets, unit.window, unit.gram)
                if not len(text):
                    continue
                if len(common):
                    each = np.where(np.isin(key, common), n, 1)
                    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    single = np.repeat(each > 1, each)
                    single |= np.repeat(np.isin(key, common), each)
                    text, start, n, key = (np.repeat(x, each) for x in (text, start, n, key))
                    start = start + np.where(single, nth, 0)
                    n = np.where(single, 1, n)
                at = offsets[text] + start
                seg = span_codes(symbols, at, at + n + unit.window - 1)
                if len(common):
                    key = np.where(single, seg, key)
                row = ids[block.first + text]
                order = np.lexsort((start, row, seg))
                again = np.zeros(len(order), bool)
                again[order[1:]] = seg[order[1:]] == seg[order[:-1]]
                done = _joined(row[again], start[again], n[again])
                spread = mix(done[0].astype(np.uint64) * np.uint64(31) + done[1].astype(np.uint64))
                kept = ~again
                yield pa.record_batch(
                    [
                        np.concatenate([key[kept], spread]).view(np.int64),
                        np.concatenate([seg[kept], spread]).view(np.int64),
                        np.concatenate([row[kept], done[0]]),
                        np.concatenate([start[kept], done[1]]),
                        np.concatenate([n[kept], done[2]]).astype(np.int32),
                        np.arange(kept.sum() + len(spread)) >= kept.sum(),
                    ],
                    schema=_RUN,
                )

    return run


def _cut(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand on settled ranges; cut the text of the others, which still have to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                out: list[tuple] = []
                for row, text, todo in zip(*(batch[c].slice(low, 500).to_pylist() for c in (ROW, "text", "todo"))):
                    data = text.encode()
                    symbols = data.split() if unit.words and any(x["open"] for x in todo) else data
                    for x in todo:
                        passage = None
                        if x["open"]:
                            passage = symbols[x["start"] : x["start"] + x["n"] + unit.window - 1]
                            passage = b" ".join(passage) if unit.words else passage
                        out.append((x["key"], row, x["start"], x["n"], passage))
                yield pa.record_batch([list(c) for c in zip(*out)], schema=_CUT)

    return run


def _match(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 4_000):
            row, start, n = (table[c].to_numpy() for c in (ROW, "start", "n"))
            closed = table["passage"].is_null().to_numpy()
            yield pa.record_batch([row[closed], start[closed], n[closed]], schema=_RANGE)
            open_ = np.flatnonzero(~closed)
            if len(open_):
                open_ = open_[np.lexsort((start[open_], row[open_]))]
                found = matcher(table["passage"].take(open_).to_pylist(), n[open_])
                if len(found):
                    which, first, many = np.array(found, np.int64).reshape(-1, 3).T
                    which = open_[which]
                    yield pa.record_batch([row[which], start[which] + first, many.astype(np.int32)], schema=_RANGE)

    return run


def repeated_ranges(texts: DataFrame, unit: Unit, matcher: Matcher) -> DataFrame:
    """For each row with repeated windows: ``_row``, and ``ranges`` of (start, n) windows that stood earlier.

    ``texts`` has ``_row`` (unique, never null) and ``text``.  Ranges may touch
    or overlap.  An empty table, null and short texts give no row.
    """
    common = common_anchors(texts, unit)
    runs = texts.select(ROW, "text").mapInArrow(_runs(unit, common), _ddl(_RUN))
    group = Window.partitionBy("key")
    place = group.orderBy("seg", ROW, "start")
    whole = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (
        runs.withColumn("again", F.coalesce(F.lag("seg").over(place) == F.col("seg"), F.lit(False)))
        .withColumn("shared", F.first("seg").over(whole) != F.last("seg").over(whole))
        .where("settled or again or shared")
        .withColumn("open", F.expr("shared and not again and not settled"))
    )
    todo = runs.groupBy(ROW).agg(F.collect_list(F.struct("start", "n", "key", "open")).alias("todo"))
    # All columns, as the caller joins the same texts again: so both joins read one shuffle.
    cut = texts.join(todo, ROW).mapInArrow(_cut(unit), _ddl(_CUT))
    found = cut.repartition("key").sortWithinPartitions("key").mapInArrow(_match(matcher), _ddl(_RANGE))
    return found.groupBy(ROW).agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def covered(ranges: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols some repeated window covers."""
    edge = np.zeros(size + 1, np.int32)
    for x in ranges or ():
        edge[x["start"]] += 1
        edge[x["start"] + x["n"] + window - 1] -= 1
    return np.cumsum(edge[:-1]) > 0
