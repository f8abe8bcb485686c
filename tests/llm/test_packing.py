"""Tokens against the tokenizer itself, an exact round trip of the packed ids, and a bound on the waste."""

import os
import zlib

import numpy as np
import pytest

from lapak.llm.packing import WordTokens, pack, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no word_bpe_49k.json")

# Made up for the test: contractions, digits, accents composed and not, special tokens, odd spaces.
TEXTS = ["It's DON'T we'll 12,345 x²", "ÉÈ ß é Σας   a　b\x1cc \x85", "<|endoftext|> a<|startoftext|>b <|x", "", None, "日本語 текст 🙂🙂 a_b--c", "\n\t ", "word " * 5000, "é'S 'Tis ''s"]


@needs_tokenizer
def test_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(PATH)
    for text, ids in zip(TEXTS, WordTokens(PATH).ids(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("seed", range(4))
def test_few_sequences(seed):
    r = np.random.default_rng(seed)
    lengths = np.minimum(2048, r.lognormal(6.5, 1, 20_000).astype(int) + 1)
    where, offset = pack(lengths, 2048)
    used = np.bincount(where, lengths)
    assert used.max() <= 2048
    assert len(used) <= 1.01 * lengths.sum() / 2048 + 2
    order = np.lexsort((offset, where))
    first = np.append(True, np.diff(where[order]) > 0)
    assert (offset[order] == np.where(first, 0, np.roll(offset[order] + lengths[order], 1))).all()


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [([], 0), ([1], 1), ([2048] * 3, 3), ([2048, 1, 2047, 1], 3), ([1025] * 5, 5), ([1] * 3000, 2), ([1024] * 5, 3)],
)
def test_extremes(lengths, sequences):
    where, _ = pack(np.array(lengths, int), 2048)
    assert len(set(where.tolist())) == sequences


@needs_tokenizer
def test_round_trip(spark):
    rows = list(enumerate(TEXTS)) + [(None, "a b"), (3, "c"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as piece")
    out = pack_documents(docs, PATH).collect()
    assert len(out) == len(rows) + 2
    tokens = WordTokens(PATH)
    want = sorted((d or -1, zlib.crc32((x + bytes(4))[s : s + 8192])) for (d, t) in rows for x in tokens.ids([t]) for s in range(0, len(x) + 4, 8192))
    assert sorted((r.doc_id or -1, r.ids_crc32) for r in out) == want
    assert pack_documents(docs.limit(0), PATH).count() == 0
