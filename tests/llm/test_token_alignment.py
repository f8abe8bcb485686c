"""Token groups and links against a plain comparison of all token pairs, one text at a time."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from lapak.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """The expected rows, by (text number): no arrays, no joins, tokens of the original library."""
    whole = Tokenizer.from_file(PATHS[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, keep), keep)) | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(keep)))}
    rows = []
    for text in texts:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in whole.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows.append(([], [], []))
            continue
        spans = []
        for ids, parts in ((a, a_bytes), (b, b_bytes)):
            end, found = 0, []
            for i, part in zip(ids, parts):
                found.append((end, end := end + len(part), i))
            spans.append(found)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[i for s, e, i in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        rows.append((spans, groups, links))
    held = Counter(link for *_, links in rows for link in set(links))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(most.get(i, 0), n)
    for spans, groups, links in rows:
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            *([len(s) for s in spans] or [0, 0]),
            len(groups),
            len(links),
            sum(held[link] == most[link[0]] for link in links),
            sum(held[link] for link in links),
            hashlib.sha256(line.encode()).hexdigest() if groups else "",
        )


TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "", None, " ", "a", "  two  spaces\tand\n\nlines ", "Übergrößenträger déjà-vu señor",
    "▁ is taken for a space", "<|endoftext|> and </s> are plain text", "emoji 🙂🙃 日本語 текст", "the the the the", "the", "The quick brown fox jumps over the lazy dog.",
    "ab1" * 3000,
]


def test_alignment_equals_all_pairs(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    want = list(plain([t or "" for t in TEXTS]))
    for common in (token_alignment.COMMON_LINKS, 7):
        # With few common links, the others are counted in the join.
        monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
        got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, *PATHS).collect()}
        assert [got[i] for i in range(len(TEXTS))] == want


def test_missing_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "one text"), (3, "one text"), (3, None), (3, "one text")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_a > 0) for r in token_alignment.align_tokenizers(docs, *PATHS).collect())
    assert got == [(0, True), (3, False), (3, True), (3, True)]
    assert token_alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0
