"""Each stage's decisions take effect on what the stage before it kept."""

import os
import random

import pytest

from corpus_pipeline import STAGES, run

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs the tokenizers in TOKENIZER_DIR")


def test_stages(spark, tmp_path):
    r = random.Random(8)
    prose = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    shared, near = prose(60), prose(300)
    rows = [(i, prose(r.randrange(30, 300)), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(1000, "too short", "en", "s0", 9), (1001, None, None, None, None), (None, prose(50), "en", None, 1)]
    rows += [(1010, near, "en", "s1", 1), (1011, near + " end", "en", "s1", 1)]
    rows += [(1020 + i, f"{prose(40)} {shared} {prose(40)}", "en", "s2", 1) for i in range(3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        columns = docs.schema
        docs = stage(spark, docs, str(tmp_path)).checkpoint() if spark.sparkContext.getCheckpointDir() else stage(spark, docs, str(tmp_path)).cache()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
        kept.append(docs.collect())
    good, unlike, cut, mixed = kept
    assert {x.doc_id for x in good} == {x[0] for x in rows} - {1000, 1001}
    assert {x.doc_id for x in good} - {x.doc_id for x in unlike} == {1011}
    assert [shared in x.text for x in sorted(cut, key=lambda x: x.doc_id or 0) if (x.doc_id or 0) >= 1020] == [True, False, False]
    assert {x.text for x in mixed} <= {x.text for x in cut}
    packed = run(spark, str(tmp_path)).collect()
    assert sum(p.piece == 0 for p in packed) == len(mixed)
