"""Accuracy on texts held out, with made-up grades and with the stored labels."""

import random

from pyspark.sql import functions as F

from lapak.llm.toxicity import grade_toxicity


def test_grades_in_order(spark):
    r = random.Random(6)
    rows = []
    for i in range(3000):
        bad = r.choice([0, 0, 1, 2, 3])
        rows.append((i, " ".join([f"w{r.randrange(400)}" for _ in range(40)] + [f"Bad{x}!" for x in r.sample(range(6), bad)]), bad))
    rows += [(9000, None, 0), (9001, "", 0), (None, "x", 1), (9002, "bad1 bad2", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    out = grade_toxicity(table.withColumn("toxic", F.lit("mine")), table.where("doc_id < 2000"), "grade").collect()
    assert len(out) == len(rows)
    found = {x.doc_id: x.severity for x in out}
    assert all(abs(found[i] - bad) < 0.5 for i, _, bad in rows if i is not None and 2000 <= i < 3000)
    assert grade_toxicity(table, table.limit(0), "grade").where("toxic").count() == 0
    assert grade_toxicity(table.limit(0), table, "grade").count() == 0


def test_held_out_labels(spark, data_dir):
    # The smaller tables label only a few dozen toxic texts, in four languages.
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    out = grade_toxicity(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0").withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert sum(x.toxic == (x.label == 1) for x in out) >= 0.95 * len(out)
