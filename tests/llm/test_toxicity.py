"""Toxicity on held-out documents and on made-up texts with disguised insults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lessonlake.llm import toxicity


@pytest.fixture(scope="module")
def learnt(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    return docs, labels, toxicity.fit(docs, labels.filter("doc_id % 3 > 0"))


def test_held_out_accuracy(learnt):
    docs, labels, model = learnt
    found = toxicity.predict(docs.join(labels, "doc_id").filter("doc_id % 3 = 0"), model)
    assert found.columns == [*docs.columns, "label", "toxicity"]
    n, right, bad, caught = found.selectExpr(
        "count(*)", "count_if((toxicity >= 0.5) = (label = 1))", "count_if(label = 1)",
        "count_if(label = 1 and toxicity >= 0.5)").first()
    assert right >= 0.97 * n and caught >= 0.8 * bad
    assert found.filter("toxicity is null or toxicity < 0 or toxicity > 1").isEmpty()


def test_disguise_and_odd_texts(spark, learnt):
    """The insults are made up for the test from words that the labelled texts use."""
    plain = "It was a fine day and the two of them went down to the river. "
    bad = ["You worthless moron.", "You WORTH-LESS m.o.r.o.n!", "You worrthless m o r o n", "a disgustiing patheetic one"]
    long = "x" * 10_000 + "worthless" * 500
    rows = [*(plain + b for b in bad), plain, "", None, plain * 5_000, "123 !?", long]
    docs = spark.createDataFrame([(i, t, 2.0) for i, t in enumerate(rows)], "doc_id long, text string, toxicity double")
    found = [r["toxicity"] for r in toxicity.predict(docs, learnt[2]).orderBy("doc_id").collect()]
    assert min(found[:4]) >= 0.5 > max(found[4:9]) and found[5] == found[6] == found[8]


def test_without_both_labels_nothing_is_learnt(spark, learnt):
    docs, labels, model = learnt
    assert toxicity.fit(docs, labels.filter("label = 0")) is None
    assert toxicity.fit(docs.limit(0), labels) is None
    assert toxicity.predict(docs.limit(3), None).filter("toxicity = 0").count() == 3
    assert toxicity.predict(docs.limit(0), model).count() == 0
