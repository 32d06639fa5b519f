"""The corpus pipeline from end to end, on documents made for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def written_tables(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> None:
    spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_does_its_part(spark, scratch):
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("aeioutrnslmdk"), random.integers(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(random.choice(words, n))
    good = [prose(150) for _ in range(60)]
    junk = ["$$ !! BUY NOW | 99 | !!! " * 30 + str(i) for i in range(40)]
    good[1] = good[0].replace(" ", "  ", 1)  # a near copy
    passage = prose(60)
    good[2], good[3] = good[2] + " " + passage, passage + " " + good[3]
    good[4] += " my private token is q9ZkT4vX7nB2mL8pW5sD1fGhR3cY6jKa ok"  # made up for the test
    texts = [*good, *junk, None, ""]
    written_tables(spark, scratch, list(enumerate(texts)), [(i, int(i < 60), 0) for i in range(0, 100)])

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == spark.read.parquet(f"{scratch}/documents.parquet").schema.simpleString()
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i for i in kept["quality classifier"] if i < 100} == set(range(60))
    assert {i for i in kept["n-gram Jaccard join"] if i < 100} == set(range(60)) - {1}
    assert passage in kept["suffix-array dedup"][2] and passage not in kept["suffix-array dedup"][3]
    assert kept["secret scans"][4].endswith("my private token is [REDACTED] ok")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == set(kept["secret scans"])


def test_empty_tables_pass_through(spark, scratch):
    written_tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
