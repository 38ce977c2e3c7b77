"""The whole pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline


def test_the_mix_holds_each_clean_document_once_or_more(spark, scratch):
    rng = random.Random(1)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(9))
    clean = {i: [line() for _ in range(20)] for i in range(40)}
    passage = [line() for _ in range(4)]
    item = line()
    docs = dict(clean)
    docs[50] = [*clean[3][:10], "an edited line", *clean[3][11:]]  # a near copy
    docs[51] = list(clean[4])  # an exact copy
    docs[52] = [*clean[5], *passage]  # a near copy with one passage more
    docs[53] = [line(), *passage, *[line() for _ in range(15)]]  # has that passage too
    docs[54] = [line(), item, line()]  # holds a benchmark item
    docs[55] = ["you zorgface", *[line() for _ in range(3)]]
    labelled = {100 + i: [line(), "what a zorgface" if i % 2 else "what a river"] for i in range(40)}
    rows = [(i, "\n".join(t), "en", "s", 0) for i, t in (docs | labelled).items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, i % 2) for i in labelled], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch}/{name}.parquet")
    texts = {r["doc_id"]: r["text"].split("\n") for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i: t for i, t in texts.items() if i < 100} == clean | {53: docs[53]}
    assert {i for i in texts if i >= 100} == {i for i in labelled if i % 2 == 0}
