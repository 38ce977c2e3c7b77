"""Line passages removed by Spark and by a loop over all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicflow.llm.line_dedup import drop_repeated_lines
from corpus_rows import no_docs, odd_docs


def by_hand(docs):
    seen, out = {}, {}
    for pass_no in (0, 1):
        for doc_id, text in sorted(docs.items()):
            lines = text.split("\n")
            full = [i for i, x in enumerate(lines) if x.strip()]
            gone = set()
            for trio in zip(full, full[1:], full[2:]):
                key = tuple(lines[i] for i in trio)
                if pass_no == 0:
                    seen.setdefault(key, (doc_id, trio[0]))
                elif seen[key] != (doc_id, trio[0]):
                    gone |= set(trio)
            out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_matches_a_loop_over_all_lines(spark):
    rng = random.Random(4)
    docs = {i: "\n".join(rng.choice(["a", "b b", "c", "", " "]) for _ in range(rng.randrange(14))) for i in range(40)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(df).collect()} == by_hand(docs)


def test_odd_rows_stay(odd_docs, no_docs):
    got = drop_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns
    key = lambda r: tuple(map(str, r))
    assert sorted(got.collect(), key=key) == sorted(odd_docs.collect(), key=key)
    assert drop_repeated_lines(no_docs).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    shared = "a\nb\nc"
    rows = [(None, f"{shared}\nd\ne\nf"), (None, f"x\ny\nz\n{shared}"), (1, f"{shared}\nown"), (2, "p\nq\nr"), (2, "p\nq\nr")]
    got = [tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(shared in text for _, text in got) == 1
    assert sorted(text.replace(shared, "").strip("\n") for _, text in got) == ["d\ne\nf", "own", "p\nq\nr", "p\nq\nr", "x\ny\nz"]


def test_copies_as_a_whole_can_be_spared(spark):
    lines = [f"line {i}" for i in range(12)]
    docs = {
        1: lines,
        2: [*lines[:11], "edited"],
        3: [*lines[:3], *[f"own {i}" for i in range(9)]],
        4: [*[f"new {i}" for i in range(9)], *lines[9:]],
    }
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in docs.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(df, spared=0.5).collect()}
    assert got == {1: docs[1], 2: docs[2], 3: docs[3][3:], 4: docs[4][:9]}


def test_texts_that_keep_all_lines_are_not_shuffled(spark):
    own = [F.concat(F.lit(f"line {i} of "), F.col("doc_id").cast("string")) for i in range(3)]
    copied = F.when(F.col("doc_id") % 10 == 0, "a\nb\nc")
    docs = spark.range(0, 200, 1, 4).toDF("doc_id").withColumn("text", F.concat_ws("\n", *own, copied))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = drop_repeated_lines(docs).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r["doc_id"] for r in got) == list(range(200))
    assert [r["doc_id"] for r in got if "a\nb\nc" in r["text"]] == [0]
    placed = {(r["doc_id"] // 50, r["part"]) for r in got if r["doc_id"] % 10}
    assert len(placed) == len({part for _, part in placed}) == 4
