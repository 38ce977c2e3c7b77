"""Importance resampling against a plain count of all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from civicflow.llm import importance
from corpus_rows import no_docs, odd_docs


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=1, max_size=400), st.data())
def test_checksums_of_overlapping_spans(data, choose):
    cut = st.integers(0, len(data))
    spans = [sorted(p) for p in choose.draw(st.lists(st.tuples(cut, cut), max_size=8)) if p[0] != p[1]]
    starts, ends = np.array([s for s, _ in spans], np.int64), np.array([e for _, e in spans], np.int64)
    got = importance.crc32_spans(np.frombuffer(data, np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(data[s:e]) for s, e in spans]


def features_by_hand(text) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


def draw_by_hand(docs: list[tuple], target: list, percent: int) -> dict:
    own = {i: features_by_hand(t) for i, t in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in features_by_hand(x)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = {}
    for i, (_, f) in own.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_draw_matches_counting_by_hand(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Alpha", "bété", "x" * 70, "q7", "中文", "go", "stone"]) + rng.choice(["", "s", ", ", "-", "\t"])
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(400)] + [(900, None), (901, ""), (902, "!?")]
    target = [" ".join(rng.choice(["alpha", "stone", "new"]) for _ in range(30)) for _ in range(20)] + [None]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: tuple(r)[1:] for r in importance.draw(df, asked, 25).collect()}
    assert got == draw_by_hand(docs, target, 25)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = importance.draw(odd_docs, no_docs, 100).collect()
    assert len(rows) == 8 and [r["doc_id"] for r in rows if r["rank"]] == [5]
    assert importance.draw(no_docs, odd_docs, 25).count() == 0
    scored = importance.importance_scores(odd_docs, odd_docs)
    assert {r["row"]["n_tokens"] for r in scored.collect()} == {"own", None, "", "x"}
