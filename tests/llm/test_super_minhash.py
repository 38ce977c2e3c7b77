"""SuperMinHash sketches, the forest over them, and the components, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from civicflow.llm import forest, shingles, super_minhash
from corpus_rows import no_docs, odd_docs
from test_corpus import random_texts


def similar_pair(rng: random.Random, share: float, size: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Two random sets of ``size`` that overlap by about ``share``, and their Jaccard similarity."""
    common = round(2 * size * share / (1 + share))
    keys = np.array([rng.getrandbits(64) for _ in range(2 * size - common)], np.uint64)
    return keys[:size], keys[size - common :], common / (2 * size - common)


@pytest.mark.parametrize("size", [9, 45, 700])
def test_sketches_agree_as_often_as_sets_overlap(size):
    rng = random.Random(size)
    off, spread = [], []
    for _ in range(300):
        a, b, true = similar_pair(rng, 0.8, size)
        x, y = super_minhash.sketches(np.concatenate([a, b]), np.array([0, len(a)]))
        off.append((x == y).mean() - true)
        spread.append(true * (1 - true) / super_minhash.PLACES)
    assert abs(np.mean(off)) < 0.01
    assert np.mean(np.square(off)) < 1.1 * np.mean(spread)  # no more than independent hashes


def components_by_hand(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a : a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    low = {i: i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i], low[i] == i) for i in texts}


@pytest.mark.parametrize("crowd", [6, 1000])
def test_components_match_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(forest, "CROWD", crowd)
    monkeypatch.setattr(shingles, "BLOCK_TEXTS", 9)
    texts = random_texts(200, 12) | {500: "A b c", 501: "a B\tc", 502: "a b c d", 503: None, 504: " \n", 505: ""}
    texts |= {600 + i: t.upper() for i, t in texts.items() if i < 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in super_minhash.duplicate_components(docs).collect()}
    assert got == components_by_hand(texts)


def test_odd_rows_have_a_defined_result(odd_docs, no_docs):
    got = super_minhash.duplicate_components(odd_docs).collect()
    assert sorted(map(repr, ((r[0], r[1], r[2], r[3]) for r in got))) == sorted(
        map(repr, [(1, 3, 1, True)] * 2 + [(i, 0, i, True) for i in (2, 3, 4)] + [(5, 12701, 5, True), (6, 4, 6, True), (None, 3, None, True)])
    )
    assert super_minhash.duplicate_components(no_docs).count() == 0


def test_common_passages_do_not_crowd_texts_together(spark):
    """Made-up texts of 80 common and 40 own words are no near duplicates; a few have an edited copy."""
    rng = random.Random(2)
    common = " ".join(f"c{i}" for i in range(80))
    texts = [f"{common} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3000)]
    copies = [t.rsplit(" ", 8)[0] + " e f g h i j k l" for t in texts[:60]]
    encoded = [t.encode() for t in texts + copies]
    keys, doc = super_minhash.SHINGLES.sets(super_minhash.SHINGLES.words(encoded))
    made = super_minhash.sketches(keys, np.searchsorted(doc, np.arange(len(encoded)))).astype(np.uint8)
    rows = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(made)], "text_id long, sketch binary")
    pairs = forest.probable_links(rows, super_minhash.PLACES, 0.8, 0.9999).collect()
    connected = {frozenset(p) for p in pairs}
    assert all(frozenset((i, 3000 + i)) in connected for i in range(60))
    assert len(connected) < 60 + 300
