"""Operators that compare documents with each other, against brute force on made-up texts."""

from __future__ import annotations

import itertools
import math
import os
import random
import string
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentencepiece import SentencePieceProcessor

from civicflow.llm import decontaminate, forest, lattice_lm, near_duplicates, repeats, shingles, toxicity
from civicflow.llm.components import components
from civicflow.llm.tables import joined_where_found, probably_among
from corpus_rows import no_docs, odd_docs

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(n: int, seed: int) -> dict[int, str]:
    """Made-up texts that share passages, with copies and slightly changed copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") * rng.randrange(3)
    passages = [[word() for _ in range(rng.randrange(15, 45))] for _ in range(6)]
    texts: dict[int, str] = {}
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.3:
            words = texts[rng.choice(list(texts))].split()
            if words and kind < 0.2:
                words[rng.randrange(len(words))] = "new"
        else:
            words = [w for _ in range(rng.randrange(5)) for w in rng.choice([*passages, [word() for _ in range(30)]])]
        texts[i] = " ".join(words)
    return texts


@pytest.fixture(scope="module")
def texts():
    return random_texts(150, 3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def test_repeated_passages_match_comparing_all_windows(docs, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for s in range(len(words) - 19):
            if first.setdefault(tuple(words[s : s + 20]), (i, s)) != (i, s):
                gone |= set(range(s, s + 20))
        expected[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    got = repeats.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == expected


def test_near_duplicates_match_comparing_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_TEXTS", 7)  # so that groups span several blocks
    monkeypatch.setattr(forest, "CROWD", 5)
    sets = {i: {tuple(t.split()[a : a + 5]) for a in range(max(1, len(t.split()) - 4))} if t else set() for i, t in texts.items()}
    links, low = Counter(), {i: i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links.update((a, b))
    for _ in texts:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {i: (low[i], links[i]) for i in texts}
    kept = near_duplicates.keep_one_of_each(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(low.values())


def test_texts_that_share_an_id_are_judged_apart(spark):
    first, second = "a b c d e f g", "t u v w x y z"
    rows = [(2, first), (2, second), (1, second), (3, first), (3, first)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, second), (2, first)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    roots = {r["id"]: r["root"] for r in components(edges).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_benchmark_items_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [(i, text(rng.choice([3, 12, 25, 41, 300]))) for i in range(30)]
    rows, expected = [], set()
    for i in range(120):
        words = text(rng.randrange(60))
        if i % 3 == 0:
            item, held = rng.choice(items)
            words[10:10] = [w.upper() + "," for w in held]
            expected.add((i, item))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string")
    found = decontaminate.find_items(docs, asked).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    clean = decontaminate.drop_contaminated(docs, asked)
    assert {r["doc_id"] for r in clean.collect()} == set(range(120)) - {i for i, _ in expected}


def test_rows_are_judged_by_their_own_text(spark):
    """Made-up rows that share an id, or have none, where one of them holds the item."""
    item = "one two three four five six seven"
    rows = [(1, f"before {item} after"), (1, "a clean text"), (None, item), (None, "another clean text"), (2, None)]
    asked = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), asked).collect()
    assert {tuple(r) for r in kept} == {rows[1], rows[3], rows[4]}


def test_edited_benchmark_items_match_comparing_all_runs(spark):
    """Made-up items with new opening words, a replaced or inserted stretch, or scattered new words."""
    rng = random.Random(6)
    new = lambda n: [f"n{rng.randrange(10**6)}" for _ in range(n)]
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    items = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in [4, 15, 25, 40, 59, 100] * 2]
    rows, expected = [], {}
    for i, item in enumerate(items):
        n = len(item)
        for k in range(1, n // 6 + 2, 1 + n // 50):
            scattered = list(item)
            for at in rng.sample(range(n), min(k, 3)):
                scattered[at : at + 1] = new(1)
            half = n // 2
            for edited in (new(k) + item[k:], item[:half] + new(k) + item[half + k :], item[:half] + new(k) + item[half:], scattered):
                words = new(rng.randrange(9)) + edited + new(rng.randrange(9))
                alike = 0.0
                for start in range(1 - n, len(words)):
                    run = shingles(words[max(start, 0) : start + n])
                    shared = (run & shingles(item)).total()
                    alike = max(alike, shared / (run.total() + shingles(item).total() - shared))
                if alike >= 0.8:
                    expected[len(rows), i] = pytest.approx(alike)
                rows.append((len(rows), " ".join(words)))
    assert sum(alike < 0.9 for alike in (e.expected for e in expected.values())) > 30
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"), asked).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == expected


def chance(word: str, count: int, model: lattice_lm.SubwordModel) -> float:
    """A word's probability: its own discounted share, and that of all ways to cut it into pieces."""
    text, spelled = "▁" + word, 0.0
    for cuts in itertools.product((False, True), repeat=len(text) - 1):
        at = [0, *[i for i, cut in enumerate(cuts, 1) if cut], len(text)]
        parts = [text[a:b] for a, b in zip(at, at[1:])]
        if all(p in model.pieces for p in parts):
            spelled += math.exp(sum(model.pieces[p] for p in parts))
    return max(count - lattice_lm.DISCOUNT, 0) / model.total + lattice_lm.DISCOUNT * model.distinct / model.total * spelled


def test_language_model_counts_and_segmentations(docs, texts):
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, PIECES, held_out="doc_id % 4 = 1").collect()}
    counts = Counter(w for i, t in texts.items() if i % 4 != 1 for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in texts.items():
        tokens = [*t.split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert rows[i]["train_tokens"] == total and rows[i]["score"] < 0
    seen = SentencePieceProcessor(model_file=PIECES)
    words = {w: n for w, n in counts.items() if w}
    uses = Counter(p for w in words for p in seen.encode(w))
    with open(PIECES, "rb") as f:
        learned = lattice_lm.SubwordModel.learn(f.read(), uses, total, distinct)
    end = math.log(counts[None] / total)
    for i, t in texts.items():
        assert rows[i]["score"] == pytest.approx((sum(math.log(chance(w, counts[w], learned)) for w in t.split()) + end) / math.log(10), rel=1e-5)
    pieces = {"▁a": -1.0, "b": -2.0, "▁ab": -2.5, "▁": -3.0, "ab": -1.5}
    model = lattice_lm.SubwordModel(pieces, [-5.0] * 256, 0, 0)
    assert model.spelled("ab") == pytest.approx(math.log(math.exp(-3) + math.exp(-2.5) + math.exp(-4.5) + math.exp(-10)))


def test_texts_without_candidates_are_left_out_before_the_join(spark):
    docs = spark.range(20_000).withColumn("text", F.lit("river stone"))
    keys = spark.createDataFrame([(i,) for i in [*range(0, 20_000, 50), None, -1]], "id long")
    found = [r["id"] for r in probably_among(docs, keys, "id").collect()]
    assert set(found) >= set(range(0, 20_000, 50)) and len(found) == len(set(found)) < 500
    assert probably_among(docs, keys.select(F.col("id").cast("string")), "id").count() == 20_000


def test_rows_that_find_nothing_are_joined_too(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in [None, *range(50), 7]], "id long, text string")
    found = spark.createDataFrame([(7, "x"), (9, None), (99, "y"), (None, "z")], "id long, more string")
    for keys in (found, found.withColumn("id", F.col("id").cast("int")), found.limit(0)):
        got, expected = joined_where_found(docs, keys, "id"), docs.join(keys, "id", "left")
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_toxicity_sees_through_disguises(spark):
    """Made-up insults in made-up prose; a fifth of the documents is held out."""
    rng = random.Random(8)
    plain = ["river", "stone", "walks", "under", "green", "light", "table", "seven"]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["zorgface", "blimhead"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.filter("doc_id % 5 > 0").drop("text"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(labelled, model).collect()}
    assert all((scores[i] >= 0.5) == (toxic == 1) for i, _, toxic in rows)
    disguised = ["you z0rgface", "you z o r g f a c e", "you zoooorgface", "b1imhead", None, "", "river 7 $tone"]
    odd = spark.createDataFrame(list(enumerate(disguised)), "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in toxicity.score(odd, model).orderBy("doc_id").collect()] == [True] * 4 + [False] * 3
    assert toxicity.drop_toxic(odd, model).count() == 3


def test_toxicity_learns_from_every_label(spark):
    """Made-up insults, each in five of 60,000 documents, so that no part of the labels shows them all."""
    insults = [a + b for a in ("zorg", "blim", "quaf", "drub") for b in ("face", "head", "nose")]
    rare = F.array(*map(F.lit, insults))[(F.col("doc_id") / 1000 % 12).cast("int")]
    toxic = F.col("doc_id") % 1000 == 7
    text = F.concat(F.lit("river stone walks "), F.when(toxic, rare).otherwise("under"))
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    model = toxicity.fit(docs, docs.select("doc_id", toxic.cast("int").alias("toxic")))
    odd = spark.createDataFrame(list(enumerate([*insults, "river"])), "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in toxicity.score(odd, model).orderBy("doc_id").collect()] == [True] * 12 + [False]


@pytest.mark.parametrize("toxic,clean", [(0, 0), (1, 1), (3, 2)])
def test_too_few_labels_call_nothing_toxic(spark, toxic, clean):
    """Made-up documents that all share their words."""
    docs = spark.createDataFrame([(i, "river stone walks under green light") for i in range(10)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < toxic)) for i in range(toxic + clean)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels)).count() == 10


def test_restoring_words_takes_no_more_memory_for_more_texts():
    """Made-up texts of many different words, all in one batch."""
    rng = random.Random(10)
    texts = [" ".join("".join(rng.sample(string.ascii_lowercase, 8)) for _ in range(3000)) for _ in range(120)]

    def peak(n: int) -> int:
        batch = pa.RecordBatch.from_pydict({"doc": range(n), "toxic": [False] * n, "text": texts[:n]})
        tracemalloc.start()
        assert sum(b.num_rows for b in toxicity.restored_words(iter([batch]), toxicity.CharModel({}, {}))) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(120) < 1.5 * peak(40)


def test_toxicity_reads_look_alikes_at_any_place(spark):
    """Made-up prose and mild insults, plain in the labelled documents and disguised afterwards."""
    rng = random.Random(9)
    plain = ["river", "stone", "walks", "under", "green", "light", "table", "seven"]
    insults = ["idiot", "worthless", "loser"]
    rows = [(i, " ".join(rng.choices(plain, k=20) + [insults[i // 4 % 3]] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    disguised = ["idio7", "worthle$$", "l 0 s e r", "1 d 1 0 t", "you idio7!", "a l o s e r!", "room 5 l o s e r", "l0ser!!"]
    harmless = ["river 1 2 3", "stone!", "table7 $5", "1.2.3 a b c", "s e v e n"]
    odd = spark.createDataFrame(list(enumerate(disguised + harmless)), "doc_id long, text string")
    toxic = {r["doc_id"] for r in toxicity.score(odd, model).collect() if r["score"] >= 0.5}
    assert toxic == set(range(len(disguised)))


def test_decoding_finds_the_likeliest_of_all_readings():
    """Every reading of made-up disguised words, spelled out and costed one by one."""
    words = ["loser", "stone", "silly", "tall", "bees", "geese", "idiot", "bills"]
    trios = Counter(x for w in words for x in toxicity.char_trios(w))
    pairs = Counter()
    for trio, n in trios.items():
        pairs[trio[:2]] += n
    model = toxicity.CharModel(dict(trios), dict(pairs))
    cost = lambda word: sum(model.cost(x[:2], x[2]) for x in toxicity.char_trios(word))
    for token in ["l0ser", "5t0ne", "s1||y", "1d10t", "b!!!ls", "+a|1", "geeeese", "8ee5"]:
        every = {"".join(p) for p in itertools.product(*toxicity.readings(token))}
        assert cost(toxicity.decode(token, model)) == pytest.approx(min(map(cost, every)))


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    cut = repeats.drop_repeated_passages(odd_docs).collect()
    assert sorted(r["n_words"] for r in cut) == [0, 0, 0, 6, 6, 6, 7, 60_000]
    classes = near_duplicates.near_duplicates(odd_docs).collect()
    assert sorted((str(r["doc_id"]), r["n_links"]) for r in classes) == [
        ("1", 1), ("1", 1), ("2", 0), ("3", 0), ("4", 0), ("5", 0), ("6", 0), ("None", 0),
    ]
    kept = near_duplicates.keep_one_of_each(odd_docs).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "2", "3", "4", "5", "6", "None"]
    items = spark.createDataFrame([(7, "one two three four five six")], "item_id long, text string")
    assert decontaminate.find_items(odd_docs, items).count() == 3
    assert decontaminate.drop_contaminated(odd_docs, items).columns == odd_docs.columns
    assert lattice_lm.score_documents(odd_docs, PIECES).count() == 8
    model = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(odd_docs, model).count() == 8
    for result in (
        repeats.drop_repeated_passages(no_docs),
        near_duplicates.near_duplicates(no_docs),
        decontaminate.find_items(no_docs, items),
        lattice_lm.score_documents(no_docs, PIECES),
    ):
        assert result.count() == 0
