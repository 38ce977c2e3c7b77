"""Token counts, quality rules, address rules and source mixing against plain Python."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm import quality_ledger, source_mix, token_prefixes, url_rules
from civicflow.llm.queries import URL_RULES
from civicflow.llm.words import words_of
from corpus_rows import no_docs, odd_docs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.text(st.sampled_from("ab'sreé 中\n\t\x1c　.,!12ß𝒳́") | st.characters(codec="utf-8"), max_size=40)


@pytest.fixture(scope="module")
def counter():
    with open(VOCABULARY, encoding="utf-8") as f:
        return token_prefixes.PrefixCounter(f.read())


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(0, 12))
def test_every_prefix_counts_as_the_tokenizer_does(counter, text, budget):
    library = counter.tokenizer
    for end in range(len(text) + 1):
        assert counter.count_at(text, end) == len(library.encode(text[:end]).ids)
    cut = counter.cut(text, budget)
    assert len(library.encode(text[:cut]).ids) <= budget
    assert cut == len(text) or len(library.encode(text).ids) > budget


def test_count_tokens_on_odd_rows(odd_docs, no_docs):
    library = Tokenizer.from_file(VOCABULARY)
    rows = token_prefixes.count_tokens(odd_docs, VOCABULARY, 5, prefixes=True).collect()
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert [r["n_tokens"] for r in rows] == [len(library.encode(t).ids) for t in texts]
    assert [r["n_bytes"] for r in rows] == [len(t.encode()) for t in texts]
    assert all(r["over_limit"] == (r["n_tokens"] > 5) for r in rows)
    assert all(r["prefix_tokens"][-1] == r["n_tokens"] for r in rows if r["n_tokens"])
    assert token_prefixes.count_tokens(no_docs, VOCABULARY, 5).count() == 0


def measures_by_hand(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, spots = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            spots |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(spots)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "bé", "c#", "\n", " ", "|", "中"]), max_size=60), min_size=1, max_size=4))
def test_measures_match_counting_by_hand(parts):
    texts = [" ".join(p) for p in parts]
    got = quality_ledger.measure([t.encode() for t in texts])
    assert [tuple(r[:5]) for r in got.tolist()] == [measures_by_hand(t) for t in texts]


def failed_by_hand(text: str) -> set[str]:
    """Names of the rules that a text fails, in whole numbers so that limits are exact."""
    words = WORD.findall(text)
    n = len(words)
    _, characters, symbols, repeated_lines, repeated_words = measures_by_hand(text)
    stutters = sum(a == b for a, b in zip(words, words[1:]))
    lines = sum(bool(WORD.search(x)) for x in text.split("\n"))
    verdicts = {
        "too_short": n < 20,
        "repeated_words": repeated_words * 100 > n * 30,
        "symbols": symbols * 10 > n * 2,
        "shouting": text.count("!") * 10 > n * 3,
        "repeated_lines": repeated_lines * 10 > lines * 6,
        "stuttering": stutters * 10 > n * 3,
        "word_length": not 2 * n <= characters <= 25 * n,
    }
    return {rule for rule, fails in verdicts.items() if fails}


def test_every_rule_and_verdict_equals_counting_by_hand(spark):
    rng = random.Random(8)
    texts = ["", "a " * 19, "two words", "the same\n" * 30]
    for _ in range(400):
        words = rng.choice([["ab!", "cd", "e"], ["one", "#two", "three", "four$"], [f"word{i}" for i in range(60)], ["x" * 40, "yy"], ["a", "b", "ç"]])
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n"]) for _ in range(rng.randrange(15, 60))))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = quality_ledger.rule_ledger(df).withColumn("kept", quality_ledger.passes(quality_ledger.POLICIES["v1"]))
    found = set()
    for row in ledger.collect():
        failed = failed_by_hand(texts[row["doc_id"]])
        assert row["failures"] == quality_ledger.policy_mask(list(failed)) and row["kept"] == (not failed)
        found |= failed or {"kept"}
    assert found == {*quality_ledger.RULES, "kept"}


def test_ledger_policies_and_ablations(odd_docs, no_docs):
    ledger = quality_ledger.rule_ledger(odd_docs)
    rows = {r["doc_id"]: r for r in ledger.collect()}
    assert rows[2]["n_words"] == 0 and rows[5]["n_words"] == 60_000
    assert rows[2]["failures"] & quality_ledger.policy_mask(["too_short"])
    kept = [r["doc_id"] for r in ledger.filter(quality_ledger.passes(["symbols"])).collect()]
    assert sorted(map(str, kept)) == ["1", "1", "2", "3", "4", "5", "None"]
    cost = {r["rule"]: r for r in quality_ledger.ablations(ledger, ["too_short", "repeated_words"]).collect()}
    assert cost["too_short"]["failed"] == 7
    assert cost["too_short"]["only_this_rule"] == 7
    assert quality_ledger.rule_ledger(no_docs).count() == 0


def verdict_by_hand(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    best = max(
        (
            (len(rule), rule, verdict)
            for verdict, rule in URL_RULES
            for h, _, p in [rule.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)
        ),
        default=(0, None, "allow"),
    )
    return host, path, best[1], best[2]


def test_url_rules_match_direct_comparison(spark):
    urls = [
        None, "", "example.org/es/", "http://", "http://org", "http://org/", "HTTPS://WWW.Example.ORG/es/1?x=/en/",
        "http://example.org/en/12", "http://example.org/en/21", "http://notexample.org/es/a", "http://a.example.org/es",
        "http://a.com/fr/x#y", "http://a.com/de/", "http://com/de/", "http://a.com:80/de/", "http://x.de/://a.com/de/",
        "http://É.org/\n/z", "http://a..org//", "http://example.org?/es/",
    ]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(df, url_rules.rules_frame(spark, URL_RULES)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [verdict_by_hand(u) for u in urls + urls]
    assert url_rules.judge_urls(df.limit(0), url_rules.rules_frame(spark, URL_RULES)).count() == 0


def test_targets_reshare_what_capped_sources_leave(spark):
    sizes = [("a", 100, 5.0), ("b", 1000, 2.0), ("c", 1000, 1.0), (None, 0, 5.0)]
    df = spark.createDataFrame(sizes, "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(df, 1.5, 2.0).collect()}
    assert got["a"] == 200 and got[None] == 0
    assert got["b"] == pytest.approx(2950 * 2 / 3) and got["c"] == pytest.approx(2950 / 3)


def test_every_source_comes_near_its_target(spark):
    """Made-up sources of 12 to 3,000 documents whose sizes differ widely."""
    rng = random.Random(5)
    sizes = [(f"s{k}", int(rng.paretovariate(1.2) * 20)) for k, n in enumerate([12, 15, 30, 300, 3000]) for _ in range(n)]
    docs = spark.createDataFrame([(i, "w " * min(n, 900), s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    rows = [tuple(r) for r in source_mix.document_copies(docs, [5, 2, 1], 1.5).select("row.doc_id", "row.source", "size", "target", "copies").collect()]
    target = {s: t for _, s, _, t, _ in rows}
    taken = {s: sum(n * c for _, of, n, _, c in rows if of == s) for s in target}
    assert taken == {s: pytest.approx(t, rel=0.05) for s, t in target.items()}
    for _, s, _, t, copies in rows:  # every document is taken as often as the rate says, rounded up or down
        rate = t / sum(n for _, of, n, _, _ in rows if of == s)
        assert int(rate) <= copies <= int(rate) + 1
    again = source_mix.document_copies(docs.repartition(7), [5, 2, 1], 1.5).select("row.doc_id", "copies").collect()
    assert {tuple(r) for r in again} == {(i, c) for i, _, _, _, c in rows}


def test_mix_takes_each_document_as_its_copies_say(spark, odd_docs, no_docs):
    rows = [(i, "w " * (i % 7 + 1), "en", f"s{i % 3}", None) for i in range(3000)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    copies = source_mix.document_copies(docs, [5, 2, 1], 1.5)
    by_source = copies.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for r in by_source.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.05)
    mixed = source_mix.mix_sources(docs, [5, 2, 1], 1.5)
    assert mixed.columns == docs.columns
    counted = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counted == {r["id"]: r["copies"] for r in copies.filter("copies > 0").select("row.doc_id", "copies").toDF("id", "copies").collect()}
    odd = source_mix.document_copies(odd_docs, [5, 2, 1], 1.5)
    assert odd.count() == 8 and odd.filter("copies > 2").count() == 0
    assert source_mix.mix_sources(no_docs, [5], 1.5).count() == 0


def test_finding_words_takes_little_memory():
    """Four megabytes at once, with one word longer than the rest of its text."""
    texts = [b"river stone walks under green light " * 100] * 1000 + [b"x" * 400_000 + b" river"]
    tracemalloc.start()
    found = words_of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))
    assert found.hashes[-1] == found.hashes[0] == words_of([b"river"]).hashes[0]
