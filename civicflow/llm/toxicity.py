"""Toxicity scores that see through disguised spelling.

Words may be disguised with look-alike symbols (``l0ser``), repeated letters
(``looooser``), spacing (``l o s e r``) or several of these. Each disguised token
spans a lattice of possible letters; a character model picks its likeliest
reading by Viterbi search. Symbols at a token's ends may be letters or
punctuation, and spaced letters one word or several, so both are read. The
restored text is then scored with word beginnings and whole words learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.tables import probably_among, stored
from civicflow.llm.words import doc_groups

#: Letters that a symbol or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "li", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "li", "+": "t",
}
#: Toxic documents that a feature needs, and how many for each clean one.
MIN_SUPPORT = 3
TOXIC_PER_CLEAN = 4
#: What a text without any toxic feature scores at most, however few the labels.
MOST_WITHOUT = 0.25

_LETTER = r"[^\W\d_]"
_SPACED = rf"(?:{_LETTER}(?![0-9@$]*{_LETTER})|[01345789@$!|+](?![0-9]|[@$!|+]*{_LETTER}))"
_DISGUISED = re.compile(
    rf"(?<!\S)(?:{_SPACED}(?:[ .*_-]{_SPACED}){{2,}}"  # spaced letters or look-alikes
    rf"|(?=\S*?[0-9@$!|+*])(?=\S*?{_LETTER})\S+"  # symbols and letters
    rf"|\S*?({_LETTER})\1\1\S*)"  # a letter three times
)
_PUNCTUATION = " *.,;:?'\"()-_"
#: What may surround a disguised word, on its left and on its right.
_BEFORE = (_PUNCTUATION, _PUNCTUATION + "".join(LOOKALIKES))
_AFTER = (_PUNCTUATION, _PUNCTUATION + "!|+", _PUNCTUATION + "!|+$@", _PUNCTUATION + "".join(LOOKALIKES))
_OTHER = re.compile(r"[\W\d_]+")
_CACHED_TOKENS = 200_000
#: Different words that a task counts before it hands them on.
_COUNTED_WORDS = 100_000


@dataclass
class CharModel:
    """Counts of three characters in a row within words, with blanks around each word."""

    trios: dict[str, int]
    pairs: dict[str, int]

    def cost(self, context: str, char: str) -> float:
        return -math.log((self.trios.get(context + char, 0) + 0.1) / (self.pairs.get(context, 0) + 5.0))


def char_trios(word: str) -> list[str]:
    padded = f"  {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def readings(token: str) -> list[tuple[str, ...]]:
    """The lattice of a disguised token: for each place, the strings it may stand for."""
    places = []
    for run in re.finditer(r"(?s)(.)\1*", token):
        char, n = run[1], len(run[0])
        letters = tuple(char) if char.isalpha() else tuple(LOOKALIKES.get(char, ""))
        if not letters:
            continue  # a separator
        if n > 2:
            places.append(tuple(c * k for c in letters for k in (1, 2)))
        else:
            places += [letters] * n
    return places


def decode(token: str, model: CharModel, several: bool = False) -> str:
    """The reading of ``token`` that the character model finds likeliest, as one word or as ``several``."""
    best = {"  ": (0.0, "", None)}
    trail = []
    for options in readings(token):
        if several:
            options += tuple(f"{letters} " for letters in options)
        step: dict[str, tuple[float, str, str | None]] = {}
        for context, (cost, _, _) in best.items():
            for letters in options:
                total, at = cost, context
                for c in letters:
                    total, at = total + model.cost(at, c), "  " if c == " " else at[1] + c
                if at not in step or total < step[at][0]:
                    step[at] = (total, letters, context)
        trail.append(step)
        best = step
    if not trail:
        return ""
    at = min(best, key=lambda c: best[c][0] + model.cost(c, " "))
    word = []
    for step in reversed(trail):
        _, letters, before = step[at]
        word.append(letters)
        at = before
    return "".join(reversed(word))


class Restorer:
    """Plain words of a text, with the readings of its disguised tokens added."""

    def __init__(self, model: CharModel):
        self.model = model
        self.known: dict[str, str] = {}

    def __call__(self, text: str) -> str:
        text = text.lower()
        found = []
        for m in _DISGUISED.finditer(text):
            token = m[0]
            if token not in self.known:
                if len(self.known) >= _CACHED_TOKENS:
                    self.known.clear()
                self.known[token] = self.read(token)
            found.append(self.known[token])
        return f" {_OTHER.sub(' ', text)} {' '.join(found)} "

    def read(self, token: str) -> str:
        """The readings of ``token`` with and without the symbols at its ends, apart from plain words."""
        found = set()
        for word in {token.lstrip(before).rstrip(after) for before in _BEFORE for after in _AFTER}:
            if not re.search(_LETTER, word) or word.isalpha() and not re.search(r"(.)\1\1", word):
                continue
            found.add(decode(word, self.model))
            if re.match(r".[ .*_-]", word):
                found.add(decode(word, self.model, several=True))
        return " ".join(sorted(found))


def features(words: Column) -> Column:
    """Whole words (`` word ``) and word beginnings of two letters or more (`` wor``), each once."""
    forms = F.transform(
        words,
        lambda w: F.array_append(
            F.transform(F.sequence(F.lit(1), F.least(F.length(w), F.lit(8))), lambda n: F.concat(F.lit(" "), F.substring(w, 1, n))),
            F.concat(F.lit(" "), w, F.lit(" ")),
        ),
    )
    return F.filter(F.array_distinct(F.flatten(forms)), lambda f: F.length(f) > 2)


@dataclass
class ToxicityModel:
    """The character model, each feature's share of toxic documents, and the share without any."""

    chars: CharModel
    weights: dict[str, float]
    base: float


def _pairs(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["key", "n"])


def _learn_chars(texts: DataFrame) -> CharModel:
    """The character model of all words of ``texts``; a word counts by the logarithm of the texts that have it."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for b in batches:
            for t in b.column(0):
                found.update(set(_OTHER.sub(" ", (t.as_py() or "").lower()).split()))
                if len(found) >= _COUNTED_WORDS:
                    yield _pairs(found)
                    found.clear()
        yield _pairs(found)

    def trios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: Counter = Counter()
            for word, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for trio in char_trios(word):
                    found[trio] += n.bit_length()
            yield _pairs(found)

    def summed(rows: DataFrame, count) -> DataFrame:
        return rows.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))

    counts = {r["key"]: r["n"] for r in summed(summed(texts.select("text"), words), trios).filter(F.col("n") >= MIN_SUPPORT).collect()}
    pairs: dict[str, int] = defaultdict(int)
    for trio, n in counts.items():
        pairs[trio[:2]] += n
    return CharModel(counts, dict(pairs))


def restored_words(batches: Iterator[pa.RecordBatch], chars: CharModel) -> Iterator[pa.RecordBatch]:
    """``doc``, ``toxic`` and the different ``words`` of each restored text, the third column of ``batches``.

    Words take many times the space of their text, so a few texts at a time are handed on.
    """
    restore = Restorer(chars)
    for b, texts in doc_groups(batches):
        words = pa.array([list(set(restore(t.decode()).split())) for t in texts], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), words], ["doc", "toxic", "words"])


def _with_features(texts: DataFrame, chars: CharModel) -> DataFrame:
    """``doc``, ``toxic`` and ``feature`` for every feature of the restored ``texts``."""
    words = "doc long, toxic boolean, words array<string>"
    restored = texts.select("doc", "toxic", "text").mapInArrow(lambda batches: restored_words(batches, chars), words)
    return restored.select("doc", "toxic", F.explode(features(F.col("words"))).alias("feature"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from all labelled documents.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; rows with null are left
    out). Only texts and labels are used. If there are too few labels to tell
    a toxic feature, no text is called toxic.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col("toxic") == 1).alias("toxic")).filter("id IS NOT NULL AND toxic IS NOT NULL")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = probably_among(texts, known, "id").join(known.hint("merge"), "id")  # labels may be too many to broadcast
    labelled = stored(labelled.select(F.monotonically_increasing_id().alias("doc"), "toxic", "text"), "labelled_texts")
    chars = _learn_chars(labelled)

    counts = _with_features(labelled, chars).groupBy("feature").agg(F.count_if("toxic").alias("n"), F.count_if(~F.col("toxic")).alias("n_clean"))
    precise = counts.filter((F.col("n") >= MIN_SUPPORT) & (F.col("n") >= TOXIC_PER_CLEAN * F.col("n_clean")))
    weighted = precise.select("feature", "n_clean", (F.col("n") / (F.col("n") + F.col("n_clean") + 1)).alias("weight"))
    toxic = labelled.filter("toxic")
    found = _with_features(toxic, chars).join(stored(weighted, "toxic_features"), "feature")
    weights, explained = _cover(stored(found.select("doc", "feature", "n_clean", "weight"), "toxic_matches"))
    return ToxicityModel(chars, weights, min((toxic.count() - explained + 0.5) / (labelled.count() + 1), MOST_WITHOUT))


def _cover(found: DataFrame) -> tuple[dict[str, float], int]:
    """Few precise features that explain the toxic documents, with their weights, and how many documents they explain.

    A feature ranks by the documents left that have it, less twice the clean
    ones; among near equals (5%) the longest goes first. Each round takes every
    feature that ranks first in all documents that have it, which is what taking
    one at a time would come to. Words that merely come with copies of one toxic
    text explain nothing new and drop out.
    """
    weights: dict[str, float] = {}
    explained = 0
    gain = F.col("n") - 2 * F.col("n_clean")
    rank = F.struct(F.floor(F.log(gain) / -math.log(0.95)), F.length("feature"), "weight", "feature")
    while True:
        sizes = found.groupBy("feature").agg(F.count("*").alias("n"), F.first("n_clean").alias("n_clean"), F.first("weight").alias("weight"))
        ranked = sizes.filter(gain >= MIN_SUPPORT - 1).select("feature", "n", rank.alias("rank"))
        left = found.join(ranked, "feature")
        best = left.groupBy("doc").agg(F.max("rank").alias("best"))
        first = best.groupBy("best").agg(F.count("*").alias("docs")).select(F.col("best.feature").alias("feature"), F.col("best.weight").alias("weight"), "docs")
        taken = first.join(ranked, "feature").filter("docs = n").select("feature", "weight", "n").collect()
        if not taken:
            return weights, explained
        weights |= {r["feature"]: r["weight"] for r in taken}
        explained += sum(r["n"] for r in taken)
        done = found.filter(F.col("feature").isin([r["feature"] for r in taken])).select("doc")
        found = stored(found.join(done, "doc", "left_anti"), "toxic_matches")


class Scorer:
    """The chance that a text is toxic, from 0 to 1."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.restore = Restorer(model.chars)
        self.search = ahocorasick.Automaton()
        for feature, weight in model.weights.items():
            self.search.add_word(feature, (feature, weight))
        self.search.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array((self.chance(t.as_py() or "") for t in texts), pa.float64())

    def chance(self, text: str) -> float:
        found = dict(hit for _, hit in self.search.iter(self.restore(text))) if self.model.weights else {}
        return 1 - (1 - self.model.base) * math.prod(1 - p for p in found.values())


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` from 0 to 1 for every row: the chance that the text is toxic.

    Null and empty texts get the score of a text without any toxic feature.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), scores(batch.column(1))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; null and empty texts stay."""

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Scorer(model), batches)

    return docs.filter(chance(text_col) < threshold)
