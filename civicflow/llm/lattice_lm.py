"""Document likelihood under a subword model that sums over all segmentations.

The vocabulary of an existing tokenizer supplies the subword pieces; their
probabilities are learned from training documents. A word's probability is the
sum over every way to cut it into pieces, found by a forward recursion; a word
that training documents hold also counts as a piece of its own. A document's
probability is the product over its words and its end.

Documents are packed into chunks that list each distinct word once. Only these
lists are shuffled, by hash, to be counted and scored, so a common word costs
one entry per chunk and not one per use.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from civicflow.llm.tables import slot_bits, stored
from civicflow.llm.words import doc_groups, words_of

CHUNK_BYTES = 4 << 20
#: What a piece counts before any text is seen.
PRIOR = 0.1
#: Taken off each seen word's count and left to words spelled in smaller pieces.
DISCOUNT = 0.75
_WORD_START = "▁"
_PART = pa.struct([("slot", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())])


def _pack(docs: DataFrame, bits: int) -> DataFrame:
    """Chunks of the rows of ``docs`` (``id``, ``held_out``, ``text``), with A-Z in lower case.

    ``places`` has each word's place in the chunk's list of distinct words.
    ``parts`` has that list, cut by hash into ``2**bits`` slots, and how often
    the chunk's training documents use each word.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    schema = (
        f"chunk string, ids array<{id_type}>, held array<boolean>, sizes binary, places binary, "
        "parts array<struct<slot: int, words: binary, counts: binary>>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches, CHUNK_BYTES):
            w = words_of([t.lower() for t in texts])
            held = np.array(rows.column(1).to_pylist(), bool)
            keys, first, places = np.unique(w.hashes, return_index=True, return_inverse=True)
            counts = np.bincount(places[~held[w.doc]], minlength=len(keys)).astype(np.int64)
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
            data = w.data.tobytes()
            listed = [data[a:b] for a, b in zip(w.starts[first].tolist(), w.ends[first].tolist())]
            parts = [
                {"slot": i, "words": b"\n".join(listed[a:b]), "counts": counts[a:b].tobytes()}
                for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
                if a < b
            ]
            whole = pa.array([0, len(texts)], pa.int32())
            columns = {
                "chunk": pa.array([uuid.uuid4().hex]),
                "ids": pa.ListArray.from_arrays(whole, rows.column(0)),
                "held": pa.ListArray.from_arrays(whole, pa.array(held)),
                "sizes": pa.array([np.bincount(w.doc, minlength=len(texts)).astype(np.int64).tobytes()]),
                "places": pa.array([places.astype(np.int32).tobytes()]),
                "parts": pa.array([parts], pa.list_(_PART)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("id", "held_out", "text").mapInArrow(run, schema)


def _totals(slot: pd.DataFrame) -> dict[bytes, int]:
    """Training count of every word in one slot of all chunks."""
    total: Counter = Counter()
    for words, counts in zip(slot["words"], slot["counts"]):
        for word, n in zip(words.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
            total[word] += n
    return total


def _count_pieces(parts: DataFrame, model: bytes) -> DataFrame:
    """Distinct words (-2) and words (-1) of training documents, and how many of the distinct ones use each piece.

    A distinct word counts once for its pieces, because new words resemble rare
    words more than common ones.
    """

    def count(slot: pd.DataFrame) -> pd.DataFrame:
        used = {w.decode(): n for w, n in _totals(slot).items() if n}
        cut = SentencePieceProcessor(model_proto=model).encode(list(used), num_threads=1)
        uses = np.bincount(np.array([i for c in cut for i in c], np.int64))
        seen = np.flatnonzero(uses)
        rows = {"piece": [-2, -1, *seen], "n": [len(used), sum(used.values()), *uses[seen]]}
        return pd.DataFrame(rows).astype({"piece": "int64", "n": "int64"})

    return parts.groupBy("slot").applyInPandas(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))


@dataclass
class SubwordModel:
    """Log probabilities of the pieces and single bytes that spell words; words and distinct words seen."""

    pieces: dict[str, float]
    byte: list[float]
    total: int
    distinct: int

    @classmethod
    def learn(cls, model: bytes, uses: dict[int, int], total: int, distinct: int) -> SubwordModel:
        """From how many distinct words use each piece of the vocabulary."""
        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        whole = math.log(sum(uses.get(i, 0) + PRIOR for i in ids))
        log = {i: math.log(uses.get(i, 0) + PRIOR) - whole for i in ids}
        byte = {int(vocabulary.id_to_piece(i)[3:-1], 16): log[i] for i in ids if vocabulary.is_byte(i)}
        pieces = {vocabulary.id_to_piece(i): p for i, p in log.items() if not vocabulary.is_byte(i)}
        return cls(pieces, [byte.get(b, -whole) for b in range(256)], total, distinct)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)

    def spelled(self, word: str) -> float:
        """Log probability of spelling a word: the sum over all its segmentations."""
        text = _WORD_START + word
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(text[start:end])
                if piece is not None:
                    ways.append(forward[start] + piece)
            if text[end - 1] not in self.pieces:  # spelled in bytes
                ways.append(forward[end - 1] + sum(self.byte[b] for b in text[end - 1].encode()))
            top = max(ways)
            forward.append(top + math.log(sum(math.exp(w - top) for w in ways)) if len(ways) > 1 else top)
        return forward[-1]

    def word(self, word: str, count: int) -> float:
        """Log probability of a word that training documents hold ``count`` times."""
        spelled = self.spelled(word)
        if not self.total:
            return spelled
        rest = math.log(DISCOUNT * self.distinct / self.total) + spelled
        if not count:
            return rest
        own = math.log((count - DISCOUNT) / self.total)
        return max(own, rest) + math.log1p(math.exp(-abs(own - rest)))


def _word_values(parts: DataFrame, model: SubwordModel) -> DataFrame:
    """Back to each chunk: its words' training counts and log probabilities, by slot."""

    def value(slot: pd.DataFrame) -> pd.DataFrame:
        known = {w: (n, model.word(w.decode(), n)) for w, n in _totals(slot).items()}
        rows = []
        for chunk, words in zip(slot["chunk"], slot["words"]):
            counts, logs = zip(*map(known.__getitem__, words.split(b"\n")))
            rows.append((chunk, slot["slot"].iat[0], np.array(counts, np.int64).tobytes(), np.array(logs, np.float32).tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "slot", "counts", "logs"])

    return parts.groupBy("slot").applyInPandas(value, "chunk string, slot int, counts binary, logs binary")


def score_documents(df: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", held_out: str = "false") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``held_out`` is false.

    ``held_out`` is an SQL condition over the columns of ``df``. Returns
    ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (single
    words with add-one smoothing) and ``score`` (the subword model), one row
    per input row. A null text is empty: it has only its end.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    docs = df.select(
        F.col(id_col).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    bits = slot_bits(df, text_col)
    chunks = stored(_pack(docs, bits), "lm_chunks")
    parts = chunks.select("chunk", F.explode("parts").alias("part")).select("chunk", "part.*").repartition(2**bits, "slot")
    uses = {r["piece"]: r["n"] for r in _count_pieces(parts, vocabulary).collect()}  # at most the vocabulary's size
    ends = chunks.agg(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    distinct, total = uses.pop(-2, 0) + (ends > 0), uses.pop(-1, 0) + ends
    model = SubwordModel.learn(vocabulary, uses, total, distinct)
    end = math.log10(max(ends, 1) / max(total, 1))
    values = _word_values(parts, model).groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("slot", "counts", "logs"))).alias("values"))
    schema = T.StructType(
        [
            T.StructField(id_col, df.schema[id_col].dataType),
            T.StructField("held_out", T.BooleanType()),
            *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
            *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")],
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, places = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in ((2, np.int64), (3, np.int32)))
                values = batch.column(4)[i].as_py() or []
                counts = np.frombuffer(b"".join(v["counts"] for v in values), np.int64)[places]
                logs = np.frombuffer(b"".join(v["logs"] for v in values), np.float32)[places]
                doc, n = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
                seen = np.bincount(doc, counts > 0, n).astype(np.int64) + (ends > 0)
                base = np.bincount(doc, np.log10(counts + 1.0), n) + math.log10(ends + 1) - (sizes + 1) * math.log10(total + distinct + 1)
                score = np.bincount(doc, logs, n) / math.log(10) + end
                columns = [sizes + 1, seen, np.full(n, total), base, score]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, batch.column(1)[i].values, *map(pa.array, columns)], schema.names
                )

    joined = chunks.join(values, "chunk", "left")
    return joined.select("ids", "held", "sizes", "places", "values").mapInArrow(run, schema)
