"""Drawing the documents that look most like a target corpus.

Texts are bags of hashed words and word pairs. A bucket that the target uses
more often than the corpus raises a document's weight. The draw adds seeded
Gumbel noise to the weights and takes the highest, which samples documents
without replacement, in proportion to their importance.

Hashes are CRC-32. A checksum is the XOR of what each byte adds, which depends
only on the byte and its distance from the end, and of a constant for the
length. So one table and one grouped XOR give the checksums of all features at
once. Features longer than the table are folded block by block.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import stored, whole_row
from civicflow.llm.words import doc_groups
from civicflow.operators.ordering import global_row_number

BUCKETS = 10_000
#: Words that a document needs to be drawn.
MIN_WORDS = 20
#: Distances from a feature's end that the table covers.
REACH = 64
#: Bytes of text hashed at once; the working arrays then stay in the processor's cache.
_GROUP_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[:128] = [chr(b).isalnum() for b in range(128)]
_BLANK = 32


def _after_zeros(state: np.ndarray, step: np.ndarray) -> np.ndarray:
    """CRC registers after one more zero byte; ``step`` is the classic table of 256 bytes."""
    return (state >> np.uint32(8)) ^ step[state & np.uint32(255)]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each byte adds at each distance, the constant of each length, and the step of one zero byte."""
    start = zlib.crc32(b"\0")
    low = np.array([zlib.crc32(bytes([b])) ^ start for b in range(256)], np.uint32)
    rows = [low]
    for _ in range(REACH - 1):
        rows.append(_after_zeros(rows[-1], low))
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
    return np.stack(rows), lengths, low


_ADDS, _LENGTHS, _STEP = _tables()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every non-empty span of ``data``; spans may overlap."""
    lengths = ends - starts
    # The leading blocks of long spans; what they add moves on by whole blocks of zeros.
    folded = np.zeros(len(starts), np.uint32)
    constant = _LENGTHS[np.minimum(lengths, REACH)]
    far = np.flatnonzero(lengths > REACH)
    head = np.where(lengths > REACH, (lengths - 1) % REACH + 1, lengths)
    at = starts.copy()
    while True:
        cut = np.concatenate([[0], np.cumsum(head)])
        if not cut[-1]:
            break
        place = np.arange(cut[-1], dtype=np.int32)
        distance = np.repeat((cut[1:] - 1).astype(np.int32), head) - place
        byte = data[np.repeat((at - cut[:-1]).astype(np.int32), head) + place]
        adds = _ADDS.take((distance << 8) + byte)
        full = np.flatnonzero(head)
        folded[full] ^= np.bitwise_xor.reduceat(adds, cut[full])
        at = at + head
        far = far[at[far] < ends[far]]
        if not len(far):
            break
        head = np.zeros(len(at), np.int64)
        head[far] = REACH
        for _ in range(REACH):
            folded[far] = _after_zeros(folded[far], _STEP)
    for i in np.flatnonzero(lengths > REACH):
        constant[i] = zlib.crc32(bytes(int(lengths[i])))
    return folded ^ constant


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, the text that each belongs to, and the words of each text.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    data = _LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    bounds = 1 + np.cumsum([0, *[len(t) + 1 for t in texts]])
    doc = np.searchsorted(bounds, starts, "right") - 1
    # The same words with one blank after each, so that a pair is one span.
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    joined = np.full(int(after[-1]) if len(after) else 0, _BLANK, np.uint8)
    joined[np.delete(np.arange(len(joined)), after - 1)] = data[inside]
    first, last = after - lengths, after - 1
    pair = np.flatnonzero(doc[1:] == doc[:-1])
    sums = crc32_spans(joined, np.concatenate([first, first[pair]]), np.concatenate([last, last[pair + 1]]))
    return (sums % BUCKETS).astype(np.int64), np.concatenate([doc, doc[pair]]), np.bincount(doc, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks pass on one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, group in doc_groups(batches, _GROUP_BYTES):
            total += np.bincount(features(group)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Thousandths of Gumbel noise that depends on the id and the seed alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns), ``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` for every row of ``docs``.

    ``target`` has the texts to resemble, in ``text_col``. ``weight`` is the mean
    gain of a document's features; without any it is 0. Null texts are empty.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches, _GROUP_BYTES):
            bucket, doc, words = features(texts)
            n = np.bincount(doc, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, doc, gain[bucket])
            weight = total // np.maximum(n, 1)
            score = weight + np.array([noise(i, seed) for i in rows.column(1).to_pylist()], np.int64)
            columns = [rows.column(0), rows.column(1), *map(pa.array, (words, n, weight, score))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "id", "n_words", "n_features", "weight", "score"]
    asked = docs.select(whole_row(docs, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = asked.drop("text").schema
    for name in names[2:]:
        schema = schema.add(name, "long")
    return asked.mapInArrow(run, schema)


def draw(docs: DataFrame, target: DataFrame, percent: int, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id_col``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw, or NULL if not drawn.

    Takes ``percent`` of the documents that have at least 20 words, those with
    the highest score; ties go to the smaller id. Rows that share an id are
    judged one by one. Reruns agree.
    """
    slim = docs.select(F.col(id_col), F.col(text_col))
    scored = stored(importance_scores(slim, target, seed, id_col, text_col).drop("row"), "importance")
    fits = F.col("n_words") >= MIN_WORDS
    taken = scored.filter(fits).count() * percent // 100
    ranked = global_row_number(scored, [F.desc(fits), F.desc("score"), F.asc_nulls_last("id")], "place")
    rank = F.when(fits & (F.col("place") <= taken), F.col("place")).cast("long")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
