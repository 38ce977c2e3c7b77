"""Near-duplicate documents by SuperMinHash sketches of their four-word shingles.

Every shingle visits the places of the sketch in an order of its own and offers
each its rank in that order plus a random fraction; a place keeps the least
offer. As all places share the shingles evenly, sketches vary less than with
independent hashes. Once every place holds an offer below the next rank, no
later one can win, so a text of many shingles needs only one or two ranks.

Sketches are cut into bands. Texts with an equal band and mostly equal sketches
are candidates, and their full shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.forest import probable_links
from civicflow.llm.shingles import Shingles, confirmed_links
from civicflow.llm.tables import stored
from civicflow.llm.words import doc_groups, mix

SHINGLES = Shingles(4, lower=True)
SIMILARITY = 0.8
#: Places of a sketch; a power of two, so that an odd step visits each once.
PLACES = 128
RECALL = 0.9999
_RANK_BITS = 24
_STEP = 0x9E3779B97F4A7C15


def sketches(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of every set; ``keys`` lists the sets one after another, from ``starts``."""
    sizes = np.diff(starts, append=len(keys))
    offers = np.full((len(starts), PLACES), 2**31, np.uint32)
    row = np.repeat(np.arange(len(starts)) * PLACES, sizes)
    spread = mix(keys)
    first, step = (spread & np.uint64(0xFFFF)).astype(np.int64), (spread >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.int64) | 1
    for rank in range(PLACES):
        place = row + (first + rank * step) % PLACES
        fraction = mix(keys + np.uint64((rank + 1) * _STEP % 2**64)) >> np.uint64(64 - _RANK_BITS)
        np.minimum.at(offers.ravel(), place, fraction.astype(np.uint32) + np.uint32(rank << _RANK_BITS))
        going = (offers.max(axis=1) >= (rank + 1) << _RANK_BITS)[row // PLACES]
        if not going.any():
            break
        if not going.all():
            keys, row, first, step = keys[going], row[going], first[going], step[going]
    return offers


def _sketched(docs: DataFrame) -> DataFrame:
    """Per document with a word: a digest of its words, its number of shingles and a byte per place of its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches):
            keys, doc = SHINGLES.sets(SHINGLES.words(texts))
            if not len(keys):
                continue
            full, starts, sizes = np.unique(doc, return_index=True, return_counts=True)
            made = sketches(keys, starts).astype(np.uint8)
            digests = [hashlib.blake2b(b" ".join(texts[i].lower().split()), digest_size=16).digest() for i in full.tolist()]
            columns = [pa.array(digests, pa.binary()), pa.array(sizes), pa.array([x.tobytes() for x in made], pa.binary())]
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(full)), *columns], ["id", "digest", "n_shingles", "sketch"])

    return docs.mapInArrow(run, "id long, digest binary, n_shingles long, sketch binary")


def duplicate_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their shingle sets, in lower case, have a Jaccard
    similarity of at least 0.8. ``component_id`` is the smallest id that links
    lead to, and ``kept`` says whether it is the document's own. Ids are unique
    integers; of rows that share one, a single text is compared. A text of one
    to three words is one shingle. Texts without a word, and rows without an
    id, are linked with nothing.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(_sketched(docs), "super_sketches")
    texts = stored(
        rows.filter("id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")),
        "super_texts",
    )
    found = confirmed_links(docs, texts, probable_links(texts, PLACES, SIMILARITY, RECALL), SHINGLES, SIMILARITY)
    roots = components(found.select("id", "low")).withColumnRenamed("id", "text_id")
    judged = texts.join(roots, "text_id", "left").select("digest", F.coalesce("root", "text_id").alias("component_id"))
    linked = rows.filter("id IS NOT NULL").join(judged, "digest").select("id", "n_shingles", "component_id")
    has_word = F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    empty = docs.filter(~has_word).select("id", F.lit(0).cast("long").alias("n_shingles"), F.col("id").alias("component_id"))
    unnamed = rows.filter("id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    kind = df.schema[id_col].dataType
    return linked.union(empty).union(unnamed).select(
        F.col("id").cast(kind).alias(id_col),
        "n_shingles",
        F.col("component_id").cast(kind).alias("component_id"),
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
