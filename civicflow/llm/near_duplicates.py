"""Groups of documents whose five-word shingles are nearly the same.

MinHash sketches sort the texts into a forest of tries; those that meet under a
prefix and agree in most of their sketches are candidates. Candidates are
confirmed by their exact Jaccard similarity.

Exact copies are one text throughout. Large groups are compared block by block,
and only counts and spanning links leave a task, never all pairs.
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
from civicflow.llm.tables import stored, whole_row
from civicflow.llm.words import doc_groups, mix

SHINGLES = Shingles(5)
SIMILARITY = 0.8
#: MinHash values in a text's sketch, one byte of each.
VALUES = 144
RECALL = 0.999


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document with a word: a digest of its words, and its MinHash sketch."""
    seeds = np.random.default_rng(7).integers(1, 2**63, VALUES, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches):
            keys, doc = SHINGLES.sets(SHINGLES.words(texts))
            if not len(keys):
                continue
            full = np.unique(doc)
            starts = np.searchsorted(doc, full)
            least = [np.minimum.reduceat((keys ^ seed) * (seed | np.uint64(1)), starts) for seed in seeds]
            sketches = mix(np.stack(least, axis=1)).astype(np.uint8)
            digests = [hashlib.blake2b(b" ".join(texts[i].split()), digest_size=16).digest() for i in full.tolist()]
            columns = [rows.column(0).take(pa.array(full)), pa.array(digests, pa.binary()), pa.array([x.tobytes() for x in sketches], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "sketch"])

    return docs.mapInArrow(run, "id long, digest binary, sketch binary")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` for every row.

    ``n_links`` counts the other documents whose shingles have at least this
    Jaccard similarity, exact copies included. ``class_id`` is the smallest id
    among all documents that such links connect, the document's own if it has
    none. Ids are integers. Texts without a word and rows without an id are
    left alone: no links, and their own id as class. Repeated rows count as copies.
    If rows share an id but not the text, only one of the texts is compared;
    :func:`keep_one_of_each` judges such rows apart.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs.filter("id IS NOT NULL")), "sketches")
    texts = stored(
        sketches.groupBy("digest").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")),
        "texts",
    )
    found = confirmed_links(docs, texts, probable_links(texts, VALUES, similarity, RECALL), SHINGLES, similarity)
    classes = components(found.select("id", "low")).withColumnRenamed("root", "class_id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = (
        texts.select("digest", F.col("text_id").alias("id"), "copies")
        .join(links, "id", "left")
        .join(classes, "id", "left")
        .select(
            "digest",
            F.coalesce("class_id", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    with_words = sketches.select("id", "digest").join(judged, "digest").select("id", "class_id", "n_links")
    has_word = F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    alone = docs.filter(F.col("id").isNull() | ~has_word)
    result = with_words.union(alone.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long")))
    kind = df.schema[id_col].dataType
    return result.select(F.col("id").cast(kind).alias(id_col), F.col("class_id").cast(kind).alias("class_id"), "n_links")


def numbered(df: DataFrame) -> DataFrame:
    """The rows of ``df``, each whole as ``row``, stored under a ``number`` of their own."""
    return stored(df.select(F.monotonically_increasing_id().alias("number"), whole_row(df).alias("row")), "numbered_rows")


def first_of_each(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The ``number`` of one row of each near-duplicate class: the one with the smallest id.

    ``rows`` come from :func:`numbered`. Each is judged by its own text: one of
    repeated rows is among them, and different texts with one id don't affect
    each other. Rows without an id or a word all are.
    """
    own_id, text = F.col("row")[id_col], F.col("row")[text_col]
    found = near_duplicates(rows.select("number", F.when(own_id.isNotNull(), text).alias("text")), "number", **options)
    classes = rows.select("number", own_id.alias("id")).join(found, "number").groupBy("class_id")
    return stored(classes.agg(F.min(F.struct("id", "number")).alias("least")).select(F.col("least.number").alias("number")), "kept_rows")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``df`` with the rows that :func:`first_of_each` names."""
    rows = numbered(df)
    kept = first_of_each(rows, id_col, text_col, **options)
    return rows.join(kept, "number", "left_semi").select(*[F.col("row")[c].alias(c) for c in df.columns])
