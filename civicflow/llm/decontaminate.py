"""Finding benchmark items inside documents, for their removal from training data.

A document holds an item if one of its runs of as many words resembles the item
by the weighted similarity of their five-word shingles. Such a run can lack only
a small share of the item's shingles, so it has at least one of any few that
together weigh more than that share. These anchors are looked up at every word,
and the documents that have one are compared exactly: no edited item is missed.

Items stay in tables of their own, however many there are. Documents are read
once to look for anchors, against a table of bits whose size is fixed, and once
more where one was found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.tables import stored, whole_row
from civicflow.llm.words import doc_groups, words_of

SHINGLE = 5
SIMILARITY = 0.8

_PUNCTUATION = re.compile(r"[\W_]+")
#: Leading bits of a shingle's hash that are looked up at every word.
_TABLE_BITS = 22


def plain(text: str) -> bytes:
    """Words in lower case without punctuation, as UTF-8."""
    return _PUNCTUATION.sub(" ", text.lower()).strip().encode()


def _item_shingles(items: DataFrame) -> DataFrame:
    """``number``, ``size`` in words, ``key`` and its ``count`` for every distinct shingle of every item.

    An item of fewer than five words is one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches):
            w = words_of([plain(t.decode()) for t in texts])
            sizes = np.diff(w.first)
            for width in range(1, SHINGLE + 1):
                at, keys = w.windows(width)
                own = np.minimum(sizes[w.doc[at]], SHINGLE) == width
                if own.any():
                    pairs, counts = np.unique(np.stack([w.doc[at[own]].astype(np.uint64), keys[own]]), axis=1, return_counts=True)
                    item = pairs[0].astype(np.int64)
                    columns = [rows.column(0).take(pa.array(item)), *map(pa.array, (sizes[item], pairs[1].view(np.int64), counts))]
                    yield pa.RecordBatch.from_arrays(columns, ["number", "size", "key", "count"])

    return items.mapInArrow(run, "number long, size long, key long, count long")


def item_index(items: DataFrame) -> DataFrame:
    """``number``, ``size``, ``shingles`` (key, count, weight) and ``anchors`` of every item with a word.

    ``items`` has ``number`` and ``text``. A shingle weighs 1 divided by the
    number of items that hold it.
    """
    found = stored(_item_shingles(items), "item_shingles")
    weights = found.groupBy("key").agg((1 / F.count("*")).alias("weight"))
    shingles = F.array_sort(F.collect_list(F.struct("key", "count", "weight"))).alias("shingles")
    rows = found.join(weights, "key").groupBy("number", "size").agg(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for row in batch.column(2):
                keys, counts, weight = _arrays(row)
                order = np.lexsort((keys, -weight))
                heavy = (weight * counts)[order]
                before = np.cumsum(heavy) - heavy
                chosen.append(keys[order[before <= (1 - SIMILARITY) * heavy.sum() + 1e-6]].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int64()))], [*batch.schema.names, "anchors"])

    return stored(rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("anchors", T.ArrayType(T.LongType()))])), "item_index")


def _arrays(shingles: pa.ListScalar) -> list[np.ndarray]:
    """Keys, counts and weights of an item's shingles."""
    return [shingles.values.field(i).to_numpy() for i in range(3)]


def _anchors_met(texts: DataFrame, anchors: DataFrame, widths: list[int]) -> DataFrame:
    """``text_key`` and ``number`` where a text has one of an item's anchors."""
    place = F.shiftrightunsigned("key", 64 - _TABLE_BITS)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[[r[0] for r in anchors.select(place).distinct().collect()]] = True  # at most one row per place
    packed = np.packbits(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.unpackbits(packed).astype(bool)
        for rows, group in doc_groups(batches):
            w = words_of([plain(t.decode()) for t in group])
            for width in widths:
                at, keys = w.windows(width)
                hit = np.flatnonzero(maybe[keys >> np.uint64(64 - _TABLE_BITS)])
                if len(hit):
                    doc = pa.array(w.doc[at[hit]])
                    yield pa.RecordBatch.from_arrays([rows.column(0).take(doc), pa.array(keys[hit].view(np.int64))], ["text_key", "key"])

    return texts.mapInArrow(run, "text_key binary, key long").join(anchors, "key").select("text_key", "number").distinct()


def best_run(keys: np.ndarray, item: list[np.ndarray], length: int) -> tuple[int, float]:
    """Start and similarity of the run of ``length`` shingles most like ``item``; runs may be cut off at both ends.

    Shingles that the item lacks weigh 1.
    """
    held, counts, weights = item
    own = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    inside = held[own] == keys
    weight = np.where(inside, weights[own], 1.0)
    at, own = np.flatnonzero(inside), own[inside]

    # A shingle that the item has n times counts in runs that hold fewer than n earlier ones.
    order = np.argsort(own, kind="stable")
    at, own = at[order], own[order]
    nth = np.arange(len(at)) - counts[own]
    full = (nth >= 0) & (own[nth] == own)
    since = np.maximum(at - length + 1, np.where(full, at[nth] + 1, -length))
    starts = np.arange(1 - length, len(keys))
    gain = np.bincount(since + length - 1, weight[at], minlength=len(starts) + 1)
    loss = np.bincount(at + length, weight[at], minlength=len(starts) + 1)
    shared = np.cumsum(gain - loss)[: len(starts)]
    total = np.concatenate([np.zeros(1), np.cumsum(weight)])
    run = total[np.minimum(starts + length, len(keys))] - total[np.maximum(starts, 0)]
    alike = np.round(shared / (float(weights @ counts) + run - shared), 9)
    best = int(np.argmax(alike))
    return max(int(starts[best]), 0), float(alike[best])


def _matches(df: DataFrame, items: DataFrame, text_col: str, item_text: str) -> DataFrame:
    """``row`` (all columns of ``df``), ``text_key``, ``number`` of the item, ``first_word`` and ``similarity``."""
    index = item_index(items.select("number", F.col(item_text).alias("text")))
    widths = [r[0] for r in index.select(F.least("size", F.lit(SHINGLE))).distinct().collect()]  # five at most
    text_key = text_digest(F.col(text_col)).alias("text_key")
    anchors = index.select("number", F.explode("anchors").alias("key"))
    met = stored(_anchors_met(df.select(text_key, F.col(text_col).alias("text")), anchors, widths), "anchors_met")
    asked = met.join(index, "number").groupBy("text_key").agg(F.collect_list(F.struct("number", "size", "shingles")).alias("items"))
    rows = df.select(whole_row(df).alias("row"), text_key, F.col(text_col).alias("text"))
    rows = rows.join(met.select("text_key"), "text_key", "left_semi")  # before the shuffle, if the keys are few
    rows = rows.join(asked, "text_key").select("row", "text_key", "items", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in doc_groups(batches):
            found = []
            for i, text in enumerate(texts):
                w, listed = words_of([plain(text.decode())]), group.column(2)[i].values
                by_width = {}
                for k in range(len(listed)):
                    size = listed.field(1)[k].as_py()
                    width = min(size, SHINGLE)
                    if width not in by_width:
                        by_width[width] = w.windows(width)[1].view(np.int64)
                    place, alike = best_run(by_width[width], _arrays(listed.field(2)[k]), size - width + 1)
                    if alike >= SIMILARITY:
                        found.append((i, listed.field(0)[k].as_py(), place, alike))
            if found:
                doc, *columns = zip(*found)
                kept = [group.column(c).take(pa.array(doc)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], names)

    names = ["row", "text_key", "number", "first_word", "similarity"]
    schema = rows.select("row", "text_key").schema.add("number", "long").add("first_word", "long").add("similarity", "double")
    return rows.mapInArrow(run, schema)


def text_digest(text):
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _numbered(items: DataFrame) -> DataFrame:
    return stored(items.withColumn("number", F.monotonically_increasing_id()), "items")


def find_items(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items that documents hold: ``id_col``, ``item_col``, ``first_word``, ``similarity``.

    One row per document row and item found, at the place that matches best.
    Items may be edited, as long as the similarity is at least 0.8.
    Case and punctuation don't count. Items without a word, and documents that
    are null or empty, match nothing.
    """
    asked = _numbered(items.select(F.col(item_col).alias("item"), F.col(item_text).alias("text")))
    found = _matches(df.select(id_col, text_col), asked, text_col, "text")
    named = found.join(asked.select("number", "item"), "number")
    return named.select(F.col("row")[id_col].alias(id_col), F.col("item").alias(item_col), "first_word", "similarity")


def drop_contaminated(df: DataFrame, items: DataFrame, text_col: str = "text", item_text: str = "text") -> DataFrame:
    """``df`` without the rows whose text holds a benchmark item.

    Every row is judged by its own text, whatever its id.
    """
    asked = _numbered(items.select(F.col(item_text).alias("text")))
    found = _matches(df.select(text_col), asked, text_col, "text").select(F.col("text_key").alias("found"))
    found = stored(found.distinct(), "contaminated_texts")
    rows = df.select(text_digest(F.col(text_col)).alias("text_key"), whole_row(df).alias("row"))
    clean = rows.join(found, F.col("text_key") == F.col("found"), "left_anti")
    return clean.select(*[F.col("row")[c].alias(c) for c in df.columns])
