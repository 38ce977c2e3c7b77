"""Probably similar texts, found with a forest of tries over their MinHash sketches.

A sketch is a row of small hash values; two texts agree in about as many places
as their shingle sets overlap. Each tree of the forest reads the values of some
places as a label, and sorts texts by it. Texts that share the prefix of a label
are compared by their whole sketches.

How long a prefix must match is decided group by group. Short ones find all
similar texts with few trees, but texts with much common wording crowd together
under them. Such crowds move on to labels twice as long, in as many more trees
as keep the recall. So the work follows the number of texts, and not its
square, even when they share long passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import stored
from civicflow.llm.words import mix

#: Texts under one prefix that are compared at once.
CROWD = 1000
_PAIRS = 1 << 20


def trees_needed(length: int, similarity: float, recall: float) -> int:
    """Trees in which texts of this similarity share a prefix of this length at least once."""
    missed = max(1 - similarity**length, 1e-9)  # equal texts miss none
    return math.ceil(math.log(1 - recall) / math.log(missed))


def short_length(values: int, similarity: float, recall: float) -> int:
    """The longest prefix whose trees find enough without using any value twice."""
    length = 1
    while (length + 1) * trees_needed(length + 1, similarity, recall) <= values:
        length += 1
    return length


def _under_prefixes(texts: DataFrame, places: np.ndarray) -> DataFrame:
    """``tree``, ``prefix``, ``text_id`` and the group's ``size``, where texts share the values at a tree's ``places``."""
    seeds = np.random.default_rng(3).integers(1, 2**63, places.shape[1], dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketches(batch.column(1))
            total = np.zeros((len(sketches), len(places)), np.uint64)
            for place, seed in zip(places.T, seeds):
                total = mix(total + (sketches[:, place] + np.uint64(1)) * seed)
            prefixes = pa.ListArray.from_arrays(
                pa.array(np.arange(len(total) + 1, dtype=np.int32) * len(places)), pa.array(total.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), prefixes], ["text_id", "prefixes"])

    labels = texts.select("text_id", "sketch").mapInArrow(run, "text_id long, prefixes array<long>")
    rows = stored(labels, "labels").select("text_id", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = rows.groupBy("tree", "prefix").agg(F.count("*").alias("size")).filter("size > 1")
    return rows.join(shared, ["tree", "prefix"])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the least one that the pairs connect it with."""
    low = np.arange(n)
    while len(a):
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low[a] == low[b]).all():
            break
    return low


def agreeing(group: np.ndarray, sketches: np.ndarray, floor: float) -> np.ndarray:
    """For each row the least one of its group that a chain of agreeing sketches connects it with.

    Rows of one group are consecutive.
    """
    n = len(group)
    ends = np.searchsorted(group, group, "right")
    a_all, b_all, held = [np.arange(0)], [np.arange(0)], 0
    needed = math.ceil(floor * sketches.shape[1])
    left = np.flatnonzero(ends - np.arange(n) > 1)
    step = 1
    while len(left):
        for part in np.array_split(left, -(-len(left) * sketches.shape[1] // _PAIRS)):
            alike = part[(sketches[part] == sketches[part + step]).sum(axis=1) >= needed]
            a_all.append(alike)
            b_all.append(alike + step)
            held += len(alike)
        if held > _PAIRS:
            low = _spanning(np.concatenate(a_all), np.concatenate(b_all), n)
            a_all, b_all, held = [np.arange(n)], [low], 0
        step += 1
        left = left[left + step < ends[left]]
    return _spanning(np.concatenate(a_all), np.concatenate(b_all), n)


def _alike(groups: DataFrame, texts: DataFrame, floor: float) -> DataFrame:
    """Links ``a``, ``b`` that span the texts of each group whose sketches agree in ``floor`` of their places.

    Groups beyond ``CROWD`` are dealt to blocks, and each pair of blocks is compared.
    """
    dealt = (
        groups.withColumn("blocks", F.ceil(F.col("size") / CROWD).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("text_id", F.xxhash64("tree", "prefix", F.least("block", "other"), F.greatest("block", "other")).alias("part"))
    )
    rows = dealt.join(texts.select("text_id", "sketch"), "text_id").select("part", "text_id", "sketch")

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        part, ids = table["part"].to_numpy(), table["text_id"].to_numpy()
        low = agreeing(part, _sketches(table["sketch"]), floor)
        moved = np.flatnonzero(low != np.arange(len(low)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(0).to_numpy()
            cut = int(np.searchsorted(part, part[-1]))  # the last group may go on in the next batch
            if cut or held and held[-1].column(0)[-1].as_py() != part[0]:
                whole = [*held, batch.slice(0, cut)] if cut else held
                yield links(whole)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(held)

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def probable_links(texts: DataFrame, values: int, similarity: float, recall: float) -> DataFrame:
    """Pairs of text ids that connect all probably similar texts; few others are among them.

    ``texts`` has ``text_id`` and ``sketch``, ``values`` bytes each. Two texts of
    at least ``similarity`` are connected with a probability of ``recall``.
    """
    floor = similarity - 4 * math.sqrt(similarity * (1 - similarity) / values)
    length = short_length(values, similarity, recall)
    trees = trees_needed(length, similarity, recall)
    near = stored(_under_prefixes(texts, np.arange(length * trees).reshape(trees, length)), "prefixes")
    links = _alike(near.filter(F.col("size") <= CROWD), texts, floor)
    crowded = near.filter(F.col("size") > CROWD).select("text_id").distinct()
    if not crowded.isEmpty():
        rng = np.random.default_rng(5)
        places = np.stack([rng.permutation(values)[: 2 * length] for _ in range(trees_needed(2 * length, similarity, recall))])
        apart = texts.join(crowded, "text_id")
        links = links.union(_alike(_under_prefixes(apart, places), apart, floor))
    return stored(links.distinct(), "probable_links")
