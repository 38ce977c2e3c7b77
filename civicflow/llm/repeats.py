"""Removal of exact word passages that repeat anywhere in a corpus.

Blocks of ten words at fixed places index every text, and every run of ten
words probes that index. Any repeated passage of twenty words holds a whole
block of its earlier copy, so every repeat is hit. Around the hits, runs of
twenty words are compared by their full hash; those with an earlier copy go,
and overlapping runs add up to the longest exact repeats.

Keys travel packed, one row per slot and group of documents. What a group has
many times is settled inside it and travels once, so a very common passage
costs one entry per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import slot_bits
from civicflow.llm.words import covered, doc_groups, mix, words_of

WINDOW = 20
BLOCK = 10
PACK_BYTES = 4 << 20
_PACKED = "slot int, settled boolean, docs binary, sizes binary, keys binary"
_NO_ID = -(2**63)
_INDEXED = np.uint32(1)  # flag of a short key whose run is an index block


def _pack(slot: np.ndarray, doc: np.ndarray, keys: np.ndarray, ids: np.ndarray, settled: bool) -> Iterator[dict]:
    """One row per slot: its documents, how many keys each has, and the keys."""
    order = np.lexsort((doc, slot))
    slot, doc, keys = slot[order], doc[order], keys[order]
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(slot)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            docs, sizes = np.unique(doc[a:b], return_counts=True)
            packed = [ids[docs], sizes.astype(np.int32), keys[a:b]]
            yield {"slot": int(slot[a]), "settled": settled} | {
                name: x.tobytes() for name, x in zip(("docs", "sizes", "keys"), packed)
            }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("slot", pa.int32()), ("settled", pa.bool_()), *[(c, pa.binary()) for c in ("docs", "sizes", "keys")]]
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _unpack(slot: pd.DataFrame, dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of packed rows, the entry that each belongs to, and the entries' ids."""
    ids, sizes, keys = (
        np.concatenate([np.frombuffer(x, t) for x in slot[c]])
        for c, t in (("docs", np.int64), ("sizes", np.int32), ("keys", dtype))
    )
    return keys, np.repeat(np.arange(len(ids)), sizes), ids


def _marked(packed: DataFrame, bits: int, dtype: type, mark: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``id`` and ``keys`` of the documents whose keys are settled or marked by ``mark(keys, ids)`` within a slot.

    The answers travel packed too, now by slots of documents.
    """

    def judge(slot: pd.DataFrame) -> pd.DataFrame:
        slot = slot.sort_values("settled")
        keys, owner, ids = _unpack(slot, dtype)
        unsettled = sum(map(len, slot.loc[~slot["settled"], "keys"])) // np.dtype(dtype).itemsize
        found = np.ones(len(keys), bool)
        found[:unsettled] = mark(keys[:unsettled], ids[owner[:unsettled]])
        home = (mix(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
        owner = owner[found]
        return pd.DataFrame(_pack(home[owner], owner, keys[found], ids, True), columns=columns)

    def gather(slot: pd.DataFrame) -> pd.DataFrame:
        keys, owner, ids = _unpack(slot, dtype)
        order = np.argsort(ids[owner], kind="stable")
        keys, own = keys[order], ids[owner][order]
        starts = _runs(own)
        ends = [*starts[1:].tolist(), len(own)]
        return pd.DataFrame({"id": own[starts], "keys": [keys[a:b].tobytes() for a, b in zip(starts.tolist(), ends)]})

    columns = packed.columns
    answers = packed.repartition(2**bits, "slot").groupBy("slot").applyInPandas(judge, _PACKED)
    return answers.repartition(2**bits, "slot").groupBy("slot").applyInPandas(gather, "id long, keys binary")


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """31 bits of each key after the slot's, with room for a flag in the lowest bit."""
    return ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32) & ~_INDEXED


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.zeros(0, np.int64)


def _block_hits(docs: DataFrame, bits: int) -> DataFrame:
    """Runs of ten words that also occur elsewhere, where at least one copy is an index block."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches, PACK_BYTES):
            w = words_of(texts)
            at, keys = w.windows(BLOCK)
            if not len(at):
                continue
            doc, indexed = w.doc[at], (at - w.first[w.doc[at]]) % BLOCK == 0
            order = np.argsort(keys, kind="stable")
            starts = _runs(keys[order])
            sizes = np.diff(starts, append=len(keys))
            flags = np.logical_or.reduceat(indexed[order], starts)
            once, again = order[starts], order[np.repeat(sizes > 1, sizes)]
            ids = rows.column(0).to_numpy()
            slots = (keys >> np.uint64(64 - bits)).astype(np.int32)
            short = _short(keys, bits)
            yield _batch(
                [
                    *_pack(slots[once], doc[once], short[once] | _INDEXED * flags, ids, False),
                    *_pack(slots[again], doc[again], short[again], ids, True),
                ]
            )

    def mark(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        starts = _runs(keys[order] >> 1)
        sizes = np.diff(starts, append=len(keys))
        hit = np.zeros(len(keys), bool)
        if len(keys):
            flags = np.logical_or.reduceat((keys[order] & _INDEXED).astype(bool), starts)
            hit[order] = np.repeat((sizes > 1) & flags, sizes)
        return hit

    return _marked(docs.mapInArrow(probe, _PACKED), bits, np.uint32, mark)


def _member(lists: pa.Array, doc: np.ndarray, keys: np.ndarray, clear: int = 0) -> np.ndarray:
    """Which of ``keys`` are among those that ``lists`` packs for their own document, without the bits ``clear``."""
    cuts = np.searchsorted(doc, np.arange(len(lists) + 1))
    found = np.zeros(len(keys), bool)
    for i, listed in enumerate(lists.to_pylist()):
        if listed and cuts[i] < cuts[i + 1]:
            own = np.frombuffer(listed, keys.dtype) & ~keys.dtype.type(clear)
            found[cuts[i] : cuts[i + 1]] = np.isin(keys[cuts[i] : cuts[i + 1]], own)
    return found


def _earlier_copies(docs: DataFrame, hits: DataFrame, bits: int) -> DataFrame:
    """Per document, the runs of twenty words around its hits that a smaller id has too."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches, PACK_BYTES):
            w = words_of(texts)
            at, keys = w.windows(BLOCK)
            hit = np.zeros(len(w.hashes) + WINDOW, np.int64)
            hit[at] = _member(rows.column(1), w.doc[at], _short(keys, bits), _INDEXED)
            total = np.concatenate([[0], np.cumsum(hit)])
            at, keys = w.windows(WINDOW)
            near = total[at + WINDOW - BLOCK + 1] > total[at]
            at, keys = at[near], keys[near]
            if not len(at):
                continue
            ids, doc = rows.column(0).to_numpy(), w.doc[at]
            order = np.lexsort((ids[doc], keys))
            starts = _runs(keys[order])
            first = np.repeat(ids[doc[order[starts]]], np.diff(starts, append=len(keys)))
            once, later = order[starts], order[ids[doc[order]] > first]
            slots = (keys >> np.uint64(64 - bits)).astype(np.int32)
            yield _batch(
                [
                    *_pack(slots[once], doc[once], keys[once], ids, False),
                    *_pack(slots[later], doc[later], keys[later], ids, True),
                ]
            )

    def mark(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, keys))
        starts = _runs(keys[order])
        later = np.zeros(len(keys), bool)
        later[order] = ids[order] > np.repeat(ids[order[starts]], np.diff(starts, append=len(keys)))
        return later

    near = docs.join(hits, "id").select("id", "keys", "text")
    return _marked(near.mapInArrow(extend, _PACKED), bits, np.uint64, mark)


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that lie in a run of twenty words with an earlier copy.

    Earlier means a smaller ``id_col`` (an integer; null before all), or an
    earlier start in the same document. Runs are judged on the input, not on
    what is left. Returns ``id_col``, ``n_words``, ``n_removed`` and ``text``
    (the kept words, joined by one blank), one row per input row. A null text
    has no words. Rows that share an id count as the same document.
    """
    bits = slot_bits(df, text_col)
    docs = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    copies = _earlier_copies(docs, _block_hits(docs, bits), bits)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches):
            w = words_of(texts)
            at, keys = w.windows(WINDOW)
            doc = w.doc[at]
            gone = _member(rows.column(1), doc, keys)
            order = np.lexsort((at, keys, doc))
            again = (keys[order][1:] == keys[order][:-1]) & (doc[order][1:] == doc[order][:-1])
            gone[order[1:][again]] = True
            lost = covered(at[gone], WINDOW, len(w.hashes))
            removed = np.bincount(w.doc[lost], minlength=len(texts))
            first, kept = w.first, []
            for i, text in enumerate(texts):
                words = text.split()
                if removed[i]:
                    words = [x for x, out in zip(words, lost[first[i] : first[i + 1]].tolist()) if not out]
                kept.append(b" ".join(words).decode())
            columns = [rows.column(0), *map(pa.array, (np.diff(first), removed, kept))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])

    joined = docs.join(copies, "id", "left").select("id", "keys", "text")
    result = joined.mapInArrow(remove, "id long, n_words long, n_removed long, text string")
    own_id = F.nullif("id", F.lit(_NO_ID)).cast(df.schema[id_col].dataType)
    return result.select(own_id.alias(id_col), "n_words", "n_removed", "text")
