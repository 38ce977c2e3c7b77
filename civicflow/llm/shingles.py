"""Word shingles of texts, and exact comparison of candidate texts by them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.tables import probably_among, stored
from civicflow.llm.words import Words, mix, words_of

#: Distinct texts of a candidate group that one task compares with as many others.
BLOCK_TEXTS = 500
_COLUMNS = 8192


@dataclass(frozen=True)
class Shingles:
    """Runs of ``width`` words, in lower case (A-Z only) if ``lower``."""

    width: int = 5
    lower: bool = False

    def words(self, texts: list[bytes]) -> Words:
        return words_of([t.lower() for t in texts] if self.lower else texts)

    def sets(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of all texts and the text of each; fewer words than ``width`` are one shingle."""
        at, keys = w.windows(self.width)
        doc = w.doc[at]
        sizes = np.diff(w.first)
        short = np.flatnonzero((sizes > 0) & (sizes < self.width))
        whole = [_hash_of(w.hashes[a : a + n]) for a, n in zip(w.first[short], sizes[short])]
        keys, doc = np.concatenate([keys, np.array(whole, np.uint64)]), np.concatenate([doc, short])
        order = np.lexsort((keys, doc))
        keys, doc = keys[order], doc[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
        return keys[new], doc[new]


def _hash_of(hashes: np.ndarray) -> int:
    total = np.zeros(1, np.uint64)
    for h in hashes:
        total = mix(total + h)
    return int(total[0])


def _links(keys: np.ndarray, doc: np.ndarray, n: int, similarity: float) -> np.ndarray:
    """Which pairs of ``n`` texts are similar enough, from their distinct shingles."""
    _, column, held = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.cumsum(held > 1) - 1
    inside = held[column] > 1
    row, column = doc[inside], shared[column[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((n, _COLUMNS), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    sizes = np.bincount(doc, minlength=n)
    either = sizes[:, None] + sizes - common
    linked = common >= similarity * either - 1e-6 * either
    np.fill_diagonal(linked, False)
    return linked


def _compare(members: DataFrame, shingles: Shingles, similarity: float) -> DataFrame:
    """Similar documents and spanning links, from rows dealt to ``root``, ``i``, ``j``."""

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        group = group.drop_duplicates("id").sort_values("id")
        keys, doc = shingles.sets(shingles.words([(t or "").encode() for t in group["text"]]))
        linked = _links(keys, doc, len(group), similarity)
        if i != j:  # each block by itself is compared elsewhere
            own = group["block"].to_numpy()
            linked &= own[:, None] != own
        low = np.arange(len(group))
        while True:
            least = np.minimum(low, np.where(linked, low, len(low)).min(axis=1, initial=len(low)))
            if (least == low).all():
                break
            low = least
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "low": ids[low], "links": linked @ group["copies"].to_numpy()})

    return members.groupBy("root", "i", "j").applyInPandas(run, "id long, low long, links long")


def confirmed_links(docs: DataFrame, texts: DataFrame, candidates: DataFrame, shingles: Shingles, similarity: float) -> DataFrame:
    """Similar texts among ``candidates``: ``id``, a smaller linked ``low`` (or itself), and ``links``.

    ``docs`` has ``id`` and ``text``; ``texts`` has the ``text_id`` and number of
    ``copies`` of each distinct text; ``candidates`` has pairs of text ids. All
    texts that candidate pairs connect are compared with each other, large
    groups block by block, so ``links`` counts every similar document.
    """
    groups = components(candidates)
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .join(texts.select(F.col("text_id").alias("id"), "copies"), "id")
        .select("id", "root", "block", "i", "j", "copies")
    )
    compared = probably_among(docs, groups, "id").join(members, "id")
    return stored(_compare(compared, shingles, similarity), "near_links")
