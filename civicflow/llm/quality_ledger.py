"""Quality rules evaluated once and stored as a bit mask per document.

:func:`rule_ledger` measures every text and sets one bit per failed rule.
Policies are masks over these bits: changing a policy or asking what one rule
costs needs only the stored ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.words import covered, doc_groups, words_of

REPEAT_WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_lines", "n_stutters"]

#: Rule names and when they fail, over the measures. The position is the bit.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 2 * n_words",
    "shouting": "10 * n_exclaims > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "stuttering": "10 * n_stutters > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

#: Rules that each version of the policy applies.
POLICIES = {
    "base": ["too_short", "repeated_words"],
    "v1": list(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def policy_mask(rules: list[str]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


def measure(texts: list[bytes]) -> np.ndarray:
    """The measures of each text, as one row per text and one column per measure."""
    w = words_of(texts)
    n = len(texts)
    starts, keys = w.windows(REPEAT_WINDOW)
    order = np.lexsort((keys, w.doc[starts]))
    k, d = keys[order], w.doc[starts][order]
    same = (k[1:] == k[:-1]) & (d[1:] == d[:-1])
    twice = np.zeros(len(k), bool)
    twice[1:] |= same
    twice[:-1] |= same
    repeated = covered(starts[order[twice]], REPEAT_WINDOW, len(w.hashes))
    stutter = np.flatnonzero((w.hashes[1:] == w.hashes[:-1]) & (w.doc[1:] == w.doc[:-1]))
    inside = np.zeros(len(w.data) + 1, np.int8)
    inside[w.starts] = 1
    inside[w.ends] = -1
    points = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((w.data & 0xC0) != 0x80)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(flags)])
        return total[w.bounds[1:]] - total[w.bounds[:-1]]

    lines = np.zeros((n, 2), np.int64)
    for i, text in enumerate(texts):
        own = [x for x in text.split(b"\n") if x.strip()]
        lines[i] = len(own) - len(set(own)), len(own)
    return np.stack(
        [
            np.bincount(w.doc, minlength=n),
            per_text(points),
            per_text(_SYMBOL[w.data]),
            lines[:, 0],
            np.bincount(w.doc[repeated], minlength=n),
            per_text(w.data == ord("!")),
            lines[:, 1],
            np.bincount(w.doc[stutter], minlength=n),
        ],
        axis=1,
    ).astype(np.int64)


def rule_ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, all measures, and ``failures``: the bits of the failed rules.

    One row per input row. A null or empty text has zeros and fails as too
    short. Other columns and their names don't matter.
    """
    schema = T.StructType(
        [T.StructField(id_col, df.schema[id_col].dataType), *[T.StructField(m, T.LongType()) for m in MEASURES]]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in doc_groups(batches):
            columns = [pa.array(c) for c in measure(texts).T]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], schema.names)

    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failures = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")
    return df.select(id_col, text_col).mapInArrow(run, schema).withColumn("failures", failures)


def passes(rules: list[str]) -> Column:
    """Whether a ledger row passes the policy made of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablations(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """What each rule of a policy costs, from the ledger alone.

    Per rule: documents that fail it, and documents that only it rejects, so
    that the policy would keep them without it.
    """
    mask = policy_mask(rules)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    by_mask = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("docs"))
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).alias("bit")) for r in rules])
    return (
        by_mask.select("failed", "docs", F.explode(per_rule).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("only_this_rule"),
        )
    )
