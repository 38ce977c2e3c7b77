"""Intermediate tables, and rows carried whole past joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.sources.tables import table_replace, work_path

#: Bytes of text whose words share a slot.
SLOT_BYTES = 8 << 20
#: Bits that mark which keys a join will find, in words of 64.
_KEY_BITS = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts its lineage, survives lost executors, and gives Spark the size
    that decides whether a join may broadcast it.
    """
    return table_replace(df, work_path(df.sparkSession, "llm", name, unique=True))


def whole_row(df: DataFrame, without: str | None = None) -> Column:
    """All columns as one struct, so that no name can clash with a new column."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c != without])


def slot_bits(df: DataFrame, text_col: str = "text") -> int:
    """Bits of a hash that deal the words of all texts to slots of about ``SLOT_BYTES`` of text each.

    The number of slots follows the measured size of the texts, so what a task
    holds at once doesn't grow with them.
    """
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, (size // SLOT_BYTES).bit_length())


def _marked(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_found``, which is false only where ``key`` isn't among those of ``keys``.

    Hashes of the keys mark bits in a table of bounded size, small enough to broadcast.
    """
    if df.schema[key].dataType.simpleString() != keys.schema[key].dataType.simpleString():
        return df.withColumn("_found", F.lit(True))  # a join may match values that hash differently
    slot = F.pmod(F.xxhash64(key), F.lit(_KEY_BITS))
    marks = keys.select(F.shiftright(slot, 6).alias("_word"), (slot % 64).cast("int").alias("bit"))
    marks = marks.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("_bits"))
    joined = df.withColumn("_word", F.shiftright(slot, 6)).join(F.broadcast(marks), "_word", "left")
    return joined.withColumn("_found", F.coalesce(F.getbit("_bits", slot % 64) == 1, F.lit(False)))


def probably_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among those of ``keys``, and a few others.

    A join with ``keys`` afterwards then shuffles few rows in vain, which counts
    where rows hold long texts.
    """
    return _marked(df, keys, key).filter("_found").select(*df.columns)


def joined_where_found(df: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``df`` left joined with ``found``, which has rows for some of the keys only.

    Rows that find nothing stay in their partition, but for a few, so their texts
    are not shuffled. Both tables are read more than once and should be stored.
    """
    others = _marked(df, found, key).filter("NOT _found").select(*df.columns)
    return probably_among(df, found, key).join(found, key, "left").unionByName(others, allowMissingColumns=True)
