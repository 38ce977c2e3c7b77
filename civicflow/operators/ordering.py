"""Global ordering and top-k helpers.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_row_number` instead range-partitions the sort across the
cluster and numbers rows from per-partition counts, the way
``RDD.zipWithIndex`` does, so no task ever holds more than its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.sources.tables import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_position") -> DataFrame:
    """Number all rows from 1 in ``order``; the result stays in that order.

    The sorted rows are checkpointed to the shared folder, so the numbering
    survives executor loss and both passes see the same partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    offsets, running = [], 0
    for r in counts:
        offsets.append((int(r["_part"]), running))
        running += int(r["count"])
    offsets_df = spark.createDataFrame(offsets, "_part long, _offset long")
    low = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets_df), "_part")
        .withColumn(name, F.col("_offset") + low + 1)
        .drop("_part", "_offset", "_mid")
    )
    return numbered.select(name, *[c for c in numbered.columns if c != name])


def sort_newest_first(df: DataFrame, ts: str = "created_date", key: str = "unique_key") -> DataFrame:
    """Rows by ``ts`` descending with NULL first, ties by ``key`` ascending."""
    return df.orderBy(F.desc_nulls_first(ts), F.asc_nulls_last(key))
