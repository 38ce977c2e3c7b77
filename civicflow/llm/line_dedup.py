"""Removal of passages that repeat line by line across a corpus.

Three consecutive lines form a window. Where a window occurs more than once
anywhere, every occurrence but the first goes; overlapping windows add up, so
a long repeated passage goes as a whole while single common lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import joined_where_found, probably_among, stored, whole_row

WINDOW_LINES = 3


def _line_windows(lines: Column) -> Column:
    """Every run of three lines that hold text: two hashes, and the lines' positions."""
    hashed = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("a"), F.hash(line).alias("b"), F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")).alias("full")))
    full = F.filter(hashed, lambda x: x["full"])
    trios = F.arrays_zip(
        full.alias("x"),
        F.slice(full, 2, F.greatest(F.size(full) - 1, F.lit(0))).alias("y"),
        F.slice(full, 3, F.greatest(F.size(full) - 2, F.lit(0))).alias("z"),
    )
    return F.transform(
        F.filter(trios, lambda t: t["z"].isNotNull()),
        lambda t: F.struct(
            F.xxhash64(t["x"]["a"], t["y"]["a"], t["z"]["a"]).alias("key"),
            F.hash(t["x"]["b"], t["y"]["b"], t["z"]["b"]).alias("check"),
            F.array(t["x"]["at"], t["y"]["at"], t["z"]["at"]).alias("at"),
        ),
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of ``docs`` (``id``, ``text``) that occur more than once, and a few others.

    Each has the ``id``, two hashes of the lines, and their positions ``at``. To
    find them, only one hash of every window is shuffled.
    """
    windows = docs.select("id", F.explode(_line_windows(F.split("text", "\n"))).alias("w")).select("id", "w.*")
    windows = stored(windows, "line_windows")
    repeated = windows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    return stored(probably_among(windows, repeated, "key"), "repeated_windows")


def repeated_lines(windows: DataFrame) -> DataFrame:
    """Positions of the lines to remove, as ``id`` and ``lines``, for documents that have any.

    First means the smallest ``id``, then the earliest line.
    """
    place = F.struct("id", F.col("at")[0].alias("at"))
    first = (
        windows.groupBy("key", "check")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last")
        .drop("last")
    )
    later = windows.join(first, ["key", "check"]).filter(place > F.col("first"))
    return later.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("lines"))


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines at these positions; all of it if ``lines`` is null."""
    all_lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), lines)
    return F.when(lines.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: all_lines[i]), "\n"))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", spared: float | None = None) -> DataFrame:
    """``df`` with the repeated passages cut from ``text_col``, and all else as it was.

    The occurrence that stays is the one with the smallest ``id_col`` (null
    before all), then the earliest. One output row per input row. A null text
    stays null; texts of fewer than three lines, and texts without repeats, stay
    as they are. Different texts that share an id are judged apart; repeated
    rows count as one document and so stay alike.

    Documents that would lose the share ``spared`` of their lines or more are
    copies as a whole. They stay untouched, and no other text is cut for them.
    """
    own_id = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    docs = df.select(own_id.alias("id"), F.col(text_col).alias("text"), whole_row(df, text_col).alias("row"))
    windows = repeated_windows(docs)
    if spared is not None:
        lengths = docs.select("id", F.size(F.split("text", "\n")).alias("n"))
        copies = repeated_lines(windows).join(lengths, "id").filter(F.size("lines") >= spared * F.col("n"))
        windows = windows.join(stored(copies.select("id").distinct(), "mostly_copied"), "id", "left_anti")
    joined = joined_where_found(docs, stored(repeated_lines(windows), "repeated_lines"), "id")
    text = without_lines(F.col("text"), F.col("lines"))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in df.columns])
