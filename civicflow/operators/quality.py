"""Data checks on clean rows: a one-pass report and a quarantine split.

Nothing is dropped by the report; the quarantine holds one row per failed
check so a row failing two checks appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _missing():
    return F.col("created_date").isNull() | F.col("closed_date").isNull()


def _closed_before():
    return F.col("closed_date") < F.col("created_date")


def _negative():
    return F.col("closed_in_days") < 0


def check_timestamps_present(clean: DataFrame) -> DataFrame:
    """Rows missing a creation or close time."""
    return clean.agg(F.count_if(_missing()).alias("violations"))


def check_closed_after_created(clean: DataFrame) -> DataFrame:
    """Rows closed strictly before they were created (equal times pass)."""
    return clean.agg(F.count_if(_closed_before()).alias("violations"))


def check_non_negative_duration(clean: DataFrame) -> DataFrame:
    """Rows with a negative ``closed_in_days``."""
    return clean.agg(F.count_if(_negative()).alias("violations"))


def check_min_rows(clean: DataFrame, n: int = 1) -> DataFrame:
    """1 when there are fewer than ``n`` rows, else 0."""
    return clean.agg(F.when(F.count(F.lit(1)) >= n, 0).otherwise(1).cast("long").alias("violations"))


def quality_report(clean: DataFrame, min_rows: int = 1) -> DataFrame:
    """Four checks with violation counts and verdicts, from one aggregate."""
    counts = clean.agg(
        F.count_if(_missing()).alias("timestamps_present"),
        F.count_if(_closed_before()).alias("closed_after_created"),
        F.count_if(_negative()).alias("non_negative_duration"),
        F.count(F.lit(1)).alias("_rows"),
    ).withColumn("min_rows", F.when(F.col("_rows") >= min_rows, 0).otherwise(1).cast("long"))
    names = ["timestamps_present", "closed_after_created", "non_negative_duration", "min_rows"]
    rows = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])
        ).alias("c")
    ).select("c.*")
    return rows.withColumn("passed", F.col("violations") == 0)


QUARANTINE_COLUMNS = ["unique_key", "created_date", "closed_date", "closed_in_days"]


def failed_checks(clean: DataFrame) -> DataFrame:
    """Adds ``reasons``: the array of checks each row fails (empty when none)."""
    reasons = F.filter(
        F.array(
            F.when(_missing(), F.lit("missing_timestamp")),
            F.when(_closed_before(), F.lit("closed_before_created")),
            F.when(_negative(), F.lit("negative_duration")),
        ),
        lambda r: r.isNotNull(),
    )
    return clean.withColumn("_reasons", reasons)


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """One row per (clean row, failed check), with its reason."""
    return tagged.select(*QUARANTINE_COLUMNS, F.explode("_reasons").alias("reason"))


def passing_rows(tagged: DataFrame) -> DataFrame:
    """Clean rows that fail no check, with the clean table's columns."""
    return tagged.where(F.size("_reasons") == 0).drop("_reasons")
