"""Delivered CSV pages: pick each page's final attempt, parse and type it.

A delivery arrives as fetch attempts of pages of daily slices. Each final
page body is a CSV file with a header. Bodies are split into records and
parsed where they are, so a delivery of any number of pages makes no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schema import CSV_HEADER, RAW_COLUMNS, SYSTEM_FIELDS

PAGE_KEY = ["slice_start", "page_no"]

#: One CSV record: text outside quotes up to a line break, and whole quoted fields.
_RECORD = r'((?:[^"\n]++|"[^"]*+")++)'
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class DeliveryIncomplete(RuntimeError):
    """A page's latest attempt did not return status 200."""


def final_attempts(pages: DataFrame) -> DataFrame:
    """One row per page (slice_start, page_no) with attempt counts and the
    highest-numbered attempt's id, status and body.

    The body travels inside one aggregate, so only final bodies are shuffled
    after the map-side partial step.
    """
    last = F.max_by(
        F.struct("page_id", "attempt", "http_status", "body"), F.col("attempt")
    )
    return (
        pages.groupBy(*PAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("http_status") != 200).alias("failed_attempts"),
            last.alias("final"),
        )
        .select(
            *PAGE_KEY,
            "attempts",
            "failed_attempts",
            F.col("final.page_id").alias("page_id"),
            F.col("final.attempt").alias("final_attempt"),
            F.col("final.http_status").alias("final_status"),
            F.col("final.body").alias("body"),
        )
    )


def require_delivered(finals: DataFrame) -> None:
    """Fail when the final attempt of any page is not 200."""
    bad = (
        finals.where(F.col("final_status").isNull() | (F.col("final_status") != 200))
        .select(*PAGE_KEY, "final_status")
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{r.slice_start} page {r.page_no}: {r.final_status}" for r in bad)
        raise DeliveryIncomplete(f"pages not delivered: {shown}")


def page_records(pages: DataFrame, header: list[str] | None = None) -> DataFrame:
    """``pages`` with ``records``, the CSV records of each ``body``, in its place.

    A record ends at a line break outside quotes. The first one must be
    ``header`` (by default the extract's 43 columns) and is dropped; another
    header fails the job. A NULL or empty body has no records.
    """
    expected = ",".join(header or CSV_HEADER)
    lines = F.regexp_extract_all(F.coalesce("body", F.lit("")), F.lit(_RECORD), F.lit(1))
    records = F.filter(F.transform(lines, lambda r: F.rtrim(r, F.lit("\r"))), lambda r: r != "")
    found = pages.withColumn("body", records)
    matches = F.replace(F.get("body", F.lit(0)), F.lit('"'), F.lit("")) == expected
    checked = F.when((F.size("body") == 0) | matches, F.slice("body", 2, F.size("body"))).otherwise(
        F.raise_error(F.concat(F.lit("unexpected header: "), F.get("body", F.lit(0))))
    )
    return found.withColumn("records", checked).drop("body")


def parse_pages(pages: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Text records of the pages' bodies plus their ``page_id``.

    Quoted commas, doubled quotes and quoted line breaks are kept. Empty
    fields become NULL, everything else stays as delivered; a record with too
    few or too many fields fails the job. System fields lose their colon.
    """
    header = header or CSV_HEADER
    schema = ", ".join(f"`{SYSTEM_FIELDS.get(n, n)}` string" for n in header)
    records = page_records(pages.select("page_id", "body"), header).select("page_id", F.explode("records").alias("record"))
    return records.select("page_id", F.from_csv("record", schema, _CSV_OPTIONS).alias("fields")).select("page_id", "fields.*")


def type_raw_records(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type text records to the raw extract schema.

    Zone-less times become ``timestamp_ntz`` with their microseconds; times
    ending in ``Z`` become UTC instants; keys and state-plane coordinates
    become bigint and positions double. Text columns are untouched. ``keep``
    names further columns to carry along.
    """
    cols = []
    for name, dtype in RAW_COLUMNS:
        c = F.col(name)
        if isinstance(dtype, T.StringType):
            cols.append(c.alias(name))
        else:
            cols.append(c.cast(dtype).alias(name))
    return text.select(*(keep or []), *cols)
