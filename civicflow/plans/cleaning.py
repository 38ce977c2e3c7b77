"""Cleaning jobs: the clean table, the all-years table, checks and exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import quality, reports
from civicflow.operators.clean import clean_all_requests, clean_requests as _clean
from civicflow.plans.common import DEFAULT, Params, clean, extract, output_dir
from civicflow.plans.sqlparts import clean_rows
from civicflow.sources.csv_io import csv_sink
from civicflow.sources.tables import parquet_scan, parquet_sink, table_replace

_CLEAN = clean_rows()

CLEAN_REQUESTS_SQL = f"WITH {_CLEAN}\nSELECT * FROM clean"


def write_clean_table(raw: DataFrame, path: str, p: Params = DEFAULT) -> DataFrame:
    """Clean ``raw`` for one category and year and write it once at ``path``,
    replacing any earlier table; returns the table as written."""
    return table_replace(_clean(raw, p.category, p.year), path)


def clean_requests(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Raw extract to the clean fact table, written once."""
    out = output_dir(spark, tables_dir, "clean_requests")
    return write_clean_table(extract(spark, tables_dir), f"{out}/clean", p)


CLEAN_REQUESTS_ALL_SQL = """SELECT * REPLACE (lower(complaint_type) AS complaint_type),
       CAST(datediff('day', created_date, closed_date) AS INTEGER) AS closed_in_days,
       CAST(year(created_date) AS INTEGER) AS created_year
FROM request_extract WHERE created_date IS NOT NULL"""


def clean_requests_all(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Every request cleaned into one table partitioned by creation year.

    Filtering it to a category and year gives the clean table; a reader that
    filters on ``created_year`` skips the other years' folders.
    """
    out = output_dir(spark, tables_dir, "clean_requests_all")
    table = table_replace(clean_all_requests(extract(spark, tables_dir)), f"{out}/clean_all", ["created_year"])
    return table.withColumn("created_year", F.col("created_year").cast("int"))


QUALITY_REPORT_SQL = f"""WITH {_CLEAN},
c AS (SELECT COUNT(*) FILTER (WHERE created_date IS NULL OR closed_date IS NULL) AS a,
             COUNT(*) FILTER (WHERE closed_date < created_date) AS b,
             COUNT(*) FILTER (WHERE closed_in_days < 0) AS d,
             COUNT(*) AS n FROM clean)
SELECT check_name, violations, violations = 0 AS passed FROM (
    SELECT 'timestamps_present' AS check_name, a AS violations FROM c UNION ALL
    SELECT 'closed_after_created', b FROM c UNION ALL
    SELECT 'non_negative_duration', d FROM c UNION ALL
    SELECT 'min_rows', CAST(CASE WHEN n >= 1 THEN 0 ELSE 1 END AS BIGINT) FROM c)"""


def quality_report(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, min_rows: int = 1) -> DataFrame:
    """Each documented data check with its violation count and verdict."""
    return quality.quality_report(clean(spark, tables_dir, p), min_rows)


QUARANTINE_BAD_ROWS_SQL = f"""WITH {_CLEAN}
SELECT unique_key, created_date, closed_date, closed_in_days, 'missing_timestamp' AS reason FROM clean
WHERE created_date IS NULL OR closed_date IS NULL
UNION ALL SELECT unique_key, created_date, closed_date, closed_in_days, 'closed_before_created' FROM clean
WHERE closed_date < created_date
UNION ALL SELECT unique_key, created_date, closed_date, closed_in_days, 'negative_duration' FROM clean
WHERE closed_in_days < 0"""


def split_checked(clean_df: DataFrame, checked_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows failing no check as the checked table and failing rows, one
    per failed check, as the quarantine. The tagged rows are kept for the two
    writes so the input is scanned once."""
    tagged = quality.failed_checks(clean_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked = table_replace(quality.passing_rows(tagged), checked_path)
        quarantined = table_replace(quality.quarantine_rows(tagged), quarantine_path)
    finally:
        tagged.unpersist()
    return checked, quarantined


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Quarantine rows with their failed checks; passing rows become the checked table."""
    out = output_dir(spark, tables_dir, "quarantine_bad_rows")
    _, quarantined = split_checked(clean(spark, tables_dir, p), f"{out}/checked", f"{out}/quarantine")
    return quarantined


EXPORT_AND_VERIFY_SQL = f"""WITH {_CLEAN}
SELECT complaint_type, COUNT(*) AS issues FROM clean GROUP BY complaint_type
ORDER BY issues DESC, complaint_type LIMIT 10"""


def export_clean(clean_df: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write the clean table as CSV and Parquet, read the Parquet copy back
    and rank its request types."""
    spark = clean_df.sparkSession
    csv_sink(clean_df, f"{out_dir}/csv")
    parquet_sink(clean_df, f"{out_dir}/parquet")
    return reports.top_complaint_types(parquet_scan(spark, f"{out_dir}/parquet"), k)


def export_and_verify(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Export the clean table twice and rank request types from the Parquet copy."""
    out = output_dir(spark, tables_dir, "export_and_verify")
    return export_clean(clean(spark, tables_dir, p), out)

