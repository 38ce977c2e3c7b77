"""Report jobs: volumes, shares, latencies and rankings of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import contains_ci, days_between, type_key, year_label, year_month_label
from civicflow.functions.timefns import ntz_literal
from civicflow.operators import ordering, reports
from civicflow.operators.trends import year_type_counts
from civicflow.operators.clean import year_bounds
from civicflow.plans.common import DEFAULT, Params, clean, extract, history
from civicflow.plans.sqlparts import clean_rows, r2
from civicflow.sources.tables import describe_columns as _describe

_CLEAN = clean_rows()


def _share_sql(key_expr: str, key_name: str, source: str = "clean", prefix: str = _CLEAN) -> str:
    return f"""WITH {prefix},
g AS (SELECT {key_expr} AS {key_name}, COUNT(*) AS total_complaints FROM {source} GROUP BY 1)
SELECT {key_name}, total_complaints,
       {r2("CAST(total_complaints AS DOUBLE) * 100 / CAST(SUM(total_complaints) OVER () AS DOUBLE)")} AS pct_complaints
FROM g ORDER BY total_complaints DESC, {key_name} ASC NULLS LAST"""


TOTAL_COMPLAINTS_SQL = f"WITH {_CLEAN}\nSELECT COUNT(*) AS total_complaints FROM clean"


def total_complaints(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Number of clean requests for the category and year."""
    return reports.total_complaints(clean(spark, tables_dir, p))


AVG_CLOSING_DAYS_SQL = f"""WITH {_CLEAN}
SELECT {r2("avg(closed_in_days)")} AS avg_days_to_close FROM clean WHERE closed_in_days IS NOT NULL"""


def avg_closing_days(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Mean days to close over clean requests with a close date."""
    return reports.avg_closing_days(clean(spark, tables_dir, p))


_HOURS = "(epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0"

AVG_UPDATE_HOURS_SQL = f"""WITH {_CLEAN}
SELECT {r2(f"avg({_HOURS})")} AS hours_to_update_status FROM clean"""


def avg_update_hours(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Mean hours from record load to last record change."""
    return reports.avg_update_hours(clean(spark, tables_dir, p))


SHARE_BY_BOROUGH_SQL = _share_sql("borough", "borough")


def share_by_borough(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Count and share per borough exactly as entered."""
    return reports.share_by_borough(clean(spark, tables_dir, p))


SHARE_BY_MONTH_SQL = _share_sql("strftime(created_date, '%B')", "month")


def share_by_month(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Count and share per calendar month name."""
    return reports.share_by_month(clean(spark, tables_dir, p))


SHARE_BY_QUARTER_SQL = _share_sql("'Q' || CAST(quarter(created_date) AS VARCHAR)", "quarter_name")


def share_by_quarter(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Count and share per calendar quarter."""
    return reports.share_by_quarter(clean(spark, tables_dir, p))


SHARE_BY_YEAR_SQL = _share_sql(
    "strftime(created_date, '%Y')",
    "year",
    source="sel",
    prefix="sel AS (SELECT * FROM request_history WHERE contains(lower(complaint_type), 'elevator'))",
)


def share_by_year(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Yearly count and share of one category across the history."""
    return reports.share_by_year(history(spark, tables_dir).where(contains_ci("complaint_type", p.category)))


TOP_ZIP_CODES_SQL = f"""WITH {_CLEAN}
SELECT incident_zip, COUNT(*) AS total_complaints FROM clean WHERE incident_zip IS NOT NULL
GROUP BY incident_zip ORDER BY total_complaints DESC, incident_zip LIMIT 10"""


def top_zip_codes(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 10) -> DataFrame:
    """The postal codes with the most clean requests."""
    return reports.top_zip_codes(clean(spark, tables_dir, p), k)


def describe_columns(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The clean table's columns with position, name and Spark SQL type."""
    return _describe(spark, clean(spark, tables_dir, p).schema)


PREVIEW_CLOSED_SQL = f"""WITH {_CLEAN}
SELECT unique_key, created_date, closed_date, closed_in_days FROM clean
WHERE closed_date IS NOT NULL ORDER BY unique_key, closed_date LIMIT 10"""


def preview_closed(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, n: int = 10) -> DataFrame:
    """Open and close times and days to close of the first closed clean requests."""
    return reports.preview_closed(clean(spark, tables_dir, p), n)


SORT_NEWEST_FIRST_SQL = f"""WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY created_date DESC NULLS FIRST, unique_key ASC) AS row_position,
       unique_key, created_date
FROM clean ORDER BY row_position"""


def sort_newest_first(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """All clean requests, newest first, numbered by position."""
    rows = clean(spark, tables_dir, p).select("unique_key", "created_date")
    return ordering.global_row_number(
        rows, [F.desc_nulls_first("created_date"), F.asc_nulls_last("unique_key")]
    )


def _year_rows(spark: SparkSession, tables_dir: str, p: Params) -> DataFrame:
    start, end = year_bounds(p.year)
    c = F.col("created_date")
    return extract(spark, tables_dir).where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


_YEAR_ROWS = """yr AS (
    SELECT *, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type,
           CAST(datediff('day', created_date, closed_date) AS INTEGER) AS days
    FROM request_extract
    WHERE created_date >= TIMESTAMP '2024-01-01 00:00:00' AND created_date < TIMESTAMP '2025-01-01 00:00:00'
      AND complaint_type IS NOT NULL
)"""

SHARE_BY_BOROUGH_PER_TYPE_SQL = f"""WITH {_YEAR_ROWS},
g AS (SELECT type, borough, COUNT(*) AS total_complaints FROM yr GROUP BY 1, 2)
SELECT type, borough, total_complaints,
       {r2("CAST(total_complaints AS DOUBLE) * 100 / CAST(SUM(total_complaints) OVER (PARTITION BY type) AS DOUBLE)")} AS pct_complaints
FROM g ORDER BY type, total_complaints DESC, borough"""


def share_by_borough_per_type(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """For every request type, count and share of its requests per borough."""
    rows = _year_rows(spark, tables_dir, p).where(F.col("complaint_type").isNotNull())
    counts = reports.count_by(rows, type_key("complaint_type").alias("type"), "borough", name="total_complaints")
    return reports.with_share(counts, "total_complaints", "pct_complaints", within=["type"]).select(
        "type", "borough", "total_complaints", "pct_complaints"
    )


MONTHLY_VOLUME_BY_TYPE_SQL = """SELECT strftime(created_date, '%Y-%m') AS year_month, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type,
       COUNT(*) AS requests
FROM request_extract WHERE complaint_type IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def monthly_volume_by_type(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests per calendar month and request type across the whole extract."""
    rows = extract(spark, tables_dir).where(F.col("complaint_type").isNotNull())
    return reports.count_by(
        rows, year_month_label("created_date").alias("year_month"), type_key("complaint_type").alias("type"),
        name="requests",
    )


DAYS_TO_CLOSE_BY_BOROUGH_SQL = f"""WITH {_CLEAN}
SELECT borough, COUNT(*) AS requests, COUNT(closed_in_days) AS closed_requests,
       {r2("avg(closed_in_days)")} AS avg_days_to_close
FROM clean GROUP BY borough ORDER BY borough"""


def days_to_close_by_borough(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """How long clean requests take to close, per borough as entered."""
    return reports.close_days_summary(clean(spark, tables_dir, p), [F.col("borough")])


DAYS_TO_CLOSE_BY_TYPE_SQL = f"""WITH {_YEAR_ROWS}
SELECT type, COUNT(*) AS requests, COUNT(days) AS closed_requests, {r2("avg(days)")} AS avg_days_to_close
FROM yr GROUP BY type ORDER BY type"""


def days_to_close_by_type(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """How long requests of every type take to close in one year."""
    rows = _year_rows(spark, tables_dir, p).where(F.col("complaint_type").isNotNull())
    rows = rows.withColumn("days", days_between("created_date", "closed_date"))
    return reports.close_days_summary(rows, [type_key("complaint_type").alias("type")], days="days")


UPDATE_HOURS_BY_BOROUGH_SQL = f"""WITH {_CLEAN}
SELECT borough, COUNT(*) AS requests, {r2(f"avg({_HOURS})")} AS hours_to_update_status
FROM clean GROUP BY borough ORDER BY borough"""


def update_hours_by_borough(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Mean hours from record load to last change per borough."""
    return reports.update_hours_summary(clean(spark, tables_dir, p), [F.col("borough")])


MONTHLY_CLOSE_DAYS_SQL = f"""WITH sel AS (
    SELECT strftime(created_date, '%Y-%m') AS year_month,
           CAST(datediff('day', created_date, closed_date) AS INTEGER) AS days
    FROM request_extract WHERE contains(lower(complaint_type), 'elevator')
)
SELECT year_month, COUNT(*) AS requests, COUNT(days) AS closed_requests, {r2("avg(days)")} AS avg_days_to_close
FROM sel GROUP BY year_month ORDER BY year_month"""


def monthly_close_days(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Monthly trend of days to close for the category across every year."""
    rows = extract(spark, tables_dir).where(contains_ci("complaint_type", p.category))
    rows = rows.withColumn("days", days_between("created_date", "closed_date"))
    return reports.close_days_summary(
        rows, [year_month_label("created_date").alias("year_month")], days="days"
    )


TOP_BUILDINGS_SQL = f"""WITH {_CLEAN}
SELECT bbl, COUNT(*) AS requests, COUNT(*) FILTER (WHERE closed_date IS NULL) AS open_requests
FROM clean WHERE bbl IS NOT NULL GROUP BY bbl ORDER BY requests DESC, bbl LIMIT 20"""


def top_buildings(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 20) -> DataFrame:
    """The buildings with the most clean requests, with how many are open.

    One building can hold a large share of all rows; the partial aggregate
    collapses it on the map side, so no task receives its rows.
    """
    rows = clean(spark, tables_dir, p).where(F.col("bbl").isNotNull())
    counts = rows.groupBy("bbl").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("closed_date").isNull()).alias("open_requests"),
    )
    return counts.orderBy(F.desc("requests"), F.asc("bbl")).limit(k)


ZIP_YEAR_COUNTS_SQL = """SELECT incident_zip, strftime(created_date, '%Y') AS year, COUNT(*) AS requests
FROM request_history WHERE incident_zip IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def zip_year_counts(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """History requests per postal code and year."""
    rows = history(spark, tables_dir).where(F.col("incident_zip").isNotNull())
    return reports.count_by(rows, "incident_zip", year_label("created_date").alias("year"), name="requests")


CITYWIDE_YEAR_COUNTS_SQL = """SELECT strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS requests
FROM request_history GROUP BY 1, 2 ORDER BY 1, 2"""


def citywide_year_counts(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """History requests per year and request type across the whole city."""
    return year_type_counts(history(spark, tables_dir))


WEEKLY_INTAKE_SEASONALITY_SQL = """SELECT CAST(weekofyear(created_date) AS INTEGER) AS iso_week, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type,
       COUNT(*) AS requests, COUNT(DISTINCT year(created_date)) AS years
FROM request_history WHERE complaint_type IS NOT NULL GROUP BY 1, 2"""


def weekly_intake_seasonality(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """History requests per ISO week of the year and type, pooled over years,
    with the number of years that had any; the seasonal shape of demand."""
    rows = history(spark, tables_dir).where(F.col("complaint_type").isNotNull())
    week_rows = rows.select(
        F.weekofyear(F.to_date("created_date")).alias("iso_week"),
        type_key("complaint_type").alias("type"),
        F.year(F.to_date("created_date")).alias("y"),
    )
    per_year = week_rows.groupBy("iso_week", "type", "y").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy(F.col("iso_week").cast("int").alias("iso_week"), "type").agg(
        F.sum("n").cast("long").alias("requests"), F.count(F.lit(1)).alias("years")
    )
