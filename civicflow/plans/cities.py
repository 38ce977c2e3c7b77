"""Jobs over the requests of more than one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import cities
from civicflow.operators.versions import latest_versions
from civicflow.plans import delivery
from civicflow.plans.common import DEFAULT, SECOND_CITY, Params, extract, output_dir
from civicflow.sources.tables import read_table, table_replace

_TRIMMED = "lower(trim({}, ' \t\n\x0b\f\r'))"
_NUMBER = "CASE WHEN regexp_full_match({0}, '-?[0-9]+,[0-9]+') THEN CAST(replace({0}, ',', '.') AS DOUBLE) END"

UNITE_CITIES_SQL = f"""WITH latest AS ({delivery.LATEST_REQUEST_VERSIONS_SQL}),
united AS (
    SELECT 'first' AS city, unique_key, created_date, closed_date, {_TRIMMED.format('complaint_type')} AS complaint_type, descriptor,
           borough, incident_zip, bbl, open_data_channel_type, latitude, longitude
    FROM latest
    UNION ALL
    SELECT DISTINCT ON (ticket_no) 'second', ticket_no, reported_at AT TIME ZONE 'Europe/Berlin', resolved_at AT TIME ZONE 'Europe/Berlin',
           CASE {_TRIMMED.format('category')} WHEN 'lift' THEN 'elevator' ELSE {_TRIMMED.format('category')} END, detail,
           district, postcode, building_ref, channel, {_NUMBER.format('latitude')}, {_NUMBER.format('longitude')}
    FROM second_city_requests
)
SELECT *, CAST(datediff('day', created_date, closed_date) AS INTEGER) AS closed_in_days FROM united"""


def unite_cities(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Both cities' requests as one stored table, which replaces any earlier one."""
    first = latest_versions(extract(spark, tables_dir).select(*cities.SHARED, "updated_at"))
    second = cities.from_second_city(read_table(spark, tables_dir, SECOND_CITY))
    return table_replace(cities.unite({"first": first, "second": second}), output_dir(spark, tables_dir, "united_requests"))
