"""Jobs that look at what happens in one building: repair episodes, further offers on a visit, positions, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import forecast, geo, spans
from civicflow.operators.versions import latest_versions
from civicflow.plans import delivery
from civicflow.plans.common import DEFAULT, Params, extract, history
from civicflow.plans.sqlparts import r2

_SPAN_COLUMNS = ["unique_key", "updated_at", "bbl", "complaint_type", "created_date", "closed_date"]

_SPANS_CTE = f"""latest AS ({delivery.LATEST_REQUEST_VERSIONS_SQL}),
spans AS (
    SELECT unique_key, bbl, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, created_date AS opened,
           CASE WHEN closed_date IS NULL THEN TIMESTAMP 'infinity' ELSE greatest(created_date, closed_date) END AS until
    FROM latest WHERE bbl IS NOT NULL AND complaint_type IS NOT NULL
)"""

FAULT_EPISODES_SQL = f"""WITH {_SPANS_CTE},
marked AS (
    SELECT *, coalesce(opened > max(until) OVER (
        PARTITION BY bbl, type ORDER BY opened, unique_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
    FROM spans
),
numbered AS (SELECT *, SUM(CAST(is_new AS INT)) OVER (PARTITION BY bbl, type ORDER BY opened, unique_key) AS episode FROM marked)
SELECT bbl, type, min(opened) AS started_at, nullif(max(until), TIMESTAMP 'infinity') AS ended_at, COUNT(*) AS requests
FROM numbered GROUP BY bbl, type, episode"""


def fault_episodes(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests about the same fault of a building as one episode each.

    Several tenants report one broken lift; episodes count the repair, not the calls.
    """
    return spans.fault_episodes(latest_versions(extract(spark, tables_dir).select(*_SPAN_COLUMNS)))


SAME_VISIT_OFFERS_SQL = f"""WITH {_SPANS_CTE},
met AS (
    SELECT DISTINCT o.type, e.unique_key FROM spans e JOIN spans o
      ON o.bbl = e.bbl AND o.type <> 'elevator' AND o.opened <= e.until AND o.until >= e.opened
    WHERE e.type = 'elevator'
)
SELECT type, COUNT(*) AS elevator_requests,
       {r2("CAST(COUNT(*) AS DOUBLE) * 100 / CAST((SELECT COUNT(*) FROM spans WHERE type = 'elevator') AS DOUBLE)")} AS pct_of_elevator
FROM met GROUP BY type"""


def same_visit_offers(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Other problems open in a building while an elevator request there is open.

    Shows which further repairs a technician can offer on the same visit.
    """
    return spans.same_visit_offers(latest_versions(extract(spark, tables_dir).select(*_SPAN_COLUMNS)), p.point_type)


LOCATE_REQUESTS_SQL = f"""WITH latest AS ({delivery.LATEST_REQUEST_VERSIONS_SQL}),
seen AS (
    SELECT bbl, latitude, longitude FROM request_extract UNION ALL SELECT bbl, latitude, longitude FROM request_history
),
positions AS (
    SELECT bbl, latitude, longitude FROM seen
    WHERE bbl IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY bbl, latitude, longitude QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY COUNT(*) DESC, latitude, longitude) = 1
),
judged AS (SELECT *, coalesce(NOT (latitude = 0 AND longitude = 0), false) AND latitude IS NOT NULL AND longitude IS NOT NULL AS usable FROM latest)
SELECT l.unique_key,
       CASE WHEN l.usable THEN l.latitude ELSE p.latitude END AS latitude,
       CASE WHEN l.usable THEN l.longitude ELSE p.longitude END AS longitude,
       CASE WHEN l.usable THEN 'entered' WHEN p.bbl IS NOT NULL THEN 'building' ELSE 'none' END AS position_source
FROM judged l LEFT JOIN positions p ON p.bbl = l.bbl"""


def locate_requests(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests without coordinates take the position that their building has on most rows.

    Site and radius analyses would otherwise lose them.
    """
    raw = extract(spark, tables_dir).select("unique_key", "updated_at", "bbl", "latitude", "longitude")
    place = ["bbl", "latitude", "longitude"]
    positions = geo.building_positions(raw.select(*place).unionByName(history(spark, tables_dir).select(*place)))
    return geo.locate_requests(latest_versions(raw), positions)


def building_fault_forecast(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, year: int = 2023) -> DataFrame:
    """Each building's elevator requests in a year, forecast from the years before it.

    Shows where to offer maintenance contracts; the year's actual count tells how good the forecast is.
    """
    requests = history(spark, tables_dir).select("unique_key", "bbl", "complaint_type", "created_date").dropDuplicates(["unique_key"])
    return forecast.building_forecast(requests, year, p.point_type)
