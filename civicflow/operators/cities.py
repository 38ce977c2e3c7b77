"""Requests of several cities in one form, so that every report runs on all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import type_key
from civicflow.operators.clean import add_closed_in_days

#: Columns that all cities have, in the order of the united table.
SHARED = [
    "unique_key", "created_date", "closed_date", "complaint_type", "descriptor", "borough",
    "incident_zip", "bbl", "open_data_channel_type", "latitude", "longitude",
]


def wall_clock(instant: Column | str, zone: str) -> Column:
    """What clocks in ``zone`` show at an instant, whatever the session's time zone."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def comma_number(text: Column | str) -> Column:
    """Digits, one comma and digits, with an optional minus, as a double; any other text is NULL."""
    return F.when(F.rlike(text, F.lit(r"^-?[0-9]+,[0-9]+\z")), F.translate(text, ",", ".").cast("double"))


def from_second_city(tickets: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    """The second city's tickets under the shared names, each ticket once; lifts become elevators."""
    kind = type_key("category")
    return tickets.dropDuplicates(["ticket_no"]).select(
        F.col("ticket_no").alias("unique_key"),
        wall_clock("reported_at", zone).alias("created_date"),
        wall_clock("resolved_at", zone).alias("closed_date"),
        F.when(kind == "lift", "elevator").otherwise(kind).alias("complaint_type"),
        F.col("detail").alias("descriptor"),
        F.col("district").alias("borough"),
        F.col("postcode").alias("incident_zip"),
        F.col("building_ref").alias("bbl"),
        F.col("channel").alias("open_data_channel_type"),
        comma_number("latitude").alias("latitude"),
        comma_number("longitude").alias("longitude"),
    )


def unite(cities: dict[str, DataFrame]) -> DataFrame:
    """The requests of all ``cities`` in one table, with the city's name and ``closed_in_days``.

    Each city has the ``SHARED`` columns and one row per request.
    """
    united = None
    for name, requests in cities.items():
        rows = requests.select(F.lit(name).alias("city"), *SHARED).withColumn("complaint_type", type_key("complaint_type"))
        united = rows if united is None else united.unionByName(rows)
    return add_closed_in_days(united)
