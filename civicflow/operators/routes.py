"""Daily drives from a hub past all places that need a visit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import EARTH_RADIUS_MILES

#: Miles by which a change must shorten a route to be made.
_GAIN = 1e-9


def _miles(lat, lon, lat0, lon0):
    """Haversine miles between positions in radians; numbers or arrays."""
    h = np.sin((lat - lat0) / 2) ** 2 + np.cos(lat0) * np.cos(lat) * np.sin((lon - lon0) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _nearest_first(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Order that starts at position 0 and goes on to the nearest one not yet visited."""
    order, left = [0], np.arange(1, len(lat))
    while len(left):
        at = int(np.argmin(_miles(lat[left], lon[left], lat[order[-1]], lon[order[-1]])))
        order.append(int(left[at]))
        left = np.delete(left, at)
    return np.array(order)


def plan_route(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """A short open route over all positions (radians) from position 0.

    It starts from the nearest-first order and turns stretches around as long
    as this shortens it, so it is never longer than that order.
    """
    order = _nearest_first(lat, lon)
    shorter = True
    while shorter:
        shorter = False
        for i in range(1, len(order) - 1):
            y, x = lat[order], lon[order]
            ends = np.arange(i + 1, len(order))  # turn around the stops from i to each of these
            gain = _miles(y[i - 1], x[i - 1], y[i], x[i]) - _miles(y[i - 1], x[i - 1], y[ends], x[ends])
            after = ends[:-1] + 1  # the last stop leads nowhere
            gain[:-1] += _miles(y[ends[:-1]], x[ends[:-1]], y[after], x[after]) - _miles(y[i], x[i], y[after], x[after])
            best = int(np.argmax(gain))
            if gain[best] > _GAIN:
                order[i : ends[best] + 1] = order[i : ends[best] + 1][::-1].copy()
                shorter = True
    return order


def daily_routes(visits: DataFrame, hub: tuple[float, float]) -> DataFrame:
    """One route per ``day`` from ``hub`` past every distinct position of ``visits``.

    ``visits`` has one row per request with ``day``, ``latitude`` and
    ``longitude``. Requests at one position are one stop, counted before days
    are planned, so a task holds the buildings of one day and not its requests.
    """
    stops = visits.groupBy("day", "latitude", "longitude").agg(F.count(F.lit(1)).alias("requests"))

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["latitude", "longitude"], ignore_index=True)
        lat = np.radians(np.append(hub[0], day["latitude"]))
        lon = np.radians(np.append(hub[1], day["longitude"]))
        order = plan_route(lat, lon)
        legs = _miles(lat[order[1:]], lon[order[1:]], lat[order[:-1]], lon[order[:-1]])
        return day.iloc[order[1:] - 1].assign(stop_no=np.arange(1, len(order)), leg_miles=legs)

    columns = "day date, stop_no int, latitude double, longitude double, requests long, leg_miles double"
    return stops.groupBy("day").applyInPandas(plan, columns)
