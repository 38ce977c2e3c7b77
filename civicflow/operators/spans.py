"""Requests as spans of time: episodes of one fault, and faults open side by side.

A request is open from its creation to its close, both included; without a
close, for good. One that closes before it opens counts at its creation only.
Spans of the same keys are scanned in order of time instead of being joined, so
no pairs are formed. The scan is cut by day: a task sorts one day of one key, and
one row per day carries the result on to later days. A building that holds a
third of all requests is therefore spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import round_half_away, type_key

#: The last instant a time without zone can hold; stands for "not closed yet".
_NEVER = "TIMESTAMP_NTZ '+294247-01-10 04:00:54.775807'"


def open_spans(latest: DataFrame) -> DataFrame:
    """``unique_key``, ``bbl``, ``type``, ``opened`` and ``until`` of requests with a building and a type."""
    until = F.coalesce(F.greatest("created_date", "closed_date"), "created_date")
    return latest.where("bbl IS NOT NULL AND complaint_type IS NOT NULL").select(
        "unique_key",
        "bbl",
        type_key("complaint_type").alias("type"),
        F.col("created_date").alias("opened"),
        F.when(F.col("closed_date").isNull(), F.expr(_NEVER)).otherwise(until).alias("until"),
    )


def _scan(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str, backward: bool = False) -> DataFrame:
    """``rows`` with the greatest ``value`` among those before each row, or the least among those after it.

    Rows are compared within equal ``keys`` by ``order``, whose first column is
    a time. NULL values are passed over. Rows and days share one shuffle.
    """
    best = F.min if backward else F.max
    pick = F.least if backward else F.greatest
    turn = F.desc if backward else F.asc
    rows = rows.withColumn("_day", F.to_date(order[0])).withColumn("_value", value)
    rows = rows.repartition(*keys, "_day")
    before = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*keys, "_day").orderBy(*map(turn, order)).rowsBetween(*before)
    days = rows.groupBy(*keys, "_day").agg(best("_value").alias("_of_day"))
    other_days = Window.partitionBy(*keys).orderBy(turn("_day")).rowsBetween(*before)
    days = days.withColumn("_carried", best("_of_day").over(other_days)).drop("_of_day")
    found = rows.withColumn("_found", best("_value").over(in_day)).join(days, [*keys, "_day"])
    return found.withColumn(name, pick("_found", "_carried")).drop("_day", "_value", "_found", "_carried")


def fault_episodes(latest: DataFrame) -> DataFrame:
    """Requests of one building and type that are open at the same time, joined into episodes.

    Spans that overlap or touch, directly or through others, are one episode.
    ``ended_at`` is NULL while any of its requests is open.
    """
    keys, order = ["bbl", "type"], ["opened", "unique_key"]
    seen = _scan(open_spans(latest), keys, order, F.col("until"), "open_until")
    starts = seen.withColumn("start", F.when(F.coalesce(F.col("open_until") < F.col("opened"), F.lit(True)), F.col("opened")))
    placed = _scan(starts, keys, order, F.col("start"), "last_start")
    return (
        placed.groupBy(*keys, F.coalesce("start", "last_start").alias("started_at"))
        .agg(F.max("until").alias("until"), F.count(F.lit(1)).alias("requests"))
        .select(*keys, "started_at", F.nullif("until", F.expr(_NEVER)).alias("ended_at"), "requests")
    )


def same_visit_offers(latest: DataFrame, service: str = "elevator") -> DataFrame:
    """Per other type, how many ``service`` requests meet one of that type open in the same building.

    A request meets a type if one is open when it opens, or opens before it
    closes. Both are looked up at the time it opens, once for each other type
    that its building has.
    """
    spans = open_spans(latest)
    wanted = spans.where(F.col("type") == service)
    others = spans.where(F.col("type") != service)
    types = others.select("bbl", "type").distinct()
    asked = wanted.drop("type").join(types, "bbl").select(*spans.columns, F.lit(1).alias("asks"))
    rows = others.withColumn("asks", F.lit(0)).unionByName(asked)
    offered = F.col("asks") == 0
    keys = ["bbl", "type"]
    # At one instant the offered types come first on the way forward and, by the reversed order, last on the way back.
    seen = _scan(rows, keys, ["opened", "asks"], F.when(offered, F.col("until")), "open_until")
    seen = _scan(seen, keys, ["opened", "asks"], F.when(offered, F.col("opened")), "next_opened", backward=True)
    met = (F.col("open_until") >= F.col("opened")) | (F.col("next_opened") <= F.col("until"))
    counts = seen.where((F.col("asks") == 1) & met).groupBy("type").agg(F.count(F.lit(1)).alias("elevator_requests"))
    total = wanted.agg(F.count(F.lit(1)).alias("total"))  # one row, so broadcasting it is safe
    return counts.crossJoin(F.broadcast(total)).select(
        "type", "elevator_requests", round_half_away(F.col("elevator_requests") * 100 / F.col("total"), 2).alias("pct_of_elevator")
    )
