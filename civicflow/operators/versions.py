"""Request versions and request history per building: latest versions, their
time spans, merges, repeated rows, open backlog by day and age, status mismatches, due-date
breaches and repeat requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import contains_ci, days_between, round_half_away, type_key


def version_order(updated: str = "updated_at"):
    """Sort key where a NULL update time ranks below every real one."""
    return F.struct(F.col(updated).isNotNull().alias("_has"), F.col(updated).alias("_ts"))


def latest_versions(df: DataFrame, key: str = "unique_key", updated: str = "updated_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``updated`` (NULL lowest).

    An aggregate with a map-side partial step (sort-based, as the buffer is
    a row), so repeats and older versions are dropped before the shuffle.
    """
    cols = df.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), version_order(updated))
    return df.groupBy(key).agg(latest.alias("_v")).select("_v.*")


def merge_versions(current: DataFrame, incoming: DataFrame, key: str = "unique_key") -> DataFrame:
    """Upsert ``incoming`` into ``current`` by ``key``, latest version winning."""
    return latest_versions(current.unionByName(incoming), key)


def apply_slices(table: DataFrame, records: DataFrame, slice_col: str = "slice_start", key: str = "unique_key") -> DataFrame:
    """What each slice of a delivery adds to and changes in ``table`` when they are applied in order.

    ``table`` has one row per ``key``. Per slice and key only the latest version
    matters. It is inserted if neither the table nor an earlier slice has the
    key, updates it if it is newer than all of these, and is skipped otherwise.
    Slices are not applied one by one: a key's versions are compared in slice
    order within one shuffle. One row per slice with ``records``, ``inserted``,
    ``updated`` and ``skipped``.
    """
    version = version_order()
    per_key = records.groupBy(slice_col, key).agg(F.max(version).alias("version"), F.count(F.lit(1)).alias("records"))
    stored = table.select(F.col(key), version.alias("stored"))
    earlier = Window.partitionBy(key).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    seen = per_key.join(stored, key, "left").withColumn("known", F.greatest("stored", F.max("version").over(earlier)))
    return seen.groupBy(slice_col).agg(
        F.sum("records").alias("records"),
        F.count_if(F.col("known").isNull()).alias("inserted"),
        F.count_if(F.col("version") > F.col("known")).alias("updated"),
        F.count_if(F.col("version") <= F.col("known")).alias("skipped"),
    )


def version_spans(rows: DataFrame, key: str = "unique_key", updated: str = "updated_at") -> DataFrame:
    """Every version of each request with the time span in which it held.

    Rows equal in ``key`` and ``updated`` are copies of one version, so adding
    rows that are already there changes nothing. Versions follow each other by
    ``updated``, NULL first. ``valid_to`` is NULL and ``is_current`` true for the
    last one. ``changed_columns`` names the columns that differ from the version
    before, joined by commas; it is NULL for the first version.
    """
    columns = rows.columns
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first(updated))
    before = F.lag(F.struct(*columns)).over(in_order)
    spans = rows.dropDuplicates([key, updated]).select(
        "*",
        before.alias("_before"),
        F.col(updated).alias("valid_from"),
        F.lead(updated).over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )
    changes = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in columns if c != updated]
    changed = F.when(F.col("_before").isNotNull(), F.concat_ws(",", *changes))
    return spans.withColumn("changed_columns", changed).drop("_before")


def duplicate_rows_report(df: DataFrame, key: str = "unique_key") -> DataFrame:
    """Totals of rows, distinct rows (NULLs equal), repeated rows, distinct
    keys, and keys that appear in at least two distinct rows.

    One scan: rows are grouped by every column (map-side combined, so exact
    repeats collapse before the shuffle) with their multiplicity, and the
    distinct rows are then rolled up per key and overall.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_versions") >= 2).alias("keys_with_versions"),
    )
    return totals.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_keys",
        "keys_with_versions",
    )


def open_backlog(latest: DataFrame, category: str = "elevator") -> DataFrame:
    """Open requests of a category per borough as entered, with the oldest
    creation time. Open means no close date; the status text is ignored."""
    return (
        latest.where(contains_ci("complaint_type", category) & F.col("closed_date").isNull())
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("open_requests"),
            F.min("created_date").alias("oldest_open_created"),
        )
    )


def daily_backlog(latest: DataFrame) -> DataFrame:
    """Requests opened, closed and left open per type on every day from the first opening to the last.

    A request that closes before it opens counts as closed on its opening day.
    Requests become counts per type and day first, so the running total reads
    one row per day however many requests there are.
    """
    opened, closed = F.to_date("created_date"), F.to_date("closed_date")
    events = F.array(
        F.struct(opened.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(closed.isNotNull(), F.greatest(opened, closed)).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    changes = (
        latest.where("complaint_type IS NOT NULL AND created_date IS NOT NULL")
        .select(type_key("complaint_type").alias("type"), F.inline(events))
        .where("day IS NOT NULL")
        .groupBy("type", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    calendar = changes.where("opened > 0").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))  # one row
    days = changes.select("type").distinct().crossJoin(F.broadcast(calendar)).select("type", F.explode("days").alias("day"))
    so_far = Window.partitionBy("type").orderBy("day")
    return (
        days.join(changes, ["type", "day"], "left")
        .na.fill(0, ["opened", "closed"])
        .withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(so_far))
    )


def status_mismatches(latest: DataFrame) -> DataFrame:
    """Count rows whose status and close date disagree, per kind and status."""
    closed_text = F.upper(F.trim("status")) == "CLOSED"
    has_close = F.col("closed_date").isNotNull()
    kind = (
        F.when(F.coalesce(closed_text, F.lit(False)) & ~has_close, F.lit("closed_status_without_close_date"))
        .when(~F.coalesce(closed_text, F.lit(False)) & has_close, F.lit("close_date_without_closed_status"))
    )
    return (
        latest.select(kind.alias("mismatch"), "status")
        .where(F.col("mismatch").isNotNull())
        .groupBy("mismatch", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def repeat_requests(latest: DataFrame, window_days: int = 30, carry: list[str] | None = None) -> DataFrame:
    """Flags requests opened within ``window_days`` after another request of the
    same building (``bbl``) and type was closed, strictly before this one opened.

    Only closes at or after their own creation count, so a request never
    repeats itself. It is an as-of lookup, "latest earlier close per building
    and type", done as a scan over events rather than a self-join, so no
    pairs are formed even for the building that holds most requests:

    * each close and each creation is an event keyed by (bbl, type, day);
    * within a day, a running maximum gives the latest close before each
      creation (creations sort before closes at the same instant);
    * across days, the latest close of all earlier days comes from a running
      maximum over one row per (bbl, type, day).

    No task sorts more than one building-day of events. ``carry`` names
    columns of each request to keep on its output row.
    """
    carry = carry or []
    base = latest.where(F.col("bbl").isNotNull() & F.col("complaint_type").isNotNull()).select(
        "unique_key", "bbl", type_key("complaint_type").alias("type"), "created_date", "closed_date", *carry
    )
    types = dict(base.dtypes)
    closes = base.where(F.col("closed_date") >= F.col("created_date")).select(
        "bbl", "type", F.col("closed_date").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("unique_key"),
        *[F.lit(None).cast(types[c]).alias(c) for c in carry],
    )
    opens = base.select("bbl", "type", F.col("created_date").alias("t"), F.lit(0).alias("kind"), "unique_key", *carry)
    events = closes.unionByName(opens).withColumn("day", F.to_date("t"))
    close_t = F.when(F.col("kind") == 1, F.col("t"))

    in_day = Window.partitionBy("bbl", "type", "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    scanned = events.withColumn("_before_in_day", F.max(close_t).over(in_day))

    day_last = events.groupBy("bbl", "type", "day").agg(F.max(close_t).alias("_day_last"))
    earlier = Window.partitionBy("bbl", "type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_carry = day_last.withColumn("_before_day", F.max("_day_last").over(earlier)).drop("_day_last")

    creations = scanned.where(F.col("kind") == 0).join(day_carry, ["bbl", "type", "day"])
    last_close = F.greatest("_before_in_day", "_before_day")
    is_repeat = F.coalesce(
        last_close >= F.col("t") - F.expr(f"INTERVAL {int(window_days)} DAYS"), F.lit(False)
    )
    return creations.select(
        "unique_key", "bbl", "type", F.col("t").alias("created_date"), *carry, is_repeat.alias("is_repeat")
    )


# Age buckets of open requests, in days since creation: (label, lowest age).
AGE_BUCKETS = [("0-7", 0), ("8-30", 8), ("31-90", 31), ("over 90", 91)]


def backlog_aging(latest: DataFrame, as_of: Column) -> DataFrame:
    """Open requests (no close date) per agency and age bucket at ``as_of``.

    Age is whole calendar days from creation to ``as_of``; requests created
    after ``as_of`` are not yet part of the backlog.
    """
    age = F.datediff(F.to_date(as_of), F.to_date("created_date"))
    bucket = None
    for label, low in reversed(AGE_BUCKETS):  # oldest first: each age takes its highest bucket
        bucket = F.when(age >= low, F.lit(label)) if bucket is None else bucket.when(age >= low, F.lit(label))
    return (
        latest.where(F.col("closed_date").isNull() & (age >= 0))
        .select("agency", bucket.alias("age_bucket"))
        .groupBy("agency", "age_bucket")
        .agg(F.count(F.lit(1)).alias("open_requests"))
    )


def due_date_breaches(latest: DataFrame) -> DataFrame:
    """Per agency and request type: closed requests with a due date, how many
    closed after it, their share, and their mean overrun in calendar days."""
    rows = latest.where(
        F.col("closed_date").isNotNull() & F.col("due_date").isNotNull() & F.col("complaint_type").isNotNull()
    ).select(
        "agency",
        type_key("complaint_type").alias("type"),
        (F.col("closed_date") > F.col("due_date")).alias("_late"),
        days_between("due_date", "closed_date").alias("_overrun"),
    )
    grouped = rows.groupBy("agency", "type").agg(
        F.count(F.lit(1)).alias("closed_with_due"),
        F.count_if("_late").alias("breaches"),
        F.avg(F.when(F.col("_late"), F.col("_overrun"))).alias("_mean_overrun"),
    )
    return grouped.select(
        "agency",
        "type",
        "closed_with_due",
        "breaches",
        round_half_away(F.col("breaches") * 100 / F.col("closed_with_due"), 2).alias("breach_pct"),
        round_half_away("_mean_overrun", 2).alias("avg_overrun_days"),
    )


def resolution_phrasings(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common closing texts per request type, with their share.

    Texts are compared as phrasings: digits masked as ``#``, runs of white
    space collapsed, trimmed and lower-cased, so the same template with
    different numbers counts once. Counts combine on the map side, and totals
    are summed apart from the ranking, so that each task passes on only its
    own ``k`` best phrasings of a type.
    """
    text = F.col("resolution_description")
    phrasing = F.lower(F.trim(F.regexp_replace(F.regexp_replace(text, "[0-9]+", "#"), r"\s+", " ")))
    counts = (
        latest.where(text.isNotNull() & F.col("complaint_type").isNotNull())
        .groupBy(type_key("complaint_type").alias("type"), phrasing.alias("phrasing"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    totals = counts.groupBy("type").agg(F.sum("requests").alias("total"))
    order = Window.partitionBy("type").orderBy(F.desc("requests"), F.asc("phrasing"))
    top = counts.withColumn("phrasing_rank", F.row_number().over(order).cast("int")).where(F.col("phrasing_rank") <= k)
    return top.join(totals, "type").select(
        "type",
        "phrasing_rank",
        "phrasing",
        "requests",
        round_half_away(F.col("requests") * 100 / F.col("total"), 2).alias("share_pct"),
    )
