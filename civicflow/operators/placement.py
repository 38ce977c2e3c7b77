"""Choosing service sites: k-means hubs, greedy radius cover, dense regions.

All three are iterative. Each round is a distributed job over
pre-aggregated positions or cells, and only a bounded handful of rows (k
centres, one chosen site, a changed-label count) reaches the driver.
Inputs reused by every round are persisted; state that each round derives
from the last is checkpointed to the shared folder, so its lineage stays
one round long and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import haversine_miles
from civicflow.functions.geo import EARTH_RADIUS_MILES
from civicflow.operators.geo import NoPoints
from civicflow.operators.spatial import radius_join
from civicflow.sources.tables import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _reused(df: DataFrame) -> DataFrame:
    """Keep an input that every round reads; recomputed from lineage if lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def weighted_positions(points: DataFrame) -> DataFrame:
    """Distinct (lat, lon) positions with their multiplicity ``w``."""
    return points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))


# ---------------------------------------------------------------- k-means


def _nearest(centres: list[tuple[float, float]]) -> tuple[Column, Column]:
    """(index of nearest centre, squared distance); ties to the lower index."""
    cands = F.array(
        *[
            F.struct(
                (F.pow(F.col("lat") - F.lit(a), 2) + F.pow(F.col("lon") - F.lit(b), 2)).alias("d"),
                F.lit(i).alias("i"),
            )
            for i, (a, b) in enumerate(centres)
        ]
    )
    best = F.array_min(cands)
    return best["i"], best["d"]


def _seed_centres(pos: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """Initial centres from Spark ML's k-means|| on the weighted positions."""
    if k == 1:
        r = pos.agg((F.sum(F.col("w") * F.col("lat")) / F.sum("w")).alias("a"),
                    (F.sum(F.col("w") * F.col("lon")) / F.sum("w")).alias("b")).first()
        return [(r.a, r.b)]
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pos)
    model = KMeans(k=k, seed=seed, weightCol="w", maxIter=30, tol=1e-10).fit(vec)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def kmeans_fixed_point(
    points: DataFrame, k: int = 5, seed: int = 7, rel_tol: float = 1e-9, max_rounds: int = 500
) -> DataFrame:
    """k centres on (lat, lon) in degrees that are a fixed point of Lloyd's step.

    Every centre holds at least one point and equals the mean of the points
    nearest to it (ties to the lower hub). Fewer than k centres only when
    there are fewer distinct positions. Hubs are numbered 1..k by lat, then lon.
    """
    pos = _reused(weighted_positions(points))
    distinct = pos.count()
    if distinct == 0:
        pos.unpersist()
        raise NoPoints("no points to cluster")
    k = min(k, distinct)
    centres = sorted(_seed_centres(pos, k, seed))
    for _ in range(max_rounds):
        idx, dist = _nearest(centres)
        assigned = pos.select("lat", "lon", "w", idx.alias("i"), dist.alias("d"))
        stats = {
            r.i: r
            for r in assigned.groupBy("i")
            .agg(
                (F.sum(F.col("w") * F.col("lat")) / F.sum("w")).alias("a"),
                (F.sum(F.col("w") * F.col("lon")) / F.sum("w")).alias("b"),
                F.sum("w").alias("n"),
            )
            .collect()
        }
        new = []
        for i in range(k):
            if i in stats:
                new.append((stats[i].a, stats[i].b))
            else:
                far = assigned.orderBy(F.desc("d"), "lat", "lon").first()
                new.append((far.lat, far.lon))
        new.sort()  # ties go to the lower hub in every round
        moved = max(
            max(abs(a - c) / max(abs(c), 1e-300), abs(b - e) / max(abs(e), 1e-300))
            for (a, b), (c, e) in zip(new, centres)
        )
        centres = new
        if moved <= rel_tol and len(stats) == k:
            break
    else:
        raise RuntimeError("k-means did not reach a fixed point")
    order = sorted(range(k), key=lambda i: centres[i])
    hub_of = {old: n + 1 for n, old in enumerate(order)}
    idx, _ = _nearest(centres)
    counts = {r.i: r.n for r in pos.groupBy(idx.alias("i")).agg(F.sum("w").alias("n")).collect()}
    pos.unpersist()
    rows = [(hub_of[i], centres[i][0], centres[i][1], int(counts.get(i, 0))) for i in range(k)]
    spark = points.sparkSession
    return spark.createDataFrame(sorted(rows), "hub int, lat double, lon double, points bigint")


# ---------------------------------------------------------------- greedy cover


# Positions are grouped in squares of 0.001 degrees; none lies farther from its
# square's middle than this many miles.
_SQUARES_PER_DEGREE = 1000
_SQUARE_REACH = math.radians(0.5 / _SQUARES_PER_DEGREE) * math.sqrt(2) * EARTH_RADIUS_MILES + 1e-6


def greedy_cover(points: DataFrame, cells: DataFrame, k: int = 5, miles: float = 1.0) -> DataFrame:
    """Pick up to ``k`` candidate cells one at a time, each covering the most
    points not yet covered within ``miles`` of the cell's mean position.

    Ties go to lower lat_bin, then lon_bin; it stops before a step that
    would add no point. Squares that lie wholly within the radius of a
    candidate count by their total; only positions in squares on its edge are
    measured one by one. What is stored are pairs of candidates and squares,
    whose number depends on the area, not on the points.
    """
    spark = points.sparkSession
    square = [F.floor(F.col(c) * _SQUARES_PER_DEGREE).alias(n) for c, n in (("lat", "si"), ("lon", "sj"))]
    left = _checkpoint(weighted_positions(points).select("*", *square))
    middles = left.select("si", "sj").distinct().select(
        "si", "sj", *[((F.col(c) + 0.5) / _SQUARES_PER_DEGREE).alias(n) for c, n in (("si", "lat"), ("sj", "lon"))]
    )
    cands = cells.select("lat_bin", "lon_bin", F.col("avg_lat").alias("site_lat"), F.col("avg_lon").alias("site_lon"))
    near = radius_join(middles, cands, miles + _SQUARE_REACH, lat="lat", lon="lon").select(
        *cands.columns, "si", "sj", (F.col("distance_miles") <= miles - _SQUARE_REACH).alias("whole")
    )
    near = _checkpoint(near)
    steps, covered = [], 0
    for step in range(1, k + 1):
        totals = left.groupBy("si", "sj").agg(F.sum("w").alias("w"))
        inside = near.where("whole").join(totals, ["si", "sj"]).select(*cands.columns, "w")
        edge = near.where("NOT whole").join(left, ["si", "sj"])
        edge = edge.where(haversine_miles("lat", "lon", F.col("site_lat"), F.col("site_lon")) <= miles)
        best = (
            inside.union(edge.select(*cands.columns, "w"))
            .groupBy(*cands.columns)
            .agg(F.sum("w").alias("gain"))
            .orderBy(F.desc("gain"), "lat_bin", "lon_bin")
            .first()
        )
        if best is None or best.gain <= 0:
            break
        covered += int(best.gain)
        steps.append((step, best.lat_bin, best.lon_bin, int(best.gain), covered))
        left = left.where(haversine_miles("lat", "lon", F.lit(best.site_lat), F.lit(best.site_lon)) > miles)
    return spark.createDataFrame(
        steps, "step int, lat_bin double, lon_bin double, new_points bigint, covered_points bigint"
    )


# ---------------------------------------------------------------- regions


def _cell_id(i: Column, j: Column, digits: int) -> Column:
    """One long per cell, ordered like (lat_bin, lon_bin)."""
    scale = 10**digits
    return (i + F.lit(90 * scale)) * F.lit(360 * scale + 1) + (j + F.lit(180 * scale))


def dense_regions(cells: DataFrame, min_points: int = 3, digits: int = 3) -> DataFrame:
    """Group dense cells (at least ``min_points``) that touch, diagonals
    included, into maximal regions.

    Connected components by min-label propagation with pointer jumping: each
    round a cell takes the smallest label among its neighbours and then the
    label of that label, until no label changes.
    """
    scale = float(10**digits)
    dense = cells.where(F.col("complaints_in_bin") >= min_points).select(
        "lat_bin",
        "lon_bin",
        "complaints_in_bin",
        F.round(F.col("lat_bin") * scale).cast("long").alias("i"),
        F.round(F.col("lon_bin") * scale).cast("long").alias("j"),
    )
    dense = _checkpoint(dense.withColumn("id", _cell_id(F.col("i"), F.col("j"), digits)))
    offsets = F.explode(
        F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    ).alias("o")
    probes = dense.select("id", "i", "j", offsets).select(
        "id", (F.col("i") + F.col("o.di")).alias("ni"), (F.col("j") + F.col("o.dj")).alias("nj")
    )
    nodes = dense.select(F.col("i").alias("ni"), F.col("j").alias("nj"), F.col("id").alias("nbr"))
    edges = _reused(probes.join(nodes, ["ni", "nj"]).select("id", "nbr"))
    labels = _checkpoint(dense.select("id", F.col("id").alias("label")))
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("id", "nbr").withColumnRenamed("label", "nl"), "nbr")
            .groupBy("id")
            .agg(F.min("nl").alias("label"))
        )
        jumped = (
            spread.join(
                spread.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
            )
            .select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
        )
        jumped = _checkpoint(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    edges.unpersist()
    tagged = dense.join(labels, "id")
    regions = tagged.groupBy("label").agg(
        F.min(F.struct("lat_bin", "lon_bin")).alias("first"),
        F.count(F.lit(1)).alias("region_cells"),
        F.sum("complaints_in_bin").alias("region_points"),
    )
    return tagged.join(regions, "label").select(
        "lat_bin",
        "lon_bin",
        "complaints_in_bin",
        F.col("first.lat_bin").alias("region_lat_bin"),
        F.col("first.lon_bin").alias("region_lon_bin"),
        "region_cells",
        F.col("region_points").cast("long").alias("region_points"),
    )
