"""The nearest other owner of a point on the globe, within groups of points.

Points are placed in space as unit vectors and in cubes of a grid, so the date
line and the poles need no special care. A search looks at the cubes around a
point. If it finds something no farther than a cube's edge, nothing nearer can
lie elsewhere; if not, the point goes on to a grid four times as wide.

Points that go on have no other within the last grid's edge, so only a few of
them fit into a cube of the next grid: the number of comparisons stays in
proportion to the number of points, however dense some places are.

All joins sort and merge: staged points take many times more room in memory than
in their files, by whose size Spark would choose to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators.ranking import top_k_per_group
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage

EARTH_RADIUS_KM = 6371.0088
#: Edges of the grids' cubes in earth radii: about 0.4 km first; the last grid's cubes around a point hold the globe.
EDGES = [2.0 ** power for power in range(-14, 3, 2)]


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    return [(F.cos(F.radians(lat)) * F.cos(F.radians(lon))).alias("x"),
            (F.cos(F.radians(lat)) * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z")]


def nearest_other_owner(points: DataFrame, group: str, owner: str) -> DataFrame:
    """``group``, ``owner``, ``nearest`` (the other owner with the least
    great-circle distance between any of their points in the group, ties to the
    smaller) and ``distance_km``; both null where a group has no other owner.

    ``points`` has the two columns, without nulls, and ``lat`` and ``lon`` in
    degrees. Distances that differ by less than a micrometre are equal.
    """
    work = new_work_dir(points.sparkSession, "nearest")
    distinct = stage(points.select(group, owner, *[(F.col(c) + 0.0).alias(c) for c in ("lat", "lon")]).distinct(), f"{work}/points")
    place = [group, "lat", "lon"]
    # Two owners stand for all at a place: whoever asks, the smallest other one is among them.
    shown = (top_k_per_group(distinct, place, [F.col(owner)], 2).groupBy(*place)
             .agg(F.min(owner).alias("first"), F.max(owner).alias("second")))
    shown = stage(shown.select(group, *_unit_vector(F.col("lat"), F.col("lon")), "lat", "lon", "first", "second"), f"{work}/places")

    shared = F.col("first") != F.col("second")
    met = distinct.join(shown.where(shared).hint("merge"), place).select(
        group, owner, F.when(F.col("first") != F.col(owner), F.col("first")).otherwise(F.col("second")).alias("nearest"),
        F.lit(0.0).alias("distance_km"))
    found = [met]
    asking = shown.where(~shared).select(group, F.col("first").alias(owner), "x", "y", "z")
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for i, edge in enumerate(EDGES):
        cell = [F.floor(F.col(axis) / edge).alias(f"c{axis}") for axis in "xyz"]
        around = asking.select("*", *cell)
        for axis in "xyz":
            around = around.withColumn("_step", F.explode(steps)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("_step"))
        there = shown.select(group, *cell, *[F.col(axis).alias(f"to_{axis}") for axis in "xyz"], "first", "second")
        chord = F.sqrt(sum(((F.col(axis) - F.col(f"to_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
        other = F.when(F.col("first") != F.col(owner), F.col("first")).when(F.col("second") != F.col(owner), F.col("second"))
        distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))), 9)
        best = (around.join(there.hint("merge"), [group, "cx", "cy", "cz"]).select(
                    group, owner, "x", "y", "z", F.struct(distance.alias("distance_km"), other.alias("nearest")).alias("hit"))
                .where(F.col("hit.nearest").isNotNull()).groupBy(group, owner, "x", "y", "z").agg(F.min("hit").alias("hit")))
        # A little less than the edge, for rounding; the last grid has nothing beyond.
        near = best if edge == EDGES[-1] else best.where(F.col("hit.distance_km") < 0.999999 * edge * EARTH_RADIUS_KM)
        near = stage(near, f"{work}/found_{i}")
        found.append(near.select(group, owner, "hit.nearest", "hit.distance_km"))
        asking = stage(asking.join(near.hint("merge"), [group, owner, "x", "y", "z"], "left_anti"), f"{work}/asking_{i}")
        if asking.isEmpty():
            break
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    best = hits.groupBy(group, owner).agg(F.min(F.struct("distance_km", "nearest")).alias("hit"))
    return distinct.select(group, owner).distinct().join(best.hint("merge"), [group, owner], "left").select(
        group, owner, "hit.nearest", "hit.distance_km")
