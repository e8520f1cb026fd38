"""Nearest places on the earth, found through nested cells.

Positions are points on the unit sphere, and the cube round it is cut into cells.  Going
from coarse to fine cells, each point keeps the occupied cells that can hold its nearest
place: those no farther off than the nearest cell, give or take a cell's size.  Only the
places in the last cells are measured.  Cubes have no seam, so the 180 degree meridian and
the poles need no care, and a lone place is found however far it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cells along each side of the cube; the finest are about 25 km wide.
CELLS = (8, 64, 512)


def _unit_vector(latitude: str, longitude: str) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
            F.sin(lat).alias("z")]


def _cell(cells: int) -> Column:
    """Number of the cell that holds x, y, z."""
    x, y, z = (F.least(F.floor((F.col(axis) + 1) / 2 * cells), F.lit(cells - 1)) for axis in "xyz")
    return (x * cells + y) * cells + z


def _closest_cells(cells: int) -> Column:
    """Those of column ``cells`` that can hold the place nearest to x, y, z."""
    centres = {"x": f"c div {cells ** 2}", "y": f"c div {cells} % {cells}", "z": f"c % {cells}"}
    gap = "sqrt(%s)" % " + ".join(f"pow({axis} + 1 - ({number} + 0.5D) * {2 / cells}D, 2)"
                                  for axis, number in centres.items())
    slack = 3 ** 0.5 * 2 / cells + 1e-9
    return F.expr(f"element_at(transform(array(array_min(transform(cells, c -> {gap}))), "
                  f"least -> filter(cells, c -> {gap} <= least + {slack:.12f}D)), 1)")


def nearest_places(points: DataFrame, places: DataFrame, order: list[str]) -> DataFrame:
    """The place nearest to each point: ``id``, ``distance_km`` and struct ``place``.

    ``points`` has ``id``, ``latitude`` and ``longitude``; ``places`` has the last two and any
    other columns, which ``place`` holds.  Positions are in degrees and not null.  Of places
    equally near (to a millimetre) the least by the columns ``order`` is taken.  Without
    places there are no rows.

    The cells over a sphere are limited in number, at most 512 within one coarser cell, so
    a point carries a short list whatever the number of places.
    """
    located = points.select("id", *_unit_vector("latitude", "longitude"))
    targets = places.select(F.struct(*order, *[c for c in places.columns if c not in order])
                            .alias("place"), *_unit_vector("latitude", "longitude"))
    numbered = targets.select(*[_cell(cells).alias(f"cells_{cells}") for cells in CELLS]).distinct()
    coarsest = numbered.agg(F.collect_set(f"cells_{CELLS[0]}").alias("cells"))
    near = located.crossJoin(F.broadcast(coarsest)).withColumn("cells", _closest_cells(CELLS[0]))
    for outer, inner in zip(CELLS, CELLS[1:]):
        parts = numbered.groupBy(F.col(f"cells_{outer}").alias("cell")).agg(
            F.collect_set(f"cells_{inner}").alias("parts"))
        near = near.select("id", "x", "y", "z", F.explode("cells").alias("cell")).join(
            parts, "cell").groupBy("id", "x", "y", "z").agg(
            F.flatten(F.collect_list("parts")).alias("cells")).withColumn(
            "cells", _closest_cells(inner))
    there = targets.select("place", _cell(CELLS[-1]).alias("cell"),
                           *[F.col(axis).alias(f"to_{axis}") for axis in "xyz"])
    pairs = near.select("id", "x", "y", "z", F.explode("cells").alias("cell")).join(there, "cell")
    angle = F.expr("atan2(sqrt(pow(y * to_z - z * to_y, 2) + pow(z * to_x - x * to_z, 2) "
                   "+ pow(x * to_y - y * to_x, 2)), x * to_x + y * to_y + z * to_z)")
    distance = angle * EARTH_RADIUS_KM
    return pairs.groupBy("id").agg(F.min(F.struct(
        F.round(distance, 6).alias("rounded"), "place", distance.alias("distance_km")))
        .alias("nearest")).select("id", "nearest.distance_km", "nearest.place")
