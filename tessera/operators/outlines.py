"""Convex outlines of groups of points, with their area and centre."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_POINTS = 200_000
Point = tuple[float, float]


def _turns_left(a: Point, b: Point, c: Point) -> bool:
    """Whether the way from a over b to c turns left; decided exactly where rounding could matter."""
    one, two = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(one - two) > 1e-14 * (abs(one) + abs(two)):
        return one > two
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def convex_hull(points: list[Point]) -> list[Point]:
    """Corners of the smallest convex area that holds all points, anticlockwise from the lowest x, then lowest y."""
    points = sorted(set(points))
    if len(points) < 3:
        return points
    sides = []
    for way in (points, points[::-1]):
        side: list[Point] = []
        for p in way:
            while len(side) > 1 and not _turns_left(side[-2], side[-1], p):
                side.pop()
            side.append(p)
        sides += side[:-1]
    return sides


def area_and_centre(corners: list[Point]) -> tuple[float, float, float]:
    """Area and centre of gravity of a convex outline; the middle of a line or a point, which have no area."""
    x0, y0 = corners[0]
    area = x = y = 0.0
    for (ax, ay), (bx, by) in zip(corners[1:], corners[2:]):  # triangles from the first corner keep numbers small
        part = ((ax - x0) * (by - y0) - (ay - y0) * (bx - x0)) / 2
        area, x, y = area + part, x + part * (ax + bx - 2 * x0) / 3, y + part * (ay + by - 2 * y0) / 3
    if area == 0:
        return 0.0, (x0 + corners[-1][0]) / 2, (y0 + corners[-1][1]) / 2
    return area, x0 + x / area, y0 + y / area


def outlines(points: DataFrame, by: str, x: str = "x", y: str = "y") -> DataFrame:
    """The convex outline of each group's points: ``by``, ``points``, ``outline``, ``area``, ``centroid_x``, ``centroid_y``.

    Each task reduces its points to the corners of their own outlines, so a group of any size comes down to a few corners
    for each task before these meet. Points without a group or with a missing coordinate are left out.
    """
    rows = points.select(F.col(by).alias("by"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).na.drop()
    kind = dict(rows.dtypes)["by"]

    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[object, list[Point]] = {}
        counts: dict[object, int] = {}

        def found() -> pd.DataFrame:
            return pd.DataFrame([(name, counts.pop(name, 0), *p) for name, hull in held.items() for p in hull], columns=["by", "n", "x", "y"])

        for batch in batches:
            for name, own in batch.groupby("by", sort=False):
                held[name] = convex_hull(held.get(name, []) + list(zip(own.x, own.y)))
                counts[name] = counts.get(name, 0) + len(own)
            if sum(map(len, held.values())) > HELD_POINTS:
                yield found()
                held.clear()
        if held:
            yield found()

    def whole(own: pd.DataFrame) -> pd.DataFrame:
        hull = convex_hull(list(zip(own.x, own.y)))
        return pd.DataFrame([(own.by.iloc[0], own.n.sum(), [{"x": a, "y": b} for a, b in hull], *area_and_centre(hull))],
                            columns=["by", "points", "outline", "area", "centroid_x", "centroid_y"])

    fields = f"by {kind}, points long, outline array<struct<x: double, y: double>>, area double, centroid_x double, centroid_y double"
    parts = rows.mapInPandas(corners, f"by {kind}, n long, x double, y double")
    return parts.groupBy("by").applyInPandas(whole, fields).withColumnRenamed("by", by)
