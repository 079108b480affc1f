import math
import random

from tessera.operators.outlines import area_and_centre, convex_hull, outlines


def by_hand(points):
    """A point is a corner if all others lie within less than half a turn, as seen from it."""
    corners = []
    for p in set(points):
        angles = sorted(math.atan2(y - p[1], x - p[0]) for x, y in set(points) - {p})
        gaps = [b - a for a, b in zip(angles, angles[1:])] + [angles[0] + 2 * math.pi - angles[-1]] if angles else [7]
        if max(gaps) > math.pi + 1e-9:
            corners.append(p)
    return corners


def test_corners_equal_brute_force(spark):
    rng = random.Random(6)
    groups = {f"g{i}": [(float(rng.randint(0, size)), float(rng.randint(0, size))) for _ in range(n)]
              for i, (size, n) in enumerate([(3, 40), (9, 30), (1000, 400), (2, 3), (50, 1000)])}
    groups |= {"line": [(0.1 * i, 0.3 * i) for i in range(9)][::2] + [(0.0, 0.0)], "one": [(5.0, 5.0)] * 4}
    rows = [(g, *p) for g, own in groups.items() for p in own]
    odd = [(None, 1.0, 1.0), ("g0", None, 1.0)]
    got = {r.name: r for r in outlines(spark.createDataFrame(rows + odd, "name string, x double, y double").repartition(7), "name").collect()}
    assert got.keys() == groups.keys()
    for name, points in groups.items():
        outline = [(c.x, c.y) for c in got[name].outline]
        assert got[name].points == len(points) and outline[0] == min(points)
        if name not in ("line", "one"):
            assert sorted(outline) == sorted(by_hand(points)) and got[name].area > 0
    assert [(c.x, c.y) for c in got["one"].outline] == [(5.0, 5.0)] and got["one"].area == 0 and got["one"].centroid_x == 5.0
    assert outlines(spark.createDataFrame([], "name string, x double, y double"), "name").count() == 0


def test_area_and_centre():
    far = 1e7
    square = convex_hull([(far, far), (far + 2, far), (far + 2, far + 2), (far, far + 2), (far + 1, far), (far + 1, far + 1)])
    assert square == [(far, far), (far + 2, far), (far + 2, far + 2), (far, far + 2)]
    assert area_and_centre(square) == (4.0, far + 1, far + 1)
    assert area_and_centre([(0.0, 0.0), (4.0, 2.0)]) == (0.0, 2.0, 1.0)
