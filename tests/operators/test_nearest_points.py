import math
import random

import pytest

from caregraph.operators.nearest_points import EARTH_RADIUS_KM, nearest_points
from tests.exports import create_df
from tests.helpers import collect_tuples

COLUMNS = "id bigint, lat double, lon double"
INVALID_POINTS = [(-1, None, 0.0), (-2, 0.0, None), (-3, 90.5, 0.0), (-4, 0.0, -999.0)]


def haversine_km(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(math.sin((lat2 - lat1) / 2) ** 2 + lon_term, 1) ** 0.5)
    )


def generate_points(rng: random.Random, count: int) -> list[tuple]:
    """Generate points across the globe, plus a dense cluster, duplicates, and pole and antimeridian edge cases."""
    global_points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
    ]
    cluster_points = [(rng.gauss(42, 0.01), rng.gauss(-71, 0.01)) for _ in range(count)]
    edge_cases = [
        (90.0, 0.0),
        (90.0, 77.0),
        (-90.0, 5.0),
        (10.0, 180.0),
        (10.0, -180.0),
        (10.0, 179.99),
        (10.0, -179.99),
    ]
    points = [*global_points, *cluster_points, *edge_cases, *[(42.0, -71.0)] * 9]
    return [
        (point_id, *point)
        for point_id, point in enumerate(rng.sample(points, len(points)))
    ]


@pytest.mark.parametrize(("n_targets", "fan_out"), [(None, 8), (2, 16), (0, 16)])
def test_nearest_points_matches_brute_force(spark, n_targets, fan_out):
    rng = random.Random(11)
    origins = generate_points(rng, 60)
    targets = generate_points(rng, 200)[:n_targets]
    expected = []
    for origin, *origin_coords in origins:
        ranked = sorted(
            (round(haversine_km(origin_coords, target_coords), 9), target)
            for target, *target_coords in targets
        )
        expected += [
            (origin, rank, target, km)
            for rank, (km, target) in enumerate(ranked[:3], start=1)
        ]

    input_dfs = (
        create_df(spark, COLUMNS, rows + INVALID_POINTS) for rows in (origins, targets)
    )
    actual = sorted(collect_tuples(nearest_points(*input_dfs, 3, fan_out)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )
