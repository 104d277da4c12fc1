import math
import random
from statistics import fmean

import pytest

from forecourt.operators.proximity import aggregate_within_radius
from tests.builders import make_df
from tests.compare import assert_same_rows


def haversine_km(a, b):
    lat_a, long_a, lat_b, long_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((long_a - long_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


@pytest.mark.parametrize(
    ("radius", "max_comparisons"), [(50, 10), (50, 10**6), (3000, 400)]
)
def test_aggregate_within_radius_matches_brute_force(spark, radius, max_comparisons):
    rng = random.Random(0)
    locations = [
        *((rng.gauss(35, 0.3), rng.gauss(-120, 0.3)) for _ in range(400)),
        *[(35.0, -120.0)] * 150,
        *((rng.gauss(0, 0.2), (rng.gauss(0, 0.3) % 360) - 180) for _ in range(60)),
        *((rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(60)),
        *[(-40.0, 10.0), (10.0, 60.0), (10.0, 60.0)],
    ]
    rows = [
        (point_id, rng.choice("aaab"), *coords, float(rng.randrange(1, 300)))
        for point_id, coords in enumerate(locations)
    ]
    expected = []
    for point_id, kind, *coords, price in rows:
        nearby_prices = [
            other[4]
            for other in rows
            if other[0] != point_id
            and other[1] == kind
            and haversine_km(coords, other[2:4]) <= radius
        ]
        expected.append(
            (
                point_id,
                price,
                len(nearby_prices),
                min(nearby_prices, default=None),
                fmean(nearby_prices) if nearby_prices else None,
            )
        )
    points = make_df(
        spark, "id bigint, kind string, lat double, long double, price double", rows
    )
    assert_same_rows(
        aggregate_within_radius(points, ["kind"], "price", radius, max_comparisons),
        expected,
    )
