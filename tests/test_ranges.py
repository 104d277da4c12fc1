import random
from datetime import date, timedelta

import pytest

from forecourt.operators.ranges import BOUND_COLUMNS, search_ranges
from tests.builders import make_df
from tests.compare import assert_same_rows

ITEM_SCHEMA = "kind string, paint string, value double, since date, until date, grade int, name string"
PROBE_SCHEMA = ", ".join(
    [
        "id bigint, kind string, paint string, day date",
        *(f"{bound} double" for bound in BOUND_COLUMNS),
    ]
)


@pytest.mark.parametrize(
    "cell_width, tile_size", [(10, 200_000), (3, 200_000), (10, 25)]
)
def test_range_counts_and_max_items_match_brute_force(spark, cell_width, tile_size):
    rng = random.Random(0)

    def random_date():
        return date(1969, 12, 20) + timedelta(rng.randrange(30))

    def random_value():
        return rng.choice(
            [20.0, 1e300, *(rng.randrange(-20, 80) / 2 for _ in range(4))]
        )

    items, probes, expected = [], [], []
    for n in range(600):
        valid_from = random_date()
        valid_to = rng.choice([None, valid_from + timedelta(rng.randrange(1, 15))])
        paint, grade = rng.choice(["red", "blue", None]), rng.choice([None, 1, 2])
        items.append(
            (
                rng.choice("aaabc"),
                paint,
                random_value(),
                valid_from,
                valid_to,
                grade,
                f"n{n}",
            )
        )
    for n in range(400):
        kind, paint, high = (
            rng.choice("aaabd"),
            rng.choice(["red", "blue", "green", None]),
            random_value(),
        )
        as_of_date = rng.choice(
            [None, date(1900, 1, 1), *(random_date() for _ in range(6))]
        )
        probes.append((n, kind, paint, as_of_date, high - 6, high - 2, high, high + 4))
        candidates = [
            (value, grade or 0, name)
            for item_kind, item_paint, value, valid_from, valid_to, grade, name in items
            if item_kind == kind
            and paint in (None, item_paint)
            and high - 6 <= value <= high + 4
            if valid_from <= (as_of_date or date(9000, 1, 1)) < (valid_to or date.max)
        ]
        matches = [item for item in candidates if high - 2 <= item[0] <= high]
        if candidates:
            expected.append(
                (
                    n,
                    len(matches),
                    len(candidates) - len(matches),
                    max(matches)[2] if matches else None,
                )
            )

    items_df = make_df(spark, ITEM_SCHEMA, items).selectExpr(
        "*", "struct(grade, name) AS item"
    )
    result = search_ranges(
        make_df(spark, PROBE_SCHEMA, probes),
        items_df,
        ["kind"],
        ["paint"],
        cell_width,
        tile_size,
    )
    assert_same_rows(result.select("id", "inside", "around", "item.name"), expected)
