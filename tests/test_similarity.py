import itertools
import random

import pytest

from forecourt.operators.similarity import find_similar_sets, fuzzy_match_names
from tests.builders import make_df
from tests.compare import assert_same_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    texts, names = (
        {
            (rng.choice("xxy"), "".join(rng.choices("abé🚗", k=rng.randrange(9))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    pairs = [
        (key, text, name, edit_distance(text, name))
        for key, text in texts
        for name_key, name in names
        if key == name_key
    ]
    input_dfs = make_df(spark, "key string, text string", texts), make_df(
        spark, "key string, name string", names
    )
    result = fuzzy_match_names(*input_dfs, ["key"], max_edits)
    assert_same_rows(result, [pair for pair in pairs if pair[3] <= max_edits])


@pytest.mark.parametrize("threshold", [0.1, 0.5])
def test_similar_sets_match_brute_force_jaccard_with_skewed_item(spark, threshold):
    rng = random.Random(0)
    item_sets = {
        owner: {
            0,
            *(
                owner // 6 * 50 + rng.randrange(60)
                for _ in range(rng.choice([0, 4, 12, 30, 90]))
            ),
        }
        for owner in range(300)
    }
    item_sets |= {1000: set(range(-30, 0)), 1001: {-1, -2, -3}}
    rows = [
        (owner, item) for owner, items in item_sets.items() for item in items
    ] * 2 + [(None, 0), (1, None)]
    pairs = [
        (a, b, len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]))
        for a, b in itertools.combinations(item_sets, 2)
    ]
    result = find_similar_sets(make_df(spark, "owner int, item int", rows), threshold)
    assert_same_rows(result, [pair for pair in pairs if pair[2] >= threshold])
