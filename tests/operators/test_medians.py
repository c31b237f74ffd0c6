import random
import statistics

import pytest

from tests.support.builders import make_df
from tests.support.comparing import collect_sorted_tuples
from tickdock.operators import medians


@pytest.mark.parametrize("most_sorted", [1000, 2], ids=["one histogram", "narrowed"])
def test_medians_are_exact(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(medians, "MAX_SORTED_ROWS", most_sorted)
    rng = random.Random(1)
    groups = {
        "single": [(4.0, 1)],
        "far apart": [(-1e9, 2), (3.0, 2)],
        "constant": [(0.0, 5), (0.0, 2)],
        "bunched": [(1 + rng.random() * 1e-9, rng.randint(1, 3)) for _ in range(300)],
        "wide": [(rng.gauss(0, 100), 1) for _ in range(300)],
    }
    rows = [(name, *entry) for name, entries in groups.items() for entry in entries]
    weighted_df = make_df(spark, "name string, value double, weight bigint", rows)
    assert dict(
        collect_sorted_tuples(medians.compute_exact_medians(weighted_df, ["name"]))
    ) == {
        name: statistics.median(
            value for value, weight in entries for _ in range(weight)
        )
        for name, entries in groups.items()
    }
