import random
import statistics
from itertools import combinations

import pytest

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tickdock.operators.correlation import compute_correlations


def _reference_correlations(series):
    for a, b in combinations(sorted(series), 2):
        if common_times := sorted(series[a].keys() & series[b].keys()):
            xs, ys = ([series[name][time] for time in common_times] for name in (a, b))
            has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
            yield a, b, len(common_times), (
                statistics.correlation(xs, ys) if has_variance else None
            )


@pytest.mark.parametrize("tile", [(100, 1000), (3, 7)], ids=["one tile", "many tiles"])
def test_tiled_pairwise_correlations_match_reference(spark, tile):
    rng = random.Random(1)
    series = {
        name: {time: rng.gauss(1000, 1) for time in rng.sample(range(-20, 20), size)}
        for name, size in zip("abcdefgh😀\uff5e", [1, 2, 5, 9, 20, 30, 40, 40, 12, 12])
    }
    series["constant"] = dict.fromkeys(range(15), 0.1)
    series["alone"] = {500: 1.0, 501: 2.0}
    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    actual = compute_correlations(
        make_df(spark, "name string, time bigint, value double", points), *tile
    )
    assert_rows_equal(actual, _reference_correlations(series))
