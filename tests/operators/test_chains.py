import random

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tickdock.operators.chains import trace_to_roots


def _walk_to_root(node, parents):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return (node, None, None, None)
        path.append(parents[path[-1]])
    return (node, path[-1], len(path) - 1, sum(path))


def test_handles_long_chains_trees_cycles_and_missing_parents(spark):
    rng = random.Random(1)
    chain = {node: node - 1 or None for node in range(1, 70)}
    random_graph = {node: rng.randrange(60, 210) for node in range(100, 200)}
    cycles = {300: 300, 301: 302, 302: 303, 303: 301, 304: 303}
    parents = chain | random_graph | cycles
    edges = [(node, parent, node) for node, parent in parents.items()]
    result_df = trace_to_roots(
        make_df(spark, "node bigint, parent bigint, weight bigint", edges)
    )
    assert_rows_equal(result_df, [_walk_to_root(node, parents) for node in parents])
