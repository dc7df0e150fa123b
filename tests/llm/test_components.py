import random

import numpy as np

from ludorec.llm.components import connected_components, spanning_stars
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.brute_force import find_connected_components


def make_skewed_edges():
    """Build a shuffled chain, a hub with a third of the edges, duplicated pairs and a self-loop."""
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((2**40, n) for n in range(1000, 1250))]
    edges += [(n, n + 1) for n in range(2000, 2100, 2)] * 2 + [(7000, 7000)]
    rng.shuffle(edges)
    return edges


def expected_non_root_labels(edges):
    return {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_spanning_stars_preserve_connectivity():
    nodes, roots = spanning_stars(*np.array(make_skewed_edges()).T)
    assert dict(zip(nodes, roots)) == expected_non_root_labels(make_skewed_edges())


def test_single_task_and_distributed_components_match_reference(spark, any_size):
    edges_df = create_local_relation(
        spark, make_skewed_edges(), "a BIGINT, b BIGINT"
    ).repartition(5)
    assert dict(connected_components(edges_df).collect()) == expected_non_root_labels(
        make_skewed_edges()
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(
            create_local_relation(spark, [], "a BIGINT, b BIGINT")
        ).collect()
        == []
    )
