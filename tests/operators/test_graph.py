"""Test graph operators on long chains that span multiple partitions."""

from itertools import pairwise
from random import Random

import pytest

from gridmatch.operators.graph import connected_components, propagate_labels
from tests.support.frames import collect_by_key, frame


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_connected_components_on_long_chains_with_random_node_ids(session):
    nodes = Random(0).sample(range(-5000, 5000), 3000)
    chains = [nodes[:2000], nodes[2000:2998], nodes[2998:]]
    edges = [
        *(edge for chain in chains for edge in pairwise(chain)),
        (nodes[0], nodes[0]),
    ]
    roots = collect_by_key(
        connected_components(frame(session, "a int, b int", edges * 2)), "node", "root"
    )
    assert roots == {node: min(chain) for chain in chains for node in sorted(chain)[1:]}


def test_propagates_nearest_seed_label_and_breaks_ties_by_min_label(session):
    chain = [(node, hub, node) for node in range(301) for hub in (node, node + 1)]
    edges = frame(session, "node int, hub int, place int", [*chain, (999, 999, 0)])
    seeds = frame(
        session, "hub int, label int", [(0, 2**31 - 1), (301, -(2**31)), (301, 5)]
    )
    assert collect_by_key(propagate_labels(edges, seeds), "node", "hops", "label") == {
        node: min((node + 1, 2**31 - 1), (301 - node, -(2**31))) for node in range(301)
    }
