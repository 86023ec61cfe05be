"""Test connected components of grids that span many Arrow batches."""

from itertools import product
from random import Random

import pytest

from gridmatch.operators.neighbours import with_connected_component
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring


@pytest.mark.parametrize("within", [(), ("side",)])
def test_connected_components_span_arrow_batches(either_spark, within):
    session = either_spark.newSession()
    rng = Random(0)
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(threshold_key, either_spark.conf.get(threshold_key))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    cells = rng.sample(list(product(range(1, 21), repeat=2)), 190)
    rings = {
        f"{rng.choice('aZé路')}{n}": square_ring(*cell, 1.0)
        for n, cell in enumerate(cells)
    }
    rings |= {
        "zero": square_ring(0.0, 0.0, 0.5),
        "minus zero": square_ring(-0.0, -0.0, -0.5),
    }
    sides = {code: rng.choice("LLR") for code in rings}

    def are_adjacent(a, b):
        return set(rings[a]) & set(rings[b]) and (not within or sides[a] == sides[b])

    ddl = "grid_code string, ring array<struct<lat:double,lon:double>>, side string"
    grids = frame(
        session, ddl, [(code, ring, sides[code]) for code, ring in rings.items()]
    )
    components = collect_by_key(
        with_connected_component(grids, "area", within), "grid_code", "area"
    )
    assert components == brute_force.connected_components(list(rings), are_adjacent)
