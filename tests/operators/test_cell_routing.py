"""Peak memory when routing queries to cells stays within a small multiple of the output size."""

import numpy as np

from sheafline.operators.neighbours.cells import (
    CellContents,
    CellRouter,
    CellTree,
    Queries,
)
from sheafline.operators.neighbours.metric import Metric
from tests.support import measure_peak_bytes


def test_peak_memory_is_bounded_when_queries_route_to_every_cell():
    rng, metric = np.random.default_rng(5), Metric(8)
    centres = rng.normal(size=(32, 8))
    tree = CellTree.grow(centres, metric, 1)
    ones = np.ones(32, int)
    centres = centres[np.argsort(tree.locate(centres))]
    router = CellRouter(tree, CellContents(ones, centres, centres, ones, ones), metric)
    queries = Queries(rng.normal(size=(20_000, 8)), np.full(20_000, np.inf))
    rows, cells = router.reached_cells(queries)
    np.testing.assert_array_equal(np.sort(rows * 32 + cells), np.arange(20_000 * 32))
    assert measure_peak_bytes(lambda: router.reached_cells(queries)) < 3 * (
        rows.nbytes + cells.nbytes
    )
