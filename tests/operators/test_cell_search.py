"""Peak memory when searching a cell stays within a small multiple of the output size."""

import numpy as np

from sheafline.operators.neighbours import cell_search
from sheafline.operators.neighbours.cells import Queries
from sheafline.operators.neighbours.metric import Metric
from tests.support import measure_peak_bytes


def test_peak_memory_is_less_than_twice_the_output_size(monkeypatch):
    monkeypatch.setattr(cell_search, "_QUERIES_AT_ONCE", 1_000)
    k = 20
    points = np.random.default_rng(6).normal(size=(30_000, 2))
    search = cell_search.CellSearch(
        points, np.zeros(len(points), int), Metric(2), len(points)
    )
    queries = Queries(points, np.full(len(points), np.inf))
    results = []
    peak_bytes = measure_peak_bytes(lambda: results.extend(search.nearest(queries, k)))
    assert len(results[0]) == k * len(points)
    assert peak_bytes < 2 * sum(array.nbytes for array in results)
