"""Exact nearest-neighbour joins and the operators built on them.

The space is partitioned into cells of bounded size. Each query first searches one cell to obtain a
search radius, and is then routed only to the cells within that radius. This avoids a cross join
without missing any candidates.

Throughout this package, points are rows with a unique ``id bigint`` and a ``point array<double>``.
"""
