"""Summarise all points as a fixed number of weighted micro-clusters in a single pass.

Each task summarises its block and the partial summaries are then merged, as in BIRCH
(Zhang et al. 1996). Unlike a sample, the summary accounts for every point: weights, means and
scatter aggregate exactly, and an isolated outlier keeps its own cluster.
"""

import heapq
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from sheafline.operators.matrices import Blocks, positions_by_key, slices

# Large groups are processed a few axes at a time to keep temporary arrays small.
_AXIS_BATCH_SIZE = 8
_ELEMENTS_PER_BATCH = 1 << 18

# Maps a block to its points and their integer labels, one column per labelling.
Labeller = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def unlabelled(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign the same label to all points."""
    return points, np.zeros((len(points), 1), np.int64)


def build_micro_clusters(
    blocks: Blocks, target_count: int, labeller: Labeller = unlabelled
) -> np.ndarray:
    """Return about ``target_count`` records of ``labels``, ``weight``, ``centre`` and ``scatter``.

    Scatter is the sum of squared distances to the centre. Points with different labels are never
    merged.
    """
    view = blocks.view

    def summarise_block(block: np.ndarray) -> np.ndarray:
        # A view may be much wider than its block, so build it in chunks and keep only one copy.
        points, labels = labeller(view(block[:1]))
        coords = np.empty((points.shape[1], len(block)))
        labels = np.empty((len(block), labels.shape[1]), np.int64)
        for chunk, chunk_points, chunk_labels in zip(
            *map(slices, (block, coords.T, labels))
        ):
            chunk_points[:], chunk_labels[:] = labeller(view(chunk))
        return _merge_by_bisection(
            labels, np.ones(len(block)), coords, np.zeros(len(block)), target_count
        )

    def merge_summaries(summaries: Iterable[np.ndarray]) -> np.ndarray:
        clusters = np.concatenate(list(summaries))
        weights = clusters["weight"].copy()
        coords = clusters["centre"].T.copy()
        return _merge_by_bisection(
            clusters["labels"], weights, coords, clusters["scatter"], target_count
        )

    return blocks.viewed_through(np.asarray).aggregate(summarise_block, merge_summaries)


class _ClusterGroup(NamedTuple):
    """A group of clusters to merge, with its candidate split. Groups sort by priority."""

    priority: float
    first_member: int
    urgency: float
    members: np.ndarray
    is_low: np.ndarray
    centre: np.ndarray
    scatter: float


def _merge_by_bisection(
    labels: np.ndarray,
    weights: np.ndarray,
    coords: np.ndarray,
    inner_scatter: np.ndarray,
    target_count: int,
) -> np.ndarray:
    """Merge clusters into about ``target_count`` groups by repeated bisection.

    Starts with one group per label combination and always splits the group with the highest
    relative scatter. ``coords`` holds one cluster centre per column.
    """
    dtype = [
        ("labels", "i8", labels.shape[1:]),
        ("weight", "f8"),
        ("centre", "f8", coords.shape[:1]),
        ("scatter", "f8"),
    ]

    def build_group(
        members: np.ndarray, priority_scale: float | None = None
    ) -> _ClusterGroup:
        weight = weights[members]
        origin = coords[:, members[0]]
        mean_offset, axis_scatter = np.empty((2, len(coords)))
        step = _AXIS_BATCH_SIZE * max(
            1, _ELEMENTS_PER_BATCH // (_AXIS_BATCH_SIZE * len(members))
        )
        for axis_slice in (
            slice(start, start + step) for start in range(0, len(coords), step)
        ):
            offsets = coords[axis_slice].take(members, axis=1)
            offsets -= origin[axis_slice, None]
            mean_offset[axis_slice] = offsets @ weight / weight.sum()
            offsets -= mean_offset[axis_slice, None]
            axis_scatter[axis_slice] = np.square(offsets, out=offsets) @ weight
        scatter = axis_scatter.sum()
        split_axis = axis_scatter.argmax()
        offsets = (
            coords[split_axis].take(members)
            - origin[split_axis]
            - mean_offset[split_axis]
        )
        # The tolerance stops rounding from deciding the side of values at the mean (common for years).
        is_low = offsets <= 1e-9 * np.sqrt(scatter / weight.sum())
        # Prioritise by relative scatter so that small or compact groups are also split.
        priority_scale = priority_scale or np.sqrt(weight.sum()) / (scatter or 1.0)
        priority = -priority_scale * scatter if 0 < is_low.sum() < len(members) else 0.0
        return _ClusterGroup(
            priority,
            members[0],
            priority_scale,
            members,
            is_low,
            origin + mean_offset,
            scatter,
        )

    def merge_group(group: _ClusterGroup) -> tuple:
        scatter = group.scatter + inner_scatter[group.members].sum()
        return (
            labels[group.first_member],
            weights[group.members].sum(),
            group.centre,
            scatter,
        )

    group_ids = np.ravel_multi_index(labels.T, labels.max(axis=0) + 1)
    queue = sorted(build_group(members) for _, members in positions_by_key(group_ids))
    while len(queue) < target_count and queue[0].priority < 0:
        group = heapq.heappop(queue)
        for mask in (group.is_low, ~group.is_low):
            heapq.heappush(queue, build_group(group.members[mask], group.urgency))
    return np.array([merge_group(group) for group in queue], dtype)
