"""Approximate nearest neighbor search over proficiency profiles, at a fixed cost per entity.

Profiles are deduplicated, then partitioned into cells of roughly equal size by a k-d tree built
on a sample. The neighbors in a profile's own cell bound its search radius, and the nearest few
cells within that radius are probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join
from goalpost.session import register_module_by_value
from goalpost.sources.reports import create_empty_df
from goalpost.sources.scratch import materialize

register_module_by_value(__name__)

PEER_COUNT = 5
PROFILES_PER_CELL = 2048
CELLS_TO_PROBE = 8

_SAMPLES_PER_CELL = 8
_MAX_DEPTH = 15
_QUERY_BATCH_SIZE = 128

# Margin that keeps floating-point error from excluding a borderline cell or profile.
_DISTANCE_TOLERANCE = 1e-9

_PEER_SCHEMA = "entity_id string, peer_rank bigint, peer_id string, distance double"


def find_peers(
    profiles: DataFrame,
    num_peers: int = PEER_COUNT,
    profiles_per_cell: int = PROFILES_PER_CELL,
    cells_visited: int | None = CELLS_TO_PROBE,
) -> DataFrame:
    """Find the nearest other entities by ``profile`` for each ``entity_id``, breaking ties by ID.

    Distances are exact, but probing only ``cells_visited`` cells may miss a closer peer. Pass None
    for an exact search, whose cost per profile grows with the number of profiles.
    """
    # Fetch one extra neighbor because the results may include the entity itself.
    num_neighbors = num_peers + 1
    profiles = materialize(profiles.select("entity_id", "profile"))
    points = materialize(
        _limit_per_profile(profiles, ["entity_id"], num_neighbors)
        .groupBy("profile")
        .agg(F.sort_array(F.collect_list("entity_id")).alias("ids"))
    )
    point_count = points.count()
    if not point_count:
        return create_empty_df(profiles.sparkSession, _PEER_SCHEMA)

    tree = _build_kd_tree(points, point_count, profiles_per_cell)
    candidates = _find_candidate_neighbors(
        points, tree, num_neighbors, cells_visited or 2**tree.depth
    )
    candidates = candidates.withColumn("peer_id", F.explode("ids"))
    neighbors = materialize(
        _limit_per_profile(candidates, ["distance", "peer_id"], num_neighbors)
        .groupBy("profile")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias(
                "nearest"
            )
        )
    )
    peers = F.slice(
        F.filter("nearest", lambda peer: peer.peer_id != F.col("entity_id")),
        1,
        num_peers,
    )
    return (
        balanced_join(profiles, neighbors, ["profile"])
        .select("entity_id", F.posexplode(peers).alias("position", "peer"))
        .selectExpr(
            "entity_id", "position + 1L AS peer_rank", "peer.peer_id", "peer.distance"
        )
    )


def _limit_per_profile(df: DataFrame, order: list[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per profile.

    Spark applies the limit in each task before the shuffle, so common profiles do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("profile").orderBy(*order))
    return df.withColumn("position", row_number).where(F.col("position") <= limit)


@dataclass(frozen=True)
class _KDTree:
    """A complete k-d tree over the principal axes. Node n has children 2n and 2n + 1."""

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    def reach(
        self, profiles: np.ndarray, radii: np.ndarray, max_cells: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs to probe, up to ``max_cells`` per row.

        These are the row's own cell and the nearest cells within its radius.
        """
        rotated = profiles @ self.rotation
        rows = np.arange(len(profiles))
        nodes = np.ones_like(rows)
        # Per-axis offset of the profile from the node's bounding box.
        box_offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offset = rotated[rows, axes] - self.cuts[nodes]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(rows)), axes] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[rows]
            near_children = 2 * nodes + (split_offset > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            box_offsets = np.concatenate([box_offsets, far_offsets[crosses_split]])
            order = np.lexsort((np.linalg.norm(box_offsets, axis=1), rows))
            nearest = order[
                np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
                < max_cells
            ]
            rows = rows[nearest]
            nodes = nodes[nearest]
            box_offsets = box_offsets[nearest]
        return rows, nodes


def _build_kd_tree(
    points: DataFrame, point_count: int, profiles_per_cell: int
) -> _KDTree:
    """Build a k-d tree on a sample, splitting nodes at the median of their highest-variance axis.

    The depth limit bounds the sample size.
    """
    depth = min(
        max(math.ceil(math.log2(point_count / profiles_per_cell)), 0), _MAX_DEPTH
    )
    fraction = min(
        1.0, max(_SAMPLES_PER_CELL * 2**depth, profiles_per_cell) / point_count
    )
    sample = _stack_profiles(
        points.select("profile").sample(fraction, seed=0).toArrow().to_pandas()
    )
    centred = sample - sample.mean(axis=0)
    centred /= np.abs(centred).max() or 1
    rotation = np.linalg.eigh(centred.T @ centred).eigenvectors

    axes = np.zeros(2**depth, dtype=int)
    split_values = np.zeros(2**depth)
    points_by_node = {1: sample @ rotation}
    for node in range(1, 2**depth):
        node_points = points_by_node.pop(node)
        if len(node_points):
            axes[node] = node_points.std(axis=0).argmax()
            split_values[node] = np.median(node_points[:, axes[node]])
        right_mask = node_points[:, axes[node]] > split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~right_mask],
            node_points[right_mask],
        )
    return _KDTree(rotation, axes, split_values, depth)


def _find_candidate_neighbors(
    points: DataFrame, tree: _KDTree, k: int, max_cells: int
) -> DataFrame:
    """Return ``ids`` and ``distance`` of the ``k`` nearest points per profile and probed cell."""

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                cell=tree.reach(_stack_profiles(batch), np.zeros(len(batch)))[1]
            )

    def build_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        profiles = _stack_profiles(cell_points)
        radii = np.full(len(profiles), np.inf)
        if len(profiles) >= k:
            _, _, distances = _find_nearest_within_radius(profiles, radii, profiles, k)
            radii = distances[k - 1 :: k]
        rows, cells = tree.reach(
            profiles, radii * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE, max_cells
        )
        return (
            cell_points[["profile"]]
            .iloc[rows]
            .assign(radius=radii[rows], visited=cells)
        )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if cell_points.empty:
            return pd.DataFrame()
        cell_points = cell_points.sort_values("ids", key=lambda ids: ids.str[0])
        radii = queries.radius.to_numpy()
        rows, neighbors, distances = _find_nearest_within_radius(
            _stack_profiles(queries), radii, _stack_profiles(cell_points), k
        )
        ids = cell_points.ids.to_numpy()[neighbors]
        return queries[["profile"]].iloc[rows].assign(ids=ids, distance=distances)

    point_schema = "profile array<double>, ids array<string>"
    points_with_cell = materialize(
        points.mapInPandas(assign_cells, f"{point_schema}, cell bigint")
    )
    queries = points_with_cell.groupBy("cell").applyInPandas(
        build_queries, "profile array<double>, radius double, visited bigint"
    )
    cogrouped = queries.groupBy("visited").cogroup(points_with_cell.groupBy("cell"))
    return cogrouped.applyInPandas(search_cell, f"{point_schema}, distance double")


def _find_nearest_within_radius(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, point, distance) for the ``k`` nearest points within each query's radius.

    Results are sorted by query index, then distance, then point index. A single matrix product,
    with a margin for rounding error, prunes nearly all points before exact distances are computed.
    """
    kth_index = min(k, len(points)) - 1
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        sq_norm_sums = np.add.outer(
            (queries[batch] ** 2).sum(axis=1), (points**2).sum(axis=1)
        )
        approx_sq_dists = sq_norm_sums - 2 * queries[batch] @ points.T
        margin = sq_norm_sums * _DISTANCE_TOLERANCE
        sq_radii = radii[batch] ** 2
        if np.isinf(sq_radii).any():
            sq_radii = np.minimum(
                sq_radii,
                np.partition(approx_sq_dists + margin, kth_index, axis=1)[:, kth_index],
            )
        rows, columns = np.nonzero(~(approx_sq_dists - margin > sq_radii[:, None]))
        rows += start
        distances = np.sqrt(sum((queries[rows] - points[columns]).T ** 2))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_k = np.lexsort((distances, rows))[rank < k]
        results.append((rows[top_k], columns[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _stack_profiles(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf.profile.to_numpy())
