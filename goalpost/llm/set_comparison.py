"""Task-local comparison of bounded document groups, by MinHash signature or full shingle set."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from goalpost.llm.arrays import iter_text_slices
from goalpost.llm.minhash import LshForest, compute_shingle_sets, to_signature_matrix

CANDIDATES_SCHEMA = "block long, doc_id long, is_host boolean"
EDGES_SCHEMA = "doc_id long, host long"

_CANDIDATE_CACHE_SIZE = 200_000


def compare_signatures(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Within each ``tile``, compare every row's signature with those of all later clusters.

    Input must be grouped by ``tile`` and ``cluster``. Pairs are never emitted: for each match, the
    later row becomes a host (build side) of its own ``block`` and the earlier row probes that block.
    """
    emitted = set()
    for batch in _align_batches_to_tiles(batches):
        signatures = to_signature_matrix(batch["signature"])
        tiles, clusters, blocks, doc_ids = (
            batch[name].to_numpy() for name in ("tile", "cluster", "block", "doc_id")
        )
        new_tile = tiles[1:] != tiles[:-1]
        tile_end = _find_run_ends(new_tile)
        left = np.arange(len(batch))
        right = _find_run_ends(new_tile | (clusters[1:] != clusters[:-1]))
        block_idx = np.unique(blocks, return_inverse=True)[1]
        is_host = np.zeros(len(batch), bool)
        last_probed_block = np.full(len(batch), -1)
        probe_rows, matched_rows = [left[:0]], [left[:0]]
        while (in_tile := right < tile_end[left]).any():
            left, right = left[in_tile], right[in_tile]
            is_match = (signatures[left] == signatures[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_agreement
            is_host[right[is_match]] = True
            is_new_probe = is_match & (last_probed_block[left] != block_idx[right])
            last_probed_block[left[is_new_probe]] = block_idx[right[is_new_probe]]
            probe_rows.append(left[is_new_probe])
            matched_rows.append(right[is_new_probe])
            right = right + 1
        hosts = np.flatnonzero(is_host)
        doc_rows = np.concatenate([hosts, *probe_rows])
        block_rows = np.concatenate([hosts, *matched_rows])
        host_flags = np.arange(len(doc_rows)) < len(hosts)
        candidates = (
            set(
                zip(
                    blocks[block_rows].tolist(),
                    doc_ids[doc_rows].tolist(),
                    host_flags.tolist(),
                )
            )
            - emitted
        )
        emitted = (
            candidates if len(emitted) > _CANDIDATE_CACHE_SIZE else emitted | candidates
        )
        if candidates:
            yield pa.record_batch(
                list(zip(*candidates)), ["block", "doc_id", "is_host"]
            )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a tile spanning two batches moves entirely into the second."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.argmax(tiles == tiles[-1])
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _find_run_ends(is_boundary: np.ndarray) -> np.ndarray:
    """Return the exclusive end of each row's run, given whether the next row starts a new run."""
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(is_boundary) + 1)
    return np.repeat(ends, np.diff(ends, prepend=0))


class _BlockShingleIndex:
    """Indexes a block's host shingle sets and tracks the components that probes have connected."""

    def __init__(self, doc_ids: list[int], shingle_sets: list[np.ndarray]):
        self._doc_ids = np.array(doc_ids)
        self._groups = np.arange(len(shingle_sets))
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles, rows = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._holds = np.zeros((len(self._shingles), len(shingle_sets)), np.uint8)
        self._holds[rows, np.repeat(self._groups, self._sizes)] = 1

    def link(self, shingles: np.ndarray, threshold_pct: int) -> list[int]:
        """Return one host meeting the Jaccard threshold per component, and merge those components."""
        rows = np.searchsorted(self._shingles, shingles)
        rows = rows[self._shingles.take(rows, mode="clip") == shingles]
        overlap = self._holds[rows].sum(axis=0, dtype=np.int32).astype(np.int64)
        matches = np.flatnonzero(
            100 * overlap >= threshold_pct * (self._sizes + len(shingles) - overlap)
        )
        components, first_indices = np.unique(self._groups[matches], return_index=True)
        if len(components) > 1:
            self._groups[np.isin(self._groups, components)] = components[0]
        return self._doc_ids[matches[first_indices]].tolist()


def compare_sets(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Within each ``party``, compare every probe row with all hosts on their full shingle sets.

    Input must be sorted by ``party``, hosts first. Only the hosts are held in memory. An edge is
    omitted only if earlier edges already connect its endpoints.
    """
    edges = []
    for _, group in groupby(
        _iter_shingled_rows(batches, forest.shingle_words), key=lambda row: row[0]
    ):
        host_ids, host_sets, index = [], [], None
        for _, doc_id, is_host, shingles in group:
            if is_host:
                host_ids.append(doc_id)
                host_sets.append(shingles)
            elif host_ids:
                index = index or _BlockShingleIndex(host_ids, host_sets)
                edges += [
                    (doc_id, host) for host in index.link(shingles, forest.percent)
                ]
        if len(edges) > 10_000:
            yield _build_edge_batch(edges)
            edges = []
    yield _build_edge_batch(edges)


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in iter_text_slices(batch["text"])):
            columns = (
                rows[name].to_pylist() for name in ("party", "doc_id", "is_host")
            )
            shingle_sets = compute_shingle_sets(rows["text"], shingle_words)
            yield from (row for row in zip(*columns, shingle_sets) if len(row[-1]))


def _build_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "host"]
    )
