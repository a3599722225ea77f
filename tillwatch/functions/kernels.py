"""NumPy kernels that run inside Spark tasks on blocks whose size is bounded upstream."""

import sys
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compute matrix products in tiles of about this many elements so they fit in the CPU cache.
_MAX_TILE_ELEMENTS = 1 << 17
# Tolerance for floating-point error in matrix products, which only select candidate pairs.
_EPSILON = 1e-12
# Width of the cell bitmask. A cell's bit position is its ID modulo this value.
MASK_BITS = 64


def _to_unit_matrix(block: pa.Table) -> np.ndarray:
    return (
        block["unit"].combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
    )


def _iter_cosine_tiles(
    probes: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    tile_height = max(1, _MAX_TILE_ELEMENTS // len(entries))
    entries_t = np.ascontiguousarray(entries.T)
    for start in range(0, len(probes), tile_height):
        rows = slice(start, start + tile_height)
        yield rows, probes[rows] @ entries_t


def _iter_pairs_in_radius(
    probes: pa.Table, entries: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, entry indices and squared distances within `reach`, tile by tile."""
    left = _to_unit_matrix(probes)
    right = _to_unit_matrix(entries)
    sq_radii = probes["reach"].to_numpy()
    for rows, cosines in _iter_cosine_tiles(left, right):
        candidates = np.flatnonzero(cosines >= 1 - sq_radii[rows, None] / 2 - _EPSILON)
        probe, entry = np.divmod(candidates, len(right))
        probe += rows.start
        sq_distances = np.square(left[probe] - right[entry]).sum(axis=1)
        in_radius = sq_distances <= sq_radii[probe]
        yield probe[in_radius], entry[in_radius], sq_distances[in_radius]


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components, labelling each node with the smallest index in its component."""
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed


def compute_median_splits(sample: pa.Table, depth: int) -> list[dict]:
    """Compute `depth` levels of k-d tree median splits, each along the highest-variance axis.

    Splits are returned in level order. `low` and `high` bound the region on the split axis. A
    region that cannot be split gets an infinite threshold, so all points go to its lower child.
    """
    points = _to_unit_matrix(sample)
    unbounded = np.full(points.shape[1], np.inf)
    regions = [(points, -unbounded, unbounded)]
    splits = []
    for index in range(2**depth - 1):
        points, low, high = regions[index]
        axis, threshold = 0, np.inf
        if len(points) > 1:
            axis = int(points.var(axis=0).argmax())
            threshold = float(np.median(np.unique(points[:, axis])))
        splits.append(
            {"axis": axis, "cut": threshold, "low": low[axis], "high": high[axis]}
        )
        on_axis = np.arange(len(low)) == axis
        above = points[:, axis] > threshold
        regions.append(
            (points[~above], low, np.where(on_axis, np.minimum(threshold, high), high))
        )
        regions.append((points[above], np.where(on_axis, threshold, low), high))
    return splits


def merge_probe_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent rows sharing `probe_no` and `region` into the first, ORing their `cells`."""
    for batch in filter(len, batches):
        key_changes = np.diff(batch["probe_no"].to_numpy()) | np.diff(
            batch["region"].to_numpy()
        )
        run_starts = np.flatnonzero(np.append(1, key_changes))
        masks = pa.array(np.bitwise_or.reduceat(batch["cells"].to_numpy(), run_starts))
        cells_idx = batch.schema.get_field_index("cells")
        yield batch.take(run_starts).set_column(
            cells_idx, batch.field(cells_idx), masks
        )


def _per_cell_kernel(kernel: Callable) -> Callable:
    """Wrap a kernel to run per `cell`, using only the probes whose `cells` bitmask includes it."""

    @wraps(kernel)
    def wrapper(probes: pa.Table, entries: pa.Table) -> dict:
        probes = probes.combine_chunks()
        entries = entries.combine_chunks()
        masks = probes["cells"].to_numpy()
        cells = entries["cell"].to_numpy()
        parts = []
        for cell in np.unique(cells):
            indices = {
                "probe": np.flatnonzero((masks >> cell % MASK_BITS) & 1),
                "entry": np.flatnonzero(cells == cell),
            }
            if len(indices["probe"]):
                result = kernel(
                    probes.take(indices["probe"]), entries.take(indices["entry"])
                )
                sides = indices.keys() & result.keys()
                parts.append(
                    result | {side: indices[side][result[side]] for side in sides}
                )
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    return wrapper


@_per_cell_kernel
def kth_gaps(probes: pa.Table, entries: pa.Table) -> dict:
    """Count each probe's neighbours in the block, up to `k`, and bound their squared distance."""
    counts = np.minimum(probes["k"].to_numpy(), entries.num_rows).astype(np.int64)
    sq_distances = np.empty(probes.num_rows)
    for rows, cosines in _iter_cosine_tiles(
        _to_unit_matrix(probes), _to_unit_matrix(entries)
    ):
        max_k = counts[rows].max()
        cosines.partition(-max_k, axis=1)
        top_k = np.sort(cosines[:, -max_k:], axis=1)
        sq_distances[rows] = (
            2 - 2 * top_k[np.arange(len(top_k)), -counts[rows]] + _EPSILON
        )
    return {"probe": np.arange(probes.num_rows), "found": counts, "gap": sq_distances}


def _select_top_k_pairs(
    probes: pa.Table,
    entries: pa.Table,
    probe: np.ndarray,
    entry: np.ndarray,
    gap: np.ndarray,
) -> dict:
    id_ranks = pc.rank(entries["neighbour_id"]).to_numpy()
    order = np.lexsort((id_ranks[entry], gap, probe))
    probe = probe[order]
    entry = entry[order]
    gap = gap[order]
    in_top_k = (
        np.arange(len(probe)) - np.searchsorted(probe, probe)
        < probes["k"].to_numpy()[probe]
    )
    return {"probe": probe[in_top_k], "entry": entry[in_top_k], "gap": gap[in_top_k]}


@_per_cell_kernel
def _nearest_per_cell(probes: pa.Table, entries: pa.Table) -> dict:
    pairs = map(
        np.concatenate, zip(*_iter_pairs_in_radius(probes, entries), strict=True)
    )
    return _select_top_k_pairs(probes, entries, *pairs)


def find_nearest_pairs(probes: pa.Table, entries: pa.Table) -> dict:
    """Find each probe's `k` nearest entries within `reach`; break ties by lowest `neighbour_id`."""
    return _select_top_k_pairs(probes, entries, **_nearest_per_cell(probes, entries))


@_per_cell_kernel
def spanning_links(probes: pa.Table, entries: pa.Table) -> dict:
    """Reduce the pairs within `reach` to at most one edge per vector, preserving connectivity."""
    endpoints = np.concatenate([probes["node"].to_numpy(), entries["node"].to_numpy()])
    nodes, codes = np.unique(endpoints, return_inverse=True)
    labels = np.arange(len(nodes))
    for probe, entry, _ in _iter_pairs_in_radius(probes, entries):
        labels = _merge_components(labels, codes[probe], codes[probes.num_rows + entry])
    non_root = labels != np.arange(len(nodes))
    return {"a": nodes[non_root], "b": nodes[labels[non_root]]}


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def local_roots(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node of its component, per block of `a`-`b` edges."""
    for edges in _rebatch(batches, block_size):
        ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
        rank_order = np.argsort(ranks)
        nodes = (
            pa.concat_arrays([edges["a"], edges["b"]])
            .take(rank_order)
            .dictionary_encode()
        )
        codes = np.empty(len(ranks), dtype=np.int64)
        codes[rank_order] = nodes.indices.to_numpy()
        labels = _merge_components(
            np.arange(len(nodes.dictionary)), *np.split(codes, 2)
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "root": nodes.dictionary.take(labels)}
        )
