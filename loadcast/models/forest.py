"""Random forest regressor that a single Spark task fits to one region's rows.

MLlib fits one model per job, which does not scale to many thousands of regions. A region's row count is bounded by
the forecast window, so Spark runs one small fit per region instead. Trees are built level by level on binned
predictors and stored in binary heap layout: the root is node 1, and the children of node `i` are `2i` and `2i + 1`.

Lookups use `mode="wrap"` only because it is NumPy's fastest mode. Indices are never out of range.
"""

import io
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from loadcast.functions.timegrid import SLOTS_PER_DAY

BINS = 32
_MIN_RUNS = 100
_MAX_DEPTH = 16

# Batch size small enough to stay in the CPU cache while traversing all trees.
_ROWS_PER_TRAVERSAL = 1536

# A gain below this fraction of the sum of squared loads is floating-point noise.
_NEGLIGIBLE_GAIN = 1e-20


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Training is deterministic for the same settings and rows."""

    trees: int = 10
    max_depth: int = 10
    min_leaf_rows: int = 10
    predictor_share: float = 1 / 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.trees < 2
            or self.min_leaf_rows < 1
            or not 1 <= self.max_depth <= _MAX_DEPTH
        ):
            raise ValueError(
                f"A forest needs 2 or more trees, filled leaves and a depth of 1 to {_MAX_DEPTH}: {self}"
            )


@dataclass(frozen=True)
class Forest:
    """A fitted forest. Each node stores its split `predictor`, last left-side bin (`cut`) and mean load (`value`).

    `value` is relative to the global mean, `centre`, so single precision is sufficient. `edges` holds each predictor's
    upper bin edges, `gain` the squared error reduction from its splits, and `limits` the minimum and maximum load.
    """

    predictor: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    centre: np.ndarray
    edges: np.ndarray
    gain: np.ndarray
    limits: np.ndarray

    def nodes(self, inputs: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Return the node each row of `inputs` reaches in each tree at `depth`, or its leaf by default."""
        levels = self.predictor.shape[1].bit_length() - 1 if depth is None else depth
        tree_ids = np.arange(len(self.value))[:, None]
        node_ids = np.empty((len(tree_ids), len(inputs)), dtype=np.intp)
        predictors = self.predictor.astype(np.intp)
        thresholds = self.edges[self.predictor, self.cut]

        # Each level is flattened across trees, so the children of `node_idx` still start at `2 * node_idx`.
        spans = [slice(2**level, 2 ** (level + 1)) for level in range(levels)]
        splits = [
            (
                predictors[:, span].ravel() * _ROWS_PER_TRAVERSAL,
                thresholds[:, span].ravel(),
            )
            for span in spans
        ]
        columns = np.empty((inputs.shape[1], _ROWS_PER_TRAVERSAL), inputs.dtype)
        for start in range(0, len(inputs), _ROWS_PER_TRAVERSAL):
            batch = inputs[start : start + _ROWS_PER_TRAVERSAL]
            columns[:, : len(batch)] = batch.T
            node_idx, row_idx = np.indices((len(tree_ids), len(batch)))
            for column_offsets, threshold in splits:
                flat_idx = column_offsets.take(node_idx, mode="wrap")
                flat_idx += row_idx
                goes_right = columns.take(flat_idx, mode="wrap") > threshold.take(
                    node_idx, mode="wrap"
                )
                node_idx += node_idx
                node_idx += goes_right
            node_ids[:, start : start + len(batch)] = (
                node_idx - (tree_ids - 1) * 2**levels
            )
        return node_ids

    def votes(self, inputs: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Return each tree's prediction for each row."""
        values = self.centre + self.value.astype(float)
        return np.array(
            [
                value.take(nodes, mode="wrap")
                for value, nodes in zip(values, self.nodes(inputs, depth))
            ]
        )

    def predict(self, inputs: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Return the median tree prediction, which is robust to a few trees skewed by spikes or imputed values.

        Truncating at `depth` is exactly equivalent to using a forest trained to that depth.
        """
        sorted_preds = np.sort(self.votes(inputs, depth), axis=0)
        return (
            sorted_preds[(len(sorted_preds) - 1) // 2 : len(sorted_preds) // 2 + 1]
            .mean(axis=0)
            .clip(*self.limits)
        )

    def to_bytes(self) -> bytes:
        """Serialize the forest to a NumPy archive, which contains no executable code."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, blob: bytes) -> "Forest":
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(blob), allow_pickle=False))


def sample_tree_rows(row_count: int, settings: ForestSettings) -> np.ndarray:
    """Return each tree's in-bag row mask. Each pair of trees splits the rows in half, so every row is used.

    Rows are sampled in contiguous blocks of up to a day. Adjacent slots are highly correlated, so sampling single
    rows would leak information and make the out-of-bag error too optimistic.
    """
    block_ids = np.arange(row_count) // np.clip(
        row_count // _MIN_RUNS, 1, SLOTS_PER_DAY
    )
    sample_size = (block_ids[-1] + 2) // 2
    in_bag = np.zeros((settings.trees, block_ids[-1] + 1), dtype=bool)
    for tree in range(settings.trees):
        shuffled = np.random.default_rng([settings.seed, tree // 2]).permutation(
            block_ids[-1] + 1
        )
        in_bag[
            tree, shuffled[-sample_size:] if tree % 2 else shuffled[:sample_size]
        ] = True
    return in_bag.take(block_ids, axis=1, mode="wrap")


def fit_forest(
    inputs: np.ndarray, load: np.ndarray, settings: ForestSettings
) -> Forest:
    """Fit a forest that predicts `load` from the columns of `inputs`."""
    if not len(load):
        raise ValueError("No training row is free of nulls")
    columns = np.ascontiguousarray(inputs.T)
    edges = np.array([_compute_bin_edges(column) for column in columns])
    bins = np.array(
        [
            _assign_bins(column, column_edges)
            for column, column_edges in zip(columns, edges)
        ]
    )
    mean_load = load.mean()
    min_gain = _NEGLIGIBLE_GAIN * np.square(load).sum()
    in_bag = sample_tree_rows(len(load), settings)

    # Collapse consecutive rows that are identical to every tree (e.g. an imputed outage) into one weighted row.
    has_changed = (bins[:, 1:] != bins[:, :-1]).any(axis=0) | (
        in_bag[:, 1:] != in_bag[:, :-1]
    ).any(axis=0)
    starts = np.flatnonzero(np.append(True, has_changed | (np.diff(load) != 0)))
    bins, weight = np.ascontiguousarray(
        bins.take(starts, axis=1, mode="wrap").T
    ), np.diff(starts, append=len(load))

    # Pack weights and weighted loads into complex numbers to sum both in one operation.
    row_stats = weight + 1j * ((load[starts] - mean_load) * weight)
    trees = [
        _fit_tree(
            bins.take(rows, axis=0, mode="wrap"),
            row_stats.take(rows, mode="wrap"),
            min_gain,
            settings,
            tree,
        )
        for tree, rows in enumerate(
            map(np.flatnonzero, in_bag.take(starts, axis=1, mode="wrap"))
        )
    ]
    predictor, split_bin, value, gain = map(np.array, zip(*trees))
    return Forest(
        predictor=predictor.astype(np.uint8),
        cut=split_bin.astype(np.uint8),
        value=np.nan_to_num(value.astype(np.float32)),
        centre=np.array(mean_load),
        edges=edges,
        gain=gain.sum(axis=0),
        limits=np.array([load.min(), load.max()]),
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges spaced evenly over the distinct values.

    The most frequent value gets its own bin. It is usually the imputed mean, and a tree must be able to separate
    imputed rows from observed rows with similar values.
    """
    distinct, counts = np.unique(column, return_counts=True)
    quantile_idx = np.arange(BINS - 1) * len(distinct) // (BINS - 2)
    upper_idx = np.unique([*quantile_idx, counts.argmax(), counts.argmax() + 1])[1:-1]
    edges = np.full(BINS, np.inf)
    edges[: len(upper_idx)] = distinct[upper_idx - 1] / 2 + distinct[upper_idx] / 2
    return edges


def _assign_bins(column: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin each value by counting the `edges` below it. With so few edges, this is faster than binary search."""
    bin_ids = np.zeros(len(column), np.uint8)
    for edge in edges[edges < np.inf]:
        bin_ids += (column > edge).view(np.uint8)
    return bin_ids


@lru_cache(maxsize=32)
def _sample_predictors(
    settings: ForestSettings, tree: int, predictor_count: int
) -> np.ndarray:
    """Sample candidate predictors for each node of a tree. The sample is data-independent, so all fits share it."""
    rng = np.random.default_rng([settings.seed, tree, 1])
    draws = [
        rng.random((predictor_count, 2**level)).T for level in range(settings.max_depth)
    ]
    ranked = np.vstack([np.zeros(predictor_count), *draws]).argsort(axis=1)
    return ranked[:, : max(1, round(predictor_count * settings.predictor_share))].copy()


def _fit_tree(
    bins: np.ndarray,
    row_stats: np.ndarray,
    min_gain: float,
    settings: ForestSettings,
    tree: int,
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its arrays. A node with no split sends all rows left, where other predictors are tried.

    `row_stats` holds each row's weight in the real part and its weighted load in the imaginary part.
    """
    row_count, predictor_count = bins.shape
    candidates_by_node = _sample_predictors(settings, tree, predictor_count)
    internal_node_count, candidate_count = candidates_by_node.shape
    predictor = np.zeros(internal_node_count, dtype=np.intp)
    split_bin = np.full(internal_node_count, BINS - 1, dtype=np.uint8)
    value = np.zeros(2 * internal_node_count)
    gain = np.zeros(predictor_count)

    flat_bins = bins.ravel()
    row_offsets = np.arange(row_count) * predictor_count
    value[1] = row_stats.imag.sum() / row_stats.real.sum()

    # `nodes` lists the non-empty nodes of the current level, and `node_idx` is each row's index into it.
    nodes, node_idx, buf = (
        np.array([1]),
        np.zeros(row_count, dtype=np.intp),
        np.empty(row_count, dtype=np.intp),
    )

    def gather_bins(col_idx: np.ndarray) -> np.ndarray:
        """Return each row's bin for the predictor that `col_idx` selects for its node."""
        if len(col_idx) == 1:
            return bins[:, col_idx[0]]
        return flat_bins.take(
            np.add(col_idx.take(node_idx, out=buf, mode="wrap"), row_offsets, out=buf),
            mode="wrap",
        )

    for _ in range(settings.max_depth):
        candidates = candidates_by_node.take(nodes, axis=0)

        # Process one candidate predictor at a time to keep the working arrays in the CPU cache.
        sums = np.zeros((candidate_count, len(nodes) * BINS), complex)
        node_offsets = node_idx * BINS
        for histograms, col_idx in zip(sums, np.ascontiguousarray(candidates.T)):
            np.add.at(
                histograms,
                np.add(node_offsets, gather_bins(col_idx), out=buf),
                row_stats,
            )
        split_gains = compute_split_gains(sums.reshape(-1, BINS), settings).reshape(
            candidate_count, len(nodes), BINS
        )
        split_gains = split_gains.swapaxes(0, 1).reshape(len(nodes), -1)
        best_split = split_gains.argmax(axis=1)
        best_gain = split_gains[np.arange(len(nodes)), best_split]
        splittable = np.flatnonzero(best_gain > min_gain)
        best_candidate, split_bin[nodes[splittable]] = np.divmod(
            best_split[splittable], BINS
        )
        predictor[nodes[splittable]] = best_predictor = candidates[
            splittable, best_candidate
        ]
        gain += np.bincount(best_predictor, best_gain[splittable], predictor_count)

        goes_right = gather_bins(predictor[nodes]) > split_bin[nodes].take(
            node_idx, mode="wrap"
        )
        node_idx += node_idx
        node_idx += goes_right
        child_stats = np.zeros(2 * len(nodes), complex)
        np.add.at(child_stats, node_idx, row_stats)
        non_empty = np.flatnonzero(child_stats.real)
        if len(non_empty) < len(child_stats):
            node_idx = (np.cumsum(child_stats.real > 0) - 1).take(node_idx, mode="wrap")
        nodes = 2 * nodes[non_empty // 2] + non_empty % 2
        value[nodes] = child_stats.imag[non_empty] / child_stats.real[non_empty]
    return predictor, split_bin, value, gain


def compute_split_gains(histograms: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """Compute the squared error reduction from splitting after each non-empty bin, or 0 if a leaf would be too small.

    Each row of `histograms` holds per-bin row counts in the real part and load sums in the imaginary part.
    """
    cumulative = histograms.cumsum(axis=1)
    split_idx = np.flatnonzero(histograms.real > 0)
    total = cumulative[:, -1]
    left = cumulative.take(split_idx, mode="wrap")
    histogram_idx = split_idx // BINS
    total_rows = total.real.take(histogram_idx, mode="wrap")
    left_rows = left.real.copy()
    right_rows = total_rows - left_rows
    left_residual = left.imag - left_rows * (total.imag / total.real).take(
        histogram_idx, mode="wrap"
    )
    left_residual *= np.minimum(left_rows, right_rows) >= settings.min_leaf_rows
    gains = np.zeros(histograms.size)
    gains[split_idx] = (
        np.square(left_residual) * total_rows / (left_rows * right_rows).clip(min=1)
    )
    return gains.reshape(histograms.shape)
