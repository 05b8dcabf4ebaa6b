"""Distributed training of a single forest shared by all regions.

The training rows are materialized once, with one byte per binned predictor. Each tree level then scans that table and
aggregates by node, predictor and bin. Executors hold only one batch of rows and those histograms, regardless of the
number of regions; MLlib's forest would keep every row on the executors as several objects.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, lit, rint, when

from loadcast.functions.numeric import deterministic_uniform
from loadcast.functions.timegrid import SLOT
from loadcast.models.forest import BINS, Forest, ForestSettings, compute_split_gains
from loadcast.operators.alignment import CycleInputs, full_region_window
from loadcast.operators.features import (
    drop_incomplete_rows,
    feature_engineering,
    select_predictors,
    train_score_split,
)
from loadcast.operators.per_region import to_numpy
from loadcast.schemas import LAG_COLUMNS, PREDICTORS
from loadcast.sources.folders import materialize

POOLED_SETTINGS = ForestSettings(trees=8, max_depth=8, min_leaf_rows=20)

# Sample size for computing bin edges only. The trees are trained on all rows.
_BINNING_SAMPLE_ROWS = 10_000
_MIN_BINNING_FRACTION = 0.001

# Multiples of this step sum exactly, so the forest does not depend on how the rows are partitioned.
_LABEL_STEP = 2.0**-20

# Maps a random byte to a row's bootstrap weight, using the quantiles of a Poisson distribution with mean 1.
_POISSON_WEIGHTS = np.cumsum(
    [1 / math.e / math.factorial(n) for n in range(8)]
).searchsorted((np.arange(256) + 0.5) / 256)

# Caps the histograms of one scan at about 20 MB. A level with more nodes needs multiple scans.
_NODES_PER_SCAN = 4096


def pooled_forecast(
    inputs: CycleInputs, settings: ForestSettings = POOLED_SETTINGS
) -> DataFrame:
    """Forecast every region with one shared forest.

    Load and lags are normalized by the region's mean absolute load, `scale_mw`, so that large and small regions can
    train the same model. The model's size does not grow with the number of regions.
    """
    complete_df = train_score_split(
        drop_incomplete_rows(feature_engineering(inputs)), inputs.window
    )
    scaled_df = (
        complete_df.withColumn(
            "scale_mw", avg(F.abs("label_mw")).over(full_region_window())
        )
        .filter(F.col("scale_mw") > 0)
        .withColumns(
            {
                name: F.col(name) / F.col("scale_mw")
                for name in ("label_mw", *LAG_COLUMNS)
            }
        )
    )
    features_df = select_predictors(
        scaled_df, "region", "utc_ts", "scale_mw", "label_mw"
    )
    is_horizon = inputs.window.is_horizon()
    binned_df = features_df.select(
        *[
            when(is_horizon, F.col(name)).alias(name)
            for name in ("region", "utc_ts", "scale_mw")
        ],
        (rint(F.col("label_mw") / _LABEL_STEP) * _LABEL_STEP).alias("label"),
        F.hash(lit(settings.seed), "region", "utc_ts").alias("draw"),
        _bin_predictors(
            _compute_bin_edges(features_df.filter(~is_horizon), inputs, settings.seed)
        ).alias("bins"),
    )
    pooled_df = materialize(binned_df, "pooled-rows")
    forest = _fit_pooled_forest(
        pooled_df.filter(F.col("label").isNotNull()).select("label", "draw", "bins"),
        settings,
    )

    @arrow_udf("double")
    def predict(bins: pa.Array) -> pa.Array:
        return pa.array(forest.votes(_as_matrix(bins)).mean(axis=0))

    load_pred = (predict("bins") * F.col("scale_mw")).alias("load_pred")
    return pooled_df.filter(is_horizon).select(
        "region", "utc_ts", "scale_mw", load_pred
    )


def _compute_bin_edges(
    training_df: DataFrame, inputs: CycleInputs, seed: int
) -> np.ndarray:
    """Compute equal-frequency bin edges for each predictor from a sample of the training rows."""
    slot_count = inputs.regions.count() * (
        (inputs.window.end - inputs.window.start) // SLOT
    )
    draws_df = training_df.select(
        "predictors", deterministic_uniform(seed, "region", "utc_ts").alias("draw")
    )
    candidates_df = draws_df.filter(
        F.col("draw")
        < max(2 * _BINNING_SAMPLE_ROWS / max(slot_count, 1), _MIN_BINNING_FRACTION)
    )
    sample = materialize(
        candidates_df.orderBy("draw").limit(_BINNING_SAMPLE_ROWS), "pooled-sample"
    ).toArrow()
    if not len(sample):
        return np.empty((len(PREDICTORS), 0))
    return np.quantile(
        to_numpy(sample["predictors"]), np.arange(1, BINS) / BINS, axis=0
    ).T


def _bin_predictors(edges: np.ndarray) -> Column:
    """Encode `predictors` as a binary column with a one-byte bin index per predictor."""

    @arrow_udf("binary")
    def to_bins(predictors: pa.Array) -> pa.Array:
        bins = np.array(
            [
                col_edges.searchsorted(col)
                for col_edges, col in zip(edges, to_numpy(predictors).T)
            ],
            np.uint8,
        )
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(predictors), buffers
        ).cast(pa.binary())

    return to_bins("predictors")


def _as_matrix(bins: pa.Array) -> np.ndarray:
    width = len(PREDICTORS)
    packed = bins.cast(pa.binary(width))
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
    ).reshape(-1, width)


def _fit_pooled_forest(training_df: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a forest on binned inputs. A node with no split sends all rows left, as in a regional forest."""
    predictor_count = len(PREDICTORS)
    shape = (settings.trees, 2**settings.max_depth)
    candidate_count = max(1, round(predictor_count * settings.predictor_share))
    forest = Forest(
        predictor=np.zeros(shape, np.uint8),
        cut=np.full(shape, BINS - 1, np.uint8),
        value=np.zeros((settings.trees, 2 * shape[1])),
        centre=np.array(0.0),
        edges=np.tile(np.arange(BINS, dtype=np.uint8), (predictor_count, 1)),
        gain=np.zeros(predictor_count),
        limits=np.array([-np.inf, np.inf]),
    )
    rng = np.random.default_rng(settings.seed)
    multipliers = rng.integers(2**32, size=settings.trees, dtype=np.uint32) | 1
    frontier = [(tree, 1) for tree in range(settings.trees)]
    for level in range(settings.max_depth):
        parents, frontier = frontier, []
        for start in range(0, len(parents), _NODES_PER_SCAN):
            nodes = parents[start : start + _NODES_PER_SCAN]
            candidates = rng.random((len(nodes), predictor_count)).argsort(axis=1)[
                :, :candidate_count
            ]
            histograms = _compute_histograms(
                training_df, forest, level, np.array(nodes), candidates, multipliers
            )
            for (tree, node), predictors, sums in zip(nodes, candidates, histograms):
                gains = compute_split_gains(sums, settings)
                best_idx, split_bin = (
                    divmod(gains.argmax(), BINS)
                    if gains.max() > _LABEL_STEP**2
                    else (0, BINS - 1)
                )
                forest.predictor[tree, node], forest.cut[tree, node] = (
                    predictors[best_idx],
                    split_bin,
                )
                for child, bin_range in (
                    (2 * node, slice(split_bin + 1)),
                    (2 * node + 1, slice(split_bin + 1, BINS)),
                ):
                    if total := sums[best_idx, bin_range].sum():
                        forest.value[tree, child] = total.imag / total.real
                        frontier.append((tree, child))
    return forest


def _compute_histograms(
    training_df: DataFrame,
    forest: Forest,
    level: int,
    nodes: np.ndarray,
    candidates: np.ndarray,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Build the histograms for `compute_split_gains`, one per (tree, node) in `nodes` and candidate predictor."""
    node_lookups = np.full(forest.predictor.shape, -1)
    node_lookups[nodes[:, 0], nodes[:, 1]] = np.arange(len(nodes))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pack weights and weighted labels into complex numbers to sum both in one operation.
        sums = np.zeros(candidates.size * BINS, complex)
        candidate_cols = np.ascontiguousarray(candidates.T)
        for batch in batches:
            bins = _as_matrix(batch["bins"])
            label = batch["label"].to_numpy()
            draw = batch["draw"].to_numpy()
            for lookup, node_ids, multiplier in zip(
                node_lookups, forest.nodes(bins, level), multipliers
            ):
                weight = _POISSON_WEIGHTS.take(draw.view(np.uint32) * multiplier >> 24)
                node_idx = lookup.take(node_ids)
                rows = np.flatnonzero((weight > 0) & (node_idx >= 0))
                node_idx = node_idx[rows]
                row_offsets = rows * bins.shape[1]
                row_stats = weight[rows] * (1 + 1j * label[rows])
                node_offsets = node_idx * (len(candidate_cols) * BINS)
                for i, col_idx in enumerate(candidate_cols):
                    np.add.at(
                        sums[i * BINS :],
                        node_offsets + bins.take(col_idx.take(node_idx) + row_offsets),
                        row_stats,
                    )
        cells = np.flatnonzero(sums.real)
        yield pa.record_batch(
            {"cell": cells, "size": sums.real[cells], "total": sums.imag[cells]}
        )

    partial_sums_df = training_df.mapInArrow(
        aggregate_partition, "cell long, size double, total double"
    )
    cells, counts, totals = map(
        to_numpy, partial_sums_df.groupBy("cell").sum("size", "total").toArrow().columns
    )
    histograms = np.zeros(candidates.size * BINS, complex)
    histograms[cells] = counts + 1j * totals
    if not np.isfinite(histograms).all():
        raise ValueError("A training load is not finite")
    return histograms.reshape(*candidates.shape, BINS)
