"""The forest that a task fits."""

import tracemalloc
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from loadcast.models.forest import Forest, ForestSettings, fit_forest, sample_tree_rows
from loadcast.models.regional import _split_at_cutoff

SETTINGS = ForestSettings()


def make_regression_data(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Two predictors that matter, one of pure noise, and one constant."""
    draw = np.random.default_rng(seed)
    inputs = np.column_stack([draw.uniform(-3, 3, (rows, 3)), np.full(rows, 7.0)])
    return inputs, 10 * np.sin(inputs[:, 0]) + 5 * (inputs[:, 1] > 0) + draw.normal(
        0, 0.1, rows
    )


def measure_peak_memory(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_fit_needs_no_copy_of_its_rows_for_each_tried_predictor():
    inputs = np.random.default_rng(0).random((20_000, 27))
    settings = replace(SETTINGS, trees=2, max_depth=3, predictor_share=1)
    assert (
        measure_peak_memory(lambda: fit_forest(inputs, inputs[:, 0], settings))
        < 2.5 * inputs.nbytes
    )


def test_many_rows_go_down_the_trees_in_blocks():
    inputs = np.random.default_rng(0).random((27, 40_000)).T
    forest = fit_forest(
        inputs[:500], inputs[:500, 0], replace(SETTINGS, trees=2, max_depth=4)
    )
    assert np.array_equal(forest.nodes(inputs)[:, ::99], forest.nodes(inputs[::99]))
    assert measure_peak_memory(lambda: forest.nodes(inputs)) < inputs.nbytes / 2


@pytest.mark.parametrize("trees", [3, 4])
def test_walking_all_trees_at_once_gives_the_median_of_single_walks(trees):
    inputs, load = make_regression_data(1700, seed=6)
    forest = fit_forest(inputs, load, replace(SETTINGS, trees=trees, max_depth=5))

    def vote(tree: int, row: np.ndarray) -> float:
        node = 1
        for _ in range(5):
            tested = forest.predictor[tree, node]
            node = 2 * node + int(
                row[tested] > forest.edges[tested, forest.cut[tree, node]]
            )
        return forest.centre + float(forest.value[tree, node])

    expected = np.median(
        [[vote(tree, row) for row in inputs] for tree in range(trees)], axis=0
    )
    assert np.array_equal(forest.predict(inputs), expected)


def test_unbroken_training_rows_reach_the_fit_without_a_copy():
    inputs, load = make_regression_data(10, seed=7)
    inputs[:2, 0] = np.nan
    columns = {
        "utc_ts": np.arange("2024-01-01", "2024-01-11", dtype="M8[D]"),
        "predictors": inputs,
        "load_mw": load,
    }
    training, later = _split_at_cutoff(columns, datetime(2024, 1, 8))
    assert np.shares_memory(training.inputs, inputs)
    assert np.array_equal(training.inputs, inputs[2:8]) and np.array_equal(
        later.inputs, inputs[8:]
    )

    load[4] = np.nan
    assert np.array_equal(
        _split_at_cutoff(columns, datetime(2024, 1, 8))[0].inputs,
        inputs[[2, 3, 5, 6, 7]],
    )


def test_two_flags_give_the_four_group_values():
    flags = np.random.default_rng(0).integers(0, 2, (400, 2)).astype(float)
    forest = fit_forest(
        flags,
        1000 + flags @ [200, -150],
        replace(SETTINGS, max_depth=2, predictor_share=1),
    )
    assert forest.predict(
        np.array([[0, 0], [1, 0], [0, 1], [1, 1.0]])
    ) == pytest.approx([1000, 1200, 850, 1050])


def test_learns_a_curve_and_credits_the_right_predictors():
    forest = fit_forest(
        *make_regression_data(5000, seed=1), replace(SETTINGS, predictor_share=0.5)
    )
    inputs, load = make_regression_data(500, seed=2)
    assert (
        np.abs(forest.predict(inputs) - load).mean()
        < 0.15 * np.abs(load - load.mean()).mean()
    )
    assert forest.gain[0] > forest.gain[1] > 10 * forest.gain[2] and forest.gain[3] == 0


def test_repeats_and_survives_storage():
    inputs, load = make_regression_data(500, seed=3)
    reloaded = Forest.from_bytes(fit_forest(inputs, load, SETTINGS).to_bytes())
    assert np.array_equal(
        reloaded.predict(inputs), fit_forest(inputs, load, SETTINGS).predict(inputs)
    )
    assert not np.array_equal(
        reloaded.value, fit_forest(inputs, load, replace(SETTINGS, seed=1)).value
    )


def test_upper_levels_are_the_shallower_forest():
    inputs, load = make_regression_data(2000, seed=4)
    shallow = fit_forest(inputs, load, replace(SETTINGS, max_depth=4))
    assert np.array_equal(
        fit_forest(inputs, load, SETTINGS).predict(inputs, depth=4),
        shallow.predict(inputs),
    )


@pytest.mark.parametrize("rows", [1, 2, 301])
def test_constant_load_is_never_split(rows):
    inputs, _ = make_regression_data(rows, seed=5)
    forest = fit_forest(inputs, np.full(rows, 0.1), SETTINGS)
    assert set(forest.predict(1e9 * inputs)) == {0.1} and not forest.gain.any()
    assert sample_tree_rows(rows, SETTINGS).sum(axis=0).min() >= SETTINGS.trees // 2


def test_refuses_no_rows_and_senseless_settings():
    with pytest.raises(ValueError, match="No training row"):
        fit_forest(np.empty((0, 3)), np.empty(0), SETTINGS)
    with pytest.raises(ValueError, match="A forest needs"):
        ForestSettings(max_depth=0)
