"""The trees that are grown inside a task."""

import numpy as np
import pytest
from gaugecast.models.settings import (
    GLOBAL_SEARCH_SPACE,
    STATION_FOLD_SEARCH_SPACE,
    STATION_HOLDOUT_SEARCH_SPACE,
)


@pytest.fixture
def examples():
    random = np.random.default_rng(10)
    inputs = random.integers(12, size=(300, 4)).astype(np.float32)
    label = (
        np.sin(inputs[:, 0])
        + 0.1 * inputs[:, 1] * (inputs[:, 2] > 4)
        + random.normal(0, 0.1, 300)
    )
    return inputs, label, random.integers(1, 4, 300).astype(float)


def reference_tree_predictions(inputs, residual, weight, settings, depth=0):
    """The outputs of one penalized tree, found by trying every split."""

    def shrunk(rows):
        total = residual[rows] @ weight[rows]
        return (
            np.sign(total) * max(abs(total) - settings.l1, 0),
            weight[rows].sum() + settings.l2,
        )

    def score(rows):
        return shrunk(rows)[0] ** 2 / shrunk(rows)[1]

    everything = np.ones(len(inputs), bool)
    sides = [column <= value for column in inputs.T for value in np.unique(column)]
    sides = [
        left
        for left in sides
        if min(weight[left].sum(), weight[~left].sum()) >= settings.min_leaf_weight
    ]
    output = np.full(len(inputs), np.divide(*shrunk(everything)))
    if sides and depth < settings.max_depth:
        left = max(sides, key=lambda left: score(left) + score(~left))
        if score(left) + score(~left) - score(everything) > settings.min_gain:
            for rows in (left, ~left):
                output[rows] = reference_tree_predictions(
                    inputs[rows], residual[rows], weight[rows], settings, depth + 1
                )
    return output


@pytest.mark.parametrize(
    "space",
    [GLOBAL_SEARCH_SPACE, STATION_FOLD_SEARCH_SPACE, STATION_HOLDOUT_SEARCH_SPACE],
)
def test_sampled_settings_are_distinct_repeatable_and_cover_their_ranges(space):
    trials = space.sample(50)
    assert len(set(trials)) == 50 and trials == space.sample(50)
    for name, (low, high) in space.ranges.items():
        values = [getattr(trial, name) for trial in trials]
        assert (
            low <= min(values) < low + 0.1 * (high - low)
            and high - 0.25 * (high - low) < max(values) <= high
        )
