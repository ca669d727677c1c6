"""Hyperparameter presets and tuning search spaces for boosted trees."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

import numpy as np

SEED = 42

# Fraction of the training rows held out from new trees to evaluate early stopping.
VALIDATION_FRACTION = 0.2

# Maximum number of bins per feature. Per-station models have only a few thousand rows and need fewer.
GLOBAL_MAX_BINS = 128
STATION_MAX_BINS = 32


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Features are sampled per split (`column_share`) and rows per tree (`row_share`).

    `n_trees` is an upper limit: boosting stops early once the relative improvement in validation
    loss per tree, measured over `patience` consecutive trees, falls below `tolerance`.
    """

    max_depth: int
    min_leaf_weight: int = 1
    min_gain: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    learning_rate: float = 0.1
    n_trees: int = 100
    l1: float | None = None
    l2: float | None = None
    max_bins: int = STATION_MAX_BINS
    tolerance: float = 0.001
    patience: int = 8

    @classmethod
    def from_row(cls, row: Mapping) -> "TreeSettings":
        """Create settings from a row of a tuning job's output."""
        return cls(**{name: row[name] for name in SETTING_NAMES})

    def limited_to(
        self, max_trees: int | None, max_bins: int | None = None
    ) -> "TreeSettings":
        """Return a copy with `n_trees` capped at `max_trees` and `max_bins` overridden. None keeps the current value."""
        return replace(
            self,
            n_trees=min(self.n_trees, max_trees or self.n_trees),
            max_bins=max_bins or self.max_bins,
        )


# Hyperparameters that tuning selects and reports.
_TUNED_FIELDS = [
    field
    for field in fields(TreeSettings)
    if field.name not in ("max_bins", "tolerance", "patience")
]
SETTING_NAMES = tuple(field.name for field in _TUNED_FIELDS)
SETTINGS_SCHEMA = ", ".join(
    f"{field.name} {'int' if field.type is int else 'double'}"
    for field in _TUNED_FIELDS
)

# Presets for the two amount models, the wet-day classifier, the stacker and the calibrator.
AMOUNT_A_SETTINGS = TreeSettings(
    max_depth=5,
    min_leaf_weight=8,
    row_share=0.8,
    column_share=0.56,
    learning_rate=0.03,
    n_trees=4000,
    l2=5.0,
)
AMOUNT_B_SETTINGS = TreeSettings(
    max_depth=4,
    min_leaf_weight=40,
    row_share=0.8,
    column_share=0.56,
    learning_rate=0.05,
    n_trees=3000,
    l2=5.0,
)
WET_DAY_SETTINGS = TreeSettings(
    max_depth=4,
    min_leaf_weight=5,
    min_gain=0.5,
    row_share=0.8,
    column_share=0.64,
    learning_rate=0.05,
    n_trees=400,
    l1=0.5,
    l2=1.5,
)
STACKER_SETTINGS = TreeSettings(
    max_depth=6, min_leaf_weight=20, learning_rate=0.3, n_trees=100, max_bins=1024
)
CALIBRATOR_SETTINGS = TreeSettings(
    max_depth=5, min_leaf_weight=20, learning_rate=0.2, n_trees=5000, max_bins=1024
)


@dataclass(frozen=True)
class SearchSpace:
    """Search range for each tuned hyperparameter. Integer ranges are inclusive at both ends."""

    ranges: Mapping[str, tuple[float, float]]
    log_scaled: tuple[str, ...] = ("learning_rate",)

    def sample(self, n_trials: int, seed: int = SEED) -> list[TreeSettings]:
        """Draw `n_trials` settings by Latin hypercube sampling, which covers each range evenly even with few trials."""
        rng = np.random.default_rng(seed)
        samples = {}
        for name, (low, high) in self.ranges.items():
            quantiles = (rng.permutation(n_trials) + rng.random(n_trials)) / n_trials
            if name in self.log_scaled:
                samples[name] = low * (high / low) ** quantiles
            elif isinstance(low, int):
                samples[name] = low + (quantiles * (high - low + 1)).astype(int)
            else:
                samples[name] = low + quantiles * (high - low)
        trials = (
            {name: values[trial].item() for name, values in samples.items()}
            for trial in range(n_trials)
        )
        return [TreeSettings(**trial) for trial in trials]


# Search spaces for the global model (MLlib has no L1/L2 leaf regularization), the per-station
# cross-validated model, and the per-station wet-day model.
GLOBAL_SEARCH_SPACE = SearchSpace(
    {
        "max_depth": (3, 8),
        "min_leaf_weight": (1, 20),
        "min_gain": (0.0, 5.0),
        "row_share": (0.6, 1.0),
        "column_share": (0.6, 1.0),
        "learning_rate": (0.01, 0.1),
        "n_trees": (500, 4000),
    }
)
STATION_FOLD_SEARCH_SPACE = SearchSpace(
    {
        "max_depth": (2, 8),
        "min_leaf_weight": (1, 10),
        "min_gain": (0.0, 1.0),
        "row_share": (0.6, 1.0),
        "column_share": (0.6, 1.0),
        "learning_rate": (0.01, 0.2),
        "n_trees": (200, 1200),
        "l1": (1e-5, 1.0),
        "l2": (0.5, 10.0),
    },
    log_scaled=("learning_rate", "l1", "l2"),
)
STATION_HOLDOUT_SEARCH_SPACE = SearchSpace(
    {
        "max_depth": (3, 5),
        "min_leaf_weight": (6, 20),
        "min_gain": (0.0, 1.5),
        "row_share": (0.7, 0.9),
        "column_share": (0.6, 0.85),
        "learning_rate": (0.03, 0.08),
        "n_trees": (300, 1200),
        "l1": (0.0, 1.0),
        "l2": (3.0, 8.0),
    }
)
