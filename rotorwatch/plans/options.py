"""Configuration for a training run."""

from dataclasses import dataclass

from rotorwatch.models.boosting import DEFAULT_PRESET, Preset, resolve_preset
from rotorwatch.models.forest import FOREST_TREES
from rotorwatch.models.isolation import ISOLATION_TREES
from rotorwatch.models.one_class import MAX_LANDMARKS, MAX_PASSES
from rotorwatch.models.trees import MAX_FIT_ROWS
from rotorwatch.operators.rebalance import SEARCHES
from rotorwatch.operators.thresholds import BEST_F1, AlertPolicy


@dataclass(frozen=True)
class TrainingOptions:
    """Training options, validated on construction so that a typo fails fast rather than hours into a run.

    Attributes:
        test_size: Fraction of usable readings held out for testing.
        contamination: Expected fraction of outliers among normal readings; sets the one-class decision boundary.
        policy: Policy for selecting the classifiers' alert thresholds.
        seed: Random seed for the split, the rebalancing and all four models.
        forest_trees: Number of trees in the random forest.
        boosting: Preset name or explicit hyperparameters for the boosted trees.
        max_fit_rows: Maximum number of rebalanced training rows randomly sampled for each tree of either
            classifier. All other steps, from splitting to scoring, use all rows.
        isolation_trees: Number of trees in the isolation forest.
        exclude: Numeric columns that are not features, such as a numeric turbine ID.
        neighbor_search: Neighbour search for rebalancing: 'exact', or 'projections' for a very large minority class.
        standardize: Whether to scale the detectors' features to zero mean and unit variance over their training rows.
        max_landmarks: Maximum number of rows in the one-class kernel expansion. Fitting fails if more are needed.
        max_passes: Maximum one-class solver iterations per set of landmarks. Fitting fails if more are needed.
    """

    test_size: float = 0.2
    contamination: float = 0.05
    policy: AlertPolicy = BEST_F1
    seed: int = 42
    forest_trees: int = FOREST_TREES
    boosting: Preset = DEFAULT_PRESET
    max_fit_rows: int = MAX_FIT_ROWS
    isolation_trees: int = ISOLATION_TREES
    exclude: tuple[str, ...] = ()
    neighbor_search: str = "exact"
    standardize: bool = False
    max_landmarks: int = MAX_LANDMARKS
    max_passes: int = MAX_PASSES

    def __post_init__(self) -> None:
        resolve_preset(self.boosting)
        if self.neighbor_search not in SEARCHES:
            raise ValueError(
                f"Unknown neighbour search {self.neighbor_search!r}; choose from {', '.join(SEARCHES)}."
            )
        for name in ("test_size", "contamination"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie strictly between 0 and 1, not {getattr(self, name)}."
                )
        if min(self.forest_trees, self.isolation_trees) < 1:
            raise ValueError("Each forest needs at least one tree.")
        if self.max_fit_rows < 2:
            raise ValueError(
                f"A classifier needs at least two rows to learn from, not {self.max_fit_rows}."
            )


DEFAULT_OPTIONS = TrainingOptions()
