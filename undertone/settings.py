"""Model hyperparameters and the defaults used in the study."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

# Topic counts to sweep, and the topic count used for the classifier's mixture features.
SWEEP_TOPICS = (3, 5, 7, 10, 15)
CLASSIFIER_TOPICS = 15
# Topic count for jobs that use a single model.
DEFAULT_TOPICS = 5
# Number of terms in each ranked list in reports.
TOP_TERMS = 30


@dataclass(frozen=True)
class TopicSettings:
    """Settings for latent Dirichlet allocation (LDA).

    The symmetric priors are ``doc_smoothing / k + 1`` (document-topic) and ``term_smoothing + 1``
    (topic-term). Progress is checkpointed to shared storage every ``save_interval`` iterations.
    Inference for a post converges when no topic share changes by more than ``tolerance``.
    """

    iterations: int = 20
    seed: int = 1
    doc_smoothing: float = 50.0
    term_smoothing: float = 0.1
    save_interval: int = 7
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.iterations, self.save_interval, self.doc_smoothing, self.tolerance)
            <= 0
        ):
            raise ValueError(
                f"Counts, doc_smoothing and tolerance must be positive: {self}"
            )
        if self.term_smoothing < 0:
            raise ValueError(f"term_smoothing must not be negative: {self}")


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for elastic-net logistic regression."""

    reg_param: float = 0.01
    max_iter: int = 10
    l1_share: float = 0.5


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/test split and the training set's cross-validation folds."""

    train_share: float = 0.8
    folds: int = 10
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.train_share <= 1 or self.folds < 2:
            raise ValueError(
                f"Need a train_share above 0 and up to 1, and 2 or more folds: {self}"
            )


def settings_grid(
    reg_params: Sequence[float], max_iters: Sequence[int], l1_ratios: Sequence[float]
) -> tuple[ClassifierSettings, ...]:
    """Build the full hyperparameter grid. Each combination's index is its ``grid_point``."""
    return tuple(
        ClassifierSettings(*point)
        for point in product(reg_params, max_iters, l1_ratios)
    )


DEFAULT_GRID = (ClassifierSettings(),)
TUNING_GRID = settings_grid((0.01, 0.05), (10, 20), (0.1, 0.5, 0.9))
