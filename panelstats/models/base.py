"""Shared training data and base interfaces for learners and fitted regressors."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET
from panelstats.guards import require_columns
from panelstats.models.bins import BinEdges
from panelstats.models.features import FeatureScaling
from panelstats.models.summary import TrainingSummary, summarize
from panelstats.sources.folders import Location


@dataclass
class TrainingData:
    """Training rows with lazily computed statistics shared across fits."""

    rows: DataFrame
    features: Sequence[str]
    edges: BinEdges
    target: str = TARGET
    keys: Sequence[str] = PLAYER_SEASON_KEYS
    known_summary: TrainingSummary | None = None

    def __post_init__(self):
        self._summarizing = Lock()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        target: str = TARGET,
        keys: Sequence[str] = PLAYER_SEASON_KEYS,
    ) -> Self:
        return cls(df, features, BinEdges(df, features), target, keys)

    @property
    def summary(self) -> TrainingSummary:
        with self._summarizing:
            if self.known_summary is None:
                self.known_summary = summarize(self.rows, self.features, self.target)
        return self.known_summary


@dataclass(frozen=True, eq=False)
class Regressor(ABC):
    """A fitted model that stores its imputation values and scaling, so it can score raw features."""

    effect_type: ClassVar[str]
    scores_streams: ClassVar[bool] = True
    scalings: dict[str, FeatureScaling]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``. See ``scores_streams`` for streaming support."""
        require_columns(df, self.scalings, "the rows to score")
        return self._score(df, output_col)

    def is_intact(self) -> bool:
        """Return whether the model's backing tables, if any, still exist."""
        return True

    @abstractmethod
    def _score(self, df: DataFrame, output_col: str) -> DataFrame: ...

    @abstractmethod
    def effects(self) -> dict[str, float]:
        """Return each feature's contribution, as defined by ``effect_type``. May be empty."""

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Save the model, excluding its scalings, to a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Location, scalings: dict[str, FeatureScaling]) -> Self: ...


class Learner(Protocol):
    def fit(
        self, training_data: TrainingData, features: Sequence[str]
    ) -> Regressor: ...
